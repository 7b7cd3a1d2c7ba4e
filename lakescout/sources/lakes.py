"""Data sources for a scan: live storage, a storage inventory, or a table of file contents."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, when

from lakescout.functions.paths import is_file, path_format
from lakescout.functions.samples import HEAD_BYTES, profiling_sample
from lakescout.scale.sizing import ensure_min_parallelism
from lakescout.scale.workspace import materialize
from lakescout.schemas import LAKE_OBJECTS, conform_to_schema
from lakescout.sources import listing
from lakescout.sources.objects import sample_files
from lakescout.sources.paged import PagedStore
from lakescout.sources.storage import FAILED

# Fallback for files whose source, inventory or record does not specify a storage type.
DEFAULT_STORAGE_TYPE = "azure_blob"


@dataclass(frozen=True)
class Listing:
    """Listing results, plus error entries for accounts or folders that could not be listed."""

    found: DataFrame
    failures: tuple[DataFrame, ...] = ()


class Lake(Protocol):
    """Interface that a scan uses to list and sample files.

    Every implementation takes ``head_bytes``, the maximum sample size for a text file. A JSON
    file is profiled only if it fits entirely within that limit.
    """

    # True if sampling costs a storage call per file, so known file versions are worth skipping.
    reads_per_file: ClassVar[bool]

    def containers(self) -> Listing:
        """Return the distinct ``account_name`` and ``container`` pairs."""

    def list(self, targets: DataFrame) -> Listing:
        """List the objects under the target folders, with their properties and no duplicates.

        The result may include other objects too. If ``reads_per_file`` is true, the
        ``lacks_properties`` column flags rows where only size and modification time are known.
        """

    def sample(self, files: DataFrame) -> DataFrame:
        """Add ``format``, ``content_bytes`` and the profiling ``sample`` (null if unreadable)."""


@dataclass(frozen=True)
class TableLake:
    """A lake backed by a table of objects with their properties and content."""

    objects: DataFrame
    head_bytes: int = HEAD_BYTES
    reads_per_file: ClassVar[bool] = False

    def containers(self) -> Listing:
        return Listing(self.objects.select("account_name", "container").distinct())

    def list(self, targets: DataFrame) -> Listing:
        return Listing(extract_and_repartition_samples(self.objects, self.head_bytes))

    def sample(self, files: DataFrame) -> DataFrame:
        return files


@dataclass(frozen=True)
class StorageLake:
    """A lake backed by files under a storage root, listed by executors; see ``sources.storage``.

    If ``accounts`` is omitted, accounts are discovered from the root. If ``pages`` is set,
    container contents are listed through that paginated store, which also returns version tags,
    tiers and user metadata.
    """

    spark: SparkSession
    root: str
    accounts: DataFrame | None = None
    head_bytes: int = HEAD_BYTES
    pages: PagedStore | None = None
    reads_per_file: ClassVar[bool] = True

    def containers(self) -> Listing:
        accounts = self.accounts
        if accounts is None:
            accounts = listing.list_accounts(self.spark, self.root)
        entries = materialize(listing.list_account_entries(accounts, self.root))
        failed = col("kind") == FAILED
        return Listing(
            listing.filter_containers(entries.filter(~failed)),
            (entries.filter(failed),),
        )

    def list(self, targets: DataFrame) -> Listing:
        folders = listing.drop_nested_folders(
            targets, F.min("storage_type").alias("storage_type")
        )
        entries = listing.list_entries(folders, self.pages or self.root)
        failed = col("kind") == FAILED
        files = conform_to_schema(
            listing.filter_files(entries.filter(~failed)), LAKE_OBJECTS
        )
        objects = files.withColumn("lacks_properties", lit(self.pages is None))
        return Listing(objects, (entries.filter(failed),))

    def sample(self, files: DataFrame) -> DataFrame:
        return read_samples(files, self.root, self.head_bytes)


@dataclass(frozen=True)
class InventoryLake:
    """A lake backed by files listed in an inventory table, such as a daily inventory report.

    The inventory avoids listing calls and provides version tags, tiers and user metadata. It must
    have one row per object, with at least its location and size.
    """

    inventory: DataFrame
    root: str
    head_bytes: int = HEAD_BYTES
    reads_per_file: ClassVar[bool] = True

    def containers(self) -> Listing:
        return Listing(self.inventory.select("account_name", "container").distinct())

    def list(self, targets: DataFrame) -> Listing:
        objects = conform_to_schema(self.inventory.drop("content"), LAKE_OBJECTS)
        return Listing(objects.withColumn("lacks_properties", lit(False)))

    def sample(self, files: DataFrame) -> DataFrame:
        return read_samples(files, self.root, self.head_bytes)


def read_samples(
    files: DataFrame, root: str, head_bytes: int = HEAD_BYTES
) -> DataFrame:
    """Fetch each file's profiling sample from storage using byte-range reads."""
    sampled = sample_files(files.drop("content"), root, head_bytes, whole_footers=True)
    return sampled.withColumns(
        {
            "format": path_format(),
            "content_bytes": col("size_bytes"),
            "sample": when(col("read_error").isNull(), col("sample")),
        }
    )


def extract_samples(files: DataFrame, head_bytes: int = HEAD_BYTES) -> DataFrame:
    """Replace ``content`` with its profiling sample, so whole files are not passed downstream."""
    content = col("content")
    sample = profiling_sample(content, col("format"), head_bytes)
    return (
        files.withColumn("format", path_format())
        .withColumns({"content_bytes": length(content), "sample": sample})
        .drop("content")
    )


def extract_and_repartition_samples(
    objects: DataFrame, head_bytes: int = HEAD_BYTES
) -> DataFrame:
    """Filter to files and extract samples before repartitioning, so only samples are shuffled."""
    return ensure_min_parallelism(
        extract_samples(objects.filter(is_file()), head_bytes)
    )
