"""Derive file metadata, fingerprints and duplicates from an object listing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    length,
    lit,
    map_entries,
    sha2,
    sort_array,
    struct,
    unhex,
)

from lakescout.functions import paths, samples
from lakescout.functions.arrays import make_struct, array_or_empty
from lakescout.functions.fingerprints import shake128, version_text
from lakescout.functions.reuse import built_once
from lakescout.functions.text import null_if_empty, unquote
from lakescout.scale.joins import lookup_join
from lakescout.scale.windows import SlicedWindow, group_size
from lakescout.scale.workspace import materialize
from lakescout.schemas import LOCATION, STORAGE_PROPERTIES

DEFAULT_MIME_TYPE = "application/octet-stream"
DEFAULT_OBJECT_TYPE = "Block blob"
DEFAULT_LISTING_CAP = 10_001


def mime_type() -> Column:
    """Return the listed content type, falling back to ``DEFAULT_MIME_TYPE``."""
    return coalesce("content_type", lit(DEFAULT_MIME_TYPE))


@built_once
def store_properties() -> Column:
    """Build a ``STORAGE_METADATA`` struct from a listing row."""
    return make_struct(
        object_type=coalesce("blob_type", lit(DEFAULT_OBJECT_TYPE)),
        etag=null_if_empty(unquote("etag")),
        creation_time="created_at",
        last_modified="last_modified",
        **{name: name for name in STORAGE_PROPERTIES},
        user_metadata=sort_array(array_or_empty(map_entries("metadata"))),
    )


def filter_files(objects: DataFrame, suffixes: Sequence[str] = ()) -> DataFrame:
    """Return files that end in one of the suffixes, ignoring case, or all if none are given."""
    path = col("full_path")
    allowed_suffixes = lit(list(suffixes)).cast("array<string>")
    matching_files = objects.filter(
        paths.is_file() & paths.is_allowed(path, allowed_suffixes)
    )
    return matching_files.withColumn(
        "matched_suffix", paths.matching_suffix(path, allowed_suffixes)
    )


def describe_files(objects: DataFrame) -> DataFrame:
    """Return each file's name, extension, format, MIME type, size and timestamps."""
    file_name = paths.base_name("full_path")
    return objects.filter(paths.is_file()).select(
        *LOCATION,
        file_name.alias("name"),
        paths.extension(file_name).alias("extension"),
        paths.file_format(file_name).alias("format"),
        mime_type().alias("mime_type"),
        "size_bytes",
        "created_at",
        "last_modified",
    )


def storage_metadata(objects: DataFrame) -> DataFrame:
    """Return each file's storage properties and user metadata, normalized for the catalog."""
    files = objects.filter(paths.is_file()).withColumn("stored", store_properties())
    return files.select(*LOCATION, "stored.*")


def version_fingerprints(objects: DataFrame) -> DataFrame:
    """Hash each file's ETag, size and modification time without reading its content."""
    files = objects.filter(paths.is_file()).select(
        *LOCATION, version_text().alias("version_text")
    )
    return files.withColumn("file_hash", shake128(col("version_text")))


def content_fingerprints(objects: DataFrame) -> DataFrame:
    """Hash the bytes that a scan samples from each file. Unreadable files are hashed as empty."""
    sample = coalesce(samples.sample(col("content"), paths.path_format()), lit(b""))
    sampled_files = objects.filter(paths.is_file()).select(
        *LOCATION, sample.alias("sample")
    )
    return sampled_files.select(
        *LOCATION,
        length("sample").alias("sample_bytes"),
        shake128(col("sample")).alias("content_hash"),
    )


def cap_listing(
    objects: DataFrame, caps: Sequence[int] = (DEFAULT_LISTING_CAP,)
) -> DataFrame:
    """For each cap, return every container's first entries by path and flag truncated listings."""
    container_key = ["account_name", "container"]
    entries = objects.select(*LOCATION)
    first_entries = SlicedWindow.fit(entries, container_key, ["full_path"]).head(
        entries, max(caps), "entry_no", root_entries=group_size()
    )
    cap = col("cap")
    return (
        first_entries.withColumn("cap", explode(lit(list(caps))))
        .filter(col("entry_no") <= cap)
        .select(
            cap,
            *LOCATION,
            col("entry_no").cast("int"),
            "root_entries",
            (col("root_entries") > cap).alias("truncated"),
        )
    )


def duplicate_files(objects: DataFrame) -> DataFrame:
    """Find non-empty files with identical content, marking the oldest copy as the original.

    Content is hashed with SHA-256 as it is read, so only digests are shuffled.
    """
    digests = materialize(
        objects.filter(paths.is_file() & (length("content") > 0)).select(
            *LOCATION,
            "created_at",
            length("content").cast("bigint").alias("content_bytes"),
            unhex(sha2("content", 256)).alias("digest"),
        )
    )
    creation_order = make_struct(
        is_undated=col("created_at").isNull(),
        created_at="created_at",
        place=struct(*LOCATION),
    )
    digest_groups = digests.groupBy("digest").agg(
        count("*").alias("group_size"), F.min(creation_order)["place"].alias("original")
    )
    duplicate_groups = materialize(digest_groups.filter(col("group_size") > 1))
    original = col("original")
    return lookup_join(
        digests, duplicate_groups, ["digest"], spread_by=LOCATION
    ).select(
        *LOCATION,
        "group_size",
        "content_bytes",
        concat_ws("/", *(original[name] for name in LOCATION)).alias(
            "original_location"
        ),
        (struct(*LOCATION) == original).alias("is_original"),
    )
