"""Convert scan output to sightings: one ``FILE_OBSERVATION`` row per file, ready to be merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, max_by, struct, when

from lakescout.functions import samples
from lakescout.functions.arrays import array_size_or_zero, make_struct
from lakescout.functions.fingerprints import unquoted_etag, shake128
from lakescout.functions.keywords import tag_and_redact
from lakescout.functions.paths import path_format
from lakescout.functions.reuse import built_once
from lakescout.operators.changes import (
    RESULT_ORDER,
    get_first_records,
    get_latest_results,
)
from lakescout.operators.columns import strip_samples
from lakescout.operators.inventory import mime_type, store_properties
from lakescout.operators.profiling import (
    PROFILED_FORMATS,
    UNREADABLE,
    file_profile,
    is_truncated,
)
from lakescout.scale.joins import lookup_join
from lakescout.scale.workspace import materialize
from lakescout.schemas import (
    FILE_KEY,
    FILE_VERSION,
    LOCATION,
    PROFILE_METADATA,
    FILE_OBSERVATION,
    conform_to_schema,
)

_SCAN_LABELS = ("run_id", "folder_path", "environment", "data_source_type")


@built_once
def _sample_derived_columns() -> dict[str, Column]:
    return {
        "profile": file_profile(),
        "truncated": is_truncated(),
        "content_hash": shake128(samples.sample(col("sample"), col("format"))),
    }


@built_once
def _profile_derived_columns() -> dict[str, Column]:
    profile = col("profile")
    return {
        "schema_columns": strip_samples(profile["columns"]),
        "profile": make_struct(
            columns=tag_and_redact(profile["columns"]),
            truncated="truncated",
            **{name: profile[name] for name in PROFILE_METADATA},
        ),
        "mime_type": mime_type(),
        "storage_metadata": store_properties(),
    }


def build_file_sightings(sampled_files: DataFrame) -> DataFrame:
    """Profile and tag sampled files, dropping raw samples and redacting tagged columns' values."""
    return conform_to_schema(
        sampled_files.withColumns(_sample_derived_columns()).withColumns(
            _profile_derived_columns()
        ),
        FILE_OBSERVATION,
    )


def get_latest_versions(sightings: DataFrame) -> DataFrame:
    """Return each file's most recently modified sighting, with that time as ``event_modified``."""
    latest = max_by(struct("*"), struct("last_modified", "etag", "content_hash"))
    files = sightings.groupBy(*FILE_KEY).agg(latest.alias("newest")).select("newest.*")
    return files.withColumn("event_modified", col("last_modified"))


def results_to_sightings(results: DataFrame, backdate: bool = False) -> DataFrame:
    """Build one sighting per file from its latest successful scan result.

    With ``backdate``, a new file's ``discovered_at`` is the time it was first observed rather than
    the time it is merged.
    """
    fields = (*FILE_VERSION, *RESULT_ORDER, *_SCAN_LABELS)
    files = get_latest_results(results, **{name: name for name in fields})
    if backdate:
        files = files.withColumnRenamed("first_seen_at", "discovered_at")
    return conform_to_schema(files, FILE_OBSERVATION)


def match_listed_files(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join files listed from real storage to their catalog records, so most need not be read.

    A location identifies a single file, so a file inherits its record's storage type regardless of
    which kind of scan created the record. Adds the record's ``id`` and ``is_known``, which is true
    if the record holds the same version and the file was not unreadable at the time. Files flagged
    ``lacks_properties`` are compared on size and modification time only. All others also need a
    matching ETag and a stored schema. An imported or reported record counts as having a schema if
    it has columns or its format is not profiled.
    """
    stored = col("stored")
    size_and_time = struct("size_bytes", "last_modified")
    is_schema_known = (
        array_size_or_zero("schema_columns.name") > 0
    ) | ~path_format().isin(*PROFILED_FORMATS)
    stored_metadata = make_struct(
        storage_type="storage_type",
        size_and_time=when(~col("profile.error").eqNullSafe(UNREADABLE), size_and_time),
        etag=when(col("content_hash").isNotNull() | is_schema_known, unquoted_etag()),
    )
    is_known = (stored["size_and_time"] == size_and_time) & (
        col("lacks_properties") | (stored["etag"] == unquoted_etag())
    )
    matched = files.join(
        get_first_records(catalog, LOCATION, stored=stored_metadata), LOCATION, "left"
    )
    with_storage_type = matched.withColumn(
        "storage_type", coalesce(stored["storage_type"], "storage_type")
    )
    match_columns = col("record_id").alias("id"), is_known.eqNullSafe(True).alias(
        "is_known"
    )
    return with_storage_type.select(*files.columns, *match_columns)


def fill_storage_types(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fill a null storage type with the one shared by all records in the file's container."""
    join_keys = ["account_name", "container"]
    storage_type = col("storage_type")
    shared_type = when(
        F.min(storage_type) == F.max(storage_type), F.min(storage_type)
    ).alias("shared_type")
    container_types = materialize(catalog.groupBy(*join_keys).agg(shared_type))
    joined = lookup_join(
        files, container_types, join_keys, spread_by=["full_path"], how="left"
    )
    return joined.withColumn(
        "storage_type", coalesce(storage_type, "shared_type")
    ).drop("shared_type")
