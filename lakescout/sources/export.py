"""JSON Lines export of the relational catalog, with a stable folder path and file names.

An export is written in full to a staging directory, then moved over the previous one. Every row is
tagged with the export's *generation* ID, and a marker file records the generation and its files
once all are in place. A reader therefore gets one consistent export or an error, never a mix of
two: the previous rows if an export failed during staging, and an error if it failed during commit.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, raise_error, when

from lakescout.schemas import RELATIONAL_CATALOG, to_ddl
from lakescout.sources.hadoop import (
    exists,
    file_system,
    to_hadoop_path,
    qualify_path,
    read_json,
)
from lakescout.sources.storage import CALLS_IN_FLIGHT, open_uri

MARKER_FILE = "_export.json"
GENERATION_COLUMN = "export_generation"

_FILE_NAME_TEMPLATE = "catalog-{:05}.jsonl"
_FILE_GLOB = "catalog-[0-9][0-9][0-9][0-9][0-9]*.jsonl"
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class IncompleteExportError(RuntimeError):
    """Raised when a folder does not contain a complete export. Rerun the export to recover."""


def _get_file_sizes(spark: SparkSession, folder: str, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each non-empty file in the folder that matches the glob pattern."""
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    statuses = file_system(spark, folder).listStatus(
        to_hadoop_path(spark, folder), glob_filter
    )
    return {
        status.getPath().getName(): status.getLen()
        for status in statuses
        if status.getLen()
    }


def _commit_staged_files(
    spark: SparkSession, folder: str, staging_dir: str, generation: str
) -> None:
    """Replace the previous export's files with those in the ``staging_dir`` subfolder."""
    storage, path = open_uri(folder)

    def commit_file(staged_name: str, name: str) -> None:
        storage.move(f"{path}/{staging_dir}/{staged_name}", f"{path}/{name}")

    def write_file(name: str, content: str) -> None:
        with storage.open_output_stream(f"{path}/{staging_dir}/{name}", None) as stream:
            stream.write(content.encode())
        commit_file(name, name)

    staged_files = dict(
        sorted(_get_file_sizes(spark, f"{folder}/{staging_dir}", "part-*").items())
    )
    manifest = {
        _FILE_NAME_TEMPLATE.format(index): size
        for index, size in enumerate(staged_files.values())
    }
    write_file(MARKER_FILE, json.dumps({"generation": generation, "files": None}))
    with ThreadPoolExecutor(CALLS_IN_FLIGHT) as pool:
        list(pool.map(commit_file, staged_files, manifest))
    for name in _get_file_sizes(spark, folder, _FILE_GLOB).keys() - manifest.keys():
        write_file(name, "")
    write_file(MARKER_FILE, json.dumps({"generation": generation, "files": manifest}))


def write_export(df: DataFrame, folder: str) -> None:
    """Overwrite the folder's previous export with ``df``. Rerun it if it is interrupted.

    Spark's overwrite mode would first delete the whole folder, including any other files the caller
    keeps there. This overwrites the numbered files, truncates any left over from a larger previous
    export, and leaves unrelated files untouched.
    """
    spark = df.sparkSession
    generation = uuid.uuid4().hex
    folder = qualify_path(spark, folder)
    staging_dir = f"_drafts-{generation}"
    try:
        tagged_df = df.withColumn(GENERATION_COLUMN, lit(generation))
        tagged_df.write.options(**_JSON_OPTIONS).json(
            f"{folder}/{staging_dir}", compression="none"
        )
        _commit_staged_files(spark, folder, staging_dir, generation)
    finally:
        file_system(spark, folder).delete(
            to_hadoop_path(spark, f"{folder}/{staging_dir}"), True
        )


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the export in a folder. Evaluating the result fails if another export has replaced it."""
    marker = (
        read_json(spark, f"{folder}/{MARKER_FILE}")
        if exists(spark, f"{folder}/{MARKER_FILE}")
        else {}
    )
    if not marker or marker["files"] != _get_file_sizes(spark, folder, _FILE_GLOB):
        raise IncompleteExportError(f"{folder} does not hold a finished export.")
    reader = spark.read.options(
        **_JSON_OPTIONS, mode="FAILFAST", pathGlobFilter=_FILE_GLOB
    )
    df = reader.json(folder, to_ddl(RELATIONAL_CATALOG | {GENERATION_COLUMN: "string"}))
    replaced_error = raise_error(
        lit(f"The export in {folder} was replaced while it was read.")
    )
    is_current = when(col(GENERATION_COLUMN) == marker["generation"], True).otherwise(
        replaced_error
    )
    return df.filter(is_current).drop(GENERATION_COLUMN)
