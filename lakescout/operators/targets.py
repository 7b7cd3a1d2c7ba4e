"""Resolve the scan configuration into scan targets and the files that they select."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    flatten,
    inline,
    lit,
    rtrim,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from lakescout.functions.arrays import let, make_struct, array_or_empty
from lakescout.functions.paths import is_allowed, is_file, is_within
from lakescout.functions.text import trim
from lakescout.functions.uris import (
    PUBLIC_CLOUD_DOMAINS,
    StorageDomains,
    adls_uri_format,
)
from lakescout.scale.joins import lookup_join
from lakescout.scale.workspace import materialize

# Labels that a source propagates to the files discovered through it.
_SOURCE_LABELS = ("environment", "env_type", "data_source_type")


def _parse_list_entries(column_name: str) -> Column:
    """Return an array's trimmed, non-blank entries, each with its original 1-based position."""
    indexed_entries = transform(
        array_or_empty(column_name),
        lambda entry, index: make_struct(text=trim(entry), position=index + 1),
    )
    return F.filter(indexed_entries, lambda entry: entry["text"] != "")


def _parse_list_entries_or_default(column_name: str, default: str | None) -> Column:
    fallback = array(make_struct(text=lit(default).cast("string"), position=lit(0)))
    return when(
        size(_parse_list_entries(column_name)) > 0, _parse_list_entries(column_name)
    ).otherwise(fallback)


def _requested_folders(domains: StorageDomains) -> Column:
    """Return a source's configured folders. A null container means all containers in the account."""
    uri_format = adls_uri_format(domains)
    lake_paths = _parse_list_entries("datalake_paths")
    folders_by_uri = transform(
        F.filter(lake_paths, lambda entry: uri_format.fits(entry["text"])),
        lambda entry: make_struct(
            container=uri_format.part(entry["text"], "container"),
            folder=uri_format.part(entry["text"], "path"),
            position=entry["position"],
        ),
    )
    folders_by_name = transform(
        _parse_list_entries_or_default("containers", None),
        lambda container: transform(
            _parse_list_entries_or_default("folders", ""),
            lambda folder: make_struct(
                container=container["text"],
                folder=folder["text"],
                position=folder["position"],
            ),
        ),
    )
    account_root = make_struct(
        container=lit(None).cast("string"), folder=lit(""), position=lit(0)
    )
    return (
        when(size(lake_paths) > 0, folders_by_uri)
        .when(col("storage_type") == "datalake", array(account_root))
        .otherwise(flatten(folders_by_name))
    )


def expand_scan_targets(
    sources: DataFrame,
    containers: DataFrame,
    domains: StorageDomains = PUBLIC_CLOUD_DOMAINS,
) -> DataFrame:
    """Return one target per source, container and folder, with the source's labels and allowlist.

    Data lake paths take precedence over containers and folders. Containers default to all those
    listed for the account in ``containers``, and folders default to the root, written as ``''``.
    ``position`` is the folder's first position in its list, or 0 for a default root.
    """
    source_columns = [
        "source_id",
        "account_name",
        "storage_type",
        *_SOURCE_LABELS,
        "file_extensions",
    ]
    is_datalake = (col("storage_type") == "datalake") | (
        size(_parse_list_entries("datalake_paths")) > 0
    )
    requested = sources.withColumns(
        {
            "folders": _requested_folders(domains),
            "storage_type": when(is_datalake, "azure_datalake").otherwise("azure_blob"),
            "file_extensions": array_compact(array_or_empty("file_extensions")),
        }
    ).select(*source_columns, inline("folders"))

    has_container = col("container").isNotNull()
    account_wide_targets = (
        requested.filter(~has_container)
        .drop("container")
        .join(containers, "account_name")
    )
    return (
        requested.filter(has_container)
        .unionByName(account_wide_targets)
        .groupBy(
            *source_columns, "container", rtrim("folder", lit("/")).alias("folder")
        )
        .agg(F.min("position").alias("position"))
    )


def container_root_targets(containers: DataFrame) -> DataFrame:
    """Return a target for the root of each container, with a null storage type."""
    return containers.withColumns(
        {"folder": lit(""), "storage_type": lit(None).cast("string")}
    )


def with_covering_targets(objects: DataFrame, targets: DataFrame) -> DataFrame:
    """Filter objects to files and add the array of ``targets`` covering each, in priority order.

    Each container's targets are joined as one array, whose size depends only on the configuration.
    Overlapping folders therefore never duplicate a file, so no deduplication shuffle is needed.
    """
    join_keys = ["account_name", "container"]
    path = col("full_path")
    target_struct = struct(
        "source_id", "position", "folder", *_SOURCE_LABELS, "file_extensions"
    )
    container_targets = targets.groupBy(*join_keys).agg(
        sort_array(collect_list(target_struct)).alias("targets")
    )

    def covers_file(target: Column) -> Column:
        return is_within(path, target["folder"]) & is_allowed(
            path, target["file_extensions"]
        )

    files = objects.filter(is_file())
    joined = lookup_join(
        files,
        materialize(container_targets),
        join_keys,
        spread_by=["full_path"],
        how="left",
    )
    return joined.withColumn(
        "targets", F.filter(array_or_empty("targets"), covers_file)
    )


def union_scans(objects: DataFrame, targets: DataFrame) -> DataFrame:
    """Return one row per file covered by a target, attributed to the first covering target."""

    def select_first_target(covering_targets: Column) -> Column:
        return transform(
            F.slice(covering_targets, 1, 1),
            lambda target: make_struct(
                **{
                    name: target[name]
                    for name in ("source_id", "folder", *_SOURCE_LABELS)
                },
                target_count=size(covering_targets).cast("bigint"),
            ),
        )

    files_with_targets = with_covering_targets(objects, targets)
    return files_with_targets.select(
        *objects.columns, inline(let(col("targets"), select_first_target))
    )
