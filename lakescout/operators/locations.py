"""Resolve user-supplied URIs to storage locations and objects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from lakescout.functions import uris
from lakescout.functions.text import trim
from lakescout.functions.uris import PUBLIC_CLOUD_DOMAINS, UriFormat, StorageDomains
from lakescout.scale.joins import salted_join
from lakescout.scale.workspace import materialize
from lakescout.schemas import LOCATION

_PROPERTIES = (
    "size_bytes",
    "etag",
    "content_type",
    "created_at",
    "last_modified",
    "access_tier",
    "lease_status",
)


def resolve_locations(
    requests: DataFrame,
    domains: StorageDomains = PUBLIC_CLOUD_DOMAINS,
    extra_dialects: Sequence[UriFormat] = (),
) -> DataFrame:
    """Replace ``uri`` with its storage type, protocol, account, container and path, or an error.

    ``extra_dialects`` are tried after the built-in formats with a scheme and before those without.
    """
    uri_formats = [*uris.builtin_uri_formats(domains), *extra_dialects]
    resolved_uri = uris.resolve_uri(
        col("uri"), uri_formats, [uris.ACCOUNT_PATH_FORMAT, uris.CONTAINER_PATH_FORMAT]
    )
    return (
        requests.withColumn("uri", trim("uri"))
        .withColumn("uri", resolved_uri)
        .select("*", "uri.*")
        .drop("uri")
    )


def file_properties(
    requests: DataFrame,
    objects: DataFrame,
    domains: StorageDomains = PUBLIC_CLOUD_DOMAINS,
) -> DataFrame:
    """Look up each request's URI in the listing and return ``found`` and the object properties."""
    uri = col("uri")
    account_uri_formats = [uris.adls_uri_format(domains), uris.blob_uri_format(domains)]
    # A container-only URI does not refer to an object.
    path = when((col("place.path") != "") | uri.endswith("/"), col("place.path"))
    requested_locations = materialize(
        requests.withColumn("uri", trim(uri))
        .withColumn(
            "place",
            uris.resolve_uri(uri, account_uri_formats, [uris.ACCOUNT_PATH_FORMAT]),
        )
        .select(
            "request_id",
            "place.account_name",
            "place.container",
            path.alias("full_path"),
        )
    )
    listed_objects = objects.select(*LOCATION, lit(True).alias("found"), *_PROPERTIES)
    joined = salted_join(
        requested_locations,
        listed_objects,
        LOCATION,
        spread_by=["request_id"],
        how="left",
    )
    return joined.select(
        "request_id", col("found").isNotNull().alias("found"), *_PROPERTIES
    )
