"""Storage URI formats and parsing."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract, when

from lakescout.functions.arrays import struct_with_schema

RESOLVED_URI_FIELDS = dict.fromkeys(
    ["storage_type", "protocol", "account_name", "container", "path", "error"], "string"
)


@dataclass(frozen=True)
class StorageDomains:
    """The endpoint domain suffix of each storage service."""

    azure: str = "core.windows.net"
    aws: str = "amazonaws.com"
    google: str = "googleapis.com"


PUBLIC_CLOUD_DOMAINS = StorageDomains()


@dataclass(frozen=True)
class UriFormat:
    """A supported storage URI format.

    ``pattern`` is a Java regular expression for the whole URI. ``parts`` names its capture groups
    in order, chosen from ``protocol``, ``account_name``, ``container`` and ``path``.
    ``account_name`` is the default used when no group captures one.
    """

    storage_type: str
    pattern: str
    parts: tuple[str, ...]
    account_name: str | None = None

    def fits(self, uri: Column) -> Column:
        """Return whether the URI matches this format."""
        return uri.rlike(self._anchored)

    def part(self, uri: Column, name: str) -> Column:
        """Extract the named component from a matching URI."""
        return regexp_extract(uri, self._anchored, self.parts.index(name) + 1)

    @property
    def _anchored(self) -> str:
        return rf"(?s)\A(?:{self.pattern})\z"


_BUCKET_URI_PARTS = ("protocol", "container", "path")

ACCOUNT_PATH_FORMAT = UriFormat(
    "azure_blob", "([^/]+)/([^/]+)/(.*)", ("account_name", "container", "path")
)
CONTAINER_PATH_FORMAT = UriFormat(
    "azure_blob", "([^/]+)/(.*)", ("container", "path"), account_name=""
)


def adls_uri_format(domains: StorageDomains) -> UriFormat:
    """Return the format for ``abfs[s]://container@account.dfs.<domain>/path``."""
    pattern = (
        rf"(abfss?)://([^/]+?)@([^/]+)\.dfs\.{re.escape(domains.azure)}(?:/+(.*))?"
    )
    return UriFormat(
        "azure_datalake", pattern, ("protocol", "container", "account_name", "path")
    )


def blob_uri_format(domains: StorageDomains) -> UriFormat:
    """Return the format for ``http[s]://account.blob.<domain>/container/path``."""
    pattern = rf"(https?)://([^/]+)\.blob\.{re.escape(domains.azure)}/([^/]+)(?:/(.*))?"
    return UriFormat(
        "azure_blob", pattern, ("protocol", "account_name", "container", "path")
    )


def builtin_uri_formats(domains: StorageDomains) -> list[UriFormat]:
    """Return the built-in URI formats that have a scheme, in order of precedence."""
    aws = re.escape(domains.aws)
    google = re.escape(domains.google)
    s3_host = rf"([^/]+?)\.s3(?:[.-][^/]*)?\.{aws}"
    return [
        adls_uri_format(domains),
        UriFormat("aws_s3", "(s3)://([^/]+)(?:/(.*))?", _BUCKET_URI_PARTS),
        UriFormat("aws_s3", f"(https?)://{s3_host}(?:/(.*))?", _BUCKET_URI_PARTS),
        UriFormat("gcs", "(gs)://([^/]+)(?:/(.*))?", _BUCKET_URI_PARTS),
        UriFormat(
            "gcs", rf"(https?)://storage\.{google}/([^/]+)(?:/(.*))?", _BUCKET_URI_PARTS
        ),
        blob_uri_format(domains),
    ]


def resolve_uri(
    uri: Column,
    uri_formats: Sequence[UriFormat],
    schemeless_formats: Sequence[UriFormat],
) -> Column:
    """Parse a trimmed URI into a ``RESOLVED_URI_FIELDS`` struct using the first matching format.

    ``schemeless_formats`` are tried last and only apply to text without ``://``, so an unsupported
    scheme is never mistaken for an account name.
    """
    is_schemeless = ~uri.contains("://")
    candidates = [(uri_format, uri_format.fits(uri)) for uri_format in uri_formats]
    candidates += [
        (uri_format, is_schemeless & uri_format.fits(uri))
        for uri_format in schemeless_formats
    ]

    resolved = when(
        uri.isNull() | (uri == ""),
        struct_with_schema(RESOLVED_URI_FIELDS, error=lit("empty")),
    )
    for uri_format, is_match in candidates:
        fields = {
            "storage_type": lit(uri_format.storage_type),
            "account_name": lit(uri_format.account_name).cast("string"),
            **{name: uri_format.part(uri, name) for name in uri_format.parts},
        }
        resolved = resolved.when(
            is_match, struct_with_schema(RESOLVED_URI_FIELDS, **fields)
        )
    return resolved.otherwise(
        struct_with_schema(RESOLVED_URI_FIELDS, error=lit("unrecognized"))
    )
