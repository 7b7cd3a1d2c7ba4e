"""Filter, search and paginate the catalog, for a single request or a DataFrame of requests.

Matching is case- and accent-insensitive. In search text, ``%`` matches any sequence of characters,
``_`` matches a single character, and a backslash escapes the next character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    least,
    lit,
    row_number,
    substring,
    when,
)

from lakescout.functions.text import fold, is_blank, trim
from lakescout.functions.wildcards import matches_search, compile_search
from lakescout.operators.anchors import ANCHOR_COLUMN, explode_by_anchors, with_anchors
from lakescout.scale.joins import build_key_filter, lookup_join
from lakescout.scale.sizing import get_shuffle_partitions
from lakescout.scale.slices import assign_global_slices
from lakescout.scale.workspace import materialize

DEFAULT_PAGE_SIZE = 50
MAX_PAGE_SIZE = 100

# Filterable columns, mapped to the length at which a request's value is truncated.
FILTER_CHARS = {"status": 50, "environment": 50, "data_source_type": 100}
SEARCH_CHARS = 500

# Up to this many search texts, testing each against every record is cheaper than an automaton.
FEW_TEXTS = 64

_PAGE_ORDER = ["discovered_at", "id"]

_SLICES_PER_PARTITION = 16

# Wildcard join key for an unset filter. Actual values are prefixed with ``=`` to avoid collisions.
_ANY = "*"


def is_listed(include_hidden: bool = False) -> Column:
    """Return whether a record is shown to users. A null flag does not count as true."""
    return col("is_active") if include_hidden else col("is_visible") & col("is_active")


def _normalize_parameter(raw: Column, max_chars: int) -> Column:
    """Normalize a request parameter for comparison, returning null if it is blank."""
    return when(~is_blank(raw), fold(substring(trim(raw), 1, max_chars)))


def _matches_name_or_path(search: Column, name: Column, path: Column) -> Column:
    return matches_search(path, search) | matches_search(name, search)


def filter_catalog(
    catalog: DataFrame,
    status: str | None = None,
    environment: str | None = None,
    data_source_type: str | None = None,
    search_text: str | None = None,
    include_hidden: bool = False,
) -> DataFrame:
    """Return the listed records that match a single request's filters, ignoring blank filters."""
    records = catalog.filter(is_listed(include_hidden))
    for name, value in zip(FILTER_CHARS, (status, environment, data_source_type)):
        if value is not None:
            filter_value = _normalize_parameter(lit(value), FILTER_CHARS[name])
            records = records.filter(
                filter_value.isNull() | (fold(col(name)) == filter_value)
            )
    if search_text is not None:
        compiled_search = compile_search(
            _normalize_parameter(lit(search_text), SEARCH_CHARS)
        )
        # Use a scalar subquery so the search is compiled once rather than once per record.
        search = catalog.sparkSession.range(1).select(compiled_search).scalar()
        records = records.filter(
            _matches_name_or_path(
                search, fold(col("file_name")), fold(col("full_path"))
            )
        )
    return records


def _normalize_page_size(size: int) -> int:
    return min(size, MAX_PAGE_SIZE) if size >= 1 else DEFAULT_PAGE_SIZE


def page_catalog(
    records: DataFrame, page: int = 0, size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return one zero-indexed page of records, newest first, normalizing an out-of-range size.

    This runs a top-k that includes all earlier pages. For deep pagination, use ``serve_searches``.
    """
    if page < 0:
        raise ValueError(f"Pages count from 0, so there is no page {page}.")
    size = _normalize_page_size(size)
    return records.orderBy(*map(desc, _PAGE_ORDER)).offset(page * size).limit(size)


def _pagination_columns() -> list[Column]:
    """Return ``page``, ``page_size`` and ``total``, followed by the columns derived from them."""
    page = col("page")
    size = col("page_size")
    total = col("total")
    total_pages = ceil(total / size)
    flags = [(page < total_pages - 1).alias("has_next"), (page > 0).alias("has_prev")]
    return [page, size, total, total_pages.alias("total_pages"), *flags]


def page_summary(
    records: DataFrame, page: int = 0, size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return one row with the record count, page count and the page's next/previous flags."""
    page_columns = {"page": lit(page), "page_size": lit(_normalize_page_size(size))}
    return (
        records.agg(F.count("*").alias("total"))
        .withColumns(page_columns)
        .select(*_pagination_columns())
    )


def lookup_by_id(catalog: DataFrame, ids: DataFrame) -> DataFrame:
    """Return a ``found`` flag and the record for each distinct ``id``, including hidden records."""
    records = catalog.withColumn("found", lit(True))
    joined = ids.select("id").distinct().join(records, "id", "left")
    is_found = col("found").isNotNull()
    return joined.select("id", is_found.alias("found"), *catalog.drop("id").columns)


def _parse_integer(name: str, default: int) -> Column:
    text = trim(name)
    number = when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))
    return when(col(name).isNull(), default).otherwise(number)


def validate_requests(searches: DataFrame) -> DataFrame:
    """Parse ``page`` and ``page_size`` as integers; invalid requests get nulls and an ``error``."""
    page = col("page")
    size = col("page_size")
    error = col("error")
    parsed_columns = {
        "page": _parse_integer("page", 0),
        "page_size": _parse_integer("page_size", DEFAULT_PAGE_SIZE),
    }
    error_code = when(page.isNull() | (page < 0), "invalid_page").when(
        size.isNull(), "invalid_size"
    )
    normalized_size = when(size < 1, DEFAULT_PAGE_SIZE).otherwise(
        least(size, lit(MAX_PAGE_SIZE))
    )
    valid_columns = {"page": page, "page_size": normalized_size.cast("int")}
    return (
        searches.withColumns(parsed_columns)
        .withColumn("error", error_code)
        .withColumns(
            {name: when(error.isNull(), value) for name, value in valid_columns.items()}
        )
    )


def get_rejected_requests(searches: DataFrame) -> DataFrame:
    """Return the requests that fail validation, each with its ``error``."""
    validated = validate_requests(searches)
    return validated.filter(col("error").isNotNull()).select("search_id", "error")


def _prepare_requests(searches: DataFrame) -> DataFrame:
    """Convert each request's filters to join keys and compile its search text."""

    def build_join_key(name: str) -> Column:
        value_key = concat(
            lit("="), _normalize_parameter(col(name), FILTER_CHARS[name])
        )
        return coalesce(value_key, lit(_ANY))

    match_columns = {f"_{name}": build_join_key(name) for name in FILTER_CHARS}
    match_columns["_search"] = compile_search(
        _normalize_parameter(col("search_text"), SEARCH_CHARS)
    )
    requests = materialize(
        searches.withColumns(match_columns).drop(*FILTER_CHARS, "search_text")
    )
    if requests.filter(col("_search.literal") != "").count() <= FEW_TEXTS:
        return requests
    return materialize(with_anchors(requests, "_search"))


def _match_requests(
    requests: DataFrame, records: DataFrame, *extra_keys: str
) -> DataFrame:
    """Join records to the prepared requests that they match.

    For each filter, a record is exploded into its own value and the wildcard key, so filtering
    becomes an equi-join. Search anchors are also a join key when there are enough search texts to
    use them. The exact search predicate is evaluated only on the resulting candidate pairs.
    """
    join_keys = {f"_{name}": concat(lit("="), fold(col(name))) for name in FILTER_CHARS}
    text_columns = {"_name": fold(col("file_name")), "_path": fold(col("full_path"))}
    keyed_records = records.withColumns(join_keys | text_columns)
    if ANCHOR_COLUMN in requests.columns:
        keyed_records = explode_by_anchors(
            keyed_records, concat_ws("\n", *text_columns), requests
        )
        extra_keys += (ANCHOR_COLUMN,)
    for key in join_keys:
        keyed_records = keyed_records.withColumn(key, explode(array(lit(_ANY), key)))
    candidates = lookup_join(
        keyed_records, requests, [*join_keys, *extra_keys], spread_by=["id"]
    )
    return candidates.filter(
        _matches_name_or_path(col("_search"), col("_name"), col("_path"))
    )


def search_catalog(searches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return all listed records that match each request, without pagination."""
    matches = _match_requests(
        _prepare_requests(searches.drop("page", "page_size")),
        catalog.filter(is_listed()),
    )
    return matches.select("search_id", *catalog.columns)


def page_info(searches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each request's total, page count and next/previous flags, or its validation error."""
    counts = search_catalog(searches, catalog).groupBy("search_id").count()
    total = when(col("error").isNull(), coalesce("count", lit(0)))
    joined = validate_requests(searches).join(counts, "search_id", "left")
    return joined.withColumn("total", total).select(
        "search_id", *_pagination_columns(), "error"
    )


def serve_searches(searches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each valid request's page, newest first; see also ``get_rejected_requests``.

    The first pass only counts matches per slice of the catalog's sort order. The second re-matches
    and sorts just the slices that overlap a page, so a deep page costs no more than the first.
    """
    size = col("page_size")
    count = col("count")
    slice_offset = col("before")
    requests = _prepare_requests(
        validate_requests(searches).filter(col("error").isNull())
    )
    records = catalog.filter(is_listed())
    num_slices = get_shuffle_partitions(catalog.sparkSession) * _SLICES_PER_PARTITION
    records = records.withColumn(
        "slice", assign_global_slices(records, _PAGE_ORDER, num_slices)
    )

    # Cap the page number to avoid overflow; pages at or beyond the cap are empty anyway.
    page_offset = least("page", lit(2**62 // MAX_PAGE_SIZE)) * size
    newer_count = (
        F.sum(count).over(Window.partitionBy("search_id").orderBy(desc("slice")))
        - count
    )
    slice_counts = (
        _match_requests(requests, records).groupBy("search_id", "slice").count()
    )
    # ``before`` is the offset of a slice's first match relative to the start of the page.
    page_slices = materialize(
        slice_counts.join(requests, "search_id")
        .withColumn("before", newer_count - page_offset)
        .filter((slice_offset < size) & (slice_offset + count > 0))
    )

    slice_window = Window.partitionBy("search_id", "slice").orderBy(
        *map(desc, _PAGE_ORDER)
    )
    return (
        _match_requests(
            page_slices,
            records.transform(build_key_filter(page_slices, ["slice"])),
            "slice",
        )
        .withColumn("position", slice_offset + row_number().over(slice_window))
        .filter(col("position").between(1, size))
        .select("search_id", col("position").cast("int"), *catalog.columns)
    )
