"""URL allowlists and blocklists, evaluated with Bloom filter cascades instead of joins.

A rule consists of a host and a path prefix, and its *key* is their concatenation, such as
``example.org/es/``. It matches URLs on that host or a subdomain whose path has that prefix. Each
URL yields a few candidate keys. The cascade is built over the candidate keys of all pages, so
lookups are exact. A second cascade, built over the rule keys, identifies the block rules.

Rules are applied map-side. Pages are never shuffled, so skew (such as one host with a third of all
pages) costs nothing extra, and a list of many millions of rules takes a few bytes per rule. URLs
are evaluated without truncation, and an empty pages table produces no rows.
"""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_size,
    arrow_udf,
    call_function,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    left,
    lit,
    regexp_extract,
    split,
    transform,
    translate,
    when,
    zip_with,
)

from lakescout.functions.arrays import nested_literal, make_struct, array_or_empty
from lakescout.llm.bloom_cascade import (
    MAX_BYTES,
    build_cascade,
    digest,
    digests_to_numpy,
)
from lakescout.llm.documents import expand_struct_once, text_or_empty

RULES_SCHEMA = "verdict string, host string, path string"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"

# Probing up to this many keys per URL is cheaper than building a cascade to prefilter hosts.
_MAX_INLINE_SHAPES = 16


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def parse_host_and_path(url: Column | str) -> Column:
    """Parse a URL into a struct of lowercase ``host`` and ``path``; both empty without ``://``."""
    host, path = (
        regexp_extract(text_or_empty(url), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return make_struct(host=_lower_ascii(host), path=path)


def _probe_keys(
    keys: Column | str, probe_fn: Callable[[np.ndarray], pa.Array]
) -> Column:
    """Map an array of keys to an array of booleans by applying ``probe_fn`` to their digests."""

    @arrow_udf("array<boolean>")
    def probe_digests(digest_lists: pa.Array) -> pa.Array:
        offsets = np.append(0, np.cumsum(pc.list_value_length(digest_lists))).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, probe_fn(digests_to_numpy(digest_lists.flatten()))
        )

    return probe_digests(transform(keys, digest))


def _filter_hosts_with_rules(
    pages: DataFrame, rules: DataFrame, max_bytes: int
) -> DataFrame:
    """Filter each page's ``hosts`` to those with a rule, using a cascade over all pages' hosts."""
    universe_df = pages.select(explode("hosts").alias("key"))
    host_cascade = build_cascade(
        rules.select(col("host").alias("key")), universe_df, max_bytes
    )
    match_flags = _probe_keys(
        "hosts", lambda digests: pa.array(host_cascade.contains(digests))
    )
    matched_hosts = zip_with(
        "hosts", match_flags, lambda host, has_rule: when(has_rule, host)
    )
    # The generator stops Spark from collapsing this lookup into the key lookup, where it cannot run.
    return pages.withColumn("hosts", explode(array(array_compact(matched_hosts))))


def with_candidate_keys(
    pages: DataFrame, rules: DataFrame, max_bytes: int = MAX_BYTES
) -> DataFrame:
    """Add a ``keys`` column of candidates from ``host`` and ``path`` that match a rule's shape.

    A shape is a (host label count, path length) pair. The number of shapes is bounded by the
    maximum label count times the maximum path length, regardless of the number of rules. Above
    ``_MAX_INLINE_SHAPES``, hosts are prefiltered and paths are tried only on hosts with a rule.
    """

    def count_labels(host: Column | str) -> Column:
        return array_size(split(host, r"\."))

    def get_host_suffix(num_labels: Column) -> Column:
        return call_function("substring_index", col("host"), lit("."), -num_labels)

    def build_host_keys(host: Column) -> Column:
        path_lengths = array_or_empty(
            get(
                nested_literal(lengths_by_label_count, "array<array<int>>"),
                count_labels(host),
            )
        )
        return transform(
            path_lengths, lambda length: concat(host, left("path", length))
        )

    shapes = dict(
        rules.groupBy(count_labels("host")).agg(collect_set(F.length("path"))).collect()
    )
    lengths_by_label_count = [
        shapes.get(num_labels) for num_labels in range(max(shapes, default=0) + 1)
    ]
    hosts = array_distinct(
        transform(nested_literal(sorted(shapes), "array<int>"), get_host_suffix)
    )
    pages = pages.withColumn("hosts", hosts)
    if sum(map(len, shapes.values())) > _MAX_INLINE_SHAPES:
        pages = _filter_hosts_with_rules(pages, rules, max_bytes)
    keys = array_distinct(flatten(transform("hosts", build_host_keys)))
    return pages.withColumn("keys", keys).drop("hosts")


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the best matching ``rule`` and ``verdict`` per page.

    ``rules`` must conform to ``RULES_SCHEMA``. The longest matching key takes precedence, and ties
    go to block rules. If no rule matches, ``rule`` is null and the verdict is ``default``. A null
    URL has an empty host and path. A rule without a path applies to its entire host. Rules are
    ignored if they have no host, have a verdict other than ``allow`` or ``block``, or can never
    match a URL. Duplicate pages are preserved.
    """
    # The first slash in a key must mark the end of the host, or the key would match other URLs.
    is_well_formed = col("host").rlike(r"\A[^/]+\z") & text_or_empty("path").rlike(
        r"\A(?:/|\z)"
    )
    valid_rules_df = rules.filter(
        col("verdict").isin("allow", "block") & is_well_formed
    ).select(
        "verdict",
        _lower_ascii(col("host")).alias("host"),
        text_or_empty("path").alias("path"),
    )
    rule_keys_df = valid_rules_df.withColumn("key", concat("host", "path"))
    parsed_df = pages.select("page_id", expand_struct_once(parse_host_and_path("url")))
    candidates_df = with_candidate_keys(parsed_df, valid_rules_df, max_bytes)

    rule_cascade = build_cascade(
        rule_keys_df, candidates_df.select(explode("keys").alias("key")), max_bytes
    )
    block_cascade = build_cascade(
        rule_keys_df.filter(col("verdict") == "block"), rule_keys_df, max_bytes
    )

    def lookup_block_flags(digests: np.ndarray) -> pa.Array:
        """Return whether each key's rule is a block rule, or null if the key has no rule."""
        return pa.array(
            block_cascade.contains(digests), mask=~rule_cascade.contains(digests)
        )

    def rank_match(key: Column, is_block: Column) -> Column:
        return when(
            is_block.isNotNull(),
            make_struct(size=F.length(key), block=is_block, key=key),
        )

    probed_df = candidates_df.withColumn(
        "blocks", _probe_keys("keys", lookup_block_flags)
    )
    ranked_matches = zip_with("keys", "blocks", rank_match)
    best_match = col("winner")
    verdict = (
        when(best_match.isNull(), default)
        .when(best_match["block"], "block")
        .otherwise("allow")
    )
    return probed_df.withColumn("winner", array_max(ranked_matches)).select(
        "page_id",
        "host",
        "path",
        best_match["key"].alias("rule"),
        verdict.alias("verdict"),
    )
