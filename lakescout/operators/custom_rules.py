"""Tag column names with PII types using an organization's custom rules table.

To avoid a cross join of names and rules, each rule has an anchor that any matching name must
contain: the first few characters of a substring rule, or the first token of a token rule. Distinct
names are joined to rules on the anchor, and only those candidate pairs are checked in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat,
    explode,
    get,
    inline,
    lit,
    lower,
    regexp_extract_all,
    substring,
    when,
)

from lakescout.functions.arrays import make_struct
from lakescout.functions.text import name_tokens, trim
from lakescout.operators.columns import explode_names
from lakescout.scale.joins import lookup_join
from lakescout.scale.workspace import materialize

_ANCHOR_CHARS = 3


def _padded_phrase(tokens: Column) -> Column:
    """Join and pad tokens with spaces, so that a substring check matches whole tokens only."""
    return concat(lit(" "), array_join(tokens, " "), lit(" "))


def _short_substrings(text: Column) -> Column:
    def extract_ngrams(length: int) -> Column:
        # A lookahead allows overlapping matches and finds them all in one pass over the text.
        return regexp_extract_all(text, lit(f"(?s)(?=(.{{{length}}}))"), 1)

    return concat(*map(extract_ngrams, range(1, _ANCHOR_CHARS + 1)))


def _index_rules_by_anchor(rules: DataFrame) -> DataFrame:
    is_token = col("match_mode") == "token"
    keyword = lower(trim("keyword"))
    tokens = name_tokens("keyword")
    anchor = when(is_token, get(tokens, 0)).otherwise(
        substring(keyword, 1, _ANCHOR_CHARS)
    )
    return (
        rules.filter(col("match_mode").isin("substring", "token") & (anchor != ""))
        .groupBy(
            "match_mode",
            anchor.alias("anchor"),
            when(is_token, _padded_phrase(tokens)).otherwise(keyword).alias("needle"),
            "pii_type",
        )
        .agg(F.min("rule_id").alias("rule_id"))
    )


def _explode_name_anchors(names: DataFrame) -> DataFrame:
    lowered = col("lowered")
    tokens = col("tokens")
    match_variants = array(
        make_struct(
            match_mode=lit("substring"),
            text=lowered,
            anchors=_short_substrings(lowered),
        ),
        make_struct(
            match_mode=lit("token"), text=_padded_phrase(tokens), anchors=tokens
        ),
    )
    return (
        names.withColumns({"lowered": lower("name"), "tokens": name_tokens("name")})
        .select("name", inline(match_variants))
        .withColumn("anchor", explode(array_distinct("anchors")))
        .drop("anchors")
    )


def tag_with_rules(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per cataloged column and matched PII type, with the lowest ``rule_id``.

    A ``substring`` rule matches anywhere in the lowercased name. A ``token`` rule matches whole
    words only, so ``city`` matches ``homeCity`` but not ``capacity``.
    """
    columns = explode_names(records).filter(col("name") != "")
    candidates = lookup_join(
        _explode_name_anchors(columns.select("name").distinct()),
        _index_rules_by_anchor(rules),
        ["match_mode", "anchor"],
        spread_by=["name"],
    )
    matches = (
        candidates.filter(col("text").contains(col("needle")))
        .groupBy("name", "pii_type")
        .agg(F.min("rule_id").alias("rule_id"))
    )
    tagged = lookup_join(columns, materialize(matches), ["name"], spread_by=["id"])
    return tagged.select("id", "position", "pii_type", "name", "rule_id")
