"""DuckDB SQL equivalents of the ``personal_data`` queries that can be expressed in SQL."""

from lakescout.queries.common_sql import (
    CATALOG_COLUMNS,
    CLASSIFIED_RECORDS,
    PII_KEYWORDS,
    name_pii_types,
    schema_pii_types,
    trim,
)

TAG_PII_COLUMNS = f"""
SELECT id, position, name, len(pii_types) > 0 AS pii_detected, pii_types
FROM (SELECT *, {name_pii_types("name")} AS pii_types FROM {CATALOG_COLUMNS})
"""

PII_SUMMARY = f"""
WITH tagged AS (
    SELECT *, [{{'column_name': c.name, 'pii_types': {name_pii_types("c.name")}}}
               FOR c IN coalesce(schema_columns, [])] AS columns,
           [c FOR c IN columns IF len(c.pii_types) > 0] AS columns_with_pii
    FROM {CLASSIFIED_RECORDS})
SELECT id, len(columns)::INT AS total_columns, len(columns_with_pii)::INT AS pii_columns_count,
       {schema_pii_types("schema_columns")} AS pii_types_found, columns_with_pii, classification
FROM tagged
"""


def _words(text: str) -> str:
    camel_case_split = rf"regexp_replace({text}, '([a-z])([A-Z])', '\1 \2', 'g')"
    tokens = rf"array_to_string(regexp_extract_all({camel_case_split}, '[\p{{L}}\p{{N}}]+'), '|')"
    return f"'|' || nullif(lower({tokens}), '') || '|'"


TAG_PII_CUSTOM_RULES = f"""
WITH names AS (SELECT DISTINCT name, {_words("name")} AS words FROM {CATALOG_COLUMNS}),
rules AS (
    SELECT *, nullif(lower({trim("keyword")}), '') AS needle, {_words("keyword")} AS phrase
    FROM pii_rules),
matches AS (
    SELECT name, pii_type, min(rule_id) AS rule_id
    FROM names JOIN rules ON CASE match_mode WHEN 'substring' THEN contains(lower(name), needle)
                                             WHEN 'token' THEN contains(words, phrase) END
    GROUP BY ALL)
SELECT id, position, pii_type, name, rule_id FROM {CATALOG_COLUMNS} JOIN matches USING (name)
"""

PII_RULE_QUALITY = f"""
WITH judged AS (
    SELECT pii_type AS verdict, {name_pii_types("column_name")} AS tags FROM column_labels
    QUALIFY row_number() OVER (
        PARTITION BY record_id, column_name ORDER BY labeled_at DESC, label_id DESC) = 1)
SELECT pii_type,
       count(*) FILTER (pii_type IN tags AND verdict = pii_type) AS true_positives,
       count(*) FILTER (pii_type IN tags AND verdict <> pii_type) AS false_positives,
       count(*) FILTER (pii_type NOT IN tags AND verdict = pii_type) AS false_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS "precision",
       true_positives / nullif(true_positives + false_negatives, 0) AS recall
FROM (SELECT unnest({list(PII_KEYWORDS)}) AS pii_type)
LEFT JOIN judged ON pii_type IN tags OR verdict = pii_type
GROUP BY pii_type
"""
