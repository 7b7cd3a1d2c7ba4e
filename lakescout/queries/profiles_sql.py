"""DuckDB SQL equivalents of the ``profiles`` queries that can be expressed in SQL."""

from lakescout.queries.common_sql import trim

_DIGITS_PATTERN = r"\d+(_\d+)*"
_DECIMAL_PATTERN = rf"({_DIGITS_PATTERN}\.?|({_DIGITS_PATTERN})?\.{_DIGITS_PATTERN})(e[+-]?{_DIGITS_PATTERN})?"

INFER_COLUMN_TYPES = f"""
WITH cells AS (
    SELECT DISTINCT record_id, column_name, row_no, nullif(lower({trim("cell")}), '') AS v
    FROM cell_samples)
SELECT record_id, column_name, count(v) AS value_count,
       count(*) FILTER (regexp_full_match(v, '[+-]?{_DIGITS_PATTERN}')) AS int_votes,
       count(*) FILTER (regexp_full_match(v, '[+-]?(nan|inf|infinity|{_DECIMAL_PATTERN})')) AS double_votes,
       count(*) FILTER (v IN ('true', 'false', 'yes', 'no', '1', '0')) AS bool_votes,
       count(*) FILTER (regexp_full_match(v, '{_DIGITS_PATTERN}([-/]{_DIGITS_PATTERN}){{2}}')) AS date_votes,
       CASE WHEN value_count = 0 THEN 'string'
            WHEN int_votes >= 0.8 * value_count THEN 'int64'
            WHEN double_votes >= 0.8 * value_count THEN 'double'
            WHEN bool_votes >= 0.8 * value_count THEN 'bool'
            WHEN date_votes >= 0.8 * value_count THEN 'date' ELSE 'string' END AS type
FROM cells GROUP BY record_id, column_name
"""
