"""DuckDB SQL equivalents of the ``schema_sets`` queries."""

from lakescout.queries.common_sql import CATALOG_COLUMNS, file_format

FOLDER_SCHEMAS = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY dataset) AS dataset_records
    FROM (SELECT id, {{'account_name': account_name, 'container': container,
                      'folder': regexp_extract(full_path, '(?s)^.*/'),
                      'format': {file_format("file_name")}}} AS dataset
          FROM catalog_records WHERE len(schema_columns) > 0)),
firsts AS (
    SELECT id, name, type FROM {CATALOG_COLUMNS} WHERE name IS NOT NULL
    QUALIFY position = min(position) OVER (PARTITION BY id, name)),
given AS (
    SELECT dataset, dataset_records, name, type, count(*) AS records
    FROM members JOIN firsts USING (id) GROUP BY ALL)
SELECT dataset.account_name, dataset.container, dataset.folder, dataset.format,
       name AS column_name, dataset_records, sum(records)::BIGINT AS records_with_column,
       list_sort(list_distinct(list(type))) AS types,
       first(type ORDER BY records DESC, type) FILTER (type IS NOT NULL) AS main_type,
       count(type) > 1 AS type_conflict
FROM given GROUP BY dataset, name, dataset_records
"""

_NAME_SET_CTES = f"""
records AS (
    SELECT id, list_sort(list(DISTINCT lower(name))) AS names
    FROM {CATALOG_COLUMNS} WHERE name IS NOT NULL GROUP BY id),
sets AS (SELECT min(id) AS set_id, names, len(names) AS size FROM records GROUP BY names),
members AS (SELECT set_id, size, unnest(names) AS name FROM sets),
pairs AS (
    SELECT x.set_id AS a, y.set_id AS b, count(*) AS shared, x.size + y.size - shared AS joint
    FROM members x JOIN members y USING (name) GROUP BY a, b, x.size, y.size)"""

SCHEMA_FAMILIES = f"""
WITH RECURSIVE {_NAME_SET_CTES},
links AS MATERIALIZED (SELECT a, b FROM pairs WHERE joint = shared + 1 AND shared >= 4),
reached(set_id, origin) AS (
    SELECT set_id, set_id FROM sets
    UNION
    SELECT b, origin FROM reached JOIN links ON a = set_id WHERE origin < b),
families AS (SELECT set_id, min(origin) AS family_id FROM reached GROUP BY set_id)
SELECT id, family_id, count(*) OVER family AS family_records,
       count(DISTINCT set_id) OVER family AS family_schemas
FROM records JOIN sets USING (names) JOIN families USING (set_id)
WINDOW family AS (PARTITION BY family_id)
"""

SIMILAR_SCHEMAS = f"""
WITH {_NAME_SET_CTES}
SELECT a AS left_id, b AS right_id, shared::INT AS shared_names, shared / joint AS similarity
FROM pairs WHERE a < b AND shared >= 0.8 * joint
"""

FREQUENT_COLUMN_NAMES = f"""
SELECT lower(name) AS column_name, count(DISTINCT id) AS estimated_records
FROM {CATALOG_COLUMNS} WHERE name IS NOT NULL GROUP BY column_name
HAVING estimated_records >= (
    SELECT 0.01 * count(*) FROM catalog_records WHERE len(schema_columns) > 0)
"""
