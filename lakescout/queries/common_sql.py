"""DuckDB SQL fragments shared by the reference queries.

Each rule is reimplemented here without importing from the operators, so that a bug in either
implementation shows up as a mismatch.
"""

from __future__ import annotations

LOCATION = "account_name, container, full_path"
FILE_KEY = f"storage_type, {LOCATION}"

FILES = "(SELECT * FROM lake_objects WHERE NOT is_directory AND NOT ends_with(full_path, '/'))"

# Keywords for each PII type, as a regex alternation.
PII_KEYWORDS = {
    "Email": "mail",
    "PhoneNumber": "phone|mobile|cell",
    "SSN": "ssn|social",
    "CreditCardNumber": "credit_card|creditcard|card_number|cardnumber|cc",
    "PassportNumber": "passport",
    "DriverLicense": "driver|license|dl",
    "BankAccount": "bank_account|account_number|accountnumber",
    "Address": "address|street|city|zip|postal",
}

RECIPIENTS = "['lead@gov.example', 'audit@gov.example']"


def trim(text: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({text}, '^{whitespace}|{whitespace}$', '', 'g')"


def file_format(file_name: str) -> str:
    """Return SQL that derives the file format from a file name's extension."""
    return f"if(contains({file_name}, '.'), lower(split_part({file_name}, '.', -1)), 'unknown')"


def name_pii_types(column_name: str) -> str:
    """Return SQL for the sorted PII types whose keywords match a column name."""
    match_exprs = (
        f"if(regexp_matches(lower({column_name}), '{pattern}'), '{pii_type}', NULL)"
        for pii_type, pattern in PII_KEYWORDS.items()
    )
    return f"list_sort(list_distinct([{', '.join(match_exprs)}]))"


def schema_pii_types(columns: str) -> str:
    """Return SQL for the sorted, distinct PII types in a column list."""
    per_column = (
        f"[{name_pii_types('entry.name')} FOR entry IN coalesce({columns}, [])]"
    )
    return f"list_sort(list_distinct(flatten({per_column})))"


def classification(pii_types: str) -> str:
    """Return SQL that maps a sorted list of PII types to a data classification."""
    return f"""CASE array_to_string({pii_types}, ',')
        WHEN 'Address' THEN 'Restricted' WHEN '' THEN 'Internal' ELSE 'Confidential' END"""


def column_names(columns: str) -> str:
    """Return SQL that extracts the names from a column list."""
    return f"[entry.name FOR entry IN coalesce({columns}, [])]"


def change(before: str, after: str) -> str:
    """Return SQL for the change type between two ``FILE_STATE`` values."""
    return f"""CASE WHEN {before} IS NULL THEN 'new'
        WHEN {before}.columns IS DISTINCT FROM {after}.columns THEN 'schema_changed'
        WHEN {before} IS DISTINCT FROM {after} THEN 'content_changed' ELSE 'unchanged' END"""


FILE_STATE = """{'columns': coalesce(schema_columns, []), 'etag': coalesce(trim(etag, '"'), ''),
    'size': size_bytes, 'modified': last_modified}"""

# The first of a row's account, container and folder that contains an environment keyword, if any.
ENVIRONMENT_HINT = """list_filter(
    [{'clue': 'account', 'text': lower(account_name)},
     {'clue': 'container', 'text': lower(container)},
     {'clue': 'folder', 'text': lower(folder_path)}],
    lambda place: regexp_matches(place.text, 'prod|dev|test'))[1]"""

INFERRED_ENV_TYPE = (
    f"if(({ENVIRONMENT_HINT}).text NOT LIKE '%prod%', 'development', 'production')"
)

CLASSIFIED_RECORDS = f"""(
    SELECT *, {classification(schema_pii_types("schema_columns"))} AS classification
    FROM catalog_records)"""

FIRST_RECORDS = f"""(
    SELECT *, {FILE_STATE} AS state, count(*) OVER (PARTITION BY {FILE_KEY}) AS match_count
    FROM catalog_records
    QUALIFY row_number() OVER (PARTITION BY {FILE_KEY} ORDER BY id) = 1)"""

RESULTS = f"(SELECT DISTINCT ON (result_id) *, {FILE_STATE} AS state FROM scan_results)"

SUCCESSFUL_RESULTS = f"(SELECT * FROM {RESULTS} WHERE error IS NULL)"

LATEST_RESULTS = f"""(
    SELECT * FROM {SUCCESSFUL_RESULTS}
    QUALIFY row_number() OVER (
        PARTITION BY {FILE_KEY} ORDER BY observed_at DESC, result_id DESC) = 1)"""

VALID_DECISIONS = f"""(
    SELECT DISTINCT ON (decision_id) * REPLACE (
        coalesce(nullif(role, ''), 'data_governor') AS role,
        if(action = 'rejected', reason, NULL) AS reason)
    FROM review_decisions
    WHERE action IN ('approved', 'rejected') AND {trim("actor")} <> ''
      AND record_id IN (SELECT id FROM catalog_records))"""

LATEST_DECISIONS = f"""(
    SELECT *, count(*) OVER record AS decisions, bool_or(action = 'rejected') OVER record AS hides
    FROM {VALID_DECISIONS}
    WINDOW record AS (PARTITION BY record_id)
    QUALIFY row_number() OVER (record ORDER BY decided_at DESC, decision_id DESC) = 1)"""

CATALOG_COLUMNS = """(
    SELECT * EXCLUDE (entry), entry.name, entry.type, entry.nullable
    FROM (SELECT *, generate_subscripts(schema_columns, 1)::INT AS position,
                 unnest(schema_columns) AS entry
          FROM catalog_records))"""
