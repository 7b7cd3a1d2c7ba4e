"""Infer a file's environment (production or development) from its account, container and folder."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, lower, when

from lakescout.functions.arrays import make_struct
from lakescout.functions.reuse import built_once

# Columns to check, in order of precedence, keyed by the label reported in ``decided_by``.
_SOURCE_COLUMNS = {
    "account": "account_name",
    "container": "container",
    "folder": "folder_path",
}

# Substrings that indicate an environment type, in order of precedence.
_ENVIRONMENT_KEYWORDS = {
    "prod": "production",
    "dev": "development",
    "test": "development",
}

_DEFAULT_ENVIRONMENT = "production"


@built_once
def environment_verdict() -> Column:
    """Return a struct of the row's ``env_type`` and its source, ``decided_by``.

    A configured value takes precedence. Otherwise the first column containing a keyword is used.
    """
    configured = col("env_type")
    result = when(
        configured != "", make_struct(env_type=configured, decided_by=lit("configured"))
    )
    for source, column in _SOURCE_COLUMNS.items():
        lowered = lower(column)
        for keyword, env_type in _ENVIRONMENT_KEYWORDS.items():
            inferred = make_struct(env_type=lit(env_type), decided_by=lit(source))
            result = result.when(lowered.contains(keyword), inferred)
    return result.otherwise(
        make_struct(env_type=lit(_DEFAULT_ENVIRONMENT), decided_by=lit("default"))
    )
