"""Column expressions for parsing and filtering object paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    get,
    left,
    length,
    lit,
    lower,
    size,
    substring_index,
    when,
)


def is_file() -> Column:
    """Return true for listing rows that are neither directories nor folder placeholders."""
    return ~col("is_directory").eqNullSafe(True) & ~col("full_path").endswith("/")


def base_name(path: Column | str) -> Column:
    """Return the part of the path after the last slash."""
    return substring_index(path, "/", -1)


def parent_folder(path: Column) -> Column:
    """Return the path up to and including its last slash; empty at the root."""
    return left(path, length(path) - length(base_name(path)))


def is_within(path: Column, folder: Column) -> Column:
    """Return whether a path is under a folder, matching whole segments. The root is ``''``."""
    return (folder == "") | path.startswith(concat(folder, lit("/")))


def extension(name: Column) -> Column:
    """Return the file extension with its leading dot and original case; empty if there is none."""
    suffix = concat(lit("."), substring_index(name, ".", -1))
    return when(name.contains("."), suffix).otherwise("")


def file_format(name: Column) -> Column:
    """Return the lowercased extension without its dot, or ``unknown`` if the name has no dot."""
    suffix = lower(substring_index(name, ".", -1))
    return when(name.contains("."), suffix).otherwise("unknown")


def path_format(path: Column | str = "full_path") -> Column:
    """Return the file format for a path, ignoring dots in folder names."""
    return file_format(base_name(path))


def is_safe_path(path: Column) -> Column:
    """Return false if a segment is empty, ``.`` or ``..``, which could resolve to another file."""
    return ~path.rlike(r"(?:\A|/)\.{0,2}(?:/|\z)")


def matching_suffix(path: Column, suffixes: Column) -> Column:
    """Return the first of ``suffixes`` that the path ends with (case-insensitive), or null."""
    return get(
        F.filter(suffixes, lambda suffix: lower(path).endswith(lower(suffix))), 0
    )


def is_allowed(path: Column, suffixes: Column) -> Column:
    """Return whether the path matches a suffix allowlist. An empty list allows every path."""
    return (size(suffixes) == 0) | matching_suffix(path, suffixes).isNotNull()
