"""Naive Python reference implementations for testing operator logic that SQL cannot express."""

from __future__ import annotations

import json
import re
import string
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq

from lakescout.queries.common_sql import PII_KEYWORDS
from lakescout.schemas import LOCATION
from tests.comparison import read_table_rows

_WHITESPACE_CHARS = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)


def trim(text: str) -> str:
    return text.strip(_WHITESPACE_CHARS)


def list_lake_files(data_dir: str) -> list[dict]:
    rows = read_table_rows(data_dir, "lake_objects")
    return [
        row
        for row in rows
        if not row["is_directory"] and not row["full_path"].endswith("/")
    ]


def location(row: dict) -> dict:
    return {name: row[name] for name in LOCATION}


def format_from_name(name: str) -> str:
    _, dot, suffix = name.rpartition(".")
    return suffix.lower() if dot else "unknown"


def format_from_path(path: str) -> str:
    return format_from_name(path.split("/")[-1])


def name_types(name: str | None) -> list[str]:
    return sorted(
        k
        for k, pattern in PII_KEYWORDS.items()
        if re.search(pattern, (name or "").lower())
    )


def classification(names: list[str]) -> str:
    pii_types = {pii_type for name in names for pii_type in name_types(name)}
    return (
        "Confidential"
        if pii_types - {"Address"}
        else "Restricted" if pii_types else "Internal"
    )


def _is_castable(target_type: type, text: str) -> bool:
    try:
        target_type(text)
    except ValueError:
        return False
    return text.isascii() and text.isprintable() and " " not in text


def infer_value_types(text: str) -> set[str]:
    parts = text.replace("/", "-").split("-")
    matches_type = {
        "int64": _is_castable(int, text),
        "double": _is_castable(float, text),
        "bool": text.lower() in {"true", "false", "yes", "no", "1", "0"},
        "date": len(parts) == 3
        and "+" not in text
        and all(_is_castable(int, p) for p in parts),
    }
    return {data_type for data_type in matches_type if matches_type[data_type]}


def _infer_common_type(values: list[str]) -> str:
    candidate_types = [infer_value_types(value) for value in values if value]
    common_types = set.intersection(*candidate_types) if candidate_types else set()
    return next(
        (t for t in ("int64", "double", "bool", "date") if t in common_types), "string"
    )


def csv_fields(line: str) -> list[str]:
    fields, state = [""], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        else:
            fields[-1] += character
            is_escaped_quote = state == "closed" and character == '"'
            state = "quoted" if state == "quoted" or is_escaped_quote else "bare"
    return list(map(trim, fields))


def _make_column(name: str, data_type: str, nullable: bool, samples: list) -> dict:
    return {"name": name, "type": data_type, "nullable": nullable, "samples": samples}


def csv_profile(content: bytes) -> dict:
    lines = filter(trim, content[:2048].decode(errors="ignore").split("\n"))
    header, *rows = list(map(csv_fields, lines))[:3] or [[]]
    columns = []
    for index, name in enumerate(header):
        values = [row[index] for row in rows if index < len(row)]
        columns.append(
            _make_column(
                name or f"column_{index + 1}", _infer_common_type(values), True, values
            )
        )
    return {"columns": columns, "sample_rows_count": len(rows) if header else None}


def _infer_json_type(value: object) -> str:
    match value:
        case [first, *_]:
            return f"array<{_infer_json_type(first)}>"
        case None:
            return "null"
    type_names = {
        "list": "array",
        "dict": "object",
        "str": "string",
        "float": "double",
        "int": "int64",
    }
    return type_names.get(type(value).__name__, "bool")


def json_profile(content: bytes) -> dict:
    text = content[:2048].decode(errors="ignore")
    try:
        document = json.loads(text)
    except ValueError:
        return {"columns": [], "error": "Invalid JSON" if trim(text) else None}

    def infer_columns(*items: object) -> list[dict]:
        def get_samples(key: str) -> list:
            values = (item.get(key) for item in items if isinstance(item, dict))
            return [value for value in values if value is not None]

        return [
            _make_column(k, _infer_json_type(v), v is None, get_samples(k))
            for k, v in items[0].items()
        ]

    match document:
        case dict():
            return {"columns": infer_columns(document), "structure": "object"}
        case [dict(), *_]:
            columns = infer_columns(*document[:2])
        case [first, *_]:
            columns = [
                _make_column("value", _infer_json_type(first), False, document[:2])
            ]
        case _:
            columns = []
    num_items = len(document) if isinstance(document, list) else None
    return {"columns": columns, "structure": "array", "num_items": num_items}


def parquet_profile(content: bytes) -> dict:
    try:
        footer = pq.read_metadata(pa.BufferReader(content))
        schema = footer.schema.to_arrow_schema()
    except (pa.ArrowException, OSError):
        return {"columns": [], "error": "Invalid Parquet" if content else None}
    row_groups = footer.to_dict()["row_groups"]
    return {
        "columns": [
            _make_column(field.name, str(field.type), field.nullable, [])
            for field in schema
        ],
        "num_rows": footer.num_rows,
        "row_groups": len(row_groups),
        "compression": (
            row_groups[0]["columns"][0]["compression"] if row_groups else None
        ),
    }


def profile(file: dict) -> dict:
    if file["content"] is None:
        return {"columns": [], "error": "Unreadable"}
    profilers = {"csv": csv_profile, "json": json_profile, "parquet": parquet_profile}
    profiler = profilers.get(format_from_path(file["full_path"]))
    return profiler(file["content"]) if profiler else {"columns": []}


_ENTITY_REGEXES = {
    "Email": r"[A-Za-z0-9._%+-]+@([A-Za-z0-9-]+\.)+[A-Za-z]{2,}",
    "PhoneNumber": r"\+9 \(999\) 999-9999|999-999-9999".replace("9", "[0-9]"),
    "SSN": "999-99-9999".replace("9", "[0-9]"),
    "CreditCardNumber": "[ -]?".join(["[0-9]{4}"] * 4),
    "IPAddress": r"\.".join(["[0-9]{1,3}"] * 4),
}
_ENTITY_PATTERNS = {
    k: re.compile(f"(?:{v})(?![A-Za-z0-9])") for k, v in _ENTITY_REGEXES.items()
}


def _is_valid_entity(category: str, text: str) -> bool:
    if category == "IPAddress":
        return max(map(int, text.split("."))) <= 255
    if category == "CreditCardNumber":
        digits = [int(digit) for digit in text if digit.isdigit()]
        return (
            sum(digits[1::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[::2])
        ) % 10 == 0
    return True


def entities(text: str | None) -> Iterator[tuple[int, str, str]]:
    """Yield each entity's offset, category and text by trying every pattern at every offset."""
    offset = 0
    while text and offset < len(text):
        matches = (
            (p.match(text, offset), category)
            for category, p in _ENTITY_PATTERNS.items()
        )
        at_boundary = (
            offset == 0 or text[offset - 1] not in string.ascii_letters + string.digits
        )
        ends = (
            [(match.end(), category) for match, category in matches if match]
            if at_boundary
            else []
        )
        end, category = max(ends, default=(offset + 1, None))
        if category and _is_valid_entity(category, text[offset:end]):
            yield offset, category, text[offset:end]
        offset = end
