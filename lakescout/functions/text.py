"""Column expressions for trimming, normalizing, decoding and formatting text."""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    concat,
    decode,
    encode,
    is_valid_utf8,
    length,
    lit,
    lower,
    ltrim,
    octet_length,
    regexp_replace,
    replace,
    rtrim,
    shiftright,
    split,
    translate,
    when,
)

# The characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Matches well-formed multibyte UTF-8 sequences (RFC 3629) in bytes decoded as Latin-1.
_UTF8_MULTIBYTE_PATTERN = (
    r"[\xC2-\xDF][\x80-\xBF]"
    r"|(?:\xE0[\xA0-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]|\xED[\x80-\x9F])[\x80-\xBF]"
    r"|(?:\xF0[\x90-\xBF]|[\xF1-\xF3][\x80-\xBF]|\xF4[\x80-\x8F])[\x80-\xBF]{2}"
)

# Characters to escape in HTML. The ampersand comes first to avoid double-escaping the others.
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"}

# Size units in increasing powers of 1,024.
_SIZE_UNITS = ("Bytes", "KB", "MB", "GB", "TB")

_TOKEN_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+|(?<=[a-z])(?=[A-Z])"


def trim(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` only strips spaces."""
    return btrim(text, lit(WHITESPACE))


def is_blank(text: Column | str) -> Column:
    """Return true for null, empty or whitespace-only text."""
    return coalesce(ltrim(text, lit(WHITESPACE)) == "", lit(True))


def null_if_empty(text: Column) -> Column:
    """Return the text, or null if it is empty."""
    return when(text != "", text)


def default_if_empty(text: Column, default: str) -> Column:
    """Return the text, or ``default`` if it is null or empty."""
    return when(text != "", text).otherwise(default)


def unquote(text: Column | str) -> Column:
    """Strip leading and trailing double quotes, such as those object stores put around ETags."""
    return btrim(text, lit('"'))


def name_tokens(name: Column | str) -> Column:
    """Split a name into lowercase tokens: ``homeCity_2`` gives ``home``, ``city`` and ``2``."""
    spaced = lower(regexp_replace(name, _TOKEN_SEPARATOR_PATTERN, " "))
    return array_remove(split(spaced, " "), "")


def text_shape(text: Column) -> Column:
    """Mask each digit as ``9``, uppercase runs as ``A`` and runs of other letters as ``a``."""
    upper_masked = regexp_replace(text, r"\p{Lu}+", "A")
    return regexp_replace(
        regexp_replace(upper_masked, r"[\p{L}&&[^A]]+", "a"), r"\p{N}", "9"
    )


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, dropping those that are not part of a well-formed sequence."""
    text = data.cast("string")
    cleaned = regexp_replace(
        decode(data, "ISO-8859-1"), rf"({_UTF8_MULTIBYTE_PATTERN})|[\x80-\xFF]", "$1"
    )
    repaired = encode(cleaned, "ISO-8859-1").cast("string")
    return when(is_valid_utf8(text), text).otherwise(repaired)


@functools.cache
def _build_accent_folding_map() -> dict[str, str]:
    """Map precomposed lowercase letters to their base letters using NFD decomposition."""
    folding_map = {"ς": "σ"}
    for letter in map(chr, range(0x80, 0x3100)):
        base, *marks = unicodedata.normalize("NFD", letter)
        if marks and letter.isalpha() and letter == letter.lower():
            folding_map[letter] = base
    return folding_map


def fold(text: Column) -> Column:
    """Fold case and accents, so ``É`` becomes ``e``. ASCII text is only lowercased."""
    folding_map = _build_accent_folding_map()
    lowered = lower(text)
    unaccented = translate(lowered, "".join(folding_map), "".join(folding_map.values()))
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lowered).otherwise(regexp_replace(unaccented, r"\p{M}", ""))


def escape_html(text: Column) -> Column:
    """Escape text for use in an HTML element or a double-quoted attribute."""
    for character, entity in _HTML_ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def size_text(size_bytes: Column) -> Column:
    """Format a byte count like ``1.5 KB``, rounded half up to at most two decimals."""
    text = when(size_bytes.isNull() | (size_bytes < 1), f"0 {_SIZE_UNITS[0]}")
    for power, unit in reversed(list(enumerate(_SIZE_UNITS))):
        # Integer arithmetic keeps the rounding exact at any size.
        bits, scale = 10 * power, 1024**power
        fraction = shiftright(size_bytes % scale * 100 + scale // 2, bits)
        hundredths = shiftright(size_bytes, bits) * 100 + fraction
        number = (hundredths.cast("decimal(12,0)") / 100).cast("string")
        trimmed = rtrim(rtrim(number, lit("0")), lit("."))
        text = text.when(size_bytes >= scale, concat(trimmed, lit(f" {unit}")))
    return text
