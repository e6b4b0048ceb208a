"""Text normalization and tokenization."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    replace,
    translate,
)

# Every code point with the Unicode property White_Space.
_WHITE_SPACE_CODES = (
    *range(0x0009, 0x000E),
    0x0020,
    0x0085,
    0x00A0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))
# Whitespace plus the four ASCII separators, matching the characters Python's str.strip removes.
WHITE_SPACE_AND_SEPARATORS = WHITE_SPACE + "\x1c\x1d\x1e\x1f"

TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def empty_to_null(text: Column | str) -> Column:
    """Replace the empty string with null."""
    return nullif(text, lit(""))


def strip(text: Column | str, characters: str = WHITE_SPACE) -> Column:
    """Trim leading and trailing ``characters``. Null becomes the empty string."""
    return btrim(null_to_empty(text), lit(characters))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, matching how SQL identifiers are compared."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def tokens(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of letters and numbers, preserving order.

    The dotted capital I (U+0130) is first replaced with a plain i: its lowercase form includes a combining dot,
    which is not a letter and would split Azerbaijani words.
    """
    lowered = lower(replace(text, lit("İ"), lit("i")))
    return regexp_extract_all(lowered, lit(TOKEN_PATTERN), 0)
