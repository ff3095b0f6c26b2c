"""String helpers for the cleaning rules. All are null-safe and never raise."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from homeworth.schema import UNKNOWN

# Missing-value markers, matching the default NA values in pandas.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Unicode whitespace as Python defines it; the highest such code point is U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
# Excludes the same characters by Unicode property, which matches ten times faster than listing them.
_WORD = r"[^\p{IsWhite_Space}\x1c-\x1f]+"


def null_if_missing(text: Column) -> Column:
    return F.when(~text.isin(_missing_literals()), text)


@cache
def _missing_literals() -> list[Column]:
    return [F.lit(token) for token in MISSING_TOKENS]


def null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def or_unknown(text: Column) -> Column:
    """Replace null or empty text with the ``Unknown`` category."""
    return F.coalesce(null_if_empty(text), F.lit(UNKNOWN))


def strip_unicode(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; SQL's ``trim`` would leave non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def before_first(text: Column, separator: str) -> Column:
    return F.substring_index(text, separator, 1)


def keep_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


def first_match(text: Column, pattern: str) -> Column:
    """Return the first substring that matches ``pattern``, or ``''``."""
    return F.regexp_extract(text, pattern, 0)


def first_token(text: Column) -> Column:
    """Return the first token delimited by Unicode whitespace, or null."""
    return null_if_empty(first_match(text, _WORD))


def map_exact(text: Column, old: str, new: str) -> Column:
    """Replace the value with ``new`` only if it equals ``old`` exactly."""
    return F.when(text == old, new).otherwise(text)


def to_bigint_or_null(text: Column) -> Column:
    """Cast to bigint, returning null for text without digits, non-ASCII digits or overflow."""
    # A failed cast throws internally in Spark, which is slow, so null out the common case (empty text) first.
    return null_if_empty(text).try_cast("bigint")
