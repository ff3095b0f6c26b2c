"""Parse free-text fields into typed listings, in a single projection that also supports streaming."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeworth.functions.text import (
    before_first,
    first_match,
    first_token,
    keep_digits,
    map_exact,
    null_if_empty,
    null_if_missing,
    strip_unicode,
    to_bigint_or_null,
)
from homeworth.schema import FIELDS, require_columns

# The listing site's label for floor 0.
GROUND_FLOOR = "Партер"

# Any Unicode digit. A number with non-ASCII digits is matched in full and then rejected, never partially parsed.
_DIGIT = r"\p{Nd}"


def clean_location(text: Column) -> Column:
    """Extract the district: the text before the first comma."""
    return null_if_empty(strip_unicode(before_first(text, ",")))


def clean_price(text: Column) -> Column:
    """Concatenate all digits. Decimals and second prices inflate the result; the suspect number audit lists those."""
    return to_bigint_or_null(keep_digits(text))


def clean_property_type(text: Column) -> Column:
    """Extract the first word."""
    return first_token(text)


def clean_size(text: Column) -> Column:
    """Parse the first sequence of digits."""
    return to_bigint_or_null(first_match(text, f"{_DIGIT}+"))


def clean_year_built(text: Column) -> Column:
    """Parse the first four consecutive digits."""
    return to_bigint_or_null(first_match(text, f"{_DIGIT}{{4}}"))


def clean_floor_number(text: Column) -> Column:
    """Return 0 for the ground floor; otherwise parse the first sequence of digits, including any minus sign."""
    return to_bigint_or_null(
        first_match(map_exact(text, GROUND_FLOOR, "0"), f"-?{_DIGIT}+")
    )


CLEANING_RULES: dict[str, Callable[[Column], Column]] = {
    "location": clean_location,
    "price": clean_price,
    "property_type": clean_property_type,
    "size": clean_size,
    "year_built": clean_year_built,
    "floor_number": clean_floor_number,
}


def clean_field(field: str) -> Column:
    """Return the cleaned value of a raw field. Fields without a rule only have missing-value tokens set to null."""
    text = null_if_missing(F.col(field).cast("string"))
    return CLEANING_RULES[field](text) if field in CLEANING_RULES else text


def without_missing_tokens(raw: DataFrame) -> DataFrame:
    """Replace missing-value tokens in the eight listing fields with null, leaving all other text unchanged."""
    return raw.withColumns({field: null_if_missing(F.col(field)) for field in FIELDS})


def clean_listings(raw: DataFrame) -> DataFrame:
    """Clean the eight listing fields. Other columns pass through unchanged and rows are not deduplicated."""
    require_columns(raw, FIELDS)
    return raw.withColumns({field: clean_field(field) for field in FIELDS})
