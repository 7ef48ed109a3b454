"""Column expressions that cleanse and compare raw text values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.schemas import MAX_TEXT_LENGTH

INTEGER_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^([0-9]+\.?[0-9]*|\.[0-9]+)\z"
PRICE_LIMIT = 100_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_integer(text: str | Column, type_name: str = "bigint") -> Column:
    """Integer value of text that is an optional minus sign and digits.

    Blanks around the digits are ignored. Anything else (``2.0``, ``many``,
    ``+3``, an empty or blank value, an out-of-range number) gives NULL.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(type_name))


def breaks_integer(text: str | Column, type_name: str = "bigint") -> Column:
    """True when a non-NULL text is not a storable integer of the type."""
    t = _col(text)
    return t.isNotNull() & strict_integer(t, type_name).isNull()


def digits_and_dots(text: str | Column) -> Column:
    """The text with every character except digits and '.' removed."""
    return F.regexp_replace(_col(text), r"[^0-9.]", "")


def clean_price(text: str | Column) -> Column:
    """Price of a raw price text as DECIMAL(10,2), or NULL when unusable.

    Keeps only digits and dots (so a minus sign, currency symbols and
    thousands separators go), requires one decimal number, rounds half up to
    two places and requires the result to be below 100,000,000.
    """
    d = digits_and_dots(text)
    # Rounding half up to two places depends only on the third decimal, so
    # cutting the text after it keeps the rounding exact for any length.
    cut = F.regexp_extract(d, r"^[0-9]*(\.[0-9]{0,3})?", 0)
    value = F.round(cut.try_cast("decimal(38,3)"), 2)
    usable = d.rlike(DECIMAL_PATTERN) & value.isNotNull() & (value < F.lit(PRICE_LIMIT))
    return F.when(usable, value.cast("decimal(10,2)"))


def clean_store_id(text: str | Column) -> Column:
    """Store id of a raw store id text (``#3``, `` 3``, ``store 3``)."""
    d = digits_and_dots(text)
    return F.when(d.rlike(r"^[0-9]+$"), d.try_cast("bigint"))


def store_id_missing(text: str | Column) -> Column:
    """True when the raw store id is NULL or has no digit or dot at all."""
    d = digits_and_dots(text)
    return d.isNull() | (d == F.lit(""))


def too_long(*texts: str | Column) -> Column:
    """True when any of the texts is longer than a warehouse text column."""
    cond = F.lit(False)
    for t in texts:
        cond = cond | F.coalesce(F.length(_col(t)) > F.lit(MAX_TEXT_LENGTH), F.lit(False))
    return cond


def compared_name(text: str | Column) -> Column:
    """A name as compared across spellings: lower case, trimmed, single spaces."""
    return F.trim(F.regexp_replace(F.lower(_col(text)), r"\s+", " "))


def same_text_ignoring_case(text: str | Column, value: str) -> Column:
    """Case-insensitive equality; spaces and accents still count, NULL never matches."""
    return F.coalesce(F.lower(_col(text)) == F.lower(F.lit(value)), F.lit(False))
