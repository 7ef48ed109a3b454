"""Positional CSV parsing of delivered transaction lines.

Shops deliver transaction files as text; the lines are kept one row each so
that nothing is lost before validation: a short or long row keeps its field
count, a repeated header stays visible, and a row that fails later checks can
be quarantined with its raw text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.schemas import TRANSACTION_FIELDS

def without_trailing_cr(line: str | Column) -> Column:
    """The line with one trailing carriage return removed."""
    c = F.col(line) if isinstance(line, str) else line
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def _unquote(field: Column) -> Column:
    wrapped = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    value = F.when(wrapped, inner).otherwise(field)
    return F.when(value != F.lit(""), value)


def split_fields(text: str | Column) -> Column:
    """Array of the comma-separated fields of a line, quotes removed.

    A field wrapped in double quotes loses them and a doubled quote inside it
    becomes one quote. Fields are not trimmed; an empty field is NULL. After a
    quote that is never closed, commas belong to the value.
    """
    c = F.col(text) if isinstance(text, str) else text
    # Pieces with an even index lie outside quotes; a line holds no line break,
    # so that can stand for the commas there.
    pieces = F.transform(
        F.split(c, '"', -1),
        lambda piece, i: F.when(i % 2 == 0, F.translate(piece, ",", "\n")).otherwise(piece),
    )
    return F.transform(F.split(F.array_join(pieces, '"'), "\n", -1), _unquote)


def parse_transaction_lines(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """Transaction rows of delivered lines, seven text fields each.

    Line 1 of every file is its header and is skipped, as are lines that are
    empty once a trailing carriage return is removed. Every other line gives
    one row with its ``field_count``; fields after the seventh are dropped
    and missing ones are NULL, so later checks can reject short and long rows
    instead of losing them. With ``keep_line`` the raw text, without its
    trailing carriage return, is kept as ``line``.
    """
    data = (
        lines.filter(F.col("line_no") != 1)
        .withColumn("line", without_trailing_cr("line"))
        .filter(F.col("line") != F.lit(""))
        .withColumn("_fields", split_fields("line"))
    )
    return data.select(
        "line_id",
        "file_name",
        "line_no",
        *(["line"] if keep_line else []),
        F.size("_fields").cast("int").alias("field_count"),
        *[
            F.try_element_at("_fields", F.lit(i + 1)).alias(name)
            for i, name in enumerate(TRANSACTION_FIELDS)
        ],
    )
