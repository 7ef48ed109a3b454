"""Column expressions for order times and time arithmetic.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation, and none depends on the session time zone: order times are
zone-free (TIMESTAMP_NTZ) and arrival instants are compared as UTC epoch
microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Start of an order time as shops type it: month/day/year hour:minute, with
# one- or two-digit month, day and hour, two-digit minutes and a two- or
# four-digit year. Anything after the minutes (seconds, blanks, AM/PM) is
# ignored.
ORDER_TIME_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2}) ([0-9]{1,2}):([0-9]{2})"

# The all-zero dates some shop systems write for "no date"; both spellings
# are repaired to the epoch.
ZERO_DATES = ("00-00-0000 00:00:00", "0000-00-00 00:00:00")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as a zone-free timestamp."""
    return F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def is_zero_date(text: str | Column) -> Column:
    """True when the text, trimmed of blanks, is one of the all-zero dates."""
    return F.coalesce(F.trim(_col(text)).isin(*ZERO_DATES), F.lit(False))


# Text that reads as the epoch under ORDER_TIME_PATTERN; zero dates are
# mapped to it before parsing.
_EPOCH_TEXT = "01/01/1970 00:00"


def order_time_parts(text: str | Column) -> Column:
    """The five numbers of a raw date text's matched start, as strings.

    Month, day, year and hour, minute; a single empty string when the text
    does not match. All-zero dates read as the epoch.
    """
    t = _col(text)
    source = F.when(is_zero_date(t), F.lit(_EPOCH_TEXT)).otherwise(t)
    return F.split(F.regexp_extract(source, ORDER_TIME_PATTERN, 0), "[/ :]")


def order_time_from_parts(parts: Column) -> Column:
    """Order time from ``order_time_parts``; NULL unless a real date and time."""

    def number(i: int) -> Column:
        return F.try_element_at(parts, F.lit(i)).try_cast("int")

    century = F.when(F.length(F.try_element_at(parts, F.lit(3))) == 2, F.lit(2000)).otherwise(
        F.lit(0)
    )
    return F.try_make_timestamp_ntz(
        number(3) + century, number(1), number(2), number(4), number(5), F.lit(0)
    )


def parse_order_time(text: str | Column) -> Column:
    """Order time of a raw date text, or NULL.

    The start of the text must match ``ORDER_TIME_PATTERN`` and name a real
    calendar date with hour 0-23 and minute 0-59; a two-digit year means
    20YY. All-zero dates give the epoch. Everything else, including empty and
    NULL text, gives NULL.
    """
    return order_time_from_parts(order_time_parts(text))


def with_order_time(df: DataFrame, source: str = "order_date", target: str = "order_date") -> DataFrame:
    """``df`` with ``target`` set to the order time parsed from column ``source``.

    The date parts come out of a one-element ``explode``: the optimizer may
    push filters on the order time down to that point but not below it, so
    the regular expression runs once per row however many filters and
    derived columns use the order time.
    """
    parts = "_order_time_parts"
    staged = df.select("*", F.explode(F.array(order_time_parts(source))).alias(parts))
    return staged.withColumn(target, order_time_from_parts(F.col(parts))).drop(parts)


def _as_utc_instant(ts: str | Column) -> Column:
    # A zone-free timestamp's text with a "Z" suffix names the instant that
    # reads as that wall-clock time in UTC, whatever the session zone.
    return F.concat(_col(ts).cast("string"), F.lit("Z")).cast("timestamp")


def ntz_epoch_seconds(ts: str | Column) -> Column:
    """Seconds since 1970-01-01 of a zone-free timestamp read as UTC.

    The timestamp is referenced once, so filters that the optimizer pushes
    below the column's definition do not repeat the work behind it.
    """
    return F.unix_seconds(_as_utc_instant(ts))


def hour_floor(ts: str | Column) -> Column:
    """Start of the clock hour of a zone-free timestamp, zone-free.

    Built from the timestamp's text (``yyyy-MM-dd HH``), referencing it once.
    """
    text = F.substring(_col(ts).cast("string"), 1, 13)
    return F.concat(text, F.lit(":00:00")).cast("timestamp_ntz")
