"""Detection of repeated deliveries and repeated file lines.

A group of copies may be very large (one payload delivered many times), so
nothing here collects a group: the first delivery of each payload is found
with a partially aggregated ``min_by`` and joined back, a join adaptive
execution splits when one payload is hot.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import broadcast_if_small

# The payload of a sale line: everything the shop sent, without the feed's
# own sequence number and arrival time.
PAYLOAD = [
    "order_id",
    "order_date",
    "product_id",
    "customer_id",
    "customer_name",
    "gender",
    "quantity_ordered",
]


def _same_payload(left: str, right: str) -> Column:
    return reduce(
        lambda a, b: a & b,
        [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in PAYLOAD],
    )


def first_deliveries(feed: DataFrame) -> DataFrame:
    """One row per distinct payload: the payload, its first delivery and copies.

    Payload values compare exactly, NULLs equal (grouping treats NULLs as
    one value).
    """
    return (
        feed.groupBy(*PAYLOAD)
        .agg(
            F.min_by(F.struct("feed_seq", "arrived_at"), F.col("feed_seq")).alias("_first"),
            F.count(F.lit(1)).alias("deliveries"),
        )
        .select(
            *PAYLOAD,
            F.col("_first.feed_seq").alias("first_feed_seq"),
            F.col("_first.arrived_at").alias("first_arrived_at"),
            "deliveries",
        )
    )


def duplicate_delivery_report(feed: DataFrame) -> DataFrame:
    """Sale lines whose payload an earlier line already delivered.

    For each repeat: the first delivery's ``feed_seq`` and the whole seconds
    between the two arrivals, rounded down. Only payloads delivered more
    than once are joined back to the feed, through a broadcast when that set
    is small enough.
    """
    repeated = broadcast_if_small(
        first_deliveries(feed).filter(F.col("deliveries") > 1).drop("deliveries")
    )
    joined = feed.alias("d").join(repeated.alias("f"), _same_payload("d", "f"))
    repeats = joined.filter(F.col("d.feed_seq") > F.col("f.first_feed_seq"))
    delay_micros = F.unix_micros(F.col("d.arrived_at")) - F.unix_micros(
        F.col("f.first_arrived_at")
    )
    return repeats.select(
        F.col("d.feed_seq").alias("feed_seq"),
        F.col("f.first_feed_seq").alias("first_feed_seq"),
        F.floor(delay_micros / F.lit(1_000_000)).cast("long").alias("delay_seconds"),
    )


def duplicate_file_lines(lines: DataFrame) -> DataFrame:
    """Lines a shop export wrote twice in a row (from line 3 on, non-empty).

    A self-join on (file, line number - 1): both keys are unique per line, so
    no key is hot.
    """
    prev = lines.select(
        "file_name", (F.col("line_no") + 1).alias("line_no"), F.col("line").alias("_prev_line")
    )
    return (
        lines.filter((F.col("line_no") > 2) & (F.col("line") != F.lit("")))
        .join(prev, ["file_name", "line_no"])
        .filter(F.col("line") == F.col("_prev_line"))
        .select("line_id", "file_name", "line_no")
    )
