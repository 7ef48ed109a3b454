"""Missing order dates recovered from other lines of the same order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import epoch_ntz


def missing_order_time() -> Column:
    """True where ``order_date`` is NULL or the epoch that stands for a zero date."""
    return F.col("order_date").isNull() | (F.col("order_date") == epoch_ntz())


def with_recovered_dates(facts: DataFrame, clean_feed: DataFrame) -> DataFrame:
    """``facts`` with ``recovered_date`` where the order date is missing.

    That is the order time most lines of the order have, the earliest if
    several are as frequent; NULL if no line has one. Only orders with a missing
    date are counted.
    """
    missing = facts.filter(missing_order_time())
    times = (
        clean_feed.filter(~missing_order_time())
        .join(missing.select("order_id").distinct(), "order_id", "left_semi")
        .groupBy("order_id", "order_date")
        .agg((-F.count(F.lit(1))).alias("_fewest"))
        .groupBy("order_id")
        .agg(F.min(F.struct("_fewest", "order_date")).alias("_best"))
        .select("order_id", F.col("_best.order_date").alias("recovered_date"))
    )
    dated = facts.filter(~missing_order_time()).withColumn(
        "recovered_date", F.lit(None).cast("timestamp_ntz")
    )
    return missing.join(times, "order_id", "left").select(*facts.columns, "recovered_date").unionByName(dated)
