"""Gap-free surrogate keys, assigned in parallel.

A global ``row_number()`` would move every row into one partition. Instead
the rows are range-partitioned and sorted on the order key, checkpointed so
that every later step sees the same partitions, counted per partition, and
numbered as the partition's offset plus the row's position inside it. Only
the per-partition counts (one row per partition) meet in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import ensure_checkpoint_dir

# monotonically_increasing_id() keeps the record number within a partition
# in its lower 33 bits.
_RECORD_BITS = 33


def assign_surrogate_keys(
    df: DataFrame,
    order_by: Sequence[str],
    key: str,
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``key`` numbering the rows ``start, start + 1, ...`` in ``order_by`` order.

    The order columns should identify a row; ties are numbered in an
    arbitrary but fixed order. The key column comes first in the output.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .checkpoint(eager=True)
    )
    positioned = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id()
    )
    counts = positioned.groupBy("_pid").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pid", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    numbered = positioned.join(F.broadcast(offsets), "_pid")
    in_partition = F.col("_pos") - F.shiftleft(F.col("_pid").cast("long"), _RECORD_BITS)
    key_col = (F.lit(start) + F.col("_offset") + in_partition).cast("long").alias(key)
    return numbered.select(key_col, *df.columns)
