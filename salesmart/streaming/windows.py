"""Totals per window of a stream, published once when a window can no longer change.

Every micro-batch adds its totals to the windows left open by the batch before
and writes them under its own folder, with ``closed`` marking those that the
latest arrival has passed. Closed windows are not carried on, so the state is
as large as the open windows, and a batch that runs again computes the same
from the same predecessor. An append-mode aggregation would hold back the last
windows of a feed that has ended; here they are read as open ones.

The feed arrives in order. Should a line come after its window was published,
its count is published as a further part and ``totals`` adds it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.streaming.sinks import batch_path, read_batches, write_batch


@dataclass
class WindowTable:
    """Window totals under ``folder``: one row per ``keys``, every other column a sum.

    ``closes`` gives the last arrival, in microseconds since 1970 UTC, that can
    still count in a row's window. Totals need ``last_arrival``, the latest
    arrival among their lines.
    """

    folder: str
    keys: list[str]
    closes: Callable[[], Column]

    def _add_up(self, parts: DataFrame) -> DataFrame:
        sums = [
            F.sum(f.name).cast(f.dataType).alias(f.name)
            for f in parts.schema
            if f.name not in (*self.keys, "last_arrival", "closed", "batch")
        ]
        return parts.groupBy(*self.keys).agg(*sums, F.max("last_arrival").alias("last_arrival"))

    def add(self, totals: DataFrame, batch_id: int) -> None:
        """Add the totals of one micro-batch."""
        if batch_id > 0:
            before = totals.sparkSession.read.parquet(batch_path(self.folder, batch_id - 1))
            totals = totals.unionByName(before.filter(~F.col("closed")).drop("closed"))
        windows = self._add_up(totals).persist()
        latest = windows.agg(F.max(F.unix_micros("last_arrival"))).first()[0]
        closed = F.coalesce(self.closes() < F.lit(latest).cast("long"), F.lit(False))
        write_batch(windows.withColumn("closed", closed), self.folder, batch_id)
        windows.unpersist()

    def published(self, spark: SparkSession) -> DataFrame:
        """Windows that can no longer change."""
        return self._add_up(read_batches(spark, self.folder).filter("closed"))

    def totals(self, spark: SparkSession) -> DataFrame:
        """All windows: the published ones and those still open after the last batch."""
        parts = read_batches(spark, self.folder)
        last = parts.agg(F.max("batch")).first()[0]
        return self._add_up(parts.filter(F.col("closed") | (F.col("batch") == F.lit(last))))
