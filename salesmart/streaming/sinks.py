"""Replay-safe streaming sinks and their readers.

Structured Streaming may run a micro-batch again after a failure. Every sink
here writes a batch under its own ``batch=<id>`` folder with overwrite, so a
replay replaces its earlier attempt instead of adding to it.

``UpdateLog`` stores the rows an update-mode aggregation emits per batch.
Each emitted row holds the key's complete current value, so the latest
batch's row per key is the result; this also covers windows an append-mode
sink would still hold back when a finite stream ends.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def batch_path(folder: str, batch_id: int | str) -> str:
    return f"{folder.rstrip('/')}/batch={batch_id}"


def write_batch(df: DataFrame, folder: str, batch_id: int | str) -> None:
    """Write one micro-batch's rows under its own folder, replacing a retry."""
    df.write.mode("overwrite").parquet(batch_path(folder, batch_id))


def read_batches(spark: SparkSession, folder: str, schema=None) -> DataFrame:
    """All rows written by ``write_batch``, with the ``batch`` column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(folder)


def earlier_batches(spark: SparkSession, folder: str, batch_id: int) -> DataFrame | None:
    """Rows of batches before ``batch_id``, or None when nothing was written yet."""
    try:
        df = spark.read.parquet(folder)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    return df.filter(F.col("batch") < F.lit(batch_id))


class UpdateLog:
    """Sink of an update-mode aggregation, read back as latest value per key.

    Every ``snapshot_every`` batches the latest values are written as a
    snapshot, so a reader needs the newest snapshot and the batches since.
    """

    def __init__(self, folder: str, keys: Sequence[str], snapshot_every: int = 50):
        self.folder = folder.rstrip("/")
        self.snapshots = f"{self.folder}-snapshots"
        self.keys = list(keys)
        self.snapshot_every = snapshot_every

    def writer(self) -> Callable[[DataFrame, int], None]:
        def write(df: DataFrame, batch_id: int) -> None:
            write_batch(df, self.folder, batch_id)
            if (batch_id + 1) % self.snapshot_every == 0:
                latest = self._latest(df.sparkSession, batch_id + 1)
                write_batch(latest, self.snapshots, batch_id)

        return write

    def latest(self, spark: SparkSession) -> DataFrame:
        """The latest emitted row of every key."""
        return self._latest(spark, None)

    def _latest(self, spark: SparkSession, before: int | None) -> DataFrame:
        """Latest rows of all batches, or of those before ``before``."""
        log = spark.read.parquet(self.folder)
        if before is not None:
            log = log.filter(F.col("batch") < before)
        snapshots = earlier_batches(spark, self.snapshots, (1 << 31) - 1 if before is None else before - 1)
        newest = None if snapshots is None else snapshots.agg(F.max("batch")).first()[0]
        if newest is not None:
            log = log.filter(F.col("batch") > newest).unionByName(
                snapshots.filter(F.col("batch") == newest)
            )
        values = [c for c in log.columns if c not in self.keys and c != "batch"]
        return (
            log.groupBy(*self.keys)
            .agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
            .select(*self.keys, "_v.*")
        )


def run_available(query: StreamingQuery) -> None:
    """Wait for an availableNow query to finish and surface its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
