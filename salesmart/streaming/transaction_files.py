"""Delivered transaction files loaded continuously, each line once.

Every micro-batch of lines is taken apart like a batch load: customers first,
then rejected lines, orphans and facts, all under the batch's own folders or
partitions. A fact's key is its line's id, so it stays when a batch runs again
and does not depend on how files fall into batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import loads as outcomes_ops
from salesmart.sources.files import read_transaction_files
from salesmart.streaming.sinks import batch_path, earlier_batches, write_batch
from salesmart.warehouse.customers import customer_table, merge_customers
from salesmart.warehouse.loads import store_facts
from salesmart.warehouse.store import Warehouse


def load_line_batch(wh: Warehouse, valid_rows: DataFrame) -> Callable[[DataFrame, int], None]:
    """A handler that stores each micro-batch of delivered lines in ``wh``."""
    dimension = customer_table(wh.spark, wh.path("dim_customers"))

    def handle(lines: DataFrame, batch_id: int) -> None:
        write_batch(outcomes_ops.line_outcomes(lines, valid_rows), wh.path("line_outcomes"), batch_id)
        outcomes = wh.spark.read.parquet(batch_path(wh.path("line_outcomes"), batch_id))
        accepted = outcomes.filter(F.col("kind").isin("fact", "orphan"))
        merge_customers(dimension, accepted, f"files-{batch_id}", line="line_id")
        rejected = outcomes.filter("kind = 'rejected'").select(
            "line_id", "file_name", "line_no", "reject_reason"
        )
        write_batch(rejected, wh.path("rejects_transactions"), batch_id)
        orphans = outcomes.filter("kind = 'orphan'").select(
            "line_id", "file_name", "line_no", "order_id", "order_date", "product_id", "customer_id",
            "quantity_ordered", F.lit("unknown_product").alias("reject_reason"),
        )
        write_batch(orphans, wh.path("orphan_facts"), batch_id)
        facts = outcomes.filter("kind = 'fact'").withColumn("fact_sales_id", F.col("line_id"))
        store_facts(wh, facts.withColumn("feed_seq", F.lit(None).cast("long")), batch_id)

    return handle


def numbered_lines(
    spark: SparkSession, wh: Warehouse, handle: Callable[[DataFrame, int], None]
) -> Callable[[DataFrame, int], None]:
    """``handle`` for a stream of text files: it gets their lines with number, file and id.

    A text stream gives no line numbers, so a batch only tells which files are
    new and they are read as a whole. Ids go on after the lines of earlier batches.
    """
    ledger = wh.path("file_lines_seen")

    def number(batch: DataFrame, batch_id: int) -> None:
        files = [row[0] for row in batch.select("file").distinct().collect()]
        earlier = earlier_batches(spark, ledger, batch_id)
        offset = 0 if earlier is None else (earlier.agg(F.sum("lines")).first()[0] or 0)
        lines = read_transaction_files(spark, sorted(files), offset + 1)
        handle(lines, batch_id)
        write_batch(lines.agg(F.count(F.lit(1)).alias("lines")), ledger, batch_id)

    return number
