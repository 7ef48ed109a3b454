"""Sales stored once their product is delivered, even if that comes after the sale.

A sale whose product has no master row yet waits in ``rejects_sales``. When new
master rows have come, the waiting sales are joined with them; those that match
become facts and leave the table. A load writes its facts first, under its own
partitions, and then commits its change of the waiting sales, which names the
load. So a load that runs again either overwrites the same facts or is skipped,
also if more products have come since it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.operators.cleansing import clean_sale_feed, valid_product_rows
from salesmart.operators.joins import sales_with_delivered_product
from salesmart.schemas import MONEY
from salesmart.sources.tables import LATE_ROWS_FROM, read_delivered_products
from salesmart.streaming.sinks import earlier_batches, write_batch
from salesmart.warehouse.keyed_table import KeyedTable
from salesmart.warehouse.store import Warehouse

FACTS = T.StructType(
    [
        T.StructField("feed_seq", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("quantity_ordered", T.IntegerType()),
        T.StructField("amount", MONEY),
        T.StructField("stored_from", T.TimestampType()),
        T.StructField("order_year", T.IntegerType()),
        T.StructField("load", T.StringType()),
    ]
)
WAITING = ["feed_seq", "arrived_at", "order_id", "order_date", "product_id", "customer_id", "quantity_ordered"]

# Last row of the product master and of the late registrations that a load sees.
Seen = tuple[int, int]


class LateProductLoad:
    """Loads a sale feed into ``wh``; product rows are read from ``base_dir`` for every load."""

    def __init__(self, spark: SparkSession, base_dir: str, wh: Warehouse):
        self.spark, self.base_dir, self.wh = spark, base_dir, wh
        self.waiting = KeyedTable(spark, wh.path("rejects_sales"), ["feed_seq"])

    def delivered(self) -> Seen:
        """The last product rows delivered by now."""
        row = F.col("md_row")
        last = read_delivered_products(self.spark, self.base_dir).agg(
            F.coalesce(F.max(F.when(row < LATE_ROWS_FROM, row)), F.lit(-1)),
            F.coalesce(F.max(F.when(row >= LATE_ROWS_FROM, row)), F.lit(-1)),
        )
        return tuple(last.first())

    def _seen_by(self, batch_id: int) -> Seen:
        """The product rows that a batch saw in its first attempt: a replay sees no others."""
        folder = self.wh.path("product_rows_seen")
        noted = earlier_batches(self.spark, folder, batch_id + 1)
        row = None if noted is None else noted.filter(F.col("batch") == batch_id).first()
        if row is None:
            row = self.delivered()
            write_batch(self.spark.createDataFrame([row], "master long, late long"), folder, batch_id)
        return row[0], row[1]

    def load_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store the sales of one micro-batch, and those whose product came since the last."""
        seen = self._seen_by(batch_id)
        self.retry(seen)
        lines = clean_sale_feed(batch).filter(F.col("product_id").isNotNull()).select(*WAITING)
        self._store(lines, seen, f"feed-{batch_id}")

    def retry(self, seen: Seen | None = None) -> None:
        """Store waiting sales whose product has been delivered. Without new product rows nothing is read."""
        seen = seen or self.delivered()
        products = f"products-{seen[0]}-{seen[1]}"
        if self.waiting.exists() and products not in self.waiting.loads():
            # Until this is committed, the next attempt has the same name and at least the same facts.
            self._store(self.waiting.read(), seen, f"waiting-{self.waiting.version()}", products)

    def _store(self, lines: DataFrame, seen: Seen, load: str, *also_done: str) -> None:
        if load in self.waiting.loads():
            return
        row = F.col("md_row")
        rows = read_delivered_products(self.spark, self.base_dir).filter(
            (row <= seen[0]) | ((row >= LATE_ROWS_FROM) & (row <= seen[1]))
        )
        facts = sales_with_delivered_product(lines, valid_product_rows(rows)).persist()
        (
            facts.withColumn("order_year", F.year("order_date"))
            .withColumn("load", F.lit(load))
            .select(*FACTS.fieldNames())
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("order_year", "load")
            .parquet(self.wh.path("fact_sales"))
        )
        stored = facts.select("feed_seq", F.lit(True).alias("stored"))
        outcome = lines.join(stored, "feed_seq", "left")
        if not load.startswith("feed-"):
            outcome = outcome.filter("stored")  # the others go on waiting
        else:
            outcome = outcome.filter("stored is null")

        def combine(current: DataFrame | None, changes: DataFrame) -> DataFrame:
            new = changes.filter("stored is null").drop("stored")
            if current is None:
                return new
            return current.join(changes, "feed_seq", "left_anti").unionByName(new)

        self.waiting.merge(outcome, combine, [load, *also_done])
        facts.unpersist()

    def facts(self) -> DataFrame:
        """All stored facts."""
        return self.wh.read("fact_sales", FACTS).drop("order_year", "load")
