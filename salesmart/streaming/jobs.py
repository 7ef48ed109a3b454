"""Streaming jobs over the live sale feed.

Each job starts a Structured Streaming query over the feed files in an input
folder, runs it until the available files are processed
(``trigger(availableNow=True)``, the same code that runs continuously with a
processing-time trigger), and returns its final result as a DataFrame read
from the sink. Checkpoints and sinks live in ``run_root``; started again with
the same one, a query continues where it ended. Without one, a run gets a new
folder under the shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions import hour_floor, ntz_epoch_seconds
from salesmart.operators.cleansing import clean_sale_feed, valid_product_rows
from salesmart.operators.duplicates import PAYLOAD
from salesmart.operators.joins import (
    ENRICHED_COLUMNS,
    FACT_COLUMNS,
    broadcast_if_small,
    enrich_sales_as_of_arrival,
    enrich_with,
    sale_facts,
    winning_product_rows,
)
from salesmart.operators.keys import assign_surrogate_keys
from salesmart.schemas import POS_FILE_LINES, SALE_FEED
from salesmart.session import run_dir, shared_dir
from salesmart.sources.join_text import join_results, write_join_result_text
from salesmart.sources.tables import read_product_master
from salesmart.streaming.feed import enrich_stream, product_snapshot, stream_sale_feed
from salesmart.streaming.late_products import LateProductLoad
from salesmart.streaming.sinks import (
    UpdateLog,
    batch_path,
    earlier_batches,
    read_batches,
    run_available,
    write_batch,
)
from salesmart.streaming.transaction_files import load_line_batch, numbered_lines
from salesmart.streaming.windows import WindowTable
from salesmart.warehouse import customers
from salesmart.warehouse.loads import store_facts, stored_facts
from salesmart.warehouse.store import STORED_FACTS, Warehouse
from salesmart.warehouse.summaries import SUMMARIES, refresh_summaries

# The feed inside an input folder of raw tables: one file or a folder of part files.
FEED_FILE = "sale_feed.parquet*"

# Intake cap of one micro-batch, in files: large enough to keep a cluster
# busy, small enough that a backlog is worked off in bounded batches.
MAX_FILES_PER_TRIGGER = 1000


@dataclass
class StreamRun:
    """Where one run of a streaming job keeps its checkpoint and output."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    def side(self, name: str) -> str:
        return f"{self.root}/{name}"


def _new_run(spark: SparkSession, job: str, run_root: str | None = None) -> StreamRun:
    """The run folder: ``run_root`` to continue an earlier run, else a new one."""
    return StreamRun(run_root or run_dir(spark, job))


def _feed(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None,
          feed_glob: str = FEED_FILE) -> DataFrame:
    return stream_sale_feed(spark, base_dir, feed_glob, max_files_per_trigger)


def _products(spark: SparkSession, base_dir: str) -> DataFrame:
    return broadcast_if_small(product_snapshot(spark, base_dir))


def _run_batches(feed: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                 name: str, mode: str = "append") -> None:
    """Give every available micro-batch to ``handle``, once unless a failure repeats it."""
    query = (
        feed.writeStream.outputMode(mode)
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def _run_updates(agg: DataFrame, log: UpdateLog, checkpoint: str, name: str) -> None:
    _run_batches(agg, log.writer(), checkpoint, name, mode="update")


# ---------------------------------------------------------------- enrichment


def enrich_sale_stream(
    spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
    feed_glob: str = FEED_FILE, run_root: str | None = None,
) -> DataFrame:
    """Continuously enrich arriving sale lines; the final output equals enrich_sales.

    The file sink and the checkpoint together give exactly-once output
    across restarts: started again with the same ``run_root``, the query
    processes only files that arrived since.
    """
    run = _new_run(spark, "enrich_sale_stream", run_root)
    enriched = enrich_stream(_feed(spark, base_dir, max_files_per_trigger, feed_glob),
                             _products(spark, base_dir))
    query = (
        enriched.select(*ENRICHED_COLUMNS)
        .writeStream.format("parquet")
        .option("path", run.output)
        .option("checkpointLocation", run.checkpoint)
        .queryName("enrich_sale_stream")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return spark.read.parquet(run.output).select(*ENRICHED_COLUMNS)


def enrich_sale_stream_as_of_arrival(
    spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
    feed_glob: str = FEED_FILE, run_root: str | None = None,
) -> DataFrame:
    """Enrich arriving sales with the product master as it stood at their arrival.

    The master is read again for every micro-batch, so rows delivered while
    the stream runs are seen. Only rows published up to a sale's arrival count
    for it, so later deliveries and replays leave earlier sales as they are.
    """
    run = _new_run(spark, "enrich_sale_stream_as_of_arrival", run_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = valid_product_rows(read_product_master(spark, base_dir))
        enriched = enrich_sales_as_of_arrival(clean_sale_feed(batch), valid)
        write_batch(enriched.select(*ENRICHED_COLUMNS), run.output, batch_id)

    _run_batches(_feed(spark, base_dir, max_files_per_trigger, feed_glob), handle, run.checkpoint,
                 "enrich_sale_stream_as_of_arrival")
    return read_batches(spark, run.output).select(*ENRICHED_COLUMNS)


# -------------------------------------------------------------- throughputs


def _throughput(run: StreamRun, feed: DataFrame, window: str, name: str,
                counted: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Lines per window of arrival time among those that ``counted`` keeps of each batch."""
    # A line that arrives at a window's end belongs to the next one.
    table = WindowTable(run.output, ["window_start", "window_end"],
                        lambda: F.unix_micros("window_end") - 1)

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = counted(batch).groupBy(F.window("arrived_at", window).alias("w")).agg(
            F.count(F.lit(1)).alias("records"), F.max("arrived_at").alias("last_arrival")
        )
        table.add(
            lines.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "records", "last_arrival"),
            batch_id,
        )

    _run_batches(feed, handle, run.checkpoint, name)
    return table.totals(feed.sparkSession).select("window_start", "window_end", "records")


def stream_arrival_throughput(
    spark: SparkSession, base_dir: str, window: str = "5 seconds",
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER, feed_glob: str = FEED_FILE,
    run_root: str | None = None,
) -> DataFrame:
    """Arriving sale lines per fixed window of arrival time (the arrival rate)."""
    run = _new_run(spark, "stream_arrival_throughput", run_root)
    feed = _feed(spark, base_dir, max_files_per_trigger, feed_glob)
    return _throughput(run, feed, window, "stream_arrival_throughput", lambda batch: batch)


def stream_service_throughput(
    spark: SparkSession, base_dir: str, window: str = "5 seconds",
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER, feed_glob: str = FEED_FILE,
    run_root: str | None = None,
) -> DataFrame:
    """Enriched sales per fixed window of arrival time (the join's service rate)."""
    run = _new_run(spark, "stream_service_throughput", run_root)
    feed = _feed(spark, base_dir, max_files_per_trigger, feed_glob)
    products = _products(spark, base_dir).select("product_id")
    return _throughput(run, feed, window, "stream_service_throughput",
                       lambda batch: batch.join(products, "product_id", "left_semi"))


# --------------------------------------------------------- event-time windows

LATENESS_SECONDS = 2 * 3600


def stream_units_per_store_hour(
    spark: SparkSession, base_dir: str, lateness_seconds: int = LATENESS_SECONDS,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER, feed_glob: str = FEED_FILE,
    run_root: str | None = None,
) -> DataFrame:
    """Hourly units per store by order time, counting lines at most 2 hours late.

    A line counts when its arrival, as UTC wall-clock time, is at most
    ``lateness_seconds`` after the end of its hour window. The rule is
    applied per line, so the result does not depend on batch boundaries;
    later lines go to the side table ``late_lines``. Each window is published
    once, when arrivals have passed its end plus the allowed lateness
    (``final_store_hours``); the result adds the windows still open.
    """
    run = _new_run(spark, "stream_units_per_store_hour", run_root)
    table = _store_hour_table(run.output, lateness_seconds)
    products = _products(spark, base_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = (
            enrich_stream(batch, products)
            .filter(F.col("order_date").isNotNull())
            .select("feed_seq", "arrived_at", "order_date", "store_id", "product_id",
                    "quantity_ordered", hour_floor("order_date").alias("window_start"))
            .persist()
        )
        on_time = F.unix_micros("arrived_at") <= table.closes()
        write_batch(lines.filter(~on_time).drop("window_start"), run.side("late_lines"), batch_id)
        hourly = lines.filter(on_time).groupBy("store_id", "window_start").agg(
            F.count(F.lit(1)).alias("sale_lines"),
            F.coalesce(F.sum("quantity_ordered").cast("long"), F.lit(0).cast("long")).alias("units"),
            F.max("arrived_at").alias("last_arrival"),
        )
        table.add(hourly, batch_id)
        lines.unpersist()

    _run_batches(_feed(spark, base_dir, max_files_per_trigger, feed_glob), handle, run.checkpoint,
                 "stream_units_per_store_hour")
    return _store_hours(table.totals(spark))


def _store_hour_table(folder: str, lateness_seconds: int) -> WindowTable:
    def closes() -> Column:
        return (ntz_epoch_seconds("window_start") + 3600 + lateness_seconds) * 1_000_000

    return WindowTable(folder, ["store_id", "window_start"], closes)


def _store_hours(windows: DataFrame) -> DataFrame:
    return windows.select(
        "store_id",
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "sale_lines",
        "units",
    )


def final_store_hours(
    spark: SparkSession, folder: str, lateness_seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """Published hourly store windows of a running stream: those that can no longer change."""
    return _store_hours(_store_hour_table(folder, lateness_seconds).published(spark))


# ------------------------------------------------------------- daily revenue

DAY_SECONDS = 24 * 3600


def store_daily_revenue_stream(
    spark: SparkSession, base_dir: str, late_by_seconds: int = DAY_SECONDS,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER, feed_glob: str = FEED_FILE,
    run_root: str | None = None,
) -> DataFrame:
    """Daily lines and money per store, each day published once when it is final.

    A line counts when it arrives at most ``late_by_seconds`` after the midnight
    that ends its order day. The feed arrives in order, so a day is final once a
    line has arrived after that bound; the batch that sees this publishes the
    day. The result adds the days still open at the end of the available feed.
    """
    run = _new_run(spark, "store_daily_revenue_stream", run_root)

    def closes() -> Column:
        midnight = ntz_epoch_seconds(F.col("order_day").cast("timestamp_ntz")) + DAY_SECONDS
        return (midnight + late_by_seconds) * 1_000_000

    table = WindowTable(run.output, ["store_id", "order_day"], closes)

    def handle(batch: DataFrame, batch_id: int) -> None:
        enriched = enrich_with(clean_sale_feed(batch), _products(spark, base_dir))
        counted = enriched.withColumn("order_day", F.to_date("order_date")).filter(
            F.unix_micros("arrived_at") <= closes()
        )
        sums = counted.groupBy("store_id", "order_day").agg(
            F.count(F.lit(1)).alias("sale_lines"),
            F.coalesce(F.sum("total_sale"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
            F.max("arrived_at").alias("last_arrival"),
        )
        table.add(sums, batch_id)

    _run_batches(_feed(spark, base_dir, max_files_per_trigger, feed_glob), handle, run.checkpoint,
                 "store_daily_revenue_stream")
    return table.totals(spark).select("store_id", "order_day", "sale_lines", "revenue")


# ------------------------------------------------------------ running totals


def stream_supplier_running_totals(
    spark: SparkSession, base_dir: str,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER, feed_glob: str = FEED_FILE,
    run_root: str | None = None,
) -> DataFrame:
    """Running lines, units and money per supplier over the enriched feed."""
    run = _new_run(spark, "stream_supplier_running_totals", run_root)
    enriched = enrich_stream(_feed(spark, base_dir, max_files_per_trigger, feed_glob),
                             _products(spark, base_dir))
    totals = enriched.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("sale_lines"),
        F.coalesce(F.sum("quantity_ordered").cast("long"), F.lit(0).cast("long")).alias("units"),
        F.coalesce(F.sum("total_sale"), F.lit(0).cast("decimal(28,2)"))
        .cast("decimal(28,2)")
        .alias("revenue"),
    )
    log = UpdateLog(run.output, ["supplier_id"])
    _run_updates(totals, log, run.checkpoint, "stream_supplier_running_totals")
    return log.latest(spark).select("supplier_id", "sale_lines", "units", "revenue")


def stream_top_products_per_day(
    spark: SparkSession, base_dir: str, k: int = 3,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER, feed_glob: str = FEED_FILE,
    run_root: str | None = None,
) -> DataFrame:
    """Per order day, the ``k`` products with the most units, from the live feed.

    The stream keeps units per (day, product) as checkpointed state; the
    ranking runs on the final totals with a per-day rank filter.
    """
    run = _new_run(spark, "stream_top_products_per_day", run_root)
    enriched = enrich_stream(_feed(spark, base_dir, max_files_per_trigger, feed_glob),
                             _products(spark, base_dir))
    daily = (
        enriched.filter(F.col("order_date").isNotNull())
        .groupBy(F.to_date("order_date").alias("order_day"), "product_id")
        .agg(F.coalesce(F.sum("quantity_ordered").cast("long"), F.lit(0).cast("long")).alias("units"))
    )
    log = UpdateLog(run.output, ["order_day", "product_id"])
    _run_updates(daily, log, run.checkpoint, "stream_top_products_per_day")
    order = Window.partitionBy("order_day").orderBy(F.col("units").desc(), F.col("product_id"))
    return (
        log.latest(spark)
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("order_day", "rank", "product_id", "units")
    )


# ------------------------------------------------------------------ dedupe


def stream_dedupe_deliveries(
    spark: SparkSession, base_dir: str,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER, feed_glob: str = FEED_FILE,
    run_root: str | None = None,
) -> DataFrame:
    """The feed without repeated deliveries: the first arrival of each payload.

    The feed arrives in order, and the first delivery of every payload is
    checkpointed state of the stream. A micro-batch touches the state of its own payloads only, and appends those
    whose first delivery it holds.
    """
    run = _new_run(spark, "stream_dedupe_deliveries", run_root)
    # Within a micro-batch the current time is one fixed value, also when it runs again.
    feed = _feed(spark, base_dir, max_files_per_trigger, feed_glob).withColumn(
        "_batch_time", F.current_timestamp()
    )
    firsts = (
        feed.groupBy(*PAYLOAD)
        .agg(
            F.min("feed_seq").alias("feed_seq"),
            F.min_by("arrived_at", "feed_seq").alias("arrived_at"),
            F.min_by("_batch_time", "feed_seq").alias("_first_seen"),
        )
        .filter(F.col("_first_seen") == F.current_timestamp())
        .select(*SALE_FEED.fieldNames())
    )
    _run_batches(firsts, lambda batch, batch_id: write_batch(batch, run.output, batch_id),
                 run.checkpoint, "stream_dedupe_deliveries", mode="update")
    return read_batches(spark, run.output).select(*SALE_FEED.fieldNames())


# ----------------------------------------------------------- customer upsert


def upsert_customer_dimension(
    spark: SparkSession, base_dir: str,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER, feed_glob: str = FEED_FILE,
    run_root: str | None = None,
) -> DataFrame:
    """Merge customers of the arriving feed into dim_customers, batch by batch."""
    run = _new_run(spark, "upsert_customer_dimension", run_root)
    dimension = customers.customer_table(spark, run.output)

    def handle(batch: DataFrame, batch_id: int) -> None:
        customers.merge_customers(dimension, clean_sale_feed(batch), f"feed-{batch_id}")

    _run_batches(_feed(spark, base_dir, max_files_per_trigger, feed_glob), handle, run.checkpoint,
                 "upsert_customer_dimension")
    return dimension.read().select(*customers.CUSTOMER_COLUMNS)


# ------------------------------------------------------------- fact loading


def _batch_master(spark: SparkSession, base_dir: str, wh: Warehouse, batch_id: int) -> DataFrame:
    """Winning product rows of the master as the batch first saw it.

    The largest ``md_row`` of a batch's first attempt is kept in
    ``fact_load_master``. Later master rows have larger values, so a replay
    sees the same rows and writes the same facts.
    """
    master = read_product_master(spark, base_dir)
    folder = wh.path("fact_load_master")
    seen = earlier_batches(spark, folder, batch_id + 1)
    row = None if seen is None else seen.filter(F.col("batch") == batch_id).first()
    if row is None:
        last = master.agg(F.max("md_row")).first()[0]
        row = (last if last is not None else -1,)
        write_batch(spark.createDataFrame([row], "last_md_row long"), folder, batch_id)
    rows = valid_product_rows(master.filter(F.col("md_row") <= row[0]))
    return broadcast_if_small(winning_product_rows(rows))


def _load_batch(spark: SparkSession, base_dir: str, wh: Warehouse, first_key: int = 1):
    dimension = customers.customer_table(spark, wh.path("dim_customers"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        clean = clean_sale_feed(batch).persist()
        # Master data is re-read every batch, so products published between
        # batches match the sales of later batches.
        products = _batch_master(spark, base_dir, wh, batch_id)
        customers.merge_customers(dimension, clean, f"feed-{batch_id}")

        known = products.select("product_id", F.lit(True).alias("_known"))
        flagged = clean.join(known, "product_id", "left")
        unmatched = flagged.filter(F.col("_known").isNull()).select(
            *clean.columns,
            F.when(F.col("product_id").isNull(), F.lit("missing_product"))
            .otherwise(F.lit("unknown_product"))
            .alias("reject_reason"),
        )
        write_batch(unmatched, wh.path("rejects_sales"), batch_id)

        earlier = earlier_batches(spark, wh.path("fact_load_ledger"), batch_id)
        offset = 0 if earlier is None else (earlier.agg(F.sum("rows")).first()[0] or 0)
        facts = sale_facts(enrich_with(clean, products))
        numbered = assign_surrogate_keys(
            facts, ["feed_seq"], "fact_sales_id", start=first_key + offset
        )
        store_facts(wh, numbered.withColumn("line_id", F.lit(None).cast("long")), batch_id)
        loaded = stored_facts(wh, batch_id)
        write_batch(
            spark.createDataFrame([(batch_id, loaded)], "batch_id long, rows long"),
            wh.path("fact_load_ledger"),
            batch_id,
        )
        clean.unpersist()

    return handle


def load_feed(
    spark: SparkSession, base_dir: str, wh: Warehouse, checkpoint: str, first_key: int = 1,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER, feed_glob: str = FEED_FILE,
) -> None:
    """Load the feed lines not loaded yet into ``wh``; fact keys start at ``first_key``."""
    query = (
        _feed(spark, base_dir, max_files_per_trigger, feed_glob)
        .writeStream.foreachBatch(_load_batch(spark, base_dir, wh, first_key))
        .option("checkpointLocation", checkpoint)
        .queryName("load_sale_stream")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def load_sale_stream(
    spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
    feed_glob: str = FEED_FILE, run_root: str | None = None,
) -> DataFrame:
    """Store enriched sales from the live feed in fact_sales, replay-safe.

    Per micro-batch: customers are merged into dim_customers first, unmatched
    lines go to ``rejects_sales``, and facts are written under partition
    (order_year, load_batch) with dynamic overwrite. Keys continue from the
    row counts that earlier batches recorded in ``fact_load_ledger``, so a
    replayed batch rewrites the same rows with the same keys, also after the
    master has changed, and a restart with the same ``run_root`` continues
    with the files not yet loaded. When the stream has caught up, the stored
    summaries are refreshed and the tables are named in the catalog.
    """
    run = _new_run(spark, "load_sale_stream", run_root)
    wh = Warehouse(spark, run.side("warehouse"))
    load_feed(spark, base_dir, wh, run.checkpoint, 1, max_files_per_trigger, feed_glob)
    facts = wh.read("fact_sales", STORED_FACTS)
    if not facts.isEmpty():
        refresh_summaries(wh, facts, valid_product_rows(read_product_master(spark, base_dir)))
        for table in ("fact_sales", "dim_customers", *SUMMARIES):
            wh.register(table)
    return facts.select(
        "feed_seq", "fact_sales_id", *[c for c in FACT_COLUMNS if c != "feed_seq"]
    )


def load_late_product_sales(
    spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
    feed_glob: str = FEED_FILE, run_root: str | None = None,
) -> DataFrame:
    """Store each sale of the live feed once its product is delivered, before or after the sale.

    Sales of unknown products wait in ``rejects_sales`` and leave it when a
    master row comes: with the next micro-batch, or when a run ends. Later
    master rows never change a stored sale.
    """
    run = _new_run(spark, "load_late_product_sales", run_root)
    load = LateProductLoad(spark, base_dir, Warehouse(spark, run.side("warehouse")))
    _run_batches(_feed(spark, base_dir, max_files_per_trigger, feed_glob), load.load_batch,
                 run.checkpoint, "load_late_product_sales")
    load.retry()
    return load.facts()


# ------------------------------------------------------------ delivered files


def _file_facts(wh: Warehouse) -> DataFrame:
    for table in ("fact_sales", "dim_customers", "rejects_transactions", "orphan_facts"):
        wh.register(table)
    return wh.read("fact_sales", STORED_FACTS).select(
        "line_id", "fact_sales_id", *[c for c in FACT_COLUMNS if c != "feed_seq"]
    )


def stream_transaction_files(
    spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
    lines_glob: str = "pos_file_lines.parquet*", run_root: str | None = None,
) -> DataFrame:
    """Load the lines of delivered transaction files into the warehouse as they arrive."""
    run = _new_run(spark, "stream_transaction_files", run_root)
    wh = Warehouse(spark, run.side("warehouse"))
    reader = spark.readStream.schema(POS_FILE_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    valid = valid_product_rows(read_product_master(spark, base_dir))
    _run_batches(reader.parquet(f"{base_dir.rstrip('/')}/{lines_glob}"), load_line_batch(wh, valid),
                 run.checkpoint, "stream_transaction_files")
    return _file_facts(wh)


def stream_text_files(
    spark: SparkSession, folder: str, product_master: DataFrame, run_root: str,
    max_files_per_trigger: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """:func:`stream_transaction_files` for the CSV files themselves, arriving in ``folder``."""
    run = StreamRun(run_root)
    wh = Warehouse(spark, run.side("warehouse"))
    files = (
        spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
        .text(folder)
        .select(F.col("_metadata.file_path").alias("file"))
    )
    handle = load_line_batch(wh, valid_product_rows(product_master))
    _run_batches(files, numbered_lines(spark, wh, handle), run.checkpoint, "stream_text_files")
    return _file_facts(wh)


def write_join_result_stream(spark: SparkSession, base_dir: str, output: str,
                             max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER, feed_glob: str = FEED_FILE) -> None:
    """Write every enriched sale of the feed as twelve text lines, as a stream."""
    run = _new_run(spark, "write_join_result_stream")
    enriched = enrich_stream(_feed(spark, base_dir, max_files_per_trigger, feed_glob),
                             _products(spark, base_dir))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_join_result_text(join_results(batch), batch_path(output, batch_id))

    query = (
        enriched.writeStream.foreachBatch(handle)
        .option("checkpointLocation", run.checkpoint)
        .queryName("write_join_result_stream")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
