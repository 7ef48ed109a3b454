"""Batch loads of the star schema and stored summaries.

``load_warehouse_batch`` loads delivered transaction lines and a product
master delivery: the dimensions first, then the facts with their amounts,
quarantining rejected lines and orphan facts with a reason. Each table is
loaded only while it is empty, so re-running a finished load changes
nothing. Line outcomes are written once per load to the table
``line_outcomes``; every output is read from there instead of repeating
the parse and join.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators import loads as outcomes_ops
from salesmart.operators.cleansing import (
    clean_product_master,
    product_master_rejects,
    valid_product_rows,
)
from salesmart.operators.customer_ages import AGES_AS_OF, customer_ages, unreadable_birth_dates
from salesmart.operators.dimensions import product_price_history
from salesmart.operators.joins import broadcast_if_small, winning_product_rows
from salesmart.operators.keys import assign_surrogate_keys
from salesmart.operators.stores import store_attributes, store_rejects
from salesmart.plans import reports
from salesmart.schemas import DIM_PRODUCTS
from salesmart.streaming.sinks import batch_path, write_batch
from salesmart.warehouse import customers
from salesmart.warehouse.keyed_table import KeyedTable, newer_rows
from salesmart.warehouse.store import STORED_FACTS, Warehouse
from salesmart.warehouse.summaries import joined_facts, refresh_summaries

DIM_PRODUCT_COLUMNS = [f.name for f in DIM_PRODUCTS.fields]

# ``load_batch`` of facts loaded from delivered files; the micro-batches of the
# live feed count from 0.
FILE_BATCH = -1


def load_product_master(master_raw: DataFrame, wh: Warehouse) -> DataFrame:
    """Load valid master rows into dim_products unless it already holds rows.

    Rejected rows go to ``rejects_product_master`` with their raw values and
    reason. Returns dim_products as stored.
    """
    if not wh.has_rows("dim_products"):
        wh.write(product_master_rejects(master_raw), "rejects_product_master", mode="overwrite")
        wh.write(clean_product_master(master_raw), "dim_products", mode="overwrite")
    return wh.read("dim_products").select(*DIM_PRODUCT_COLUMNS)


def stage_line_outcomes(
    lines: DataFrame, master_raw: DataFrame, wh: Warehouse, batch: int | str
) -> DataFrame:
    """Write the outcome of every line of a load once, replacing an earlier attempt, and read it back."""
    write_batch(
        outcomes_ops.line_outcomes(lines, valid_product_rows(master_raw)), wh.path("line_outcomes"), batch
    )
    return wh.spark.read.parquet(batch_path(wh.path("line_outcomes"), batch))


def load_warehouse_batch(
    lines: DataFrame, master_raw: DataFrame, wh: Warehouse, summarize: bool = True
) -> DataFrame:
    """Load a delivery of transaction lines and product master into the warehouse.

    Returns the stored facts. ``fact_sales_id`` numbers the stored rows in
    line order; facts are partitioned by order year. Rejected lines go to
    ``rejects_transactions`` and orphan facts to ``orphan_facts``. What is
    loaded already is checked first, so a finished load reads no line again,
    and one stopped before the summaries took it in only refreshes them. Without
    ``summarize`` the caller refreshes the summaries, after other loads.
    """
    wh.create_schema()
    load_product_master(master_raw, wh)
    if not has_file_facts(wh):
        _load_line_outcomes(stage_line_outcomes(lines, master_raw, wh, FILE_BATCH), wh)
    if summarize:
        refresh_summaries(wh, wh.read("fact_sales", STORED_FACTS), valid_product_rows(master_raw))
    return file_facts(wh).select(*outcomes_ops.FACT_COLUMNS)


def file_facts(wh: Warehouse) -> DataFrame:
    """The stored facts that came from delivered files."""
    return wh.read("fact_sales", STORED_FACTS).filter(F.col("load_batch") == FILE_BATCH)


def has_file_facts(wh: Warehouse) -> bool:
    """True when a load of delivered files has stored its facts."""
    return wh.exists("fact_sales") and not file_facts(wh).isEmpty()


def _load_line_outcomes(outcomes: DataFrame, wh: Warehouse) -> None:
    """Store customers, rejects and orphans of staged lines, then their facts."""
    accepted = outcomes.filter(F.col("kind").isin("fact", "orphan"))
    dimension = customers.customer_table(wh.spark, wh.path("dim_customers"))
    customers.merge_customers(dimension, accepted, "files", line="line_id")
    wh.register("dim_customers")
    wh.write(
        outcomes.filter(F.col("kind") == "rejected").select(
            "line_id", "file_name", "line_no", "reject_reason"
        ),
        "rejects_transactions",
        mode="overwrite",
    )
    wh.write(
        outcomes.filter(F.col("kind") == "orphan").select(
            "line_id", "file_name", "line_no", "order_id", "order_date", "product_id",
            "customer_id", "quantity_ordered", F.lit("unknown_product").alias("reject_reason"),
        ),
        "orphan_facts",
        mode="overwrite",
    )
    facts = outcomes.filter(F.col("kind") == "fact").select(
        "line_id", "order_id", "order_date", "product_id", "customer_id", "quantity_ordered",
        "amount",
    )
    numbered = assign_surrogate_keys(facts, ["line_id"], "fact_sales_id")
    store_facts(wh, numbered.withColumn("feed_seq", F.lit(None).cast("long")), FILE_BATCH)
    wh.register("fact_sales")


def store_facts(wh: Warehouse, facts: DataFrame, load_batch: int) -> None:
    """Store one load's facts by order year, replacing an earlier attempt of the same load.

    Every load writes the same columns: ``line_id`` names the file line and
    ``feed_seq`` the feed line that a fact came from.
    """
    (
        facts.withColumn("order_year", F.year("order_date"))
        .withColumn("load_batch", F.lit(load_batch))
        .select(*STORED_FACTS.fieldNames())
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("order_year", "load_batch")
        .parquet(wh.path("fact_sales"))
    )


def stored_facts(wh: Warehouse, load_batch: int) -> int:
    """How many facts a load has stored, from the files of its own partitions."""
    try:
        return wh.spark.read.parquet(f"{wh.path('fact_sales')}/order_year=*/load_batch={load_batch}").count()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return 0
        raise


def incremental_file_load(lines: DataFrame, master_raw: DataFrame, wh: Warehouse) -> DataFrame:
    """Load only delivered files that the manifest does not record yet.

    A load first notes the names of its files in ``file_batches``, then writes
    their facts, the stored summaries and last the manifest rows. A load that
    stopped on the way is finished first, with exactly its own files, and
    overwrites what it had written; files that arrived since form the next
    batch. So no file is stored twice. Returns the manifest after the load.
    """
    wh.create_schema()
    load_product_master(master_raw, wh)
    for batch in _unfinished_batches(wh):
        _load_file_batch(lines, master_raw, wh, batch)
    pending = lines.select("file_name").distinct()
    if wh.exists("file_manifest"):
        done = broadcast_if_small(wh.read("file_manifest").select("file_name"))
        pending = pending.join(done, "file_name", "left_anti")
    if not pending.isEmpty():
        batch = uuid.uuid4().hex
        wh.write(
            pending.withColumn("load_batch", F.lit(f"b{batch}")),
            "file_batches",
            mode="overwrite",
            partition_by=["load_batch"],
        )
        _load_file_batch(lines, master_raw, wh, f"b{batch}")
    return wh.read("file_manifest").drop("load_batch")


def _unfinished_batches(wh: Warehouse) -> list[str]:
    """Names of noted loads without manifest rows: at most one per stopped load."""
    if not wh.exists("file_batches"):
        return []
    noted = wh.read("file_batches").select("load_batch").distinct()
    if wh.exists("file_manifest"):
        noted = noted.join(wh.read("file_manifest").select("load_batch"), "load_batch", "left_anti")
    return [row[0] for row in noted.collect()]


def _load_file_batch(lines: DataFrame, master_raw: DataFrame, wh: Warehouse, batch: str) -> None:
    files = wh.read("file_batches").filter(F.col("load_batch") == batch).select("file_name")
    own_lines = lines.join(broadcast_if_small(files), "file_name", "left_semi")
    outcomes = stage_line_outcomes(own_lines, master_raw, wh, batch)
    facts = outcomes.filter(F.col("kind") == "fact").select(
        *[c for c in outcomes_ops.FACT_COLUMNS if c != "fact_sales_id"]
    )
    wh.write(
        facts.withColumn("load_batch", F.lit(batch)).withColumn("order_year", F.year("order_date")),
        "file_facts",
        mode="overwrite",
        partition_by=["load_batch", "order_year"],
    )
    refresh_summaries(wh, wh.read("file_facts"), valid_product_rows(master_raw))
    wh.write(
        outcomes_ops.file_load_manifest(outcomes).withColumn("load_batch", F.lit(batch)),
        "file_manifest",
        mode="overwrite",
        partition_by=["load_batch"],
    )


# ------------------------------------------------------------------ summaries

SUMMARY_REPORTS = {
    "store_analysis": reports.store_product_sales,
    "supplier_performance": reports.supplier_monthly_performance,
    "customer_store_sales": reports.customer_store_sales,
}


def materialize_summary(wh: Warehouse, name: str, facts: DataFrame, valid_rows: DataFrame) -> DataFrame:
    """Replace stored summary ``name`` with its value over the current facts."""
    wh.write(SUMMARY_REPORTS[name](joined_facts(facts, valid_rows)), name, mode="overwrite")
    return wh.read(name)


# ----------------------------------------------------------- master deliveries


def load_customer_master(
    clean_feed: DataFrame, master: DataFrame, wh: Warehouse, as_of: str = AGES_AS_OF
) -> DataFrame:
    """Load the customer master and give ``dim_customers`` the customers' ages.

    One row per customer of the sale lines or the master. Customers that the
    table holds already keep their ``dim_customers_id``. Master rows whose birth
    date is filled but unreadable go to ``rejects_customer_master``.
    """
    wh.write(unreadable_birth_dates(master), "rejects_customer_master", mode="overwrite")
    dimension = customers.customer_table(wh.spark, wh.path("dim_customers"))
    customers.merge_customers(dimension, clean_feed)
    customers.merge_ages(dimension, customer_ages(master, as_of))
    wh.register("dim_customers")
    return customers.dimension_rows(dimension)


def load_store_master(master: DataFrame, valid_products: DataFrame, wh: Warehouse) -> DataFrame:
    """Load a store master delivery into ``dim_stores``, complete for the stores of ``valid_products``.

    Stores keep their ``dim_stores_id`` and what a delivery leaves open. Rows
    without a usable store id go to ``rejects_store_master``.
    """
    wh.write(store_rejects(master), "rejects_store_master", mode="overwrite")
    dimension = KeyedTable(wh.spark, wh.path("dim_stores"), ["store_id"], "dim_stores_id")

    def combine(current: DataFrame | None, new: DataFrame) -> DataFrame:
        if current is None:
            return new
        both = current.alias("c").join(new.alias("i"), "store_id", "full_outer")
        return both.select(
            *[F.col(c) if c == "store_id" else F.coalesce(f"i.{c}", f"c.{c}").alias(c) for c in new.columns]
        )

    stores = store_attributes(master, valid_products)
    dimension.merge(
        stores.select(F.lit(None).cast("long").alias("dim_stores_id"), *stores.columns), combine, []
    )
    wh.register("dim_stores")
    return dimension.read()


def merge_product_delivery(wh: Warehouse, delivery: DataFrame, table: str = "current_products") -> DataFrame:
    """Merge one master delivery (valid rows) into the current-products table.

    Per product the row with the larger ``md_row`` wins, so merging in any
    split gives the same final rows and re-merging a delivery changes
    nothing. Only the buckets of delivered products are written, and known
    products keep their ``dim_products_id``.
    """
    incoming = winning_product_rows(delivery).select(
        "product_id", F.lit(None).cast("long").alias("dim_products_id"), "md_row", "product_name",
        "product_price", "supplier_id", "supplier_name", "store_id", "store_name",
    )
    products = KeyedTable(wh.spark, wh.path(table), ["product_id"], "dim_products_id")
    products.merge(
        incoming,
        lambda current, new: newer_rows(current, new, "product_id", "md_row", ["dim_products_id"]),
        [],
    )
    wh.register(table)
    return products.read()


def merge_price_delivery(wh: Warehouse, delivery: DataFrame, table: str = "product_price_history") -> DataFrame:
    """Splice one master delivery (valid rows) into the stored price history.

    The table keeps every delivered price, and ``valid_from`` only where a
    version starts, so a delivery may also bring prices from between earlier
    ones. Only buckets of delivered products are computed again. Returns the
    versions of all products.
    """
    prices = delivery.filter(F.col("product_id").isNotNull()).select(
        "product_id", "md_row", "product_price", "published_at"
    )
    history = KeyedTable(wh.spark, wh.path(table), ["product_id"])

    def combine(current: DataFrame | None, new: DataFrame) -> DataFrame:
        rows = new if current is None else current.select(*new.columns).unionByName(new)
        rows = rows.dropDuplicates(["md_row"])
        versions = product_price_history(rows).select("md_row", "valid_from", "valid_to")
        return rows.join(versions, "md_row", "left").select(*new.columns, "valid_from", "valid_to")

    history.merge(prices, combine, [])
    wh.register(table)
    return history.read().filter("valid_from IS NOT NULL").drop("published_at")
