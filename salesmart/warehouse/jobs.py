"""Warehouse jobs: each loads a new warehouse from an input folder and returns a table.

The warehouse of a run lives in a new folder under the shared checkpoint
folder. The library functions in ``warehouse.loads`` take any
``Warehouse``, so repeated loads into one warehouse follow the same rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.cleansing import valid_product_rows
from salesmart.operators.customer_ages import AGES_AS_OF
from salesmart.operators.dimensions import customer_name_history
from salesmart.plans.inputs import SalesInputs
from salesmart.session import run_dir
from salesmart.warehouse import loads
from salesmart.warehouse.erasure import DAYS, UNTIL, erase_customers, last_seen, silent
from salesmart.warehouse.store import Warehouse
from salesmart.warehouse.summaries import publish_changes


def new_warehouse(spark: SparkSession, job: str) -> Warehouse:
    """An empty warehouse in a new folder under the shared folder."""
    return Warehouse(spark, f"{run_dir(spark, job)}/warehouse")


def load_product_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """dim_products after loading the product master into an empty warehouse."""
    wh = new_warehouse(spark, "load_product_master")
    wh.create_schema()
    return loads.load_product_master(SalesInputs(spark, base_dir).product_master, wh)


def load_customer_master(
    spark: SparkSession, base_dir: str, as_of: str = AGES_AS_OF
) -> DataFrame:
    """dim_customers after loading the customer master, with ages on ``as_of``."""
    inputs = SalesInputs(spark, base_dir)
    wh = new_warehouse(spark, "load_customer_master")
    return loads.load_customer_master(inputs.clean_feed, inputs.customer_master, wh, as_of)


def erase_inactive_customers(
    spark: SparkSession, base_dir: str, until: str = UNTIL, days: int = DAYS,
    run_root: str | None = None,
) -> DataFrame:
    """dim_customers after erasing those whose last sale arrived over ``days`` days before ``until``.

    The warehouse also holds the history of customer names and the rejected
    master rows, from which the same customers' data goes.
    """
    inputs = SalesInputs(spark, base_dir)
    wh = Warehouse(spark, f"{run_root}/warehouse") if run_root else new_warehouse(spark, "erase_inactive")
    loads.load_customer_master(inputs.clean_feed, inputs.customer_master, wh)
    wh.write(customer_name_history(inputs.clean_feed), "customer_name_history", mode="overwrite")
    seen = last_seen(inputs.sale_feed).withColumn("erased", silent(until, days))
    erase_customers(wh, seen.filter("erased"))
    return wh.read("dim_customers").join(seen, "customer_id", "left").select(
        "customer_id", "last_seen_at", F.coalesce("erased", F.lit(False)).alias("erased"),
        "customer_name", "gender", "age",
    )


def load_store_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """dim_stores after loading the store master and the stores that products name."""
    inputs = SalesInputs(spark, base_dir)
    wh = new_warehouse(spark, "load_store_master")
    return loads.load_store_master(inputs.store_master, inputs.valid_rows, wh)


def load_warehouse_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored facts after a batch load of the delivered files and master."""
    inputs = SalesInputs(spark, base_dir)
    wh = new_warehouse(spark, "load_warehouse_batch")
    return loads.load_warehouse_batch(inputs.pos_file_lines, inputs.product_master, wh)


def file_load_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivered file, what the load made of it, as the manifest records it."""
    inputs = SalesInputs(spark, base_dir)
    wh = new_warehouse(spark, "file_load_manifest")
    return loads.incremental_file_load(inputs.pos_file_lines, inputs.product_master, wh).select(
        "file_name", "lines", "parsed_rows", "accepted_rows", "rejected_rows", "orphan_rows",
        "first_order_date", "last_order_date", "crlf",
    )


def _materialize(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    inputs = SalesInputs(spark, base_dir)
    wh = new_warehouse(spark, f"materialize_{name}")
    return loads.materialize_summary(wh, name, inputs.facts, inputs.valid_rows)


def materialize_store_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored store analysis summary after a refresh."""
    return _materialize(spark, base_dir, "store_analysis")


def materialize_supplier_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored supplier performance summary after a refresh."""
    return _materialize(spark, base_dir, "supplier_performance")


def materialize_customer_store_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored customer store sales summary after a refresh."""
    return _materialize(spark, base_dir, "customer_store_sales")


def publish_summary_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each month of arriving sales changed in the stored summaries."""
    inputs = SalesInputs(spark, base_dir)
    day = F.floor(F.unix_micros("arrived_at") / (24 * 3600 * 1_000_000)).cast("int")
    month = F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), day), "month")
    facts = inputs.clean_feed.withColumn("load_month", month)
    return publish_changes(new_warehouse(spark, "publish_summary_changes"), facts, inputs.valid_rows)


def upsert_product_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current-products table after merging the master, one delivery per publication year.

    The master rows are delivered in the order they were published; each
    year's rows form one delivery, merged in year order.
    """
    valid = valid_product_rows(SalesInputs(spark, base_dir).product_master)
    wh = new_warehouse(spark, "upsert_product_dimension")
    years = [
        r[0]
        for r in valid.select(F.year("published_at").alias("y")).distinct().orderBy("y").collect()
    ]
    table = None
    for year in years:
        delivery = valid.filter(F.year("published_at") == F.lit(year))
        table = loads.merge_product_delivery(wh, delivery)
    if table is None:
        return valid.limit(0).select(
            "product_id", F.lit(None).cast("long").alias("dim_products_id"), "md_row",
            "product_name", "product_price", "supplier_id", "supplier_name", "store_id",
            "store_name",
        )
    return table
