"""Erasing the personal data of customers who have long been silent.

Rows stay, so that no count or total changes; only names, genders, ages and
birth dates go, in every stored table that has them and in the older versions
of tables that keep some.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import broadcast_if_small
from salesmart.warehouse.keyed_table import KeyedTable
from salesmart.warehouse.store import Warehouse

# Stored tables with personal data: those columns, by table.
PERSONAL = {
    "dim_customers": ["customer_name", "gender", "age"],
    "customer_name_history": ["customer_name"],
    "rejects_customer_master": ["birth_date"],
    "rejects_sales": ["customer_name", "gender"],
    "line_outcomes": ["customer_name", "gender"],
}

UNTIL, DAYS = "2021-01-01 00:00:00 UTC", 365


def last_seen(feed: DataFrame) -> DataFrame:
    """When the latest sale line of each customer arrived."""
    return (
        feed.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(F.max("arrived_at").alias("last_seen_at"))
    )


def silent(until: str = UNTIL, days: int = DAYS):
    """True where ``last_seen_at`` is more than ``days`` spans of 24 hours before ``until``."""
    bound = F.unix_micros(F.lit(until).cast("timestamp")) - days * 24 * 3600 * 1_000_000
    return F.coalesce(F.unix_micros("last_seen_at") < bound, F.lit(False))


def erase_customers(wh: Warehouse, erased: DataFrame) -> None:
    """Erase the personal data of the customers in ``erased`` (``customer_id``) from all of ``wh``.

    Erasing again changes nothing. Later sales of a customer bring their name back.
    """
    marks = broadcast_if_small(erased.select("customer_id", F.lit(True).alias("_erased")))
    for table, columns in PERSONAL.items():
        if not wh.exists(table):
            continue

        def without_them(rows: DataFrame, columns: list[str] = columns) -> DataFrame:
            kept = {c: F.when(F.col("_erased").isNull(), F.col(c)) for c in columns if c in rows.columns}
            return rows.join(marks, "customer_id", "left").withColumns(kept).select(*rows.columns)

        keyed = KeyedTable(wh.spark, wh.path(table))
        if keyed.exists():
            keyed.rewrite(without_them)
            wh.register(table)
        else:
            # Written aside first: the table is whole there should its own write stop.
            aside = wh.staging_path(table)
            without_them(wh.read(table)).write.parquet(aside)
            # Tables that a stream fills keep a folder per batch, which a later batch goes on from.
            batches = ["batch"] if "batch" in wh.read(table).columns else None
            wh.write(wh.spark.read.parquet(aside), table, mode="overwrite", partition_by=batches)
