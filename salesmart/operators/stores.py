"""Stores from store master deliveries and the stores that products name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import clean_store_id
from salesmart.operators.customer_ages import birth_date
from salesmart.operators.joins import broadcast_if_small


def filled(text: str) -> Column:
    """The text without the spaces around it, NULL if nothing is left."""
    trimmed = F.trim(F.col(text))
    return F.when(trimmed != "", trimmed)


def latest_filled(value: Column, row: str) -> Column:
    """Of the rows that have ``value``, that of the last one by ``row``."""
    return F.max_by(value, F.when(value.isNotNull(), F.col(row)))


def store_rejects(master: DataFrame) -> DataFrame:
    """Store master rows without a usable store id."""
    return master.filter(clean_store_id("store_id").isNull()).withColumn("reject_reason", F.lit("store_id"))


def store_attributes(master: DataFrame, valid_products: DataFrame) -> DataFrame:
    """Every store of the master or of a valid product row: name, city and opening date.

    Each value comes from the store's latest master row that has it, so a later
    gap never erases one. Stores that the master leaves unnamed take their name
    from the latest product row that has one.
    """
    delivered = (
        master.withColumn("store_id", clean_store_id("store_id"))
        .filter("store_id IS NOT NULL")
        .groupBy("store_id")
        .agg(
            latest_filled(filled("store_name"), "sm_row").alias("_name"),
            latest_filled(filled("city"), "sm_row").alias("city"),
            latest_filled(birth_date("opened_on"), "sm_row").alias("opened_on"),
        )
    )
    selling = (
        valid_products.filter("store_id IS NOT NULL")
        .groupBy("store_id")
        .agg(latest_filled(filled("store_name"), "md_row").alias("_product_name"))
    )
    return delivered.join(selling, "store_id", "full_outer").select(
        "store_id", F.coalesce("_name", "_product_name").alias("store_name"), "city", "opened_on"
    )


def comparable_store_growth(enriched: DataFrame, stores: DataFrame) -> DataFrame:
    """Yearly revenue growth of stores open since the year before or longer, singly and together.

    A store counts in a year if it had opened by 1 January of the year before
    and sold in both years. The row with a NULL store sums up the year's stores.
    """
    yearly = enriched.groupBy(F.year("order_date").alias("order_year"), "store_id").agg(
        F.coalesce(F.sum("total_sale"), F.lit(0)).cast("decimal(28,2)").alias("revenue")
    )
    years = Window.partitionBy("store_id").orderBy("order_year")
    opened = broadcast_if_small(stores.filter("opened_on IS NOT NULL").select("store_id", "opened_on"))
    compared = (
        yearly.filter("order_year IS NOT NULL")
        .withColumn("_before", F.lag("order_year").over(years))
        .withColumn("prev_revenue", F.lag("revenue").over(years))
        .filter(F.col("_before") == F.col("order_year") - 1)
        .join(opened, "store_id")
        .filter(F.col("opened_on") <= F.make_date("_before", F.lit(1), F.lit(1)))
        .select("order_year", "store_id", "revenue", "prev_revenue")
    )
    together = compared.groupBy("order_year").agg(
        F.lit(None).cast("long").alias("store_id"),
        *[F.sum(c).cast("decimal(28,2)").alias(c) for c in ("revenue", "prev_revenue")],
    )
    growth = F.col("revenue").cast("double") / F.col("prev_revenue").cast("double") - 1
    return compared.unionByName(together).withColumn(
        "growth", F.when(F.col("prev_revenue") != 0, growth)
    )
