"""Product recommendations learned from what all customers bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.joins import join_in_parts
from salesmart.operators.keys import assign_surrogate_keys
from salesmart.session import ensure_checkpoint_dir


# Rows of candidates and purchases that one task compares, and the most products
# that are broadcast to look up candidates.
ROWS_PER_TASK = 500_000
BROADCAST_PRODUCTS = 1_000_000


def recommend_products(enriched: DataFrame, k: int = 5, until: str | None = None) -> DataFrame:
    """Per customer, the ``k`` best products that they have not bought yet.

    A product's score is its number of distinct buyers times one plus the share
    of the customer's products that come from the product's store. Within a store
    the order by buyers holds, so a customer with m products of a store needs no
    more than its first m + k, and of stores new to them no more than the first
    n + k products overall. These candidates hold the exact k best, and the work
    grows with the purchases, not with customers times products. With ``until``
    only orders before that time count. Fewer than ``k`` rows come only for
    customers with fewer products left.

    Candidates and purchases meet in one shuffle whose tasks grow in number with
    the rows, so that a task's memory does not depend on the size of the input.
    """
    ensure_checkpoint_dir(enriched.sparkSession)
    sales = enriched.filter(F.col("customer_id").isNotNull())
    if until is not None:
        sales = sales.filter(F.col("order_date") < F.lit(until).cast("timestamp_ntz"))
    bought = sales.select("customer_id", "product_id", "store_id").distinct().checkpoint()

    buyers = bought.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("buyers"), F.first("store_id").alias("store_id")
    )
    in_store = Window.partitionBy("store_id").orderBy("place")
    popular = _ranked(buyers).withColumn("_store_place", F.row_number().over(in_store))
    by_customer = Window.partitionBy("customer_id")
    per_store = (
        bought.groupBy("customer_id", "store_id")
        .agg(F.count(F.lit(1)).alias("_here"))
        .withColumn("_products", F.sum("_here").over(by_customer))
        .withColumn("_first", F.row_number().over(by_customer.orderBy("store_id")) == 1)
        .checkpoint()
    )
    most = per_store.agg(
        F.max("_here").alias("here"),
        F.max("_products").alias("products"),
        F.sum(2 * F.col("_here") + k + F.when(F.col("_first"), F.col("_products") + k).otherwise(0)).alias("rows"),
    ).first()

    overall = _at_places(
        per_store.filter("_first").select(
            "customer_id", F.lit(0.0).alias("_share"),
            F.explode(F.sequence(F.lit(1).cast("long"), F.col("_products") + k)).alias("_place"),
        ),
        popular.filter(F.col("place") <= (most.products or 0) + k).withColumn("_place", F.col("place")),
    )
    own_stores = _at_places(
        per_store.select(
            "customer_id", "store_id", (F.col("_here") / F.col("_products")).alias("_share"),
            F.explode(F.sequence(F.lit(1).cast("long"), F.col("_here") + k)).alias("_store_place"),
        ).select("customer_id", "_share", F.struct("store_id", "_store_place").alias("_place")),
        popular.withColumn("_store_place", F.col("_store_place").cast("long"))
        .filter(F.col("_store_place") <= (most.here or 0) + k)
        .withColumn("_place", F.struct("store_id", "_store_place")),
    )
    # A product of an own store that only ``overall`` brings has k better ones of
    # that store before it, so its score without the share changes no result.
    purchases = bought.select("customer_id", "product_id", F.lit(None).cast("double").alias("score"))
    tasks = -(-(most.rows or 1) // ROWS_PER_TASK)
    scored = (
        overall.union(own_stores)
        .union(purchases)
        .repartition(tasks, "customer_id")
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"), F.count_if(F.col("score").isNull()).alias("_bought"))
        .filter(F.col("_bought") == 0)
    )
    best_first = by_customer.orderBy(F.col("score").desc(), "product_id")
    return (
        scored.withColumn("rank", F.row_number().over(best_first))
        .filter(F.col("rank") <= k)
        .select("customer_id", "rank", "product_id", "score")
    )


def _at_places(wanted: DataFrame, products: DataFrame) -> DataFrame:
    """The products at the wanted ``_place``s with their scores.

    Nearly all customers want the first places, so products too many to
    broadcast are joined in parts.
    """
    products = products.select("_place", "product_id", "buyers")
    if products.count() <= BROADCAST_PRODUCTS:
        found = wanted.join(F.broadcast(products), "_place")
    else:
        found = join_in_parts(wanted, products, "_place", "customer_id")
    return found.select("customer_id", "product_id", (F.col("buyers") * (1 + F.col("_share"))).alias("score"))


def _ranked(buyers: DataFrame) -> DataFrame:
    """Products with their place from 1 by buyers, most first."""
    ordered = buyers.withColumn("_fewest", -F.col("buyers"))
    return assign_surrogate_keys(ordered, ["_fewest", "product_id"], "place").drop("_fewest")
