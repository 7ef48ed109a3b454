"""Joins of sales with product master data.

Sales are the large, growing side; the product side is one row per product
or per product row. A hot product (one product on a large share of lines)
makes a shuffled join on ``product_id`` skewed, so the product side is
broadcast whenever its estimated size is under a checked limit. Above the
limit the planner's sort-merge join is kept and adaptive execution splits
skewed partitions at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.schemas import MONEY

# Largest optimizer size estimate, in bytes, of a side we broadcast. The
# estimate comes from file sizes and column widths, so it grows with the data
# and is checked on every call rather than assumed.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

# Tasks among which a stream's sales of one product are dealt in a shuffled join.
PARTS = 16

# Columns a sale takes from its product row.
PRODUCT_ATTRIBUTES = [
    "product_name",
    "product_price",
    "supplier_id",
    "supplier_name",
    "store_id",
    "store_name",
]

# Columns of an enriched sale, in output order.
ENRICHED_COLUMNS = [
    "feed_seq",
    "order_id",
    "order_date",
    "customer_id",
    "product_id",
    "customer_name",
    "gender",
    "quantity_ordered",
    "product_name",
    "product_price",
    "supplier_name",
    "store_name",
    "total_sale",
]

# Columns of a stored fact, in output order.
FACT_COLUMNS = [
    "feed_seq",
    "order_id",
    "order_date",
    "product_id",
    "customer_id",
    "quantity_ordered",
    "amount",
]


def estimated_size_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of a DataFrame, or None when unavailable."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def is_small(df: DataFrame, limit_bytes: int | None = None) -> bool:
    """True when the optimizer estimates ``df`` within the limit, by default ``BROADCAST_LIMIT_BYTES``."""
    size = estimated_size_bytes(df)
    return size is not None and size <= (BROADCAST_LIMIT_BYTES if limit_bytes is None else limit_bytes)


def broadcast_if_small(df: DataFrame, limit_bytes: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when its estimated size is within the limit.

    The limit defaults to ``BROADCAST_LIMIT_BYTES``. Otherwise ``df`` is
    returned unchanged and the planner picks a shuffled join, which adaptive
    execution can still turn into a broadcast once the real size is known,
    or split when a key is skewed.
    """
    return F.broadcast(df) if is_small(df, limit_bytes) else df


def sale_total(quantity: str = "quantity_ordered", price: str = "product_price"):
    """Exact quantity times price as DECIMAL(18,2); NULL if either is NULL."""
    return (F.col(quantity).cast("decimal(10,0)") * F.col(price)).try_cast(MONEY)


def winning_product_rows(valid_rows: DataFrame) -> DataFrame:
    """One row per product: its valid row with the largest ``md_row``.

    Computed with ``max_by`` so each partition pre-aggregates before the
    shuffle; repeated master rows never multiply a sale.
    """
    others = [c for c in valid_rows.columns if c != "product_id"]
    return (
        valid_rows.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.max_by(F.struct(*others), "md_row").alias("_w"))
        .select("product_id", "_w.*")
    )


def enrich_with(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Inner lookup join of sales with one product row per product id.

    ``sales`` need a ``feed_seq``. A stream's plan is not adapted to skew at run
    time, so there a product side too large to broadcast is joined in parts.
    """
    side = products.select("product_id", "md_row", *PRODUCT_ATTRIBUTES)
    known = sales.filter(F.col("product_id").isNotNull())
    if sales.isStreaming and not is_small(side):
        joined = join_in_parts(known, side, "product_id", "feed_seq")
    else:
        joined = known.join(broadcast_if_small(side), "product_id")
    return joined.withColumn("total_sale", sale_total())


def join_in_parts(rows: DataFrame, side: DataFrame, key: str, spread_by: str, parts: int = PARTS) -> DataFrame:
    """Inner join on ``key`` that deals the rows of one key to ``parts`` tasks.

    Every row of ``side`` is repeated once per part, and a row joins the copy
    that the hash of ``spread_by`` names.
    """
    copies = side.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    spread = rows.withColumn("_part", F.pmod(F.xxhash64(spread_by), F.lit(parts)).cast("int"))
    return spread.join(copies, [key, "_part"]).drop("_part")


def enrich_sales(clean_feed: DataFrame, valid_rows: DataFrame) -> DataFrame:
    """Sale lines enriched with their product's winning row and the sale total.

    At most one row per line: lines whose product is NULL or has no valid row
    are dropped; repeated deliveries stay separate rows. The result keeps
    ``supplier_id``, ``store_id``, ``md_row`` and ``arrived_at`` beside the
    enriched columns for the reports built on it.
    """
    return enrich_with(clean_feed, winning_product_rows(valid_rows))


def sale_facts(enriched: DataFrame) -> DataFrame:
    """Fact rows of enriched sales: ``amount`` is the sale total."""
    return enriched.select(
        *[c for c in FACT_COLUMNS if c != "amount"], F.col("total_sale").alias("amount")
    )


def star_join(facts: DataFrame, valid_rows: DataFrame) -> DataFrame:
    """Each fact joined to every valid product row of its product.

    A product with several valid rows multiplies its facts, as a star join on
    a non-unique dimension key does. ``supplier_id``, ``store_id`` and the
    names come from the product row.
    """
    side = broadcast_if_small(
        valid_rows.filter(F.col("product_id").isNotNull()).select(
            "product_id", "md_row", "supplier_id", "supplier_name", "store_id", "store_name"
        )
    )
    return facts.join(side, "product_id")


def product_keys(valid_rows: DataFrame) -> DataFrame:
    """Distinct non-NULL product ids of the valid product rows."""
    return valid_rows.filter(F.col("product_id").isNotNull()).select("product_id").distinct()


def check_foreign_key(
    facts: DataFrame, dimension: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split facts into (valid, orphans) by whether ``key`` exists in the dimension.

    Orphans carry a non-NULL key the dimension lacks; a NULL key is valid,
    as a nullable foreign key is. The dimension's distinct keys are
    broadcast when small enough.
    """
    keys = broadcast_if_small(
        dimension.filter(F.col(key).isNotNull()).select(key).distinct()
    )
    present = facts.filter(F.col(key).isNotNull())
    orphans = present.join(keys, key, "left_anti").select(*facts.columns)
    known = present.join(keys, key, "left_semi").select(*facts.columns)
    valid = known.unionByName(facts.filter(F.col(key).isNull()))
    return valid, orphans


def check_product_keys(feed: DataFrame, valid_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split sale lines into (valid, orphans) by the product dimension.

    Orphans name a product with no valid row. A NULL product is not an
    orphan: such lines stay with the valid ones.
    """
    return check_foreign_key(feed, valid_rows, "product_id")


def with_known_product(feed: DataFrame, valid_rows: DataFrame) -> DataFrame:
    """The feed with ``_known_product``: true when its product has a valid row."""
    keys = broadcast_if_small(product_keys(valid_rows).withColumn("_known_product", F.lit(True)))
    return feed.join(keys, "product_id", "left").withColumn(
        "_known_product", F.coalesce(F.col("_known_product"), F.lit(False))
    )


def product_versions_as_of(valid_rows: DataFrame) -> DataFrame:
    """Time intervals over which one product row is the product's winner.

    At time t a product's winner is its valid row with the largest ``md_row``
    among rows published at or before t. The winner can only change at a
    publication time, so each distinct publication time starts an interval
    ``[valid_from, valid_to)`` that ends at the next one (NULL for the last).
    The window runs per product over its master rows only.
    """
    per_time = (
        valid_rows.filter(F.col("product_id").isNotNull())
        .groupBy("product_id", "published_at")
        .agg(F.max(F.struct("md_row", *PRODUCT_ATTRIBUTES)).alias("_top"))
    )
    by_time = Window.partitionBy("product_id").orderBy("published_at")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_time.select(
        "product_id",
        F.col("published_at").alias("valid_from"),
        F.lead("published_at").over(by_time).alias("valid_to"),
        F.max("_top").over(so_far).alias("_winner"),
    ).select("product_id", "valid_from", "valid_to", "_winner.*")


def enrich_sales_as_of_arrival(clean_feed: DataFrame, valid_rows: DataFrame) -> DataFrame:
    """Sale lines enriched with the product row that was winning when each arrived.

    A range join on the winner intervals: every sale matches at most one
    interval of its product, so no per-sale aggregation is needed. Sales
    that arrived before any row of their product was published are dropped.
    """
    versions = broadcast_if_small(product_versions_as_of(valid_rows))
    cond = (
        (F.col("s.product_id") == F.col("v.product_id"))
        & (F.col("s.arrived_at") >= F.col("v.valid_from"))
        & (F.col("v.valid_to").isNull() | (F.col("s.arrived_at") < F.col("v.valid_to")))
    )
    joined = (
        clean_feed.filter(F.col("product_id").isNotNull())
        .alias("s")
        .join(versions.alias("v"), cond)
        .select("s.*", "v.md_row", *[F.col(f"v.{c}") for c in PRODUCT_ATTRIBUTES])
    )
    return joined.withColumn("total_sale", sale_total())


def sales_with_delivered_product(clean_feed: DataFrame, valid_rows: DataFrame) -> DataFrame:
    """Sale lines with the product row they are stored with, and from when on.

    That is the row winning when the sale arrived. A sale that came before its
    product takes the row winning at the product's first publication, and
    ``stored_from`` is that time instead of the arrival. Sales whose product has
    no row yet are left out.
    """
    in_time = Window.partitionBy("product_id").orderBy("valid_from")
    versions = product_versions_as_of(valid_rows).select(
        "product_id", "valid_from", "valid_to", "product_price",
        F.lag("valid_from").over(in_time).isNull().alias("first"),
    )
    cond = (
        (F.col("s.product_id") == F.col("v.product_id"))
        & (F.col("v.first") | (F.col("s.arrived_at") >= F.col("v.valid_from")))
        & (F.col("v.valid_to").isNull() | (F.col("s.arrived_at") < F.col("v.valid_to")))
    )
    joined = clean_feed.alias("s").join(broadcast_if_small(versions).alias("v"), cond)
    return joined.select(
        "s.*", "v.product_price", F.greatest("s.arrived_at", "v.valid_from").alias("stored_from")
    ).withColumn("amount", sale_total())
