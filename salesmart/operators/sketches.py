"""Approximate aggregates that stay cheap at scale, and frequent product pairs.

* Distinct customers use HyperLogLog++ (``approx_count_distinct``) and
  quantiles use Greenwald-Khanna summaries (``percentile_approx``); both are
  partial aggregates merged after the shuffle, so a hot store costs no more
  than a cold one.
* Heavy hitters use weighted Misra-Gries summaries: every partition keeps at
  most ``k`` counters, summaries are merged by adding counters, and each
  estimate undercounts by at most total / (k + 1). One pass over the facts
  ships at most ``k`` rows per partition through the shuffle.
* Frequent pairs follow A-priori: a pair is never more frequent than either
  product, so only baskets restricted to frequent products are paired.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import broadcast_if_small
from salesmart.session import ensure_checkpoint_dir

# Relative standard deviation asked of HyperLogLog++: 1%, so a 5% error is
# five standard deviations away.
DISTINCT_RSD = 0.01

# Greenwald-Khanna accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers(enriched: DataFrame) -> DataFrame:
    """Approximate distinct customers per store, year and month of order date."""
    dated = enriched.filter(F.col("order_date").isNotNull())
    return dated.groupBy(
        "store_id", F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month")
    ).agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("approx_customers"))


def approx_amount_quantiles(enriched: DataFrame) -> DataFrame:
    """Exact sale count and approximate 50th, 90th and 99th percentile of totals per store."""
    priced = enriched.filter(F.col("total_sale").isNotNull())
    q = F.percentile_approx("total_sale", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return priced.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("sale_lines"), q.alias("_q")
    ).select(
        "store_id",
        "sale_lines",
        *[
            F.col("_q")[i].cast("decimal(18,2)").alias(name)
            for i, name in enumerate(["p50", "p90", "p99"])
        ],
    )


# ---------------------------------------------------------------- heavy hitters

SUMMARY_SCHEMA = "product_id long, units long, is_total boolean"


def misra_gries_partition(k: int):
    """Per-partition weighted Misra-Gries summary of units per product.

    Each Arrow batch is grouped with pandas, merged into the running summary
    and reduced back to ``k`` counters by subtracting the (k+1)-th largest
    counter; the partition's exact total units are emitted as one extra row.
    The function only refers to pandas, so Python workers need nothing else.
    """

    def summarize(batches):
        import pandas as pd

        summary = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            rows = pdf.dropna(subset=["product_id", "quantity_ordered"])
            if rows.empty:
                continue
            units = rows.groupby("product_id")["quantity_ordered"].sum().astype("int64")
            total += int(units.sum())
            merged = pd.concat([summary, units]).groupby(level=0).sum()
            merged = merged[merged > 0]
            if len(merged) > k:
                cut = merged.nlargest(k + 1).iloc[-1]
                merged = merged[merged > cut] - cut
            summary = merged
        out = pd.DataFrame(
            {"product_id": summary.index.astype("int64"), "units": summary.values.astype("int64"),
             "is_total": False}
        )
        total_row = pd.DataFrame({"product_id": [None], "units": [total], "is_total": [True]})
        yield pd.concat([out, total_row], ignore_index=True).astype(
            {"units": "int64", "is_total": "bool"}
        )

    return summarize


def counters_for(share: float) -> int:
    """Counters per summary so that errors stay below share / 200 of all units."""
    return math.ceil(200 / share)


def approx_heavy_hitters(facts: DataFrame, share: float = 0.01) -> DataFrame:
    """Products carrying at least ``share`` of all units, estimated in one pass.

    With ``k = 200 / share`` counters every estimate is at most
    ``share / 200`` of all units below the truth. Products are reported when
    their estimate reaches 0.95 of the threshold: every product at the
    threshold is kept, none below 0.9 of it, and each estimate is within
    0.6% of the exact units.
    """
    summaries = facts.select("product_id", "quantity_ordered").mapInPandas(
        misra_gries_partition(counters_for(share)), SUMMARY_SCHEMA
    )
    ensure_checkpoint_dir(facts.sparkSession)
    summaries = summaries.checkpoint(eager=True)
    total = summaries.filter(F.col("is_total")).agg(F.sum("units")).first()[0] or 0
    estimates = (
        summaries.filter(~F.col("is_total"))
        .groupBy("product_id")
        .agg(F.sum("units").alias("units"))
    )
    return estimates.filter(F.col("units") >= F.lit(0.95 * share * total)).select(
        "product_id", F.col("units").cast("double").alias("units_estimate")
    )


# ---------------------------------------------------------------- product pairs


def frequent_product_pairs(facts: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Product pairs bought together in at least ``min_support`` of all orders (and 2).

    Baskets are the distinct non-NULL products of an order. Only products
    that are themselves frequent enough are paired, so the pairs formed in
    one order are bounded by the number of frequent products, never by the
    order's size.
    """
    ensure_checkpoint_dir(facts.sparkSession)
    # Everything below reads the distinct baskets, so the facts are computed once.
    lines = facts.select("order_id", "product_id").distinct().checkpoint()
    orders = lines.select("order_id").distinct().count()
    need = max(2.0, min_support * orders)
    baskets = lines.filter(F.col("product_id").isNotNull())
    frequent = (
        baskets.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("_orders"))
        .filter(F.col("_orders") >= F.lit(need))
        .select("product_id")
    )
    kept = baskets.join(broadcast_if_small(frequent), "product_id", "left_semi")
    a, b = kept.alias("a"), kept.alias("b")
    pairs = a.join(
        b, (F.col("a.order_id") == F.col("b.order_id")) & (F.col("a.product_id") < F.col("b.product_id"))
    )
    counted = pairs.groupBy(
        F.col("a.product_id").alias("product_a"), F.col("b.product_id").alias("product_b")
    ).agg(F.count(F.lit(1)).alias("orders"))
    return counted.filter(F.col("orders") >= F.lit(need)).withColumn(
        "support", (F.col("orders") / F.lit(float(orders))).cast("double")
    )
