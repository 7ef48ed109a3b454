"""Batch jobs: each reads an input folder and returns its report as a DataFrame.

Every job takes ``(spark, base_dir)`` where ``base_dir`` holds the raw
tables ``product_master``, ``sale_feed`` and ``pos_file_lines`` as Parquet.
Parameters of a report are keyword arguments with the defaults shown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions import ntz_epoch_seconds
from salesmart.operators import (
    cleansing,
    dimensions,
    duplicates,
    graph,
    joins,
    keys,
    loads,
    order_dates,
    sketches,
    stores,
)
from salesmart.sources import dimension_lookup, join_text
from salesmart.operators.customer_ages import AGES_AS_OF, customer_ages
from salesmart.plans import analytics, recommendations, reports, retention
from salesmart.plans.inputs import SalesInputs
from salesmart.session import run_dir
from salesmart.sources.csv_lines import parse_transaction_lines as _parse_lines
from salesmart.warehouse.loads import merge_price_delivery
from salesmart.warehouse.store import JOB_DATABASE, Warehouse, store_table

DEFAULT_SUPPLIER = "Norvane, Inc."
DEFAULT_STORE = "Circuit Corner"
DEFAULT_YEAR = 2019


# ------------------------------------------------------------------ cleansing


def parse_transaction_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered transaction lines split by position into seven text fields."""
    return _parse_lines(SalesInputs(spark, base_dir).pos_file_lines)


def clean_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed transaction rows that can be stored."""
    return cleansing.clean_transactions(SalesInputs(spark, base_dir).pos_file_lines)


def split_transaction_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transaction rows that cannot be stored, with the first broken rule.

    The rows are written to the rejects table ``rejects_transactions``.
    """
    rejects = cleansing.split_transaction_rejects(SalesInputs(spark, base_dir).pos_file_lines)
    return store_table(rejects, "split_transaction_rejects", "rejects_transactions")


def clean_product_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid product master rows, numbered in master order."""
    return cleansing.clean_product_master(SalesInputs(spark, base_dir).product_master)


def clean_sale_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sale feed with order times parsed and zero dates repaired."""
    return SalesInputs(spark, base_dir).clean_feed


def repair_zero_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale lines with an all-zero date and the epoch that replaces it."""
    return cleansing.repair_zero_dates(SalesInputs(spark, base_dir).sale_feed)


# ---------------------------------------------------------------------- joins


def enrich_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale lines enriched with their product's current master row."""
    return SalesInputs(spark, base_dir).enriched.select(*joins.ENRICHED_COLUMNS)


def enrich_sales_as_of_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale lines enriched with the master row current when each arrived."""
    inputs = SalesInputs(spark, base_dir)
    return joins.enrich_sales_as_of_arrival(inputs.clean_feed, inputs.valid_rows).select(
        *joins.ENRICHED_COLUMNS
    )


def star_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts joined to every valid product row of their product."""
    return SalesInputs(spark, base_dir).joined.select(
        "feed_seq", "md_row", "product_id", "supplier_id", "store_id", "order_date",
        "quantity_ordered",
    )


def check_product_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale lines whose product has no valid master row.

    The orphan lines are written to the quarantine table ``orphan_sales``, the
    valid ones to ``checked_sales`` for the jobs that go on with them.
    """
    inputs = SalesInputs(spark, base_dir)
    valid, orphans = joins.check_product_keys(inputs.sale_feed, inputs.valid_rows)
    store_table(valid, "check_product_keys", "checked_sales")
    stored = store_table(orphans, "check_product_keys", "orphan_sales")
    return stored.select("feed_seq", "order_id", "product_id")


# ------------------------------------------------------------------ reports


def supplier_sales_drilldown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units per supplier, year, quarter and month."""
    return reports.supplier_sales_drilldown(SalesInputs(spark, base_dir).joined)


def supplier_product_rollup(
    spark: SparkSession, base_dir: str, supplier_name: str = DEFAULT_SUPPLIER,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Units per product and month of one supplier and year, rolled up."""
    return reports.supplier_product_rollup(
        SalesInputs(spark, base_dir).joined, supplier_name, year
    )


def top_weekend_products(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """Products with the most weekend sale lines."""
    return reports.top_weekend_products(SalesInputs(spark, base_dir).facts, n)


def product_quarterly_sales(
    spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Units per product and quarter of one year."""
    return reports.product_quarterly_sales(SalesInputs(spark, base_dir).facts, year)


def missing_date_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts without an order date."""
    return reports.missing_date_sales(SalesInputs(spark, base_dir).facts)


def store_product_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units per store and product."""
    return reports.store_product_sales(SalesInputs(spark, base_dir, order_times=False).joined)


def store_monthly_slice(
    spark: SparkSession, base_dir: str, store_name: str = DEFAULT_STORE
) -> DataFrame:
    """Units per store, product and month of one store name."""
    return reports.store_monthly_slice(SalesInputs(spark, base_dir).joined, store_name)


def supplier_monthly_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units per supplier and calendar month."""
    return reports.supplier_monthly_performance(SalesInputs(spark, base_dir).joined)


def top_customers(
    spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR, n: int = 5
) -> DataFrame:
    """Customers with the most units in a year."""
    return reports.top_customers(SalesInputs(spark, base_dir).facts, year, n)


def customer_store_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units per store, customer and calendar month."""
    return reports.customer_store_sales(SalesInputs(spark, base_dir).joined)


def store_quarterly_sales(
    spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Units per store and quarter of one year."""
    return reports.store_quarterly_sales(SalesInputs(spark, base_dir).joined, year)


def store_monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Money and units per store, year and month."""
    return reports.store_monthly_revenue(SalesInputs(spark, base_dir).enriched)


def supplier_yearly_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units per supplier and year against the previous year."""
    return reports.supplier_yearly_growth(SalesInputs(spark, base_dir).enriched)


def product_rank_within_store(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Best-selling products of each store."""
    return reports.product_rank_within_store(SalesInputs(spark, base_dir, order_times=False).enriched, k)


def top_products_per_supplier(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Products earning the most money for each supplier."""
    return reports.top_products_per_supplier(SalesInputs(spark, base_dir, order_times=False).enriched, k)


def customer_purchase_span(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: first and last order, orders, lines, units and money."""
    return reports.customer_purchase_span(SalesInputs(spark, base_dir).enriched)


def order_basket_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order: lines, products, units and value."""
    return reports.order_basket_summary(SalesInputs(spark, base_dir).enriched)


def sales_cube_store_supplier_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units by store, supplier and quarter with all subtotals."""
    return reports.sales_cube_store_supplier_quarter(SalesInputs(spark, base_dir).enriched)


def weekday_hour_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale lines and units by day of week and hour."""
    return reports.weekday_hour_profile(SalesInputs(spark, base_dir).facts)


def store_revenue_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each store's yearly money and share of the year."""
    return reports.store_revenue_share(SalesInputs(spark, base_dir).enriched)


def customer_repeat_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year, buying and returning customers."""
    return reports.customer_repeat_rate(SalesInputs(spark, base_dir).facts)


def supplier_cumulative_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units per supplier and month with the year-to-date total."""
    return reports.supplier_cumulative_units(SalesInputs(spark, base_dir).enriched)


# ------------------------------------------------------------ data quality


def reject_reason_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected rows per source table and first broken rule."""
    inputs = SalesInputs(spark, base_dir)
    lines = cleansing.split_transaction_rejects(inputs.pos_file_lines).select(
        F.lit("pos_file_lines").alias("source"), "reject_reason"
    )
    master = cleansing.product_master_rejects(inputs.product_master).select(
        F.lit("product_master").alias("source"), "reject_reason"
    )
    return (
        lines.unionByName(master)
        .groupBy("source", "reject_reason")
        .agg(F.count(F.lit(1)).alias("rejected_rows"))
    )


def load_control_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row reconciling the batch load of the delivered transaction lines."""
    inputs = SalesInputs(spark, base_dir)
    return loads.load_control_totals(loads.line_outcomes(inputs.pos_file_lines, inputs.valid_rows))


def duplicate_delivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale lines the feed delivered again, with the first delivery and delay."""
    return duplicates.duplicate_delivery_report(SalesInputs(spark, base_dir).sale_feed)


def duplicate_file_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines written twice in a row by a shop export."""
    return duplicates.duplicate_file_lines(SalesInputs(spark, base_dir).pos_file_lines)


def orphan_sales_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale lines of products missing from the master, per missing product."""
    inputs = SalesInputs(spark, base_dir)
    _, orphans = joins.check_product_keys(inputs.sale_feed, inputs.valid_rows)
    return orphans.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("sale_lines"),
        F.sum("quantity_ordered").cast("long").alias("units"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )


def supplier_name_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supplier ids with more than one name in the product master."""
    return dimensions.supplier_name_conflicts(SalesInputs(spark, base_dir).valid_rows)


def product_master_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products whose valid master rows disagree."""
    return dimensions.product_master_conflicts(SalesInputs(spark, base_dir).valid_rows)


def unsold_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products in the master that no sale line names."""
    inputs = SalesInputs(spark, base_dir)
    sold = joins.broadcast_if_small(
        inputs.sale_feed.filter(F.col("product_id").isNotNull()).select("product_id").distinct()
    )
    return (
        joins.winning_product_rows(inputs.valid_rows)
        .join(sold, "product_id", "left_anti")
        .select("product_id", "product_name", "supplier_id", "store_id")
    )


def validate_sale_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale lines with at least one data issue, and the issues in order.

    The flagged lines are stored once; lines too long to store are copied
    from them to the quarantine table ``quarantine_sale_feed``.
    """
    inputs = SalesInputs(spark, base_dir)
    flagged = store_table(
        validated_feed(inputs).filter(F.size("issues") > 0), "validate_sale_feed", "flagged_sale_feed"
    )
    store_table(
        flagged.filter(F.array_contains("issues", "too_long")),
        "validate_sale_feed",
        "quarantine_sale_feed",
    )
    return flagged.select("feed_seq", "issues")


def validated_feed(inputs: SalesInputs) -> DataFrame:
    """Every sale line with its list of issues."""
    flagged = joins.with_known_product(inputs.sale_feed, inputs.valid_rows)
    return flagged.withColumn("issues", cleansing.sale_feed_issues(F.col("_known_product"))).drop(
        "_known_product"
    )


def late_arrival_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale lines per bucket of delay between order time and arrival."""
    feed = SalesInputs(spark, base_dir).clean_feed
    lag = F.unix_micros("arrived_at") - ntz_epoch_seconds("order_date") * F.lit(1_000_000)
    minute = 60 * 1_000_000
    bucket = (
        F.when(F.col("order_date").isNull(), F.lit("unknown"))
        .when(lag < 0, F.lit("negative"))
        .when(lag < minute, F.lit("under_1m"))
        .when(lag < 60 * minute, F.lit("1m_1h"))
        .when(lag < 24 * 60 * minute, F.lit("1h_1d"))
        .when(lag < 7 * 24 * 60 * minute, F.lit("1d_7d"))
        .otherwise(F.lit("over_7d"))
    )
    return feed.groupBy(bucket.alias("lag_bucket")).agg(F.count(F.lit(1)).alias("sale_lines"))


# ------------------------------------------------------------- dimensions


def build_customer_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """dim_customers from the sale feed: latest name and gender per customer."""
    recency = dimensions.latest_key("order_date", "order_id", "feed_seq")
    dim = dimensions.build_customer_dimension(SalesInputs(spark, base_dir).clean_feed, recency)
    return store_table(dim, "build_customer_dimension", "dim_customers")


def assign_fact_surrogate_keys(spark: SparkSession, base_dir: str, start: int = 1) -> DataFrame:
    """Gap-free surrogate keys for every sale line in arrival order."""
    feed = SalesInputs(spark, base_dir).sale_feed.select("feed_seq")
    return keys.assign_surrogate_keys(feed, ["feed_seq"], "fact_sales_id", start=start).select(
        "feed_seq", "fact_sales_id"
    )


def customer_name_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dated versions of each customer's name, written as a history table."""
    history = dimensions.customer_name_history(SalesInputs(spark, base_dir).clean_feed)
    return store_table(history, "customer_name_history", "customer_name_history")


def product_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dated price versions of each product, merged into a stored history table."""
    wh = Warehouse(spark, run_dir(spark, "product_price_history"), JOB_DATABASE)
    history = merge_price_delivery(wh, SalesInputs(spark, base_dir).valid_rows)
    return history.select("product_id", "md_row", "product_price", "valid_from", "valid_to")


def comparable_store_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly growth of the stores that are open long enough to compare."""
    inputs = SalesInputs(spark, base_dir)
    known = stores.store_attributes(inputs.store_master, inputs.valid_rows)
    return stores.comparable_store_growth(inputs.enriched, known)


def predict_returning_customers(
    spark: SparkSession, base_dir: str, until: str = "2020-07-01", days: int = 90
) -> DataFrame:
    """How likely each customer is to buy again within ``days`` days from ``until`` on."""
    return retention.predict_returning_customers(SalesInputs(spark, base_dir).facts, until, days)


def recover_order_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts without an order date, with the date that the rest of their order gives.

    All facts are stored by the year of the date known for them, as
    ``sales_jobs.recovered_sales``.
    """
    inputs = SalesInputs(spark, base_dir)
    dated = order_dates.with_recovered_dates(inputs.facts, inputs.clean_feed)
    wh = Warehouse(spark, run_dir(spark, "recover_order_dates"), JOB_DATABASE)
    year = F.year(F.coalesce("recovered_date", "order_date"))
    wh.write(dated.withColumn("order_year", year), "recovered_sales", "overwrite", ["order_year"])
    return (
        wh.read("recovered_sales", dated.schema)
        .filter(order_dates.missing_order_time())
        .select("feed_seq", "order_id", "order_date", "recovered_date")
    )


def supplier_identity_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supplier ids grouped into identities linked through shared names."""
    return graph.supplier_identity_groups(SalesInputs(spark, base_dir).valid_rows)


def supplier_identity_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units and money per supplier identity and year."""
    inputs = SalesInputs(spark, base_dir)
    return reports.supplier_identity_sales(
        inputs.enriched, graph.supplier_identity_groups(inputs.valid_rows)
    )


def customer_store_loyalty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's main store and its share of the customer's units."""
    return reports.customer_store_loyalty(SalesInputs(spark, base_dir).enriched)


def store_sales_by_age_group(
    spark: SparkSession, base_dir: str, as_of: str = AGES_AS_OF
) -> DataFrame:
    """Customers, units and money per store and ten-year age group."""
    inputs = SalesInputs(spark, base_dir)
    return reports.store_sales_by_age_group(
        inputs.enriched, customer_ages(inputs.customer_master, as_of)
    )


def customer_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many customers of each first-order month still buy in later months."""
    return reports.customer_cohort_retention(SalesInputs(spark, base_dir).facts)


def product_price_changes_vs_demand(
    spark: SparkSession, base_dir: str, days: int = 30
) -> DataFrame:
    """Units sold before and after each product price change."""
    inputs = SalesInputs(spark, base_dir)
    history = dimensions.product_price_history(inputs.valid_rows)
    return reports.product_price_changes_vs_demand(inputs.facts, history, days)


def recommend_products(
    spark: SparkSession, base_dir: str, k: int = 5, until: str | None = None
) -> DataFrame:
    """Products that each customer has not bought yet, best first."""
    inputs = SalesInputs(spark, base_dir, order_times=until is not None)
    return recommendations.recommend_products(inputs.enriched, k, until)


def lookup_products_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw master rows of exactly the products the sale feed names."""
    inputs = SalesInputs(spark, base_dir)
    return dimension_lookup.restrict_to_keys(
        inputs.product_master, inputs.sale_feed.select("product_id")
    )


def write_join_result_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched sales rendered as a heading and eleven labelled lines each.

    The rendered sales are stored once, then written as gzip-compressed text
    files (each sale's twelve lines together and in order) beside them.
    """
    results = store_table(
        join_text.join_results(SalesInputs(spark, base_dir, order_times=False).enriched),
        "write_join_result_text",
        "join_results",
    )
    join_text.write_join_result_text(results, f"{run_dir(spark, 'write_join_result_text')}/text")
    return join_text.join_result_lines(results)


# ------------------------------------------------------- approximate and analytic


def approx_distinct_customers_per_store_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct customers per store and month."""
    return sketches.approx_distinct_customers(SalesInputs(spark, base_dir).enriched)


def approx_amount_quantiles_per_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of sale totals per store."""
    return sketches.approx_amount_quantiles(SalesInputs(spark, base_dir, order_times=False).enriched)


def approx_heavy_hitter_products(
    spark: SparkSession, base_dir: str, share: float = 0.01
) -> DataFrame:
    """Products carrying at least ``share`` of all units, found in one pass."""
    return sketches.approx_heavy_hitters(SalesInputs(spark, base_dir, order_times=False).facts, share)


def frequent_product_pairs(
    spark: SparkSession, base_dir: str, min_support: float = 0.001
) -> DataFrame:
    """Product pairs bought together in many orders."""
    return sketches.frequent_product_pairs(SalesInputs(spark, base_dir, order_times=False).facts, min_support)


def product_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next quarter's units per product from past quarterly sales."""
    return analytics.product_demand_forecast(SalesInputs(spark, base_dir).facts)


def customer_segments(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Customers clustered by recency, frequency and money."""
    return analytics.customer_segments(SalesInputs(spark, base_dir).facts, k)


def unusual_sale_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale lines whose totals are unusually high for their product."""
    return analytics.unusual_sale_amounts(SalesInputs(spark, base_dir).enriched)


def date_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """The calendar of every year with orders, one row per day."""
    return dimensions.order_date_dimension(SalesInputs(spark, base_dir).clean_feed)
