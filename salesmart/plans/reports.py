"""OLAP reports over the star schema.

Inputs are one of three shapes:

* joined rows (``operators.joins.star_join``): a fact per valid product row
  of its product, so duplicate master rows multiply facts as in a star join;
* enriched sales (``operators.joins.enrich_sales``): one row per sale, under
  its product's winning row;
* facts (``operators.joins.sale_facts``): one row per enriched sale.

``total_sales`` and ``units`` are always summed quantities, never money;
money is ``revenue`` or ``amount``. Every report is a declarative plan:
group-bys get partial aggregation before the shuffle, rankings use window
functions with a rank filter (which Spark turns into a per-partition group
limit), and top-n lists use ``orderBy().limit()`` (a distributed top-k).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import epoch_ntz, ntz_epoch_seconds, same_text_ignoring_case
from salesmart.operators.joins import broadcast_if_small

REVENUE = "decimal(28,2)"


def _year(c: str = "order_date") -> Column:
    return F.year(c).alias("order_year")


def _quarter(c: str = "order_date") -> Column:
    return F.quarter(c).alias("order_quarter")


def _month(c: str = "order_date") -> Column:
    return F.month(c).alias("order_month")


def _units(name: str = "total_sales") -> Column:
    return F.sum("quantity_ordered").cast("long").alias(name)


def _units_or_zero(name: str = "units") -> Column:
    return F.coalesce(F.sum("quantity_ordered").cast("long"), F.lit(0).cast("long")).alias(name)


def _revenue_or_zero(name: str = "revenue") -> Column:
    return F.coalesce(F.sum("total_sale"), F.lit(0).cast(REVENUE)).cast(REVENUE).alias(name)


def _quarter_pivot(df: DataFrame, key: str) -> DataFrame:
    quarter = F.quarter("order_date")
    qty = F.coalesce(F.col("quantity_ordered"), F.lit(0)).cast("long")
    return df.groupBy(key).agg(
        *[
            F.sum(F.when(quarter == q, qty).otherwise(F.lit(0).cast("long"))).alias(f"Q{q}_sales")
            for q in (1, 2, 3, 4)
        ],
        _units("yearly_sales"),
    )


# ---------------------------------------------------------------- star-join reports


def supplier_sales_drilldown(joined: DataFrame) -> DataFrame:
    """Units per supplier, year, quarter and month, without subtotals.

    A NULL supplier or a NULL order date forms its own group. Sorted on the
    four keys, NULLs first.
    """
    return (
        joined.groupBy("supplier_id", _year(), _quarter(), _month())
        .agg(_units())
        .orderBy("supplier_id", "order_year", "order_quarter", "order_month")
    )


def supplier_product_rollup(joined: DataFrame, supplier_name: str, year: int) -> DataFrame:
    """Dice on one supplier name and year: units per product and month, with rollup.

    The supplier name matches ignoring letter case only. Rows per (product,
    year, month), per (product, year), per product and one grand total; a
    NULL key marks a subtotal. No matching rows give no output.
    """
    diced = joined.filter(
        same_text_ignoring_case("supplier_name", supplier_name)
        & (F.year("order_date") == F.lit(year))
    )
    return (
        diced.rollup("product_id", _year(), _month())
        .agg(_units())
        .orderBy("product_id", "order_year", "order_month")
    )


def store_product_sales(joined: DataFrame) -> DataFrame:
    """Units per store and product: the store analysis view."""
    return joined.groupBy("store_id", "product_id").agg(_units("store_total"))


def store_monthly_slice(joined: DataFrame, store_name: str) -> DataFrame:
    """Slice on one store name: units per store, product and calendar month.

    Months of different years merge. Sorted on the keys, NULLs first.
    """
    sliced = joined.filter(same_text_ignoring_case("store_name", store_name))
    return (
        sliced.groupBy("store_id", "product_id", _month())
        .agg(_units())
        .orderBy("store_id", "product_id", "order_month")
    )


def supplier_monthly_performance(joined: DataFrame) -> DataFrame:
    """Units per supplier and calendar month: the supplier performance view."""
    return joined.groupBy("supplier_id", _month()).agg(_units())


def customer_store_sales(joined: DataFrame) -> DataFrame:
    """Units per store, customer and calendar month: the customer store sales view."""
    return joined.groupBy("store_id", "customer_id", _month()).agg(_units())


def store_quarterly_sales(joined: DataFrame, year: int) -> DataFrame:
    """One row per store with units per quarter of ``year`` and for the year."""
    in_year = joined.filter(F.year("order_date") == F.lit(year))
    return _quarter_pivot(in_year, "store_id").orderBy(F.col("store_id").asc_nulls_first())


# --------------------------------------------------------------------- fact reports


def top_weekend_products(facts: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` products with the most Saturday and Sunday facts (a row count)."""
    weekend = facts.filter(F.dayofweek("order_date").isin(1, 7))
    return (
        weekend.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("total_sales"))
        .orderBy(F.col("total_sales").desc(), F.col("product_id").asc_nulls_last())
        .limit(n)
    )


def product_quarterly_sales(facts: DataFrame, year: int) -> DataFrame:
    """One row per product sold in ``year`` with units per quarter and in total."""
    in_year = facts.filter(F.year("order_date") == F.lit(year))
    return _quarter_pivot(in_year, "product_id").orderBy("product_id")


def missing_date_sales(facts: DataFrame) -> DataFrame:
    """Facts whose order date is missing. Repaired zero dates are not missing."""
    return facts.filter(F.col("order_date").isNull())


def top_customers(facts: DataFrame, year: int, n: int = 5) -> DataFrame:
    """The ``n`` customers with the most units in ``year``.

    The distinct product count is reported but does not rank; ties go to
    the smaller customer id, NULL last.
    """
    in_year = facts.filter(F.year("order_date") == F.lit(year))
    return (
        in_year.groupBy("customer_id")
        .agg(
            F.countDistinct("product_id").alias("unique_products_purchased"),
            _units(),
        )
        .orderBy(F.col("total_sales").desc_nulls_last(), F.col("customer_id").asc_nulls_last())
        .limit(n)
    )


def weekday_hour_profile(facts: DataFrame) -> DataFrame:
    """Sale lines and units by day of week (1 = Sunday) and hour of day."""
    dated = facts.filter(F.col("order_date").isNotNull())
    return dated.groupBy(
        F.dayofweek("order_date").alias("day_of_week"), F.hour("order_date").alias("hour")
    ).agg(F.count(F.lit(1)).alias("sale_lines"), _units("units"))


def customer_repeat_rate(facts: DataFrame) -> DataFrame:
    """Per year: customers, customers with two or more orders, and their ratio."""
    dated = facts.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    per_customer = dated.groupBy(_year(), "customer_id").agg(
        F.countDistinct("order_id").alias("_orders")
    )
    return per_customer.groupBy("order_year").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("_orders") >= 2).alias("repeat_customers"),
        (F.count_if(F.col("_orders") >= 2) / F.count(F.lit(1))).cast("double").alias("repeat_rate"),
    )


# ----------------------------------------------------------- enriched-sale reports


def store_monthly_revenue(enriched: DataFrame) -> DataFrame:
    """Sale lines, units and money per store, year and month."""
    return enriched.groupBy("store_id", _year(), _month()).agg(
        F.count(F.lit(1)).alias("sale_lines"),
        _units("units"),
        F.sum("total_sale").cast(REVENUE).alias("revenue"),
    )


def supplier_yearly_growth(enriched: DataFrame) -> DataFrame:
    """Units per supplier and year with the change against the previous year."""
    dated = enriched.filter(F.col("order_date").isNotNull())
    yearly = dated.groupBy("supplier_id", _year()).agg(_units_or_zero("units"))
    by_year = Window.partitionBy("supplier_id").orderBy("order_year")
    prev = F.when(
        F.lag("order_year").over(by_year) == F.col("order_year") - 1,
        F.lag("units").over(by_year),
    )
    with_prev = yearly.withColumn("prev_units", prev)
    growth = F.when(
        F.col("prev_units").isNotNull() & (F.col("prev_units") != 0),
        F.col("units") / F.col("prev_units") - F.lit(1.0),
    )
    return with_prev.withColumn("growth", growth.cast("double"))


def product_rank_within_store(enriched: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-selling products by units in each store."""
    per_product = enriched.groupBy("store_id", "product_id").agg(_units_or_zero("units"))
    order = Window.partitionBy("store_id").orderBy(F.col("units").desc(), F.col("product_id"))
    return (
        per_product.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("store_id", "rank", "product_id", "units")
    )


def top_products_per_supplier(enriched: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products earning the most money for each supplier."""
    per_product = enriched.groupBy("supplier_id", "product_id").agg(_revenue_or_zero())
    order = Window.partitionBy("supplier_id").orderBy(F.col("revenue").desc(), F.col("product_id"))
    return (
        per_product.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("supplier_id", "rank", "product_id", "revenue")
    )


def customer_purchase_span(enriched: DataFrame) -> DataFrame:
    """Per customer: first and last order, orders, lines, units and money."""
    return (
        enriched.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
            F.countDistinct("order_id").alias("orders"),
            F.count(F.lit(1)).alias("sale_lines"),
            _units("units"),
            F.sum("total_sale").cast(REVENUE).alias("revenue"),
        )
    )


def order_basket_summary(enriched: DataFrame) -> DataFrame:
    """Per order: lines, distinct products, units, value, first date and customer."""
    return enriched.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("order_date").alias("order_date"),
        F.count(F.lit(1)).alias("sale_lines"),
        F.countDistinct("product_id").alias("distinct_products"),
        _units("units"),
        F.sum("total_sale").cast(REVENUE).alias("order_total"),
    )


def sales_cube_store_supplier_quarter(enriched: DataFrame) -> DataFrame:
    """Units over every combination of store, supplier and calendar quarter.

    ``grouping_id`` has bit 4 for a rolled-up store, 2 for supplier and 1 for
    quarter; a NULL in a column that is not rolled up is a real NULL group.
    """
    return enriched.cube("store_id", "supplier_id", _quarter()).agg(
        F.grouping_id().cast("int").alias("grouping_id"), _units("units")
    )


def store_revenue_share(enriched: DataFrame) -> DataFrame:
    """Each store's money per year and its share of that year's total."""
    dated = enriched.filter(F.col("order_date").isNotNull())
    yearly = dated.groupBy(_year(), "store_id").agg(_revenue_or_zero())
    year_total = F.sum("revenue").over(Window.partitionBy("order_year"))
    share = F.when(year_total != 0, F.col("revenue").cast("double") / year_total.cast("double"))
    return yearly.withColumn("share", share)


def supplier_cumulative_units(enriched: DataFrame) -> DataFrame:
    """Units per supplier and month with the running total within the year."""
    dated = enriched.filter(F.col("order_date").isNotNull())
    monthly = dated.groupBy("supplier_id", _year(), _month()).agg(_units_or_zero("units"))
    to_date = (
        Window.partitionBy("supplier_id", "order_year")
        .orderBy("order_month")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return monthly.withColumn("year_to_date", F.sum("units").over(to_date).cast("long"))


def supplier_identity_sales(enriched: DataFrame, groups: DataFrame) -> DataFrame:
    """Sales, units and money per supplier identity group and year.

    ``groups`` maps supplier ids to their group; an id without one is a group
    of its own, and sales without a supplier id form the NULL group.
    """
    per_supplier = enriched.groupBy("supplier_id", F.year("order_date").alias("order_year")).agg(
        F.count(F.lit(1)).alias("sale_lines"),
        F.coalesce(F.sum("quantity_ordered"), F.lit(0)).alias("units"),
        F.coalesce(F.sum("total_sale"), F.lit(0)).alias("revenue"),
    )
    return (
        per_supplier.join(groups.select("supplier_id", "group_id"), "supplier_id", "left")
        .groupBy(F.coalesce("group_id", "supplier_id").alias("group_id"), "order_year")
        .agg(
            F.sum("sale_lines").alias("sale_lines"),
            F.sum("units").alias("units"),
            F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        )
    )


def customer_store_loyalty(enriched: DataFrame) -> DataFrame:
    """Per customer, the store with most of their units and its share of all of them.

    Ties go to the smaller store id; the share is NULL without any units.
    """
    per_store = (
        enriched.filter(F.col("customer_id").isNotNull() & F.col("store_id").isNotNull())
        .groupBy("customer_id", "store_id")
        .agg(F.coalesce(F.sum("quantity_ordered"), F.lit(0)).cast("long").alias("store_units"))
    )
    best = F.max(F.struct("store_units", (-F.col("store_id")).alias("_place"), "store_id"))
    return (
        per_store.groupBy("customer_id")
        .agg(best.alias("_best"), F.sum("store_units").alias("total_units"))
        .select(
            "customer_id",
            F.col("_best.store_id").cast("long").alias("store_id"),
            "_best.store_units",
            "total_units",
            F.when(
                F.col("total_units") != 0, F.col("_best.store_units") / F.col("total_units")
            ).alias("share"),
        )
    )


# ------------------------------------------------------- customers and prices


def store_sales_by_age_group(enriched: DataFrame, ages: DataFrame) -> DataFrame:
    """Customers, units and money per store and ten-year age group.

    ``ages`` has one row per customer. Sales are summed per store and customer
    before the ages are joined, so an account with a large share of all sales
    is a few rows by then. Sales without a known age form the NULL group.
    """
    per_customer = enriched.groupBy("store_id", "customer_id").agg(
        _units_or_zero(), _revenue_or_zero()
    )
    age_from = (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_from")
    return (
        per_customer.join(ages.select("customer_id", "age"), "customer_id", "left")
        .groupBy("store_id", age_from)
        .agg(
            F.count("customer_id").alias("customers"),
            F.sum("units").alias("units"),
            F.sum("revenue").cast(REVENUE).alias("revenue"),
        )
    )


def customer_cohort_retention(facts: DataFrame) -> DataFrame:
    """Per month of first order, how many of its customers buy in each later month.

    Repaired zero dates are no real order times and are left out, as are sales
    without a date or customer.
    """
    month = F.trunc("order_date", "month").alias("_month")
    active = (
        facts.filter(F.col("customer_id").isNotNull() & (F.col("order_date") != epoch_ntz()))
        .select("customer_id", month)
        .distinct()
    )
    first = F.min("_month").over(Window.partitionBy("customer_id"))
    months = 12 * (F.year("_month") - F.year("cohort_month")) + (
        F.month("_month") - F.month("cohort_month")
    )
    counted = (
        active.withColumn("cohort_month", first)
        .groupBy("cohort_month", months.cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    started = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return counted.withColumn("retention", F.col("customers") / started)


def product_price_changes_vs_demand(
    facts: DataFrame, history: DataFrame, days: int = 30
) -> DataFrame:
    """Units sold in the ``days`` before and after each product price change.

    ``history`` holds the price versions of ``product_price_history``. A fact
    counts for every change whose span holds its order time; changes without
    sales keep their row.
    """
    by_time = Window.partitionBy("product_id").orderBy("valid_from", "md_row")
    changes = (
        history.withColumn("old_price", F.lag("product_price").over(by_time))
        .withColumn("_version", F.row_number().over(by_time))
        .filter(F.col("_version") > 1)
        .select(
            "product_id", "md_row", F.col("valid_from").alias("changed_at"), "old_price",
            F.col("product_price").alias("new_price"),
        )
    )
    span = days * 24 * 3600 * 1_000_000
    sales = facts.filter(F.col("order_date").isNotNull()).select(
        F.col("product_id").alias("_product"),
        "quantity_ordered",
        (ntz_epoch_seconds("order_date") * 1_000_000).alias("_sold"),
    )
    points = changes.select("product_id", "md_row", F.unix_micros("changed_at").alias("_changed"))
    near = sales.join(
        broadcast_if_small(points),
        (F.col("_product") == F.col("product_id"))
        & (F.col("_sold") >= F.col("_changed") - span)
        & (F.col("_sold") < F.col("_changed") + span),
    )
    before = F.col("_sold") < F.col("_changed")
    units = near.groupBy("md_row").agg(
        F.sum(F.when(before, F.col("quantity_ordered"))).alias("_before"),
        F.sum(F.when(~before, F.col("quantity_ordered"))).alias("_after"),
    )
    return changes.join(units, "md_row", "left").select(
        "product_id", "md_row", "changed_at", "old_price", "new_price",
        F.coalesce("_before", F.lit(0)).cast("long").alias("units_before"),
        F.coalesce("_after", F.lit(0)).cast("long").alias("units_after"),
    )
