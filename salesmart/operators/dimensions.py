"""Dimensions and their histories: customers, dates, product prices, suppliers.

Per-entity ordering is done without putting an entity's rows in one task:
latest values come from ``max_by`` (pre-aggregated per partition), and the
customer name history finds its change points inside (customer, day)
buckets, stitching bucket borders through a table with one row per
customer-day. A walk-in account holding a large share of all lines is thus
spread over its days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions import compared_name
from salesmart.operators.keys import assign_surrogate_keys


def latest_key(time_col: str, *tie_breakers: str) -> Column:
    """Sort key of a line's recency: time (NULL earliest), then tie breakers."""
    parts = [F.col(time_col).isNotNull(), F.col(time_col)]
    for c in tie_breakers:
        parts += [F.col(c).isNotNull(), F.col(c)]
    return F.struct(*parts)


def latest_customer_attributes(rows: DataFrame, recency: Column) -> DataFrame:
    """Per non-NULL customer id: name and gender of the customer's latest row."""
    return (
        rows.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max_by(F.struct("customer_name", "gender"), recency).alias("_latest"))
        .select("customer_id", "_latest.customer_name", "_latest.gender")
    )


def build_customer_dimension(rows: DataFrame, recency: Column) -> DataFrame:
    """dim_customers: one row per customer, numbered in customer id order.

    ``rows`` are sale lines with an order time in ``order_date``; ``recency``
    orders a customer's lines. ``age`` has no source and stays NULL.
    """
    latest = latest_customer_attributes(rows, recency).withColumn(
        "age", F.lit(None).cast("int")
    )
    return assign_surrogate_keys(latest, ["customer_id"], "dim_customers_id")


def build_date_dimension(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` inclusive.

    Days are generated as a distributed range of day offsets. ``date_key`` is
    yyyymmdd; ``day_of_week`` is 1 for Sunday to 7 for Saturday.
    """
    first = F.lit(start).cast("date")
    span = spark.range(1).select(F.datediff(F.lit(end).cast("date"), first).alias("n")).first()["n"]
    days = spark.range(0, max(span + 1, 0)).select(
        F.date_add(first, F.col("id").cast("int")).alias("calendar_date")
    )
    return date_attributes(days)


def date_attributes(days: DataFrame) -> DataFrame:
    """Calendar attributes of a ``calendar_date`` column."""
    d = F.col("calendar_date")
    return days.select(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.dayofweek(d).alias("day_of_week"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


def order_date_dimension(clean_feed: DataFrame) -> DataFrame:
    """The date dimension: every day of each calendar year with an order time.

    Repaired zero dates are stored as the epoch, so its year is included when
    they occur and every dated fact finds its day.
    """
    years = clean_feed.select(F.year("order_date").alias("year")).filter("year is not null").distinct()
    first, last = F.make_date("year", F.lit(1), F.lit(1)), F.make_date("year", F.lit(12), F.lit(31))
    return date_attributes(years.select(F.explode(F.sequence(first, last)).alias("calendar_date")))


def customer_name_history(clean_feed: DataFrame) -> DataFrame:
    """Dated versions of each customer's name: a slowly changing dimension.

    Lines with a customer, a name and an order time are ordered per customer
    by (order time, order id, feed_seq). Names compare lower-cased, trimmed
    and with single spaces; a version starts at a customer's first line and
    wherever the compared name differs from the previous line's.
    """
    rows = clean_feed.filter(
        F.col("customer_id").isNotNull()
        & F.col("customer_name").isNotNull()
        & F.col("order_date").isNotNull()
    ).select(
        "customer_id",
        "customer_name",
        "order_date",
        "order_id",
        "feed_seq",
        compared_name("customer_name").alias("_name_key"),
        F.to_date("order_date").alias("_day"),
    )
    order = ["order_date", "order_id", "feed_seq"]
    in_day = Window.partitionBy("customer_id", "_day").orderBy(*order)
    stepped = rows.withColumn("_prev_key", F.lag("_name_key").over(in_day))

    # Last compared name of each customer-day, and the previous day's last
    # name for the first line of every day.
    day_ends = rows.groupBy("customer_id", "_day").agg(
        F.max_by("_name_key", F.struct(*order)).alias("_day_last_key")
    )
    by_day = Window.partitionBy("customer_id").orderBy("_day")
    day_ends = day_ends.select(
        "customer_id", "_day", F.lag("_day_last_key").over(by_day).alias("_prev_day_key")
    )
    stitched = stepped.join(day_ends, ["customer_id", "_day"]).withColumn(
        "_before", F.coalesce(F.col("_prev_key"), F.col("_prev_day_key"))
    )
    starts = stitched.filter(
        F.col("_before").isNull() | (F.col("_before") != F.col("_name_key"))
    )
    by_version = Window.partitionBy("customer_id").orderBy(*order)
    return starts.select(
        "customer_id",
        F.row_number().over(by_version).cast("int").alias("version"),
        "customer_name",
        F.col("order_date").alias("valid_from"),
        F.lead("order_date").over(by_version).alias("valid_to"),
    )


def product_price_history(valid_rows: DataFrame) -> DataFrame:
    """Dated price versions of each product from the master deliveries.

    Rows are ordered per product by (published_at, md_row); a row starts a
    version when it is the product's first or its price differs from the
    previous row's, so exact copies never do. The window runs over a
    product's master rows only.
    """
    rows = valid_rows.filter(F.col("product_id").isNotNull())
    order = Window.partitionBy("product_id").orderBy("published_at", "md_row")
    starts = rows.withColumn("_prev_price", F.lag("product_price").over(order)).filter(
        F.col("_prev_price").isNull() | (F.col("_prev_price") != F.col("product_price"))
    )
    by_version = Window.partitionBy("product_id").orderBy("published_at", "md_row")
    return starts.select(
        "product_id",
        "md_row",
        "product_price",
        F.col("published_at").alias("valid_from"),
        F.lead("published_at").over(by_version).alias("valid_to"),
    )


def supplier_name_conflicts(valid_rows: DataFrame) -> DataFrame:
    """Supplier ids appearing under two or more exactly-compared names."""
    names = valid_rows.filter(
        F.col("supplier_id").isNotNull() & F.col("supplier_name").isNotNull()
    )
    return (
        names.groupBy("supplier_id")
        .agg(F.array_sort(F.collect_set("supplier_name")).alias("names"))
        .withColumn("name_count", F.size("names").cast("int"))
        .filter(F.col("name_count") >= 2)
    )


def product_master_conflicts(valid_rows: DataFrame) -> DataFrame:
    """Products whose valid rows disagree, with the row the lookup join uses."""
    attrs = F.struct(
        "product_name", "product_price", "supplier_id", "supplier_name", "store_id", "store_name"
    )
    return (
        valid_rows.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.countDistinct(attrs).cast("int").alias("versions"),
            F.count(F.lit(1)).cast("int").alias("valid_rows"),
            F.min("product_price").alias("min_price"),
            F.max("product_price").alias("max_price"),
            F.max("md_row").alias("winning_md_row"),
        )
        .filter(F.col("versions") >= 2)
    )
