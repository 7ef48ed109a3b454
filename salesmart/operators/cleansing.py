"""Typing and validation of raw inputs.

Each input keeps every row until a rule says why it cannot be stored; the
rules are evaluated in a fixed order and the first one that fails names the
``reject_reason``. Accepted and rejected rows therefore partition the input
exactly, which the load reconciliation relies on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import (
    breaks_integer,
    clean_price,
    clean_store_id,
    epoch_ntz,
    is_zero_date,
    parse_order_time,
    store_id_missing,
    strict_integer,
    too_long,
    with_order_time,
)
from salesmart.operators.keys import assign_surrogate_keys
from salesmart.sources.csv_lines import parse_transaction_lines

# ---------------------------------------------------------------- transactions


def transaction_reject_reason() -> Column:
    """First broken rule of a parsed transaction row, NULL when it can be stored."""
    return (
        F.when(F.col("field_count") != 7, F.lit("field_count"))
        .when(breaks_integer("order_id"), F.lit("order_id"))
        .when(breaks_integer("product_id"), F.lit("product_id"))
        .when(breaks_integer("customer_id"), F.lit("customer_id"))
        .when(breaks_integer("quantity_ordered", "int"), F.lit("quantity_ordered"))
        .when(too_long("customer_name", "gender"), F.lit("too_long"))
    )


def classify_transaction_lines(lines: DataFrame) -> DataFrame:
    """Parsed transaction rows with their raw text and ``reject_reason``.

    One row per data line (headers on line 1 and empty lines skipped), with
    ``line`` the raw text without a trailing carriage return.
    """
    parsed = parse_transaction_lines(lines, keep_line=True)
    return parsed.withColumn("reject_reason", transaction_reject_reason())


def type_transactions(classified: DataFrame) -> DataFrame:
    """Typed columns of accepted transaction rows."""
    accepted = with_order_time(classified.filter(F.col("reject_reason").isNull()))
    return accepted.select(
        "line_id",
        "file_name",
        "line_no",
        strict_integer("order_id").alias("order_id"),
        "order_date",
        strict_integer("product_id").alias("product_id"),
        strict_integer("customer_id").alias("customer_id"),
        "customer_name",
        "gender",
        strict_integer("quantity_ordered", "int").alias("quantity_ordered"),
    )


def clean_transactions(lines: DataFrame) -> DataFrame:
    """Typed transaction rows of delivered lines that can be stored.

    Integers must be an optional minus sign and digits fitting their type;
    names and gender may not exceed 255 characters. A bad order date does
    not reject the row: it becomes NULL and the row is kept.
    """
    return type_transactions(classify_transaction_lines(lines))


def split_transaction_rejects(lines: DataFrame) -> DataFrame:
    """Parsed transaction rows that cannot be stored, with the first rule each breaks."""
    return classify_transaction_lines(lines).filter(F.col("reject_reason").isNotNull()).select(
        "line_id", "file_name", "line_no", "line", "reject_reason"
    )


# -------------------------------------------------------------- product master


def master_reject_reason() -> Column:
    """First broken rule of a raw product master row, NULL when it can be stored."""
    return (
        F.when(clean_price("product_price").isNull(), F.lit("product_price"))
        .when(
            ~store_id_missing("store_id") & clean_store_id("store_id").isNull(),
            F.lit("store_id"),
        )
        .when(too_long("product_name", "supplier_name", "store_name"), F.lit("too_long"))
    )


def classify_product_master(raw: DataFrame) -> DataFrame:
    """Raw master rows with ``reject_reason`` and their cleaned price and store id."""
    return raw.select(
        "*",
        master_reject_reason().alias("reject_reason"),
        clean_price("product_price").alias("_price"),
        clean_store_id("store_id").alias("_store_id"),
    )


def valid_product_rows(raw: DataFrame) -> DataFrame:
    """Cleaned master rows that can be stored: the valid product rows.

    Prices keep digits and dots only and are rounded half up to cents; store
    ids keep digits only. Names are unchanged, case and spaces included.
    """
    return (
        classify_product_master(raw)
        .filter(F.col("reject_reason").isNull())
        .select(
            "md_row",
            "product_id",
            "product_name",
            F.col("_price").alias("product_price"),
            "supplier_id",
            "supplier_name",
            F.col("_store_id").alias("store_id"),
            "store_name",
            "published_at",
        )
    )


def clean_product_master(raw: DataFrame) -> DataFrame:
    """Valid product rows numbered by ``dim_products_id`` in ``md_row`` order."""
    return assign_surrogate_keys(valid_product_rows(raw), ["md_row"], "dim_products_id")


def product_master_rejects(raw: DataFrame) -> DataFrame:
    """Master rows that cannot be stored: raw values and the reason."""
    return (
        classify_product_master(raw)
        .filter(F.col("reject_reason").isNotNull())
        .drop("_price", "_store_id")
    )


# ------------------------------------------------------------------ sale feed


def clean_sale_feed(feed: DataFrame) -> DataFrame:
    """The sale feed with ``order_date`` parsed to the order time; no line dropped."""
    return with_order_time(feed)


def repair_zero_dates(feed: DataFrame) -> DataFrame:
    """Sale lines carrying an all-zero date, with the epoch as their order time."""
    return feed.filter(is_zero_date("order_date")).select(
        "feed_seq",
        "order_id",
        F.col("order_date").alias("order_date_text"),
        epoch_ntz().alias("order_date"),
    )


def sale_feed_issues(known_product: Column) -> Column:
    """Ordered list of the data issues of a raw sale line.

    ``known_product`` must be true when the line's product has a valid
    product row.
    """
    order_time = parse_order_time("order_date")
    checks = [
        ("unparsed_date", F.col("order_date").isNotNull() & order_time.isNull()),
        ("missing_date", F.col("order_date").isNull()),
        ("missing_product", F.col("product_id").isNull()),
        ("unknown_product", F.col("product_id").isNotNull() & ~known_product),
        ("missing_customer", F.col("customer_id").isNull()),
        ("missing_quantity", F.col("quantity_ordered").isNull()),
        ("zero_or_negative_quantity", F.coalesce(F.col("quantity_ordered") <= 0, F.lit(False))),
        ("too_long", too_long("customer_name", "gender")),
    ]
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.filter(flagged, lambda x: x.isNotNull())


__all__ = [
    "classify_product_master",
    "classify_transaction_lines",
    "clean_product_master",
    "clean_sale_feed",
    "clean_transactions",
    "master_reject_reason",
    "product_master_rejects",
    "repair_zero_dates",
    "sale_feed_issues",
    "split_transaction_rejects",
    "transaction_reject_reason",
    "type_transactions",
    "valid_product_rows",
]
