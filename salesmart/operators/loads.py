"""Outcome of every delivered transaction line in a batch load.

A batch load reads the delivered lines once and decides, per line, whether
it is a header, a blank line, a rejected row, an orphan (its product has no
valid master row) or a stored fact with its amount. The control totals and
the per-file manifest are single aggregations over these outcomes, so their
counts reconcile by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import strict_integer, with_order_time
from salesmart.operators.cleansing import transaction_reject_reason
from salesmart.operators.joins import broadcast_if_small, sale_total, winning_product_rows
from salesmart.sources.csv_lines import split_fields, without_trailing_cr
from salesmart.schemas import TRANSACTION_FIELDS

FACT_COLUMNS = [
    "line_id",
    "fact_sales_id",
    "order_id",
    "order_date",
    "product_id",
    "customer_id",
    "quantity_ordered",
    "amount",
]


def line_outcomes(lines: DataFrame, valid_rows: DataFrame) -> DataFrame:
    """Every delivered line with its ``kind`` and, for data rows, typed values.

    ``kind`` is ``header`` (line 1), ``blank`` (empty once a trailing
    carriage return is removed), ``rejected``, ``orphan`` or ``fact``.
    """
    text = without_trailing_cr("line")
    fields = split_fields(text)
    staged = lines.select(
        "line_id",
        "file_name",
        "line_no",
        F.col("line").endswith("\r").alias("ends_with_cr"),
        (F.col("line_no") == 1).alias("_header"),
        ((F.col("line_no") != 1) & (text == F.lit(""))).alias("_blank"),
        F.size(fields).cast("int").alias("field_count"),
        *[F.try_element_at(fields, F.lit(i + 1)).alias(n) for i, n in enumerate(TRANSACTION_FIELDS)],
    )
    staged = staged.withColumn(
        "reject_reason",
        F.when(F.col("_header") | F.col("_blank"), F.lit(None)).otherwise(transaction_reject_reason()),
    )
    typed = with_order_time(staged).select(
        "line_id",
        "file_name",
        "line_no",
        "ends_with_cr",
        "_header",
        "_blank",
        "reject_reason",
        strict_integer("order_id").alias("order_id"),
        "order_date",
        strict_integer("product_id").alias("product_id"),
        strict_integer("customer_id").alias("customer_id"),
        "customer_name",
        "gender",
        strict_integer("quantity_ordered", "int").alias("quantity_ordered"),
    )
    prices = broadcast_if_small(
        winning_product_rows(valid_rows).select(
            "product_id", F.col("product_price"), F.lit(True).alias("_known")
        )
    )
    joined = typed.join(prices, "product_id", "left")
    kind = (
        F.when(F.col("_header"), F.lit("header"))
        .when(F.col("_blank"), F.lit("blank"))
        .when(F.col("reject_reason").isNotNull(), F.lit("rejected"))
        .when(F.col("product_id").isNotNull() & F.col("_known").isNull(), F.lit("orphan"))
        .otherwise(F.lit("fact"))
    )
    return joined.withColumn("kind", kind).withColumn(
        "amount", F.when(F.col("kind") == "fact", sale_total())
    ).drop("_header", "_blank", "_known", "product_price")


def _is(kind: str):
    return F.col("kind") == F.lit(kind)


def _parsed():
    return F.col("kind").isin("rejected", "orphan", "fact")


def _accepted():
    return F.col("kind").isin("orphan", "fact")


def load_control_totals(outcomes: DataFrame) -> DataFrame:
    """One row reconciling a batch load: lines in, rows out, units and money."""
    fact = _is("fact")
    return outcomes.agg(
        F.count(F.lit(1)).alias("file_lines"),
        F.count_if(_is("header")).alias("header_lines"),
        F.count_if(_is("blank")).alias("blank_lines"),
        F.count_if(_parsed()).alias("parsed_rows"),
        F.count_if(_accepted()).alias("accepted_rows"),
        F.count_if(_is("rejected")).alias("rejected_rows"),
        F.count_if(_is("orphan")).alias("orphan_rows"),
        F.count_if(fact).alias("loaded_rows"),
        F.sum(F.when(fact, F.col("quantity_ordered"))).cast("long").alias("loaded_units"),
        F.sum(F.when(fact, F.col("amount"))).cast("decimal(28,2)").alias("loaded_amount"),
    )


def file_load_manifest(outcomes: DataFrame) -> DataFrame:
    """One row per delivered file: what its lines became and its date span."""
    accepted_date = F.when(_accepted(), F.col("order_date"))
    return outcomes.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(_parsed()).alias("parsed_rows"),
        F.count_if(_accepted()).alias("accepted_rows"),
        F.count_if(_is("rejected")).alias("rejected_rows"),
        F.count_if(_is("orphan")).alias("orphan_rows"),
        F.min(accepted_date).alias("first_order_date"),
        F.max(accepted_date).alias("last_order_date"),
        F.bool_and("ends_with_cr").alias("crlf"),
    )
