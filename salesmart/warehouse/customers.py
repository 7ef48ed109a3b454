"""The customer dimension, merged load by load.

``dim_customers`` is a keyed table: a load writes only the buckets of its own
customers. A customer's name and gender change only for a line later by (order
time, order id, line), NULL order time earliest, so any split of the lines into
loads, and any order of the loads, ends in the same rows. ``dim_customers_id``
stays as first given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.dimensions import latest_key
from salesmart.schemas import DIM_CUSTOMERS
from salesmart.warehouse.keyed_table import KeyedTable, newer_rows

CUSTOMER_COLUMNS = ["customer_id", "dim_customers_id", "customer_name", "gender", "age"]


def customer_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, folder, ["customer_id"], "dim_customers_id")


def latest_lines(clean_lines: DataFrame, line: str) -> DataFrame:
    """Per customer: name, gender and recency of the latest line, in the table's columns."""
    recency = latest_key("order_date", "order_id", "line")
    attributes = F.struct("customer_name", "gender", recency.alias("latest_line"))
    return (
        clean_lines.filter(F.col("customer_id").isNotNull())
        .withColumn("line", F.col(line))
        .groupBy("customer_id")
        .agg(F.max_by(attributes, recency).alias("_l"))
        .select(
            F.lit(None).cast("long").alias("dim_customers_id"), "customer_id", "_l.customer_name",
            "_l.gender", F.lit(None).cast("int").alias("age"), "_l.latest_line",
        )
    )


def merge_customers(table: KeyedTable, clean_lines: DataFrame, load: str | None = None,
                    line: str = "feed_seq") -> bool:
    """Merge the customers of one load of sale lines; ``line`` numbers its lines.

    A ``load`` merged before changes nothing.
    """
    return table.merge(
        latest_lines(clean_lines, line),
        lambda current, new: newer_rows(
            current, new, "customer_id", "latest_line", ["dim_customers_id", "age"]
        ),
        [load] if load else [],
    )


def merge_ages(table: KeyedTable, ages: DataFrame) -> None:
    """Give the customers of ``ages`` (``customer_id, age``) their ages, new customers a row."""

    def combine(current: DataFrame, new: DataFrame) -> DataFrame:
        both = current.alias("c").join(new.alias("i"), "customer_id", "full_outer")
        age = F.when(F.col("i.listed"), F.col("i.age")).otherwise(F.col("c.age")).alias("age")
        return both.select(
            *[age if c == "age" else F.col("customer_id") if c == "customer_id" else F.col(f"c.{c}")
              for c in current.columns]
        )

    table.merge(ages.withColumn("listed", F.lit(True)), combine, [])


def dimension_rows(table: KeyedTable) -> DataFrame:
    """The current customers, as the warehouse declares them."""
    return table.read().select(*DIM_CUSTOMERS.fieldNames())
