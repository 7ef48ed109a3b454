"""Readers of the raw warehouse inputs, each with its declared schema.

Inputs are Parquet tables named ``<name>.parquet`` under one folder. Reading
with a declared schema keeps the scan free of inference, and the selects
downstream let Catalyst prune columns down to what a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.schemas import (
    CUSTOMER_MASTER,
    LATE_PRODUCTS,
    POS_FILE_LINES,
    PRODUCT_MASTER,
    SALE_FEED,
    STORE_MASTER,
)

# ``md_row`` of late product rows starts here, so that they come after all others.
LATE_ROWS_FROM = 1 << 40


def table_path(base_dir: str, name: str) -> str:
    """Location of input table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_product_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw product master rows."""
    return spark.read.schema(PRODUCT_MASTER).parquet(table_path(base_dir, "product_master"))


def read_sale_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw sale feed lines."""
    return spark.read.schema(SALE_FEED).parquet(table_path(base_dir, "sale_feed"))


def read_pos_file_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw text lines of the delivered transaction files."""
    return spark.read.schema(POS_FILE_LINES).parquet(table_path(base_dir, "pos_file_lines"))


def read_customer_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw customer master rows."""
    return spark.read.schema(CUSTOMER_MASTER).parquet(table_path(base_dir, "customer_master"))


def read_store_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw store master rows."""
    return spark.read.schema(STORE_MASTER).parquet(table_path(base_dir, "store_master"))


def read_delivered_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows of the product master and of late registrations, in one order of ``md_row``."""
    late = spark.read.schema(LATE_PRODUCTS).parquet(table_path(base_dir, "late_products"))
    late = late.withColumn("md_row", F.col("lp_row") + LATE_ROWS_FROM).drop("lp_row")
    return read_product_master(spark, base_dir).unionByName(late)
