"""Readers of delivered files: transaction CSV files and product master CSV files.

Transaction files are read as text so that every line survives to
validation; they become the same (line_id, file_name, line_no, line) rows
as the ``pos_file_lines`` table. Line numbers are recovered in parallel: a
large file is split into blocks, each block's lines are counted, and a
line's number is its block's offset within the file plus its position in
the block. Only the per-block counts meet in one place.

Master files are comma-separated with one header line and quoted values;
the CSV reader parses them with a declared all-text schema, so dirty prices
and store ids reach cleansing unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.operators.keys import assign_surrogate_keys
from salesmart.schemas import MASTER_FIELDS

# monotonically_increasing_id() keeps the record number within a partition
# in its lower 33 bits.
_RECORD_BITS = 33


def read_transaction_files(
    spark: SparkSession, path: str | list[str], first_id: int = 1
) -> DataFrame:
    """Lines of delivered transaction files, numbered per file from 1.

    Lines are split on ``\\n`` only, so a trailing carriage return stays in
    the text for validation to see. ``line_id`` numbers all lines from
    ``first_id`` on in (file, line) order.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    in_partition = F.col("_pos") - F.shiftleft(F.col("_pid").cast("long"), _RECORD_BITS)
    positioned = raw.withColumn("_row", in_partition)
    blocks = positioned.groupBy("file_name", "_block").agg(
        F.count(F.lit(1)).alias("_lines"), F.min("_row").alias("_first_row")
    )
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = blocks.select(
        "file_name",
        "_block",
        "_first_row",
        F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_offset"),
    )
    numbered = positioned.join(offsets, ["file_name", "_block"]).select(
        "file_name",
        (F.col("_offset") + F.col("_row") - F.col("_first_row") + 1).cast("int").alias("line_no"),
        "line",
    )
    return assign_surrogate_keys(numbered, ["file_name", "line_no"], "line_id", first_id).select(
        "line_id", "file_name", "line_no", "line"
    )


def read_master_file(spark: SparkSession, path: str) -> DataFrame:
    """Raw product master rows of delivered master CSV files.

    Columns are bound by position to the warehouse names; ``md_row`` numbers
    the rows in (file, position in file) order and ``published_at`` is the file's
    modification time.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in MASTER_FIELDS])
    rows = (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
        .select(
            "*",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_modification_time").alias("published_at"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_pos"),
        )
    )
    typed = rows.select(
        "_file",
        "_block",
        "_pos",
        F.trim("product_id").try_cast("bigint").alias("product_id"),
        "product_name",
        "product_price",
        F.trim("supplier_id").try_cast("bigint").alias("supplier_id"),
        "supplier_name",
        "store_id",
        "store_name",
        "published_at",
    )
    keyed = assign_surrogate_keys(typed, ["_file", "_block", "_pos"], "md_row")
    return keyed.select(
        "md_row",
        "product_id",
        "product_name",
        "product_price",
        "supplier_id",
        "supplier_name",
        "store_id",
        "store_name",
        "published_at",
    )
