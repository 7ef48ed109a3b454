"""The text rendering of enriched sales: a heading and eleven labelled lines.

Each enriched sale becomes twelve text lines, ``Join Result:`` followed by
``<Label>: <value>`` for its order, customer, product and total. Values are
rendered by Spark casts: integers without separators, money with exactly two
decimals, text unchanged and NULL as ``null``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Label of each rendered line after the heading, with the enriched column
# it shows, in printed order.
JOIN_RESULT_LABELS = [
    ("Order ID", "order_id"),
    ("Customer ID", "customer_id"),
    ("Product ID", "product_id"),
    ("Customer Name", "customer_name"),
    ("Gender", "gender"),
    ("Quantity Ordered", "quantity_ordered"),
    ("Product Name", "product_name"),
    ("Product Price", "product_price"),
    ("Supplier Name", "supplier_name"),
    ("Store Name", "store_name"),
    ("Total Sale", "total_sale"),
]

HEADING = "Join Result:"


def join_results(enriched: DataFrame) -> DataFrame:
    """One row (feed_seq, lines) per enriched sale, with its twelve text lines in order."""
    values = [
        F.concat(F.lit(f"{label}: "), F.coalesce(F.col(column).cast("string"), F.lit("null")))
        for label, column in JOIN_RESULT_LABELS
    ]
    return enriched.select("feed_seq", F.array(F.lit(HEADING), *values).alias("lines"))


def join_result_lines(results: DataFrame) -> DataFrame:
    """Twelve rows (feed_seq, line_no, text) per sale of ``join_results``."""
    return results.select("feed_seq", F.posexplode("lines").alias("_pos", "text")).select(
        "feed_seq", (F.col("_pos") + 1).alias("line_no"), "text"
    )


def write_join_result_text(results: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the lines of ``join_results`` as text files, each sale's together in order.

    The labels repeat in every sale, so the files are compressed; pass "none" for
    plain ones. ``spark.read.text`` reads both.
    """
    lines = results.select(F.array_join("lines", "\n"))
    lines.write.mode("overwrite").option("compression", compression).text(path)
