"""Declared schemas of the raw inputs and of the warehouse tables.

Nothing in the package infers a schema: every read names one of these, so a
renamed or retyped upstream column fails loudly at the scan instead of
silently changing a report.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw product master rows, one per delivered master-file row.
PRODUCT_MASTER = T.StructType(
    [
        T.StructField("md_row", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_price", T.StringType()),
        T.StructField("supplier_id", T.LongType()),
        T.StructField("supplier_name", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)

# Live feed of sale lines, in arrival order.
SALE_FEED = T.StructType(
    [
        T.StructField("feed_seq", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("quantity_ordered", T.IntegerType()),
    ]
)

# Customer master rows, one per delivered master-file row.
CUSTOMER_MASTER = T.StructType(
    [
        T.StructField("cm_row", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("birth_date", T.StringType()),
    ]
)

# Store master rows, one per delivered master-file row.
STORE_MASTER = T.StructType(
    [
        T.StructField("sm_row", T.LongType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("opened_on", T.StringType()),
    ]
)

# Master rows of products registered after shops began to sell them.
LATE_PRODUCTS = T.StructType([T.StructField("lp_row", T.LongType()), *PRODUCT_MASTER.fields[1:]])

# Text lines of transaction CSV files delivered by shops.
POS_FILE_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# The seven positional fields of a transaction line, in file order.
TRANSACTION_FIELDS = [
    "order_id",
    "order_date",
    "product_id",
    "customer_id",
    "customer_name",
    "gender",
    "quantity_ordered",
]

# The seven positional fields of a product master file, in file order,
# under their warehouse names.
MASTER_FIELDS = [
    "product_id",
    "product_name",
    "product_price",
    "supplier_id",
    "supplier_name",
    "store_id",
    "store_name",
]

# Longest text a warehouse VARCHAR column accepts.
MAX_TEXT_LENGTH = 255

DIM_PRODUCTS = T.StructType(
    [
        T.StructField("dim_products_id", T.LongType()),
        T.StructField("md_row", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_price", T.DecimalType(10, 2)),
        T.StructField("supplier_id", T.LongType()),
        T.StructField("supplier_name", T.StringType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)

DIM_CUSTOMERS = T.StructType(
    [
        T.StructField("dim_customers_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.IntegerType()),
    ]
)

MONEY = T.DecimalType(18, 2)
PRICE = T.DecimalType(10, 2)
