"""salesmart: a retail sales warehouse on Spark.

Cleanses shop transaction files and product master deliveries, loads them
into a star schema, enriches the live sale feed with product master data in
batch or with Structured Streaming, and answers OLAP reports by supplier,
product, store, customer and time.
"""

__version__ = "0.1.0"
