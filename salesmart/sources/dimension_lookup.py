"""Keyed reads of the product dimension, from Parquet or a relational database.

The lookup join needs only the master rows of products that sales mention.
On Parquet the restriction is a semi-join against the distinct sale keys,
which Spark plans as a broadcast when the key set is small. From a database
the table is read in parallel slices of the key range, with the key range of
the wanted products pushed into each slice's WHERE clause, and then
restricted the same way; an IN-list of all keys is never sent, so the query
size does not grow with the number of products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.joins import broadcast_if_small


def restrict_to_keys(rows: DataFrame, keys: DataFrame, key: str = "product_id") -> DataFrame:
    """Rows whose ``key`` equals some non-NULL key of ``keys``; all duplicates kept."""
    wanted = broadcast_if_small(keys.filter(F.col(key).isNotNull()).select(key).distinct())
    return rows.join(wanted, key, "left_semi").select(*rows.columns)


def read_dimension(
    spark: SparkSession,
    url: str,
    table: str,
    keys: DataFrame | None = None,
    key: str = "product_id",
    partitions: int = 8,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a dimension table over JDBC, optionally only rows of given keys.

    The key range of ``keys`` (one small aggregate) bounds the parallel
    slices, so the database returns only rows inside it; the exact key set
    is then applied as a semi-join.
    """
    props = dict(properties or {})
    if keys is None:
        return spark.read.jdbc(url, table, properties=props)
    bounds = keys.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    if bounds["lo"] is None:
        return spark.read.jdbc(url, f"(SELECT * FROM {table} WHERE 1 = 0) AS empty_rows",
                               properties=props)
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    ranged = (
        f"(SELECT * FROM {table} WHERE {key} BETWEEN {lo} AND {hi}) AS wanted_rows"
    )
    rows = spark.read.jdbc(
        url,
        ranged,
        column=key,
        lowerBound=lo,
        upperBound=hi + 1,
        numPartitions=max(1, min(partitions, hi - lo + 1)),
        properties=props,
    )
    return restrict_to_keys(rows, keys, key)
