"""The warehouse: Parquet tables under one root folder, named in the catalog.

Tables live at ``<root>/<table>`` so they outlive any session and any
catalog; each is also registered as an external table of the catalog
database, so SQL users can name it. Writes that may be repeated (a replayed
stream batch, a restarted file load) overwrite only their own partitions
(``partitionOverwriteMode=dynamic``), which makes them idempotent. Tables that
change by key are ``KeyedTable``s; they are read and named like any other.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from salesmart.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, MONEY
from salesmart.session import run_dir
from salesmart.warehouse.keyed_table import BUCKET, KeyedTable

# Catalog database of the tables that single jobs leave behind.
JOB_DATABASE = "sales_jobs"

# Facts as the loads store them: with the file or feed line they came from, by
# order year and load.
STORED_FACTS = T.StructType(
    [
        T.StructField("fact_sales_id", T.LongType()),
        T.StructField("line_id", T.LongType()),
        T.StructField("feed_seq", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("quantity_ordered", T.IntegerType()),
        T.StructField("amount", MONEY),
        T.StructField("order_year", T.IntegerType()),
        T.StructField("load_batch", T.IntegerType()),
    ]
)

# The star schema created by ``Warehouse.create_schema``.
STAR_SCHEMA = {
    "dim_products": DIM_PRODUCTS,
    "dim_customers": DIM_CUSTOMERS,
}


class Warehouse:
    """Tables of one warehouse under ``root``, registered in ``database``."""

    def __init__(self, spark: SparkSession, root: str, database: str = "sales_dw"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def staging_path(self, name: str) -> str:
        """A new folder for intermediate data of one run."""
        return f"{self.root}/_staging/{name}-{uuid.uuid4().hex[:12]}"

    # ----------------------------------------------------------------- catalog

    def create_schema(self) -> None:
        """Create the database and the empty dimension tables if missing."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        for table, schema in STAR_SCHEMA.items():
            if not self.exists(table):
                self.write(self.spark.createDataFrame([], schema), table, mode="overwrite")

    def register(self, table: str) -> None:
        """Name the table in the catalog (an external table over its folder).

        A table without any file yet has no columns and is left out.
        """
        if not self.exists(table):
            return
        name = f"`{self.database}`.`{table}`"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        keyed = KeyedTable(self.spark, self.path(table))
        if keyed.exists():
            self._register_keyed(name, keyed)
            return
        if self.spark.catalog.tableExists(f"{self.database}.{table}"):
            if self._location(name) != self._normalized(self.path(table)):
                # The name belonged to another warehouse folder: point it here.
                self.spark.sql(f"DROP TABLE {name}")
        if not self.spark.catalog.tableExists(f"{self.database}.{table}"):
            self.spark.catalog.createTable(name, path=self.path(table), source="parquet")
        try:
            self.spark.catalog.recoverPartitions(name)
        except AnalysisException:
            pass
        self.spark.catalog.refreshTable(name)

    def _register_keyed(self, name: str, keyed: KeyedTable) -> None:
        """Name the table with a partition per bucket, each at its current version."""
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in keyed.read().schema)
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(
            f"CREATE TABLE {name} ({columns}, {BUCKET} INT) USING parquet "
            f"PARTITIONED BY ({BUCKET}) LOCATION '{keyed.folder}/rows'"
        )
        places = [f"PARTITION ({BUCKET}={b}) LOCATION '{path}'" for b, path in keyed.bucket_folders().items()]
        if places:
            self.spark.sql(f"ALTER TABLE {name} ADD {' '.join(places)}")

    def _location(self, name: str) -> str | None:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
        for row in rows:
            if row[0] == "Location":
                return self._normalized(row[1])
        return None

    @staticmethod
    def _normalized(path: str) -> str:
        return path.removeprefix("file:").replace("///", "/").rstrip("/")

    # ------------------------------------------------------------- read/write

    def exists(self, table: str) -> bool:
        if KeyedTable(self.spark, self.path(table)).exists():
            return True
        try:
            self.spark.read.parquet(self.path(table)).schema
            return True
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return False
            raise

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        keyed = KeyedTable(self.spark, self.path(table))
        if keyed.exists():
            return keyed.read()
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(table))

    def has_rows(self, table: str) -> bool:
        """True when the table exists and holds a row.

        A missing table has no rows. Any other failure propagates, so a load
        guarded by this check does not run when the check cannot be made.
        """
        if not self.exists(table):
            return False
        return not self.read(table).isEmpty()

    def write(
        self,
        df: DataFrame,
        table: str,
        mode: str = "append",
        partition_by: list[str] | None = None,
    ) -> None:
        """Write ``df`` to the table; "overwrite" with partitions replaces only those."""
        writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(table))
        self.register(table)

    def write_if_empty(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> bool:
        """Load ``df`` only when the table has no rows; True when it was written."""
        if self.has_rows(table):
            return False
        self.write(df, table, mode="overwrite", partition_by=partition_by)
        return True


def create_star_schema(
    spark: SparkSession, root: str, database: str = "sales_dw", replace: bool = False
) -> Warehouse:
    """Create the warehouse database and its empty star-schema tables.

    ``dim_products`` and ``dim_customers`` are written empty and
    ``fact_sales`` is declared in the catalog, partitioned by order year,
    when missing. With ``replace`` the dimensions are overwritten with empty
    tables and every fact partition is replaced by none.
    """
    wh = Warehouse(spark, root, database)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for table, schema in STAR_SCHEMA.items():
        if replace or not wh.exists(table):
            wh.write(spark.createDataFrame([], schema), table, mode="overwrite")
    if replace and wh.exists("fact_sales"):
        (
            spark.createDataFrame([], STORED_FACTS)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy("order_year", "load_batch")
            .parquet(wh.path("fact_sales"))
        )
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in STORED_FACTS.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{database}`.`fact_sales` ({columns}) USING parquet "
        f"PARTITIONED BY (order_year, load_batch) LOCATION '{wh.path('fact_sales')}'"
    )
    return wh


def store_table(df: DataFrame, job: str, table: str) -> DataFrame:
    """Write ``df`` as ``sales_jobs.<table>`` and read it back.

    Each run of ``job`` writes a folder of its own and then points the name at
    it, so the name gives the latest run's rows and results that still read an
    earlier run stay whole.
    """
    wh = Warehouse(df.sparkSession, run_dir(df.sparkSession, job), JOB_DATABASE)
    wh.write(df, table, mode="overwrite")
    return wh.read(table)
