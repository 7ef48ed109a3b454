"""Reading the text tables and keeping intermediate results.

An intermediate result that several later steps read is written as Parquet
under the session's shared checkpoint folder. That cuts its lineage, keeps
column pruning and survives the loss of any executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.session import ensure_checkpoint_dir, run_dir
from salesmart.sources.tables import table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of an input folder."""
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """``df`` written to a new folder under the shared checkpoint folder and read back."""
    path = run_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` checkpointed in the shared folder; Spark removes the files when it is unused."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
