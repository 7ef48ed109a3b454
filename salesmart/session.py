"""Session-level helpers: the shared folder for checkpoints and job output.

On a cluster, ``spark.checkpoint.dir`` names a folder every executor can
reach; jobs keep their checkpoints, stream state and written tables under
it. Only a local session without that setting gets a fresh scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Session settings the jobs are designed for on a cluster: adaptive
# execution re-plans joins from measured sizes, splits skewed join
# partitions (a hot product or customer) and coalesces small shuffle
# partitions; scans and shuffles aim at partitions of about 256 MB; large
# streaming state lives in RocksDB instead of executor memory.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Target bytes of input per shuffle partition when sizing a job.
PARTITION_BYTES = 256 * 1024 * 1024


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up locally if missing.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local-mode session without one gets a new folder under the system
    temporary directory; any other session must configure the setting.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} must name a shared folder when running on {master}"
            )
        configured = tempfile.mkdtemp(prefix="salesmart-")
        spark.sparkContext.setCheckpointDir(configured)
    ensure_checkpoint_dir(spark, configured)
    return configured.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, folder: str | None = None) -> None:
    """Make DataFrame.checkpoint() write under the shared folder."""
    if spark.sparkContext.getCheckpointDir():
        return
    spark.sparkContext.setCheckpointDir(folder or shared_dir(spark))


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def with_cluster_settings(builder):
    """A SparkSession builder with ``CLUSTER_SETTINGS`` applied."""
    for key, value in CLUSTER_SETTINGS.items():
        builder = builder.config(key, value)
    return builder


def shuffle_partitions_for(input_bytes: int, cores: int) -> int:
    """Shuffle partitions for an input size: about 256 MB each, at least one per core."""
    return max(cores, -(-input_bytes // PARTITION_BYTES))
