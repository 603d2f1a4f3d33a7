"""Where jobs keep intermediate and output folders.

Every folder a job writes lives under the shared folder the cluster names in
``spark.checkpoint.dir``: it is reachable from every executor and survives the
loss of any of them. Nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for on a large cluster. They are applied by the
# caller (spark-submit --conf, or ``builder_with_settings``), never by the jobs.
CLUSTER_SETTINGS: dict[str, str] = {
    # Re-plan at runtime: coalesce small shuffle partitions, split skewed ones
    # (a company-wide channel or workspace), and pick broadcasts from measured sizes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    # Start with enough shuffle partitions for the largest stage; AQE merges the rest.
    "spark.sql.shuffle.partitions": "8000",
    # Broadcast only what AQE measures below this size.
    "spark.sql.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.files.maxPartitionBytes": "256MB",
    # Parquet keeps minimum and maximum of this timestamp type, so reads by time can skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Instants are stored and compared in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Arrow batches for the stemming UDF.
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
    # Stream dedupe state grows with distinct message ids: keep it on disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def builder_with_settings(builder: SparkSession.Builder, overrides: dict[str, str] | None = None):
    """Apply ``CLUSTER_SETTINGS`` (and ``overrides``) to a session builder."""
    for key, value in {**CLUSTER_SETTINGS, **(overrides or {})}.items():
        builder = builder.config(key, value)
    return builder


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session.

    Where neither ``spark.checkpoint.dir`` nor the context names one, it is a
    folder inside the warehouse, which all executors share as well.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, run-unique folder under the checkpoint root for ``label``."""
    return f"{checkpoint_root(spark)}/parley/{label}-{uuid.uuid4().hex}"


def pin(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the reliable checkpoint folder and cut its lineage.

    Used where later steps must see exactly the same rows twice (for example
    positions produced by ``monotonically_increasing_id``), and where an
    iterative job would otherwise grow an unbounded plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet under the checkpoint root and read back.

    Loops use this rather than ``pin``: a checkpoint keeps the size estimate of
    its old plan, which multiplies with every join of every turn, while a
    written table has its true size.
    """
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
