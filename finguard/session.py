"""Session construction and lineage cutting.

Everything that must survive the loss of an executor is cut with a reliable
``checkpoint()`` into the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(
    master: str | None = None,
    app_name: str = "finguard",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or fetch) a session with the settings the library relies on.

    Adaptive execution stays on so that skewed joins are split and small shuffle
    partitions are coalesced at run time. Timestamps carry no zone, so the session
    zone is pinned to UTC to keep date extraction independent of the host.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate data: ``spark.checkpoint.dir``, or if the session
    has none, a folder under ``spark.sql.warehouse.dir``, which executors share as well."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    fallback = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/finguard-checkpoints"
    spark.sparkContext.setCheckpointDir(configured or fallback)
    return spark.sparkContext.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Used where a plan must be evaluated exactly once (range-partitioned numbering) or
    where a deep plan is reused by several later stages. A written table rather than
    ``checkpoint()``: Parquet is compressed and columnar, so each later stage reads only
    the columns it uses instead of deserializing whole rows, and the lineage is cut the
    same way (a lost executor re-reads the files, it does not recompute the plan).
    """
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for a job's output table."""
    return f"{checkpoint_dir(spark).rstrip('/')}/finguard-output/{name}-{uuid.uuid4().hex}"
