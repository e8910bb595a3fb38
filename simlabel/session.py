"""Session helpers: recommended settings and the shared folder for model and work tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins by runtime size,
# coalesces small shuffle partitions and splits skewed ones; timestamps are read in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Set the recommended runtime options on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Model tables, stream checkpoints and lineage-cutting tables go under it, so they
    survive the loss of any executor.  The setting must be present; there is no local
    fallback, because a machine-local folder is not visible to the other executors.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under :func:`shared_dir` for one run of a job."""
    return f"{shared_dir(spark)}/simlabel/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared folder and return it read back.

    Used for de-duplicated intermediates that several branches of a plan read: the
    input is scanned once, later branches read the small written table, and the
    lineage is cut so a lost executor does not recompute the whole chain.  An empty
    table reads back empty.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
