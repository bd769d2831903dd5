"""Session settings and shared folders.

Jobs never pick a machine-local scratch folder: anything written for reuse
(checkpoints, job outputs) goes under the folder the cluster names in
``spark.checkpoint.dir``, which on a cluster is shared storage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings the jobs are designed for.  Adaptive execution re-plans joins at
#: run time: it turns a join into a broadcast only when the measured side is
#: below the threshold, and splits skewed partitions (one customer may hold a
#: large share of all payments).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "riskweave",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a job must not fall back to a
    folder that only one machine can see.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running jobs that write intermediate or output tables")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the shared folder for one job run."""
    return os.path.join(shared_dir(spark), "riskweave", f"{name}-{uuid.uuid4().hex}")


def written(df: DataFrame, name: str) -> DataFrame:
    """The table, computed once and read back from a fresh folder under the shared folder.

    For intermediate tables that several passes read: each pass scans only its columns,
    a lost executor costs no recomputation, and no memory stays taken.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(df: DataFrame) -> int:
    """The number of partitions that the session's shuffles deal rows to."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def looked_up(rows: DataFrame) -> DataFrame:
    """Rows with one per key, as the side of a join that is held in memory.

    The other side, however many rows a task gets of it, then streams past without a sort.  Dealt
    anew, so that adaptive execution can split a heavy key of the other side.
    """
    return rows.repartition(shuffle_partitions(rows)).hint("shuffle_hash")
