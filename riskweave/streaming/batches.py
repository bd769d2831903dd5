"""Output of streams that keep rows per key current: one folder per micro-batch.

A micro-batch writes only the rows it has touched, into a folder named by its number.  When a
stream is stopped in the middle of a batch, the restarted stream writes the same folder again,
so nothing counts twice.  Readers take the latest row of each key.  Folders also carry the
stream that wrote them, as a stream with a new checkpoint numbers its batches from zero again.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STREAM, BATCH = "_stream", "_batch"


def write_batch(rows: DataFrame, batch_id: int, path: str, checkpoint: str) -> None:
    """Write a micro-batch's rows; writing it again replaces them."""
    stream = "s" + hashlib.sha256(checkpoint.encode()).hexdigest()[:12]
    rows.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{STREAM}={stream}/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Every row that any micro-batch wrote, with its stream and batch number."""
    return spark.read.parquet(path)


def latest_rows(spark: SparkSession, path: str, key: str) -> DataFrame:
    """The row of each key that the last micro-batch with that key wrote."""
    rows = read_batches(spark, path)
    columns = [c for c in rows.columns if c not in (STREAM, BATCH)]
    latest = F.max_by(F.struct(*columns), BATCH).alias("latest")
    return rows.groupBy(F.col(key).alias("_key")).agg(latest).select("latest.*")
