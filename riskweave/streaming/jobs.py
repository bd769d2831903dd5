"""Streaming jobs over delivered payment records and scoring requests.

Sources are folders of Parquet files read in file order, a bounded number
of files or of bytes per micro-batch.  No watermark drops data: payments may arrive
weeks late and still count.  Aggregating streams keep their per-key state in
the checkpoint's state store (configure the RocksDB provider for large key
counts); every stream keeps its progress there, so a stopped stream resumes
where it left off and counts no record twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskweave import schemas
from riskweave.operators.customers import KEY, aggregate_exprs
from riskweave.operators.ingest import latest_per_key
from riskweave.operators.labels import merge_label_runs
from riskweave.operators.scoring import RegisteredModel, request_outcome, vector_probability
from riskweave.functions.columns import measure, utc_date
from riskweave.streaming.batches import read_batches, write_batch


def read_stream(spark: SparkSession, source_dir: str, schema: T.StructType, file_glob: str | None = None,
                batch_bytes: int | None = None) -> DataFrame:
    """The files as a stream, one per micro-batch, or as many as ``batch_bytes`` hold (at least one)."""
    limit = ("maxBytesPerTrigger", batch_bytes) if batch_bytes else ("maxFilesPerTrigger", 1)
    reader = spark.readStream.schema(schema).option(*limit)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source_dir)


def _run(frame: DataFrame, checkpoint: str, handler, mode: str, once: bool = True):
    writer = (frame.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(handler))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def customer_aggregates_stream(spark: SparkSession, source_dir: str, output_path: str, checkpoint: str,
                               file_glob: str | None = None, once: bool = True, batch_bytes: int | None = None):
    """Keep per-customer amount aggregates current; each batch writes the customers it has touched."""
    records = read_stream(spark, source_dir, schemas.TRANSACTIONS, file_glob, batch_bytes)
    aggs = records.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(*aggregate_exprs())
    return _run(aggs, checkpoint, lambda df, batch_id: write_batch(df, batch_id, output_path, checkpoint), "update", once)


def customer_rfm_stream(spark: SparkSession, source_dir: str, output_path: str, checkpoint: str,
                        snapshot: dt.date, file_glob: str | None = None, once: bool = True, batch_bytes: int | None = None):
    """Keep per-customer recency, frequency and monetary value at ``snapshot`` current."""
    records = read_stream(spark, source_dir, schemas.TRANSACTIONS, file_glob, batch_bytes)
    state = (records.where(F.col(KEY).isNotNull()).groupBy(KEY)
             .agg(F.max("TransactionStartTime").alias("last_start"),
                  F.count(F.lit(1)).alias("Frequency"),
                  F.coalesce(F.sum(measure("Amount")), F.lit(0.0)).alias("Monetary")))

    def handle(df: DataFrame, batch_id: int) -> None:
        rows = df.select(KEY, F.datediff(F.lit(snapshot), utc_date("last_start")).alias("Recency"),
                         "Frequency", "Monetary")
        write_batch(rows, batch_id, output_path, checkpoint)

    return _run(state, checkpoint, handle, "update", once)


def upsert_transactions_stream(spark: SparkSession, source_dir: str, output_path: str, checkpoint: str,
                               file_glob: str | None = None, once: bool = True, batch_bytes: int | None = None):
    """Collect payment records, of which :func:`latest_payments` reads the latest version of each.

    Each micro-batch is reduced to its latest record per id and written; as the latest
    ReceivedAt wins, replaying records changes nothing.
    """
    records = read_stream(spark, source_dir, schemas.TRANSACTIONS, file_glob, batch_bytes)
    return _run(records, checkpoint, lambda df, batch_id: write_batch(latest_per_key(df), batch_id, output_path, checkpoint),
                "append", once)


def latest_payments(spark: SparkSession, path: str) -> DataFrame:
    """The latest delivered version of every payment that :func:`upsert_transactions_stream` has written."""
    return latest_per_key(read_batches(spark, path).select(*schemas.TRANSACTIONS.names))


def score_stream(spark: SparkSession, source_dir: str, output_path: str, checkpoint: str,
                 model: RegisteredModel, file_glob: str | None = None, once: bool = True, batch_bytes: int | None = None):
    """Score requests as they arrive with a model loaded once at start.

    The state store keeps each request's earliest delivery; a micro-batch
    scores the requests it touched and writes them.  The latest row of each
    RequestId counts, so a retry never adds a row and a delayed original delivery
    replaces its earlier-seen retry.  These rows equal batch scoring.
    """
    requests = read_stream(spark, source_dir, schemas.SCORE_REQUESTS, file_glob, batch_bytes)
    first = (requests.groupBy("RequestId")
             .agg(F.min(F.struct("ReceivedAt", "CustomerId", "features")).alias("first"))
             .select("RequestId", "first.ReceivedAt", "first.CustomerId", "first.features"))
    n = len(model.weights)

    def handle(df: DataFrame, batch_id: int) -> None:
        p = vector_probability(model)
        scored = (df.withColumn("reject_reason", request_outcome(n))
                  .select("RequestId", "CustomerId", "ReceivedAt",
                          F.lit(model.version).cast("long").alias("model_version"),
                          F.when(F.col("reject_reason").isNull(), p).alias("risk_probability"),
                          F.when(F.col("reject_reason").isNull(), (p > 0.5).cast("int")).alias("is_high_risk"),
                          "reject_reason"))
        write_batch(scored, batch_id, output_path, checkpoint)

    return _run(first, checkpoint, handle, "update", once)


def label_runs_stream(spark: SparkSession, source_dir: str, output_path: str, checkpoint: str,
                      file_glob: str | None = None, once: bool = True, batch_bytes: int | None = None):
    """Collect labelling runs as they land; :func:`latest_labels` reads the current label per customer."""
    runs = read_stream(spark, source_dir, schemas.RISK_LABEL_RUNS, file_glob, batch_bytes)
    return _run(runs, checkpoint, lambda df, batch_id: write_batch(df, batch_id, output_path, checkpoint), "append", once)


def latest_labels(spark: SparkSession, path: str) -> DataFrame:
    """The current label of every customer in the runs that :func:`label_runs_stream` has written."""
    return merge_label_runs(read_batches(spark, path))
