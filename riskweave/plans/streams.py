"""Streaming jobs run over a tables folder until every file present has been consumed.

Each run streams the table ``<name>.parquet``, a file or a folder of files, writes its
batches and checkpoint under a fresh folder in ``spark.checkpoint.dir``,
and returns the latest row of every key.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from riskweave.operators.scoring import production_model
from riskweave.session import new_output_dir
from riskweave.sources.tables import read_table, stream_path
from riskweave.streaming import jobs
from riskweave.streaming.batches import latest_rows

SNAPSHOT = dt.date(2025, 7, 1)
#: Input of one micro-batch.  Each batch writes most keys again, so small ones would multiply the output.
BATCH_BYTES = 512 << 20


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    root = new_output_dir(spark, name)
    return os.path.join(root, "table"), os.path.join(root, "checkpoint")


def customer_aggregates_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-customer amount aggregates kept current from the streamed transactions."""
    table, checkpoint = _folders(spark, "customer_aggregates_stream")
    jobs.customer_aggregates_stream(spark, stream_path(tables_dir, "transactions"), table, checkpoint, batch_bytes=BATCH_BYTES)
    return latest_rows(spark, table, "CustomerId")


def customer_rfm_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-customer RFM at the snapshot kept current from the streamed transactions."""
    table, checkpoint = _folders(spark, "customer_rfm_stream")
    jobs.customer_rfm_stream(spark, stream_path(tables_dir, "transactions"), table, checkpoint, SNAPSHOT, batch_bytes=BATCH_BYTES)
    return latest_rows(spark, table, "CustomerId")


def upsert_transactions_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest delivered version of every payment, upserted from the stream."""
    table, checkpoint = _folders(spark, "upsert_transactions_stream")
    jobs.upsert_transactions_stream(spark, stream_path(tables_dir, "transactions"), table, checkpoint, batch_bytes=BATCH_BYTES)
    return jobs.latest_payments(spark, table)


def score_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed scoring requests scored once each with the production model."""
    model = production_model(read_table(spark, tables_dir, "model_registry"))
    table, checkpoint = _folders(spark, "score_stream")
    jobs.score_stream(spark, stream_path(tables_dir, "score_requests"), table, checkpoint, model, batch_bytes=BATCH_BYTES)
    return latest_rows(spark, table, "RequestId")
