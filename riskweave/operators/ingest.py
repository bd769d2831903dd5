"""Validation and de-duplication of delivered payment records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.columns import measure

KEY = "TransactionId"


def quarantine_reason() -> "F.Column":
    """Why a record cannot enter the clean table, or null when it can."""
    no_customer = F.col("CustomerId").isNull()
    no_start = F.col("TransactionStartTime").isNull()
    return (F.when(no_customer & no_start, F.lit("missing_customer_and_start_time"))
            .when(no_customer, F.lit("missing_customer"))
            .when(no_start, F.lit("missing_start_time")))


def split_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows with NaN measures turned into null, bad rows with a ``reason``)."""
    tagged = records.withColumn("reason", quarantine_reason())
    good = (tagged.where(F.col("reason").isNull()).drop("reason")
            .withColumns({"Amount": measure("Amount"), "Value": measure("Value")}))
    bad = tagged.where(F.col("reason").isNotNull())
    return good.select(*records.columns), bad


def latest_per_key(rows: DataFrame, key: str = KEY, order: str = "ReceivedAt") -> DataFrame:
    """One row per key: the one with the greatest ``order``.

    A single aggregation keyed by ``key`` takes the maximum of a struct led
    by ``order``; the remaining fields break ties, so the choice is the same
    on every rerun, and exact copies collapse.
    """
    others = [c for c in rows.columns if c not in (key, order)]
    best = F.max(F.struct(order, *others)).alias("_best")
    return rows.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in [order] + others]) \
        .select(*rows.columns)
