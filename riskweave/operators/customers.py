"""Per-customer aggregates of the transactions table.

All of them are one hash aggregation keyed by customer: Spark aggregates
partially inside every map task before the shuffle, so even a customer that
owns a third of all rows sends only one partial row per task across the
network.  Rows without a customer form no group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.columns import date_from_parts, measure, utc_date
from riskweave.session import looked_up

KEY = "CustomerId"
AGGREGATE_COLUMNS = ["TotalAmount", "AvgAmount", "StdAmount", "TxnCount"]
RFM_COLUMNS = ["Recency", "Frequency", "Monetary"]
FEATURE_COLUMNS = RFM_COLUMNS + AGGREGATE_COLUMNS


def _as_date(snapshot: dt.date | str) -> Column:
    return F.lit(snapshot if isinstance(snapshot, dt.date) else dt.date.fromisoformat(snapshot))


def aggregate_exprs(amount: str = "Amount") -> list[Column]:
    """Sum, mean, sample deviation and count of the present amounts.

    The sum is 0 and the mean null when a customer has no present amount; the
    deviation is null below two amounts.
    """
    amt = measure(amount)
    return [
        F.coalesce(F.sum(amt), F.lit(0.0)).alias("TotalAmount"),
        F.avg(amt).alias("AvgAmount"),
        F.stddev_samp(amt).alias("StdAmount"),
        F.count(amt).alias("TxnCount"),
    ]


#: Date part columns an enriched table may carry instead of a start time.
DATE_PARTS = ("TxnYear", "TxnMonth", "TxnDay")


def rfm_exprs(snapshot: dt.date | str, amount: str = "Amount",
              start_time: str | None = "TransactionStartTime") -> list[Column]:
    """Recency in days at ``snapshot``, row count and signed sum of present amounts.

    Recency uses the UTC date of the latest start time; it is negative for
    payments after the snapshot and null when every start time is null.
    With ``start_time=None`` the date comes from the year, month and day
    columns of an already enriched table.
    """
    last_day = (utc_date(F.max(start_time)) if start_time is not None
                else F.max(date_from_parts(*DATE_PARTS)))
    return [
        F.datediff(_as_date(snapshot), last_day).alias("Recency"),
        F.count(F.lit(1)).alias("Frequency"),
        F.coalesce(F.sum(measure(amount)), F.lit(0.0)).alias("Monetary"),
    ]


def with_customer(txns: DataFrame, key: str = KEY) -> DataFrame:
    return txns.where(F.col(key).isNotNull())


def customer_aggregates(txns: DataFrame, key: str = KEY, amount: str = "Amount") -> DataFrame:
    """One row per customer: TotalAmount, AvgAmount, StdAmount, TxnCount."""
    return with_customer(txns, key).groupBy(key).agg(*aggregate_exprs(amount))


def customer_rfm(txns: DataFrame, snapshot: dt.date | str, key: str = KEY,
                 amount: str = "Amount", start_time: str = "TransactionStartTime") -> DataFrame:
    """One row per customer: Recency, Frequency, Monetary at ``snapshot``.

    A table without the start time but with TxnYear, TxnMonth and TxnDay
    (for example the output of ``time_features``) is accepted too.
    """
    if start_time not in txns.columns and all(c in txns.columns for c in DATE_PARTS):
        start_time = None
    return with_customer(txns, key).groupBy(key).agg(*rfm_exprs(snapshot, amount, start_time))


def customer_features(txns: DataFrame, snapshot: dt.date | str, key: str = KEY,
                      amount: str = "Amount", start_time: str = "TransactionStartTime") -> DataFrame:
    """RFM values and amount aggregates in one pass: the scoring model's inputs."""
    return (with_customer(txns, key).groupBy(key)
            .agg(*rfm_exprs(snapshot, amount, start_time), *aggregate_exprs(amount)))


def attach_aggregates(txns: DataFrame, aggregates: DataFrame | None = None,
                      key: str = KEY, amount: str = "Amount") -> DataFrame:
    """Every transaction that has a customer, with that customer's aggregates.

    Written as an inner equi-join (every aggregated customer has rows) that looks the
    aggregates up, so the payments are never sorted and a heavy customer's can be split.
    Names the transactions share with the aggregates get the suffix ``_proc``.
    """
    aggs = customer_aggregates(txns, key, amount) if aggregates is None else aggregates
    clashes = [c for c in txns.columns if c != key and c in aggs.columns]
    rows = with_customer(txns, key).withColumnsRenamed({c: f"{c}_proc" for c in clashes})
    rows = rows.select(key, *[c for c in rows.columns if c != key])
    joined = looked_up(aggs).join(rows, key, "inner")
    return joined.select(key, *[c for c in aggs.columns if c != key],
                         *[c for c in rows.columns if c != key])
