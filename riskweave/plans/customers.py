"""Customer-level jobs: aggregates, RFM, features, segments and their SQL checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from riskweave.operators import customers as cust
from riskweave.operators import segmentation as seg
from riskweave.sources.tables import read_table

#: Snapshot date of the labelling and scoring jobs: the day after the data ends.
SNAPSHOT = dt.date(2025, 7, 1)


def customer_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: total, mean, sample deviation and count of present amounts."""
    return cust.customer_aggregates(read_table(spark, tables_dir, "transactions"))


def customer_rfm(spark: SparkSession, tables_dir: str, snapshot: dt.date = SNAPSHOT) -> DataFrame:
    """Per customer: recency at the snapshot, transaction count and signed amount sum."""
    return cust.customer_rfm(read_table(spark, tables_dir, "transactions"), snapshot)


def customer_feature_table(spark: SparkSession, tables_dir: str, snapshot: dt.date = SNAPSHOT) -> DataFrame:
    """One row per customer with the RFM values and amount aggregates the scoring model uses."""
    return cust.customer_features(read_table(spark, tables_dir, "transactions"), snapshot)


def attach_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's amount aggregates attached to every one of its transactions."""
    return cust.attach_aggregates(read_table(spark, tables_dir, "transactions"))


def rfm_scaled(spark: SparkSession, tables_dir: str, snapshot: dt.date = SNAPSHOT) -> DataFrame:
    """Per customer RFM values and their z-scores across customers."""
    return seg.rfm_scaled(cust.customer_rfm(read_table(spark, tables_dir, "transactions"), snapshot))


def customer_risk_segments(spark: SparkSession, tables_dir: str, snapshot: dt.date = SNAPSHOT) -> DataFrame:
    """Three RFM clusters per customer and the flag of the most inactive one."""
    return seg.customer_risk_segments(read_table(spark, tables_dir, "transactions"), snapshot)


def cluster_profile(spark: SparkSession, tables_dir: str, snapshot: dt.date = SNAPSHOT) -> DataFrame:
    """Per RFM cluster: size, mean unscaled RFM values and the high-risk flag."""
    return seg.cluster_profile(customer_risk_segments(spark, tables_dir, snapshot))


# SQL statements of the same results over views named after the tables.  They
# state what the jobs compute and serve as independent checks in the tests.

_PRESENT_AMOUNT = "CASE WHEN NOT isnan(Amount) THEN Amount END"

CUSTOMER_AGGREGATES_SQL = f"""
SELECT CustomerId,
       CAST(coalesce(sum(a), 0) AS DOUBLE) AS TotalAmount,
       CAST(avg(a) AS DOUBLE) AS AvgAmount,
       CAST(stddev_samp(a) AS DOUBLE) AS StdAmount,
       CAST(count(a) AS BIGINT) AS TxnCount
FROM (SELECT CustomerId, {_PRESENT_AMOUNT} AS a FROM transactions WHERE CustomerId IS NOT NULL) t
GROUP BY CustomerId
"""

CUSTOMER_RFM_SQL = f"""
SELECT CustomerId,
       CAST(DATE '2025-07-01' - max(CAST(timezone('UTC', TransactionStartTime) AS DATE)) AS INTEGER) AS Recency,
       CAST(count(*) AS BIGINT) AS Frequency,
       CAST(coalesce(sum({_PRESENT_AMOUNT}), 0) AS DOUBLE) AS Monetary
FROM transactions WHERE CustomerId IS NOT NULL
GROUP BY CustomerId
"""

CUSTOMER_FEATURE_TABLE_SQL = f"""
SELECT CustomerId,
       CAST(DATE '2025-07-01' - max(CAST(timezone('UTC', TransactionStartTime) AS DATE)) AS INTEGER) AS Recency,
       CAST(count(*) AS BIGINT) AS Frequency,
       CAST(coalesce(sum(a), 0) AS DOUBLE) AS Monetary,
       CAST(coalesce(sum(a), 0) AS DOUBLE) AS TotalAmount,
       CAST(avg(a) AS DOUBLE) AS AvgAmount,
       CAST(stddev_samp(a) AS DOUBLE) AS StdAmount,
       CAST(count(a) AS BIGINT) AS TxnCount
FROM (SELECT *, {_PRESENT_AMOUNT} AS a FROM transactions WHERE CustomerId IS NOT NULL) t
GROUP BY CustomerId
"""

ATTACH_AGGREGATES_SQL = f"""
WITH agg AS ({CUSTOMER_AGGREGATES_SQL})
SELECT agg.CustomerId, agg.TotalAmount, agg.AvgAmount, agg.StdAmount, agg.TxnCount,
       t.TransactionId, t.BatchId, t.AccountId, t.SubscriptionId, t.CurrencyCode, t.CountryCode,
       t.ProviderId, t.ProductId, t.ProductCategory, t.ChannelId, t.Amount, t.Value,
       t.TransactionStartTime, t.PricingStrategy, t.FraudResult, t.ReceivedAt
FROM agg JOIN transactions t ON t.CustomerId = agg.CustomerId
"""

RFM_SCALED_SQL = f"""
WITH rfm AS ({CUSTOMER_RFM_SQL}),
kept AS (SELECT * FROM rfm WHERE Recency IS NOT NULL),
m AS (SELECT avg(Recency) mr, stddev_pop(Recency) sr, avg(Frequency) mf, stddev_pop(Frequency) sf,
             avg(Monetary) mm, stddev_pop(Monetary) sm FROM kept)
SELECT CustomerId, Recency, Frequency, Monetary,
       CAST(CASE WHEN sr = 0 THEN 0 ELSE (Recency - mr) / sr END AS DOUBLE) AS RecencyZ,
       CAST(CASE WHEN sf = 0 THEN 0 ELSE (Frequency - mf) / sf END AS DOUBLE) AS FrequencyZ,
       CAST(CASE WHEN sm = 0 THEN 0 ELSE (Monetary - mm) / sm END AS DOUBLE) AS MonetaryZ
FROM kept, m
"""
