"""Label jobs: current labels, run statistics, point-in-time rows, labelled tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators import labels as lab
from riskweave.session import new_output_dir
from riskweave.sources.tables import read_table


def current_risk_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current proxy label per customer: the latest run wins, so reloaded runs change nothing."""
    return lab.current_labels(read_table(spark, tables_dir, "risk_label_runs"))


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per labelling run: customers, high-risk customers and their share."""
    return lab.class_balance(read_table(spark, tables_dir, "risk_label_runs"))


def label_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per (old, new) label between consecutive runs."""
    return lab.label_transitions(read_table(spark, tables_dir, "risk_label_runs"))


def rfm_as_of_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per labelled (run, customer): RFM from payments before the run's snapshot, with the label."""
    return lab.rfm_as_of_runs(read_table(spark, tables_dir, "transactions"),
                              read_table(spark, tables_dir, "risk_label_runs"))


def attach_risk_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction with its customer's current label."""
    runs = read_table(spark, tables_dir, "risk_label_runs")
    return lab.attach_risk_label(read_table(spark, tables_dir, "transactions"), lab.current_labels(runs))


CURRENT_RISK_LABELS_SQL = """
SELECT CustomerId, CAST(arg_max(is_high_risk, (SnapshotDate, RunId)) AS INTEGER) AS is_high_risk,
       CAST(arg_max(RunId, (SnapshotDate, RunId)) AS BIGINT) AS RunId,
       max(SnapshotDate) AS SnapshotDate
FROM risk_label_runs GROUP BY CustomerId
"""

CLASS_BALANCE_SQL = """
SELECT RunId, max(SnapshotDate) AS SnapshotDate, CAST(count(DISTINCT CustomerId) AS BIGINT) AS customers,
       CAST(count(DISTINCT CustomerId) FILTER (WHERE is_high_risk = 1) AS BIGINT) AS high_risk,
       CAST(count(DISTINCT CustomerId) FILTER (WHERE is_high_risk = 1) AS DOUBLE) / count(DISTINCT CustomerId) AS share
FROM risk_label_runs GROUP BY RunId
"""

LABEL_TRANSITIONS_SQL = """
WITH l AS (SELECT DISTINCT RunId, CustomerId, is_high_risk, SnapshotDate FROM risk_label_runs),
r AS (SELECT RunId, lag(RunId) OVER (ORDER BY SnapshotDate, RunId) AS prev
      FROM (SELECT RunId, max(SnapshotDate) AS SnapshotDate FROM risk_label_runs GROUP BY RunId) x)
SELECT CAST(r.prev AS BIGINT) AS from_run, CAST(r.RunId AS BIGINT) AS to_run,
       CAST(o.is_high_risk AS INTEGER) AS from_label, CAST(n.is_high_risk AS INTEGER) AS to_label,
       CAST(count(*) AS BIGINT) AS customers
FROM r JOIN l n ON n.RunId = r.RunId JOIN l o ON o.RunId = r.prev AND o.CustomerId = n.CustomerId
GROUP BY 1, 2, 3, 4
"""

RFM_AS_OF_RUNS_SQL = """
WITH l AS (SELECT DISTINCT RunId, CustomerId, SnapshotDate, is_high_risk FROM risk_label_runs),
t AS (SELECT CustomerId, CAST(timezone('UTC', TransactionStartTime) AS DATE) AS d,
             CASE WHEN NOT isnan(Amount) THEN Amount END AS a FROM transactions
      WHERE CustomerId IS NOT NULL AND TransactionStartTime IS NOT NULL)
SELECT l.RunId, l.CustomerId, l.SnapshotDate,
       CAST(l.SnapshotDate - max(t.d) AS INTEGER) AS Recency,
       CAST(count(t.d) AS BIGINT) AS Frequency,
       CAST(coalesce(sum(t.a), 0) AS DOUBLE) AS Monetary,
       CAST(l.is_high_risk AS INTEGER) AS is_high_risk
FROM l LEFT JOIN t ON t.CustomerId = l.CustomerId AND t.d < l.SnapshotDate
GROUP BY l.RunId, l.CustomerId, l.SnapshotDate, l.is_high_risk
"""

ATTACH_RISK_LABEL_SQL = f"""
WITH c AS ({CURRENT_RISK_LABELS_SQL})
SELECT t.*, c.is_high_risk FROM transactions t LEFT JOIN c ON c.CustomerId = t.CustomerId
"""
