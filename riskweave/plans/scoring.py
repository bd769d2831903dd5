"""Scoring jobs with the registered models, and their evaluation on current labels."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.operators import scoring as sc
from riskweave.operators.customers import customer_features
from riskweave.operators.evaluation import auc_by_group, class_counts, classification_metrics as _metrics, roc_auc as _auc
from riskweave.operators.labels import current_labels
from riskweave.session import new_output_dir, written
from riskweave.sources.tables import read_table

SNAPSHOT = dt.date(2025, 7, 1)


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_features(read_table(spark, tables_dir, "transactions"), SNAPSHOT)


def score_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's current feature row scored with the production model."""
    model = sc.production_model(read_table(spark, tables_dir, "model_registry"))
    return sc.score_features(_features(spark, tables_dir), model)


def score_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each day's accepted requests score from the customers at the snapshot."""
    model = sc.production_model(read_table(spark, tables_dir, "model_registry"))
    requests = sc.score_requests(read_table(spark, tables_dir, "score_requests"), model)
    return sc.score_drift(requests.where("reject_reason IS NULL"), score_customers(spark, tables_dir))


def _labelled(spark: SparkSession, tables_dir: str, model: sc.RegisteredModel) -> DataFrame:
    labels = current_labels(read_table(spark, tables_dir, "risk_label_runs")).select(
        "CustomerId", F.col("is_high_risk").alias("label"))
    scored = sc.score_features(_features(spark, tables_dir), model)
    return (scored.join(labels, "CustomerId").where(F.col("risk_probability").isNotNull())
            .select("CustomerId", "label", "risk_probability", F.col("is_high_risk").alias("prediction")))


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the production model's flag on current labels."""
    model = sc.production_model(read_table(spark, tables_dir, "model_registry"))
    return _metrics(_labelled(spark, tables_dir, model), "label", "prediction").select(
        "n", "accuracy", "precision", "recall", "f1_score")


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC of the production model's probability on current labels."""
    model = sc.production_model(read_table(spark, tables_dir, "model_registry"))
    scored = _labelled(spark, tables_dir, model).persist(StorageLevel.MEMORY_AND_DISK)
    pos, neg = class_counts(scored, "label")
    auc = _auc(scored, "label", "risk_probability", (pos, neg))
    scored.unpersist()
    return spark.createDataFrame([(pos + neg, pos, auc)], "n bigint, positives bigint, roc_auc double")


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registered version evaluated on current labels; the best by ROC AUC flagged."""
    models = sc.registered_models(read_table(spark, tables_dir, "model_registry"))
    labels = current_labels(read_table(spark, tables_dir, "risk_label_runs")).select(
        "CustomerId", F.col("is_high_risk").alias("label"))
    base = _features(spark, tables_dir).join(labels, "CustomerId")
    items = F.array(*[F.struct(F.lit(m.version).alias("version"),
                               m.probability([F.col(c) for c in m.feature_names]).alias("p"))
                      for m in models])
    long = written(base.select("label", F.explode(items).alias("s"))
                   .select("s.version", "label", F.col("s.p").alias("p")).where(F.col("p").isNotNull())
                   .withColumn("prediction", (F.col("p") > 0.5).cast("int")), "version-scores")
    stages = spark.createDataFrame([(m.version, m.stage) for m in models], "version bigint, stage string")
    measured = (stages.join(_metrics(long, "label", "prediction", ("version",)), "version", "left")
                .join(auc_by_group(long, ("version",), "label", "p").select("version", "roc_auc"), "version", "left"))
    # One row per registered version, so the window holds a handful of rows.
    first = F.row_number().over(Window.orderBy(F.desc_nulls_last("roc_auc"), "version"))
    share = [F.coalesce(c, F.lit(0.0)).alias(c) for c in ("accuracy", "precision", "recall", "f1_score")]
    return measured.select("version", "stage", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), *share, "roc_auc",
                           ((first == 1) & F.col("roc_auc").isNotNull()).alias("is_best"))


def score_batch(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Score every request once with the production model, writing the scored table.

    Rejected requests are written too, with their reason.  Returns the
    written table.
    """
    model = sc.production_model(read_table(spark, tables_dir, "model_registry"))
    scored = sc.score_requests(read_table(spark, tables_dir, "score_requests"), model)
    path = output_path or new_output_dir(spark, "scored_requests")
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def request_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring requests and deliveries per outcome."""
    model = sc.production_model(read_table(spark, tables_dir, "model_registry"))
    return sc.request_rejections(read_table(spark, tables_dir, "score_requests"), model)


def score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-bin distribution of production-model probabilities over accepted requests."""
    model = sc.production_model(read_table(spark, tables_dir, "model_registry"))
    return sc.score_histogram(read_table(spark, tables_dir, "score_requests"), model)


_PRODUCTION = """(SELECT * FROM model_registry WHERE stage = 'Production' ORDER BY version DESC LIMIT 1)"""

REQUEST_REJECTIONS_SQL = f"""
WITH m AS {_PRODUCTION},
r AS (SELECT RequestId, arg_min_null(features, ReceivedAt) AS features, count(*) AS deliveries
      FROM score_requests GROUP BY RequestId),
o AS (SELECT r.*, CASE WHEN features IS NULL THEN 'missing_features'
                      WHEN len(features) <> len(m.weights) THEN 'wrong_length'
                      WHEN len(list_filter(features, lambda x: x IS NULL OR isnan(x))) > 0 THEN 'missing_value'
                      ELSE 'accepted' END AS outcome FROM r, m)
SELECT outcome, CAST(count(*) AS BIGINT) AS requests, CAST(sum(deliveries) AS BIGINT) AS deliveries
FROM o GROUP BY outcome
"""

_FEATURES = """(SELECT CustomerId,
       CAST(DATE '2025-07-01' - max(CAST(timezone('UTC', TransactionStartTime) AS DATE)) AS INTEGER) AS Recency,
       count(*) AS Frequency, coalesce(sum(a), 0) AS Monetary, coalesce(sum(a), 0) AS TotalAmount,
       avg(a) AS AvgAmount, stddev_samp(a) AS StdAmount, count(a) AS TxnCount
FROM (SELECT *, CASE WHEN NOT isnan(Amount) THEN Amount END AS a FROM transactions WHERE CustomerId IS NOT NULL) t
GROUP BY CustomerId)"""

_CURRENT = """(SELECT CustomerId, arg_max(is_high_risk, (SnapshotDate, RunId)) AS label
               FROM risk_label_runs GROUP BY CustomerId)"""


def _score_sql_any(model: str, row: str) -> str:
    """The same for models with six or seven inputs."""
    def terms(k):
        return " + ".join(
            f"{model}.weights[{i + 1}] * (CASE {model}.feature_names[{i + 1}] "
            + " ".join(f"WHEN '{c}' THEN CAST({row}.{c} AS DOUBLE)" for c in
                       ("Recency", "Frequency", "Monetary", "TotalAmount", "AvgAmount", "StdAmount", "TxnCount"))
            + " END)" for i in range(k))
    return (f"CASE len({model}.weights) WHEN 7 THEN 1 / (1 + exp(-({model}.intercept + {terms(7)}))) "
            f"WHEN 6 THEN 1 / (1 + exp(-({model}.intercept + {terms(6)}))) END")


SCORE_CUSTOMERS_SQL = f"""
WITH m AS {_PRODUCTION}, f AS {_FEATURES},
s AS (SELECT f.CustomerId, m.version, {_score_sql_any('m', 'f')} AS p FROM f, m)
SELECT CustomerId, CAST(version AS BIGINT) AS model_version, CAST(p AS DOUBLE) AS risk_probability,
       CAST(CASE WHEN p IS NULL THEN NULL WHEN p > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS is_high_risk
FROM s
"""

CLASSIFICATION_METRICS_SQL = f"""
WITH m AS {_PRODUCTION}, f AS {_FEATURES}, l AS {_CURRENT},
s AS (SELECT l.label, {_score_sql_any('m', 'f')} AS p FROM f JOIN l USING (CustomerId), m),
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE label = 1 AND p > 0.5) AS tp,
             count(*) FILTER (WHERE label = 0 AND p > 0.5) AS fp,
             count(*) FILTER (WHERE label = 1 AND p <= 0.5) AS fn,
             count(*) FILTER (WHERE (p > 0.5) = (label = 1)) AS correct FROM s WHERE p IS NOT NULL),
r AS (SELECT n, correct, coalesce(tp / nullif(tp + fp, 0), 0) AS pr, coalesce(tp / nullif(tp + fn, 0), 0) AS rc FROM c)
SELECT CAST(n AS BIGINT) AS n, CAST(coalesce(correct / nullif(n, 0), 0) AS DOUBLE) AS accuracy,
       CAST(pr AS DOUBLE) AS precision, CAST(rc AS DOUBLE) AS recall,
       CAST(coalesce(2 * pr * rc / nullif(pr + rc, 0), 0) AS DOUBLE) AS f1_score
FROM r
"""

ROC_AUC_SQL = f"""
WITH m AS {_PRODUCTION}, f AS {_FEATURES}, l AS {_CURRENT},
s AS (SELECT l.label, {_score_sql_any('m', 'f')} AS p FROM f JOIN l USING (CustomerId), m),
k AS (SELECT label, rank() OVER (ORDER BY p) + (count(*) OVER (PARTITION BY p) - 1) / 2.0 AS r
      FROM s WHERE p IS NOT NULL),
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE label = 1) AS pos,
             sum(r) FILTER (WHERE label = 1) AS rsum FROM k)
SELECT CAST(n AS BIGINT) AS n, CAST(pos AS BIGINT) AS positives,
       CAST(CASE WHEN pos > 0 AND n > pos THEN (rsum - pos * (pos + 1) / 2.0) / (pos * (n - pos)) END AS DOUBLE) AS roc_auc
FROM c
"""

SCORE_BATCH_SQL = f"""
WITH m AS {_PRODUCTION},
r AS (SELECT RequestId, min(ReceivedAt) AS ReceivedAt, arg_min_null(CustomerId, ReceivedAt) AS CustomerId,
             arg_min_null(features, ReceivedAt) AS features FROM score_requests GROUP BY RequestId),
o AS (SELECT r.*, m.version, m.intercept, m.weights,
             CASE WHEN features IS NULL THEN 'missing_features'
                  WHEN len(features) <> len(m.weights) THEN 'wrong_length'
                  WHEN len(list_filter(features, lambda x: x IS NULL OR isnan(x))) > 0 THEN 'missing_value'
             END AS reason FROM r, m),
s AS (SELECT *, CASE WHEN reason IS NULL THEN
        1 / (1 + exp(-(intercept + list_sum(list_transform(range(1, len(weights) + 1),
                                                           lambda i: weights[i] * features[i]))))) END AS p FROM o)
SELECT RequestId, CustomerId, ReceivedAt, CAST(version AS BIGINT) AS model_version, CAST(p AS DOUBLE) AS risk_probability,
       CAST(CASE WHEN p IS NULL THEN NULL WHEN p > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS is_high_risk,
       reason AS reject_reason
FROM s
"""

SCORE_HISTOGRAM_SQL = f"""
WITH b AS ({SCORE_BATCH_SQL}),
c AS (SELECT least(CAST(floor(risk_probability * 10) AS INTEGER) + 1, 10) AS bin, count(*) AS n
      FROM b WHERE reject_reason IS NULL GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, (g.bin - 1) / 10 AS lower, g.bin / 10 AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS requests
FROM range(1, 11) g(bin) LEFT JOIN c ON c.bin = g.bin
"""
