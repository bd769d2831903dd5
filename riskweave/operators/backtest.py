"""Walk-forward test of the risk model: would earlier labelling runs have predicted the next one?"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.operators.customers import RFM_COLUMNS
from riskweave.operators.evaluation import auc_by_group, classification_metrics
from riskweave.operators.logistic import PartFit, fit_parts
from riskweave.session import written

RESULT = ("RunId long, SnapshotDate date, train_rows long, test_rows long, accuracy double, precision double, "
          "recall double, f1_score double, roc_auc double")


def backtest_by_run(rows: DataFrame, features: list[str] = RFM_COLUMNS, label: str = "is_high_risk") -> DataFrame:
    """Per labelling run, a logistic model of all earlier runs measured on the run's own labels.

    ``rows`` holds RunId, SnapshotDate, the features and the label; rows with a null feature take no
    part.  Runs are ordered by SnapshotDate, then RunId.  Features are z-scored with the moments of the
    earlier runs' rows (population deviation; 0 if constant).  The models of all runs are fitted in the
    same passes over the rows.  Runs without earlier rows have no row in the result.
    """
    spark = rows.sparkSession
    known = rows.dropna(subset=features)
    moments = known.groupBy("RunId").agg(
        F.max("SnapshotDate").alias("SnapshotDate"), F.count(F.lit(1)).alias("n"),
        F.array(*[F.avg(c) for c in features]).alias("mean"), F.array(*[F.var_pop(c) for c in features]).alias("variance"))
    runs = moments.orderBy("SnapshotDate", "RunId").collect()  # a dozen a year
    if len(runs) < 2:
        return spark.createDataFrame([], RESULT)
    fits, trained = [], []
    for k in range(1, len(runs)):
        n = np.array([r["n"] for r in runs[:k]], float)[:, None]
        means, variances = (np.array([r[c] for r in runs[:k]], float) for c in ("mean", "variance"))
        mean = (n * means).sum(axis=0) / n.sum()
        deviation = np.sqrt((n * (variances + (means - mean) ** 2)).sum(axis=0) / n.sum())
        constant = deviation <= 1e-12 * np.abs(mean)
        fits.append(PartFit(frozenset(range(k)), 1.0, mean, np.where(constant, math.inf, deviation), np.ones(len(features))))
        trained.append(int(n.sum()))
    place = spark.createDataFrame([(r["RunId"], k) for k, r in enumerate(runs)], "RunId long, run int")
    data = written(known.join(F.broadcast(place), "RunId").select("run", *[F.col(c).cast("double").alias(c) for c in features],
                                                                  F.col(label).cast("int").alias("label")), "backtest")
    thetas = fit_parts(data, features, "label", "run", fits)
    models = spark.createDataFrame([(k + 1, (t[:-1] / f.scale).tolist(), float(t[-1] - (t[:-1] * f.shift / f.scale).sum()))
                                    for k, (t, f) in enumerate(zip(thetas, fits))], "run int, w array<double>, b double")
    score = F.col("b")
    for j, c in enumerate(features):
        score = score + F.col("w")[j] * F.col(c)
    scored = (data.join(F.broadcast(models), "run").select("run", "label", score.alias("s"))
              .withColumn("prediction", (F.col("s") > 0).cast("int")))
    measured = {r["run"]: r for r in classification_metrics(scored, "label", "prediction", ("run",)).collect()}
    areas = {r["run"]: r["roc_auc"] for r in auc_by_group(scored, ("run",), "label", "s").collect()}
    return spark.createDataFrame(
        [(runs[k]["RunId"], runs[k]["SnapshotDate"], trained[k - 1], m["n"], m["accuracy"], m["precision"], m["recall"],
          m["f1_score"], areas[k]) for k, m in sorted(measured.items())], RESULT)
