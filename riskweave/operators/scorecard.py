"""Weights of evidence: how strongly each range of a feature speaks for or against high risk.

They are the basis of an auditable scorecard: a logistic regression on them, expressed in points
that add up to a customer's credit score.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.columns import measure
from riskweave.operators.customers import FEATURE_COLUMNS, KEY
from riskweave.operators.logistic import PenalizedLogisticRegression
from riskweave.operators.ranks import totals_below
from riskweave.session import written

#: A customer with even odds gets 600 points; doubled odds of high risk cost 20.
EVEN_ODDS, POINTS_TO_DOUBLE = 600.0, 20.0


def _long(customers: DataFrame, features: Sequence[str], *others: str) -> DataFrame:
    """One row per customer and feature; adding 0 turns -0.0 into 0.0, which is the same value."""
    pairs = [F.struct(F.lit(c).alias("feature"), (measure(c) + F.lit(0.0)).alias("value")) for c in features]
    return customers.select(*others, F.inline(F.array(*pairs)))


def weight_of_evidence(customers: DataFrame, features: Sequence[str] = FEATURE_COLUMNS, label: str = "is_high_risk",
                       bins: int = 10) -> DataFrame:
    """Per feature and bin: its range, customers, high-risk customers, weight of evidence and the feature's information value.

    ``customers`` holds one labelled customer a row.  A value's bin follows from the share of values
    below it, so equal values share a bin; missing values form bin 0.  Half a customer is added to each
    count, which keeps the weights finite.
    """
    counts = (_long(customers, features, label).groupBy("feature", "value")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("high")))
    ranked = totals_below(counts.where("value IS NOT NULL"), ["feature"], "value", "n", "below")
    present = ranked.groupBy("feature").agg(F.sum("n").alias("present"))
    binned = (ranked.join(F.broadcast(present), "feature")
              .withColumn("bin", F.expr(f"int(1 + {bins} * below div present)"))
              .select("feature", "bin", "value", "n", "high")
              .unionByName(counts.where("value IS NULL").withColumn("bin", F.lit(0))))
    table = written(binned.groupBy("feature", "bin").agg(F.min("value").alias("lower"), F.max("value").alias("upper"),
                                                         F.sum("n").alias("customers"), F.sum("high").alias("high_risk")), "evidence")
    total = customers.agg(F.count_if(F.col(label) == 1).alias("high"), F.count_if(F.col(label) == 0).alias("low")).first()
    good = (F.col("customers") - F.col("high_risk") + 0.5) / (total["low"] + 0.5)
    bad = (F.col("high_risk") + 0.5) / (total["high"] + 0.5)
    table = table.withColumn("woe", F.log(good / bad))
    values = table.groupBy("feature").agg(F.sum((good - bad) * F.col("woe")).alias("information_value"))
    return table.join(F.broadcast(values), "feature").select(
        "feature", "bin", "lower", "upper", "customers", "high_risk", "woe", "information_value")


def _with_evidence(customers: DataFrame, evidence: DataFrame, features: Sequence[str]) -> DataFrame:
    """Each feature's weight of evidence for each customer, and its bin; the bins of a few features reach the driver."""
    bins: dict[str, list] = {c: [] for c in features}
    for row in evidence.orderBy("feature", "bin").collect():
        bins[row["feature"]].append(row)
    columns = {}
    for c in features:
        present = [r for r in bins[c] if r["bin"] > 0]
        missing = [r["woe"] for r in bins[c] if r["bin"] == 0]
        woe = F.lit(float(present[0]["woe"]) if present else 0.0)
        for row in present[1:]:
            woe = F.when(measure(c) >= F.lit(row["lower"]), F.lit(float(row["woe"]))).otherwise(woe)
        columns[f"{c}Woe"] = F.when(measure(c).isNull(), F.lit(float(missing[0]) if missing else 0.0)).otherwise(woe)
    return customers.withColumns(columns)


def customer_scorecard(customers: DataFrame, labels: DataFrame, path: str, features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Fits the scorecard on the labelled customers, writes it to ``path`` and scores every customer.

    The written table holds the base points and the points of each feature's bins (feature, bin, lower,
    upper, points), which add up to a customer's credit score.  A value takes the last bin that starts at
    or below it, else the first; without such a bin it counts nothing.
    """
    labelled = written(customers.join(labels.select(KEY, "is_high_risk"), KEY), "labelled-customers")
    evidence = written(weight_of_evidence(labelled, features), "weights-of-evidence")
    inputs = [f"{c}Woe" for c in features]
    model = PenalizedLogisticRegression(inputCols=inputs, labelCol="is_high_risk").fit(_with_evidence(labelled, evidence, features))
    per_unit = POINTS_TO_DOUBLE / math.log(2)
    weights = dict(zip(features, model.weights))
    points = F.lit(0.0)
    for c, w in weights.items():
        points = F.when(F.col("feature") == c, -per_unit * w * F.col("woe")).otherwise(points)
    base = labelled.sparkSession.createDataFrame([("base", EVEN_ODDS - per_unit * model.bias)], "feature string, points double")
    (evidence.select("feature", "bin", "lower", "upper", points.alias("points"))
     .unionByName(base, allowMissingColumns=True).coalesce(1).write.parquet(path))
    score = F.lit(model.bias)
    for c, w in weights.items():
        score = score + F.lit(w) * F.col(f"{c}Woe")
    return (_with_evidence(customers, evidence, features).withColumn("s", score)
            .select(KEY, (1 / (1 + F.exp(-F.col("s")))).alias("risk_probability"), (EVEN_ODDS - per_unit * F.col("s")).alias("credit_score")))
