"""Reasons for a score: how far each feature moves it from that of the average customer."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.columns import linear_score
from riskweave.operators.counted_forests import CountedForestModel
from riskweave.operators.forests import node_table
from riskweave.operators.scoring import RegisteredModel
from riskweave.session import written


def _ranked(features: Sequence[str], values: Sequence[Column], contributions: Sequence[Column]) -> Column:
    """A row per feature with its value and contribution, the greatest contribution first, ties in order of ``features``."""
    reasons = F.array(*[F.struct((-c).alias("less"), F.lit(j).alias("place"), F.lit(name).alias("feature"), v.cast("double").alias("value"))
                        for j, (name, v, c) in enumerate(zip(features, values, contributions))])
    return F.posexplode(F.array_sort(reasons))


def _reasons(rows: DataFrame, keep: Sequence[str], *ranked) -> DataFrame:
    return rows.select(*keep, _ranked(*ranked).alias("pos", "reason")).select(
        *keep, "reason.feature", "reason.value", (F.lit(0.0) - F.col("reason.less")).alias("contribution"),
        (F.col("pos") + 1).alias("reason_rank"))


def explain_scores(customers: DataFrame, model: RegisteredModel, key: str = "CustomerId") -> DataFrame:
    """Per customer and feature of a registered linear model: value, contribution to the log-odds and rank.

    A contribution is the weight times the distance from the feature's mean over the scored
    customers, so a customer's contributions sum to its log-odds minus those of the mean customer.
    Customers who lack one of the features have no score to explain and are left out.
    """
    names = list(model.feature_names)
    p = model.probability([F.col(c) for c in names])
    scored = written(customers.select(key, *names, p.alias("risk_probability")).where("risk_probability IS NOT NULL"), "scored")
    means = scored.agg(*[F.avg(c).alias(f"m{j}") for j, c in enumerate(names)]).first()
    contributions = [F.lit(w) * (F.col(c) - F.lit(float(means[f"m{j}"] or 0.0))) for j, (c, w) in enumerate(zip(names, model.weights))]
    return _reasons(scored, [key, "risk_probability"], names, [F.col(c) for c in names], contributions).select(
        key, "feature", "value", "contribution", "reason_rank", "risk_probability")


def with_effects(model: PipelineModel, rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Adds ``effects``, one per feature, and ``score``, for a saved model of either kind.

    Logistic regression: the score is the log-odds, an effect is weight times value.  Random forest: the
    score is the probability, and each split on a row's way changes the share of class 1; a feature's
    effect is the sum of the changes at its splits, averaged over the trees.
    """
    filled, last = model.stages[0].transform(rows), model.stages[-1]
    if not isinstance(last, (CountedForestModel, RandomForestClassificationModel)):
        columns = [F.col(c) for c in features]
        return filled.withColumns({"effects": F.array(*[F.lit(w) * c for w, c in zip(last.weights, columns)]),
                                   "score": linear_score(columns, last.weights, last.bias)})
    sent = rows.sparkSession.sparkContext.broadcast(last.trees() if isinstance(last, CountedForestModel) else node_table(last))

    @F.pandas_udf("struct<effects: array<double>, score: double>")
    def walk(*columns: pd.Series) -> pd.DataFrame:
        x = pd.concat(columns, axis=1).to_numpy(float)
        return pd.DataFrame({"effects": list(sent.value.effects(x)), "score": sent.value.scores(x)})

    return filled.withColumn("_walk", walk(*[F.col(c).cast("double") for c in features])).select(
        *filled.columns, "_walk.effects", "_walk.score")


def explain_refusals(model: PipelineModel, requests: DataFrame, customers: DataFrame, features: Sequence[str],
                     key: str = "RequestId") -> DataFrame:
    """Why a model of either kind flags requests: a row per request and feature, ranked by contribution.

    ``customers`` are those the model was fitted on.  A contribution is the feature's effect minus its mean
    effect over them, so a request's contributions sum to its score minus ``mean_score``.
    """
    effects = with_effects(model, customers, features)
    means = effects.agg(F.avg("score").alias("score"), *[F.avg(F.col("effects")[j]).alias(f"m{j}") for j in range(len(features))]).first()
    explained = with_effects(model, requests, features).withColumn("mean_score", F.lit(means["score"]))
    contributions = [F.col("effects")[j] - F.lit(means[f"m{j}"]) for j in range(len(features))]
    return _reasons(explained, [key, "score", "mean_score"], features, [F.col(c) for c in features], contributions).select(
        key, "feature", "value", "contribution", "reason_rank", "score", "mean_score")
