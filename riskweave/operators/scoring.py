"""Scoring with registered logistic models.

A registered model is a short list of feature names, weights and an
intercept.  It is read once on the driver and applied as a projection with
literal constants, so scoring needs no join and no shuffle beyond what
selecting the input rows needs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.columns import logistic_probability, utc_date

PRODUCTION = "Production"
REJECT_MISSING = "missing_features"
REJECT_LENGTH = "wrong_length"
REJECT_VALUE = "missing_value"
ACCEPTED = "accepted"


@dataclass(frozen=True)
class RegisteredModel:
    version: int
    stage: str
    feature_names: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float

    def probability(self, columns) -> "F.Column":
        return logistic_probability(columns, self.weights, self.intercept)


def _model(row) -> RegisteredModel:
    return RegisteredModel(int(row["version"]), row["stage"], tuple(row["feature_names"]),
                           tuple(float(w) for w in row["weights"]), float(row["intercept"]))


def registered_models(registry: DataFrame) -> list[RegisteredModel]:
    """Every registered version, lowest first (the registry holds a handful of rows)."""
    rows = registry.select("version", "stage", "feature_names", "weights", "intercept").orderBy("version").collect()
    return [_model(r) for r in rows]


def production_model(registry: DataFrame) -> RegisteredModel:
    """The version whose stage is exactly 'Production', the highest one; fails when none."""
    row = (registry.where(F.col("stage") == PRODUCTION).orderBy(F.desc("version"))
           .select("version", "stage", "feature_names", "weights", "intercept").first())
    if row is None:
        raise LookupError("no model version is in stage 'Production'")
    return _model(row)


def score_features(features: DataFrame, model: RegisteredModel, key: str = "CustomerId") -> DataFrame:
    """Score rows that carry the model's named features as columns.

    Both outputs are null when a named feature is null.
    """
    p = model.probability([F.col(c) for c in model.feature_names])
    return features.select(key, F.lit(model.version).cast("long").alias("model_version"),
                           p.alias("risk_probability"),
                           F.when(p.isNotNull(), (p > 0.5).cast("int")).alias("is_high_risk"))


def earliest_requests(requests: DataFrame) -> DataFrame:
    """One row per RequestId: its earliest-received delivery and the number of deliveries.

    One aggregation keyed by RequestId; retries and copies collapse in the
    map-side partial aggregate.
    """
    first = F.min(F.struct("ReceivedAt", "CustomerId", "features")).alias("first")
    return (requests.groupBy("RequestId").agg(first, F.count(F.lit(1)).alias("deliveries"))
            .select("RequestId", "first.ReceivedAt", "first.CustomerId", "first.features", "deliveries"))


def request_outcome(n_features: int, features: str = "features") -> "F.Column":
    """'missing_features', 'wrong_length', 'missing_value' or null when the vector is usable."""
    f = F.col(features)
    bad_value = F.exists(f, lambda x: x.isNull() | F.isnan(x))
    return (F.when(f.isNull(), F.lit(REJECT_MISSING))
            .when(F.size(f) != F.lit(n_features), F.lit(REJECT_LENGTH))
            .when(bad_value, F.lit(REJECT_VALUE)))


def vector_probability(model: RegisteredModel, features: str = "features") -> "F.Column":
    """The model's probability for an array column in the model's feature order.

    ``try_element_at`` keeps a short vector from raising; callers score only
    accepted vectors.
    """
    items = [F.try_element_at(F.col(features), F.lit(i + 1)) for i in range(len(model.weights))]
    return model.probability(items)


def score_requests(requests: DataFrame, model: RegisteredModel) -> DataFrame:
    """Score each request once, on its earliest delivery, rejecting malformed vectors with a reason."""
    reason = request_outcome(len(model.weights))
    p = vector_probability(model)
    return (earliest_requests(requests)
            .withColumn("reject_reason", reason)
            .select("RequestId", "CustomerId", "ReceivedAt", F.lit(model.version).cast("long").alias("model_version"),
                    F.when(F.col("reject_reason").isNull(), p).alias("risk_probability"),
                    F.when(F.col("reject_reason").isNull(), (p > 0.5).cast("int")).alias("is_high_risk"),
                    "reject_reason"))


def request_rejections(requests: DataFrame, model: RegisteredModel) -> DataFrame:
    """Requests and deliveries per outcome: accepted or the rejection reason."""
    outcome = F.coalesce(request_outcome(len(model.weights)), F.lit(ACCEPTED))
    return (earliest_requests(requests).withColumn("outcome", outcome)
            .groupBy("outcome")
            .agg(F.count(F.lit(1)).alias("requests"), F.sum("deliveries").cast("long").alias("deliveries")))


def score_histogram(requests: DataFrame, model: RegisteredModel, bins: int = 10) -> DataFrame:
    """Accepted requests per equal-width probability bin, all bins present.

    Bin k holds (k - 1) / bins <= p < k / bins; the last bin also holds p = 1.
    """
    spark = requests.sparkSession
    accepted = earliest_requests(requests).where(request_outcome(len(model.weights)).isNull())
    p = vector_probability(model)
    counts = (accepted.select(F.least(F.floor(p * bins).cast("int") + 1, F.lit(bins)).alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("requests")))
    grid = spark.createDataFrame([(k, (k - 1) / bins, k / bins) for k in range(1, bins + 1)],
                                 "bin int, lower double, upper double")
    return (grid.join(counts, "bin", "left")
            .select("bin", "lower", "upper", F.coalesce("requests", F.lit(0)).cast("long").alias("requests")))


#: Shares below this count as this much in the stability index, which keeps it finite.
LEAST_SHARE = 0.0001


def score_drift(requests: DataFrame, customers: DataFrame, bins: int = 10) -> DataFrame:
    """Per UTC day and probability bin, the share of scored requests against that of ``customers``.

    ``psi``, the population stability index of the day, sums ``(share - training_share) *
    ln(share / training_share)`` over the bins.  Both tables hold ``risk_probability``; rows
    without one are left out.
    """
    index = F.least(F.floor(F.col("risk_probability") * bins) + 1, F.lit(bins))
    counts = F.array(*[F.count_if(index == k) for k in range(1, bins + 1)]).alias("counts")
    scored = "risk_probability IS NOT NULL"
    training = customers.where(scored).agg(counts).first()["counts"]
    expected = [n / max(sum(training), 1) for n in training]
    days = (requests.where(scored).groupBy(utc_date("ReceivedAt").alias("RequestDate"))
            .agg(counts, F.count(F.lit(1)).alias("n")))
    psi = F.lit(0.0)
    for k, share in enumerate(expected):
        ours, theirs = F.greatest(F.col("counts")[k] / F.col("n"), F.lit(LEAST_SHARE)), max(share, LEAST_SHARE)
        psi = psi + (ours - theirs) * F.log(ours / theirs)
    rows = F.array(*[F.struct(F.lit(k + 1).alias("bin"), F.col("counts")[k].alias("requests"),
                              (F.col("counts")[k] / F.col("n")).alias("share"), F.lit(share).alias("training_share"))
                     for k, share in enumerate(expected)])
    return days.withColumn("psi", psi).select("RequestDate", "psi", F.inline(rows)).select(
        "RequestDate", "bin", "requests", "share", "training_share", "psi")
