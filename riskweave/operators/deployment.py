"""Putting a retrained model into production, and serving requests with whichever kind won."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.operators.customers import FEATURE_COLUMNS, KEY
from riskweave.operators.scoring import PRODUCTION, earliest_requests, request_outcome, score_requests, production_model
from riskweave.operators.training import class1_probability, select_model
from riskweave.session import written

ARCHIVED = "Archived"


def retrain(customers: DataFrame, registry: DataFrame, path: str, features: Sequence[str] = FEATURE_COLUMNS, **search) -> DataFrame:
    """Searches both model kinds on labelled customers and registers the better one as the production version.

    Whole customers are held out.  The model is saved under ``path``; the updated registry is written there
    as a new table and returned: all given versions, of which none stays in production, and the new one with
    ``model_path`` and its held-out ``roc_auc``.  The given registry stays as it is.
    """
    rows = written(customers.select(KEY, *features, "is_high_risk"), "labelled-customers")
    model_path = f"{path.rstrip('/')}/model"
    winner = select_model(rows, model_path, features, KEY, KEY, **search).where("is_best").first()
    newest = registry.agg(F.max("version")).first()[0] or 0
    new = registry.sparkSession.createDataFrame(
        [(newest + 1, PRODUCTION, winner["model"], list(features), model_path, winner["roc_auc"])],
        "version long, stage string, model_kind string, feature_names array<string>, model_path string, roc_auc double")
    stage = F.when(F.col("stage") == PRODUCTION, F.lit(ARCHIVED)).otherwise(F.col("stage"))
    updated = registry.withColumns({"stage": stage, "model_path": F.lit(None).cast("string"), "roc_auc": F.lit(None).cast("double")})
    new = new.withColumns({c: F.current_timestamp() if c == "registered_at" else F.lit(None).cast(updated.schema[c].dataType)
                           for c in updated.columns if c not in new.columns})
    table = f"{path.rstrip('/')}/registry"
    updated.unionByName(new).coalesce(1).write.parquet(table)
    return registry.sparkSession.read.parquet(table)


def saved_production_model(registry: DataFrame) -> tuple[int, PipelineModel]:
    """Version and fitted model of the registry's production version; fails at once when either is missing."""
    row = registry.where(F.col("stage") == PRODUCTION).orderBy(F.desc("version")).first()
    if row is None or row["model_path"] is None:
        raise LookupError("no saved model is in stage 'Production'")
    return row["version"], PipelineModel.load(row["model_path"])


def request_features(requests: DataFrame, features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Each request once, by its earliest delivery, with ``reject_reason`` and a column per feature."""
    return earliest_requests(requests).withColumn("reject_reason", request_outcome(len(features))).withColumns(
        {c: F.when(F.col("reject_reason").isNull(), F.try_element_at("features", F.lit(j + 1))) for j, c in enumerate(features)}).drop("features")


def serve(requests: DataFrame, updated: DataFrame, previous: DataFrame, path: str, features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Scores every request with the production model of ``updated``, beside the probability by the ``previous`` registry.

    Malformed requests keep their row, with a reason and without scores.  The scored table is written to ``path``.
    """
    version, model = saved_production_model(updated)
    scored = class1_probability(model, request_features(requests, features))
    accepted = F.col("reject_reason").isNull()
    scored = scored.select("RequestId", "CustomerId", F.lit(version).alias("model_version"), F.when(accepted, F.col("p1")).alias("risk_probability"),
                           F.when(accepted, (F.col("p1") > 0.5).cast("int")).alias("is_high_risk"), "reject_reason")
    if previous.where(F.col("stage") == PRODUCTION).isEmpty():
        result = scored.withColumn("previous_probability", F.lit(None).cast("double"))
    else:
        before = score_requests(requests, production_model(previous)).select("RequestId", F.col("risk_probability").alias("previous_probability"))
        result = scored.join(before, "RequestId")
    result.write.parquet(path)
    return requests.sparkSession.read.parquet(path)
