"""Training data, model search and model selection for the high-risk label.

The label of a transaction is its customer's current proxy label.  Features
are the customer's amount aggregates plus the transaction's own numeric
columns.  Splits and folds are keyed hashes (see ``splits``), so copies of a
payment never straddle them.  The grid is searched over a stratified fold
column of a training table that is checkpointed once to shared storage
(cutting the lineage of joins and statistics behind it, and surviving the
loss of an executor) and cached for the many passes of the fits.  Settings
share work: all logistic fits move in the same passes, and one deep forest per
fold, grown from counts of equal rows, scores every forest setting.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
import pandas as pd

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.columns import measure
from riskweave.operators import counted_forests
from riskweave.operators.customers import KEY, customer_aggregates, with_customer
from riskweave.operators.evaluation import auc_by_group, class_counts, classification_metrics, roc_auc
from riskweave.operators.features import ExactMedianImputer
from riskweave.operators.labels import current_labels
from riskweave.operators.logistic import PartFit, PenalizedLogisticRegression, fit_parts
from riskweave.operators.splits import check_folds, is_test, stratified_folds
from riskweave.operators.tree_growth import count_cells, split_points
from riskweave.session import ensure_checkpoint_dir, looked_up, written

FEATURES = ["TotalAmount", "AvgAmount", "StdAmount", "TxnCount", "Amount", "Value",
            "PricingStrategy", "FraudResult"]
LABEL = "is_high_risk"
#: Search grid: C of the logistic model, then (trees, depth) of the forest.
#: Depth 30 is Spark's largest and stands for "unlimited".
LOGISTIC_GRID = [0.1, 1.0, 10.0]
FOREST_GRID = [(100, 5), (200, 5), (100, 10), (200, 10), (100, 30), (200, 30)]
SEED = 42


def labelled_rows(txns: DataFrame, runs: DataFrame) -> DataFrame:
    """Transactions of labelled customers with raw features (NaN as null) and the label.

    The per-customer tables meet first, so the transactions are joined once, and without
    being sorted.
    """
    labels = current_labels(runs).select(KEY, LABEL)
    customers = looked_up(labels.join(customer_aggregates(txns), KEY))
    rows = with_customer(txns).join(customers, KEY)
    return rows.select("TransactionId", KEY, "ReceivedAt", *_features(), F.col(LABEL).cast("int").alias(LABEL))


def _features() -> list[Column]:
    return ([F.col(c).cast("double").alias(c) for c in FEATURES[:4]] + [measure(c).alias(c) for c in FEATURES[4:]])


def score_saved_model(txns: DataFrame, model_path: str) -> DataFrame:
    """Score each payment that has a customer with a model that :func:`train_and_select` saved.

    Of several versions of a payment the latest counts.  Gaps take the medians saved with
    the model; nothing is fitted.  Fails at once when no model lies at ``model_path``.
    """
    model = PipelineModel.load(model_path)
    columns = ["ReceivedAt", KEY, *FEATURES[4:]]
    latest = (with_customer(txns).groupBy("TransactionId").agg(F.max(F.struct(*columns)).alias("latest"))
              .select("TransactionId", "latest.*"))
    customers = looked_up(customer_aggregates(txns))
    scored = class1_probability(model, latest.join(customers, KEY).select("TransactionId", *_features()))
    return scored.select("TransactionId", F.col("p1").alias("risk_probability"),
                         (F.col("p1") > 0.5).cast("int").alias("is_high_risk"))


def training_table(txns: DataFrame, runs: DataFrame) -> DataFrame:
    """Labelled rows with every feature gap filled by that feature's exact median over the rows."""
    rows = written(labelled_rows(txns, runs), "labelled_rows")
    filled = ExactMedianImputer(inputCols=FEATURES).fit(rows).transform(rows)
    return filled.select("TransactionId", KEY, *FEATURES, LABEL)


#: Rows per partition of a table the fits scan many times, and of a small one, whose passes
#: should still keep a few cores busy.
ROWS_PER_PARTITION = 100_000
ROWS_PER_SMALL_PARTITION = 5_000
SMALL_PARTITIONS = 16
#: Different rows, counted between split points, up to which a task grows whole trees in memory.
MOST_CELLS = 3_000_000


def placed(df: DataFrame, id_col: str = "TransactionId") -> DataFrame:
    """The rows in partitions and an order that follow from them alone.

    Forests draw their samples by partition and position, so this makes a fit
    repeatable on any number of cores.  Written to shared storage once.
    """
    ensure_checkpoint_dir(df.sparkSession)
    rows = df.count()
    parts = max(1, min(SMALL_PARTITIONS, -(-rows // ROWS_PER_SMALL_PARTITION)), -(-rows // ROWS_PER_PARTITION))
    order = [id_col, *[c for c in df.columns if c != id_col]]
    return df.repartition(parts, id_col).sortWithinPartitions(*order).checkpoint()


def _prepared(df: DataFrame, id_col: str = "TransactionId") -> DataFrame:
    """Placed rows, cached for the fits' repeated passes."""
    return placed(df, id_col).persist(StorageLevel.MEMORY_AND_DISK)


def logistic_estimator(c_value: float = 1.0, features: Sequence[str] = FEATURES) -> PenalizedLogisticRegression:
    return PenalizedLogisticRegression(inputCols=list(features), labelCol="label", C=c_value,
                                       probabilityCol="p1", predictionCol="prediction", maxIter=1000)


def forest_estimator(num_trees: int = 100, max_depth: int = 5,
                     features: Sequence[str] = FEATURES) -> tuple[Pipeline, RandomForestClassifier]:
    rf = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=num_trees,
                                maxDepth=max_depth, featureSubsetStrategy="sqrt", seed=SEED,
                                cacheNodeIds=True, maxMemoryInMB=1024)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
    return Pipeline(stages=[assembler, rf]), rf


def class1_probability(model, df: DataFrame) -> DataFrame:
    """Apply a fitted logistic or forest model; adds ``p1`` (class-1 probability)."""
    out = model.transform(df)
    if "p1" not in out.columns:
        out = out.withColumn("p1", vector_to_array("probability")[1])
    return out


@dataclass
class SearchResult:
    kind: str
    params: list[dict]
    mean_auc: list[float]
    best_index: int
    best_model: object = field(repr=False)

    @property
    def best_params(self) -> dict:
        return self.params[self.best_index]


def search(train: DataFrame, folds: int = 5, parallelism: int = 8, logistic_grid=LOGISTIC_GRID,
           forest_grid=FOREST_GRID, features: Sequence[str] = FEATURES, most_cells: int = MOST_CELLS) -> list[SearchResult]:
    """Cross-validated grid search of both model kinds on a table with a ``fold`` column.

    ``train`` holds the features without gaps, ``label`` (double) and ``fold``.
    Every fold must hold both classes, checked before anything is fitted.  Each setting is
    scored by its mean ROC AUC over the folds; the first setting wins a tie; each kind's
    winner is refitted on all folds.  Both kinds learn from all rows.
    """
    check_folds(train, "label", folds, strict=True)
    largest = train.agg(*[F.max(F.abs(c)).alias(c) for c in features]).first()
    scale = np.array([float(largest[c] or 1.0) for c in features])
    fits = [PartFit(frozenset(range(folds)) - {fold}, float(c), np.zeros(len(features)), scale, 1 / scale ** 2)
            for c in logistic_grid for fold in range(folds)]
    thetas = fit_parts(train, features, "label", "fold", fits)

    def held_out_scores(batches):
        for batch in batches:
            for fold, rows in batch.groupby("fold"):
                x, label = rows[list(features)].to_numpy(float), rows["label"].to_numpy()
                for setting, k in enumerate(range(int(fold), len(fits), folds)):
                    p = 0.5 * (1.0 + np.tanh(0.5 * fits[k].scores(x, thetas[k])))
                    yield pd.DataFrame({"setting": setting, "fold": fold, "label": label, "p": p})

    scored = train.select(*features, "label", "fold").mapInPandas(held_out_scores, "setting int, fold int, label double, p double")
    areas = auc_by_group(scored, ("setting", "fold"), "label", "p").orderBy("setting", "fold").collect()
    logistic = [sum(r["roc_auc"] for r in areas if r["setting"] == k) / folds for k in range(len(logistic_grid))]
    best = logistic.index(max(logistic))
    return [SearchResult("logistic_regression", [{"C": float(c)} for c in logistic_grid], logistic, best,
                         logistic_estimator(float(logistic_grid[best]), features).fit(train)),
            _search_forests(train, folds, parallelism, forest_grid, features, most_cells)]


def _search_forests(train: DataFrame, folds: int, parallelism: int, grid, features: Sequence[str], most_cells: int) -> SearchResult:
    """Forests of all rows: grown from counts of equal rows, or by Spark ML's passes over the rows if too many differ."""
    spark, points = train.sparkSession, split_points(train, features)
    cells = count_cells(train, features, points, folds, most_cells)
    if cells is not None:
        areas = counted_forests.cross_validate(spark, cells, grid, SEED)
    else:
        def area(job: tuple[tuple[int, int], int]) -> float:
            setting, fold = job
            model = forest_estimator(*setting, features)[0].fit(train.where(F.col("fold") != fold))
            return roc_auc(class1_probability(model, train.where(F.col("fold") == fold)), "label", "p1")

        with ThreadPoolExecutor(min(parallelism, folds)) as pool:
            found = list(pool.map(area, [(setting, fold) for setting in grid for fold in range(folds)]))
        areas = [found[k:k + folds] for k in range(0, len(found), folds)]
    means = [sum(a) / folds for a in areas]
    best = means.index(max(means))
    model = (forest_estimator(*grid[best], features)[0].fit(train) if cells is None
             else counted_forests.fit(spark, cells, points, features, *grid[best], SEED))
    return SearchResult("random_forest", [{"numTrees": t, "maxDepth": d} for t, d in grid], means, best, model)


def search_table(txns: DataFrame, runs: DataFrame, test_share: float = 0.2, folds: int = 5) -> DataFrame:
    """Rows of the training table whose ids are not held out, with label and fold.

    Gaps are filled as in :func:`training_table` (medians over all labelled
    rows); :func:`train_and_select` instead fits its imputer on the training
    rows only, because it saves that imputer with the model.
    """
    rows = training_table(txns, runs).where(~is_test("TransactionId", SEED, test_share))
    fold_table = stratified_folds(rows, "TransactionId", LABEL, folds, SEED)
    return (rows.join(fold_table.select("TransactionId", "fold"), "TransactionId")
            .withColumn("label", F.col(LABEL).cast("double")))


def grid_search(txns: DataFrame, runs: DataFrame, parallelism: int = 8, logistic_grid=LOGISTIC_GRID,
                forest_grid=FOREST_GRID) -> DataFrame:
    """One row per grid setting: model, params, position, mean CV ROC AUC, is_best."""
    train = _prepared(search_table(txns, runs))
    try:
        results = search(train, parallelism=parallelism, logistic_grid=logistic_grid, forest_grid=forest_grid)
    finally:
        train.unpersist()
    rows = []
    for r in results:
        for i, (params, auc) in enumerate(zip(r.params, r.mean_auc)):
            rows.append((r.kind, json.dumps(params), i + 1, float(auc), i == r.best_index))
    return txns.sparkSession.createDataFrame(
        rows, "model string, params string, position int, mean_cv_roc_auc double, is_best boolean")


def train_and_select(txns: DataFrame, runs: DataFrame, model_path: str, test_share: float = 0.2,
                     folds: int = 5, parallelism: int = 8, logistic_grid=LOGISTIC_GRID,
                     forest_grid=FOREST_GRID, key: str = "TransactionId") -> DataFrame:
    """Search both kinds on labelled transactions, evaluate the winners on held-out ids, save the better one.

    ``key`` is what the holdout and the folds keep together: payments by default, or customers
    (``CustomerId``), whose labels then cannot leak.  See :func:`select_model`.
    """
    rows = written(labelled_rows(txns, runs), "labelled_rows")
    return select_model(rows, model_path, FEATURES, "TransactionId", key, test_share, folds, parallelism,
                        logistic_grid, forest_grid)


def select_model(rows: DataFrame, model_path: str, features: Sequence[str], id_col: str, key: str, test_share: float = 0.2,
                 folds: int = 5, parallelism: int = 8, logistic_grid=LOGISTIC_GRID, forest_grid=FOREST_GRID) -> DataFrame:
    """Search both model kinds on stored, labelled rows, evaluate the winners on held-out keys and save the better one.

    The saved model is a ``PipelineModel`` of the median imputer fitted on
    the training rows and the winning classifier, so it scores raw rows.
    Returns one row per kind with the held-out metrics and the CV AUC.
    """
    spark = rows.sparkSession
    rows = rows.withColumns({"is_test": is_test(key, SEED, test_share), "label": F.col(LABEL).cast("double")})
    train_rows = rows.where(~F.col("is_test"))
    imputer = ExactMedianImputer(inputCols=list(features)).fit(train_rows)
    fold_table = stratified_folds(train_rows, key, LABEL, folds, SEED)
    train = _prepared(imputer.transform(train_rows).join(fold_table.select(key, "fold"), key), id_col)
    test = _prepared(rows.where(F.col("is_test")), id_col)
    try:
        results = search(train, folds, parallelism, logistic_grid, forest_grid, features)
        counts = class_counts(test, "label")
        out, fitted = [], []
        for r in results:
            stages = [imputer] + (r.best_model.stages if isinstance(r.best_model, PipelineModel) else [r.best_model])
            full = PipelineModel(stages=stages)
            scored = class1_probability(full, test)
            metrics = classification_metrics(scored.withColumn("pred", (F.col("p1") > 0.5).cast("int")),
                                             "label", "pred").first()
            auc = roc_auc(scored, "label", "p1", counts)
            out.append([r.kind, json.dumps(r.best_params), metrics["accuracy"], metrics["precision"],
                        metrics["recall"], metrics["f1_score"], auc, float(r.mean_auc[r.best_index])])
            fitted.append(full)
        aucs = [o[6] if o[6] is not None else float("-inf") for o in out]
        best = 0 if aucs[0] >= aucs[1] else 1
        for i, o in enumerate(out):
            o.append(i == best)
        fitted[best].write().overwrite().save(model_path)
        verify_reload(fitted[best], model_path, test, features)
    finally:
        train.unpersist()
        test.unpersist()
    return spark.createDataFrame(
        [tuple(o) for o in out],
        "model string, params string, accuracy double, precision double, recall double, "
        "f1_score double, roc_auc double, cv_roc_auc double, is_best boolean")


def verify_reload(model: PipelineModel, path: str, rows: DataFrame, features: Sequence[str] = FEATURES) -> None:
    """Reload a saved model and require that it scores every row as ``model`` does."""
    before = class1_probability(model, rows.select(*features)).select(*features, F.col("p1").alias("before"))
    after = class1_probability(PipelineModel.load(path), rows.select(*features)).select(*features, F.col("p1").alias("after"))
    sums = [df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*df.columns)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
            for df in (before, after)]
    if tuple(sums[0]) != tuple(sums[1]):
        raise AssertionError("the reloaded model scores some rows differently")


def fit_logistic(table: DataFrame, c_value: float = 1.0):
    """Fit the penalised logistic model on a filled training table."""
    data = _prepared(table.withColumn("label", F.col(LABEL).cast("double")))
    try:
        return logistic_estimator(c_value).fit(data)
    finally:
        data.unpersist()


def fit_forest(table: DataFrame, num_trees: int = 100, max_depth: int = 5) -> tuple[PipelineModel, DataFrame]:
    """Fit the forest on a filled training table; returns the model and the table as fitted."""
    data = placed(table.withColumn("label", F.col(LABEL).cast("double")))
    pipeline, _ = forest_estimator(num_trees, max_depth)
    return pipeline.fit(data), data
