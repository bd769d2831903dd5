"""Scorecard, backtest, segments per run, explanations and retraining, by hand or against brute force on made-up tables."""

import datetime as dt
import math
import os

import numpy as np
import pytest

from riskweave.operators import backtest, explanations, scorecard
from riskweave.operators.customers import FEATURE_COLUMNS
from riskweave.operators.scoring import RegisteredModel


def test_weight_of_evidence_by_hand(spark):
    # ten values of which four tie, and two gaps
    values = [1.0, 2.0, 2.0, 2.0, 2.0, 6.0, 7.0, 8.0, 9.0, 10.0, None, float("nan")]
    labels = [1, 1, 0, 0, 1, 0, 0, 0, 0, 0, 1, 0]
    rows = spark.createDataFrame(list(zip(values, labels)), "x double, is_high_risk int")
    got = {r["bin"]: r for r in scorecard.weight_of_evidence(rows, ["x"]).collect()}
    assert {b: (r["lower"], r["upper"], r["customers"], r["high_risk"]) for b, r in got.items()} == {
        0: (None, None, 2, 1), 1: (1.0, 1.0, 1, 1), 2: (2.0, 2.0, 4, 2), 6: (6.0, 6.0, 1, 0), 7: (7.0, 7.0, 1, 0),
        8: (8.0, 8.0, 1, 0), 9: (9.0, 9.0, 1, 0), 10: (10.0, 10.0, 1, 0)}
    share = lambda r: ((r["customers"] - r["high_risk"] + 0.5) / 8.5, (r["high_risk"] + 0.5) / 4.5)
    assert got[2]["woe"] == pytest.approx(math.log((2.5 / 8.5) / (2.5 / 4.5)))
    total = sum((g - h) * math.log(g / h) for g, h in map(share, got.values()))
    assert all(r["information_value"] == pytest.approx(total) for r in got.values())


def customers(spark, n=300):
    pick = np.random.default_rng(3)
    x = pick.normal(size=(n, len(FEATURE_COLUMNS))).round(3)
    label = (x[:, 0] - x[:, 3] + pick.normal(0, 0.7, n) > 0.8).astype(int)
    rows = [(i, *[None if j == 5 and i % 9 == 0 else float(v) for j, v in enumerate(r)], int(y)) for i, (r, y) in enumerate(zip(x, label))]
    return spark.createDataFrame(rows, "CustomerId long, " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS) + ", is_high_risk int")


def test_scorecard_points_add_up_to_each_score(spark, scratch):
    table, path = customers(spark), os.path.join(scratch, "card")
    everyone = table.drop("is_high_risk")
    scores = {r["CustomerId"]: r for r in scorecard.customer_scorecard(everyone, table.where("CustomerId < 250"), path).collect()}
    assert len(scores) == 300
    card = spark.read.parquet(path).collect()
    base = next(r["points"] for r in card if r["feature"] == "base")
    for row in everyone.limit(40).collect():
        total = base
        for c in FEATURE_COLUMNS:
            bins = sorted((r["bin"], r["lower"], r["points"]) for r in card if r["feature"] == c and r["bin"])
            fits = [p for _, low, p in bins if row[c] is not None and low <= row[c]] or [bins[0][2]]
            total += fits[-1] if row[c] is not None else next(r["points"] for r in card if r["feature"] == c and r["bin"] == 0)
        score = scores[row["CustomerId"]]
        assert score["credit_score"] == pytest.approx(total)
        odds = score["risk_probability"] / (1 - score["risk_probability"])
        assert score["credit_score"] == pytest.approx(600 - 20 * math.log2(odds))


def run_rows(spark, runs=4, n=150):
    pick = np.random.default_rng(6)
    rows = []
    for run in range(runs):
        for c in range(n + 10 * run):
            recency = None if c % 37 == 0 else int(pick.integers(0, 200))
            late = recency is not None and recency + pick.normal(0, 40) > 120
            rows.append((9 - run, c, dt.date(2025, 1 + run, 1), recency, int(pick.integers(1, 30)), float(pick.normal(100, 50)), int(late)))
    return spark.createDataFrame(rows, "RunId long, CustomerId long, SnapshotDate date, Recency int, Frequency long, Monetary double, is_high_risk int")


def test_score_explanations_by_hand(spark):
    table = spark.createDataFrame([(1, 1.0, 4.0), (2, 3.0, 0.0), (3, None, 1.0)], "CustomerId long, a double, b double")
    model = RegisteredModel(1, "Production", ("a", "b"), (2.0, 1.0), 0.5)
    got = {(r["CustomerId"], r["feature"]): (r["value"], r["contribution"], r["reason_rank"]) for r in explanations.explain_scores(table, model).collect()}
    assert got == {(1, "a"): (1.0, -2.0, 2), (1, "b"): (4.0, 2.0, 1), (2, "a"): (3.0, 2.0, 1), (2, "b"): (0.0, -2.0, 2)}


REGISTRY = ("version long, name string, stage string, registered_at timestamp, model_kind string, feature_names array<string>, "
            "weights array<double>, intercept double")
