import datetime as dt
import math

import pytest
from riskweave.operators.scoring import score_drift
from riskweave.operators import scoring as sc
from riskweave.plans.scoring import model_comparison

MODEL = sc.RegisteredModel(6, "Production", ("a", "b"), (0.5, -1.0), 0.25)


def test_production_model_choice_and_failure(spark):
    schema = "version bigint, stage string, feature_names array<string>, weights array<double>, intercept double"
    reg = spark.createDataFrame([(1, "Production", ["a"], [1.0], 0.0), (3, "Production", ["a"], [2.0], 0.0),
                                 (4, "production", ["a"], [3.0], 0.0), (5, "Staging", ["a"], [4.0], 0.0)], schema)
    assert sc.production_model(reg).version == 3
    with pytest.raises(LookupError):
        sc.production_model(reg.where("stage <> 'Production'"))


def requests(spark):
    # Made-up scoring requests, including malformed vectors and retries.
    rows = [(1, "2025-07-01 00:00:05", 11, [1.0, 2.0]), (1, "2025-07-01 00:00:01", 11, [1.0, 2.0]),
            (2, "2025-07-01 00:00:02", None, None), (3, "2025-07-01 00:00:03", 13, [1.0]),
            (4, "2025-07-01 00:00:04", 14, [1.0, float("nan")]), (5, "2025-07-01 00:00:04", 15, [None, 1.0]),
            (6, "2025-07-01 00:00:06", 16, [4.0, 0.0]), (6, "2025-07-01 00:00:06", 16, [4.0, 0.0])]
    return spark.createDataFrame(rows, "RequestId bigint, ReceivedAt string, CustomerId bigint, features array<double>") \
        .selectExpr("RequestId", "CAST(ReceivedAt AS TIMESTAMP) AS ReceivedAt", "CustomerId", "features")


def test_score_requests(spark):
    out = {r["RequestId"]: r for r in sc.score_requests(requests(spark), MODEL).collect()}
    assert len(out) == 6
    assert out[1]["ReceivedAt"].second == 1
    assert out[1]["risk_probability"] == pytest.approx(1 / (1 + math.exp(-(0.25 + 0.5 - 2.0))))
    assert out[1]["is_high_risk"] == 0 and out[6]["is_high_risk"] == 1
    assert [out[i]["reject_reason"] for i in (2, 3, 4, 5)] == ["missing_features", "wrong_length",
                                                               "missing_value", "missing_value"]
    assert all(out[i]["risk_probability"] is None for i in (2, 3, 4, 5))
    assert {r["model_version"] for r in out.values()} == {6}


def test_rejections_and_histogram(spark):
    counts = {r["outcome"]: (r["requests"], r["deliveries"]) for r in sc.request_rejections(requests(spark), MODEL).collect()}
    assert counts == {"accepted": (2, 4), "missing_features": (1, 1), "wrong_length": (1, 1), "missing_value": (2, 2)}
    hist = sc.score_histogram(requests(spark), MODEL).orderBy("bin").collect()
    assert len(hist) == 10 and sum(r["requests"] for r in hist) == 2
    assert hist[2]["requests"] == 1 and hist[9]["requests"] == 1


def test_score_features_null_propagates(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0), (2, None, 1.0)], "CustomerId bigint, a double, b double")
    out = {r["CustomerId"]: (r["risk_probability"], r["is_high_risk"]) for r in sc.score_features(df, MODEL).collect()}
    assert out[2] == (None, None) and out[1][1] == 0


def test_drift_of_scores(spark):
    day = dt.datetime(2025, 7, 2, 12)
    requests = spark.createDataFrame([(day, 0.05), (day, 0.95), (day, 1.0), (day, None)],
                                     "ReceivedAt timestamp, risk_probability double")
    customers = spark.createDataFrame([(0.0,), (0.99,), (None,)], "risk_probability double")
    rows = {r["bin"]: r for r in score_drift(requests, customers).collect()}
    assert sorted(rows) == list(range(1, 11)) and [rows[k]["requests"] for k in (1, 2, 10)] == [1, 0, 2]
    assert rows[10]["share"] == 2 / 3 and rows[10]["training_share"] == 0.5
    psi = (1 / 3 - 0.5) * math.log(2 / 3) + (2 / 3 - 0.5) * math.log(4 / 3)
    assert all(abs(r["psi"] - psi) < 1e-12 for r in rows.values())
