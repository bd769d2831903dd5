import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from riskweave.operators.training import fit_forest


def newton_numpy(x, y, c):
    """Independent solver of 0.5*|theta|^2 + C*sum log(1+exp(-t*theta.x)) with the intercept as a column."""
    xa = np.hstack([x, np.ones((len(x), 1))])
    theta = np.zeros(xa.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-(xa @ theta)))
        g = theta + c * xa.T @ (p - y)
        h = np.eye(len(theta)) + c * (xa * (p * (1 - p))[:, None]).T @ xa
        step = np.linalg.solve(h, g)
        theta -= step
        if np.abs(step).max() < 1e-13:
            break
    return theta


def test_forest_learns_planted_rule(spark):
    rng = np.random.default_rng(2)
    rows = [(i, float(v), float(w), float(rng.integers(1, 4)), 0.0, float(rng.random()), float(rng.random()),
             float(rng.integers(0, 9)), float(rng.integers(0, 2)), int(v > 0.5)) for i, (v, w) in enumerate(rng.random((400, 2)))]
    cols = ["TotalAmount", "AvgAmount", "StdAmount", "TxnCount", "Amount", "Value", "PricingStrategy", "FraudResult"]
    df = spark.createDataFrame(rows, "TransactionId bigint, " + ", ".join(f"{c} double" for c in cols) + ", is_high_risk int")
    model, data = fit_forest(df, 20, 4)
    scored = model.transform(data).withColumn("p", vector_to_array("probability")[1])
    wrong = scored.where("(p > 0.5) <> (is_high_risk = 1)").count()
    assert wrong <= 8
    model, data = fit_forest(df.orderBy("Value").repartition(3), 20, 4)
    again = model.transform(data).select("TransactionId", vector_to_array("probability")[1].alias("q"))
    assert scored.join(again, "TransactionId").where("p = q").count() == 400
