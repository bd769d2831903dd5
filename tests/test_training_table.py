"""The labelled feature table, against values computed by hand."""

import datetime as dt

import pytest

from riskweave.operators.training import training_table
from tests.helpers import txns_df


def test_features_gaps_and_labels(spark):
    nan, day, at = float("nan"), dt.date(2025, 2, 1), dt.datetime(2025, 2, 2)
    txns = txns_df(spark, [
        {"TransactionId": 1, "CustomerId": 10, "Amount": 10.0, "Value": 1.0},
        {"TransactionId": 2, "CustomerId": 10, "Amount": 20.0, "Value": 2.0, "FraudResult": 1},
        {"TransactionId": 3, "CustomerId": 10, "Amount": nan, "Value": None},
        {"TransactionId": 4, "CustomerId": 20, "Amount": 7.0, "Value": 4.0, "PricingStrategy": 4},
        {"TransactionId": 5, "CustomerId": 30, "Amount": 900.0, "Value": 900.0},  # never labelled
        {"TransactionId": 6, "CustomerId": None, "Amount": 900.0, "Value": 900.0}])
    runs = spark.createDataFrame(
        [(1, 10, 0, day, at), (2, 10, 1, dt.date(2025, 3, 1), at), (1, 20, 0, day, at), (1, 40, 1, day, at)],
        "RunId bigint, CustomerId bigint, is_high_risk int, SnapshotDate date, LabelledAt timestamp")
    got = {r.TransactionId: tuple(r)[1:] for r in training_table(txns, runs).collect()}
    spread = 50 ** 0.5  # of 10 and 20; customer 20 has one payment and takes the median
    assert got == {
        1: pytest.approx((10, 30, 15, spread, 2, 10, 1, 2, 0, 1)),
        2: pytest.approx((10, 30, 15, spread, 2, 20, 2, 2, 1, 1)),
        3: pytest.approx((10, 30, 15, spread, 2, 10, 2, 2, 0, 1)),
        4: pytest.approx((20, 7, 7, spread, 1, 7, 4, 4, 0, 0))}
