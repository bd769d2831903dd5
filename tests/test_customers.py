import datetime as dt

import pytest

from riskweave.operators import customers as cust
from tests.helpers import rows_of, ts, txns_df


def test_aggregates_on_five_rows(spark):
    df = spark.createDataFrame([(1, 10), (1, 20), (2, 30), (2, 40), (3, 50)], "CustomerId bigint, Amount bigint")
    out = {r["CustomerId"]: r for r in cust.customer_aggregates(df).collect()}
    assert set(cust.customer_aggregates(df).columns) == {"CustomerId", "TotalAmount", "AvgAmount", "StdAmount", "TxnCount"}
    assert out[1]["TotalAmount"] == 30
    assert out[3]["TxnCount"] == 1
    assert out[1]["AvgAmount"] == 15.0
    assert out[1]["StdAmount"] == pytest.approx(7.071068, rel=1e-6)
    assert out[3]["StdAmount"] is None


@pytest.fixture()
def edge_rows(spark):
    return txns_df(spark, [
        dict(TransactionId=1, CustomerId=10, TransactionStartTime=ts(2025, 6, 30, 23, 59), Amount=100.0),
        dict(TransactionId=2, CustomerId=10, TransactionStartTime=ts(2025, 6, 1), Amount=-40.0),
        dict(TransactionId=3, CustomerId=20, TransactionStartTime=ts(2025, 1, 1), Amount=None),
        dict(TransactionId=4, CustomerId=30, TransactionStartTime=ts(2025, 7, 3), Amount=5.0),
        dict(TransactionId=5, CustomerId=None, TransactionStartTime=ts(2025, 6, 15), Amount=9.0),
        dict(TransactionId=6, CustomerId=20, TransactionStartTime=None, Amount=float("nan")),
        dict(TransactionId=7, CustomerId=40, TransactionStartTime=None, Amount=3.0),
    ])


def test_rfm_edge_cases(spark, edge_rows):
    out = {r["CustomerId"]: (r["Recency"], r["Frequency"], r["Monetary"])
           for r in cust.customer_rfm(edge_rows, dt.date(2025, 7, 1)).collect()}
    assert out == {10: (1, 2, 60.0), 20: (181, 2, 0.0), 30: (-2, 1, 5.0), 40: (None, 1, 3.0)}


def test_aggregates_edge_cases(spark, edge_rows):
    out = {r["CustomerId"]: r for r in cust.customer_aggregates(edge_rows).collect()}
    assert None not in out
    assert out[20]["TxnCount"] == 0 and out[20]["TotalAmount"] == 0.0 and out[20]["AvgAmount"] is None
    assert out[10]["TotalAmount"] == 60.0 and out[10]["TxnCount"] == 2


def test_features_combine_both(spark, edge_rows):
    feats = cust.customer_features(edge_rows, dt.date(2025, 7, 1))
    assert feats.columns == ["CustomerId"] + cust.FEATURE_COLUMNS
    both = {r["CustomerId"]: r for r in feats.collect()}
    assert both[10]["Monetary"] == both[10]["TotalAmount"] == 60.0


def test_attach_aggregates_keeps_every_customer_row(spark, edge_rows):
    out = cust.attach_aggregates(edge_rows)
    assert out.count() == 6
    assert out.columns[:5] == ["CustomerId", "TotalAmount", "AvgAmount", "StdAmount", "TxnCount"]
    per_customer = out.groupBy("CustomerId").agg({"TotalAmount": "max", "TransactionId": "count"}).collect()
    assert {r["CustomerId"]: r["count(TransactionId)"] for r in per_customer} == {10: 2, 20: 2, 30: 1, 40: 1}


def test_rfm_from_date_parts_equals_rfm_from_timestamp(spark, edge_rows):
    from riskweave.operators.features import time_features
    snap = dt.date(2025, 7, 1)
    assert rows_of(cust.customer_rfm(time_features(edge_rows), snap)) == rows_of(cust.customer_rfm(edge_rows, snap))
