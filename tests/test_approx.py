import math

import numpy as np

from riskweave.operators import activity, profiling
from tests.helpers import ts, txns_df


def test_monthly_customers_sketch_is_exact_for_small_months(spark):
    rows = [dict(TransactionId=i, CustomerId=(i * 7) % 90 if i % 10 else None,
                 TransactionStartTime=ts(2025, 1 + i % 3, 1 + i % 28)) for i in range(3000)]
    df = txns_df(spark, rows + [dict(TransactionId=9999, CustomerId=1, TransactionStartTime=None)])
    approx = {(r["TxnYear"], r["TxnMonth"]): (r["transactions"], r["customers"])
              for r in activity.approx_monthly_customers(df).collect()}
    exact = {(r["TxnYear"], r["TxnMonth"]): (r["transactions"], r["customers"])
             for r in activity.monthly_volume(df).collect()}
    assert approx == exact


def test_approx_box_statistics_are_consistent_with_their_quartiles(spark):
    rng = np.random.default_rng(13)
    values = np.concatenate([rng.lognormal(7, 1, 5000), [1e7, -5e4]])
    df = spark.createDataFrame([(float(v), float(abs(v))) for v in values], "Amount double, Value double")
    row = profiling.approx_box_statistics(df).where("column = 'Amount'").first()
    ordered = np.sort(values)
    for q, key in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
        ranks = np.nonzero(ordered == row[key])[0] + 1
        assert np.min(np.abs(ranks - math.ceil(q * len(values)))) <= 0.001 * len(values)
    iqr = row["q3"] - row["q1"]
    lo, hi = row["q1"] - 1.5 * iqr, row["q3"] + 1.5 * iqr
    assert row["lower_fence"] == lo and row["upper_fence"] == hi
    assert row["lower_whisker"] == ordered[ordered >= lo].min()
    assert row["upper_whisker"] == ordered[ordered <= hi].max()
    assert row["outliers"] == int(((ordered < lo) | (ordered > hi)).sum())


def test_approx_median_fill_is_a_present_value_near_the_middle(spark):
    values = [float(v) for v in range(1, 1001)] + [None, float("nan")]
    df = spark.createDataFrame([(v, 1.0) for v in values], "Amount double, Value double")
    filled = [r["Amount"] for r in profiling.approx_impute_median(df).collect()]
    fill = filled[-1]
    assert filled[-2] == fill and fill in values
    assert abs(fill - math.ceil(1000 / 2)) <= 0.001 * 1000
