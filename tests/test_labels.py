import datetime as dt
import itertools

import pandas as pd

from riskweave.operators import labels as lab
from tests.helpers import rows_of, ts, txns_df

RUN_SCHEMA = "RunId bigint, CustomerId bigint, is_high_risk int, SnapshotDate date, LabelledAt timestamp"


def run(run_id, day, labels):
    return [(run_id, c, y, day, dt.datetime(2025, 1, 1)) for c, y in labels]


RUNS = {
    1: run(1, dt.date(2025, 2, 1), [(10, 0), (20, 1)]),
    2: run(2, dt.date(2025, 3, 1), [(10, 1), (30, 0)]),
    3: run(3, dt.date(2025, 3, 1), [(30, 1)]),
    4: run(4, dt.date(2025, 4, 1), [(10, 1), (20, 0), (20, 0)]),
}


def test_upserting_runs_in_any_order_or_twice(spark):
    expected = None
    for order in itertools.permutations(RUNS):
        current = None
        for run_id in list(order) + [order[0]]:
            current = lab.merge_label_runs(spark.createDataFrame(RUNS[run_id], RUN_SCHEMA), current)
            current = spark.createDataFrame(current.collect(), current.schema)
        got = rows_of(current)
        expected = expected or got
        assert got == expected
    assert {r[0]: (r[1], r[2]) for r in expected} == {10: (1, 4), 20: (0, 4), 30: (1, 3)}


def test_class_balance_and_transitions(spark):
    runs = spark.createDataFrame([r for rows in RUNS.values() for r in rows], RUN_SCHEMA)
    balance = {r["RunId"]: (r["customers"], r["high_risk"], r["share"]) for r in lab.class_balance(runs).collect()}
    assert balance[4] == (2, 1, 0.5)
    moves = {(r["from_run"], r["to_run"], r["from_label"], r["to_label"]): r["customers"]
             for r in lab.label_transitions(runs).collect()}
    # Runs 2 and 3 share a date, so run 3 follows run 2; customer 20 skips runs 2 and 3.
    assert moves == {(1, 2, 0, 1): 1, (2, 3, 0, 1): 1}


def test_rfm_as_of_runs_matches_brute_force(spark):
    pay = [dict(TransactionId=i, CustomerId=c, TransactionStartTime=t, Amount=a) for i, (c, t, a) in enumerate([
        (10, ts(2025, 1, 15), 5.0), (10, ts(2025, 2, 28, 23), -2.0), (10, ts(2025, 3, 1), 7.0),
        (20, ts(2025, 3, 20), float("nan")), (30, ts(2024, 12, 1), 1.0), (None, ts(2025, 1, 1), 9.0)])]
    txns = txns_df(spark, pay)
    runs = spark.createDataFrame([r for rows in RUNS.values() for r in rows], RUN_SCHEMA)
    got = {(r["RunId"], r["CustomerId"]): (r["Recency"], r["Frequency"], r["Monetary"])
           for r in lab.rfm_as_of_runs(txns, runs).collect()}
    frame = pd.DataFrame(pay)
    expected = {}
    for rows in RUNS.values():
        for run_id, c, _, snap, _ in rows:
            mine = frame[(frame.CustomerId == c) & (frame.TransactionStartTime.map(lambda t: t.date()) < snap)]
            rec = (snap - mine.TransactionStartTime.max().date()).days if len(mine) else None
            expected[(run_id, c)] = (rec, len(mine), float(mine.Amount.dropna().sum()))
    assert got == expected


def test_attach_label_replaces_existing_column(spark):
    txns = txns_df(spark, [dict(TransactionId=1, CustomerId=10), dict(TransactionId=2, CustomerId=None),
                           dict(TransactionId=3, CustomerId=99)])
    from pyspark.sql import functions as F
    txns = txns.withColumn("is_high_risk", F.lit(7))
    runs = spark.createDataFrame([r for rows in RUNS.values() for r in rows], RUN_SCHEMA)
    out = lab.attach_risk_label(txns, lab.current_labels(runs))
    assert out.columns.count("is_high_risk") == 1
    assert {r["TransactionId"]: r["is_high_risk"] for r in out.collect()} == {1: 1, 2: None, 3: None}


def test_label_outcomes_by_hand(spark):
    pay = [dict(TransactionId=i, CustomerId=c, TransactionStartTime=t, Amount=a, FraudResult=f) for i, (c, t, a, f) in enumerate([
        (10, ts(2025, 2, 1), -5.0, 0), (10, ts(2025, 2, 1), -5.0, 0), (10, ts(2025, 3, 1), 5.0, 1), (20, ts(2025, 1, 31), 5.0, 1),
        (30, ts(2025, 3, 31, 23), float("nan"), 1), (None, ts(2025, 3, 3), -1.0, 1)])]
    runs = spark.createDataFrame([r for rows in RUNS.values() for r in rows], RUN_SCHEMA)
    got = {(r["RunId"], r["is_high_risk"]): tuple(r)[3:] for r in lab.label_outcomes(txns_df(spark, pay), runs).collect()}
    assert got == {(1, 0): (1, 0.0, 1.0, 0.0), (1, 1): (1, 1.0, None, None), (2, 1): (1, 0.0, 0.0, 1.0),
                   (2, 0): (1, 0.0, 0.0, 1.0), (3, 1): (1, 0.0, 0.0, 1.0)}
