import math

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from riskweave.operators.quantiles import exact_quantiles, grouped_quantiles


def interpolated(values, q):
    v = sorted(values)
    pos = q * (len(v) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return v[lo] + (v[hi] - v[lo]) * (pos - lo)


def test_median_of_even_count(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)], "x double")
    n, (median,) = exact_quantiles(df, ["x"], [0.5])["x"]
    assert n == 4 and median == 2.5


def test_quartiles_of_box_example(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 100)], "x double")
    assert exact_quantiles(df, ["x"], [0.25, 0.5, 0.75])["x"] == (5, [2.0, 3.0, 4.0])


def test_empty_column(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "x double")
    assert exact_quantiles(df, ["x"], [0.5])["x"] == (0, [None])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.integers(-50, 50).map(float), st.floats(-1e6, 1e6, allow_nan=False)),
                min_size=1, max_size=300))
def test_matches_sorting(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    n, got = exact_quantiles(df, ["x"], probs)["x"]
    assert n == len(values)
    for q, g in zip(probs, got):
        assert g == pytest.approx(interpolated(values, q), rel=1e-12, abs=1e-9)


HEAVY = [float(v) for v in range(300)] + [300.0] * 700 + [300 + i / 7 for i in range(1, 500)]


@pytest.mark.parametrize("accuracy", [5, 50, 10_000])
@pytest.mark.parametrize("rank", [299, 300, 301, 650, 999, 1000, 1001])
def test_ranks_around_a_heavy_value(spark, accuracy, rank, monkeypatch):
    monkeypatch.setattr("riskweave.operators.quantiles.FETCHED", accuracy // 4)  # few, so that the search goes on
    df = spark.createDataFrame([(v,) for v in HEAVY], "x double").repartition(4)
    q = (rank + 0.5) / (len(HEAVY) - 1)
    n, (got,) = exact_quantiles(df, ["x"], [q], accuracy=accuracy)["x"]
    assert n == len(HEAVY) and got == pytest.approx(interpolated(HEAVY, q), rel=1e-12)


def test_columns_share_their_scans(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    names = ["a", "b", "c"]
    df = spark.range(1000).selectExpr("double(id) a", "double(id % 7) b", "double(7 * id) c")
    got = exact_quantiles(df.mapInArrow(counted, df.schema), names, [0.25, 0.5, 0.75], accuracy=50)
    assert got["a"] == (1000, [249.75, 499.5, 749.25]) and got["b"] == (1000, [1.0, 3.0, 5.0])
    assert read.value == 3 * 1000  # one scan each for pivots, counts and the values between them


def test_many_columns_and_infinite_values(spark):
    values = [-math.inf, -math.inf, *map(float, range(9)), math.inf, math.inf, math.inf, None, math.nan]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(3)
    df = df.select(*[(F.col("x") + i).alias(f"x{i}") for i in range(30)], F.lit(None).cast("double").alias("none"))
    got = exact_quantiles(df, df.columns, [0.0, 0.5, 1.0])
    assert got.pop("none") == (0, [None] * 3)
    assert got == {f"x{i}": (14, [-math.inf, i + 4.5, math.inf]) for i in range(30)}


def test_heavy_values_per_group(spark):
    rows = [("a", v) for v in HEAVY] + [(None, -v) for v in HEAVY] + [("b", 1.0), ("c", None)]
    probs = [0.0, 299.5 / 1498, 0.5, 999.5 / 1498, 1.0]
    df = spark.createDataFrame(rows, "g string, x double").repartition(5)
    got = {r["g"]: r["quantiles"] for r in grouped_quantiles(df, "x", probs, ["g"]).collect()}
    assert got.keys() == {"a", None, "b"} and got["b"] == [1.0] * 5
    assert got["a"] == pytest.approx([interpolated(HEAVY, q) for q in probs], rel=1e-12)
    assert got[None] == pytest.approx([interpolated([-v for v in HEAVY], q) for q in probs], rel=1e-12)
