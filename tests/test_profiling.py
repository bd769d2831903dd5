import math
import os

import numpy as np
import pytest

from riskweave.operators import profiling


def one_col(spark, values, name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} double")


def test_histogram_bins(spark):
    df = one_col(spark, [0.0, 5.1, 10.0, None, float("nan")])
    rows = {r["bin"]: r["count"] for r in profiling.histogram(df, ["x"]).collect()}
    assert len(rows) == 30 and sum(rows.values()) == 3
    assert rows[1] == rows[16] == rows[30] == 1


def test_histogram_constant_column_widened(spark):
    rows = profiling.histogram(one_col(spark, [2.0, 2.0]), ["x"]).orderBy("bin").collect()
    assert rows[0]["lower"] == pytest.approx(1.5) and rows[-1]["upper"] == pytest.approx(2.5)
    assert sum(r["count"] for r in rows) == 2


def test_correlation_skips_missing_pairs(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 1.0), (3.0, 5.0), (None, 9.0), (7.0, None)], "a double, b double")
    out = {(r["column_a"], r["column_b"]): r["correlation"] for r in profiling.correlation_matrix(df, ["a", "b"]).collect()}
    assert out[("a", "b")] == pytest.approx(0.720577, rel=1e-5) == out[("b", "a")]
    assert out[("a", "a")] == 1.0


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "a double, b double")
    out = {(r["column_a"], r["column_b"]): r["correlation"] for r in profiling.correlation_matrix(df, ["a", "b"]).collect()}
    assert out[("a", "b")] is None and out[("a", "a")] is None and out[("b", "b")] == 1.0


def test_box_statistics_example(spark):
    r = profiling.box_statistics(one_col(spark, [1.0, 2.0, 3.0, 4.0, 100.0]), ["x"]).first()
    assert (r["q1"], r["median"], r["q3"]) == (2.0, 3.0, 4.0)
    assert (r["lower_whisker"], r["upper_whisker"], r["outliers"]) == (1.0, 4.0, 1)


def test_outlier_rows(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 2, 3, 4, 100])], "TransactionId bigint, x double")
    df = df.selectExpr("TransactionId", "CAST(NULL AS BIGINT) AS CustomerId", "current_timestamp() AS ReceivedAt", "x")
    out = profiling.outlier_rows(df, ["x"]).collect()
    assert [(r["column"], r["TransactionId"], r["value"]) for r in out] == [("x", 4, 100.0)]


def test_density_matches_numpy(spark):
    rng = np.random.default_rng(3)
    values = np.round(rng.normal(100, 20, 400), 1)
    out = profiling.density_curve(one_col(spark, values.tolist()), ["x"]).orderBy("point").collect()
    n, s = len(values), values.std(ddof=1)
    h = s * n ** (-0.2)
    grid = np.linspace(values.min(), values.max(), 200)
    dens = np.exp(-((grid[:, None] - values[None, :]) / h) ** 2 / 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    assert len(out) == 200
    assert [r["x"] for r in out] == pytest.approx(grid.tolist(), rel=1e-12)
    assert [r["density"] for r in out] == pytest.approx(dens.tolist(), rel=1e-9)
    assert out[10]["curve"] == pytest.approx(dens[10] * n * (values.max() - values.min()) / 30, rel=1e-9)


def test_density_needs_spread(spark):
    assert profiling.density_curve(one_col(spark, [1.0, 1.0, 1.0]), ["x"]).count() == 0


def test_summary_statistics_match_numpy(spark):
    rng = np.random.default_rng(5)
    values = rng.integers(-1000, 1000, 777).astype(float)
    df = spark.createDataFrame([(float(v), int(v)) for v in values] + [(None, None), (float("nan"), None)],
                               "x double, k bigint")
    out = {r["column"]: r for r in profiling.summary_statistics(df).collect()}
    for c in ("x", "k"):
        r = out[c]
        assert r["count"] == 777
        assert r["mean"] == pytest.approx(values.mean())
        assert r["std"] == pytest.approx(values.std(ddof=1))
        assert (r["p25"], r["p50"], r["p75"]) == pytest.approx(tuple(np.quantile(values, [0.25, 0.5, 0.75])))


def test_approx_quartiles_within_rank_error(spark):
    rng = np.random.default_rng(9)
    values = rng.lognormal(8, 1.5, 20_000)
    df = one_col(spark, values.tolist(), "Amount").selectExpr("Amount", "Amount * 2 AS Value")
    out = profiling.approx_summary_statistics(df).where("column = 'Amount'").first()
    ordered = np.sort(values)
    for q, key in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
        ranks = np.nonzero(ordered == out[key])[0] + 1
        assert np.min(np.abs(ranks - math.ceil(q * len(values)))) <= 0.001 * len(values)


def test_missing_values_and_overview(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), ""), (None, None)], "x double, s string")
    assert {r["column"]: r["missing"] for r in profiling.missing_values(df).collect()} == {"x": 2, "s": 1}
    overview = profiling.table_overview(df).orderBy("position").collect()
    assert [(r["column"], r["data_type"], r["rows"], r["non_null"]) for r in overview] == \
        [("x", "double", 3, 1), ("s", "string", 3, 2)]


def test_category_counts_exact_text(spark):
    df = spark.createDataFrame([("Data Plan", "c", "KES", 0), ("data plan", "c ", " KES", 1), (None, "c", None, 0)],
                               "ProductCategory string, ChannelId string, CurrencyCode string, FraudResult int")
    out = {(r["column"], r["value"]): r["count"] for r in profiling.category_counts(df).collect()}
    assert out[("ProductCategory", "Data Plan")] == 1 and out[("ChannelId", "c ")] == 1
    assert out[("FraudResult", "0")] == 2 and ("ProductCategory", None) not in out


def test_preview_in_stored_order(spark, sf001):
    import pyarrow.parquet as pq
    first = pq.read_table(f"{sf001}/transactions.parquet").slice(0, 5).column("TransactionId").to_pylist()
    from riskweave.sources.tables import read_table
    out = profiling.preview(read_table(spark, sf001, "transactions")).orderBy("position").collect()
    assert [r["TransactionId"] for r in out] == first and [r["position"] for r in out] == [1, 2, 3, 4, 5]


def test_histogram_of_empty_columns_has_no_rows(spark):
    df = spark.createDataFrame([(None, float("nan"))], "Amount double, Value double")
    assert profiling.histogram(df).collect() == []


def test_preview_opens_files_in_order_until_it_has_enough(spark, scratch):
    folder = os.path.join(scratch, "a folder")
    for name, first, count in (("p=1", 0, 3), ("p=2", 3, 0), ("p=3", 3, 4), ("p=4", 7, 50)):
        spark.range(first, first + count, 1, 1).write.parquet(os.path.join(folder, name))
    out = profiling.preview(spark.read.parquet(folder).select("id"))
    assert [(r.position, r.id) for r in out.orderBy("position").collect()] == [(i + 1, i) for i in range(5)]
    assert profiling.preview(spark.read.parquet(os.path.join(folder, "p=2"))).count() == 0
