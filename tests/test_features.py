import datetime as dt

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from riskweave.operators.features import (CategoryOneHot, ExactMedianImputer, PopulationStandardScaler,
                                          preprocess_pipeline, select_features, time_features)
from tests.helpers import rows_of, ts, txns_df


def test_median_fill_of_one_gap(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (None,), (4.0,)], "A double")
    out = [r["A"] for r in ExactMedianImputer(inputCols=["A"]).fit(df).transform(df).collect()]
    assert out == [1.0, 2.0, 2.0, 4.0]


def test_median_fill_widens_integers(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "A int")
    out = ExactMedianImputer(inputCols=["A"]).fit(df).transform(df)
    assert sorted(r["A"] for r in out.collect()) == [1.0, 2.0, 2.5, 3.0, 10.0]


def test_all_null_column_stays_null(spark):
    df = spark.createDataFrame([(None, 1.0), (float("nan"), 2.0)], "A double, B double")
    out = ExactMedianImputer(inputCols=["A", "B"]).fit(df).transform(df).collect()
    assert [r["A"] for r in out] == [None, None]


def test_population_scaling(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    out = [r["x"] for r in PopulationStandardScaler(inputCols=["x"]).fit(df).transform(df).collect()]
    assert out == pytest.approx([-0.848528, -0.565685, -0.282843, 1.697056], rel=1e-5)


def test_constant_column_scales_to_zero(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (None,)], "x double")
    out = [r["x"] for r in PopulationStandardScaler(inputCols=["x"]).fit(df).transform(df).collect()]
    assert out == [0.0, 0.0, None]


def test_one_hot_levels(spark):
    fit = spark.createDataFrame([("b",), ("a",), ("b",)], "c string")
    apply = spark.createDataFrame([("a",), ("b",), ("z",)], "c string")
    model = CategoryOneHot(inputCol="c", outputCol="v").fit(fit)
    assert [r["v"] for r in model.transform(apply).collect()] == [[1.0, 0.0], [0.0, 1.0], [0.0, 0.0]]


def test_one_hot_exact_text_and_null_level(spark):
    values = ["Data Plan", "data plan", "data plan ", None, "é"]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    model = CategoryOneHot(inputCol="c", outputCol="v").fit(df)
    assert model.vocabulary == sorted(v for v in values if v is not None)
    vectors = [r["v"] for r in model.transform(df).collect()]
    assert all(sum(v) == 1.0 and len(v) == 5 for v in vectors)
    assert vectors[3] == [0.0, 0.0, 0.0, 0.0, 1.0]


def test_preprocess_saves_and_reloads(spark, scratch):
    df = txns_df(spark, [dict(TransactionId=i, CustomerId=i % 3, Amount=float(i) if i % 4 else None,
                              Value=float(2 * i)) for i in range(20)])
    model = preprocess_pipeline().fit(df)
    out = model.transform(df)
    assert out.columns[0] == "CustomerId"
    path = f"{scratch}/pre"
    model.write().overwrite().save(path)
    again = PipelineModel.load(path).transform(df)
    assert rows_of(out, 15) == rows_of(again, 15)
    assert out.where("Amount IS NULL").count() == 0


def test_time_features_are_utc(spark):
    df = txns_df(spark, [dict(TransactionStartTime=ts(2024, 12, 31, 23, 30)), dict(TransactionStartTime=None)])
    out = time_features(df).collect()
    assert (out[0]["TxnDate"], out[0]["TxnHour"], out[0]["TxnDay"], out[0]["TxnMonth"], out[0]["TxnYear"]) == \
        (dt.date(2024, 12, 31), 23, 31, 12, 2024)
    assert out[1]["TxnDate"] is None and out[1]["TxnHour"] is None
    assert "TransactionStartTime" not in time_features(df).columns


def test_select_features(spark):
    df = txns_df(spark, [dict(Amount=1.0)]).withColumn("is_high_risk", F.lit(1))
    assert select_features(df).columns == ["Amount", "Value", "PricingStrategy", "FraudResult"]
