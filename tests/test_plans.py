"""Physical plans of the row-level jobs: built-in expressions only, pushdown and partial aggregation."""

import re

import pytest
from pyspark.sql import functions as F

from riskweave.operators.customers import attach_aggregates
from riskweave.operators.labels import attach_risk_label
from riskweave.plans import customers, labels, profile, scoring
from riskweave.sources.tables import read_table

ROW_LEVEL_JOBS = {
    "customer_feature_table": customers.customer_feature_table,
    "attach_aggregates": customers.attach_aggregates,
    "attach_risk_label": labels.attach_risk_label,
    "rfm_as_of_runs": labels.rfm_as_of_runs,
    "monthly_volume": profile.monthly_volume,
    "hourly_activity": profile.hourly_activity,
    "time_features": profile.time_features,
    "score_customers": scoring.score_customers,
    "request_rejections": scoring.request_rejections,
}


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(ROW_LEVEL_JOBS))
def test_no_python_in_row_level_plans(spark, sf001, name):
    text = plan_text(ROW_LEVEL_JOBS[name](spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_customer_aggregates_prune_and_push_down(spark, sf001):
    text = plan_text(customers.customer_aggregates(spark, sf001))
    assert "PushedFilters: [IsNotNull(CustomerId)]" in text
    assert "ReadSchema: struct<CustomerId:bigint,Amount:double>" in text
    assert "partial_sum" in text


def test_label_runs_are_partially_aggregated_before_the_shuffle(spark, sf001):
    text = plan_text(labels.current_risk_labels(spark, sf001))
    assert "partial_max" in text


def test_joins_back_to_payments_use_no_window(spark, sf001):
    # A window over all of a customer's payments would put a heavy customer in one task.
    for job in (customers.attach_aggregates, labels.attach_risk_label, labels.rfm_as_of_runs):
        assert "Window" not in plan_text(job(spark, sf001))


SPLIT_EARLY = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def split_early(spark):
    before = {name: spark.conf.get(name, None) for name in SPLIT_EARLY}
    for name, value in SPLIT_EARLY.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.mark.parametrize("job", ["aggregates", "label"])
def test_joins_split_a_heavy_customer(spark, split_early, job):
    # two thirds of these made-up payments belong to one customer
    txns = spark.range(0, 60_000, 1, 6).select(
        F.when(F.col("id") % 3 > 0, 1).otherwise(F.col("id")).alias("CustomerId"), F.rand(1).alias("Amount"))
    labels = txns.groupBy("CustomerId").agg(F.lit(1).alias("is_high_risk"))
    joined = attach_aggregates(txns) if job == "aggregates" else attach_risk_label(txns, labels)
    assert len(joined.collect()) == 60_000
    assert "skew=true" in plan_text(joined)


def test_attaching_aggregates_sorts_no_payments(spark, split_early, sf001):
    assert "Sort" not in plan_text(customers.attach_aggregates(spark, sf001))


def test_attaching_labels_sorts_no_payments(spark, split_early, sf001):
    text = plan_text(labels.attach_risk_label(spark, sf001))
    assert "ShuffledHashJoin" in text and "SortMergeJoin" not in text
