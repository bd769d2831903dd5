"""Exploratory profile and activity reports of the transactions table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators import activity, profiling
from riskweave.operators.features import CategoryOneHot, ExactMedianImputer, PopulationStandardScaler
from riskweave.operators.features import preprocess_pipeline, select_features as _select_features
from riskweave.operators.features import time_features as _time_features
from riskweave.sources.tables import read_table

MEASURES = ["Amount", "Value"]


def _txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "transactions")


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five transaction records in stored order."""
    return profiling.preview(_txns(spark, tables_dir))


def table_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column: type and non-missing count, with the table's row count."""
    return profiling.table_overview(_txns(spark, tables_dir))


def summary_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max of every numeric column."""
    return profiling.summary_statistics(_txns(spark, tables_dir))


def approx_summary_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of Amount and Value with estimated quartiles, in one pass."""
    return profiling.approx_summary_statistics(_txns(spark, tables_dir), MEASURES)


def histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirty equal-width bins for Amount and Value."""
    return profiling.histogram(_txns(spark, tables_dir), MEASURES)


def density_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of Amount and Value on a 200-point grid."""
    return profiling.density_curve(_txns(spark, tables_dir), MEASURES)


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per value of the category, channel, currency and fraud columns."""
    return profiling.category_counts(_txns(spark, tables_dir))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation matrix of Amount and Value."""
    return profiling.correlation_matrix(_txns(spark, tables_dir), MEASURES)


def missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column that has any."""
    return profiling.missing_values(_txns(spark, tables_dir))


def box_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact box-plot statistics of Amount and Value."""
    return profiling.box_statistics(_txns(spark, tables_dir), MEASURES)


def approx_box_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics from estimated quartiles."""
    return profiling.approx_box_statistics(_txns(spark, tables_dir), MEASURES)


def outlier_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose Amount or Value lies beyond the box-plot fences."""
    return profiling.outlier_rows(_txns(spark, tables_dir), MEASURES)


def approx_impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount and Value gaps filled with an estimated median."""
    return profiling.approx_impute_median(_txns(spark, tables_dir), MEASURES)


def fraud_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, frauds and fraud rate per product category as stored."""
    return activity.fraud_rate_by_category(_txns(spark, tables_dir))


def monthly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, active customers, net amount, credits and frauds per month."""
    return activity.monthly_volume(_txns(spark, tables_dir))


def approx_monthly_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and sketched distinct customers per month."""
    return activity.approx_monthly_customers(_txns(spark, tables_dir))


def hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, customers and frauds per UTC hour of day."""
    return activity.hourly_activity(_txns(spark, tables_dir))


def category_amount_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount statistics with exact medians per product category."""
    return activity.category_amount_statistics(_txns(spark, tables_dir))


def time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions with the start time replaced by its UTC calendar parts."""
    return _time_features(_txns(spark, tables_dir))


def select_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model-usable numeric columns of the transactions."""
    return _select_features(_txns(spark, tables_dir))


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount and Value gaps filled with each column's exact median."""
    txns = _txns(spark, tables_dir)
    return ExactMedianImputer(inputCols=MEASURES).fit(txns).transform(txns)


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount and Value as population z-scores."""
    txns = _txns(spark, tables_dir)
    return PopulationStandardScaler(inputCols=MEASURES).fit(txns).transform(txns)


def one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ProductCategory replaced by a one-hot vector over the categories seen."""
    txns = _txns(spark, tables_dir)
    model = CategoryOneHot(inputCol="ProductCategory", outputCol="ProductCategory_vector").fit(txns)
    return model.transform(txns)


def preprocess(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median imputation then z-scoring of Amount and Value, customer key first."""
    txns = _txns(spark, tables_dir)
    return preprocess_pipeline().fit(txns).transform(txns)


_AMOUNT = "CASE WHEN NOT isnan(Amount) THEN Amount END"
_VALUE = "CASE WHEN NOT isnan(Value) THEN Value END"

FRAUD_RATE_BY_CATEGORY_SQL = """
SELECT ProductCategory, CAST(count(*) AS BIGINT) AS transactions,
       CAST(count(*) FILTER (WHERE FraudResult = 1) AS BIGINT) AS frauds,
       CAST(count(*) FILTER (WHERE FraudResult = 1) AS DOUBLE) / count(*) AS fraud_rate
FROM transactions GROUP BY ProductCategory
"""

MONTHLY_VOLUME_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS TxnYear, CAST(month(d) AS INTEGER) AS TxnMonth,
       CAST(count(*) AS BIGINT) AS transactions,
       CAST(count(DISTINCT CustomerId) AS BIGINT) AS customers,
       CAST(coalesce(sum(a), 0) AS DOUBLE) AS net_amount,
       CAST(count(*) FILTER (WHERE a < 0) AS BIGINT) AS credits,
       CAST(count(*) FILTER (WHERE FraudResult = 1) AS BIGINT) AS frauds
FROM (SELECT *, CAST(timezone('UTC', TransactionStartTime) AS DATE) AS d, {_AMOUNT} AS a
      FROM transactions WHERE TransactionStartTime IS NOT NULL) t
GROUP BY 1, 2
"""

HOURLY_ACTIVITY_SQL = """
WITH h AS (SELECT CAST(hour(timezone('UTC', TransactionStartTime)) AS INTEGER) AS TxnHour, CustomerId, FraudResult
           FROM transactions WHERE TransactionStartTime IS NOT NULL)
SELECT CAST(g.TxnHour AS INTEGER) AS TxnHour,
       CAST(count(h.TxnHour) AS BIGINT) AS transactions,
       CAST(count(DISTINCT h.CustomerId) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE h.FraudResult = 1) AS BIGINT) AS frauds
FROM range(24) g(TxnHour) LEFT JOIN h ON h.TxnHour = g.TxnHour
GROUP BY 1
"""

CATEGORY_AMOUNT_STATISTICS_SQL = f"""
SELECT ProductCategory, CAST(count(a) AS BIGINT) AS count, CAST(avg(a) AS DOUBLE) AS mean,
       CAST(stddev_samp(a) AS DOUBLE) AS std, CAST(min(a) AS DOUBLE) AS min,
       CAST(quantile_cont(a, 0.5) AS DOUBLE) AS median, CAST(max(a) AS DOUBLE) AS max
FROM (SELECT ProductCategory, {_AMOUNT} AS a FROM transactions) t
GROUP BY ProductCategory
"""

CATEGORY_COUNTS_SQL = """
SELECT "column", value, CAST(count(*) AS BIGINT) AS count FROM (
  SELECT 'ProductCategory' AS "column", ProductCategory AS value FROM transactions
  UNION ALL SELECT 'ChannelId', ChannelId FROM transactions
  UNION ALL SELECT 'CurrencyCode', CurrencyCode FROM transactions
  UNION ALL SELECT 'FraudResult', CAST(FraudResult AS VARCHAR) FROM transactions) t
WHERE value IS NOT NULL GROUP BY 1, 2
"""

MISSING_VALUES_SQL = """
SELECT "column", missing FROM (
  SELECT 'TransactionId' AS "column", CAST(count(*) FILTER (WHERE TransactionId IS NULL) AS BIGINT) AS missing FROM transactions
  UNION ALL SELECT 'BatchId', count(*) FILTER (WHERE BatchId IS NULL) FROM transactions
  UNION ALL SELECT 'AccountId', count(*) FILTER (WHERE AccountId IS NULL) FROM transactions
  UNION ALL SELECT 'SubscriptionId', count(*) FILTER (WHERE SubscriptionId IS NULL) FROM transactions
  UNION ALL SELECT 'CustomerId', count(*) FILTER (WHERE CustomerId IS NULL) FROM transactions
  UNION ALL SELECT 'CurrencyCode', count(*) FILTER (WHERE CurrencyCode IS NULL) FROM transactions
  UNION ALL SELECT 'CountryCode', count(*) FILTER (WHERE CountryCode IS NULL) FROM transactions
  UNION ALL SELECT 'ProviderId', count(*) FILTER (WHERE ProviderId IS NULL) FROM transactions
  UNION ALL SELECT 'ProductId', count(*) FILTER (WHERE ProductId IS NULL) FROM transactions
  UNION ALL SELECT 'ProductCategory', count(*) FILTER (WHERE ProductCategory IS NULL) FROM transactions
  UNION ALL SELECT 'ChannelId', count(*) FILTER (WHERE ChannelId IS NULL) FROM transactions
  UNION ALL SELECT 'Amount', count(*) FILTER (WHERE Amount IS NULL OR isnan(Amount)) FROM transactions
  UNION ALL SELECT 'Value', count(*) FILTER (WHERE Value IS NULL OR isnan(Value)) FROM transactions
  UNION ALL SELECT 'TransactionStartTime', count(*) FILTER (WHERE TransactionStartTime IS NULL) FROM transactions
  UNION ALL SELECT 'PricingStrategy', count(*) FILTER (WHERE PricingStrategy IS NULL) FROM transactions
  UNION ALL SELECT 'FraudResult', count(*) FILTER (WHERE FraudResult IS NULL) FROM transactions
  UNION ALL SELECT 'ReceivedAt', count(*) FILTER (WHERE ReceivedAt IS NULL) FROM transactions) t
WHERE missing > 0
"""

_BOX = """
SELECT '{c}' AS "column", q1, med AS median, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
       (SELECT min(x) FROM v WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       (SELECT max(x) FROM v WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       (SELECT CAST(count(*) AS BIGINT) FROM v WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS med, quantile_cont(x, 0.75) AS q3 FROM v) q
WHERE (SELECT count(*) FROM v) > 0
"""

BOX_STATISTICS_SQL = (
    f"WITH v AS (SELECT {_AMOUNT} AS x FROM transactions WHERE {_AMOUNT} IS NOT NULL) "
    + _BOX.format(c="Amount")
    + f" UNION ALL (WITH v AS (SELECT {_VALUE} AS x FROM transactions WHERE {_VALUE} IS NOT NULL) "
    + _BOX.format(c="Value") + ")")

CORRELATION_MATRIX_SQL = f"""
WITH p AS (SELECT {_AMOUNT} AS a, {_VALUE} AS v FROM transactions),
s AS (SELECT regr_sxy(v, a) / sqrt(nullif(regr_sxx(v, a) * regr_syy(v, a), 0)) AS r,
             CASE WHEN count(a) >= 2 AND var_pop(a) > 0 THEN 1.0 END AS ra,
             CASE WHEN count(v) >= 2 AND var_pop(v) > 0 THEN 1.0 END AS rv FROM p)
SELECT 'Amount' AS column_a, 'Amount' AS column_b, CAST(ra AS DOUBLE) AS correlation FROM s
UNION ALL SELECT 'Amount', 'Value', CAST(r AS DOUBLE) FROM s
UNION ALL SELECT 'Value', 'Amount', CAST(r AS DOUBLE) FROM s
UNION ALL SELECT 'Value', 'Value', CAST(rv AS DOUBLE) FROM s
"""

HISTOGRAM_SQL = f"""
WITH v AS (SELECT 'Amount' AS "column", {_AMOUNT} AS x FROM transactions
           UNION ALL SELECT 'Value', {_VALUE} FROM transactions),
r AS (SELECT "column", CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
      FROM v WHERE x IS NOT NULL GROUP BY 1),
g AS (SELECT r."column", b.bin, r.lo, (r.hi - r.lo) / 30 AS w FROM r, range(1, 31) b(bin)),
c AS (SELECT v."column", least(CAST(floor((x - lo) / ((hi - lo) / 30)) AS INTEGER) + 1, 30) AS bin, count(*) AS n
      FROM v JOIN r USING ("column") WHERE x IS NOT NULL GROUP BY 1, 2)
SELECT g."column", CAST(g.bin AS INTEGER) AS bin, g.lo + (g.bin - 1) * g.w AS lower, g.lo + g.bin * g.w AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM g LEFT JOIN c ON c."column" = g."column" AND c.bin = g.bin
"""


def _as_col(c):
    return F.col(c) if isinstance(c, str) else c


def _long(df: DataFrame, section: str, column, item, value, text=None) -> DataFrame:
    as_col = _as_col
    return df.select(F.lit(section).alias("section"), as_col(column).cast("string").alias("column"),
                     as_col(item).cast("string").alias("item"), as_col(value).cast("double").alias("value"),
                     (as_col(text).cast("string") if text is not None else F.lit(None).cast("string")).alias("text"))


def profile_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole exploratory profile as one long table: section, column, item, value, text.

    Sections: preview rows (as JSON text), overview, summary statistics,
    histograms, densities, category counts, correlations, missing values and
    box statistics, each computed by its own job above.
    """
    txns = _txns(spark, tables_dir)
    parts = [
        _long(profiling.preview(txns), "preview", F.lit(None), "position", F.lit(None),
              F.to_json(F.struct(*[F.col(c) for c in txns.columns]))),
    ]
    overview = profiling.table_overview(txns)
    parts += [_long(overview, "overview", "column", F.lit(k), k, "data_type") for k in ("rows", "non_null")]
    summary = profiling.summary_statistics(txns)
    parts += [_long(summary, "summary", "column", F.lit(k), k)
              for k in ("count", "mean", "std", "min", "p25", "p50", "p75", "max")]
    parts.append(_long(profiling.histogram(txns, MEASURES), "histogram", "column", "bin", "count",
                       F.format_string("[%s, %s)", F.col("lower"), F.col("upper"))))
    parts.append(_long(profiling.density_curve(txns, MEASURES), "density", "column", "point", "density",
                       F.col("x").cast("string")))
    parts.append(_long(profiling.category_counts(txns), "category_counts", "column", "value", "count"))
    parts.append(_long(profiling.correlation_matrix(txns, MEASURES), "correlation", "column_a", "column_b",
                       "correlation"))
    parts.append(_long(profiling.missing_values(txns), "missing_values", "column", F.lit("missing"), "missing"))
    box = profiling.box_statistics(txns, MEASURES)
    parts += [_long(box, "box", "column", F.lit(k), k) for k in
              ("q1", "median", "q3", "lower_fence", "upper_fence", "lower_whisker", "upper_whisker", "outliers")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

_COLUMNS = ("TransactionId, BatchId, AccountId, SubscriptionId, CustomerId, CurrencyCode, CountryCode, ProviderId, "
            "ProductId, ProductCategory, ChannelId")

TIME_FEATURES_SQL = f"""
SELECT {_COLUMNS}, Amount, Value, PricingStrategy, FraudResult, ReceivedAt,
       CAST(timezone('UTC', TransactionStartTime) AS DATE) AS TxnDate,
       CAST(hour(timezone('UTC', TransactionStartTime)) AS INTEGER) AS TxnHour,
       CAST(day(timezone('UTC', TransactionStartTime)) AS INTEGER) AS TxnDay,
       CAST(month(timezone('UTC', TransactionStartTime)) AS INTEGER) AS TxnMonth,
       CAST(year(timezone('UTC', TransactionStartTime)) AS INTEGER) AS TxnYear
FROM transactions
"""

SELECT_FEATURES_SQL = "SELECT Amount, Value, PricingStrategy, FraudResult FROM transactions"

_MEDIANS = f"""(SELECT quantile_cont({_AMOUNT}, 0.5) AS ma, quantile_cont({_VALUE}, 0.5) AS mv FROM transactions)"""

IMPUTE_MEDIAN_SQL = f"""
SELECT {_COLUMNS}, CAST(coalesce({_AMOUNT}, ma) AS DOUBLE) AS Amount, CAST(coalesce({_VALUE}, mv) AS DOUBLE) AS Value,
       TransactionStartTime, PricingStrategy, FraudResult, ReceivedAt
FROM transactions, {_MEDIANS} m
"""

STANDARDIZE_SQL = f"""
WITH s AS (SELECT avg({_AMOUNT}) AS am, stddev_pop({_AMOUNT}) AS asd, avg({_VALUE}) AS vm, stddev_pop({_VALUE}) AS vsd
           FROM transactions)
SELECT {_COLUMNS},
       CAST(CASE WHEN {_AMOUNT} IS NULL THEN NULL WHEN asd = 0 THEN 0 ELSE ({_AMOUNT} - am) / asd END AS DOUBLE) AS Amount,
       CAST(CASE WHEN {_VALUE} IS NULL THEN NULL WHEN vsd = 0 THEN 0 ELSE ({_VALUE} - vm) / vsd END AS DOUBLE) AS Value,
       TransactionStartTime, PricingStrategy, FraudResult, ReceivedAt
FROM transactions, s
"""

PREPROCESS_SQL = f"""
WITH f AS (SELECT t.*, coalesce({_AMOUNT}, ma) AS fa, coalesce({_VALUE}, mv) AS fv FROM transactions t, {_MEDIANS} m),
s AS (SELECT avg(fa) AS am, stddev_pop(fa) AS asd, avg(fv) AS vm, stddev_pop(fv) AS vsd FROM f)
SELECT CustomerId, TransactionId, BatchId, AccountId, SubscriptionId, CurrencyCode, CountryCode, ProviderId, ProductId,
       ProductCategory, ChannelId,
       CAST(CASE WHEN asd = 0 THEN 0 ELSE (fa - am) / asd END AS DOUBLE) AS Amount,
       CAST(CASE WHEN vsd = 0 THEN 0 ELSE (fv - vm) / vsd END AS DOUBLE) AS Value,
       TransactionStartTime, PricingStrategy, FraudResult, ReceivedAt
FROM f, s
"""

TABLE_OVERVIEW_SQL = """
SELECT CAST(position AS INTEGER) AS position, "column", data_type, CAST(rows AS BIGINT) AS rows, CAST(non_null AS BIGINT) AS non_null
FROM (SELECT * FROM (VALUES
  (1, 'TransactionId', 'bigint'), (2, 'BatchId', 'bigint'), (3, 'AccountId', 'bigint'), (4, 'SubscriptionId', 'bigint'),
  (5, 'CustomerId', 'bigint'), (6, 'CurrencyCode', 'string'), (7, 'CountryCode', 'int'), (8, 'ProviderId', 'string'),
  (9, 'ProductId', 'string'), (10, 'ProductCategory', 'string'), (11, 'ChannelId', 'string'), (12, 'Amount', 'double'),
  (13, 'Value', 'double'), (14, 'TransactionStartTime', 'timestamp'), (15, 'PricingStrategy', 'int'),
  (16, 'FraudResult', 'int'), (17, 'ReceivedAt', 'timestamp')) v(position, "column", data_type)) c
JOIN (SELECT count(*) AS rows,
       [count(TransactionId), count(BatchId), count(AccountId), count(SubscriptionId), count(CustomerId),
        count(CurrencyCode), count(CountryCode), count(ProviderId), count(ProductId), count(ProductCategory),
        count(ChannelId), count(CASE WHEN NOT isnan(Amount) THEN 1 END), count(CASE WHEN NOT isnan(Value) THEN 1 END),
        count(TransactionStartTime), count(PricingStrategy), count(FraudResult), count(ReceivedAt)] AS counts
      FROM transactions) t ON TRUE
CROSS JOIN LATERAL (SELECT t.counts[c.position] AS non_null) x
"""

_NUMERIC = ["TransactionId", "BatchId", "AccountId", "SubscriptionId", "CustomerId", "CountryCode", "Amount", "Value",
            "PricingStrategy", "FraudResult"]

SUMMARY_STATISTICS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", CAST(count(x) AS BIGINT) AS count, CAST(avg(x) AS DOUBLE) AS mean,
       CAST(stddev_samp(x) AS DOUBLE) AS std, CAST(min(x) AS DOUBLE) AS min,
       CAST(quantile_cont(x, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(x, 0.5) AS DOUBLE) AS p50,
       CAST(quantile_cont(x, 0.75) AS DOUBLE) AS p75, CAST(max(x) AS DOUBLE) AS max
FROM (SELECT CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END AS x FROM transactions) t"""
    for c in _NUMERIC)

OUTLIER_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", TransactionId, CustomerId, ReceivedAt, x AS value
FROM (SELECT TransactionId, CustomerId, ReceivedAt, CASE WHEN NOT isnan({c}) THEN {c} END AS x FROM transactions) t,
     (SELECT quantile_cont(CASE WHEN NOT isnan({c}) THEN {c} END, 0.25) AS q1,
             quantile_cont(CASE WHEN NOT isnan({c}) THEN {c} END, 0.75) AS q3 FROM transactions) q
WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)""" for c in ("Amount", "Value"))

ONE_HOT_SQL = """
WITH v AS (SELECT list(DISTINCT ProductCategory ORDER BY ProductCategory) FILTER (WHERE ProductCategory IS NOT NULL) AS vocab,
                  bool_or(ProductCategory IS NULL) AS has_null FROM transactions),
l AS (SELECT coalesce(vocab, []) AS vocab, has_null,
             len(coalesce(vocab, [])) + CASE WHEN has_null THEN 1 ELSE 0 END AS k FROM v)
SELECT TransactionId, BatchId, AccountId, SubscriptionId, CustomerId, CurrencyCode, CountryCode, ProviderId, ProductId,
       ChannelId, Amount, Value, TransactionStartTime, PricingStrategy, FraudResult, ReceivedAt,
       CAST(list_transform(range(1, k + 1), lambda i:
            CASE WHEN (t.ProductCategory IS NULL AND has_null AND i = k)
                   OR (t.ProductCategory IS NOT NULL AND i = list_position(vocab, t.ProductCategory))
                 THEN 1.0 ELSE 0.0 END) AS DOUBLE[]) AS ProductCategory_vector
FROM transactions t, l
"""
