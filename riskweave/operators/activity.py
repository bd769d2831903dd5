"""Activity reports over the transactions table.

Grouped counts with a bounded number of groups (categories, months, hours).
Distinct customers per group use Spark's two-level distinct aggregation;
the approximate variant merges fixed-size theta sketches instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.columns import measure, utc_date, utc_hour
from riskweave.operators.quantiles import grouped_quantiles

#: Theta sketch size (log2 of nominal entries): exact below 16,384 distinct
#: keys, relative standard error about 0.8% above.
THETA_LG_NOM_ENTRIES = 14


def fraud_rate_by_category(txns: DataFrame, category: str = "ProductCategory") -> DataFrame:
    """Rows, confirmed frauds and fraud rate per category exactly as stored (null included)."""
    return (txns.groupBy(category)
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.count_if(F.col("FraudResult") == 1).alias("frauds"))
            .withColumn("fraud_rate", F.col("frauds") / F.col("transactions")))


def _months(txns: DataFrame) -> DataFrame:
    day = utc_date("TransactionStartTime")
    return (txns.where(F.col("TransactionStartTime").isNotNull())
            .withColumns({"TxnYear": F.year(day), "TxnMonth": F.month(day)}))


def monthly_volume(txns: DataFrame) -> DataFrame:
    """Per UTC calendar month: rows, distinct customers, net amount, credits and frauds."""
    amt = measure("Amount")
    return (_months(txns).groupBy("TxnYear", "TxnMonth")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.count_distinct("CustomerId").alias("customers"),
                 F.coalesce(F.sum(amt), F.lit(0.0)).alias("net_amount"),
                 F.count_if(amt < 0).alias("credits"),
                 F.count_if(F.col("FraudResult") == 1).alias("frauds")))


def approx_monthly_customers(txns: DataFrame, lg_nom_entries: int = THETA_LG_NOM_ENTRIES) -> DataFrame:
    """Per month: exact rows and a theta-sketch estimate of distinct customers.

    Each task builds a sketch of bounded size per month and only sketches
    are shuffled, so the cost does not grow with the number of customers.
    The estimate is exact while a month has fewer distinct customers than
    the sketch's nominal entries.
    """
    return (_months(txns).groupBy("TxnYear", "TxnMonth")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.theta_sketch_agg("CustomerId", lg_nom_entries).alias("sketch"))
            .select("TxnYear", "TxnMonth", "transactions",
                    F.theta_sketch_estimate("sketch").cast("long").alias("customers")))


def hourly_activity(txns: DataFrame) -> DataFrame:
    """Rows, distinct customers and frauds per UTC hour of day, all 24 hours."""
    spark = txns.sparkSession
    counts = (txns.where(F.col("TransactionStartTime").isNotNull())
              .withColumn("TxnHour", utc_hour("TransactionStartTime"))
              .groupBy("TxnHour")
              .agg(F.count(F.lit(1)).alias("transactions"),
                   F.count_distinct("CustomerId").alias("customers"),
                   F.count_if(F.col("FraudResult") == 1).alias("frauds")))
    hours = spark.range(24).select(F.col("id").cast("int").alias("TxnHour"))
    return (hours.join(counts, "TxnHour", "left")
            .select("TxnHour", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                 for c in ("transactions", "customers", "frauds")]))


def category_amount_statistics(txns: DataFrame, category: str = "ProductCategory") -> DataFrame:
    """Per category: count, mean, sample deviation, min, exact median and max of present amounts."""
    amt = measure("Amount")
    stats = (txns.groupBy(category)
             .agg(F.count(amt).alias("count"), F.avg(amt).alias("mean"), F.stddev_samp(amt).alias("std"),
                  F.min(amt).alias("min"), F.max(amt).alias("max")))
    medians = (grouped_quantiles(txns, "Amount", [0.5], [category])
               .select(F.col(category).alias("_key"), F.col("quantiles")[0].alias("median")))
    joined = stats.join(medians, stats[category].eqNullSafe(medians["_key"]), "left")
    return joined.select(stats[category], "count", "mean", "std", "min", "median", "max")
