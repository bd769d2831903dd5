"""Proxy risk labels: merging labelling runs and relating them to payments.

Each labelling run labels a set of customers at a snapshot date.  Runs may be
loaded twice or out of order, so every operator here first treats exact
repeated rows as one (rows equal in customer and run are copies).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskweave.functions.columns import measure, utc_date
from riskweave.session import looked_up

KEY = "CustomerId"


def distinct_labels(runs: DataFrame) -> DataFrame:
    """One row per (RunId, CustomerId): repeated loads of a run collapse."""
    return (runs.groupBy("RunId", KEY)
            .agg(F.max("SnapshotDate").alias("SnapshotDate"),
                 F.max("is_high_risk").cast("int").alias("is_high_risk")))


def merge_label_runs(runs: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Upsert labelling runs into a table of current labels keyed by customer.

    The label of the run with the latest SnapshotDate wins, the greater RunId
    on a tie.  Taking the maximum of (SnapshotDate, RunId, label) is
    associative, commutative and idempotent, so loading runs one by one, in
    any order, or twice, gives the same table as loading them all at once.
    One partial aggregate per task keeps a heavily labelled customer cheap.
    """
    cols = [KEY, "is_high_risk", "RunId", "SnapshotDate"]
    rows = runs.select(*cols)
    if current is not None:
        rows = rows.unionByName(current.select(*cols))
    best = F.max(F.struct("SnapshotDate", "RunId", "is_high_risk")).alias("best")
    return (rows.groupBy(KEY).agg(best)
            .select(KEY, F.col("best.is_high_risk").cast("int").alias("is_high_risk"),
                    F.col("best.RunId").alias("RunId"), F.col("best.SnapshotDate").alias("SnapshotDate")))


def current_labels(runs: DataFrame) -> DataFrame:
    """One current label per customer: see :func:`merge_label_runs`."""
    return merge_label_runs(runs)


def class_balance(runs: DataFrame) -> DataFrame:
    """Per run: customers labelled, how many high risk, and their share."""
    return (distinct_labels(runs).groupBy("RunId")
            .agg(F.max("SnapshotDate").alias("SnapshotDate"),
                 F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("is_high_risk") == 1).alias("high_risk"))
            .select("RunId", "SnapshotDate", "customers", "high_risk",
                    (F.col("high_risk") / F.col("customers")).alias("share")))


def run_order(runs: DataFrame) -> DataFrame:
    """Runs ordered by SnapshotDate then RunId, each with its predecessor.

    The window runs over one row per run, a table that grows by one row per
    labelling run, never with the data.
    """
    order = F.row_number().over(Window.orderBy("SnapshotDate", "RunId"))
    per_run = runs.groupBy("RunId").agg(F.max("SnapshotDate").alias("SnapshotDate"))
    ordered = per_run.withColumn("run_index", order)
    prev = ordered.select(F.col("RunId").alias("from_run"),
                          (F.col("run_index") + 1).alias("run_index"))
    return ordered.join(prev, "run_index", "left").select("RunId", "SnapshotDate", "run_index", "from_run")


def label_transitions(runs: DataFrame) -> DataFrame:
    """Customers per (old label, new label) between consecutive runs."""
    labels = distinct_labels(runs)
    order = F.broadcast(run_order(runs).where(F.col("from_run").isNotNull())
                        .select(F.col("RunId").alias("to_run"), "from_run"))
    new = labels.select(KEY, F.col("RunId").alias("to_run"), F.col("is_high_risk").alias("to_label"))
    old = labels.select(KEY, F.col("RunId").alias("from_run"), F.col("is_high_risk").alias("from_label"))
    pairs = new.join(order, "to_run").join(old, [KEY, "from_run"])
    return (pairs.groupBy("from_run", "to_run", "from_label", "to_label")
            .agg(F.count(F.lit(1)).alias("customers"))
            .select("from_run", "to_run", F.col("from_label").cast("int"),
                    F.col("to_label").cast("int"), "customers"))


def attach_risk_label(txns: DataFrame, labels: DataFrame, key: str = KEY) -> DataFrame:
    """Every transaction with its customer's current label (null when none).

    Any label the rows already carry is dropped first, so the column is
    replaced, never duplicated.  A left equi-join keeps the row count; the
    labels are looked up, so the payments are never sorted and a heavy customer's can be split.
    """
    rows = txns.drop("is_high_risk")
    current = looked_up(labels.select(key, "is_high_risk"))
    return rows.join(current, key, "left").select(*rows.columns, "is_high_risk")


def rfm_as_of_runs(txns: DataFrame, runs: DataFrame, snapshots: list | None = None) -> DataFrame:
    """Point-in-time RFM per labelled (run, customer) from payments before the run's snapshot.

    Payments are first reduced to one row per customer and snapshot interval
    (the payments between two consecutive snapshot dates), so the join with
    the label rows touches a handful of rows per customer, never the
    payments themselves; a customer's interval rows then add up for every
    run at or after them.  Later payments cannot reach an earlier run.
    """
    labels = distinct_labels(runs)
    if snapshots is None:
        snapshots = sorted(r[0] for r in labels.select("SnapshotDate").distinct().collect())
    day = utc_date("TransactionStartTime")
    interval = F.lit(None).cast("int")
    for i in reversed(range(len(snapshots))):
        interval = F.when(day < F.lit(snapshots[i]), F.lit(i)).otherwise(interval)
    pieces = (txns.where(F.col(KEY).isNotNull() & day.isNotNull())
              .select(KEY, interval.alias("interval"), day.alias("day"), measure("Amount").alias("amt"))
              .where(F.col("interval").isNotNull())
              .groupBy(KEY, "interval")
              .agg(F.max("day").alias("last_day"), F.count(F.lit(1)).alias("rows"),
                   F.sum("amt").alias("amount")))
    index = {d: i for i, d in enumerate(snapshots)}
    run_interval = F.lit(None).cast("int")
    for d, i in index.items():
        run_interval = F.when(F.col("SnapshotDate") == F.lit(d), F.lit(i)).otherwise(run_interval)
    keyed = labels.withColumn("run_interval", run_interval)
    joined = keyed.join(pieces, (keyed[KEY] == pieces[KEY]) & (pieces["interval"] <= keyed["run_interval"]), "left")
    return (joined.groupBy(keyed["RunId"], keyed[KEY])
            .agg(F.max(keyed["SnapshotDate"]).alias("SnapshotDate"),
                 F.max("last_day").alias("last_day"),
                 F.coalesce(F.sum("rows"), F.lit(0)).alias("Frequency"),
                 F.coalesce(F.sum("amount"), F.lit(0.0)).alias("Monetary"),
                 F.max(keyed["is_high_risk"]).alias("is_high_risk"))
            .select("RunId", KEY, "SnapshotDate",
                    F.datediff("SnapshotDate", "last_day").alias("Recency"),
                    F.col("Frequency").cast("long"), "Monetary", F.col("is_high_risk").cast("int")))


def label_outcomes(txns: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run and label, what its customers did until the next snapshot date.

    ``inactive_share`` is the share without a payment in that time; of the others, ``refund_share`` had a
    payment below 0 and ``fraud_share`` a fraudulent one (both null if there are no others).  Runs without a
    later snapshot date are left out.  Payments are reduced to one row per customer and window first.
    """
    labels = distinct_labels(runs)
    dates = sorted(r[0] for r in labels.select("SnapshotDate").distinct().collect())
    day, window, own = utc_date("TransactionStartTime"), F.lit(None).cast("int"), F.lit(None).cast("int")
    for i, date in enumerate(dates[:-1]):
        window = F.when((day >= F.lit(date)) & (day < F.lit(dates[i + 1])), F.lit(i)).otherwise(window)
        own = F.when(F.col("SnapshotDate") == F.lit(date), F.lit(i)).otherwise(own)
    later = (txns.where(F.col(KEY).isNotNull()).withColumn("window", window).where("window IS NOT NULL").groupBy(KEY, "window")
             .agg(F.max((measure("Amount") < 0).cast("int")).alias("refund"), F.max((F.col("FraudResult") == 1).cast("int")).alias("fraud"),
                  F.lit(1).alias("active")))
    share = lambda flag: F.try_divide(F.count_if(F.col(flag) == 1).cast("double"), F.count("active"))
    return (labels.withColumn("window", own).where("window IS NOT NULL").join(later, [KEY, "window"], "left")
            .groupBy("RunId", "SnapshotDate", F.col("is_high_risk").cast("int").alias("is_high_risk"))
            .agg(F.count(F.lit(1)).alias("customers"), F.avg(F.col("active").isNull().cast("double")).alias("inactive_share"),
                 share("refund").alias("refund_share"), share("fraud").alias("fraud_share")))
