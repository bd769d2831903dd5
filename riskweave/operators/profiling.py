"""Exploratory profile of a table: the numbers behind the usual plots.

Every profile is a whole-table aggregation with a bounded result (one row per
column, bin, grid point or distinct category).  Statistics that later steps
depend on (ranges, quartiles) are computed first and enter the next pass as
literals, never through a join with the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from riskweave.functions.columns import measure
from riskweave.operators.quantiles import exact_quantiles

QUARTILES = [0.25, 0.5, 0.75]
#: Rank accuracy asked of ``percentile_approx`` by the approximate profiles:
#: the returned value's rank is within n / 10,000 of the wanted one.
APPROX_ACCURACY = 10_000


def _is_double(field: T.StructField) -> bool:
    return isinstance(field.dataType, (T.DoubleType, T.FloatType))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def _missing(df: DataFrame, name: str) -> Column:
    field = df.schema[name]
    return F.col(name).isNull() | F.isnan(name) if _is_double(field) else F.col(name).isNull()


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in stored order, numbered from 1.

    Stored order is file name, then row position inside the file, read from
    the scan's hidden metadata.  Files are opened in that order and only until
    ``n`` rows are found; the others are skipped.
    """
    order = [F.col("_metadata.file_path"), F.col("_metadata.row_index")]
    wanted, rows = F.lit(False), 0
    for path in sorted(urlsplit(file).path for file in df.inputFiles()):
        here = order[0].endswith(path)
        if found := df.filter(here).limit(n - rows).count():
            wanted, rows = wanted | here, rows + found
        if rows >= n:
            break
    top = df.filter(wanted).select("*", *[c.alias(f"_o{i}") for i, c in enumerate(order)]).orderBy("_o0", "_o1").limit(n)
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy("_o0", "_o1")).cast("int"))
    return numbered.select("position", *df.columns)


def table_overview(df: DataFrame) -> DataFrame:
    """Per column: position, name, Spark SQL type, table row count, non-missing values."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(~_missing(df, f.name)).alias(f"c{i}") for i, f in enumerate(df.schema.fields)]
    stats = df.agg(*aggs)
    entries = ", ".join(
        f"{i + 1}, '{f.name}', '{f.dataType.simpleString()}', c{i}" for i, f in enumerate(df.schema.fields))
    n = len(df.schema.fields)
    return stats.selectExpr(f"stack({n}, {entries}) AS (position, column, data_type, non_null)", "rows") \
        .select(F.col("position").cast("int"), "column", "data_type", "rows", F.col("non_null").cast("long"))


def summary_statistics(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per numeric column."""
    cols = list(columns) if columns is not None else numeric_columns(df)
    extra = {}
    for i in range(len(cols)):
        x = F.col(f"_v{i}")
        extra.update({f"n{i}": F.count(x), f"m{i}": F.avg(x), f"s{i}": F.stddev_samp(x),
                      f"lo{i}": F.min(x), f"hi{i}": F.max(x)})
    # Moments ride along in the quantiles' first pass: one scan fewer.
    quartiles = exact_quantiles(df, cols, QUARTILES, extra=extra)
    rows = []
    for i, c in enumerate(cols):
        q = quartiles[c][1]
        rows.append((c, int(extra[f"n{i}"]), extra[f"m{i}"], extra[f"s{i}"], extra[f"lo{i}"],
                     q[0], q[1], q[2], extra[f"hi{i}"]))
    return df.sparkSession.createDataFrame(
        rows, "column string, count bigint, mean double, std double, min double, "
              "p25 double, p50 double, p75 double, max double")


def approx_summary_statistics(df: DataFrame, columns: Sequence[str] = ("Amount", "Value"),
                              accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Summary statistics in one pass, with quartiles from ``percentile_approx``.

    Each quartile is a present value whose rank is within ``n / accuracy`` of
    the wanted rank; count, mean, deviation, min and max are exact.
    """
    parts = []
    for c in columns:
        x = measure(c)
        parts.append(df.agg(
            F.lit(c).alias("column"), F.count(x).alias("count"), F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("std"), F.min(x).alias("min"),
            F.percentile_approx(x, QUARTILES, accuracy).alias("q"), F.max(x).alias("max")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("column", "count", "mean", "std", "min", F.col("q")[0].alias("p25"),
                      F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"), "max")


def _long_measures(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, x) rows of present values: one generator, no join."""
    items = F.array(*[F.struct(F.lit(c).alias("column"), measure(c).alias("x")) for c in columns])
    return df.select(F.explode(items).alias("i")).select("i.column", "i.x").where(F.col("x").isNotNull())


def _ranges(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[int, float, float]]:
    aggs = []
    for i, c in enumerate(columns):
        x = measure(c)
        aggs += [F.count(x).alias(f"n{i}"), F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    row = df.agg(*aggs).collect()[0]
    return {c: (int(row[f"n{i}"]), row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(columns)}


def histogram(df: DataFrame, columns: Sequence[str] = ("Amount", "Value"), bins: int = 30) -> DataFrame:
    """Equal-width bin counts per column over its present values, empty bins included.

    Bin ``floor((x - lo) / w) + 1`` capped at ``bins``, so the maximum falls in
    the last bin; a constant column is widened by 0.5 each way.
    """
    spark = df.sparkSession
    ranges = _ranges(df, columns)
    grid_rows, lo_expr, w_expr = [], F.lit(None).cast("double"), F.lit(None).cast("double")
    for c, (n, lo, hi) in ranges.items():
        if n == 0:
            continue
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        w = (hi - lo) / bins
        grid_rows += [(c, b, lo + (b - 1) * w, lo + b * w) for b in range(1, bins + 1)]
        lo_expr = F.when(F.col("column") == c, F.lit(lo)).otherwise(lo_expr)
        w_expr = F.when(F.col("column") == c, F.lit(w)).otherwise(w_expr)
    grid = spark.createDataFrame(grid_rows, "column string, bin int, lower double, upper double")
    if not grid_rows:
        return grid.withColumn("count", F.lit(0).cast("long"))
    counts = (_long_measures(df, [c for c in columns if ranges[c][0] > 0])
              .select("column", F.least(F.floor((F.col("x") - lo_expr) / w_expr).cast("int") + 1,
                                        F.lit(bins)).alias("bin"))
              .groupBy("column", "bin").count())
    return (grid.join(counts, ["column", "bin"], "left")
            .select("column", "bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def density_curve(df: DataFrame, columns: Sequence[str] = ("Amount", "Value"), points: int = 200,
                  bins: int = 30) -> DataFrame:
    """Gaussian kernel density on an even grid from min to max, Scott's bandwidth.

    ``h = s * n^(-1/5)`` with the sample deviation ``s``.  The kernel sum runs
    over distinct values weighted by their counts (payments repeat amounts
    a lot), each contributing to every grid point; ``curve`` scales the
    density to the height drawn over a ``bins``-bin histogram.  A column with
    fewer than two values or no spread gives no rows.
    """
    spark = df.sparkSession
    aggs = []
    for i, c in enumerate(columns):
        x = measure(c)
        aggs += [F.count(x).alias(f"n{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    row = df.agg(*aggs).collect()[0]
    params = {}
    for i, c in enumerate(columns):
        n, s, lo, hi = int(row[f"n{i}"]), row[f"s{i}"], row[f"lo{i}"], row[f"hi{i}"]
        if n < 2 or not s:
            continue
        params[c] = (n, s * n ** (-0.2), lo, (hi - lo) / (points - 1), hi - lo)
    if not params:
        return spark.createDataFrame([], "column string, point int, x double, density double, curve double")
    def per_column(fn):
        expr = F.lit(None).cast("double")
        for c, p in params.items():
            expr = F.when(F.col("column") == c, F.lit(float(fn(p)))).otherwise(expr)
        return expr
    h, lo, step = per_column(lambda p: p[1]), per_column(lambda p: p[2]), per_column(lambda p: p[3])
    distinct = _long_measures(df, list(params)).groupBy("column", "x").agg(F.count(F.lit(1)).alias("w"))
    g = F.col("lo") + (F.col("point") - 1).cast("double") * F.col("step")
    kernel = F.col("w") * F.exp(-F.pow((g - F.col("x")) / F.col("h"), 2) / 2)
    sums = (distinct.select("column", "x", "w", h.alias("h"), lo.alias("lo"), step.alias("step"))
            .withColumn("point", F.explode(F.sequence(F.lit(1), F.lit(points))))
            .groupBy("column", "point").agg(F.sum(kernel).alias("k"),
                                            F.first("h").alias("h"), F.first("lo").alias("lo"),
                                            F.first("step").alias("step")))
    n_expr = per_column(lambda p: p[0])
    span = per_column(lambda p: p[4])
    density = F.col("k") / (n_expr * F.col("h") * F.lit(math.sqrt(2 * math.pi)))
    return sums.select("column", F.col("point").cast("int"), g.alias("x"), density.alias("density"),
                       (density * n_expr * span / F.lit(float(bins))).alias("curve"))


def category_counts(df: DataFrame, columns: Sequence[str] = ("ProductCategory", "ChannelId",
                                                               "CurrencyCode", "FraudResult")) -> DataFrame:
    """Rows per non-null value of each column, values as exact text."""
    items = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    return (df.select(F.explode(items).alias("i")).select("i.column", "i.value")
            .where(F.col("value").isNotNull())
            .groupBy("column", "value").agg(F.count(F.lit(1)).alias("count")))


def correlation_matrix(df: DataFrame, columns: Sequence[str] = ("Amount", "Value")) -> DataFrame:
    """Pearson correlation for every ordered pair, over rows where both are present.

    ``regr_sxy / sqrt(regr_sxx * regr_syy)`` skips rows with a null on either
    side (``DataFrame.stat.corr`` does not), and ``try_divide`` turns a
    constant column into null instead of a division error.  The diagonal is
    1 wherever the correlation is defined.
    """
    cols = list(columns)
    aggs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            xa, xb = measure(a), measure(b)
            value = F.try_divide(F.regr_sxy(xb, xa), F.sqrt(F.regr_sxx(xb, xa) * F.regr_syy(xb, xa)))
            if i == j:
                value = F.when(value.isNotNull(), F.lit(1.0))
            aggs.append(value.alias(f"r{i}_{j}"))
    row = df.agg(*aggs)
    entries = ", ".join(f"'{a}', '{b}', r{min(i, j)}_{max(i, j)}"
                        for i, a in enumerate(cols) for j, b in enumerate(cols))
    return row.selectExpr(f"stack({len(cols) ** 2}, {entries}) AS (column_a, column_b, correlation)")


def missing_values(df: DataFrame) -> DataFrame:
    """Missing values (null, or NaN in a double column) per column that has any."""
    aggs = [F.count_if(_missing(df, f.name)).alias(f"c{i}") for i, f in enumerate(df.schema.fields)]
    entries = ", ".join(f"'{f.name}', c{i}" for i, f in enumerate(df.schema.fields))
    return (df.agg(*aggs).selectExpr(f"stack({len(df.schema.fields)}, {entries}) AS (column, missing)")
            .where(F.col("missing") > 0).select("column", F.col("missing").cast("long")))


def _box_from_quartiles(df: DataFrame, quartiles: dict[str, tuple[float, float, float]]) -> DataFrame:
    """Fences, whiskers and outlier counts for given quartiles, in one pass."""
    spark = df.sparkSession
    aggs, fences = [], {}
    for i, (c, (q1, q2, q3)) in enumerate(quartiles.items()):
        iqr = q3 - q1
        lf, uf = q1 - 1.5 * iqr, q3 + 1.5 * iqr
        fences[c] = (q1, q2, q3, lf, uf)
        x = measure(c)
        aggs += [F.min(F.when(x >= F.lit(lf), x)).alias(f"lw{i}"),
                 F.max(F.when(x <= F.lit(uf), x)).alias(f"uw{i}"),
                 F.count_if((x < F.lit(lf)) | (x > F.lit(uf))).alias(f"o{i}")]
    schema = ("column string, q1 double, median double, q3 double, lower_fence double, "
              "upper_fence double, lower_whisker double, upper_whisker double, outliers bigint")
    if not aggs:
        return spark.createDataFrame([], schema)
    row = df.agg(*aggs).collect()[0]
    rows = [(c, *fences[c], row[f"lw{i}"], row[f"uw{i}"], int(row[f"o{i}"])) for i, c in enumerate(quartiles)]
    return spark.createDataFrame(rows, schema)


def exact_quartiles(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float, float]]:
    found = exact_quantiles(df, columns, QUARTILES)
    return {c: tuple(q) for c, (n, q) in found.items() if n > 0}


def box_statistics(df: DataFrame, columns: Sequence[str] = ("Amount", "Value")) -> DataFrame:
    """Exact quartiles, 1.5-IQR fences, whiskers and outlier counts per column."""
    return _box_from_quartiles(df, exact_quartiles(df, columns))


def approx_box_statistics(df: DataFrame, columns: Sequence[str] = ("Amount", "Value"),
                          accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Box statistics from estimated quartiles; fences, whiskers and outliers exact for them.

    Quartiles are present values whose rank lies within ``n / accuracy`` of
    ``ceil(q n)``.  Two passes, no exact sort anywhere.
    """
    aggs = []
    for i, c in enumerate(columns):
        x = measure(c)
        aggs += [F.count(x).alias(f"n{i}"), F.percentile_approx(x, QUARTILES, accuracy).alias(f"q{i}")]
    row = df.agg(*aggs).collect()[0]
    quartiles = {c: tuple(row[f"q{i}"]) for i, c in enumerate(columns) if row[f"n{i}"] > 0}
    return _box_from_quartiles(df, quartiles)


def outlier_rows(df: DataFrame, columns: Sequence[str] = ("Amount", "Value"),
                 keep: Sequence[str] = ("TransactionId", "CustomerId", "ReceivedAt")) -> DataFrame:
    """Rows whose value lies strictly beyond the exact 1.5-IQR fences, once per column."""
    quartiles = exact_quartiles(df, columns)
    parts = []
    for c, (q1, _, q3) in quartiles.items():
        iqr = q3 - q1
        x = measure(c)
        parts.append(df.where((x < F.lit(q1 - 1.5 * iqr)) | (x > F.lit(q3 + 1.5 * iqr)))
                     .select(F.lit(c).alias("column"), *keep, x.alias("value")))
    if not parts:
        return df.limit(0).select(F.lit("").alias("column"), *keep, F.lit(0.0).alias("value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_impute_median(df: DataFrame, columns: Sequence[str] = ("Amount", "Value"),
                         accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Fill null and NaN with an estimated median: a present value ranked near ceil(n / 2)."""
    row = df.agg(*[F.percentile_approx(measure(c), 0.5, accuracy).alias(f"m{i}")
                   for i, c in enumerate(columns)]).collect()[0]
    filled = {}
    for i, c in enumerate(columns):
        m = row[f"m{i}"]
        filled[c] = measure(c) if m is None else F.coalesce(measure(c), F.lit(float(m)))
    return df.withColumns(filled)
