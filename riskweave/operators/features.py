"""Feature transforms as Spark ML stages.

Every stage that learns something (medians, means and deviations, a
category vocabulary) is an ``Estimator`` whose fitted ``Model`` keeps what it
learned as params.  A fitted pipeline therefore saves, reloads and applies
the same statistics to new rows or to a stream, and fitting and applying it
to one table gives the same numbers as recomputing them.  Only statistics
and vocabularies reach the driver; applying a model is a projection with
literal constants, which stays inside whole-stage code generation.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskweave.functions.columns import measure, utc_date, utc_hour
from riskweave.operators.quantiles import exact_quantiles
from riskweave.schemas import IDENTIFIER_COLUMNS


class _Stats(Params):
    stats = Param(Params._dummy(), "stats", "fitted statistics as JSON",
                  typeConverter=TypeConverters.toString)

    def _stats(self) -> dict:
        return json.loads(self.getOrDefault(self.stats))


class ExactMedianImputer(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Fill null and NaN in numeric columns with each column's exact median.

    The median is the middle present value, or the mean of the two middle
    ones (1, 2, 3, 10 gives 2.5).  ``ml.feature.Imputer`` would give 2.0 and
    ``fillna`` on an integer column would truncate, so columns are widened to
    DOUBLE and filled with ``coalesce``.  A column with no present value
    stays null.
    """

    @keyword_only
    def __init__(self, *, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "ExactMedianImputerModel":
        cols = self.getInputCols()
        medians = {c: q[0] for c, (_, q) in exact_quantiles(dataset, cols, [0.5]).items()}
        return ExactMedianImputerModel(inputCols=cols, stats=json.dumps(medians))


class ExactMedianImputerModel(Model, HasInputCols, _Stats, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCols=None, stats=None):
        super().__init__()
        self._set(**self._input_kwargs)

    @property
    def medians(self) -> dict:
        return self._stats()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        medians = self.medians
        filled = {}
        for c in self.getInputCols():
            m = medians.get(c)
            filled[c] = measure(c) if m is None else F.coalesce(measure(c), F.lit(float(m)))
        return dataset.withColumns(filled)


class PopulationStandardScaler(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Replace columns by z-scores with the population deviation (divisor n).

    ``ml.feature.StandardScaler`` divides by the sample deviation, so this
    stage computes its own moments in one aggregation.  A present value maps
    to ``(x - mean) / deviation``, or 0 when the column is constant; missing
    values (null, NaN) stay null.
    """

    @keyword_only
    def __init__(self, *, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "PopulationStandardScalerModel":
        cols = self.getInputCols()
        aggs = []
        for i, c in enumerate(cols):
            aggs += [F.avg(measure(c)).alias(f"m{i}"), F.stddev_pop(measure(c)).alias(f"s{i}")]
        row = dataset.agg(*aggs).collect()[0]
        stats = {c: [row[f"m{i}"], row[f"s{i}"]] for i, c in enumerate(cols)}
        return PopulationStandardScalerModel(inputCols=cols, stats=json.dumps(stats))


class PopulationStandardScalerModel(Model, HasInputCols, _Stats, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCols=None, stats=None):
        super().__init__()
        self._set(**self._input_kwargs)

    @property
    def moments(self) -> dict:
        return self._stats()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = {}
        for c in self.getInputCols():
            mean, dev = self.moments[c]
            x = measure(c)
            if mean is None:
                out[c] = x
            elif not dev:
                out[c] = F.when(x.isNotNull(), F.lit(0.0))
            else:
                out[c] = (x - F.lit(float(mean))) / F.lit(float(dev))
        return dataset.withColumns(out)


class CategoryOneHot(Estimator, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """One 0.0/1.0 position per distinct category, in ascending code-point order.

    Values compare exactly (case, spaces and Unicode matter).  A null seen
    while fitting gets its own last position; no level is dropped; a value
    outside the vocabulary maps to all zeros.  The vocabulary is the only
    thing collected, one row per distinct category.
    """

    dropInput = Param(Params._dummy(), "dropInput", "drop the input column",
                      typeConverter=TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, *, inputCol=None, outputCol=None, dropInput=True):
        super().__init__()
        self._setDefault(dropInput=True)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "CategoryOneHotModel":
        c = self.getInputCol()
        values = [r[0] for r in dataset.select(c).distinct().collect()]
        vocab = sorted(v for v in values if v is not None)
        return CategoryOneHotModel(inputCol=c, outputCol=self.getOutputCol(),
                                   dropInput=self.getOrDefault(self.dropInput),
                                   stats=json.dumps({"vocabulary": vocab, "null_level": None in values}))


class CategoryOneHotModel(Model, HasInputCol, HasOutputCol, _Stats, DefaultParamsReadable, DefaultParamsWritable):
    dropInput = CategoryOneHot.dropInput

    @keyword_only
    def __init__(self, *, inputCol=None, outputCol=None, dropInput=True, stats=None):
        super().__init__()
        self._setDefault(dropInput=True)
        self._set(**self._input_kwargs)

    @property
    def vocabulary(self) -> list[str]:
        return self._stats()["vocabulary"]

    @property
    def levels(self) -> int:
        stats = self._stats()
        return len(stats["vocabulary"]) + (1 if stats["null_level"] else 0)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        c = F.col(self.getInputCol())
        vocab = self.vocabulary
        k = self.levels
        if k == 0:
            vec = F.array().cast(T.ArrayType(T.DoubleType()))
        else:
            position = (F.array_position(F.array(*[F.lit(v) for v in vocab]), c)
                        if vocab else F.lit(0).cast("long"))
            null_pos = F.lit(k if self._stats()["null_level"] else 0).cast("long")
            idx = F.when(c.isNull(), null_pos).otherwise(position)
            vec = F.transform(F.sequence(F.lit(1), F.lit(k)),
                              lambda i: F.when(i == idx, F.lit(1.0)).otherwise(F.lit(0.0)))
        out = dataset.withColumn(self.getOutputCol(), vec)
        return out.drop(self.getInputCol()) if self.getOrDefault(self.dropInput) else out


class KeyFirst(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Move a key column, untouched, to the front."""

    keyCol = Param(Params._dummy(), "keyCol", "key column", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, keyCol="CustomerId"):
        super().__init__()
        self._setDefault(keyCol="CustomerId")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        key = self.getOrDefault(self.keyCol)
        return dataset.select(key, *[c for c in dataset.columns if c != key])


def preprocess_pipeline(measures: tuple[str, ...] = ("Amount", "Value"),
                        scaled: tuple[str, ...] = ("Amount", "Value"),
                        key: str = "CustomerId") -> Pipeline:
    """Median-impute the measures, z-score the scaled ones, put the key first.

    The key is never imputed or scaled.  Fit once, save with
    ``PipelineModel.write()``, and apply the same statistics to new rows.
    """
    return Pipeline(stages=[
        ExactMedianImputer(inputCols=list(measures)),
        PopulationStandardScaler(inputCols=list(scaled)),
        KeyFirst(keyCol=key),
    ])


def time_features(txns: DataFrame, start_time: str = "TransactionStartTime") -> DataFrame:
    """Replace the start time by its UTC date, hour, day of month, month and year."""
    ts = F.col(start_time)
    day = utc_date(ts)
    return (txns.withColumns({
        "TxnDate": day,
        "TxnHour": utc_hour(ts),
        "TxnDay": F.dayofmonth(day),
        "TxnMonth": F.month(day),
        "TxnYear": F.year(day),
    }).drop(start_time))


def select_features(txns: DataFrame, label: str = "is_high_risk") -> DataFrame:
    """Model-usable columns: drop the label, identifiers and codes, then non-numeric columns."""
    kept = txns.drop(label, *IDENTIFIER_COLUMNS)
    usable = [f.name for f in kept.schema.fields
              if isinstance(f.dataType, (T.NumericType, T.BooleanType))]
    return kept.select(*usable)
