"""Feature stages as Spark ML transformers, estimators and models.

They work on columns named by the caller, go into a ``Pipeline`` with any other
stage, and are saved and loaded with it. What a model has learnt is a small
table (statistics, one row per category), stored beside its parameters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter,
                             MLReadable, MLReader, MLWritable, MLWriter)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.parsing import parse_iso_utc
from riskweave.functions.scalar import utc_date_parts
from riskweave.operators import aggregates as A
from riskweave.operators import transforms as TR
from riskweave.operators import woe as W


def _param(name: str, doc: str, convert) -> Param:
    return Param(Params._dummy(), name, doc, convert)


def instant(df: DataFrame, column: str) -> Column:
    """The column as an instant: ISO-8601 text, and times and dates without a zone, are taken as UTC."""
    kind, c = df.schema[column].dataType.typeName(), F.col(column)
    if kind == "timestamp":
        return c
    return parse_iso_utc(F.concat(c.cast("string"), F.lit(" 00:00:00")) if kind == "date" else c.cast("string"))


class TimeParts(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the UTC hour, day, month and year of ``timeCol`` as doubles."""

    timeCol = _param("timeCol", "time column", TypeConverters.toString)

    def __init__(self, time: str | None = None):
        super().__init__()
        if time is not None:
            self._set(timeCol=time)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        at = instant(dataset, self.getOrDefault(self.timeCol))
        return dataset.withColumns({k: v.cast("double") for k, v in utc_date_parts(at).items()})


class GroupAggregates(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds total, mean, count and deviation of ``amountCol`` per ``groupCol``, from the rows being transformed."""

    groupCol = _param("groupCol", "grouping key", TypeConverters.toString)
    amountCol = _param("amountCol", "aggregated column", TypeConverters.toString)

    def __init__(self, group: str | None = None, amount: str | None = None):
        super().__init__()
        if group is not None:
            self._set(groupCol=group, amountCol=amount)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        group, amount = self.getOrDefault(self.groupCol), self.getOrDefault(self.amountCol)
        found = A.customer_aggregates(dataset.withColumn(amount, F.col(amount).cast("double")), group, amount)
        return A.attach_customer_aggregates(dataset, found.withColumn("trans_count", F.col("trans_count").cast("double")), group)


class _TableWriter(MLWriter):
    def __init__(self, model: TableModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        self.model.table.write.parquet(f"{path}/table")


class _TableReader(MLReader):
    def __init__(self, kind: type[TableModel]):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> TableModel:
        model = self.kind()
        DefaultParamsReader.getAndSetParams(model, DefaultParamsReader.loadMetadata(path, self.sparkSession))
        model.table = self.sparkSession.read.parquet(f"{path}/table")
        return model


class TableModel(Model, MLReadable, MLWritable):
    """A model of ``inputCols`` whose state is the DataFrame ``table``."""

    inputCols = _param("inputCols", "columns that the stage replaces", TypeConverters.toListString)

    def __init__(self, columns: Sequence[str] | None = None, table: DataFrame | None = None):
        super().__init__()
        self.table = table
        if columns is not None:
            self._set(inputCols=list(columns))

    @property
    def columns(self) -> list[str]:
        return self.getOrDefault(self.inputCols)

    def write(self) -> MLWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _TableReader(cls)


class ScaledNumericsModel(TableModel):
    """Fitted means and deviations."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return TR.standard_scale(dataset, self.columns, self.table)


class ScaledNumerics(Estimator):
    """Replaces nulls by the mean and standardises with the population deviation."""

    def __init__(self, columns: Sequence[str]):
        super().__init__()
        self.columns = list(columns)

    def _fit(self, dataset: DataFrame) -> ScaledNumericsModel:
        return ScaledNumericsModel(self.columns, TR.numeric_stats(dataset, self.columns))


class WoeEncoderModel(TableModel):
    """Fitted Weight of Evidence per category; a category never seen gives 0."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return W.woe_encode(dataset, self.columns, self.table)


class WoeEncoder(Estimator):
    """Replaces categories by their Weight of Evidence for ``target`` (see :func:`riskweave.operators.woe.woe_table`)."""

    def __init__(self, columns: Sequence[str], target: str, good_over_bad: bool = False, smoothing: float = 0.0):
        super().__init__()
        self.columns, self.target = list(columns), target
        self.options = {"good_over_bad": good_over_bad, "smoothing": smoothing}

    def _fit(self, dataset: DataFrame) -> WoeEncoderModel:
        return WoeEncoderModel(self.columns, W.woe_table(dataset, self.columns, self.target, **self.options))


class OneHotMapsModel(TableModel):
    """Fitted vocabularies. A map keeps values apart that differ only in case, which wide columns could not."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        known: dict[str, list[str]] = {c: [] for c in self.columns}
        for row in self.table.collect():
            known[row["variable"]].append(row["category"])
        maps = {f"{c}_onehot": TR.indicator_map(W.category_text(F.col(c)), f"{c}_", sorted(v, key=lambda s: s.encode()))
                for c, v in known.items()}
        return dataset.withColumns(maps).drop(*self.columns)


class OneHotMaps(Estimator):
    """Replaces each column ``c`` by a map ``c_onehot`` of 0/1 entries, one per category seen."""

    def __init__(self, columns: Sequence[str]):
        super().__init__()
        self.columns = list(columns)

    def _fit(self, dataset: DataFrame) -> OneHotMapsModel:
        pairs = F.array(*[F.struct(F.lit(c).alias("variable"), W.category_text(F.col(c)).alias("category"))
                          for c in self.columns])
        return OneHotMapsModel(self.columns, dataset.select(F.inline(pairs)).distinct())
