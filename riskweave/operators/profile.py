"""Profiling of a table: counts, completeness, distributions, correlations.

Every profile reads the table once for all of its columns: per-column
statistics are written as one aggregate over the wide table, or as one
aggregate over a long (column_name, value) form produced by a single
``explode``. The number of scans does not grow with the number of columns.
NaN in floating columns counts as null throughout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskweave.functions.scalar import nan_as_null
from riskweave.operators.ranking import exact_quantiles, ordered_prefix

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def type_name(dt: T.DataType) -> str:
    """Spark's lower-case name of a type ('string', 'bigint', 'double', 'int')."""
    return dt.simpleString().lower()


def is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def without_nan(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every floating column."""
    floats = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    if not floats:
        return df
    return df.withColumns({c: nan_as_null(c).cast(df.schema[c].dataType) for c in floats})


def _unpivot_one_row(df: DataFrame, rows: list[dict[str, Column]], schema_order: list[str]) -> DataFrame:
    """Turn a one-row aggregate into one row per entry of ``rows``."""
    structs = [F.struct(*[expr.alias(name) for name, expr in row.items()]) for row in rows]
    return df.select(F.inline(F.array(*structs))).select(*schema_order)


def long_values(df: DataFrame, cols: Sequence[str], cast: str = "double",
                name_col: str = "column_name", value_col: str = "value") -> DataFrame:
    """One (column_name, value) row per input row and column, from a single scan."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name_col), F.col(c).cast(cast).alias(value_col))
                      for c in cols])
    return df.select(F.inline(pairs))


def table_overview(df: DataFrame) -> DataFrame:
    """Per column: position, name, type, non-null count, plus table row and column counts."""
    clean = without_nan(df)
    agg = clean.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(c)).alias(f"_nn_{i}") for i, c in enumerate(df.columns)])
    rows = [{
        "position": F.lit(i + 1).cast("int"),
        "column_name": F.lit(f.name),
        "data_type": F.lit(type_name(f.dataType)),
        "non_null": F.col(f"_nn_{i}").cast("bigint"),
        "row_count": F.col("_rows").cast("bigint"),
        "column_count": F.lit(len(df.columns)).cast("int"),
    } for i, f in enumerate(df.schema.fields)]
    return _unpivot_one_row(agg, rows, list(rows[0]))


def missing_report(df: DataFrame) -> DataFrame:
    """Per column: missing values (null or NaN), total rows and percent missing."""
    clean = without_nan(df)
    agg = clean.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(f"_m_{i}") for i, c in enumerate(df.columns)])
    rows = [{
        "column_name": F.lit(c),
        "missing": F.col(f"_m_{i}").cast("bigint"),
        "total": F.col("_rows").cast("bigint"),
        "percent": F.try_divide(F.col(f"_m_{i}") * 100.0, F.col("_rows")),
    } for i, c in enumerate(df.columns)]
    return _unpivot_one_row(agg, rows, list(rows[0]))


def _moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, max of each column as rows, from one aggregate."""
    clean = without_nan(df.select(*cols))
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"_n_{i}"), F.avg(x).alias(f"_mean_{i}"),
                 F.stddev_samp(x).alias(f"_sd_{i}"), F.min(x).alias(f"_min_{i}"),
                 F.max(x).alias(f"_max_{i}")]
    agg = clean.agg(*aggs)
    rows = [{
        "column_name": F.lit(c),
        "count": F.col(f"_n_{i}").cast("bigint"),
        "mean": F.col(f"_mean_{i}"),
        "std": F.col(f"_sd_{i}"),
        "min": F.col(f"_min_{i}"),
        "max": F.col(f"_max_{i}"),
    } for i, c in enumerate(cols)]
    return _unpivot_one_row(agg, rows, list(rows[0]))


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, std, min, exact interpolated quartiles and max per numeric column."""
    moments = _moments(df, cols)
    quart = exact_quantiles(long_values(without_nan(df.select(*cols)), cols),
                            "column_name", "value", QUARTILES).drop("n")
    out = moments.join(quart, "column_name", "left")
    return out.select("column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def approx_quartiles(df: DataFrame, cols: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per column in one pass (Greenwald-Khanna sketches).

    With ``accuracy`` = 10,000 the rank error is at most n / 10,000, well
    inside a 1% rank tolerance; memory per column is bounded by the accuracy,
    not by the data.
    """
    clean = without_nan(df.select(*cols))
    probs = F.array(*[F.lit(p) for p in QUARTILES.values()])
    agg = clean.agg(*[F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(f"_q_{i}")
                      for i, c in enumerate(cols)])
    rows = [{"column_name": F.lit(c),
             **{lbl: F.col(f"_q_{i}")[j] for j, lbl in enumerate(QUARTILES)}}
            for i, c in enumerate(cols)]
    return _unpivot_one_row(agg, rows, list(rows[0]))


def approx_describe_numeric(df: DataFrame, cols: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """As :func:`describe_numeric` with sketch quartiles, for very large tables."""
    out = _moments(df, cols).join(approx_quartiles(df, cols, accuracy), "column_name", "left")
    return out.select("column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def numeric_histogram(df: DataFrame, cols: Sequence[str], bins: int = 30) -> DataFrame:
    """Counts in ``bins`` equal-width bins between each column's min and max.

    Empty bins are reported; the maximum falls in the last bin; a constant
    column gets a single bin 0 holding all of its values.
    """
    clean = without_nan(df.select(*cols))
    long = long_values(clean, cols).where(F.col("value").isNotNull())
    ranges = long.groupBy("column_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    binned = (long.join(F.broadcast(ranges), "column_name")
              .select("column_name",
                      F.when(F.col("hi") == F.col("lo"), F.lit(0))
                      .otherwise(F.least(F.floor((F.col("value") - F.col("lo")) / width),
                                         F.lit(bins - 1))).cast("int").alias("bin")))
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select(
        "column_name", "lo", "hi",
        F.explode(F.when(F.col("hi") == F.col("lo"), F.array(F.lit(0)))
                  .otherwise(F.sequence(F.lit(0), F.lit(bins - 1)))).alias("bin"))
    out = grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name", F.col("bin").cast("int").alias("bin"),
        F.when(F.col("hi") == F.col("lo"), F.col("lo"))
        .otherwise(F.col("lo") + F.col("bin") * width).alias("lower"),
        F.when(F.col("hi") == F.col("lo"), F.col("hi"))
        .otherwise(F.col("lo") + (F.col("bin") + 1) * width).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
    return out


def category_frequencies(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per distinct non-null value of each column, ranked most frequent first.

    Equal counts rank by value in code-point order. Ranks come from the
    distributed ordered prefix, so a column with billions of distinct values
    is not sorted in one task.
    """
    long = long_values(df.select(*cols), cols, cast="string").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    totals = counts.groupBy("column_name").agg(F.sum("count").alias("_total"))
    ranked = ordered_prefix(counts.withColumn("_negc", -F.col("count")), ["column_name"],
                            ["_negc", "value"], index_col="_idx")
    return (ranked.join(F.broadcast(totals), "column_name")
            .select("column_name", "value", F.col("count").cast("bigint").alias("count"),
                    (F.col("count") / F.col("_total")).alias("share"),
                    (F.col("_idx") + 1).cast("bigint").alias("rank")))


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Count and share of each label value, null included."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return counts.select(label, F.col("count").cast("bigint").alias("count"),
                         (F.col("count") / total).alias("share"))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair (diagonal included), pairwise complete.

    Null when fewer than two rows have both values or either column is
    constant over them (the ratio's denominator is then 0).
    """
    clean = without_nan(df.select(*cols))
    aggs, rows = [], []
    k = 0
    for a in cols:
        for b in cols:
            ya, xb = F.col(a).cast("double"), F.col(b).cast("double")
            aggs += [F.regr_count(ya, xb).alias(f"_n_{k}"), F.regr_sxy(ya, xb).alias(f"_sxy_{k}"),
                     F.regr_sxx(ya, xb).alias(f"_sxx_{k}"), F.regr_syy(ya, xb).alias(f"_syy_{k}")]
            rows.append({
                "column_a": F.lit(a), "column_b": F.lit(b),
                "n": F.col(f"_n_{k}").cast("bigint"),
                "correlation": F.when(
                    F.col(f"_n_{k}") >= 2,
                    F.try_divide(F.col(f"_sxy_{k}"),
                                 F.sqrt(F.col(f"_sxx_{k}") * F.col(f"_syy_{k}")))),
            })
            k += 1
    agg = clean.agg(*aggs)
    out = _unpivot_one_row(agg, rows, list(rows[0]))
    # A zero denominator can come out as NaN or infinity through rounding of
    # tiny variances; report those as undefined.
    return out.withColumn("correlation", F.when(
        ~F.isnan("correlation") & (F.abs("correlation") <= 1.0 + 1e-9), F.col("correlation")))


def _fenced(df: DataFrame, cols: Sequence[str], quartiles: DataFrame) -> DataFrame:
    """Box-plot figures from given quartiles (columns q25, q75 per column_name)."""
    clean = without_nan(df.select(*cols))
    long = long_values(clean, cols).where(F.col("value").isNotNull())
    fences = quartiles.select(
        "column_name", F.col("q25").alias("q1"), F.col("q75").alias("q3"),
        (F.col("q75") - F.col("q25")).alias("iqr"))
    fences = fences.select("*", (F.col("q1") - 1.5 * F.col("iqr")).alias("lower_fence"),
                           (F.col("q3") + 1.5 * F.col("iqr")).alias("upper_fence"))
    stats = (long.join(F.broadcast(fences.select("column_name", "lower_fence", "upper_fence")),
                       "column_name")
             .groupBy("column_name").agg(
                 F.min(F.when(F.col("value") >= F.col("lower_fence"), F.col("value"))).alias("whisker_low"),
                 F.max(F.when(F.col("value") <= F.col("upper_fence"), F.col("value"))).alias("whisker_high"),
                 F.count_if((F.col("value") < F.col("lower_fence"))
                            | (F.col("value") > F.col("upper_fence"))).alias("outliers")))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    out = names.join(fences, "column_name", "left").join(stats, "column_name", "left")
    return out.select("column_name", "q1", "q3", "iqr", "lower_fence", "upper_fence",
                      "whisker_low", "whisker_high",
                      F.coalesce(F.col("outliers"), F.lit(0)).cast("bigint").alias("outliers"))


def outlier_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Quartiles, 1.5 IQR fences, whisker ends and outlier count per column (exact quartiles)."""
    quart = exact_quantiles(long_values(without_nan(df.select(*cols)), cols),
                            "column_name", "value", {"q25": 0.25, "q75": 0.75})
    return _fenced(df, cols, quart)


def approx_outlier_summary(df: DataFrame, cols: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """As :func:`outlier_summary` from sketch quartiles; fences then follow exactly."""
    return _fenced(df, cols, approx_quartiles(df, cols, accuracy))


def distinct_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exact number of distinct non-null values per column (values compared exactly)."""
    long = long_values(df.select(*cols), cols, cast="string").where(F.col("value").isNotNull())
    counted = (long.select("column_name", "value").distinct()
               .groupBy("column_name").agg(F.count(F.lit(1)).cast("bigint").alias("distinct_count")))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(counted, "column_name", "left").select(
        "column_name", F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint").alias("distinct_count"))


def approx_distinct_counts(df: DataFrame, cols: Sequence[str], lg_k: int = 14) -> DataFrame:
    """HyperLogLog distinct counts per column from one pass.

    DataSketches HLL sketches with 2^lg_k buckets (relative standard error
    about 1.04 / sqrt(2^lg_k), 0.8% for lg_k = 14); each is a compact object
    buffer merged across partitions, so memory per column is fixed whatever
    the data size.
    """
    agg = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_k)).alias(f"_d_{i}")
                   for i, c in enumerate(cols)])
    rows = [{"column_name": F.lit(c), "distinct_count": F.col(f"_d_{i}").cast("bigint")}
            for i, c in enumerate(cols)]
    return _unpivot_one_row(agg, rows, list(rows[0]))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Each column's distinct values, null included as one value."""
    return long_values(df.select(*cols), cols, cast="string").distinct()


def profile_table(df: DataFrame) -> DataFrame:
    """Per column: type, completeness, distinct values and, for numbers, a summary."""
    fields = df.schema.fields
    numeric = [f.name for f in fields if is_numeric(f.dataType)]
    overview = table_overview(df).select("column_name", "data_type", "row_count", "non_null")
    distinct = distinct_counts(without_nan(df), df.columns)
    out = overview.join(distinct, "column_name", "left")
    if numeric:
        num = describe_numeric(df, numeric).select(
            "column_name", "mean", F.col("std").alias("stddev"), "min",
            F.col("q25").alias("q1"), F.col("q50").alias("median"), F.col("q75").alias("q3"), "max")
        out = out.join(num, "column_name", "left")
    else:
        out = out.select("*", *[F.lit(None).cast("double").alias(c)
                                for c in ["mean", "stddev", "min", "q1", "median", "q3", "max"]])
    return out.select(
        "column_name", "data_type", "row_count", "non_null",
        (F.col("row_count") - F.col("non_null")).alias("null_count"),
        F.try_divide((F.col("row_count") - F.col("non_null")) * 100.0, F.col("row_count")).alias("null_percent"),
        "distinct_count", "mean", "stddev", "min", "q1", "median", "q3", "max")


def column_roles(df: DataFrame, target: str | None, datetime_col: str | None) -> DataFrame:
    """Role of each column: target, datetime, numeric or categorical feature.

    Decided from the schema alone: the named target and time columns first,
    then integer and floating columns are numeric, the rest categorical.
    """
    rows = []
    for i, f in enumerate(df.schema.fields):
        if target is not None and f.name == target:
            role = "target"
        elif datetime_col is not None and f.name == datetime_col:
            role = "datetime"
        elif is_numeric(f.dataType):
            role = "numeric"
        else:
            role = "categorical"
        rows.append((i + 1, f.name, type_name(f.dataType), role))
    return df.sparkSession.createDataFrame(
        rows, "position int, column_name string, data_type string, role string")


def preview_rows(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``key`` (a top-n, not a sort of the whole table)."""
    return df.orderBy(F.col(key).asc_nulls_last()).limit(n)
