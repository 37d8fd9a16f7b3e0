"""Feature tables: fit stages on one period, save them, apply them unchanged to another.

Stages, in order: UTC date parts of the time column; aggregates per group
computed from the rows being transformed; numeric nulls replaced by the fitted
mean and values standardised by the fitted population deviation; categorical
columns encoded by Weight of Evidence (with a target), one-hot maps (without
one) or an encoder of the caller's. Key columns pass through.

A :class:`FeatureSpec` names the columns of a table, so the stages serve any
schema; :func:`spec_from_types` derives one from the column types. The fitted
state is a folder with a Spark ML pipeline model and the spec. Applying reads
only that folder; nothing is refitted.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave import schema as S
from riskweave.functions.parsing import parse_iso_utc
from riskweave.operators import sparse
from riskweave.operators import woe as W
from riskweave.operators.profile import is_numeric
from riskweave.operators.stages import GroupAggregates, OneHotMaps, ScaledNumerics, TimeParts, WoeEncoder, WoeEncoderModel
from riskweave.plans.prepare import DUCK_PARSE_TIME, FIT_PERIOD_END
from riskweave.session import job_dir
from riskweave.sources import fs
from riskweave.sources.tables import read_transactions

#: Makes the categorical stage from the columns to encode and the target (or None).
Encoder = Callable[[list[str], str | None], Estimator]


@dataclass(frozen=True)
class FeatureSpec:
    """What each column of a table is for. ``numeric`` holds the table's own columns; date parts and
    aggregates are added to them."""
    keys: Sequence[str]
    numeric: Sequence[str]
    categorical: Sequence[str]
    time: str | None = None
    group: str | None = None
    amount: str | None = None

    @property
    def made(self) -> list[str]:
        return [*(S.DATE_PARTS if self.time else []), *(S.AGGREGATE_COLUMNS if self.group else [])]

    @property
    def numeric_features(self) -> list[str]:
        return [*self.numeric, *self.made]


TRANSACTIONS = FeatureSpec(keys=[S.ROW_KEY, S.CUSTOMER_KEY], numeric=["Amount", "Value"], categorical=S.WOE_VARIABLES,
                           time=S.EVENT_TIME, group=S.CUSTOMER_KEY, amount=S.AMOUNT)
NUMERIC_FEATURES = TRANSACTIONS.numeric_features
CATEGORICAL_FEATURES = list(TRANSACTIONS.categorical)
FEATURE_COLUMNS = [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES]
KEYS = list(TRANSACTIONS.keys)


def spec_from_types(df: DataFrame, keys: Sequence[str], time: str | None = None, group: str | None = None,
                    amount: str | None = None, target: str | None = None) -> FeatureSpec:
    """Roles by column type: numbers are numeric features, all else is categorical.

    The keys, the group, the time and the target are no features. A column that
    has the name of a feature made here is an error.
    """
    passed = [*keys, *([group] if group and group not in keys else [])]
    rest = [f for f in df.schema.fields if f.name not in {*passed, time, target}]
    spec = FeatureSpec(keys=passed, numeric=[f.name for f in rest if is_numeric(f.dataType)],
                       categorical=[f.name for f in rest if not is_numeric(f.dataType)], time=time, group=group, amount=amount)
    taken = sorted(set(spec.made) & set(df.columns))
    if taken:
        raise ValueError(f"columns {taken} have names of features that are added; rename them")
    return spec


def base_features(df: DataFrame, spec: FeatureSpec = TRANSACTIONS) -> DataFrame:
    """Raw rows plus UTC date parts (as doubles) and the aggregates of these rows per group."""
    if spec.time:
        df = TimeParts(spec.time).transform(df)
    return GroupAggregates(spec.group, spec.amount).transform(df) if spec.group else df


class FeatureState:
    """A saved feature state: ``<root>/stages`` and ``<root>/spec``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def spec(self) -> FeatureSpec:
        if not fs.exists(self.spark, f"{self.root}/spec"):
            raise LookupError(f"no saved feature state under {self.root}")
        return FeatureSpec(**json.loads(fs.read_text(self.spark, f"{self.root}/spec")))

    def stages(self) -> PipelineModel:
        """The fitted scaling and encoding stages."""
        return PipelineModel.load(f"{self.root}/stages")

    def save(self, stages: PipelineModel, spec: FeatureSpec) -> FeatureState:
        stages.write().save(f"{self.root}/stages")
        fs.touch(self.spark, f"{self.root}/spec", json.dumps({k: list(v) if isinstance(v, (list, tuple)) else v
                                                              for k, v in asdict(spec).items()}))
        return self

    def copy_to(self, root: str) -> FeatureState:
        return FeatureState(self.spark, root).save(self.stages(), self.spec())


def standard_encoder(columns: list[str], target: str | None) -> Estimator:
    """Weight of Evidence with a target, one-hot maps without one."""
    return OneHotMaps(columns) if target is None else WoeEncoder(columns, target)


def fit_prepared(base: DataFrame, state_root: str, target: str | None, spec: FeatureSpec = TRANSACTIONS,
                 encoder: Encoder = standard_encoder) -> FeatureState:
    """Fit scaling and encoding on rows that already carry all features, and save them."""
    stages = Pipeline(stages=[ScaledNumerics(spec.numeric_features), encoder(list(spec.categorical), target)])
    return FeatureState(base.sparkSession, state_root).save(stages.fit(base), spec)


def fit_features(df: DataFrame, state_root: str, target: str | None = S.FRAUD_TARGET, spec: FeatureSpec = TRANSACTIONS,
                 encoder: Encoder = standard_encoder) -> FeatureState:
    """Fit all stages on ``df`` and save the state."""
    return fit_prepared(base_features(df, spec), state_root, target, spec, encoder)


def apply_features(df: DataFrame, state: FeatureState, keep: list[str] | None = None) -> DataFrame:
    """Transform ``df`` with a saved state; the aggregates come from ``df`` itself.

    Output: the keys, the scaled numerics, what the encoder makes of the
    categoricals and any ``keep`` columns passed through unchanged.
    """
    return encode_prepared(base_features(df, state.spec()), state, keep)


def encode_prepared(base: DataFrame, state: FeatureState, keep: list[str] | None = None) -> DataFrame:
    """Impute, scale and encode rows that already carry the raw feature columns.

    Used directly when the inputs do not come from raw transactions (for
    example scoring requests enriched with stored customer aggregates).
    """
    spec = state.spec()
    out = state.stages().transform(base)
    encoded = [c for c in spec.categorical if c in out.columns] + [c for c in out.columns if c not in base.columns]
    return out.select(*spec.keys, *spec.numeric_features, *encoded, *[c for c in keep or [] if c in base.columns])


def feature_table(df: DataFrame, output_dir: str, spec: FeatureSpec, target: str | None,
                  encoder: Encoder = standard_encoder) -> DataFrame:
    """Fit the stages on ``df``, transform the same rows, and write everything below ``output_dir``.

    ``features`` holds the table with the target, ``state`` what later rows
    need; with Weight of Evidence also ``woe_table`` and ``iv_summary``.
    """
    spark = df.sparkSession
    base = base_features(df, spec).checkpoint()  # read for the statistics, the encoder and the output
    state = fit_prepared(base, f"{output_dir}/state", target, spec, encoder)
    learnt = state.stages().stages[-1]
    if isinstance(learnt, WoeEncoderModel):
        learnt.table.write.parquet(f"{output_dir}/woe_table")
        W.information_value(learnt.table, spec.categorical).write.parquet(f"{output_dir}/iv_summary")
    encode_prepared(base, state, keep=[target] if target else None).write.parquet(f"{output_dir}/features")
    return spark.read.parquet(f"{output_dir}/features")


def feature_table_fit(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Fit the stages without a target (one-hot categoricals) and write the feature table."""
    out = output_dir or job_dir(spark, "features", "fit_onehot", unique=True)
    return feature_table(read_transactions(spark, tables_dir), out, TRANSACTIONS, target=None)


def feature_table_fit_woe(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Fit with target FraudResult (WoE categoricals); write features, WoE table, IV and state."""
    out = output_dir or job_dir(spark, "features", "fit_woe", unique=True)
    return feature_table(read_transactions(spark, tables_dir), out, TRANSACTIONS, target=S.FRAUD_TARGET)


def feature_table_apply(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Fit on transactions before the period end, save, then apply the saved state to the rest."""
    out = output_dir or job_dir(spark, "features", "period_apply", unique=True)
    tx = read_transactions(spark, tables_dir)
    t = parse_iso_utc(S.EVENT_TIME)
    fit_features(tx.where(t < F.lit(FIT_PERIOD_END)), f"{out}/state", target=S.FRAUD_TARGET)
    loaded = FeatureState(spark, f"{out}/state")
    return apply_features(tx.where(t >= F.lit(FIT_PERIOD_END)), loaded)


#: Columns of the sparse one-hot table, in the order in which their categories are numbered.
SPARSE_COLUMNS = ["BatchId", "AccountId", "SubscriptionId", "CurrencyCode", "CountryCode", "ProviderId", "ProductId",
                  "ProductCategory", "ChannelId", "PricingStrategy"]


def sparse_one_hot_table(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every transaction with the positions of its categories in the fit period's vocabulary.

    The vocabulary is written below the output folder; it may hold millions of accounts and batches.
    """
    out = output_dir or job_dir(spark, "features", "sparse", unique=True)
    tx = read_transactions(spark, tables_dir)
    sparse.vocabulary(tx.where(parse_iso_utc(S.EVENT_TIME) < F.lit(FIT_PERIOD_END)), SPARSE_COLUMNS).write.parquet(f"{out}/vocabulary")
    words = spark.read.parquet(f"{out}/vocabulary")
    return sparse.sparse_positions(tx, SPARSE_COLUMNS, words).select(*KEYS, F.lit(words.count()).cast("long").alias("width"), "positions")


# Reference SQL (DuckDB dialect) for the WoE feature table and the period
# apply; the test suite compares. Generated from one template: fit rows give
# the statistics and WoE, apply rows are transformed with them.
def _feature_sql(fit_where: str, apply_where: str, with_target: bool) -> str:
    num = NUMERIC_FEATURES
    cat = CATEGORICAL_FEATURES
    base = f"""
    t AS (SELECT *, {DUCK_PARSE_TIME.format(c="TransactionStartTime")} AS st FROM transactions),
    @NAME@_rows AS (SELECT * FROM t WHERE @WHERE@),
    @NAME@_agg AS (SELECT CustomerId, coalesce(sum(a), 0) AS total_amount, avg(a) AS avg_amount,
                           CAST(count(a) AS DOUBLE) AS trans_count, coalesce(stddev_samp(a), 0) AS std_amount
                    FROM (SELECT CustomerId, CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS a
                          FROM @NAME@_rows WHERE CustomerId IS NOT NULL) GROUP BY CustomerId),
    @NAME@ AS (SELECT r.TransactionId, r.CustomerId, r.FraudResult,
                   CASE WHEN isnan(r.Amount) THEN NULL ELSE r.Amount END AS Amount,
                   CASE WHEN isnan(r.Value) THEN NULL ELSE r.Value END AS Value,
                   CAST(hour(timezone('UTC', r.st)) AS DOUBLE) AS transaction_hour, CAST(day(timezone('UTC', r.st)) AS DOUBLE) AS transaction_day,
                   CAST(month(timezone('UTC', r.st)) AS DOUBLE) AS transaction_month, CAST(year(timezone('UTC', r.st)) AS DOUBLE) AS transaction_year,
                   g.total_amount, g.avg_amount, g.trans_count, g.std_amount,
                   {", ".join(f"coalesce(CAST(r.{c} AS VARCHAR), 'missing') AS {c}" for c in cat)}
                 FROM @NAME@_rows r LEFT JOIN @NAME@_agg g ON r.CustomerId = g.CustomerId)"""
    fit = base.replace("@NAME@", "fit").replace("@WHERE@", fit_where)
    app = base.replace("t AS (SELECT *", "t2 AS (SELECT *").replace("@NAME@", "app") \
        .replace("@WHERE@", apply_where).replace("FROM t WHERE", "FROM t2 WHERE")
    means = ", ".join(f"avg({c}) AS m_{c}" for c in num)
    imputed = ", ".join(f"coalesce({c}, m_{c}) AS {c}" for c in num)
    sds = ", ".join(f"stddev_pop({c}) AS s_{c}" for c in num)
    long = f"""
    long AS (SELECT * FROM (SELECT {", ".join(cat)}, FraudResult FROM fit)
             UNPIVOT (category FOR variable IN ({", ".join(cat)}))),
    c AS (SELECT variable, category, count_if(FraudResult = 1) AS events,
                 count_if(FraudResult = 0) AS non_events FROM long GROUP BY ALL),
    s AS (SELECT *, sum(events) OVER (PARTITION BY variable) AS te,
                 sum(non_events) OVER (PARTITION BY variable) AS tn FROM c),
    woe AS (SELECT variable, category, CASE WHEN events > 0 AND non_events > 0
                   THEN ln((events / te) / (non_events / tn)) ELSE 0 END AS woe FROM s)"""
    scaled = ", ".join(
        f"CASE WHEN s_{c} = 0 THEN 0 ELSE (coalesce(a.{c}, m_{c}) - m_{c}) / s_{c} END AS {c}" for c in num)
    encoded = ", ".join(
        f"coalesce((SELECT woe FROM woe WHERE variable = '{c}' AND category = a.{c}), 0) AS {c}" for c in cat)
    target = ", a.FraudResult" if with_target else ""
    return f"""
WITH {fit}, {app},
    mean AS (SELECT {means} FROM fit),
    imp AS (SELECT {imputed} FROM fit, mean),
    sd AS (SELECT {sds} FROM imp), {long}
SELECT a.TransactionId, a.CustomerId, {scaled}, {encoded}{target}
FROM app a, mean, sd
"""


FEATURE_TABLE_FIT_WOE_SQL = _feature_sql("true", "true", with_target=True)
FEATURE_TABLE_APPLY_SQL = _feature_sql("st < TIMESTAMPTZ '2023-10-01 00:00:00+00'",
                                       "st >= TIMESTAMPTZ '2023-10-01 00:00:00+00'", with_target=False)

_SPARSE_TEXT = ", ".join(f"coalesce(CAST({c} AS VARCHAR), 'missing') AS {c}" for c in SPARSE_COLUMNS)
SPARSE_ONE_HOT_TABLE_SQL = f"""
WITH t AS (SELECT row_number() OVER () AS r, TransactionId, CustomerId, TransactionStartTime AS s, {_SPARSE_TEXT} FROM transactions),
l AS (SELECT r, s, variable, category FROM t UNPIVOT (category FOR variable IN ({", ".join(SPARSE_COLUMNS)}))),
d AS (SELECT DISTINCT variable, category FROM l WHERE {DUCK_PARSE_TIME.format(c="s")} < TIMESTAMPTZ '2023-10-01 00:00:00+00'),
v AS (SELECT *, row_number() OVER (ORDER BY list_position({SPARSE_COLUMNS}, variable), category) - 1 AS p FROM d),
p AS (SELECT r, list(p ORDER BY p) AS positions FROM l JOIN v USING (variable, category) GROUP BY r)
SELECT TransactionId, CustomerId, (SELECT count(*) FROM v) AS width, coalesce(positions, []) AS positions FROM t LEFT JOIN p USING (r)
"""
