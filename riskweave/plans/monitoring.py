"""Whether features, labels and models hold up as time goes on."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave import schema as S
from riskweave.functions.parsing import parse_iso_utc
from riskweave.operators import drift as D
from riskweave.operators import metrics as M
from riskweave.operators import modeling as MD
from riskweave.operators.aggregates import customer_aggregates
from riskweave.operators.rfm import RFM, rfm_metrics
from riskweave.plans import features as FE
from riskweave.plans.labels import label_customers
from riskweave.plans.prepare import DUCK_PARSE_TIME, FIT_PERIOD_END
from riskweave.session import job_dir
from riskweave.sources.tables import read_transactions

UTC = dt.timezone.utc
MONTHS = [dt.date(2023 + m // 12, m % 12 + 1, 1) for m in range(1, 13)]
#: Cut-off date to the earlier snapshot dates whose outcomes are known by then.
BACKTESTS = {dt.date(2023, 7, 1): [dt.date(2023, 4, 1)], dt.date(2023, 10, 1): [dt.date(2023, 4, 1), dt.date(2023, 7, 1)]}
SNAPSHOT_FEATURES = [*RFM, *S.AGGREGATE_COLUMNS]


def drift_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Population stability index of every model feature between the fit period and later rows.

    ``bins`` below the output folder holds both shares and the fit period's WoE of each bin.
    """
    out = output_dir or job_dir(spark, "monitoring", "drift", unique=True)
    tx, at = read_transactions(spark, tables_dir), parse_iso_utc(S.EVENT_TIME)
    fit, later = (FE.base_features(tx.where(part)).select(*FE.FEATURE_COLUMNS, S.FRAUD_TARGET).checkpoint()
                  for part in (at < F.lit(FIT_PERIOD_END), at >= F.lit(FIT_PERIOD_END)))
    D.drift_bins(fit, later, FE.NUMERIC_FEATURES, FE.CATEGORICAL_FEATURES, S.FRAUD_TARGET).write.parquet(f"{out}/bins")
    return D.stability_index(spark.read.parquet(f"{out}/bins"), FE.FEATURE_COLUMNS)


def _timed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer, amount and parsed time of the transactions that have a time."""
    tx = read_transactions(spark, tables_dir)
    return tx.select(S.CUSTOMER_KEY, S.AMOUNT, parse_iso_utc(S.EVENT_TIME).alias(S.EVENT_TIME)).where(F.col(S.EVENT_TIME).isNotNull()).checkpoint()


def _before(timed: DataFrame, day: dt.date) -> DataFrame:
    return timed.where(F.col(S.EVENT_TIME) < F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=UTC)))


def label_history(timed: DataFrame, days: Sequence[dt.date], output_dir: str) -> DataFrame:
    """(month, CustomerId, is_high_risk) as the labels stood on each day, written day by day.

    A day's labels come from the transactions before it alone, so later ones never change them.
    """
    paths = [f"{output_dir}/{day.isoformat()}" for day in days]
    for day, path in zip(days, paths):
        customers, _ = label_customers(_before(timed, day))
        customers.select(F.lit(day).alias("month"), S.CUSTOMER_KEY, "is_high_risk").write.parquet(path)
    return timed.sparkSession.read.parquet(*paths)


def label_moves(history: DataFrame) -> DataFrame:
    """Customers and share per (month, previous, current) label, from the second month on.

    A customer once seen stays in every later month, so the row before is the month before.
    """
    def name(label: Column) -> Column:
        return F.when(label == 1, "high").when(label == 0, "other")

    own = Window.partitionBy(S.CUSTOMER_KEY).orderBy("month")  # one row per month
    moves = history.select("month", F.coalesce(name(F.lag("is_high_risk").over(own)), F.lit("new")).alias("previous"),
                           name(F.col("is_high_risk")).alias("current"))
    first = history.select(F.min("month")).scalar()
    counts = moves.where(F.col("month") > first).groupBy("month", "previous", "current").agg(F.count(F.lit(1)).alias("customers"))
    return counts.withColumn("share", F.col("customers") / F.sum("customers").over(Window.partitionBy("month", "previous")))


def risk_label_migration(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """How customers move in and out of the high-risk label from month to month."""
    out = output_dir or job_dir(spark, "monitoring", "label_migration", unique=True)
    return label_moves(label_history(_timed(spark, tables_dir), MONTHS, f"{out}/labels"))


def customer_snapshot(timed: DataFrame, day: dt.date) -> DataFrame:
    """What was known of each customer on a day: RFM and amount aggregates of the transactions before it."""
    seen = _before(timed, day)
    known = rfm_metrics(seen).join(customer_aggregates(seen), S.CUSTOMER_KEY)
    return known.select(F.lit(day).alias("snapshot"), S.CUSTOMER_KEY, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in SNAPSHOT_FEATURES])


def out_of_time_backtest(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Predict at each cut-off date who is high-risk three months later, learning from earlier snapshots only.

    ``snapshots`` (features and outcomes) and ``metrics`` per cut-off are written below the output folder.
    """
    out = output_dir or job_dir(spark, "monitoring", "backtest", unique=True)
    timed = _timed(spark, tables_dir)
    days = sorted({*BACKTESTS, *(d for known in BACKTESTS.values() for d in known)})
    for day in days:
        outcome, _ = label_customers(_before(timed, dt.date(day.year + (day.month + 3 > 12), (day.month + 2) % 12 + 1, 1)))
        customer_snapshot(timed, day).join(outcome.select(S.CUSTOMER_KEY, "is_high_risk"), S.CUSTOMER_KEY) \
            .write.parquet(f"{out}/snapshots/{day.isoformat()}")
    boosting = MD.TREE_ENSEMBLES[1]
    for cutoff, known in BACKTESTS.items():
        train = spark.read.parquet(*[f"{out}/snapshots/{d.isoformat()}" for d in known]).select(*SNAPSHOT_FEATURES, "is_high_risk")
        model = MD.fit_model(MD.right_size(train).checkpoint(), SNAPSHOT_FEATURES, "is_high_risk", boosting,
                             {"n_estimators": 100, "learning_rate": 0.1, "max_depth": 3}, seed=42)
        MD.score(model, spark.read.parquet(f"{out}/snapshots/{cutoff.isoformat()}")).select(
            F.col("snapshot").alias("cutoff"), S.CUSTOMER_KEY, "is_high_risk", "probability").write.parquet(f"{out}/scores/{cutoff.isoformat()}")
    scores = spark.read.parquet(*[f"{out}/scores/{c.isoformat()}" for c in BACKTESTS])
    M.model_comparison(scores.withColumnRenamed("is_high_risk", "label"), ["cutoff"]).write.parquet(f"{out}/metrics")
    return scores


# Reference SQL (DuckDB dialect); the test suite compares.
_SHARES = "CASE WHEN {n} > 0 THEN greatest({c} / {n}, 0.0001) END"
DRIFT_REPORT_SQL = f"""
WITH t AS (SELECT *, {DUCK_PARSE_TIME.format(c="TransactionStartTime")} AS st FROM transactions),
r AS (SELECT *, st >= TIMESTAMPTZ '2023-10-01 00:00:00+00' AS later, timezone('UTC', st) AS u,
             CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS a, CASE WHEN isnan(Value) THEN NULL ELSE Value END AS v
      FROM t WHERE st IS NOT NULL),
g AS (SELECT later AS gl, CustomerId AS gk, coalesce(sum(a), 0) AS total_amount, avg(a) AS avg_amount,
             count(a)::DOUBLE AS trans_count, coalesce(stddev_samp(a), 0) AS std_amount
      FROM r WHERE CustomerId IS NOT NULL GROUP BY ALL),
f AS (SELECT later, a AS Amount, v AS Value, hour(u)::DOUBLE AS transaction_hour, day(u)::DOUBLE AS transaction_day,
             month(u)::DOUBLE AS transaction_month, year(u)::DOUBLE AS transaction_year,
             total_amount, avg_amount, trans_count, std_amount,
             {", ".join(f"coalesce({c}::VARCHAR, 'missing') AS {c}" for c in FE.CATEGORICAL_FEATURES)}
      FROM r LEFT JOIN g ON later = gl AND CustomerId = gk),
n AS (SELECT later, feature, x FROM (SELECT later, {", ".join(FE.NUMERIC_FEATURES)} FROM f)
      UNPIVOT INCLUDE NULLS (x FOR feature IN ({", ".join(FE.NUMERIC_FEATURES)}))),
s AS (SELECT feature, x, row_number() OVER (PARTITION BY feature ORDER BY x) AS p, count(*) OVER (PARTITION BY feature) AS c
      FROM n WHERE NOT later AND x IS NOT NULL),
cuts AS (SELECT DISTINCT feature AS cf, x AS cut FROM s, range(1, 20) k(k) WHERE p = (k * c + 19) // 20),
d AS (SELECT DISTINCT feature, x FROM n WHERE x IS NOT NULL),
z AS (SELECT feature AS zf, x AS zx, count(cut)::VARCHAR AS bin FROM d LEFT JOIN cuts ON feature = cf AND cut <= x GROUP BY ALL),
b AS (SELECT later, feature, coalesce(bin, 'missing') AS bin FROM n LEFT JOIN z ON feature = zf AND x = zx
      UNION ALL SELECT later, feature, bin FROM (SELECT later, {", ".join(FE.CATEGORICAL_FEATURES)} FROM f)
                UNPIVOT (bin FOR feature IN ({", ".join(FE.CATEGORICAL_FEATURES)}))),
q AS (SELECT feature, bin, count_if(NOT later) AS nf, count_if(later) AS nl FROM b GROUP BY ALL),
m AS (SELECT feature, CASE WHEN nf > 0 OR feature IN ('{"', '".join(FE.NUMERIC_FEATURES)}') THEN bin END AS bin,
             sum(nf) AS nf, sum(nl) AS nl FROM q GROUP BY ALL),
h AS (SELECT feature, {_SHARES.format(c="nf", n="(sum(nf) OVER w)")} AS f, {_SHARES.format(c="nl", n="(sum(nl) OVER w)")} AS l
      FROM m WINDOW w AS (PARTITION BY feature))
SELECT feature, sum((l - f) * ln(l / f)) AS psi FROM h GROUP BY feature
"""
