"""Preparation jobs: parsing, cleaning, aggregates, scaling and encodings.

Each job reads the tables it needs from a folder of tables and returns one
DataFrame; jobs whose purpose includes persisting a result write it below
the shared working folder (or a folder given by the caller).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave import schema as S
from riskweave.functions.parsing import (
    integer_value, integral_code, parse_decimal, parse_iso_utc, parse_iso_utc_strict,
)
from riskweave.functions.scalar import clamp_log1p, nan_as_null, utc_date_parts
from riskweave.operators import aggregates as A
from riskweave.operators import transforms as TR
from riskweave.operators import woe as W
from riskweave.operators.history import history_features
from riskweave.session import job_dir
from riskweave.sources.csv import read_csv, write_csv
from riskweave.sources.tables import read_feed, read_predictions, read_transactions

# Transactions before this instant form the fit period of period-split jobs.
FIT_PERIOD_END = dt.datetime(2023, 10, 1, tzinfo=dt.timezone.utc)
# Value breaks of the binned WoE report.
VALUE_BREAKS = [1000, 10000, 100000, 500000]


def fit_period_filter(start_time_col: str = "start_time"):
    """Rows whose parsed time lies before the end of the fit period."""
    return F.col(start_time_col) < F.lit(FIT_PERIOD_END)


def with_start_time(df: DataFrame) -> DataFrame:
    return df.withColumn("start_time", parse_iso_utc(S.EVENT_TIME))


def parse_start_time(spark: SparkSession, tables_dir: str, mode: str = "coerce") -> DataFrame:
    """TransactionId, time text and its UTC instant; strict mode fails on unparseable text."""
    tx = read_transactions(spark, tables_dir)
    if mode not in ("coerce", "strict"):
        raise ValueError("mode must be 'coerce' or 'strict'")
    parse = parse_iso_utc if mode == "coerce" else parse_iso_utc_strict
    return tx.select(S.ROW_KEY, S.EVENT_TIME, parse(S.EVENT_TIME).alias("start_time"))


def transaction_datetime_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour, day of month, month and year of each transaction's UTC time."""
    tx = with_start_time(read_transactions(spark, tables_dir))
    return tx.select(S.ROW_KEY, "start_time",
                     *[c.alias(n) for n, c in utc_date_parts("start_time").items()])


def clamp_log1p_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ln(1 + max(Amount, 0)) per transaction."""
    tx = read_transactions(spark, tables_dir)
    return tx.select(S.ROW_KEY, S.AMOUNT, clamp_log1p(S.AMOUNT).alias("amount_log"))


def fill_missing_constants(spark: SparkSession, tables_dir: str, fill: str = "missing") -> DataFrame:
    """Null categorical values replaced by a constant; other values unchanged."""
    tx = read_transactions(spark, tables_dir)
    return tx.select(S.ROW_KEY, *[F.coalesce(F.col(c), F.lit(fill)).alias(c) for c in S.FILL_CATEGORICALS])


def drop_leakage(df: DataFrame, target: str | None) -> DataFrame:
    """Drop the target and the RFM-derived columns where present."""
    names = ([target] if target else []) + S.LEAKAGE_COLUMNS
    return df.drop(*[n for n in names if n in df.columns])


def drop_leakage_columns(spark: SparkSession, tables_dir: str, target: str = S.FRAUD_TARGET) -> DataFrame:
    return drop_leakage(read_transactions(spark, tables_dir), target)


def drop_unlabeled_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged hold-out scores that carry a label (a filter the Parquet scan receives)."""
    return read_predictions(spark, tables_dir).where(F.col("label").isNotNull())


def customer_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.customer_aggregates(read_transactions(spark, tables_dir))


def attach_customer_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx = read_transactions(spark, tables_dir)
    return A.attach_customer_aggregates(tx, A.customer_aggregates(tx)).select(
        *S.TRANSACTION_COLUMNS, *S.AGGREGATE_COLUMNS)


def export_table_csv(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the export as headered CSV files and read it back under the declared schema."""
    out = output_dir or job_dir(spark, "exports", "transactions_csv", unique=True)
    write_csv(read_transactions(spark, tables_dir), out)
    return read_csv(spark, out, S.TRANSACTION_SCHEMA)


def coerce_feed_types(feed: DataFrame) -> DataFrame:
    """Typed values of landed text fields; bad text becomes null."""
    return feed.select(
        "source_file", "line_no", S.ROW_KEY,
        parse_decimal("Amount", exponent=True).alias("Amount"),
        parse_decimal("Value", exponent=True).alias("Value"),
        integer_value("FraudResult").alias("FraudResult"),
        integral_code("CountryCode").cast("string").alias("CountryCode"),
        integral_code("PricingStrategy").cast("string").alias("PricingStrategy"),
        parse_iso_utc(S.EVENT_TIME).alias(S.EVENT_TIME))


def coerce_transaction_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coerce_feed_types(read_feed(spark, tables_dir))


def impute_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx = read_transactions(spark, tables_dir)
    stats = TR.numeric_stats(tx, ["Amount", "Value"])
    return TR.impute_mean(tx, ["Amount", "Value"], stats).select(S.ROW_KEY, "Amount", "Value")


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx = read_transactions(spark, tables_dir)
    stats = TR.numeric_stats(tx, ["Amount", "Value"])
    return TR.standard_scale(tx, ["Amount", "Value"], stats).select(S.ROW_KEY, "Amount", "Value")


def minmax_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx = read_transactions(spark, tables_dir)
    stats = TR.numeric_stats(tx, ["Amount", "Value"])
    return TR.minmax_scale(tx, ["Amount", "Value"], stats).select(S.ROW_KEY, "Amount", "Value")


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ProductCategory as a map of 0/1 entries over the fit-period vocabulary."""
    tx = with_start_time(read_transactions(spark, tables_dir))
    vocab = TR.sorted_vocabulary(tx.where(fit_period_filter()), "ProductCategory", null_as=W.MISSING)
    return tx.select(S.ROW_KEY, TR.one_hot_encode(tx, "ProductCategory", vocab).alias("ProductCategory_onehot"))


def dummy_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dummy maps for CurrencyCode and ProductCategory, first category dropped."""
    tx = read_transactions(spark, tables_dir)
    encoded = {}
    for c in ["CurrencyCode", "ProductCategory"]:
        encoded[f"{c}_dummies"] = TR.dummy_encode(tx, c, TR.sorted_vocabulary(tx, c))
    keep = [c for c in S.TRANSACTION_COLUMNS if c not in ("CurrencyCode", "ProductCategory")]
    return tx.select(*keep, *[v.alias(k) for k, v in encoded.items()])


def label_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight identifier columns replaced by their 0-based sorted positions."""
    tx = read_transactions(spark, tables_dir)
    codes = TR.label_codes(tx, S.ID_COLUMNS)
    return TR.label_encode(tx, S.ID_COLUMNS, codes).select(*S.ID_COLUMNS)


def woe_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.woe_table(read_transactions(spark, tables_dir), S.WOE_VARIABLES, S.FRAUD_TARGET)


def information_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    woe = W.woe_table(read_transactions(spark, tables_dir), S.WOE_VARIABLES, S.FRAUD_TARGET)
    return W.information_value(woe, S.WOE_VARIABLES)


def rank_features_by_iv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.rank_by_iv(information_value(spark, tables_dir))


def woe_iv_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the WoE table and the IV summary; return the IV summary."""
    out = output_dir or job_dir(spark, "reports", "woe_iv", unique=True)
    woe = W.woe_table(read_transactions(spark, tables_dir), S.WOE_VARIABLES, S.FRAUD_TARGET)
    woe.write.parquet(f"{out}/woe_table")
    stored = spark.read.parquet(f"{out}/woe_table")
    W.information_value(stored, S.WOE_VARIABLES).write.parquet(f"{out}/iv_summary")
    return spark.read.parquet(f"{out}/iv_summary")


def woe_encode(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Fit woe on the fit period, save it, and encode every row with the saved table."""
    out = state_dir or job_dir(spark, "state", "woe_encode", unique=True)
    tx = with_start_time(read_transactions(spark, tables_dir))
    W.woe_table(tx.where(fit_period_filter()), S.WOE_VARIABLES, S.FRAUD_TARGET) \
        .write.parquet(f"{out}/woe_table")
    fitted = spark.read.parquet(f"{out}/woe_table")
    return W.woe_encode(tx, S.WOE_VARIABLES, fitted).select(S.ROW_KEY, *S.WOE_VARIABLES)


def binned_woe(spark: SparkSession, tables_dir: str, breaks=tuple(VALUE_BREAKS)) -> DataFrame:
    return W.binned_woe(read_transactions(spark, tables_dir), "Value", S.FRAUD_TARGET, list(breaks))


def monotonic_binning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monotone fraud-rate bins of Amount and Value (at least 50 rows and 10 events per bin)."""
    return W.monotonic_binning(read_transactions(spark, tables_dir), ["Amount", "Value"], S.FRAUD_TARGET)


# Reference SQL (DuckDB dialect) stating what each job returns; the test suite
# runs it over the same tables and compares.

# ISO-8601 text to an instant (DuckDB), null for anything else.
DUCK_PARSE_TIME = (
    "CASE WHEN regexp_full_match({c}, "
    "'\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?(Z|[+-]\\d{{2}}:\\d{{2}})?') "
    "THEN try_cast(replace(replace({c}, 'T', ' '), 'Z', '+00:00') || "
    "CASE WHEN regexp_matches({c}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN '' ELSE '+00:00' END AS TIMESTAMPTZ) END")

PARSE_START_TIME_SQL = f"""
SELECT TransactionId, TransactionStartTime,
       {DUCK_PARSE_TIME.format(c="TransactionStartTime")} AS start_time
FROM transactions
"""

TRANSACTION_DATETIME_PARTS_SQL = f"""
WITH t AS (SELECT TransactionId, {DUCK_PARSE_TIME.format(c="TransactionStartTime")} AS start_time
           FROM transactions)
SELECT TransactionId, start_time, CAST(hour(timezone('UTC', start_time)) AS INTEGER) AS transaction_hour,
       CAST(day(timezone('UTC', start_time)) AS INTEGER) AS transaction_day,
       CAST(month(timezone('UTC', start_time)) AS INTEGER) AS transaction_month,
       CAST(year(timezone('UTC', start_time)) AS INTEGER) AS transaction_year
FROM t
"""

CLAMP_LOG1P_AMOUNT_SQL = """
SELECT TransactionId, Amount,
       CASE WHEN Amount IS NULL OR isnan(Amount) THEN NULL ELSE ln(1 + greatest(Amount, 0)) END AS amount_log
FROM transactions
"""

FILL_MISSING_CONSTANTS_SQL = """
SELECT TransactionId, coalesce(ProviderId, 'missing') AS ProviderId,
       coalesce(ProductId, 'missing') AS ProductId,
       coalesce(ProductCategory, 'missing') AS ProductCategory,
       coalesce(ChannelId, 'missing') AS ChannelId, coalesce(CurrencyCode, 'missing') AS CurrencyCode
FROM transactions
"""

DROP_LEAKAGE_COLUMNS_SQL = "SELECT * EXCLUDE (FraudResult) FROM transactions"

DROP_UNLABELED_ROWS_SQL = "SELECT * FROM predictions WHERE label IS NOT NULL"

CUSTOMER_AGGREGATES_SQL = """
WITH t AS (SELECT CustomerId, CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS a
           FROM transactions WHERE CustomerId IS NOT NULL)
SELECT CustomerId, coalesce(sum(a), 0) AS total_amount, avg(a) AS avg_amount,
       count(a) AS trans_count, coalesce(stddev_samp(a), 0) AS std_amount
FROM t GROUP BY CustomerId
"""

ATTACH_CUSTOMER_AGGREGATES_SQL = f"""
WITH agg AS ({CUSTOMER_AGGREGATES_SQL})
SELECT t.*, agg.total_amount, agg.avg_amount, agg.trans_count, agg.std_amount
FROM transactions t LEFT JOIN agg ON t.CustomerId = agg.CustomerId
"""

EXPORT_TABLE_CSV_SQL = "SELECT * FROM transactions"

_DUCK_DECIMAL = ("CASE WHEN regexp_full_match(trim({c}, ' \t\n\r'), '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') "
                 "THEN try_cast(trim({c}, ' \t\n\r') AS DOUBLE) END")
_DUCK_INTEGRAL = ("CASE WHEN regexp_full_match(trim({c}, ' \t\n\r'), '[+-]?\\d+(\\.0*)?') THEN "
                  "CAST(try_cast(regexp_extract(trim({c}, ' \t\n\r'), '^([+-]?\\d+)', 1) AS BIGINT) AS VARCHAR) END")

COERCE_TRANSACTION_TYPES_SQL = f"""
SELECT source_file, line_no, TransactionId,
       {_DUCK_DECIMAL.format(c="Amount")} AS Amount, {_DUCK_DECIMAL.format(c="Value")} AS Value,
       CASE WHEN regexp_full_match(trim(FraudResult, ' \t\n\r'), '[+-]?\\d+')
            THEN try_cast(trim(FraudResult, ' \t\n\r') AS INTEGER) END AS FraudResult,
       {_DUCK_INTEGRAL.format(c="CountryCode")} AS CountryCode,
       {_DUCK_INTEGRAL.format(c="PricingStrategy")} AS PricingStrategy,
       {DUCK_PARSE_TIME.format(c="TransactionStartTime")} AS TransactionStartTime
FROM transaction_feed
"""

_CLEAN_AMOUNTS = """
    SELECT TransactionId, CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS a,
           CASE WHEN isnan(Value) THEN NULL ELSE Value END AS v FROM transactions"""

IMPUTE_MEAN_SQL = f"""
WITH t AS ({_CLEAN_AMOUNTS}), m AS (SELECT avg(a) AS ma, avg(v) AS mv FROM t)
SELECT TransactionId, coalesce(a, ma) AS Amount, coalesce(v, mv) AS Value FROM t, m
"""

STANDARD_SCALE_SQL = f"""
WITH t AS ({_CLEAN_AMOUNTS}), m AS (SELECT avg(a) AS ma, avg(v) AS mv FROM t),
i AS (SELECT TransactionId, coalesce(a, ma) AS a, coalesce(v, mv) AS v FROM t, m),
s AS (SELECT avg(a) AS ma, stddev_pop(a) AS sa, avg(v) AS mv, stddev_pop(v) AS sv FROM i)
SELECT TransactionId, CASE WHEN sa = 0 THEN 0 ELSE (a - ma) / sa END AS Amount,
       CASE WHEN sv = 0 THEN 0 ELSE (v - mv) / sv END AS Value FROM i, s
"""

MINMAX_SCALE_SQL = f"""
WITH t AS ({_CLEAN_AMOUNTS}),
s AS (SELECT min(a) AS la, max(a) AS ha, min(v) AS lv, max(v) AS hv FROM t)
SELECT TransactionId, CASE WHEN ha = la THEN 0 ELSE (a - la) / (ha - la) END AS Amount,
       CASE WHEN hv = lv THEN 0 ELSE (v - lv) / (hv - lv) END AS Value FROM t, s
"""

ONE_HOT_ENCODE_SQL = f"""
WITH t AS (SELECT TransactionId, coalesce(ProductCategory, 'missing') AS v,
                  {DUCK_PARSE_TIME.format(c="TransactionStartTime")} AS st FROM transactions),
voc AS (SELECT list_sort(list_distinct(list(v))) AS vs FROM t
        WHERE st < TIMESTAMPTZ '2023-10-01 00:00:00+00')
SELECT TransactionId,
       map(list_transform(vs, lambda x: 'ProductCategory_' || x),
           list_transform(vs, lambda x: CAST(x = t.v AS INTEGER))) AS ProductCategory_onehot
FROM t, voc
"""

DUMMY_ENCODE_SQL = """
WITH vc AS (SELECT list_sort(list_distinct(list(CurrencyCode))) AS vs FROM transactions),
vp AS (SELECT list_sort(list_distinct(list(ProductCategory))) AS vs FROM transactions)
SELECT t.* EXCLUDE (CurrencyCode, ProductCategory),
       map(list_transform(vc.vs[2:], lambda x: 'CurrencyCode_' || x),
           list_transform(vc.vs[2:], lambda x: coalesce(CAST(x = t.CurrencyCode AS INTEGER), 0)))
           AS CurrencyCode_dummies,
       map(list_transform(vp.vs[2:], lambda x: 'ProductCategory_' || x),
           list_transform(vp.vs[2:], lambda x: coalesce(CAST(x = t.ProductCategory AS INTEGER), 0)))
           AS ProductCategory_dummies
FROM transactions t, vc, vp
"""

_CODE = ("CASE WHEN {c} IS NULL THEN NULL ELSE "
         "dense_rank() OVER (ORDER BY {c} NULLS LAST) - 1 END AS {c}")

LABEL_ENCODE_SQL = "SELECT " + ", ".join(_CODE.format(c=c) for c in S.ID_COLUMNS) + " FROM transactions"

_WOE_LONG = """
    long AS (SELECT * FROM (SELECT coalesce(ProductCategory, 'missing') AS ProductCategory,
                    coalesce(ProviderId, 'missing') AS ProviderId, coalesce(ProductId, 'missing') AS ProductId,
                    coalesce(ChannelId, 'missing') AS ChannelId, coalesce(CurrencyCode, 'missing') AS CurrencyCode,
                    coalesce(CAST(CountryCode AS VARCHAR), 'missing') AS CountryCode,
                    coalesce(CAST(PricingStrategy AS VARCHAR), 'missing') AS PricingStrategy,
                    FraudResult FROM {source})
             UNPIVOT (category FOR variable IN (ProductCategory, ProviderId, ProductId, ChannelId,
                                                 CurrencyCode, CountryCode, PricingStrategy)))"""

_WOE_BODY = """
    c AS (SELECT variable, category, count(*) AS count, count_if(FraudResult = 1) AS events,
                 count_if(FraudResult = 0) AS non_events FROM long GROUP BY ALL),
    s AS (SELECT *, sum(events) OVER (PARTITION BY variable) AS te,
                 sum(non_events) OVER (PARTITION BY variable) AS tn FROM c),
    w AS (SELECT variable, category, count, events, non_events, events / count AS event_rate,
                 non_events / count AS non_event_rate,
                 CASE WHEN te > 0 THEN events / te ELSE 0 END AS event_share,
                 CASE WHEN tn > 0 THEN non_events / tn ELSE 0 END AS non_event_share FROM s),
    woe AS (SELECT *, CASE WHEN events > 0 AND non_events > 0
                           THEN ln(event_share / non_event_share) ELSE 0 END AS woe FROM w),
    tab AS (SELECT *, (event_share - non_event_share) * woe AS iv_part FROM woe)"""

WOE_TABLE_SQL = f"""
WITH {_WOE_LONG.format(source="transactions")}, {_WOE_BODY}
SELECT * FROM tab
"""

INFORMATION_VALUE_SQL = f"""
WITH {_WOE_LONG.format(source="transactions")}, {_WOE_BODY},
names AS (SELECT unnest(['ProductCategory', 'ProviderId', 'ProductId', 'ChannelId', 'CurrencyCode',
                         'CountryCode', 'PricingStrategy']) AS Variable_Name)
SELECT Variable_Name, coalesce(sum(iv_part), 0) AS Information_Value
FROM names LEFT JOIN tab ON tab.variable = names.Variable_Name GROUP BY Variable_Name
"""

RANK_FEATURES_BY_IV_SQL = f"""
WITH iv AS ({INFORMATION_VALUE_SQL})
SELECT Variable_Name, Information_Value,
       CAST(row_number() OVER (ORDER BY round(Information_Value, 12) DESC, Variable_Name) AS INTEGER) AS rank
FROM iv
"""

WOE_ENCODE_SQL = f"""
WITH fit AS (SELECT * FROM transactions
             WHERE {DUCK_PARSE_TIME.format(c="TransactionStartTime")} < TIMESTAMPTZ '2023-10-01 00:00:00+00'),
{_WOE_LONG.format(source="fit")}, {_WOE_BODY}
SELECT t.TransactionId,
""" + ",\n".join(
    f"""coalesce((SELECT woe FROM tab WHERE variable = '{v}' AND category =
        coalesce(CAST(t.{v} AS VARCHAR), 'missing')), 0) AS {v}""" for v in S.WOE_VARIABLES) + """
FROM transactions t
"""

BINNED_WOE_SQL = """
WITH b AS (SELECT CASE WHEN Value IS NULL OR isnan(Value) THEN -1 WHEN Value < 1000 THEN 0
                       WHEN Value < 10000 THEN 1 WHEN Value < 100000 THEN 2
                       WHEN Value < 500000 THEN 3 ELSE 4 END AS bin, FraudResult FROM transactions),
c AS (SELECT bin, count(*) AS count, count_if(FraudResult = 1) AS events,
             count_if(FraudResult = 0) AS non_events FROM b GROUP BY bin),
s AS (SELECT *, CASE WHEN sum(events) OVER () > 0 THEN events / sum(events) OVER () ELSE 0 END AS es,
             CASE WHEN sum(non_events) OVER () > 0 THEN non_events / sum(non_events) OVER () ELSE 0 END AS ns
      FROM c),
w AS (SELECT *, CASE WHEN events > 0 AND non_events > 0 THEN ln(es / ns) ELSE 0 END AS woe FROM s),
l AS (SELECT * FROM (VALUES (-1, 'missing'), (0, '(-inf,1000)'), (1, '[1000,10000)'),
                            (2, '[10000,100000)'), (3, '[100000,500000)'), (4, '[500000,inf)')) v(bin, label))
SELECT CAST(w.bin AS INTEGER) AS bin, label, count, events, non_events, woe, (es - ns) * woe AS iv_part,
       sum((es - ns) * woe) OVER () AS total_iv
FROM w JOIN l USING (bin)
"""


def wide_indicator_columns(col: str, vocabulary: list[str]) -> list:
    """0/1 columns ``<col>_<value>``; a name equal to an earlier one up to case gets a ``__<n>`` suffix.

    Spark resolves column names case-insensitively, so 'MONEY_TRANSFER' and
    'money_transfer' would otherwise produce clashing columns.
    """
    seen: set[str] = set()
    out = []
    for i, v in enumerate(vocabulary):
        name = f"{col}_{v}"
        if name.lower() in seen:
            name = f"{name}__{i}"
        seen.add(name.lower())
        out.append(F.coalesce((F.col(col) == F.lit(v)).cast("int"), F.lit(0)).alias(name))
    return out


def encoded_export(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Date parts, customer aggregates, dummy columns for currency and category, label
    codes for the eight ID columns; written as headered CSV and read back."""
    from riskweave.plans.features import base_features
    out = output_dir or job_dir(spark, "exports", "encoded", unique=True)
    tx = read_transactions(spark, tables_dir)
    base = base_features(tx).drop("start_time")
    dummies = []
    for c in ["CurrencyCode", "ProductCategory"]:
        dummies += wide_indicator_columns(c, TR.sorted_vocabulary(tx, c)[1:])
    codes = TR.label_codes(tx, S.ID_COLUMNS)
    coded = TR.label_encode(base.select("*", *dummies), S.ID_COLUMNS, codes)
    keep = [c for c in coded.columns if c not in ("CurrencyCode", "ProductCategory")]
    write_csv(coded.select(*keep), out)
    return spark.read.options(header="true", inferSchema="true", multiLine="true", escape='"').csv(out)


def customer_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each transaction, what was known of its customer just before it; identical rows count once."""
    tx = read_transactions(spark, tables_dir).withColumn(S.AMOUNT, nan_as_null(F.col(S.AMOUNT)))
    once = tx.select(S.ROW_KEY, S.CUSTOMER_KEY, S.AMOUNT, parse_iso_utc(S.EVENT_TIME).alias("start_time")).distinct()
    return history_features(once, S.CUSTOMER_KEY, F.col("start_time"), S.AMOUNT).drop(S.AMOUNT, "start_time")


CUSTOMER_HISTORY_FEATURES_SQL = f"""
WITH t AS (SELECT DISTINCT TransactionId, CustomerId, CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS a,
                  {DUCK_PARSE_TIME.format(c="TransactionStartTime")} AS st FROM transactions),
h AS (SELECT *, sum(a) OVER w AS s, avg(a) OVER w AS m, count(a) OVER w AS n, stddev_samp(a) OVER w AS d, max(st) OVER w AS l
      FROM t WHERE CustomerId IS NOT NULL AND st IS NOT NULL
      WINDOW w AS (PARTITION BY CustomerId ORDER BY st RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING))
SELECT TransactionId, CustomerId, coalesce(s, 0) AS total_amount, m AS avg_amount, n AS trans_count, coalesce(d, 0) AS std_amount,
       CAST(floor((epoch_us(st) - epoch_us(l)) / 1000000) AS BIGINT) AS seconds_since_last FROM h
UNION ALL SELECT TransactionId, CustomerId, NULL, NULL, NULL, NULL, NULL FROM t WHERE CustomerId IS NULL OR st IS NULL
"""
