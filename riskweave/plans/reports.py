"""Profiling and data-quality report jobs over the transaction export.

Each job takes the folder holding the input tables and returns its result as
a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave import schema as S
from riskweave.functions.parsing import parse_iso_utc
from riskweave.operators import profile as P
from riskweave.session import job_dir
from riskweave.sources.tables import read_transactions


def profile_transactions(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Profile every column of the export and write the profile as a report table."""
    report = P.profile_table(read_transactions(spark, tables_dir))
    out = output_dir or job_dir(spark, "reports", "profile_transactions", unique=True)
    report.write.parquet(out)
    return spark.read.parquet(out)


def table_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.table_overview(read_transactions(spark, tables_dir))


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.describe_numeric(read_transactions(spark, tables_dir), S.NUMERIC_COLUMNS)


def approx_describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.approx_describe_numeric(read_transactions(spark, tables_dir), S.NUMERIC_COLUMNS)


def missing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.missing_report(read_transactions(spark, tables_dir))


def numeric_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.numeric_histogram(read_transactions(spark, tables_dir), S.NUMERIC_COLUMNS, bins=30)


def category_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.category_frequencies(read_transactions(spark, tables_dir), S.STRING_COLUMNS)


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.class_balance(read_transactions(spark, tables_dir), S.FRAUD_TARGET)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.correlation_matrix(read_transactions(spark, tables_dir), S.NUMERIC_COLUMNS)


def outlier_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.outlier_summary(read_transactions(spark, tables_dir), S.NUMERIC_COLUMNS)


def approx_outlier_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.approx_outlier_summary(read_transactions(spark, tables_dir), S.NUMERIC_COLUMNS)


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.distinct_counts(read_transactions(spark, tables_dir), S.STRING_COLUMNS)


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.approx_distinct_counts(read_transactions(spark, tables_dir), S.STRING_COLUMNS)


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.distinct_values(read_transactions(spark, tables_dir), S.STRING_COLUMNS)


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return P.preview_rows(read_transactions(spark, tables_dir), S.ROW_KEY, n)


def column_roles(spark: SparkSession, tables_dir: str, target: str = S.FRAUD_TARGET) -> DataFrame:
    """Roles from the schema of the export once its time text is parsed."""
    raw = read_transactions(spark, tables_dir)
    roles = P.column_roles(raw.withColumn(S.EVENT_TIME, parse_iso_utc(S.EVENT_TIME)),
                           target=target, datetime_col=S.EVENT_TIME)
    raw_types = spark.createDataFrame(
        [(f.name, P.type_name(f.dataType)) for f in raw.schema.fields], "column_name string, raw_type string")
    return (roles.join(raw_types, "column_name")
            .select("position", "column_name", F.col("raw_type").alias("data_type"), "role")
            .orderBy("position"))


# Reference SQL (DuckDB dialect) stating what each report returns; the test
# suite runs it over the same tables and compares.

_CLEAN_NUMERIC_SQL = """
    SELECT CAST(CountryCode AS DOUBLE) AS CountryCode,
           CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS Amount,
           CASE WHEN isnan(Value) THEN NULL ELSE Value END AS Value,
           CAST(PricingStrategy AS DOUBLE) AS PricingStrategy,
           CAST(FraudResult AS DOUBLE) AS FraudResult
    FROM transactions"""

_NUMERIC_LONG_SQL = f"""
    num AS ({_CLEAN_NUMERIC_SQL}),
    long AS (UNPIVOT num ON CountryCode, Amount, Value, PricingStrategy, FraudResult
             INTO NAME column_name VALUE value)"""

_STRING_LONG_SQL = """
    long AS (UNPIVOT (SELECT TransactionId, BatchId, AccountId, SubscriptionId, CustomerId,
                             CurrencyCode, ProviderId, ProductId, ProductCategory, ChannelId,
                             TransactionStartTime FROM transactions)
             ON COLUMNS(*) INTO NAME column_name VALUE value)"""

DESCRIBE_NUMERIC_SQL = f"""
WITH {_NUMERIC_LONG_SQL}
SELECT column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM long GROUP BY column_name
"""

MISSING_REPORT_SQL = """
WITH n AS (SELECT count(*) AS total FROM transactions),
m AS (UNPIVOT (SELECT
    count_if(TransactionId IS NULL) AS TransactionId, count_if(BatchId IS NULL) AS BatchId,
    count_if(AccountId IS NULL) AS AccountId, count_if(SubscriptionId IS NULL) AS SubscriptionId,
    count_if(CustomerId IS NULL) AS CustomerId, count_if(CurrencyCode IS NULL) AS CurrencyCode,
    count_if(CountryCode IS NULL) AS CountryCode, count_if(ProviderId IS NULL) AS ProviderId,
    count_if(ProductId IS NULL) AS ProductId, count_if(ProductCategory IS NULL) AS ProductCategory,
    count_if(ChannelId IS NULL) AS ChannelId, count_if(Amount IS NULL OR isnan(Amount)) AS Amount,
    count_if(Value IS NULL OR isnan(Value)) AS Value,
    count_if(TransactionStartTime IS NULL) AS TransactionStartTime,
    count_if(PricingStrategy IS NULL) AS PricingStrategy, count_if(FraudResult IS NULL) AS FraudResult
    FROM transactions) ON COLUMNS(*) INTO NAME column_name VALUE missing)
SELECT column_name, missing, total, 100.0 * missing / total AS percent FROM m, n
"""

NUMERIC_HISTOGRAM_SQL = f"""
WITH {_NUMERIC_LONG_SQL},
r AS (SELECT column_name, min(value) AS lo, max(value) AS hi FROM long GROUP BY column_name),
b AS (SELECT r.column_name, lo, hi, g.bin FROM r,
      LATERAL (SELECT unnest(CASE WHEN hi = lo THEN [0] ELSE range(0, 30) END) AS bin) g),
c AS (SELECT long.column_name,
             CASE WHEN hi = lo THEN 0 ELSE least(floor((value - lo) / ((hi - lo) / 30)), 29) END AS bin,
             count(*) AS count
      FROM long JOIN r USING (column_name) GROUP BY ALL)
SELECT b.column_name, CAST(b.bin AS INTEGER) AS bin,
       CASE WHEN hi = lo THEN lo ELSE lo + b.bin * ((hi - lo) / 30) END AS lower,
       CASE WHEN hi = lo THEN hi ELSE lo + (b.bin + 1) * ((hi - lo) / 30) END AS upper,
       coalesce(c.count, 0) AS count
FROM b LEFT JOIN c ON b.column_name = c.column_name AND b.bin = c.bin
"""

CATEGORY_FREQUENCIES_SQL = f"""
WITH {_STRING_LONG_SQL},
c AS (SELECT column_name, value, count(*) AS count FROM long GROUP BY ALL)
SELECT column_name, value, count, count / sum(count) OVER (PARTITION BY column_name) AS share,
       row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value COLLATE "C" ASC) AS rank
FROM c
"""

CLASS_BALANCE_SQL = """
SELECT FraudResult, count(*) AS count, count(*) / sum(count(*)) OVER () AS share
FROM transactions GROUP BY FraudResult
"""

CORRELATION_MATRIX_SQL = f"""
WITH num AS ({_CLEAN_NUMERIC_SQL}),
names AS (SELECT unnest(['CountryCode', 'Amount', 'Value', 'PricingStrategy', 'FraudResult']) AS c),
pairs AS (SELECT a.c AS column_a, b.c AS column_b FROM names a, names b),
vals AS (SELECT p.column_a, p.column_b,
                CASE p.column_a WHEN 'CountryCode' THEN CountryCode WHEN 'Amount' THEN Amount
                     WHEN 'Value' THEN Value WHEN 'PricingStrategy' THEN PricingStrategy
                     ELSE FraudResult END AS x,
                CASE p.column_b WHEN 'CountryCode' THEN CountryCode WHEN 'Amount' THEN Amount
                     WHEN 'Value' THEN Value WHEN 'PricingStrategy' THEN PricingStrategy
                     ELSE FraudResult END AS y
         FROM pairs p, num),
s AS (SELECT column_a, column_b, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n,
             regr_sxy(x, y) AS sxy, regr_sxx(x, y) AS sxx, regr_syy(x, y) AS syy
      FROM vals GROUP BY ALL)
SELECT column_a, column_b, n,
       CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS correlation
FROM s
"""

OUTLIER_SUMMARY_SQL = f"""
WITH {_NUMERIC_LONG_SQL},
q AS (SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
      FROM long GROUP BY column_name),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence,
             q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f.column_name, q1, q3, iqr, lower_fence, upper_fence,
       min(value) FILTER (WHERE value >= lower_fence) AS whisker_low,
       max(value) FILTER (WHERE value <= upper_fence) AS whisker_high,
       count(*) FILTER (WHERE value < lower_fence OR value > upper_fence) AS outliers
FROM f JOIN long USING (column_name) GROUP BY ALL
"""

DISTINCT_COUNTS_SQL = f"""
WITH {_STRING_LONG_SQL}
SELECT column_name, count(DISTINCT value) AS distinct_count FROM long GROUP BY column_name
"""

DISTINCT_VALUES_SQL = """
WITH s AS (SELECT TransactionId, BatchId, AccountId, SubscriptionId, CustomerId, CurrencyCode,
                  ProviderId, ProductId, ProductCategory, ChannelId, TransactionStartTime
           FROM transactions),
long AS (SELECT * FROM s UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    TransactionId, BatchId, AccountId, SubscriptionId, CustomerId, CurrencyCode,
    ProviderId, ProductId, ProductCategory, ChannelId, TransactionStartTime)))
SELECT DISTINCT column_name, value FROM long
"""

TABLE_OVERVIEW_SQL = """
WITH n AS (SELECT count(*) AS row_count FROM transactions),
m AS (UNPIVOT (SELECT
    count(TransactionId) AS TransactionId, count(BatchId) AS BatchId,
    count(AccountId) AS AccountId, count(SubscriptionId) AS SubscriptionId,
    count(CustomerId) AS CustomerId, count(CurrencyCode) AS CurrencyCode,
    count(CountryCode) AS CountryCode, count(ProviderId) AS ProviderId,
    count(ProductId) AS ProductId, count(ProductCategory) AS ProductCategory,
    count(ChannelId) AS ChannelId, count_if(NOT isnan(Amount)) AS Amount,
    count_if(NOT isnan(Value)) AS Value, count(TransactionStartTime) AS TransactionStartTime,
    count(PricingStrategy) AS PricingStrategy, count(FraudResult) AS FraudResult
    FROM transactions) ON COLUMNS(*) INTO NAME column_name VALUE non_null),
t AS (SELECT * FROM (VALUES
    (1, 'TransactionId', 'string'), (2, 'BatchId', 'string'), (3, 'AccountId', 'string'),
    (4, 'SubscriptionId', 'string'), (5, 'CustomerId', 'string'), (6, 'CurrencyCode', 'string'),
    (7, 'CountryCode', 'bigint'), (8, 'ProviderId', 'string'), (9, 'ProductId', 'string'),
    (10, 'ProductCategory', 'string'), (11, 'ChannelId', 'string'), (12, 'Amount', 'double'),
    (13, 'Value', 'double'), (14, 'TransactionStartTime', 'string'), (15, 'PricingStrategy', 'bigint'),
    (16, 'FraudResult', 'int')) v(position, column_name, data_type))
SELECT CAST(t.position AS INTEGER) AS position, m.column_name, t.data_type,
       non_null, row_count, 16 AS column_count
FROM m JOIN t USING (column_name), n
"""

PREVIEW_ROWS_SQL = """
SELECT * FROM transactions ORDER BY TransactionId COLLATE "C" LIMIT 5
"""
