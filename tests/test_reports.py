"""Profiling jobs against their reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from riskweave.plans import reports as R
from tests.conftest import match_keyed, assert_rows_match, rows_of_duck, rows_of_spark

KEYED = [
    # (job, reference SQL, key columns, other columns)
    (R.describe_numeric, R.DESCRIBE_NUMERIC_SQL, ["column_name"],
     ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]),
    (R.missing_report, R.MISSING_REPORT_SQL, ["column_name"], ["missing", "total", "percent"]),
    (R.numeric_histogram, R.NUMERIC_HISTOGRAM_SQL, ["column_name", "bin"], ["lower", "upper", "count"]),
    (R.category_frequencies, R.CATEGORY_FREQUENCIES_SQL, ["column_name", "value"], ["count", "share", "rank"]),
    (R.class_balance, R.CLASS_BALANCE_SQL, ["FraudResult"], ["count", "share"]),
    (R.correlation_matrix, R.CORRELATION_MATRIX_SQL, ["column_a", "column_b"], ["n", "correlation"]),
    (R.outlier_summary, R.OUTLIER_SUMMARY_SQL, ["column_name"],
     ["q1", "q3", "iqr", "lower_fence", "upper_fence", "whisker_low", "whisker_high", "outliers"]),
    (R.distinct_counts, R.DISTINCT_COUNTS_SQL, ["column_name"], ["distinct_count"]),
    (R.table_overview, R.TABLE_OVERVIEW_SQL, ["column_name"],
     ["position", "data_type", "non_null", "row_count", "column_count"]),
]


@pytest.mark.parametrize("job,sql,keys,cols", KEYED, ids=[k[0].__name__ for k in KEYED])
def test_report_matches_reference_sql(spark, dataset, job, sql, keys, cols):
    folder, con = dataset
    got = rows_of_spark(job(spark, folder), keys + cols)
    want = rows_of_duck(con, sql, keys + cols)
    match_keyed(got, want, len(keys), rel=1e-7, abs_tol=1e-7)


def test_distinct_values_include_null(spark, dataset):
    folder, con = dataset
    got = rows_of_spark(R.distinct_values(spark, folder), ["column_name", "value"])
    want = rows_of_duck(con, R.DISTINCT_VALUES_SQL, ["column_name", "value"])
    assert sorted(got, key=str) == sorted(want, key=str)


def test_preview_rows_are_the_first_five(spark, dataset):
    folder, con = dataset
    df = R.preview_rows(spark, folder)
    got = [tuple(r) for r in df.collect()]
    want = rows_of_duck(con, R.PREVIEW_ROWS_SQL, df.columns)
    assert_rows_match(got, want)


def test_approx_quartiles_within_rank_error(spark, dataset):
    folder, con = dataset
    approx = {r["column_name"]: r for r in R.approx_describe_numeric(spark, folder).collect()}
    exact = {r["column_name"]: r for r in R.describe_numeric(spark, folder).collect()}
    assert set(approx) == set(exact)
    for name, row in exact.items():
        for k in ["count", "mean", "std", "min", "max"]:
            a, b = approx[name][k], row[k]
            assert (a is None and b is None) or abs(a - b) <= 1e-6 * max(1.0, abs(b))
    clean = ("CASE WHEN isnan({c}) THEN NULL ELSE {c} END")
    for name in exact:
        n = exact[name]["count"]
        col = clean.format(c=name) if name in ("Amount", "Value") else name
        for lbl, p in [("q25", 0.25), ("q50", 0.5), ("q75", 0.75)]:
            v = approx[name][lbl]
            lo, hi = con.sql(
                f"SELECT count(*) FILTER (WHERE x < {v}), count(*) FILTER (WHERE x <= {v}) "
                f"FROM (SELECT CAST({col} AS DOUBLE) AS x FROM transactions) WHERE x IS NOT NULL").fetchall()[0]
            import math
            target = math.ceil(p * n)
            assert lo + 1 - 0.01 * n <= target <= hi + 0.01 * n, (name, lbl, v)


def test_approx_distinct_counts_within_five_percent(spark, dataset):
    folder, con = dataset
    approx = {r[0]: r[1] for r in rows_of_spark(R.approx_distinct_counts(spark, folder),
                                                ["column_name", "distinct_count"])}
    exact = {r[0]: r[1] for r in rows_of_duck(con, R.DISTINCT_COUNTS_SQL, ["column_name", "distinct_count"])}
    assert set(approx) == set(exact)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v


def test_profile_matches_sql_in_every_column(spark, dataset):
    folder, con = dataset
    df = R.profile_transactions(spark, folder)
    got = {r["column_name"]: r.asDict() for r in df.collect()}
    types = {r[0]: r[1].lower() for r in con.sql("DESCRIBE transactions").fetchall()}
    assert set(got) == set(types)
    for name, row in got.items():
        numeric = types[name] != "varchar"
        x = f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END" if types[name] == "double" else name
        rows, present, distinct = con.sql(f"SELECT count(*), count({x}), count(DISTINCT {x}) FROM transactions").fetchall()[0]
        assert row["data_type"] == {"varchar": "string", "integer": "int"}.get(types[name], types[name])
        assert (row["row_count"], row["non_null"], row["null_count"], row["distinct_count"]) == (
            rows, present, rows - present, distinct)
        assert row["null_percent"] == pytest.approx(100 * (rows - present) / rows)
        measures = ("mean", "stddev", "min", "q1", "median", "q3", "max")
        if not numeric:
            assert all(row[m] is None for m in measures)
            continue
        want = con.sql(f"SELECT avg(x), stddev_samp(x), min(x), quantile_cont(x, 0.25), quantile_cont(x, 0.5),"
                       f" quantile_cont(x, 0.75), max(x) FROM (SELECT CAST({x} AS DOUBLE) AS x FROM transactions)").fetchall()[0]
        assert [row[m] for m in measures] == pytest.approx(list(want), rel=1e-7, abs=1e-7), name


def test_approx_outlier_figures_follow_from_its_quartiles(spark, dataset):
    folder, con = dataset
    rows = R.approx_outlier_summary(spark, folder).collect()
    assert len(rows) == 5
    for r in rows:
        c = r["column_name"]
        x = f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if c in ("Amount", "Value") else c
        low, high = r["q1"] - 1.5 * (r["q3"] - r["q1"]), r["q3"] + 1.5 * (r["q3"] - r["q1"])
        assert (r["iqr"], r["lower_fence"], r["upper_fence"]) == pytest.approx((r["q3"] - r["q1"], low, high))
        n, outside, least, most, below1, upto1, below3, upto3 = con.sql(
            f"SELECT count(x), count(*) FILTER (x < {low} OR x > {high}), min(x) FILTER (x >= {low}),"
            f" max(x) FILTER (x <= {high}), count(*) FILTER (x < {r['q1']}), count(*) FILTER (x <= {r['q1']}),"
            f" count(*) FILTER (x < {r['q3']}), count(*) FILTER (x <= {r['q3']})"
            f" FROM (SELECT CAST({x} AS DOUBLE) AS x FROM transactions)").fetchall()[0]
        assert (r["outliers"], r["whisker_low"], r["whisker_high"]) == (outside, least, most)
        assert below1 - 0.01 * n <= 0.25 * n <= upto1 + 0.01 * n + 1
        assert below3 - 0.01 * n <= 0.75 * n <= upto3 + 0.01 * n + 1


def test_column_roles(spark, dataset):
    folder, _ = dataset
    roles = {r["column_name"]: r["role"] for r in R.column_roles(spark, folder).collect()}
    assert roles["FraudResult"] == "target"
    assert roles["TransactionStartTime"] == "datetime"
    assert [c for c, r in roles.items() if r == "numeric"] == ["CountryCode", "Amount", "Value", "PricingStrategy"] or \
        sorted(c for c, r in roles.items() if r == "numeric") == sorted(["CountryCode", "Amount", "Value", "PricingStrategy"])
    assert sum(r == "categorical" for r in roles.values()) == 10
