"""Preparation, encoding and WoE jobs against their reference SQL."""

from __future__ import annotations

import math

import pytest
from pyspark.errors import PythonException
from pyspark.sql.utils import AnalysisException

from riskweave.plans import prepare as P
from tests.conftest import assert_rows_match, rows_of_duck, rows_of_spark

MULTISET = [
    # (job, reference SQL, columns compared as a multiset of rows)
    (P.parse_start_time, P.PARSE_START_TIME_SQL, ["TransactionId", "TransactionStartTime", "start_time"]),
    (P.transaction_datetime_parts, P.TRANSACTION_DATETIME_PARTS_SQL,
     ["TransactionId", "start_time", "transaction_hour", "transaction_day", "transaction_month",
      "transaction_year"]),
    (P.clamp_log1p_amount, P.CLAMP_LOG1P_AMOUNT_SQL, ["TransactionId", "Amount", "amount_log"]),
    (P.fill_missing_constants, P.FILL_MISSING_CONSTANTS_SQL,
     ["TransactionId", "ProviderId", "ProductId", "ProductCategory", "ChannelId", "CurrencyCode"]),
    (P.drop_unlabeled_rows, P.DROP_UNLABELED_ROWS_SQL,
     ["run_id", "model_name", "TransactionId", "label", "probability", "scored_at"]),
    (P.customer_aggregates, P.CUSTOMER_AGGREGATES_SQL,
     ["CustomerId", "total_amount", "avg_amount", "trans_count", "std_amount"]),
    (P.attach_customer_aggregates, P.ATTACH_CUSTOMER_AGGREGATES_SQL,
     ["TransactionId", "CustomerId", "Amount", "total_amount", "avg_amount", "trans_count", "std_amount"]),
    (P.coerce_transaction_types, P.COERCE_TRANSACTION_TYPES_SQL,
     ["source_file", "line_no", "TransactionId", "Amount", "Value", "FraudResult", "CountryCode",
      "PricingStrategy", "TransactionStartTime"]),
    (P.impute_mean, P.IMPUTE_MEAN_SQL, ["TransactionId", "Amount", "Value"]),
    (P.standard_scale, P.STANDARD_SCALE_SQL, ["TransactionId", "Amount", "Value"]),
    (P.minmax_scale, P.MINMAX_SCALE_SQL, ["TransactionId", "Amount", "Value"]),
    (P.one_hot_encode, P.ONE_HOT_ENCODE_SQL, ["TransactionId", "ProductCategory_onehot"]),
    (P.dummy_encode, P.DUMMY_ENCODE_SQL,
     ["TransactionId", "CustomerId", "CurrencyCode_dummies", "ProductCategory_dummies"]),
    (P.label_encode, P.LABEL_ENCODE_SQL, ["TransactionId", "BatchId", "AccountId", "SubscriptionId",
                                          "CustomerId", "ProviderId", "ProductId", "ChannelId"]),
    (P.woe_table, P.WOE_TABLE_SQL, ["variable", "category", "count", "events", "non_events", "event_rate",
                                    "non_event_rate", "event_share", "non_event_share", "woe", "iv_part"]),
    (P.information_value, P.INFORMATION_VALUE_SQL, ["Variable_Name", "Information_Value"]),
    (P.rank_features_by_iv, P.RANK_FEATURES_BY_IV_SQL, ["Variable_Name", "Information_Value", "rank"]),
    (P.woe_encode, P.WOE_ENCODE_SQL, ["TransactionId", "ProductCategory", "ProviderId", "ProductId",
                                      "ChannelId", "CurrencyCode", "CountryCode", "PricingStrategy"]),
    (P.binned_woe, P.BINNED_WOE_SQL, ["bin", "label", "count", "events", "non_events", "woe", "iv_part",
                                      "total_iv"]),
]


@pytest.mark.parametrize("job,sql,cols", MULTISET, ids=[m[0].__name__ for m in MULTISET])
def test_job_matches_reference_sql(spark, dataset, job, sql, cols):
    folder, con = dataset
    got = rows_of_spark(job(spark, folder), cols)
    want = rows_of_duck(con, sql, cols)
    assert_rows_match(got, want, rel=1e-7, abs_tol=1e-9)


def test_drop_leakage_keeps_table_order(spark, dataset):
    folder, con = dataset
    df = P.drop_leakage_columns(spark, folder)
    assert "FraudResult" not in df.columns and len(df.columns) == 15
    assert df.columns == [c for c in con.sql(P.DROP_LEAKAGE_COLUMNS_SQL).columns]
    assert df.count() == con.sql("SELECT count(*) FROM transactions").fetchall()[0][0]


def test_csv_round_trip_is_unchanged(spark, dataset, workdir):
    folder, con = dataset
    import os
    out = os.path.join(workdir, "csv-" + os.path.basename(folder))
    df = P.export_table_csv(spark, folder, output_dir=out)
    got = [tuple(None if isinstance(x, float) and math.isnan(x) else x for x in r) for r in df.collect()]
    want = [tuple(None if isinstance(x, float) and math.isnan(x) else x for x in r)
            for r in con.sql(P.EXPORT_TABLE_CSV_SQL).fetchall()]
    assert_rows_match(got, want)
    assert any(name.endswith(".csv") for name in os.listdir(out))
    first = [n for n in sorted(os.listdir(out)) if n.endswith(".csv")][0]
    with open(os.path.join(out, first), encoding="utf-8") as fh:
        assert fh.readline().startswith("TransactionId,BatchId,")


def test_strict_time_parsing_fails_on_bad_text(spark, dataset):
    folder, con = dataset
    bad = con.sql(f"SELECT count(*) FROM ({P.PARSE_START_TIME_SQL}) WHERE TransactionStartTime IS NOT NULL "
                  "AND start_time IS NULL").fetchall()[0][0]
    if bad:
        with pytest.raises(Exception):
            P.parse_start_time(spark, folder, mode="strict").collect()


def test_time_parser_cases(spark):
    from riskweave.functions.parsing import parse_iso_utc
    import datetime as dt
    cases = {
        "2023-05-04T13:22:01Z": dt.datetime(2023, 5, 4, 13, 22, 1),
        "2023-05-04 13:22:01": dt.datetime(2023, 5, 4, 13, 22, 1),
        "2023-05-04T16:00:00+03:00": dt.datetime(2023, 5, 4, 13, 0, 0),
        "2023-05-04T13:22:01.5-01:00": dt.datetime(2023, 5, 4, 14, 22, 1, 500000),
        "2023-02-30T10:00:00Z": None, "0000-00-00T00:00:00Z": None, "31/12/2023 23:59": None,
        "n/a": None, "": None, "2023-05-04T24:00:00Z": None, "2023-05-04": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["t"] for r in df.select("s", parse_iso_utc("s").alias("t")).collect()}
    assert got == cases


def test_woe_worked_case(spark):
    from riskweave.operators.woe import woe_table, information_value
    # (events, non-events): a = (3, 1), b = (1, 3), c = (0, 4)
    rows = [("a", 1)] * 3 + [("a", 0)] + [("b", 1)] + [("b", 0)] * 3 + [("c", 0)] * 4
    df = spark.createDataFrame(rows, "v string, y int")
    woe = {r["category"]: r["woe"] for r in woe_table(df, ["v"], "y").collect()}
    assert math.isclose(woe["a"], 1.791759, abs_tol=1e-6)
    assert math.isclose(woe["b"], -0.405465, abs_tol=1e-6)
    assert woe["c"] == 0.0
    iv = information_value(woe_table(df, ["v"], "y"), ["v"]).collect()[0]["Information_Value"]
    assert math.isclose(iv, 1.170533, abs_tol=1e-6)
    empty = information_value(woe_table(df.limit(0), ["v"], "y"), ["v", "w"]).collect()
    assert sorted((r[0], r[1]) for r in empty) == [("v", 0.0), ("w", 0.0)]


def test_monotonic_bins_are_monotone_and_cover_all_rows(spark, dataset):
    folder, con = dataset
    bins = P.monotonic_binning(spark, folder).collect()
    for var in ("Amount", "Value"):
        rows = sorted([r for r in bins if r["variable"] == var], key=lambda r: r["bin"])
        assert rows[0]["lower"] == -math.inf and rows[-1]["upper"] == math.inf
        rates = [r["event_rate"] for r in rows]
        assert rates == sorted(rates)
        for a, b in zip(rows, rows[1:]):
            assert a["upper"] == b["lower"]
        if len(rows) > 1:
            assert all(r["count"] >= 50 and r["events"] >= 10 for r in rows)
        n = con.sql(f"SELECT count(*) FROM transactions WHERE {var} IS NOT NULL AND NOT isnan({var}) "
                    "AND FraudResult IN (0, 1)").fetchall()[0][0]
        assert sum(r["count"] for r in rows) == n
