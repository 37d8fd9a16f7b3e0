"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from riskweave.session import build_session, ensure_checkpoint_dir

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLES = ["transactions", "transaction_feed", "score_requests", "predictions"]


def tables_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="riskweave-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def workdir():
    return tempfile.mkdtemp(prefix="riskweave-test-")


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def dataset(request):
    """(folder, duckdb connection) for each test data set."""
    folder = tables_dir(request.param)
    return folder, duck_for(folder)


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def plain(v):
    """Comparable form: aware datetimes as naive UTC, maps as sorted tuples."""
    import datetime as _dt
    if isinstance(v, _dt.datetime) and v.tzinfo is not None:
        return v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    return v


def _close(a, b, rel, abs_tol):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def rows_of_spark(df, columns):
    return [tuple(plain(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(plain(r[i]) for i in idx) for r in rel.fetchall()]


def assert_rows_match(got, want, rel=1e-9, abs_tol=1e-9):
    """Multiset equality with a float tolerance; rows are matched after sorting."""
    assert len(got) == len(want), f"row counts differ: {len(got)} != {len(want)}"

    def key(r):
        return tuple((x is None, str(type(x).__name__) if x is None else "", _norm(x, 6) if not isinstance(x, float) else round(x, 4) if not math.isnan(x) else 0) for x in r)

    got_s = sorted(got, key=lambda r: tuple(str(_norm(x, 4)) for x in r))
    want_s = sorted(want, key=lambda r: tuple(str(_norm(x, 4)) for x in r))
    for g, w in zip(got_s, want_s):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            a = _norm(a, 12) if not isinstance(a, float) else a
            b = _norm(b, 12) if not isinstance(b, float) else b
            if a is None or b is None:
                assert a is None and b is None, f"{g} != {w}"
            else:
                assert _close(a, b, rel, abs_tol), f"{g} != {w}"


def match_keyed(got, want, key_len, rel=1e-9, abs_tol=1e-9):
    """Rows keyed by their first ``key_len`` fields must agree field by field."""
    gd = {r[:key_len]: r for r in got}
    wd = {r[:key_len]: r for r in want}
    assert len(gd) == len(got), "duplicate keys in result"
    assert set(gd) == set(wd), f"keys differ: {sorted(set(gd) ^ set(wd), key=str)[:5]}"
    for k, w in wd.items():
        g = gd[k]
        for a, b in zip(g, w):
            if a is None or b is None:
                assert a is None and b is None, f"{g} != {w}"
            else:
                assert _close(a, b, rel, abs_tol), f"{g} != {w}"
