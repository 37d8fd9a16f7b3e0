"""Archives are read by an independent gzip reader, and pages survive the round trip."""

from __future__ import annotations

import glob
import gzip
import hashlib
import os
import tempfile

import pytest

from riskweave.llm import jobs, warc
from riskweave.sources.tables import read_table
from tests.conftest import tables_dir

LONG = "<p>é" + "shared page " * 20


def plain_records(rows):
    first = {}
    for page, html in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        first.setdefault((html or "").encode(), page)
    out = []
    for page, html in rows:
        data = (html or "").encode()
        again = page is not None and len(data) >= 100 and first[data] != page
        out.append((page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", first[data] if again else None))
    return sorted(out, key=str)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_given_pages(spark, name):
    rows = [tuple(r) for r in read_table(spark, tables_dir(name), "pages").select("page_id", "html").collect()]
    got = jobs.archived_pages(spark, tables_dir(name)).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert sorted((tuple(r) for r in got.collect()), key=str) == plain_records(rows)


def test_odd_pages(spark):
    noise = os.urandom(9_000_000).hex()  # a member of more than 4 MB that hardly compresses
    pages = [(3, LONG), (1, LONG), (2, LONG), (2, LONG), (4, None), (5, ""), (6, "short"), (7, "short"), (None, LONG), (None, "x"), (8, noise),
             (9, "\r\n\r\nWARC/1.1\r\n\r\n"), (10, "\0")]
    df = spark.createDataFrame([(i, h, f"http://made.up/{i}\n", "x") for i, h in pages], "page_id long, html string, url string, id string")
    path = tempfile.mkdtemp() + "/archives"
    warc.write_archives(df, path)
    got = warc.read_archives(spark, path).collect()
    assert sorted((tuple(r[c] for c in ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")) for r in got),
                  key=str) == plain_records(pages)
    assert {(r["page_id"], bytes(r["payload"]).decode()) for r in got if r["record_type"] == "response"} == {
        (i, h or "") for i, h in pages if not (h == LONG and i in (2, 3))}
    kinds = b"".join(gzip.open(f).read() for f in glob.glob(f"{path}/part-*"))
    assert kinds.count(b"WARC-Type: re") == len(pages)


def test_archives_are_bounded_by_bytes(spark):
    pages = [(i, os.urandom(3000).hex()) for i in range(40)] + [(40, os.urandom(50_000).hex())]
    df = spark.createDataFrame(pages, "page_id long, html string").selectExpr("*", "'http://made.up' AS url").coalesce(1)
    path = tempfile.mkdtemp() + "/archives"
    warc.write_archives(df, path, archive_bytes=20_000)
    sizes = sorted(os.path.getsize(f) for f in glob.glob(f"{path}/part-*"))
    assert len(sizes) > 5 and sizes[-2] <= 20_000 < sizes[-1]  # the long page has an archive of its own
    assert sorted((r["page_id"], bytes(r["payload"]).decode()) for r in warc.read_archives(spark, path).collect()) == pages


def test_no_pages(spark):
    path = tempfile.mkdtemp() + "/archives"
    warc.write_archives(spark.createDataFrame([], "page_id long, html string, url string"), path)
    assert warc.read_archives(spark, path).count() == 0


def test_damaged_archives_are_refused():
    data = b"some payload"
    record = warc.page_record(1, b"http://made.up", data, hashlib.sha256(data).hexdigest(), None, "2024-01-01T00:00:00Z")
    assert [r[2] for r in warc.ArchiveReader(record * 3)] == [data] * 3
    wrong = warc.page_record(1, None, data, "0" * 64, None, "2024-01-01T00:00:00Z")
    for broken in (record[:-20], wrong, gzip.compress(b"no archive\r\n\r\n")):
        with pytest.raises(ValueError):
            list(warc.ArchiveReader(broken))
