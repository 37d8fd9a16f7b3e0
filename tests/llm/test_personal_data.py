"""Base spans against plain patterns; added spans against numbers that run together. All data here is made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from riskweave.llm import jobs, personal_data
from riskweave.llm.personal_data import KINDS
from riskweave.sources.tables import read_table
from tests.conftest import tables_dir

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(x - 9 * (x > 9) for x in twice) % 10 == 0


def plain_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 13 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15):
                out.append((kind, m.start(), m.end()))
    return out


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_given_documents(spark, name):
    texts = dict(read_table(spark, tables_dir(name), "documents").select("doc_id", "text").collect())
    got = {r["doc_id"]: r for r in jobs.personal_data_spans(spark, tables_dir(name)).collect()}
    assert set(got) == set(texts)
    for i, text in texts.items():
        want = plain_spans(text)
        listed = [":".join(map(str, s)) for s in want]
        assert got[i]["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [got[i][f"n_{k}"] for k in PLAIN] == [sum(s[0] == k for s in want) for k in PLAIN]
        assert set(listed) <= set(got[i]["spans"].split(","))


ODD = [None, "", "a@b.c", "é ü 𝒳 x@y.zz, u@v", "1.2.3.4.5.6.7.8 and 300.1.1.1 and 01.002.3.255", "4111 1111 1111 1111", "4111-1111-1111-1112",
       "+1 (555) 123-4567.", "+1234", "a@b.c@d.e@f.g", "a.b@c..d @ e@f.", "7" * 100_000, "1 " * 50_000, "a" * 200_000 + "@b.cd",
       "x.y" * 50_000, "+" + "1 " * 30_000, "a@b\x01c.d"]


def test_odd_texts(documents):
    df = documents([*ODD, (2, "a@b.c"), (2, "z a@b.c"), (None, "so a@b.c"), (None, "1.2.3.4")])
    got = sorted((str(r["doc_id"]), [(s["kind"], s["start"], s["end"]) for s in r["spans"] if s["base"]])
                 for r in personal_data.find_personal_data(df).collect())
    texts = {(r["doc_id"], r["text"] or "") for r in df.collect()}
    assert got == sorted((str(i), plain_spans(t)) for i, t in texts)


def test_redaction(documents):
    df = documents(["write a@b.cd or 10.0.0.1 now", None, "nothing", "+49 30 1234567", (3, "a@b.cd"), (None, "é 10.0.0.1"), (None, "a@b.cd é")])
    out = personal_data.redact(df, personal_data.find_personal_data(df))
    assert out.columns == df.columns
    assert sorted((str(r["doc_id"]), r["text"]) for r in out.collect() if r["text"]) == sorted(
        [("0", "write [EMAIL] or [IP] now"), ("2", "nothing"), ("3", "[PHONE]"), ("3", "[EMAIL]"), ("None", "é [IP]"), ("None", "[EMAIL] é")])


def test_cards_side_by_side_are_added(documents):
    """The strict pattern reads two numbers with one space between them as one that is too long."""
    def card(i):
        body = f"4{i * 7919 % 10**14:014d}"
        return next(body + d for d in "0123456789" if luhn(body + d))

    single = [f"{'card' if i % 3 else 'the number'} {card(i)} is noted" for i in range(200)]
    wrong = [f"{'card' if i % 3 else 'the number'} {card(i)[:-1]}{(int(card(i)[-1]) + 3) % 10} is noted" for i in range(200)]
    pairs = [f"cards {card(1000 + i)} {card(2000 + i)} on file" for i in range(20)]
    got = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(documents(single + wrong + pairs)).collect()}
    assert all([tuple(s) for s in got[400 + i]] == [("card", 6, 22, False), ("card", 23, 39, False)] for i in range(20))
    assert not any(got[200 + i] for i in range(200))


def test_small_tables_are_searched_like_large_ones(documents):
    """Two texts settle nothing that trees could learn from."""
    df = documents(["noted 4465758382889437 4465758382889437 here", "noted 4465758382889438 4465758382889438 here"])
    got = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in personal_data.find_personal_data(df).collect()}
    assert got == {0: [("card", 6, 22, False), ("card", 23, 39, False)], 1: []}


def test_forms_that_strict_patterns_miss(documents):
    found = {"Telefon 030 12345678 bis": "030 12345678", "mobil 0171 2345678": "0171 2345678", "to anna.berg [at] example.org now": "anna.berg [at] example.org",
             "write to jonas at example dot com": "jonas at example dot com", "from 10[.]0[.]0[.]12 on": "10[.]0[.]0[.]12", "host 2001:db8::7 is": "2001:db8::7",
             "card 4111.1111.1111.1111 ok": "4111.1111.1111.1111"}
    plain = ["look at example.org for more", "on 2024-05-17 and 17.05.2024", "at 12:30:45 they left", "a total of 12 345 678 people", "card 4111.1111.1111.1112 no"]
    rows = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(documents([*found, *plain])).collect()}
    got = [[text[s["start"]:s["end"]] for s in rows[i]] for i, text in enumerate([*found, *plain])]
    assert got == [[v] for v in found.values()] + [[] for _ in plain]


def test_candidates_meet_the_spans_that_plain_loops_find(spark):
    rng = random.Random(4)
    spans = [[(i % 3, rng.choice(KINDS), s, s + rng.randint(1, 9)) for i, s in enumerate(rng.choices(range(60), k=80))] for _ in range(2)]
    wide, base = (spark.createDataFrame(sorted(set(x)), "id int, kind string, start int, end int").withColumn("text", F.lit(1)) for x in spans)
    for r in personal_data._met(wide, base).collect():
        met = {k for i, k, s, e in spans[1] if i == r["id"] and s < r["end"] and r["start"] < e}
        assert (r["hit"], r["same"]) == (bool(met), r["kind"] in met)


def test_no_documents(documents):
    df = documents([])
    found = personal_data.find_personal_data(df)
    assert found.count() == 0 and personal_data.redact(df, found).count() == 0


def test_all_settled_candidates_teach(documents, monkeypatch):
    """Made-up numbers with wrong check digits: the strict rules settle each as no card."""
    written, staged = {}, personal_data.staged
    monkeypatch.setattr(personal_data, "staged", lambda df, name: written.setdefault(name, staged(df, name)))
    wrong = [f"the number {n} is noted" for n in range(4 * 10 ** 15, 4 * 10 ** 15 + 4000) if not luhn(str(n))]
    personal_data.find_personal_data(documents(wrong))
    assert written["judged"].where("kind = 'card' AND label = 0").count() == len(wrong)
    assert written["taught"].where("kind = 'card' AND label = 0 AND NOT made").agg(F.sum("n")).first()[0] == len(wrong)
