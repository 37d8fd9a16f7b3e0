"""Licenses named or quoted in texts, found by ordered signature rules.

Texts are read as lower-case words. The words of a text decide which rules may
match at all; only their regular expressions run. Rules have a rank: the tag of
an identifier counts more than a license's own text, that more than a grant,
then a name alone, then an unnamed notice. A detection that lies inside one of a
better rank, or inside a longer one of its own rank, is part of it and dropped.
Phrases that must always be reported are exempt.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import DataFrame

from riskweave.llm import license_rules
from riskweave.llm.common import map_rows
from riskweave.llm.overlap import TO_WORDS

#: Kinds of rules, best rank first, and how sure each makes that the text is under a license.
CERTAINTY = {"tag": 1.0, "text": 0.95, "grant": 0.9, "name": 0.6, "notice": 0.3}
KINDS = tuple(CERTAINTY)

_TAG = "(?:spdx )?license(?: identifier)? "
_GRANT = (r"(?:licensed|released|distributed|redistributed|published|available|provided|covered|offered|shared)"
          r"(?: [^ ]+){0,3}? (?:under|by) (?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?")


@dataclass(frozen=True)
class Rule:
    """Texts that hold one of ``keywords`` as a word have ``label`` where ``pattern`` matches whole words."""
    label: str
    kind: str
    keywords: tuple[str, ...]
    pattern: str
    always: bool = False


def _version(found: re.Match) -> str:
    major, minor = found.group(1).split(".")
    return f"(?: version| ver)? ?v? ?{major}" + ("(?: 0)?(?! [0-9](?![^ ]))" if minor == "0" else f" {minor}")


def _listed(table: str) -> Iterator[tuple[str, tuple[str, ...], str]]:
    for line in table.strip().splitlines():
        label, keywords, pattern = line.split(" | ", 2)
        pattern = re.sub(r"<([0-9]+\.[0-9]+)>", _version, pattern)
        yield label, tuple(keywords.split()), re.sub(r"\blicense", "licen[cs]e", pattern)


def phrase_rules(phrases: Mapping[str, str]) -> list[Rule]:
    """Rules that report every place of a phrase, also inside other detections."""
    return [Rule(label, "name", (max(phrase.split(), key=len),), re.escape(phrase), always=True)
            for label, phrase in phrases.items()]


def standard_rules() -> list[Rule]:
    """All rules of this package, in order of rank."""
    names = list(_listed(license_rules.NAMES))
    rules = phrase_rules(license_rules.PHRASES)
    rules += [Rule(label, "tag", keywords, f"{_TAG}(?:{pattern})") for label, keywords, pattern in names]
    rules += [Rule(label, "text", keywords, pattern) for label, keywords, pattern in _listed(license_rules.TEXTS)]
    rules += [Rule(label, "grant", keywords, f"{_GRANT}(?:{pattern})") for label, keywords, pattern in names]
    rules += [Rule(label, "name", keywords, pattern) for label, keywords, pattern in names]
    return rules + [Rule(label, "notice", keywords, pattern) for label, keywords, pattern in _listed(license_rules.NOTICES)]


@cache
def _compiled(pattern: str) -> re.Pattern[bytes]:
    return re.compile(rf"(?<![^ ])(?:{pattern})(?![^ ])".encode())


@cache
def _by_keyword(rules: tuple[Rule, ...]) -> dict[bytes, list[int]]:
    """The rules that each keyword opens, by their places in the list."""
    gates: dict[bytes, list[int]] = {}
    for i, rule in enumerate(rules):
        for word in rule.keywords:
            gates.setdefault(word.encode(), []).append(i)
    return gates


def outermost(first: np.ndarray, last: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Which intervals [first, last) lie in no interval of a better rank and in no larger one of their own.

    Of equal intervals with equal rank, the first listed stays. Each rank is
    one sorted pass, so the work grows with n log n however many detections overlap.
    """
    stays = np.ones(len(first), bool)
    for r in np.unique(rank):
        better = np.flatnonzero(stays & (rank < r))
        own = np.flatnonzero(rank == r)
        if len(better):
            order = better[np.argsort(first[better], kind="stable")]
            reach = np.maximum.accumulate(last[order])
            before = np.searchsorted(first[order], first[own], side="right")
            inside = (before > 0) & (reach[before - 1] >= last[own])
            stays[own[inside]] = False
            own = own[~inside]
        order = own[np.lexsort((own, -last[own], first[own]))]  # whatever holds an interval comes before it
        if len(order) > 1:
            reach = np.maximum.accumulate(last[order])
            stays[order[1:][reach[:-1] >= last[order[1:]]]] = False
    return stays


def detect(text: bytes | None, rules: tuple[Rule, ...]) -> tuple[int, list[dict]]:
    """Words of the text, and its detections by word position."""
    words = (text or b"").translate(TO_WORDS).split()
    gates = _by_keyword(rules)
    opened = sorted({i for word in gates.keys() & set(words) for i in gates[word]})
    if not opened:
        return len(words), []
    line = b" ".join(words)
    found = [(i, *hit.span()) for i in opened for hit in _compiled(rules[i].pattern).finditer(line)]
    if not found:
        return len(words), []
    rule, start, end = np.array(found, np.int64).T
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    first, last = np.searchsorted(spaces, start), np.searchsorted(spaces, end) + 1
    always = np.array([r.always for r in rules])[rule]
    rank = np.array([KINDS.index(r.kind) for r in rules])[rule]
    stays = always.copy()
    stays[~always] = outermost(first[~always], last[~always], rank[~always])
    order = np.lexsort((rule, last, first))
    return len(words), [
        {"label": rules[rule[k]].label, "kind": rules[rule[k]].kind, "first": int(first[k]), "last": int(last[k]),
         "always": rules[rule[k]].always} for k in order[stays[order]].tolist()]


def find_licenses(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  rules: Sequence[Rule] | None = None) -> DataFrame:
    """Licenses in every text, by ``rules`` (those of :func:`standard_rules` unless given).

    Words are runs of ASCII letters and digits and of characters beyond ASCII;
    A-Z count as a-z. Returns per row: the id, ``n_words``, ``found`` (label,
    kind, word positions ``first`` to before ``last``, and whether the rule
    always reports; by position) and ``score``, the certainty of the best kind
    found, from 0 to 1. A null text has no words. Rows that share an id, or have
    none, each keep a row; other columns are ignored.
    """
    rules = tuple(standard_rules() if rules is None else rules)

    def row(text: bytes | None) -> tuple:
        n_words, found = detect(text, rules)
        return n_words, found, max((CERTAINTY[f["kind"]] for f in found), default=0.0)

    return map_rows(df, [text_col], row, "n_words long, found array<struct<label:string,kind:string,first:long,"
                    "last:long,always:boolean>>, score double", keep=[id_col])
