"""Shared lines against a plain search through all documents. All texts are made up."""

import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest

from ledgerlens.llm import line_dedup

SCHEMA = "doc_id long, text string, keep string, line long"


def key(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


def brute_force(rows: list[tuple], min_chars: int, min_documents: int) -> list[tuple]:
    holders = defaultdict(set)
    for doc, text, *_ in rows:
        for line in (text or "").split("\n"):
            if doc is not None and text is not None and len(key(line)) >= min_chars:
                holders[key(line)].add(doc)
    out = []
    for doc, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if doc is None or len(holders[key(line)]) < min_documents
                or max(holders[key(line)]) == doc]
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    lines = ["Überall dasselbe: alle Rechte vorbehalten, 漢字 " + str(i) for i in range(30)]
    lines += ["short", "", "x" * 39, "é" * 39, "é" * 40]
    notice = "This notice stands in every single document of the site."
    texts = ["\n".join([notice, *rng.choices(lines, k=rng.randint(0, 12)), *[f" {notice.upper()}\t"] * rng.randint(0, 2)])
             for _ in range(300)]
    odd = [None, "", "\n", "\n\n" + notice, notice + "\n", "\r\n".join(lines), "\n".join(lines * 500), " \x0b " * 60]
    numbered = [(i * 7 - 50, t, "clash", 1) for i, t in enumerate(odd + texts)]
    return [*numbered, numbered[20], numbered[20], (None, notice, None, None)]


@pytest.mark.parametrize("limit", [1 << 23, 0])
def test_matches_brute_force(spark, rows, monkeypatch, limit):
    """With bitmaps broadcast and with bitmaps joined by a shuffle."""
    monkeypatch.setattr(line_dedup, "BROADCAST_BYTES", limit)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = line_dedup.apply_bitmaps(docs, line_dedup.line_bitmaps(docs))
    assert sorted((tuple(r) for r in got.collect()), key=str) == brute_force(rows, 40, 5)


@pytest.mark.parametrize("size", [1, 3, 10_000])
def test_stream_in_ranges(size):
    """However the sorted rows are cut into ranges and batches, the same lines go."""
    rng = random.Random(size)
    triples = sorted({(rng.choice([1, 1, 1, 2, 3, 4]), rng.randint(0, 30), rng.randint(0, 3)) for _ in range(200)},
                     key=lambda r: (r[0], -r[1], r[2]))
    docs = defaultdict(set)
    for line, doc, _ in triples:
        docs[line].add(doc)
    expected = {r for r in triples if len(docs[r[0]]) >= 5 and r[1] < max(docs[r[0]])}
    cuts = sorted({0, len(triples), *(i for i in range(1, len(triples)) if rng.random() < 0.1
                                      and triples[i][:2] != triples[i - 1][:2])})
    found = []
    for a, b in zip(cuts, cuts[1:]):
        batches = [line_dedup._rows(*zip(*triples[i:min(i + size, b)])) for i in range(a, b, size)]
        found += pa.Table.from_batches(list(line_dedup.first_occurrences(iter(batches), 5))).to_pylist()
    undecided = [r for r in found if r["open"]]
    total, keeper = defaultdict(int), defaultdict(int)
    for r in undecided:
        total[r["line"]] += r["docs"]
        keeper[r["line"]] = max(keeper[r["line"]], r["doc_id"])
    gone = [r for r in found if not r["open"] or total[r["line"]] >= 5 and r["doc_id"] < keeper[r["line"]]]
    assert {(r["line"], r["doc_id"], r["place"]) for r in gone} == expected


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert line_dedup.apply_bitmaps(docs, line_dedup.line_bitmaps(docs)).collect() == []
