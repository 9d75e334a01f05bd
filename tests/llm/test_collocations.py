"""Collocations against counting every phrase of every text. All texts are made up."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm import collocations
from ledgerlens.llm.common import text_buffer

SCHEMA = "doc_id long, text string, lang string, phrase string, n long"


def brute_force(rows: list[tuple], min_count: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    totals: Counter = Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        found = counts.setdefault(lang, Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lowered):
            words = [w for w in re.split("[ \t]+", piece) if w]
            totals[lang] += len(words)
            for size in range(1, 6):
                found.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        ranked = []
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        for phrase, a in candidates.items():
            if any(a <= b and len(q) > len(phrase) and phrase in
                   [q[i:i + len(phrase)] for i in range(len(q))] for q, b in candidates.items()):
                continue
            score, cut = min((1000 * a * totals[lang] // (found[phrase[:k]] * found[phrase[k:]]), k)
                             for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), found[phrase[:cut]], found[phrase[cut:]]))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s)
                for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    names = [f"{a}{b}" for a in "kltm" for b in "aeiouéß漢"]

    def text(n):
        return "".join(rng.choice(names) + rng.choice([" "] * 12 + ["  ", "\t", ", ", ".\n", "?"]) for _ in range(n))

    shared = "New York City council, new york CITY hall and new york stock"
    texts = [(text(60) + shared + text(40), rng.choice(["aa", "bb", None])) for _ in range(60)]
    odd = [(None, "aa"), ("", "bb"), (" .,\n\t", None), ("lone", "cc"), ("ka " * 9000, "aa"), (text(20_000), "bb")]
    return [(i, t, lang, "clash", 7) for i, (t, lang) in enumerate([*texts, *texts[:9], *odd])]


def test_matches_brute_force(spark, rows):
    got = collocations.mine_collocations(spark.createDataFrame(rows, SCHEMA), min_count=12, top=40)
    assert sorted(tuple(r) for r in got.collect()) == brute_force(rows, 12, 40)


@pytest.mark.parametrize(("every", "longest"), [(32, 4096), (1, 4096), (3, 7), (1 << 40, 5), (2, 1)])
def test_chunks_hold_each_phrase_once(rows, every, longest):
    """Wherever the chunks are cut, phrases come out as often as in the whole texts."""
    for _, text, *_ in rows:
        data, offsets = text_buffer(pa.array([text, "next text", text]))
        chunk, own, row = collocations.cut_chunks(data, offsets, every=every, longest=longest)
        assert set(row) <= {0, 1, 2}
        pieces = [p.split() for t in (text, "next text", text) for p in re.split(
            r"[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))]
        for size in range(1, 6) if len(chunk) else ():
            data, offsets = text_buffer(chunk)
            _, _, start, stop, n = collocations.chunk_phrases(
                data, offsets, own, np.ones(len(own), np.int64), np.zeros(len(own), np.uint64), size)
            got = {bytes(data[a:b]).decode(): c for a, b, c in zip(start, stop, n)}
            assert got == Counter(" ".join(p[i:i + size]) for p in pieces for i in range(len(p) - size + 1))


def test_full_table_changes_nothing(spark, rows):
    """A bit table that is far too small passes rare phrases too, which are then counted as rare."""
    docs = spark.createDataFrame(rows, SCHEMA)
    found = [sorted(collocations.score_phrases(*collocations.frequent_phrases(docs, 12, table_bits=bits)).collect())
             for bits in (7, 25)]
    assert found[0] == found[1]


def test_copies_share_chunks(spark, rows):
    once = collocations.chunk_dictionary(spark.createDataFrame(rows[:20], SCHEMA))
    thrice = collocations.chunk_dictionary(spark.createDataFrame(rows[:20] * 3, SCHEMA))
    counted = {(r.lang, r.chunk): 3 * r.copies for r in once.collect()}
    assert {(r.lang, r.chunk): r.copies for r in thrice.collect()} == counted


def test_empty_table(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_shares_hold_each_phrase_once(rows):
    """Shares of the phrases are disjoint and together give all of them."""
    chunk, own, _ = collocations.cut_chunks(*text_buffer(pa.array([r[1] for r in rows])))
    data, offsets = text_buffer(chunk)

    def phrases(share: tuple[int, int]) -> list[tuple[bytes, int]]:
        _, _, start, stop, n = collocations.chunk_phrases(
            data, offsets, own, np.ones(len(own), np.int64), np.zeros(len(own), np.uint64), 2, share=share)
        return [(bytes(data[a:b]), c) for a, b, c in zip(start, stop, n)]

    shares = [phrases((i, 3)) for i in range(3)]
    assert all(shares)
    assert sorted(sum(shares, [])) == sorted(phrases((0, 1)))
