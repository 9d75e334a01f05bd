"""Edited copies of benchmark items are found wherever their words were replaced.

All texts here are made up for the tests.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm.common import text_buffer
from ledgerlens.llm.decontamination import Benchmark, best_stretch, split_terms


def found(item: str, texts: list[str]) -> dict[int, int]:
    hits = Benchmark([1], [item]).hits(*split_terms(*text_buffer(pa.array(texts, pa.string()))))
    return {row: n for row, _, _, _, n in hits}


@pytest.mark.parametrize("size", range(4, 11))
def test_short_items_may_have_one_replaced_word(size):
    item = [f"word{i}" for i in range(size)]
    texts = [" ".join(["before", *("new" if i == place else w for i, w in enumerate(item)), "after"])
             for place in range(size + 1)]
    expected = {place: size - 1 for place in range(size) if size > 4} | {size: size}
    assert found(" ".join(item), [*texts, " ".join(item[1:]) if size == 4 else "", None]) == expected


def test_scripts_without_spaces():
    item = "機械学習の基礎を説明してください"  # made up: "explain the basics of machine learning"
    texts = [f"前置き{item}。以上", item.replace("基", "応"), "全く別の文章がここにあります", f"x{item[:3]}", "a機b"]
    assert found(item, texts) == {0: len(item), 1: len(item) - 1}
    data, offsets = text_buffer(pa.array(["ab機械c", "械", "c d"]))
    hashes, rows = split_terms(data, offsets)
    assert rows.tolist() == [0, 4, 5, 7]
    assert hashes[2] == hashes[4] and hashes[3] == hashes[5] and len(set(hashes.tolist())) == 5


@pytest.mark.parametrize("size", range(15, 21))
def test_copies_with_replaced_words_are_found(size):
    item = [f"word{i}" for i in range(size)]
    edits = [places for n in (1, 2, 3) for places in combinations(range(size), n)]
    texts = [" ".join(["before", *("new" if i in places else w for i, w in enumerate(item)), "after"])
             for places in edits]
    hits = Benchmark([1], [" ".join(item)]).hits(*split_terms(*text_buffer(pa.array(texts))))
    assert {row: n for row, _, _, _, n in hits} == {row: size - len(places) for row, places in enumerate(edits)}


def test_best_stretch_matches_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(300):
        equal = rng.random(rng.integers(0, 30)) < 0.7
        begin, end = best_stretch(equal)
        most = max((int(equal[a:b].sum()) for a in range(len(equal)) for b in range(a + 1, len(equal) + 1)
                    if 5 * equal[a:b].sum() >= 4 * (b - a)), default=0)
        assert equal[begin:end].sum() == most
        assert 5 * equal[begin:end].sum() >= 4 * (end - begin)
