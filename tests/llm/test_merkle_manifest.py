"""Manifests against trees built in plain Python. All rows are made up."""

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import merkle_manifest as manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, place string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def plain_tree(level: list[str]) -> tuple[str, list[str]]:
    """Root, and for each leaf its siblings' digests joined from the bottom up."""
    place, proofs = list(range(len(level))), [""] * len(level)
    while len(level) > 1:
        for i, at in enumerate(place):
            first = at // 3 * 3
            proofs[i] += "".join(level[first:at] + level[at + 1:first + 3])
            place[i] = at // 3
        level = [digest("".join(level[i:i + 3])) for i in range(0, len(level), 3)]
    return level[0], proofs


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
               for s in sources]
    trees = [plain_tree([leaf(r) for r in own]) for own in members]
    root, tops = plain_tree([tree[0] for tree in trees])
    return sorted(((r[0], leaf(r), subroot, root, proof + top) for own, (subroot, proofs), top in
                   zip(members, trees, tops) for r, proof in zip(own, proofs)), key=str)


@pytest.fixture(scope="module")
def rows():
    sources = ["hot"] * 60 + [None, "a", "a", "é", "Z", "", "漢"] + ["b"] * 3 + ["c"] * 9 + ["d"] * 10
    made = [(i * 5 % 97, s, "en" if i % 3 else None, i if i % 4 else None, f"line {i}\nof text é" if i % 5 else None,
             "clash", "clash") for i, s in enumerate(sources)]
    long = (1000, "hot", "en", 3, "very long text\n" * 100_000, None, None)
    return [*made, long, made[3], made[3], (None, "a", None, None, "", None, None)]


@pytest.mark.parametrize("height", [1, 2, 8])
def test_matches_plain_trees(spark, rows, height):
    docs = spark.createDataFrame(rows, SCHEMA)
    got = manifest.check_documents(manifest.build_manifest(docs, height=height), docs).collect()
    assert all(r.verified and r.folded_root == r.root for r in got)
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.proof) for r in got), key=str) == plain_manifest(rows)


def test_changes_are_found(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    built = manifest.build_manifest(docs, height=2)
    changed = docs.where("doc_id is null or doc_id != 5").withColumn(
        "text", F.when(F.col("doc_id") % 2 == 0, F.translate("text", "\n", " ")).otherwise(F.col("text")))
    touched = {r[0] for r in rows if r[0] is not None and r[0] % 2 == 0 and "\n" in (r[4] or "")}
    got = manifest.check_documents(built, changed).collect()
    assert len(got) == len(rows)
    assert {r.doc_id for r in got if not r.verified} == touched | {5}
    assert [r.folded_root for r in got if r.doc_id == 5] == [None]


@pytest.mark.parametrize("levels", range(1, 9))
def test_layout_splits_at_half_height(levels):
    """Every place is used once, and each bottom subtree is stored in one piece."""
    places = manifest.addresses(levels)
    assert sorted(np.concatenate(places)) == list(range(manifest.subtree_size(levels)))
    top = levels // 2
    if top:
        below = np.concatenate([level.reshape(3 ** top, -1) for level in places[top:]], axis=1)
        assert (below.max(axis=1) - below.min(axis=1) + 1 == below.shape[1]).all()


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert manifest.check_documents(manifest.build_manifest(docs), docs).collect() == []
