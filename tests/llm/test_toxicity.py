"""Kinds of toxicity found in documents whose labels name none. All words are made up."""

import random

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm import toxicity

NASTY = {"blug": ["zorga", "zorgb", "zorgc"], "frip": ["quixa", "quixb", "quixc"]}


def test_documents_with_like_words_form_a_kind(spark):
    rng = random.Random(2)
    plain = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    rows = []
    for i in range(400):
        kind = [None, None, None, "blug", "frip"][i % 5]
        words = rng.choices(plain, k=30) + (rng.sample(NASTY[kind], 2) if kind else [])
        rng.shuffle(words)
        rows.append((i, " ".join(words), kind, "clash"))
    rows += [(1000, None, None, None), (1001, "", None, None), (1002, "zorga " * 50_000, "blug", None), rows[3], rows[3]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind string, terms string")
    labels = docs.where("doc_id < 250").select("doc_id", F.col("kind").isNotNull().cast("int").alias("toxic"))
    chain = toxicity.train(docs, labels, ["toxic"], kinds=2)
    got = {r.doc_id: r for r in toxicity.score_documents(docs, chain, ["kind_1", "kind_2", "toxic"]).collect()}
    assert len(got) == 403
    unseen = [r for r in rows if r[0] >= 250]
    assert np.mean([got[i].toxic == (kind is not None) for i, _, kind, _ in unseen]) > 0.97
    found = {kind: {got[i].p_kind_1 > got[i].p_kind_2 for i, _, k, _ in unseen if k == kind} for kind in NASTY}
    assert sorted(map(tuple, found.values())) == [(False,), (True,)]


def test_no_toxic_documents(spark):
    docs = spark.createDataFrame([(i, f"word{i} and") for i in range(9)], "doc_id long, text string")
    chain = toxicity.train(docs, docs.selectExpr("doc_id", "0 as toxic"), ["toxic"], kinds=2)
    got = toxicity.score_documents(docs, chain, ["kind_1", "kind_2", "toxic"]).collect()
    assert len(got) == 9 and not any(r.toxic for r in got)
