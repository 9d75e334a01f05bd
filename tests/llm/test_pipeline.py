"""The whole corpus pipeline on a small made-up corpus: what is planted goes, clean texts stay."""

import random

import numpy as np

import corpus_pipeline
from ledgerlens.llm import packing


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8))) for _ in range(n))


def test_planted_cases_go_and_clean_texts_stay(spark, tmp_path):
    notice, passage, item = prose(1, 12), prose(2, 60), prose(3, 20)
    texts = {i: f"{prose(100 + i, 60)}\n{notice}\n{prose(200 + i, 60)}" for i in range(30)}
    texts |= {40: prose(40, 150), 41: prose(40, 150), 42: prose(42, 100) + "\n" + item, 43: "too short",
              44: "again and " * 80, 45: None, 46: f"{prose(46, 50)}\n{passage}", 47: f"{passage}\n{prose(47, 50)}"}
    rows = [(i, text, "en", "site", len(text or "")) for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "start").collect()
    decoder = packing.load_encoder(packing.vocabulary_file())
    ids: dict[int, list[int]] = {}
    for piece in pieces:
        ids.setdefault(piece.doc_id, []).extend(np.frombuffer(piece.tokens, "<u4").tolist())
    kept = {i: decoder.decode(tokens[:-1]) for i, tokens in ids.items()}
    assert set(kept) - {40, 41} == {*range(30), 46, 47} and len({40, 41} & set(kept)) == 1
    assert all(kept[i] == texts[i].replace(f"{notice}\n", "") for i in range(30))
    assert passage in kept[46] and passage not in kept[47] and prose(47, 50) in kept[47]
