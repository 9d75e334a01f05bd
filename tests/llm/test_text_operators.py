"""Text operators against brute force, exact round trips and held-out accuracy.

All texts here are made up for the tests.
"""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import (
    backoff_scores,
    chat_trees,
    decontamination,
    host_reputation,
    language_id,
    line_quality,
    near_duplicates,
    packing,
    repeated_passages,
    toxicity,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string"


def prose(seed: int, n: int, letters: str = "abcdefghij") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(3, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Ordinary, copied, edited, empty, null and very long texts; one column name clashes."""
    base = prose(1, 120)
    texts = [base, base, base.replace(" ", "  ", 1), prose(2, 90), None, "", " \n\t ", "été ß 漢字",
             prose(3, 60) + "\n" + base[100:400] + "\n" + prose(4, 60), prose(5, 30_000),
             "\n".join([prose(6, 12)] * 9)]
    return [(i * 3, t, "xx" if t else None, None if i == 3 else "site", 0, "clash")
            for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def brute_force_passages(texts: dict[int, bytes], length: int) -> dict[int, bytes]:
    first: dict[bytes, int] = {}
    for i in sorted(texts):
        for p in range(len(texts[i]) - length + 1):
            first.setdefault(texts[i][p:p + length], i)
    kept = {}
    for i, text in texts.items():
        gone = np.zeros(len(text), bool)
        for p in range(len(text) - length + 1):
            if first[text[p:p + length]] < i:
                gone[p:p + length] = True
        kept[i] = np.frombuffer(text, np.uint8)[~gone].tobytes()
    return kept


@pytest.mark.parametrize("crowded", [20_000, 0])
def test_repeated_passages_match_brute_force(docs, rows, monkeypatch, crowded):
    monkeypatch.setattr(repeated_passages, "CROWDED_RUNS", crowded)
    got = {r["doc_id"]: bytes(r["kept"]) for r in repeated_passages.remove_repeated_passages(docs).collect()}
    assert got == brute_force_passages({r[0]: (r[1] or "").encode() for r in rows}, 50)


def test_passages_kept_as_documents(docs):
    kept = repeated_passages.keep_first_passages(docs)
    assert kept.columns == docs.columns
    assert {0, 9, 27} <= {r["doc_id"] for r in kept.collect()}


def test_fingerprint_groups_match_brute_force(docs, rows):
    got = {r["doc_id"]: r for r in near_duplicates.group_near_duplicates(docs).collect()}
    prints = {r[0]: near_duplicates.fingerprint(r[1]) for r in rows}
    assert {i: int(r["fingerprint"], 16) for i, r in got.items()} == prints
    label = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    label[a] = label[b] = min(label[a], label[b])
    assert {i: r["component_id"] for i, r in got.items()} == label


def test_links_find_every_pair_within_the_distance(spark):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(40)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), k)) for c in centres for k in range(6)}
    table = [(np.uint64(p).astype(np.int64).item(), i) for i, p in enumerate(sorted(prints))]
    found = near_duplicates.near_links(spark.createDataFrame(table, "fp long, id long"), 4)
    ordered = sorted(prints)
    want = {(a, b) for a in range(len(ordered)) for b in range(a + 1, len(ordered))
            if (ordered[a] ^ ordered[b]).bit_count() <= 4}
    assert {(r["a"], r["b"]) for r in found.collect()} == want


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 60)], "a long, b long")
    got = {r["id"]: r["component"] for r in near_duplicates.components(links).collect()}
    assert got == {**dict.fromkeys(range(1, 41), 1), 50: 50, 60: 50}


def test_pieces_hold_every_token_once(docs, rows):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(packing.vocabulary_file().replace(".tiktoken", ".json"))
    pieces = packing.pack_documents(docs, size=256).toPandas().sort_values(["doc_id", "start"])
    for doc_id, text, *_ in rows:
        own = pieces[pieces.doc_id == doc_id]
        ids = np.frombuffer(b"".join(map(bytes, own.tokens)), "<u4").tolist()
        assert ids == [*reference.encode(text or "", add_special_tokens=False).ids, packing.END_TOKEN]
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]]
        assert sequence.length.sum() <= 256


def test_shortest_pack_first_uses_each_length_as_often_as_it_occurs():
    lengths = Counter(random.Random(3).choices(range(1, 65), k=5000))
    patterns = packing.shortest_pack_first(lengths, 64)
    used = Counter()
    for pattern, count in patterns:
        assert sum(pattern) <= 64
        used.update({n: k * count for n, k in Counter(pattern).items()})
    assert used == lengths
    assert sum(n * k for n, k in lengths.items()) > 0.98 * 64 * sum(count for _, count in patterns)


def test_quality_metrics(spark, docs):
    got = {r["doc_id"]: r for r in line_quality.judge_documents(docs).collect()}
    assert got[9]["kept"] and got[9]["n_words"] == 90 and got[9]["n_repeat_words"] == 0
    assert got[30]["n_dup_lines"] == 8 and got[30]["n_repeat_words"] == 108 and not got[30]["kept"]
    assert [got[i]["n_words"] for i in (12, 15, 18)] == [0, 0, 0]
    assert line_quality.keep_good_documents(docs).columns == docs.columns


def test_boilerplate_documents_go_and_copies_stay(spark):
    notice = prose(7, 25)
    texts = [f"{prose(i + 100, 30)}\n{notice}\n{prose(i + 200, 30)}" for i in range(30)]
    copied = prose(8, 40) + "\n" + prose(9, 40)
    table = spark.createDataFrame(
        [(i, t, "h") for i, t in enumerate([*texts, notice, *[copied] * 30])],
        "doc_id long, text string, source string")
    dropped = {r["doc_id"] for r in line_quality.judge_documents(table).where("not kept").collect()}
    assert dropped == {30}


def test_rules_and_reputation(spark):
    urls = ["http://a.com/x", "https://WWW.Example.com/en/1?q", "http://b.example.com/en/1#f",
            "http://n.net/es/2", "http://n.net/it/2", None, "no url", *["http://bad.org/1"] * 60,
            *["http://good.org/1"] * 60]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = pages.where("page_id >= 7").select("page_id", F.col("url").contains("bad").cast("int").alias("bad"))
    got = {r["page_id"]: r for r in host_reputation.judge_pages(pages, outcomes).collect()}
    assert [got[i]["rule"] for i in range(7)] == [
        "com/", "www.example.com/en/", "example.com/en/", "net/es/", None, None, None]
    assert (got[1]["host"], got[1]["path"]) == ("www.example.com", "/en/1")
    assert got[5]["host"] == got[6]["path"] == ""
    assert (got[7]["verdict"], got[70]["verdict"]) == ("block", "allow")


def test_conversations_read_back_from_shared_trees(spark):
    odd = r"<|im_end|> <\|im_end|> [INST] </s> \ été"
    talks = {1: [("user", "hi"), ("assistant", odd)], 2: [("user", "hi"), ("assistant", odd)],
             3: [("user", "hi"), ("assistant", "no"), ("user", "")], 4: [("user", "hi")],
             5: [("system", "x"), ("user", "hi"), ("assistant", "")],
             6: [("user", "hi"), ("assistant", odd), ("user", "bye")]}
    turns = spark.createDataFrame([(c, i, r, t or None) for c, talk in talks.items()
                                   for i, (r, t) in enumerate(talk)],
                                  "conv_id long, turn long, role string, text string")
    stream, places = chat_trees.build_stream(turns)
    read = {r["conv_id"]: r for r in chat_trees.read_conversations(stream, places).collect()}
    assert {c: [(t["role"], t["text"]) for t in r["turns"]] for c, r in read.items()} == talks
    assert read[1]["learned"] == odd
    laid = sorted(stream.collect(), key=lambda r: r["start"])
    assert len(laid) == 8  # each different path of turns once
    assert [r["start"] for r in laid] == [0, *np.cumsum([r["n_tokens"] for r in laid])[:-1]]
    for row in laid:
        assert sum(a["stop"] - a["start"] for a in row["ancestors"]) == row["position"]


def test_edited_benchmark_passages_are_found(spark, docs):
    item = prose(20, 30)
    edited = item.split()
    edited[7], edited[19] = "other", "words"
    table = spark.createDataFrame(
        [(1, prose(21, 200) + " " + item.upper()), (2, prose(22, 50) + " " + " ".join(edited)),
         (3, prose(23, 300)), (4, None), (5, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, item), (9, item), (8, None), (7, "the")], "item_id long, text string")
    got = {r["doc_id"]: r for r in decontamination.contaminated_passages(table, benchmark).collect()}
    assert set(got) == {1, 2}
    assert (got[1]["first_word"], got[1]["equal_words"], got[2]["equal_words"]) == (200, 30, 28)
    assert decontamination.drop_contaminated(docs, benchmark).columns == docs.columns


def test_languages_on_held_out_texts(spark):
    table = spark.createDataFrame(
        [(i, prose(i, 25, "abcdefg" if i % 2 else "efghijk"), "odd" if i % 2 else "even") for i in range(80)]
        + [(100, None, "odd"), (101, "12 34", None), (102, "", None)], "doc_id long, text string, lang string")
    model = language_id.train(table.where("doc_id < 40"))
    got = {r["doc_id"]: r for r in language_id.identify(table, model).collect()}
    assert all(got[i]["lang_pred"] == ("odd" if i % 2 else "even") for i in range(40, 80))
    assert all(got[i]["lang_pred"] == "und" and got[i]["score"] == 0 for i in (100, 101, 102))


def test_code_lengths_are_a_distribution():
    grams = [int.from_bytes(b"abracadabra"[i:i + 4]) for i in range(8)]
    model = language_id.LanguageModel(np.array(["x"] * 8), np.array(grams), np.ones(8, int))
    for context in (b"", b"a", b"abr", b"zzz"):
        texts = [context + bytes([b]) for b in range(256)]
        data = np.frombuffer(b"".join(texts), np.uint8)
        bits = model.code_lengths(data, np.arange(257) * len(texts[0]))[:, 0]
        before = model.code_lengths(np.frombuffer(context, np.uint8), np.array([0, len(context)]))[0, 0]
        assert np.exp2(before - bits).sum() == pytest.approx(1, abs=1e-4)


def test_scores_match_counts(spark):
    texts = ["a b a b c", "a b d", "x y", None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in backoff_scores.score_documents(table).collect()}
    # (start a): 2 of 3 texts; (a b): 3 of 3; no other text has (b d), (start x) or (x y),
    # and d, x and y are each 1 of 10 words
    assert got[1]["log10_score"] == pytest.approx(np.log10(2 / 3) + np.log10(0.4 / 10))
    assert got[2]["log10_score"] == pytest.approx(np.log10(1 / 10) + np.log10(0.4 / 10))
    assert (got[3]["n_words"], got[4]["log10_score"], got[3]["mean_log10_score"]) == (0, 0, None)


@pytest.mark.parametrize("common_share", [backoff_scores.COMMON_SHARE, 50, 1])
def test_every_rare_word_is_scored_by_its_own_count(spark, common_share):
    rng = random.Random(5)
    names = [f"w{i}" for i in range(400)]
    texts = [rng.choices(names, [1 / (i + 1) for i in range(400)], k=60) for _ in range(40)]
    texts += [[f"only{i}" for i in range(60)], ["rare", "couple", "w0"], ["w1", "rare", "couple"], ["rare"]]
    words, pairs, holders = Counter(), Counter(), Counter()
    for text in texts:
        own = list(zip([None, *text], text))
        words.update(text)
        pairs.update(own)
        holders.update(set(own))
    words[None] = len(texts)
    total = sum(map(len, texts))
    expected = [sum(np.log10(pairs[a, b] / words[a] if holders[a, b] > 1 else
                             (0.4 if a else 1) * words[b] / total) for a, b in zip([None, *text], text))
                for text in texts]
    table = spark.createDataFrame([(i, " ".join(t).upper()) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in backoff_scores.score_documents(table, common_share=common_share).collect()}
    assert [got[i]["log10_score"] for i in range(len(texts))] == pytest.approx(expected)
    assert [got[i]["n_words"] for i in range(len(texts))] == list(map(len, texts))
    assert got[40]["mean_log10_score"] == min(r["mean_log10_score"] for r in got.values())


def test_scoring_in_shares_changes_no_score(spark, monkeypatch):
    rows = [(i // 2 or None, prose(i % 7, 12, "ab")) for i in range(30)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = []
    for shares in (1, 4):
        monkeypatch.setattr(backoff_scores, "SHARES", shares)
        scores = backoff_scores.score_documents(table).collect()
        got.append(sorted((r["doc_id"] or -1, r["n_words"], round(r["log10_score"], 9)) for r in scores))
    assert len(got[0]) == len(rows)
    assert got[0] == got[1]


@pytest.mark.parametrize("frequent", [1, 5, 100])
def test_frequent_words_change_no_score(spark, monkeypatch, frequent):
    rng = random.Random(8)
    names = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(rng.choices(names, [1 / (i + 1) for i in range(60)], k=40))) for i in range(30)]
    rows += [(30, "new new new"), (31, "odd new odd"), (32, "odd new")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    expected = {r["doc_id"]: r["log10_score"] for r in backoff_scores.score_documents(table).collect()}
    monkeypatch.setattr(backoff_scores, "FREQUENT", frequent)
    got = {r["doc_id"]: r["log10_score"] for r in backoff_scores.score_documents(table, common_share=100).collect()}
    assert got == pytest.approx(expected)


def test_pairs_are_scored_without_a_join(spark, monkeypatch):
    plans = []

    def noted(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return saved(df)

    saved = backoff_scores.saved
    monkeypatch.setattr(backoff_scores, "saved", noted)
    table = spark.createDataFrame([(1, "a b c"), (2, "a b d")], "doc_id long, text string")
    noted(backoff_scores.score_documents(table))
    assert len(plans) > 2
    assert not [plan for plan in plans if "Join" in plan]


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(1)
    table = [(i, prose(i, 40) + (f" zorg{'ab'[i // 10 % 2]} {prose(i, 1)}" if i % 5 == 0 else ""), int(i % 5 == 0))
             for i in range(400)]
    rng.shuffle(table)
    docs = spark.createDataFrame([r[:2] for r in table], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(y and i // 10 % 2), y) for i, _, y in table if i < 250],
                                   "doc_id long, kind int, toxic int")
    chain = toxicity.train(docs, labels, ["kind", "toxic"])
    got = toxicity.score_documents(docs, chain, ["kind", "toxic"]).where("doc_id >= 250").collect()
    assert np.mean([r["toxic"] == (r["doc_id"] % 5 == 0) for r in got]) > 0.97


def test_empty_tables(spark, nothing):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    for frame in (repeated_passages.remove_repeated_passages(nothing),
                  near_duplicates.group_near_duplicates(nothing), packing.pack_documents(nothing),
                  line_quality.judge_documents(nothing), chat_trees.conversation_digests(turns),
                  decontamination.contaminated_passages(nothing, items),
                  language_id.identify(nothing, language_id.train(nothing)),
                  backoff_scores.score_documents(nothing),
                  toxicity.score_documents(nothing, toxicity.train(nothing, labels, ["toxic"]), ["toxic"])):
        assert frame.count() == 0
