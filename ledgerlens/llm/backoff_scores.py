"""Score documents by a word-pair language model of the whole corpus.

The chance of a word after another is how often the pair occurs, divided by how
often its first word does. A pair that no second document has backs off: the
word's overall share counts instead, times a constant (stupid backoff). A
document's own text alone never vouches for a pair.

Every different word counts for itself, however rare. Words are told apart by
64-bit hashes. Those above a fixed share of the corpus, whose number that share
bounds, have short codes, and every task knows their counts. Pairs of the most
frequent words are scored where the text is read. All other pairs travel once,
to a task that has every occurrence of the pair and of its rare word, so that it
can both count and score them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import IS_WORD, mixed, read_table, row_blocks, saved, term_hashes, text_buffer

# Words that make up at least one in so many of the corpus have codes, from 1 on, the most frequent first.
COMMON_SHARE = 1 << 21
CODE_BITS = 22
# Codes below this are frequent words. Any pair with another word makes up less than one in so many pairs.
FREQUENT = 1 << 10
# Stands before each text and is counted once per text with words.
START = 0
BACKOFF = 0.4
MIN_DOCUMENTS = 2
# Pairs are scored in so many shares, one after the other, and only one share is on disk at a time.
SHARES = 2
# About so many words' pairs are scored by one task.
TASK_WORDS = 1 << 21
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def _words(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, word hashes and words before each row, for blocks of rows. Hashes are negative."""
    data, offsets = text_buffer(batch["text"])
    for first, last in row_blocks(offsets):
        hashes, before = term_hashes(data[offsets[first]:offsets[last]],
                                     offsets[first:last + 1] - offsets[first], IS_WORD)
        yield first, (hashes | np.uint64(1 << 63)).view(np.int64), before


def _pairs(batch: pa.RecordBatch, common: tuple[np.ndarray, np.ndarray]
           ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """First word, second word and row of every word pair, for blocks of rows.

    ``common`` has the sorted hashes of the words with codes, and the codes.
    """
    known, codes = common
    for row, words, before in _words(batch):
        if len(words) == 0:
            continue
        if len(known):
            place = np.minimum(np.searchsorted(known, words), len(known) - 1)
            words = np.where(known[place] == words, codes[place], words)
        first = np.concatenate([[START], words[:-1]])
        sizes = np.diff(before)
        first[before[:-1][sizes > 0]] = START
        yield first, words, np.repeat(np.arange(row, row + len(sizes)), sizes)


def _are_frequent(first: np.ndarray, second: np.ndarray, frequent: int) -> np.ndarray:
    return (first >= 0) & (first < frequent) & (second >= 0) & (second < frequent)


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n): how often each word hash occurs, and ``START``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, hashes, before in _words(batch):
                words, n = np.unique(hashes, return_counts=True)
                texts = np.count_nonzero(np.diff(before))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(words, START)), pa.array(np.append(n, texts))], names=["word", "n"])

    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_frequent_pairs(docs: DataFrame, common: Broadcast, frequent: int) -> DataFrame:
    """(pair, n, documents) of pairs of frequent words; ``pair`` is first * ``frequent`` + second."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, documents = np.zeros((2, frequent ** 2), np.int64)
        for batch in batches:
            for first, second, rows in _pairs(batch, common.value):
                chosen = _are_frequent(first, second, frequent)
                pairs = first[chosen] * frequent + second[chosen]
                found, times = np.unique(rows[chosen] * frequent ** 2 + pairs, return_counts=True)
                found %= frequent ** 2
                np.add.at(n, found, times)
                np.add.at(documents, found, 1)
        pairs = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays(
            [pa.array(pairs), pa.array(n[pairs]), pa.array(documents[pairs])], names=["pair", "n", "documents"])

    return (docs.select("text").mapInArrow(run, "pair long, n long, documents long")
            .groupBy("pair").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))


def score_frequent_pairs(docs: DataFrame, common: Broadcast, values: Broadcast, frequent: int) -> DataFrame:
    """(doc_id, copies, n, score) of every row: 1, its words, and the sum of ``values`` over its frequent pairs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, score = np.zeros(len(batch), np.int64), np.zeros(len(batch))
            for first, second, rows in _pairs(batch, common.value):
                n += np.bincount(rows, minlength=len(n))
                chosen = _are_frequent(first, second, frequent)
                score += np.bincount(rows[chosen], values.value[first[chosen] * frequent + second[chosen]], len(n))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.ones(len(n), np.int64)), pa.array(n), pa.array(score)],
                names=["doc_id", "copies", "n", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, copies long, n long, score double")


def other_pairs(docs: DataFrame, common: Broadcast, frequent: int, share: int, shares: int) -> DataFrame:
    """(doc_id, home, other, n): each different pair of every text with a word that is not frequent.

    Rows with the same ``home`` belong together. If both words have codes,
    ``home`` holds the two and ``other`` is 0. Else ``home`` is the second word
    if that is rare, or the first, and then ``n``, how often the pair occurs,
    is negative. Pairs of two different rare words have a row for each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, second, rows in _pairs(batch, common.value):
                rare_1, rare_2 = first < 0, second < 0
                home = np.where(rare_2, second, np.where(rare_1, first, first << CODE_BITS | second))
                other = np.where(rare_2, first, np.where(rare_1, second, 0))
                once = np.flatnonzero(~_are_frequent(first, second, frequent))
                again = np.flatnonzero(rare_1 & rare_2 & (first != second))
                at_first = np.concatenate([(rare_1 & ~rare_2)[once], np.ones(len(again), bool)])
                home = np.concatenate([home[once], first[again]])
                other = np.concatenate([other[once], second[again]])
                rows = np.concatenate([rows[once], rows[again]])
                mine = mixed(home.view(np.uint64)) % np.uint64(shares) == share
                home, other, rows, at_first = home[mine], other[mine], rows[mine], at_first[mine]
                keys = mixed(mixed(home.view(np.uint64) * _FACTORS[0] + rows.astype(np.uint64) * _FACTORS[1])
                             + other.view(np.uint64) * _FACTORS[2] + at_first)
                _, at, n = np.unique(keys, return_index=True, return_counts=True)
                order = np.argsort(at)
                at, n = at[order], n[order]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(rows[at])), pa.array(home[at]), pa.array(other[at]),
                     pa.array(np.where(at_first[at], -n, n).astype(np.int32))],
                    names=["doc_id", "home", "other", "n"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, home long, other long, n int")


def score_other_pairs(pairs: DataFrame, logs: Broadcast, total: int, backoff: float, min_documents: int) -> DataFrame:
    """(doc_id, score) for each row of ``other_pairs``, which must lie together by ``home``.

    ``logs`` has the logarithm of how often each word with a code occurs.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if not parts:
            return
        table = pa.Table.from_batches(parts)
        home, other, n = (table[name].to_numpy() for name in ("home", "other", "n"))
        at_first, n = n < 0, np.abs(n)
        _, pair, documents = np.unique(
            mixed(home.view(np.uint64) * _FACTORS[0] + at_first) + other.view(np.uint64) * _FACTORS[2],
            return_inverse=True, return_counts=True)
        known = (documents >= min_documents)[pair]
        log_pair = np.log10(np.bincount(pair, n))[pair]
        # each occurrence of a rare word is the second word of one pair
        rare = home < 0
        _, word = np.unique(home[rare], return_inverse=True)
        log_home = np.zeros(len(home))
        log_home[rare] = np.log10(np.bincount(word, np.where(at_first, 0, n)[rare]))[word]

        def log_count(words: np.ndarray) -> np.ndarray:
            return np.where(words >= 0, logs.value[np.maximum(words, 0)], np.where(words == home, log_home, 0.0))

        first = np.where(rare, np.where(at_first, home, other), home >> CODE_BITS)
        second = np.where(rare, np.where(at_first, other, home), home & ((1 << CODE_BITS) - 1))
        # the first word of a text has no context to back off from
        alone = log_count(second) + np.where(first == START, 0.0, np.log10(backoff)) - np.log10(total)
        # of two rare words, the first one's row adds only what its own count changes
        counted = ~(at_first & (other < 0))
        value = np.where(known, log_pair * counted - log_count(first), alone * counted)
        yield from pa.table({"doc_id": table["doc_id"], "score": n * value}).to_batches(1 << 16)

    return pairs.mapInArrow(run, "doc_id long, score double")


def score_documents(docs: DataFrame, backoff: float = BACKOFF, min_documents: int = MIN_DOCUMENTS,
                    common_share: int = COMMON_SHARE) -> DataFrame:
    """(doc_id, n_words, log10_score, mean_log10_score) of every document.

    ``log10_score`` sums the logarithms over all words. Texts without words,
    null ones included, have 0 words, score 0 and a null mean. Repeated rows
    each get a row and each count as a document; rows that share a doc_id get
    their average. An empty table gives no rows. ``common_share``, at most
    ``COMMON_SHARE``, decides which words have codes and changes no score.
    """
    context = docs.sparkSession.sparkContext
    frequent, shares = FREQUENT, SHARES
    counts = saved(count_words(docs))
    total = counts.where(F.col("word") != START).agg(F.sum("n")).first()[0] or 1
    texts = counts.where(F.col("word") == START).agg(F.sum("n")).first()[0] or 0
    top = counts.where((F.col("word") != START) & (F.col("n") * common_share >= total)).toArrow().sort_by(
        [("n", "descending")])
    order = np.argsort(top["word"].to_numpy())
    common = context.broadcast((top["word"].to_numpy()[order], order + 1))
    log_counts = np.log10(np.maximum(np.append(texts, top["n"].to_numpy()), 1))

    # by first and second word: what the second has alone, and then the pairs that enough documents have
    values = np.zeros((frequent, frequent))
    some = log_counts[:frequent]
    values[:, :len(some)] = some + np.log10(backoff) - np.log10(total)
    values[START] -= np.log10(backoff)
    values = values.ravel()
    seen = count_frequent_pairs(docs, common, frequent).where(F.col("documents") >= min_documents).select(
        "pair", "n").toArrow()
    pairs = seen["pair"].to_numpy()
    values[pairs] = np.log10(seen["n"].to_numpy()) - log_counts[pairs // frequent]

    logs = context.broadcast(log_counts)
    tasks = total // (shares * TASK_WORDS) + context.defaultParallelism
    sums = [score_frequent_pairs(docs, common, context.broadcast(values), frequent)]
    for share in range(shares):
        together = other_pairs(docs, common, frequent, share, shares).repartition(tasks, "home")
        scores = score_other_pairs(together, logs, total, backoff, min_documents)
        sums.append(saved(scores.groupBy("doc_id").agg(F.sum("score").alias("score"))).select(
            "doc_id", F.lit(0).alias("copies"), F.lit(0).alias("n"), "score"))
    whole = reduce(DataFrame.union, sums).groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in ("copies", "n", "score")))
    return whole.select("doc_id", (F.col("n") / F.col("copies")).cast("long").alias("n_words"),
                        (F.col("score") / F.col("copies")).alias("log10_score"),
                        F.when(F.col("n") > 0, F.col("score") / F.col("n")).alias("mean_log10_score"),
                        F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).drop("col")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document, with counts over the whole ``documents`` table."""
    return score_documents(read_table(spark, folder, "documents"))
