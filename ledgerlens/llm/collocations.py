"""Find words that stand together more often than chance, per language.

A corpus repeats itself, so its phrases are not counted in the texts. Prefix-free
parsing first cuts every text into chunks wherever a pair of words has a hash that
makes it a trigger. Equal passages meet the same triggers, so they give the same
chunks, and the corpus shrinks to a dictionary of distinct chunks with their
frequencies. A chunk runs on into the next one by one word less than the longest
phrase has. Phrases are counted inside each distinct chunk, once, weighted by its
frequency; one that starts in the part shared with the next chunk is left to that.

Longer phrases are counted after shorter ones, since a phrase can only be frequent
if both phrases that are one word shorter are. A bit table of fixed size notes which
phrases of one length are frequent, and decides which longer ones are counted at all. It
never misses a frequent phrase; a wrongly passed one is counted and found to be rare.
Single words, most of them rare, are counted by 40-bit hashes first, and as text only
if they stand in a frequent phrase.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import (SliceHash, lower_ascii, mixed, read_table, row_blocks, saved,
                                   term_spans, text_buffer)

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
# A candidate goes if a longer one around it has at least this percentage of its occurrences.
ABSORBED_PERCENT = 100
UNKNOWN = "und"
# One pair of words in so many starts a new chunk; text without a trigger is cut anyway.
TRIGGER_EVERY = 32
MAX_CHUNK_WORDS = 4096
HASH_BITS = 40
TABLE_BITS = 25
# Pairs are most of what is counted as text. They are counted in so many shares, one after the other,
# and only one share's rows are on disk at a time.
PAIR_SHARES = 3

_BLANK, _BREAK = ord(" "), ord("\n")
_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[*b".,;:!?\n\x0b\x0c\r"]] = True
_IN_WORD = ~_ENDS_PIECE
_IN_WORD[[*b" \t"]] = False


def slices(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """The text of each slice of a UTF-8 buffer."""
    sizes = stops - starts
    places = np.concatenate([[0], np.cumsum(sizes)])
    taken = data[np.arange(places[-1]) + np.repeat(starts - places[:-1], sizes)]
    return pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(places.astype(np.int64)), pa.py_buffer(taken)).cast(pa.string())


def plain_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(bytes, starts, stops, rows): lower-case words with a single byte between them.

    That byte is a space within a piece and a line feed where a piece ends.
    """
    data = lower_ascii(data)
    starts, stops, rows = term_spans(data, offsets, _IN_WORD)
    followed = np.ones(len(starts), bool)
    followed[rows[1:][rows[1:] > rows[:-1]] - 1] = False
    piece = np.cumsum(_ENDS_PIECE[data])[starts] if len(starts) else starts
    inner = np.flatnonzero(followed)
    data[stops[inner]] = np.where(piece[inner] == piece[inner + 1], _BLANK, _BREAK)
    kept = _IN_WORD[data]
    kept[stops[inner]] = True
    place = np.cumsum(kept) - kept
    return data[kept], place[starts], place[stops - 1] + 1, rows


def cut_chunks(data: np.ndarray, offsets: np.ndarray, overlap: int = MAX_WORDS - 1,
               every: int = TRIGGER_EVERY, longest: int = MAX_CHUNK_WORDS
               ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """(text, own words, row) of every chunk. Own words are those before the next chunk starts."""
    data, starts, stops, rows = plain_words(data, offsets)
    n = len(starts)
    if not n:
        return pa.array([], pa.string()), np.zeros(0, np.int64), np.zeros(0, np.int64)
    opens = np.zeros(n + 1, bool)
    opens[:n - 1] = SliceHash(data)(starts[:-1], stops[1:]) % np.uint64(every) == 0
    opens[rows[1:] - 1] = False  # the pair would cross into the next text
    opens[rows] = True
    first = np.flatnonzero(opens)
    own = np.diff(first)
    parts = -(-own // longest)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    end = np.repeat(first[1:], parts)
    first = np.repeat(first[:-1], parts) + nth * longest
    own = np.minimum(end - first, longest)
    row = np.searchsorted(rows, first, "right") - 1
    last = np.minimum(first + own + overlap, rows[row + 1]) - 1
    return slices(data, starts[first], stops[last]), own, row


def chunk_dictionary(docs: DataFrame) -> DataFrame:
    """(lang, chunk, own, copies): the distinct chunks of all texts and how often each occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch["text"])
            for a, b in row_blocks(offsets):
                chunk, own, row = cut_chunks(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                yield pa.RecordBatch.from_arrays(
                    [batch["lang"].take(pa.array(row + a)), chunk, pa.array(own, pa.int32())],
                    names=["lang", "chunk", "own"])

    rows = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text").where("text is not null")
    return rows.mapInArrow(run, "lang string, chunk string, own int").groupBy("lang", "chunk", "own").agg(
        F.count("*").alias("copies"))


def _lang_hashes(langs: pa.Array) -> np.ndarray:
    data, offsets = text_buffer(langs)
    return mixed(SliceHash(data)(offsets[:-1], offsets[1:]) + np.uint64(1))


def short_key(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - HASH_BITS)


class FrequentPhrases:
    """Bit table over the upper bits of phrase hashes: passes all frequent phrases, and few others."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits  # 64-bit words, a power of two of them

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        hashes = short_key(hashes)
        word = (hashes >> np.uint64(6)) % np.uint64(len(self.bits))
        return (self.bits[word.astype(np.int64)] >> (hashes & np.uint64(63))) & np.uint64(1) == 1


def note_frequent(counted: DataFrame, min_count: int, table_bits: int = TABLE_BITS) -> FrequentPhrases:
    """The bit table of all hashes (``key``) in ``counted`` whose counts ``n`` sum to enough."""
    words = 1 << (table_bits - 6)
    # at most as many rows as the table has words, whatever the corpus
    found = (counted.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
             .groupBy(F.expr(f"shiftright(key, 6) % {words}").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(key & 63 as int))")).alias("bits")).toArrow())
    bits = np.zeros(words, np.uint64)
    bits[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return FrequentPhrases(bits)


def chunk_phrases(data: np.ndarray, offsets: np.ndarray, own: np.ndarray, copies: np.ndarray,
                  salt: np.ndarray, words: int, parts: FrequentPhrases | None = None,
                  whole: FrequentPhrases | None = None, share: tuple[int, int] = (0, 1)) -> tuple[np.ndarray, ...]:
    """(key, row, start, stop, n) of each different phrase of ``words`` words; ``n`` sums ``copies``.

    ``salt`` tells the languages of the rows apart. ``parts`` has to pass both
    phrases that are one word shorter, and ``whole`` the phrase itself. With a
    ``share`` of (i, k) only the i-th of k shares of all phrases is returned.
    """
    kind = np.ones(256, bool)
    kind[[_BLANK, _BREAK]] = False
    starts, stops, rows = term_spans(data, offsets, kind)
    row = np.repeat(np.arange(len(own)), np.diff(rows))
    fits = np.arange(len(starts)) - rows[row] < own[row]
    linked = np.zeros(len(starts) + words, bool)  # to the next word of the same piece
    linked[:max(len(starts) - 1, 0)] = (row[1:] == row[:-1]) & (data[stops[:-1]] == _BLANK)
    for more in range(words - 1):
        fits &= linked[more:more + len(starts)]
    at, hashed = np.flatnonzero(fits), SliceHash(data)

    def keys(first: np.ndarray, size: int) -> np.ndarray:
        return hashed(starts[first], stops[first + size - 1]) ^ salt[row[first]]

    if parts:
        at = at[parts(keys(at, words - 1))]
        at = at[parts(keys(at + 1, words - 1))]
    found = keys(at, words)
    if whole:
        passed = whole(found)
        at, found = at[passed], found[passed]
    if share[1] > 1:
        own_share = found % np.uint64(share[1]) == share[0]
        at, found = at[own_share], found[own_share]
    if not len(at):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    order = np.argsort(found)
    heads = np.flatnonzero(np.concatenate([[True], np.diff(found[order]) != 0]))
    at, n = at[order], np.add.reduceat(copies[row[at[order]]], heads)
    return short_key(found[order][heads]).astype(np.int64), row[at[heads]], starts[at[heads]], stops[at[heads] + words - 1], n


def _count(dictionary: DataFrame, words: int, parts: FrequentPhrases | None = None,
           whole: FrequentPhrases | None = None, as_text: bool = True,
           share: tuple[int, int] = (0, 1)) -> DataFrame:
    """Partial counts by text (lang, phrase, n) or by hash (key, n)."""
    shared = dictionary.sparkSession.sparkContext.broadcast((parts, whole))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, whole = shared.value
        for batch in batches:
            data, offsets = text_buffer(batch["chunk"])
            own, copies = batch["own"].to_numpy(), batch["copies"].to_numpy()
            salt = _lang_hashes(batch["lang"])
            for a, b in row_blocks(offsets, 1 << 22):
                text = data[offsets[a]:offsets[b]]
                key, row, start, stop, n = chunk_phrases(text, offsets[a:b + 1] - offsets[a], own[a:b],
                                                         copies[a:b], salt[a:b], words, parts, whole, share)
                columns = {"lang": batch["lang"].take(pa.array(row + a)),
                           "phrase": slices(text, start, stop)} if as_text else {"key": pa.array(key)}
                yield pa.RecordBatch.from_pydict(columns | {"n": pa.array(n, pa.int64())})

    return dictionary.mapInArrow(run, "lang string, phrase string, n long" if as_text else "key long, n long")


def _keys(phrases: DataFrame) -> DataFrame:
    """The keys under which phrases (lang, phrase) are counted."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch["phrase"])
            hashes = SliceHash(data)(offsets[:-1], offsets[1:]) ^ _lang_hashes(batch["lang"])
            yield pa.RecordBatch.from_pydict({"key": pa.array(short_key(hashes).astype(np.int64))})

    return phrases.select("lang", "phrase").mapInArrow(run, "key long")


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS,
                     table_bits: int = TABLE_BITS) -> tuple[DataFrame, DataFrame]:
    """Words of each language (lang, n), and frequent phrases with their words (lang, phrase, words, n).

    Of single words, only those inside longer frequent phrases are returned.
    """
    dictionary = saved(chunk_dictionary(docs))
    totals = dictionary.groupBy("lang").agg(F.sum(F.col("own") * F.col("copies")).alias("n"))

    def enough(words: int, parts: FrequentPhrases | None, whole: FrequentPhrases | None = None) -> DataFrame:
        shares = PAIR_SHARES if words == 2 else 1
        return reduce(DataFrame.union, [
            saved(_count(dictionary, words, parts, whole, share=(i, shares))
                  .groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
                  .where(F.col("n") >= min_count).select("lang", "phrase", F.lit(words).alias("words"), "n"))
            for i in range(shares)])

    def noted(phrases: DataFrame) -> FrequentPhrases:
        return note_frequent(_keys(phrases).withColumn("n", F.lit(1)), 1, table_bits)

    parts, levels = note_frequent(_count(dictionary, 1, as_text=False), min_count, table_bits), []
    for words in range(2, max_words + 1):
        levels.append(enough(words, parts))
        parts = noted(levels[-1])
        if not parts.bits.any():
            break
    inside = levels[0].select("lang", F.explode(F.split("phrase", " ")).alias("phrase")).distinct()
    return totals, reduce(DataFrame.union, [enough(1, None, noted(inside)), *levels])


def _part(first, size) -> F.Column:
    return F.array_join(F.slice("_words", first, size), " ")


def score_phrases(totals: DataFrame, phrases: DataFrame) -> DataFrame:
    """Frequent phrases of two words and more with their weakest cut.

    A cut splits a phrase in two. Its score is a thousand times the phrase's
    count over the count that its parts would give by chance, rounded down:
    1000 a n / (l r) for counts a, l and r among n words. Decimals keep it exact
    while the corpus has under 10 ** 17 words.
    """
    parts = phrases.select("lang", F.col("phrase").alias("_part"), F.col("n").alias("_n"))
    longer = phrases.where("words > 1").withColumn("_words", F.split("phrase", " "))
    cuts = longer.select("lang", "phrase", "words", F.col("n").alias("a"), "_words",
                         F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")) \
                 .select("lang", "phrase", "words", "a", "cut", _part(F.lit(1), F.col("cut")).alias("_left"),
                         _part(F.col("cut") + 1, F.col("words")).alias("_right"))
    for side, name in (("_left", "l"), ("_right", "r")):
        cuts = cuts.join(parts.withColumnsRenamed({"_part": side, "_n": name}), ["lang", side]).drop(side)
    score = F.expr("(1000BD * cast(a as decimal(17,0)) * cast(n as decimal(17,0)))"
                   " div (cast(l as decimal(17,0)) * cast(r as decimal(17,0)))")
    return (cuts.join(F.broadcast(totals), "lang")
            .withColumn("score", score)
            .groupBy("lang", "phrase", "words", "a", "n")
            .agg(F.min(F.struct("score", "cut", "l", "r")).alias("_weakest"))
            .select("lang", "phrase", "words", "a", "_weakest.l", "_weakest.r", "n", "_weakest.score"))


def drop_absorbed(scored: DataFrame, percent: int = ABSORBED_PERCENT) -> DataFrame:
    """Candidates without those that hardly occur outside a longer candidate.

    Looking one word further is enough: whatever lies between a phrase and a
    longer one around it occurs at least as often as the longer one.
    """
    words = F.split("phrase", " ")
    inner = F.explode(F.array(*[F.array_join(F.slice(words, first, F.col("words") - 1), " ")
                                for first in (1, 2)]))
    around = scored.where("words > 2").select("lang", inner.alias("phrase"), F.col("a").alias("_a")) \
                   .groupBy("lang", "phrase").agg(F.max("_a").alias("_around"))
    absorbed = F.coalesce(100 * F.col("_around") >= percent * F.col("a"), F.lit(False))
    return scored.join(around, ["lang", "phrase"], "left").where(~absorbed).drop("_around")


def mine_collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The best ``top`` phrases of two to five words of each language.

    Returns lang, rank, phrase, a (its count), l and r (counts of the parts of
    its weakest cut), n (words of the language) and score. Texts are
    lower-cased in A-Z, and phrases don't cross punctuation or lines. Equal
    scores are ordered by count and then by phrase. A null lang is ``und``; a
    null or empty text has no words; repeated rows count each. A language
    without a frequent phrase has no rows.
    """
    totals, phrases = frequent_phrases(docs, min_count)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (drop_absorbed(score_phrases(totals, phrases))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def corpus_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best collocations of each language of the ``documents`` table."""
    return mine_collocations(read_table(spark, folder, "documents"))
