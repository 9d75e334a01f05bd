"""Tell a text's language by how well each language's statistics compress it.

Prediction by partial matching keeps, per language, how often each byte
followed each context of up to three bytes. A byte that a context has not seen
costs an escape, and the next shorter context predicts it. After training the
statistics are frozen, so the exact code length of a byte depends only on its
context. All code lengths are put into one table that every task reads.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import read_table, row_blocks, text_buffer

ORDER = 3
# Documents per language to learn from; the rest of the labelled ones add little.
SAMPLE_DOCUMENTS = 500
# Contexts of full order kept, the most frequent first; others use their last two bytes.
MAX_CONTEXTS = 12_000
UNKNOWN = "und"


def sample_labelled(docs: DataFrame, per_language: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Up to ``per_language`` labelled documents of each language, picked by a hash of doc_id."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = (docs.where("lang is not null and text is not null").select("doc_id", "lang")
              .withColumn("_nth", F.row_number().over(order))
              .where(F.col("_nth") <= per_language).select(F.col("doc_id").alias("_picked")))
    # bounded by the sample size and the number of languages
    return docs.join(F.broadcast(picked.distinct()), F.col("doc_id") == F.col("_picked")) \
               .select("lang", "text").where("lang is not null")


def count_grams(sample: DataFrame) -> DataFrame:
    """(lang, gram, n): how often each run of four bytes occurs, as a big-endian number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch["text"])
            langs = np.array(batch["lang"].to_pylist(), object)
            for first, last in row_blocks(offsets):
                part = data[offsets[first]:offsets[last]].astype(np.uint32)
                ends = offsets[first:last + 1] - offsets[first]
                grams = sum(part[i:len(part) - ORDER + i] << np.uint32(8 * (ORDER - i))
                            for i in range(ORDER + 1)) if len(part) > ORDER else part[:0]
                row = np.searchsorted(ends, np.arange(len(grams)), "right") - 1
                inside = np.arange(len(grams)) + ORDER < ends[row + 1]
                for lang in sorted(set(langs[first:last])):
                    own = inside & (langs[first:last] == lang)[row]
                    found, n = np.unique(grams[own], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(found), pa.string()), pa.array(found.astype(np.int64)),
                         pa.array(n.astype(np.int64))], names=["lang", "gram", "n"])

    return sample.mapInArrow(run, "lang string, gram long, n long") \
                 .groupBy("lang", "gram").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Frozen code lengths, in bits, of every byte after every known context."""

    def __init__(self, lang: np.ndarray, gram: np.ndarray, n: np.ndarray):
        self.languages, lang = np.unique(np.asarray(lang, str), return_inverse=True)
        parts = (np.asarray(gram, np.int64)[:, None] >> np.array([24, 16, 8, 0])) & 255
        # class 0 stands for bytes never seen and for places before a text
        self.classes = np.zeros(256, np.int64)
        seen = np.unique(parts)
        self.classes[seen] = np.arange(1, len(seen) + 1)
        self.size = size = len(seen) + 1
        codes = self.classes[parts]
        unseen = 256 - len(seen)
        spread = np.full(size, 1 / 256)
        spread[0] = max(unseen, 1) / 256
        self.states = np.zeros(size ** ORDER, np.int32)
        chances = [np.repeat(spread[None, None, :], len(self.languages), axis=0)]  # (lang, state, byte)
        by_context = np.zeros(1, np.int64)
        total = 0
        for order in range(ORDER + 1):
            context = np.zeros(len(codes), np.int64)
            for place in range(ORDER - order, ORDER):
                context = context * size + codes[:, place]
            known, at = np.unique(context, return_inverse=True)
            if order == ORDER and len(known) > MAX_CONTEXTS:
                weight = np.bincount(at, n)
                keep = np.sort(np.argsort(-weight, kind="stable")[:MAX_CONTEXTS])
                place = np.full(len(known), -1)
                place[keep] = np.arange(len(keep))
                known, at = known[keep], place[at]
            counts = np.zeros((len(self.languages), len(known), size))
            used = at >= 0
            np.add.at(counts, (lang[used], at[used], codes[used, ORDER]), np.asarray(n, float)[used])
            shorter = by_context[known % size ** max(order - 1, 0)] if order else np.zeros(1, np.int64)
            chances.append(self._blend(counts, chances[-1][:, shorter]))
            by_context = np.full(size ** order, -1, np.int64)
            by_context[known] = np.arange(len(known))
            # every full context that ends in a known one takes its statistics
            view = self.states.reshape(-1, size ** order)
            view[:, known] = total + np.arange(len(known))
            total += len(known)
        bits = -np.log2(np.concatenate(chances[1:], axis=1))
        bits[:, :, 0] += np.log2(max(unseen, 1))
        self.bits = np.ascontiguousarray(bits.transpose(1, 2, 0).reshape(-1, len(self.languages)), np.float32)

    @staticmethod
    def _blend(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Chances after a context: its own counts, and an escape to the shorter context.

        The escape weighs as much as there are different bytes. What the
        context has seen is left out of the shorter one's prediction.
        """
        seen = counts > 0
        n, kinds = counts.sum(axis=2, keepdims=True), seen.sum(axis=2, keepdims=True)
        rest = np.where(seen, 0.0, shorter)
        left = rest.sum(axis=2, keepdims=True)
        own = counts / np.maximum(np.where(left > 0, n + kinds, n), 1)
        escaped = kinds / np.maximum(n + kinds, 1) * rest / np.where(left > 0, left, 1)
        return np.where(n > 0, np.where(seen, own, escaped), shorter)

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits that each language needs for each row of a byte buffer."""
        out = np.zeros((len(offsets) - 1, len(self.languages)))
        full = np.flatnonzero(np.diff(offsets) > 0)
        if not len(full):
            return out
        codes = self.classes[data]
        context = np.zeros(len(codes), np.int64)
        for back in range(ORDER, 0, -1):
            earlier = np.zeros(len(codes), np.int64)
            earlier[back:] = codes[:-back]
            for shift in range(back):  # nothing is seen across the start of a text
                at = offsets[full] + shift
                earlier[at[at < np.append(offsets[full][1:], len(codes))]] = 0
            context = context * self.size + earlier
        cost = self.bits[self.states[context] * np.int64(self.size) + codes]
        out[full] = np.add.reduceat(cost, offsets[full], axis=0, dtype=np.float64)
        return out


def train(docs: DataFrame, per_language: int = SAMPLE_DOCUMENTS) -> LanguageModel | None:
    """Learn from ``text`` and non-null ``lang``; None if there is nothing to learn from."""
    rows = count_grams(sample_labelled(docs, per_language)).toPandas().sort_values(["lang", "gram"])
    return LanguageModel(rows["lang"].to_numpy(), rows["gram"].to_numpy(), rows["n"].to_numpy()) \
        if len(rows) else None


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """(doc_id, lang_pred, score) of every whole text.

    ``score`` is the language's posterior if all are equally likely at first.
    Null texts and texts without a letter are ``und`` with score 0, and so is
    everything without a model. Ties go to the first language by name.
    """
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if model is None:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            data, offsets = text_buffer(batch["text"])
            bits = [known.code_lengths(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                    for a, b in row_blocks(offsets, 1 << 19)]
            bits = np.concatenate(bits) if bits else np.zeros((0, len(known.languages)))
            best = bits.argmin(axis=1) if len(bits) else np.zeros(0, int)
            odds = np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1) \
                if len(bits) else np.zeros(0)
            said = batch["lettered"].to_numpy(zero_copy_only=False).astype(bool)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.where(said, known.languages[best], UNKNOWN).tolist(), pa.string()),
                 pa.array(np.where(said, 1 / np.maximum(odds, 1), 0.0))],
                names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text", lettered.alias("lettered")).mapInArrow(
        run, "doc_id long, lang_pred string, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed third of all documents that training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the two thirds that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = identify(docs, train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
