"""Find training documents that contain passages of benchmark items, edited ones too.

A spaced seed is a mask over neighbouring words that ignores some places. Its
hash still agrees when a word at an ignored place was replaced. All seeds of
the benchmark are looked up at every word of every document. Around each hit
the two texts are laid side by side, and the best overlap counts if enough of
its words agree.

The benchmark is read in blocks of bounded size. Each block is sent to all
tasks, which scan the documents in place, so documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import (
    SliceHash,
    drop_documents,
    lower_ascii,
    mixed,
    read_table,
    row_blocks,
    term_spans,
    text_buffer,
)

# 1: the word counts, 0: it is ignored. The masks ignore different places, so
# replaced words rarely spoil all of them: up to three in an item of 15 words never do.
MASKS = ("11011011", "110010111", "1110100101", "1110001011", "10000011111")
# An overlap needs this many equal words, or this share of a shorter item.
MIN_EQUAL_WORDS = 12
MIN_SHARE = 0.8
# Shorter items are found only where they stand unchanged, and those with fewer words than
# this are left out: a phrase of three words stands in many texts that owe it nothing.
MIN_ITEM_WORDS = 4
BLOCK_BYTES = 8 << 20

_PLACE_FACTORS = np.random.default_rng(11).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) \
    + np.uint64(1)


def split_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every term, A-Z lower-cased, and the number of terms before each row.

    Chinese and Japanese put no spaces between words, so each of their
    characters is a term.
    """
    starts, stops, rows = term_spans(data, offsets)
    alone = np.flatnonzero((data >= 0xE3) & (data <= 0xE9))  # first bytes of U+3000 to U+9FFF
    if len(alone):
        after = alone[alone + 3 < len(data)] + 3
        within = np.searchsorted(starts, after, "right") - 1
        edges = np.unique(np.concatenate([starts, alone, after[after < stops[within]]]))
        stops = np.minimum(stops[np.searchsorted(starts, edges, "right") - 1], np.append(edges[1:], len(data)))
        starts, rows = edges, np.searchsorted(edges, offsets)
    return SliceHash(lower_ascii(data))(starts, stops), rows


def short_masks(words: int) -> list[str]:
    """Masks as long as an item of so few words, each ignoring one word if the rest is enough."""
    if words - 1 < MIN_SHARE * words:
        return ["1" * words]
    return ["1" * place + "0" + "1" * (words - place - 1) for place in range(words)]


def seed_hashes(words: np.ndarray, rows: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``mask`` laid at every word where it fits into the row, and those words."""
    n = len(words) - len(mask) + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for place, used in enumerate(mask):
        if used == "1":
            total += words[place:place + n] * _PLACE_FACTORS[place]
    row_end = np.repeat(rows[1:], np.diff(rows))[:n]
    fits = np.flatnonzero(np.arange(n) + len(mask) <= row_end)
    return mixed(total[fits]), fits


class Benchmark:
    """Seeds of benchmark items, ready for lookup."""

    def __init__(self, ids: list[int], texts: list[str]):
        data, offsets = text_buffer(pa.array(texts, pa.string()))
        self.ids, (self.words, self.rows) = ids, split_terms(data, offsets)
        sizes = np.diff(self.rows)
        # an item too short for a mask has its own
        short = {int(n) for n in sizes if MIN_ITEM_WORDS <= n < max(map(len, MASKS))}
        self.seeds = []
        for mask in [*MASKS, *(mask for n in sorted(short) for mask in short_masks(n))]:
            hashes, at = seed_hashes(self.words, self.rows, mask)
            item = np.searchsorted(self.rows, at, "right") - 1
            ok = sizes[item] >= MIN_ITEM_WORDS if mask in MASKS else sizes[item] == len(mask)
            order = np.argsort(hashes[ok], kind="stable")
            hashes, at = hashes[ok][order], at[ok][order]
            present = np.zeros(1 << 20, bool)
            present[hashes >> np.uint64(44)] = True
            self.seeds.append((mask, hashes, at, present))

    def hits(self, words: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """(row, item, first word, last word, equal words) of every overlap that counts."""
        found = []
        for mask, hashes, at, present in self.seeds:
            seeds, places = seed_hashes(words, rows, mask)
            maybe = np.flatnonzero(present[seeds >> np.uint64(44)])
            low = np.searchsorted(hashes, seeds[maybe], "left")
            count = np.searchsorted(hashes, seeds[maybe], "right") - low
            which = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            place = np.repeat(places[maybe], count)
            item = np.searchsorted(self.rows, at[which], "right") - 1
            row = np.searchsorted(rows, place, "right") - 1
            found.append(np.stack([row, item, place - at[which] + self.rows[item]]))
        # hits on one diagonal are the same overlap
        for row, item, start in np.unique(np.concatenate(found, axis=1), axis=1).T.tolist():
            own = self.words[self.rows[item]:self.rows[item + 1]]
            first, last = max(start, int(rows[row])), min(start + len(own), int(rows[row + 1]))
            equal = words[first:last] == own[first - start:last - start]
            begin, end = best_stretch(equal)
            n = int(equal[begin:end].sum())
            if n >= min(MIN_EQUAL_WORDS, MIN_SHARE * len(own)):
                yield row, item, first + begin - int(rows[row]), first + end - int(rows[row]), n


def best_stretch(equal: np.ndarray, share: float = MIN_SHARE) -> tuple[int, int]:
    """The stretch with the most equal words of which at least ``share`` of the words are equal.

    It starts and ends with an equal word. Without any equal word it is empty.
    """
    count = np.concatenate([[0], np.cumsum(equal)])
    surplus = count - share * np.arange(len(count))
    # the earliest begin for each end; the margin is for rounding
    begins = np.searchsorted(-np.minimum.accumulate(surplus), -surplus - 1e-6)
    end = int(np.argmax(count - count[begins]))
    inside = np.flatnonzero(equal[begins[end]:end]) + begins[end]
    return (int(inside[0]), int(inside[-1]) + 1) if len(inside) else (0, 0)


def contaminated_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Overlaps of documents with benchmark items, the longest for each pair.

    Columns: doc_id, item_id, first_word and last_word (of the document, its
    terms counted from 0, the last excluded), equal_words and overlap (equal
    words as a share of the item). Clean documents have no row. Null texts
    match nothing; repeated rows of a document or an item count once. All
    documents are read once per 8 MB of benchmark text.
    """
    items = benchmark.where("text is not null and item_id is not null").select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    parts = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().collect()
        seeds = Benchmark([r["item_id"] for r in rows], [r["text"] for r in rows])
        parts.append(_scan(docs, docs.sparkSession.sparkContext.broadcast(seeds)))
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    best = F.max_by(F.struct("first_word", "last_word", "equal_words", "overlap"),
                    F.struct("equal_words", -F.col("first_word")))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def _scan(docs: DataFrame, seeds) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = seeds.value
        for batch in batches:
            data, offsets = text_buffer(batch["text"])
            ids, rows = batch["doc_id"], []
            for first, last in row_blocks(offsets):
                words, before = split_terms(data[offsets[first]:offsets[last]],
                                            offsets[first:last + 1] - offsets[first])
                for row, item, begin, end, n in known.hits(words, before):
                    size = int(known.rows[item + 1] - known.rows[item])
                    rows.append((ids[first + row].as_py(), known.ids[item], begin, end, n, n / size))
            kinds = (*[pa.int64()] * 5, pa.float64())
            columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                names=["doc_id", "item_id", "first_word", "last_word", "equal_words", "overlap"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, item_id long, first_word long, last_word long, equal_words long, overlap double")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs``, all columns, without documents that hold a benchmark passage."""
    return drop_documents(docs, contaminated_passages(docs, benchmark).select("doc_id").distinct())


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Overlaps between the whole ``documents`` table and all ``benchmark`` items."""
    return contaminated_passages(read_table(spark, folder, "documents"),
                                 read_table(spark, folder, "benchmark"))
