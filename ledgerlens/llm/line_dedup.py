"""Drop lines that many documents share, keeping each in one document.

Only hashes of lines travel, never their text. They are range-partitioned and sorted
by hash, then document (largest id first) and place, so a task reads each line's
documents as a stream: the first is the one that keeps the line. Because the document
is part of the range, a line that very many documents have is spread over several
tasks. A range's first and last line may go on in its neighbours; for these a task
returns its few undecided rows, which are settled together afterwards.

The result is a bitmap per document that loses lines, with a bit for each line up to
the last dropped one, compressed. It can be applied to the texts at any time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import SliceHash, lower_ascii, read_table, row_blocks, saved, text_buffer

MIN_CHARS = 40
MIN_DOCUMENTS = 5
# Bitmaps of at most this size in all are sent to every executor; others are joined by a shuffle.
BROADCAST_BYTES = 8 << 20

_IS_TEXT = np.ones(256, bool)
_IS_TEXT[[*b" \t\n\x0b\x0c\r"]] = False


def line_keys(data: np.ndarray, offsets: np.ndarray, min_chars: int = MIN_CHARS
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, row, place) of every line with at least ``min_chars`` characters.

    White space at both ends and the case of A-Z don't count.
    """
    breaks = np.flatnonzero(data == ord("\n"))
    before = np.searchsorted(breaks, offsets)
    first_line = before[:-1] + np.arange(len(offsets) - 1)
    starts = np.zeros(len(breaks) + len(offsets) - 1, np.int64)
    opens = np.zeros(len(starts), bool)
    opens[first_line] = True
    starts[opens], starts[~opens] = offsets[:-1], breaks + 1
    stops = np.empty_like(starts)
    closes = np.append(opens[1:], True)[:len(opens)]
    stops[closes], stops[~closes] = offsets[1:], breaks
    text = np.flatnonzero(_IS_TEXT[data])
    low, high = np.searchsorted(text, starts), np.searchsorted(text, stops)
    line = np.flatnonzero(high > low)
    starts, stops = text[low[line]], text[high[line] - 1] + 1
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    long = chars[stops] - chars[starts] >= min_chars
    line = line[long]
    row = np.searchsorted(first_line, line, "right") - 1
    return SliceHash(lower_ascii(data))(starts[long], stops[long]), row, line - first_line[row]


def find_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(line, doc_id, place) of all lines that are long enough; ``line`` is a 64-bit hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch["text"])
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for a, b in row_blocks(offsets, 1 << 22):
                line, row, place = line_keys(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], min_chars)
                yield _rows(line.view(np.int64), ids[a:b][row], place)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
               .where("doc_id is not null and text is not null") \
               .mapInArrow(run, "line long, doc_id long, place int")


def _rows(line, doc, place, **more) -> pa.RecordBatch:
    columns = {"line": pa.array(line, pa.int64()), "doc_id": pa.array(doc, pa.int64()),
               "place": pa.array(place, pa.int32()), **more}
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def first_occurrences(batches: Iterator[pa.RecordBatch], min_documents: int) -> Iterator[pa.RecordBatch]:
    """Go through one range of sorted lines and return those to drop.

    Rows with ``open`` are undecided because their line may go on in the range
    before or after; ``docs`` then counts the line's documents in this range.
    Between batches only the rows of an unfinished line's first documents are held.
    """
    held = [np.zeros(0, np.int64)] * 3
    common, leading = False, True  # whether the held line has enough documents; whether it opens the range
    for batch in chain(batches, [None]):
        if batch is not None:
            held = [np.concatenate([h, batch[c].to_numpy()]) for h, c in
                    zip(held, ("line", "doc_id", "place"), strict=True)]
        line, doc, place = held
        if not len(line):
            continue
        new_line = np.concatenate([[True], line[1:] != line[:-1]])
        heads, run = np.flatnonzero(new_line), np.cumsum(new_line) - 1
        new_doc = new_line | np.concatenate([[True], doc[1:] != doc[:-1]])
        docs = np.add.reduceat(new_doc.astype(np.int64), heads)
        many = docs >= min_documents
        many[0] |= common
        edge = np.zeros(len(heads), bool)
        edge[0] = leading
        edge[-1] |= batch is None
        unfinished = (run == len(heads) - 1) & (batch is not None)
        rest = (doc == doc[heads][run]) | ~many[run]
        unsettled = rest & edge[run] & ~unfinished
        counts = np.where(new_line, np.where(many, min_documents, docs)[run], 0)
        out = ~rest | unsettled
        yield _rows(line[out], doc[out], place[out], open=pa.array(unsettled[out]),
                    docs=pa.array(counts[out], pa.int64()))
        common, leading = bool(many[-1]), leading and len(heads) == 1
        held = [column[unfinished & rest] for column in held]


def dropped_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(doc_id, place) of every line that goes."""
    lines = saved(find_lines(docs, min_chars))  # finding the ranges reads it once more
    order = [F.asc("line"), F.desc("doc_id")]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    streamed = saved(lines.repartitionByRange(parts, *order).sortWithinPartitions(*order, "place").mapInArrow(
        lambda batches: first_occurrences(batches, min_documents),
        "line long, doc_id long, place int, open boolean, docs long"))
    undecided = streamed.where("open")
    # at most two lines of each range
    spread = undecided.groupBy("line").agg(F.max("doc_id").alias("_keeper"), F.sum("docs").alias("_docs")) \
                      .where(F.col("_docs") >= min_documents)
    settled = undecided.join(F.broadcast(spread), "line").where(F.col("doc_id") < F.col("_keeper"))
    return streamed.where("not open").select("doc_id", "place").union(settled.select("doc_id", "place"))


def line_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(doc_id, keep) of every document that loses lines.

    A line goes if at least ``min_documents`` documents have it, except from the
    one with the largest doc_id, which keeps it as often as it has it. Lines
    under ``min_chars`` characters stay. ``keep`` is a compressed bitmap, a bit
    for each line up to the last one that goes; those after it stay. doc_id must
    be unique: rows that share one are taken as the same text. Rows without a
    doc_id or text neither count nor lose anything.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = []
            for places in batch["places"]:
                gone = places.values.to_numpy()
                keep = np.ones(gone.max() // 8 * 8 + 8, np.uint8)
                keep[gone] = 0
                maps.append(zlib.compress(np.packbits(keep, bitorder="little").tobytes()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(maps, pa.binary())],
                                             names=["doc_id", "keep"])

    return dropped_lines(docs, min_chars, min_documents).groupBy("doc_id").agg(
        F.collect_list("place").alias("places")).mapInArrow(pack, "doc_id long, keep binary")


def kept_lines(text: str, keep: bytes | None) -> list[str]:
    """The lines of ``text`` that its bitmap keeps."""
    lines = text.split("\n")
    if keep is None:
        return lines
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), bitorder="little")
    bits = np.concatenate([bits, np.ones(max(len(lines) - len(bits), 0), np.uint8)])
    return list(compress(lines, bits.tolist()))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped) of every row; ``n_lines`` counts before dropping.

    A null text reads as one empty line.
    """
    stored = saved(bitmaps)
    size = stored.agg(F.coalesce(F.sum(F.length("keep") + 16), F.lit(0))).first()[0]
    marks = stored.withColumnRenamed("doc_id", "_doc")
    joined = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(marks) if size <= BROADCAST_BYTES else marks, F.col("doc_id") == F.col("_doc"), "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, gone = [], [], []
            for text, keep in zip(batch["text"].to_pylist(), batch["keep"].to_pylist(), strict=True):
                kept = kept_lines(text, keep)
                before.append(text.count("\n") + 1)
                gone.append(before[-1] - len(kept))
                texts.append("\n".join(kept))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(texts, pa.string()), pa.array(before, pa.int64()),
                 pa.array(gone, pa.int64())], names=["doc_id", "text", "n_lines", "n_dropped"])

    return joined.select("doc_id", "text", "keep").mapInArrow(
        run, "doc_id long, text string, n_lines long, n_dropped long")


def line_digest(spark: SparkSession, folder: str) -> DataFrame:
    """What shared lines cost each document of ``documents``, with a checksum of the rest."""
    docs = read_table(spark, folder, "documents")
    return apply_bitmaps(docs, line_bitmaps(docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
