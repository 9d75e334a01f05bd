"""Remove passages that already stand in an earlier document, exactly and byte by byte.

A byte goes if some 50-byte string that covers it also starts in a document
with a smaller doc_id. Sorting all suffixes of a corpus would find these
strings, but only the first 50 bytes of a suffix matter. So suffixes are
sorted by radix passes from the most significant digit on, no deeper than 50
bytes, and after each pass groups that lie in one document drop out. What is
left in equal groups at the end is exactly the repeated strings.

The first digit is the window's anchor: of its 16-byte strings the one with the
smallest hash. Equal windows have equal anchors, and neighbouring windows mostly
share one, so a run of windows travels as a single row, about one per 17 bytes.

1. Runs are matched by anchor and by a hash of all bytes they cover. A run that
   an earlier document has in full is settled.
2. Anchors with several different runs stay open. Only for these are bytes
   fetched, and the passes over the remaining digits run within each anchor.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import SliceHash, read_table, saved, text_buffer

LENGTH = 50
ANCHOR = 16
# Bytes of text within which runs are matched before any are sent on.
BLOCK_BYTES = 1 << 23
# Bytes hashed at once; arrays for each take about eighty times as much.
PIECE_BYTES = 1 << 18
# An anchor with more different runs than this is split by the windows themselves.
CROWDED_RUNS = 20_000
# Anchor and run hashes keep 48 bits each; a run must agree in both.
_KEPT_BITS = np.uint64((1 << 48) - 1)
_PLACE = np.uint64((1 << 24) - 1)


def _pieces(offsets: np.ndarray, length: int) -> Iterator[tuple[int, int, int, int]]:
    """(first row, last row, first byte, last byte): whole rows, or overlapping parts of a long one."""
    row, n = 0, len(offsets) - 1
    while row < n:
        last = int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, "right")) - 1
        if last > row:
            yield row, last, int(offsets[row]), int(offsets[last])
            row = last
            continue
        for start in range(int(offsets[row]), int(offsets[row + 1]), PIECE_BYTES):
            yield row, row + 1, start, min(start + PIECE_BYTES + length - 1, int(offsets[row + 1]))
        row += 1


def window_runs(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH,
                anchor: int = ANCHOR) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: (key, whole, row, first, windows) as arrays."""
    found = []
    for row, last_row, begin, end in _pieces(offsets, length):
        part, n = data[begin:end], end - begin
        if n < length:
            continue
        hashed = SliceHash(part)
        places = np.arange(n - anchor + 1)
        grams = hashed(places, places + anchor)
        least = (grams & ~_PLACE) | places.astype(np.uint64)
        width, size = length - anchor + 1, 1
        while size * 2 <= width:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        if width > size:
            least = np.minimum(least[:size - width], least[width - size:])
        at = (least & _PLACE).astype(np.int64)
        edges = np.clip(offsets[row:last_row + 1] - begin, 0, n)
        long = np.diff(edges) >= length
        inside = np.zeros(len(at) + 2, np.int32)
        inside[edges[:-1][long] + 1] += 1
        inside[edges[1:][long] - length + 2] -= 1
        inside = np.concatenate([np.cumsum(inside[:-1]) > 0, [False]])  # shifted by one, closed at both ends
        same = at[1:] == at[:-1]
        here = inside[1:-1]
        firsts = np.flatnonzero(here & ~(inside[:-2] & np.concatenate([[False], same])))
        lasts = np.flatnonzero(here & ~(inside[2:] & np.concatenate([same, [False]])))
        rows = np.searchsorted(edges, firsts, "right") - 1 + row
        found.append((grams[at[firsts]] & _KEPT_BITS, hashed(firsts, lasts + length) & _KEPT_BITS,
                      rows, firsts + begin - offsets[rows], lasts - firsts + 1))
    if not found:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    return tuple(np.concatenate(x).astype(np.int64) for x in zip(*found, strict=True))


def _joined_runs(doc: np.ndarray, first: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join runs that continue each other; input is ordered by document and place."""
    if not len(doc):
        return doc, first, windows
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (first[1:] != first[:-1] + windows[:-1])
    heads = np.flatnonzero(new)
    return doc[heads], first[heads], np.add.reduceat(windows, heads)


def find_runs(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Window runs of all documents; ``whole`` is null for runs known to repeat.

    Equal runs are first matched within a block of documents. Only the
    smallest doc_id of a block goes on, so a passage that very many documents
    share costs each task one row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch["text"])
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            row = 0
            while row < len(ids):
                last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
                last = min(last, len(ids))
                key, whole, rows, first, windows = window_runs(
                    data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row], length)
                doc = ids[row:last][rows].astype(np.int64) if len(rows) else rows
                row = last
                if not len(doc):
                    continue
                both = key * np.int64(0x2545F4914F6CDD1D) ^ whole
                order = np.lexsort((doc, both))
                heads = np.flatnonzero(np.concatenate([[True], np.diff(both[order]) != 0]))
                least = np.repeat(doc[order][heads], np.diff(np.append(heads, len(doc))))
                known = np.zeros(len(doc), bool)
                known[order] = doc[order] > least
                seen = _joined_runs(doc[known], first[known], windows[known])
                new = ~known
                yield _run_batch(key[new], whole[new], doc[new], first[new], windows[new])
                yield _run_batch(seen[0] * 31 + seen[1], None, *seen)

    return docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(
        run, "key long, whole long, doc_id long, first long, windows long")


def _run_batch(key, whole, doc, first, windows) -> pa.RecordBatch:
    blank = pa.nulls(len(doc), pa.int64())
    return pa.RecordBatch.from_arrays(
        [pa.array(key), blank if whole is None else pa.array(whole), pa.array(doc), pa.array(first),
         pa.array(windows)], names=["key", "whole", "doc_id", "first", "windows"])


def match_runs(runs: DataFrame) -> DataFrame:
    """Repeated runs (``open`` false), and one of each different run of anchors left open."""
    equal = Window.partitionBy("key", "whole").orderBy("doc_id", "first")
    anchor = Window.partitionBy("key")
    least = F.first("doc_id").over(equal.rowsBetween(Window.unboundedPreceding, 0))
    matched = (runs.repartition("key")
               .withColumns({"least": least, "nth": F.row_number().over(equal)})
               .withColumns({
                   "runs": F.sum(F.when(F.col("whole").isNotNull() & (F.col("nth") == 1), 1)).over(anchor),
                   "low": F.min("least").over(anchor), "high": F.max("least").over(anchor)}))
    repeated = F.col("whole").isNull() | (F.col("doc_id") > F.col("least"))
    unsettled = (F.col("doc_id") == F.col("least")) & (F.col("runs") > 1) & (F.col("low") < F.col("high"))
    return matched.where(repeated | unsettled).select(
        "doc_id", "first", "windows", (~repeated).alias("open"),
        F.when(~repeated, F.col("key")).alias("key"), (F.col("runs") > CROWDED_RUNS).alias("crowded"))


OPEN_SCHEMA = "key long, doc_id long, first long, bytes binary"


def fetch_bytes(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """The bytes of open runs. ``texts`` has doc_id, text and ``asked`` (runs or null).

    Runs of a crowded anchor are cut into single windows that are keyed by
    their own bytes. Equal ones within a batch are settled at once: they come
    without bytes, except for the smallest doc_id.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        for batch in batches:
            rows: list[tuple] = []
            single: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
            for doc_id, text, asked in zip(*(batch[c] for c in ("doc_id", "text", "asked")), strict=True):
                if not asked.is_valid:
                    continue
                doc, raw = doc_id.as_py(), text.as_buffer().to_pybytes()
                for place in asked.as_py():
                    first, stop = place["first"], place["first"] + place["windows"] + length - 1
                    if place["crowded"]:
                        for at in range(first, stop - length + 1):
                            single[raw[at:at + length]].append((doc, at))
                    else:
                        rows.append((place["key"], doc, first, raw[first:stop]))
            for window, places in single.items():
                least = min(places)[0]
                key = xxh64_intdigest(window) >> 1
                rows.extend((key, doc, at, window if doc == least else None) for doc, at in places)
            for part in range(0, len(rows), 20_000):
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                columns = zip(*rows[part:part + 20_000], strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                    names=["key", "doc_id", "first", "bytes"])

    return texts.mapInArrow(run, OPEN_SCHEMA)


def repeated_windows(key: np.ndarray, doc: np.ndarray, data: np.ndarray, starts: np.ndarray,
                     length: int = LENGTH) -> np.ndarray:
    """Which windows also occur in a smaller document under the same key.

    Radix passes over the window's bytes, eight at a time and most significant
    first. Each pass sorts within the groups of the one before and keeps only
    groups that span documents.
    """
    repeated = np.zeros(len(starts), bool)
    alive, group, least = np.arange(len(starts)), key, doc
    for place in [None, *range(0, length - 8, 8), length - 8]:
        digit = np.zeros(len(alive), np.uint64)
        for byte in range(8 if place is not None else 0):  # the key itself is the first digit
            digit = digit << np.uint64(8) | data[starts[alive] + place + byte]
        order = np.lexsort((digit, group))
        alive, group, digit = alive[order], group[order], digit[order]
        if not len(alive):
            return repeated
        new = np.concatenate([[True], (np.diff(group) != 0) | (digit[1:] != digit[:-1])])
        heads = np.flatnonzero(new)
        sizes = np.diff(np.append(heads, len(alive)))
        low, high = (f.reduceat(doc[alive], heads) for f in (np.minimum, np.maximum))
        spans = np.repeat(low != high, sizes)
        least = np.repeat(low, sizes)[spans]
        alive, group = alive[spans], np.repeat(np.arange(len(heads)), sizes)[spans]
    repeated[alive] = doc[alive] > least
    return repeated


def sort_open_runs(opened: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, first, windows) of repeated windows among the open runs."""
    def settle(table: pa.Table) -> pa.RecordBatch:
        known = table.filter(pc.is_null(table["bytes"]))
        table = table.filter(pc.is_valid(table["bytes"])).combine_chunks()
        data, offsets = text_buffer(table["bytes"])
        counts = np.diff(offsets) - length + 1
        rows = np.repeat(np.arange(len(counts)), counts)
        shift = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
        key, doc, first = (table[c].to_numpy() for c in ("key", "doc_id", "first"))
        hit = repeated_windows(key[rows], doc[rows], data, offsets[rows] + shift, length)
        rows, shift = rows[hit], shift[hit]
        runs = _joined_runs(doc[rows], first[rows] + shift, np.ones(len(rows), np.int64))
        parts = [np.concatenate([a, b]) for a, b in zip(
            runs, (known["doc_id"].to_numpy(), known["first"].to_numpy(),
                   np.ones(len(known), np.int64)), strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(p) for p in parts],
                                          names=["doc_id", "first", "windows"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch["key"].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if cut or held and len(keys) and held[-1]["key"][0].as_py() != keys[0]:
                yield settle(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            if len(keys):
                held.append(batch.slice(cut))
        if held:
            yield settle(pa.Table.from_batches(held))

    return opened.repartition("key").sortWithinPartitions("key").mapInArrow(
        run, "doc_id long, first long, windows long")


def cut_passages(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Apply repeated runs (``found``, or null) to each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed, spans = [], [], [], []
            for text, found in zip(batch["text"], batch["found"], strict=True):
                raw = text.as_buffer().to_pybytes() if text.is_valid else b""
                sizes.append(len(raw))
                if not found.is_valid:
                    kept.append(raw)
                    removed.append(0)
                    spans.append(0)
                    continue
                runs = found.values
                first = runs.field("first").to_numpy()
                change = np.zeros(len(raw) + 1, np.int32)
                np.add.at(change, first, 1)
                np.add.at(change, first + runs.field("windows").to_numpy() + length - 1, -1)
                gone = np.cumsum(change)[:-1] > 0
                kept.append(np.frombuffer(raw, np.uint8)[~gone].tobytes())
                removed.append(int(gone.sum()))
                spans.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)),
                 pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every document without the passages that a smaller doc_id already has.

    One row per input row: doc_id, n_bytes, n_removed, n_spans (removed runs)
    and ``kept`` (the remaining bytes; a cut may fall inside a character). A
    null text is empty. Texts under ``length`` bytes and rows without a doc_id
    stay whole. Repeated rows of one doc_id are the same document and don't
    match each other.
    """
    matched = saved(match_runs(find_runs(docs, length)))
    texts = docs.select("doc_id", "text")
    asked = matched.where("open").groupBy("doc_id").agg(
        F.collect_list(F.struct("key", "first", "windows", "crowded")).alias("asked"))
    # both joins take the same shuffled texts
    opened = fetch_bytes(texts.join(asked, "doc_id", "left").select("doc_id", "text", "asked"), length)
    found = (matched.where("not open").select("doc_id", "first", "windows")
             .union(sort_open_runs(opened, length))
             .groupBy("doc_id").agg(F.collect_list(F.struct("first", "windows")).alias("found")))
    return cut_passages(texts.join(found, "doc_id", "left").select("doc_id", "text", "found"), length)


def keep_first_passages(docs: DataFrame) -> DataFrame:
    """``docs``, all columns, with repeated passages cut out of ``text``.

    Halves of characters that a cut leaves behind go too, as do replacement
    characters (U+FFFD) of cut texts. ``n_chars``, if
    there, is set to the new length. Documents that lose all their text go.
    """
    cut = saved(remove_repeated_passages(docs).where("n_removed > 0")
                .select(F.col("doc_id").alias("_doc"), F.col("kept").alias("_kept")).distinct())
    text = F.when(F.col("_doc").isNull(), F.col("row.text")).otherwise(
        F.translate(F.make_valid_utf8(F.col("_kept").cast("string")), "\ufffd", ""))
    joined = docs.select(F.struct("*").alias("row")).join(cut, F.col("row.doc_id") == F.col("_doc"), "left")
    changed = joined.select(F.col("row").withField("text", text).alias("row"), "_doc")
    changed = changed.where(F.col("_doc").isNull() | (F.length(F.trim("row.text")) > 0)).select("row.*")
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def passage_digest(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated passages cost each document of ``documents``, with a checksum of the rest."""
    cut = remove_repeated_passages(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
