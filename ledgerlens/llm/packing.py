"""Pack tokenised documents into fixed-length training sequences with little padding.

Documents are cut into pieces of at most one sequence. Only the histogram of
piece lengths, at most one row per possible length, reaches the driver. There
shortest-pack-first places lengths from longest to shortest, each into the
emptiest pack that still has room, and counts how often each pattern of
lengths occurs. Pieces then find their place by rank: the n-th piece of a
length takes the n-th slot that the patterns hold for that length.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import read_table, saved

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
# Characters of white space in one run.
LONG_BLANK = 100_000

# How the vocabulary's authors split text before merging bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

PIECE_SCHEMA = ("doc_id long, start long, length int, doc_tokens long, tokens binary, "
                "task int, nth long")


def vocabulary_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def load_encoder(vocabulary: str):
    """Encoder for a vocabulary file, with the added tokens of the JSON file beside it.

    A text that holds an added token, such as an end mark, gets that token's
    single id there.
    """
    import tiktoken

    with open(os.path.splitext(vocabulary)[0] + ".json", encoding="utf-8") as described:
        added = {token["content"]: token["id"] for token in json.load(described)["added_tokens"]}

    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("documents", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens=added)


def text_encoder(vocabulary: str, added_tokens: bool = True) -> Callable[[str], list[int]]:
    """Function from a text to its ids; ``added_tokens`` says whether marks in it count as such.

    The fast library overflows its stack on very long runs of white space.
    Texts that have one are encoded by ``tokenizers``, which gives the same ids.
    """
    fast = load_encoder(vocabulary)
    fast_ids = partial(fast.encode, allowed_special="all") if added_tokens else fast.encode_ordinary

    @cache
    def thorough():
        from tokenizers import Tokenizer

        encoder = Tokenizer.from_file(os.path.splitext(vocabulary)[0] + ".json")
        encoder.encode_special_tokens = not added_tokens
        return encoder

    def encode(text: str) -> list[int]:
        if len(text) > LONG_BLANK and any(m.end() - m.start() > LONG_BLANK for m in re.finditer(r"\s+", text)):
            return thorough().encode(text, add_special_tokens=False).ids
        return fast_ids(text)

    return encode


def cut_documents(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS,
                  end_token: int = END_TOKEN) -> DataFrame:
    """Token pieces of every document: ids (little-endian unsigned 32-bit), place and length.

    A document is its text's ids and ``end_token``; a null text is an empty
    one. ``task`` and ``nth`` number the pieces of one length within a task.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(vocabulary)
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.array([*encode(text.as_py() or ""), end_token], "<u4")
                for start in range(0, len(ids), size):
                    piece = ids[start:start + size]
                    rows.append((doc_id.as_py(), start, len(piece), len(ids), piece.tobytes(),
                                 task, seen[len(piece)]))
                    seen[len(piece)] += 1
                    held += len(piece)
                if held > 1 << 22:
                    yield _pieces(rows)
                    rows, held = [], 0
            if rows:
                yield _pieces(rows)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA)


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.int32(), pa.int64())
    names = ("doc_id", "start", "length", "doc_tokens", "tokens", "task", "nth")
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)],
        names=list(names))


def shortest_pack_first(histogram: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths that fill packs of ``size``, with how often each is used.

    Goes through the lengths from longest to shortest. Packs with equal room
    and equal contents are handled as one entry with a count, so the work
    depends on the number of lengths, not of pieces.
    """
    by_room: dict[int, list[list]] = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max((r for r, packs in by_room.items() if packs and r >= length), default=None)
            if room is None:
                each = size // length
                whole, rest = divmod(left, each)
                if whole:
                    by_room[size - each * length].append([(length,) * each, whole])
                if rest:
                    by_room[size - rest * length].append([(length,) * rest, 1])
                break
            pattern, count = by_room[room].pop()
            used = min(left, count)
            if used < count:
                by_room[room].append([pattern, count - used])
            by_room[room - length].append([(*pattern, length), used])
            left -= used
    return [(pattern, count) for packs in by_room.values() for pattern, count in packs]


def pattern_slots(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple]:
    """Rows (length, first, last, per_pack, sequence, offset): the slots of each pattern.

    Slot numbers ``first`` to ``last`` of a length lie in consecutive
    sequences from ``sequence`` on, ``per_pack`` in each, from ``offset`` on.
    """
    rows, taken, sequence = [], Counter(), 0
    for pattern, count in patterns:
        offset = 0
        for length, per_pack in Counter(pattern).items():
            first = taken[length]
            taken[length] += count * per_pack
            rows.append((length, first, taken[length] - 1, per_pack, sequence, offset))
            offset += length * per_pack
        sequence += count
    return rows


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces (``length``, ``task``, ``nth``)."""
    counts = pieces.groupBy("length", "task").agg((F.max("nth") + 1).alias("_n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(
        Window.unboundedPreceding, -1)
    before = counts.select(F.col("length").alias("_length"), F.col("task").alias("_task"),
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    histogram = {row["length"]: row["n"] for row in
                 counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    slots = pieces.sparkSession.createDataFrame(
        pattern_slots(shortest_pack_first(histogram, size)),
        "_slot_length int, _first long, _last long, _per_pack int, _sequence long, _offset long")
    rank = F.col("_before") + F.col("nth")
    # the slot table depends on the number of lengths, which the sequence length bounds
    return (pieces.join(before, (F.col("length") == F.col("_length"))
                        & (F.col("task") == F.col("_task")))
            .withColumn("_rank", rank)
            .join(F.broadcast(slots), (F.col("length") == F.col("_slot_length"))
                  & F.col("_rank").between(F.col("_first"), F.col("_last")))
            .withColumn("_at", F.col("_rank") - F.col("_first"))
            .select(*pieces.columns,
                    (F.col("_sequence") + F.expr("_at div _per_pack")).alias("sequence_id"),
                    (F.col("_offset") + F.expr("_at % _per_pack") * F.col("length"))
                    .cast("long").alias("offset")))


def pack_documents(docs: DataFrame, vocabulary: str | None = None,
                   size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of all documents with their tokens and their place in the sequences.

    One row per piece. Empty and null texts take one token, the end token. An
    empty table gives no rows. Repeated rows are packed once each.
    """
    pieces = saved(cut_documents(docs, vocabulary or vocabulary_file(), size))
    return pack(pieces, size).drop("task", "nth")


def packed_digest(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Placement of every piece with a checksum in place of its tokens."""
    pieces = saved(cut_documents(docs, vocabulary or vocabulary_file()))
    narrow = pieces.select("doc_id", "start", F.col("length"), F.crc32("tokens").alias("ids_crc32"),
                           "doc_tokens", "task", "nth")
    return pack(narrow).select("doc_id", "start", F.col("length").cast("long").alias("length"),
                               "ids_crc32", "doc_tokens", "sequence_id", "offset")


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the whole ``documents`` table into sequences of 2048 tokens."""
    return packed_digest(read_table(spark, folder, "documents"))
