"""What the text operators share: saved tables, sized joins and byte-level text access."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_dir

# Largest number of narrow rows that a join may send to every executor.
BROADCAST_ROWS = 500_000

# Spark setting that removes a query's shuffle files when the query ends, not at some later garbage collection.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# What separates words: space, tab, line feed, vertical tab, form feed, return.
WORD_BREAK_PATTERN = r"[ \t\n\x0B\f\r]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def limit_batches(spark: SparkSession, size: str = "8m") -> None:
    """From now on hand rows to Python in batches of at most ``size``.

    By default a batch has up to 10,000 rows, which for long texts takes far
    more memory than the work on them.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Unlike ``checkpoint()`` the files are columnar and compressed, so later
    steps read only the columns they need. What was shuffled for the table is
    removed from disk once it is written.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``checkpoint()`` with the shared folder made sure of first."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def sized(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Checkpoint a narrow table and mark it for broadcast if it has at most ``rows`` rows.

    A larger table is left to a shuffle join, so the result is the same either way.
    """
    kept = checkpointed(df)
    return F.broadcast(kept) if kept.count() <= rows else kept


def drop_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is in ``rejected`` (a doc_id column)."""
    gone = rejected.select(F.col("doc_id").alias("_gone"))
    return docs.join(sized(gone), docs["doc_id"] == F.col("_gone"), "left_anti")


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the n + 1 offsets of its rows, without copying.

    A null reads as an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, places, data = column.buffers()
    if places is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    ends = np.frombuffer(places, np.int64 if wide else np.int32)
    ends = ends[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


def row_blocks(offsets: np.ndarray, limit: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Runs of whole rows of about ``limit`` bytes; a longer row comes alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


# Bytes of words that also end at ASCII punctuation: digits, letters and all of UTF-8 beyond ASCII.
_IS_TERM = np.zeros(256, bool)
_IS_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
# Bytes of words that end only at white space.
IS_WORD = np.ones(256, bool)
IS_WORD[[*b" \t\n\x0b\f\r"]] = False
# Byte translation that turns A-Z into a-z.
LOWER_TABLE = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_LOWER = np.frombuffer(LOWER_TABLE, np.uint8)
_BYTE_VALUES = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) \
    + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class SliceHash:
    """Hash any slice of a byte buffer in constant time, equal bytes to equal hashes.

    Sums byte values times powers of an odd base, modulo 2**64.
    """

    _powers = np.ones(1, np.uint64)
    _inverse = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        cls, n = type(self), len(data) + 1
        if len(cls._powers) < n:
            up = np.full(n, _BASE, np.uint64)
            down = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
            up[0] = down[0] = 1
            cls._powers, cls._inverse = np.cumprod(up), np.cumprod(down)
        self._sums = np.zeros(n, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * cls._powers[:n - 1], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mixed((self._sums[stops] - self._sums[starts]) * self._inverse[starts])


def term_spans(data: np.ndarray, offsets: np.ndarray,
               kind: np.ndarray = _IS_TERM) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and stop byte of every term, and the number of terms before each row.

    Terms are runs of the bytes in ``kind``: by default ASCII letters and
    digits and all characters beyond ASCII.
    The last array has one more entry than there are rows. Terms never cross rows.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = kind[data]
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] |= inside[1:-1][edges]
    closes[edges - 1] |= inside[1:-1][edges - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def term_hashes(data: np.ndarray, offsets: np.ndarray,
                kind: np.ndarray = _IS_TERM) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every term, A-Z lower-cased, and the number of terms before each row."""
    starts, stops, rows = term_spans(data, offsets, kind)
    return SliceHash(lower_ascii(data))(starts, stops), rows
