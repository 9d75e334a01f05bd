"""A folder of micro-batch outputs that survives retries without rewriting.

Each micro-batch writes its rows to ``<target>/batch_id=<n>/attempt=<uuid>``.
A retried batch (after a crash between the write and the checkpoint commit)
writes a new attempt instead of replacing the old one; since a micro-batch
is recomputed from the same offsets and state, every finished attempt of a
batch holds the same rows, and readers take exactly one finished attempt per
batch. Nothing is ever deleted, so nothing half-written can be observed.

An attempt may also be merged: ``attempt=merged-<span>-<uuid>`` stands for the
last ``span`` micro-batches (``ledgerlens.operators.compaction``).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.compaction import covering_folders


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def new_attempt(target: str, batch_id: int, span: int = 1) -> str:
    """An unused folder for one attempt at a micro-batch, or at merging the last ``span``."""
    merged = f"merged-{span}-" if span > 1 else ""
    return f"{target}/batch_id={batch_id}/attempt={merged}{uuid.uuid4().hex}"


class ChangelogSink:
    """``foreachBatch`` target that appends each micro-batch, reduced by
    ``reduce`` if given, as its own attempt."""

    def __init__(self, target: str, reduce: Callable[[DataFrame], DataFrame] | None = None):
        self.target = target.rstrip("/")
        self.reduce = reduce

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        rows = self.reduce(df) if self.reduce else df
        rows.write.parquet(new_attempt(self.target, batch_id))


def finished_attempts(spark: SparkSession, target: str, before: int | None = None, first: int = 0) -> list[str]:
    """Finished folders that hold every micro-batch from ``first`` on, below ``before`` if given, once."""
    jvm, fs, root = _fs(spark, target)
    if not fs.exists(root):
        return []
    if before is None:
        names = [status.getPath().getName() for status in fs.listStatus(root)]
        before = max((int(n.removeprefix("batch_id=")) for n in names if n.startswith("batch_id=")), default=-1) + 1

    def finished(batch_id: int) -> dict[int, str]:
        folder, found = jvm.org.apache.hadoop.fs.Path(f"{target}/batch_id={batch_id}"), {}
        for attempt in sorted(s.getPath().toString() for s in fs.listStatus(folder)) if fs.exists(folder) else []:
            kind = attempt.rpartition("attempt=")[2].split("-")
            if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{attempt}/_SUCCESS")):
                found.setdefault(int(kind[1]) if kind[0] == "merged" else 1, attempt)
        return found

    return covering_folders(first, before - 1, finished)


def read_changelog(spark: SparkSession, target: str, schema: T.StructType,
                   before: int | None = None, first: int = 0) -> DataFrame:
    """All finished micro-batch outputs from ``first`` on (below ``before`` if given), with their ``batch_id``."""
    paths = finished_attempts(spark, target, before, first)
    if not paths:
        return spark.createDataFrame(
            [], T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())]))
    df = spark.read.option("basePath", target).schema(
        T.StructType(schema.fields + [T.StructField("batch_id", T.LongType()),
                                      T.StructField("attempt", T.StringType())])).parquet(*paths)
    return df.drop("attempt")


def latest_per_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """For each key, its row from the latest micro-batch that emitted it.

    ``row_number() = 1`` runs as a group limit before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return (changes.withColumn("_latest", F.row_number().over(w))
                   .where(F.col("_latest") == 1).drop("_latest", "batch_id"))
