"""A current-row table maintained by merging batches in arrival order.

A batch row inserts a new key, or replaces the stored row when its revision
is higher; equal or lower revisions change nothing. Each merge writes only
the rows that win against the stored table, as a new folder
``batches/seq=<n>/attempt=<uuid>``, and then publishes a small marker file
recording the batch name and that folder. The table is the winning rows of
all recorded batches; since a winner always carries a higher revision than
what it replaces, the row from the latest batch per key is current. Now and
then a merge also writes one folder with the current rows of several batches
(``ledgerlens.operators.compaction``), so that later ones read few folders.

Files are only ever added. A stop before the marker leaves an unrecorded
folder that nothing reads; a rerun skips recorded batches and resumes with
the first unrecorded one, so no batch is applied twice.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.compaction import covering_folders, merged_span


class RevisionTable:
    """Rows keyed by ``key``; a row replaces the stored one if ``version`` is higher."""

    def __init__(self, spark: SparkSession, target: str, schema: T.StructType,
                 key: str = "sales_order_id", version: str = "revision_number"):
        self.spark, self.target, self.schema = spark, target.rstrip("/"), schema
        self.key, self.version = key, version
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.target).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration())
        self._markers: list[dict] = []
        self._merged: dict[int, dict[int, str]] = {}
        for marker in self._read_markers():
            self._remember(marker)

    def _read_markers(self) -> list[dict]:
        folder = self._path(f"{self.target}/applied")
        if not self._fs.exists(folder):
            return []
        marks = []
        for status in self._fs.listStatus(folder):
            name = status.getPath().getName()
            if not name.endswith(".json"):
                continue
            stream = self._fs.open(status.getPath())
            try:
                reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                    self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
                marks.append(json.loads(reader.readLine()))
            finally:
                stream.close()
        return sorted(marks, key=lambda m: m["seq"])

    def _remember(self, marker: dict) -> None:
        span = marker.get("span", 1)
        self._merged.setdefault(marker["seq"], {})[span] = marker["path"]
        if span == 1:
            self._markers.append(marker)

    def _publish(self, marker: dict) -> None:
        """Write the marker under a temporary name and rename it into place."""
        final = self._path(f"{self.target}/applied/{marker['seq']:06d}-{marker.get('span', 1)}.json")
        temp = self._path(f"{self.target}/applied/_{uuid.uuid4().hex}.tmp")
        out = self._fs.create(temp, False)
        try:
            out.write(bytearray(json.dumps(marker).encode("utf-8")))
        finally:
            out.close()
        if not self._fs.rename(temp, final):
            raise RuntimeError(f"could not record {marker['path']} at {final}")
        self._remember(marker)

    def applied(self) -> list[str]:
        """Recorded batches in the order they were applied."""
        return [m["batch"] for m in self._markers]

    def folders(self, first: int = 0) -> list[str]:
        """The folders that hold the rows of all recorded batches from ``first`` on."""
        return covering_folders(first, len(self._markers) - 1, lambda seq: self._merged.get(seq, {}))

    def _winners(self, first: int = 0) -> DataFrame | None:
        if not self._markers:
            return None
        fields = self.schema.fields + [T.StructField("seq", T.LongType()),
                                       T.StructField("attempt", T.StringType())]
        return (self.spark.read.option("basePath", f"{self.target}/batches")
                .schema(T.StructType(fields))
                .parquet(*self.folders(first)))

    def table(self, first: int = 0) -> DataFrame:
        """The current rows: per key, the row of the latest recorded batch (from ``first`` on)."""
        rows = self._winners(first)
        if rows is None:
            return self.spark.createDataFrame([], self.schema)
        w = Window.partitionBy(self.key).orderBy(F.col("seq").desc())
        return (rows.withColumn("_rank", F.row_number().over(w))
                    .where(F.col("_rank") == 1).select(*self.schema.fieldNames()))

    def merge(self, name: str, batch: DataFrame) -> bool:
        """Merge one batch unless it is already recorded; True if it was merged."""
        if name in self.applied():
            return False
        w = Window.partitionBy(self.key).orderBy(F.col(self.version).desc())
        best = (batch.withColumn("_rank", F.row_number().over(w))
                     .where(F.col("_rank") == 1).drop("_rank"))
        rows = self._winners()
        if rows is None:
            winners = best.select(*self.schema.fieldNames())
        else:
            # only the key and revision columns are read, and the maximum
            # per key is combined map-side
            stored = rows.groupBy(F.col(self.key).alias("_k")).agg(
                F.max(self.version).alias("_stored"))
            winners = (best.join(stored, best[self.key] == stored["_k"], "left")
                           .where(F.col("_stored").isNull()
                                  | (F.col(self.version) > F.col("_stored")))
                           .select(*self.schema.fieldNames()))
        seq = len(self._markers)
        path = f"{self.target}/batches/seq={seq}/attempt={uuid.uuid4().hex}"
        winners.write.parquet(path)
        self._publish({"seq": seq, "batch": name, "path": path})
        span = merged_span(seq)
        if span > 1:
            path = f"{self.target}/batches/seq={seq}/attempt={uuid.uuid4().hex}"
            self.table(first=seq + 1 - span).write.parquet(path)
            self._publish({"seq": seq, "span": span, "path": path})
        return True


def merge_in_order(spark: SparkSession, batches: Iterable[tuple[str, DataFrame]], target: str,
                   schema: T.StructType, **keys) -> DataFrame:
    """Merge named batches in order into the table at ``target``; return the table."""
    table = RevisionTable(spark, target, schema, **keys)
    for name, df in batches:
        table.merge(name, df)
    return table.table()
