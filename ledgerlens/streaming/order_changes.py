"""What each micro-batch of the order header feed changes.

A running table over orders must take back what an order added before a
revision changed or moved it. Per micro-batch, the orders it touches are
joined with their last stored version, and each order that changed is written
with its version before and after. The running table then gets, per key, the
sum of those changes: -1 for each version left, +1 for each version taken.
Only the columns of ``VERSION`` are stored, never whole order rows, and merged
folders keep the number of folders that a micro-batch reads small.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.compaction import merged_span
from ledgerlens.sources.schemas import SCHEMAS
from ledgerlens.streaming.changelog import new_attempt, read_changelog

ORDER = "sales_order_id"
# the revision comes first, so the greatest struct is the current version
VERSION = ["revision_number", "territory_id", "customer_id", "order_date", "total_due"]

_HEADER = SCHEMAS["sales_order_header"]
_VERSION_TYPE = T.StructType([T.StructField(c, _HEADER[c].dataType) for c in VERSION]
                             + [T.StructField("first_arrival", _HEADER["modified_date"].dataType)])
CHANGES = T.StructType([T.StructField(ORDER, T.LongType()),
                        T.StructField("before", _VERSION_TYPE),
                        T.StructField("after", _VERSION_TYPE)])


def order_versions(header: DataFrame) -> DataFrame:
    """Per order its highest revision and the earliest arrival among its rows."""
    return (header.groupBy(ORDER)
            .agg(F.max(F.struct(*VERSION)).alias("_top"), F.min("modified_date").alias("_arrival"))
            .select(ORDER, F.col("_top").withField("first_arrival", F.col("_arrival")).alias("_new")))


def last_versions(changes: DataFrame) -> DataFrame:
    """(order, after): each order's version after its latest change."""
    return changes.groupBy(ORDER).agg(F.max_by("after", "batch_id").alias("after"))


def order_changes(header: DataFrame, earlier: DataFrame) -> DataFrame:
    """Orders that the rows of ``header`` change, given all ``earlier`` changes."""
    incoming = order_versions(header)
    stored = (last_versions(earlier.join(incoming.select(ORDER), ORDER, "left_semi"))
              .withColumnRenamed("after", "before"))
    keep = F.col("before.revision_number") >= F.col("_new.revision_number")
    after = (F.when(keep, F.col("before")).otherwise(F.col("_new"))
             .withField("first_arrival", F.least("before.first_arrival", "_new.first_arrival")))
    return (incoming.join(stored, ORDER, "left").select(ORDER, "before", after.alias("after"))
            .where(~F.col("before").eqNullSafe(F.col("after"))))


def signed_versions(changes: DataFrame) -> DataFrame:
    """One row per version left (sign -1) or taken (sign +1)."""
    sides = [F.struct(F.lit(sign).alias("sign"), F.col(side).alias("version"))
             for sign, side in ((-1, "before"), (1, "after"))]
    return (changes.select(F.explode(F.array(*sides)).alias("_side"))
            .where(F.col("_side.version").isNotNull())
            .select("_side.sign", "_side.version.*"))


class RunningTableSink:
    """``foreachBatch`` target that keeps a running table over current orders.

    Changes are worked out against earlier micro-batches only, so a retried
    micro-batch writes the same rows again as another attempt.
    """

    def __init__(self, changes: str, output: str, running: Callable[[DataFrame], DataFrame]):
        self.changes, self.output, self.running = changes, output, running

    def __call__(self, header: DataFrame, batch_id: int) -> None:
        spark = header.sparkSession
        earlier = read_changelog(spark, self.changes, CHANGES, before=batch_id)
        path = new_attempt(self.changes, batch_id)
        order_changes(header, earlier).write.parquet(path)
        written = spark.read.schema(CHANGES).parquet(path)
        self.running(signed_versions(written)).write.parquet(new_attempt(self.output, batch_id))
        span = merged_span(batch_id)
        if span > 1:  # later micro-batches ask only for an order's last version
            recent = read_changelog(spark, self.changes, CHANGES, before=batch_id + 1, first=batch_id + 1 - span)
            last_versions(recent).select(ORDER, F.lit(None).cast(_VERSION_TYPE).alias("before"), "after") \
                .write.parquet(new_attempt(self.changes, batch_id, span))
