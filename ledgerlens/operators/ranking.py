"""Exact ranking over whole tables.

Ranking functions over a window without a partition key run in one task.
That is fine for tables of fixed, small size such as territories, and wrong
for customers or products, whose number grows with the data. For those,
``global_positions`` computes each row's exact position in a total order
without gathering the table:

1. range-partition on the sort key plus a unique key, so ties are spread;
2. sort each partition and stamp rows with ``monotonically_increasing_id``,
   whose upper bits are the partition index and lower bits the position in
   the partition;
3. checkpoint, so a recomputation after a lost executor cannot move rows;
4. count rows per partition (one row per partition), turn the counts into
   offsets, and broadcast them: position = offset + local index + 1.

``ntile``, ties-share-lowest ``rank``, ``percent_rank`` and exact
interpolated percentiles all follow from positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_dir

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def ntile_of_position(position: str | Column, n: str | Column, k: int) -> Column:
    """ntile(k) of a 1-based position among n rows.

    With q = n div k and e = n mod k, the first e tiles hold q + 1 rows and
    the rest q, which is how SQL's NTILE splits a remainder.
    """
    r = F.col(position) if isinstance(position, str) else position
    cnt = F.col(n) if isinstance(n, str) else n
    q = F.floor(cnt / k)
    e = cnt - q * k
    big = e * (q + 1)
    tile = F.when(r <= big, F.floor((r - 1) / (q + 1)) + 1) \
            .otherwise(e + F.floor((r - 1 - big) / q) + 1)
    return tile.cast("int")


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def global_positions(df: DataFrame, order: Sequence[Column], *,
                     position: str = "_position", count: str = "_count",
                     partition: str = "_range_partition", local: str = "_local",
                     num_partitions: int | None = None) -> DataFrame:
    """Add the exact 1-based position of every row in ``order`` and the row count.

    ``order`` must end with a unique key so the order is total. The result
    also keeps the range partition index and the position inside it.
    """
    checkpoint_dir(df.sparkSession)
    n_parts = _partitions(df, num_partitions)
    stamped = (df.repartitionByRange(n_parts, *order)
                 .sortWithinPartitions(*order)
                 .withColumn("_row_stamp", F.monotonically_increasing_id())
                 .checkpoint(eager=True))
    stamped = (stamped
               .withColumn(partition, F.shiftright("_row_stamp", _LOCAL_BITS))
               .withColumn(local, F.col("_row_stamp").bitwiseAND(F.lit(_LOCAL_MASK)))
               .drop("_row_stamp"))
    counts = stamped.groupBy(partition).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy(partition).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        partition,
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(Window.partitionBy()).alias(count))
    # one row per range partition: a size bounded by the partition count
    return (stamped.join(F.broadcast(offsets), partition)
                   .withColumn(position, F.col("_offset") + F.col(local) + 1)
                   .drop("_offset"))


def distributed_ntile(df: DataFrame, k: int, order: Sequence[Column], out: str,
                      num_partitions: int | None = None) -> DataFrame:
    """Exact ntile(k) over the whole table in ``order`` (ending with a unique key)."""
    positioned = global_positions(df, order, num_partitions=num_partitions)
    return (positioned.withColumn(out, ntile_of_position("_position", "_count", k))
                      .drop("_position", "_count", "_range_partition", "_local"))


def distributed_rank(df: DataFrame, value: str, key: Sequence[str], out: str,
                     ascending: bool = True, with_count: str | None = None,
                     num_partitions: int | None = None) -> DataFrame:
    """SQL RANK() by ``value``: ties share the lowest rank; NULL sorts lowest.

    Rows equal in ``value`` are contiguous in the range order, so the rank of
    a value is the least position among its rows. That least position is
    found per (range partition, value) and then per value, so no group is
    larger than the number of range partitions, and the result joins back on
    (range partition, value), a group no larger than one range partition.
    """
    v = F.col(value).asc_nulls_first() if ascending else F.col(value).desc_nulls_last()
    order = [v, *[F.col(k).asc() for k in key]]
    positioned = global_positions(df, order, num_partitions=num_partitions)
    part_firsts = (positioned.groupBy(F.col("_range_partition").alias("_rp"),
                                      F.col(value).alias("_rv"))
                             .agg(F.min("_position").alias("_part_first")))
    value_firsts = part_firsts.groupBy(F.col("_rv").alias("_vv")).agg(
        F.min("_part_first").alias(out))
    firsts = part_firsts.join(value_firsts, F.col("_rv").eqNullSafe(F.col("_vv"))) \
                        .select("_rp", "_rv", out)
    joined = positioned.join(
        firsts, (F.col("_range_partition") == F.col("_rp")) & F.col(value).eqNullSafe(F.col("_rv")))
    extra = [F.col(out).cast("long").alias(out)]
    if with_count:
        extra.append(F.col("_count").alias(with_count))
    return joined.select(*df.columns, *extra)


def distributed_percent_rank(df: DataFrame, value: str, key: Sequence[str],
                             out: str, num_partitions: int | None = None) -> DataFrame:
    """(rank - 1) / (n - 1) over the whole table; a lone row gets 0."""
    ranked = distributed_rank(df, value, key, "_rank", with_count="_n",
                              num_partitions=num_partitions)
    pr = F.when(F.col("_n") > 1, (F.col("_rank") - 1) / (F.col("_n") - 1)).otherwise(F.lit(0.0))
    return ranked.withColumn(out, pr.cast("double")).drop("_rank", "_n")


def exact_percentiles(df: DataFrame, value: str, ps: Sequence[float], *,
                      key: Sequence[str], p_col: str = "p",
                      out: str = "value", num_partitions: int | None = None) -> DataFrame:
    """Linearly interpolated percentiles of a column over the whole table.

    For each p the value is interpolated at 0-based position p * (n - 1) of
    the ascending non-NULL values, as ``percentile_cont`` does. ``key`` is a
    unique key that spreads equal values over range partitions. Only the two
    rows around each position leave their partitions. Returns one row per p,
    and no rows when the column has no values.
    """
    vals = df.where(F.col(value).isNotNull()).select(
        F.col(value).cast("double").alias("_v"), *key)
    positioned = global_positions(vals, [F.col("_v").asc(), *[F.col(k).asc() for k in key]],
                                  num_partitions=num_partitions)
    counts = positioned.groupBy("_range_partition").agg(F.max("_count").alias("_count")) \
                       .agg(F.max("_count").alias("_count"))
    probes = (counts.where(F.col("_count") > 0)
                    .select(F.explode(F.array(*[F.lit(float(p)) for p in ps])).alias(p_col),
                            "_count")
                    .withColumn("_h", F.col(p_col) * (F.col("_count") - 1))
                    .withColumn("_lo", (F.floor("_h") + 1).cast("long"))
                    .withColumn("_hi", (F.ceil("_h") + 1).cast("long")))
    lo = positioned.select(F.col("_position").alias("_lo"), F.col("_v").alias("_vlo"))
    hi = positioned.select(F.col("_position").alias("_hi"), F.col("_v").alias("_vhi"))
    # the probe frame holds one row per requested p
    picked = F.broadcast(probes).join(lo, "_lo").join(hi, "_hi")
    frac = F.col("_h") - (F.col("_lo") - 1)
    return picked.select(
        p_col, (F.col("_vlo") + frac * (F.col("_vhi") - F.col("_vlo"))).alias(out))


def small_percentile(value: str | Column, p: float) -> Column:
    """Exact interpolated percentile for tables of fixed, small size."""
    v = F.col(value) if isinstance(value, str) else value
    return F.percentile(v.cast("double"), F.lit(p))


def percent_rank_score(value: str) -> Column:
    """round(100 * percent_rank, 2) over a small table, as DECIMAL(5,2).

    Ties share the lowest rank, NULL sorts lowest and a lone row scores 0.
    """
    pr = F.percent_rank().over(Window.orderBy(F.col(value).asc_nulls_first()))
    return F.round((pr * 100).cast("decimal(38,18)"), 2).cast("decimal(5,2)")


def global_running_sum(df: DataFrame, order: Sequence[Column], value: str, out: str,
                       total: str | None = None,
                       num_partitions: int | None = None) -> DataFrame:
    """Running sum of ``value`` in ``order`` (ending with a unique key), row included.

    Each range partition sums its own rows in order; the totals of earlier
    partitions, one row per partition, are added back as an offset.
    """
    positioned = global_positions(df, order, num_partitions=num_partitions)
    inside = Window.partitionBy("_range_partition").orderBy("_local") \
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local_sums = positioned.withColumn("_local_sum", F.sum(value).over(inside))
    part_sums = positioned.groupBy("_range_partition").agg(F.sum(value).alias("_part_sum"))
    before = Window.orderBy("_range_partition").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_sums.select(
        "_range_partition",
        F.sum("_part_sum").over(before).alias("_sum_offset"),
        F.sum("_part_sum").over(Window.partitionBy()).alias("_sum_total"))
    running = F.coalesce(F.col("_sum_offset"), F.lit(0)) + F.col("_local_sum")
    result = local_sums.join(F.broadcast(offsets), "_range_partition") \
                       .withColumn(out, running.cast(df.schema[value].dataType))
    keep = [*df.columns, out]
    if total:
        result = result.withColumn(total, F.col("_sum_total"))
        keep.append(total)
    return result.select(*keep, "_position")
