"""Audit samples of current orders."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.plans import facts
from ledgerlens.sources.tables import SalesTables


def stratified_sample(orders: DataFrame, strata: str, k: int, seed: int) -> DataFrame:
    """Up to k rows per stratum, every subset of that size equally likely.

    Each row gets a pseudo-random key from a hash of its order id and the
    seed, and each stratum keeps its k smallest keys. The key depends only on
    the row, so a retried task draws the same sample, and ``row_number() <= k``
    is planned as a group limit before the shuffle: a stratum holding most
    orders sends at most k rows per task.
    """
    key = F.xxhash64(F.lit(seed), F.col("sales_order_id"))
    w = Window.partitionBy(strata).orderBy(key, F.col("sales_order_id"))
    return (orders.withColumn("_draw", F.row_number().over(w))
                  .where(F.col("_draw") <= k).drop("_draw"))


def stratified_order_sample(spark: SparkSession, root: str, k: int = 100,
                            seed: int | None = None) -> DataFrame:
    """An audit sample of up to k current orders per territory (NULL is a stratum)."""
    seed = random.randrange(1 << 62) if seed is None else seed
    o = facts.orders(SalesTables(spark, root), ["territory_id", "order_date", "total_due"])
    return stratified_sample(o, "territory_id", k, seed).select(
        "sales_order_id", "territory_id", "order_date", "total_due")
