"""The distributed ranking operators agree with Spark's single-task windows
on data with ties and NULLs, whatever the partitioning."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.operators.ranking import (distributed_ntile, distributed_percent_rank,
                                          distributed_rank, exact_percentiles, global_running_sum,
                                          ntile_of_position)


def _data(spark, n, seed, distinct=7, nulls=True):
    rnd = random.Random(seed)
    rows = [(i, None if nulls and rnd.random() < 0.1 else rnd.randrange(distinct))
            for i in range(n)]
    return spark.createDataFrame(rows, "id long, v long").repartition(5)


@pytest.mark.parametrize("n,k,parts", [(1, 3, 2), (10, 3, 3), (37, 4, 5), (200, 10, 7), (61, 3, 1)])
def test_ntile_matches_window(spark, n, k, parts):
    df = _data(spark, n, n + k)
    order = [F.col("v").asc_nulls_first(), F.col("id").asc()]
    expect = dict(df.select("id", F.ntile(k).over(Window.orderBy(*order)).alias("t")).collect())
    got = dict(distributed_ntile(df, k, order, "t", num_partitions=parts).select("id", "t").collect())
    assert got == expect


def test_ntile_formula_small_counts(spark):
    for n in range(1, 40):
        for k in (3, 4, 10):
            df = spark.range(1, n + 1).withColumnRenamed("id", "r")
            got = [r.t for r in df.select(ntile_of_position("r", F.lit(n), k).alias("t"))
                   .orderBy("r").collect()]
            expect = [r.t for r in df.select(F.ntile(k).over(Window.orderBy("r")).alias("t"))
                      .orderBy("r").collect()]
            assert got == expect, (n, k)


@pytest.mark.parametrize("n,parts", [(1, 1), (25, 3), (150, 6)])
def test_rank_and_percent_rank(spark, n, parts):
    df = _data(spark, n, n, distinct=5)
    w = Window.orderBy(F.col("v").asc_nulls_first())
    expect_rank = dict(df.select("id", F.rank().over(w).alias("r")).collect())
    expect_pr = dict(df.select("id", F.percent_rank().over(w).alias("p")).collect())
    got_rank = dict(distributed_rank(df, "v", ["id"], "r", num_partitions=parts)
                    .select("id", "r").collect())
    got_pr = dict(distributed_percent_rank(df, "v", ["id"], "p", num_partitions=parts)
                  .select("id", "p").collect())
    assert got_rank == expect_rank
    assert got_pr == pytest.approx(expect_pr)


@pytest.mark.parametrize("n", [1, 2, 5, 101])
def test_exact_percentiles(spark, n):
    df = _data(spark, n, 3 * n, distinct=1000)
    ps = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = dict(exact_percentiles(df, "v", ps, key=["id"], num_partitions=4).collect())
    vals = df.where("v IS NOT NULL")
    if vals.count() == 0:
        assert got == {}
        return
    for p in ps:
        expect = vals.select(F.percentile(F.col("v").cast("double"), F.lit(p))).first()[0]
        assert got[p] == pytest.approx(expect)


def test_running_sum(spark):
    df = _data(spark, 300, 9, distinct=50, nulls=False)
    order = [F.col("v").desc(), F.col("id").asc()]
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    expect = dict(df.select("id", F.sum("v").over(w).alias("s")).collect())
    got = dict(global_running_sum(df, order, "v", "s", num_partitions=6).select("id", "s").collect())
    assert got == expect
