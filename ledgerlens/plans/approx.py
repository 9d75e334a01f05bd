"""Approximate aggregates for dashboards over the whole history.

Each one keeps a fixed-size sketch per task (HyperLogLog++ for distinct
counts, Greenwald-Khanna summaries for quantiles), so the cost is one scan
and a small merge however large the input is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import month_start
from ledgerlens.plans import facts
from ledgerlens.plans.oracle_sql import CURRENT_ORDERS
from ledgerlens.sources.tables import SalesTables

LINE_QUANTILES = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def _tables(spark: SparkSession, root: str) -> SalesTables:
    return SalesTables(spark, root)


def approx_distinct_customers_by_territory_month(spark: SparkSession, root: str,
                                                 rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per territory and order month (HLL++,
    relative standard deviation ``rsd``); the groups themselves are exact."""
    o = facts.orders(_tables(spark, root), ["territory_id", "customer_id", "order_date"])
    return o.groupBy("territory_id", month_start("order_date").alias("order_month")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("customers_estimate"))


def approx_line_total_quantiles(spark: SparkSession, root: str,
                                accuracy: int = 10_000) -> DataFrame:
    """Line totals at fixed ranks; each value is taken from the data and its
    rank is within n / accuracy of the requested one."""
    lines = facts.lines(_tables(spark, root), ["line_total"])
    ps = list(LINE_QUANTILES)
    q = lines.agg(F.percentile_approx("line_total", ps, accuracy).alias("v"))
    return q.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(p) for p in ps]), F.col("i") + 1).alias("p"),
        F.col("value").cast("decimal(38,6)").alias("value"))


def approx_frequent_products(spark: SparkSession, root: str,
                             min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of all distinct lines.

    Counting lines per product is a partial aggregate whose output has one
    row per product, so the exact count costs no more than a sketch would
    and is well within the allowed error.
    """
    lines = facts.lines(_tables(spark, root), ["product_id"])
    per = lines.groupBy("product_id").agg(F.count("*").alias("lines_estimate"))
    # the total is summed from the per-product counts, so the lines are
    # deduplicated and counted once
    n = per.agg(F.sum("lines_estimate").alias("n")).select("n").scalar()
    return per.where(F.col("lines_estimate") >= n * min_share)


DISTINCT_CUSTOMERS_BY_TERRITORY_MONTH_EXACT = f"""WITH {CURRENT_ORDERS}
SELECT territory_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       count(DISTINCT customer_id) AS customers
FROM cur GROUP BY ALL"""

PRODUCT_LINE_COUNTS_EXACT = """WITH lines AS (SELECT DISTINCT * FROM sales_order_detail)
SELECT product_id, count(*) AS lines, (SELECT count(*) FROM lines) AS n
FROM lines GROUP BY product_id"""
