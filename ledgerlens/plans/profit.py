"""What products really earned: gross profit after discounts, and what changes of their
standard cost did to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import ratio
from ledgerlens.plans import facts
from ledgerlens.plans.oracle_sql import CURRENT_ORDERS, DISTINCT_LINES
from ledgerlens.plans.oracle_sql import ratio as sql_ratio
from ledgerlens.sources.tables import SalesTables


def profitability(t: SalesTables) -> DataFrame:
    """Quantity, revenue, cost and profit per product and order year, and lines sold below cost.

    A product sells at few different prices, so lines are first counted per
    year, quantity and total. A product on a tenth of all lines then meets the
    catalogue with few rows.
    """
    sold = (facts.order_lines(t, ["order_date"], ["product_id", "order_qty", "line_total"])
            .groupBy("product_id", F.year("order_date").alias("order_year"), "order_qty", "line_total")
            .agg(F.count("*").alias("lines"))
            .join(t.product.select("product_id", "standard_cost"), "product_id"))
    cost = F.col("standard_cost") * F.col("order_qty")
    lines = F.col("lines").cast("decimal(18,0)")
    sums = sold.groupBy("product_id", "order_year").agg(
        F.sum(F.col("order_qty") * F.col("lines")).alias("quantity"),
        F.sum((F.col("line_total").cast("decimal(19,6)") * lines)).cast("decimal(38,6)").alias("revenue"),
        F.sum(F.col("standard_cost") * (F.col("order_qty") * F.col("lines")).cast("decimal(18,0)"))
         .cast("decimal(38,4)").alias("cost"),
        F.sum(F.when(F.col("line_total") < cost, F.col("lines")).otherwise(0)).alias("below_cost_lines"))
    profit = (F.col("revenue") - F.col("cost")).cast("decimal(38,6)")
    return sums.withColumn("gross_profit", profit).select(
        "product_id", "order_year", "quantity", "revenue", "cost", "gross_profit",
        ratio("gross_profit", "revenue").alias("margin_rate"), "below_cost_lines")


def product_profitability(spark: SparkSession, root: str) -> DataFrame:
    """Gross profit of each product per year."""
    return profitability(SalesTables(spark, root))


def cost_changes(t: SalesTables) -> DataFrame:
    """Sales under each standard cost of a product, and what the change to it cost or saved.

    A line takes the latest cost that started by its order's date. Each
    product's start dates travel as one short array, so every line looks up its
    own by one join on the product, and sales add up per product and start.
    """
    history = t.table("product_cost_history").select("product_id", "start_date", "standard_cost").distinct()
    starts = history.groupBy("product_id").agg(F.collect_set("start_date").alias("starts"))
    begun = F.array_max(F.filter("starts", lambda start: start <= F.col("order_date")))
    sales = (facts.order_lines(t, ["order_date"], ["product_id", "order_qty", "line_total"])
             .join(starts, "product_id", "left")
             .groupBy("product_id", begun.alias("start_date"))
             .agg(F.sum("order_qty").alias("quantity"), F.sum("line_total").cast("decimal(38,6)").alias("revenue")))
    before = F.lag("standard_cost").over(Window.partitionBy("product_id").orderBy("start_date"))
    periods = history.withColumn("cost_before", before)
    known = periods.join(sales, ["product_id", "start_date"], "left").select(
        "product_id", "start_date", "standard_cost", "cost_before",
        F.coalesce("quantity", F.lit(0)).alias("quantity"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(38,6)").alias("revenue"))
    units = F.col("quantity").cast("decimal(18,0)")
    profit = (F.col("revenue") - F.col("standard_cost") * units).cast("decimal(38,6)")
    effect = ((F.col("cost_before") - F.col("standard_cost")).cast("decimal(19,4)") * units).cast("decimal(38,4)")
    without = sales.where("start_date is null").select(
        "product_id", "start_date", *[F.lit(None).cast("decimal(19,4)").alias(c) for c in ("standard_cost", "cost_before")],
        "quantity", "revenue", F.lit(None).cast("decimal(38,6)").alias("gross_profit"),
        F.lit(None).cast("decimal(38,4)").alias("change_effect"))
    return known.select("*", profit.alias("gross_profit"), effect.alias("change_effect")).unionByName(without)


def cost_change_impact(spark: SparkSession, root: str) -> DataFrame:
    """What each change of a product's standard cost did to gross profit."""
    return cost_changes(SalesTables(spark, root))


PRODUCT_PROFITABILITY_SQL = f"""WITH {CURRENT_ORDERS}, {DISTINCT_LINES},
s AS (
    SELECT l.product_id, CAST(year(o.order_date) AS INTEGER) AS order_year,
           CAST(sum(l.order_qty) AS BIGINT) AS quantity, CAST(sum(l.line_total) AS DECIMAL(38,6)) AS revenue,
           CAST(sum(p.standard_cost * l.order_qty) AS DECIMAL(38,4)) AS cost,
           count(*) FILTER (WHERE l.line_total < p.standard_cost * l.order_qty) AS below_cost_lines
    FROM lines l JOIN cur o ON l.sales_order_id = o.sales_order_id JOIN product p ON l.product_id = p.product_id
    GROUP BY ALL
)
SELECT product_id, order_year, quantity, revenue, cost, CAST(revenue - cost AS DECIMAL(38,6)) AS gross_profit,
       {sql_ratio('revenue - cost', 'revenue')} AS margin_rate, below_cost_lines FROM s"""

COST_CHANGE_IMPACT_SQL = f"""WITH {CURRENT_ORDERS}, {DISTINCT_LINES},
h AS (
    SELECT *, lag(standard_cost) OVER (PARTITION BY product_id ORDER BY start_date) AS cost_before
    FROM (SELECT DISTINCT product_id, start_date, standard_cost FROM product_cost_history)
),
sold AS (SELECT l.product_id, o.order_date, l.order_qty, l.line_total FROM lines l JOIN cur o USING (sales_order_id)),
s AS (
    SELECT x.product_id, h.start_date, CAST(sum(x.order_qty) AS BIGINT) AS quantity, sum(x.line_total) AS revenue
    FROM sold x ASOF LEFT JOIN h ON x.product_id = h.product_id AND x.order_date >= h.start_date GROUP BY ALL
)
SELECT h.product_id, h.start_date, h.standard_cost, h.cost_before, coalesce(s.quantity, 0) AS quantity,
       CAST(coalesce(s.revenue, 0) AS DECIMAL(38,6)) AS revenue,
       CAST(coalesce(s.revenue, 0) - h.standard_cost * coalesce(s.quantity, 0) AS DECIMAL(38,6)) AS gross_profit,
       CAST((h.cost_before - h.standard_cost) * coalesce(s.quantity, 0) AS DECIMAL(38,4)) AS change_effect
FROM h LEFT JOIN s ON h.product_id = s.product_id AND h.start_date = s.start_date
UNION ALL
SELECT product_id, NULL, NULL, NULL, quantity, CAST(revenue AS DECIMAL(38,6)), NULL, NULL FROM s WHERE start_date IS NULL"""
