"""Territory scorecard: six metrics, percent-rank scores, a weighted 0-100
composite and a strategic recommendation.

Metrics are taken over order lines whose current order has a known territory
and a known customer and whose product exists. Revenue sums the order's
total_due once per such line by default, which counts an order as many times
as it has lines; ``order_revenue_once`` counts each order once instead.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import exact_quotient, first_match, growth, territory_label
from ledgerlens.functions.formatting import money_text, percent_text
from ledgerlens.operators.ranking import percent_rank_score
from ledgerlens.plans import facts
from ledgerlens.plans.oracle_sql import CURRENT_ORDERS, DISTINCT_LINES, div_half_up, money, percent
from ledgerlens.session import checkpointed
from ledgerlens.sources.tables import SalesTables
from ledgerlens.sources.writers import written_report

WEIGHTS = {"growth_score": Decimal("0.30"), "profit_score": Decimal("0.25"),
           "customer_score": Decimal("0.20"), "revenue_score": Decimal("0.15"),
           "efficiency_score": Decimal("0.10")}

SCORES = {"growth_score": "yoy_growth", "profit_score": "avg_profit",
          "customer_score": "customer_count", "revenue_score": "total_revenue",
          "efficiency_score": "revenue_per_customer",
          "diversity_score": "product_diversity"}


def metrics(t: SalesTables, order_revenue_once: bool = False) -> DataFrame:
    """The six scorecard metrics per territory with qualifying lines.

    Lines are first reduced to one row per (order, product) with a line
    count, so the product check and the per-territory distinct counts work
    on that smaller table. The catalogue's ids are looked up, and the result
    is checkpointed, so lines and orders are read and joined once for the
    revenue and the distinct counts.
    """
    orders = (facts.orders(t, ["territory_id", "customer_id", "total_due"])
              .join(F.broadcast(t.territory.select("territory_id")), "territory_id", "left_semi")
              .join(facts.known_customers(t), "customer_id", "left_semi"))
    per_order_product = (facts.lines(t, ["product_id"])
                         .groupBy("sales_order_id", "product_id")
                         .agg(F.count("*").alias("line_count"))
                         .join(t.product.select("product_id"), "product_id", "left_semi"))
    joined = checkpointed(per_order_product.join(orders, "sales_order_id").select(
        "territory_id", "sales_order_id", "customer_id", "product_id", "line_count", "total_due"))
    if order_revenue_once:
        per_order = joined.groupBy("territory_id", "sales_order_id").agg(
            F.first("total_due").alias("total_due"))
        revenue = per_order.groupBy("territory_id").agg(F.sum("total_due").alias("total_revenue"))
    else:
        revenue = joined.groupBy("territory_id").agg(
            F.sum(F.col("total_due") * F.col("line_count")).alias("total_revenue"))
    counts = joined.groupBy("territory_id").agg(
        F.count_distinct("customer_id").alias("customer_count"),
        F.count_distinct("product_id").alias("product_diversity"))
    terr = F.broadcast(t.territory)
    return (counts.join(revenue, "territory_id").join(terr, "territory_id")
            .select("territory_id", territory_label().alias("region"),
                    growth("sales_ytd", "sales_last_year").alias("yoy_growth"),
                    (F.col("sales_ytd") - F.col("cost_ytd")).alias("avg_profit"),
                    "customer_count",
                    F.col("total_revenue").cast("decimal(38,4)").alias("total_revenue"),
                    exact_quotient("total_revenue", "customer_count").alias("revenue_per_customer"),
                    "product_diversity"))


def normalized_scores(metrics: DataFrame) -> DataFrame:
    """Percent-rank score 0-100 of each metric, rounded to 2 places.

    One window per metric over all territories, a fixed, small table.
    """
    return metrics.select("*", *[percent_rank_score(m).alias(s) for s, m in SCORES.items()])


def composite_score(weights: dict[str, Decimal] = WEIGHTS) -> Column:
    """Weighted sum of the rounded scores, rounded again to 2 places."""
    composite = sum((F.col(s) * F.lit(w) for s, w in weights.items()), F.lit(Decimal("0")))
    return F.round(composite, 2).cast("decimal(5,2)")


def weighted_score(scores: DataFrame, weights: dict[str, Decimal] = WEIGHTS) -> DataFrame:
    """The composite score and the recommendation."""
    g, p, c, r = (F.col(x) for x in ("growth_score", "profit_score",
                                     "customer_score", "revenue_score"))
    rec = first_match([
        ((g > 75) & (p > 75), "Accelerate Investment"),
        ((g > 75) & (p < 50), "Improve Operational Efficiency"),
        ((g < 25) & (r > 75), "Market Saturation - Diversify"),
        (c < 50, "Focus on Customer Acquisition"),
    ], "Balanced Growth Strategy")
    return scores.select("*", composite_score(weights).alias("composite_score"),
                         rec.alias("strategic_recommendation"))


def scorecard_report(t: SalesTables, order_revenue_once: bool = False,
                     weights: dict[str, Decimal] = WEIGHTS) -> DataFrame:
    """The report; ``weights`` are the shares of the scores in the composite, summing to 1."""
    w = weighted_score(normalized_scores(metrics(t, order_revenue_once)), weights)
    return (w.orderBy(F.col("composite_score").desc(), "territory_id")
             .select("region", F.col("composite_score").alias("opportunity_score_0to100"),
                     "strategic_recommendation",
                     percent_text("yoy_growth").alias("yoy_growth"),
                     money_text("avg_profit").alias("avg_profit"),
                     "customer_count",
                     money_text("total_revenue").alias("total_revenue")))


def _tables(spark: SparkSession, root: str) -> SalesTables:
    return SalesTables(spark, root)


def territory_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics(_tables(spark, root))


def territory_normalized_scores(spark: SparkSession, root: str) -> DataFrame:
    return normalized_scores(metrics(_tables(spark, root))).select(
        "territory_id", *SCORES)


def territory_weighted_score(spark: SparkSession, root: str) -> DataFrame:
    return weighted_score(normalized_scores(metrics(_tables(spark, root)))).select(
        "territory_id", "composite_score", "strategic_recommendation")


def territory_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Territories scored 0-100 with a recommendation, highest score first."""
    return written_report(scorecard_report(_tables(spark, root)), "territory-scorecard")


def territory_scorecard_order_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The scorecard with each order's total_due counted once."""
    return written_report(scorecard_report(_tables(spark, root), order_revenue_once=True),
                          "territory-scorecard-order-revenue")


def _metrics_sql(once: bool) -> str:
    revenue = ("sum(total_due) FILTER (WHERE first_line)" if once
               else "sum(total_due)")
    return f"""WITH {CURRENT_ORDERS}, {DISTINCT_LINES},
j AS (
    SELECT o.territory_id, o.customer_id, o.sales_order_id, o.total_due, l.product_id,
           row_number() OVER (PARTITION BY o.sales_order_id ORDER BY l.sales_order_detail_id) = 1 AS first_line
    FROM lines l
    JOIN cur o ON l.sales_order_id = o.sales_order_id
    JOIN territory t ON o.territory_id = t.territory_id
    JOIN customer_account c ON o.customer_id = c.customer_id
    JOIN product p ON l.product_id = p.product_id
),
m AS (
    SELECT t.territory_id, t.name || ' ' || t.country_region_code AS region,
           CASE WHEN t.sales_last_year <> 0 THEN CAST(t.sales_ytd - t.sales_last_year AS DOUBLE) / CAST(t.sales_last_year AS DOUBLE) END AS yoy_growth,
           t.sales_ytd - t.cost_ytd AS avg_profit,
           a.customer_count, CAST(a.total_revenue AS DECIMAL(38,4)) AS total_revenue,
           {div_half_up('a.total_revenue', 4, 'a.customer_count', 6)} AS revenue_per_customer,
           a.product_diversity
    FROM (SELECT territory_id, count(DISTINCT customer_id) AS customer_count,
                 {revenue} AS total_revenue, count(DISTINCT product_id) AS product_diversity
          FROM j GROUP BY territory_id) a
    JOIN territory t ON a.territory_id = t.territory_id
),
s AS (
    SELECT *,
        {', '.join(f"CAST(round(CAST(percent_rank() OVER (ORDER BY {m} ASC NULLS FIRST) * 100 AS DECIMAL(38,18)), 2) AS DECIMAL(5,2)) AS {s}" for s, m in SCORES.items())}
    FROM m
),
w AS (
    SELECT *, CAST(round({' + '.join(f'{s} * {w}' for s, w in WEIGHTS.items())}, 2) AS DECIMAL(5,2)) AS composite_score,
        CASE WHEN growth_score > 75 AND profit_score > 75 THEN 'Accelerate Investment'
             WHEN growth_score > 75 AND profit_score < 50 THEN 'Improve Operational Efficiency'
             WHEN growth_score < 25 AND revenue_score > 75 THEN 'Market Saturation - Diversify'
             WHEN customer_score < 50 THEN 'Focus on Customer Acquisition'
             ELSE 'Balanced Growth Strategy' END AS strategic_recommendation
    FROM s
)"""


TERRITORY_METRICS_SQL = _metrics_sql(False) + """
SELECT territory_id, region, yoy_growth, avg_profit, customer_count, total_revenue,
       revenue_per_customer, product_diversity FROM m"""

TERRITORY_NORMALIZED_SCORES_SQL = _metrics_sql(False) + f"""
SELECT territory_id, {', '.join(SCORES)} FROM s"""

TERRITORY_WEIGHTED_SCORE_SQL = _metrics_sql(False) + """
SELECT territory_id, composite_score, strategic_recommendation FROM w"""


def _report_sql(once: bool) -> str:
    return _metrics_sql(once) + f"""
SELECT region, composite_score AS opportunity_score_0to100, strategic_recommendation,
       {percent('yoy_growth')} AS yoy_growth, {money('avg_profit')} AS avg_profit,
       customer_count, {money('total_revenue')} AS total_revenue
FROM w ORDER BY composite_score DESC, territory_id"""


TERRITORY_SCORECARD_SQL = _report_sql(False)
TERRITORY_SCORECARD_ORDER_REVENUE_SQL = _report_sql(True)
