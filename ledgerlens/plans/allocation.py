"""Budget allocation across territories.

Per territory with orders from known customers: acquisition cost (cost per
customer), profit per customer and ROI; quartiles of those and of sales; a
4-16 opportunity score; a share of the budget proportional to score times
sales share; an investment tier; and the projected return.

By default the acquisition-cost quartile is taken descending and subtracted
from 5, which gives the most points to the highest cost. ``reward_low_cac``
adds the descending quartile directly instead, so low cost scores high.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import exact_quotient, first_match, ratio, territory_label
from ledgerlens.functions.formatting import money_text, percent_text
from ledgerlens.plans import facts
from ledgerlens.plans.oracle_sql import CURRENT_ORDERS, div_half_up, money, percent
from ledgerlens.sources.tables import SalesTables
from ledgerlens.sources.writers import written_report

BUDGET = 10_000_000

TIERS = [
    (14, "Tier 1: Aggressive Growth (35% of budget)"),
    (11, "Tier 2: Steady Growth (40% of budget)"),
    (8, "Tier 3: Maintain (20% of budget)"),
]
BOTTOM_TIER = "Tier 4: Monitor Only (5% of budget)"


def unit_economics(t: SalesTables) -> DataFrame:
    """Profit, customers, acquisition cost, profit per customer and ROI.

    Orders are first reduced to distinct (territory, customer) pairs, which
    combines a busy customer's orders map-side; only then are the pairs
    checked against the customer table and counted per territory.
    """
    pairs = (facts.orders(t, ["territory_id", "customer_id"])
             .where(F.col("territory_id").isNotNull())
             .select("territory_id", "customer_id").distinct())
    known = pairs.join(facts.known_customers(t), "customer_id", "left_semi")
    counts = known.groupBy("territory_id").agg(F.count("*").alias("customer_count"))
    terr = F.broadcast(t.territory)
    return (counts.join(terr, "territory_id")
            .select("territory_id", territory_label().alias("region"),
                    "sales_ytd", "cost_ytd",
                    (F.col("sales_ytd") - F.col("cost_ytd")).alias("profit_ytd"),
                    "customer_count")
            .withColumn("cac", exact_quotient("cost_ytd", "customer_count"))
            .withColumn("profit_per_customer",
                        exact_quotient("profit_ytd", "customer_count"))
            .withColumn("roi", ratio("profit_ytd", "cost_ytd")))


def _quartile(*order) -> F.Column:
    # territories have a fixed, small count: one window over all of them
    return F.ntile(4).over(Window.orderBy(*order, F.col("territory_id")))


def efficiency_quartiles(econ: DataFrame) -> DataFrame:
    """Quartiles of cost per customer (descending), profit per customer,
    ROI (NULL lowest) and year-to-date sales."""
    return econ.select(
        "*",
        _quartile(F.col("cac").desc_nulls_last()).alias("cac_quartile"),
        _quartile(F.col("profit_per_customer").asc_nulls_first()).alias("profit_quartile"),
        _quartile(F.col("roi").asc_nulls_first()).alias("roi_quartile"),
        _quartile(F.col("sales_ytd").asc_nulls_first()).alias("revenue_quartile"))


def opportunity_score(quart: DataFrame, reward_low_cac: bool = False) -> DataFrame:
    """Score 4-16 from the quartiles, and each territory's share of sales."""
    cac_points = F.col("cac_quartile") if reward_low_cac else 5 - F.col("cac_quartile")
    total = F.sum("sales_ytd").over(Window.partitionBy())
    return quart.select(
        "*",
        (cac_points + F.col("profit_quartile") + F.col("roi_quartile")
         + F.col("revenue_quartile")).cast("int").alias("opportunity_score"),
        ratio("sales_ytd", total).alias("revenue_share"))


def allocation_weights(scored: DataFrame) -> DataFrame:
    """Weight = score x share over the sum of score x share, rounded to 3 places.

    The share's common denominator cancels, so the weight is computed exactly
    as score x sales over the sum of score x sales. Weights are not
    renormalised after rounding.
    """
    weighted = F.col("opportunity_score") * F.col("sales_ytd")
    total = F.sum(weighted).over(Window.partitionBy())
    weight = F.when(total != 0, F.round(weighted.cast("decimal(38,18)") / total, 3))
    score = F.col("opportunity_score")
    tier = first_match([(score >= lo, label) for lo, label in TIERS], BOTTOM_TIER)
    return scored.select("*", weight.cast("decimal(4,3)").alias("allocation_weight"),
                         tier.alias("investment_tier"))


def allocation_report(t: SalesTables, reward_low_cac: bool = False,
                      budget: int = BUDGET) -> DataFrame:
    w = allocation_weights(opportunity_score(efficiency_quartiles(unit_economics(t)),
                                             reward_low_cac))
    dollars = F.col("allocation_weight") * F.lit(Decimal(budget))
    roi4 = F.round(F.col("roi").cast("decimal(38,10)"), 4).cast("decimal(20,4)")
    return (w.orderBy(F.col("opportunity_score").desc(), "territory_id")
             .select("region", "investment_tier",
                     money_text("sales_ytd").alias("current_revenue"),
                     money_text("cac").alias("customer_acquisition_cost"),
                     money_text("profit_per_customer").alias("profit_per_customer"),
                     percent_text("roi").alias("current_roi"),
                     percent_text(F.col("allocation_weight"),
                                  w.schema["allocation_weight"].dataType)
                     .alias("recommended_allocation"),
                     money_text(dollars).alias("dollar_allocation"),
                     money_text(dollars * roi4).alias("projected_return")))


def _tables(spark: SparkSession, root: str) -> SalesTables:
    return SalesTables(spark, root)


def territory_unit_economics(spark: SparkSession, root: str) -> DataFrame:
    return unit_economics(_tables(spark, root))


def territory_efficiency_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return efficiency_quartiles(unit_economics(_tables(spark, root))).select(
        "territory_id", "cac_quartile", "profit_quartile", "roi_quartile",
        "revenue_quartile")


def territory_opportunity_score(spark: SparkSession, root: str) -> DataFrame:
    q = efficiency_quartiles(unit_economics(_tables(spark, root)))
    return opportunity_score(q).select("territory_id", "opportunity_score", "revenue_share")


def territory_allocation_weights(spark: SparkSession, root: str) -> DataFrame:
    q = efficiency_quartiles(unit_economics(_tables(spark, root)))
    return allocation_weights(opportunity_score(q)).select(
        "territory_id", "opportunity_score", "allocation_weight", "investment_tier")


def budget_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Split the 10,000,000 budget across territories, highest score first."""
    return written_report(allocation_report(_tables(spark, root)), "budget-allocation")


def budget_allocation_low_cac(spark: SparkSession, root: str) -> DataFrame:
    """The budget split with low acquisition cost rewarded."""
    return written_report(allocation_report(_tables(spark, root), reward_low_cac=True),
                          "budget-allocation-low-cac")


_ECON_SQL = f"""WITH {CURRENT_ORDERS},
n AS (
    SELECT o.territory_id, count(DISTINCT o.customer_id) AS customer_count
    FROM cur o JOIN customer_account c ON o.customer_id = c.customer_id
    GROUP BY o.territory_id
),
econ AS (
    SELECT t.territory_id, t.name || ' ' || t.country_region_code AS region,
           t.sales_ytd, t.cost_ytd, t.sales_ytd - t.cost_ytd AS profit_ytd,
           n.customer_count,
           {div_half_up('t.cost_ytd', 4, 'n.customer_count', 6)} AS cac,
           {div_half_up('t.sales_ytd - t.cost_ytd', 4, 'n.customer_count', 6)} AS profit_per_customer,
           CASE WHEN t.cost_ytd <> 0 THEN CAST(t.sales_ytd - t.cost_ytd AS DOUBLE) / CAST(t.cost_ytd AS DOUBLE) END AS roi
    FROM n JOIN territory t ON n.territory_id = t.territory_id
),
q AS (
    SELECT *,
        ntile(4) OVER (ORDER BY cac DESC NULLS LAST, territory_id) AS cac_quartile,
        ntile(4) OVER (ORDER BY profit_per_customer ASC NULLS FIRST, territory_id) AS profit_quartile,
        ntile(4) OVER (ORDER BY roi ASC NULLS FIRST, territory_id) AS roi_quartile,
        ntile(4) OVER (ORDER BY sales_ytd ASC NULLS FIRST, territory_id) AS revenue_quartile
    FROM econ
)"""

TERRITORY_UNIT_ECONOMICS_SQL = _ECON_SQL + """
SELECT territory_id, region, sales_ytd, cost_ytd, profit_ytd, customer_count, cac,
       profit_per_customer, roi FROM econ"""

TERRITORY_EFFICIENCY_QUARTILES_SQL = _ECON_SQL + """
SELECT territory_id, cac_quartile, profit_quartile, roi_quartile, revenue_quartile FROM q"""


def _score_sql(cac_points: str) -> str:
    return _ECON_SQL + f""",
s AS (
    SELECT *, CAST({cac_points} + profit_quartile + roi_quartile + revenue_quartile AS INTEGER) AS opportunity_score,
           CASE WHEN sum(sales_ytd) OVER () <> 0 THEN CAST(sales_ytd AS DOUBLE) / CAST(sum(sales_ytd) OVER () AS DOUBLE) END AS revenue_share
    FROM q
),
w AS (
    SELECT *, CAST(round(CAST(opportunity_score * sales_ytd AS DOUBLE) / sum(CAST(opportunity_score * sales_ytd AS DOUBLE)) OVER (), 3) AS DECIMAL(4,3)) AS allocation_weight,
           CASE WHEN opportunity_score >= 14 THEN '{TIERS[0][1]}'
                WHEN opportunity_score >= 11 THEN '{TIERS[1][1]}'
                WHEN opportunity_score >= 8 THEN '{TIERS[2][1]}'
                ELSE '{BOTTOM_TIER}' END AS investment_tier
    FROM s
)"""


TERRITORY_OPPORTUNITY_SCORE_SQL = _score_sql("(5 - cac_quartile)") + """
SELECT territory_id, opportunity_score, revenue_share FROM w"""

TERRITORY_ALLOCATION_WEIGHTS_SQL = _score_sql("(5 - cac_quartile)") + """
SELECT territory_id, opportunity_score, allocation_weight, investment_tier FROM w"""


def _report_sql(cac_points: str) -> str:
    dollars = "(allocation_weight * CAST(10000000 AS DECIMAL(9,0)))"
    roi4 = "round(CAST(roi AS DECIMAL(38,10)), 4)"
    return _score_sql(cac_points) + f"""
SELECT region, investment_tier, {money('sales_ytd')} AS current_revenue,
       {money('cac')} AS customer_acquisition_cost,
       {money('profit_per_customer')} AS profit_per_customer,
       {percent('roi')} AS current_roi,
       CASE WHEN allocation_weight IS NULL THEN NULL ELSE format('{{:,.2f}}', allocation_weight * 100) || '%' END AS recommended_allocation,
       {money(dollars)} AS dollar_allocation,
       {money(f'{dollars} * {roi4}')} AS projected_return
FROM w ORDER BY opportunity_score DESC, territory_id"""


BUDGET_ALLOCATION_SQL = _report_sql("(5 - cac_quartile)")
BUDGET_ALLOCATION_LOW_CAC_SQL = _report_sql("cac_quartile")
