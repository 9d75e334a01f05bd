"""Customer value, segments and customer-level rankings.

The unit of segmentation is a customer in an order territory: a customer who
orders in two territories counts twice. Orders are aggregated per unit
before the customer table is joined, so a store account that places a large
share of all orders reaches that join as one row per territory. Tiles over
units and customers are exact and computed without gathering the table
(``ledgerlens.operators.ranking``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import (calendar_days, customer_type, exact_quotient,
                                          first_match, month_boundaries, month_start,
                                          months_since)
from ledgerlens.operators.ranking import distributed_ntile, global_positions
from ledgerlens.plans import facts
from ledgerlens.plans.oracle_sql import CURRENT_ORDERS, div_half_up
from ledgerlens.plans.products import abc_classes
from ledgerlens.sources.tables import SalesTables
from ledgerlens.sources.writers import written_report

AS_OF = dt.date(2024, 10, 1)
AT_RISK = "At Risk (Win Back)"
CHURN_MONTHS = 12
# by revenue tertile and frequency tertile; after them come units at risk
SEGMENT_RULES = [
    ("Champions (Retain & Reward)", lambda r, f: (r == 3) & (f >= 2)),
    ("Big Spenders (Increase Frequency)", lambda r, f: (r == 3) & (f == 1)),
    ("Loyal Customers (Upsell)", lambda r, f: (r == 2) & (f == 3)),
    ("Promising (Develop)", lambda r, f: (r == 1) & (f == 3)),
]
DEFAULT_SEGMENT = "Requires Attention"


def value_metrics(t: SalesTables, before: dt.date | None = None) -> DataFrame:
    """Orders, revenue, mean order value, lifespan and last order per unit.

    With ``before``, from orders placed before that date alone.
    """
    placed = facts.orders(t, ["customer_id", "territory_id", "order_date", "total_due"])
    units = ((placed.where(F.col("order_date") < F.lit(before)) if before else placed)
             .groupBy("customer_id", "territory_id")
             .agg(F.count("*").alias("order_count"),
                  F.sum("total_due").cast("decimal(38,4)").alias("total_revenue"),
                  F.min("order_date").alias("first_order_date"),
                  F.max("order_date").alias("last_order_date")))
    return (units.join(facts.known_customers(t, ["store_id"]), "customer_id")
            .join(facts.territory_labels(t), "territory_id")
            .select("customer_id", "territory_id", "store_id", "territory", "order_count",
                    "total_revenue",
                    exact_quotient("total_revenue", "order_count").alias("avg_order_value"),
                    calendar_days("first_order_date", "last_order_date").alias("lifespan_days"),
                    "last_order_date"))


def _unit_order(metric: str):
    return [F.col(metric).asc_nulls_first(), F.col("customer_id").asc(),
            F.col("territory_id").asc()]


def tertiles(metrics: DataFrame, as_of: dt.date = AS_OF, with_aov: bool = True) -> DataFrame:
    """Customer type, tertiles of revenue, frequency (and order value), and
    months since the last order, per unit."""
    out = distributed_ntile(metrics, 3, _unit_order("total_revenue"), "revenue_tertile")
    out = distributed_ntile(out, 3, _unit_order("order_count"), "frequency_tertile")
    if with_aov:
        out = distributed_ntile(out, 3, _unit_order("avg_order_value"), "aov_tertile")
    return out.select("*", customer_type().alias("customer_type"),
                      months_since("last_order_date", as_of).alias("months_since_last_order"))


def segment_label(churn_months: int | Column = CHURN_MONTHS) -> Column:
    """The segment of a unit with tertiles, first matching rule wins.

    A unit is at risk when its last order is more than ``churn_months`` ago.
    """
    r, f, m = F.col("revenue_tertile"), F.col("frequency_tertile"), F.col("months_since_last_order")
    return first_match([*((rule(r, f), label) for label, rule in SEGMENT_RULES),
                        (m > churn_months, AT_RISK)], DEFAULT_SEGMENT)


def segments(t: SalesTables, as_of: dt.date = AS_OF, churn_months: int = CHURN_MONTHS,
             before: dt.date | None = None) -> DataFrame:
    """Every unit with its tertiles and its segment, from orders ``before`` a date or from all."""
    tiles = tertiles(value_metrics(t, before), as_of, with_aov=False)
    return tiles.withColumn("customer_segment", segment_label(churn_months))


def segment_migration(t: SalesTables, start: dt.date, end: dt.date) -> DataFrame:
    """Units by their segment at ``start`` and at ``end``, with their revenue in between.

    Units are ranked afresh at each date, from the orders before it. Every
    unit of the first date is also one of the second, and its revenue in
    between is the difference of its revenue up to both.
    """
    unit = ["customer_id", "territory_id"]
    old = segments(t, start, before=start).select(*unit, F.col("customer_segment").alias("from_segment"),
                                                  F.col("total_revenue").alias("_earlier"))
    new = segments(t, end, before=end).select(*unit, F.col("customer_segment").alias("to_segment"), "total_revenue")
    spent = F.col("total_revenue") - F.coalesce("_earlier", F.lit(0))
    moves = new.join(old, unit, "left").groupBy("from_segment", "to_segment").agg(
        F.count("*").alias("units"), F.sum(spent).cast("decimal(38,4)").alias("revenue"))
    share = F.col("units") / F.sum("units").over(Window.partitionBy("from_segment"))
    return moves.select("from_segment", "to_segment", "units", share.alias("unit_share"), "revenue")


def segment_summary(t: SalesTables, as_of: dt.date = AS_OF,
                    churn_months: int = CHURN_MONTHS) -> DataFrame:
    seg = segments(t, as_of, churn_months)
    return (seg.groupBy("territory", "customer_type", "customer_segment")
            .agg(F.count("*").alias("customer_count"),
                 F.avg("revenue_tertile").alias("avg_revenue_score"),
                 F.avg("frequency_tertile").alias("avg_frequency_score"))
            .orderBy("territory", F.col("customer_count").desc(), "customer_type",
                     "customer_segment")
            .select("territory", "customer_type", "customer_count", "customer_segment",
                    "avg_revenue_score", "avg_frequency_score"))


def customer_revenue(t: SalesTables) -> DataFrame:
    """Revenue (sum of total_due) and last order per known customer."""
    per = (facts.orders(t, ["customer_id", "order_date", "total_due"])
           .groupBy("customer_id")
           .agg(F.sum("total_due").cast("decimal(38,4)").alias("revenue"),
                F.count("*").alias("orders"),
                F.max("order_date").alias("last_order_date")))
    return per.join(facts.known_customers(t), "customer_id", "left_semi")


def _tables(spark: SparkSession, root: str) -> SalesTables:
    return SalesTables(spark, root)


def customer_value_metrics(spark: SparkSession, root: str) -> DataFrame:
    return value_metrics(_tables(spark, root))


def customer_tertiles(spark: SparkSession, root: str) -> DataFrame:
    return tertiles(value_metrics(_tables(spark, root))).select(
        "customer_id", "territory_id", "customer_type", "revenue_tertile",
        "frequency_tertile", "aov_tertile", "months_since_last_order")


def customer_segment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Units per territory, customer type and segment, largest first."""
    return written_report(segment_summary(_tables(spark, root)), "customer-segment-summary")


def customer_segment_migration(spark: SparkSession, root: str) -> DataFrame:
    """How units moved between segments over the last year."""
    return segment_migration(_tables(spark, root), AS_OF.replace(year=AS_OF.year - 1), AS_OF)


def at_risk_revenue_by_territory(spark: SparkSession, root: str) -> DataFrame:
    seg = segments(_tables(spark, root))
    at_risk = F.col("customer_segment") == AT_RISK
    return (seg.groupBy("territory")
            .agg(F.count(F.when(at_risk, 1)).alias("at_risk_units"),
                 F.sum(F.when(at_risk, F.col("total_revenue"))).cast("decimal(38,4)")
                  .alias("at_risk_revenue"),
                 F.sum("total_revenue").cast("decimal(38,4)").alias("total_revenue"))
            .where(F.col("at_risk_units") > 0))


def segment_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    seg = segments(_tables(spark, root))
    per = seg.groupBy("customer_segment").agg(
        F.count("*").alias("units"),
        F.sum("total_revenue").cast("decimal(38,4)").alias("revenue"))
    everything = Window.partitionBy()
    # one row per segment label: at most six rows
    total_rev = F.sum("revenue").over(everything)
    return per.select("customer_segment", "units", "revenue",
                      (F.col("units") / F.sum("units").over(everything)).alias("unit_share"),
                      F.when(total_rev != 0, F.col("revenue").cast("double")
                             / total_rev.cast("double")).alias("revenue_share"))


def customer_revenue_deciles(spark: SparkSession, root: str) -> DataFrame:
    rev = customer_revenue(_tables(spark, root)).select("customer_id", "revenue")
    return distributed_ntile(rev, 10, [F.col("revenue").asc_nulls_first(),
                                       F.col("customer_id").asc()], "decile")


def customer_recency(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    rev = customer_revenue(_tables(spark, root))
    return rev.select("customer_id", "last_order_date",
                      calendar_days("last_order_date", F.lit(as_of)).alias("days_since"),
                      months_since("last_order_date", as_of).alias("months_since"))


def customer_abc_classes(spark: SparkSession, root: str) -> DataFrame:
    rev = customer_revenue(_tables(spark, root)).select("customer_id", "revenue")
    return abc_classes(rev, "customer_id", "revenue")


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Customers of each first-order-month cohort active k months later."""
    t = _tables(spark, root)
    active = (facts.orders(t, ["customer_id", "order_date"])
              .select("customer_id", month_start("order_date").alias("month"))
              .distinct()
              .join(facts.known_customers(t), "customer_id", "left_semi"))
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    counts = (active.join(cohorts, "customer_id")
              .groupBy("cohort_month", month_boundaries("cohort_month", "month").alias("month_offset"))
              .agg(F.count("*").alias("active")))
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active"))).over(
        Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "month_offset", "active",
                         (F.col("active") / size).alias("retention"))


def repeat_purchase_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Days between consecutive orders of a customer in a territory.

    Orders get exact positions in (customer, territory, date, order id)
    order, so a customer with a great many orders is spread over range
    partitions; each order meets its predecessor by an equi-join on position.
    """
    t = _tables(spark, root)
    o = (facts.orders(t, ["customer_id", "territory_id", "order_date"])
         .join(F.broadcast(t.territory.select("territory_id")), "territory_id", "left_semi")
         .select("customer_id", "territory_id", "sales_order_id",
                 F.to_date("order_date").alias("day")))
    pos = global_positions(o, [F.col(c).asc() for c in
                               ("customer_id", "territory_id", "day", "sales_order_id")])
    prev = pos.select(F.col("customer_id").alias("_pc"), F.col("territory_id").alias("_pt"),
                      F.col("day").alias("_pday"), (F.col("_position") + 1).alias("_next"))
    gaps = (pos.join(prev, (F.col("_position") == F.col("_next"))
                     & (F.col("customer_id") == F.col("_pc"))
                     & (F.col("territory_id") == F.col("_pt")))
            .select("territory_id", "customer_id",
                    F.datediff("day", "_pday").alias("gap")))
    per_territory = gaps.groupBy("territory_id").agg(
        F.count("*").alias("gaps"),
        F.count_distinct("customer_id").alias("repeat_customers"),
        F.avg("gap").alias("mean_gap_days"),
        # gaps are whole days, so the exact percentile holds one count per
        # distinct gap length, not one entry per order
        F.percentile("gap", F.lit(0.5)).alias("median_gap_days"))
    return per_territory.select("territory_id", "repeat_customers", "gaps",
                                "mean_gap_days", "median_gap_days")


def top_customers_per_territory(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k highest-revenue customers of each territory (a group limit runs
    before the shuffle, so a busy territory sends at most k rows per task)."""
    t = _tables(spark, root)
    units = (facts.orders(t, ["customer_id", "territory_id", "total_due"])
             .groupBy("territory_id", "customer_id")
             .agg(F.sum("total_due").cast("decimal(38,4)").alias("revenue"),
                  F.count("*").alias("orders"))
             .join(facts.known_customers(t), "customer_id", "left_semi")
             .join(F.broadcast(t.territory.select("territory_id")), "territory_id", "left_semi"))
    w = Window.partitionBy("territory_id").orderBy(F.col("revenue").desc(), "customer_id")
    return (units.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("territory_id", "rank", "customer_id", "revenue", "orders"))


def customer_type_revenue_mix(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    per_customer = (facts.orders(t, ["customer_id", "territory_id", "order_date", "total_due"])
                    .join(F.broadcast(t.territory.select("territory_id")), "territory_id",
                          "left_semi")
                    .groupBy("territory_id", F.year("order_date").alias("order_year"),
                             "customer_id")
                    .agg(F.count("*").alias("orders"), F.sum("total_due").alias("revenue")))
    typed = per_customer.join(facts.known_customers(t, ["store_id"]), "customer_id")
    mix = typed.groupBy("territory_id", "order_year", customer_type().alias("customer_type")).agg(
        F.sum("orders").alias("orders"), F.count("*").alias("customers"),
        F.sum("revenue").cast("decimal(38,4)").alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy("territory_id", "order_year"))
    return mix.select("territory_id", F.col("order_year").cast("int").alias("order_year"),
                      "customer_type", "orders", "customers", "revenue",
                      F.when(total != 0, F.col("revenue").cast("double") / total.cast("double"))
                       .alias("type_share"))


def approx_customer_revenue_tertiles(spark: SparkSession, root: str) -> DataFrame:
    """Revenue tertiles from approximate tile edges found in one pass.

    ``percentile_approx`` keeps a fixed-size sketch per task, so the edges
    cost one scan; a customer's tertile can differ from the exact one only
    near an edge.
    """
    rev = customer_revenue(_tables(spark, root)).select("customer_id", "revenue")
    edges = rev.agg(F.percentile_approx("revenue", [1 / 3, 2 / 3], 100000).alias("e"))
    e1 = edges.select(F.col("e")[0]).scalar()
    e2 = edges.select(F.col("e")[1]).scalar()
    tile = F.when(F.col("revenue") <= e1, 1).when(F.col("revenue") <= e2, 2).otherwise(3)
    return rev.select("customer_id", "revenue", tile.cast("int").alias("tertile"))


_UNITS_SQL = f"""WITH {CURRENT_ORDERS},
units AS (
    SELECT o.customer_id, o.territory_id, c.store_id, t.name || ' ' || t.country_region_code AS territory,
           count(*) AS order_count, CAST(sum(o.total_due) AS DECIMAL(38,4)) AS total_revenue,
           {div_half_up('sum(o.total_due)', 4, 'count(*)', 6)} AS avg_order_value,
           CAST(date_diff('day', CAST(min(o.order_date) AS DATE), CAST(max(o.order_date) AS DATE)) AS INTEGER) AS lifespan_days,
           max(o.order_date) AS last_order_date
    FROM cur o JOIN customer_account c ON o.customer_id = c.customer_id
    JOIN territory t ON o.territory_id = t.territory_id
    GROUP BY ALL
),
tiles AS (
    SELECT *,
        CAST(ntile(3) OVER (ORDER BY total_revenue ASC NULLS FIRST, customer_id, territory_id) AS INTEGER) AS revenue_tertile,
        CAST(ntile(3) OVER (ORDER BY order_count ASC NULLS FIRST, customer_id, territory_id) AS INTEGER) AS frequency_tertile,
        CAST(ntile(3) OVER (ORDER BY avg_order_value ASC NULLS FIRST, customer_id, territory_id) AS INTEGER) AS aov_tertile,
        CASE WHEN store_id IS NULL THEN 'Individual Consumer' ELSE 'Business Account' END AS customer_type,
        CAST(12 * (2024 - year(last_order_date)) + 10 - month(last_order_date) AS INTEGER) AS months_since_last_order
    FROM units
),
seg AS (
    SELECT *, CASE
        WHEN revenue_tertile = 3 AND frequency_tertile >= 2 THEN 'Champions (Retain & Reward)'
        WHEN revenue_tertile = 3 AND frequency_tertile = 1 THEN 'Big Spenders (Increase Frequency)'
        WHEN revenue_tertile = 2 AND frequency_tertile = 3 THEN 'Loyal Customers (Upsell)'
        WHEN revenue_tertile = 1 AND frequency_tertile = 3 THEN 'Promising (Develop)'
        WHEN months_since_last_order > 12 THEN 'At Risk (Win Back)'
        ELSE 'Requires Attention' END AS customer_segment
    FROM tiles
)"""

CUSTOMER_VALUE_METRICS_SQL = _UNITS_SQL + """
SELECT customer_id, territory_id, store_id, territory, order_count, total_revenue,
       avg_order_value, lifespan_days, last_order_date FROM units"""

CUSTOMER_TERTILES_SQL = _UNITS_SQL + """
SELECT customer_id, territory_id, customer_type, revenue_tertile, frequency_tertile,
       aov_tertile, months_since_last_order FROM tiles"""

CUSTOMER_SEGMENT_SUMMARY_SQL = _UNITS_SQL + """
SELECT territory, customer_type, count(*) AS customer_count, customer_segment,
       avg(revenue_tertile) AS avg_revenue_score, avg(frequency_tertile) AS avg_frequency_score
FROM seg GROUP BY territory, customer_type, customer_segment
ORDER BY territory, customer_count DESC, customer_type, customer_segment"""

AT_RISK_REVENUE_BY_TERRITORY_SQL = _UNITS_SQL + f"""
SELECT territory, count(*) FILTER (WHERE customer_segment = '{AT_RISK}') AS at_risk_units,
       CAST(sum(total_revenue) FILTER (WHERE customer_segment = '{AT_RISK}') AS DECIMAL(38,4)) AS at_risk_revenue,
       CAST(sum(total_revenue) AS DECIMAL(38,4)) AS total_revenue
FROM seg GROUP BY territory HAVING count(*) FILTER (WHERE customer_segment = '{AT_RISK}') > 0"""

SEGMENT_REVENUE_SHARE_SQL = _UNITS_SQL + """
SELECT customer_segment, count(*) AS units, CAST(sum(total_revenue) AS DECIMAL(38,4)) AS revenue,
       count(*) / sum(count(*)) OVER () AS unit_share,
       CAST(sum(total_revenue) AS DOUBLE) / CAST(sum(sum(total_revenue)) OVER () AS DOUBLE) AS revenue_share
FROM seg GROUP BY customer_segment"""

_CUSTOMER_REVENUE_SQL = f"""WITH {CURRENT_ORDERS},
rev AS (
    SELECT o.customer_id, CAST(sum(o.total_due) AS DECIMAL(38,4)) AS revenue, max(o.order_date) AS last_order_date
    FROM cur o JOIN customer_account c ON o.customer_id = c.customer_id GROUP BY o.customer_id
)"""

CUSTOMER_REVENUE_DECILES_SQL = _CUSTOMER_REVENUE_SQL + """
SELECT customer_id, revenue, CAST(ntile(10) OVER (ORDER BY revenue ASC NULLS FIRST, customer_id) AS INTEGER) AS decile FROM rev"""

CUSTOMER_RECENCY_SQL = _CUSTOMER_REVENUE_SQL + """
SELECT customer_id, last_order_date,
       CAST(date_diff('day', CAST(last_order_date AS DATE), DATE '2024-10-01') AS INTEGER) AS days_since,
       CAST(12 * (2024 - year(last_order_date)) + 10 - month(last_order_date) AS INTEGER) AS months_since
FROM rev"""

CUSTOMER_ABC_CLASSES_SQL = _CUSTOMER_REVENUE_SQL + """,
run AS (
    SELECT customer_id, revenue,
           sum(revenue) OVER (ORDER BY revenue DESC, customer_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
           sum(revenue) OVER () AS total,
           row_number() OVER (ORDER BY revenue DESC, customer_id) AS pos
    FROM rev
)
SELECT customer_id, revenue, CAST(running AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share,
       CASE WHEN pos = 1 OR running * 5 <= total * 4 THEN 'A' WHEN running * 20 <= total * 19 THEN 'B' ELSE 'C' END AS abc_class
FROM run"""

CUSTOMER_COHORT_RETENTION_SQL = f"""WITH {CURRENT_ORDERS},
act AS (
    SELECT DISTINCT o.customer_id, CAST(date_trunc('month', o.order_date) AS DATE) AS month
    FROM cur o JOIN customer_account c ON o.customer_id = c.customer_id
),
coh AS (SELECT customer_id, min(month) AS cohort_month FROM act GROUP BY customer_id),
cnt AS (
    SELECT cohort_month, CAST(12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month) AS INTEGER) AS month_offset,
           count(*) AS active
    FROM act JOIN coh USING (customer_id) GROUP BY ALL
)
SELECT cohort_month, month_offset, active,
       active / max(active) FILTER (WHERE month_offset = 0) OVER (PARTITION BY cohort_month) AS retention
FROM cnt"""

REPEAT_PURCHASE_INTERVALS_SQL = f"""WITH {CURRENT_ORDERS},
o AS (
    SELECT o.customer_id, o.territory_id, o.sales_order_id, CAST(o.order_date AS DATE) AS day
    FROM cur o JOIN territory t ON o.territory_id = t.territory_id
),
g AS (
    SELECT territory_id, customer_id,
           date_diff('day', lag(day) OVER (PARTITION BY customer_id, territory_id ORDER BY day, sales_order_id), day) AS gap
    FROM o
)
SELECT territory_id, count(DISTINCT customer_id) AS repeat_customers, count(*) AS gaps,
       avg(gap) AS mean_gap_days, quantile_cont(gap, 0.5) AS median_gap_days
FROM g WHERE gap IS NOT NULL GROUP BY territory_id"""

TOP_CUSTOMERS_PER_TERRITORY_SQL = f"""WITH {CURRENT_ORDERS},
u AS (
    SELECT o.territory_id, o.customer_id, CAST(sum(o.total_due) AS DECIMAL(38,4)) AS revenue, count(*) AS orders
    FROM cur o JOIN customer_account c ON o.customer_id = c.customer_id
    JOIN territory t ON o.territory_id = t.territory_id GROUP BY ALL
)
SELECT * FROM (
    SELECT territory_id, CAST(row_number() OVER (PARTITION BY territory_id ORDER BY revenue DESC, customer_id) AS INTEGER) AS rank,
           customer_id, revenue, orders FROM u
) WHERE rank <= 10"""

CUSTOMER_TYPE_REVENUE_MIX_SQL = f"""WITH {CURRENT_ORDERS},
m AS (
    SELECT o.territory_id, CAST(year(o.order_date) AS INTEGER) AS order_year,
           CASE WHEN c.store_id IS NULL THEN 'Individual Consumer' ELSE 'Business Account' END AS customer_type,
           count(*) AS orders, count(DISTINCT o.customer_id) AS customers,
           CAST(sum(o.total_due) AS DECIMAL(38,4)) AS revenue
    FROM cur o JOIN customer_account c ON o.customer_id = c.customer_id
    JOIN territory t ON o.territory_id = t.territory_id GROUP BY ALL
)
SELECT *, CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY territory_id, order_year) AS DOUBLE) AS type_share FROM m"""


def _segments_at_sql(year: int) -> str:
    return f"""SELECT customer_id, territory_id, revenue, CASE
            WHEN r = 3 AND f >= 2 THEN 'Champions (Retain & Reward)'
            WHEN r = 3 AND f = 1 THEN 'Big Spenders (Increase Frequency)'
            WHEN r = 2 AND f = 3 THEN 'Loyal Customers (Upsell)'
            WHEN r = 1 AND f = 3 THEN 'Promising (Develop)'
            WHEN 12 * ({year} - year(last_order)) + 10 - month(last_order) > 12 THEN 'At Risk (Win Back)'
            ELSE 'Requires Attention' END AS segment
    FROM (
        SELECT *, ntile(3) OVER (ORDER BY revenue, customer_id, territory_id) AS r,
               ntile(3) OVER (ORDER BY orders, customer_id, territory_id) AS f
        FROM (
            SELECT o.customer_id, o.territory_id, sum(o.total_due) AS revenue, count(*) AS orders,
                   max(o.order_date) AS last_order
            FROM cur o JOIN customer_account c ON o.customer_id = c.customer_id
            JOIN territory t ON o.territory_id = t.territory_id
            WHERE o.order_date < DATE '{year}-10-01' GROUP BY ALL
        )
    )"""


CUSTOMER_SEGMENT_MIGRATION_SQL = f"""WITH {CURRENT_ORDERS},
old AS ({_segments_at_sql(2023)}),
new AS ({_segments_at_sql(2024)}),
between_dates AS (
    SELECT customer_id, territory_id, sum(total_due) AS revenue FROM cur
    WHERE order_date >= DATE '2023-10-01' AND order_date < DATE '2024-10-01' GROUP BY ALL
)
SELECT old.segment AS from_segment, new.segment AS to_segment, count(*) AS units,
       count(*) / sum(count(*)) OVER (PARTITION BY old.segment) AS unit_share,
       CAST(coalesce(sum(b.revenue), 0) AS DECIMAL(38,4)) AS revenue
FROM new LEFT JOIN old USING (customer_id, territory_id) LEFT JOIN between_dates b USING (customer_id, territory_id)
GROUP BY old.segment, new.segment"""
