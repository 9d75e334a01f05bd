"""Revenue trends, channel and fulfilment measures, and product-pair affinity.

Aggregates run on current orders and distinct lines. Windows only run over
already-aggregated tables whose size is bounded by territories, calendar
months or years, or sales people per year.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import calendar_days, exact_quotient, growth, month_start, ratio
from ledgerlens.functions.formatting import money_text
from ledgerlens.plans import facts
from ledgerlens.plans.oracle_sql import (CURRENT_ORDERS, DISTINCT_LINES, PRODUCT_HIERARCHY,
                                         div_half_up, money)
from ledgerlens.session import checkpointed
from ledgerlens.sources.tables import SalesTables


def _tables(spark: SparkSession, root: str) -> SalesTables:
    return SalesTables(spark, root)


def _known_territory(t: SalesTables, df: DataFrame) -> DataFrame:
    return df.join(F.broadcast(t.territory.select("territory_id")), "territory_id", "left_semi")


def territory_annual_growth(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    o = _known_territory(t, facts.orders(t, ["territory_id", "customer_id", "order_date",
                                             "total_due"]))
    per = o.groupBy("territory_id", F.year("order_date").cast("int").alias("order_year")).agg(
        F.sum("total_due").cast("decimal(38,4)").alias("revenue"),
        F.count("*").alias("orders"), F.count_distinct("customer_id").alias("customers"))
    prev = F.lag("revenue").over(Window.partitionBy("territory_id").orderBy("order_year"))
    return per.select("territory_id", "order_year", "revenue", "orders", "customers",
                      growth("revenue", prev).alias("growth"))


def monthly_revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    per = (facts.orders(t, ["order_date", "total_due"])
           .groupBy(month_start("order_date").alias("order_month"))
           .agg(F.sum("total_due").cast("decimal(38,4)").alias("revenue"),
                F.count("*").alias("orders")))
    # one row per calendar month with orders
    w = Window.orderBy("order_month")
    prev_month, prev_rev = F.lag("order_month").over(w), F.lag("revenue").over(w)
    prev = F.when(prev_month == F.add_months("order_month", -1), prev_rev)
    return per.select("order_month", "revenue", "orders",
                      exact_quotient("revenue", "orders", 4).alias("avg_order_value"),
                      growth("revenue", prev).alias("growth"))


def category_revenue_by_territory(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    ol = facts.order_lines(t, ["territory_id", "order_date"],
                           ["product_id", "line_total", "order_qty"])
    per = (_known_territory(t, ol)
           .groupBy("territory_id", F.year("order_date").cast("int").alias("order_year"),
                    "product_id", "sales_order_id")
           .agg(F.sum("line_total").alias("revenue"), F.sum("order_qty").alias("quantity")))
    j = per.join(facts.product_hierarchy(t), "product_id")
    return j.groupBy("territory_id", "product_category_id", "order_year").agg(
        F.sum("revenue").cast("decimal(38,6)").alias("revenue"),
        F.sum("quantity").cast("long").alias("quantity"),
        F.count_distinct("sales_order_id").alias("orders"))


def territory_year_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    o = (facts.orders(t, ["territory_id", "customer_id", "order_date"])
         .join(facts.territory_labels(t), "territory_id")
         .withColumn("order_year", F.year("order_date").cast("int")))
    heads = o.groupBy("territory", "order_year").agg(
        F.count_distinct("customer_id").alias("customers"), F.count("*").alias("orders"))
    prods = (facts.lines(t, ["product_id"]).join(o.select("sales_order_id", "territory", "order_year"),
                                                 "sales_order_id")
             .groupBy("territory", "order_year")
             .agg(F.count_distinct("product_id").alias("products")))
    return (heads.join(prods, ["territory", "order_year"], "left")
            .select("territory", "order_year", "customers", "orders",
                    F.coalesce(F.col("products"), F.lit(0)).alias("products")))


def territory_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    per = (_known_territory(t, facts.orders(t, ["territory_id", "total_due"]))
           .groupBy("territory_id").agg(F.sum("total_due").cast("decimal(38,4)").alias("revenue")))
    total = F.sum("revenue").over(Window.partitionBy())  # one row per territory
    return per.select("territory_id", "revenue", ratio("revenue", total).alias("share"))


def percent_of_quotient(num: str, den: str) -> F.Column:
    """num / den as percent text, computed in decimal; NULL when den is 0."""
    pct = F.round(F.col(num) * F.lit(Decimal(100)) / F.col(den), 2)
    return F.when(F.col(den) != 0, F.concat(F.format_number(pct, 2), F.lit("%")))


def order_amount_text(spark: SparkSession, root: str) -> DataFrame:
    o = facts.orders(_tables(spark, root), ["total_due", "freight", "tax_amt", "sub_total"])
    return o.select("sales_order_id", money_text("total_due").alias("total_due_text"),
                    money_text("freight").alias("freight_text"),
                    percent_of_quotient("tax_amt", "sub_total").alias("tax_rate_text"))


def discount_cost_by_offer(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    ol = facts.order_lines(t, ["order_date"], ["special_offer_id", "unit_price", "order_qty",
                                               "line_total"])
    gross_line = F.col("unit_price") * F.col("order_qty").cast("decimal(10,0)")
    per = ol.groupBy("special_offer_id", F.year("order_date").cast("int").alias("order_year")).agg(
        F.count("*").alias("lines"), F.sum(gross_line).alias("_gross"),
        F.sum("line_total").alias("_net"))
    gross = F.col("_gross").cast("decimal(38,6)")
    net = F.col("_net").cast("decimal(38,6)")
    return per.select("special_offer_id", "order_year", "lines", gross.alias("gross"),
                      net.alias("net"), (gross - net).cast("decimal(38,6)").alias("discount"),
                      ratio(gross - net, gross).alias("discount_rate"))


def shipping_lead_time(spark: SparkSession, root: str) -> DataFrame:
    o = facts.orders(_tables(spark, root), ["territory_id", "ship_method_id", "order_date",
                                            "ship_date", "due_date"])
    shipped = F.col("ship_date").isNotNull()
    days = F.when(shipped, calendar_days("order_date", "ship_date"))
    late = shipped & (F.to_date("ship_date") > F.to_date("due_date"))
    return o.groupBy("territory_id", "ship_method_id").agg(
        F.count(F.when(shipped, 1)).alias("shipped"),
        F.avg(days).alias("mean_days"),
        F.max(days).cast("int").alias("max_days"),
        F.count(F.when(late, 1)).alias("late"),
        F.count(F.when(~shipped, 1)).alias("unshipped"))


def sales_person_performance(spark: SparkSession, root: str) -> DataFrame:
    o = (facts.orders(_tables(spark, root), ["sales_person_id", "customer_id", "territory_id",
                                             "order_date", "total_due"])
         .where(F.col("sales_person_id").isNotNull()))
    per = o.groupBy("sales_person_id", F.year("order_date").cast("int").alias("order_year")).agg(
        F.count("*").alias("orders"), F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("territory_id").alias("territories"),
        F.sum("total_due").cast("decimal(38,4)").alias("revenue"))
    w = Window.partitionBy("order_year").orderBy(F.col("revenue").desc())
    return per.withColumn("revenue_rank", F.rank().over(w).cast("int"))


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    counts = facts.lines(t, []).groupBy("sales_order_id").agg(F.count("*").alias("lines"))
    o = facts.orders(t, ["online_order_flag"]).join(counts, "sales_order_id", "left")
    per = o.groupBy("online_order_flag",
                    F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines")).agg(
        F.count("*").alias("orders"))
    share = F.col("orders") / F.sum("orders").over(Window.partitionBy("online_order_flag"))
    return per.select("online_order_flag", "lines", "orders", share.alias("share"))


STATUS_GROUPS = {"open_orders": (1, 2, 3), "rejected_orders": (4,), "shipped_orders": (5,),
                 "cancelled_orders": (6,)}


def order_status_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Current orders per territory and order month by status group (open
    1-3, rejected 4, shipped 5, cancelled 6), with shipped revenue and the
    share of orders that shipped. A NULL territory is its own group."""
    o = facts.orders(_tables(spark, root), ["territory_id", "order_date", "status", "total_due"])
    shipped = F.col("status") == 5
    per = o.groupBy("territory_id", month_start("order_date").alias("order_month")).agg(
        F.count("*").alias("orders"),
        *[F.count(F.when(F.col("status").isin(*codes), 1)).alias(name)
          for name, codes in STATUS_GROUPS.items()],
        F.sum(F.when(shipped, F.col("total_due"))).cast("decimal(38,4)").alias("shipped_revenue"))
    return per.withColumn("shipped_share", F.col("shipped_orders") / F.col("orders"))


def freight_cost_share(spark: SparkSession, root: str) -> DataFrame:
    """Freight against goods value per ship method, territory and order month:
    orders, summed freight and sub_total, and freight as a share of sub_total
    (NULL when the sub_total is 0). A NULL territory is its own group."""
    o = facts.orders(_tables(spark, root), ["ship_method_id", "territory_id", "order_date",
                                            "freight", "sub_total"])
    per = o.groupBy("ship_method_id", "territory_id",
                    month_start("order_date").alias("order_month")).agg(
        F.count("*").alias("orders"),
        F.sum("freight").cast("decimal(38,4)").alias("freight"),
        F.sum("sub_total").cast("decimal(38,4)").alias("sub_total"))
    return per.withColumn("freight_share", ratio("freight", "sub_total"))


def product_pair_affinity(spark: SparkSession, root: str, min_share: float = 0.001,
                          min_count: int = 2) -> DataFrame:
    """Pairs of products in the same basket with support, confidence and lift.

    A pair can only reach the minimum support if both products do, so
    baskets are first cut to frequent products. Baskets with the same
    frequent set are then counted together, and each distinct set's pairs
    are formed once: the first product is exploded and the rows spread over
    the cluster before partners are exploded, so one very large basket is
    paired across many tasks.
    """
    t = _tables(spark, root)
    baskets = checkpointed(facts.order_products(t).join(facts.orders(t, []), "sales_order_id", "left_semi"))
    n = baskets.select("sales_order_id").distinct().agg(F.count("*").alias("n"))
    n_baskets = n.select("n").scalar()
    threshold = F.greatest(F.lit(min_count).cast("double"), F.lit(min_share) * n_baskets)
    support = baskets.groupBy("product_id").agg(F.count("*").alias("baskets"))
    frequent = support.where(F.col("baskets") >= threshold)
    sets = (baskets.join(frequent.select("product_id"), "product_id", "left_semi")
            .groupBy("sales_order_id")
            .agg(F.sort_array(F.collect_list("product_id")).alias("items"))
            .where(F.size("items") >= 2)
            .groupBy("items").agg(F.count("*").alias("weight")))
    firsts = (sets.select(F.posexplode("items").alias("pos", "product_a"), "items", "weight")
              .repartition("product_a", "items"))
    pairs = (firsts.select("product_a", F.explode(F.slice("items", F.col("pos") + 2,
                                                          F.size("items"))).alias("product_b"),
                           "weight")
             .groupBy("product_a", "product_b").agg(F.sum("weight").alias("together"))
             .where(F.col("together") >= threshold))
    fa = frequent.select(F.col("product_id").alias("product_a"), F.col("baskets").alias("_na"))
    fb = frequent.select(F.col("product_id").alias("product_b"), F.col("baskets").alias("_nb"))
    j = pairs.join(fa, "product_a").join(fb, "product_b")
    return j.select("product_a", "product_b", "together",
                    (F.col("together") / n_baskets).alias("support"),
                    (F.col("together") / F.col("_na")).alias("confidence_ab"),
                    (F.col("together") / F.col("_nb")).alias("confidence_ba"),
                    (F.col("together") * n_baskets / (F.col("_na") * F.col("_nb")))
                    .cast("double").alias("lift"))


TERRITORY_ANNUAL_GROWTH_SQL = f"""WITH {CURRENT_ORDERS},
p AS (
    SELECT o.territory_id, CAST(year(o.order_date) AS INTEGER) AS order_year,
           CAST(sum(o.total_due) AS DECIMAL(38,4)) AS revenue, count(*) AS orders,
           count(DISTINCT o.customer_id) AS customers
    FROM cur o JOIN territory t ON o.territory_id = t.territory_id GROUP BY ALL
),
g AS (SELECT *, lag(revenue) OVER (PARTITION BY territory_id ORDER BY order_year) AS prev FROM p)
SELECT territory_id, order_year, revenue, orders, customers,
       CASE WHEN prev <> 0 THEN CAST(revenue - prev AS DOUBLE) / CAST(prev AS DOUBLE) END AS growth FROM g"""

MONTHLY_REVENUE_TREND_SQL = f"""WITH {CURRENT_ORDERS},
m AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
           CAST(sum(total_due) AS DECIMAL(38,4)) AS revenue, count(*) AS orders
    FROM cur GROUP BY 1
)
SELECT a.order_month, a.revenue, a.orders,
       {div_half_up('a.revenue', 4, 'a.orders', 4)} AS avg_order_value,
       CASE WHEN b.revenue <> 0 THEN CAST(a.revenue - b.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) END AS growth
FROM m a LEFT JOIN m b ON b.order_month = a.order_month - INTERVAL 1 MONTH"""

CATEGORY_REVENUE_BY_TERRITORY_SQL = f"""WITH {CURRENT_ORDERS}, {DISTINCT_LINES}, {PRODUCT_HIERARCHY}
SELECT o.territory_id, ph.product_category_id, CAST(year(o.order_date) AS INTEGER) AS order_year,
       CAST(sum(l.line_total) AS DECIMAL(38,6)) AS revenue, CAST(sum(l.order_qty) AS BIGINT) AS quantity,
       count(DISTINCT o.sales_order_id) AS orders
FROM lines l JOIN cur o ON l.sales_order_id = o.sales_order_id
JOIN territory t ON o.territory_id = t.territory_id
JOIN ph ON l.product_id = ph.product_id
GROUP BY ALL"""

TERRITORY_YEAR_DISTINCT_COUNTS_SQL = f"""WITH {CURRENT_ORDERS}, {DISTINCT_LINES}
SELECT t.name || ' ' || t.country_region_code AS territory, CAST(year(o.order_date) AS INTEGER) AS order_year,
       count(DISTINCT o.customer_id) AS customers, count(DISTINCT o.sales_order_id) AS orders,
       count(DISTINCT l.product_id) AS products
FROM cur o JOIN territory t ON o.territory_id = t.territory_id
LEFT JOIN lines l ON l.sales_order_id = o.sales_order_id
GROUP BY ALL"""

TERRITORY_REVENUE_SHARE_SQL = f"""WITH {CURRENT_ORDERS},
r AS (
    SELECT o.territory_id, CAST(sum(o.total_due) AS DECIMAL(38,4)) AS revenue
    FROM cur o JOIN territory t ON o.territory_id = t.territory_id GROUP BY o.territory_id
)
SELECT territory_id, revenue, CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) AS share FROM r"""

_TAX_PCT = ("CAST(sign(tax_amt) * sign(sub_total) * ((abs(CAST(tax_amt * 10000 AS HUGEINT)) * 20000 + abs(CAST(sub_total * 10000 AS HUGEINT)))"
            " // (2 * abs(CAST(sub_total * 10000 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST('0.01' AS DECIMAL(3,2))")

ORDER_AMOUNT_TEXT_SQL = f"""WITH {CURRENT_ORDERS}
SELECT sales_order_id, {money('total_due')} AS total_due_text, {money('freight')} AS freight_text,
       CASE WHEN sub_total <> 0 THEN format('{{:,.2f}}', {_TAX_PCT}) || '%' END AS tax_rate_text
FROM cur"""

DISCOUNT_COST_BY_OFFER_SQL = f"""WITH {CURRENT_ORDERS}, {DISTINCT_LINES},
p AS (
    SELECT l.special_offer_id, CAST(year(o.order_date) AS INTEGER) AS order_year, count(*) AS lines,
           CAST(sum(l.unit_price * l.order_qty) AS DECIMAL(38,6)) AS gross,
           CAST(sum(l.line_total) AS DECIMAL(38,6)) AS net
    FROM lines l JOIN cur o ON l.sales_order_id = o.sales_order_id GROUP BY ALL
)
SELECT special_offer_id, order_year, lines, gross, net, CAST(gross - net AS DECIMAL(38,6)) AS discount,
       CASE WHEN gross <> 0 THEN CAST(gross - net AS DOUBLE) / CAST(gross AS DOUBLE) END AS discount_rate FROM p"""

SHIPPING_LEAD_TIME_SQL = f"""WITH {CURRENT_ORDERS}
SELECT territory_id, ship_method_id, count(ship_date) AS shipped,
       avg(date_diff('day', CAST(order_date AS DATE), CAST(ship_date AS DATE))) AS mean_days,
       CAST(max(date_diff('day', CAST(order_date AS DATE), CAST(ship_date AS DATE))) AS INTEGER) AS max_days,
       count(*) FILTER (WHERE CAST(ship_date AS DATE) > CAST(due_date AS DATE)) AS late,
       count(*) FILTER (WHERE ship_date IS NULL) AS unshipped
FROM cur GROUP BY territory_id, ship_method_id"""

SALES_PERSON_PERFORMANCE_SQL = f"""WITH {CURRENT_ORDERS},
p AS (
    SELECT sales_person_id, CAST(year(order_date) AS INTEGER) AS order_year, count(*) AS orders,
           count(DISTINCT customer_id) AS customers, count(DISTINCT territory_id) AS territories,
           CAST(sum(total_due) AS DECIMAL(38,4)) AS revenue
    FROM cur WHERE sales_person_id IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(rank() OVER (PARTITION BY order_year ORDER BY revenue DESC) AS INTEGER) AS revenue_rank FROM p"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""WITH {CURRENT_ORDERS}, {DISTINCT_LINES},
c AS (SELECT sales_order_id, count(*) AS n FROM lines GROUP BY sales_order_id),
p AS (
    SELECT o.online_order_flag, CAST(coalesce(c.n, 0) AS BIGINT) AS lines, count(*) AS orders
    FROM cur o LEFT JOIN c ON o.sales_order_id = c.sales_order_id GROUP BY ALL
)
SELECT *, orders / sum(orders) OVER (PARTITION BY online_order_flag) AS share FROM p"""

PRODUCT_PAIR_AFFINITY_SQL = f"""WITH {CURRENT_ORDERS}, {DISTINCT_LINES},
b AS (SELECT DISTINCT l.sales_order_id, l.product_id FROM lines l JOIN cur o ON l.sales_order_id = o.sales_order_id),
n AS (SELECT count(DISTINCT sales_order_id) AS n FROM b),
s AS (SELECT product_id, count(*) AS baskets FROM b GROUP BY product_id),
pr AS (
    SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS together
    FROM b x JOIN b y ON x.sales_order_id = y.sales_order_id AND x.product_id < y.product_id
    GROUP BY ALL
)
SELECT product_a, product_b, together, together / n.n AS support,
       together / sa.baskets AS confidence_ab, together / sb.baskets AS confidence_ba,
       CAST(together AS DOUBLE) * n.n / (sa.baskets * sb.baskets) AS lift
FROM pr, n, s sa, s sb
WHERE sa.product_id = product_a AND sb.product_id = product_b
  AND together >= greatest(2, 0.001 * n.n)"""

ORDER_STATUS_FUNNEL_SQL = f"""WITH {CURRENT_ORDERS}
SELECT territory_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) AS orders,
       count(*) FILTER (WHERE status IN (1, 2, 3)) AS open_orders,
       count(*) FILTER (WHERE status = 4) AS rejected_orders,
       count(*) FILTER (WHERE status = 5) AS shipped_orders,
       count(*) FILTER (WHERE status = 6) AS cancelled_orders,
       CAST(sum(total_due) FILTER (WHERE status = 5) AS DECIMAL(38,4)) AS shipped_revenue,
       count(*) FILTER (WHERE status = 5) / count(*) AS shipped_share
FROM cur GROUP BY ALL"""

FREIGHT_COST_SHARE_SQL = f"""WITH {CURRENT_ORDERS},
p AS (
    SELECT ship_method_id, territory_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
           count(*) AS orders, CAST(sum(freight) AS DECIMAL(38,4)) AS freight,
           CAST(sum(sub_total) AS DECIMAL(38,4)) AS sub_total
    FROM cur GROUP BY ALL
)
SELECT *, CASE WHEN sub_total <> 0 THEN CAST(freight AS DOUBLE) / CAST(sub_total AS DOUBLE) END AS freight_share FROM p"""
