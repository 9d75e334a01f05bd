"""Cross-sell: what customers bought, which categories carry a high margin,
which customers never bought them, and how categories go together.

No job forms the customer x category candidate table. A territory's gap for
a category is its number of customers minus those of them who bought the
category anywhere, which needs only the purchase pairs. Per-customer
recommendations filter a one-row array of qualifying categories. Affinity
groups customers with the same set of categories before pairs are formed,
so the work grows with the number of distinct sets, not of customers.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import exact_quotient, first_match
from ledgerlens.functions.formatting import money_text
from ledgerlens.operators.ranking import small_percentile
from ledgerlens.plans import facts
from ledgerlens.plans.oracle_sql import CURRENT_ORDERS, DISTINCT_LINES, PRODUCT_HIERARCHY, div_half_up, money
from ledgerlens.session import checkpointed
from ledgerlens.sources.tables import SalesTables
from ledgerlens.sources.writers import written_report

MIN_MARGIN = 100
MULTIPLIER = Decimal("2.5")
HIGH = "High Priority (Top 25%)"
MEDIUM = "Medium Priority"
LOW = "Low Priority"


def _line_counts(t: SalesTables) -> DataFrame:
    return (facts.order_lines(t, ["customer_id", "territory_id"], ["product_id"])
            .groupBy("customer_id", "territory_id", "product_id")
            .agg(F.count("*").alias("lines")))


def purchases(t: SalesTables) -> DataFrame:
    """Lines of current orders per (customer, order territory, product).

    Margins and purchase history both start here, so the line-to-order join
    runs once per job; the table is checkpointed on first use.
    """
    return t.derived("cross_sell_purchases", _line_counts)


def purchase_history(t: SalesTables) -> DataFrame:
    """Distinct (customer, store, order territory, category) bought.

    Purchases are reduced to products per (customer, territory) before the
    product hierarchy is joined, then to categories.
    """
    cp = (purchases(t).join(F.broadcast(t.territory.select("territory_id")),
                            "territory_id", "left_semi"))
    cats = (cp.join(facts.product_hierarchy(t), "product_id")
            .select("customer_id", "territory_id", "product_category_id", "category_name")
            .distinct())
    return (cats.join(facts.known_customers(t, ["store_id"]), "customer_id")
            .join(facts.territory_labels(t), "territory_id")
            .select("customer_id", "store_id", "territory_id", "territory",
                    "product_category_id", "category_name"))


def category_margins(t: SalesTables, min_margin: float = MIN_MARGIN) -> DataFrame:
    """Line-weighted mean of list price minus standard cost, and distinct
    buyers, per category whose mean margin is strictly above ``min_margin``."""
    per = purchases(t).groupBy("product_id", "customer_id").agg(F.sum("lines").alias("lines"))
    hier = facts.product_hierarchy(t, ["list_price", "standard_cost"])
    joined = per.join(hier, "product_id")
    margin = F.col("list_price") - F.col("standard_cost")
    agg = joined.groupBy("product_category_id", "category_name").agg(
        F.sum(margin * F.col("lines")).alias("_margin_sum"),
        F.sum("lines").alias("_lines"),
        F.count_distinct("customer_id").alias("customer_count"))
    return (agg.select("product_category_id", "category_name",
                       exact_quotient("_margin_sum", "_lines", 8).alias("avg_margin"),
                       "customer_count")
            .where(F.col("avg_margin") > min_margin))


def missing_customers(t: SalesTables, min_margin: float = MIN_MARGIN) -> DataFrame:
    """Per territory and qualifying category, how many customers of the
    territory never bought the category in any territory."""
    # one row per qualifying category, materialised once for both uses below
    qualifying = checkpointed(category_margins(t, min_margin).select(
        "product_category_id", "category_name", "avg_margin"))
    qual_array = qualifying.select(F.collect_list(F.struct(*qualifying.columns))).scalar()
    pairs = (facts.orders(t, ["customer_id", "territory_id"])
             .select("customer_id", "territory_id").distinct()
             .join(facts.known_customers(t), "customer_id", "left_semi")
             .join(facts.territory_labels(t), "territory_id"))
    bought = (purchase_history(t).select("customer_id", "product_category_id").distinct()
              .join(F.broadcast(qualifying.select("product_category_id")),
                    "product_category_id", "left_semi"))
    customers = pairs.groupBy("territory").agg(F.count_distinct("customer_id").alias("_customers"))
    buyers = (pairs.select("territory", "customer_id").distinct()
              .join(bought, "customer_id")
              .groupBy("territory", "product_category_id")
              .agg(F.count("*").alias("_buyers")))
    grid = customers.select("territory", "_customers", F.explode(qual_array).alias("_q")) \
                    .select("territory", "_customers", "_q.*")
    n = F.col("_customers") - F.coalesce(F.col("_buyers"), F.lit(0))
    return (grid.join(buyers, ["territory", "product_category_id"], "left")
            .select("territory", "product_category_id",
                    F.col("category_name").alias("missing_category"),
                    n.alias("potential_customers"), "avg_margin")
            .where(F.col("potential_customers") > 0))


def gaps(t: SalesTables, min_margin: float = MIN_MARGIN,
         multiplier: Decimal = MULTIPLIER) -> DataFrame:
    """Customers missing per territory and qualifying category, with their potential revenue."""
    return missing_customers(t, min_margin).select(
        "territory", "product_category_id", "missing_category", "potential_customers",
        potential_revenue("potential_customers", "avg_margin", multiplier).alias("potential_revenue"))


def potential_revenue(customers: str, margin: str, multiplier: Decimal) -> F.Column:
    """customers x margin x multiplier, rounded half up to 8 places.

    The operands are narrowed first (margins below 10^12, counts below
    10^13) so every product stays within 38 digits and keeps its scale.
    """
    base = F.col(margin).cast("decimal(20,8)") * F.col(customers).cast("decimal(13,0)")
    return (base * F.lit(multiplier)).cast("decimal(38,8)")


def territory_totals(gap_df: DataFrame) -> DataFrame:
    per = gap_df.groupBy("territory").agg(
        F.sum("potential_customers").alias("total_targets"),
        F.count_distinct("product_category_id").alias("opportunities"),
        F.sum("potential_revenue").cast("decimal(38,8)").alias("total_potential_revenue"))
    # one row per territory, a fixed, small table: a window over all of it
    q3 = small_percentile("total_targets", 0.75).over(Window.partitionBy())
    return per.select("*", q3.alias("q3_targets"))


def priority_label(targets: Column, third_quartile: Column) -> Column:
    return first_match([(targets >= third_quartile, HIGH), (targets >= third_quartile * 0.5, MEDIUM)], LOW)


def priority_report(t: SalesTables, min_margin: float = MIN_MARGIN,
                    multiplier: Decimal = MULTIPLIER) -> DataFrame:
    tot = territory_totals(gaps(t, min_margin, multiplier))
    n = F.col("total_targets")
    label = priority_label(n, F.col("q3_targets"))
    return (tot.orderBy(n.desc(), "territory")
            .select("territory", F.col("total_targets").alias("total_cross_sell_targets"),
                    F.col("opportunities").alias("number_of_opportunities"),
                    money_text("total_potential_revenue").alias("total_potential_revenue"),
                    label.alias("opportunity_priority")))


def _tables(spark: SparkSession, root: str) -> SalesTables:
    return SalesTables(spark, root)


def customer_category_history(spark: SparkSession, root: str) -> DataFrame:
    return purchase_history(_tables(spark, root))


def high_margin_categories(spark: SparkSession, root: str) -> DataFrame:
    return category_margins(_tables(spark, root))


def cross_sell_gaps(spark: SparkSession, root: str) -> DataFrame:
    return gaps(_tables(spark, root))


def cross_sell_territory_totals(spark: SparkSession, root: str) -> DataFrame:
    return territory_totals(gaps(_tables(spark, root)))


def cross_sell_priority(spark: SparkSession, root: str) -> DataFrame:
    """Territories ranked by customers who never bought a high-margin category."""
    return written_report(priority_report(_tables(spark, root)), "cross-sell-priority")


def _bought_categories(t: SalesTables) -> DataFrame:
    """Distinct (customer, category) over lines of a known customer's orders."""
    cp = (purchases(t).join(facts.product_hierarchy(t), "product_id")
          .select("customer_id", "product_category_id").distinct())
    return cp.join(facts.known_customers(t), "customer_id", "left_semi")


def _ordering_customers(t: SalesTables) -> DataFrame:
    return (facts.orders(t, ["customer_id"]).select("customer_id").distinct()
            .join(facts.known_customers(t), "customer_id", "left_semi"))


def customer_category_never_bought(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    customers = _ordering_customers(t).agg(F.count("*").alias("n")).select("n").scalar()
    buyers = _bought_categories(t).groupBy("product_category_id").agg(
        F.count("*").alias("buyers"))
    cats = t.product_category.select("product_category_id")
    b = F.coalesce(F.col("buyers"), F.lit(0))
    return (cats.join(buyers, "product_category_id", "left")
            .select("product_category_id", b.alias("buyers"), (customers - b).alias("non_buyers")))


def cross_sell_recommendations(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Up to k qualifying categories each customer never bought, highest margin first."""
    t = _tables(spark, root)
    margins = category_margins(t).select("product_category_id", "avg_margin")
    ranked = margins.select(F.sort_array(F.collect_list(F.struct(
        (-F.col("avg_margin")).alias("neg_margin"), "product_category_id"))).alias("cats"))
    qualifying = ranked.select("cats").scalar()  # one array, one entry per category
    bought = _bought_categories(t).join(margins.select("product_category_id"),
                                        "product_category_id", "left_semi") \
        .groupBy("customer_id").agg(F.collect_set("product_category_id").alias("bought"))
    per = _ordering_customers(t).join(bought, "customer_id", "left")
    held = F.coalesce(F.col("bought"), F.array().cast("array<bigint>"))
    options = (per.select("customer_id", held.alias("held"), F.explode(qualifying).alias("cat"))
               .where(~F.array_contains("held", F.col("cat.product_category_id"))))
    w = Window.partitionBy("customer_id").orderBy("cat")
    return (options.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("customer_id", F.col("rank").cast("int").alias("rank"),
                    F.col("cat.product_category_id").alias("product_category_id"),
                    (-F.col("cat.neg_margin")).cast("decimal(38,8)").alias("avg_margin")))


def category_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Customer counts and lift for ordered pairs of categories bought together.

    Customers with the same set of categories are counted together first,
    and pairs are formed once per distinct set, weighted by its count.
    """
    t = _tables(spark, root)
    bought = _bought_categories(t)
    sets = (bought.groupBy("customer_id")
            .agg(F.sort_array(F.collect_list("product_category_id")).alias("cats"))
            .groupBy("cats").agg(F.count("*").alias("weight")))
    a = sets.select(F.explode("cats").alias("category_a"), "cats", "weight")
    pairs = (a.select("category_a", F.explode("cats").alias("category_b"), "weight")
             .where(F.col("category_a") != F.col("category_b"))
             .groupBy("category_a", "category_b").agg(F.sum("weight").alias("both")))
    buyers = bought.groupBy("product_category_id").agg(F.count("*").alias("buyers"))
    total = bought.select("customer_id").distinct().agg(F.count("*").alias("c")).select("c").scalar()
    ba = F.broadcast(buyers.select(F.col("product_category_id").alias("category_a"),
                                   F.col("buyers").alias("buyers_a")))  # one row per category
    bb = F.broadcast(buyers.select(F.col("product_category_id").alias("category_b"),
                                   F.col("buyers").alias("buyers_b")))
    j = pairs.join(ba, "category_a").join(bb, "category_b")
    return j.select("category_a", "category_b", "both",
                    (F.col("both") / F.col("buyers_a")).alias("share_b_given_a"),
                    (F.col("both") * total / (F.col("buyers_a") * F.col("buyers_b")))
                    .cast("double").alias("lift"))


_HISTORY_SQL = f"""WITH {CURRENT_ORDERS}, {DISTINCT_LINES}, {PRODUCT_HIERARCHY},
hist AS (
    SELECT DISTINCT o.customer_id, c.store_id, o.territory_id,
           t.name || ' ' || t.country_region_code AS territory,
           ph.product_category_id, ph.category_name
    FROM lines l JOIN cur o ON l.sales_order_id = o.sales_order_id
    JOIN customer_account c ON o.customer_id = c.customer_id
    JOIN territory t ON o.territory_id = t.territory_id
    JOIN ph ON l.product_id = ph.product_id
),
margins AS (
    SELECT ph.product_category_id, ph.category_name,
           {div_half_up('sum(ph.list_price - ph.standard_cost)', 4, 'count(*)', 8)} AS avg_margin,
           count(DISTINCT o.customer_id) AS customer_count
    FROM lines l JOIN cur o ON l.sales_order_id = o.sales_order_id
    JOIN ph ON l.product_id = ph.product_id
    GROUP BY ALL
),
qual AS (SELECT * FROM margins WHERE avg_margin > 100),
pairs AS (
    SELECT DISTINCT o.customer_id, t.name || ' ' || t.country_region_code AS territory
    FROM cur o JOIN customer_account c ON o.customer_id = c.customer_id
    JOIN territory t ON o.territory_id = t.territory_id
),
gaps AS (
    SELECT p.territory, q.product_category_id, q.category_name AS missing_category,
           count(DISTINCT p.customer_id) AS potential_customers,
           CAST(count(DISTINCT p.customer_id) * q.avg_margin * 2.5 AS DECIMAL(38,8)) AS potential_revenue
    FROM pairs p, qual q
    WHERE NOT EXISTS (SELECT 1 FROM hist h WHERE h.customer_id = p.customer_id AND h.product_category_id = q.product_category_id)
    GROUP BY p.territory, q.product_category_id, q.category_name, q.avg_margin
),
tot AS (
    SELECT territory, sum(potential_customers) AS total_targets,
           count(DISTINCT product_category_id) AS opportunities,
           CAST(sum(potential_revenue) AS DECIMAL(38,8)) AS total_potential_revenue
    FROM gaps GROUP BY territory
),
tq AS (SELECT *, (SELECT quantile_cont(total_targets, 0.75) FROM tot) AS q3_targets FROM tot)"""

CUSTOMER_CATEGORY_HISTORY_SQL = _HISTORY_SQL + """
SELECT customer_id, store_id, territory_id, territory, product_category_id, category_name FROM hist"""

HIGH_MARGIN_CATEGORIES_SQL = _HISTORY_SQL + """
SELECT product_category_id, category_name, avg_margin, customer_count FROM qual"""

CROSS_SELL_GAPS_SQL = _HISTORY_SQL + """
SELECT territory, product_category_id, missing_category, potential_customers, potential_revenue FROM gaps"""

CROSS_SELL_TERRITORY_TOTALS_SQL = _HISTORY_SQL + """
SELECT territory, total_targets, opportunities, total_potential_revenue, q3_targets FROM tq"""

CROSS_SELL_PRIORITY_SQL = _HISTORY_SQL + f"""
SELECT territory, total_targets AS total_cross_sell_targets, opportunities AS number_of_opportunities,
       {money('total_potential_revenue')} AS total_potential_revenue,
       CASE WHEN total_targets >= q3_targets THEN '{HIGH}'
            WHEN total_targets >= 0.5 * q3_targets THEN '{MEDIUM}' ELSE '{LOW}' END AS opportunity_priority
FROM tq ORDER BY total_targets DESC, territory"""

_BOUGHT_SQL = f"""WITH {CURRENT_ORDERS}, {DISTINCT_LINES}, {PRODUCT_HIERARCHY},
custs AS (SELECT DISTINCT o.customer_id FROM cur o JOIN customer_account c ON o.customer_id = c.customer_id),
bought AS (
    SELECT DISTINCT o.customer_id, ph.product_category_id
    FROM lines l JOIN cur o ON l.sales_order_id = o.sales_order_id
    JOIN customer_account c ON o.customer_id = c.customer_id
    JOIN ph ON l.product_id = ph.product_id
)"""

CUSTOMER_CATEGORY_NEVER_BOUGHT_SQL = _BOUGHT_SQL + """
SELECT pc.product_category_id, count(b.customer_id) AS buyers,
       (SELECT count(*) FROM custs) - count(b.customer_id) AS non_buyers
FROM product_category pc LEFT JOIN bought b ON pc.product_category_id = b.product_category_id
GROUP BY pc.product_category_id"""

CROSS_SELL_RECOMMENDATIONS_SQL = _BOUGHT_SQL + f""",
margins AS (
    SELECT ph.product_category_id,
           {div_half_up('sum(ph.list_price - ph.standard_cost)', 4, 'count(*)', 8)} AS avg_margin
    FROM lines l JOIN cur o ON l.sales_order_id = o.sales_order_id
    JOIN ph ON l.product_id = ph.product_id GROUP BY ph.product_category_id
),
qual AS (SELECT * FROM margins WHERE avg_margin > 100),
cand AS (
    SELECT c.customer_id, q.product_category_id, q.avg_margin,
           row_number() OVER (PARTITION BY c.customer_id ORDER BY q.avg_margin DESC, q.product_category_id) AS rank
    FROM custs c, qual q
    WHERE NOT EXISTS (SELECT 1 FROM bought b WHERE b.customer_id = c.customer_id AND b.product_category_id = q.product_category_id)
)
SELECT customer_id, CAST(rank AS INTEGER) AS rank, product_category_id, avg_margin FROM cand WHERE rank <= 3"""

CATEGORY_AFFINITY_SQL = _BOUGHT_SQL + """,
buyers AS (SELECT product_category_id, count(*) AS n FROM bought GROUP BY product_category_id),
pairs AS (
    SELECT a.product_category_id AS category_a, b.product_category_id AS category_b, count(*) AS "both"
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_category_id <> b.product_category_id
    GROUP BY ALL
)
SELECT category_a, category_b, "both", "both" / ba.n AS share_b_given_a,
       CAST("both" AS DOUBLE) * (SELECT count(DISTINCT customer_id) FROM bought) / (ba.n * bb.n) AS lift
FROM pairs JOIN buyers ba ON ba.product_category_id = category_a
JOIN buyers bb ON bb.product_category_id = category_b"""
