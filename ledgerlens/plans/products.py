"""Product revenue by year, growth, the revenue x growth matrix, and product
rankings.

Line revenue is summed per product (and year) before any product table is
joined, so a product sold on a large share of all lines reaches the join as
one row per year. Rankings and percentiles over products use the
distributed operators in ``ledgerlens.operators.ranking``, since the number
of products grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import first_match, growth
from ledgerlens.functions.formatting import money_text, percent_text
from ledgerlens.operators.ranking import (distributed_percent_rank, exact_percentiles,
                                          global_running_sum)
from ledgerlens.plans import facts
from ledgerlens.plans.oracle_sql import (CURRENT_ORDERS, DISTINCT_LINES, PRODUCT_HIERARCHY,
                                         div_half_up, money, percent)
from ledgerlens.session import checkpointed
from ledgerlens.sources.tables import SalesTables
from ledgerlens.sources.writers import written_report

STAR = "Star (High Revenue, High Growth)"
CASH_COW = "Cash Cow (High Revenue, Low Growth)"
QUESTION_MARK = "Question Mark (Low Revenue, High Growth)"
DOG = "Dog (Low Revenue, Low Growth)"


def _line_revenue(t: SalesTables, keys: list, order_cols: list[str]) -> DataFrame:
    return (facts.order_lines(t, order_cols, ["product_id", "line_total"])
            .groupBy(*keys).agg(F.sum("line_total").alias("revenue")))


def annual_revenue(t: SalesTables) -> DataFrame:
    """Revenue per product and order year, with name, category and list price."""
    per_year = _line_revenue(t, ["product_id", F.year("order_date").alias("order_year")],
                             ["order_date"])
    hierarchy = facts.product_hierarchy(t, ["name", "list_price"])
    return (per_year.join(hierarchy, "product_id")
            .select("product_id", F.col("order_year").cast("int").alias("order_year"),
                    F.col("name").alias("product_name"),
                    F.col("category_name").alias("product_category"),
                    "list_price", F.col("revenue").alias("annual_revenue"),
                    "product_category_id"))


def yoy_growth(annual: DataFrame, key: str = "product_id",
               revenue: str = "annual_revenue", year: str = "order_year") -> DataFrame:
    """Previous observed year's revenue and the growth against it.

    The window is per product (or category), a handful of years each.
    """
    w = Window.partitionBy(key).orderBy(year)
    prev = F.lag(revenue).over(w)
    return annual.select("*", prev.alias("prev_revenue")) \
                 .withColumn("growth_rate", growth(revenue, "prev_revenue"))


def averages(growth_df: DataFrame, key: str = "product_id",
             revenue: str = "annual_revenue", extra: list[str] = ()) -> DataFrame:
    """Mean revenue and mean growth over the years with known growth.

    The growth mean is summed as a decimal so it does not depend on the
    order of rows, which keeps the comparison with its percentile stable.
    """
    known = growth_df.where(F.col("growth_rate").isNotNull())
    return known.groupBy(key).agg(
        F.avg(revenue).cast("decimal(38,10)").alias("avg_revenue"),
        F.avg(F.col("growth_rate").cast("decimal(38,18)")).cast("double").alias("avg_growth"),
        *[F.first(c).alias(c) for c in extra])


def thresholds(avgs: DataFrame, key: str, ps=(0.25, 0.75)) -> dict[str, F.Column]:
    """25th and 75th percentiles of both means, as scalar columns.

    Both percentiles of a measure travel in one struct, so each measure costs
    one scalar subquery.
    """
    out = {}
    for name, col in (("revenue", "avg_revenue"), ("growth", "avg_growth")):
        pct = exact_percentiles(avgs, col, ps, key=[key])
        row = pct.agg(*[F.max(F.when(F.col("p") == p, F.col("value"))).alias(label)
                        for p, label in zip(ps, ("q1", "q3"))])
        packed = row.select(F.struct("q1", "q3").alias("q")).scalar()
        for label in ("q1", "q3"):
            out[f"{label}_{name}"] = packed.getField(label)
    return out


def quadrant(high_revenue: Column, high_growth: Column) -> Column:
    return first_match([(high_revenue & high_growth, STAR), (high_revenue, CASH_COW),
                        (high_growth, QUESTION_MARK)], DOG)


def classify(avgs: DataFrame, key: str, cut: float = 0.75) -> DataFrame:
    """Quadrant label from the ``cut`` percentiles of both means.

    The means (one row per product or category) are checkpointed first, so
    the thresholds and the labels read the same values and the line
    aggregation behind them runs once.
    """
    avgs = checkpointed(avgs)
    thr = thresholds(avgs, key, (0.25, cut))
    high_rev = F.col("avg_revenue") >= thr["q3_revenue"]
    high_growth = F.col("avg_growth") >= thr["q3_growth"]
    return avgs.select("*", *[c.alias(n) for n, c in thr.items()],
                       quadrant(high_rev, high_growth).alias("classification"))


def growth_matrix(t: SalesTables, cut: float = 0.75) -> DataFrame:
    """The report; products at or above the ``cut`` percentile count as high."""
    annual = annual_revenue(t)
    avgs = averages(yoy_growth(annual).withColumn(
        "_names", F.struct("product_name", "product_category")), extra=["_names"])
    classified = classify(avgs, "product_id", cut)
    return (classified.select("*", "_names.*")
            .orderBy("product_category", F.col("avg_revenue").desc(), "product_id")
            .select("product_id", "product_category", "product_name",
                    money_text("avg_revenue").alias("average_revenue"),
                    percent_text("avg_growth").alias("average_growth_rate"),
                    F.col("classification").alias("product_classification")))


def product_revenue(t: SalesTables) -> DataFrame:
    """Lifetime line revenue of every sold product that exists in the catalogue."""
    rev = _line_revenue(t, ["product_id"], [])
    return rev.join(t.product.select("product_id"), "product_id", "left_semi")


def _tables(spark: SparkSession, root: str) -> SalesTables:
    return SalesTables(spark, root)


def product_annual_revenue(spark: SparkSession, root: str) -> DataFrame:
    return annual_revenue(_tables(spark, root)).drop("product_category_id")


def product_yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    return yoy_growth(annual_revenue(_tables(spark, root))).select(
        "product_id", "order_year", "annual_revenue", "prev_revenue", "growth_rate")


def product_growth_thresholds(spark: SparkSession, root: str) -> DataFrame:
    avgs = checkpointed(averages(yoy_growth(annual_revenue(_tables(spark, root)))))
    thr = thresholds(avgs, "product_id")
    return avgs.select("product_id", "avg_revenue", "avg_growth",
                       *[thr[n].alias(n) for n in ("q1_revenue", "q3_revenue",
                                                   "q1_growth", "q3_growth")])


def product_growth_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Products placed in a revenue x growth quadrant, by category."""
    return written_report(growth_matrix(_tables(spark, root)), "product-growth-matrix")


def category_growth_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Categories placed in the same revenue x growth quadrants as products."""
    annual = annual_revenue(_tables(spark, root)).groupBy(
        "product_category_id", "order_year").agg(F.sum("annual_revenue").alias("annual_revenue"))
    classified = classify(averages(yoy_growth(annual, key="product_category_id"),
                                   key="product_category_id"), "product_category_id")
    return classified.select("product_category_id", "avg_revenue", "avg_growth",
                             "classification")


def product_revenue_percent_rank(spark: SparkSession, root: str) -> DataFrame:
    rev = product_revenue(_tables(spark, root))
    return distributed_percent_rank(rev, "revenue", ["product_id"], "percent_rank").select(
        "product_id", "revenue", "percent_rank")


def product_revenue_percentiles(spark: SparkSession, root: str) -> DataFrame:
    rev = product_revenue(_tables(spark, root))
    return exact_percentiles(rev, "revenue", [0.1, 0.25, 0.5, 0.75, 0.9], key=["product_id"])


def abc_classes(df: DataFrame, key: str, value: str) -> DataFrame:
    """A while the running share of ``value`` (highest first) is at most 80%,
    B up to 95%, else C; the first row is always A. Shares compare exactly."""
    running = global_running_sum(df, [F.col(value).desc(), F.col(key).asc()], value,
                                 "_running", total="_total")
    run, tot = F.col("_running"), F.col("_total")
    cls = first_match([(F.col("_position") == 1, "A"), (run * 5 <= tot * 4, "A"),
                       (run * 20 <= tot * 19, "B")], "C")
    share = F.when(tot != 0, run.cast("double") / tot.cast("double"))
    return running.select(key, value, share.alias("cumulative_share"), cls.alias("abc_class"))


def product_abc_classes(spark: SparkSession, root: str) -> DataFrame:
    return abc_classes(product_revenue(_tables(spark, root)), "product_id", "revenue")


def top_products_per_category(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k highest-revenue products of each category.

    ``row_number() <= k`` is planned as a group limit before the shuffle, so
    a category holding most products sends at most k rows per task.
    """
    t = _tables(spark, root)
    rev = _line_revenue(t, ["product_id"], [])
    ranked = rev.join(facts.product_hierarchy(t, ["name"]), "product_id")
    w = Window.partitionBy("product_category_id").orderBy(F.col("revenue").desc(), "product_id")
    return (ranked.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("product_category_id", "rank", "product_id",
                    F.col("name").alias("product_name"), "revenue"))


_ANNUAL_SQL = f"""WITH {CURRENT_ORDERS}, {DISTINCT_LINES}, {PRODUCT_HIERARCHY},
annual AS (
    SELECT l.product_id, CAST(year(o.order_date) AS INTEGER) AS order_year,
           ph.product_name, ph.category_name AS product_category, ph.list_price,
           ph.product_category_id, sum(l.line_total) AS annual_revenue
    FROM lines l JOIN cur o ON l.sales_order_id = o.sales_order_id
    JOIN ph ON l.product_id = ph.product_id
    GROUP BY ALL
),
yoy AS (
    SELECT *, lag(annual_revenue) OVER (PARTITION BY product_id ORDER BY order_year) AS prev_revenue
    FROM annual
),
g AS (SELECT *, CASE WHEN prev_revenue <> 0 THEN CAST(annual_revenue - prev_revenue AS DOUBLE) / CAST(prev_revenue AS DOUBLE) END AS growth_rate FROM yoy),
avgs AS (
    SELECT product_id, {div_half_up('sum(annual_revenue)', 6, 'count(*)', 10)} AS avg_revenue, avg(growth_rate) AS avg_growth
    FROM g WHERE growth_rate IS NOT NULL GROUP BY product_id
),
thr AS (
    SELECT quantile_cont(CAST(avg_revenue AS DOUBLE), 0.25) AS q1_revenue,
           quantile_cont(CAST(avg_revenue AS DOUBLE), 0.75) AS q3_revenue,
           quantile_cont(avg_growth, 0.25) AS q1_growth,
           quantile_cont(avg_growth, 0.75) AS q3_growth
    FROM avgs
)"""

PRODUCT_ANNUAL_REVENUE_SQL = _ANNUAL_SQL + """
SELECT product_id, order_year, product_name, product_category, list_price, annual_revenue FROM annual"""

PRODUCT_YOY_GROWTH_SQL = _ANNUAL_SQL + """
SELECT product_id, order_year, annual_revenue, prev_revenue, growth_rate FROM g"""

PRODUCT_GROWTH_THRESHOLDS_SQL = _ANNUAL_SQL + """
SELECT product_id, avg_revenue, avg_growth, q1_revenue, q3_revenue, q1_growth, q3_growth
FROM avgs, thr"""

PRODUCT_GROWTH_MATRIX_SQL = _ANNUAL_SQL + f"""
SELECT a.product_id, n.product_category, n.product_name, {money('a.avg_revenue')} AS average_revenue,
       {percent('a.avg_growth')} AS average_growth_rate,
       CASE WHEN a.avg_revenue >= q3_revenue AND a.avg_growth >= q3_growth THEN '{STAR}'
            WHEN a.avg_revenue >= q3_revenue THEN '{CASH_COW}'
            WHEN a.avg_growth >= q3_growth THEN '{QUESTION_MARK}'
            ELSE '{DOG}' END AS product_classification
FROM avgs a, thr, (SELECT DISTINCT product_id, product_name, product_category FROM annual) n
WHERE a.product_id = n.product_id
ORDER BY n.product_category, a.avg_revenue DESC, a.product_id"""

CATEGORY_GROWTH_MATRIX_SQL = f"""WITH {CURRENT_ORDERS}, {DISTINCT_LINES}, {PRODUCT_HIERARCHY},
annual AS (
    SELECT ph.product_category_id, year(o.order_date) AS order_year, sum(l.line_total) AS revenue
    FROM lines l JOIN cur o ON l.sales_order_id = o.sales_order_id
    JOIN ph ON l.product_id = ph.product_id GROUP BY ALL
),
g AS (
    SELECT *, lag(revenue) OVER (PARTITION BY product_category_id ORDER BY order_year) AS prev FROM annual
),
avgs AS (
    SELECT product_category_id, {div_half_up('sum(revenue)', 6, 'count(*)', 10)} AS avg_revenue,
           avg(CAST(revenue - prev AS DOUBLE) / CAST(prev AS DOUBLE)) AS avg_growth
    FROM g WHERE prev IS NOT NULL AND prev <> 0 GROUP BY product_category_id
),
thr AS (
    SELECT quantile_cont(CAST(avg_revenue AS DOUBLE), 0.75) AS r75, quantile_cont(avg_growth, 0.75) AS g75 FROM avgs
)
SELECT product_category_id, avg_revenue, avg_growth,
       CASE WHEN avg_revenue >= r75 AND avg_growth >= g75 THEN '{STAR}'
            WHEN avg_revenue >= r75 THEN '{CASH_COW}'
            WHEN avg_growth >= g75 THEN '{QUESTION_MARK}'
            ELSE '{DOG}' END AS classification
FROM avgs, thr"""

_PRODUCT_REVENUE_SQL = f"""WITH {CURRENT_ORDERS}, {DISTINCT_LINES},
rev AS (
    SELECT l.product_id, sum(l.line_total) AS revenue
    FROM lines l JOIN cur o ON l.sales_order_id = o.sales_order_id
    JOIN product p ON l.product_id = p.product_id GROUP BY l.product_id
)"""

PRODUCT_REVENUE_PERCENT_RANK_SQL = _PRODUCT_REVENUE_SQL + """
SELECT product_id, revenue, percent_rank() OVER (ORDER BY revenue) AS percent_rank FROM rev"""

PRODUCT_REVENUE_PERCENTILES_SQL = _PRODUCT_REVENUE_SQL + """
SELECT unnest([0.1, 0.25, 0.5, 0.75, 0.9]) AS p,
       unnest(quantile_cont(CAST(revenue AS DOUBLE), [0.1, 0.25, 0.5, 0.75, 0.9])) AS value
FROM rev"""

PRODUCT_ABC_CLASSES_SQL = _PRODUCT_REVENUE_SQL + """,
run AS (
    SELECT product_id, revenue,
           sum(revenue) OVER (ORDER BY revenue DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
           sum(revenue) OVER () AS total,
           row_number() OVER (ORDER BY revenue DESC, product_id) AS pos
    FROM rev
)
SELECT product_id, revenue, CAST(running AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share,
       CASE WHEN pos = 1 OR running * 5 <= total * 4 THEN 'A' WHEN running * 20 <= total * 19 THEN 'B' ELSE 'C' END AS abc_class
FROM run"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""WITH {CURRENT_ORDERS}, {DISTINCT_LINES}, {PRODUCT_HIERARCHY},
rev AS (
    SELECT ph.product_category_id, l.product_id, ph.product_name, sum(l.line_total) AS revenue
    FROM lines l JOIN cur o ON l.sales_order_id = o.sales_order_id
    JOIN ph ON l.product_id = ph.product_id GROUP BY ALL
)
SELECT * FROM (
    SELECT product_category_id, CAST(row_number() OVER (PARTITION BY product_category_id ORDER BY revenue DESC, product_id) AS INTEGER) AS rank,
           product_id, product_name, revenue FROM rev
) WHERE rank <= 10"""
