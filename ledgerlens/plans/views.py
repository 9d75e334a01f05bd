"""Everyday views of the sales tables.

Small tables a data team queries directly: current orders with their
customers, tax rates and total checks, order years and line sums, customer
order spans and types, territory labels and averages. Each one is a single
DataFrame step over the whole tables, and each is the building block that
the larger reports compose.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import customer_type, ratio, territory_label
from ledgerlens.plans import facts
from ledgerlens.plans.oracle_sql import CURRENT_ORDERS, DISTINCT_LINES, div_half_up
from ledgerlens.plans.products import annual_revenue, yoy_growth
from ledgerlens.sources.tables import SalesTables, read_table

LARGE_ORDER = Decimal(1000)


def _tables(spark: SparkSession, root: str) -> SalesTables:
    return SalesTables(spark, root)


def territory_table(spark: SparkSession, root: str) -> DataFrame:
    """The territory table, read with its declared schema."""
    return read_table(spark, root, "territory")


def territory_order_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and orders per territory label, as a chain of named steps:
    current orders, known territories, sums per territory, label."""
    t = _tables(spark, root)

    def known(df: DataFrame) -> DataFrame:
        return df.join(facts.territory_labels(t), "territory_id")

    def totals(df: DataFrame) -> DataFrame:
        return df.groupBy("territory").agg(
            F.count("*").alias("orders"),
            F.sum("total_due").cast("decimal(38,4)").alias("revenue"))

    return facts.orders(t, ["territory_id", "total_due"]).transform(known).transform(totals)


def territory_with_profit(spark: SparkSession, root: str) -> DataFrame:
    """Every territory column, plus this year's profit."""
    terr = _tables(spark, root).territory
    return terr.select("*", (F.col("sales_ytd") - F.col("cost_ytd")).alias("profit_ytd"))


def product_known_growth(spark: SparkSession, root: str) -> DataFrame:
    """Product-years whose growth against the previous observed year is known."""
    g = yoy_growth(annual_revenue(_tables(spark, root)))
    return g.where(F.col("growth_rate").isNotNull()).select(
        "product_id", "order_year", "annual_revenue", "growth_rate")


def customer_types(spark: SparkSession, root: str) -> DataFrame:
    """Each account as an individual consumer (no store) or a business account."""
    c = _tables(spark, root).customer_account
    return c.select("customer_id", "store_id", customer_type().alias("customer_type"))


def large_online_orders(spark: SparkSession, root: str,
                        threshold: Decimal = LARGE_ORDER) -> DataFrame:
    """Current online orders with a total of at least ``threshold`` and freight charged."""
    o = facts.orders(_tables(spark, root), ["online_order_flag", "total_due", "freight"])
    return (o.where(F.col("online_order_flag") & (F.col("total_due") >= F.lit(threshold))
                    & (F.col("freight") > 0))
             .select("sales_order_id", "total_due", "freight"))


def order_customers(spark: SparkSession, root: str) -> DataFrame:
    """Current orders with their customer account (orders of unknown customers drop)."""
    t = _tables(spark, root)
    o = facts.orders(t, ["customer_id"])
    return o.join(facts.known_customers(t, ["store_id", "account_number"]), "customer_id") \
            .select("sales_order_id", "customer_id", "store_id", "account_number")


def orders_without_lines(spark: SparkSession, root: str) -> DataFrame:
    """Current orders that have no order line."""
    t = _tables(spark, root)
    o = facts.orders(t, ["order_date", "total_due"])
    return o.join(facts.lines(t, []), "sales_order_id", "left_anti")


def orders_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Current orders and revenue per calendar year of the order date."""
    o = facts.orders(_tables(spark, root), ["order_date", "total_due"])
    return o.groupBy(F.year("order_date").cast("int").alias("order_year")).agg(
        F.count("*").alias("orders"), F.sum("total_due").cast("decimal(38,4)").alias("revenue"))


def order_line_sums(spark: SparkSession, root: str) -> DataFrame:
    """Sum of line totals and number of lines per order, over distinct lines."""
    lines = facts.lines(_tables(spark, root), ["line_total"])
    return lines.groupBy("sales_order_id").agg(
        F.sum("line_total").cast("decimal(38,6)").alias("line_sum"), F.count("*").alias("lines"))


def territory_average_order_value(spark: SparkSession, root: str) -> DataFrame:
    """Mean total_due of current orders per known territory, rounded half up to 6 places."""
    t = _tables(spark, root)
    o = facts.orders(t, ["territory_id", "total_due"]).join(
        F.broadcast(t.territory.select("territory_id")), "territory_id", "left_semi")
    per = o.groupBy("territory_id").agg(F.sum("total_due").alias("_sum"),
                                        F.count("*").alias("orders"))
    q = F.round(F.col("_sum").cast("decimal(38,18)") / F.col("orders"), 6)
    return per.select("territory_id", "orders", q.cast("decimal(38,6)").alias("avg_order_value"))


def customer_order_span(spark: SparkSession, root: str) -> DataFrame:
    """First and last order date and the number of current orders per customer id."""
    o = facts.orders(_tables(spark, root), ["customer_id", "order_date"])
    return o.groupBy("customer_id").agg(F.min("order_date").alias("first_order_date"),
                                        F.max("order_date").alias("last_order_date"),
                                        F.count("*").alias("orders"))


def product_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct order lines per product id."""
    lines = facts.lines(_tables(spark, root), ["product_id"])
    return lines.groupBy("product_id").agg(F.count("*").alias("lines"))


def customer_territory_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (customer, order territory) pairs of current orders."""
    o = facts.orders(_tables(spark, root), ["customer_id", "territory_id"])
    return o.select("customer_id", "territory_id").distinct()


def territory_labels_table(spark: SparkSession, root: str) -> DataFrame:
    """Each territory's label: name, one space, country code."""
    return _tables(spark, root).territory.select("territory_id", territory_label().alias("region"))


def order_total_check(spark: SparkSession, root: str) -> DataFrame:
    """Per current order, sub_total + tax + freight and its difference from total_due."""
    o = facts.orders(_tables(spark, root), ["sub_total", "tax_amt", "freight", "total_due"])
    parts = F.col("sub_total") + F.col("tax_amt") + F.col("freight")
    return o.select("sales_order_id", parts.alias("computed_total"),
                    (F.col("total_due") - parts).alias("difference"))


def order_tax_rates(spark: SparkSession, root: str) -> DataFrame:
    """tax_amt / sub_total per current order, NULL when the sub_total is 0."""
    o = facts.orders(_tables(spark, root), ["tax_amt", "sub_total"])
    return o.select("sales_order_id", ratio("tax_amt", "sub_total").alias("tax_rate"))


def customer_average_order_cents(spark: SparkSession, root: str) -> DataFrame:
    """Mean order value per customer id in cents: rounded half away from zero to 2 places."""
    o = facts.orders(_tables(spark, root), ["customer_id", "total_due"])
    per = o.groupBy("customer_id").agg(F.sum("total_due").alias("_sum"), F.count("*").alias("_n"))
    q = F.round(F.col("_sum").cast("decimal(38,18)") / F.col("_n"), 2)
    return per.select("customer_id", q.cast("decimal(38,2)").alias("avg_order_value"))


def order_tax_rate_values(spark: SparkSession, root: str) -> DataFrame:
    """The tax rate of each current order read back from its percent text
    (thousands separators and the percent sign removed) as a number."""
    o = facts.orders(_tables(spark, root), ["tax_amt", "sub_total"])
    pct = F.round(F.col("tax_amt") * F.lit(Decimal(100)) / F.col("sub_total"), 2)
    text = F.when(F.col("sub_total") != 0, F.concat(F.format_number(pct, 2), F.lit("%")))
    plain = F.replace(F.replace(text, F.lit("%"), F.lit("")), F.lit(","), F.lit(""))
    return o.select("sales_order_id", text.alias("tax_rate_text"),
                    plain.cast("decimal(20,2)").alias("tax_rate_percent"))


def order_years(spark: SparkSession, root: str) -> DataFrame:
    """Calendar year of each current order's date."""
    o = facts.orders(_tables(spark, root), ["order_date"])
    return o.select("sales_order_id", F.year("order_date").cast("int").alias("order_year"))


def orders_before_today(spark: SparkSession, root: str) -> DataFrame:
    """Current orders dated before today's date (the clock at run time)."""
    o = facts.orders(_tables(spark, root), ["order_date"])
    return o.agg(F.count(F.when(F.to_date("order_date") < F.current_date(), 1)).alias("orders"))


TERRITORY_TABLE_SQL = "SELECT * FROM territory"

TERRITORY_ORDER_REVENUE_SQL = f"""WITH {CURRENT_ORDERS}
SELECT t.name || ' ' || t.country_region_code AS territory, count(*) AS orders,
       CAST(sum(o.total_due) AS DECIMAL(38,4)) AS revenue
FROM cur o JOIN territory t ON o.territory_id = t.territory_id GROUP BY 1"""

TERRITORY_WITH_PROFIT_SQL = "SELECT *, sales_ytd - cost_ytd AS profit_ytd FROM territory"

PRODUCT_KNOWN_GROWTH_SQL = f"""WITH {CURRENT_ORDERS}, {DISTINCT_LINES},
a AS (
    SELECT l.product_id, CAST(year(o.order_date) AS INTEGER) AS order_year, sum(l.line_total) AS annual_revenue
    FROM lines l JOIN cur o ON l.sales_order_id = o.sales_order_id
    JOIN product p ON l.product_id = p.product_id
    JOIN product_subcategory s ON p.product_subcategory_id = s.product_subcategory_id
    JOIN product_category c ON s.product_category_id = c.product_category_id
    GROUP BY ALL
),
g AS (SELECT *, lag(annual_revenue) OVER (PARTITION BY product_id ORDER BY order_year) AS prev FROM a)
SELECT product_id, order_year, annual_revenue,
       CAST(annual_revenue - prev AS DOUBLE) / CAST(prev AS DOUBLE) AS growth_rate
FROM g WHERE prev IS NOT NULL AND prev <> 0"""

CUSTOMER_TYPES_SQL = """SELECT customer_id, store_id,
       CASE WHEN store_id IS NULL THEN 'Individual Consumer' ELSE 'Business Account' END AS customer_type
FROM customer_account"""

LARGE_ONLINE_ORDERS_SQL = f"""WITH {CURRENT_ORDERS}
SELECT sales_order_id, total_due, freight FROM cur
WHERE online_order_flag AND total_due >= 1000 AND freight > 0"""

ORDER_CUSTOMERS_SQL = f"""WITH {CURRENT_ORDERS}
SELECT o.sales_order_id, o.customer_id, c.store_id, c.account_number
FROM cur o JOIN customer_account c ON o.customer_id = c.customer_id"""

ORDERS_WITHOUT_LINES_SQL = f"""WITH {CURRENT_ORDERS}
SELECT o.sales_order_id, o.order_date, o.total_due FROM cur o
WHERE NOT EXISTS (SELECT 1 FROM sales_order_detail l WHERE l.sales_order_id = o.sales_order_id)"""

ORDERS_PER_YEAR_SQL = f"""WITH {CURRENT_ORDERS}
SELECT CAST(year(order_date) AS INTEGER) AS order_year, count(*) AS orders,
       CAST(sum(total_due) AS DECIMAL(38,4)) AS revenue FROM cur GROUP BY 1"""

ORDER_LINE_SUMS_SQL = f"""WITH {DISTINCT_LINES}
SELECT sales_order_id, CAST(sum(line_total) AS DECIMAL(38,6)) AS line_sum, count(*) AS lines
FROM lines GROUP BY sales_order_id"""

TERRITORY_AVERAGE_ORDER_VALUE_SQL = f"""WITH {CURRENT_ORDERS}
SELECT o.territory_id, count(*) AS orders, {div_half_up('sum(o.total_due)', 4, 'count(*)', 6)} AS avg_order_value
FROM cur o JOIN territory t ON o.territory_id = t.territory_id GROUP BY o.territory_id"""

CUSTOMER_ORDER_SPAN_SQL = f"""WITH {CURRENT_ORDERS}
SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(*) AS orders FROM cur GROUP BY customer_id"""

PRODUCT_LINE_COUNTS_SQL = f"""WITH {DISTINCT_LINES}
SELECT product_id, count(*) AS lines FROM lines GROUP BY product_id"""

CUSTOMER_TERRITORY_PAIRS_SQL = f"""WITH {CURRENT_ORDERS}
SELECT DISTINCT customer_id, territory_id FROM cur"""

TERRITORY_LABELS_TABLE_SQL = """SELECT territory_id, name || ' ' || country_region_code AS region FROM territory"""

ORDER_TOTAL_CHECK_SQL = f"""WITH {CURRENT_ORDERS}
SELECT sales_order_id, sub_total + tax_amt + freight AS computed_total,
       total_due - (sub_total + tax_amt + freight) AS difference FROM cur"""

ORDER_TAX_RATES_SQL = f"""WITH {CURRENT_ORDERS}
SELECT sales_order_id, CASE WHEN sub_total <> 0 THEN CAST(tax_amt AS DOUBLE) / CAST(sub_total AS DOUBLE) END AS tax_rate
FROM cur"""

_CENTS = ("CAST(sign(sum(total_due)) * ((abs(CAST(sum(total_due) * 10000 AS HUGEINT)) * 2 + 100 * count(*))"
          " // (200 * count(*))) AS DECIMAL(38,0)) * CAST('0.01' AS DECIMAL(3,2))")

CUSTOMER_AVERAGE_ORDER_CENTS_SQL = f"""WITH {CURRENT_ORDERS}
SELECT customer_id, CAST({_CENTS} AS DECIMAL(38,2)) AS avg_order_value FROM cur GROUP BY customer_id"""

_TAX_PCT = ("CAST(sign(tax_amt) * sign(sub_total) * ((abs(CAST(tax_amt * 10000 AS HUGEINT)) * 20000"
            " + abs(CAST(sub_total * 10000 AS HUGEINT))) // (2 * abs(CAST(sub_total * 10000 AS HUGEINT))))"
            " AS DECIMAL(38,0)) * CAST('0.01' AS DECIMAL(3,2))")

ORDER_TAX_RATE_VALUES_SQL = f"""WITH {CURRENT_ORDERS}
SELECT sales_order_id,
       CASE WHEN sub_total <> 0 THEN format('{{:,.2f}}', {_TAX_PCT}) || '%' END AS tax_rate_text,
       CASE WHEN sub_total <> 0 THEN CAST({_TAX_PCT} AS DECIMAL(20,2)) END AS tax_rate_percent
FROM cur"""

ORDER_YEARS_SQL = f"""WITH {CURRENT_ORDERS}
SELECT sales_order_id, CAST(year(order_date) AS INTEGER) AS order_year FROM cur"""

ORDERS_BEFORE_TODAY_SQL = f"""WITH {CURRENT_ORDERS}
SELECT count(*) FILTER (WHERE CAST(order_date AS DATE) < current_date) AS orders FROM cur"""

