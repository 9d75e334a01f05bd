"""The wide order-line table that reports and dashboards read.

Each line carries its order, customer, territory and product, and its part of the
order's freight and tax. The parts of an order add up to its amounts exactly.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import customer_type, territory_label
from ledgerlens.operators.current import LINE_KEY, ORDER_KEY
from ledgerlens.plans import facts
from ledgerlens.plans.oracle_sql import CURRENT_ORDERS, DISTINCT_LINES
from ledgerlens.sources.tables import SalesTables
from ledgerlens.sources.writers import fresh_folder, write_table


def _units(amount: str, places: int) -> Column:
    """A decimal amount as a whole number of its smallest unit."""
    return (F.col(amount) * 10 ** places).cast("long")


def _part_upto(units: str) -> Column:
    """The order's amount times the share of its first ``units``, rounded down."""
    exact = f"(cast(_amount as decimal(19,0)) * cast({units} as decimal(19,0)))"
    quotient = f"({exact} div _all)"
    # div cuts towards zero, which is up where the product is negative
    return F.expr(f"{quotient} - if({exact} < 0 and {exact} != cast({quotient} as decimal(19,0)) * _all, 1, 0)")


def spread_over_lines(lines: DataFrame, amounts: dict[str, str], order: str = ORDER_KEY,
                      line: str = LINE_KEY, weight: str = "line_total") -> DataFrame:
    """Split order amounts over the order's lines, exactly.

    ``amounts`` maps a column with an order's amount (four decimal places, the
    same on all its lines) to the column for the line's part. Parts are in
    proportion to ``weight``, or equal where an order's weights sum to 0.

    A line gets the difference between two running totals, each rounded down
    to 0.0001. So the parts add up to the amount whatever the rounding, and
    none is a full 0.0001 away from its exact proportion. Running totals go
    through an order's lines in order of their id, and Spark streams them, so
    an order may have any number of lines. An order's total must stay below 9 * 10 ** 12.
    """
    whole = Window.partitionBy(order)
    running = whole.orderBy(line).rowsBetween(Window.unboundedPreceding, 0)
    share = F.when(F.col("_total") == 0, F.lit(1)).otherwise(F.col("_weight") * F.signum("_total").cast("int"))
    out = (lines.withColumn("_weight", _units(weight, 6))
           .withColumn("_total", F.sum("_weight").over(whole))
           .withColumn("_share", share.cast("long"))
           .withColumns({"_upto": F.sum("_share").over(running), "_lines": F.count("*").over(whole)})
           .withColumns({"_before": F.col("_upto") - F.col("_share"), "_all": F.when(
               F.col("_total") == 0, F.col("_lines")).otherwise(F.abs("_total")).cast("decimal(19,0)")}))
    for amount, part in amounts.items():
        out = out.withColumn("_amount", _units(amount, 4))
        units = (_part_upto("_upto") - _part_upto("_before")).cast("decimal(19,0)")
        out = out.withColumn(part, (units * F.lit(Decimal("0.0001"))).cast("decimal(19,4)"))
    return out.drop("_weight", "_total", "_share", "_upto", "_lines", "_all", "_before", "_amount")


def line_mart(t: SalesTables) -> DataFrame:
    """One row per distinct line of a known order, with all that its references supply.

    References that point nowhere leave their columns NULL and keep the line.
    Customers and territories are looked up per order, products per line.
    """
    customers = facts.known_customers(t, ["store_id"]).withColumn("customer_type", customer_type()).drop("store_id")
    territories = F.broadcast(t.territory.select("territory_id", territory_label().alias("region")))
    orders = (facts.orders(t, ["order_date", "status", "customer_id", "territory_id", "freight", "tax_amt"])
              .join(customers, "customer_id", "left").join(territories, "territory_id", "left"))
    products = (t.product.select("product_id", F.col("name").alias("product_name"), "product_subcategory_id")
                .join(facts.categories_of_subcategories(t), "product_subcategory_id", "left"))
    lines = facts.lines(t, ["product_id", "order_qty", "line_total"]).join(orders, ORDER_KEY)
    parts = spread_over_lines(lines, {"freight": "freight_share", "tax_amt": "tax_share"})
    return parts.join(products, "product_id", "left").select(
        LINE_KEY, ORDER_KEY, "order_date", "status", "customer_id", "customer_type", "territory_id", "region",
        "product_id", "product_name", "category_name", "order_qty", "line_total", "freight_share", "tax_share")


def sales_line_mart(spark: SparkSession, root: str) -> DataFrame:
    """Write the mart as a table and return it."""
    path = write_table(line_mart(SalesTables(spark, root)), fresh_folder(spark, "sales-line-mart"))
    return spark.read.parquet(path)


# Running totals in the same line order, so the rounding falls on the same lines.
SALES_LINE_MART_SQL = f"""WITH {CURRENT_ORDERS}, {DISTINCT_LINES},
j AS (
    SELECT l.sales_order_detail_id, l.sales_order_id, o.order_date, o.status, o.customer_id, o.territory_id,
           o.freight, o.tax_amt, l.product_id, l.order_qty, l.line_total,
           sum(l.line_total) OVER (PARTITION BY l.sales_order_id) AS total
    FROM lines l JOIN cur o ON l.sales_order_id = o.sales_order_id
),
w AS (
    SELECT *, CASE WHEN total = 0 THEN 1 ELSE CAST(line_total * 1000000 AS HUGEINT) END AS share FROM j
),
r AS (
    SELECT *, sum(share) OVER (PARTITION BY sales_order_id) AS everything,
           sum(share) OVER (PARTITION BY sales_order_id ORDER BY sales_order_detail_id ROWS UNBOUNDED PRECEDING) AS upto
    FROM w
)
SELECT r.sales_order_detail_id, r.sales_order_id, r.order_date, r.status, r.customer_id,
       CASE WHEN c.customer_id IS NULL THEN NULL WHEN c.store_id IS NULL THEN 'Individual Consumer'
            ELSE 'Business Account' END AS customer_type,
       r.territory_id, t.name || ' ' || t.country_region_code AS region,
       r.product_id, p.name AS product_name, pc.name AS category_name, r.order_qty, r.line_total,
       {', '.join(f'''CAST((CAST({a} * 10000 AS HUGEINT) * upto // everything
                  - CAST({a} * 10000 AS HUGEINT) * (upto - share) // everything) AS DECIMAL(19,4)) / 10000 AS {s}'''
                  for a, s in (('freight', 'freight_share'), ('tax_amt', 'tax_share')))}
FROM r LEFT JOIN customer_account c ON r.customer_id = c.customer_id
LEFT JOIN territory t ON r.territory_id = t.territory_id
LEFT JOIN product p ON r.product_id = p.product_id
LEFT JOIN product_subcategory ps ON p.product_subcategory_id = ps.product_subcategory_id
LEFT JOIN product_category pc ON ps.product_category_id = pc.product_category_id"""
