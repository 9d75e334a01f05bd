"""Monthly snapshots of every customer, for training purchase models.

A snapshot may know only what was known on its date. Orders are first summed per
customer and month. A customer's few months then travel in one row, from which all of
its snapshots are read off, so the number of dates adds no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import month_start
from ledgerlens.plans import facts
from ledgerlens.plans.oracle_sql import CURRENT_ORDERS, DISTINCT_LINES
from ledgerlens.sources.tables import SalesTables
from ledgerlens.sources.writers import fresh_folder, write_table

FIRST_DATE, LAST_DATE = dt.date(2022, 1, 1), dt.date(2024, 10, 1)
_REVENUE = "decimal(38,4)"


def customer_months(t: SalesTables) -> DataFrame:
    """One row per known customer: ``months``, with orders, revenue, last day and categories of each."""
    orders = facts.orders(t, ["customer_id", "order_date", "total_due"])
    month = month_start("order_date").alias("month")
    placed = orders.groupBy("customer_id", month).agg(
        F.count("*").alias("orders"), F.sum("total_due").cast(_REVENUE).alias("revenue"),
        F.max(F.to_date("order_date")).alias("last_day"))
    categories = t.product.select("product_id", "product_subcategory_id").join(F.broadcast(
        t.product_subcategory.select("product_subcategory_id", "product_category_id")), "product_subcategory_id")
    bought = (facts.order_products(t).join(facts.orders(t, ["customer_id", "order_date"]), "sales_order_id")
              .select("customer_id", month, "product_id").distinct().join(categories, "product_id")
              .groupBy("customer_id", "month").agg(F.collect_set("product_category_id").alias("categories")))
    entry = F.struct("month", "orders", "revenue", "last_day",
                     F.coalesce("categories", F.array().cast("array<bigint>")).alias("categories"))
    return (placed.join(bought, ["customer_id", "month"], "left")
            .join(facts.known_customers(t), "customer_id", "left_semi")
            .groupBy("customer_id").agg(F.collect_list(entry).alias("months")))


def monthly_features(t: SalesTables, first: dt.date = FIRST_DATE, last: dt.date = LAST_DATE) -> DataFrame:
    """A row per customer and month start from ``first`` to ``last`` with an order before it.

    ``last`` is also the day on which the data end: where the three months to
    predict reach beyond it, their revenue is NULL.
    """
    day = F.col("as_of")

    def between(start: Column | None, end: Column) -> Column:
        return F.filter("months", lambda m: (m["month"] < end) if start is None
                        else (m["month"] >= start) & (m["month"] < end))

    def total(months: Column, field: str, kind: str) -> Column:
        return F.aggregate(months, F.lit(0).cast(kind), lambda so_far, m: (so_far + m[field]).cast(kind))

    year, ahead = between(F.add_months(day, -12), day), F.add_months(day, 3)
    dates = F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))
    snapshots = customer_months(t).withColumn("as_of", F.explode(dates))
    return snapshots.select(
        "customer_id", "as_of",
        F.datediff(day, F.array_max(F.transform(between(None, day), lambda m: m["last_day"]))).alias("recency_days"),
        total(between(None, day), "orders", "bigint").alias("orders_total"),
        total(year, "orders", "bigint").alias("orders_12m"), total(year, "revenue", _REVENUE).alias("revenue_12m"),
        F.size(F.array_distinct(F.flatten(F.transform(year, lambda m: m["categories"])))).cast("long")
        .alias("categories_12m"),
        F.when(ahead <= F.lit(last), total(between(day, ahead), "revenue", _REVENUE)).alias("next_3m_revenue"),
    ).where("orders_total > 0")


def customer_monthly_features(spark: SparkSession, root: str) -> DataFrame:
    """Write the snapshots as a table and return it."""
    path = write_table(monthly_features(SalesTables(spark, root)), fresh_folder(spark, "customer-monthly-features"))
    return spark.read.parquet(path)


CUSTOMER_MONTHLY_FEATURES_SQL = f"""WITH {CURRENT_ORDERS}, {DISTINCT_LINES},
days AS (SELECT CAST(unnest(generate_series(DATE '{FIRST_DATE}', DATE '{LAST_DATE}', INTERVAL 1 MONTH)) AS DATE) AS as_of),
o AS (SELECT cur.* FROM cur JOIN customer_account USING (customer_id)),
c AS (
    SELECT o.customer_id, o.order_date, s.product_category_id
    FROM lines l JOIN o ON l.sales_order_id = o.sales_order_id JOIN product p ON l.product_id = p.product_id
    JOIN product_subcategory s ON p.product_subcategory_id = s.product_subcategory_id
),
f AS (
    SELECT customer_id, as_of, CAST(date_diff('day', CAST(max(order_date) FILTER (WHERE order_date < as_of) AS DATE), as_of) AS INTEGER) AS recency_days,
           count(*) FILTER (WHERE order_date < as_of) AS orders_total,
           count(*) FILTER (WHERE order_date < as_of AND order_date >= as_of - INTERVAL 1 YEAR) AS orders_12m,
           coalesce(sum(total_due) FILTER (WHERE order_date < as_of AND order_date >= as_of - INTERVAL 1 YEAR), 0) AS revenue_12m,
           coalesce(sum(total_due) FILTER (WHERE order_date >= as_of AND order_date < as_of + INTERVAL 3 MONTH), 0) AS ahead
    FROM o, days GROUP BY customer_id, as_of
),
k AS (
    SELECT customer_id, as_of, count(DISTINCT product_category_id) AS categories
    FROM c, days WHERE order_date < as_of AND order_date >= as_of - INTERVAL 1 YEAR GROUP BY ALL
)
SELECT customer_id, as_of, recency_days, orders_total, orders_12m, CAST(revenue_12m AS DECIMAL(38,4)) AS revenue_12m,
       coalesce(categories, 0) AS categories_12m,
       CASE WHEN as_of + INTERVAL 3 MONTH <= DATE '{LAST_DATE}' THEN CAST(ahead AS DECIMAL(38,4)) END AS next_3m_revenue
FROM f LEFT JOIN k USING (customer_id, as_of) WHERE orders_total > 0"""
