"""Sales by area: subtotals at every level of the sales regions, and how far each
territory depends on its largest store accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import ratio
from ledgerlens.plans import facts
from ledgerlens.plans.oracle_sql import CURRENT_ORDERS, ratio as sql_ratio
from ledgerlens.sources.tables import SalesTables

AREA = ("group_name", "country_region_code", "territory_id")


def _levels(area: Column) -> list[Column]:
    """An area's company, group, country and territory; columns finer than the level are NULL."""
    return [F.struct(*[(area[c] if i < depth else F.lit(None)).cast("bigint" if c == "territory_id" else "string")
                       .alias(c) for i, c in enumerate(AREA)]) for depth in range(len(AREA) + 1)]


def sales_rollup(t: SalesTables) -> DataFrame:
    """Revenue, orders and distinct customers per year of every area and of the areas around it.

    Orders are summed per year, customer and territory first. Revenue and
    orders of larger areas are then sums over territories, of which there are
    few. Customers are counted anew at each level: a customer's year lists the
    different areas it touched, so one of two territories counts once in their
    country. These counts combine before they are shuffled.
    """
    units = (facts.orders(t, ["customer_id", "territory_id", "order_date", "total_due"])
             .groupBy(F.year("order_date").alias("order_year"), "customer_id", "territory_id")
             .agg(F.sum("total_due").alias("revenue"), F.count("*").alias("orders"))
             .join(F.broadcast(t.territory.select(*AREA)), "territory_id"))
    sums = (units.groupBy("order_year", *AREA)
            .agg(F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders"))
            .select("order_year", F.explode(F.array(*_levels(F.struct(*AREA)))).alias("area"),
                    "revenue", "orders", F.lit(0).alias("customers")))
    touched = units.groupBy("order_year", "customer_id").agg(F.collect_set(F.struct(*AREA)).alias("areas"))
    areas = F.array_distinct(F.flatten(F.transform("areas", lambda a: F.array(*_levels(a)))))
    counts = touched.select("order_year", F.explode(areas).alias("area"),
                            F.lit(0).alias("revenue"), F.lit(0).alias("orders"), F.lit(1).alias("customers"))
    return (sums.union(counts).groupBy("order_year", "area")
            .agg(F.sum("revenue").cast("decimal(38,4)").alias("revenue"), F.sum("orders").alias("orders"),
                 F.sum("customers").alias("customers"))
            .select("order_year", "area.*", "revenue", "orders", "customers"))


def regional_sales_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Company, group, country and territory sales per year."""
    return sales_rollup(SalesTables(spark, root))


def account_concentration(t: SalesTables, top: int = 5) -> DataFrame:
    """What each territory's largest store accounts bring, alone and ``top`` of them together.

    Orders are summed per territory and customer before customers are looked
    up. A territory's largest accounts are picked in each task before they are
    shuffled, so no task passes on more than ``top`` of them.
    """
    units = (facts.orders(t, ["customer_id", "territory_id", "total_due"])
             .groupBy("territory_id", "customer_id").agg(F.sum("total_due").cast("decimal(38,4)").alias("revenue"))
             .join(F.broadcast(t.territory.select("territory_id")), "territory_id", "left_semi")
             .join(facts.known_customers(t, ["store_id"]), "customer_id"))
    largest = Window.partitionBy("territory_id").orderBy(F.desc("revenue"), "customer_id")
    stores = units.where("store_id is not null")
    leaders = (stores.withColumn("_rank", F.row_number().over(largest)).where(F.col("_rank") <= top)
               .groupBy("territory_id")
               .agg(F.max("revenue").alias("_first"), F.sum("revenue").alias("_together")))
    whole = units.groupBy("territory_id").agg(
        F.sum("revenue").cast("decimal(38,4)").alias("territory_revenue"), F.count("store_id").alias("store_accounts"))
    held = [F.coalesce(c, F.lit(0)).cast("decimal(38,4)").alias(name) for c, name in
            (("_first", "top_account_revenue"), ("_together", "top5_revenue"))]
    return (whole.join(leaders, "territory_id", "left")
            .select("territory_id", "territory_revenue", "store_accounts", *held)
            .select("*", ratio("top_account_revenue", "territory_revenue").alias("top_account_share"),
                    ratio("top5_revenue", "territory_revenue").alias("top5_share")))


def store_account_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Each territory's dependence on its five largest store accounts."""
    return account_concentration(SalesTables(spark, root))


REGIONAL_SALES_ROLLUP_SQL = f"""WITH {CURRENT_ORDERS}
SELECT CAST(year(o.order_date) AS INTEGER) AS order_year, t.group_name, t.country_region_code, t.territory_id,
       CAST(sum(o.total_due) AS DECIMAL(38,4)) AS revenue, count(*) AS orders,
       count(DISTINCT o.customer_id) AS customers
FROM cur o JOIN territory t ON o.territory_id = t.territory_id
GROUP BY GROUPING SETS ((1), (1, 2), (1, 2, 3), (1, 2, 3, 4))"""

STORE_ACCOUNT_CONCENTRATION_SQL = f"""WITH {CURRENT_ORDERS},
u AS (
    SELECT o.territory_id, o.customer_id, c.store_id, sum(o.total_due) AS revenue
    FROM cur o JOIN customer_account c ON o.customer_id = c.customer_id
    JOIN territory t ON o.territory_id = t.territory_id GROUP BY ALL
),
s AS (
    SELECT *, row_number() OVER (PARTITION BY territory_id ORDER BY revenue DESC) AS nth
    FROM u WHERE store_id IS NOT NULL
),
a AS (
    SELECT u.territory_id, CAST(sum(revenue) AS DECIMAL(38,4)) AS territory_revenue, count(store_id) AS store_accounts,
           CAST(coalesce((SELECT sum(revenue) FROM s WHERE nth = 1 AND s.territory_id = u.territory_id), 0)
                AS DECIMAL(38,4)) AS top_account_revenue,
           CAST(coalesce((SELECT sum(revenue) FROM s WHERE nth <= 5 AND s.territory_id = u.territory_id), 0)
                AS DECIMAL(38,4)) AS top5_revenue
    FROM u GROUP BY u.territory_id
)
SELECT *, {sql_ratio('top_account_revenue', 'territory_revenue')} AS top_account_share,
       {sql_ratio('top5_revenue', 'territory_revenue')} AS top5_share FROM a"""
