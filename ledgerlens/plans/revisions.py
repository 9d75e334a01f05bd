"""What later versions of orders changed: totals and statuses since an order's first
version, and reported revenue as it was known month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import month_start
from ledgerlens.operators.current import ORDER_KEY
from ledgerlens.plans.oracle_sql import CURRENT_ORDERS
from ledgerlens.sources.tables import SalesTables

CANCELLED = 6


def revision_effects(t: SalesTables) -> DataFrame:
    """Per month of the current order date, what changed between first and current versions.

    Both versions of an order come from one aggregate, which keeps two rows per
    order in each task however many revisions or copies there are.
    """
    version = F.struct("revision_number", "order_date", "status", "total_due")
    orders = t.sales_order_header.groupBy(ORDER_KEY).agg(F.min(version).alias("first"), F.max(version).alias("now"))
    change = F.col("now.total_due") - F.col("first.total_due")
    moved = F.col("now.status") != F.col("first.status")

    def money(column):
        return F.sum(column).cast("decimal(38,4)")

    return orders.groupBy(month_start("now.order_date").alias("order_month")).agg(
        F.count("*").alias("orders"),
        F.count_if(F.col("now.revision_number") != F.col("first.revision_number")).alias("revised_orders"),
        money("first.total_due").alias("first_total"), money("now.total_due").alias("current_total"),
        money(change).alias("net_change"), money(F.abs(change)).alias("gross_change"),
        F.count_if(moved).alias("status_changes"),
        F.count_if(moved & (F.col("now.status") == CANCELLED)).alias("newly_cancelled"))


def revision_impact(spark: SparkSession, root: str) -> DataFrame:
    """How much revisions changed order totals and statuses, per month."""
    return revision_effects(SalesTables(spark, root))


def restatements(t: SalesTables) -> DataFrame:
    """Revenue of every order month as it stood at the end of each month that changed it.

    A row of the feed is known from its modified_date on, and an order counts
    with its highest revision known so far. So an order changes a month's
    revenue when a higher revision arrives: the new version is added to the
    month of its order date and the one before is taken out of its own.
    """
    arrivals = t.sales_order_header.groupBy(ORDER_KEY, month_start("modified_date").alias("known_month")).agg(
        F.max(F.struct("revision_number", month_start("order_date").alias("order_month"), "total_due")).alias("new"))
    arrived = Window.partitionBy(ORDER_KEY).orderBy("known_month")
    best = F.max("new.revision_number").over(arrived.rowsBetween(Window.unboundedPreceding, -1))
    counted = arrivals.withColumn("_best", best).where("_best is null or new.revision_number > _best")
    replaced = counted.withColumn("old", F.lag("new").over(arrived))
    entries = F.array(*[F.struct(F.col(f"{version}.order_month").alias("order_month"),
                                 (F.col(f"{version}.total_due") * sign).alias("amount"), first.alias("first"))
                        for version, sign, first in (("new", 1, F.col("old").isNull().cast("int")),
                                                     ("old", -1, F.lit(0)))])
    changes = (replaced.select("known_month", F.explode(entries).alias("e")).select("known_month", "e.*")
               .where("order_month is not null")
               .groupBy("order_month", "known_month")
               .agg(F.sum("first").alias("new_orders"), F.sum("amount").cast("decimal(38,4)").alias("revenue_change")))
    # at most one row per pair of months
    so_far = Window.partitionBy("order_month").orderBy("known_month")
    return changes.withColumn("revenue_known", F.sum("revenue_change").over(so_far).cast("decimal(38,4)"))


def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    """How each order month's revenue changed as late orders and revisions came in."""
    return restatements(SalesTables(spark, root))


REVISION_IMPACT_SQL = f"""WITH {CURRENT_ORDERS},
first_version AS (
    SELECT * FROM sales_order_header
    QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY revision_number) = 1
)
SELECT CAST(date_trunc('month', c.order_date) AS DATE) AS order_month, count(*) AS orders,
       count(*) FILTER (WHERE c.revision_number <> f.revision_number) AS revised_orders,
       CAST(sum(f.total_due) AS DECIMAL(38,4)) AS first_total,
       CAST(sum(c.total_due) AS DECIMAL(38,4)) AS current_total,
       CAST(sum(c.total_due - f.total_due) AS DECIMAL(38,4)) AS net_change,
       CAST(sum(abs(c.total_due - f.total_due)) AS DECIMAL(38,4)) AS gross_change,
       count(*) FILTER (WHERE c.status <> f.status) AS status_changes,
       count(*) FILTER (WHERE c.status <> f.status AND c.status = 6) AS newly_cancelled
FROM cur c JOIN first_version f USING (sales_order_id) GROUP BY ALL"""

# The whole feed is replayed for every month end.
REVENUE_RESTATEMENTS_SQL = """WITH months AS (
    SELECT DISTINCT CAST(date_trunc('month', modified_date) AS DATE) AS known_month FROM sales_order_header
),
known AS (
    SELECT DISTINCT m.known_month, h.sales_order_id, h.revision_number, h.total_due,
           CAST(date_trunc('month', h.order_date) AS DATE) AS order_month
    FROM months m JOIN sales_order_header h ON h.modified_date < m.known_month + INTERVAL 1 MONTH
    QUALIFY h.revision_number = max(h.revision_number) OVER (PARTITION BY m.known_month, h.sales_order_id)
),
steps AS (
    SELECT *, lag(revision_number) OVER w AS old_revision, lag(order_month) OVER w AS old_month
    FROM known WINDOW w AS (PARTITION BY sales_order_id ORDER BY known_month)
),
touched AS (
    SELECT known_month, order_month, count(*) FILTER (WHERE old_revision IS NULL) AS new_orders FROM steps
    WHERE old_revision IS DISTINCT FROM revision_number GROUP BY ALL
    UNION ALL
    SELECT known_month, old_month, 0 FROM steps WHERE old_revision <> revision_number GROUP BY ALL
),
rows AS (SELECT order_month, known_month, sum(new_orders) AS new_orders FROM touched GROUP BY ALL),
sums AS (SELECT known_month, order_month, sum(total_due) AS revenue FROM known GROUP BY ALL),
r AS (
    SELECT r.order_month, r.known_month, CAST(r.new_orders AS BIGINT) AS new_orders,
           coalesce(s.revenue, 0) AS revenue_known,
           coalesce((SELECT b.revenue FROM sums b WHERE b.order_month = r.order_month AND b.known_month =
                     (SELECT max(m.known_month) FROM months m WHERE m.known_month < r.known_month)), 0) AS before
    FROM rows r LEFT JOIN sums s ON s.order_month = r.order_month AND s.known_month = r.known_month
)
SELECT order_month, known_month, new_orders, CAST(revenue_known - before AS DECIMAL(38,4)) AS revenue_change,
       CAST(revenue_known AS DECIMAL(38,4)) AS revenue_known FROM r"""
