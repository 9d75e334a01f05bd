"""Why revenue changed, and whether a territory's growth rests on a few customers."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import exact_quotient, growth
from ledgerlens.plans import facts
from ledgerlens.plans.oracle_sql import CURRENT_ORDERS, DISTINCT_LINES, div_half_up
from ledgerlens.sources.tables import SalesTables

# Two years are compared: the one up to the middle day and the one from it on.
FIRST_DAY, MIDDLE_DAY, END_DAY = dt.date(2022, 10, 1), dt.date(2023, 10, 1), dt.date(2024, 10, 1)
RESAMPLES = 2000


def _compared(days: tuple[dt.date, dt.date, dt.date]):
    """Whether an order falls into the two years, and whether into the later one."""
    placed = F.col("order_date")
    return (placed >= F.lit(days[0])) & (placed < F.lit(days[2])), placed >= F.lit(days[1])


def change_drivers(t: SalesTables, days: tuple[dt.date, dt.date, dt.date] = (FIRST_DAY, MIDDLE_DAY, END_DAY)
                   ) -> DataFrame:
    """Per territory and category, revenue of both years and what its change consists of.

    A product sold in both years has a volume effect, the change in units at
    the earlier average price, and a price effect, the rest. All revenue of a
    product sold in one year only is the range effect. Lines are summed per
    territory and product before any other table is joined.
    """
    inside, later = _compared(days)
    sides = []
    for year, when in ((0, ~later), (1, later)):
        sides += [F.coalesce(F.sum(F.when(when, F.col("order_qty"))), F.lit(0)).alias(f"q{year}"),
                  F.coalesce(F.sum(F.when(when, F.col("line_total"))), F.lit(0)).cast("decimal(38,6)").alias(f"r{year}"),
                  F.count_if(when).alias(f"lines{year}")]
    sold = facts.order_lines(t, ["order_date", "territory_id"], ["product_id", "order_qty", "line_total"])
    categories = t.product.select("product_id", "product_subcategory_id").join(F.broadcast(
        t.product_subcategory.select("product_subcategory_id", "product_category_id")), "product_subcategory_id")
    products = (sold.where(inside).groupBy("territory_id", "product_id").agg(*sides)
                .join(F.broadcast(t.territory.select("territory_id")), "territory_id", "left_semi")
                .join(categories, "product_id"))
    both = (F.col("lines0") > 0) & (F.col("lines1") > 0) & (F.col("q0") != 0)
    change, none = F.col("r1") - F.col("r0"), F.lit(0).cast("decimal(38,6)")
    products = products.withColumn("volume", F.when(both, exact_quotient(
        (F.col("q1") - F.col("q0")).cast("decimal(12,0)") * F.col("r0").cast("decimal(25,6)"), "q0")).otherwise(none))
    effects = {"revenue_before": F.col("r0"), "revenue_after": F.col("r1"), "volume_effect": F.col("volume"),
               "price_effect": F.when(both, change - F.col("volume")).otherwise(none),
               "range_effect": F.when(both, none).otherwise(change)}
    return products.groupBy("territory_id", "product_category_id").agg(
        *[F.sum(effect).cast("decimal(38,6)").alias(name) for name, effect in effects.items()])


def revenue_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Units, prices or product range: what moved revenue over the last year."""
    return change_drivers(SalesTables(spark, root))


def resampled_revenue(customers: DataFrame, resamples: int = RESAMPLES) -> DataFrame:
    """(territory_id, resample, before, after): revenue of resampled customers.

    In each resample a customer counts a random number of times, one on
    average (a Poisson bootstrap). The numbers follow from the customer's id
    alone, so a repeated task draws the same, and tasks only pass on sums.
    """
    chances = np.cumsum([np.exp(-1) / np.prod(range(1, k + 1), initial=1.0) for k in range(9)])
    times = np.searchsorted(chances, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.float64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for territory, customer, before, after in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                draws = np.random.Generator(np.random.Philox(key=customer % (1 << 64), counter=territory % (1 << 64)))
                weight = times[draws.integers(0, 1 << 16, resamples, dtype=np.uint16)]
                total = sums.setdefault(territory, np.zeros((2, resamples)))
                total[0] += weight * before
                total[1] += weight * after
        for territory, (before, after) in sums.items():
            yield pa.RecordBatch.from_pydict({
                "territory_id": np.full(resamples, territory), "resample": np.arange(resamples, dtype=np.int32),
                "before": before, "after": after})

    return (customers.select("territory_id", "customer_id", F.col("before").cast("double"), F.col("after").cast("double"))
            .mapInArrow(run, "territory_id long, resample int, before double, after double")
            .groupBy("territory_id", "resample").agg(F.sum("before").alias("before"), F.sum("after").alias("after")))


def growth_confidence(t: SalesTables, days: tuple[dt.date, dt.date, dt.date] = (FIRST_DAY, MIDDLE_DAY, END_DAY)
                      ) -> DataFrame:
    """Growth of each territory and the range that 95% of resamples of its customers fall into.

    A wide range means that few customers decide the growth.
    """
    inside, later = _compared(days)
    customers = (facts.orders(t, ["customer_id", "territory_id", "order_date", "total_due"]).where(inside)
                 .groupBy("territory_id", "customer_id")
                 .agg(*[F.coalesce(F.sum(F.when(when, F.col("total_due"))), F.lit(0)).cast("decimal(38,4)").alias(name)
                        for name, when in (("before", ~later), ("after", later))])
                 .join(F.broadcast(t.territory.select("territory_id")), "territory_id", "left_semi")
                 .join(facts.known_customers(t), "customer_id", "left_semi"))
    whole = customers.groupBy("territory_id").agg(
        F.count("*").alias("customers"), F.sum("before").cast("decimal(38,4)").alias("revenue_before"),
        F.sum("after").cast("decimal(38,4)").alias("revenue_after"))
    ranges = (resampled_revenue(customers).where("before != 0")
              .groupBy("territory_id").agg(F.percentile(growth("after", "before"), F.array(F.lit(0.025), F.lit(0.975)))
                                           .alias("range")))
    known = growth("revenue_after", "revenue_before")
    return whole.join(ranges, "territory_id", "left").select(
        "territory_id", "customers", "revenue_before", "revenue_after", known.alias("growth"),
        *[F.when(known.isNotNull(), F.col("range")[i]).alias(name) for i, name in
          enumerate(("growth_low", "growth_high"))])


def territory_growth_confidence(spark: SparkSession, root: str) -> DataFrame:
    """Growth of each territory with its 95% range."""
    return growth_confidence(SalesTables(spark, root))


REVENUE_CHANGE_DRIVERS_SQL = f"""WITH {CURRENT_ORDERS}, {DISTINCT_LINES},
p AS (
    SELECT o.territory_id, s.product_category_id, l.product_id,
           coalesce(sum(l.order_qty) FILTER (WHERE o.order_date < DATE '{MIDDLE_DAY}'), 0) AS q0,
           coalesce(sum(l.order_qty) FILTER (WHERE o.order_date >= DATE '{MIDDLE_DAY}'), 0) AS q1,
           coalesce(sum(l.line_total) FILTER (WHERE o.order_date < DATE '{MIDDLE_DAY}'), 0) AS r0,
           coalesce(sum(l.line_total) FILTER (WHERE o.order_date >= DATE '{MIDDLE_DAY}'), 0) AS r1,
           bool_or(o.order_date < DATE '{MIDDLE_DAY}') AND bool_or(o.order_date >= DATE '{MIDDLE_DAY}') AS twice
    FROM lines l JOIN cur o ON l.sales_order_id = o.sales_order_id JOIN territory t ON o.territory_id = t.territory_id
    JOIN product p ON l.product_id = p.product_id
    JOIN product_subcategory s ON p.product_subcategory_id = s.product_subcategory_id
    WHERE o.order_date >= DATE '{FIRST_DAY}' AND o.order_date < DATE '{END_DAY}' GROUP BY ALL
),
e AS (
    SELECT *, CASE WHEN twice AND q0 <> 0 THEN {div_half_up('(q1 - q0) * r0', 6, 'q0', 6)} END AS volume FROM p
)
SELECT territory_id, product_category_id, CAST(sum(r0) AS DECIMAL(38,6)) AS revenue_before,
       CAST(sum(r1) AS DECIMAL(38,6)) AS revenue_after, CAST(sum(coalesce(volume, 0)) AS DECIMAL(38,6)) AS volume_effect,
       CAST(sum(CASE WHEN volume IS NULL THEN 0 ELSE r1 - r0 - volume END) AS DECIMAL(38,6)) AS price_effect,
       CAST(sum(CASE WHEN volume IS NULL THEN r1 - r0 ELSE 0 END) AS DECIMAL(38,6)) AS range_effect
FROM e GROUP BY ALL"""
