"""What each customer is expected to spend in the next twelve months.

A customer's yearly orders times the value of an order gives a first estimate. Order
values lean towards the mean of all customers, the more so the fewer orders a customer
has. How the estimate turns out depends on recency: the same model is applied a year
earlier, and what customers then spent, set against the estimate, gives a factor for
each band of days since the last order.

The held-out prediction is the same method moved back a year: it is computed only from
orders before its date, and later ones tell how good it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import calendar_days, exact_quotient
from ledgerlens.plans import facts
from ledgerlens.session import checkpointed
from ledgerlens.sources.tables import SalesTables

AS_OF = dt.date(2024, 10, 1)
FIRST_DAY = dt.date(2021, 1, 1)
# Days since the last order at which a new recency band starts.
RECENCY_BANDS = (183, 366, 731)
# The mean order value counts like so many orders of the customer's own.
PRIOR_ORDERS = 2
# A band's factor leans towards the factor of all customers as if it had so many average ones more.
PRIOR_CUSTOMERS = 20


def years_before(day: dt.date, years: int) -> dt.date:
    return day.replace(year=day.year - years)


def purchase_history(t: SalesTables, days: list[dt.date]) -> DataFrame:
    """Orders, revenue and last order before each of ``days``, as ``orders_0``, ``revenue_0``, ... per customer.

    The first day is the latest; customers without an order before it have no row.
    """
    placed = facts.orders(t, ["customer_id", "order_date", "total_due"]).where(F.col("order_date") < F.lit(days[0]))
    measures = []
    for i, day in enumerate(days):
        before = F.col("order_date") < F.lit(day)
        measures += [F.count(F.when(before, 1)).alias(f"orders_{i}"),
                     F.coalesce(F.sum(F.when(before, F.col("total_due"))), F.lit(0)).cast("decimal(38,4)")
                      .alias(f"revenue_{i}"),
                     F.max(F.when(before, F.col("order_date"))).alias(f"last_{i}")]
    return placed.groupBy("customer_id").agg(*measures).join(facts.known_customers(t), "customer_id", "left_semi")


def yearly_estimate(history: DataFrame, i: int, day: dt.date) -> Column:
    """Yearly orders times order value, from the orders before the i-th day alone."""
    mean = history.select(F.sum(f"revenue_{i}") / F.sum(f"orders_{i}")).scalar().cast("double")
    orders, revenue = F.col(f"orders_{i}"), F.col(f"revenue_{i}").cast("double")
    value = (revenue + PRIOR_ORDERS * F.coalesce(mean, F.lit(0.0))) / (orders + PRIOR_ORDERS)
    return orders / ((day - FIRST_DAY).days / 365.25) * F.greatest(value, F.lit(0.0))


def recency_band(i: int, day: dt.date) -> Column:
    since = calendar_days(f"last_{i}", F.lit(day))
    return sum(((since >= edge).cast("int") for edge in RECENCY_BANDS), F.lit(0))


def band_factors(history: DataFrame, i: int, day: dt.date) -> list[float]:
    """Per recency band, revenue in the year after the i-th day over what was estimated for it.

    Sums are decimals, so they don't depend on the order of rows.
    """
    known = history.where(F.col(f"orders_{i}") > 0)
    rows = known.groupBy(recency_band(i, day).alias("band")).agg(
        F.sum(F.col(f"revenue_{i - 1}") - F.col(f"revenue_{i}")).cast("double").alias("spent"),
        F.sum(yearly_estimate(history, i, day).cast("decimal(28,6)")).cast("double").alias("estimate"),
        F.count("*").alias("customers")).collect()  # one row per band
    estimate = sum(r["estimate"] for r in rows)
    if not estimate:
        return [1.0] * (len(RECENCY_BANDS) + 1)
    overall = sum(r["spent"] for r in rows) / estimate
    prior = PRIOR_CUSTOMERS * estimate / sum(r["customers"] for r in rows)
    bands = {r["band"]: (r["spent"] + prior * overall) / (r["estimate"] + prior) for r in rows}
    return [max(bands.get(band, overall), 0.0) for band in range(len(RECENCY_BANDS) + 1)]


def expected_revenue(history: DataFrame, i: int, days: list[dt.date]) -> Column:
    """Revenue expected in the year after the i-th day, with factors from the year before it."""
    factors = F.array(*map(F.lit, band_factors(history, i + 1, days[i + 1])))
    return yearly_estimate(history, i, days[i]) * F.get(factors, recency_band(i, days[i]))


def lifetime_value(t: SalesTables, as_of: dt.date = AS_OF) -> DataFrame:
    """Purchase history, expected revenue and the held-out check for every customer with an order."""
    days = [years_before(as_of, years) for years in range(3)]
    history = checkpointed(purchase_history(t, days))
    earlier = F.col("orders_1") > 0
    return history.select(
        "customer_id", calendar_days("last_0", F.lit(as_of)).alias("recency_days"),
        F.col("orders_0").alias("order_count"), exact_quotient("revenue_0", "orders_0").alias("avg_order_value"),
        expected_revenue(history, 0, days).alias("expected_revenue"),
        F.when(earlier, expected_revenue(history, 1, days)).alias("holdout_expected"),
        F.when(earlier, F.col("revenue_0") - F.col("revenue_1")).cast("decimal(38,4)").alias("holdout_actual"))


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Expected twelve-month revenue per customer, checked on the last year."""
    return lifetime_value(SalesTables(spark, root))
