"""Customer clusters, churn scores, territory revenue trends and product
demand forecasts.

Features are aggregates per customer, territory or product built with
DataFrame expressions; model fitting uses Spark ML. Only model parameters
and centroids (a handful of numbers) ever reach the driver.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import month_boundaries, months_since
from ledgerlens.plans import facts
from ledgerlens.plans.oracle_sql import CURRENT_ORDERS
from ledgerlens.session import checkpointed
from ledgerlens.sources.tables import SalesTables

AS_OF = dt.date(2024, 10, 1)
FIRST_MONTH = dt.date(2021, 1, 1)
HISTORY_MONTHS = 45
RFM_FEATURES = ("recency_z", "frequency_z", "monetary_z")


def _tables(spark: SparkSession, root: str) -> SalesTables:
    return SalesTables(spark, root)


def rfm_features(t: SalesTables, as_of: dt.date = AS_OF) -> DataFrame:
    """Standardised recency, log frequency and log revenue per known customer."""
    per = (facts.orders(t, ["customer_id", "order_date", "total_due"])
           .groupBy("customer_id")
           .agg(F.max("order_date").alias("_last"), F.count("*").alias("_orders"),
                F.sum("total_due").alias("_revenue"))
           .join(facts.known_customers(t), "customer_id", "left_semi"))
    raw = per.select("customer_id",
                     months_since("_last", as_of).cast("double").alias("recency"),
                     F.log1p(F.col("_orders").cast("double")).alias("frequency"),
                     F.log1p(F.col("_revenue").cast("double")).alias("monetary"))
    stats = raw.agg(*[F.avg(c).alias(f"m_{c}") for c in ("recency", "frequency", "monetary")],
                    *[F.stddev_pop(c).alias(f"s_{c}") for c in ("recency", "frequency", "monetary")])
    cols = []
    for c, z in zip(("recency", "frequency", "monetary"), RFM_FEATURES):
        mean = stats.select(f"m_{c}").scalar()
        std = stats.select(f"s_{c}").scalar()
        cols.append(F.when(std > 0, (F.col(c) - mean) / std).otherwise(F.lit(0.0)).alias(z))
    return raw.select("customer_id", *cols)


def _nearest(centers: list[list[float]]) -> F.Column:
    """Index of the nearest center by Euclidean distance, lowest index on ties."""
    dists = [sum((F.col(f) - F.lit(c[i])) ** 2 for i, f in enumerate(RFM_FEATURES))
             for c in centers]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    expr = None
    for idx, d in enumerate(dists):
        expr = F.when(d == best, F.lit(idx)) if expr is None else expr.when(d == best, F.lit(idx))
    return expr.cast("int")


def _centroids(points: DataFrame, assign: F.Column, k: int) -> list[list[float] | None]:
    rows = (points.groupBy(assign.alias("cluster"))
            .agg(*[F.avg(f).alias(f) for f in RFM_FEATURES]).collect())
    found = {r["cluster"]: [r[f] for f in RFM_FEATURES] for r in rows}  # at most k rows
    return [found.get(i) for i in range(k)]


def _reseed(points: DataFrame, assign: F.Column, centers: list[list[float] | None]) -> list:
    """Give each empty cluster the point farthest from its own centroid."""
    missing = [i for i, c in enumerate(centers) if c is None]
    if not missing:
        return centers
    own = {f: None for f in RFM_FEATURES}
    for f_idx, f in enumerate(RFM_FEATURES):
        expr = None
        for i, c in enumerate(centers):
            if c is not None:
                expr = (F.when(assign == i, F.lit(c[f_idx])) if expr is None
                        else expr.when(assign == i, F.lit(c[f_idx])))
        own[f] = expr
    dist = sum((F.col(f) - own[f]) ** 2 for f in RFM_FEATURES)
    far = (points.withColumn("_d", dist).orderBy(F.col("_d").desc(), "customer_id")
           .limit(len(missing)).collect())
    out = list(centers)
    for i, row in zip(missing, far):
        out[i] = [row[f] for f in RFM_FEATURES]
    return out


def kmeans_clusters(features: DataFrame, k: int = 5, seed: int = 7,
                    max_rounds: int = 300) -> DataFrame:
    """k clusters on the feature columns, each point in the cluster of its
    nearest centroid, each centroid the mean of its members.

    Spark ML's k-means (k-means|| start) gives the first centers. Lloyd
    rounds then run until no point changes cluster; at that point the
    centroids are the means of the final clusters and every point is nearest
    to its own, exactly. Each round is one aggregate over the checkpointed
    features, and only the k centroids come back to the driver. An empty
    cluster is re-seeded with the point farthest from its centroid.
    """
    feats = checkpointed(features)
    vec = VectorAssembler(inputCols=list(RFM_FEATURES), outputCol="_v").transform(feats)
    model = KMeans(k=k, seed=seed, featuresCol="_v", maxIter=50, tol=1e-9).fit(vec)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    for _ in range(max_rounds):
        assign = _nearest(centers)
        found = _centroids(feats, assign, k)
        reseeded = _reseed(feats, assign, found)
        changed = feats.where(_nearest(reseeded) != assign).limit(1).count()
        centers = reseeded
        if changed == 0 and all(c is not None for c in found):
            break
    else:
        raise RuntimeError(f"clusters still change after {max_rounds} rounds")
    return feats.withColumn("cluster", _nearest(centers))


def customer_rfm_clusters(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Five customer clusters on standardised recency, frequency and value."""
    clusters = kmeans_clusters(rfm_features(_tables(spark, root)), k)
    return clusters.select("customer_id", "cluster", *RFM_FEATURES)


def territory_revenue_trend_forecast(spark: SparkSession, root: str,
                                     first_month: dt.date = FIRST_MONTH,
                                     months: int = HISTORY_MONTHS,
                                     horizons: int = 3) -> DataFrame:
    """Least-squares line through each territory's monthly revenue, with
    months without orders as 0, and its next ``horizons`` months.

    Months without orders add nothing to the sums of y and t*y, and the sums
    of t and t^2 over the fixed month range are constants, so the fit needs
    only two sums per territory over the orders themselves.
    """
    t_idx = month_boundaries(F.lit(first_month), "order_date")
    o = (facts.orders(_tables(spark, root), ["territory_id", "order_date", "total_due"])
         .where(F.col("territory_id").isNotNull())
         .withColumn("_t", t_idx)
         .where((F.col("_t") >= 0) & (F.col("_t") < months)))
    sums = o.groupBy("territory_id").agg(
        F.sum("total_due").cast("double").alias("_sy"),
        F.sum(F.col("total_due") * F.col("_t")).cast("double").alias("_sty"))
    n = float(months)
    st = n * (n - 1) / 2
    stt = (n - 1) * n * (2 * n - 1) / 6
    slope = (n * F.col("_sty") - st * F.col("_sy")) / (n * stt - st * st)
    intercept = (F.col("_sy") - slope * st) / n
    fit = sums.select("territory_id", slope.alias("slope"), intercept.alias("_a"))
    return fit.select("territory_id",
                      F.explode(F.sequence(F.lit(1), F.lit(horizons))).alias("horizon"),
                      "slope", "_a") \
              .select("territory_id", "horizon",
                      (F.col("_a") + F.col("slope") * (months - 1 + F.col("horizon")))
                      .alias("forecast"), "slope")


def churn_features(t: SalesTables, as_of: dt.date) -> DataFrame:
    """Per known customer with an order before ``as_of``: history features."""
    before = F.col("order_date") < F.lit(as_of)
    year_ago = F.add_months(F.lit(as_of), -12)
    o = facts.orders(t, ["customer_id", "order_date", "total_due", "online_order_flag"]).where(before)
    per = o.groupBy("customer_id").agg(
        F.max("order_date").alias("_last"), F.min("order_date").alias("_first"),
        F.count("*").alias("orders"),
        F.sum("total_due").cast("decimal(38,4)").alias("revenue"),
        F.count(F.when(F.col("order_date") >= year_ago, 1)).alias("_recent"),
        F.avg(F.col("online_order_flag").cast("double")).alias("online_share"))
    per = per.join(facts.known_customers(t), "customer_id", "left_semi")
    return per.select(
        "customer_id", "orders", "revenue", "online_share",
        months_since("_last", as_of).alias("recency_months"),
        months_since("_first", as_of).alias("tenure_months"),
        F.log1p(F.col("orders").cast("double")).alias("log_orders"),
        F.log1p(F.col("revenue").cast("double")).alias("log_revenue"),
        F.log1p(F.col("_recent").cast("double")).alias("log_recent_orders"))


CHURN_INPUTS = ["recency_months", "tenure_months", "log_orders", "log_revenue",
                "log_recent_orders", "online_share"]


def churn_labels(t: SalesTables, as_of: dt.date, months: int = 12) -> DataFrame:
    """1 for customers with no order in the ``months`` after ``as_of``."""
    end = F.add_months(F.lit(as_of), months)
    active = (facts.orders(t, ["customer_id", "order_date"])
              .where((F.col("order_date") >= F.lit(as_of)) & (F.col("order_date") < end))
              .select("customer_id").distinct().withColumn("_active", F.lit(1)))
    feats = churn_features(t, as_of)
    return (feats.join(active, "customer_id", "left")
            .withColumn("label", F.when(F.col("_active").isNull(), 1.0).otherwise(0.0))
            .drop("_active"))


def _churn_classifier() -> LogisticRegression:
    return LogisticRegression(maxIter=100, regParam=0.01)


def _churn_examples(t: SalesTables, as_of: dt.date) -> DataFrame:
    """Labelled feature vectors as of a year before ``as_of``."""
    labelled = churn_labels(t, dt.date(as_of.year - 1, as_of.month, 1), 12)
    return VectorAssembler(inputCols=CHURN_INPUTS, outputCol="features").transform(labelled)


def fit_churn_model(t: SalesTables, as_of: dt.date = AS_OF) -> LogisticRegressionModel:
    """The churn model, trained on every labelled customer."""
    return _churn_classifier().fit(_churn_examples(t, as_of))


def validate_churn_model(t: SalesTables, as_of: dt.date = AS_OF, seed: int = 11) -> float:
    """Area under the ROC curve on a fifth of the customers, by a model trained on the rest."""
    train, test = _churn_examples(t, as_of).randomSplit([0.8, 0.2], seed=seed)
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(
        _churn_classifier().fit(train).transform(test))


def customer_churn_model(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Each customer's chance of placing no order in the next twelve months.

    A logistic regression is trained on the state a year earlier, labelled
    with what happened in the following twelve months, and applied to the
    customers' history as of ``as_of``.
    """
    t = _tables(spark, root)
    model = fit_churn_model(t, as_of)
    now = VectorAssembler(inputCols=CHURN_INPUTS, outputCol="features").transform(
        churn_features(t, as_of))
    scored = model.transform(now)
    return scored.select("customer_id", "recency_months", "orders", "revenue",
                         vector_to_array("probability")[1].alias("churn_probability"))


def monthly_units(t: SalesTables) -> DataFrame:
    """Units per product and calendar month of the order."""
    ol = facts.order_lines(t, ["order_date"], ["product_id", "order_qty"])
    return ol.groupBy("product_id", F.trunc(F.to_date("order_date"), "month").alias("month")) \
             .agg(F.sum("order_qty").cast("long").alias("units"))


def demand_forecast(units: DataFrame, as_of: dt.date = AS_OF, horizon: int = 3) -> DataFrame:
    """Units for the ``horizon`` months from ``as_of`` per product.

    Each month's forecast blends the same month a year earlier (seasonality)
    with the average month of the last year (level), scaled by the growth of
    the last twelve months over the twelve before; no growth is assumed when
    there is no earlier year. Every product sold before ``as_of`` has a row; one
    without sales in the last year has a forecast of 0.
    """
    start = F.lit(as_of)
    age = month_boundaries("month", start)  # 1 = the month before as_of
    per = units.where(age >= 1).groupBy("product_id").agg(
        F.sum(F.when(age <= 12, F.col("units")).otherwise(0)).alias("last_12"),
        F.sum(F.when(age.between(13, 24), F.col("units")).otherwise(0)).alias("prev_12"),
        F.sum(F.when(age <= horizon, F.col("units")).otherwise(0)).alias("last_quarter_units"),
        *[F.sum(F.when(age == 12 - h, F.col("units")).otherwise(0)).alias(f"_season_{h}")
          for h in range(horizon)])
    growth_factor = F.when(F.col("prev_12") > 0, F.col("last_12") / F.col("prev_12")).otherwise(1.0)
    level = F.col("last_12") / 12.0
    months = [growth_factor * (0.5 * F.col(f"_season_{h}") + 0.5 * level) for h in range(horizon)]
    seasonal = sum((F.col(f"_season_{h}") for h in range(horizon)), F.lit(0))
    return per.select("product_id",
                      sum(months, F.lit(0.0)).alias("forecast_units"),
                      F.col("last_quarter_units").cast("long"),
                      seasonal.cast("long").alias("same_quarter_last_year_units"),
                      growth_factor.alias("growth_factor"))


def product_demand_forecast(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Next-quarter units per product from monthly history with seasonality."""
    return demand_forecast(monthly_units(_tables(spark, root)), as_of)


def weighted_abs_pct_error(forecast: DataFrame, actual: DataFrame) -> float:
    """Sum of |forecast - actual| over the sum of actual units, per product."""
    j = forecast.join(actual, "product_id", "full").fillna(0.0, ["forecast_units", "actual"])
    r = j.agg(F.sum(F.abs(F.col("forecast_units") - F.col("actual"))).alias("e"),
              F.sum("actual").alias("a")).first()
    return float(r["e"]) / float(r["a"]) if r["a"] else math.inf


TERRITORY_REVENUE_TREND_FORECAST_SQL = f"""WITH {CURRENT_ORDERS},
m AS (
    SELECT territory_id, CAST(12 * (year(order_date) - 2021) + month(order_date) - 1 AS INTEGER) AS t,
           sum(total_due) AS revenue
    FROM cur WHERE territory_id IS NOT NULL GROUP BY ALL
),
terr AS (SELECT DISTINCT territory_id FROM m WHERE t BETWEEN 0 AND 44),
grid AS (
    SELECT terr.territory_id, g.t, coalesce(CAST(m.revenue AS DOUBLE), 0) AS y
    FROM terr CROSS JOIN (SELECT range AS t FROM range(45)) g
    LEFT JOIN m ON m.territory_id = terr.territory_id AND m.t = g.t
),
fit AS (SELECT territory_id, regr_slope(y, t) AS b, regr_intercept(y, t) AS a FROM grid GROUP BY territory_id)
SELECT territory_id, CAST(h.horizon AS INTEGER) AS horizon, a + b * (44 + h.horizon) AS forecast, b AS slope
FROM fit CROSS JOIN (SELECT range AS horizon FROM range(1, 4)) h"""
