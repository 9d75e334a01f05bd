"""Clusters obey their laws, the trend fit equals a brute-force least-squares
fit, and the churn and demand models beat trivial baselines on held-out data."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from conftest import data_dir
from ledgerlens.plans import models
from ledgerlens.plans.facts import orders
from ledgerlens.sources.tables import SalesTables


def test_rfm_cluster_laws(spark):
    out = models.customer_rfm_clusters(spark, data_dir("sf0.01"))
    feats = list(models.RFM_FEATURES)
    cents = {r["cluster"]: [r[f] for f in feats]
             for r in out.groupBy("cluster").agg(*[F.avg(f).alias(f) for f in feats]).collect()}
    assert sorted(cents) == [0, 1, 2, 3, 4]
    dist = {c: sum((F.col(f) - F.lit(v[i])) ** 2 for i, f in enumerate(feats))
            for c, v in cents.items()}
    own = None
    for c, d in dist.items():
        own = F.when(F.col("cluster") == c, d) if own is None else own.when(F.col("cluster") == c, d)
    worse = out.where(F.sqrt(own) > F.sqrt(F.least(*dist.values())) + 1e-6).count()
    assert worse == 0


def test_trend_matches_least_squares(spark):
    root = data_dir("sf0.001")
    got = {(r.territory_id, r.horizon): (r.forecast, r.slope)
           for r in models.territory_revenue_trend_forecast(spark, root).collect()}
    o = orders(SalesTables(spark, root), ["territory_id", "order_date", "total_due"])
    monthly = (o.where("territory_id IS NOT NULL")
               .groupBy("territory_id", (12 * (F.year("order_date") - 2021)
                                         + F.month("order_date") - 1).alias("t"))
               .agg(F.sum("total_due").cast("double").alias("y")).collect())
    series = {}
    for r in monthly:
        series.setdefault(r.territory_id, np.zeros(45))[r.t] = r.y
    for tid, y in series.items():
        b, a = np.polyfit(np.arange(45), y, 1)
        for h in (1, 2, 3):
            f, s = got[(tid, h)]
            assert np.isclose(s, b, rtol=1e-6, atol=1e-6)
            assert np.isclose(f, a + b * (44 + h), rtol=1e-6, atol=1e-3)


def test_churn_model_beats_chance(spark):
    assert models.validate_churn_model(SalesTables(spark, data_dir("sf0.01"))) > 0.6
    scores = models.customer_churn_model(spark, data_dir("sf0.001"))
    r = scores.agg(F.min("churn_probability"), F.max("churn_probability")).first()
    assert 0.0 <= r[0] <= r[1] <= 1.0


def test_demand_forecast_backtest(spark):
    t = SalesTables(spark, data_dir("sf0.01"))
    units = models.monthly_units(t)
    as_of = dt.date(2024, 7, 1)
    fc = models.demand_forecast(units, as_of)
    actual = (units.where((F.col("month") >= F.lit(as_of)) & (F.col("month") < F.lit(dt.date(2024, 10, 1))))
              .groupBy("product_id").agg(F.sum("units").cast("double").alias("actual")))
    wape = models.weighted_abs_pct_error(fc, actual)
    naive = models.weighted_abs_pct_error(fc.select("product_id", F.lit(0.0).alias("forecast_units")),
                                          actual)
    assert wape < naive and wape < 0.6
    assert fc.where("forecast_units < 0").count() == 0


def test_every_product_with_sales_has_a_forecast(spark):
    units = spark.createDataFrame([(1, dt.date(2021, 1, 1), 5), (2, dt.date(2024, 9, 1), 12)],
                                  "product_id long, month date, units long")
    got = {r.product_id: r.forecast_units for r in models.demand_forecast(units).collect()}
    assert got[1] == 0 and got[2] > 0 and len(got) == 2
