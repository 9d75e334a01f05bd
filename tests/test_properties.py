"""Properties that hold whatever the data: bounded scores, counts that add
up, weights that sum to one, and results that do not depend on partitioning."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from ledgerlens.jobs import JOBS
from ledgerlens.plans import allocation, customers, scorecard
from ledgerlens.sources.tables import SalesTables
from oracle import diff_rows

ROOT = "sf0.01"


def test_scores_are_bounded(spark):
    t = SalesTables(spark, data_dir(ROOT))
    scores = scorecard.weighted_score(scorecard.normalized_scores(scorecard.metrics(t)))
    cols = [*scorecard.SCORES, "composite_score"]
    r = scores.agg(*[F.min(c).alias(f"lo_{c}") for c in cols],
                   *[F.max(c).alias(f"hi_{c}") for c in cols]).first()
    for c in cols:
        assert 0 <= r[f"lo_{c}"] <= r[f"hi_{c}"] <= 100
    opp = allocation.opportunity_score(allocation.efficiency_quartiles(allocation.unit_economics(t)))
    r = opp.agg(F.min("opportunity_score"), F.max("opportunity_score")).first()
    assert 4 <= r[0] <= r[1] <= 16


def test_allocation_weights_sum_to_one(spark):
    t = SalesTables(spark, data_dir(ROOT))
    w = allocation.allocation_weights(allocation.opportunity_score(
        allocation.efficiency_quartiles(allocation.unit_economics(t))))
    r = w.agg(F.sum("allocation_weight").alias("s"), F.count("*").alias("n")).first()
    assert abs(float(r["s"]) - 1.0) <= 0.0005 * r["n"]


def test_segment_counts_add_up(spark):
    t = SalesTables(spark, data_dir(ROOT))
    units = customers.value_metrics(t).count()
    summary = customers.segment_summary(t)
    assert summary.agg(F.sum("customer_count")).first()[0] == units
    shares = JOBS["segment_revenue_share"](spark, data_dir(ROOT)).agg(
        F.sum("unit_share"), F.sum("revenue_share")).first()
    assert shares[0] == pytest.approx(1.0) and shares[1] == pytest.approx(1.0)


@pytest.mark.parametrize("name", ["customer_tertiles", "product_revenue_percent_rank",
                                  "customer_abc_classes", "product_growth_matrix",
                                  "cross_sell_gaps", "repeat_purchase_intervals"])
def test_results_do_not_depend_on_partitioning(spark, name):
    root = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append([tuple(r) for r in JOBS[name](spark, root).collect()])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert diff_rows(results[0], results[1]) == []
