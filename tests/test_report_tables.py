"""Reports are written as tables, and their parameters take effect."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from ledgerlens.jobs import JOBS
from ledgerlens.plans import cross_sell, customers, products, scorecard
from ledgerlens.sources.tables import SalesTables

REPORTS = ["territory_quartile_ranking", "product_growth_matrix", "customer_segment_summary",
           "cross_sell_priority", "territory_scorecard", "territory_scorecard_order_revenue",
           "budget_allocation", "budget_allocation_low_cac"]


@pytest.fixture
def tables(spark):
    return SalesTables(spark, data_dir("sf0.001"))


@pytest.mark.parametrize("name", REPORTS)
def test_the_written_table_holds_the_returned_rows_in_order(spark, name):
    report = JOBS[name](spark, data_dir("sf0.001"))
    table = spark.read.parquet(*report.inputFiles())
    assert table.columns == [*report.columns, "report_row"]
    in_order = sorted(table.collect(), key=lambda r: r.report_row)
    assert [tuple(r)[:-1] for r in in_order] == [tuple(r) for r in report.collect()] != []


def test_scorecard_weights(tables):
    scores = scorecard.normalized_scores(scorecard.metrics(tables))
    only_growth = scorecard.weighted_score(scores, {"growth_score": Decimal(1)})
    assert only_growth.where(F.col("composite_score") != F.col("growth_score")).isEmpty()


def test_churn_months(tables):
    def at_risk(months):
        return customers.segments(tables, churn_months=months).where(
            F.col("customer_segment") == customers.AT_RISK)

    assert at_risk(24).where("months_since_last_order <= 24").isEmpty()
    assert at_risk(24).count() < at_risk(12).count()


def test_growth_matrix_cut(tables):
    def dogs(cut):
        return products.growth_matrix(tables, cut).where(
            F.col("product_classification") == products.DOG).count()

    assert dogs(0.5) < dogs(0.9)


def test_cross_sell_margin_and_multiplier(tables):
    assert cross_sell.priority_report(tables, min_margin=10.0 ** 9).isEmpty()
    free = cross_sell.priority_report(tables, multiplier=Decimal(0)).collect()
    assert free and {r.total_potential_revenue for r in free} == {"$0.00"}
