"""Reports come out in their stated order."""

from decimal import Decimal

from conftest import data_dir
from ledgerlens.jobs import JOBS

ROOT = "sf0.01"
QUARTILES = ["Top Quartile (Top 25%)", "Third Quartile", "Second Quartile",
             "Bottom Quartile (Bottom 25%)"]


def money(text: str) -> Decimal:
    sign = -1 if text.startswith("-") else 1
    return sign * Decimal(text.lstrip("-$").replace(",", ""))


def non_increasing(values) -> bool:
    return all(a >= b for a, b in zip(values, values[1:]))


def test_quartile_ranking_order(spark):
    rows = JOBS["territory_quartile_ranking"](spark, data_dir(ROOT)).collect()
    ranks = [QUARTILES.index(r.yoy_growth_ranking) for r in rows]
    assert ranks == sorted(ranks)


def test_growth_matrix_order(spark):
    rows = JOBS["product_growth_matrix"](spark, data_dir(ROOT)).collect()
    keys = [(r.product_category, -money(r.average_revenue)) for r in rows]
    assert keys == sorted(keys)


def test_segment_summary_order(spark):
    rows = JOBS["customer_segment_summary"](spark, data_dir(ROOT)).collect()
    keys = [(r.territory, -r.customer_count) for r in rows]
    assert keys == sorted(keys)


def test_cross_sell_priority_order(spark):
    rows = JOBS["cross_sell_priority"](spark, data_dir(ROOT)).collect()
    assert non_increasing([r.total_cross_sell_targets for r in rows])


def test_scorecard_order(spark):
    rows = JOBS["territory_scorecard"](spark, data_dir(ROOT)).collect()
    assert non_increasing([r.opportunity_score_0to100 for r in rows])


def test_budget_allocation_order(spark):
    rows = JOBS["budget_allocation"](spark, data_dir(ROOT)).collect()
    tiers = [int(r.investment_tier.split(":")[0].split()[-1]) for r in rows]
    assert tiers == sorted(tiers)
