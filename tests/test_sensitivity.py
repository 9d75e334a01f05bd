"""Threshold and weight studies agree with the reports they study."""

from collections import Counter

from conftest import data_dir
from ledgerlens.plans import cross_sell, customers, products, scorecard, sensitivity
from ledgerlens.sources.tables import SalesTables


def test_defaults_match_the_reports(spark):
    t = SalesTables(spark, data_dir("sf0.001"))
    found = Counter({(r.report, float(r.setting), r.label): r.members for r in sensitivity.threshold_sensitivity(t).collect()})
    reports = [("product_growth_matrix", 0.75, products.growth_matrix(t), "product_classification", None),
               ("customer_segment_summary", 12, customers.segment_summary(t), "customer_segment", "customer_count"),
               ("cross_sell_priority", 100, cross_sell.priority_report(t), "opportunity_priority", None)]
    for name, setting, report, label, weight in reports:
        counts = Counter()
        for row in report.collect():
            counts[name, setting, row[label]] += row[weight] if weight else 1
        assert {k: v for k, v in found.items() if k[:2] == (name, setting)} == counts


def test_stressing_one_score(spark):
    rows = [(1, 100, 0, 0, 0, 0), (2, 0, 100, 100, 100, 100), (3, 50, 50, 50, 50, 50), (4, 50, 50, 50, 50, 50)]
    scores = spark.createDataFrame([(i, *map(float, s)) for i, *s in rows], "territory_id long, " + ", ".join(
        f"{score} double" for score in scorecard.WEIGHTS)).selectExpr(
        "territory_id", *[f"cast({score} as decimal(5,2)) as {score}" for score in scorecard.WEIGHTS])
    found = {r[0]: (float(r[1]), *r[2:]) for r in sensitivity.ranks_by_weighting(scores).collect()}
    assert found == {1: (30.0, 4, 1, 4), 2: (70.0, 1, 1, 4), 3: (50.0, 2, 2, 2), 4: (50.0, 2, 2, 2)}


def test_each_report_scans_the_lines_once(spark, monkeypatch):
    """Settings share the costly part: three settings read lines as often as one does."""
    reads = []
    for settings in ((100,), (50, 100, 300)):
        t = SalesTables(spark, data_dir("sf0.001"))
        built = []
        original = cross_sell._line_counts
        monkeypatch.setattr(cross_sell, "_line_counts", lambda tables: built.append(1) or original(tables))
        sensitivity.priority_labels(t, settings).collect()
        monkeypatch.undo()
        reads.append(len(built))
    assert reads == [1, 1]
