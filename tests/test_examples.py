"""Worked examples on small made-up tables: every label, zero divisors,
losses, ties, exact halves and customers in several territories."""

import datetime as dt
from decimal import Decimal

import builders as b
from ledgerlens.functions.columns import calendar_days, month_boundaries, territory_label
from ledgerlens.functions.formatting import money_text, percent_text
from ledgerlens.operators.ranking import small_percentile
from ledgerlens.plans import allocation, cross_sell, customers, products, scorecard, territory
from ledgerlens.sources.tables import SalesTables

E1 = [b.territory(1, "North", "US", 1200, 1000, 600, 500),
      b.territory(2, "South", "US", 900, 1000, 800, 700),
      b.territory(3, "East", "CA", 1500, 1000, 100, 100),
      b.territory(4, "West", "CA", 500, 0, 0, 0),
      b.territory(5, "Coast", "AU", 1200, 1000, 1300, 900)]


def test_territory_quartiles(spark, tmp_tables):
    root, write = tmp_tables
    write("territory", E1)
    q = {r.territory_id: (r.growth_quartile, r.profit_ytd_quartile)
         for r in territory.territory_quartiles(spark, root).collect()}
    assert q == {1: (2, 3), 2: (1, 1), 3: (4, 4), 4: (1, 2), 5: (3, 1)}
    report = territory.territory_quartile_ranking(spark, root).collect()
    assert [r.region for r in report][0] == "East CA"
    west = [r for r in report if r.region == "West CA"][0]
    assert west.yoy_growth_percent is None
    assert west.yoy_growth_ranking == "Bottom Quartile (Bottom 25%)"
    coast = [r for r in report if r.region == "Coast AU"][0]
    assert coast.profit_margin_ytd == "-$100.00"
    assert coast.yoy_growth_percent == "20.00%"


def _allocation_tables(write):
    write("territory", E1)
    counts = {1: 2, 2: 4, 3: 1, 4: 1, 5: 2}
    custs, orders, cid, oid = [], [], 0, 0
    for tid, n in counts.items():
        for _ in range(n):
            cid += 1
            custs.append(b.customer(cid, tid))
            for _ in range(2):  # two orders each: customers are counted once
                oid += 1
                orders.append(b.order(oid, cid, tid, dt.datetime(2024, 3, 1), 10))
    write("customer_account", custs)
    write("sales_order_header", orders)


def test_budget_allocation(spark, tmp_tables):
    root, write = tmp_tables
    _allocation_tables(write)
    t = SalesTables(spark, root)
    w = {r.territory_id: r for r in allocation.allocation_weights(allocation.opportunity_score(
        allocation.efficiency_quartiles(allocation.unit_economics(t)))).collect()}
    assert {k: r.opportunity_score for k, r in w.items()} == {1: 11, 2: 7, 3: 14, 4: 6, 5: 9}
    assert {k: str(r.allocation_weight) for k, r in w.items()} == {
        1: "0.243", 2: "0.116", 3: "0.387", 4: "0.055", 5: "0.199"}
    assert w[3].investment_tier.startswith("Tier 1") and w[1].investment_tier.startswith("Tier 2")
    assert w[5].investment_tier.startswith("Tier 3") and w[4].investment_tier.startswith("Tier 4")
    report = {r.region: r for r in allocation.budget_allocation(spark, root).collect()}
    assert report["North US"].projected_return == "$2,430,000.00"
    assert report["East CA"].projected_return == "$54,180,000.00"
    assert report["East CA"].current_roi == "1,400.00%"
    assert report["Coast AU"].projected_return == "-$153,031.00"
    assert report["West CA"].projected_return is None
    assert report["West CA"].customer_acquisition_cost == "$0.00"
    low = allocation.opportunity_score(allocation.efficiency_quartiles(
        allocation.unit_economics(t)), reward_low_cac=True).collect()
    assert {r.territory_id: r.opportunity_score for r in low} == {1: 8, 2: 6, 3: 15, 4: 9, 5: 6}


def test_weighted_score(spark):
    rows = [(1, 100, 100, 50, 50, 50), (2, 100, 25, 50, 50, 50), (3, 0, 50, 50, 100, 50),
            (4, 75, 75, 25, 50, 50), (5, 75, 100, 50, 50, 50), (6, 0, 12.5, 0, 0, 0)]
    df = spark.createDataFrame(
        [(i, *[Decimal(str(x)) for x in r]) for i, *r in rows],
        "territory_id long, growth_score decimal(5,2), profit_score decimal(5,2), "
        "customer_score decimal(5,2), revenue_score decimal(5,2), efficiency_score decimal(5,2)")
    out = {r.territory_id: (str(r.composite_score), r.strategic_recommendation)
           for r in scorecard.weighted_score(df).collect()}
    assert out == {1: ("77.50", "Accelerate Investment"),
                   2: ("58.75", "Improve Operational Efficiency"),
                   3: ("42.50", "Market Saturation - Diversify"),
                   4: ("58.75", "Focus on Customer Acquisition"),
                   5: ("70.00", "Balanced Growth Strategy"),
                   6: ("3.13", "Focus on Customer Acquisition")}


def test_scorecard_revenue_counts_order_per_line(spark, tmp_tables):
    root, write = tmp_tables
    write("territory", [b.territory(1, "Only", "US", 10, 5, 1, 1)])
    write("customer_account", [b.customer(1, 1)])
    write("product_category", [b.category(1, "Bikes")])
    write("product_subcategory", [b.subcategory(1, 1)])
    write("product", [b.product(1, 1, 10, 5)])
    when = dt.datetime(2024, 2, 1)
    write("sales_order_header", [b.order(1, 1, 1, when, 100), b.order(2, 1, 1, when, 50)])
    write("sales_order_detail", [b.line(i, 1, 1, 10) for i in (1, 2, 3)])
    t = SalesTables(spark, root)
    assert scorecard.metrics(t).first().total_revenue == Decimal("300.0000")
    assert scorecard.metrics(t, order_revenue_once=True).first().total_revenue == Decimal("100.0000")


def test_percent_rank_scores(spark):
    df = spark.createDataFrame([(1, 1), (2, 1), (3, 2), (4, 3)], "territory_id long, v long")
    from ledgerlens.operators.ranking import percent_rank_score
    got = sorted((r.territory_id, str(r.s)) for r in df.select(
        "territory_id", percent_rank_score("v").alias("s")).collect())
    assert got == [(1, "0.00"), (2, "0.00"), (3, "66.67"), (4, "100.00")]


def test_product_growth_matrix(spark, tmp_tables):
    root, write = tmp_tables
    revenue = {1: {2018: 100, 2019: 200, 2020: 400}, 2: {2018: 1000, 2019: 1100},
               3: {2018: 10, 2020: 30}, 4: {2018: 0, 2019: 50, 2020: 25}, 5: {2019: 500},
               6: {2018: 500, 2019: 2000}}
    write("product_category", [b.category(1, "Bikes")])
    write("product_subcategory", [b.subcategory(1, 1)])
    write("product", [b.product(p, 1, 10, 5) for p in revenue])
    write("customer_account", [b.customer(1)])
    orders, lines, oid = [], [], 0
    for p, years in revenue.items():
        for year, amount in years.items():
            oid += 1
            orders.append(b.order(oid, 1, 1, dt.datetime(year, 6, 1), amount))
            lines.append(b.line(oid, oid, p, amount))
    write("sales_order_header", orders)
    write("sales_order_detail", lines)
    got = {r.product_id: r.product_classification
           for r in products.product_growth_matrix(spark, root).collect()}
    assert got == {1: products.DOG, 2: products.CASH_COW, 3: products.QUESTION_MARK,
                   4: products.DOG, 6: products.STAR}
    thr = products.product_growth_thresholds(spark, root).first()
    assert (thr.q3_revenue, thr.q3_growth) == (1100.0, 2.0)


def test_customer_segments(spark, tmp_tables):
    root, write = tmp_tables
    units = {1: (100, 1, "2020-01-31"), 2: (200, 7, "2021-01-15"), 3: (300, 2, "2020-02-01"),
             4: (400, 8, "2021-01-15"), 5: (500, 3, "2021-01-15"), 6: (600, 4, "2019-06-30"),
             7: (900, 2, "2021-01-15"), 8: (1000, 5, "2015-01-01"), 9: (2000, 9, "2021-01-15")}
    write("territory", [b.territory(1, "Only", "US", 10, 5, 1, 1)])
    write("customer_account", [b.customer(c, 1, store_id=None if c % 2 else c) for c in units])
    orders, oid = [], 0
    for c, (revenue, n, last) in units.items():
        last_day = dt.datetime.fromisoformat(last)
        for k in range(n):
            oid += 1
            orders.append(b.order(oid, c, 1, last_day - dt.timedelta(days=k),
                                  revenue if k == 0 else 0))
    write("sales_order_header", orders)
    seg = {r.customer_id: r.customer_segment for r in
           customers.segments(SalesTables(spark, root), dt.date(2021, 2, 1)).collect()}
    assert seg == {1: "At Risk (Win Back)", 2: "Promising (Develop)", 3: "Requires Attention",
                   4: "Loyal Customers (Upsell)", 5: "Requires Attention", 6: "At Risk (Win Back)",
                   7: "Big Spenders (Increase Frequency)", 8: "Champions (Retain & Reward)",
                   9: "Champions (Retain & Reward)"}


def test_cross_sell(spark, tmp_tables):
    root, write = tmp_tables
    write("territory", [b.territory(i, f"T{i}", "US", 10, 5, 1, 1) for i in (1, 2, 3, 4)])
    write("customer_account", [b.customer(c) for c in (1, 2, 3, 4, 5)])
    write("product_category", [b.category(1, "X"), b.category(2, "Y"), b.category(3, "Z")])
    write("product_subcategory", [b.subcategory(i, i) for i in (1, 2, 3)])
    write("product", [b.product(1, 1, 300, 100), b.product(2, 2, 200, 50), b.product(3, 3, 150, 50)])
    buys = [(1, 1, 1), (2, 1, 3), (3, 2, 1), (3, 2, 2), (4, 2, 2), (3, 3, 3), (5, 4, 3)]
    when = dt.datetime(2024, 5, 1)
    write("sales_order_header", [b.order(i, c, t, when, 10) for i, (c, t, _) in enumerate(buys, 1)])
    write("sales_order_detail", [b.line(i, i, p, 10) for i, (_, _, p) in enumerate(buys, 1)])
    got = {r.territory: (r.total_cross_sell_targets, r.number_of_opportunities,
                         r.total_potential_revenue, r.opportunity_priority)
           for r in cross_sell.cross_sell_priority(spark, root).collect()}
    assert got == {"T1 US": (3, 2, "$1,250.00", cross_sell.HIGH),
                   "T2 US": (1, 1, "$500.00", cross_sell.LOW),
                   "T4 US": (2, 2, "$875.00", cross_sell.MEDIUM)}


def test_scalars(spark):
    df = spark.createDataFrame([(1234.5,), (0.125,), (-1234.5,), (-0.001,), (None,)], "x double")
    assert [r.m for r in df.select(money_text("x").alias("m")).collect()] == [
        "$1,234.50", "$0.13", "-$1,234.50", "$0.00", None]
    p = spark.createDataFrame([(0.12345,), (14.0,), (None,)], "x double")
    assert [r.p for r in p.select(percent_text("x").alias("p")).collect()] == [
        "12.35%", "1,400.00%", None]
    d = spark.sql("SELECT TIMESTAMP_NTZ'2000-01-01 23:00:00' a, TIMESTAMP_NTZ'2000-01-02 01:00:00' b, "
                  "TIMESTAMP_NTZ'2000-01-31 00:00:00' c, TIMESTAMP_NTZ'2000-02-01 00:00:00' e")
    r = d.select(calendar_days("a", "b").alias("days"), month_boundaries("c", "e").alias("m")).first()
    assert (r.days, r.m) == (1, 1)
    v = spark.createDataFrame([(1,), (2,), (None,), (4,), (8,)], "v int")
    assert v.select(small_percentile("v", 0.75)).first()[0] == 5.0
    n = spark.createDataFrame([("North", None)], "name string, country_region_code string")
    assert n.select(territory_label()).first()[0] is None
