"""Subtotals by area, store accounts, order revisions and product profit on made-up orders."""

import datetime as dt
from decimal import Decimal

import builders as b
import pytest
from ledgerlens.plans import profit, regions, revisions
from ledgerlens.sources.schemas import SCHEMAS

Y23, Y24 = dt.datetime(2023, 5, 1), dt.datetime(2024, 5, 1)


def rows_of(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def test_customers_are_counted_anew_at_each_level(spark, tmp_tables):
    root, write = tmp_tables
    write("territory", [b.territory(1, "N", "US", 1, 1, 1, 1), b.territory(2, "S", "US", 1, 1, 1, 1),
                        b.territory(3, "E", "CA", 1, 1, 1, 1), b.territory(4, "E", "ca", 1, 1, 1, 1)])
    write("sales_order_header", [
        b.order(1, 7, 1, Y24, 10), b.order(2, 7, 2, Y24, 20), b.order(3, 7, 3, Y24, 5), b.order(4, 8, 2, Y24, 1),
        b.order(5, 8, 4, Y24, 2), b.order(6, 9, None, Y24, 99), b.order(7, 9, 55, Y24, 99),
        b.order(8, 9, 1, Y23, 3, status=6), b.order(8, 9, 1, Y23, 4, revision=2, status=6)])
    na, money = "North America", lambda x: Decimal(x).quantize(Decimal("0.0001"))
    expected = [(2023, None, None, None, 4, 1, 1), (2023, na, None, None, 4, 1, 1), (2023, na, "US", None, 4, 1, 1),
                (2023, na, "US", 1, 4, 1, 1), (2024, None, None, None, 38, 5, 2), (2024, na, None, None, 38, 5, 2),
                (2024, na, "US", None, 31, 3, 2), (2024, na, "US", 1, 10, 1, 1), (2024, na, "US", 2, 21, 2, 2),
                (2024, na, "CA", None, 5, 1, 1), (2024, na, "CA", 3, 5, 1, 1), (2024, na, "ca", None, 2, 1, 1),
                (2024, na, "ca", 4, 2, 1, 1)]
    assert rows_of(regions.regional_sales_rollup(spark, root)) == sorted(
        ((*r[:4], money(r[4]), *r[5:]) for r in expected), key=str)


def test_largest_store_accounts(spark, tmp_tables):
    root, write = tmp_tables
    write("territory", [b.territory(i, "N", "US", 1, 1, 1, 1) for i in (1, 2, 3)])
    write("customer_account", [b.customer(i, store_id=i) for i in range(1, 8)] + [b.customer(50)])
    write("sales_order_header", [b.order(i, i, 1, Y24, 10 * i) for i in range(1, 8)]
          + [b.order(20, 7, 1, Y24, 5), b.order(21, 50, 1, Y24, 115), b.order(22, 50, 2, Y24, 8),
             b.order(23, 404, 2, Y24, 1000), b.order(24, 50, 3, Y24, 0)])
    found = {r[0]: tuple(map(float, r[1:5])) + tuple(r[5:]) for r in rows_of(regions.store_account_concentration(spark, root))}
    assert found == {1: (400, 7, 75, 255, 75 / 400, 255 / 400), 2: (8, 0, 0, 0, 0, 0), 3: (0, 0, 0, 0, None, None)}


@pytest.fixture
def revised(tmp_tables):
    """Order 1 is cancelled, order 2 moves to another month, order 3 arrives late and in the wrong order."""
    root, write = tmp_tables
    may, june = dt.datetime(2024, 5, 2), dt.datetime(2024, 6, 2)
    write("sales_order_header", [
        b.order(1, 1, 1, may, 10, modified=may), b.order(1, 1, 1, may, 10, revision=3, status=6, modified=june),
        b.order(1, 1, 1, may, 500, revision=2, modified=june), b.order(1, 1, 1, may, 10, modified=may),
        b.order(2, 1, 1, may, 20, modified=may), b.order(2, 1, 1, june, 26, revision=2, modified=june),
        b.order(3, 404, None, may, 7, revision=2, modified=june), b.order(3, 404, None, may, 9, modified=dt.datetime(2024, 7, 2))])
    return root


def test_revision_impact(spark, revised):
    found = {r.order_month.month: tuple(map(int, r[1:])) for r in revisions.revision_impact(spark, revised).collect()}
    assert found == {5: (2, 2, 19, 17, -2, 2, 1, 1), 6: (1, 1, 20, 26, 6, 6, 0, 0)}


def test_revenue_restatements(spark, revised):
    found = {(r[0].month, r[1].month): tuple(map(int, r[2:])) for r in revisions.revenue_restatements(spark, revised).collect()}
    # an older revision that arrives in July changes nothing
    assert found == {(5, 5): (2, 30, 30), (5, 6): (1, -13, 17), (6, 6): (0, 26, 26)}


def test_profit_and_cost_changes(spark, tmp_tables):
    root, write = tmp_tables
    write("product", [b.product(1, None, 10, 4), b.product(2, 1, 10, 6)])
    write("sales_order_header", [b.order(1, 1, 1, Y23, 1), b.order(2, 1, 1, Y24, 1)])
    write("sales_order_detail", [b.line(1, 1, 1, 10, qty=2), b.line(1, 1, 1, 10, qty=2), b.line(2, 2, 1, 7.5, qty=2),
                                 b.line(3, 2, 1, 8, qty=2), b.line(4, 2, 2, 0, qty=0), b.line(5, 2, 404, 3, qty=1),
                                 b.line(6, 9, 1, 99)])
    found = {(r.product_id, r.order_year): (r.quantity, float(r.gross_profit), r.margin_rate, r.below_cost_lines)
             for r in profit.product_profitability(spark, root).collect()}
    assert found == {(1, 2023): (2, 2.0, 0.2, 0), (1, 2024): (4, -0.5, -0.5 / 15.5, 1), (2, 2024): (0, 0.0, None, 0)}
    days = [dt.datetime(2022, 1, 1), dt.datetime(2024, 5, 1), dt.datetime(2025, 1, 1)]
    history = [(1, day, b.money(cost), b.T0) for day, cost in zip(days, (3, 5, 4))]
    spark.createDataFrame([*history, history[0], (2, days[2], b.money(6), b.T0)], SCHEMAS["product_cost_history"]) \
        .write.parquet(f"{root}/product_cost_history.parquet")
    changes = {(r[0], r[1]): tuple(None if v is None else float(v) for v in r[4:]) for r in
               profit.cost_change_impact(spark, root).collect()}
    assert changes == {(1, days[0]): (2, 10, 4, None), (1, days[1]): (4, 15.5, -4.5, -8), (1, days[2]): (0, 0, 0, 0),
                       (2, days[2]): (0, 0, 0, None), (2, None): (0, 0, None, None), (404, None): (1, 3, None, None)}
