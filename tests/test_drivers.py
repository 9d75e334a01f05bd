"""What moved revenue, how sure growth is, and what a snapshot may know, on made-up orders."""

import datetime as dt
from collections import Counter
from decimal import Decimal
from itertools import product

import pytest

import builders as b
from ledgerlens.plans import drivers, snapshots

OLD, NEW = dt.datetime(2023, 3, 1), dt.datetime(2024, 3, 1)


def test_effects_add_up(spark, tmp_tables):
    root, write = tmp_tables
    write("territory", [b.territory(1, "N", "US", 1, 1, 1, 1)])
    write("product_subcategory", [b.subcategory(1, 5)])
    write("product", [b.product(i, 1, 1, 1) for i in (1, 2, 3, 4)] + [b.product(9, None, 1, 1)])
    write("sales_order_header", [b.order(1, 1, 1, OLD, 1), b.order(2, 1, 1, NEW, 1), b.order(3, 1, 9, NEW, 1),
                                 b.order(4, 1, 1, dt.datetime(2024, 10, 1), 1)])
    write("sales_order_detail", [
        b.line(1, 1, 1, 10, qty=3), b.line(2, 2, 1, 20, qty=5),       # more units at a higher price
        b.line(3, 1, 2, 7, qty=1), b.line(4, 2, 3, 4, qty=1),         # one dropped, one added
        b.line(5, 1, 4, 5, qty=0), b.line(6, 2, 4, 8, qty=2),         # no earlier units to price
        b.line(7, 2, 9, 99), b.line(8, 3, 1, 99), b.line(9, 4, 1, 99)])
    rows = [tuple(r) for r in drivers.revenue_change_drivers(spark, root).collect()]
    volume = Decimal("6.666667")
    assert rows == [(1, 5, 22, 32, volume, 10 - volume, -7 + 4 + 3)]


def multinomial_growth(revenue):
    """Exact chances of each growth over all resamples of a few customers."""
    chances, n = Counter(), len(revenue)
    for drawn in product(revenue, repeat=n):
        before, after = (sum(r[i] for r in drawn) for i in (0, 1))
        if before:
            chances[after / before - 1] += 1
    return {growth: count / chances.total() for growth, count in chances.items()}


@pytest.mark.parametrize("revenue", [
    [(5, 10)], [(10, 5), (1, 30)], [(10, 20), (10, 5), (0, 8)], [(1, 1), (2, 1), (3, 9), (4, 4), (50, 10)],
    [(10, 12), (11, 12), (9, 8), (10, 30), (12, 1), (7, 7)], [(0, 9), (0, 5), (3, 4), (100, 90), (2, 50), (1, 1), (8, 9)]])
def test_range_holds_for_few_customers(spark, tmp_tables, revenue):
    root, write = tmp_tables
    write("territory", [b.territory(1, "N", "US", 1, 1, 1, 1)])
    write("customer_account", [b.customer(i) for i in range(len(revenue))])
    write("sales_order_header", [b.order(10 * i + later, i, 1, (OLD, NEW)[later], amount)
                                 for i, pair in enumerate(revenue) for later, amount in enumerate(pair) if amount])
    row = drivers.territory_growth_confidence(spark, root).first()
    chances = multinomial_growth(revenue)
    for edge, sign in ((row.growth_low, 1), (row.growth_high, -1)):
        beyond = sum(c for g, c in chances.items() if sign * (g - edge) < -1e-9)
        up_to = sum(c for g, c in chances.items() if sign * (g - edge) < 1e-9)
        assert beyond <= 0.05 and up_to >= 0.005


def test_growth_without_earlier_revenue(spark, tmp_tables):
    root, write = tmp_tables
    write("territory", [b.territory(1, "N", "US", 1, 1, 1, 1)])
    write("customer_account", [b.customer(1)])
    write("sales_order_header", [b.order(1, 1, 1, NEW, 5), b.order(2, 404, 1, OLD, 5)])
    assert [tuple(r) for r in drivers.territory_growth_confidence(spark, root).collect()] == [(1, 1, 0, 5, None, None, None)]


def test_snapshots_know_only_the_past(spark, tmp_path):
    from ledgerlens.sources.schemas import SCHEMAS

    def features(name, orders):
        root = f"{tmp_path}/{name}"
        rows = {"customer_account": [b.customer(1)], "product_subcategory": [b.subcategory(1, 5), b.subcategory(2, 6)],
                "product": [b.product(1, 1, 1, 1), b.product(2, 2, 1, 1)],
                "sales_order_header": [b.order(i, 1, 1, day, 10) for i, day in enumerate(orders)],
                "sales_order_detail": [b.line(i, i, 1 + i % 2, 1) for i, _ in enumerate(orders)]}
        for table, content in rows.items():
            spark.createDataFrame(content, SCHEMAS[table]).write.parquet(f"{root}/{table}.parquet")
        return {r.as_of: tuple(r)[2:] for r in snapshots.customer_monthly_features(spark, root).collect()}

    past = [dt.datetime(2022, 12, 31, 23), dt.datetime(2023, 6, 15)]
    found = features("a", past)
    assert min(found) == dt.date(2023, 1, 1) and len(found) == 22
    assert found[dt.date(2023, 1, 1)] == (1, 1, 1, 10, 1, 0)
    assert found[dt.date(2023, 4, 1)] == (91, 1, 1, 10, 1, 10)
    assert found[dt.date(2023, 7, 1)] == (16, 2, 2, 20, 2, 0)
    assert found[dt.date(2024, 1, 1)] == (200, 2, 1, 10, 1, 0)
    assert found[dt.date(2024, 8, 1)] == (413, 2, 0, 0, 0, None)
    later = features("b", [*past, dt.datetime(2023, 7, 1)])
    assert all(later[day][:-1] == row[:-1] for day, row in found.items() if day <= dt.date(2023, 7, 1))
