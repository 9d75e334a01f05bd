"""The line mart: every line kept, and order amounts spread over lines to the last digit."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import builders as b
from ledgerlens.plans import mart

DAY = dt.datetime(2024, 3, 1, 9)


def test_unknown_references_keep_their_lines(spark, tmp_tables):
    root, write = tmp_tables
    write("territory", [b.territory(1, "North", "US", 1, 1, 1, 1)])
    write("product_category", [b.category(1, "Bikes")])
    write("product_subcategory", [b.subcategory(1, 1), b.subcategory(2, 99)])
    write("product", [b.product(1, 1, 10, 5, "Road bike"), b.product(2, 2, 10, 5), b.product(3, None, 10, 5)])
    write("customer_account", [b.customer(1), b.customer(2, store_id=7)])
    write("sales_order_header", [
        b.order(10, 1, 1, DAY, 30, freight=1, tax=2), b.order(10, 1, 1, DAY, 30, revision=2, freight=3, tax=2),
        b.order(11, 2, None, DAY, 30, freight=1), b.order(12, 404, 77, DAY, 30), b.order(13, 1, 1, DAY, 5)])
    write("sales_order_detail", [
        b.line(1, 10, 1, 20), b.line(1, 10, 1, 20), b.line(2, 10, 2, 10), b.line(3, 11, 3, 30),
        b.line(4, 12, 404, 30), b.line(5, 999, 1, 30)])
    rows = {r.sales_order_detail_id: r for r in mart.sales_line_mart(spark, root).collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert (rows[1].region, rows[1].customer_type, rows[1].product_name, rows[1].category_name) == \
        ("North US", "Individual Consumer", "Road bike", "Bikes")
    assert (rows[2].product_name, rows[2].category_name) == ("Product 2", None)
    assert (rows[3].region, rows[3].customer_type, rows[3].category_name) == (None, "Business Account", None)
    assert (rows[4].region, rows[4].customer_type, rows[4].product_name) == (None, None, None)
    assert (rows[1].freight_share, rows[2].freight_share) == (Decimal("2.0000"), Decimal("1.0000"))


def test_parts_add_up(spark):
    """Random orders, with refunds, free lines, totals of zero and very large amounts."""
    rng = random.Random(4)
    rows = []
    for order in range(150):
        freight = Decimal(rng.choice([0, 1, 7, 10_001, -33_333, 123_456_789, 10 ** 12 + 1])) / 10_000
        kind = rng.choice(["plain", "plain", "free", "mixed", "large", "refund"])
        for _ in range(rng.randint(1, 9)):
            weight = {"plain": rng.randint(1, 10 ** 9), "free": 0, "mixed": rng.randint(-10 ** 6, 10 ** 7),
                      "large": rng.randint(1, 10 ** 17), "refund": -rng.randint(1, 10 ** 8)}[kind]
            rows.append((len(rows), order, freight, Decimal(weight) / 10 ** 6))
    frame = spark.createDataFrame(rows, "sales_order_detail_id long, sales_order_id long, freight decimal(19,4), "
                                        "line_total decimal(38,6)")
    parts = mart.spread_over_lines(frame, {"freight": "part"}).collect()
    assert len(parts) == len(rows)
    orders = defaultdict(list)
    for r in parts:
        orders[r.sales_order_id].append(r)
    for lines in orders.values():
        assert sum(r.part for r in lines) == lines[0].freight
        total = sum(Fraction(r.line_total) for r in lines)
        for r in lines:
            exact = Fraction(r.freight) * (Fraction(r.line_total) / total if total else Fraction(1, len(lines)))
            assert abs(Fraction(r.part) - exact) <= Fraction(1, 10_000)
