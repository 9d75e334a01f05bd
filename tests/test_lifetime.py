"""Expected revenue: history figures by hand, a strict cut in time, and held-out error."""

import datetime as dt
from decimal import Decimal

import pytest

import builders as b
from conftest import data_dir
from ledgerlens.plans import lifetime


def write_orders(write, orders):
    write("customer_account", [b.customer(c) for c in sorted({o[0] for o in orders})])
    write("sales_order_header", [b.order(i, customer, 1, day, total) for i, (customer, day, total) in enumerate(orders)])


EARLY = [(1, dt.datetime(2021, 5, 1), 100), (1, dt.datetime(2022, 11, 1), 50), (2, dt.datetime(2022, 2, 1), 10),
         (3, dt.datetime(2023, 9, 30, 23), 70)]
LATE = [(1, dt.datetime(2023, 10, 1), 25), (1, dt.datetime(2024, 9, 30), Decimal("0.01")), (4, dt.datetime(2024, 9, 1), 9)]


def test_history_and_held_out_year(spark, tmp_tables):
    root, write = tmp_tables
    write_orders(write, [*EARLY, *LATE, (5, dt.datetime(2024, 10, 1), 5)])
    rows = {r.customer_id: r for r in lifetime.customer_lifetime_value(spark, root).collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert (rows[1].recency_days, rows[1].order_count, rows[1].avg_order_value) == (1, 4, Decimal("43.752500"))
    assert {c: r.holdout_actual for c, r in rows.items()} == {1: Decimal("25.0100"), 2: 0, 3: 0, 4: None}
    assert rows[4].holdout_expected is None
    assert all(r.expected_revenue >= 0 for r in rows.values())


def test_later_orders_never_change_the_held_out_prediction(spark, tmp_path):
    found = []
    for name, later in (("a", []), ("b", LATE), ("c", [(c, dt.datetime(2024, 1, 1), 10 ** 6) for c in (1, 2, 3)])):
        def write(table, rows, folder=tmp_path / name):
            from ledgerlens.sources.schemas import SCHEMAS
            spark.createDataFrame(rows, SCHEMAS[table]).write.parquet(f"{folder}/{table}.parquet")

        write_orders(write, [*EARLY, *later])
        found.append({r.customer_id: r.holdout_expected for r in
                      lifetime.customer_lifetime_value(spark, str(tmp_path / name)).collect() if r.customer_id < 4})
    assert found[0] == found[1] == found[2]


@pytest.mark.parametrize("drop", ["sf0.001", "sf0.01"])
def test_better_than_the_mean(spark, drop):
    rows = [r for r in lifetime.customer_lifetime_value(spark, data_dir(drop)).collect()
            if r.holdout_actual is not None]
    actual = [float(r.holdout_actual) for r in rows]
    mean = sum(actual) / len(actual)
    error = sum((a - r.holdout_expected) ** 2 for a, r in zip(actual, rows))
    assert error < 0.6 * sum((a - mean) ** 2 for a in actual)
