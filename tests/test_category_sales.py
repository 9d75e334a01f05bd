"""Sales per day and category when orders and lines arrive in any order. All rows are made up."""

import datetime as dt

import pytest

import builders as b
from conftest import data_dir
from ledgerlens.sources.schemas import SCHEMAS
from ledgerlens.streaming.category_sales import CategorySalesSink, category_sales_stream
from ledgerlens.streaming.feeds import StreamJob

MAY, JUNE = dt.datetime(2024, 5, 1, 9), dt.datetime(2024, 6, 1)


@pytest.fixture
def feeds(spark, tmp_tables, tmp_path):
    root, write = tmp_tables
    write("product_subcategory", [b.subcategory(1, 5), b.subcategory(2, 6)])
    write("product", [b.product(1, 1, 1, 1), b.product(2, 2, 1, 1), b.product(3, None, 1, 1)])
    for table in ("sales_order_header", "sales_order_detail"):
        (tmp_path / table).mkdir()
    sent = []

    def deliver(orders=(), lines=()):
        """Each delivery is a file of its own, and runs as far as the feeds go."""
        for table, rows in (("sales_order_header", orders), ("sales_order_detail", lines)):
            sent.append(table)
            part = tmp_path / f"sent-{len(sent)}"
            spark.createDataFrame(list(rows), SCHEMAS[table]).coalesce(1).write.parquet(str(part))
            next(part.glob("part-*.parquet")).rename(tmp_path / table / f"{len(sent):04d}.parquet")
        got = category_sales_stream(spark, str(tmp_path / "sales_order_header"), str(tmp_path / "sales_order_detail"),
                                    root, str(tmp_path / "job"), 1)
        return {(r.order_day.month, r.product_category_id): (r.orders, r.quantity, float(r.revenue)) for r in got.collect()}

    return deliver


def test_whatever_arrives_first(feeds):
    first, second = b.line(1, 1, 1, 10, qty=2), b.line(2, 1, 1, 5)
    assert feeds(lines=[first, first, b.line(3, 1, 3, 99), b.line(4, 404, 1, 99)]) == {}
    assert feeds(orders=[b.order(1, 1, 1, MAY, 1), b.order(2, 1, 1, MAY, 1)]) == {(5, 5): (1, 2, 10)}
    assert feeds(lines=[second, first, b.line(5, 2, 1, 1), b.line(6, 1, 2, 4)]) == {(5, 5): (2, 4, 16), (5, 6): (1, 1, 4)}
    assert feeds(orders=[b.order(1, 1, 1, MAY, 1, revision=3, status=6), b.order(1, 1, 1, MAY, 1, revision=2)]) == {
        (5, 5): (1, 1, 1)}
    assert feeds(lines=[b.line(7, 1, 2, 3)]) == {(5, 5): (1, 1, 1)}
    assert feeds(orders=[b.order(1, 1, 1, JUNE, 1, revision=4)]) == {
        (5, 5): (1, 1, 1), (6, 5): (1, 3, 15), (6, 6): (1, 2, 7)}
    assert feeds() == {(5, 5): (1, 1, 1), (6, 5): (1, 3, 15), (6, 6): (1, 2, 7)}


def test_lines_are_shuffled_once(spark):
    """Lines that lie together by order are summed per order and category without moving again."""
    lines = spark.range(0, 9).selectExpr("id % 3 AS sales_order_id", "id AS sales_order_detail_id", "id AS product_id",
                                         "1 AS order_qty", "1.5BD AS line_total", "true AS _new").repartition("sales_order_id")
    versions = spark.range(3).selectExpr(
        "id AS sales_order_id", "named_struct('order_day', DATE'2024-01-01', 'status', 5) AS now").selectExpr(
        "*", "if(sales_order_id < 0, now, null) AS before")
    sink = CategorySalesSink(StreamJob("unused"), data_dir("sf0.001"))
    sales = sink._sales(spark, lines, versions)
    text = sales._sc._jvm.PythonSQLUtils.explainString(sales._jdf.queryExecution(), "simple")
    assert text.count("Exchange hashpartitioning(product_id") == 0
    assert text.count("Exchange hashpartitioning(sales_order_id") == 1
