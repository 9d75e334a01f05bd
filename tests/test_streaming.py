"""Streaming jobs: a feed split over several files, a stop after part of it,
a resume from the checkpoint, and copies that arrive again much later."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from builders import order
from conftest import data_dir
from ledgerlens.operators.current import current_orders, distinct_lines
from ledgerlens.sources.schemas import SCHEMAS
from ledgerlens.sources.tables import read_table
from ledgerlens.streaming import feeds
from oracle import diff_rows


def _split(spark, df, folder, parts, order_col):
    """Write the feed as ``parts`` files in arrival order; returns their paths."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/part-{i:03d}"
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(spark, paths, inbox):
    """Move written parts into the stream's input folder, one file per part."""
    os.makedirs(inbox, exist_ok=True)
    for p in paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(inbox, f"{os.path.basename(p)}-{f}"))


def test_current_orders_resume_and_late_copies(spark, tmp_path):
    root = data_dir("sf0.001")
    header = read_table(spark, root, "sales_order_header")
    parts = _split(spark, header, str(tmp_path / "parts"), 4, "modified_date")
    inbox, target = str(tmp_path / "inbox"), str(tmp_path / "job")
    _stage(spark, parts[:2], inbox)
    feeds.current_orders_stream(spark, inbox, target, 1)
    _stage(spark, parts[2:], inbox)
    # the first part delivered again at the end: copies change nothing
    again = str(tmp_path / "again")
    header.limit(50).coalesce(1).write.parquet(again)
    _stage(spark, [again], inbox)
    got = feeds.current_orders_stream(spark, inbox, target, 1)
    expect = current_orders(header)
    assert diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expect.collect()]) == []


def test_aggregates_follow_revisions(spark, tmp_path):
    root = data_dir("sf0.001")
    header = read_table(spark, root, "sales_order_header")
    parts = _split(spark, header, str(tmp_path / "parts"), 3, "modified_date")
    inbox = str(tmp_path / "inbox")
    _stage(spark, parts, inbox)
    got = feeds.territory_monthly_stream(spark, inbox, str(tmp_path / "tm"), 1)
    cur = current_orders(header)
    expect = cur.groupBy("territory_id", F.trunc(F.to_date("order_date"), "month").alias("m")) \
        .agg(F.count("*").alias("orders"), F.sum("total_due").cast("decimal(38,4)").alias("rev"))
    assert diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expect.collect()]) == []


def test_line_totals_count_copies_once(spark, tmp_path):
    root = data_dir("sf0.001")
    lines = read_table(spark, root, "sales_order_detail")
    parts = _split(spark, lines, str(tmp_path / "parts"), 2, "sales_order_detail_id")
    inbox, target = str(tmp_path / "inbox"), str(tmp_path / "job")
    _stage(spark, parts[:1], inbox)
    feeds.product_line_totals_stream(spark, inbox, target, 1)
    _stage(spark, parts[1:], inbox)
    copies = str(tmp_path / "copies")
    lines.limit(500).coalesce(1).write.parquet(copies)
    _stage(spark, [copies], inbox)
    got = feeds.product_line_totals_stream(spark, inbox, target, 1)
    d = distinct_lines(lines)
    expect = d.groupBy("product_id").agg(F.count("*"), F.sum("order_qty").cast("long"),
                                         F.sum("line_total").cast("decimal(38,6)"))
    assert diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expect.collect()]) == []


JAN, FEB = dt.datetime(2024, 1, 5), dt.datetime(2024, 2, 5)


def _deliver(spark, tmp_path, inbox, name, rows):
    path = str(tmp_path / name)
    spark.createDataFrame(rows, SCHEMAS["sales_order_header"]).coalesce(1).write.parquet(path)
    _stage(spark, [path], inbox)


@pytest.mark.parametrize("stop_between", [True, False])
def test_revision_moves_an_order_between_territories(spark, tmp_path, stop_between):
    """Order 1 goes from no territory to 3 within a file, then to 4 in a later one."""
    inbox, target = str(tmp_path / "inbox"), str(tmp_path / "job")
    _deliver(spark, tmp_path, inbox, "a", [order(1, 7, None, JAN, 10, revision=1),
                                           order(1, 7, 3, JAN, 10, revision=2),
                                           order(2, 7, 3, FEB, 5), order(3, 8, None, JAN, 2)])
    if stop_between:
        feeds.territory_monthly_stream(spark, inbox, target, 1)
    _deliver(spark, tmp_path, inbox, "b", [order(1, 7, 4, JAN, 11, revision=3),
                                           order(3, 8, None, JAN, 2)])
    got = feeds.territory_monthly_stream(spark, inbox, target, 1)
    assert {tuple(r) for r in got.collect()} == {
        (3, FEB.date().replace(day=1), 1, Decimal(5)),
        (4, JAN.date().replace(day=1), 1, Decimal(11)),
        (None, JAN.date().replace(day=1), 1, Decimal(2))}


def test_customer_activity_and_late_arrivals_follow_revisions(spark, tmp_path):
    inbox = str(tmp_path / "inbox")
    _deliver(spark, tmp_path, inbox, "a", [order(1, 7, 3, JAN, 10), order(2, 7, 3, FEB, 5)])
    _deliver(spark, tmp_path, inbox, "b", [order(2, 8, 3, FEB, 6, revision=2)])
    activity = feeds.customer_activity_stream(spark, inbox, str(tmp_path / "activity"), 1)
    assert {tuple(r) for r in activity.collect()} == {(7, 1, Decimal(10), JAN, JAN),
                                                      (8, 1, Decimal(6), FEB, FEB)}
    late = feeds.late_arrivals_stream(spark, inbox, str(tmp_path / "late"), 1)
    assert {(r.order_month.month, r.orders) for r in late.collect()} == {(1, 1), (2, 1)}


def test_a_repeated_micro_batch_counts_once(spark, tmp_path):
    from ledgerlens.streaming.order_changes import RunningTableSink

    job = feeds.StreamJob(str(tmp_path / "job"))
    sink = RunningTableSink(job.changes, job.output, feeds.territory_monthly_running)
    rows = spark.createDataFrame([order(1, 7, 3, JAN, 10)], SCHEMAS["sales_order_header"])
    sink(rows, 0)
    sink(rows, 0)
    sink(rows, 1)
    got = feeds.read_running(spark, job, feeds.territory_monthly_running,
                             ["territory_id", "order_month"])
    assert [(r.territory_id, r.orders, r.revenue) for r in got.collect()] == [(3, 1, Decimal(10))]
