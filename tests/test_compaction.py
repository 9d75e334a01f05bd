"""Tables kept batch by batch read few folders, however many batches there were."""

import datetime as dt
import random

from builders import order
from ledgerlens.operators.compaction import covering_folders, merged_span
from ledgerlens.operators.merge import RevisionTable
from ledgerlens.sources.schemas import SCHEMAS
from ledgerlens.streaming import feeds
from ledgerlens.streaming.changelog import finished_attempts
from ledgerlens.streaming.order_changes import RunningTableSink

HEADER = SCHEMAS["sales_order_header"]


def test_every_batch_is_covered_once():
    for last in range(700):
        asked = []

        def finished(batch):
            asked.append(batch)
            return {span: (batch - span + 1, batch) for span in {1, merged_span(batch)}}

        ranges = covering_folders(0, last, finished)
        assert [b for a, z in ranges for b in range(a, z + 1)] == list(range(last + 1))
        assert len(ranges) == len(asked) <= 7 * 4


def test_a_missing_merged_folder_is_made_up_for():
    found = covering_folders(0, 8, lambda batch: {1: batch})
    assert found == list(range(9))


def made_up_batches(n: int) -> list[list[tuple]]:
    """New orders, and revisions of earlier ones that change totals, territories and months."""
    rng, revisions, out = random.Random(n), {}, []
    for _ in range(n):
        rows = []
        for _ in range(3):
            key = rng.randint(1, 25)
            revisions[key] = revisions.get(key, 0) + 1
            day = dt.datetime(2024, rng.randint(1, 3), 5)
            rows.append(order(key, 7, rng.choice([1, 2, None]), day, rng.randint(1, 99), revision=revisions[key]))
        out.append(rows)
    return out


def current(batches):
    return {row[0]: row for rows in batches for row in rows}


def test_upsert_reads_few_folders(spark, tmp_path):
    batches = made_up_batches(20)
    table = RevisionTable(spark, str(tmp_path / "table"), HEADER)
    for i, rows in enumerate(batches):
        table.merge(f"b{i}", spark.createDataFrame(rows, HEADER).coalesce(1))
    resumed = RevisionTable(spark, str(tmp_path / "table"), HEADER)
    assert resumed.applied() == [f"b{i}" for i in range(20)]
    assert len(resumed.folders()) == 2 + 4
    assert {r.sales_order_id: tuple(r) for r in resumed.table().collect()} == current(batches)


def test_fiftieth_micro_batch_reads_few_folders(spark, tmp_path):
    batches = made_up_batches(50)
    job = feeds.StreamJob(str(tmp_path / "job"))
    sink = RunningTableSink(job.changes, job.output, feeds.territory_monthly_running)
    for i, rows in enumerate(batches):
        sink(spark.createDataFrame(rows, HEADER).coalesce(1), i)
    assert len(finished_attempts(spark, job.changes, before=49)) == 6 + 1
    expected = {}
    for row in current(batches).values():
        key = (row[HEADER.fieldNames().index("territory_id")], row[2].date().replace(day=1))
        orders, revenue = expected.get(key, (0, 0))
        expected[key] = (orders + 1, revenue + row[HEADER.fieldNames().index("total_due")])
    got = feeds.read_running(spark, job, feeds.territory_monthly_running, ["territory_id", "order_month"])
    assert {(r.territory_id, r.order_month): (r.orders, r.revenue) for r in got.collect()} == expected
