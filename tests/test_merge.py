"""The revision-table merge: batches in order, reruns, re-deliveries and a
resume after a stop all end in the current-order table."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import data_dir
from ledgerlens.operators.current import current_orders
from ledgerlens.operators.merge import RevisionTable
from ledgerlens.sources.schemas import SCHEMAS
from ledgerlens.sources.tables import read_table
from oracle import diff_rows


def _batches(header):
    cut = [dt.datetime(2022, 1, 1), dt.datetime(2023, 1, 1), dt.datetime(2024, 1, 1)]
    edges = [None, *cut, None]
    out = []
    for i, (lo, hi) in enumerate(zip(edges, edges[1:])):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("modified_date") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("modified_date") < F.lit(hi))
        out.append((f"b{i}", header.where(cond)))
    return out


def test_merge_resume_and_rerun(spark, tmp_path):
    header = read_table(spark, data_dir("sf0.001"), "sales_order_header")
    batches = _batches(header)
    target = str(tmp_path / "table")
    first = RevisionTable(spark, target, SCHEMAS["sales_order_header"])
    for name, df in batches[:2]:
        assert first.merge(name, df)
    resumed = RevisionTable(spark, target, SCHEMAS["sales_order_header"])
    assert resumed.applied() == ["b0", "b1"]
    for name, df in batches:
        resumed.merge(name, df)
    assert not resumed.merge("b1", batches[1][1])
    assert resumed.applied() == ["b0", "b1", "b2", "b3"]
    before = [tuple(r) for r in resumed.table().collect()]
    resumed.merge("b0-again", batches[0][1])  # a re-delivery under a new name
    after = [tuple(r) for r in resumed.table().collect()]
    assert diff_rows(after, before) == []
    expect = [tuple(r) for r in current_orders(header).collect()]
    assert diff_rows(after, expect) == []
