"""Schema checks, quarantines and the typed load."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from ledgerlens.jobs import JOBS
from ledgerlens.operators.current import distinct_lines
from ledgerlens.plans import quality
from ledgerlens.session import checkpoint_dir
from ledgerlens.sources.tables import SalesTables, SchemaMismatch, read_table


def test_wrong_type_is_rejected_with_file_name(spark, tmp_path):
    root = str(tmp_path)
    bad = read_table(spark, data_dir("sf0.001"), "territory").withColumn(
        "sales_ytd", F.col("sales_ytd").cast("double"))
    bad.write.parquet(f"{root}/territory.parquet")
    with pytest.raises(SchemaMismatch, match="territory.parquet"):
        read_table(spark, root, "territory")


def test_quarantine_partitions_lines(spark):
    root = data_dir("odd")
    t = SalesTables(spark, root)
    checked = quality.line_checks(t)
    total = distinct_lines(t.sales_order_detail).count()
    clean = checked.where("reason IS NULL").count()
    bad = checked.where("reason IS NOT NULL").count()
    assert clean + bad == total and bad > 0
    reasons = {r[0] for r in checked.select("reason").distinct().collect()}
    assert {"unknown_order", "unknown_product"} <= reasons


def test_write_quarantine(spark, tmp_path):
    t = SalesTables(spark, data_dir("sf0.001"))
    paths = quality.write_quarantine(t, str(tmp_path / "q"))
    n = {k: spark.read.parquet(p).count() for k, p in paths.items()}
    assert n["clean_lines"] + n["quarantined_lines"] == distinct_lines(t.sales_order_detail).count()


def test_model_load_counts(spark):
    rows = {r.table_name: r for r in JOBS["sales_model_load"](spark, data_dir("sf0.001")).collect()}
    assert len(rows) == 7
    assert rows["sales_order_header"].rows_read > rows["sales_order_header"].distinct_keys


def test_extra_or_missing_column_is_rejected(spark, tmp_path):
    src = read_table(spark, data_dir("sf0.001"), "product_category")
    src.withColumn("note", F.lit("x")).write.parquet(f"{tmp_path}/extra/product_category.parquet")
    src.drop("modified_date").write.parquet(f"{tmp_path}/missing/product_category.parquet")
    for folder in ("extra", "missing"):
        with pytest.raises(SchemaMismatch, match="product_category.parquet"):
            read_table(spark, f"{tmp_path}/{folder}", "product_category")


def test_rows_missing_required_values_are_rejected(spark, tmp_tables):
    import builders as b
    from ledgerlens.plans import territory

    root, write = tmp_tables
    # made up for the test: the second territory has no name
    write("territory", [b.territory(1, "North", "US", 10, 5, 1, 1),
                        (2, None, "US", "North America", *[b.money(v) for v in (9, 5, 1, 1)], b.T0)])
    ids = {r.territory_id for r in territory.territory_growth_profit(spark, root).collect()}
    assert ids == {1}
    assert read_table(spark, root, "territory").count() == 2


def test_quarantine_keeps_no_checkpoint(spark):
    """Checked lines are stored as a table; a checkpoint of such wide rows takes several times the room."""
    folder = Path(checkpoint_dir(spark).removeprefix("file:"))
    before = set(folder.glob("rdd-*"))
    quality.order_line_quarantine(spark, data_dir("sf0.001"))
    assert set(folder.glob("rdd-*")) == before
