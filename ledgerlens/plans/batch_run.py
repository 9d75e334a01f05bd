"""The six reports as one restartable batch over a data drop.

All seven input files are checked against their declared schemas before any
report runs. Each report is written to a new attempt folder and then
recorded by a one-row marker holding its path and row count; a rerun skips
recorded reports, so every report is written once in full, and an attempt
cut off by a stop is never recorded or read. The manifest of written reports
is written last.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlens.plans import allocation, cross_sell, customers, products, scorecard, territory
from ledgerlens.session import checkpoint_dir
from ledgerlens.sources.schemas import TABLES
from ledgerlens.sources.tables import SalesTables
from ledgerlens.sources.writers import code_version, input_version, is_complete

REPORTS = {
    "territory_quartile_ranking": lambda t: territory.quartile_ranking(
        SalesTables(t.spark, t.root, drop_invalid_rows=True).territory),
    "product_growth_matrix": products.growth_matrix,
    "customer_segment_summary": customers.segment_summary,
    "cross_sell_priority": cross_sell.priority_report,
    "territory_scorecard": scorecard.scorecard_report,
    "budget_allocation": allocation.allocation_report,
}

_MARKER = T.StructType([T.StructField("report", T.StringType()),
                        T.StructField("path", T.StringType()),
                        T.StructField("row_count", T.LongType())])


def _marker_path(target: str, report: str) -> str:
    return f"{target}/markers/{report}"


def run_reports(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Write the six reports under ``target`` and return the manifest."""
    t = SalesTables(spark, root)
    for name in TABLES:  # schema check of every input before any report
        t.table(name)
    for report, build in REPORTS.items():
        marker = _marker_path(target, report)
        if is_complete(spark, marker):
            continue
        path = f"{target}/reports/{report}/attempt={uuid.uuid4().hex}"
        build(t).write.parquet(path)
        rows = spark.read.parquet(path).count()
        spark.createDataFrame([(report, path, rows)], _MARKER).coalesce(1).write.parquet(marker)
    markers = spark.read.schema(_MARKER).parquet(*[_marker_path(target, r) for r in REPORTS])
    manifest = f"{target}/manifest/attempt={uuid.uuid4().hex}"
    markers.coalesce(1).write.parquet(manifest)
    return spark.read.parquet(manifest).select("report", "row_count")


def report_table(spark: SparkSession, target: str, report: str) -> DataFrame:
    """A written report, read back through its marker."""
    path = spark.read.schema(_MARKER).parquet(_marker_path(target, report)).first()["path"]
    return spark.read.parquet(path)


def sales_analytics_batch_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the six reports for a data drop under the session's checkpoint
    folder; a rerun for the same files resumes where the last run stopped,
    and changed files or report definitions start a new run."""
    run = f"{input_version(spark, root, TABLES)}-{code_version()}"
    return run_reports(spark, root, f"{checkpoint_dir(spark).rstrip('/')}/sales-analytics/{run}")


SALES_ANALYTICS_BATCH_RUN_ROWS = {
    "territory_quartile_ranking": territory.TERRITORY_QUARTILE_RANKING_SQL,
    "product_growth_matrix": products.PRODUCT_GROWTH_MATRIX_SQL,
    "customer_segment_summary": customers.CUSTOMER_SEGMENT_SUMMARY_SQL,
    "cross_sell_priority": cross_sell.CROSS_SELL_PRIORITY_SQL,
    "territory_scorecard": scorecard.TERRITORY_SCORECARD_SQL,
    "budget_allocation": allocation.BUDGET_ALLOCATION_SQL,
}

SALES_ANALYTICS_BATCH_RUN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, (SELECT count(*) FROM ({sql})) AS row_count"
    for name, sql in SALES_ANALYTICS_BATCH_RUN_ROWS.items())

