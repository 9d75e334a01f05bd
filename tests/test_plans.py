"""Physical plans: no Python in batch jobs, no cartesian products, and scans
that read only the columns a job uses."""

import pytest

from conftest import data_dir
from ledgerlens.jobs import JOBS
from ledgerlens.plans.batch_run import REPORTS
from ledgerlens.sources.tables import SalesTables

NOT_PLANNED = {"sales_model_load", "sales_analytics_batch_run", "customer_rfm_clusters",
               "customer_churn_model"}
BATCH = sorted(n for n in JOBS if not n.startswith("stream_") and n not in NOT_PLANNED)


def plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def assert_no_python_or_cartesian(text):
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in text, node


@pytest.mark.parametrize("name", BATCH)
def test_no_python_or_cartesian(spark, name):
    assert_no_python_or_cartesian(plan(JOBS[name](spark, data_dir("sf0.001"))))


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_no_python_or_cartesian_before_a_report_is_written(spark, name):
    assert_no_python_or_cartesian(plan(REPORTS[name](SalesTables(spark, data_dir("sf0.001")))))


def test_scans_are_pruned(spark):
    text = plan(REPORTS["budget_allocation"](SalesTables(spark, data_dir("sf0.001"))))
    territory_scans = [s for s in text.split("Scan parquet") if "territory.parquet" in s]
    assert territory_scans and all("group_name" not in s.split("ReadSchema")[1].split("\n")[0]
                                   for s in territory_scans)
    lines = plan(JOBS["product_annual_revenue"](spark, data_dir("sf0.001")))
    detail_scans = [s for s in lines.split("Scan parquet") if "sales_order_detail" in s]
    assert detail_scans and all("carrier_tracking_number" not in s.split("ReadSchema")[1].split("\n")[0]
                                for s in detail_scans)


def test_orders_deduplicated_with_group_limit(spark):
    from ledgerlens.operators.current import current_orders
    from ledgerlens.sources.tables import read_table

    header = read_table(spark, data_dir("sf0.001"), "sales_order_header")
    assert "WindowGroupLimit" in plan(current_orders(header))


RANKED_OVER_GROWING_TABLES = ["customer_tertiles", "customer_revenue_deciles",
                              "customer_abc_classes", "product_revenue_percent_rank",
                              "product_revenue_percentiles", "repeat_purchase_intervals"]
# what may sit on a single-partition exchange: the per-range-partition offset
# frames (one row per partition) and aggregates without grouping keys
BOUNDED_GATHERS = ("_range_partition", "keys=[]", "Window [sum(_rows", "Window [sum(_part_sum")


@pytest.mark.parametrize("name", RANKED_OVER_GROWING_TABLES)
def test_no_single_task_window_over_growing_tables(spark, name):
    df = JOBS[name](spark, data_dir("sf0.001"))
    lines = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple").split("\n")
    for i, line in enumerate(lines):
        if "SinglePartition" in line:
            assert any(p in lines[i - 1] for p in BOUNDED_GATHERS), lines[i - 1]


def test_lines_are_shuffled_once_for_copies_and_orders(spark):
    from ledgerlens.plans import facts

    text = plan(facts.order_lines(SalesTables(spark, data_dir("sf0.001")), ["customer_id"], ["product_id"]))
    assert text.count("Arguments: hashpartitioning(") == 2     # lines and orders


def test_sales_tables_are_read_in_small_tasks(spark):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    assert SalesTables(spark, data_dir("sf0.001")).territory.sparkSession.conf.get(size) == "8m"
    assert spark.conf.get(size) == before
    chosen = spark.newSession()
    chosen.conf.set(size, "3m")
    assert SalesTables(chosen, data_dir("sf0.001")).territory.sparkSession.conf.get(size) == "3m"


def test_baskets_are_read_without_line_ids(spark):
    from ledgerlens.plans import facts

    text = plan(facts.order_products(SalesTables(spark, data_dir("sf0.001"))))
    assert "sales_order_detail_id" not in text and text.count("Arguments: hashpartitioning(") == 1
