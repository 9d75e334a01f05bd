"""Structured Streaming jobs over the order header and order line feeds.

Feeds are read as file streams, so new files dropped into a folder are picked
up in arrival order. There is no watermark: a row is accepted however late it
arrives.

* Current orders: each micro-batch writes its best row per order, and readers
  take the highest revision of what was written. This needs no state.
* Running tables over current orders: each micro-batch adds what it changed
  (``ledgerlens.streaming.order_changes``), so a revision that changes or
  moves an order takes back what the order added before.
* Line totals: lines are deduplicated on their id across micro-batches,
  then summed per product, in update mode.

Every job writes a new folder per micro-batch and resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.columns import calendar_days, month_start
from ledgerlens.operators.current import current_orders
from ledgerlens.plans.oracle_sql import CURRENT_ORDERS
from ledgerlens.sources.schemas import SCHEMAS
from ledgerlens.sources.writers import fresh_folder
from ledgerlens.streaming.changelog import ChangelogSink, latest_per_key, read_changelog
from ledgerlens.streaming.order_changes import CHANGES, RunningTableSink, signed_versions

HEADER = "sales_order_header"
DETAIL = "sales_order_detail"
LATE_AFTER_DAYS = 30

# Files per micro-batch: a backfill runs as a few large jobs, and a stop repeats at most one.
MAX_FILES = 1000


def feed_stream(spark: SparkSession, source: str, table: str,
                max_files_per_trigger: int | None = MAX_FILES) -> DataFrame:
    """A file stream of one table with its declared schema.

    ``source`` is a folder of parquet files or a glob of them.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def table_glob(root: str, table: str) -> str:
    """A glob matching exactly ``root/table.parquet``, for use as a stream source."""
    return f"{root.rstrip('/')}/[{table[0]}]{table[1:]}.parquet"


@dataclass
class StreamJob:
    """Where a streaming job keeps its output and its checkpoint."""

    target: str

    @property
    def output(self) -> str:
        return f"{self.target}/output"

    @property
    def changes(self) -> str:
        return f"{self.target}/changes"

    @property
    def checkpoint(self) -> str:
        return f"{self.target}/checkpoint"

    def run(self, result: DataFrame, available_now: bool = True, sink: Callable | None = None):
        """Start ``result`` in update mode into ``sink``; with ``available_now`` process what
        is there and stop. Restarting with the same target resumes."""
        writer = (result.writeStream.outputMode("update")
                  .foreachBatch(sink or ChangelogSink(self.output))
                  .option("checkpointLocation", self.checkpoint))
        if available_now:
            writer = writer.trigger(availableNow=True)
        query = writer.start()
        if available_now:
            query.awaitTermination()
        return query


def territory_monthly_running(events: DataFrame) -> DataFrame:
    return events.groupBy("territory_id", month_start("order_date").alias("order_month")).agg(
        F.sum("sign").cast("long").alias("orders"),
        F.sum(F.col("total_due") * F.col("sign")).cast("decimal(38,4)").alias("revenue"))


def customer_day_running(events: DataFrame) -> DataFrame:
    return events.groupBy("customer_id", "order_date").agg(
        F.sum("sign").cast("long").alias("orders"),
        F.sum(F.col("total_due") * F.col("sign")).cast("decimal(38,4)").alias("revenue"))


def arrival_delay_running(events: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    late = F.col("first_arrival") > F.col("order_date") + F.expr(f"INTERVAL {late_after_days} DAYS")
    return events.groupBy(month_start("order_date").alias("order_month"),
                          calendar_days("order_date", "first_arrival").alias("delay_days"),
                          late.alias("late")).agg(F.sum("sign").cast("long").alias("orders"))


def product_line_running(lines: DataFrame) -> DataFrame:
    once = lines.dropDuplicates(["sales_order_detail_id"])
    return once.groupBy("product_id").agg(
        F.count("*").alias("lines"), F.sum("order_qty").cast("long").alias("quantity"),
        F.sum("line_total").cast("decimal(38,6)").alias("revenue"))


# Readers: the final tables from what the jobs have written.

def read_current_orders(spark: SparkSession, job: StreamJob) -> DataFrame:
    return current_orders(read_changelog(spark, job.output, SCHEMAS[HEADER]).drop("batch_id"))


def read_running(spark: SparkSession, job: StreamJob, running: Callable[[DataFrame], DataFrame],
                 keys: list[str]) -> DataFrame:
    """A running table's totals per key: the sums of what all micro-batches added."""
    schema = running(signed_versions(spark.createDataFrame([], CHANGES))).schema
    sums = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in schema if f.name not in keys]
    return (read_changelog(spark, job.output, schema).groupBy(*keys).agg(*sums)
            .where(F.col("orders") > 0))


def customer_totals(days: DataFrame) -> DataFrame:
    return days.groupBy("customer_id").agg(
        F.sum("orders").cast("long").alias("order_count"),
        F.sum("revenue").cast("decimal(38,4)").alias("total_revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))


def late_totals(delays: DataFrame) -> DataFrame:
    return delays.groupBy("order_month").agg(
        F.sum("orders").cast("long").alias("orders"),
        F.sum(F.when(F.col("late"), F.col("orders")).otherwise(0)).cast("long").alias("late_orders"),
        F.max("delay_days").cast("int").alias("max_delay_days"))


def read_product_line_totals(spark: SparkSession, job: StreamJob, schema: T.StructType) -> DataFrame:
    return latest_per_key(read_changelog(spark, job.output, schema), ["product_id"])


def _run(spark: SparkSession, source: str, table: str, build, target: str | None,
         max_files_per_trigger: int | None):
    job = StreamJob(target or fresh_folder(spark, f"stream-{table}"))
    result = build(feed_stream(spark, source, table, max_files_per_trigger))
    job.run(result)
    return job, result.schema


def current_orders_stream(spark, source, target=None, max_files_per_trigger=MAX_FILES) -> DataFrame:
    job = StreamJob(target or fresh_folder(spark, f"stream-{HEADER}"))
    job.run(feed_stream(spark, source, HEADER, max_files_per_trigger),
            sink=ChangelogSink(job.output, current_orders))
    return read_current_orders(spark, job)


def _running_table(spark: SparkSession, source: str, target: str | None,
                   max_files_per_trigger: int | None,
                   running: Callable[[DataFrame], DataFrame], keys: list[str]) -> DataFrame:
    job = StreamJob(target or fresh_folder(spark, f"stream-{HEADER}"))
    job.run(feed_stream(spark, source, HEADER, max_files_per_trigger),
            sink=RunningTableSink(job.changes, job.output, running))
    return read_running(spark, job, running, keys)


def territory_monthly_stream(spark, source, target=None, max_files_per_trigger=MAX_FILES) -> DataFrame:
    return _running_table(spark, source, target, max_files_per_trigger,
                          territory_monthly_running, ["territory_id", "order_month"])


def customer_activity_stream(spark, source, target=None, max_files_per_trigger=MAX_FILES) -> DataFrame:
    return customer_totals(_running_table(spark, source, target, max_files_per_trigger,
                                          customer_day_running, ["customer_id", "order_date"]))


def late_arrivals_stream(spark, source, target=None, max_files_per_trigger=MAX_FILES) -> DataFrame:
    return late_totals(_running_table(spark, source, target, max_files_per_trigger,
                                      arrival_delay_running, ["order_month", "delay_days", "late"]))


def product_line_totals_stream(spark, source, target=None, max_files_per_trigger=MAX_FILES) -> DataFrame:
    job, schema = _run(spark, source, DETAIL, product_line_running, target, max_files_per_trigger)
    return read_product_line_totals(spark, job, schema)


def stream_current_orders(spark: SparkSession, root: str) -> DataFrame:
    """The current-order table kept from the header feed read as a stream."""
    return current_orders_stream(spark, table_glob(root, HEADER))


def stream_territory_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per territory and order month, following revisions."""
    return territory_monthly_stream(spark, table_glob(root, HEADER))


def stream_customer_activity(spark: SparkSession, root: str) -> DataFrame:
    """Orders, revenue and first and last order dates per customer."""
    return customer_activity_stream(spark, table_glob(root, HEADER))


def stream_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per order month, orders whose first arrival came more than 30 days late."""
    return late_arrivals_stream(spark, table_glob(root, HEADER))


def stream_product_line_totals(spark: SparkSession, root: str) -> DataFrame:
    """Lines, units and revenue per product, each line counted once."""
    return product_line_totals_stream(spark, table_glob(root, DETAIL))


STREAM_CURRENT_ORDERS_SQL = f"""WITH {CURRENT_ORDERS} SELECT * FROM cur"""

STREAM_TERRITORY_MONTHLY_REVENUE_SQL = f"""WITH {CURRENT_ORDERS}
SELECT territory_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       count(*) AS orders, CAST(sum(total_due) AS DECIMAL(38,4)) AS revenue
FROM cur GROUP BY ALL"""

STREAM_CUSTOMER_ACTIVITY_SQL = f"""WITH {CURRENT_ORDERS}
SELECT customer_id, count(*) AS order_count, CAST(sum(total_due) AS DECIMAL(38,4)) AS total_revenue,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM cur GROUP BY customer_id"""

STREAM_LATE_ARRIVALS_SQL = f"""WITH {CURRENT_ORDERS},
a AS (SELECT sales_order_id, min(modified_date) AS first_arrival FROM sales_order_header GROUP BY sales_order_id),
j AS (SELECT c.order_date, a.first_arrival FROM cur c JOIN a USING (sales_order_id))
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) AS orders,
       count(*) FILTER (WHERE first_arrival > order_date + INTERVAL 30 DAY) AS late_orders,
       CAST(max(date_diff('day', CAST(order_date AS DATE), CAST(first_arrival AS DATE))) AS INTEGER) AS max_delay_days
FROM j GROUP BY 1"""

STREAM_PRODUCT_LINE_TOTALS_SQL = """WITH lines AS (SELECT DISTINCT * FROM sales_order_detail)
SELECT product_id, count(*) AS lines, CAST(sum(order_qty) AS BIGINT) AS quantity,
       CAST(sum(line_total) AS DECIMAL(38,6)) AS revenue
FROM lines GROUP BY product_id"""
