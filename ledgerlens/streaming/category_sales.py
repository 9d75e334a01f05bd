"""Live sales per day and product category from two feeds, orders and order lines.

A line may come long before or after its order, and a revision may cancel an order,
bring it back or move it to another day. So both feeds are read as one stream, and what
arrived is stored: each order's versions (revision, day, status) and each line once. For
the orders that a micro-batch touches, sales are worked out as they stood before it and
as they stand now, and the running table gets the difference. Nothing expires, so rows
count however late they come.

Stored rows are merged now and then (``ledgerlens.operators.compaction``), so that a
micro-batch reads few folders. A repeated micro-batch looks only at earlier ones and
writes the same rows again, which readers take once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.compaction import merged_span
from ledgerlens.plans.oracle_sql import CURRENT_ORDERS, DISTINCT_LINES
from ledgerlens.session import small_task_session
from ledgerlens.sources.schemas import SCHEMAS
from ledgerlens.sources.tables import SalesTables
from ledgerlens.sources.writers import fresh_folder
from ledgerlens.streaming.changelog import new_attempt, read_changelog
from ledgerlens.streaming.feeds import DETAIL, HEADER, MAX_FILES, StreamJob, feed_stream, table_glob

CANCELLED = 6
ORDER, LINE = "sales_order_id", "sales_order_detail_id"
# the revision comes first, so the greatest version is the current one
VERSION = T.StructType([T.StructField("revision_number", T.IntegerType()), T.StructField("order_day", T.DateType()),
                        T.StructField("status", T.IntegerType())])
VERSIONS = T.StructType([T.StructField(ORDER, T.LongType()), T.StructField("version", VERSION)])
LINE_FIELDS = T.StructType([SCHEMAS[DETAIL][name] for name in (LINE, "product_id", "order_qty", "line_total")])
LINES = T.StructType([VERSIONS[ORDER], *LINE_FIELDS])
SALES = T.StructType([VERSION["order_day"], *(T.StructField(name, T.LongType()) for name in (
    "product_category_id", "orders", "quantity")), T.StructField("revenue", T.DecimalType(38, 6))])


def both_feeds(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """One stream of rows with either ``version`` or ``line`` set."""
    version = F.struct("revision_number", F.to_date("order_date").alias("order_day"), "status")
    return headers.select(ORDER, version.alias("version"), F.lit(None).cast(LINE_FIELDS).alias("line")).union(
        lines.select(ORDER, F.lit(None).cast(VERSION), F.struct(*LINE_FIELDS.fieldNames())))


class CategorySalesSink:
    """``foreachBatch`` target that keeps the running table in ``job.output``."""

    def __init__(self, job: StreamJob, tables: str):
        self.job, self.tables = job, tables
        self.versions, self.lines = f"{job.target}/versions", f"{job.target}/lines"

    def __call__(self, arrived: DataFrame, batch_id: int) -> None:
        spark = arrived.sparkSession
        arrived = arrived.persist()
        touched = arrived.select(ORDER).distinct()
        new_versions = arrived.where("version is not null").groupBy(ORDER).agg(F.max("version").alias("version"))
        known = read_changelog(spark, self.versions, VERSIONS, before=batch_id).join(touched, ORDER, "left_semi")
        versions = (known.select(ORDER, "version", F.col("version").alias("_old"))
                    .union(new_versions.select(ORDER, "version", F.lit(None).cast(VERSION)))
                    .groupBy(ORDER).agg(F.max("_old").alias("before"), F.max("version").alias("now")))
        stored = read_changelog(spark, self.lines, LINES, before=batch_id).join(touched, ORDER, "left_semi")
        fields = [F.first(field.name).alias(field.name) for field in LINES.fields[2:]]
        lines = (stored.select(*LINES.fieldNames(), F.lit(False).alias("_new"))
                 .union(arrived.where("line is not null").select(ORDER, "line.*", F.lit(True)))
                 # an order's lines stay together, so that sales per order need no other shuffle
                 .repartition(ORDER).groupBy(ORDER, LINE).agg(*fields, F.min("_new").alias("_new")))
        self._store(spark, self.versions, new_versions, VERSIONS, batch_id)
        self._store(spark, self.lines, lines.where("_new").select(*LINES.fieldNames()), LINES, batch_id)
        self._sales(spark, lines, versions).write.parquet(new_attempt(self.job.output, batch_id))
        arrived.unpersist()

    def _sales(self, spark: SparkSession, lines: DataFrame, versions: DataFrame) -> DataFrame:
        """Sales of the touched orders now, less what they were before."""
        t = SalesTables(spark, self.tables)
        # joined one by one: Spark knows the catalogue's size and needn't shuffle lines for it while it is small
        products = t.product.select("product_id", "product_subcategory_id")
        categories = F.broadcast(t.product_subcategory.select("product_subcategory_id", "product_category_id"))
        sides = F.array(F.struct(F.lit(-1).alias("sign"), F.when(~F.col("_new"), F.col("before")).alias("version")),
                        F.struct(F.lit(1).alias("sign"), F.col("now").alias("version")))
        counted = (lines.join(versions, ORDER).join(products, "product_id").join(categories, "product_subcategory_id")
                   .withColumn("side", F.explode(sides))
                   .where(F.col("side.version").isNotNull() & (F.col("side.version.status") != CANCELLED))
                   .groupBy(ORDER, "product_category_id", "side.sign", "side.version.order_day")
                   .agg(F.sum("order_qty").alias("quantity"), F.sum("line_total").alias("revenue")))
        return counted.groupBy("order_day", "product_category_id").agg(
            F.sum("sign").cast("long").alias("orders"), F.sum(F.col("sign") * F.col("quantity")).alias("quantity"),
            F.sum(F.col("sign") * F.col("revenue")).cast("decimal(38,6)").alias("revenue"))

    @staticmethod
    def _store(spark: SparkSession, target: str, rows: DataFrame, schema: T.StructType, batch_id: int) -> None:
        rows.write.parquet(new_attempt(target, batch_id))
        span = merged_span(batch_id)
        if span > 1:
            recent = read_changelog(spark, target, schema, before=batch_id + 1, first=batch_id + 1 - span)
            recent.drop("batch_id").write.parquet(new_attempt(target, batch_id, span))


def category_sales_stream(spark: SparkSession, headers: str, lines: str, tables: str, target: str | None = None,
                          max_files_per_trigger: int | None = MAX_FILES) -> DataFrame:
    """Process what both feeds hold and return the running table. The same ``target`` resumes."""
    spark = small_task_session(spark)
    job = StreamJob(target or fresh_folder(spark, "stream-category-sales"))
    feeds = both_feeds(feed_stream(spark, headers, HEADER, max_files_per_trigger),
                       feed_stream(spark, lines, DETAIL, max_files_per_trigger))
    job.run(feeds, sink=CategorySalesSink(job, tables))
    return (read_changelog(spark, job.output, SALES).groupBy("order_day", "product_category_id")
            .agg(F.sum("orders").alias("orders"), F.sum("quantity").alias("quantity"),
                 F.sum("revenue").cast("decimal(38,6)").alias("revenue"))
            .where(F.col("orders") > 0))


def stream_category_sales(spark: SparkSession, root: str) -> DataFrame:
    """Orders, units and revenue per day and category, without cancelled orders."""
    return category_sales_stream(spark, table_glob(root, HEADER), table_glob(root, DETAIL), root)


STREAM_CATEGORY_SALES_SQL = f"""WITH {CURRENT_ORDERS}, {DISTINCT_LINES}
SELECT CAST(o.order_date AS DATE) AS order_day, s.product_category_id, count(DISTINCT o.sales_order_id) AS orders,
       CAST(sum(l.order_qty) AS BIGINT) AS quantity, CAST(sum(l.line_total) AS DECIMAL(38,6)) AS revenue
FROM lines l JOIN cur o ON l.sales_order_id = o.sales_order_id AND o.status <> {CANCELLED}
JOIN product p ON l.product_id = p.product_id
JOIN product_subcategory s ON p.product_subcategory_id = s.product_subcategory_id GROUP BY ALL"""
