"""Data-quality jobs: current tables from the feeds, quarantines with reasons,
referential integrity, reconciliations and rule violations.

Checks against another table use joins with that table's distinct keys, so a
key that appears on a large share of rows is looked up, not gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import first_match
from ledgerlens.operators.current import current_orders, distinct_lines
from ledgerlens.plans import facts
from ledgerlens.plans.oracle_sql import CURRENT_ORDERS, DISTINCT_LINES
from ledgerlens.sources.schemas import SCHEMAS, TABLES
from ledgerlens.sources.tables import SalesTables, read_table
from ledgerlens.sources.writers import fresh_folder, write_table

CURRENT_YEAR = 2024


def _tables(spark: SparkSession, root: str) -> SalesTables:
    return SalesTables(spark, root)


def publish(spark: SparkSession, tables: dict[str, DataFrame], purpose: str) -> dict[str, DataFrame]:
    """Write each table into a new folder under the checkpoint folder and
    return them as read back from what was written."""
    target = fresh_folder(spark, purpose)
    return {name: spark.read.parquet(write_table(df, f"{target}/{name}"))
            for name, df in tables.items()}


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once and read back, for two tables to be taken from it.

    Wide rows take a fifth of a checkpoint's room as parquet.
    """
    spark = df.sparkSession
    return spark.read.parquet(write_table(df, fresh_folder(spark, purpose)))


def order_header_current(spark: SparkSession, root: str) -> DataFrame:
    """The current-order table, written: per order its highest revision,
    every column as delivered."""
    cur = current_orders(_tables(spark, root).sales_order_header)
    return publish(spark, {"current_orders": cur}, "current-orders")["current_orders"]


def order_line_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """The deduplicated line table, written: one row per order line; only
    exact re-deliveries are removed."""
    lines = distinct_lines(_tables(spark, root).sales_order_detail)
    return publish(spark, {"order_lines": lines}, "order-lines")["order_lines"]


def _flag_known(df: DataFrame, keys: DataFrame, col: str, flag: str) -> DataFrame:
    """Add ``flag``: True when ``col`` is found among the distinct ``keys``."""
    k = keys.select(F.col(col).alias("_k")).distinct().withColumn(flag, F.lit(True))
    return (df.join(k, df[col] == k["_k"], "left").drop("_k")
              .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def line_checks(t: SalesTables) -> DataFrame:
    """Every distinct line with the first rule it breaks, or NULL when clean."""
    lines = distinct_lines(t.sales_order_detail)
    lines = _flag_known(lines, t.sales_order_header, "sales_order_id", "_order_known")
    lines = _flag_known(lines, t.product, "product_id", "_product_known")
    d = F.col("unit_price_discount")
    exact_total = (F.col("unit_price").cast("decimal(19,4)")
                   * (F.lit(1) - d).cast("decimal(5,4)")
                   * F.col("order_qty").cast("decimal(10,0)"))
    reason = first_match([
        (~F.col("_order_known"), "unknown_order"),
        (~F.col("_product_known"), "unknown_product"),
        (F.col("order_qty") <= 0, "bad_quantity"),
        ((d < 0) | (d >= 1), "bad_discount"),
        (exact_total.cast("decimal(38,8)") != F.col("line_total").cast("decimal(38,8)"),
         "bad_total"),
    ], None)
    return lines.withColumn("reason", reason).drop("_order_known", "_product_known")


def order_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Lines that break a rule, with the first rule broken. Writes the clean
    lines and the quarantine as two tables and returns the quarantine."""
    checked = _stored(line_checks(_tables(spark, root)), "checked-lines")
    written = publish(spark, {
        "clean_lines": checked.where(F.col("reason").isNull()).drop("reason"),
        "quarantined_lines": checked.where(F.col("reason").isNotNull()).select(
            "sales_order_detail_id", "sales_order_id", "reason")}, "line-quarantine")
    return written["quarantined_lines"]


def clean_lines(t: SalesTables) -> DataFrame:
    return line_checks(t).where(F.col("reason").isNull()).drop("reason")


def order_checks(t: SalesTables) -> DataFrame:
    orders = current_orders(t.sales_order_header)
    orders = _flag_known(orders, t.customer_account, "customer_id", "_customer_known")
    known_territory = F.broadcast(t.territory.select(F.col("territory_id").alias("_t"))
                                  .withColumn("_territory_known", F.lit(True)))
    orders = (orders.join(known_territory, F.col("territory_id") == F.col("_t"), "left")
              .drop("_t"))
    day = F.to_date("order_date")
    reason = first_match([
        (~F.col("_customer_known"), "unknown_customer"),
        (F.col("_territory_known").isNull(), "no_territory"),
        (F.col("total_due") != F.col("sub_total") + F.col("tax_amt") + F.col("freight"),
         "bad_total"),
        ((F.to_date("due_date") < day) | (F.to_date("ship_date") < day), "bad_dates"),
    ], None)
    return orders.withColumn("reason", reason).drop("_customer_known", "_territory_known")


def order_header_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Current orders that break a rule, with the first rule broken. Writes
    the clean orders and the quarantine as two tables and returns the
    quarantine."""
    checked = _stored(order_checks(_tables(spark, root)), "checked-orders")
    written = publish(spark, {
        "clean_orders": checked.where(F.col("reason").isNull()).drop("reason"),
        "quarantined_orders": checked.where(F.col("reason").isNotNull()).select(
            "sales_order_id", "reason")}, "order-quarantine")
    return written["quarantined_orders"]


def clean_orders(t: SalesTables) -> DataFrame:
    return order_checks(t).where(F.col("reason").isNull()).drop("reason")


def write_quarantine(t: SalesTables, target: str) -> dict[str, str]:
    """Write clean and quarantined lines and orders as four tables under ``target``."""
    lines = _stored(line_checks(t), "checked-lines")
    orders = _stored(order_checks(t), "checked-orders")
    out = {
        "clean_lines": lines.where(F.col("reason").isNull()).drop("reason"),
        "quarantined_lines": lines.where(F.col("reason").isNotNull())
                                  .select("sales_order_detail_id", "sales_order_id", "reason"),
        "clean_orders": orders.where(F.col("reason").isNull()).drop("reason"),
        "quarantined_orders": orders.where(F.col("reason").isNotNull())
                                    .select("sales_order_id", "reason"),
    }
    return {name: write_table(df, f"{target}/{name}") for name, df in out.items()}


RELATIONS = [
    ("sales_order_detail", "sales_order_detail_id", "sales_order_id", "sales_order_header", "sales_order_id"),
    ("sales_order_detail", "sales_order_detail_id", "product_id", "product", "product_id"),
    ("sales_order_header", "sales_order_id", "customer_id", "customer_account", "customer_id"),
    ("sales_order_header", "sales_order_id", "territory_id", "territory", "territory_id"),
    ("customer_account", "customer_id", "territory_id", "territory", "territory_id"),
    ("product", "product_id", "product_subcategory_id", "product_subcategory", "product_subcategory_id"),
    ("product_subcategory", "product_subcategory_id", "product_category_id", "product_category", "product_category_id"),
]


def referential_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Child rows, NULL references and orphans for each foreign key."""
    t = _tables(spark, root)
    children = {"sales_order_detail": facts.lines(t, ["product_id"]),
                "sales_order_header": current_orders(t.sales_order_header)}
    parts = []
    for child, child_key, ref, parent, parent_key in RELATIONS:
        rows = children.get(child, t.table(child)).select(child_key, ref)
        flagged = _flag_known(rows, t.table(parent).select(F.col(parent_key).alias(ref)),
                              ref, "_found")
        parts.append(flagged.agg(
            F.count("*").alias("child_rows"),
            F.count(F.when(F.col(ref).isNull(), 1)).alias("null_rows"),
            F.count(F.when(F.col(ref).isNotNull() & ~F.col("_found"), 1)).alias("orphan_rows"))
            .select(F.lit(f"{child}.{ref}->{parent}").alias("relation"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def order_subtotal_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Current orders whose sub_total differs from their lines' total."""
    t = _tables(spark, root)
    sums = (facts.lines(t, ["line_total"]).groupBy("sales_order_id")
            .agg(F.sum("line_total").alias("line_sum")))
    o = facts.orders(t, ["sub_total"])
    j = o.join(sums, "sales_order_id", "left")
    line_sum = F.coalesce(F.col("line_sum"), F.lit(0).cast("decimal(38,6)"))
    rounded = F.round(line_sum, 4)
    return (j.select("sales_order_id", "sub_total", line_sum.cast("decimal(38,6)").alias("line_sum"),
                     (F.col("sub_total") - rounded).cast("decimal(38,4)").alias("difference"))
            .where(F.col("difference") != 0))


def territory_sales_reconciliation(spark: SparkSession, root: str,
                                   current_year: int = CURRENT_YEAR) -> DataFrame:
    """Stored territory sales against sums of sub_total for this and last year."""
    t = _tables(spark, root)
    year = F.year("order_date")
    sums = (facts.orders(t, ["territory_id", "order_date", "sub_total"])
            .where(year.isin(current_year, current_year - 1))
            .groupBy("territory_id")
            .agg(F.sum(F.when(year == current_year, F.col("sub_total"))).alias("_ytd"),
                 F.sum(F.when(year == current_year - 1, F.col("sub_total"))).alias("_ly")))
    zero = F.lit(0).cast("decimal(38,4)")
    ytd = F.coalesce(F.col("_ytd"), zero).cast("decimal(38,4)")
    ly = F.coalesce(F.col("_ly"), zero).cast("decimal(38,4)")
    return (t.territory.join(sums, "territory_id", "left")
            .select("territory_id", "sales_ytd", ytd.alias("computed_ytd"),
                    (F.col("sales_ytd") - ytd).cast("decimal(38,4)").alias("ytd_gap"),
                    "sales_last_year", ly.alias("computed_last_year"),
                    (F.col("sales_last_year") - ly).cast("decimal(38,4)").alias("last_year_gap")))


def _normal_account(c: str) -> F.Column:
    return F.upper(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def account_number_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Current orders whose typed account number is not their customer's,
    ignoring case and outer white space."""
    t = _tables(spark, root)
    o = facts.orders(t, ["customer_id", "account_number"]).withColumnRenamed(
        "account_number", "order_account_number")
    c = t.customer_account.select("customer_id", F.col("account_number")
                                  .alias("customer_account_number"))
    j = o.join(c, "customer_id")
    return (j.where(_normal_account("order_account_number")
                    != _normal_account("customer_account_number"))
            .select("sales_order_id", "customer_id", "order_account_number",
                    "customer_account_number"))


def sell_window_violations(spark: SparkSession, root: str) -> DataFrame:
    """Lines sold before a product's sell start or after its sell end.

    Lines are first summed per (product, order time), so a heavily sold
    product meets the product table once per distinct order time.
    """
    t = _tables(spark, root)
    per = (facts.order_lines(t, ["order_date"], ["product_id", "line_total"])
           .groupBy("product_id", "order_date")
           .agg(F.count("*").alias("lines"), F.sum("line_total").alias("revenue")))
    p = t.product.select("product_id", "sell_start_date", "sell_end_date")
    j = per.join(p, "product_id")
    early = F.col("order_date") < F.col("sell_start_date")
    late = ~early & F.col("sell_end_date").isNotNull() & (F.col("order_date") > F.col("sell_end_date"))
    return (j.where(early | late)
            .groupBy("product_id")
            .agg(F.sum(F.when(early, F.col("lines")).otherwise(0)).cast("long").alias("early_lines"),
                 F.sum(F.when(late, F.col("lines")).otherwise(0)).cast("long").alias("late_lines"),
                 F.sum("revenue").cast("decimal(38,6)").alias("revenue")))


def load_sales_model(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Check all seven files, write them as typed tables under ``target``, and
    count rows and distinct keys of what was written.

    Every file is checked before anything is written; a file that does not
    fit its declared schema stops the load with an error naming it.
    """
    frames = {name: read_table(spark, root, name) for name in TABLES}
    counts = []
    for name, df in frames.items():
        path = write_table(df.select(*SCHEMAS[name].fieldNames()), f"{target}/{name}")
        written = spark.read.parquet(path)
        key = SCHEMAS[name].fieldNames()[0]
        counts.append(written.agg(F.count("*").alias("rows_read"),
                                  F.count_distinct(key).alias("distinct_keys"))
                      .select(F.lit(name).alias("table_name"), "rows_read", "distinct_keys"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def sales_model_load(spark: SparkSession, root: str) -> DataFrame:
    """Typed load of the seven tables into a new folder, with read counts."""
    return load_sales_model(spark, root, fresh_folder(spark, "sales-model"))


ORDER_HEADER_CURRENT_SQL = f"""WITH {CURRENT_ORDERS} SELECT * FROM cur"""

ORDER_LINE_DEDUPE_SQL = f"""WITH {DISTINCT_LINES} SELECT * FROM lines"""

ORDER_LINE_QUARANTINE_SQL = f"""WITH {DISTINCT_LINES},
c AS (
    SELECT l.sales_order_detail_id, l.sales_order_id, CASE
        WHEN NOT EXISTS (SELECT 1 FROM sales_order_header h WHERE h.sales_order_id = l.sales_order_id) THEN 'unknown_order'
        WHEN NOT EXISTS (SELECT 1 FROM product p WHERE p.product_id = l.product_id) THEN 'unknown_product'
        WHEN l.order_qty <= 0 THEN 'bad_quantity'
        WHEN l.unit_price_discount < 0 OR l.unit_price_discount >= 1 THEN 'bad_discount'
        WHEN l.unit_price * (1 - l.unit_price_discount) * l.order_qty <> l.line_total THEN 'bad_total'
    END AS reason
    FROM lines l
)
SELECT * FROM c WHERE reason IS NOT NULL"""

ORDER_HEADER_QUARANTINE_SQL = f"""WITH {CURRENT_ORDERS},
c AS (
    SELECT o.sales_order_id, CASE
        WHEN NOT EXISTS (SELECT 1 FROM customer_account a WHERE a.customer_id = o.customer_id) THEN 'unknown_customer'
        WHEN NOT EXISTS (SELECT 1 FROM territory t WHERE t.territory_id = o.territory_id) THEN 'no_territory'
        WHEN o.total_due <> o.sub_total + o.tax_amt + o.freight THEN 'bad_total'
        WHEN CAST(o.due_date AS DATE) < CAST(o.order_date AS DATE) OR CAST(o.ship_date AS DATE) < CAST(o.order_date AS DATE) THEN 'bad_dates'
    END AS reason
    FROM cur o
)
SELECT * FROM c WHERE reason IS NOT NULL"""


def _relation_sql(child: str, child_key: str, ref: str, parent: str, parent_key: str) -> str:
    src = {"sales_order_detail": "lines", "sales_order_header": "cur"}.get(child, child)
    return f"""SELECT '{child}.{ref}->{parent}' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE c.{ref} IS NULL) AS null_rows,
       count(*) FILTER (WHERE c.{ref} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{parent_key} = c.{ref})) AS orphan_rows
FROM {src} c"""


REFERENTIAL_INTEGRITY_REPORT_SQL = f"WITH {CURRENT_ORDERS}, {DISTINCT_LINES}\n" + \
    "\nUNION ALL\n".join(_relation_sql(*r) for r in RELATIONS)

ORDER_SUBTOTAL_RECONCILIATION_SQL = f"""WITH {CURRENT_ORDERS}, {DISTINCT_LINES},
s AS (SELECT sales_order_id, sum(line_total) AS line_sum FROM lines GROUP BY sales_order_id),
j AS (
    SELECT o.sales_order_id, o.sub_total, CAST(coalesce(s.line_sum, 0) AS DECIMAL(38,6)) AS line_sum
    FROM cur o LEFT JOIN s ON o.sales_order_id = s.sales_order_id
)
SELECT sales_order_id, sub_total, line_sum, CAST(sub_total - round(line_sum, 4) AS DECIMAL(38,4)) AS difference
FROM j WHERE sub_total <> round(line_sum, 4)"""

TERRITORY_SALES_RECONCILIATION_SQL = f"""WITH {CURRENT_ORDERS},
s AS (
    SELECT territory_id, sum(sub_total) FILTER (WHERE year(order_date) = 2024) AS ytd,
           sum(sub_total) FILTER (WHERE year(order_date) = 2023) AS ly
    FROM cur GROUP BY territory_id
)
SELECT t.territory_id, t.sales_ytd, CAST(coalesce(s.ytd, 0) AS DECIMAL(38,4)) AS computed_ytd,
       CAST(t.sales_ytd - coalesce(s.ytd, 0) AS DECIMAL(38,4)) AS ytd_gap,
       t.sales_last_year, CAST(coalesce(s.ly, 0) AS DECIMAL(38,4)) AS computed_last_year,
       CAST(t.sales_last_year - coalesce(s.ly, 0) AS DECIMAL(38,4)) AS last_year_gap
FROM territory t LEFT JOIN s ON t.territory_id = s.territory_id"""

ACCOUNT_NUMBER_MISMATCH_SQL = f"""WITH {CURRENT_ORDERS}
SELECT o.sales_order_id, o.customer_id, o.account_number AS order_account_number,
       c.account_number AS customer_account_number
FROM cur o JOIN customer_account c ON o.customer_id = c.customer_id
WHERE upper(regexp_replace(o.account_number, '^\\s+|\\s+$', '', 'g')) <> upper(regexp_replace(c.account_number, '^\\s+|\\s+$', '', 'g'))"""

SELL_WINDOW_VIOLATIONS_SQL = f"""WITH {CURRENT_ORDERS}, {DISTINCT_LINES},
j AS (
    SELECT l.product_id, l.line_total, o.order_date < p.sell_start_date AS early,
           NOT (o.order_date < p.sell_start_date) AND p.sell_end_date IS NOT NULL AND o.order_date > p.sell_end_date AS late
    FROM lines l JOIN cur o ON l.sales_order_id = o.sales_order_id
    JOIN product p ON l.product_id = p.product_id
)
SELECT product_id, count(*) FILTER (WHERE early) AS early_lines, count(*) FILTER (WHERE late) AS late_lines,
       CAST(sum(line_total) AS DECIMAL(38,6)) AS revenue
FROM j WHERE early OR late GROUP BY product_id"""

SALES_MODEL_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*) AS rows_read, count(DISTINCT {SCHEMAS[n].fieldNames()[0]}) AS distinct_keys FROM {n}"
    for n in TABLES)
