"""Prepared inputs shared by the jobs.

Sizes decide the join strategies used here. territory, product_category and
product_subcategory have a fixed size (tens of rows), so they are broadcast.
product and customer_account grow with the data, so their joins are left to
Spark: it broadcasts them only when its size estimate is under the broadcast
threshold, and otherwise shuffles, with adaptive execution splitting skewed
keys. Where a job aggregates facts per product or per customer anyway, it
aggregates before joining those tables, so a hot product or customer reaches
the join as a single row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import territory_label
from ledgerlens.operators.current import ORDER_KEY, current_orders, distinct_lines
from ledgerlens.sources.tables import SalesTables


def orders(t: SalesTables, columns: Sequence[str] | None = None) -> DataFrame:
    """Current orders, optionally narrowed to ``columns`` (the key is kept)."""
    cur = current_orders(t.sales_order_header)
    if columns is None:
        return cur
    return cur.select(*dict.fromkeys([ORDER_KEY, *columns]))


def lines(t: SalesTables, columns: Sequence[str]) -> DataFrame:
    """Distinct order lines with the given columns (line and order ids kept)."""
    return distinct_lines(t.sales_order_detail, [ORDER_KEY, *columns])


def order_products(t: SalesTables) -> DataFrame:
    """Distinct (order, product); how many lines or copies of lines name them does not matter."""
    return t.sales_order_detail.select(ORDER_KEY, "product_id").repartition(ORDER_KEY).distinct()


def order_lines(t: SalesTables, order_columns: Sequence[str],
                line_columns: Sequence[str]) -> DataFrame:
    """Distinct lines joined to their current order; orphan lines drop."""
    return lines(t, line_columns).join(orders(t, order_columns), ORDER_KEY, "inner")


def territory_labels(t: SalesTables) -> DataFrame:
    return F.broadcast(t.territory.select(
        "territory_id", territory_label().alias("territory")))


def categories_of_subcategories(t: SalesTables) -> DataFrame:
    """Subcategory to category id and name; both tables have a fixed size."""
    cat = t.product_category.select("product_category_id",
                                    F.col("name").alias("category_name"))
    sub = t.product_subcategory.select("product_subcategory_id", "product_category_id")
    return F.broadcast(sub.join(F.broadcast(cat), "product_category_id"))


def product_hierarchy(t: SalesTables, columns: Sequence[str] = ()) -> DataFrame:
    """Products that have a subcategory and category, with the category id and name."""
    prod = t.product.select("product_id", "product_subcategory_id", *columns)
    return (prod.join(categories_of_subcategories(t), "product_subcategory_id")
                .drop("product_subcategory_id"))


def known_customers(t: SalesTables, columns: Sequence[str] = ()) -> DataFrame:
    return t.customer_account.select("customer_id", *columns)
