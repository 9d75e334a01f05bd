"""Current orders and distinct order lines.

The order header table is a change feed: an order may have several revisions
and exact copies of a row may be delivered more than once. The order line
table may also carry exact copies. Every analysis first reduces both to one
row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDER_KEY = "sales_order_id"
LINE_KEY = "sales_order_detail_id"


def current_orders(header: DataFrame) -> DataFrame:
    """One row per order: its row with the highest revision_number.

    Rows with the same order id and revision are copies, so any one of them
    is the current row. Spark plans the ``row_number() = 1`` filter as a
    group limit that runs before and after the shuffle on the order id, so
    repeated revisions are cut down map-side.
    """
    w = Window.partitionBy(ORDER_KEY).orderBy(F.col("revision_number").desc())
    return (header.withColumn("_revision_rank", F.row_number().over(w))
                  .where(F.col("_revision_rank") == 1)
                  .drop("_revision_rank"))


def distinct_lines(detail: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per sales_order_detail_id.

    Copies of a line are identical in every column, so removing duplicate
    rows over the line id and the wanted columns keeps each line once. Lines
    are dealt out by their order first: nearly all of them differ, so looking
    for copies before the shuffle would hold a task's whole input in memory
    and remove almost nothing. The same shuffle then serves joins to orders.
    """
    cols = list(dict.fromkeys([LINE_KEY, *(columns or detail.columns)]))
    return detail.select(*cols).repartition(ORDER_KEY if ORDER_KEY in cols else LINE_KEY).distinct()
