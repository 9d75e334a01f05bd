"""Declared schemas of the seven sales tables and of the products' cost history.

Ids are BIGINT, money DECIMAL(19,4), line totals DECIMAL(38,6) and times
TIMESTAMP_NTZ. ``REQUIRED`` lists, per table, the columns that are never
NULL; the first column of every table is its key.
"""

from __future__ import annotations

from pyspark.sql import types as T

_MONEY = T.DecimalType(19, 4)
_NTZ = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "territory": _schema(
        ("territory_id", T.LongType()), ("name", T.StringType()),
        ("country_region_code", T.StringType()), ("group_name", T.StringType()),
        ("sales_ytd", _MONEY), ("sales_last_year", _MONEY),
        ("cost_ytd", _MONEY), ("cost_last_year", _MONEY),
        ("modified_date", _NTZ)),
    "product_category": _schema(
        ("product_category_id", T.LongType()), ("name", T.StringType()),
        ("modified_date", _NTZ)),
    "product_subcategory": _schema(
        ("product_subcategory_id", T.LongType()),
        ("product_category_id", T.LongType()), ("name", T.StringType()),
        ("modified_date", _NTZ)),
    "product": _schema(
        ("product_id", T.LongType()), ("name", T.StringType()),
        ("product_number", T.StringType()), ("color", T.StringType()),
        ("size", T.StringType()), ("weight", T.DecimalType(8, 2)),
        ("standard_cost", _MONEY), ("list_price", _MONEY),
        ("finished_goods_flag", T.BooleanType()),
        ("product_subcategory_id", T.LongType()),
        ("sell_start_date", _NTZ), ("sell_end_date", _NTZ),
        ("discontinued_date", _NTZ), ("modified_date", _NTZ)),
    "customer_account": _schema(
        ("customer_id", T.LongType()), ("person_id", T.LongType()),
        ("store_id", T.LongType()), ("territory_id", T.LongType()),
        ("account_number", T.StringType()), ("modified_date", _NTZ)),
    "sales_order_header": _schema(
        ("sales_order_id", T.LongType()), ("revision_number", T.IntegerType()),
        ("order_date", _NTZ), ("due_date", _NTZ), ("ship_date", _NTZ),
        ("status", T.IntegerType()), ("online_order_flag", T.BooleanType()),
        ("purchase_order_number", T.StringType()),
        ("account_number", T.StringType()), ("customer_id", T.LongType()),
        ("sales_person_id", T.LongType()), ("territory_id", T.LongType()),
        ("ship_method_id", T.IntegerType()), ("sub_total", _MONEY),
        ("tax_amt", _MONEY), ("freight", _MONEY), ("total_due", _MONEY),
        ("comment", T.StringType()), ("modified_date", _NTZ)),
    "sales_order_detail": _schema(
        ("sales_order_detail_id", T.LongType()), ("sales_order_id", T.LongType()),
        ("carrier_tracking_number", T.StringType()),
        ("order_qty", T.IntegerType()), ("product_id", T.LongType()),
        ("special_offer_id", T.IntegerType()), ("unit_price", _MONEY),
        ("unit_price_discount", _MONEY),
        ("line_total", T.DecimalType(38, 6)), ("modified_date", _NTZ)),
    "product_cost_history": _schema(
        ("product_id", T.LongType()), ("start_date", _NTZ),
        ("standard_cost", _MONEY), ("modified_date", _NTZ)),
}

REQUIRED: dict[str, tuple[str, ...]] = {
    "territory": ("territory_id", "name", "country_region_code", "group_name",
                  "sales_ytd", "sales_last_year", "cost_ytd", "cost_last_year",
                  "modified_date"),
    "product_category": ("product_category_id", "name", "modified_date"),
    "product_subcategory": ("product_subcategory_id", "product_category_id",
                            "name", "modified_date"),
    "product": ("product_id", "name", "product_number", "standard_cost",
                "list_price", "finished_goods_flag", "sell_start_date",
                "modified_date"),
    "customer_account": ("customer_id", "account_number", "modified_date"),
    "sales_order_header": ("sales_order_id", "revision_number", "order_date",
                           "due_date", "online_order_flag", "account_number",
                           "customer_id", "ship_method_id", "status",
                           "sub_total", "tax_amt", "freight", "total_due",
                           "modified_date"),
    "sales_order_detail": ("sales_order_detail_id", "sales_order_id",
                           "order_qty", "product_id", "special_offer_id",
                           "unit_price", "unit_price_discount", "line_total",
                           "modified_date"),
    "product_cost_history": ("product_id", "start_date", "standard_cost",
                             "modified_date"),
}

# The tables of the sales model; a data drop may lack the cost history.
TABLES: tuple[str, ...] = tuple(name for name in SCHEMAS if name != "product_cost_history")
