"""SQL building blocks for DuckDB statements that restate the jobs.

The statements are an independent check of the DataFrame jobs: tests run
them over the same parquet files, registered as views under their table
names, and compare results.
"""

CURRENT_ORDERS = """cur AS (
    SELECT * FROM sales_order_header
    QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY revision_number DESC) = 1
)"""

DISTINCT_LINES = """lines AS (SELECT DISTINCT * FROM sales_order_detail)"""

PRODUCT_HIERARCHY = """ph AS (
    SELECT p.product_id, p.name AS product_name, p.list_price, p.standard_cost,
           c.product_category_id, c.name AS category_name
    FROM product p
    JOIN product_subcategory s ON p.product_subcategory_id = s.product_subcategory_id
    JOIN product_category c ON s.product_category_id = c.product_category_id
)"""


def money(expr: str) -> str:
    """Money text of a decimal expression: round half away from zero, then format."""
    r = f"round(CAST({expr} AS DECIMAL(38,10)), 2)"
    return (f"CASE WHEN {expr} IS NULL THEN NULL WHEN {r} < 0 "
            f"THEN '-$' || format('{{:,.2f}}', -{r}) ELSE '$' || format('{{:,.2f}}', {r}) END")


def percent(expr: str) -> str:
    """Percent text of a double ratio."""
    r = f"round(CAST(({expr}) * 100.0 AS DECIMAL(38,10)), 2)"
    return f"CASE WHEN {expr} IS NULL THEN NULL ELSE format('{{:,.2f}}', {r}) || '%' END"


def ratio(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) <> 0 THEN CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) END"


def div_half_up(num: str, num_scale: int, den: str, scale: int) -> str:
    """Exact decimal num / integer den rounded half away from zero to ``scale``.

    DuckDB divides decimals in double, so this works on scaled integers.
    """
    shift = 10 ** (scale - num_scale) if scale >= num_scale else None
    assert shift is not None
    n = f"CAST(round(({num}) * {10 ** num_scale}) AS HUGEINT) * {shift}"
    d = f"CAST({den} AS HUGEINT)"
    q = f"sign({n}) * ((abs({n}) * 2 + {d}) // (2 * {d}))"
    unit = f"CAST('{1 / 10 ** scale:.{scale}f}' AS DECIMAL({scale + 1},{scale}))"
    return (f"CASE WHEN ({den}) <> 0 THEN CAST(CAST({q} AS DECIMAL(38,0)) * {unit} "
            f"AS DECIMAL(38,{scale})) END")
