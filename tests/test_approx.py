"""Approximate jobs stay inside their stated error bounds, and the audit
sample obeys its laws."""


from conftest import data_dir
from ledgerlens.jobs import JOBS
from ledgerlens.operators.current import current_orders
from ledgerlens.plans import approx
from ledgerlens.sources.tables import read_table
from oracle import duck_connection

ROOT = "sf0.01"


def test_distinct_customers_within_bounds(spark):
    root = data_dir(ROOT)
    got = {(r[0], r[1]): r[2] for r in JOBS["approx_distinct_customers_by_territory_month"](spark, root).collect()}
    exact = {(r[0], r[1]): r[2] for r in duck_connection(root).execute(
        approx.DISTINCT_CUSTOMERS_BY_TERRITORY_MONTH_EXACT).fetchall()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (1 if n < 20 else 0.05 * n), (k, got[k], n)


def test_line_quantiles_rank_error(spark):
    root = data_dir(ROOT)
    got = JOBS["approx_line_total_quantiles"](spark, root).orderBy("p").collect()
    con = duck_connection(root)
    n = con.execute("SELECT count(*) FROM (SELECT DISTINCT * FROM sales_order_detail)").fetchone()[0]
    values = [r.value for r in got]
    assert values == sorted(values)
    for r in got:
        lo, hi = con.execute(
            "SELECT count(*) FILTER (WHERE line_total < ?), count(*) FILTER (WHERE line_total <= ?) "
            "FROM (SELECT DISTINCT * FROM sales_order_detail)", [r.value, r.value]).fetchone()
        target = r.p * n
        assert hi > lo and (lo + 1 - 0.001 * n <= target <= hi + 0.001 * n)


def test_frequent_products(spark):
    root = data_dir(ROOT)
    got = {r.product_id: r.lines_estimate for r in JOBS["approx_frequent_products"](spark, root).collect()}
    rows = duck_connection(root).execute(approx.PRODUCT_LINE_COUNTS_EXACT).fetchall()
    n = rows[0][2]
    for pid, lines, _ in rows:
        if lines >= 0.01 * n:
            assert pid in got and abs(got[pid] - lines) <= 0.001 * n
        if lines < 0.009 * n:
            assert pid not in got


def test_approx_tertiles_near_exact(spark):
    root = data_dir(ROOT)
    got = {r.customer_id: (r.revenue, r.tertile)
           for r in JOBS["approx_customer_revenue_tertiles"](spark, root).collect()}
    exact = dict(duck_connection(root).execute(
        "WITH cur AS (SELECT * FROM sales_order_header QUALIFY row_number() OVER "
        "(PARTITION BY sales_order_id ORDER BY revision_number DESC) = 1), "
        "rev AS (SELECT o.customer_id, sum(o.total_due) r FROM cur o JOIN customer_account c "
        "USING (customer_id) GROUP BY 1) "
        "SELECT customer_id, row_number() OVER (ORDER BY r, customer_id) FROM rev").fetchall())
    n = len(exact)
    q, e = divmod(n, 3)
    edges = [q + (1 if e > 0 else 0), 2 * q + min(e, 2)]
    by_rev = sorted(got.values())
    assert [t for _, t in by_rev] == sorted(t for _, t in by_rev)
    for cid, pos in exact.items():
        want = 1 if pos <= edges[0] else 2 if pos <= edges[1] else 3
        if got[cid][1] != want:
            assert min(abs(pos - edges[0]), abs(pos - edges[1])) <= 0.01 * n


def test_stratified_sample_laws(spark):
    root = data_dir(ROOT)
    sample = JOBS["stratified_order_sample"](spark, root)
    cur = current_orders(read_table(spark, root, "sales_order_header"))
    assert sample.count() == sample.select("sales_order_id").distinct().count()
    assert sample.join(cur.select("sales_order_id", "territory_id", "order_date", "total_due"),
                       ["sales_order_id", "order_date", "total_due"], "left_anti").count() == 0
    sizes = {r[0]: r[1] for r in cur.groupBy("territory_id").count().collect()}
    drawn = {r[0]: r[1] for r in sample.groupBy("territory_id").count().collect()}
    assert drawn == {k: min(100, v) for k, v in sizes.items()}
