"""Sales jobs on one small made-up set of tables, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import builders as b
import pytest
from ledgerlens.plans import cross_sell, customers, products, quality, trends, views

JAN, FEB = dt.date(2023, 1, 1), dt.date(2023, 2, 1)
FEB_24, MAR_24 = dt.date(2024, 2, 1), dt.date(2024, 3, 1)


def day(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Six orders: one revised, one of an unknown customer, two without lines."""
    from ledgerlens.sources.schemas import SCHEMAS

    folder = str(tmp_path_factory.mktemp("worked") / "tables")
    l2 = b.line(2, 1, 2, 40, qty=2, unit_price=20)
    tables = {
        "territory": [b.territory(1, "North", "US", 400, 200, 100, 50),
                      b.territory(2, "South", "US", 90, 100, 80, 70)],
        "customer_account": [b.customer(1, 1), b.customer(2, 1, store_id=20), b.customer(3, 2)],
        "product_category": [b.category(1, "Bikes"), b.category(2, "Clothing")],
        "product_subcategory": [b.subcategory(1, 1), b.subcategory(2, 2)],
        "product": [b.product(1, 1, 300, 60, start=day("2023-01-15"), end=day("2023-02-01")),
                    b.product(2, 2, 20, 10), b.product(3, None, 5, 1)],
        "sales_order_header": [
            b.order(1, 1, 1, day("2023-01-10"), 110, sub_total=100, tax=10, sales_person=8,
                    ship_date=day("2023-01-13"), due_date=day("2023-01-12")),
            b.order(2, 1, 1, day("2023-02-09"), "50.01", account="AC9",
                    ship_date=day("2023-02-10"), due_date=day("2023-02-20")),
            b.order(3, 2, 1, day("2023-01-20"), 300, status=1, online=False, sales_person=7,
                    account=" ac000000000002 "),
            b.order(4, 3, 2, day("2024-02-01"), 60, sub_total=40, freight=10, status=6),
            b.order(5, 2, 1, day("2024-03-05"), 999, revision=1, sales_person=7),
            b.order(5, 2, 1, day("2024-03-05"), 150, revision=2, sales_person=7),
            b.order(6, 9, None, day("2023-02-15"), 5, sub_total=0, tax=5)],
        "sales_order_detail": [
            b.line(1, 1, 1, 60), l2, l2, b.line(3, 2, 1, 50), b.line(4, 3, 1, 200, qty=2, unit_price=100),
            b.line(5, 3, 2, 100, qty=5, unit_price=20),
            b.line(6, 5, 2, 150, unit_price=200, discount="0.25"),
            b.line(7, 99, 1, 10), b.line(8, 5, 77, 5), b.line(9, 2, 2, 30, qty=0)]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def plain(row) -> tuple:
    return tuple(round(float(x), 6) if isinstance(x, (float, Decimal)) else x for x in row)


# rows of each job, in its column order
EXPECTED = {
    views.territory_order_revenue: [("North US", 4, 610.01), ("South US", 1, 60.0)],
    views.product_known_growth: [(2, 2024, 150.0, -20 / 170)],
    views.customer_types: [(1, None, "Individual Consumer"), (2, 20, "Business Account"),
                           (3, None, "Individual Consumer")],
    views.orders_without_lines: [(4, day("2024-02-01"), 60.0), (6, day("2023-02-15"), 5.0)],
    views.orders_per_year: [(2023, 4, 465.01), (2024, 2, 210.0)],
    views.order_line_sums: [(1, 100.0, 2), (2, 80.0, 2), (3, 300.0, 2), (5, 155.0, 2), (99, 10.0, 1)],
    views.territory_average_order_value: [(1, 4, 152.5025), (2, 1, 60.0)],
    views.customer_order_span: [
        (1, day("2023-01-10"), day("2023-02-09"), 2), (2, day("2023-01-20"), day("2024-03-05"), 2),
        (3, day("2024-02-01"), day("2024-02-01"), 1), (9, day("2023-02-15"), day("2023-02-15"), 1)],
    views.product_line_counts: [(1, 4), (2, 4), (77, 1)],
    views.customer_territory_pairs: [(1, 1), (2, 1), (3, 2), (9, None)],
    views.territory_labels_table: [(1, "North US"), (2, "South US")],
    views.order_total_check: [(1, 110.0, 0.0), (2, 50.01, 0.0), (3, 300.0, 0.0), (4, 50.0, 10.0),
                              (5, 150.0, 0.0), (6, 5.0, 0.0)],
    views.order_tax_rates: [(1, 0.1), (2, 0.0), (3, 0.0), (4, 0.0), (5, 0.0), (6, None)],
    # 160.01 / 2 lies halfway between two cents
    views.customer_average_order_cents: [(1, 80.01), (2, 225.0), (3, 60.0), (9, 5.0)],
    views.order_tax_rate_values: [(1, "10.00%", 10.0), (6, None, None),
                                  *[(i, "0.00%", 0.0) for i in (2, 3, 4, 5)]],
    views.order_years: [(1, 2023), (2, 2023), (3, 2023), (4, 2024), (5, 2024), (6, 2023)],
    trends.territory_annual_growth: [
        (1, 2023, 460.01, 3, 2, None), (1, 2024, 150.0, 1, 1, (150 - 460.01) / 460.01),
        (2, 2024, 60.0, 1, 1, None)],
    # a month after a gap has no growth
    trends.monthly_revenue_trend: [
        (JAN, 410.0, 2, 205.0, None), (FEB, 55.01, 2, 27.505, (55.01 - 410) / 410),
        (FEB_24, 60.0, 1, 60.0, None), (MAR_24, 150.0, 1, 150.0, 1.5)],
    trends.category_revenue_by_territory: [
        (1, 1, 2023, 310.0, 4, 3), (1, 2, 2023, 170.0, 7, 3), (1, 2, 2024, 150.0, 1, 1)],
    trends.territory_year_distinct_counts: [
        ("North US", 2023, 2, 3, 2), ("North US", 2024, 1, 1, 2), ("South US", 2024, 1, 1, 0)],
    trends.territory_revenue_share: [(1, 610.01, 610.01 / 670.01), (2, 60.0, 60 / 670.01)],
    trends.discount_cost_by_offer: [(1, 2023, 6, 450.0, 480.0, -30.0, -30 / 450),
                                    (1, 2024, 2, 205.0, 155.0, 50.0, 50 / 205)],
    trends.shipping_lead_time: [(1, 1, 2, 2.0, 3, 1, 2), (2, 1, 0, None, None, 0, 1),
                                (None, 1, 0, None, None, 0, 1)],
    trends.sales_person_performance: [(7, 2023, 1, 1, 1, 300.0, 1), (8, 2023, 1, 1, 1, 110.0, 2),
                                      (7, 2024, 1, 1, 1, 150.0, 1)],
    trends.basket_size_distribution: [(True, 2, 3, 0.6), (True, 0, 2, 0.4), (False, 2, 1, 1.0)],
    trends.order_status_funnel: [
        (1, JAN, 2, 1, 0, 1, 0, 110.0, 0.5), (1, FEB, 1, 0, 0, 1, 0, 50.01, 1.0),
        (1, MAR_24, 1, 0, 0, 1, 0, 150.0, 1.0), (2, FEB_24, 1, 0, 0, 0, 1, None, 0.0),
        (None, FEB, 1, 0, 0, 1, 0, 5.0, 1.0)],
    trends.freight_cost_share: [
        (1, 1, JAN, 2, 0.0, 400.0, 0.0), (1, 1, FEB, 1, 0.0, 50.01, 0.0),
        (1, 1, MAR_24, 1, 0.0, 150.0, 0.0), (1, 2, FEB_24, 1, 10.0, 40.0, 0.25),
        (1, None, FEB, 1, 0.0, 0.0, None)],
    # one pair reaches two baskets: in 3 of 4, in all 3 with product 1
    trends.product_pair_affinity: [(1, 2, 3, 0.75, 1.0, 0.75, 1.0)],
    quality.order_line_quarantine: [(7, 99, "unknown_order"), (8, 5, "unknown_product"),
                                    (9, 2, "bad_quantity")],
    quality.order_header_quarantine: [(4, "bad_total"), (6, "unknown_customer")],
    quality.referential_integrity_report: [
        ("sales_order_detail.sales_order_id->sales_order_header", 9, 0, 1),
        ("sales_order_detail.product_id->product", 9, 0, 1),
        ("sales_order_header.customer_id->customer_account", 6, 0, 1),
        ("sales_order_header.territory_id->territory", 6, 1, 0),
        ("customer_account.territory_id->territory", 3, 0, 0),
        ("product.product_subcategory_id->product_subcategory", 3, 1, 0),
        ("product_subcategory.product_category_id->product_category", 2, 0, 0)],
    quality.order_subtotal_reconciliation: [(2, 50.01, 80.0, -29.99), (4, 40.0, 0.0, 40.0),
                                            (5, 150.0, 155.0, -5.0)],
    quality.territory_sales_reconciliation: [(1, 400.0, 150.0, 250.0, 200.0, 450.01, -250.01),
                                             (2, 90.0, 40.0, 50.0, 100.0, 0.0, 100.0)],
    quality.account_number_mismatch: [(2, 1, "AC9", "AC000000000001")],
    quality.sell_window_violations: [(1, 1, 1, 110.0)],
    customers.customer_cohort_retention: [(JAN, 0, 2, 1.0), (JAN, 1, 1, 0.5), (JAN, 14, 1, 0.5),
                                          (FEB_24, 0, 1, 1.0)],
    customers.repeat_purchase_intervals: [(1, 2, 2, 220.0, 220.0)],
    customers.top_customers_per_territory: [(1, 1, 2, 450.0, 2), (1, 2, 1, 160.01, 2), (2, 1, 3, 60.0, 1)],
    customers.customer_type_revenue_mix: [
        (1, 2023, "Individual Consumer", 2, 1, 160.01, 160.01 / 460.01),
        (1, 2023, "Business Account", 1, 1, 300.0, 300 / 460.01),
        (1, 2024, "Business Account", 1, 1, 150.0, 1.0), (2, 2024, "Individual Consumer", 1, 1, 60.0, 1.0)],
    customers.customer_abc_classes: [(2, 450.0, 450 / 670.01, "A"), (1, 160.01, 610.01 / 670.01, "B"),
                                     (3, 60.0, 1.0, "C")],
    customers.at_risk_revenue_by_territory: [("North US", 1, 160.01, 610.01)],
    cross_sell.customer_category_never_bought: [(1, 2, 1), (2, 2, 1)],
    cross_sell.cross_sell_recommendations: [(3, 1, 1, 240.0)],
    cross_sell.category_affinity: [(1, 2, 2, 1.0, 1.0), (2, 1, 2, 1.0, 1.0)],
    products.product_abc_classes: [(2, 320.0, 320 / 630, "A"), (1, 310.0, 1.0, "C")],
    products.top_products_per_category: [(1, 1, 1, "Product 1", 310.0), (2, 1, 2, "Product 2", 320.0)],
    products.category_growth_matrix: [(2, 150.0, -20 / 170, products.STAR)],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_worked_rows(spark, root, job):
    assert sorted(map(plain, job(spark, root).collect()), key=repr) == \
        sorted(map(plain, EXPECTED[job]), key=repr)


def test_selected_columns(spark, root):
    profit = views.territory_with_profit(spark, root).collect()
    assert {r["territory_id"]: r["profit_ytd"] for r in profit} == {1: 300, 2: 10}
    large = views.large_online_orders(spark, root, threshold=Decimal(60)).collect()
    assert [r["sales_order_id"] for r in large] == [4]
    owners = views.order_customers(spark, root).collect()
    assert {r["sales_order_id"]: r["customer_id"] for r in owners} == {1: 1, 2: 1, 3: 2, 4: 3, 5: 2}
    texts = {r["sales_order_id"]: r for r in trends.order_amount_text(spark, root).collect()}
    assert (texts[1]["total_due_text"], texts[4]["freight_text"]) == ("$110.00", "$10.00")


def test_only_past_orders_count(spark, tmp_tables):
    folder, write = tmp_tables
    write("sales_order_header", [b.order(1, 1, 1, day("2020-01-01"), 1), b.order(2, 1, 1, day("2999-01-01"), 1)])
    assert views.orders_before_today(spark, folder).first()["orders"] == 1
