"""Rows for small made-up tables with the declared schemas.

Everything built here is invented for the tests: names, account numbers,
amounts and dates are placeholders.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

T0 = dt.datetime(2024, 1, 1)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.0001"))


def territory(tid, name, code, sales_ytd, sales_ly, cost_ytd, cost_ly, group="North America"):
    return (tid, name, code, group, money(sales_ytd), money(sales_ly), money(cost_ytd),
            money(cost_ly), T0)


def category(cid, name):
    return (cid, name, T0)


def subcategory(sid, cid, name="sub"):
    return (sid, cid, name, T0)


def product(pid, sid, list_price, standard_cost, name=None, start=dt.datetime(2000, 1, 1),
            end=None):
    return (pid, name or f"Product {pid}", f"PN-{pid}", None, None, None, money(standard_cost),
            money(list_price), True, sid, start, end, None, T0)


def customer(cid, territory_id=1, store_id=None, account=None):
    return (cid, None, store_id, territory_id, account or f"AC{cid:012d}", T0)


def order(oid, customer_id, territory_id, order_date, total_due, revision=1, status=5,
          online=True, sales_person=None, account=None, modified=None, sub_total=None,
          tax=0, freight=0, ship_date=None, due_date=None):
    sub = total_due if sub_total is None else sub_total
    return (oid, revision, order_date, due_date or order_date, ship_date, status, online, None,
            account or f"AC{customer_id:012d}", customer_id, sales_person, territory_id, 1,
            money(sub), money(tax), money(freight), money(total_due), None,
            modified or order_date)


def line(lid, oid, product_id, line_total, qty=1, offer=1, unit_price=None, discount=0):
    price = line_total if unit_price is None else unit_price
    return (lid, oid, None, qty, product_id, offer, money(price), money(discount),
            Decimal(str(line_total)).quantize(Decimal("0.000001")), T0)
