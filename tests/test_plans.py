"""Plan checks: the read queries stay JVM-side and never pair whole tables.

No Python UDF, no cartesian or nested-loop join, and (for queries over large
tables) no exchange into a single partition, i.e. no window without
``partitionBy`` over a large input.
"""

import contextlib
import io

import pytest

from shelflife import load_store
from shelflife.operators import alerts, cart, catalog, orders, reports

AS_OF = "2026-03-01 00:00:00"

QUERIES = {
    "active_products": lambda t: catalog.active_products(t, AS_OF),
    "catalog_urgency": lambda t: catalog.catalog_urgency(t, AS_OF),
    "tier_prices": lambda t: catalog.tier_prices(t, AS_OF),
    "price_timeline": lambda t: catalog.price_timeline(t, AS_OF, "2026-03-08 00:00:00"),
    "order_summary": lambda t: orders.order_summary(t),
    "order_receipts": lambda t: orders.order_receipts(t),
    "receipt_lines": lambda t: orders.receipt_lines(t),
    "receipt_savings": lambda t: orders.receipt_savings(t),
    "seller_order_lines": lambda t: orders.seller_order_lines(t),
    "order_timeline": lambda t: orders.order_timeline(t),
    "tracking_latest_status": lambda t: orders.tracking_latest_status(t),
    "seller_sales_kpis": lambda t: reports.seller_sales_kpis(t),
    "seller_stock_kpis": lambda t: reports.seller_stock_kpis(t, AS_OF),
    "daily_revenue": lambda t: reports.daily_revenue(t, AS_OF, 30),
    "seller_reach_approx": lambda t: reports.seller_reach_approx(t),
    "cart_totals": lambda t: cart.cart_totals(t, AS_OF),
    "checkout_lines": lambda t: cart.checkout_lines(t, AS_OF),
    "alert_fire_schedule": lambda t: alerts.alert_fire_schedule(t),
}
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "ArrowEvalPython", "BatchEvalPython",
             "SinglePartition"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_has_no_slow_path(spark, smoke_dir, name):
    text = plan_text(QUERIES[name](load_store(spark, smoke_dir)))
    assert [word for word in FORBIDDEN if word in text] == []


def test_live_listing_filters_reach_the_scan(spark, smoke_dir):
    text = plan_text(catalog.active_products(load_store(spark, smoke_dir), AS_OF))
    assert "GreaterThan(expires_at,2026-03-01T00:00)" in text and "GreaterThan(stock,0)" in text
