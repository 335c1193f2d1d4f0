"""Boundary cases of the pricing, text and report rules, on small invented rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shelflife.functions import pricing
from shelflife.functions.text import contains_pattern, leading_int, order_code
from shelflife.operators import catalog, orders, reports
from shelflife.sources.tables import SCHEMAS, STORE_TABLES, Store

T = dt.datetime(2024, 1, 31, 0, 0, 0)
H = dt.timedelta(hours=1)


def store(spark, **rows):
    """A store whose tables hold the given invented rows (others empty)."""
    frames = {name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name]) for name in STORE_TABLES + ["shop_requests"]}
    return Store(spark, frames)


def product(pid, listed, expires, stock=5, active=True, price="100.00", seller=2, category=1, name="Item"):
    return (pid, seller, category, name, None, Decimal(price), stock, listed, expires, active)


BASE = {
    "accounts": [(2, "Seller", "s@example.test", "seller", None, None, True, None)],
    "categories": [(1, "Crème Pâtisserie", None, None)],
}


def test_discount_rounds_half_up_before_it_is_applied(spark):
    # 22h of a 48h life: 90 * 22 / 48 = 41.25 -> 41; 20h of 48h: 37.5 -> 38 (a tie rounds up).
    t = store(spark, products=[product(1, T - 22 * H, T + 26 * H, price="350.00"),
                               product(2, T - 20 * H, T + 28 * H, price="150.00")], **BASE)
    got = {r["id"]: (r["discount_percent"], r["current_price"]) for r in catalog.active_products(t, T).collect()}
    assert got == {1: (41, Decimal("206.50")), 2: (38, Decimal("93.00"))}


def test_zero_and_negative_life(spark):
    t = store(spark, products=[product(1, T + H, T + H), product(2, T + 2 * H, T + H), product(3, None, T + H)],
              **BASE)
    listed = {r["id"]: r["discount_percent"] for r in catalog.active_products(t, T).collect()}
    assert listed == {1: None, 2: 90, 3: None}
    shown = {r["id"]: r["helper_discount"] for r in catalog.catalog_urgency(t, T).collect()}
    assert shown == {1: 90, 2: 90, 3: 90}


def test_expiring_exactly_now_is_neither_live_nor_swept(spark):
    t = store(spark, products=[product(1, T - H, T)], **BASE)
    assert catalog.active_products(t, T).count() == 0
    assert [r["status"] for r in catalog.product_inventory(t, T).collect()] == ["Active"]
    assert [r["countdown"] for r in catalog.catalog_urgency(t, T).collect()] == ["Expired"]
    products, counts = catalog.deactivate_expired(t, T)
    assert [r["is_active"] for r in products.collect()] == [True]
    assert [(r["seller_id"], r["deactivated_count"]) for r in counts.collect()] == [(2, 0)]


def test_expiring_soon_bound_is_inclusive(spark):
    t = store(spark, products=[product(1, T - H, T + 6 * H), product(2, T - H, T + 6 * H + dt.timedelta(seconds=1))],
              **BASE)
    assert [r["id"] for r in catalog.expiring_soon(t, T).collect()] == [1]


def test_countdown_text(spark):
    df = spark.createDataFrame([(s,) for s in [0, -5, 59, 60, 3599, 3600, 86399, 86400, 200000]], "s long")
    got = [r[0] for r in df.select(pricing.countdown(F.col("s"))).collect()]
    assert got == ["Expired", "Expired", "59s left", "1m left", "59m left", "1h 0m left", "23h 59m left",
                   "1d left", "2d left"]


def test_order_codes_pad_but_never_cut(spark):
    df = spark.createDataFrame([(7,), (1234,)], "id long")
    assert [r[0] for r in df.select(order_code(F.col("id"))).collect()] == ["ORD-007", "ORD-1234"]


def test_search_ignores_case_and_accents_with_wildcards(spark):
    df = spark.createDataFrame([("Crème brûlée",), ("cream",), ("Crepe",)], "name string")
    hits = lambda q: sorted(r[0] for r in df.filter(contains_pattern(F.col("name"), q)).collect())
    assert hits("CREME") == ["Crème brûlée"]
    assert hits("cr_me") == ["Crème brûlée"]
    assert hits("c%e") == ["Crepe", "Crème brûlée", "cream"]


def test_leading_integer_of_a_search_text():
    assert (leading_int("12abc"), leading_int("  -3x"), leading_int("abc"), leading_int("")) == (12, -3, 0, 0)


def test_platform_report_on_empty_tables_is_one_row_of_zeros(spark):
    rows = reports.platform_report(store(spark), T).collect()
    assert [tuple(r) for r in rows] == [(Decimal("0.00"), 0, 0, 0, 0, 0)]


def test_list_price_is_cut_then_rounded_and_null_at_full_discount(spark):
    t = store(spark, order_lines=[(1, 1, 9, "a", 1, Decimal("10.00"), Decimal("33.33")),
                                  (2, 1, 9, "b", 1, Decimal("10.00"), Decimal("100.00")),
                                  (3, 1, 9, "c", 2, Decimal("10.00"), None),
                                  (4, 1, 9, "d", 1, Decimal("10.00"), Decimal("-5.00"))])
    got = {r["line_id"]: r["list_price"] for r in orders.receipt_lines(t).collect()}
    # 10 / 0.6667 = 14.999250..., cut to 14.999250, rounded to 15.00.
    assert got == {1: Decimal("15.00"), 2: None, 3: Decimal("10.00"), 4: Decimal("10.00")}
