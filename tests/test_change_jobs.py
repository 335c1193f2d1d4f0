"""Request-driven jobs equal applying the requests one at a time (serial model)."""

import pytest

from shelflife import load_store
from shelflife.plans import alert_changes, catalog_changes

import serial_model as sm

AS_OF = "2026-03-01 00:00:00"
WEEK_END = "2026-03-08 00:00:00"


@pytest.fixture(params=["smoke", "odd"])
def folder(request, smoke_dir, odd_dir):
    return smoke_dir if request.param == "smoke" else odd_dir


def by_id(df, key, cols):
    return {r[key]: tuple(r[c] for c in cols) for r in df.collect()}


def table(df, cols):
    return {r["id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_upsert_and_deactivate_products(spark, folder):
    s = sm.Store(folder)
    s.sweep(sm.dt.datetime.fromisoformat(AS_OF))
    want = {}
    for r in sm.first_copies(s.t["shop_requests"], {"product_upsert", "product_deactivate"}):
        if r["kind"] == "product_upsert":
            want[r["request_id"]] = s.upsert_product(r)
        else:
            want[r["request_id"]] = (s.deactivate_product(r), r["product_id"])
    outcome, products = catalog_changes.catalog_maintenance(load_store(spark, folder), AS_OF)
    assert by_id(outcome, "request_id", ["outcome", "product_id"]) == want
    cols = ["seller_id", "category_id", "name", "description", "base_price", "stock", "listed_at",
            "expires_at", "is_active"]
    got = table(products, cols)
    exp = {k: tuple(v[c] for c in cols) for k, v in s.products.items()}
    assert {k: v for k, v in got.items() if k in exp and v != exp[k]} == {}
    assert set(got) == set(exp)


def test_alert_run(spark, folder):
    s = sm.Store(folder)
    want = {}
    for r in sm.first_copies(s.t["shop_requests"], {"alert_set", "alert_remove"}):
        want[r["request_id"]] = s.alert_set(r) if r["kind"] == "alert_set" else s.alert_remove(r)
    fired = set(s.trigger(sm.dt.datetime.fromisoformat(WEEK_END)))
    result, _ = alert_changes.alert_run(load_store(spark, folder), WEEK_END)
    got = {r["alert_id"]: (r["user_id"], r["product_id"], r["target_discount"], r["triggered"], r["fired_now"])
           for r in result.collect()}
    assert got == {k: (a["user_id"], a["product_id"], a["target_discount"], a["triggered"], k in fired)
                   for k, a in s.alerts.items()}


def test_upsert_alerts(spark, folder):
    s = sm.Store(folder)
    want = {r["request_id"]: s.alert_set(r) for r in sm.first_copies(s.t["shop_requests"], {"alert_set"})}
    outcome, _ = alert_changes.upsert_alerts(load_store(spark, folder))
    assert by_id(outcome, "request_id", ["outcome", "alert_id"]) == want


def test_remove_alerts(spark, folder):
    s = sm.Store(folder)
    want = {r["request_id"]: s.alert_remove(r) for r in sm.first_copies(s.t["shop_requests"], {"alert_remove"})}
    outcome, table_after = alert_changes.remove_alerts(load_store(spark, folder))
    assert by_id(outcome, "request_id", ["outcome", "removed_alert_id"]) == want
    assert set(table(table_after, ["id"])) == set(s.alerts)
