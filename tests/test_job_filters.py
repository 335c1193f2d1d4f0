"""A filter set on the session gives the rows that the whole result has for it."""

import pytest

from helpers import spark_rows
from shelflife.plans import jobs

CASES = [
    (jobs.browse_deals, "category", "category_id"),
    (jobs.product_inventory, "seller", "seller_id"),
    (jobs.seller_orders, "seller", "seller_id"),
    (jobs.seller_order_lines, "seller", "seller_id"),
    (jobs.cart_lines, "customer", "customer_id"),
    (jobs.checkout_lines, "customer", "customer_id"),
    (jobs.cart_totals, "customer", "customer_id"),
    (jobs.customer_orders, "customer", "customer_id"),
    (jobs.order_receipts, "customer", "customer_id"),
    (jobs.seller_orders, "status", "status"),
]


@pytest.mark.parametrize("job, name, column", CASES, ids=[f"{c[0].__name__}-{c[1]}" for c in CASES])
def test_filter(spark, smoke_dir, job, name, column):
    whole = job(spark, smoke_dir).drop("position")
    value = whole.filter(f"{column} IS NOT NULL").groupBy(column).count().orderBy("count", column).first()
    if value is None:
        pytest.skip("the snapshot has no such rows")
    expected = spark_rows(whole.filter(whole[column] == value[0]))
    spark.conf.set(f"shelflife.{name}", f" {value[0]} ")
    try:
        got = spark_rows(job(spark, smoke_dir).drop("position"))
    finally:
        spark.conf.unset(f"shelflife.{name}")
    assert got == expected


def test_order_search_by_status_and_text(spark, smoke_dir):
    people = {r.order_id: r for r in jobs.order_summary(spark, smoke_dir).collect()}
    newest = sorted(people.values(), key=lambda r: (r.created_at is not None, r.created_at, r.order_id), reverse=True)
    wanted = newest[0]
    spark.conf.set("shelflife.status", wanted.status)
    spark.conf.set("shelflife.q", wanted.customer_email.upper())
    try:
        got = [r.order_id for r in jobs.admin_order_search(spark, smoke_dir).orderBy("position").collect()]
    finally:
        spark.conf.unset("shelflife.status")
        spark.conf.unset("shelflife.q")
    assert got == [r.order_id for r in newest if r.status == wanted.status
                   and wanted.customer_email.lower() in r.customer_email.lower()][:200]
