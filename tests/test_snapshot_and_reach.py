"""Value tests for snapshots of empty tables, seller reach, and totals of carts with missing products."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from shelflife import load_store
from shelflife.operators.reports import seller_reach_approx
from shelflife.sources.requests import first_copies
from shelflife.sources.snapshot import read_written, write_snapshot
from shelflife.sources.tables import SCHEMAS


def rows_of(spark, name, rows):
    """Rows given as dictionaries of a store table; other columns are NULL."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f) for f in schema.names) for r in rows], schema)


def test_empty_tables_can_be_written_and_read(spark):
    folder = f"{spark.conf.get('spark.checkpoint.dir')}/snapshot-{uuid.uuid4().hex}"
    at = dt.datetime(2026, 3, 1)
    tables = {"shop_orders": rows_of(spark, "shop_orders", []), "accounts": rows_of(spark, "accounts", []),
              "order_tracking": rows_of(spark, "order_tracking", [{"id": 1, "changed_at": at}, {"id": 2}])}
    counts = dict(write_snapshot(spark, tables, folder).collect())
    assert counts == {"shop_orders": 0, "accounts": 0, "order_tracking": 2}
    assert {r.id: r.changed_at for r in read_written(spark, folder, "order_tracking").collect()} == {1: at, 2: None}


def test_seller_reach_is_close_for_small_sellers(spark, smoke_dir):
    t = load_store(spark, smoke_dir)
    pairs = spark.range(300 * 950).select((F.col("id") % 300 + 1).alias("seller"), F.col("id").alias("order_id"))
    t.products = spark.range(1, 301).select("id", F.col("id").alias("seller_id"))
    t.order_lines = pairs.select("order_id", F.col("seller").alias("product_id"))
    t.shop_orders = pairs.select(F.col("order_id").alias("id"), (F.col("order_id") + 7).alias("customer_id"))
    got = seller_reach_approx(t).collect()
    assert len(got) == 300
    assert all(abs(r.approx_orders - 950) <= 10 and abs(r.approx_customers - 950) <= 10 for r in got)


def test_first_copy_is_chosen_before_its_kind(spark):
    at = dt.datetime(2026, 3, 2)
    log = rows_of(spark, "shop_requests", [
        {"request_id": 1, "kind": "lock", "ts": at, "received_at": at, "product_id": 7},
        {"request_id": 1, "kind": "cancel", "ts": at, "received_at": at + dt.timedelta(seconds=1), "order_id": 3},
        {"request_id": 2, "kind": " Cancel", "ts": at, "received_at": at, "order_id": 4}])
    assert [(r.request_id, r.order_id) for r in first_copies(log, ["cancel"]).collect()] == [(2, 4)]
    assert [(r.request_id, r.product_id) for r in first_copies(log, ["lock"]).collect()] == [(1, 7)]
