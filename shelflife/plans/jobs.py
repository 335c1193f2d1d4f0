"""Runnable jobs: each takes a SparkSession and a snapshot folder.

Read-only jobs return their result as a lazy DataFrame. Change jobs compute
outcomes and changed tables, write both into a fresh folder under the
session's output location, and return the outcomes read back from there, so
the returned rows are exactly what was stored.

Parameters default to the settings below and can be overridden per session
with ``spark.conf.set("shelflife.<name>", value)``. The filters ``category``,
``customer``, ``seller`` (ids) and ``status`` are off unless set. They narrow the
read-only jobs that can show one category, customer, seller or status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.operators import access, alerts, analysis, cart, catalog, integrity, orders, reports
from shelflife.plans import accounts, alert_changes, cart_changes, catalog_changes, checkout, lifecycle
from shelflife.plans import checkout_run as cart_week
from shelflife.session import output_dir
from shelflife.sources import requests as request_log
from shelflife.sources.snapshot import read_written, write_snapshot, write_table
from shelflife.sources.tables import ALL_TABLES, STORE_TABLES, Store, load_store

DEFAULTS = {
    # The snapshot's clock: the dump time of the store tables.
    "as_of": "2026-03-01 00:00:00",
    # End of the request week, when batch jobs fire alerts after applying it.
    "week_end": "2026-03-08 00:00:00",
    "within_s": "21600",
    "k": "10",
    "days": "30",
    "user": "3",
    "sort": "discount",
    "q": "",
    "step_s": "3600",
}


def setting(spark: SparkSession, name: str) -> str:
    return spark.conf.get(f"shelflife.{name}", DEFAULTS[name])


def chosen(spark: SparkSession, name: str) -> str | None:
    """The value that a filter is set to; None if it is unset or blank."""
    return (spark.conf.get(f"shelflife.{name}", None) or "").strip() or None


def chosen_id(spark: SparkSession, name: str) -> int | None:
    value = chosen(spark, name)
    return None if value is None else int(value)


def _store(spark: SparkSession, path: str) -> Store:
    return load_store(spark, path)


def _write_outcome(spark: SparkSession, outcome: DataFrame, tables: dict[str, DataFrame],
                   name: str = "outcome") -> DataFrame:
    out = output_dir(spark)
    write_table(outcome, out, name)
    for table, df in tables.items():
        write_table(df, out, table)
    return read_written(spark, out, name)


# Catalog -------------------------------------------------------------------

def active_products(spark: SparkSession, path: str) -> DataFrame:
    return catalog.active_products(_store(spark, path), setting(spark, "as_of"))


def expiring_soon(spark: SparkSession, path: str) -> DataFrame:
    return catalog.expiring_soon(_store(spark, path), setting(spark, "as_of"), int(setting(spark, "within_s")))


def browse_deals(spark: SparkSession, path: str) -> DataFrame:
    return catalog.browse_deals(_store(spark, path), setting(spark, "as_of"), chosen_id(spark, "category"),
                                setting(spark, "q"), setting(spark, "sort"))


def catalog_urgency(spark: SparkSession, path: str) -> DataFrame:
    return catalog.catalog_urgency(_store(spark, path), setting(spark, "as_of"))


def product_inventory(spark: SparkSession, path: str) -> DataFrame:
    return catalog.product_inventory(_store(spark, path), setting(spark, "as_of"), chosen_id(spark, "seller"))


def search_users(spark: SparkSession, path: str) -> DataFrame:
    return catalog.search_users(_store(spark, path), setting(spark, "q"))


def list_categories(spark: SparkSession, path: str) -> DataFrame:
    return catalog.list_categories(_store(spark, path))


def top_discounts(spark: SparkSession, path: str) -> DataFrame:
    return catalog.top_discounts(_store(spark, path), setting(spark, "as_of"), int(setting(spark, "k")))


def tier_prices(spark: SparkSession, path: str) -> DataFrame:
    return catalog.tier_prices(_store(spark, path), setting(spark, "as_of"))


def deals_with_alerts(spark: SparkSession, path: str) -> DataFrame:
    return catalog.deals_with_alerts(_store(spark, path), setting(spark, "as_of"), int(setting(spark, "user")))


def price_timeline(spark: SparkSession, path: str) -> DataFrame:
    return catalog.price_timeline(_store(spark, path), setting(spark, "as_of"), setting(spark, "week_end"),
                                  int(setting(spark, "step_s")))


def deactivate_expired(spark: SparkSession, path: str) -> DataFrame:
    products, counts = catalog.deactivate_expired(_store(spark, path), setting(spark, "as_of"))
    return _write_outcome(spark, counts, {"products": products})


# Cart and alerts -------------------------------------------------------------

def cart_lines(spark: SparkSession, path: str) -> DataFrame:
    return cart.cart_lines(_store(spark, path), setting(spark, "as_of"), chosen_id(spark, "customer"))


def checkout_lines(spark: SparkSession, path: str) -> DataFrame:
    return cart.checkout_lines(_store(spark, path), setting(spark, "as_of"), chosen_id(spark, "customer"))


def cart_totals(spark: SparkSession, path: str) -> DataFrame:
    return cart.cart_totals(_store(spark, path), setting(spark, "as_of"), chosen_id(spark, "customer"))


def cart_count(spark: SparkSession, path: str) -> DataFrame:
    return cart.cart_count(_store(spark, path), setting(spark, "as_of"))


def alert_status(spark: SparkSession, path: str) -> DataFrame:
    return alerts.alert_status(_store(spark, path), setting(spark, "as_of"))


def alert_fire_schedule(spark: SparkSession, path: str) -> DataFrame:
    return alerts.alert_fire_schedule(_store(spark, path))


def trigger_alerts(spark: SparkSession, path: str) -> DataFrame:
    fired, table = alerts.trigger_alerts(_store(spark, path), setting(spark, "as_of"))
    return _write_outcome(spark, fired, {"rush_alerts": table})


def authorize_requests(spark: SparkSession, path: str) -> DataFrame:
    return access.authorize_requests(_store(spark, path))


# Request-driven changes ------------------------------------------------------

def lock_cart_prices(spark: SparkSession, path: str) -> DataFrame:
    outcome, table = cart_changes.lock_cart_prices(_store(spark, path))
    return _write_outcome(spark, outcome, {"cart_locks": table})


def update_cart_quantities(spark: SparkSession, path: str) -> DataFrame:
    outcome, table = cart_changes.update_cart_quantities(_store(spark, path))
    return _write_outcome(spark, outcome, {"cart_locks": table})


def remove_cart_items(spark: SparkSession, path: str) -> DataFrame:
    outcome, table = cart_changes.remove_cart_items(_store(spark, path))
    return _write_outcome(spark, outcome, {"cart_locks": table})


def validate_checkouts(spark: SparkSession, path: str) -> DataFrame:
    return checkout.validate_checkouts(_store(spark, path)).select(
        "request_id", "actor_id", "valid", "reason", "missing", "total")


def allocate_stock(spark: SparkSession, path: str) -> DataFrame:
    return _write_outcome(spark, checkout.allocate_stock(_store(spark, path)), {})


def place_orders(spark: SparkSession, path: str) -> DataFrame:
    outcome, tables = checkout.place_orders(_store(spark, path))
    return _write_outcome(spark, outcome, tables)


def checkout_run(spark: SparkSession, path: str) -> DataFrame:
    """The week's cart and checkout requests together, written as a new snapshot."""
    outcome, tables = cart_week.checkout_run(_store(spark, path))
    return _write_outcome(spark, outcome, tables)


def lock_outcomes(spark: SparkSession, path: str) -> DataFrame:
    return cart_week.lock_outcomes(_store(spark, path))


def cancel_orders(spark: SparkSession, path: str) -> DataFrame:
    outcome, tables = lifecycle.cancel_orders(_store(spark, path))
    return _write_outcome(spark, outcome, tables)


def apply_status_changes(spark: SparkSession, path: str) -> DataFrame:
    outcome, tables = lifecycle.apply_status_changes(_store(spark, path))
    return _write_outcome(spark, outcome, tables)


def apply_status_changes_strict(spark: SparkSession, path: str) -> DataFrame:
    outcome, tables = lifecycle.apply_status_changes(_store(spark, path), strict=True)
    return _write_outcome(spark, outcome, tables)


def order_lifecycle_run(spark: SparkSession, path: str) -> DataFrame:
    outcome, tables = lifecycle.order_lifecycle(_store(spark, path))
    return _write_outcome(spark, outcome, tables)


def restock_cancelled(spark: SparkSession, path: str) -> DataFrame:
    return lifecycle.restock_cancelled(_store(spark, path))


def settle_payments(spark: SparkSession, path: str) -> DataFrame:
    return lifecycle.settle_payments(_store(spark, path))


def upsert_products(spark: SparkSession, path: str) -> DataFrame:
    outcome, table = catalog_changes.upsert_products(_store(spark, path))
    return _write_outcome(spark, outcome, {"products": table})


def deactivate_products(spark: SparkSession, path: str) -> DataFrame:
    outcome, table = catalog_changes.deactivate_products(_store(spark, path))
    return _write_outcome(spark, outcome, {"products": table})


def catalog_maintenance_run(spark: SparkSession, path: str) -> DataFrame:
    outcome, table = catalog_changes.catalog_maintenance(_store(spark, path), setting(spark, "as_of"))
    return _write_outcome(spark, outcome, {"products": table})


def upsert_alerts(spark: SparkSession, path: str) -> DataFrame:
    outcome, table = alert_changes.upsert_alerts(_store(spark, path))
    return _write_outcome(spark, outcome, {"rush_alerts": table})


def remove_alerts(spark: SparkSession, path: str) -> DataFrame:
    outcome, table = alert_changes.remove_alerts(_store(spark, path))
    return _write_outcome(spark, outcome, {"rush_alerts": table})


def alert_run(spark: SparkSession, path: str) -> DataFrame:
    result, table = alert_changes.alert_run(_store(spark, path), setting(spark, "week_end"))
    return _write_outcome(spark, result, {"rush_alerts": table})


def register_users(spark: SparkSession, path: str) -> DataFrame:
    outcome, table = accounts.register_users(_store(spark, path))
    return _write_outcome(spark, outcome, {"accounts": table})


def toggle_users(spark: SparkSession, path: str) -> DataFrame:
    outcome, table = accounts.toggle_users(_store(spark, path))
    return _write_outcome(spark, outcome, {"accounts": table})


# Orders -----------------------------------------------------------------------

def order_progress(spark: SparkSession, path: str) -> DataFrame:
    return orders.order_progress(_store(spark, path))


def order_summary(spark: SparkSession, path: str) -> DataFrame:
    return orders.order_summary(_store(spark, path)).drop("total_qty")


def customer_orders(spark: SparkSession, path: str) -> DataFrame:
    return orders.customer_orders(_store(spark, path), chosen_id(spark, "customer"))


def order_receipts(spark: SparkSession, path: str) -> DataFrame:
    return orders.order_receipts(_store(spark, path), chosen_id(spark, "customer"))


def receipt_lines(spark: SparkSession, path: str) -> DataFrame:
    return orders.receipt_lines(_store(spark, path))


def receipt_savings(spark: SparkSession, path: str) -> DataFrame:
    return orders.receipt_savings(_store(spark, path))


def seller_orders(spark: SparkSession, path: str) -> DataFrame:
    return orders.seller_orders(_store(spark, path), chosen_id(spark, "seller"), chosen(spark, "status"))


def seller_order_lines(spark: SparkSession, path: str) -> DataFrame:
    return orders.seller_order_lines(_store(spark, path), chosen_id(spark, "seller"))


def order_timeline(spark: SparkSession, path: str) -> DataFrame:
    return orders.order_timeline(_store(spark, path))


def admin_order_search(spark: SparkSession, path: str) -> DataFrame:
    return orders.admin_order_search(_store(spark, path), chosen(spark, "status"), setting(spark, "q"))


def recent_orders(spark: SparkSession, path: str) -> DataFrame:
    return orders.recent_orders(_store(spark, path), int(setting(spark, "k")))


def tracking_latest_status(spark: SparkSession, path: str) -> DataFrame:
    return orders.tracking_latest_status(_store(spark, path))


# Reports ----------------------------------------------------------------------

def platform_report(spark: SparkSession, path: str) -> DataFrame:
    return reports.platform_report(_store(spark, path), setting(spark, "as_of"))


def category_revenue(spark: SparkSession, path: str) -> DataFrame:
    return reports.category_revenue(_store(spark, path))


def seller_stock_kpis(spark: SparkSession, path: str) -> DataFrame:
    return reports.seller_stock_kpis(_store(spark, path), setting(spark, "as_of"))


def seller_sales_kpis(spark: SparkSession, path: str) -> DataFrame:
    return reports.seller_sales_kpis(_store(spark, path))


def top_products(spark: SparkSession, path: str) -> DataFrame:
    return reports.top_products(_store(spark, path), int(setting(spark, "k")))


def seller_recent_orders(spark: SparkSession, path: str) -> DataFrame:
    return reports.seller_recent_orders(_store(spark, path), 5)


def daily_revenue(spark: SparkSession, path: str) -> DataFrame:
    return reports.daily_revenue(_store(spark, path), setting(spark, "as_of"), int(setting(spark, "days")))


def seller_reach_approx(spark: SparkSession, path: str) -> DataFrame:
    return reports.seller_reach_approx(_store(spark, path))


def table_counts(spark: SparkSession, path: str) -> DataFrame:
    return reports.table_counts(_store(spark, path), setting(spark, "as_of"))


def platform_report_run(spark: SparkSession, path: str) -> DataFrame:
    """The admin reports job: four reports from one snapshot, stored together."""
    t = _store(spark, path)
    as_of = setting(spark, "as_of")
    report = reports.platform_report(t, as_of)
    tables = {
        "top_products": reports.top_products(t, 10),
        "category_revenue": reports.category_revenue(t),
        "recent_orders": orders.recent_orders(t, 10),
    }
    return _write_outcome(spark, report, tables, name="platform_report")


def seller_dashboard_run(spark: SparkSession, path: str) -> DataFrame:
    """The seller dashboard job: sweep, then stock, sales and recent orders."""
    t = _store(spark, path)
    as_of = setting(spark, "as_of")
    swept, counts = catalog.deactivate_expired(t, as_of)
    after = t.replace(products=swept)
    stock = reports.seller_stock_kpis(after, as_of, products=swept)
    sales = reports.seller_sales_kpis(after)
    board = (counts.join(stock, "seller_id", "left").join(sales, "seller_id", "left")
             .select("seller_id", "deactivated_count", "active_products", "low_stock", "revenue", "order_count"))
    return _write_outcome(spark, board, {"products": swept,
                                         "seller_recent_orders": reports.seller_recent_orders(after, 5)},
                          name="seller_dashboard")


# Tables and the request log ------------------------------------------------------

def load_store_job(spark: SparkSession, path: str) -> DataFrame:
    """Load every table with its declared types and register the session views."""
    t = _store(spark, path)
    as_of = setting(spark, "as_of")
    catalog.active_products(t, as_of).createOrReplaceTempView("active_products")
    catalog.expiring_soon(t, as_of).createOrReplaceTempView("expiring_soon")
    orders.order_summary(t).drop("total_qty").createOrReplaceTempView("order_summary")
    parts = [t[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name in ALL_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def append_rows(spark: SparkSession, path: str) -> DataFrame:
    return integrity.append_rows(_store(spark, path))


def check_constraints(spark: SparkSession, path: str) -> DataFrame:
    return integrity.check_constraints(_store(spark, path))


def write_snapshot_job(spark: SparkSession, path: str) -> DataFrame:
    """Persist the store tables as a new snapshot folder."""
    t = _store(spark, path)
    return write_snapshot(spark, {name: t[name] for name in STORE_TABLES}, output_dir(spark))


def validate_requests(spark: SparkSession, path: str) -> DataFrame:
    """Deduplicate and check the request log; store accepted and quarantined rows apart."""
    t = _store(spark, path)
    out = output_dir(spark)
    checked = request_log.first_copies(t.shop_requests, with_copies=True).withColumn(
        "problem", request_log.problem(F.col("kind")))
    checked.write.parquet(f"{out}/checked")
    stored = spark.read.parquet(f"{out}/checked")
    stored.filter(F.col("problem").isNull()).drop("problem").write.parquet(f"{out}/accepted")
    stored.filter(F.col("problem").isNotNull()).write.parquet(f"{out}/quarantined")
    return stored.select("request_id", "kind", "ts", "received_at", "copies", "problem")


# Analyses ----------------------------------------------------------------------

def reconcile_orders(spark: SparkSession, path: str) -> DataFrame:
    return analysis.reconcile_orders(_store(spark, path))


def fulfilment_times(spark: SparkSession, path: str) -> DataFrame:
    return analysis.fulfilment_times(_store(spark, path))


def discount_response(spark: SparkSession, path: str) -> DataFrame:
    return analysis.discount_response(_store(spark, path), setting(spark, "as_of"))


def unsold_forecast(spark: SparkSession, path: str) -> DataFrame:
    return analysis.unsold_forecast(_store(spark, path), setting(spark, "as_of"))


def deal_recommendations(spark: SparkSession, path: str) -> DataFrame:
    return analysis.deal_recommendations(_store(spark, path), setting(spark, "as_of"), int(setting(spark, "k")))


def waste_report(spark: SparkSession, path: str) -> DataFrame:
    return analysis.waste_report(_store(spark, path), setting(spark, "as_of"))


def customer_retention(spark: SparkSession, path: str) -> DataFrame:
    return analysis.customer_retention(_store(spark, path))


def seller_payouts(spark: SparkSession, path: str) -> DataFrame:
    """Payouts per seller and month; every payment's split is kept beside them as ``payout_shares``."""
    out = output_dir(spark)
    write_table(analysis.payout_shares(_store(spark, path)), out, "payout_shares")
    return analysis.seller_payouts(read_written(spark, out, "payout_shares"))
