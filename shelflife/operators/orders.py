"""Order queries: summaries, receipts, seller views, timelines and searches.

Lines are aggregated per order before any join to headers or accounts, so
wide joins never carry one row per line into a grouping.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflife.functions.sequence import number_within
from shelflife.functions.text import contains_pattern, leading_int, order_code, status_label
from shelflife.sources.tables import Store

ORDER_STATUSES = ["pending", "processing", "out_for_delivery", "delivered", "cancelled"]
DELIVERY_PATH = ["pending", "processing", "out_for_delivery", "delivered"]
HEADER = ["created_at", "status", "total_amount", "delivery_name", "delivery_phone",
          "delivery_address", "delivery_city"]


def joined_names(names_by_id: Column) -> Column:
    """', '-joined names from an array of (id, name) structs, in id order."""
    return F.array_join(F.transform(F.array_sort(names_by_id), lambda x: x["name"]), ", ")


def line_rollup(lines: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per order (or ``keys``): line count, total quantity and item list."""
    keys = keys or ["order_id"]
    return lines.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("quantity").cast("long").alias("total_qty"),
        joined_names(F.collect_list(F.struct(F.col("id"), F.col("product_name").alias("name"))))
        .alias("items"))


def newest_first() -> list[Column]:
    return [F.col("created_at").desc_nulls_last(), F.col("order_id").desc()]


def order_progress(t: Store) -> DataFrame:
    """Display code, label, step on the delivery path and next status per order."""
    path = F.array(*[F.lit(s) for s in DELIVERY_PATH])
    place = F.array_position(path, F.col("status"))
    step = F.when(place > 0, place - 1).cast("int")
    next_status = F.when((place > 0) & (place < len(DELIVERY_PATH)),
                         F.element_at(path, (place + 1).cast("int")))
    return t.shop_orders.select(
        F.col("id").alias("order_id"), order_code(F.col("id")).alias("order_code"), "status",
        status_label(F.col("status")).alias("status_label"), step.alias("step"),
        next_status.alias("next_status"), (F.col("status") == "pending").alias("can_cancel"),
        F.col("status").isin("delivered", "cancelled").alias("is_final"))


def order_headers(t: Store) -> DataFrame:
    """Orders with an existing customer, and that customer's name and email."""
    customers = t.accounts.select(F.col("id").alias("customer_id"),
                                  F.col("name").alias("customer_name"),
                                  F.col("email").alias("customer_email"))
    orders = t.shop_orders.select(F.col("id").alias("order_id"), "customer_id", *HEADER)
    return orders.join(customers, "customer_id").select("order_id", *HEADER, "customer_name", "customer_email")


def order_summary(t: Store) -> DataFrame:
    """Orders with at least one line and an existing customer, with their item list."""
    return order_headers(t).join(line_rollup(t.order_lines), "order_id").select(
        "order_id", *HEADER, "customer_name", "customer_email", "item_count", "items", "total_qty")


def newest_orders(t: Store, headers: DataFrame, k: int) -> DataFrame:
    """The k newest of ``headers`` that have a line, with their ``position``."""
    with_lines = headers.join(t.order_lines.select("order_id"), "order_id", "left_semi")
    top = with_lines.orderBy(*newest_first()).limit(k)
    # The limit leaves at most k rows, so a single ordered window is cheap.
    return top.withColumn("position", F.row_number().over(Window.orderBy(*newest_first())).cast("int"))


def customer_orders(t: Store, customer: int | None = None) -> DataFrame:
    """Order history per customer, newest first."""
    orders = t.shop_orders.select(F.col("id").alias("order_id"), "customer_id", "created_at",
                                  "status", "total_amount", "delivery_address", "delivery_city")
    if customer is not None:
        orders = orders.filter(F.col("customer_id") == F.lit(customer))
    rows = orders.join(line_rollup(t.order_lines), "order_id").select(
        "order_id", "customer_id", "created_at", "status", "total_amount", "delivery_address", "delivery_city",
        "items", "item_count", "total_qty")
    return number_within(rows, ["customer_id"], newest_first(), "position").select(*rows.columns, "position")


def order_receipts(t: Store, customer: int | None = None) -> DataFrame:
    """Receipt headers with the payment's reference, method, status and label."""
    orders = t.shop_orders
    if customer is not None:
        orders = orders.filter(F.col("customer_id") == F.lit(customer))
    pay = t.payments.select("order_id", "transaction_ref", F.col("method").alias("pay_method"),
                            F.col("status").alias("pay_status"))
    label = (F.when(F.col("pay_status") == "success", "collected")
             .when(F.col("pay_status") == "failed", "not collected").otherwise("awaiting"))
    return (orders.withColumnRenamed("id", "order_id").join(pay, "order_id", "left")
            .select("order_id", "customer_id", "created_at", "status", "total_amount",
                    "delivery_name", "delivery_phone", "delivery_address", "delivery_city",
                    "notes", "transaction_ref", "pay_method", "pay_status",
                    label.alias("payment_label")))


def list_price_exact(unit_price: Column, discount: Column) -> Column:
    """Reconstructed list price, cut to 6 decimal places (decimal(20,6)).

    unit_price / (1 - d/100) is cents * 1e8 / ((100 - d) * 100) millionths,
    divided in integers and cut toward zero. It is unit_price when the
    discount is NULL or not positive, and NULL at exactly 100.
    """
    cents = (unit_price * 100).cast("long")
    hundredths = ((F.lit(100) - discount) * 100).cast("long")
    cut = _truncating_div(cents * F.lit(100000000), hundredths)
    value = cut.cast("decimal(20,0)") * F.lit(Decimal("0.000001"))
    return (F.when(discount.isNull() | (discount <= 0), unit_price.cast("decimal(20,6)"))
            .when(discount == 100, F.lit(None).cast("decimal(20,6)"))
            .otherwise(value.cast("decimal(20,6)")))


def _truncating_div(a: Column, b: Column) -> Column:
    """Integer division rounded toward zero (b != 0)."""
    whole = (F.abs(a) - F.pmod(F.abs(a), F.abs(b))).cast("decimal(38,0)")
    q = (whole / F.abs(b).cast("decimal(38,0)")).cast("long")
    return q * (F.signum(a) * F.signum(b)).cast("long")


def receipt_lines(t: Store) -> DataFrame:
    """Every order line with category, line total and reconstructed list price."""
    products = t.products.select(F.col("id").alias("product_id"), "category_id")
    cats = t.categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    w = Window.partitionBy("order_id").orderBy("id")
    lines = t.order_lines
    return (lines.join(products, "product_id", "left").join(cats, "category_id", "left")
            .select(F.col("id").alias("line_id"), "order_id",
                    F.row_number().over(w).cast("int").alias("seq"), "product_id",
                    "product_name", "category_name", "quantity", "unit_price", "discount_pct",
                    (F.col("unit_price") * F.col("quantity")).cast("decimal(20,2)").alias("line_total"),
                    F.round(list_price_exact(F.col("unit_price"), F.col("discount_pct")), 2)
                    .cast("decimal(12,2)").alias("list_price")))


def receipt_savings(t: Store) -> DataFrame:
    """Per order: reconstructed list value minus the stored total, at least 0."""
    value = (t.order_lines
             .select("order_id", (list_price_exact(F.col("unit_price"), F.col("discount_pct"))
                                  * F.col("quantity")).alias("v"))
             .groupBy("order_id").agg(F.sum("v").alias("list_value")))
    orders = t.shop_orders.select(F.col("id").alias("order_id"), "total_amount")
    diff = F.round(F.coalesce(F.col("list_value"), F.lit(0)) - F.col("total_amount"), 2)
    return (orders.join(value, "order_id", "left")
            .select("order_id", "total_amount",
                    F.when(diff > 0, diff).otherwise(F.lit(0)).cast("decimal(20,2)").alias("savings")))


def seller_pairs(t: Store, seller: int | None = None) -> DataFrame:
    """Distinct (seller, order) pairs where the seller owns a line's product.

    Lines are narrowed to (order, product) and deduplicated before the join,
    so repeated products and many lines per order shuffle once.
    """
    products = t.products.select(F.col("id").alias("product_id"), "seller_id")
    if seller is not None:
        products = products.filter(F.col("seller_id") == F.lit(seller))
    return (t.order_lines.select("order_id", "product_id").distinct()
            .join(products, "product_id").select("seller_id", "order_id").distinct())


def seller_orders(t: Store, seller: int | None = None, status: str | None = None) -> DataFrame:
    """Distinct orders containing each seller's products, with the whole total."""
    orders = t.shop_orders.select(F.col("id").alias("order_id"), "customer_id", "created_at",
                                  "status", "total_amount")
    if status in ORDER_STATUSES:
        orders = orders.filter(F.col("status") == F.lit(status))
    customers = t.accounts.select(F.col("id").alias("customer_id"),
                                  F.col("name").alias("customer_name"),
                                  F.col("email").alias("customer_email"))
    rows = (seller_pairs(t, seller).join(orders, "order_id").join(customers, "customer_id")
            .select("seller_id", "order_id", "created_at", "status", "total_amount", "customer_name",
                    "customer_email"))
    # A large seller is numbered across several range partitions, not in one task.
    return number_within(rows, ["seller_id"], newest_first(), "position").select(*rows.columns, "position")


def seller_order_lines(t: Store, seller: int | None = None) -> DataFrame:
    """Each seller's own order lines with line totals."""
    products = t.products.select(F.col("id").alias("product_id"), "seller_id")
    if seller is not None:
        products = products.filter(F.col("seller_id") == F.lit(seller))
    return (t.order_lines.join(products, "product_id")
            .select("seller_id", "order_id", F.col("id").alias("line_id"), "product_id",
                    "product_name", "quantity", "unit_price",
                    (F.col("unit_price") * F.col("quantity")).cast("decimal(20,2)").alias("line_total")))


def order_timeline(t: Store) -> DataFrame:
    """Each order's tracking rows, oldest first (NULL times first), numbered."""
    w = Window.partitionBy("order_id").orderBy(F.col("changed_at").asc_nulls_first(), F.col("id"))
    return t.order_tracking.select(
        F.col("id").alias("tracking_id"), "order_id", F.row_number().over(w).cast("int").alias("seq"),
        "status", "note", "changed_by", "changed_at")


def admin_order_search(t: Store, status: str | None = None, q: str | None = None,
                       k: int = 200) -> DataFrame:
    """Order search by status and customer name, email or order number; newest k.

    Item lists are built for the k orders found only.
    """
    rows = order_headers(t)
    if status in ORDER_STATUSES:
        rows = rows.filter(F.col("status") == F.lit(status))
    text = (q or "").strip()
    if text:
        rows = rows.filter(contains_pattern(F.col("customer_name"), text)
                           | contains_pattern(F.col("customer_email"), text)
                           | (F.col("order_id") == F.lit(leading_int(text))))
    top = newest_orders(t, rows, k)
    # At most k rows are broadcast.
    return line_rollup(t.order_lines.join(F.broadcast(top), "order_id"), top.columns).select(
        "order_id", *HEADER, "customer_name", "customer_email", "items", "item_count", "total_qty", "position")


def recent_orders(t: Store, k: int = 10) -> DataFrame:
    """The k newest rows of the order summary."""
    return newest_orders(t, order_headers(t), k).select(
        "order_id", "created_at", "total_amount", "status", "customer_name", "position")


def normal_status(status: Column) -> Column:
    """A free-text status as the stored ones are written."""
    return F.regexp_replace(F.lower(F.trim(status)), " ", "_")


def tracking_latest_status(t: Store) -> DataFrame:
    """The latest tracking status per order and whether the stored status agrees."""
    latest = t.order_tracking.groupBy("order_id").agg(
        F.max(F.struct(F.col("changed_at").isNotNull().alias("known"), F.col("changed_at"),
                       F.col("id"), F.col("status"))).alias("last"),
        F.count(F.lit(1)).alias("changes"))
    orders = t.shop_orders.select(F.col("id").alias("order_id"), F.col("status").alias("stored_status"))
    normalized = normal_status(F.col("last.status"))
    return (latest.join(orders, "order_id", "left")
            .select("order_id", F.col("last.status").alias("latest_status"),
                    F.col("last.changed_at").alias("latest_at"), "changes",
                    normalized.alias("normalized"), "stored_status",
                    F.coalesce(normalized == F.col("stored_status"), F.lit(False)).alias("agrees")))


__all__ = [
    "order_progress", "order_summary", "customer_orders", "order_receipts", "receipt_lines",
    "receipt_savings", "seller_orders", "seller_order_lines", "order_timeline",
    "admin_order_search", "recent_orders", "tracking_latest_status"
]
