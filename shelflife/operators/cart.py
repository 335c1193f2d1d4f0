"""Cart views: lines with lock timers, checkout lines, totals and the badge count.

A cart line holds a price locked until ``lock_expires_at``; a lock is live
while that deadline is still ahead of the as-of time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.functions.sequence import number_within
from shelflife.functions.timecalc import TimeLike, at, floor_div, seconds_between
from shelflife.sources.tables import Store

WARN_BELOW_S = 120


def _with_product(t: Store, cart: DataFrame) -> DataFrame:
    products = t.products.select(F.col("id").alias("product_id"), "name", "category_id",
                                 "base_price", "expires_at", "stock")
    cats = t.categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    return cart.join(products, "product_id").join(cats, "category_id")


def _line_total():
    return (F.col("locked_price") * F.col("quantity")).cast("decimal(20,2)")


def cart_lines(t: Store, as_of: TimeLike, customer: int | None = None) -> DataFrame:
    """Every cart line with product, category, lock timer and warning flag."""
    now = at(as_of)
    cart = t.cart_locks.withColumnRenamed("id", "cart_id")
    if customer is not None:
        cart = cart.filter(F.col("customer_id") == F.lit(customer))
    lock_sec = seconds_between(now, F.col("lock_expires_at"))
    rows = (_with_product(t, cart)
            .withColumn("lock_sec", lock_sec)
            .select("cart_id", "customer_id", "product_id", "name", "category_name", "base_price",
                    "expires_at", "stock", "quantity", "locked_price", "lock_expires_at", "lock_sec",
                    (F.col("lock_sec") <= 0).alias("expired"), _line_total().alias("line_total"),
                    F.when(F.col("lock_sec") > 0, floor_div(F.col("lock_sec") + 59, F.lit(60)))
                    .alias("minutes_left"),
                    ((F.col("lock_sec") > 0) & (F.col("lock_sec") < WARN_BELOW_S)).alias("warning")))
    return number_within(rows, ["customer_id"], [F.col("cart_id").desc()], "position").select(*rows.columns, "position")


def checkout_lines(t: Store, as_of: TimeLike, customer: int | None = None) -> DataFrame:
    """Cart lines with a live lock, with the customer's default delivery details."""
    now = at(as_of)
    cart = t.cart_locks.filter(F.col("lock_expires_at") > now).withColumnRenamed("id", "cart_id")
    if customer is not None:
        cart = cart.filter(F.col("customer_id") == F.lit(customer))
    people = t.accounts.select(F.col("id").alias("customer_id"),
                               F.coalesce("name", F.lit("")).alias("default_name"),
                               F.coalesce("phone", F.lit("")).alias("default_phone"),
                               F.coalesce("address", F.lit("")).alias("default_address"))
    return (_with_product(t, cart).join(people, "customer_id")
            .select("cart_id", "customer_id", "product_id", "name", "category_name", "base_price",
                    "quantity", "locked_price", "lock_expires_at", _line_total().alias("line_total"),
                    "default_name", "default_phone", "default_address"))


def cart_totals(t: Store, as_of: TimeLike, customer: int | None = None) -> DataFrame:
    """Per customer: locked subtotal, list total and savings over live locks."""
    now = at(as_of)
    cart = t.cart_locks
    if customer is not None:
        cart = cart.filter(F.col("customer_id") == F.lit(customer))
    live = F.col("lock_expires_at") > now
    zero = F.lit(0).cast("decimal(20,2)")
    sums = (_with_product(t, cart).groupBy("customer_id").agg(
        F.coalesce(F.sum(F.when(live, F.col("locked_price") * F.col("quantity"))), zero)
        .cast("decimal(20,2)").alias("subtotal"),
        F.coalesce(F.sum(F.when(live, F.col("base_price") * F.col("quantity"))), zero)
        .cast("decimal(20,2)").alias("original_total"),
        F.bool_or(~live).alias("has_expired")))
    diff = (F.col("original_total") - F.col("subtotal")).cast("decimal(20,2)")
    return sums.select("customer_id", "subtotal", "original_total",
                       F.greatest(diff, zero).alias("savings_cart"), diff.alias("savings_checkout"),
                       "has_expired", (F.col("subtotal") > 0).alias("can_checkout"))


def cart_count(t: Store, as_of: TimeLike) -> DataFrame:
    """Badge count per customer account: quantity under live locks, 0 if none."""
    now = at(as_of)
    counts = (t.cart_locks.filter(F.col("lock_expires_at") > now)
              .groupBy("customer_id").agg(F.sum("quantity").alias("item_count")))
    customers = t.accounts.filter(F.col("role") == "customer").select(F.col("id").alias("customer_id"))
    return customers.join(counts, "customer_id", "left").select(
        "customer_id", F.coalesce("item_count", F.lit(0)).cast("long").alias("item_count"))
