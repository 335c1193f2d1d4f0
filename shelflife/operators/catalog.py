"""Catalog queries: live listings, their time-decayed prices, search and sweeps.

A product is live at a time when it is flagged active, has not yet expired,
has stock, and its category and seller exist. Its price is never stored; it
is a function of the listing's life and the as-of time.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflife.functions import pricing
from shelflife.functions.sequence import number_rows
from shelflife.functions.text import contains_pattern, fold
from shelflife.functions.timecalc import TimeLike, at, floor_div, plus_seconds, seconds_between
from shelflife.sources.tables import Store

PRODUCT_COLUMNS = ["id", "seller_id", "category_id", "name", "description", "base_price",
                   "stock", "listed_at", "expires_at", "is_active"]
EXPIRING_WITHIN_S = 21600
URGENT_S = 3600
LOW_STOCK = 2


def live_listing(t: Store, as_of: TimeLike, products: DataFrame | None = None) -> DataFrame:
    """Live products with category and seller names (no prices yet)."""
    now = at(as_of)
    p = (products if products is not None else t.products).filter(
        F.col("is_active") & (F.col("expires_at") > now) & (F.col("stock") > 0))
    cats = t.categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    sellers = t.accounts.select(F.col("id").alias("seller_id"), F.col("name").alias("seller_name"))
    return p.join(cats, "category_id").join(sellers, "seller_id")


def with_live_price(df: DataFrame, as_of: TimeLike) -> DataFrame:
    """Add seconds_left, discount_percent and current_price at ``as_of``."""
    now = at(as_of)
    discount = pricing.listed_discount(F.col("listed_at"), F.col("expires_at"), now)
    return (df.withColumn("seconds_left", seconds_between(now, F.col("expires_at")))
            .withColumn("discount_percent", discount)
            .withColumn("current_price", pricing.price_after(F.col("base_price"), F.col("discount_percent"))))


def active_products(t: Store, as_of: TimeLike, products: DataFrame | None = None) -> DataFrame:
    """Live products at ``as_of`` with names, seconds left, discount and price."""
    live = with_live_price(live_listing(t, as_of, products), as_of)
    return live.select(*PRODUCT_COLUMNS, "category_name", "seller_name", "seconds_left",
                       "discount_percent", "current_price")


def expiring_soon(t: Store, as_of: TimeLike, within_s: int = EXPIRING_WITHIN_S) -> DataFrame:
    """Live products expiring within ``within_s`` seconds (inclusive), soonest first."""
    now = at(as_of)
    horizon = plus_seconds(now, within_s)
    soon = live_listing(t, as_of, t.products.filter(F.col("expires_at") <= horizon))
    soon = with_live_price(soon, as_of)
    cols = ["id", "name", "category_name", "seller_name", "base_price", "stock", "expires_at",
            "seconds_left", "discount_percent", "current_price"]
    return (number_rows(soon.select(*cols), [F.col("seconds_left"), F.col("id")], "position")
            .withColumn("position", F.col("position").cast("int")).select(*cols, "position"))


def sort_order(sort: str | None) -> list:
    """Browse sort keys: discount (desc), price (asc), else time left (asc); ties by id."""
    if sort == "discount":
        return [F.col("discount_percent").desc_nulls_last(), F.col("id").asc()]
    if sort == "price":
        return [F.col("current_price").asc_nulls_first(), F.col("id").asc()]
    return [F.col("seconds_left").asc_nulls_first(), F.col("id").asc()]


def browse_deals(t: Store, as_of: TimeLike, category: int | None = None, q: str | None = None,
                 sort: str | None = None) -> DataFrame:
    """Deal search over live products by category and name text."""
    products = t.products
    if category:
        products = products.filter(F.col("category_id") == F.lit(category))
    live = live_listing(t, as_of, products)
    text = (q or "").strip()
    if text:
        live = live.filter(contains_pattern(F.col("name"), text))
    live = with_live_price(live, as_of)
    cols = ["id", "name", "category_id", "category_name", "seller_name", "stock", "expires_at",
            "seconds_left", "discount_percent", "current_price"]
    return (number_rows(live.select(*cols), sort_order(sort), "position")
            .withColumn("position", F.col("position").cast("int")).select(*cols, "position"))


def catalog_urgency(t: Store, as_of: TimeLike) -> DataFrame:
    """Urgency classes of every product, live or not."""
    now = at(as_of)
    s = seconds_between(now, F.col("expires_at"))
    helper = pricing.display_discount(F.col("listed_at"), F.col("expires_at"), now)
    return (t.products
            .select("id", s.alias("seconds_left"), helper.alias("helper_discount"),
                    pricing.life_used_pct(F.col("listed_at"), F.col("expires_at"), now)
                    .alias("life_used_pct"))
            .select("id", "seconds_left", "helper_discount", "life_used_pct",
                    F.when(F.col("seconds_left") < URGENT_S, "red")
                    .when(F.col("seconds_left") < EXPIRING_WITHIN_S, "orange")
                    .otherwise("green").alias("time_band"),
                    F.when(F.col("helper_discount") >= 60, "red")
                    .when(F.col("helper_discount") >= 30, "orange")
                    .otherwise("green").alias("discount_band"),
                    pricing.countdown(F.col("seconds_left")).alias("countdown")))


def product_inventory(t: Store, as_of: TimeLike, seller: int | None = None) -> DataFrame:
    """Products still flagged active, with a stock status, highest id first."""
    now = at(as_of)
    p = t.products.filter(F.col("is_active"))
    if seller is not None:
        p = p.filter(F.col("seller_id") == F.lit(seller))
    cats = t.categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    sellers = t.accounts.select(F.col("id").alias("seller_id"), F.col("name").alias("seller_name"))
    status = (F.when(F.col("expires_at") < now, "Expired")
              .when(F.col("stock") == 0, "Out of Stock").otherwise("Active"))
    return (p.join(cats, "category_id").join(sellers, "seller_id")
            .select("id", "seller_id", "name", "category_name", "seller_name", "base_price",
                    "stock", "expires_at", status.alias("status"))
            .orderBy(F.col("id").desc()))


def search_users(t: Store, q: str | None = None) -> DataFrame:
    """Accounts whose name or email contains ``q`` (all if empty), newest first."""
    cols = ["id", "name", "email", "role", "phone", "address", "is_active", "created_at"]
    users = t.accounts.select(*cols)
    text = (q or "").strip()
    if text:
        users = users.filter(contains_pattern(F.col("name"), text)
                             | contains_pattern(F.col("email"), text))
    ranked = number_rows(users, [F.col("created_at").desc_nulls_last(), F.col("id").desc()],
                         "position")
    return ranked.withColumn("position", F.col("position").cast("int")).select(*cols, "position")


def list_categories(t: Store) -> DataFrame:
    """Categories ordered by name, ignoring case and accents; ties by id."""
    # Categories are a small dimension; one ordered window over it is fine.
    w = Window.orderBy(fold(F.col("name")), F.col("id"))
    return t.categories.select("id", "name", "description",
                               F.row_number().over(w).cast("int").alias("position"))


def top_discounts(t: Store, as_of: TimeLike, k: int = 10) -> DataFrame:
    """The ``k`` most-discounted live products; ties by id, NULL discounts last."""
    live = active_products(t, as_of)
    top = live.orderBy(F.col("discount_percent").desc_nulls_last(), F.col("id")).limit(k)
    hours = F.round(F.col("seconds_left").cast("decimal(20,0)") / F.lit(Decimal(3600)), 1)
    # At most k rows remain, so one ordered window is cheap here.
    w = Window.orderBy(F.col("discount_percent").desc_nulls_last(), F.col("id"))
    return top.select("id", "name", "base_price",
                      F.round(F.col("current_price"), 0).cast("decimal(10,0)").alias("price_rounded"),
                      "discount_percent",
                      hours.cast("decimal(10,1)").alias("hours_left"),
                      F.row_number().over(w).cast("int").alias("position"))


def tier_prices(t: Store, as_of: TimeLike) -> DataFrame:
    """The stored price tier that applies to each live product now, and its price."""
    live = active_products(t, as_of).select("id", "base_price", "seconds_left", "current_price")
    tiers = t.price_tiers.select(F.col("product_id").alias("id"), "hours_before_expiry",
                                 "discount_pct")
    applicable = (tiers.join(live.select("id", "seconds_left"), "id")
                  .filter(F.col("seconds_left") <= F.col("hours_before_expiry").cast("long") * 3600)
                  .groupBy("id")
                  .agg(F.min(F.struct("hours_before_expiry", "discount_pct")).alias("tier")))
    return (live.join(applicable, "id", "left")
            .select("id", "seconds_left", "current_price",
                    F.col("tier.hours_before_expiry").alias("tier_hours"),
                    F.col("tier.discount_pct").alias("tier_discount_pct"),
                    pricing.price_after(F.col("base_price"), F.col("tier.discount_pct"))
                    .alias("tier_price")))


def deals_with_alerts(t: Store, as_of: TimeLike, user: int) -> DataFrame:
    """Live deals marked with one customer's alert and its target."""
    if user is None:
        raise ValueError("deals_with_alerts needs a user; all users would pair every deal with every alert")
    mine = (t.rush_alerts.filter(F.col("user_id") == F.lit(user))
            .select(F.col("product_id").alias("id"), F.col("target_discount").alias("alert_target")))
    live = active_products(t, as_of)
    return (live.join(mine, "id", "left")
            .select("id", "name", "discount_percent", "current_price", "seconds_left",
                    F.col("alert_target").isNotNull().alias("has_alert"), "alert_target"))


def price_timeline(t: Store, start: TimeLike, end: TimeLike, step_s: int = 3600) -> DataFrame:
    """Each product's live price at every grid time start, start + step, ... < end.

    A product is live at every grid time before its expiry (its other live
    conditions do not depend on time), so each product expands to its own
    run of grid points; no grid-by-product product is formed.
    """
    t0, t1 = at(start), at(end)
    step = F.lit(step_s)
    steps = floor_div(seconds_between(t0, t1) - 1, step)
    live = live_listing(t, start, t.products.filter(F.col("expires_at") > t0))
    last = F.least(steps, floor_div(seconds_between(t0, F.col("expires_at")) - 1, step))
    grid = (live.filter(last >= 0)
            .select("id", "listed_at", "expires_at", "base_price",
                    F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("i"))
            .withColumn("at_time", plus_seconds(t0, F.col("i") * step_s)))
    discount = pricing.listed_discount(F.col("listed_at"), F.col("expires_at"), F.col("at_time"))
    return grid.select(
        F.col("id").alias("product_id"), "at_time",
        seconds_between(F.col("at_time"), F.col("expires_at")).alias("seconds_left"),
        discount.alias("discount_percent"),
        pricing.price_after(F.col("base_price"), discount).alias("current_price"))


def deactivate_expired(t: Store, as_of: TimeLike, seller: int | None = None
                       ) -> tuple[DataFrame, DataFrame]:
    """The expiry sweep: (new products table, deactivated count per seller)."""
    now = at(as_of)
    swept = F.col("is_active") & (F.col("expires_at") < now)
    if seller is not None:
        swept = swept & (F.col("seller_id") == F.lit(seller))
    products = t.products.withColumn("__swept", swept)
    new_products = products.withColumn(
        "is_active", F.when(F.col("__swept"), F.lit(False)).otherwise(F.col("is_active"))
    ).drop("__swept").select(*PRODUCT_COLUMNS)
    lost = (products.filter(F.col("__swept")).groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("deactivated_count")))
    if seller is None:
        sellers = t.accounts.filter(F.col("role") == "seller").select(F.col("id").alias("seller_id"))
    else:
        sellers = t.spark.range(1).select(F.lit(seller).cast("long").alias("seller_id"))
    counts = (sellers.join(lost, "seller_id", "left")
              .select("seller_id", F.coalesce("deactivated_count", F.lit(0)).cast("long")
                      .alias("deactivated_count")))
    return new_products, counts
