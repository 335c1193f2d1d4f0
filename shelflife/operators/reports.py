"""Platform and seller reports.

Revenue has three definitions and they are kept apart on purpose:
``platform_report`` and ``daily_revenue`` sum the stored totals of delivered
orders; ``category_revenue`` and ``seller_sales_kpis`` sum price times
quantity over lines of any status; ``top_products`` sums unit prices and
ignores quantity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflife.functions.text import fold
from shelflife.functions.timecalc import TimeLike, at, plus_seconds
from shelflife.operators.catalog import LOW_STOCK, live_listing
from shelflife.operators.orders import joined_names, newest_first, order_summary, seller_pairs
from shelflife.sources.tables import Store


def _zero(col: str, dtype: str = "long"):
    return F.coalesce(F.col(col), F.lit(0)).cast(dtype).alias(col)


def platform_report(t: Store, as_of: TimeLike) -> DataFrame:
    """One row: delivered revenue and orders, active customers and sellers,
    live products and expired products still listed."""
    now = at(as_of)
    delivered = t.shop_orders.filter(F.col("status") == "delivered").agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(20,2)").alias("total_revenue"),
        F.count(F.lit(1)).alias("total_orders"))
    people = t.accounts.filter(F.col("is_active")).agg(
        F.count_if(F.col("role") == "customer").alias("active_customers"),
        F.count_if(F.col("role") == "seller").alias("active_sellers"))
    live = live_listing(t, as_of).agg(F.count(F.lit(1)).alias("live_products"))
    expired = (t.products.filter(F.col("is_active") & (F.col("expires_at") < now))
               .agg(F.count(F.lit(1)).alias("expired_unsold")))
    # Four one-row aggregates side by side; no table is paired with another.
    return (delivered.crossJoin(people).crossJoin(live).crossJoin(expired)
            .select("total_revenue", "total_orders", _zero("active_customers"),
                    _zero("active_sellers"), "live_products", "expired_unsold"))


def category_revenue(t: Store) -> DataFrame:
    """Line revenue by the product's current category, largest first."""
    products = t.products.select(F.col("id").alias("product_id"), "category_id")
    cats = t.categories.select(F.col("id").alias("category_id"), F.col("name").alias("category"))
    by_category = (t.order_lines.select("product_id", (F.col("unit_price") * F.col("quantity")).alias("v"))
                   .join(products, "product_id")
                   .groupBy("category_id").agg(F.sum("v").alias("revenue"))
                   .join(cats, "category_id")
                   .groupBy("category").agg(F.sum("revenue").cast("decimal(20,2)").alias("revenue")))
    # One row per category name: a small dimension-sized result.
    w = Window.orderBy(F.col("revenue").desc(), F.col("category"))
    return by_category.select("category", "revenue", F.row_number().over(w).cast("int").alias("position"))


def sellers(t: Store) -> DataFrame:
    return t.accounts.filter(F.col("role") == "seller").select(F.col("id").alias("seller_id"))


def seller_stock_kpis(t: Store, as_of: TimeLike, low: int = LOW_STOCK,
                      products: DataFrame | None = None) -> DataFrame:
    """Per seller, after the expiry sweep: active products and low-stock ones."""
    now = at(as_of)
    p = products if products is not None else t.products
    counts = (p.filter(F.col("is_active") & (F.col("expires_at") >= now))
              .groupBy("seller_id").agg(
                  F.count(F.lit(1)).alias("active_products"),
                  F.count_if((F.col("stock") <= low) & (F.col("expires_at") > now)).alias("low_stock")))
    return sellers(t).join(counts, "seller_id", "left").select(
        "seller_id", _zero("active_products"), _zero("low_stock"))


def seller_sales_kpis(t: Store) -> DataFrame:
    """Per seller: revenue of their own lines and distinct orders with them."""
    products = t.products.select(F.col("id").alias("product_id"), "seller_id")
    revenue = (t.order_lines.select("product_id", (F.col("unit_price") * F.col("quantity")).alias("v"))
               .join(products, "product_id").groupBy("seller_id")
               .agg(F.sum("v").cast("decimal(20,2)").alias("revenue")))
    existing = t.shop_orders.select(F.col("id").alias("order_id"))
    orders = (seller_pairs(t).join(existing, "order_id", "left_semi")
              .groupBy("seller_id").agg(F.count(F.lit(1)).alias("order_count")))
    return (sellers(t).join(revenue, "seller_id", "left").join(orders, "seller_id", "left")
            .select("seller_id", _zero("revenue", "decimal(20,2)"), _zero("order_count")))


def top_products(t: Store, k: int = 10) -> DataFrame:
    """Best sellers by frozen product name (folded), by number of lines."""
    groups = (t.order_lines
              .groupBy(F.rtrim(fold(F.col("product_name"))).alias("__key"))
              .agg(F.min("product_name").alias("product_name"),
                   F.count(F.lit(1)).alias("qty"),
                   F.sum("unit_price").cast("decimal(20,2)").alias("revenue")))
    top = groups.orderBy(F.col("qty").desc(), F.col("product_name")).limit(k)
    w = Window.orderBy(F.col("qty").desc(), F.col("product_name"))
    return top.select("product_name", "qty", "revenue", F.row_number().over(w).cast("int").alias("position"))


def seller_recent_orders(t: Store, k: int = 5) -> DataFrame:
    """Each seller's k newest orders, with only that seller's item names.

    Orders are ranked per seller first; item lists are built only for the
    kept (seller, order) pairs.
    """
    orders = t.shop_orders.select(F.col("id").alias("order_id"), "created_at", "total_amount", "status")
    pairs = seller_pairs(t).join(orders, "order_id")
    w = Window.partitionBy("seller_id").orderBy(*newest_first())
    kept = pairs.withColumn("position", F.row_number().over(w).cast("int")).filter(F.col("position") <= k)
    products = t.products.select(F.col("id").alias("product_id"), "seller_id")
    own_lines = t.order_lines.select("id", "order_id", "product_id", "product_name").join(products, "product_id")
    items = (own_lines.join(kept.select("seller_id", "order_id"), ["seller_id", "order_id"], "left_semi")
             .groupBy("seller_id", "order_id")
             .agg(joined_names(F.collect_list(F.struct(F.col("id"), F.col("product_name").alias("name"))))
                  .alias("items")))
    return kept.join(items, ["seller_id", "order_id"]).select(
        "seller_id", "order_id", "created_at", "total_amount", "status", "items", "position")


def daily_revenue(t: Store, as_of: TimeLike, days: int) -> DataFrame:
    """Delivered orders per creation date in (as_of - days, as_of]."""
    now = at(as_of)
    start = plus_seconds(now, -days * 86400)
    return (t.shop_orders
            .filter((F.col("status") == "delivered") & (F.col("created_at") > start)
                    & (F.col("created_at") <= now))
            .groupBy(F.to_date("created_at").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sum("total_amount").cast("decimal(20,2)").alias("revenue")))


def seller_reach_approx(t: Store, lg_k: int = 14) -> DataFrame:
    """Approximate distinct orders and customers per seller (HyperLogLog sketches).

    Partial sketches merge across partitions, so a seller with a large share
    of the lines costs no more shuffle than a small one. ``lg_k`` 14 keeps the
    estimate well inside 5% for large sellers. Sketches of small sellers list
    their values, so counts up to about a thousand are exact or nearly so.
    """
    products = t.products.select(F.col("id").alias("product_id"), "seller_id")
    orders = t.shop_orders.select(F.col("id").alias("order_id"), "customer_id")
    return (t.order_lines.select("order_id", "product_id").join(products, "product_id")
            .join(orders, "order_id")
            .groupBy("seller_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("order_id", F.lit(lg_k))).cast("double").alias("approx_orders"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", F.lit(lg_k))).cast("double").alias("approx_customers")))


def table_counts(t: Store, as_of: TimeLike) -> DataFrame:
    """Smoke counts: users, categories, products, live products, orders, tracking."""
    parts = [
        ("users", t.accounts), ("categories", t.categories), ("products", t.products),
        ("live_products", live_listing(t, as_of)), ("orders", t.shop_orders),
        ("tracking", t.order_tracking),
    ]
    frames = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("measure"), "row_count")
              for name, df in parts]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


__all__ = [
    "platform_report", "category_revenue", "seller_stock_kpis", "seller_sales_kpis",
    "top_products", "seller_recent_orders", "daily_revenue", "seller_reach_approx",
    "table_counts", "order_summary",
]
