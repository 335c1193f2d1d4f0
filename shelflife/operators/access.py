"""Ownership rules: who may act on which product or order.

Admins own everything. Sellers own their products, and every order with at
least one line of a product they own. Customers own their own orders and no
product. An account's active flag is not consulted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.sources.requests import first_copies
from shelflife.sources.tables import Store


def actor_roles(t: Store) -> DataFrame:
    return t.accounts.select(F.col("id").alias("actor_id"), F.col("role").alias("actor_role"))


def seller_order_owners(t: Store, orders: DataFrame | None = None) -> DataFrame:
    """Distinct (seller, order) ownership pairs, for the given order ids only if any."""
    lines = t.order_lines.select("order_id", "product_id")
    if orders is not None:
        lines = lines.join(orders.select("order_id").distinct(), "order_id", "left_semi")
    lines = lines.distinct()
    products = t.products.select(F.col("id").alias("product_id"), F.col("seller_id").alias("owner_id"))
    return lines.join(products, "product_id").select("owner_id", "order_id").distinct()


def order_access(t: Store, req: DataFrame, narrow: bool = True) -> DataFrame:
    """Add order facts and ownership flags to requests with ``actor_id``, ``order_id``.

    Adds ``actor_role``, ``order_exists``, ``order_customer``, ``order_status``
    and ``seller_owns`` (the actor owns a product on one of the order's lines).
    ``narrow`` limits the ownership pairs to the requested orders first (not
    possible when ``req`` is a stream).
    """
    orders = t.shop_orders.select(F.col("id").alias("order_id"),
                                  F.col("customer_id").alias("order_customer"),
                                  F.col("status").alias("order_status"))
    owners = seller_order_owners(t, req if narrow else None).select(
        F.col("owner_id").alias("actor_id"), "order_id", F.lit(True).alias("seller_owns"))
    return (req.join(actor_roles(t), "actor_id", "left")
            .join(orders, "order_id", "left")
            .join(owners, ["actor_id", "order_id"], "left")
            .withColumn("order_exists", F.col("order_customer").isNotNull())
            .withColumn("seller_owns", F.coalesce("seller_owns", F.lit(False))))


def authorize_requests(t: Store) -> DataFrame:
    """Allowed or denied, with a reason, for each request that targets an entity."""
    req = first_copies(t.shop_requests,
                       ["product_deactivate", "product_upsert", "cancel", "status_change"])
    req = req.filter((F.col("kind") != "product_upsert") | (F.col("product_id") > 0))
    is_product = F.col("kind").isin("product_deactivate", "product_upsert")
    req = req.select("request_id", "kind", "actor_id",
                     F.when(is_product, "product").otherwise("order").alias("entity"),
                     F.when(is_product, F.col("product_id")).otherwise(F.col("order_id"))
                     .alias("entity_id"))
    products = t.products.select(F.col("id").alias("entity_id"), F.col("seller_id").alias("product_owner"),
                                 F.lit("product").alias("entity"))
    orders = req.filter(F.col("entity") == "order").select(F.col("entity_id").alias("order_id"))
    order_facts = t.shop_orders.select(F.col("id").alias("entity_id"),
                                       F.col("customer_id").alias("order_customer"),
                                       F.lit("order").alias("entity"))
    owners = seller_order_owners(t, orders).select(
        F.col("owner_id").alias("actor_id"), F.col("order_id").alias("entity_id"),
        F.lit("order").alias("entity"), F.lit(True).alias("seller_owns"))
    joined = (req.join(actor_roles(t), "actor_id", "left")
              .join(products, ["entity", "entity_id"], "left")
              .join(order_facts, ["entity", "entity_id"], "left")
              .join(owners, ["actor_id", "entity", "entity_id"], "left"))
    role = F.col("actor_role")
    found = F.when(F.col("entity") == "product", F.col("product_owner").isNotNull()) \
        .otherwise(F.col("order_customer").isNotNull())
    owns = (
        (role == "admin")
        | ((role == "seller") & (F.col("entity") == "product") & (F.col("product_owner") == F.col("actor_id")))
        | ((role == "seller") & (F.col("entity") == "order") & F.coalesce("seller_owns", F.lit(False)))
        | ((role == "customer") & (F.col("entity") == "order") & (F.col("order_customer") == F.col("actor_id")))
    )
    reason = (F.when(F.col("actor_id").isNull() | role.isNull(), "unknown_actor")
              .when(~found, "not_found")
              .when(~F.coalesce(owns, F.lit(False)), "not_owner")
              .otherwise("ok"))
    return joined.select("request_id", "kind", "actor_id", "entity", "entity_id",
                         (reason == "ok").alias("allowed"), reason.alias("reason"))
