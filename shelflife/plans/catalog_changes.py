"""Product creates, edits and soft deletes, applied as if one at a time.

Acceptance of a product request never depends on an earlier request's
outcome except through product existence (an edit or deactivation may target
a product created earlier in the same batch), because edits never change a
product's seller. So the serial result is computed with joins: number the
accepted inserts first, then judge edits and deactivations against the
products that exist at their time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife.functions.sequence import number_rows, with_max_id
from shelflife.functions.text import FORM_WHITESPACE, is_blank, trim_chars
from shelflife.functions.timecalc import TimeLike
from shelflife.operators.access import actor_roles
from shelflife.operators.catalog import PRODUCT_COLUMNS, deactivate_expired
from shelflife.sources.requests import first_copies
from shelflife.sources.tables import Store


def _before(ts_a: Column, rid_a: Column, ts_b: Column, rid_b: Column) -> Column:
    """(ts_a, rid_a) comes strictly before (ts_b, rid_b)."""
    return (ts_a < ts_b) | ((ts_a == ts_b) & (rid_a < rid_b))


def _upserts(t: Store, products: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Judge product_upsert requests against ``products``.

    Returns (outcomes, new product rows with their creating request's order,
    the last accepted edit per product).
    """
    listing = F.col("listing")
    cats = t.categories.select(F.col("id").alias("__cat"), F.lit(True).alias("__cat_ok"))
    req = (requests.join(actor_roles(t), "actor_id", "left")
           .join(cats, listing["category_id"] == F.col("__cat"), "left"))
    valid = (listing.isNotNull() & ~is_blank(listing["name"]) & F.coalesce("__cat_ok", F.lit(False))
             & (listing["base_price"] > 0) & (F.coalesce(listing["stock"], F.lit(0)) >= 0)
             & listing["expires_at"].isNotNull())
    staff = F.col("actor_role").isin("seller", "admin")
    is_edit = F.col("product_id") > 0
    req = req.withColumn("__ok", F.coalesce(valid & staff, F.lit(False)))

    # Inserts: the seller is the admin's choice if given, else the actor; it must exist.
    seller = F.when((F.col("actor_role") == "admin") & listing["seller_id"].isNotNull(),
                    listing["seller_id"]).otherwise(F.col("actor_id"))
    accounts = t.accounts.select(F.col("id").alias("__seller"))
    inserts = (req.filter(F.col("__ok") & ~F.coalesce(is_edit, F.lit(False)))
               .withColumn("__seller", seller)
               .join(accounts, "__seller", "left_semi"))
    inserts = number_rows(with_max_id(inserts, products, "__max"), ["ts", "request_id"], "new_id",
                          start=F.col("__max"))
    new_rows = inserts.select(
        F.col("new_id").alias("id"), F.col("__seller").alias("seller_id"),
        listing["category_id"].alias("category_id"),
        trim_chars(listing["name"], FORM_WHITESPACE).alias("name"),
        F.coalesce(trim_chars(listing["description"], FORM_WHITESPACE), F.lit("")).alias("description"),
        listing["base_price"].alias("base_price"),
        F.coalesce(listing["stock"], F.lit(0)).alias("stock"), F.col("ts").alias("listed_at"),
        listing["expires_at"].alias("expires_at"), F.lit(True).alias("is_active"),
        F.col("ts").alias("born_ts"), F.col("request_id").alias("born_rid"))

    # Edits: the product must exist at the request's time and be the actor's (or any, for admins).
    owners = (products.select("id", "seller_id", F.lit(None).cast("timestamp_ntz").alias("born_ts"),
                              F.lit(None).cast("long").alias("born_rid"))
              .unionByName(new_rows.select("id", "seller_id", "born_ts", "born_rid"))
              .select(F.col("id").alias("product_id"), F.col("seller_id").alias("__owner"),
                      "born_ts", "born_rid"))
    edits = req.filter(F.col("__ok") & F.coalesce(is_edit, F.lit(False))).join(owners, "product_id")
    exists = F.col("born_ts").isNull() | _before(F.col("born_ts"), F.col("born_rid"), F.col("ts"),
                                                 F.col("request_id"))
    mine = (F.col("actor_role") == "admin") | (F.col("__owner") == F.col("actor_id"))
    edits = edits.filter(exists & mine)
    last_edit = edits.groupBy("product_id").agg(F.max(F.struct(
        "ts", "request_id",
        trim_chars(listing["name"], FORM_WHITESPACE).alias("name"),
        listing["category_id"].alias("category_id"), listing["base_price"].alias("base_price"),
        F.coalesce(listing["stock"], F.lit(0)).alias("stock"),
        listing["expires_at"].alias("expires_at"),
        F.coalesce(trim_chars(listing["description"], FORM_WHITESPACE), F.lit("")).alias("description"),
    )).alias("edit"))

    outcomes = (requests.select("request_id", "product_id", "ts", "kind")
                .join(inserts.select("request_id", F.col("new_id")), "request_id", "left")
                .join(edits.select("request_id", F.lit(True).alias("__edited")), "request_id", "left")
                .select("request_id", "kind", "ts",
                        F.when(F.col("new_id").isNotNull(), "inserted")
                        .when(F.col("__edited"), "updated").otherwise("rejected").alias("outcome"),
                        F.coalesce("new_id", "product_id").alias("product_id")))
    return outcomes, new_rows, last_edit


def _apply_edits(products: DataFrame, new_rows: DataFrame, last_edit: DataFrame) -> DataFrame:
    base = products.select(*PRODUCT_COLUMNS).unionByName(new_rows.select(*PRODUCT_COLUMNS))
    e = F.col("edit")
    edited = base.join(last_edit.withColumnRenamed("product_id", "id"), "id", "left")
    replaced = [F.when(e.isNotNull(), e[c]).otherwise(F.col(c)).alias(c)
                for c in ["name", "category_id", "base_price", "stock", "expires_at", "description"]]
    return edited.select("id", "seller_id", *replaced, "listed_at", "is_active").select(*PRODUCT_COLUMNS)


def _deactivations(t: Store, owners: DataFrame, requests: DataFrame) -> DataFrame:
    """Judge deactivation requests against products existing at their time."""
    req = requests.join(actor_roles(t), "actor_id", "left").join(owners, "product_id", "left")
    exists = F.col("__owner").isNotNull() & (
        F.col("born_ts").isNull()
        | _before(F.col("born_ts"), F.col("born_rid"), F.col("ts"), F.col("request_id")))
    ok = exists & ((F.col("actor_role") == "admin")
                   | ((F.col("actor_role") == "seller") & (F.col("__owner") == F.col("actor_id"))))
    return req.select("request_id", "kind", "ts", "product_id",
                      F.when(F.coalesce(ok, F.lit(False)), "accepted").otherwise("rejected").alias("outcome"))


def _owners(products: DataFrame, new_rows: DataFrame | None = None) -> DataFrame:
    owners = products.select(F.col("id").alias("product_id"), F.col("seller_id").alias("__owner"),
                             F.lit(None).cast("timestamp_ntz").alias("born_ts"),
                             F.lit(None).cast("long").alias("born_rid"))
    if new_rows is not None:
        owners = owners.unionByName(new_rows.select(
            F.col("id").alias("product_id"), F.col("seller_id").alias("__owner"), "born_ts", "born_rid"))
    return owners


def _deactivate(products: DataFrame, decided: DataFrame) -> DataFrame:
    off = (decided.filter(F.col("outcome") == "accepted").select(F.col("product_id").alias("id"))
           .distinct().withColumn("__off", F.lit(True)))
    return (products.join(off, "id", "left")
            .withColumn("is_active", F.col("is_active") & ~F.coalesce("__off", F.lit(False)))
            .select(*PRODUCT_COLUMNS))


def upsert_products(t: Store) -> tuple[DataFrame, DataFrame]:
    """Apply product create/edit requests: (outcomes, new products table)."""
    req = first_copies(t.shop_requests, ["product_upsert"])
    outcomes, new_rows, last_edit = _upserts(t, t.products, req)
    return (outcomes.select("request_id", "outcome", "product_id"),
            _apply_edits(t.products, new_rows, last_edit))


def deactivate_products(t: Store) -> tuple[DataFrame, DataFrame]:
    """Apply soft deletes by owners or admins: (outcomes, new products table)."""
    req = first_copies(t.shop_requests, ["product_deactivate"])
    decided = _deactivations(t, _owners(t.products), req)
    return decided.select("request_id", "product_id", "outcome"), _deactivate(t.products, decided)


def catalog_maintenance(t: Store, as_of: TimeLike) -> tuple[DataFrame, DataFrame]:
    """Sweep expired listings, then apply the batch's product requests in order.

    Returns (one outcome per request, the new products table).
    """
    swept, _ = deactivate_expired(t, as_of)
    upserts = first_copies(t.shop_requests, ["product_upsert"])
    outcomes, new_rows, last_edit = _upserts(t, swept, upserts)
    edited = _apply_edits(swept, new_rows, last_edit)
    offs = first_copies(t.shop_requests, ["product_deactivate"])
    decided = _deactivations(t, _owners(swept, new_rows), offs)
    result = (outcomes.select("request_id", "kind", "outcome", "product_id")
              .unionByName(decided.select("request_id", "kind", "outcome", "product_id")))
    return result, _deactivate(edited, decided)
