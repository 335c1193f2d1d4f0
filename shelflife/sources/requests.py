"""The request log: first copies, normalised kinds and well-formedness checks.

Requests can be delivered more than once. Every job reads one row per
``request_id``, the copy received first, and applies requests in
``(ts, request_id)`` order.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = [
    "lock", "set_quantity", "remove_item", "checkout", "cancel", "status_change",
    "alert_set", "alert_remove", "product_upsert", "product_deactivate", "register",
    "toggle_user",
]

# Fields each kind needs before any job will look at it.
REQUIRED_FIELDS = {
    "lock": ["product_id"],
    "set_quantity": ["cart_id", "quantity"],
    "remove_item": ["cart_id"],
    "checkout": ["delivery"],
    "cancel": ["order_id"],
    "status_change": ["order_id", "status"],
    "alert_set": ["product_id", "threshold"],
    "product_upsert": ["listing"],
    "product_deactivate": ["product_id"],
    "register": ["signup"],
    "toggle_user": ["target_user_id"],
}

# All fields that a kind sets beside its actor, time and channel.
FIELDS = {
    **REQUIRED_FIELDS,
    "cancel": ["order_id", "note"],
    "status_change": ["order_id", "status", "note"],
    "alert_remove": ["alert_id", "product_id"],
    "product_upsert": ["product_id", "listing"],
}


def normal_kind(kind: Column) -> Column:
    """Kinds compare trimmed and lower-cased."""
    return F.lower(F.trim(kind))


def first_copies(requests: DataFrame, kinds: Iterable[str] | None = None,
                 with_copies: bool = False) -> DataFrame:
    """One row per ``request_id``: its earliest received copy, kind normalised.

    An aggregate on ``request_id`` (map-side partial aggregation, no hot keys)
    keeps the least ``(received_at, kind, ...)`` struct: copies that arrived at
    the same instant are ordered by kind and then by their other columns in
    schema order, NULLs first, so the choice is deterministic. A request counts
    as one of ``kinds`` only if its first copy is of such a kind. Copies of
    other kinds still compete, but travel without their payload. Fields that
    none of ``kinds`` sets are not read, and are NULL.
    """
    df = requests.withColumn("kind", normal_kind(F.col("kind")))
    others = [c for c in df.columns if c not in ("request_id", "received_at", "kind")]
    unread = []
    if kinds is not None:
        used = {"actor_id", "ts", "channel"}.union(*[FIELDS[k] for k in kinds])
        unread = [c for c in others if c not in used]
        others = [c for c in others if c in used]
        wanted = F.col("kind").isin(list(kinds))
        df = df.withColumns({c: F.when(wanted, F.col(c)) for c in others})
    aggs = [F.min(F.struct("received_at", "kind", *others)).alias("__first")]
    if with_copies:
        aggs.append(F.count(F.lit(1)).cast("int").alias("copies"))
    out = df.groupBy("request_id").agg(*aggs)
    if kinds is not None:
        out = out.filter(F.col("__first.kind").isin(list(kinds)))
    cols = ["request_id", "__first.received_at", *[
        F.lit(None).cast(df.schema[c].dataType).alias(c) if c in unread else f"__first.{c}"
        for c in df.columns if c not in ("request_id", "received_at")]]
    if with_copies:
        cols.append("copies")
    return out.select(*cols)


def problem(kind: Column) -> Column:
    """The first well-formedness failure of a (normalised) request, else NULL."""
    expr = F.when(~F.coalesce(kind.isin(KINDS), F.lit(False)), F.lit("unknown_kind"))
    expr = expr.when(F.col("actor_id").isNull() & (kind != "register"), F.lit("missing_actor"))
    missing = F.lit(False)
    for k, fields in REQUIRED_FIELDS.items():
        cond = F.lit(False)
        for f in fields:
            cond = cond | F.col(f).isNull()
        missing = missing | ((kind == k) & cond)
    missing = missing | ((kind == "alert_remove") & F.col("alert_id").isNull()
                         & F.col("product_id").isNull())
    return expr.when(missing, F.lit("missing_field")).otherwise(F.lit(None).cast("string"))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicated requests with their copy count and well-formedness problem."""
    first = first_copies(requests, with_copies=True)
    return first.select("request_id", "kind", "ts", "received_at", "copies",
                        problem(F.col("kind")).alias("problem"))


def accepted_and_quarantined(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the first copies into well-formed requests and quarantined ones."""
    first = first_copies(requests, with_copies=True).withColumn("problem", problem(F.col("kind")))
    return (first.filter(F.col("problem").isNull()).drop("problem"),
            first.filter(F.col("problem").isNotNull()))
