"""Alert sets and removals, applied as if one at a time, then firing.

Per (user, product) an alert either exists or not. An accepted set always
leaves it existing and a removal always leaves it gone, so whether it exists
before an event is decided by the previous event's type alone: a ``lag``
window per pair, not a per-row loop. New alert ids follow the order of the
creating requests across the whole batch.

An alert id in a removal names an alert of the snapshot; an alert created in
the same batch is removed by product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflife.functions.sequence import number_rows, with_max_id
from shelflife.functions.timecalc import TimeLike
from shelflife.operators.access import actor_roles
from shelflife.operators.alerts import ALERT_COLUMNS, trigger_alerts
from shelflife.session import checkpoint_dir
from shelflife.sources.requests import first_copies
from shelflife.sources.tables import Store

PAIR = ["user_id", "product_id"]
MIN_TARGET, MAX_TARGET = 10, 90


def _sets(t: Store) -> DataFrame:
    """alert_set requests with static validity, keyed by (actor, product)."""
    req = first_copies(t.shop_requests, ["alert_set"])
    products = t.products.select(F.col("id").alias("product_id"), F.lit(True).alias("__product_ok"))
    judged = req.join(actor_roles(t), "actor_id", "left").join(products, "product_id", "left")
    ok = ((F.col("actor_role") == "customer") & F.col("threshold").between(MIN_TARGET, MAX_TARGET)
          & F.coalesce("__product_ok", F.lit(False)))
    return judged.select("request_id", "ts", F.col("actor_id").alias("user_id"), "product_id",
                         "threshold", F.coalesce(ok, F.lit(False)).alias("ok"),
                         F.lit("set").alias("op"), F.lit(None).cast("long").alias("by_id"))


def _removals(t: Store) -> DataFrame:
    """alert_remove requests resolved to the (user, product) pair they target."""
    req = first_copies(t.shop_requests, ["alert_remove"])
    by_id = t.rush_alerts.select(F.col("id").alias("alert_id"), F.col("user_id").alias("__owner"),
                                 F.col("product_id").alias("__pid"))
    r = req.join(by_id, "alert_id", "left")
    use_id = F.col("alert_id").isNotNull()
    owned = use_id & (F.col("__owner") == F.col("actor_id"))
    user = F.when(use_id, F.when(owned, F.col("actor_id"))).otherwise(F.col("actor_id"))
    product = F.when(use_id, F.when(owned, F.col("__pid"))).otherwise(F.col("product_id"))
    resolved = user.isNotNull() & product.isNotNull()
    return r.select("request_id", "ts", user.alias("user_id"), product.alias("product_id"),
                    F.lit(None).cast("int").alias("threshold"), resolved.alias("ok"),
                    F.lit("remove").alias("op"),
                    F.when(use_id, F.col("alert_id")).alias("by_id"))


def _replay(t: Store, events: DataFrame) -> DataFrame:
    """Outcome of each event given the pair's existence before it.

    Adds ``existed`` (the pair's alert existed just before the event) and
    ``applied`` (a set was accepted, or a removal deleted a row).
    """
    initial = t.rush_alerts.select(*PAIR, F.lit(True).alias("__initial"))
    live = events.filter(F.col("ok")).join(initial, PAIR, "left")
    w = Window.partitionBy(*PAIR).orderBy("ts", "request_id")
    # A removal by snapshot id only counts while the snapshot alert is still the
    # pair's alert, i.e. as the pair's first removal; later ones are no-ops.
    removal_no = F.sum(F.when(F.col("op") == "remove", 1).otherwise(0)).over(
        w.rowsBetween(Window.unboundedPreceding, 0))
    live = live.withColumn("__removal_no", removal_no)
    stale = (F.col("op") == "remove") & F.col("by_id").isNotNull() & (F.col("__removal_no") > 1)
    live = live.withColumn("__stale", stale)
    effective = live.filter(~F.col("__stale"))
    prev = F.lag("op").over(w)
    effective = effective.withColumn(
        "existed", F.when(prev.isNull(), F.coalesce("__initial", F.lit(False))).otherwise(prev == "set"))
    effective = effective.withColumn(
        "applied", (F.col("op") == "set") | ((F.col("op") == "remove") & F.col("existed")))
    stale_rows = live.filter(F.col("__stale")).select(
        *effective.drop("existed", "applied").columns).withColumn("existed", F.lit(True)) \
        .withColumn("applied", F.lit(False))
    replayed = effective.unionByName(stale_rows).drop("__removal_no", "__stale", "__initial")
    # Outcomes, new ids and the final table all read the replay; keep one copy.
    checkpoint_dir(t.spark)
    return replayed.checkpoint()


def _final_table(t: Store, judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Number creations and build the alerts table after all events.

    Returns (creations with their new ids, new alerts table).
    """
    creations = judged.filter((F.col("op") == "set") & ~F.col("existed"))
    creations = number_rows(with_max_id(creations, t.rush_alerts, "__max"), ["ts", "request_id"],
                            "alert_id", start=F.col("__max"))
    applied = judged.filter(F.col("applied")).join(
        creations.select("request_id", "alert_id"), "request_id", "left")
    last = applied.groupBy(*PAIR).agg(
        F.max(F.struct("ts", "request_id", "op", "threshold")).alias("last"),
        F.max(F.when(F.col("alert_id").isNotNull(),
                     F.struct("ts", "request_id", "alert_id"))).alias("born"))
    current = t.rush_alerts.join(last, PAIR, "left")
    untouched = current.filter(F.col("last").isNull()).select(*ALERT_COLUMNS)
    kept = (current.filter(F.col("last").isNotNull() & (F.col("last.op") == "set") & F.col("born").isNull())
            .select("id", *PAIR, F.col("last.threshold").alias("target_discount"),
                    F.lit(False).alias("triggered"), "created_at"))
    reborn = (last.filter((F.col("last.op") == "set") & F.col("born").isNotNull())
              .select(F.col("born.alert_id").alias("id"), *PAIR,
                      F.col("last.threshold").alias("target_discount"), F.lit(False).alias("triggered"),
                      F.col("born.ts").alias("created_at")))
    table = untouched.unionByName(kept).unionByName(reborn).select(*ALERT_COLUMNS)
    return creations, table


def _current_ids(t: Store, judged: DataFrame, creations: DataFrame) -> DataFrame:
    """The id of the pair's alert right after each accepted set."""
    with_new = judged.join(creations.select("request_id", F.col("alert_id").alias("__new")), "request_id", "left")
    w = (Window.partitionBy(*PAIR).orderBy("ts", "request_id")
         .rowsBetween(Window.unboundedPreceding, 0))
    latest_new = F.last("__new", ignorenulls=True).over(w)
    initial = t.rush_alerts.select(*PAIR, F.col("id").alias("__initial_id"))
    return (with_new.withColumn("__latest", latest_new).join(initial, PAIR, "left")
            .withColumn("alert_id", F.coalesce("__latest", "__initial_id")))


def upsert_alerts(t: Store) -> tuple[DataFrame, DataFrame]:
    """Apply alert sets: (outcomes, new alerts table)."""
    sets = _sets(t)
    judged = _replay(t, sets)
    creations, table = _final_table(t, judged)
    ids = _current_ids(t, judged, creations)
    outcomes = (sets.select("request_id")
                .join(ids.select("request_id", "existed", "alert_id"), "request_id", "left")
                .select("request_id",
                        F.when(F.col("existed").isNull(), "rejected")
                        .when(~F.col("existed"), "created").otherwise("updated").alias("outcome"),
                        "alert_id"))
    return outcomes, table


def remove_alerts(t: Store) -> tuple[DataFrame, DataFrame]:
    """Apply alert removals: (outcomes, new alerts table)."""
    removals = _removals(t)
    judged = _replay(t, removals)
    _, table = _final_table(t, judged)
    initial = t.rush_alerts.select(*PAIR, F.col("id").alias("removed_alert_id"))
    done = judged.filter(F.col("applied")).join(initial, PAIR).select("request_id", "removed_alert_id")
    outcomes = (removals.select("request_id").join(done, "request_id", "left")
                .select("request_id",
                        F.when(F.col("removed_alert_id").isNotNull(), "removed").otherwise("rejected")
                        .alias("outcome"), "removed_alert_id"))
    return outcomes, table


def alert_run(t: Store, as_of: TimeLike) -> tuple[DataFrame, DataFrame]:
    """Sets and removals together in order, then firing at ``as_of``.

    Returns (one row per alert of the final table, the final alerts table).
    """
    judged = _replay(t, _sets(t).unionByName(_removals(t)))
    _, table = _final_table(t, judged)
    fired, latched = trigger_alerts(t, as_of, table)
    result = (latched.join(fired.select(F.col("alert_id").alias("id"), F.lit(True).alias("fired_now")),
                           "id", "left")
              .select(F.col("id").alias("alert_id"), "user_id", "product_id", "target_discount",
                      "triggered", F.coalesce("fired_now", F.lit(False)).alias("fired_now")))
    return result, latched
