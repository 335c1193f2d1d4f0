"""Discount alerts: "tell me when this product reaches N% off".

Alerts compare the display discount (the full cap once a product has no
life left) with their target, and latch once fired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.functions import pricing
from shelflife.functions.sequence import number_within
from shelflife.functions.timecalc import TimeLike, at, floor_div, plus_seconds, seconds_between
from shelflife.sources.tables import Store

ALERT_COLUMNS = ["id", "user_id", "product_id", "target_discount", "triggered", "created_at"]


def _with_product(t: Store, alerts: DataFrame) -> DataFrame:
    products = t.products.select(F.col("id").alias("product_id"), "name", "category_id",
                                 "listed_at", "expires_at")
    cats = t.categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    return alerts.join(products, "product_id").join(cats, "category_id")


def alert_status(t: Store, as_of: TimeLike, user: int | None = None) -> DataFrame:
    """Each alert with its product, current display discount and fired state."""
    now = at(as_of)
    alerts = t.rush_alerts.withColumnRenamed("id", "alert_id")
    if user is not None:
        alerts = alerts.filter(F.col("user_id") == F.lit(user))
    current = pricing.display_discount(F.col("listed_at"), F.col("expires_at"), now)
    fired = F.col("triggered") | (F.col("current_discount") >= F.col("target_discount"))
    rows = (_with_product(t, alerts).withColumn("current_discount", current)
            .select("alert_id", "user_id", "product_id", "name", "category_name",
                    "target_discount", "current_discount",
                    pricing.countdown(seconds_between(now, F.col("expires_at"))).alias("countdown"),
                    fired.alias("effective"), F.col("triggered").alias("stored"), "created_at"))
    ranked = number_within(rows, ["user_id"], [F.col("created_at").desc_nulls_last(), F.col("alert_id").desc()],
                           "position")
    return ranked.select("alert_id", "user_id", "product_id", "name", "category_name", "target_discount",
                         "current_discount", "countdown", F.col("effective").alias("triggered"),
                         (F.col("effective") & ~F.col("stored")).alias("newly_fired"), "position")


def trigger_alerts(t: Store, as_of: TimeLike, alerts: DataFrame | None = None
                   ) -> tuple[DataFrame, DataFrame]:
    """Fire and latch alerts whose display discount reached the target.

    Returns (newly fired alerts, the alerts table with the latches set).
    """
    now = at(as_of)
    base = alerts if alerts is not None else t.rush_alerts
    current = pricing.display_discount(F.col("listed_at"), F.col("expires_at"), now)
    fired = (_with_product(t, base.filter(~F.col("triggered")).withColumnRenamed("id", "alert_id"))
             .withColumn("current_discount", current)
             .filter(F.col("current_discount") >= F.col("target_discount"))
             .select("alert_id", "user_id", "product_id", "target_discount", "current_discount"))
    latched = (base.join(fired.select(F.col("alert_id").alias("id"), F.lit(True).alias("__fired")),
                         "id", "left")
               .withColumn("triggered", F.col("triggered") | F.coalesce("__fired", F.lit(False)))
               .select(*ALERT_COLUMNS))
    return fired, latched


def alert_fire_schedule(t: Store) -> DataFrame:
    """For each armed alert, the exact second its target discount is reached.

    With life L and target t in 1..90, the display discount first reaches t
    at listed_at + ceil((2t - 1) * L / 180) seconds.
    """
    alerts = t.rush_alerts.filter(~F.col("triggered")).withColumnRenamed("id", "alert_id")
    rows = _with_product(t, alerts)
    life = seconds_between(F.col("listed_at"), F.col("expires_at"))
    target = F.col("target_discount")
    no_life = F.col("listed_at").isNull() | (life <= 0)
    offset = floor_div((2 * target.cast("long") - 1) * life + 179, F.lit(180))
    crossing = (F.when(no_life, F.lit(None).cast("timestamp_ntz"))
                .when(target <= 0, F.col("listed_at"))
                .when(target <= pricing.MAX_DISCOUNT, plus_seconds(F.col("listed_at"), offset)))
    fire = (F.when(F.col("crossing_at").isNull(),
                   F.when(no_life & (target <= pricing.MAX_DISCOUNT), F.col("created_at")))
            .when(F.col("created_at").isNull(), F.col("crossing_at"))
            .otherwise(F.greatest("created_at", "crossing_at")))
    return (rows.withColumn("crossing_at", crossing)
            .select("alert_id", "target_discount", "crossing_at", fire.alias("fire_at")))
