"""The time-decayed discount and the display helpers built on it.

A product's price falls linearly over its life, from 0% off at listing to
at most ``MAX_DISCOUNT`` percent off at expiry. The percent is rounded to an
integer (half up) before it is applied, and money stays exact decimal.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelflife.functions.timecalc import floor_div, seconds_between

MAX_DISCOUNT = 90
CENT = Decimal("0.01")


def _clamp(value: Column, low: int, high: int) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def _rounded_share(scale: int, elapsed: Column, life: Column) -> Column:
    """round_half_up(scale * elapsed / life) for life > 0, in integers."""
    return floor_div(2 * scale * elapsed + life, 2 * life)


def listed_discount(listed_at: Column, expires_at: Column, as_of: Column,
                    cap: int = MAX_DISCOUNT) -> Column:
    """The discount of the live-product listing.

    NULL when the life is zero or ``listed_at`` is unknown, ``cap`` when the
    life is negative, else the rounded share of life elapsed, clamped.
    """
    life = seconds_between(listed_at, expires_at)
    elapsed = seconds_between(listed_at, as_of)
    return (
        F.when(listed_at.isNull() | (life == 0), F.lit(None).cast("int"))
        .when(life < 0, F.lit(cap))
        .otherwise(_clamp(_rounded_share(cap, elapsed, life), 0, cap))
        .cast("int")
    )


def display_discount(listed_at: Column, expires_at: Column, as_of: Column,
                     cap: int = MAX_DISCOUNT) -> Column:
    """The discount shown on cards and used by alerts: ``cap`` when the life
    is not positive or unknown, so an expired product shows the full cap."""
    life = seconds_between(listed_at, expires_at)
    elapsed = seconds_between(listed_at, as_of)
    return (
        F.when(listed_at.isNull() | (life <= 0), F.lit(cap))
        .otherwise(_clamp(_rounded_share(cap, elapsed, life), 0, cap))
        .cast("int")
    )


def life_used_pct(listed_at: Column, expires_at: Column, as_of: Column) -> Column:
    """Percent of the listing's life already used, 0 to 100 (100 if no life)."""
    life = seconds_between(listed_at, expires_at)
    elapsed = seconds_between(listed_at, as_of)
    return (
        F.when(listed_at.isNull() | (life <= 0), F.lit(100))
        .otherwise(_clamp(_rounded_share(100, elapsed, life), 0, 100))
        .cast("int")
    )


def price_after(base_price: Column, percent_off: Column) -> Column:
    """``base_price`` less ``percent_off`` percent, rounded half up to cents."""
    return F.round(base_price * (F.lit(100) - percent_off) * F.lit(CENT), 2).cast("decimal(10,2)")


def countdown(seconds_left: Column) -> Column:
    """Short countdown text: Expired, Ns, Nm, Nh Nm or Nd left (floors)."""
    s = seconds_left
    return (
        F.when(s <= 0, F.lit("Expired"))
        .when(s < 60, F.format_string("%ds left", s))
        .when(s < 3600, F.format_string("%dm left", floor_div(s, F.lit(60))))
        .when(s < 86400, F.format_string("%dh %dm left", floor_div(s, F.lit(3600)),
                                         floor_div(F.pmod(s, F.lit(3600)), F.lit(60))))
        .otherwise(F.format_string("%dd left", floor_div(s, F.lit(86400))))
    )
