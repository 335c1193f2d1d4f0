"""Declared schemas of the store tables and a loader that reads them with those types."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ID = T.LongType()
MONEY = T.DecimalType(10, 2)
PERCENT = T.DecimalType(5, 2)
TS = T.TimestampNTZType()
STR = T.StringType()
INT = T.IntegerType()
BOOL = T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "accounts": _schema(
        ("id", ID), ("name", STR), ("email", STR), ("role", STR), ("phone", STR),
        ("address", STR), ("is_active", BOOL), ("created_at", TS),
    ),
    "categories": _schema(("id", ID), ("name", STR), ("description", STR), ("created_at", TS)),
    "products": _schema(
        ("id", ID), ("seller_id", ID), ("category_id", ID), ("name", STR), ("description", STR),
        ("base_price", MONEY), ("stock", INT), ("listed_at", TS), ("expires_at", TS),
        ("is_active", BOOL),
    ),
    "price_tiers": _schema(
        ("id", ID), ("product_id", ID), ("hours_before_expiry", INT), ("discount_pct", PERCENT),
        ("created_at", TS),
    ),
    "cart_locks": _schema(
        ("id", ID), ("customer_id", ID), ("product_id", ID), ("quantity", INT),
        ("locked_price", MONEY), ("lock_expires_at", TS), ("created_at", TS),
    ),
    "shop_orders": _schema(
        ("id", ID), ("customer_id", ID), ("total_amount", MONEY), ("status", STR),
        ("delivery_name", STR), ("delivery_phone", STR), ("delivery_address", STR),
        ("delivery_city", STR), ("notes", STR), ("created_at", TS),
    ),
    "order_lines": _schema(
        ("id", ID), ("order_id", ID), ("product_id", ID), ("product_name", STR),
        ("quantity", INT), ("unit_price", MONEY), ("discount_pct", PERCENT),
    ),
    "payments": _schema(
        ("id", ID), ("order_id", ID), ("amount", MONEY), ("method", STR), ("status", STR),
        ("transaction_ref", STR), ("paid_at", TS),
    ),
    "rush_alerts": _schema(
        ("id", ID), ("user_id", ID), ("product_id", ID), ("target_discount", INT),
        ("triggered", BOOL), ("created_at", TS),
    ),
    "order_tracking": _schema(
        ("id", ID), ("order_id", ID), ("status", STR), ("note", STR), ("changed_by", ID),
        ("changed_at", TS),
    ),
    "shop_requests": _schema(
        ("request_id", ID), ("actor_id", ID), ("kind", STR), ("ts", TS), ("received_at", TS),
        ("product_id", ID), ("cart_id", ID), ("order_id", ID), ("alert_id", ID),
        ("quantity", INT), ("threshold", INT), ("status", STR), ("channel", STR), ("note", STR),
        ("target_user_id", ID),
        ("delivery", _schema(("name", STR), ("phone", STR), ("address", STR), ("city", STR),
                             ("notes", STR))),
        ("listing", _schema(("name", STR), ("description", STR), ("category_id", ID),
                            ("base_price", MONEY), ("stock", INT), ("expires_at", TS),
                            ("seller_id", ID))),
        ("signup", _schema(("name", STR), ("email", STR), ("role", STR))),
    ),
}

STORE_TABLES = [
    "accounts", "categories", "products", "price_tiers", "cart_locks", "shop_orders",
    "order_lines", "payments", "rush_alerts", "order_tracking",
]
ALL_TABLES = STORE_TABLES + ["shop_requests"]


class Store:
    """The store tables of one snapshot, as lazy DataFrames addressed by name."""

    def __init__(self, spark: SparkSession, frames: dict[str, DataFrame]):
        self.spark = spark
        self.frames = dict(frames)

    def __getattr__(self, name: str) -> DataFrame:
        frames = self.__dict__.get("frames", {})
        if name in frames:
            return frames[name]
        raise AttributeError(name)

    def __getitem__(self, name: str) -> DataFrame:
        return self.frames[name]

    def replace(self, **frames: DataFrame) -> "Store":
        """A new bundle with some tables swapped for changed versions."""
        merged = dict(self.frames)
        merged.update(frames)
        return Store(self.spark, merged)


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table's parquet with its declared schema (column pruning and
    filter pushdown still reach the scan)."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{path.rstrip('/')}/{name}.parquet")


def load_store(spark: SparkSession, path: str, tables: Iterable[str] | None = None) -> Store:
    """Load the store tables (and the request log) of a snapshot folder."""
    names = list(tables) if tables is not None else ALL_TABLES
    return Store(spark, {name: read_table(spark, path, name) for name in names})
