"""Writing store tables as a new snapshot folder, and reading one back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.sources.tables import SCHEMAS

# Tables laid out by month of a time column; NULL times get their own partition.
MONTH_PARTITIONS = {"shop_orders": "created_at", "order_tracking": "changed_at"}
MONTH = "month"


def write_table(df: DataFrame, path: str, name: str) -> None:
    """Write one table under ``path/name`` with its declared column types."""
    schema = SCHEMAS.get(name)
    out = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]) if schema else df
    target = f"{path.rstrip('/')}/{name}"
    if name in MONTH_PARTITIONS:
        # A month's rows meet in a few tasks first, so that not every task writes a file for every month.
        (out.withColumn(MONTH, F.date_format(F.col(MONTH_PARTITIONS[name]), "yyyy-MM"))
         .hint("rebalance", F.col(MONTH))
         .write.mode("errorifexists").partitionBy(MONTH).parquet(target))
    else:
        out.write.mode("errorifexists").parquet(target)


def read_written(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table written by :func:`write_table` with its declared schema."""
    target = f"{path.rstrip('/')}/{name}"
    schema = SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(target)
    df = spark.read.schema(schema).parquet(target)  # an empty partitioned table has no file to infer from
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def write_snapshot(spark: SparkSession, tables: dict[str, DataFrame], path: str) -> DataFrame:
    """Write every given table into the new folder ``path``; never overwrites.

    Returns (table_name, row_count) counted from what was written.
    """
    for name, df in tables.items():
        write_table(df, path, name)
    counts = [read_written(spark, path, name).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name in tables]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out
