"""Streaming ingest of the request log.

Each request id is emitted once, from its earliest received copy, however
late later copies come: the first micro-batch that sees an id emits the
copy with the least arrival time among that batch's copies, and later
batches leave out the ids that the sinks already hold. Each emitted request is
routed to the accepted sink or, with its problem ('late', 'unknown_kind',
'missing_actor', 'missing_field'), to the quarantine sink. Sinks are written
per micro-batch id, so a replayed batch overwrites its own output: nothing is
lost or repeated across a stop and restart from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shelflife.sources.requests import problem
from shelflife.sources.tables import SCHEMAS
from shelflife.streaming.common import DEFAULT_DELAY_S, is_on_time, request_stream

SINKS = ["accepted", "quarantine"]


def _earliest_copies(batch: DataFrame) -> DataFrame:
    """One row per request id: the copy received first, and of several at one instant the one that stands first."""
    order = F.struct(F.col("received_at").isNull(), "received_at", "place")
    return (batch.withColumn("place", F.monotonically_increasing_id()).groupBy("request_id")
            .agg(F.min_by(F.struct(*batch.columns), order).alias("copy")).select("copy.*"))


def _ids_before(spark: SparkSession, sink_dir: str, batch_id: int) -> DataFrame:
    """The request ids that the micro-batches before ``batch_id`` emitted."""
    parts = [spark.read.schema("request_id long, batch_id long").parquet(f"{sink_dir}/{name}") for name in SINKS]
    return parts[0].unionByName(parts[1]).filter(F.col("batch_id") < batch_id).select("request_id")


def start_request_ingest(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str,
                         delay_s: int = DEFAULT_DELAY_S, files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream; accepted and quarantined requests land under ``sink_dir``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new = _earliest_copies(batch)
        if batch_id:
            old = _ids_before(batch.sparkSession, sink_dir, batch_id)
            new = new.join(old, new["request_id"].eqNullSafe(old["request_id"]), "left_anti")
        judged = new.withColumn(
            "problem", F.when(~is_on_time(delay_s), F.lit("late")).otherwise(problem(F.col("kind"))))
        judged = judged.withColumn("batch_id", F.lit(batch_id)).persist()
        for name, cond in zip(SINKS, [F.col("problem").isNull(), F.col("problem").isNotNull()], strict=True):
            (judged.filter(cond).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(f"{sink_dir}/{name}"))
        judged.unpersist()

    writer = (request_stream(spark, source_dir, files_per_trigger).writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ingested(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The ingest result so far: one row per request id with its problem."""
    schema = T.StructType(SCHEMAS["shop_requests"].fields + [T.StructField("problem", T.StringType()),
                                                           T.StructField("batch_id", T.LongType())])
    parts = [spark.read.schema(schema).parquet(f"{sink_dir}/{name}") for name in SINKS]
    return parts[0].unionByName(parts[1]).select("request_id", "kind", "ts", "received_at", "problem")
