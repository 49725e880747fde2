"""Structured Streaming jobs over landed flow files.

The source is a folder where flow files land (Parquet with the flow schema), picked up oldest
first. Every job keeps a checkpoint, so a stop at any point and a restart resume from the last
committed batch:

* ``stream_flow_ingest``, ``stream_relationships`` and ``stream_novelty_alerts`` deduplicate with
  state bounded by an event-time watermark and write through the exactly-once file sink.
* ``stream_hourly_port_profile`` and ``stream_band_alerts`` aggregate the deduplicated flows by hour
  in the same query. Spark's state holds the open hours, and an hour leaves it once, when the
  watermark has passed its end and no later row can reach it.

The watermark delay is three days plus two hours of margin: flows landing up to three days after
their start are still counted in their own hour. A record without a ``flow_id`` is a heartbeat: it
is no flow, but moves time on. ``close_feed`` lands two of them to close the last hours of a
feed that has ended.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netprism.functions.text import digits_long
from netprism.operators import timeseries as TS
from netprism.plans.alerts import known_keys, score_against
from netprism.plans.common import Z95, ts_literal
from netprism.plans.ingest import typed_flows, with_partition_columns
from netprism.sources.tables import NETFLOW_SCHEMA

LATE_DELAY_HOURS = 74
LATE_DELAY = f"{LATE_DELAY_HOURS} hours"
#: Tasks that write one hour's flows of a micro-batch, and so the files it gets.
TASKS_PER_HOUR = 4


def flow_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(NETFLOW_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def close_feed(spark: SparkSession, source_dir: str, last_hour: str) -> None:
    """Land the heartbeats that close every hour up to ``last_hour`` at the next run."""
    last = dt.datetime.fromisoformat(last_hour)
    beats = [(t,) for t in (last, last + dt.timedelta(hours=LATE_DELAY_HOURS + 2))]
    empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in NETFLOW_SCHEMA if f.name != "ts"]
    (spark.createDataFrame(beats, "ts timestamp_ntz").select("ts", *empty).select(*NETFLOW_SCHEMA.names)
     .coalesce(1).write.mode("append").parquet(source_dir))


def event_time(col: str) -> F.Column:
    """A zone-less UTC wall time as the instant it denotes (watermarks need that type; the session
    time zone is UTC)."""
    return F.col(col).cast("timestamp")


def unique_flows(rows: DataFrame) -> DataFrame:
    """Streaming deduplication of re-delivered flows by ``flow_id`` and ``event_ts``, the time of ``ts``;
    state is dropped once the watermark passes."""
    return (rows.withColumn("event_ts", event_time("ts")).withWatermark("event_ts", LATE_DELAY)
            .dropDuplicates(["flow_id", "event_ts"]))


def _run(writer, available_now: bool, path: str | None = None):
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start(path) if path else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stream_flow_ingest(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                       files_per_batch: int | None = None, available_now: bool = True):
    """Append each newly landed flow once to the flow table, partitioned by date and hour."""
    rows = flow_stream(spark, source_dir, files_per_batch).where("flow_id is not null")
    flows = with_partition_columns(typed_flows(unique_flows(rows)))
    # A few files for each date and hour of a micro-batch instead of one per task, and no hour in one task.
    flows = flows.repartition("date", "hr", F.pmod(F.xxhash64("flow_id"), F.lit(TASKS_PER_HOUR)))
    writer = (flows.writeStream.format("parquet").outputMode("append").partitionBy("date", "hr")
              .option("checkpointLocation", checkpoint_dir))
    return _run(writer, available_now, table_dir)


def relationships_stream(rows: DataFrame) -> DataFrame:
    """Each hourly relationship once; late rows up to the watermark still count in their hour."""
    rel = rows.where("flow_id is not null").select(event_time("ts").alias("_event_ts"), "src_addr", "dst_addr", "dst_port")
    rel = rel.withColumn("_event_hour", F.date_trunc("hour", "_event_ts"))
    return (rel.withWatermark("_event_hour", LATE_DELAY)
            .dropDuplicates(["_event_hour", "src_addr", "dst_addr", "dst_port"])
            .select(F.col("_event_hour").cast("timestamp_ntz").alias("hour"), "src_addr", "dst_addr", "dst_port"))


def stream_relationships(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                         files_per_batch: int | None = None, available_now: bool = True):
    rel = relationships_stream(flow_stream(spark, source_dir, files_per_batch))
    writer = rel.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    return _run(writer, available_now, out_dir)


def store_baseline(baseline: DataFrame, path: str) -> None:
    """Write what novelty scoring needs of the baseline: its sources, and its ports with their relationships."""
    sources, ports = known_keys(baseline)
    sources.write.parquet(f"{path}/sources")
    ports.write.parquet(f"{path}/ports")


def stream_novelty_alerts(spark: SparkSession, source_dir: str, baseline_dir: str, scoring_start: str,
                          out_dir: str, checkpoint_dir: str, files_per_batch: int | None = None,
                          available_now: bool = True):
    """Levels 1-3 for each new relationship at or after ``scoring_start`` against the baseline that
    ``store_baseline`` wrote (stream-static left joins); each alert is written once."""
    rows = flow_stream(spark, source_dir, files_per_batch).where(F.col("ts") >= ts_literal(scoring_start))
    alerts = score_against(relationships_stream(rows), spark.read.parquet(f"{baseline_dir}/sources"),
                           spark.read.parquet(f"{baseline_dir}/ports"))
    writer = alerts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    return _run(writer, available_now, out_dir)


def _hour(window: str = "window") -> F.Column:
    return F.col(f"{window}.start").cast("timestamp_ntz").alias("hour")


def hourly_profile(rows: DataFrame) -> DataFrame:
    """Byte and duration statistics per hour and destination port of each distinct flow."""
    duration = F.coalesce(digits_long("duration_ms"), F.lit(0))
    return (unique_flows(rows).groupBy(F.window("event_ts", "1 hour"), "dst_port")
            .agg(F.count("flow_id").alias("flows"), F.min("bytes").alias("bytes_min"), F.max("bytes").alias("bytes_max"),
                 F.count("bytes").alias("bytes_count"), F.avg("bytes").alias("bytes_mean"), F.avg(duration).alias("duration_mean"))
            .where("flows > 0")
            .select(_hour(), "dst_port", "bytes_min", "bytes_max", "bytes_count", F.bround("bytes_mean", 2).alias("bytes_mean"),
                    F.bround("duration_mean", 2).alias("duration_mean")))


def stream_hourly_port_profile(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                               files_per_batch: int | None = None, available_now: bool = True):
    """Append the profile of every hour to ``out_dir`` once the hour has closed."""
    profile = hourly_profile(flow_stream(spark, source_dir, files_per_batch))
    writer = profile.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    return _run(writer, available_now, out_dir)


def _evaluate_hours(closed: DataFrame, batch_id: int, model: DataFrame, span_start: str, scoring_start: str, work_dir: str) -> None:
    """Keep the counts of the hours that closed in this batch and write their bands.

    Both go to a folder of the batch, which a replay of the batch replaces, so no stop can skip or repeat an hour.
    Hours without a row had no flows.
    """
    spark = closed.sparkSession
    closed.coalesce(1).write.mode("overwrite").parquet(f"{work_dir}/hours/batch={batch_id}")
    counts = spark.read.schema("hour timestamp_ntz, y bigint, batch bigint").parquet(f"{work_dir}/hours").where(F.col("batch") <= batch_id)
    done, last = counts.agg(F.max(F.when(F.col("batch") < batch_id, F.col("hour"))), F.max(F.when(F.col("batch") == batch_id, F.col("hour")))).first()
    first, lags = dt.datetime.fromisoformat(scoring_start), model.select(F.max(F.size("coef"))).first()[0] - 1
    if done is not None:
        first = max(first, done + dt.timedelta(hours=1))
    if last is None or last < first:
        return
    start = max(first - dt.timedelta(hours=lags), dt.datetime.fromisoformat(span_start))
    series = TS.zero_filled(counts.select(F.lit(0).alias("series"), "hour", "y"), ["series"], start.isoformat(sep=" "),
                            int((last - start).total_seconds() // 3600) + 1, key_values=spark.range(1).select(F.lit(0).alias("series")))
    lagged = TS.add_lags(series, ["series"], "t", "y", list(range(1, lags + 1))).where(F.col("hour") >= ts_literal(first.isoformat(sep=" ")))
    half = Z95 * F.sqrt("sigma2")
    (lagged.join(F.broadcast(model), "series")
     .withColumn("yhat", TS.dot(F.col("coef"), [F.lit(1.0), *(F.col(f"lag{i}") for i in range(1, lags + 1))]))
     .select("hour", F.col("y").alias("actual"), "yhat", (F.col("yhat") - half).alias("lower"), (F.col("yhat") + half).alias("upper"))
     .coalesce(1).write.mode("overwrite").parquet(f"{work_dir}/bands/batch={batch_id}"))


def stream_band_alerts(spark: SparkSession, source_dir: str, model: DataFrame, span_start: str, scoring_start: str,
                       work_dir: str, checkpoint_dir: str, files_per_batch: int | None = None,
                       available_now: bool = True):
    """Compare each closed hour's distinct-flow count with the stored AR one-step band.

    ``model`` holds the one row of fitted parameters (``series`` = 0, ``coef``, ``sigma2``). Every closed hour
    from ``scoring_start`` on is evaluated once and kept with its band; alerts are those outside.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        # One row for each hour that closed; computed once, because it comes out of the state.
        batch = batch.persist()
        if not batch.isEmpty():
            _evaluate_hours(batch, batch_id, model, span_start, scoring_start, work_dir)
        batch.unpersist()

    counts = (unique_flows(flow_stream(spark, source_dir, files_per_batch)).groupBy(F.window("event_ts", "1 hour"))
              .agg(F.count("flow_id").alias("y")).select(_hour(), "y"))
    writer = counts.writeStream.outputMode("append").foreachBatch(each).option("checkpointLocation", checkpoint_dir)
    return _run(writer, available_now)


def read_band_alerts(spark: SparkSession, work_dir: str) -> DataFrame:
    """The evaluated hours strictly outside their band, as level-4 alerts."""
    bands = spark.read.schema("hour timestamp_ntz, actual bigint, yhat double, lower double, upper double, batch bigint").parquet(f"{work_dir}/bands")
    outside = (F.col("actual") < F.col("lower")) | (F.col("actual") > F.col("upper"))
    return bands.where(outside).select("hour", "actual", "yhat", "lower", "upper", F.lit(4).alias("level"))
