"""Ingest jobs: landed records into clean, typed, deduplicated tables.

Each job has a query form (the clean table as a DataFrame) and a write form that lays the table
out in date and hour partitions with dynamic partition overwrite, so a rerun replaces exactly the
partitions it rewrites and never appends twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netprism.functions.text import digits_long, strip_text
from netprism.functions.time import from_epoch_ms, hour_floor, weekday_sun0
from netprism.operators.relational import dedupe_by_key
from netprism.plans.profiles import flows_by_port_report
from netprism.sources.files import write_table
from netprism.sources.tables import read_table

EST_FORMAT = "yyyy-MM-dd HH:mm:ss"

FLOW_COLUMNS = ["flow_id", "ts", "hour", "ts_est", "src_addr", "dst_addr", "src_port", "dst_port", "proto",
                "flow_count", "bytes", "packets", "syn", "ack", "fin", "rst", "session_id", "duration_ms",
                "ingest_ts"]


def typed_flows(rows: DataFrame) -> DataFrame:
    """Type one batch of landed flow rows (no deduplication): local wall time parsed, duration as a
    long where its trimmed text is digits, and the UTC hour."""
    return rows.select(
        "flow_id", "ts", hour_floor("ts").alias("hour"),
        F.try_to_timestamp(F.col("ts_est"), F.lit(EST_FORMAT)).cast("timestamp_ntz").alias("ts_est"),
        "src_addr", "dst_addr", "src_port", "dst_port", "proto", "flow_count", "bytes", "packets",
        "syn", "ack", "fin", "rst", "session_id", digits_long("duration_ms").alias("duration_ms"), "ingest_ts")


def clean_flows(netflow: DataFrame) -> DataFrame:
    """One typed row per distinct flow_id."""
    return typed_flows(dedupe_by_key(netflow, "flow_id"))


def flow_quarantine(netflow: DataFrame) -> DataFrame:
    """Landed rows whose duration text is present but not digits, with the raw text."""
    return (netflow.where(F.col("duration_ms").isNotNull() & digits_long("duration_ms").isNull())
            .select("flow_id", "ts", F.col("duration_ms").alias("raw_duration_ms"), "ingest_ts"))


def flow_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean flow table: typed, one row per flow."""
    return clean_flows(read_table(spark, base_dir, "netflow"))


FLOW_INGEST_SQL = """
SELECT DISTINCT flow_id, ts, date_trunc('hour', ts) AS hour,
       try_strptime(ts_est, '%Y-%m-%d %H:%M:%S') AS ts_est, src_addr, dst_addr, src_port, dst_port, proto,
       flow_count, bytes, packets, syn, ack, fin, rst, session_id,
       CASE WHEN regexp_full_match(trim(duration_ms), '[0-9]+') THEN TRY_CAST(trim(duration_ms) AS BIGINT) END
         AS duration_ms,
       ingest_ts
FROM netflow
"""


def with_partition_columns(df: DataFrame) -> DataFrame:
    return df.withColumn("date", F.to_date("hour")).withColumn("hr", F.hour("hour"))


def run_flow_ingest(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Write the flow table partitioned by date and hour, and the quarantined rows beside it."""
    nf = read_table(spark, base_dir, "netflow")
    table = os.path.join(out_dir, "flows")
    quarantine = os.path.join(out_dir, "flows_quarantine")
    write_table(with_partition_columns(clean_flows(nf)), table, "overwrite", ["date", "hr"])
    write_table(flow_quarantine(nf).withColumn("date", F.to_date("ts")), quarantine, "overwrite", ["date"])
    return {"table": table, "quarantine": quarantine}


def clean_proxy(log: DataFrame) -> DataFrame:
    return dedupe_by_key(log, "hit_id").select(
        "hit_id", "ts", hour_floor("ts").alias("hour"), "src_addr", "dst_host",
        F.upper(strip_text("conn_proto")).alias("conn_proto"),
        F.upper("method").alias("method"), "url_path", "status", "bytes_p2s")


def proxy_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean proxy table: one row per hit, canonical protocol and method."""
    return clean_proxy(read_table(spark, base_dir, "proxy_log"))


PROXY_INGEST_SQL = """
SELECT DISTINCT hit_id, ts, date_trunc('hour', ts) AS hour, src_addr, dst_host,
       upper(regexp_replace(conn_proto, '^\\s+|\\s+$', '', 'g')) AS conn_proto, upper(method) AS method,
       url_path, status, bytes_p2s
FROM proxy_log
"""


def run_proxy_ingest(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    path = os.path.join(out_dir, "proxy")
    write_table(proxy_ingest(spark, base_dir).withColumn("date", F.to_date("ts")), path, "overwrite", ["date"])
    return path


def wire_event_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wire events with millisecond timestamps, hour buckets, minute and weekday (Sunday 0)."""
    ev = read_table(spark, base_dir, "wire_event").withColumn("ts", from_epoch_ms("ts_ms"))
    return ev.select("event_id", "ts", hour_floor("ts").alias("hour"), F.minute("ts").alias("minute"),
                     weekday_sun0("ts").alias("weekday"), "attributes_bytes", "srv_count", "receiver_port")


WIRE_EVENT_INGEST_SQL = """
SELECT event_id, make_timestamp(ts_ms * 1000) AS ts, date_trunc('hour', make_timestamp(ts_ms * 1000)) AS hour,
       CAST(minute(make_timestamp(ts_ms * 1000)) AS INTEGER) AS minute,
       CAST(dayofweek(make_timestamp(ts_ms * 1000)) AS INTEGER) AS weekday, attributes_bytes, srv_count, receiver_port
FROM wire_event
"""


def export_flows_by_port(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write one data set per destination host and port (a partition folder each; rewriting a key
    replaces only its folder) and return what each holds."""
    fl = clean_flows(read_table(spark, base_dir, "netflow"))
    path = os.path.join(out_dir, "flows_by_port")
    write_table(fl.withColumn("key_addr", F.col("dst_addr")).withColumn("key_port", F.col("dst_port")),
                path, "overwrite", ["key_addr", "key_port"])
    return flows_by_port_report(fl)
