"""Readers for the landed Parquet tables, with declared schemas.

Every reader takes the folder that holds ``<name>.parquet`` as an argument. Declaring the schema
keeps a job from depending on footer inference and lets the scan prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NETFLOW_SCHEMA = T.StructType([
    T.StructField("flow_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("ts_est", T.StringType()),
    T.StructField("src_addr", T.StringType()),
    T.StructField("dst_addr", T.StringType()),
    T.StructField("src_port", T.IntegerType()),
    T.StructField("dst_port", T.IntegerType()),
    T.StructField("proto", T.IntegerType()),
    T.StructField("flow_count", T.LongType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("packets", T.LongType()),
    T.StructField("syn", T.LongType()),
    T.StructField("ack", T.LongType()),
    T.StructField("fin", T.LongType()),
    T.StructField("rst", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("duration_ms", T.StringType()),
    T.StructField("ingest_ts", T.TimestampNTZType()),
])

PROXY_LOG_SCHEMA = T.StructType([
    T.StructField("hit_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("src_addr", T.StringType()),
    T.StructField("dst_host", T.StringType()),
    T.StructField("conn_proto", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("url_path", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("bytes_p2s", T.LongType()),
])

WIRE_EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("attributes_bytes", T.DoubleType()),
    T.StructField("srv_count", T.DoubleType()),
    T.StructField("receiver_port", T.IntegerType()),
])

HOST_SEGMENT_SCHEMA = T.StructType([
    T.StructField("segment_id", T.IntegerType()),
    T.StructField("range_start", T.StringType()),
    T.StructField("range_end", T.StringType()),
    T.StructField("site", T.StringType()),
    T.StructField("zone", T.StringType()),
])

WATCHLIST_SCHEMA = T.StructType([
    T.StructField("watch_addr", T.StringType()),
    T.StructField("added_on", T.DateType()),
    T.StructField("reason", T.StringType()),
])

WEB_HIT_SCHEMA = T.StructType([
    T.StructField("hit_id", T.LongType()),
    T.StructField("post_visid", T.StringType()),
    T.StructField("cust_visid", T.StringType()),
    T.StructField("visit_num", T.IntegerType()),
    T.StructField("visit_page_num", T.IntegerType()),
    T.StructField("visit_start_time_gmt", T.LongType()),
    T.StructField("hit_time_gmt", T.LongType()),
    T.StructField("date_time", T.TimestampNTZType()),
    T.StructField("channel", T.StringType()),
    T.StructField("page_event", T.StringType()),
    T.StructField("page_event_var2", T.StringType()),
    T.StructField("pagename", T.StringType()),
    T.StructField("prop30", T.StringType()),
    T.StructField("evar4", T.StringType()),
    T.StructField("product_list", T.StringType()),
])

SERVICE_NOTE_SCHEMA = T.StructType([
    T.StructField("svc_note_nbr", T.LongType()),
    T.StructField("cust_ord_nbr", T.StringType()),
    T.StructField("svc_line_nbr", T.IntegerType()),
    T.StructField("str_loc_id", T.IntegerType()),
    T.StructField("svc_note_txt", T.StringType()),
    T.StructField("src_crt_ts", T.TimestampNTZType()),
    T.StructField("src_last_upd_ts", T.TimestampNTZType()),
    T.StructField("crt_user_id", T.StringType()),
    T.StructField("actv_flg", T.StringType()),
    T.StructField("ord_status", T.StringType()),
])

TEXT_MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("message", T.StringType()),
])

EMBEDDINGS_SCHEMA = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType()),
])

SCHEMAS = {
    "netflow": NETFLOW_SCHEMA,
    "proxy_log": PROXY_LOG_SCHEMA,
    "wire_event": WIRE_EVENT_SCHEMA,
    "host_segment": HOST_SEGMENT_SCHEMA,
    "watchlist": WATCHLIST_SCHEMA,
    "web_hit": WEB_HIT_SCHEMA,
    "service_note": SERVICE_NOTE_SCHEMA,
    "text_message": TEXT_MESSAGE_SCHEMA,
    "embeddings": EMBEDDINGS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema (inferred for other tables)."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))
