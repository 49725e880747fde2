"""Reports over a week of traffic: what each source did, and byte quantiles from stored hourly summaries."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netprism.functions.text import strip_text
from netprism.operators.relational import broadcast_if_small
from netprism.operators.segments import join_ranges
from netprism.plans.common import SCORING_START, SPAN_END, SPAN_START, flows, netflow, ts_literal
from netprism.plans.profiles import _addr_num_sql
from netprism.session import checkpoint_root
from netprism.sources.tables import read_table

#: Values that a byte summary keeps of each level. Twice the rank error this allows is far below one percent.
SUMMARY_SIZE = 2048


def source_week_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row for each source active in the latest week: traffic, novelty, watched contacts, proxy use and sites."""
    start = ts_literal(SCORING_START)
    baseline = netflow(spark, base_dir).where(F.col("ts") < start)
    known_ports = baseline.select("dst_port").distinct().withColumn("known_port", F.lit(True))
    watched = (read_table(spark, base_dir, "watchlist").select(strip_text("watch_addr").alias("dst_addr")).distinct()
               .withColumn("watched", F.lit(True)))
    # One row for each contact of a source, so a busy source's flows are added up where they are read.
    contacts = (flows(spark, base_dir, "src_addr", "dst_addr", "dst_port", "bytes", where=F.col("ts") >= start)
                .groupBy("src_addr", "dst_addr", "dst_port").agg(F.count(F.lit(1)).alias("flows"), F.sum("bytes").alias("bytes"))
                .join(broadcast_if_small(known_ports), "dst_port", "left").join(broadcast_if_small(watched), "dst_addr", "left"))
    traffic = contacts.groupBy("src_addr").agg(
        F.sum("flows").alias("flows"), F.sum("bytes").alias("bytes"), F.count_distinct("dst_addr").alias("destinations"),
        F.count_distinct(F.when(F.col("known_port").isNull(), F.col("dst_port"))).alias("new_ports"),
        F.sum(F.when(F.col("watched"), F.col("flows")).otherwise(0)).alias("watched_flows"))
    hits = (read_table(spark, base_dir, "proxy_log").where(F.col("ts") >= start).select("hit_id", "src_addr").distinct()
            .groupBy("src_addr").agg(F.count(F.lit(1)).alias("proxy_hits")))
    sites = (join_ranges(traffic.select("src_addr"), "src_addr", read_table(spark, base_dir, "host_segment"), range_cols=("site",))
             .groupBy("src_addr").agg(F.array_sort(F.collect_set("site")).alias("sites")))
    old = baseline.select("src_addr").distinct().withColumn("known", F.lit(True))
    return (traffic.join(old, "src_addr", "left").join(hits, "src_addr", "left").join(sites, "src_addr", "left")
            .select("src_addr", F.col("known").isNull().alias("new_source"), "flows", "bytes", "destinations", "new_ports", "watched_flows",
                    F.coalesce("proxy_hits", F.lit(0)).alias("proxy_hits"), F.coalesce("sites", F.array().cast("array<string>")).alias("sites")))


SOURCE_WEEK_REPORT_SQL = f"""
WITH f AS (SELECT DISTINCT flow_id, src_addr, dst_addr, dst_port, bytes FROM netflow WHERE ts >= TIMESTAMP '2026-03-23 00:00:00'),
b AS (SELECT src_addr, dst_port FROM netflow WHERE ts < TIMESTAMP '2026-03-23 00:00:00'),
s AS (SELECT src_addr, count(*) AS flows, sum(bytes)::BIGINT AS bytes, count(DISTINCT dst_addr) AS destinations,
             count(DISTINCT dst_port) FILTER (dst_port NOT IN (SELECT dst_port FROM b)) AS new_ports,
             count(*) FILTER (dst_addr IN (SELECT trim(watch_addr) FROM watchlist)) AS watched_flows FROM f GROUP BY src_addr),
rng AS (SELECT site, {_addr_num_sql('range_start')} AS lo, {_addr_num_sql('range_end')} AS hi FROM host_segment)
SELECT src_addr, src_addr NOT IN (SELECT src_addr FROM b) AS new_source, flows, bytes, destinations, new_ports, watched_flows,
       (SELECT count(DISTINCT hit_id) FROM proxy_log p WHERE p.src_addr = s.src_addr AND p.ts >= TIMESTAMP '2026-03-23 00:00:00') AS proxy_hits,
       coalesce((SELECT list_sort(list(DISTINCT site)) FROM rng WHERE {_addr_num_sql('s.src_addr')} BETWEEN lo AND hi), []) AS sites
FROM s
"""


def store_byte_summaries(spark: SparkSession, base_dir: str, path: str) -> None:
    """Write one summary of flow bytes for each hour and destination port: a mergeable quantile sketch and the number of flows."""
    summary = F.kll_sketch_agg_bigint("bytes", F.lit(SUMMARY_SIZE)).alias("summary")
    (flows(spark, base_dir, "hour", "dst_port", "bytes").groupBy("hour", "dst_port").agg(F.count(F.lit(1)).alias("n"), summary)
     .write.parquet(path))


def trailing_quantiles(summaries: DataFrame, first_day: str, last_day: str, days: int = 7) -> DataFrame:
    """``day, dst_port, n, p25, p50, p75`` of each day and those before it, ``days`` in all, from hourly summaries alone."""
    daily = summaries.groupBy(F.to_date("hour").alias("of"), "dst_port").agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint("summary", F.lit(SUMMARY_SIZE)).alias("summary"))
    weeks = (daily.withColumn("day", F.explode(F.sequence("of", F.date_add("of", days - 1))))
             .where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
             .groupBy("day", "dst_port").agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint("summary", F.lit(SUMMARY_SIZE)).alias("summary")))
    return weeks.select("day", "dst_port", "n", *[F.kll_sketch_get_quantile_bigint("summary", F.lit(p / 100)).cast("double").alias(f"p{p}") for p in (25, 50, 75)])


def rolling_byte_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles of flow bytes per port over each trailing week, answered from summaries that are stored once."""
    path = f"{checkpoint_root(spark)}/byte-summaries-{uuid.uuid4().hex}"
    store_byte_summaries(spark, base_dir, path)
    return trailing_quantiles(spark.read.parquet(path), SPAN_START[:10], SPAN_END[:10])
