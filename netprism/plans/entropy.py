"""Entropy queries over the flow table: hourly degree entropies, their port and ratio forms,
byte-share entropy of wire events, and the per-site and egress variants built on host segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netprism.functions.time import hour_floor, minute_bucket, from_epoch_ms
from netprism.operators import entropy as E
from netprism.operators.segments import join_ranges, inside_ranges
from netprism.plans.common import flows, flows_with_hour
from netprism.sources.tables import read_table


def in_degree_entropy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly entropy of the in-degree distribution (distinct sources per destination)."""
    out = E.degree_entropy(flows_with_hour(spark, base_dir), "hour", node="dst_addr", peer="src_addr")
    return out.select("hour", "entropy", F.col("nodes").alias("destinations"), "distinct_degrees",
                      F.col("pairs").alias("src_dst_pairs"))


IN_DEGREE_ENTROPY_SQL = """
WITH e AS (SELECT DISTINCT date_trunc('hour', ts) AS hour, dst_addr, src_addr FROM netflow),
deg AS (SELECT hour, dst_addr, count(*) AS d FROM e GROUP BY hour, dst_addr),
h AS (SELECT hour, d, count(*) AS n FROM deg GROUP BY hour, d),
t AS (SELECT hour, sum(n) AS big_n, count(*) AS k, sum(d * n) AS pairs FROM h GROUP BY hour)
SELECT t.hour,
       CASE WHEN t.k = 1 THEN 0.0
            ELSE -sum((h.n / t.big_n) * ln(h.n / t.big_n)) / ln(t.k) END AS entropy,
       t.big_n::BIGINT AS destinations, t.k AS distinct_degrees, t.pairs::BIGINT AS src_dst_pairs
FROM t JOIN h USING (hour)
GROUP BY t.hour, t.big_n, t.k, t.pairs
"""


def out_degree_entropy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly entropy of the out-degree distribution (distinct destinations per source)."""
    out = E.degree_entropy(flows_with_hour(spark, base_dir), "hour", node="src_addr", peer="dst_addr")
    return out.select("hour", "entropy", F.col("nodes").alias("sources"), "distinct_degrees",
                      F.col("pairs").alias("src_dst_pairs"))


OUT_DEGREE_ENTROPY_SQL = """
WITH e AS (SELECT DISTINCT date_trunc('hour', ts) AS hour, src_addr, dst_addr FROM netflow),
deg AS (SELECT hour, src_addr, count(*) AS d FROM e GROUP BY hour, src_addr),
h AS (SELECT hour, d, count(*) AS n FROM deg GROUP BY hour, d),
t AS (SELECT hour, sum(n) AS big_n, count(*) AS k, sum(d * n) AS pairs FROM h GROUP BY hour)
SELECT t.hour,
       CASE WHEN t.k = 1 THEN 0.0
            ELSE -sum((h.n / t.big_n) * ln(h.n / t.big_n)) / ln(t.k) END AS entropy,
       t.big_n::BIGINT AS sources, t.k AS distinct_degrees, t.pairs::BIGINT AS src_dst_pairs
FROM t JOIN h USING (hour)
GROUP BY t.hour, t.big_n, t.k, t.pairs
"""


def in_degree_port_entropy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host-and-port in-degree entropy: distinct source ports per (dst, dst port, src)."""
    out = E.port_degree_entropy(flows_with_hour(spark, base_dir), "hour", host="dst_addr",
                                host_port="dst_port", peer="src_addr", counted="src_port")
    return out.select("hour", "entropy", "renormalized_entropy",
                      F.col("pairs").alias("dst_port_pairs"), "triples", "distinct_values")


_PORT_ENTROPY_SQL = """
WITH q AS (SELECT DISTINCT date_trunc('hour', ts) AS hour, {host}, {host_port}, {peer}, {counted}
           FROM netflow),
tr AS (SELECT hour, {host}, {host_port}, {peer}, count({counted}) AS d
       FROM q GROUP BY hour, {host}, {host_port}, {peer}),
pr AS (SELECT hour, count(*) AS big_p
       FROM (SELECT DISTINCT hour, {host}, {host_port} FROM tr) GROUP BY hour),
h AS (SELECT hour, d, count(*) AS m FROM tr GROUP BY hour, d),
t AS (SELECT hour, sum(m) AS big_m, count(*) AS k FROM h GROUP BY hour)
SELECT t.hour,
       CASE WHEN t.k = 1 THEN 0.0
            ELSE -sum((h.m / pr.big_p) * ln(h.m / pr.big_p)) / ln(t.k) END AS entropy,
       CASE WHEN t.k = 1 THEN 0.0
            ELSE -sum((h.m / t.big_m) * ln(h.m / t.big_m)) / ln(t.k) END AS renormalized_entropy,
       pr.big_p AS {pairs_name}, t.big_m::BIGINT AS triples, t.k AS distinct_values
FROM t JOIN h USING (hour) JOIN pr USING (hour)
GROUP BY t.hour, t.big_m, t.k, pr.big_p
"""

IN_DEGREE_PORT_ENTROPY_SQL = _PORT_ENTROPY_SQL.format(
    host="dst_addr", host_port="dst_port", peer="src_addr", counted="src_port", pairs_name="dst_port_pairs")


def out_degree_port_entropy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host-and-port out-degree entropy: distinct destination ports per (src, src port, dst)."""
    out = E.port_degree_entropy(flows_with_hour(spark, base_dir), "hour", host="src_addr",
                                host_port="src_port", peer="dst_addr", counted="dst_port")
    return out.select("hour", "entropy", "renormalized_entropy",
                      F.col("pairs").alias("src_port_pairs"), "triples", "distinct_values")


OUT_DEGREE_PORT_ENTROPY_SQL = _PORT_ENTROPY_SQL.format(
    host="src_addr", host_port="src_port", peer="dst_addr", counted="dst_port", pairs_name="src_port_pairs")


def source_ratio_entropy(spark: SparkSession, base_dir: str) -> DataFrame:
    """The earlier ratio measure: distinct sources per destination over the hour's flow rows."""
    return E.source_ratio_entropy(flows(spark, base_dir, "hour", "src_addr", "dst_addr"))


SOURCE_RATIO_ENTROPY_SQL = """
WITH f AS (SELECT DISTINCT flow_id, date_trunc('hour', ts) AS hour, src_addr, dst_addr FROM netflow),
r AS (SELECT hour, count(*) AS flow_rows, count(DISTINCT dst_addr) AS destinations,
             count(DISTINCT src_addr) AS sources FROM f GROUP BY hour),
s AS (SELECT hour, dst_addr, count(DISTINCT src_addr) AS srcs FROM f GROUP BY hour, dst_addr)
SELECT r.hour,
       CASE WHEN r.destinations = 1 THEN 0.0
            ELSE -sum((s.srcs / r.flow_rows) * ln(s.srcs / r.flow_rows)) / ln(r.destinations) END AS entropy,
       r.flow_rows, r.destinations, r.sources
FROM r JOIN s USING (hour)
GROUP BY r.hour, r.flow_rows, r.destinations, r.sources
"""


def byte_share_entropy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly entropy of each wire event's share of the hour's bytes."""
    events = read_table(spark, base_dir, "wire_event").withColumn("hour", hour_floor(from_epoch_ms("ts_ms")))
    out = E.share_entropy(events, "hour", "attributes_bytes")
    return out.select("hour", "entropy", "events", F.col("total").alias("total_bytes"))


BYTE_SHARE_ENTROPY_SQL = """
WITH e AS (SELECT date_trunc('hour', make_timestamp(ts_ms * 1000)) AS hour, attributes_bytes AS b
           FROM wire_event WHERE attributes_bytes IS NOT NULL),
t AS (SELECT hour, count(*) AS n, sum(b) AS total FROM e GROUP BY hour)
SELECT t.hour,
       CASE WHEN t.total = 0 THEN NULL
            WHEN t.n = 1 THEN 0.0
            ELSE -sum(CASE WHEN e.b > 0 THEN (e.b / t.total) * ln(e.b / t.total) ELSE 0 END) / ln(t.n)
       END AS entropy,
       t.n AS events, t.total AS total_bytes
FROM t JOIN e USING (hour)
GROUP BY t.hour, t.n, t.total
"""


def egress_entropy_5min(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-minute in-degree entropy of TCP and UDP flows from demilitarised-zone hosts."""
    segments = read_table(spark, base_dir, "host_segment").where(F.col("zone") == "dmz")
    nf = flows_with_hour(spark, base_dir).where(F.col("proto").isin(6, 17))
    chosen = inside_ranges(nf, "src_addr", segments).withColumn("bucket", minute_bucket("ts", 5))
    out = E.degree_entropy(chosen, "bucket", node="dst_addr", peer="src_addr")
    return out.select("bucket", "entropy", F.col("nodes").alias("destinations"), "distinct_degrees")


def _addr_num_sql(col: str) -> str:
    parts = f"string_split(trim({col}), '.')"
    return (f"(CAST({parts}[1] AS BIGINT) * 16777216 + CAST({parts}[2] AS BIGINT) * 65536"
            f" + CAST({parts}[3] AS BIGINT) * 256 + CAST({parts}[4] AS BIGINT))")


EGRESS_ENTROPY_5MIN_SQL = f"""
WITH rng AS (SELECT {_addr_num_sql('range_start')} AS lo, {_addr_num_sql('range_end')} AS hi
             FROM host_segment WHERE zone = 'dmz'),
f AS (SELECT DISTINCT time_bucket(INTERVAL 5 MINUTE, ts) AS bucket, n.dst_addr, n.src_addr
      FROM netflow n
      WHERE n.proto IN (6, 17)
        AND EXISTS (SELECT 1 FROM rng WHERE {_addr_num_sql('n.src_addr')} BETWEEN rng.lo AND rng.hi)),
deg AS (SELECT bucket, dst_addr, count(*) AS d FROM f GROUP BY bucket, dst_addr),
h AS (SELECT bucket, d, count(*) AS n FROM deg GROUP BY bucket, d),
t AS (SELECT bucket, sum(n) AS big_n, count(*) AS k FROM h GROUP BY bucket)
SELECT t.bucket,
       CASE WHEN t.k = 1 THEN 0.0
            ELSE -sum((h.n / t.big_n) * ln(h.n / t.big_n)) / ln(t.k) END AS entropy,
       t.big_n::BIGINT AS destinations, t.k AS distinct_degrees
FROM t JOIN h USING (bucket)
GROUP BY t.bucket, t.big_n, t.k
"""


def entropy_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly, per-protocol in-degree entropy with byte, flow and packet totals: the model features.

    One pass over the distinct flows gives the entropy and the totals (the degree chain carries
    the sums); distinct sources come from the landed rows, which copies cannot change.
    """
    fl = flows(spark, base_dir, "hour", "proto", "src_addr", "dst_addr", "bytes", "packets", "flow_count")
    carry = {"bytes": F.col("bytes"), "packets": F.col("packets"), "flow_count": F.col("flow_count"),
             "flows": F.lit(1).cast("bigint")}
    ent = E.degree_entropy(fl, "hour", node="dst_addr", peer="src_addr", by=("proto",), carry=carry)
    sources = (flows_with_hour(spark, base_dir).select("hour", "proto", "src_addr").distinct()
               .groupBy("hour", "proto").agg(F.count(F.lit(1)).alias("sources")))
    # Both sides hold one row per (hour, proto).
    return (ent.join(sources, ["hour", "proto"])
            .select("hour", "proto", "entropy", "bytes", "packets", "flow_count", "flows",
                    F.col("nodes").alias("destinations"), "sources"))


ENTROPY_FEATURE_TABLE_SQL = """
WITH f AS (SELECT DISTINCT flow_id, date_trunc('hour', ts) AS hour, proto, src_addr, dst_addr,
                  bytes, packets, flow_count FROM netflow),
e AS (SELECT DISTINCT hour, proto, dst_addr, src_addr FROM f),
deg AS (SELECT hour, proto, dst_addr, count(*) AS d FROM e GROUP BY ALL),
h AS (SELECT hour, proto, d, count(*) AS n FROM deg GROUP BY ALL),
t AS (SELECT hour, proto, sum(n) AS big_n, count(*) AS k FROM h GROUP BY ALL),
ent AS (SELECT t.hour, t.proto,
               CASE WHEN t.k = 1 THEN 0.0
                    ELSE -sum((h.n / t.big_n) * ln(h.n / t.big_n)) / ln(t.k) END AS entropy
        FROM t JOIN h USING (hour, proto) GROUP BY t.hour, t.proto, t.k, t.big_n),
tot AS (SELECT hour, proto, sum(bytes)::BIGINT AS bytes, sum(packets)::BIGINT AS packets,
               sum(flow_count)::BIGINT AS flow_count, count(*) AS flows,
               count(DISTINCT dst_addr) AS destinations, count(DISTINCT src_addr) AS sources
        FROM f GROUP BY hour, proto)
SELECT tot.hour, tot.proto, ent.entropy, bytes, packets, flow_count, flows, destinations, sources
FROM tot JOIN ent USING (hour, proto)
"""


def segment_in_degree_entropy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly in-degree entropy per site, over flows into that site's hosts.

    Sites are resolved from the segment ranges by a block-keyed range join; overlapping ranges
    of one site and re-delivered copies count once (distinct site and flow).
    """
    segments = read_table(spark, base_dir, "host_segment")
    fl = flows_with_hour(spark, base_dir).select("flow_id", "hour", "src_addr", "dst_addr")
    per_site = join_ranges(fl, "dst_addr", segments, range_cols=("site",)).distinct()
    # The degree chain carries the flow count, so the range join runs once.
    ent = E.degree_entropy(per_site, "hour", node="dst_addr", peer="src_addr", by=("site",),
                           carry={"flows": F.lit(1).cast("bigint")})
    return ent.select("site", "hour", "entropy", F.col("nodes").alias("destinations"), "flows")


SEGMENT_IN_DEGREE_ENTROPY_SQL = f"""
WITH rng AS (SELECT site, {_addr_num_sql('range_start')} AS lo, {_addr_num_sql('range_end')} AS hi
             FROM host_segment),
f AS (SELECT DISTINCT r.site, n.flow_id, date_trunc('hour', n.ts) AS hour, n.src_addr, n.dst_addr
      FROM netflow n JOIN rng r ON {_addr_num_sql('n.dst_addr')} BETWEEN r.lo AND r.hi),
e AS (SELECT DISTINCT site, hour, dst_addr, src_addr FROM f),
deg AS (SELECT site, hour, dst_addr, count(*) AS d FROM e GROUP BY ALL),
h AS (SELECT site, hour, d, count(*) AS n FROM deg GROUP BY ALL),
t AS (SELECT site, hour, sum(n) AS big_n, count(*) AS k FROM h GROUP BY ALL),
c AS (SELECT site, hour, count(*) AS flows FROM f GROUP BY ALL)
SELECT t.site, t.hour,
       CASE WHEN t.k = 1 THEN 0.0
            ELSE -sum((h.n / t.big_n) * ln(h.n / t.big_n)) / ln(t.k) END AS entropy,
       t.big_n::BIGINT AS destinations, c.flows
FROM t JOIN h USING (site, hour) JOIN c USING (site, hour)
GROUP BY t.site, t.hour, t.big_n, t.k, c.flows
"""
