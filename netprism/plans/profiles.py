"""Flow profiling queries: rollups, per-port statistics, crosstabs, scans, samples and reports."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netprism.functions.addr import ipv4_prefix24
from netprism.functions.ports import COUNT_BANDS, count_band, port_class, port_group
from netprism.functions.text import digits_long, strip_text
from netprism.functions.time import day_of, minute_bucket
from netprism.operators.relational import broadcast_if_small, sample_n
from netprism.operators.segments import expand_host_ranges as expand_ranges_op
from netprism.operators.segments import outside_ranges
from netprism.operators.stats import describe, exact_quantiles
from netprism.plans.common import flows, flows_with_hour, netflow
from netprism.plans.entropy import _addr_num_sql
from netprism.sources.tables import read_table

#: Flows that belong to a TCP session.
TCP_SESSION = "proto = 6 AND session_id IS NOT NULL"


# ---------------------------------------------------------------- rollups


def relationship_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly TCP-session flows and bytes per destination, port and source, for sources outside
    every internal segment range."""
    segments = read_table(spark, base_dir, "host_segment")
    fl = flows(spark, base_dir, "hour", "dst_addr", "dst_port", "src_addr", "bytes", where=TCP_SESSION)
    return (outside_ranges(fl, "src_addr", segments)
            .groupBy("hour", "dst_addr", "dst_port", "src_addr")
            .agg(F.count(F.lit(1)).alias("flows"), F.sum("bytes").alias("bytes")))


RELATIONSHIP_ROLLUP_SQL = f"""
WITH rng AS (SELECT {_addr_num_sql('range_start')} AS lo, {_addr_num_sql('range_end')} AS hi FROM host_segment),
f AS (SELECT DISTINCT flow_id, ts, dst_addr, dst_port, src_addr, bytes FROM netflow
      WHERE proto = 6 AND session_id IS NOT NULL)
SELECT date_trunc('hour', ts) AS hour, dst_addr, dst_port, src_addr, count(*) AS flows, sum(bytes)::BIGINT AS bytes
FROM f
WHERE NOT EXISTS (SELECT 1 FROM rng WHERE {_addr_num_sql('f.src_addr')} BETWEEN rng.lo AND rng.hi)
GROUP BY ALL
"""


def watchlist_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flows to watch-listed hosts (trimmed, each address once), per host."""
    watch = (read_table(spark, base_dir, "watchlist")
             .select(strip_text("watch_addr").alias("watch_addr")).where(F.col("watch_addr").isNotNull()).distinct())
    fl = flows(spark, base_dir, "dst_addr", "src_addr", "bytes", "ts")
    hits = fl.join(broadcast_if_small(watch), fl["dst_addr"] == watch["watch_addr"], "inner")
    return (hits.groupBy("watch_addr")
            .agg(F.count(F.lit(1)).alias("flows"), F.sum("bytes").alias("bytes"),
                 F.count_distinct("src_addr").alias("sources"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


WATCHLIST_HITS_SQL = """
WITH w AS (SELECT DISTINCT trim(watch_addr) AS watch_addr FROM watchlist),
f AS (SELECT DISTINCT flow_id, dst_addr, src_addr, bytes, ts FROM netflow)
SELECT w.watch_addr, count(*) AS flows, sum(bytes)::BIGINT AS bytes, count(DISTINCT src_addr) AS sources,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM f JOIN w ON f.dst_addr = w.watch_addr
GROUP BY w.watch_addr
"""


def port_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean flow count and resets, and whole-number mean bytes and packets, per destination port."""
    return (flows(spark, base_dir, "dst_port", "flow_count", "rst", "bytes", "packets").groupBy("dst_port")
            .agg(F.count(F.lit(1)).alias("flows"),
                 F.avg("flow_count").alias("mean_flow_count"),
                 F.avg("rst").alias("mean_rst"),
                 F.round(F.avg("bytes"), 0).alias("mean_bytes"),
                 F.round(F.avg("packets"), 0).alias("mean_packets")))


PORT_AVERAGES_SQL = """
WITH f AS (SELECT DISTINCT flow_id, dst_port, flow_count, rst, bytes, packets FROM netflow)
SELECT dst_port, count(*) AS flows, avg(flow_count) AS mean_flow_count, avg(rst) AS mean_rst,
       round(avg(bytes), 0) AS mean_bytes, round(avg(packets), 0) AS mean_packets
FROM f GROUP BY dst_port
"""


def hour_of_day_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flows, bytes and active days per protocol and UTC hour of day, pooled over days."""
    fl = flows(spark, base_dir, "proto", "ts", "bytes")
    return (fl.groupBy("proto", F.hour("ts").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("flows"), F.sum("bytes").alias("bytes"),
                 F.count_distinct(day_of("ts")).alias("days")))


HOUR_OF_DAY_PROFILE_SQL = """
WITH f AS (SELECT DISTINCT flow_id, proto, ts, bytes FROM netflow)
SELECT proto, CAST(hour(ts) AS INTEGER) AS hour_of_day, count(*) AS flows, sum(bytes)::BIGINT AS bytes,
       count(DISTINCT CAST(ts AS DATE)) AS days
FROM f GROUP BY ALL
"""


def connection_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct hourly connections with the source port dropped: source ports used per relationship."""
    tuples = flows_with_hour(spark, base_dir).select(
        "hour", "src_addr", "dst_addr", "src_port", "dst_port", "proto").distinct()
    return (tuples.groupBy("hour", "src_addr", "dst_addr", "dst_port", "proto")
            .agg(F.count(F.lit(1)).alias("distinct_freq")))


CONNECTION_COUNTS_SQL = """
WITH t AS (SELECT DISTINCT date_trunc('hour', ts) AS hour, src_addr, dst_addr, src_port, dst_port, proto
           FROM netflow)
SELECT hour, src_addr, dst_addr, dst_port, proto, count(*) AS distinct_freq FROM t GROUP BY ALL
"""


def describe_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of bytes and packets per protocol."""
    fl = flows(spark, base_dir, "proto", "bytes", "packets")
    long = fl.select("proto", F.inline(F.array(
        F.struct(F.lit("bytes").alias("measure"), F.col("bytes").cast("double").alias("x")),
        F.struct(F.lit("packets").alias("measure"), F.col("packets").cast("double").alias("x")))))
    return describe(long, ["proto", "measure"], "x")


DESCRIBE_FLOWS_SQL = """
WITH f AS (SELECT DISTINCT flow_id, proto, bytes, packets FROM netflow),
l AS (SELECT proto, 'bytes' AS measure, bytes::DOUBLE AS x FROM f
      UNION ALL SELECT proto, 'packets', packets::DOUBLE FROM f)
SELECT proto, measure, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q75,
       max(x) AS max
FROM l GROUP BY proto, measure
"""


def byte_quantiles_per_port(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of flow bytes per UTC date and destination port."""
    fl = flows(spark, base_dir, "ts", "dst_port", "bytes").withColumn("day", day_of("ts"))
    return exact_quantiles(fl, ["day", "dst_port"], "bytes", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


BYTE_QUANTILES_PER_PORT_SQL = """
WITH f AS (SELECT DISTINCT flow_id, ts, dst_port, bytes FROM netflow)
SELECT CAST(ts AS DATE) AS day, dst_port, count(*) AS n,
       quantile_cont(bytes, 0.5) AS p50, quantile_cont(bytes, 0.9) AS p90, quantile_cont(bytes, 0.99) AS p99
FROM f GROUP BY ALL
"""


def byte_histogram(spark: SparkSession, base_dir: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of log10(1 + bytes) per protocol; empty bins are kept with n = 0."""
    fl = flows(spark, base_dir, "proto", "bytes").select("proto", F.log10(F.col("bytes") + 1).alias("x"))
    rng = fl.groupBy("proto").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    width = F.col("hi") - F.col("lo")
    binned = (fl.join(broadcast_if_small(rng), "proto")
              .withColumn("bin", F.when(width == 0, F.lit(1)).otherwise(
                  F.least(F.floor((F.col("x") - F.col("lo")) * bins / width) + 1, F.lit(bins)).cast("int")))
              .groupBy("proto", "bin").agg(F.count(F.lit(1)).alias("n")))
    grid = rng.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    grid = (grid.withColumn("bin_lo", F.when(width == 0, F.col("lo"))
                            .otherwise(F.col("lo") + (F.col("bin") - 1) * width / bins))
                .withColumn("bin_hi", F.when(width == 0, F.col("lo"))
                            .otherwise(F.col("lo") + F.col("bin") * width / bins)))
    return (grid.join(binned, ["proto", "bin"], "left")
            .select("proto", "bin", "bin_lo", "bin_hi", F.coalesce("n", F.lit(0)).alias("n")))


BYTE_HISTOGRAM_SQL = """
WITH f AS (SELECT DISTINCT flow_id, proto, log10(bytes + 1) AS x FROM netflow),
r AS (SELECT proto, min(x) AS lo, max(x) AS hi FROM f GROUP BY proto),
b AS (SELECT f.proto,
             CASE WHEN r.hi = r.lo THEN 1
                  ELSE least(CAST(floor((f.x - r.lo) * 10 / (r.hi - r.lo)) AS INTEGER) + 1, 10) END AS bin
      FROM f JOIN r USING (proto)),
c AS (SELECT proto, bin, count(*) AS n FROM b GROUP BY ALL),
g AS (SELECT r.proto, s.bin, r.lo, r.hi FROM r, (SELECT unnest(range(1, 11)) AS bin) s)
SELECT g.proto, CAST(g.bin AS INTEGER) AS bin,
       CASE WHEN g.hi = g.lo THEN g.lo ELSE g.lo + (g.bin - 1) * (g.hi - g.lo) / 10 END AS bin_lo,
       CASE WHEN g.hi = g.lo THEN g.lo ELSE g.lo + g.bin * (g.hi - g.lo) / 10 END AS bin_hi,
       coalesce(c.n, 0) AS n
FROM g LEFT JOIN c ON g.proto = c.proto AND g.bin = c.bin
"""


def byte_density(spark: SparkSession, base_dir: str, points: int = 101) -> DataFrame:
    """Gaussian kernel density of log10(1 + bytes) on an even grid of ``points`` points.

    The bandwidth is ``s·n^(-1/5)``. Flows are first counted per distinct value, then each value
    adds its weighted kernel to the fixed grid; the per-grid-point sums combine map-side, so the
    shuffle carries at most ``points`` rows per task.
    """
    fl = flows(spark, base_dir, "bytes").select(F.log10(F.col("bytes") + 1).alias("x"))
    stats = fl.agg(F.count("x").alias("n"), F.stddev_samp("x").alias("s"),
                   F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    n, s, lo, hi = stats["n"], stats["s"], stats["lo"], stats["hi"]
    idx = spark.range(points).select(F.col("id").cast("int").alias("i"))
    if not n:
        return idx.select("i", F.lit(None).cast("double").alias("x"), F.lit(None).cast("double").alias("density"))
    step = (hi - lo) / (points - 1)
    h = (s or 0.0) * n ** (-0.2)
    if not h:
        return idx.select("i", (F.lit(lo) + F.col("i") * F.lit(step)).alias("x"),
                          F.lit(None).cast("double").alias("density"))
    vc = fl.groupBy("x").agg(F.count(F.lit(1)).alias("w"))
    norm = 1.0 / (h * math.sqrt(2 * math.pi) * n)
    contrib = vc.select(F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(points - 1)),
        lambda i: F.col("w") * F.exp(-F.pow((F.lit(lo) + i * F.lit(step) - F.col("x")) / F.lit(h), 2) / 2),
    )).alias("i", "k"))
    dens = contrib.groupBy("i").agg((F.sum("k") * F.lit(norm)).alias("density"))
    return (idx.join(dens, "i", "left")
            .select("i", (F.lit(lo) + F.col("i") * F.lit(step)).alias("x"),
                    F.coalesce("density", F.lit(0.0)).alias("density")))


BYTE_DENSITY_SQL = """
WITH f AS (SELECT DISTINCT flow_id, log10(bytes + 1) AS x FROM netflow),
s AS (SELECT count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS lo, max(x) AS hi FROM f),
g AS (SELECT CAST(i AS INTEGER) AS i, s.lo + i * (s.hi - s.lo) / 100 AS x, s.h, s.n
      FROM (SELECT unnest(range(0, 101)) AS i) r, s)
SELECT g.i, g.x,
       CASE WHEN g.h = 0 THEN NULL
            ELSE avg(exp(-pow((g.x - f.x) / g.h, 2) / 2) / (g.h * sqrt(2 * pi()))) END AS density
FROM g, f GROUP BY g.i, g.x, g.h
"""


def hourly_port_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly byte statistics and mean duration per destination port (means to 2 decimals, half even)."""
    fl = flows(spark, base_dir, "hour", "dst_port", "bytes", "duration_ms").withColumn("_dur", F.coalesce(digits_long("duration_ms"), F.lit(0)))
    return (fl.groupBy("hour", "dst_port")
            .agg(F.min("bytes").alias("bytes_min"), F.max("bytes").alias("bytes_max"),
                 F.count("bytes").alias("bytes_count"),
                 F.bround(F.avg("bytes"), 2).alias("bytes_mean"),
                 F.bround(F.avg("_dur"), 2).alias("duration_mean")))


HOURLY_PORT_PROFILE_SQL = """
WITH f AS (SELECT DISTINCT flow_id, ts, dst_port, bytes,
                  CASE WHEN regexp_full_match(trim(duration_ms), '[0-9]+') THEN CAST(trim(duration_ms) AS BIGINT)
                       ELSE 0 END AS dur
           FROM netflow)
SELECT date_trunc('hour', ts) AS hour, dst_port, min(bytes) AS bytes_min, max(bytes) AS bytes_max,
       count(bytes) AS bytes_count, round_even(avg(bytes), 2) AS bytes_mean, round_even(avg(dur), 2) AS duration_mean
FROM f GROUP BY ALL
"""


def reconcile_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row-count reconciliation: landed rows, distinct flows, and the sum of hourly distinct flows.

    One pass: copies are counted per (flow, hour), then a single global aggregate reads those counts.
    """
    per_flow_hour = (flows_with_hour(spark, base_dir).groupBy("flow_id", "hour")
                     .agg(F.count(F.lit(1)).alias("_copies")))
    out = per_flow_hour.agg(F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("input_rows"),
                            F.count_distinct("flow_id").alias("distinct_flows"),
                            F.count(F.lit(1)).alias("hourly_total"))
    return out.select("input_rows", "distinct_flows",
                      (F.col("input_rows") - F.col("distinct_flows")).alias("repeated_rows"),
                      "hourly_total", (F.col("hourly_total") == F.col("distinct_flows")).alias("balanced"))


RECONCILE_COUNTS_SQL = """
WITH a AS (SELECT count(*) AS input_rows, count(DISTINCT flow_id) AS distinct_flows FROM netflow),
h AS (SELECT sum(n)::BIGINT AS hourly_total FROM (
        SELECT date_trunc('hour', ts) AS hour, count(DISTINCT flow_id) AS n FROM netflow GROUP BY 1))
SELECT input_rows, distinct_flows, input_rows - distinct_flows AS repeated_rows, hourly_total,
       hourly_total = distinct_flows AS balanced
FROM a, h
"""


def relationship_count_of_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many hourly relationships (hour, source, destination, port) have each flow count."""
    per_rel = (flows(spark, base_dir, "hour", "src_addr", "dst_addr", "dst_port").groupBy("hour", "src_addr", "dst_addr", "dst_port")
               .agg(F.count(F.lit(1)).alias("c")))
    return per_rel.groupBy("c").agg(F.count(F.lit(1)).alias("relationships"))


RELATIONSHIP_COUNT_OF_COUNTS_SQL = """
WITH r AS (SELECT date_trunc('hour', ts) AS hour, src_addr, dst_addr, dst_port, count(DISTINCT flow_id) AS c
           FROM netflow GROUP BY ALL)
SELECT c, count(*) AS relationships FROM r GROUP BY c
"""


def cross_totals(df: DataFrame, column: str, row: str, rows: list[str], count: str) -> DataFrame:
    """Rows of ``df`` for each of the listed values of ``row`` and each value of ``column`` present, zero-filled, with 'All' totals.

    One aggregate with grouping sets counts every cell and total; a NULL ``column`` is a value of its own.
    """
    cells = df.rollup(column).agg(F.grouping(column).alias("_all"), F.array(
        *[F.struct(F.lit(v).alias(row), F.count_if(F.col(row) == v).alias(count)) for v in rows],
        F.struct(F.lit("All").alias(row), F.count(F.lit(1)).alias(count))).alias("_cells"))
    return (cells.select(F.when(F.col("_all") == 1, F.lit("All")).otherwise(F.col(column)).alias(column), F.explode("_cells").alias("_c"))
            .select(column, "_c.*"))


def count_band_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly relationships by flow-count band and protocol, zero-filled, with 'All' totals."""
    per_rel = (flows(spark, base_dir, "hour", "src_addr", "dst_addr", "dst_port", "proto")
               .groupBy("hour", "src_addr", "dst_addr", "dst_port", "proto")
               .agg(F.count(F.lit(1)).alias("n"))
               .select(count_band("n").alias("band"), F.col("proto").cast("string").alias("proto")))
    return cross_totals(per_rel, "proto", "band", [b[0] for b in COUNT_BANDS], "relationships").select("band", "proto", "relationships")


COUNT_BAND_CROSSTAB_SQL = """
WITH r AS (SELECT date_trunc('hour', ts) AS hour, src_addr, dst_addr, dst_port, proto,
                  count(DISTINCT flow_id) AS n FROM netflow GROUP BY ALL),
b AS (SELECT CASE WHEN n = 1 THEN '1' WHEN n <= 100 THEN '2-100' WHEN n <= 1000 THEN '101-1000'
                  WHEN n <= 10000 THEN '1001-10000' WHEN n <= 20000 THEN '10001-20000'
                  WHEN n <= 30000 THEN '20001-30000' ELSE '>30000' END AS band,
             CAST(proto AS VARCHAR) AS proto FROM r),
bands AS (SELECT unnest(['1', '2-100', '101-1000', '1001-10000', '10001-20000', '20001-30000', '>30000']) AS band),
protos AS (SELECT DISTINCT proto FROM b),
cells AS (SELECT bands.band, protos.proto,
                 (SELECT count(*) FROM b WHERE b.band = bands.band AND b.proto = protos.proto) AS relationships
          FROM bands, protos)
SELECT band, proto, relationships FROM cells
UNION ALL SELECT band, 'All', sum(relationships)::BIGINT FROM cells GROUP BY band
UNION ALL SELECT 'All', proto, sum(relationships)::BIGINT FROM cells GROUP BY proto
UNION ALL SELECT 'All', 'All', sum(relationships)::BIGINT FROM cells
"""


def port_class_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flows by UTC hour of day and port class, zero-filled, with 'All' row and column totals."""
    fl = flows(spark, base_dir, "ts", "dst_port").select(F.hour("ts").cast("string").alias("hour_of_day"),
                                       port_class("dst_port").alias("port_class"))
    return cross_totals(fl, "port_class", "hour_of_day", [str(h) for h in range(24)], "n").select("hour_of_day", "port_class", "n")


PORT_CLASS_CROSSTAB_SQL = """
WITH f AS (SELECT DISTINCT flow_id, CAST(hour(ts) AS VARCHAR) AS hour_of_day,
                  CASE WHEN dst_port BETWEEN 0 AND 1023 THEN 'system'
                       WHEN dst_port BETWEEN 1024 AND 49151 THEN 'registered'
                       WHEN dst_port BETWEEN 49152 AND 65535 THEN 'ephemeral' END AS port_class
           FROM netflow),
hours AS (SELECT CAST(unnest(range(0, 24)) AS VARCHAR) AS hour_of_day),
classes AS (SELECT DISTINCT port_class FROM f),
cells AS (SELECT h.hour_of_day, c.port_class,
                 (SELECT count(*) FROM f WHERE f.hour_of_day = h.hour_of_day
                    AND f.port_class IS NOT DISTINCT FROM c.port_class) AS n
          FROM hours h, classes c)
SELECT hour_of_day, port_class, n FROM cells
UNION ALL SELECT hour_of_day, 'All', sum(n)::BIGINT FROM cells GROUP BY hour_of_day
UNION ALL SELECT 'All', port_class, sum(n)::BIGINT FROM cells GROUP BY port_class
UNION ALL SELECT 'All', 'All', sum(n)::BIGINT FROM cells
"""


def hour_by_port_class_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly bytes per port class as a wide table; a class absent from an hour stays NULL."""
    fl = flows(spark, base_dir, "hour", "dst_port", "bytes").withColumn("port_class", port_class("dst_port"))
    return (fl.groupBy("hour").pivot("port_class", ["system", "registered", "ephemeral"]).sum("bytes")
            .select("hour", "system", "registered", "ephemeral"))


HOUR_BY_PORT_CLASS_PIVOT_SQL = """
WITH f AS (SELECT DISTINCT flow_id, date_trunc('hour', ts) AS hour, dst_port, bytes FROM netflow)
SELECT hour,
       sum(bytes) FILTER (WHERE dst_port BETWEEN 0 AND 1023)::BIGINT AS system,
       sum(bytes) FILTER (WHERE dst_port BETWEEN 1024 AND 49151)::BIGINT AS registered,
       sum(bytes) FILTER (WHERE dst_port BETWEEN 49152 AND 65535)::BIGINT AS ephemeral
FROM f GROUP BY hour
"""


def firewall_port_group_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """TCP-session relationships per destination and port group (system ports and 3389 by number)."""
    fl = (flows(spark, base_dir, "hour", "dst_addr", "dst_port", "src_addr", "bytes", where=TCP_SESSION)
          .withColumn("port_group", port_group("dst_port")))
    return (fl.groupBy("dst_addr", "port_group")
            .agg(F.count(F.lit(1)).alias("flows"), F.sum("bytes").alias("bytes"),
                 F.count_distinct("src_addr").alias("sources"), F.count_distinct("hour").alias("hours")))


FIREWALL_PORT_GROUP_REPORT_SQL = """
WITH f AS (SELECT DISTINCT flow_id, dst_addr, dst_port, src_addr, bytes, date_trunc('hour', ts) AS hour
           FROM netflow WHERE proto = 6 AND session_id IS NOT NULL)
SELECT dst_addr,
       CASE WHEN dst_port BETWEEN 0 AND 1023 OR dst_port = 3389 THEN CAST(dst_port AS VARCHAR)
            WHEN dst_port BETWEEN 1024 AND 49151 THEN 'registered'
            WHEN dst_port BETWEEN 49152 AND 65535 THEN 'ephemeral' END AS port_group,
       count(*) AS flows, sum(bytes)::BIGINT AS bytes, count(DISTINCT src_addr) AS sources,
       count(DISTINCT hour) AS hours
FROM f GROUP BY ALL
"""


def flows_outside_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flows whose source address is in no host segment (compared numerically)."""
    segments = read_table(spark, base_dir, "host_segment")
    fl = flows(spark, base_dir, "src_addr", "dst_addr", "dst_port")
    return outside_ranges(fl, "src_addr", segments)


FLOWS_OUTSIDE_SEGMENTS_SQL = f"""
WITH rng AS (SELECT {_addr_num_sql('range_start')} AS lo, {_addr_num_sql('range_end')} AS hi FROM host_segment),
f AS (SELECT DISTINCT flow_id, src_addr, dst_addr, dst_port FROM netflow)
SELECT * FROM f
WHERE NOT EXISTS (SELECT 1 FROM rng WHERE TRY_CAST(string_split(trim(f.src_addr), '.')[4] AS BIGINT) IS NOT NULL
                  AND {_addr_num_sql('f.src_addr')} BETWEEN rng.lo AND rng.hi)
"""


def subnet_traffic(spark: SparkSession, base_dir: str, pattern: str = "172.16.%") -> DataFrame:
    """Traffic per destination /24 prefix among destinations matching a LIKE pattern."""
    fl = flows(spark, base_dir, "dst_addr", "src_addr", "bytes", where=F.col("dst_addr").like(pattern))
    return (fl.groupBy(ipv4_prefix24("dst_addr").alias("prefix"))
            .agg(F.count(F.lit(1)).alias("flows"), F.sum("bytes").alias("bytes"),
                 F.count_distinct("dst_addr").alias("destinations"),
                 F.count_distinct("src_addr").alias("sources")))


SUBNET_TRAFFIC_SQL = """
WITH f AS (SELECT DISTINCT flow_id, dst_addr, src_addr, bytes FROM netflow WHERE dst_addr LIKE '172.16.%')
SELECT regexp_extract(trim(dst_addr), '^(\\d+\\.\\d+\\.\\d+)\\.\\d+$', 1) AS prefix, count(*) AS flows,
       sum(bytes)::BIGINT AS bytes, count(DISTINCT dst_addr) AS destinations, count(DISTINCT src_addr) AS sources
FROM f GROUP BY ALL
"""


def sample_per_bucket(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """At most ``k`` flows per UTC hour: those with the smallest flow_id.

    ``dense_rank <= k`` is limited per map task before the shuffle, so each hour ships at most
    k candidate rows per task; copies share a rank and are dropped from that small result.
    """
    nf = flows_with_hour(spark, base_dir).select("hour", "flow_id", "src_addr", "dst_addr", "dst_port", "bytes")
    cand = (nf.withColumn("_r", F.dense_rank().over(Window.partitionBy("hour").orderBy("flow_id")))
            .where(F.col("_r") <= k).drop("_r").dropDuplicates(["flow_id"]))
    pos = F.row_number().over(Window.partitionBy("hour").orderBy("flow_id"))
    return cand.select("hour", pos.cast("int").alias("pos"), "flow_id", "src_addr", "dst_addr", "dst_port", "bytes")


SAMPLE_PER_BUCKET_SQL = """
WITH f AS (SELECT DISTINCT flow_id, date_trunc('hour', ts) AS hour, src_addr, dst_addr, dst_port, bytes FROM netflow),
r AS (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY flow_id) AS pos FROM f)
SELECT hour, CAST(pos AS INTEGER) AS pos, flow_id, src_addr, dst_addr, dst_port, bytes FROM r WHERE pos <= 10
"""


def bytes_outlier_rescale(spark: SparkSession, base_dir: str, threshold: float = 1e9,
                          factor: float = 1000.0) -> DataFrame:
    """Hourly byte totals with counter glitches (at or above ``threshold``) divided by ``factor``."""
    fl = flows(spark, base_dir, "hour", "bytes")
    glitch = F.col("bytes") >= threshold
    adjusted = F.when(glitch, F.col("bytes") / factor).otherwise(F.col("bytes").cast("double"))
    return (fl.groupBy("hour")
            .agg(F.sum("bytes").alias("raw_bytes"), F.sum(adjusted).alias("adjusted_bytes"),
                 F.count_if(glitch).alias("glitches")))


BYTES_OUTLIER_RESCALE_SQL = """
WITH f AS (SELECT DISTINCT flow_id, date_trunc('hour', ts) AS hour, bytes FROM netflow)
SELECT hour, sum(bytes)::BIGINT AS raw_bytes,
       sum(CASE WHEN bytes >= 1e9 THEN bytes / 1000.0 ELSE bytes END)::DOUBLE AS adjusted_bytes,
       count(*) FILTER (WHERE bytes >= 1e9) AS glitches
FROM f GROUP BY hour
"""


# ---------------------------------------------------------------- scans and samples


def flow_key_range_scan(spark: SparkSession, base_dir: str, start: int | None = None,
                        stop: int | None = None) -> DataFrame:
    """Flows with ``start <= flow_id < stop`` (unbounded sides by default); the bounds reach the scan."""
    nf = netflow(spark, base_dir)
    if start is not None:
        nf = nf.where(F.col("flow_id") >= start)
    if stop is not None:
        nf = nf.where(F.col("flow_id") < stop)
    return nf.select("flow_id", "ts", "src_addr", "dst_addr", "dst_port", "bytes").dropDuplicates(["flow_id"])


FLOW_KEY_RANGE_SCAN_SQL = """
SELECT DISTINCT flow_id, ts, src_addr, dst_addr, dst_port, bytes FROM netflow
WHERE flow_id >= (SELECT min(flow_id) FROM netflow) AND flow_id < (SELECT max(flow_id) + 1 FROM netflow)
"""

DEFAULT_TERMS = {"proto": [6, 17], "dst_port": [53, 80, 443]}


def flow_term_search(spark: SparkSession, base_dir: str, terms: dict | None = None) -> DataFrame:
    """Flows whose every ``column in values`` term holds; no terms match everything."""
    terms = DEFAULT_TERMS if terms is None else terms
    nf = netflow(spark, base_dir)
    for col, values in terms.items():
        nf = nf.where(F.col(col).isin(list(values)))
    return (nf.select("flow_id", "ts", "src_addr", "dst_addr", "src_port", "dst_port", "proto", "bytes")
            .dropDuplicates(["flow_id"]))


FLOW_TERM_SEARCH_SQL = """
SELECT DISTINCT flow_id, ts, src_addr, dst_addr, src_port, dst_port, proto, bytes FROM netflow
WHERE proto IN (6, 17) AND dst_port IN (53, 80, 443)
"""


def audit_sample(spark: SparkSession, base_dir: str, n: int = 100, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, flows)`` repeatable flows, ordered by a seeded hash of the flow id."""
    fl = netflow(spark, base_dir).select("flow_id", "ts", "src_addr", "dst_addr", "dst_port", "bytes")
    return sample_n(fl.dropDuplicates(["flow_id"]), n, ["flow_id"], seed)


def expand_host_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per address of every valid host segment range."""
    return expand_ranges_op(read_table(spark, base_dir, "host_segment"))


EXPAND_HOST_RANGES_SQL = f"""
WITH r AS (SELECT segment_id, site, zone, {_addr_num_sql('range_start')} AS lo, {_addr_num_sql('range_end')} AS hi
           FROM host_segment)
SELECT segment_id, site, zone,
       concat_ws('.', (a // 16777216)::VARCHAR, ((a // 65536) % 256)::VARCHAR, ((a // 256) % 256)::VARCHAR,
                 (a % 256)::VARCHAR) AS addr,
       a AS addr_num
FROM (SELECT segment_id, site, zone, unnest(range(lo, hi + 1)) AS a FROM r WHERE hi >= lo)
"""


def flows_by_port_report(fl: DataFrame) -> DataFrame:
    return (fl.groupBy("dst_addr", "dst_port")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("bytes").alias("bytes"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def flows_by_port_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each per-destination-and-port data set holds: rows, bytes and time span."""
    return flows_by_port_report(flows(spark, base_dir, "dst_addr", "dst_port", "bytes", "ts"))


FLOWS_BY_PORT_EXPORT_SQL = """
WITH f AS (SELECT DISTINCT flow_id, dst_addr, dst_port, bytes, ts FROM netflow)
SELECT dst_addr, dst_port, count(*) AS rows, sum(bytes)::BIGINT AS bytes, min(ts) AS first_ts, max(ts) AS last_ts
FROM f GROUP BY ALL
"""


# ---------------------------------------------------------------- gaps, bursts and ranks


def feed_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every longest run of five-minute slices without a flow, between the first and the last slice with one.

    The window sees one row for each slice of the time span, however many flows there are.
    """
    slices = netflow(spark, base_dir).select(minute_bucket("ts", 5).alias("slice")).distinct()
    following = F.lead("slice").over(Window.orderBy("slice"))
    seconds = F.unix_timestamp("gap_end") - F.unix_timestamp("slice")
    return (slices.withColumn("gap_end", following).where(seconds > 300)
            .select((F.col("slice") + F.expr("INTERVAL 5 MINUTES")).alias("gap_start"), "gap_end",
                    (seconds / 300 - 1).cast("bigint").alias("slices")))


FEED_GAPS_SQL = """
WITH s AS (SELECT DISTINCT time_bucket(INTERVAL 5 MINUTE, ts) AS slice FROM netflow),
n AS (SELECT slice, lead(slice) OVER (ORDER BY slice) AS gap_end FROM s)
SELECT slice + INTERVAL 5 MINUTE AS gap_start, gap_end, (epoch(gap_end - slice) / 300 - 1)::BIGINT AS slices
FROM n WHERE gap_end > slice + INTERVAL 5 MINUTE
"""


def port_bursts(spark: SparkSession, base_dir: str, least: int = 2) -> DataFrame:
    """Moments at which at least ``least`` flows start on one destination port and protocol, latest first."""
    return (flows(spark, base_dir, "ts", "dst_port", "proto").groupBy("ts", "dst_port", "proto")
            .agg(F.count(F.lit(1)).alias("flows")).where(F.col("flows") >= least).orderBy(F.desc("ts"), F.desc("flows")))


PORT_BURSTS_SQL = """
SELECT ts, dst_port, proto, count(DISTINCT flow_id) AS flows FROM netflow GROUP BY ALL HAVING count(DISTINCT flow_id) >= 2
"""


def relationship_rank_slice(spark: SparkSession, base_dir: str, first: int = 1001, last: int = 1010) -> DataFrame:
    """Positions ``first`` to ``last`` of the hourly relationships ranked by their flows.

    Only the ``last`` highest rows reach the window that numbers them.
    """
    order = [F.desc("flows"), "hour", "src_addr", "dst_addr"]
    top = (flows(spark, base_dir, "hour", "src_addr", "dst_addr").groupBy("hour", "src_addr", "dst_addr")
           .agg(F.count(F.lit(1)).alias("flows")).orderBy(*order).limit(last))
    return (top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
            .where(F.col("position") >= first).select("position", "hour", "src_addr", "dst_addr", "flows").orderBy("position"))


RELATIONSHIP_RANK_SLICE_SQL = """
WITH r AS (SELECT date_trunc('hour', ts) AS hour, src_addr, dst_addr, count(DISTINCT flow_id) AS flows FROM netflow GROUP BY ALL),
p AS (SELECT row_number() OVER (ORDER BY flows DESC, hour, src_addr, dst_addr) AS position, * FROM r)
SELECT position, hour, src_addr, dst_addr, flows FROM p WHERE position BETWEEN 1001 AND 1010
"""
