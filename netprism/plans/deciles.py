"""Popularity quantile profiles: destinations ranked by contacts and cut into deciles, proxy hosts
into quintiles, and the activity of each bin over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netprism.functions.time import hour_floor, minute_bucket
from netprism.operators.quantiles import quantile_bins
from netprism.operators.relational import dedupe_by_key
from netprism.operators.stats import exact_quantiles
from netprism.plans.common import flows, netflow
from netprism.sources.tables import read_table


def _destination_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    return flows(spark, base_dir, "dst_addr").groupBy("dst_addr").agg(F.count(F.lit(1)).alias("contacts"))


def destination_bins(spark: SparkSession, base_dir: str, q: int = 10) -> DataFrame:
    return quantile_bins(_destination_contacts(spark, base_dir), "contacts", "dst_addr", q)


def destination_deciles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Destinations ranked ascending by contacts (ties by address) with their decile and bin edges."""
    return destination_bins(spark, base_dir).select("dst_addr", "contacts", "rank", "bin", "bin_lo", "bin_hi")


_DECILES_CTE = """
c AS (SELECT dst_addr, count(DISTINCT flow_id) AS contacts FROM netflow GROUP BY dst_addr),
r AS (SELECT dst_addr, contacts, row_number() OVER (ORDER BY contacts, dst_addr) AS rank,
             count(*) OVER () AS n FROM c),
b AS (SELECT *, CASE WHEN n = 1 THEN 1
                     ELSE greatest(1, CAST(((rank - 1) * 10 + n - 2) // (n - 1) AS INTEGER)) END AS bin FROM r)
"""

DESTINATION_DECILES_SQL = f"""
WITH {_DECILES_CTE}
SELECT dst_addr, contacts, rank, bin, 1 + (bin - 1) * (n - 1) / 10.0 AS bin_lo, 1 + bin * (n - 1) / 10.0 AS bin_hi
FROM b
"""


def destination_decile_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size and spread of contact counts in each popularity decile."""
    bins = destination_bins(spark, base_dir)
    agg = bins.groupBy("bin").agg(
        F.count(F.lit(1)).alias("destinations"), F.sum("contacts").alias("contacts_sum"),
        F.min("contacts").alias("contacts_min"), F.max("contacts").alias("contacts_max"),
        F.avg("contacts").alias("contacts_mean"), F.stddev_samp("contacts").alias("contacts_std"))
    med = exact_quantiles(bins, ["bin"], "contacts", [0.5], ["contacts_median"]).drop("n")
    return (agg.join(med, "bin")
            .select("bin", "destinations", "contacts_sum", "contacts_min", "contacts_max",
                    "contacts_mean", "contacts_std", "contacts_median"))


DESTINATION_DECILE_PROFILE_SQL = f"""
WITH {_DECILES_CTE}
SELECT bin, count(*) AS destinations, sum(contacts)::BIGINT AS contacts_sum, min(contacts) AS contacts_min,
       max(contacts) AS contacts_max, avg(contacts) AS contacts_mean, stddev_samp(contacts) AS contacts_std,
       quantile_cont(contacts, 0.5) AS contacts_median
FROM b GROUP BY bin
"""


def top_destinations_per_bin(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` busiest destinations of each decile (ties by address)."""
    bins = destination_bins(spark, base_dir)
    w = Window.partitionBy("bin").orderBy(F.col("contacts").desc(), F.col("dst_addr"))
    return (bins.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= k)
            .select("bin", F.col("pos").cast("int").alias("pos"), "dst_addr", "contacts"))


TOP_DESTINATIONS_PER_BIN_SQL = f"""
WITH {_DECILES_CTE},
t AS (SELECT bin, row_number() OVER (PARTITION BY bin ORDER BY contacts DESC, dst_addr) AS pos, dst_addr, contacts
      FROM b)
SELECT bin, CAST(pos AS INTEGER) AS pos, dst_addr, contacts FROM t WHERE pos <= 3
"""


def proxy_bin_hourly_series(spark: SparkSession, base_dir: str, q: int = 5) -> DataFrame:
    """Proxy hosts cut into popularity quintiles by total hits; hits, bytes and active hosts per bin
    and hour. Hits are reduced to (host, hour) before the host-keyed join to the bins."""
    hits = dedupe_by_key(read_table(spark, base_dir, "proxy_log"), "hit_id").withColumn("hour", hour_floor("ts"))
    per_host_hour = hits.groupBy("dst_host", "hour").agg(F.count(F.lit(1)).alias("hits"),
                                                         F.sum("bytes_p2s").alias("bytes"))
    totals = per_host_hour.groupBy("dst_host").agg(F.sum("hits").alias("total_hits"))
    bins = quantile_bins(totals, "total_hits", "dst_host", q).select("dst_host", "bin")
    return (per_host_hour.join(bins, "dst_host")
            .groupBy("bin", "hour")
            .agg(F.sum("hits").alias("hits"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"),
                 F.count(F.lit(1)).alias("hosts")))


PROXY_BIN_HOURLY_SERIES_SQL = """
WITH h AS (SELECT DISTINCT hit_id, ts, dst_host, bytes_p2s FROM proxy_log),
c AS (SELECT dst_host, count(*) AS hits FROM h GROUP BY dst_host),
r AS (SELECT dst_host, row_number() OVER (ORDER BY hits, dst_host) AS rank, count(*) OVER () AS n FROM c),
b AS (SELECT dst_host, CASE WHEN n = 1 THEN 1
                            ELSE greatest(1, CAST(((rank - 1) * 5 + n - 2) // (n - 1) AS INTEGER)) END AS bin FROM r)
SELECT b.bin, date_trunc('hour', h.ts) AS hour, count(*) AS hits, coalesce(sum(h.bytes_p2s), 0)::BIGINT AS bytes,
       count(DISTINCT h.dst_host) AS hosts
FROM h JOIN b USING (dst_host) GROUP BY ALL
"""


def bin_activity_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per decile and five minutes: the whole-period contacts of the destinations active then,
    summed over distinct (bucket, source, destination) tuples.

    The tuples are counted per (bucket, destination) before the destination-keyed join, so the
    join sees at most one row per destination and bucket, whatever a hot destination's traffic.
    """
    bins = destination_bins(spark, base_dir).select("dst_addr", "bin", "contacts")
    tuples = (netflow(spark, base_dir).select(minute_bucket("ts", 5).alias("bucket"), "src_addr", "dst_addr")
              .distinct().groupBy("bucket", "dst_addr").agg(F.count(F.lit(1)).alias("tuples")))
    return (tuples.join(bins, "dst_addr")
            .groupBy("bin", "bucket")
            .agg(F.sum(F.col("tuples") * F.col("contacts")).alias("activity"),
                 F.sum("tuples").alias("tuples")))


BIN_ACTIVITY_SERIES_SQL = f"""
WITH {_DECILES_CTE},
t AS (SELECT DISTINCT time_bucket(INTERVAL 5 MINUTE, ts) AS bucket, src_addr, dst_addr FROM netflow)
SELECT b.bin, t.bucket, sum(b.contacts)::BIGINT AS activity, count(*) AS tuples
FROM t JOIN b USING (dst_addr) GROUP BY ALL
"""
