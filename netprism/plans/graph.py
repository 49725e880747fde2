"""Host graph queries: daily adjacency, graph summaries, connected
components, 3-cores and largest cliques."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netprism.functions.time import day_of
from netprism.operators import graph as G
from netprism.plans.common import flows, netflow


def host_adjacency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily contacts, bytes and distinct ports from each source host to each destination host."""
    return (flows(spark, base_dir, "ts", "src_addr", "dst_addr", "bytes", "dst_port").withColumn("day", day_of("ts"))
            .groupBy("day", "src_addr", "dst_addr")
            .agg(F.count(F.lit(1)).alias("contacts"), F.sum("bytes").alias("bytes"),
                 F.count_distinct("dst_port").alias("ports")))


HOST_ADJACENCY_SQL = """
WITH f AS (SELECT DISTINCT flow_id, CAST(ts AS DATE) AS day, src_addr, dst_addr, bytes, dst_port FROM netflow)
SELECT day, src_addr, dst_addr, count(*) AS contacts, sum(bytes)::BIGINT AS bytes, count(DISTINCT dst_port) AS ports
FROM f GROUP BY ALL
"""


def daily_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """The simple undirected host graph of each UTC day (self loops dropped)."""
    nf = netflow(spark, base_dir).withColumn("day", day_of("ts"))
    return G.simple_undirected(nf, ["day"], "src_addr", "dst_addr")


def graph_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily nodes, directed and undirected edge counts and mean degree of the host graph.

    A day on which hosts only contact themselves has no nodes and no mean degree.
    """
    days = netflow(spark, base_dir).withColumn("day", day_of("ts"))
    nf = days.where(F.col("src_addr") != F.col("dst_addr"))
    directed = nf.select("day", "src_addr", "dst_addr").distinct().groupBy("day").agg(
        F.count(F.lit(1)).alias("directed_edges"))
    und = daily_edges(spark, base_dir)
    undirected = und.groupBy("day").agg(F.count(F.lit(1)).alias("undirected_edges"))
    nodes = G.both_directions(und, ["day"]).select("day", "v").distinct().groupBy("day").agg(
        F.count(F.lit(1)).alias("nodes"))
    counts = ["nodes", "directed_edges", "undirected_edges"]
    return (days.select("day").distinct().join(nodes, "day", "left").join(directed, "day", "left").join(undirected, "day", "left")
            .fillna(0, counts).select("day", *counts,
                    F.try_divide(2.0 * F.col("undirected_edges"), F.col("nodes")).alias("mean_degree")))


GRAPH_SUMMARY_SQL = """
WITH e AS (SELECT DISTINCT CAST(ts AS DATE) AS day, src_addr, dst_addr FROM netflow WHERE src_addr <> dst_addr),
u AS (SELECT DISTINCT day, least(src_addr, dst_addr) AS a, greatest(src_addr, dst_addr) AS b FROM e),
n AS (SELECT day, count(*) AS nodes FROM (SELECT day, src_addr AS h FROM e UNION SELECT day, dst_addr FROM e) GROUP BY day)
SELECT d.day, coalesce(n.nodes, 0) AS nodes, (SELECT count(*) FROM e WHERE e.day = d.day) AS directed_edges,
       (SELECT count(*) FROM u WHERE u.day = d.day) AS undirected_edges,
       2.0 * (SELECT count(*) FROM u WHERE u.day = d.day) / n.nodes AS mean_degree
FROM (SELECT DISTINCT CAST(ts AS DATE) AS day FROM netflow) d LEFT JOIN n USING (day)
"""


def host_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected components of each day's undirected host graph, with their sizes."""
    comp = G.connected_components(daily_edges(spark, base_dir), ["day"])
    sizes = comp.groupBy("day", "component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, ["day", "component"]).select("day", "host", "component", "size")


def kcore_groups(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Connected groups of each day's 3-core (hosts left after peeling those with < 3 neighbours)."""
    core = G.k_core(daily_edges(spark, base_dir), ["day"], k)
    comp = G.connected_components(core, ["day"])
    sizes = comp.groupBy("day", "component").agg(F.count(F.lit(1)).alias("size"))
    return (comp.join(sizes, ["day", "component"])
            .select("day", "host", F.col("component").alias("group"), "size"))


def large_clique(spark: SparkSession, base_dir: str) -> DataFrame:
    """The largest fully connected host set of each day, one row a host in the order of hosts.

    Of several largest sets, the first in the order of hosts counts.
    """
    clique = G.largest_clique(daily_edges(spark, base_dir), ["day"])
    return (clique.select("day", F.posexplode("clique").alias("position", "host"), F.size("clique").alias("clique_size"))
            .select("day", "host", "position", "clique_size"))
