"""Novelty and band alerts on hourly relationships.

A relationship is (UTC hour, source, destination, destination port). The baseline is every flow
before the scoring start and never learns from scored hours. Later relationships are scored:
level 1 for an unknown source with a known port, 2 for a known source with an unknown port,
3 for both unknown. Level 4 marks an hour whose distinct-flow count falls outside the 95%
one-step band of an AR(3) model fitted on the first 504 hours.

Plan: the baseline is reduced to two key sets (sources; ports with their relationship counts)
before any join, and every scored relationship is left-joined to both, so each relationship is
scored once. The port set is bounded by the port range and broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netprism.operators import timeseries as TS
from netprism.operators.relational import broadcast_if_small, materialize
from netprism.plans.common import (SCORING_START, SPAN_HOURS, SPAN_START, TRAIN_HOURS, Z95, flows,
                                   flows_with_hour, ts_literal)
from netprism.sources.files import write_table

REL_KEYS = ["hour", "src_addr", "dst_addr", "dst_port"]


def baseline_relationships(nf: DataFrame, scoring_start: str = SCORING_START) -> DataFrame:
    return nf.where(F.col("ts") < ts_literal(scoring_start)).select(*REL_KEYS).distinct()


def relationship_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct hourly relationships of the history window (before the scoring start)."""
    return baseline_relationships(flows_with_hour(spark, base_dir))


RELATIONSHIP_BASELINE_SQL = """
SELECT DISTINCT date_trunc('hour', ts) AS hour, src_addr, dst_addr, dst_port FROM netflow
WHERE ts < TIMESTAMP '2026-03-23 00:00:00'
"""


def known_keys(baseline: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The sources of a baseline of relationships, and its destination ports with their relationships."""
    return baseline.select("src_addr").distinct(), baseline.groupBy("dst_port").agg(F.count(F.lit(1)).alias("relationships"))


def score_novelty(scored: DataFrame, baseline: DataFrame) -> DataFrame:
    """Levels 1-3 for distinct scored relationships against a baseline of relationships."""
    return score_against(scored, *known_keys(baseline))


def score_against(scored: DataFrame, sources: DataFrame, ports: DataFrame) -> DataFrame:
    """Levels 1-3 for distinct scored relationships against the ``known_keys`` of a baseline.

    ``baseline_matches`` is, for level 1, the number of distinct baseline relationships with that
    destination port, and 0 otherwise.
    """
    sources = sources.withColumn("_known_src", F.lit(True))
    ports = ports.withColumnRenamed("relationships", "_port_rels").withColumn("_known_port", F.lit(True))
    j = (scored.join(sources, "src_addr", "left")
         .join(broadcast_if_small(ports, 100_000), "dst_port", "left"))
    ks = F.coalesce(F.col("_known_src"), F.lit(False))
    kp = F.coalesce(F.col("_known_port"), F.lit(False))
    level = (F.when(~ks & kp, F.lit(1)).when(ks & ~kp, F.lit(2)).when(~ks & ~kp, F.lit(3)))
    return (j.withColumn("level", level).where(F.col("level").isNotNull())
            .select(*REL_KEYS, "level",
                    F.when(F.col("level") == 1, F.col("_port_rels")).otherwise(F.lit(0)).cast("bigint")
                    .alias("baseline_matches")))


def novelty_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each post-baseline relationship with a never-seen source or destination port, with its level."""
    nf = flows_with_hour(spark, base_dir)
    scored = nf.where(F.col("ts") >= ts_literal(SCORING_START)).select(*REL_KEYS).distinct()
    return score_novelty(scored, baseline_relationships(nf))


_NOVELTY_CTE = """
b AS (SELECT DISTINCT date_trunc('hour', ts) AS hour, src_addr, dst_addr, dst_port FROM netflow
      WHERE ts < TIMESTAMP '2026-03-23 00:00:00'),
s AS (SELECT DISTINCT date_trunc('hour', ts) AS hour, src_addr, dst_addr, dst_port FROM netflow
      WHERE ts >= TIMESTAMP '2026-03-23 00:00:00'),
k AS (SELECT s.*,
             s.src_addr IN (SELECT src_addr FROM b) AS known_src,
             s.dst_port IN (SELECT dst_port FROM b) AS known_port,
             (SELECT count(*) FROM b WHERE b.dst_port = s.dst_port) AS port_rels
      FROM s),
a AS (SELECT hour, src_addr, dst_addr, dst_port,
             CASE WHEN NOT known_src AND known_port THEN 1 WHEN known_src AND NOT known_port THEN 2
                  WHEN NOT known_src AND NOT known_port THEN 3 END AS level,
             CASE WHEN NOT known_src AND known_port THEN port_rels ELSE 0 END AS baseline_matches
      FROM k)
"""

NOVELTY_ALERTS_SQL = f"""
WITH {_NOVELTY_CTE}
SELECT * FROM a WHERE level IS NOT NULL
"""


def summarise_alerts(alerts: DataFrame) -> DataFrame:
    return (alerts.groupBy("hour")
            .agg(F.count(F.lit(1)).alias("alerts"), F.sum("level").cast("bigint").alias("level_sum"),
                 F.avg("level").alias("level_mean"), F.min("level").cast("int").alias("level_min"),
                 F.max("level").cast("int").alias("level_max")))


def alert_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly count, sum, mean, min and max of novelty alert levels (one alert per relationship)."""
    return summarise_alerts(novelty_alerts(spark, base_dir))


ALERT_SUMMARY_SQL = f"""
WITH {_NOVELTY_CTE}
SELECT hour, count(*) AS alerts, sum(level)::BIGINT AS level_sum, avg(level) AS level_mean,
       CAST(min(level) AS INTEGER) AS level_min, CAST(max(level) AS INTEGER) AS level_max
FROM a WHERE level IS NOT NULL GROUP BY hour
"""


def hourly_flow_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct flows per UTC hour over the span, zero-filled, as one series (``series`` = 0)."""
    counts = (flows(spark, base_dir, "hour").groupBy("hour").agg(F.count(F.lit(1)).alias("y"))
              .withColumn("series", F.lit(0)))
    keys = spark.range(1).select(F.lit(0).alias("series"))
    return materialize(TS.zero_filled(counts, ["series"], SPAN_START, SPAN_HOURS, key_values=keys))


def band_predictions(series: DataFrame, keys: list[str], p: int = 3, train: int = TRAIN_HOURS,
                     z: float = Z95) -> DataFrame:
    """One-step AR(p) predictions and bands after the training prefix, from actual lags."""
    lagged = TS.add_lags(series, keys, "t", "y", list(range(1, p + 1)))
    fit = TS.ols_fit(lagged.where((F.col("t") > p) & (F.col("t") <= train)), keys, "y",
                     [f"lag{i}" for i in range(1, p + 1)])
    xs = [F.lit(1.0)] + [F.col(f"lag{i}") for i in range(1, p + 1)]
    out = (lagged.where(F.col("t") > train).join(fit.select(*keys, "coef", "sigma2"), keys)
           .withColumn("yhat", TS.dot(F.col("coef"), xs))
           .withColumn("_half", z * F.sqrt("sigma2")))
    return out.select(*keys, "hour", F.col("y").alias("actual"), "yhat",
                      (F.col("yhat") - F.col("_half")).alias("lower"),
                      (F.col("yhat") + F.col("_half")).alias("upper"))


def band_model(spark: SparkSession, base_dir: str, p: int = 3, train: int = TRAIN_HOURS) -> DataFrame:
    """The stored AR(p) band model of hourly distinct flows: ``series, coef, sigma2``."""
    lagged = TS.add_lags(hourly_flow_series(spark, base_dir), ["series"], "t", "y", list(range(1, p + 1)))
    fit = TS.ols_fit(lagged.where((F.col("t") > p) & (F.col("t") <= train)), ["series"], "y",
                     [f"lag{i}" for i in range(1, p + 1)])
    return fit.select("series", "coef", "sigma2")


def band_alerts_from(preds: DataFrame) -> DataFrame:
    outside = (F.col("actual") < F.col("lower")) | (F.col("actual") > F.col("upper"))
    return preds.where(outside).select("hour", "actual", "yhat", "lower", "upper", F.lit(4).alias("level"))


def band_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours whose distinct-flow count is strictly outside the AR(3) 95% one-step band (level 4)."""
    return band_alerts_from(band_predictions(hourly_flow_series(spark, base_dir), ["series"]))


def alert_job_summary(raw: DataFrame) -> DataFrame:
    return (summarise_alerts(raw).join(
        raw.where(F.col("level") == 4).select("hour").distinct().withColumn("band_breach", F.lit(True)),
        "hour", "left")
        .withColumn("band_breach", F.coalesce("band_breach", F.lit(False))))


def raw_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """All four levels as one table: novelty relationships and band hours."""
    nov = novelty_alerts(spark, base_dir).withColumn("actual", F.lit(None).cast("bigint"))
    band = band_alerts(spark, base_dir).select("hour", "level", "actual")
    return nov.unionByName(band, allowMissingColumns=True)


def alert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly summary of all four alert levels, with ``band_breach`` for hours with a level-4 alert."""
    return alert_job_summary(raw_alerts(spark, base_dir)).select(
        "hour", "alerts", "level_sum", "level_mean", "level_min", "level_max", "band_breach")


def run_alert_job(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Write the raw alert table and the hourly summary, partitioned by date.

    Every run scores all hours after the baseline, so it replaces both tables: a day without alerts loses
    the ones that an earlier run found. The summary is computed from the alerts just written.
    """
    raw_path, sum_path = f"{out_dir}/raw_alerts", f"{out_dir}/alert_summary"
    write_table(raw_alerts(spark, base_dir).withColumn("day", F.to_date("hour")), raw_path, "overwrite", ["day"], whole=True)
    summary = alert_job_summary(spark.read.parquet(raw_path).drop("day"))
    write_table(summary.withColumn("day", F.to_date("hour")), sum_path, "overwrite", ["day"], whole=True)
    return {"raw": raw_path, "summary": sum_path}
