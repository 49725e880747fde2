"""Shared steps of the named queries: loading the landed tables and the standard flow views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netprism.functions.time import hour_floor
from netprism.sources.tables import read_table

#: Start of the novelty-scoring period; flows before it form the baseline.
SCORING_START = "2026-03-23 00:00:00"
#: First and last hour of the four-week observation span.
SPAN_START = "2026-03-02 00:00:00"
SPAN_END = "2026-03-29 23:00:00"
#: Hours in the span, the training prefix of the hourly models and the held-out week.
SPAN_HOURS = 672
TRAIN_HOURS = 504
#: Main destination ports whose hourly series are modelled.
MAIN_PORTS = [22, 53, 80, 443, 3389, 8080]
#: Two-sided 95% normal quantile.
Z95 = 1.959964


def netflow(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "netflow")


def flows(spark: SparkSession, base_dir: str, *columns: str, where: Column | str | None = None) -> DataFrame:
    """``flow_id`` and ``columns`` of every distinct flow (re-delivered copies dropped); ``hour`` is its UTC hour.

    Copies are equal in all columns, so landed rows are filtered first, which reaches the scan, and only
    the columns a query needs are compared.
    """
    rows = flows_with_hour(spark, base_dir)
    return (rows if where is None else rows.where(where)).select("flow_id", *columns).distinct()


def flows_with_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """All landed rows, copies included, with ``hour``; for measures that repeats cannot change."""
    return netflow(spark, base_dir).withColumn("hour", hour_floor("ts"))


def ts_literal(text: str):
    return F.lit(text).cast("timestamp_ntz")
