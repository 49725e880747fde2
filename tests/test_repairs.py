"""Long graph chains, large counts, filters that reach the scan, readers' odd files, and replaced outputs."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netprism.functions.text import digits_long
from netprism.operators import graph as G
from netprism.operators import timeseries as TS
from netprism.plans import graph, outputs, profiles, series
from netprism.plans.common import flows
from netprism.sources import files


def chain(spark, n: int):
    return spark.range(n).select(F.lit(1).alias("g"), F.format_string("%05d", "id").alias("a"),
                                 F.format_string("%05d", F.col("id") + 1).alias("b"))


def test_components_of_a_long_chain(spark):
    assert {r["component"] for r in G.connected_components(chain(spark, 300), ["g"]).collect()} == {"00000"}


def test_core_of_a_chain_is_empty(spark):
    # Each round peels one host from either end.
    assert G.k_core(chain(spark, 24), ["g"], 2).count() == 0


@pytest.mark.parametrize("level", [1e3, 1e9])
def test_autoregression_on_large_counts(spark, level):
    rng = np.random.default_rng(1)
    y = [level]
    for _ in range(500):
        y.append(0.5 * level + 0.5 * y[-1] + level * 0.05 * rng.standard_normal())
    df = spark.createDataFrame([(1, float(a), float(b)) for a, b in zip(y[1:], y[:-1], strict=True)], "k int, y double, x double")
    fit = TS.ols_fit(df, ["k"], "y", ["x"]).first()
    want, *_ = np.linalg.lstsq(np.column_stack([np.ones(500), y[:-1]]), np.array(y[1:]), rcond=None)
    assert np.allclose(fit["coef"], want, rtol=1e-5)


def test_singular_system_has_no_fit(spark):
    df = spark.createDataFrame([(1, float(i), float(i), 2.0 * i) for i in range(50)], "k int, y double, x double, z double")
    assert TS.ols_fit(df, ["k"], "y", ["x", "z"]).first()["coef"] is None


@pytest.mark.parametrize("query, pushed", [(profiles.relationship_rollup, "proto"), (profiles.subnet_traffic, "dst_addr"),
                                           (profiles.firewall_port_group_report, "session_id")])
def test_filters_reach_the_scan_without_sorting(spark, small_dir, query, pushed):
    plan = query(spark, small_dir)._jdf.queryExecution().toString()
    scans = [line for line in plan.splitlines() if "PushedFilters" in line and "netflow" in line]
    assert scans and all(pushed in line.split("PushedFilters")[1] for line in scans)
    assert "SortAggregate" not in plan


def test_port_filter_reaches_the_scan(spark, small_dir):
    plan = flows(spark, small_dir, "dst_port", "hour", where=F.col("dst_port").isin(53))._jdf.queryExecution().toString()
    assert "dst_port" in plan.split("PushedFilters")[1].split("]")[0]


def test_diagnostics_have_every_port_and_lag(spark, small_dir):
    assert series.residual_diagnostics(spark, small_dir).count() == 6 * 24


def test_day_with_only_self_contacts_has_a_row(spark, scratch, small_dir):
    flow = spark.read.parquet(f"{small_dir}/netflow.parquet").limit(1)
    flow.withColumn("dst_addr", F.col("src_addr")).write.parquet(f"{scratch}/netflow.parquet")
    row = graph.graph_summary(spark, scratch).first()
    assert (row["nodes"], row["directed_edges"], row["mean_degree"]) == (0, 0, None)


def test_empty_message_stays_empty(spark, scratch):
    path = os.path.join(scratch, "messages.tsv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("ham\t\nspam\twin\n")
    assert sorted(r["message"] for r in files.read_message_file(spark, path).collect()) == ["", "win"]


def test_missing_day_folder_has_no_rows(spark, scratch):
    for day in ("2026/03/01", "2026/03/03"):
        folder = os.path.join(scratch, day, "00", "05")
        os.makedirs(folder)
        with open(os.path.join(folder, "part-0"), "w", encoding="utf-8") as f:
            f.write(f'{{"ts": "{day.replace("/", "-")}T00:06:00"}}\n')
    schema = T.StructType([T.StructField("ts", T.TimestampNTZType())])
    out = files.read_json_partitions(spark, scratch, "2026-03-01", "2026-03-04", schema, "ts").collect()
    assert sorted(r["ts"] for r in out) == [dt.datetime(2026, 3, 1, 0, 6), dt.datetime(2026, 3, 3, 0, 6)]


def test_digits_within_any_white_space(spark):
    df = spark.createDataFrame([("\t12 ",), ("1.5",), ("",), (None,)], "d string").select(digits_long("d").alias("n"))
    assert [r["n"] for r in df.collect()] == [12, None, None, None]


def test_rerun_replaces_a_day_that_became_empty(spark, scratch):
    days = spark.range(6).select("id", (F.col("id") % 2).alias("day"))
    for rows in (days, days.where("day = 1")):
        files.write_table(rows, f"{scratch}/t", "overwrite", ["day"], whole=True)
    assert spark.read.parquet(f"{scratch}/t").count() == 3
    files.write_table(days.where("day = 0"), f"{scratch}/t", "overwrite", ["day"])
    assert spark.read.parquet(f"{scratch}/t").count() == 6
