"""Worked cases for the core measures, built from small made-up rows, and plan properties."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from netprism.functions.ports import count_band, port_class
from netprism.operators import entropy as E
from netprism.operators.classify import roc_auc
from netprism.operators.quantiles import quantile_bins
from netprism.operators.segments import expand_host_ranges, outside_ranges
from netprism.operators.text import term_counts, token_class_ratio, vocabulary
from netprism.plans.alerts import band_alerts_from, score_novelty, summarise_alerts

H = dt.datetime(2026, 3, 23, 5)


def _edges(spark, degrees):
    rows = []
    for i, d in enumerate(degrees):
        rows += [(H, f"n{i}", f"p{j}") for j in range(d)]
    return spark.createDataFrame(rows, "hour timestamp_ntz, node string, peer string")


@pytest.mark.parametrize("degrees, want", [([1, 1, 2, 2], 1.0), ([1, 3, 3, 3, 3, 14], 0.789690), ([4, 4, 4], 0.0)])
def test_degree_entropy_worked_cases(spark, degrees, want):
    out = E.degree_entropy(_edges(spark, degrees), "hour", "node", "peer").first()
    assert out.entropy == pytest.approx(want, abs=1e-6)
    assert out.nodes == len(degrees)
    assert out.pairs == sum(degrees)


def test_degree_entropy_ignores_copies_and_partitioning(spark):
    rng = random.Random(5)
    rows = [(H, f"d{rng.randint(0, 30)}", f"s{rng.randint(0, 200)}") for _ in range(2000)]
    df = spark.createDataFrame(rows, "hour timestamp_ntz, node string, peer string")
    a = E.degree_entropy(df, "hour", "node", "peer").first()
    b = E.degree_entropy(df.unionAll(df).repartition(13), "hour", "node", "peer").first()
    assert a.entropy == pytest.approx(b.entropy, abs=1e-12)
    assert 0.0 <= a.entropy <= 1.0


def test_out_degree_is_in_degree_of_reversed_flows(spark):
    rng = random.Random(8)
    rows = [(H, f"h{rng.randint(0, 40)}", f"h{rng.randint(0, 40)}") for _ in range(500)]
    df = spark.createDataFrame(rows, "hour timestamp_ntz, src string, dst string")
    out_deg = E.degree_entropy(df, "hour", "src", "dst").first().entropy
    rev = df.select("hour", F.col("dst").alias("src"), F.col("src").alias("dst"))
    in_deg = E.degree_entropy(rev, "hour", "dst", "src").first().entropy
    assert out_deg == pytest.approx(in_deg, abs=1e-12)


def test_port_entropy_unnormalised_case(spark):
    # One destination and port; three sources using 1, 1 and 2 source ports.
    rows = [(H, "d", 80, "a", 1), (H, "d", 80, "b", 1), (H, "d", 80, "c", 1), (H, "d", 80, "c", 2)]
    df = spark.createDataFrame(rows, "hour timestamp_ntz, dst string, dport int, src string, sport int")
    out = E.port_degree_entropy(df, "hour", "dst", "dport", "src", "sport").first()
    assert out.entropy == pytest.approx(-2.0, abs=1e-9)
    assert out.renormalized_entropy == pytest.approx(0.918296, abs=1e-6)


def test_byte_share_entropy_case(spark):
    df = spark.createDataFrame([(H, 100.0), (H, 300.0), (H + dt.timedelta(hours=1), 0.0)], "hour timestamp_ntz, b double")
    rows = {r.hour: r for r in E.share_entropy(df, "hour", "b").collect()}
    assert rows[H].entropy == pytest.approx(0.811278, abs=1e-6)
    assert rows[H + dt.timedelta(hours=1)].entropy is None


def test_alert_levels_and_summary(spark):
    base = spark.createDataFrame([(H - dt.timedelta(days=1), "a", "x", 80), (H - dt.timedelta(days=1), "b", "y", 80)],
                                 "hour timestamp_ntz, src_addr string, dst_addr string, dst_port int")
    new = spark.createDataFrame([(H, "a", "x", 80), (H, "z", "x", 80), (H, "a", "x", 99), (H, "z", "x", 99)],
                                "hour timestamp_ntz, src_addr string, dst_addr string, dst_port int")
    got = {(r.src_addr, r.dst_port): (r.level, r.baseline_matches) for r in score_novelty(new, base).collect()}
    assert got == {("z", 80): (1, 2), ("a", 99): (2, 0), ("z", 99): (3, 0)}
    s = summarise_alerts(score_novelty(new, base)).first()
    assert (s.alerts, s.level_sum, s.level_mean, s.level_min, s.level_max) == (3, 6, 2.0, 1, 3)


def test_band_alerts_are_strictly_outside(spark):
    preds = spark.createDataFrame([(H + dt.timedelta(hours=i), a, 15.0, 10.0, 20.0) for i, a in enumerate([9, 10, 20, 21])],
                                  "hour timestamp_ntz, actual bigint, yhat double, lower double, upper double")
    assert sorted(r.actual for r in band_alerts_from(preds).collect()) == [9, 21]


def test_decile_bins_of_twelve_ranks(spark):
    df = spark.createDataFrame([(f"d{i:02d}", i) for i in range(1, 13)], "dst string, contacts bigint")
    got = [r.bin for r in quantile_bins(df, "contacts", "dst", 10).orderBy("rank").collect()]
    assert got == [1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 10]
    one = spark.createDataFrame([("only", 5)], "dst string, contacts bigint")
    assert quantile_bins(one, "contacts", "dst", 10).first().bin == 1


def test_port_class_and_count_band(spark):
    df = spark.createDataFrame([(p,) for p in [1023, 1024, 49151, 49152, 65536]], "p int")
    assert [r.c for r in df.select(port_class("p").alias("c")).collect()] == [
        "system", "registered", "registered", "ephemeral", None]
    n = spark.createDataFrame([(1,), (100,), (101,), (30001,)], "n int")
    assert [r.b for r in n.select(count_band("n").alias("b")).collect()] == ["1", "2-100", "101-1000", ">30000"]


def test_host_ranges_cross_octets_and_compare_numerically(spark):
    seg = spark.createDataFrame([(1, " 10.0.0.254 ", "10.0.1.1", "s", "core"), (2, "10.1.0.128", "10.1.0.191", "s", "dmz"),
                                 (3, "10.9.9.9", "10.9.9.1", "s", "lab")],
                                "segment_id int, range_start string, range_end string, site string, zone string")
    addrs = [r.addr for r in expand_host_ranges(seg).where("segment_id = 1").orderBy("addr_num").collect()]
    assert addrs == ["10.0.0.254", "10.0.0.255", "10.0.1.0", "10.0.1.1"]
    assert expand_host_ranges(seg).where("segment_id = 3").count() == 0
    flows = spark.createDataFrame([("10.1.0.13",), ("10.1.0.150",), ("not an address",)], "src string")
    assert sorted(r.src for r in outside_ranges(flows, "src", seg).collect()) == ["10.1.0.13", "not an address"]


def test_vocabulary_and_term_counts(spark):
    msgs = spark.createDataFrame([(1, "you cab"), (2, "call me please tonight"), (3, "me")], "id long, m string")
    vocab = vocabulary(term_counts(msgs, ["id"], "m")).orderBy("index").collect()
    assert [r.token for r in vocab] == ["cab", "call", "me", "please", "tonight", "you"]
    test = spark.createDataFrame([(9, "please call me")], "id long, m string")
    counts = {r.token: r.n for r in term_counts(test, ["id"], "m").collect()}
    assert [counts.get(r.token, 0) for r in vocab] == [0, 1, 1, 1, 0, 0]


def test_token_ratio_case(spark):
    docs = spark.createDataFrame([(i, lab, txt) for i, (lab, txt) in enumerate(
        [(1, "alpha alpha"), (1, "alpha"), (0, "beta"), (0, "beta"), (0, "gamma"), (0, "beta")])],
        "id long, done int, text string")
    ratio = {r.token: r.ratio for r in token_class_ratio(term_counts(docs, ["id"], "text"), docs, ["id"], "done").collect()}
    assert ratio["alpha"] == pytest.approx(8.0)


def test_exact_roc_area_with_ties(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "label int, probability double")
    assert roc_auc(df) == pytest.approx(0.875)


def test_range_scan_pushes_filters_and_entropy_stays_on_jvm(spark, sf_dir):
    from netprism.plans import entropy, profiles

    scan = profiles.flow_key_range_scan(spark, sf_dir, 100, 200)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in scan and "flow_id" in scan
    plan = entropy.in_degree_entropy(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_ipv4_to_long_accepts_only_dotted_octets(spark):
    from netprism.functions.addr import ipv4_to_long

    # Made-up address strings, valid and malformed, for the test.
    cases = [("10.0.0.1", 167772161), (" 10.0.0.1 ", 167772161), ("001.002.003.004", 16909060),
             ("255.255.255.255", 4294967295), ("0.0.0.0", 0), ("256.1.1.1", None), ("1.2.3", None),
             ("1.2.3.4.5", None), ("10..0.1", None), ("10.0.0.", None), ("+1.2.3.4", None),
             ("1e1.2.3.4", None), ("0001.2.3.4", None), ("a.b.c.d", None), ("1 .2.3.4", None),
             ("", None), (None, None)]
    df = spark.createDataFrame([(a,) for a, _ in cases], "a string")
    got = [r.n for r in df.select(ipv4_to_long("a").alias("n")).collect()]
    assert got == [n for _, n in cases]
