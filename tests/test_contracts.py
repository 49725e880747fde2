"""Odd values in addresses, order numbers and series without a fit."""

from __future__ import annotations

from netprism.functions.addr import ipv4_prefix24, ipv4_to_long
from netprism.plans import profiles


def test_white_space_around_addresses(spark):
    rows = [("10.0.0.1\t",), ("\n 10.0.0.1  ",), ("　10.0.0.1",), ("10.0. 0.1",), ("10.0.0.1x",), ("10.0.0",), (None,)]
    df = spark.createDataFrame(rows, "a string")
    got = df.select(ipv4_to_long("a"), ipv4_prefix24("a")).collect()
    assert [r[0] for r in got] == [167772161] * 3 + [None] * 4
    assert [r[1] for r in got][:3] == ["10.0.0"] * 3


def test_crosstabs_scan_the_flows_once(spark, sf_dir):
    for query in (profiles.count_band_crosstab, profiles.port_class_crosstab):
        plan = query(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan") == 1


def test_null_column_is_a_value_of_its_own(spark):
    df = spark.createDataFrame([("a", "x"), (None, "x"), (None, "y")], "c string, r string")
    got = {(r["c"], r["r"]): r["n"] for r in profiles.cross_totals(df, "c", "r", ["x", "y"], "n").collect()}
    assert got == {("a", "x"): 1, ("a", "y"): 0, ("a", "All"): 1, (None, "x"): 1, (None, "y"): 1, (None, "All"): 2,
                   ("All", "x"): 2, ("All", "y"): 1, ("All", "All"): 3}
