"""Byte quantiles from stored summaries against the exact ones."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from netprism.plans import reports
from netprism.plans.common import flows


def test_weekly_quantiles_keep_their_error_bound(spark, sf_dir):
    out = {(r["day"], r["dst_port"]): r for r in reports.rolling_byte_quantiles(spark, sf_dir).collect()}
    held = flows(spark, sf_dir, "ts", "dst_port", "bytes").selectExpr("to_date(ts) d", "dst_port p", "bytes b").toPandas()
    weeks = 0
    for day in (dt.date(2026, 3, 2), dt.date(2026, 3, 10), dt.date(2026, 3, 29)):
        week = held[(held["d"] <= day) & (held["d"] > day - dt.timedelta(days=7))]
        for port, rows in week.groupby("p"):
            r, values = out.pop((day, port)), np.sort(rows["b"].to_numpy())
            assert r["n"] == len(values)
            for p in (0.25, 0.5, 0.75):
                value = r[f"p{int(p * 100)}"]
                assert (values < value).sum() <= (p + 0.01) * len(values) and (values <= value).sum() >= (p - 0.01) * len(values)
            weeks += 1
        assert not [k for k in out if k[0] == day]
    assert weeks > 50


def test_merged_summaries_of_a_busy_port(spark):
    rows = 200_000
    hours = spark.range(rows).selectExpr("timestamp_ntz '2026-03-02 00:00:00' + make_dt_interval(0, cast(id % 168 as int)) hour", "443 dst_port",
                                         "cast(pow(xxhash64(id) / 9.3e18, 2) * 1e9 as bigint) bytes")
    summaries = hours.groupBy("hour", "dst_port").agg(F.count("bytes").alias("n"),
                                                      F.kll_sketch_agg_bigint("bytes", F.lit(reports.SUMMARY_SIZE)).alias("summary"))
    r = reports.trailing_quantiles(summaries, "2026-03-08", "2026-03-08").first()
    values = np.sort([x[0] for x in hours.select("bytes").collect()])
    for p in (25, 50, 75):
        assert abs(np.searchsorted(values, r[f"p{p}"]) - p / 100 * rows) < 0.01 * rows
