"""Stream jobs against their batch twins, with stops in the middle of a batch."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from netprism.plans import alerts, ingest, profiles
from netprism.plans.common import SCORING_START, SPAN_END, SPAN_START
from netprism.sources.tables import read_table
from netprism.streaming import flows as S
from tests.compare import assert_same_rows


def same(stream, batch):
    assert_same_rows(stream.select(*batch.columns), [tuple(r) for r in batch.collect()], batch.columns)


@pytest.fixture()
def land(spark, small_dir, scratch):
    """Lands the third ``part`` of the flow table by day of ingest in ``scratch/landing``."""
    rows = read_table(spark, small_dir, "netflow")
    days = sorted(r[0] for r in rows.select(F.to_date("ingest_ts")).distinct().collect())

    def write(part: int):
        size = -(-len(days) // 3)
        chosen = days[part * size:(part + 1) * size]
        rows.where(F.to_date("ingest_ts").between(chosen[0], chosen[-1])).write.mode("append").parquet(f"{scratch}/landing")

    return write


def test_hourly_profile_goes_on_after_a_failed_batch(spark, small_dir, scratch, land):
    def run():
        S.stream_hourly_port_profile(spark, f"{scratch}/landing", f"{scratch}/profile", f"{scratch}/checkpoint")

    land(0)
    run()
    early = spark.read.parquet(f"{scratch}/profile").count()
    assert early > 0
    # A made-up landing file that is cut short stops the batch it belongs to.
    land(1)
    broken = f"{scratch}/landing/part-broken.parquet"
    with open(broken, "wb") as f:
        f.write(b"PAR1 cut short")
    with pytest.raises(StreamingQueryException):
        run()
    assert spark.read.parquet(f"{scratch}/profile").count() == early
    pq.write_table(pa.table({"flow_id": pa.array([], pa.int64())}), broken)
    run()
    land(2)
    S.close_feed(spark, f"{scratch}/landing", SPAN_END)
    run()
    same(spark.read.parquet(f"{scratch}/profile"), profiles.hourly_port_profile(spark, small_dir))


def test_band_alerts_after_a_stop_between_two_writes(spark, small_dir, scratch, land, monkeypatch):
    model = alerts.band_model(spark, small_dir).cache()

    def run():
        S.stream_band_alerts(spark, f"{scratch}/landing", model, SPAN_START, SCORING_START, scratch, f"{scratch}/checkpoint")

    land(0)
    run()
    land(1)
    run()
    land(2)
    S.close_feed(spark, f"{scratch}/landing", SPAN_END)
    with monkeypatch.context() as patched:
        # The counts of the closed hours are written, but not yet their bands.
        patched.setattr(S.TS, "zero_filled", lambda *args, **kwargs: 1 / 0)
        with pytest.raises(StreamingQueryException):
            run()
    run()
    run()
    evaluated = spark.read.parquet(f"{scratch}/bands")
    assert evaluated.count() == evaluated.select("hour").distinct().count() == 168
    same(S.read_band_alerts(spark, scratch), alerts.band_alerts(spark, small_dir))


def test_flows_and_alerts_across_restarts(spark, small_dir, scratch, land):
    S.store_baseline(alerts.relationship_baseline(spark, small_dir), f"{scratch}/baseline")
    for part in range(3):
        land(part)
        S.stream_flow_ingest(spark, f"{scratch}/landing", f"{scratch}/flows", f"{scratch}/checkpoint-flows")
        S.stream_novelty_alerts(spark, f"{scratch}/landing", f"{scratch}/baseline", SCORING_START, f"{scratch}/alerts", f"{scratch}/checkpoint-alerts")
    same(spark.read.parquet(f"{scratch}/flows").drop("date", "hr"), ingest.flow_ingest(spark, small_dir))
    same(spark.read.parquet(f"{scratch}/alerts"), alerts.novelty_alerts(spark, small_dir))
