"""Saved outputs: feature and profile tables as Parquet, the firewall report as CSV, quarantined notes."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from netprism.plans import alerts, clickstream, entropy, profiles, text
from netprism.sources.files import write_csv_report, write_table
from netprism.sources.tables import read_table


def write_outputs(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Compute every saved table from the landed data and replace what an earlier run wrote.

    Hourly tables are partitioned by day. Whole tables are replaced, so a day that became empty goes.
    """
    hourly = {
        "hourly_port_profile": profiles.hourly_port_profile,
        "entropy_feature_table": entropy.entropy_feature_table,
        "segment_in_degree_entropy": entropy.segment_in_degree_entropy,
        "alert_summary": alerts.alert_summary,
    }
    for name, query in hourly.items():
        write_table(query(spark, base_dir).withColumn("day", F.to_date("hour")), f"{out_dir}/{name}", "overwrite", ["day"], whole=True)
    write_table(clickstream.visitor_features(spark, base_dir), f"{out_dir}/visitor_features", "overwrite")
    write_table(text.notes_corpus(spark, base_dir), f"{out_dir}/notes_corpus", "overwrite")
    write_table(text.notes_quarantine(read_table(spark, base_dir, "service_note")), f"{out_dir}/notes_quarantine", "overwrite")
    write_csv_report(profiles.firewall_port_group_report(spark, base_dir), f"{out_dir}/firewall_port_group_report")
