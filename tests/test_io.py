"""Readers, writers and rerun-safe jobs, each round-tripped through a fresh scratch folder."""

from __future__ import annotations

import glob
import json
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from netprism.plans import alerts, ingest, models
from netprism.sources import files
from netprism.sources.tables import read_table


def test_csv_round_trip_and_many_files(spark, scratch):
    schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("ts", T.TimestampNTZType())])
    for day in (1, 2):
        with open(os.path.join(scratch, f"day{day}.csv"), "w") as f:
            f.write("k,ts\n")
            f.write(f"{day},2026-03-0{day} 10:00:00\n")
    df = files.read_csv_many(spark, [os.path.join(scratch, "day1.csv"), os.path.join(scratch, "day2.csv")], schema)
    rows = sorted((r.k, r.source_file) for r in df.collect())
    assert rows == [(1, "day1.csv"), (2, "day2.csv")]


def test_message_file_keeps_quotes_and_tabs(spark, scratch):
    path = os.path.join(scratch, "messages.tsv")
    # Made-up messages for the test, including a quote and an empty message.
    with open(path, "w") as f:
        f.write('ham\tsee you at "noon"\nspam\tWIN a prize now\nham\t\n')
    rows = files.read_message_file(spark, path).collect()
    assert [r.label for r in rows] == ["ham", "spam", "ham"]
    assert rows[0].message == 'see you at "noon"'


def test_json_partitions_read_every_part(spark, scratch):
    schema = T.StructType([T.StructField("ts", T.TimestampNTZType()), T.StructField("n", T.IntegerType())])
    for hh, parts in ((10, 2), (11, 1)):
        folder = os.path.join(scratch, "2026", "03", "02", f"{hh:02d}", "00")
        os.makedirs(folder)
        for p in range(parts):
            with open(os.path.join(folder, f"part-{p}"), "w") as f:
                f.write(json.dumps({"ts": f"2026-03-02T{hh:02d}:0{p}:00", "n": p}) + "\n")
    df = files.read_json_partitions(spark, scratch, "2026-03-02 10:00:00", "2026-03-02 11:00:00", schema, "ts")
    assert df.count() == 2


def test_notes_exports_in_both_dialects(spark, scratch):
    header = "CUST_ORD_NBR,SVC_LINE_NBR,SVC_NOTE_NBR,STR_LOC_ID,SVC_NOTE_TXT,SRC_CRT_TS,SRC_LAST_UPD_TS,CRT_USER_AUD_ID,ACTV_FLG\n"
    marked = os.path.join(scratch, "marked.csv")
    plain = os.path.join(scratch, "plain.csv")
    # Made-up note rows for the test.
    with open(marked, "w") as f:
        f.write(header + '"48,213,557",1,10,7,called customer,3/4/2026 9:05:01.123,?,u1,Y\n')
    with open(plain, "w") as f:
        f.write(header + "48213557,1,11,7,install done,4Mar2026 10:15:00.000,,u2,y\n")
    a = files.read_notes_export(spark, marked, "marked").first()
    b = files.read_notes_export(spark, plain, "plain").first()
    assert a.cust_ord_nbr == b.cust_ord_nbr == 48213557
    assert a.src_last_upd_ts is None and b.src_last_upd_ts is None
    assert a.src_crt_ts.hour == 9 and b.src_crt_ts.hour == 10


def test_flow_ingest_rerun_replaces_partitions(spark, small_dir, scratch):
    out = ingest.run_flow_ingest(spark, small_dir, scratch)
    first = spark.read.parquet(out["table"]).count()
    ingest.run_flow_ingest(spark, small_dir, scratch)
    table = spark.read.parquet(out["table"])
    distinct = read_table(spark, small_dir, "netflow").select("flow_id").distinct().count()
    assert first == table.count() == distinct
    assert set(table.columns) >= {"date", "hr", "duration_ms"}
    q = spark.read.parquet(out["quarantine"])
    assert q.where(F.col("raw_duration_ms").rlike(r"^\s*[0-9]+\s*$")).count() == 0


def test_alert_job_rerun_does_not_append(spark, small_dir, scratch):
    paths = alerts.run_alert_job(spark, small_dir, scratch)
    n = spark.read.parquet(paths["raw"]).count()
    alerts.run_alert_job(spark, small_dir, scratch)
    assert spark.read.parquet(paths["raw"]).count() == n
    assert spark.read.parquet(paths["summary"]).count() == alerts.alert_job(spark, small_dir).count()


def test_flows_by_port_export_one_folder_per_key(spark, small_dir, scratch):
    report = ingest.export_flows_by_port(spark, small_dir, scratch)
    folders = glob.glob(os.path.join(scratch, "flows_by_port", "key_addr=*", "key_port=*"))
    assert len(folders) == report.count()
    assert report.agg(F.sum("rows")).first()[0] == read_table(spark, small_dir, "netflow").select(
        "flow_id").distinct().count()


def test_csv_report_is_one_file(spark, scratch):
    df = spark.range(50).withColumn("x", F.col("id") * 2)
    files.write_csv_report(df, os.path.join(scratch, "report"))
    parts = glob.glob(os.path.join(scratch, "report", "part-*.csv"))
    assert len(parts) == 1
    with open(parts[0]) as f:
        assert f.readline().strip() == "id,x"


def test_forest_is_saved_and_reported(spark, sf_dir, scratch):
    path = os.path.join(scratch, "forest")
    report = models.train_visitor_forest(spark, sf_dir, path).first()
    assert os.path.isdir(path)
    assert report.tp + report.fp + report.tn + report.fn > 0
    assert report.auc is None or 0.0 <= report.auc <= 1.0


def test_labelled_text_files_are_read_whole(spark, scratch):
    import os

    from netprism.sources.files import read_labelled_texts

    texts = {("good", 1): " a\r\n\tb \n", ("good", 2): "", ("bad", 3): "Größe 😀", ("other", 4): "x"}
    for (folder, name), content in texts.items():
        os.makedirs(f"{scratch}/{folder}", exist_ok=True)
        with open(f"{scratch}/{folder}/{name}.txt", "wb") as f:
            f.write(content.encode())
    got = sorted(tuple(r) for r in read_labelled_texts(spark, scratch, {"good": 0, "bad": 1}).collect())
    assert got == [(1, 0, " a\r\n\tb \n"), (2, 0, ""), (3, 1, "Größe 😀")]
