"""File readers and writers: CSV and TSV exports, JSON-lines feeds in time folders, labelled
text files, and partitioned table and report writers.

Readers take declared schemas (no inference), so a scan prunes columns and pushes filters, and a
malformed file cannot change a table's types.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_FILE_SCHEMA = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("message", T.StringType()),
])


def read_csv(spark: SparkSession, path: str | list[str], schema: T.StructType,
             timestamp_format: str | None = None, null_value: str | None = None) -> DataFrame:
    """Headed CSV files (one path, a glob or a list), with a declared schema."""
    reader = spark.read.schema(schema).option("header", True).option("multiLine", False)
    if timestamp_format:
        reader = reader.option("timestampNTZFormat", timestamp_format).option("timestampFormat", timestamp_format)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(path)


def read_csv_many(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    """Stack daily CSV files into one table, with the file each row came from."""
    return read_csv(spark, paths, schema).withColumn("source_file", F.col("_metadata.file_name"))


def read_message_file(spark: SparkSession, path: str) -> DataFrame:
    """Headerless tab-separated ``label<TAB>message`` lines; quotes are kept as text, and an empty message
    stays an empty string."""
    rows = (spark.read.schema(MESSAGE_FILE_SCHEMA).option("sep", "\t").option("quote", "\u0000")
            .option("header", False).csv(path))
    return rows.withColumn("message", F.coalesce("message", F.lit("")))


def time_folder_glob(root: str, start: str, end: str) -> str:
    """One glob for the parts of all day folders ``root/yyyy/MM/dd`` of [start, end) that exist."""
    t0 = datetime.fromisoformat(start)
    t1 = datetime.fromisoformat(end)
    day = datetime(t0.year, t0.month, t0.day)
    days = []
    while day < t1:
        days.append(f"{day:%Y/%m/%d}")
        day += timedelta(days=1)
    return f"{root.rstrip('/')}/{{{','.join(days)}}}/*/*/part-*"


def read_json_partitions(spark: SparkSession, root: str, start: str, end: str, schema: T.StructType,
                         ts_col: str) -> DataFrame:
    """JSON-lines parts under ``yyyy/MM/dd/HH/mm`` folders for a time range: every part of every
    folder of the days touched is read, then rows are kept by their own timestamp. A day without a folder
    has no rows."""
    df = spark.read.schema(schema).json(time_folder_glob(root, start, end))
    return df.where((F.col(ts_col) >= F.lit(start).cast("timestamp_ntz"))
                    & (F.col(ts_col) < F.lit(end).cast("timestamp_ntz")))


#: The two note-export dialects: the NULL marker, and the timestamp layouts they use.
NOTE_DIALECTS = {
    "marked": {"null": "?", "timestamp": "M/d/yyyy H:mm:ss.SSS"},
    "plain": {"null": "", "timestamp": "dMMMyyyy H:mm:ss.SSS"},
}


def read_notes_export(spark: SparkSession, path: str, dialect: str) -> DataFrame:
    """A service-note export in either dialect; every column arrives as text and is typed here.

    Order numbers may carry thousands separators; both timestamp layouts are accepted.
    """
    d = NOTE_DIALECTS[dialect]
    raw = (spark.read.option("header", True).option("nullValue", d["null"]).option("emptyValue", None)
           .option("inferSchema", False).csv(path))
    cols = {c.lower(): c for c in raw.columns}

    def ts(name: str):
        c = F.col(cols[name])
        return F.coalesce(F.try_to_timestamp(c, F.lit(NOTE_DIALECTS["marked"]["timestamp"])),
                          F.try_to_timestamp(c, F.lit(NOTE_DIALECTS["plain"]["timestamp"]))).cast("timestamp_ntz")

    digits = F.regexp_replace(F.col(cols["cust_ord_nbr"]), ",", "")
    return raw.select(
        F.col(cols["svc_note_nbr"]).try_cast("bigint").alias("svc_note_nbr"),
        F.when(digits.rlike(r"\A[0-9]+\z"), digits.try_cast("bigint")).alias("cust_ord_nbr"),
        F.col(cols["svc_line_nbr"]).try_cast("int").alias("svc_line_nbr"),
        F.col(cols["str_loc_id"]).try_cast("int").alias("str_loc_id"),
        F.col(cols["svc_note_txt"]).alias("svc_note_txt"),
        ts("src_crt_ts").alias("src_crt_ts"), ts("src_last_upd_ts").alias("src_last_upd_ts"),
        F.col(cols["crt_user_aud_id"]).alias("crt_user_id"), F.col(cols["actv_flg"]).alias("actv_flg"))


def write_csv_report(df: DataFrame, path: str) -> None:
    """One UTF-8 CSV file with a header (a report: small by construction, so one writer task)."""
    df.coalesce(1).write.mode("overwrite").option("header", True).option("encoding", "UTF-8").csv(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None,
                whole: bool = False) -> None:
    """Write Parquet; by default fail when the table exists.

    ``overwrite`` with partition columns replaces only the partitions present in ``df``, or with ``whole``
    the whole table, so that a partition without rows goes too. Rows are dealt out by partition first, in
    tasks of an even size: a small partition gets one file, and a busy one is split.
    """
    writer = df.hint("rebalance", *partition_by) if partition_by else df
    writer = writer.write.mode(mode).option("partitionOverwriteMode", "static" if whole else "dynamic")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)


def read_labelled_texts(spark: SparkSession, path: str, labels: dict[str, int]) -> DataFrame:
    """``msg_id, label, message`` of text files ``<path>/<folder>/<msg_id>.txt``; ``labels`` gives each folder's label.

    A message is its file's whole content, unchanged; an empty file gives an empty message. Other folders are not read.
    """
    # The file data sources leave out empty files.
    found = spark.sparkContext.wholeTextFiles(",".join(f"{path}/{folder}/*.txt" for folder in labels))
    files = spark.createDataFrame(found, "path string, content string")
    label = F.coalesce(*[F.when(F.col("path").contains(f"/{folder}/"), F.lit(value)) for folder, value in labels.items()])
    return files.select(F.regexp_extract("path", r"([^/]+)\.txt$", 1).cast("bigint").alias("msg_id"), label.cast("int").alias("label"),
                        F.col("content").alias("message"))
