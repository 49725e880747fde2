"""SQL over named in-flight tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def sql_over_frames(spark: SparkSession, text: str, args: dict | None = None, **frames: DataFrame) -> DataFrame:
    """Run Spark SQL where each keyword frame is visible under its name (``{name}`` in the text)
    and ``:name`` parameters are bound from ``args``; nothing is copied out of Spark."""
    return spark.sql(text, args=args, **frames)


def flatten_json(df: DataFrame, col: str, schema: T.StructType, explode_field: str | None = None) -> DataFrame:
    """Parse a JSON text column with a declared schema into top-level columns; ``explode_field``
    names an array field whose elements become one row each."""
    parsed = df.withColumn("_doc", F.from_json(F.col(col), schema))
    fields = [f.name for f in schema.fields]
    out = parsed.select(*[c for c in df.columns if c != col], *[F.col(f"_doc.{f}").alias(f) for f in fields])
    if explode_field:
        out = out.withColumn(explode_field, F.explode_outer(explode_field))
    return out
