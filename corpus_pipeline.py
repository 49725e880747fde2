"""From raw documents to token ids: the stages that prepare a corpus for training.

Every stage takes the documents that the one before it kept. Its result is written as Parquet and read
again, so a lost executor costs at most one stage's work and no stage runs twice.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from netprism.llm.common import documents
from netprism.llm.decontamination import drop_contaminated
from netprism.llm.piece_transducer import encode_documents
from netprism.llm.quality import drop_low_quality
from netprism.llm.secrets import mask_secrets
from netprism.llm.simhash import drop_near_duplicates
from netprism.session import checkpoint_root
from netprism.sources.tables import read_table

#: Text that a task hands to Python at once. Every batch is held several times over while it is worked on.
BATCH_BYTES = "8m"


def small_batches(spark: SparkSession) -> None:
    """Bound the Arrow batches of the session, so that long documents don't add up in a task's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that the co-trained quality classifier rejects."""
    small_batches(spark)
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    small_batches(spark)
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that hold a benchmark item."""
    small_batches(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mask in place of every secret in their texts."""
    small_batches(spark)
    return mask_secrets(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of every document."""
    small_batches(spark)
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("secret scan", hide_secrets),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``; the result is that of the last stage."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
