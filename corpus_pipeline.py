"""From raw documents to token ids: a corpus prepared for language-model training.

``run(spark, tables_dir)`` applies the stages to the table ``documents``, writing each stage's
result to the shared folder and reading it again, so a stage that fails can be repeated from its
predecessor's files.  All stages but the last return the columns they were given.  Documents are
told apart by ``doc_id``; rows without one are dropped by the first stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.byte_bpe import RANKS, decode_ids, encode_texts, read_ranks
from churnlab.llm.common import read_corpus
from churnlab.llm.decontaminate import find_contamination
from churnlab.llm.jaccard import similar_groups
from churnlab.llm.quality import ACCEPT, score_quality, train_quality
from churnlab.llm.secrets import mask_secrets, scan_versions
from churnlab.session import new_run_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality model, fitted on the table ``labels``, rejects."""
    model = train_quality(docs, read_corpus(spark, tables_dir, "labels"))
    good = score_quality(docs, model).where(F.col("score") >= ACCEPT).select("doc_id")
    return docs.join(good, "doc_id", "left_semi")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Near duplicates share at least 80 percent of their five-word shingles.  Of rows that repeat a
    ``doc_id`` one is kept.
    """
    firsts = similar_groups(docs, similar=80, words=5).where("component_id = doc_id") \
        .select("doc_id")
    return docs.dropDuplicates(["doc_id"]).join(firsts, "doc_id", "left_semi")


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of an item of the table ``benchmark``."""
    clean = find_contamination(docs, read_corpus(spark, tables_dir, "benchmark")) \
        .where(F.size("matches") == 0).select("doc_id")
    return docs.join(clean, "doc_id", "left_semi")


def mask_found_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by their kind in square brackets."""
    found = scan_versions(docs, new_run_dir(spark, "secret-ledger"), path="doc_id") \
        .where(F.size("findings") > 0).select("doc_id", F.col("findings").alias("_findings"))
    masked = F.when(F.col("_findings").isNull(), F.col("text")) \
        .otherwise(mask_secrets(F.col("text"), F.col("_findings")))
    columns = [F.length("_masked").cast("long").alias(c) if c == "n_chars" else
               F.col("_masked").alias(c) if c == "text" else F.col(c) for c in docs.columns]
    return docs.join(found, "doc_id", "left").withColumn("_masked", masked).select(*columns)


def encode_for_training(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each text, and whether decoding them gives the text back."""
    vocabulary = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    encoded = decode_ids(encode_texts(docs, vocabulary), vocabulary)
    sums = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("sum"))
    return encoded.withColumn("sum", F.sha2("decoded", 256)).drop("decoded") \
        .join(sums.withColumnRenamed("sum", "text_sum"), "doc_id").select(
            "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
            "token_ids", (F.col("sum") == F.col("text_sum")).alias("round_trip"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_texts),
    ("secret scans", mask_found_secrets),
    ("byte-level BPE encoding and decoding", encode_for_training),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the result of the last one."""
    docs, folder = read_corpus(spark, tables_dir, "documents"), new_run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
