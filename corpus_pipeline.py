"""Clean a corpus for training: quality, near duplicates, benchmark passages,
personal data, then token ids.

Each stage is a function of (spark, docs, sf_dir), where sf_dir is the folder of the
tables ``labels`` and ``benchmark``.  All but the last return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripframe.llm.decontamination import benchmark_passages, without_passages
from tripframe.llm.near_duplicates import near_duplicates
from tripframe.llm.personal_data import personal_data, redacted
from tripframe.llm.quality import quality_scores
from tripframe.llm.storage import saved
from tripframe.llm.tokens import encode

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _documents(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality score is under 0.7."""
    scored = quality_scores(docs.select("doc_id", "text", F.struct(*COLUMNS).alias("it")), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return scored.where("score >= 0.7").select("it.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates (five-word shingles, 0.8),
    the one with the smallest id.  Repeated rows of that document count once.

    Groups are told apart by their root: an id may be null or stand for different texts."""
    groups = near_duplicates(docs)
    ids = F.struct(F.coalesce("doc_id", F.lit(0)).alias("id"), F.col("doc_id").isNull().alias("no_id"), "text_key")
    kept = groups.where("kept").withColumn("key", ids).groupBy(
        "root", F.when(F.col("root").isNull(), F.col("key")).alias("blank")).agg(F.min("key").alias("key")).select("key").distinct()
    return docs.withColumn("text_key", F.xxhash64("text")).withColumn("key", ids).join(kept, "key", "left_semi").dropDuplicates(
        ["key"]).select(*COLUMNS)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of ten or more words of benchmark items out of the texts."""
    return _documents(without_passages(benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a label such as ``[email]`` in place of personal data."""
    return _documents(redacted(personal_data(docs)))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text and the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode(docs, path, decode=True)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", cut_benchmark_passages),
    ("personal data", redact_personal_data),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
