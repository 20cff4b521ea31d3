"""From raw documents to packed training sequences, in stages.

Each stage is a function (spark, docs, input_dir) -> DataFrame.  Its result is written
as Parquet and read again as the next stage's documents, so a lost executor costs one
stage at most.  All stages but the last keep the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import decontamination, jobs, packing, personal_data, simhash
from cohortlens.sources.store import job_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Documents that the toxicity model does not call toxic; a model without labels gives 0.5 and rejects none."""
    return docs.where(jobs.toxicity_model(spark, input_dir)("text") <= 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.without_copies(docs, jobs.SHINGLE_WORDS, jobs.MOST_BITS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_items(docs, jobs.table(spark, input_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """The documents with personal data replaced by its kind; n_chars follows the new text."""
    return docs.withColumn("text", personal_data.redact(F.col("text"))).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Training sequences of power-of-two length."""
    return packing.pack(docs, jobs.default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """All stages over the folder's documents; intermediate results go to a new folder in spark.checkpoint.dir."""
    folder = job_dir(spark, "corpus")
    docs = jobs.table(spark, input_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, input_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
