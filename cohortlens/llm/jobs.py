"""The text jobs: each applies one operation to the tables of a folder.

Every job is a function (spark, input_dir) -> DataFrame.  Document ids decide which
rows a model may learn from, so that the other rows can test it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import decontamination, embeddings, language_model, packing, personal_data, quality, repeats, search, secrets, simhash, spans, toxicity

SHINGLE_WORDS = 4
MOST_BITS = 4
LEAST_COSINE = 0.93


def table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def fold(doc_id: str, folds: int) -> Column:
    """Which of `folds` parts an id belongs to."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def toxicity_model(spark: SparkSession, input_dir: str):
    """The toxicity model, learned from the labelled rows outside fold 0 of 5."""
    labels = table(spark, input_dir, "labels").where(fold("doc_id", 5) != 0)
    return toxicity.fit(table(spark, input_dir, "documents"), labels)


def _scored(documents: DataFrame, held_out: Column, score: Column) -> DataFrame:
    rows = documents.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def score_toxicity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document's probability of being toxic."""
    model = toxicity_model(spark, input_dir)
    return _scored(table(spark, input_dir, "documents"), fold("doc_id", 5) == 0, model("text"))


def score_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document's probability of being of good quality, learned outside fold 1 of 3."""
    documents, labels = table(spark, input_dir, "documents"), table(spark, input_dir, "labels")
    model = quality.fit(documents, labels.where(fold("doc_id", 3) != 1))
    return _scored(documents, fold("doc_id", 3) == 1, model("text"))


def group_near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint, in hexadecimal, and its group of near copies."""
    found = simhash.near_duplicates(table(spark, input_dir, "documents"), SHINGLE_WORDS, MOST_BITS)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def find_benchmark_items(spark: SparkSession, input_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return decontamination.contaminated(table(spark, input_dir, "documents"), table(spark, input_dir, "benchmark"))


def _digest(documents: DataFrame, base: tuple[str, ...]) -> DataFrame:
    """Counts and hashes of documents(doc_id, found), whose kinds in `base` come first."""

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    own, counts = of(*base), [F.size(of(k)).cast("long").alias(f"n_{k}") for k in base]
    return documents.select(
        "doc_id", *counts, F.sha2(spans.listed(own), 256).alias("base_sha256"), spans.listed(F.col("found")).alias("spans")
    )


def find_personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    found = table(spark, input_dir, "documents").select("doc_id", personal_data.find(F.coalesce("text", F.lit(""))).alias("found"))
    return _digest(found, personal_data.BASE_KINDS)


def pack_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """All documents packed into training sequences, with a checksum of each piece's token ids."""
    return piece_checksums(packing.pack(table(spark, input_dir, "documents"), default_tokenizer()))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def piece_checksums(pieces: DataFrame) -> DataFrame:
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def remove_repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document without the passages that occur again, as counts and a hash of what is kept."""
    kept = repeats.remove_repeats(table(spark, input_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def find_secrets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Where each document holds passwords, keys and other secrets."""
    return _digest(secrets.find_secrets(table(spark, input_dir, "documents")), secrets.BASE_KINDS)


def score_language_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document's probability under a language model learned outside fold 2 of 7."""
    documents = table(spark, input_dir, "documents").withColumn("held_out", fold("doc_id", 7) == 2)
    model = language_model.fit(documents, ~F.col("held_out"))
    scored = language_model.score(documents, model, ["doc_id", "held_out"])
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score"
    )


def search_similar(spark: SparkSession, input_dir: str, k: int = 10) -> DataFrame:
    """For every twentieth document, taken as a query, the k documents that match it best."""
    documents = table(spark, input_dir, "documents")
    queries = documents.where(F.col("doc_id") % 20 == 0).withColumnRenamed("doc_id", "query_id")
    return search.search(documents, queries, k)


def group_near_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every embedding's links to others of its label, and its group of near copies."""
    return embeddings.near_duplicates(table(spark, input_dir, "embeddings"), LEAST_COSINE)
