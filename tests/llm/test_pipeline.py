"""The pipeline from raw documents to sequences, and each operation on tables without rows."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cohortlens.llm import language_model, packing, quality, search, secrets, simhash, toxicity
from rows import ODD, prose

# Columns of the documents, and others whose names clash with those that the stages use.
SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "label int, labelled long, score double, node long, fingerprint long, component_id long, item_id long, found string, length long"
)
ITEM = prose(50, 40)


def texts():
    """Invented prose: toxic texts have a made-up marker word; then copies, a benchmark item and a made-up address."""
    plain = [prose(k, 60) + (f" zorg{prose(k, 1)} zorg{prose(k + 1, 1)}" if k % 4 == 0 else "") for k in range(100, 300)]
    base = prose(1000, 500)
    return [*plain, base, base, f"{prose(60, 100)} {ITEM} {prose(61, 100)}", f"{prose(62, 90)} mail a.b@example.org now", *ODD]


def folder(spark, path, rows, toxic, items):
    full = [(k, t, None, None, None, *(1,) * 2, 1.0, 1, 1, 1, 1, "x", 1) for k, t in rows]
    spark.createDataFrame(full, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(toxic, "doc_id long, toxic int, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def stages(spark, path):
    """The documents that each stage but the last leaves."""
    docs, out = spark.read.parquet(f"{path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, path)
        assert left.columns == docs.columns, name
        left.write.parquet(f"{path}/{name}")
        docs = out[name] = spark.read.parquet(f"{path}/{name}")
    return out


def test_each_stage_takes_what_it_should_and_no_more(spark, tmp_path):
    rows = list(enumerate(texts()))
    toxic = [(k, int(k % 4 == 0), None) for k in range(150)]
    path = folder(spark, tmp_path / "in", [*rows, rows[3], (None, prose(70, 80)), (None, None)], toxic, [(1, ITEM), (None, None), (2, "")])
    left = {name: {r.doc_id for r in docs.select("doc_id").collect()} for name, docs in stages(spark, path).items()}
    everything = {k for k, _ in rows} | {None}
    assert everything - left["toxicity"] == set(range(0, 200, 4))
    # The second copy of the long text; the odd rows hold four texts without words and one repeated text.
    gone = left["toxicity"] - left["near_duplicates"]
    assert 201 in gone and gone - {201} < set(range(204, len(rows)))
    assert left["near_duplicates"] - left["decontamination"] == {202}
    assert left["personal_data"] == left["decontamination"]
    redacted = spark.read.parquet(f"{path}/personal_data").where("doc_id = 203").first()
    assert "[EMAIL]" in redacted.text and "@" not in redacted.text and redacted.n_chars == len(redacted.text)
    packed = corpus_pipeline.run(spark, path)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == left["personal_data"]


@pytest.mark.parametrize("rows", [[], [(1, prose(1, 50)), (2, None), (3, prose(2, 50))]], ids=["no documents", "no labels or items"])
def test_missing_rows_reject_nothing(spark, tmp_path, rows):
    path = folder(spark, tmp_path / "in", rows, [], [])
    packed = corpus_pipeline.run(spark, path)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {k for k, _ in rows}


def test_operations_on_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, toxic int, quality int")
    for module in (toxicity, quality):
        assert none.select(module.fit(none, labels)("text")).count() == 0
    model = language_model.fit(none)
    some = none.select("doc_id", "text").union(spark.createDataFrame([(1, "ba ran")], "doc_id long, text string"))
    row = language_model.score(some, model, ["doc_id"]).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0.0) and row.score <= 0
    assert secrets.find_secrets(none).count() == 0
    assert simhash.without_copies(none, 4, 4).count() == 0
    queries = none.select(F.col("doc_id").alias("query_id"), "text")
    assert search.search(none, queries, 3).count() == 0
    assert packing.pack(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0
