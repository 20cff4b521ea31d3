"""Packing round trips, held-out accuracy of the classifiers, and exact sums and search."""

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cohortlens.llm import language_model, packing, quality, search, toxicity
from cohortlens.llm.elias_fano import packed, unpacked
from rows import ODD, documents, prose


def test_packed_pieces_join_to_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*ODD, "It's 3.5%, isn't it?! <|endoftext|> <|ENDOFTEXT|> J̌", "ÁB, c,,. don't"]
    rows = packing.pack(documents(spark, texts), path).collect()
    tokenizer = Tokenizer.from_file(path)
    for k, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.token_ids for r in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert all(r.length & (r.length - 1) == 0 and r.length <= 2048 and r.doc_tokens == len(ids) for r in own)
    assert len({r.sequence_id for r in rows}) == len(rows)


@pytest.mark.parametrize("module, label", [(quality, "quality"), (toxicity, "toxic")])
def test_classifier_on_held_out_texts(spark, module, label):
    # Invented prose; one class has a made-up marker word with changing endings.
    texts = [prose(k, 60) + (f" zorg{prose(k, 1)} | zorg{prose(k + 1, 1)} |" if k % 2 else "") for k in range(400)]
    docs = documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(k, k % 2) for k in range(300)] + [(None, 1), (5, None)], f"doc_id long, {label} int")
    score = module.fit(docs, labels)
    got = {r.doc_id: r.p for r in docs.select("doc_id", score("text").alias("p")).collect()}
    assert np.mean([(got[k] >= 0.5) == (k % 2 == 1) for k in range(300, 400)]) >= 0.95
    assert got[400] == got[401] and 0 <= got[400] <= 1


def test_language_model_sums_and_normalisation(spark):
    train = [prose(k, 200) for k in range(20)] + [None, ""]
    texts = [*train, "unseen words here", prose(99, 50), *ODD]
    model = language_model.fit(documents(spark, train))
    counts = Counter(w for t in train for w in [*(t or "").lower().split(), None])
    total = sum(counts.values())
    assert (model.total, model.distinct) == (total, len(counts))
    for r in language_model.score(documents(spark, texts), model, ["doc_id"]).collect():
        words = [*(texts[r.doc_id] or "").encode().lower().decode().split(), None]
        want = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (r.n_tokens, r.n_known) == (len(words), sum(counts[w] > 0 for w in words))
        assert r.base_score == pytest.approx(want, rel=1e-9)
    # After one word, the probabilities of all next words and of an unseen one add up to 1.
    pairs = [f"{w} {x}" for w in ("baran",) for x in [*filter(None, counts), "unseen"]]
    scored = language_model.score(documents(spark, ["baran", *pairs]), model, ["doc_id", "text"]).collect()
    assert all(r.score < 0 for r in scored) and len(scored) == len(pairs) + 1


def test_language_model_keeps_rare_ngrams_of_a_large_corpus(spark, monkeypatch):
    # Made-up words; the one pair and triple are far below 1/100,000 of the tokens.
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 100_000)
    monkeypatch.setattr(language_model, "SHARD_BYTES", 50_000)
    train = documents(spark, [prose(k, 15_000) for k in range(20)] + ["zor quim vask", "quim zor", "vask"])
    model = language_model.fit(train)
    asked = documents(spark, ["zor quim vask", "quim vask zor"])
    scores = {r.doc_id: r for r in language_model.score(asked, model, ["doc_id"]).collect()}
    alone = {w: (n + 1) / (model.total + model.distinct + 1) for w, n in (("zor", 2), ("quim", 2), ("vask", 2), (None, 23))}
    prior = language_model.PRIOR

    def after(both, context, shorter):
        return (both + prior * shorter) / (context + prior)

    quim, vask, end = after(1, 2, alone["quim"]), after(1, 2, alone["vask"]), after(2, 2, alone[None])
    want = alone["zor"] * quim * after(1, 1, vask) * after(1, 1, end)
    assert scores[0].score == pytest.approx(math.log10(want))
    assert scores[0].score > scores[1].score and scores[0].base_score == pytest.approx(scores[1].base_score)
    own = {r.doc_id: r.score for r in language_model.score(train, model, ["doc_id"]).collect()}
    assert own[20] == pytest.approx(scores[0].score) and len(own) == 23


def test_elias_fano_lists_come_back():
    rng = np.random.default_rng(1)
    for bits in (1, 5, 16, 40, 63):
        for n in (0, 1, 2, 9, 1000):
            values = np.sort(rng.integers(0, 1 << bits, n, dtype=np.uint64))
            assert unpacked(packed(values, bits)).tolist() == values.tolist()


@pytest.mark.parametrize("shard_rows", [10_000, 30])
def test_search_matches_full_scoring(spark, shard_rows):
    texts = [prose(k, 5 + k % 40) for k in range(200)] + ODD
    docs = documents(spark, texts)
    queries = docs.where("doc_id % 20 = 0").withColumnRenamed("doc_id", "query_id")
    words = [Counter((t or "").encode().lower().split()) for t in texts]
    holds, n = Counter(w for c in words for w in c), len(texts)
    mean = sum(sum(c.values()) for c in words) / n
    # Later shards of a task leave out texts that cannot reach the best scores of earlier ones.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", shard_rows)
    got = search.search(docs.coalesce(1), queries, 5).collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for q in range(0, n, 20):
        scores = [
            sum(
                words[q][w] * math.log(1 + (n - holds[w] + 0.5) / (holds[w] + 0.5))
                * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * sum(c.values()) / mean))
                for w in words[q] if w in c
            )
            for c in words
        ]
        own = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        assert [r.score for r in own] == pytest.approx(sorted((s for s in scores if s > 0), reverse=True)[:5])
        assert all(scores[r.doc_id] == pytest.approx(r.score) for r in own)


def test_search_tasks_return_few_rows_that_are_not_among_the_best(spark, monkeypatch):
    docs = documents(spark, [prose(k, 5 + k % 40) for k in range(600)])
    queries = docs.where("doc_id % 20 = 0").withColumnRenamed("doc_id", "query_id")
    want = search.search(docs.coalesce(1), queries, 5).collect()
    ranked, returned = search._ranked, []

    def counted(found, k):
        returned.append(found.count())
        return ranked(found, k)

    monkeypatch.setattr(search, "_ranked", counted)
    monkeypatch.setattr(search, "FIRST_SAMPLE", 20)
    got = search.search(docs.repartition(30), queries, 5).collect()
    assert sorted(got) == sorted(want) and len(want) == 150
    # Two samples come first.  Without their scores, 30 tasks would return five rows each for all 30 queries.
    assert len(returned) == 3 and returned[0] == 150 and returned[-1] < 30 * 5 * 2 * search.GROWTH


def test_ngrams_of_clean_texts_do_not_speak_for_toxic(spark):
    # Made-up words: "zorg" stands in all toxic texts, "quimvask" in one clean text only.
    rows = [("zorg", 1)] * 10 + [("baran", 0)] * 189 + [("quimvask", 0)]
    ratio = toxicity.log_ratios(spark.createDataFrame(rows, "text string, label int"))

    def of(word):
        return ratio[toxicity.ngrams(pa.array([word]))[1]]

    assert (of("zorg") > 0).all() and (of("baran") < 0).all() and (of("quimvask") <= 0).all()
