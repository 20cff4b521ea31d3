"""Exact top-k search by BM25 over an inverted index cut into shards.

Word statistics are gathered over all documents first, so scores do not depend on the
shard.  A task indexes its documents shard by shard.  Rare words are scored from their
postings.  Common words would touch most documents, so they only bound the rest at first:
each carries its greatest weight in every block of documents.  A document is scored in full
if its rare words and its block's bound together reach the query's k-th best score so far
(block-max WAND).  That score is first found among samples of the documents, each several
times larger than the one before, so a task returns few rows that are not among the best.
Merging the tasks' best rows gives the exact result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.vocabulary import Vocabulary
from cohortlens.llm.words import Words, pieces, split
from cohortlens.sources.store import job_dir, materialize

K1, B = 1.2, 0.75
SHARD_BYTES = 8_000_000
BLOCK_DOCS = 2
COMMON_SHARE = 1 / 16
# Scores held at once, those of them computed in one go (their postings fit a processor's
# cache), and words of the queries that are sent to all tasks at once.
MOST_SCORES = 500_000
CACHED_SCORES = 50_000
QUERY_WORDS = 4_000_000
# Documents of the first sample, at most, and how much larger each next one is.
FIRST_SAMPLE = 4_000
GROWTH = 8


def _ranges(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All places of the ranges, one range after the other."""
    return np.repeat(begin - (np.cumsum(size) - size), size) + np.arange(size.sum())


def _groups(words: Words, number: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct pair of word number and text, in order, and how often it occurs."""
    pair, times = np.unique(number * words.docs + words.doc, return_counts=True)
    return pair // words.docs, pair % words.docs, times


class Queries:
    """Queries as lists of words, each with its weight in the query."""

    def __init__(self, query: np.ndarray, word: np.ndarray, weight: np.ndarray):
        hashes, word, times = np.unique(word, return_inverse=True, return_counts=True)
        self.vocabulary = Vocabulary(hashes)
        # Words of many queries have the first numbers, so that the postings read most lie close together.
        self.number = np.empty(len(hashes), np.int64)
        self.number[np.argsort(-times, kind="stable")] = np.arange(len(hashes))
        word = self.number[word]
        order = np.lexsort((word, query))
        self.ids, self.begin = np.unique(query[order], return_index=True)
        self.begin = np.append(self.begin, len(order))
        self.word, self.weight = word[order], weight[order]


class Shard:
    """Postings of the queries' rare words in some texts, and a table of the common words' weights."""

    def __init__(self, texts: pa.Array, queries: Queries, mean_words: float):
        words = split(texts, lower=True)
        length = np.bincount(words.doc, minlength=len(texts)) / mean_words
        found = queries.vocabulary.find(words.hashes())
        words.doc = words.doc[found >= 0]
        word, self.doc, times = _groups(words, queries.number[found[found >= 0]])
        self.weight = times * (K1 + 1) / (times + K1 * (1 - B + B * length[self.doc]))
        self.size = np.bincount(word, minlength=len(queries.number))
        self.begin = np.cumsum(self.size) - self.size
        common = np.flatnonzero(self.size > len(texts) * COMMON_SHARE)
        self.column = np.full(len(self.size), -1)
        self.column[common] = np.arange(len(common))
        self.size[common] = 0
        # Text d belongs to block d % blocks; the last places may be without a text.
        blocks = -(-len(texts) // BLOCK_DOCS)
        self.docs = blocks * BLOCK_DOCS
        column = self.column[word]
        self.common = np.zeros((self.docs, len(common)))
        self.common[self.doc[column >= 0], column[column >= 0]] = self.weight[column >= 0]
        self.most = self.common.reshape(BLOCK_DOCS, blocks, len(common)).max(axis=0).astype(np.float32)

    def _rare(self, query: np.ndarray, word: np.ndarray, weight: np.ndarray, first: int, last: int) -> np.ndarray:
        """What rare words add to every text's score for queries first to last - 1; `query` is in order."""
        own = slice(*np.searchsorted(query, [first, last]))
        size = self.size[word[own]]
        place = _ranges(self.begin[word[own]], size)
        at = np.repeat((query[own] - first) * self.docs, size)
        at += self.doc[place]
        value = np.repeat(weight[own], size)
        value *= self.weight[place]
        return np.bincount(at, value, (last - first) * self.docs).astype(float, copy=False).reshape(-1, self.docs)

    def best(self, queries: Queries, first: int, last: int, k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, text and score where queries first to last - 1 score `least` or more; all of each query's k best are among them."""
        own, n = slice(queries.begin[first], queries.begin[last]), last - first
        word, weight = queries.word[own], queries.weight[own]
        query = np.repeat(np.arange(n), np.diff(queries.begin[first : last + 1]))
        column = self.column[word]
        common = np.zeros((n, self.common.shape[1]))
        common[query[column >= 0], column[column >= 0]] = weight[column >= 0]
        rest = self.size[word] > 0
        rare = query[rest], word[rest], weight[rest]
        # Half of the last digit that counts: a text without a common word is below it.
        floor = np.maximum(least - 1e-6, 5e-10)
        if np.count_nonzero(least) > 0.95 * n:
            need = floor[:, None] - common.astype(np.float32) @ self.most.T * (1 + 1e-4)
            found, step = [], CACHED_SCORES // self.docs + 1
            for a in range(0, n, step):
                b = min(a + step, n)
                scores = self._rare(*rare, a, b)
                reach = scores.reshape(b - a, BLOCK_DOCS, -1) >= need[a:b, None, :]
                query, doc = np.divmod(np.flatnonzero(reach), self.docs)
                found.append((query + a, doc, scores[query, doc]))
            query, doc, score = (np.concatenate(part) for part in zip(*found))
            step = CACHED_SCORES // (common.shape[1] + 1) + 1
            for a in range(0, len(query), step):
                some = slice(a, a + step)
                score[some] += np.einsum("ij,ij->i", common[query[some]], self.common[doc[some]])
        else:  # many queries have fewer than k texts yet, so little can be left out
            scores = self._rare(*rare, 0, n) + common @ self.common.T
            if self.docs > k:
                floor = np.maximum(floor, np.partition(scores, -k, axis=1)[:, -k] - 1e-6)
            query, doc = np.nonzero(scores >= floor[:, None])
            score = scores[query, doc]
        score = score.round(9)  # equal texts tie, whatever the order of summation
        good = (score > 0) & (score >= floor[query])
        return query[good], doc[good], score[good]


def _statistics(documents: DataFrame) -> DataFrame:
    """(word, n): how many texts hold each word; under word 0, the number of words in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch.column(0), SHARD_BYTES):
                words = split(part, lower=True)
                word, number = np.unique(words.hashes(), return_inverse=True)
                n = np.bincount(_groups(words, number)[0], minlength=len(word))
                columns = [np.append(word, np.uint64(0)).view(np.int64), np.append(n, len(words))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "n"])

    return documents.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _query_words(queries: DataFrame) -> DataFrame:
    """(query_id, word, times) of queries(query_id, text)."""

    @F.arrow_udf("array<struct<word:long,times:long>>")
    def of(texts: pa.Array) -> pa.Array:
        out = []
        for part in pieces(texts):
            words = split(part, lower=True)
            hashes, number = np.unique(words.hashes(), return_inverse=True)
            word, doc, times = _groups(words, number)
            word, order = hashes[word], np.argsort(doc, kind="stable")
            ends = np.append(0, np.cumsum(np.bincount(doc, minlength=len(part)))).astype(np.int32)
            values = [pa.array(word[order].view(np.int64)), pa.array(times[order])]
            out.append(pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(values, ["word", "times"])))
        return pa.concat_arrays(out)

    return queries.select("query_id", F.inline(of("text")))


def search(documents: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, doc_id, score): the k best documents(doc_id, text) for each of queries(query_id, text).

    Words are compared in lower case.  Ties go to the smaller doc_id.  Documents that share
    no word with a query are not returned, so empty texts neither find nor are found.
    Queries without an id are left out.  Queries are taken in blocks of about QUERY_WORDS
    words, one block after the other, each against all documents.
    """
    folder = job_dir(documents.sparkSession, "search")
    statistics = materialize(_statistics(documents), f"{folder}/word_texts")
    total = documents.count()
    words = statistics.where("word = 0").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    rarity = F.log(1 + (total - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weighted = (
        _query_words(queries.where("query_id is not null"))
        .join(statistics, "word")
        .select("query_id", "word", (rarity * F.col("times")).alias("weight"))
    )
    weighted = materialize(weighted, f"{folder}/query_words")
    samples = _samples(documents.select("doc_id", "text"), total, f"{folder}/sample")
    blocks = weighted.count() // QUERY_WORDS + 1
    for block in range(blocks):
        own = weighted.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).toArrow()
        columns = [own[c].to_numpy() for c in ("query_id", "word", "weight")]
        own = Queries(columns[0], columns[1].view(np.uint64), columns[2])
        sent, least = documents.sparkSession.sparkContext.broadcast(own), np.zeros(len(own.ids))
        for sample in samples:
            last = _ranked(_against(sample, sent, least, words / max(total, 1), k), k).where(F.col("rank") == k)
            last = last.select("query_id", "score").toArrow()
            least[np.searchsorted(own.ids, last["query_id"].to_numpy())] = last["score"].to_numpy()
        found = _ranked(_against(documents, sent, least, words / max(total, 1), k), k)
        materialize(found, f"{folder}/found/block={block}")
        sent.destroy()
    return documents.sparkSession.read.schema(found.schema).parquet(*[f"{folder}/found/block={b}" for b in range(blocks)])


def _samples(documents: DataFrame, total: int, path: str) -> list[DataFrame]:
    """Samples of the documents by id, the smallest first, each about GROWTH times as large as the one before."""
    if total <= FIRST_SAMPLE:
        return []

    def part(rows: DataFrame, share: int) -> DataFrame:
        return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0)

    largest, share = materialize(part(documents, GROWTH), path), GROWTH
    out = [largest]
    while total // share > FIRST_SAMPLE:
        share *= GROWTH
        out.insert(0, part(largest, share))
    return [out[0].repartition(1), *out[1:]]


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The k best rows of each query."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


def _against(documents: DataFrame, sent: Broadcast, least: np.ndarray, mean_words: float, k: int) -> DataFrame:
    """Candidates from every shard; the k best of each query are among them.

    `least` is a score that k documents are known to reach, or 0, for each query.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sent.value
        top = np.repeat(least[:, None], k, axis=1)  # each query's best scores in this task so far, rising
        for batch in batches:
            at = 0
            for part in pieces(batch.column("text"), SHARD_BYTES):
                shard, ids = Shard(part, own, mean_words), batch.column("doc_id").slice(at, len(part))
                order = pc.rank(ids, null_placement="at_start", tiebreaker="first").to_numpy()
                step = MOST_SCORES // len(part) + 1
                for first in range(0, len(own.ids), step):
                    last = min(first + step, len(own.ids))
                    query, doc, score = shard.best(own, first, last, k, top[first:last, 0])
                    by = np.lexsort((order[doc], -score, query))
                    query, doc, score = query[by], doc[by], score[by]
                    rank = np.arange(len(query)) - np.searchsorted(query, query)
                    query, doc, score, rank = (x[rank < k] for x in (query, doc, score, rank))
                    new = np.zeros((last - first, k))
                    new[query, rank] = score
                    top[first:last] = np.sort(np.concatenate([top[first:last], new], axis=1), axis=1)[:, k:]
                    found = [pa.array(own.ids[first + query]), ids.take(pa.array(doc)), pa.array(score)]
                    yield pa.RecordBatch.from_arrays(found, ["query_id", "doc_id", "score"])
                at += len(part)

    return documents.select("doc_id", "text").mapInArrow(shards, "query_id long, doc_id long, score double")
