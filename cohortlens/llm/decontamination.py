"""Benchmark decontamination: documents that hold test items, exact or edited.

Three-word seeds of the test items are looked up in every document.  Where a seed occurs
that is rare in the corpus, the item is aligned with the words around it (Smith-Waterman),
which scores edited and paraphrased copies too.  Where only common seeds occur, it is
aligned if enough of its words stand there at all, so no copy is missed for its seeds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.words import pieces, split, windows

SEED_WORDS = 3
LEAST_SIMILARITY = 0.6
EDIT_COST = 0.5
COMMON = 10
BLOCK_BYTES = 8_000_000
MATCHES = "array<struct<item_id:long,similarity:double>>"

# Words are letters and digits; case and punctuation do not count.
_KINDS = np.zeros(256, np.uint8)
_KINDS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1


class Items:
    """Words and seeds of a block of test items."""

    def __init__(self, item_ids: np.ndarray, texts: pa.Array):
        words = split(texts, lower=True, kinds=_KINDS)
        self.ids, self.words = item_ids, words.hashes()
        self.begin = np.searchsorted(words.doc, np.arange(len(item_ids) + 1))
        seeds, at = windows(self.words, words.doc, SEED_WORDS)
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.item, self.place = seeds[order], words.doc[at[order]], (at - self.begin[words.doc[at]])[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.seeds >> np.uint64(44)] = True
        self.rare = np.ones(len(seeds), bool)

    def mark_rare(self, counts: np.ndarray) -> None:
        """Seeds are common when met over COMMON times as often as their item's median seed."""
        limit = np.zeros(len(self.ids))
        for k in np.unique(self.item):
            limit[k] = COMMON * max(np.median(counts[self.item == k]), 1)
        self.rare = counts <= limit[self.item]

    def hits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Word hashes and texts of the words, and where seeds occur: first word, number of the first equal seed."""
        words = split(texts, lower=True, kinds=_KINDS)
        h = words.hashes()
        seeds, at = windows(h, words.doc, SEED_WORDS)
        near = np.flatnonzero(self.maybe[seeds >> np.uint64(44)])
        place = np.searchsorted(self.seeds, seeds[near])
        real = np.append(self.seeds, np.uint64(0))[place] == seeds[near]
        real &= place < len(self.seeds)
        return h, words.doc, at[near[real]], place[real]

    def found(self, texts: pa.Array) -> Iterator[tuple[int, int, float]]:
        """(text, item, similarity) of the items that the texts hold."""
        h, doc, at, first = self.hits(texts)
        if not len(at):
            return
        count = np.searchsorted(self.seeds, self.seeds[first], "right") - first
        seed = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())
        at = np.repeat(at, count)
        item, size = self.item[seed], np.diff(self.begin)[self.item[seed]]
        bounds = np.searchsorted(doc, np.arange(doc[-1] + 2))
        # The stretch that could hold the whole item, with half its length to spare on either side.
        low = np.maximum(at - self.place[seed] - size // 2, bounds[doc[at]])
        high = np.minimum(at - self.place[seed] + size + size // 2 + 1, bounds[doc[at] + 1])
        order = np.lexsort((low, item, doc[at]))
        best: dict[tuple[int, int], float] = {}
        hits = zip(doc[at][order].tolist(), item[order].tolist(), low[order].tolist(), high[order].tolist(), self.rare[seed][order].tolist(), strict=True)
        open_ = None
        for text, k, a, b, rare in [*hits, (None, 0, 0, 0, False)]:
            if open_ and (text, k) == open_[0] and a <= open_[2]:
                open_ = (open_[0], open_[1], max(b, open_[2]), rare or open_[3])
                continue
            if open_:
                key, start, end, sure = open_
                own, around = self.words[self.begin[key[1]] : self.begin[key[1] + 1]], h[start:end]
                # An alignment matches no more words than the stretch has of the item.
                if sure or np.isin(own, around).mean() >= LEAST_SIMILARITY:
                    best[key] = max(similarity(own, around), best.get(key, 0.0))
            open_ = ((text, k), a, b, rare)
        yield from ((text, k, score) for (text, k), score in sorted(best.items()) if score >= LEAST_SIMILARITY)


def similarity(item: np.ndarray, words: np.ndarray) -> float:
    """Best local alignment of an item within words, as a share of a full match.

    A matched word counts 1; a changed, added or missing word costs EDIT_COST.
    """
    slope = EDIT_COST * np.arange(len(words) + 1)
    row, best = np.zeros(len(words) + 1), 0.0
    for word in item:
        new = np.maximum(row - EDIT_COST, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(words == word, 1.0, -EDIT_COST))
        row = np.maximum.accumulate(new + slope) - slope
        best = max(best, float(row.max()))
    return best / max(len(item), 1)


def matcher(documents: DataFrame, items: Items) -> Callable[[Column], Column]:
    """A column function: text to the items it holds.  Counts the seeds in all documents first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = np.zeros(len(items.seeds) + 1, np.int64)
        for batch in batches:
            for part in pieces(batch.column(0)):
                met += np.bincount(items.hits(part)[3], minlength=len(met))
        used = np.flatnonzero(met)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(met[used])], ["seed", "n"])

    counts = np.zeros(len(items.seeds), np.int64)
    for seed, n in documents.select("text").mapInArrow(count, "seed long, n long").groupBy("seed").agg(F.sum("n")).collect():
        counts[seed] = n
    # Equal seeds of several items share the first one's count.
    items.mark_rare(counts[np.searchsorted(items.seeds, items.seeds)])

    @F.arrow_udf(MATCHES)
    def of(texts: pa.Array) -> pa.Array:
        out = []
        for part in pieces(texts):
            rows = [[] for _ in range(len(part))]
            for text, k, score in items.found(part):
                rows[text].append({"item_id": int(items.ids[k]), "similarity": score})
            out += rows
        return pa.array(out, pa.list_(pa.struct({"item_id": pa.int64(), "similarity": pa.float64()})))

    return of


def matchers(documents: DataFrame, benchmark: DataFrame) -> list[Callable[[Column], Column]]:
    """One column function for each block of benchmark(item_id, text).

    Items are read in blocks of about BLOCK_BYTES of text, so that what a task holds is
    bounded however large the benchmark is.  Items without an id or with fewer than
    SEED_WORDS words are never found.
    """
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    out = []
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toArrow().sort_by("item_id")
        if len(block):
            out.append(matcher(documents, Items(block["item_id"].to_numpy(), block["text"].combine_chunks())))
    return out


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, similarity) for every test item that a document holds.

    similarity runs from LEAST_SIMILARITY to 1, an exact copy but for case and
    punctuation.  Null and empty texts hold nothing; repeated rows are reported each.
    """
    found = [documents.select("doc_id", F.explode(of("text")).alias("m")) for of in matchers(documents, benchmark)]
    out = documents.select("doc_id", F.lit(0).cast("long").alias("item_id"), F.lit(0.0).alias("similarity")).limit(0)
    for part in found:
        out = out.union(part.select("doc_id", "m.item_id", "m.similarity"))
    return out


def without_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no test item; null and empty texts hold none."""
    clean = documents
    for of in matchers(documents, benchmark):
        clean = clean.where(F.size(of("text")) == 0)
    return clean
