"""Removal of passages that occur more than once anywhere in the corpus.

A window is a fixed number of consecutive words.  Every window has a Rabin-Karp hash;
hashes are counted in Spark, and the windows that occur twice or more merge into the
maximal stretches to remove.

Most windows are unique, and counting them all would move more bytes than the corpus
has.  So each window first takes the least hash among the eight-word phrases inside it
as its anchor.  Equal windows have equal anchors, so only windows whose anchor occurs
again can repeat.  Neighbouring windows mostly share an anchor: such a run is one row.
If all runs of an anchor hold the same words, all their windows repeat; window hashes
are counted for the other runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.words import pieces, split, windows

WINDOW_WORDS = 35
PHRASE_WORDS = 8
_RANGES = "array<struct<first:int,last:int>>"
_PLACES = np.uint64(63)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each `width` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if size < width else values


def _runs(texts: pa.Array, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text, anchor, first and last window, hash of the words, whether it recurs inside."""
    words = split(texts)
    h = words.hashes()
    if len(h) < window:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    phrases, _ = windows(h, np.zeros(len(h), np.int64), PHRASE_WORDS)
    width = window - PHRASE_WORDS + 1
    place = np.arange(len(phrases)).astype(np.uint64) & _PLACES
    # The low bits name the place, so a change of place ends a run even where the phrase is the same.
    least = _least((phrases & ~_PLACES) | place, width)
    other = _least((phrases & ~_PLACES) | (_PLACES - place), width)
    at = np.flatnonzero(words.doc[: len(least)] == words.doc[window - 1 :])
    least, again = least[at], (least[at] & _PLACES) != _PLACES - (other[at] & _PLACES)
    new = np.ones(len(at), bool)
    new[1:] = (least[1:] != least[:-1]) | (words.doc[at[1:]] != words.doc[at[:-1]])
    start = np.flatnonzero(new)
    if not len(start):
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    end = np.append(start[1:], len(at)) - 1
    begin = np.searchsorted(words.doc, np.arange(len(texts)))
    # A run's words are settled by its first and last window and its length, as a window is longer than a run.
    whole, _ = windows(h, words.doc, window)
    size = (end - start).astype(np.uint64)
    content = (whole[start] * np.uint64(31) + size) * np.uint64(1_000_003) + whole[end]
    doc = words.doc[at[start]]
    return (
        doc,
        (least[start] & ~_PLACES).view(np.int64),
        at[start] - begin[doc],
        at[end] - begin[doc],
        content.view(np.int64),
        np.logical_or.reduceat(again, start),
    )


def _lists(doc: np.ndarray, docs: int, values: list[pa.Array], names: list[str]) -> pa.Array:
    ends = np.append(0, np.cumsum(np.bincount(doc, minlength=docs))).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(values, names))


def remove_repeats(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """documents(doc_id, text) to (doc_id, text, n_words, n_removed), one row for each row.

    Removes each word covered by a window whose words also start anywhere else, in the
    same text or another; text then has the remaining words, joined by one space.
    Words end at ASCII white space and are compared as they are.  Null text has no
    words and becomes empty.  Rows that repeat another row repeat its words.  window
    lies between 16 and 64 words.
    """

    @F.arrow_udf("array<struct<anchor:long,first:int,last:int,content:long,again:boolean>>")
    def runs(texts: pa.Array) -> pa.Array:
        out = []
        for part in pieces(texts):
            doc, anchor, first, last, content, again = _runs(part, window)
            values = [pa.array(anchor), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32)), pa.array(content), pa.array(again.astype(bool))]
            out.append(_lists(doc, len(part), values, ["anchor", "first", "last", "content", "again"]))
        return pa.concat_arrays(out)

    @F.arrow_udf("array<struct<hash:long,start:int>>")
    def hashes(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        """Windows that start within a text's ranges."""
        out, row = [], 0
        for part in pieces(texts):
            words = split(part)
            h, at = windows(words.hashes(), words.doc, window)
            start = at - np.searchsorted(words.doc, np.arange(len(part)))[words.doc[at]]
            inside = _covered(words.doc[at], start, ranges.slice(row, len(part)), 0)
            values = [pa.array(h[inside].view(np.int64)), pa.array(start[inside].astype(np.int32))]
            out.append(_lists(words.doc[at][inside], len(part), values, ["hash", "start"]))
            row += len(part)
        return pa.concat_arrays(out)

    @F.arrow_udf("struct<text:string,n_words:long,n_removed:long>")
    def kept(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        out, row = [], 0
        for part in pieces(texts):
            words = split(part)
            begin = np.searchsorted(words.doc, np.arange(len(part) + 1))
            gone = _covered(words.doc, np.arange(len(words)) - begin[words.doc], ranges.slice(row, len(part)), window - 1)
            for k, raw in enumerate(part.cast(pa.binary()).to_pylist()):
                own, cut = raw.split(), gone[begin[k] : begin[k + 1]]
                left = [own[i] for i in np.flatnonzero(~cut)] if cut.any() else own
                out.append({"text": b" ".join(left).decode("utf-8", "replace"), "n_words": len(own), "n_removed": len(own) - len(left)})
            row += len(part)
        return pa.array(out, pa.struct({"text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()}))

    # Equal rows share a key: they have the same words and lose the same ones.  With the id inside the
    # key, both joins below need the same columns of the texts, and Spark shuffles the texts once.
    texts = documents.select(F.coalesce("text", F.lit("")).alias("text"), "doc_id")
    texts = texts.select("text", F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("row"))
    found = texts.select("row", F.inline(runs("text")))
    anchors = found.groupBy("anchor").agg(
        F.count("*").alias("n"), F.max("again").alias("again"), (F.min("content") != F.max("content")).alias("mixed")
    )
    repeated = anchors.where("n > 1 or again").select("anchor", (F.col("mixed") | F.col("again")).alias("mixed"))
    runs_again = found.select("row", "anchor", "first", "last").join(repeated, "anchor")
    span = F.struct("first", "last")
    ranges = runs_again.groupBy("row").agg(
        F.collect_set(F.when(F.col("mixed"), span)).alias("unsure"), F.collect_set(F.when(~F.col("mixed"), span)).alias("sure")
    )
    unsure = texts.join(ranges.where(F.size("unsure") > 0), "row").select("row", F.inline(hashes("text", "unsure")))
    twice = unsure.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    starts = unsure.join(twice, "hash", "left_semi").select("row", F.col("start").alias("first"), F.col("start").alias("last"))
    sure = ranges.select("row", F.inline("sure"))
    removed = starts.union(sure).groupBy("row").agg(F.collect_set(span).alias("ranges"))
    out = texts.join(removed, "row", "left").select("row.doc_id", kept("text", "ranges").alias("kept"))
    return out.select("doc_id", "kept.text", "kept.n_words", "kept.n_removed")


def _covered(doc: np.ndarray, place: np.ndarray, ranges: pa.Array, more: int) -> np.ndarray:
    """Whether each place of a text lies in one of the text's ranges, each made `more` longer."""
    sizes = ranges.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    spans = ranges.flatten()
    if not len(spans) or not len(doc):
        return np.zeros(len(doc), bool)
    begin = np.searchsorted(doc, np.arange(len(sizes)))
    owner = begin[np.repeat(np.arange(len(sizes)), sizes)]
    change = np.zeros(len(doc) + 1, np.int64)
    np.add.at(change, owner + spans.field("first").to_numpy(), 1)
    np.add.at(change, owner + spans.field("last").to_numpy() + more + 1, -1)
    return np.cumsum(change[:-1]) > 0
