"""An n-gram language model of the corpus, and the probability of each text under it.

Every word, pair and triple of the training texts counts, however rare, so the model
grows with the corpus.  It is never in one place: texts are cut into chunks, and each
chunk sends its distinct n-grams to key-range shards, which add up the counts of all
chunks and send each its own back.  A shard holds a bounded number of n-grams, and an
n-gram comes at most once from each chunk, so frequent ones skew nothing.  On the way the
n-grams are Elias-Fano lists of hashes, about three bytes each.  Words have full
hashes; for longer n-grams a shard takes two for one at a rate of some in 100,000.

Without context a word has probability (count + 1) / (N + V + 1) for N training tokens
and V distinct ones.  After a context it has (count of both + PRIOR * probability in the
shorter context) / (count of the context + PRIOR), which adds up to 1 over all words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlens.llm.elias_fano import packed, unpacked
from cohortlens.llm.words import pieces, split, windows

ORDER = 3
PRIOR = 5.0
CHUNK_BYTES = 4_000_000
SHARD_BYTES = 8_000_000
#: Bits of an n-gram's hash within its shard.
_KEY_BITS = 36
_END = np.uint64(0x5DEECE66D1CE4E5B)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case words of each text and an end mark, and the text of each."""
    words = split(texts, lower=True)
    ends = np.cumsum(np.bincount(words.doc, minlength=words.docs)).astype(np.int64)
    return np.insert(words.hashes(), ends, _END), np.insert(words.doc, ends, np.arange(words.docs))


def _counted(documents: DataFrame, keys) -> DataFrame:
    """(key, n) over all texts; keys(texts) gives an array of 64-bit keys."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch.column(0), 4_000_000):
                key, n = np.unique(keys(part), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], ["key", "n"])

    return documents.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


class Model:
    """The texts learned from, their number of tokens and of distinct ones."""

    def __init__(self, documents: DataFrame, chosen: Column, total: int, distinct: int):
        self.documents, self.chosen, self.total, self.distinct = documents, chosen, total, distinct


def fit(documents: DataFrame, chosen: Column | None = None) -> Model:
    """Learn from documents(text), or from the rows `chosen` holds for; null and empty texts are an end mark each."""
    chosen = F.lit(True) if chosen is None else F.coalesce(chosen, F.lit(False))
    counts = _counted(documents.where(chosen), lambda part: tokens(part)[0])
    return Model(documents, chosen, *counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first())


def _ngrams(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray, list[np.ndarray]]:
    """Keys of all words, and of all longer n-grams, shortest first; the text of each token; and the last token of each n-gram, by length."""
    h, doc = tokens(texts)
    found = [windows(h, doc, n) for n in range(1, ORDER + 1)]
    longer = np.concatenate([key for key, _ in found[1:]])
    return [found[0][0], longer], doc, [at + n for n, (_, at) in enumerate(found)]


def _in_shards(keys: np.ndarray, longer: int, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of rising keys: the number of each shard that they meet, where it begins, and what a shard knows of each key.

    A key's shard is its first `bits` bits.  Words (longer = 0) and longer n-grams (1) have shards of their own.
    """
    shard = (keys >> np.uint64(64 - bits)).astype(np.int64)
    first = np.flatnonzero(np.append(True, shard[1:] != shard[:-1])) if len(keys) else np.zeros(0, np.int64)
    own = keys << np.uint64(bits) >> np.uint64(64 - _KEY_BITS if longer else bits)
    return 2 * shard[first] + longer, first, own


def _small(counts: np.ndarray) -> bytes:
    """Counts in as few bytes each as the largest needs."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0)))).tobytes()


def _counts(raw: bytes, n: int) -> np.ndarray:
    return np.frombuffer(raw, f"<u{len(raw) // n}").astype(np.int64) if n else np.zeros(0, np.int64)


def _packed(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(raw: bytes) -> tuple[pa.RecordBatch, pa.Array]:
    """A chunk's rows, and their texts."""
    batch = pa.ipc.open_stream(raw).read_next_batch()
    return batch, batch.column("text").fill_null("")


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for part in pieces(batch.column("text"), CHUNK_BYTES):
            rows = batch.slice(at, len(part))
            at += len(part)
            yield pa.RecordBatch.from_arrays([pa.array([rows.column("row")[0].as_py()]), pa.array([_packed(rows)])], ["chunk", "data"])


def _counts_for_chunks(chunks: DataFrame, bits: int) -> DataFrame:
    """(chunk, shard, counts): how often the chunk's distinct n-grams of a shard, in order, occur in the training texts."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, raw in zip(batch.column("chunk").to_pylist(), batch.column("data"), strict=True):
                rows, texts = _unpacked(raw.as_py())
                kinds, doc, last = _ngrams(texts)
                learned = rows.column("learned").to_numpy(zero_copy_only=False)[doc]
                for longer, at in enumerate((last[0], np.concatenate(last[1:]))):
                    keys, back = np.unique(kinds[longer], return_inverse=True)
                    times = np.bincount(back, learned[at], len(keys)).astype(np.int64)
                    shards, first, own = _in_shards(keys, longer, bits)
                    spans = list(zip(first.tolist(), [*first[1:].tolist(), len(keys)], strict=False))
                    top = _KEY_BITS if longer else 64 - bits
                    values = [[packed(own[a:b], top) for a, b in spans], [_small(times[a:b]) for a, b in spans]]
                    columns = [pa.array(shards), pa.array([chunk] * len(spans), pa.int64()), *[pa.array(v, pa.binary()) for v in values]]
                    yield pa.RecordBatch.from_arrays(columns, ["shard", "chunk", "keys", "times"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for shard, own in groupby(rows, itemgetter(0)):
            _, chunks, lists, times = zip(*own, strict=True)
            parts = [unpacked(raw) for raw in lists]
            ends = np.cumsum([0, *map(len, parts)])
            count = np.concatenate([_counts(t, len(p)) for t, p in zip(times, parts, strict=True)])
            _, back = np.unique(np.concatenate(parts), return_inverse=True)
            total = np.bincount(back, count).astype(np.int64)[back]
            counts = [_small(total[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(chunks), pa.array([shard] * len(chunks)), pa.array(counts)], ["chunk", "shard", "counts"])

    sent = chunks.mapInArrow(send, "shard long, chunk long, keys binary, times binary")
    return sent.repartition("shard").sortWithinPartitions("shard").mapInArrow(add, "chunk long, shard long, counts binary")


def score(documents: DataFrame, model: Model, keep: list[str]) -> DataFrame:
    """The columns `keep` of documents(text), then n_tokens, n_known, base_score and score, one row for each row.

    n_known counts tokens met in training.  base_score uses word counts alone, score the
    n-grams too; both are log10 probabilities of the whole text and its end mark.  It is
    cheapest for the table that the model was fitted on, whose texts then travel once.  Texts
    must come in the same order when Spark repeats a lost task, as they do from files.
    """
    own = documents is model.documents
    rows = documents.select(F.struct(*keep).alias("kept"), "text", (model.chosen if own else F.lit(False)).alias("learned"), F.lit(True).alias("asked"))
    kept = rows.schema["kept"].dataType
    if not own:
        rows = rows.union(model.documents.where(model.chosen).select(F.lit(None).cast(kept), "text", F.lit(True), F.lit(False)))
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # One shuffle of the texts serves both steps: asking for counts, and scoring when they come back.
    # The join below looks for null chunks; with the same filter here, Spark sees that the shuffles are equal.
    chunks = rows.mapInArrow(_chunks, "chunk long, data binary").where("chunk is not null").repartition("chunk")
    total, distinct = model.total, model.distinct
    bits = max(1, (size // SHARD_BYTES).bit_length())

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for raw, shards in zip(batch.column("data"), batch.column("shards"), strict=True):
                rows, texts = _unpacked(raw.as_py())
                kinds, doc, last = _ngrams(texts)
                answers, counts = {s["shard"]: s["counts"] for s in shards.as_py()}, []
                for longer, keys in enumerate(kinds):
                    keys, back = np.unique(keys, return_inverse=True)
                    numbers, first, _ = _in_shards(keys, longer, bits)
                    sizes = np.diff(np.append(first, len(keys))).tolist()
                    own = [_counts(answers[k], n) for k, n in zip(numbers.tolist(), sizes, strict=True)]
                    counts.append(np.concatenate([np.zeros(0, np.int64), *own])[back])
                by_length = [counts[0], *np.split(counts[1], np.cumsum([len(at) for at in last[1:]])[:-1])]
                context = by_length[0]
                chance = (context + 1) / (total + distinct + 1)
                base = np.log10(chance)
                for at, n in zip(last[1:], by_length[1:], strict=True):
                    chance[at] = (n + PRIOR * chance[at]) / (context[at - 1] + PRIOR)
                    context = np.zeros(len(doc), np.int64)
                    context[at] = n
                docs = len(rows)
                out = {
                    "kept": rows.column("kept"),
                    "n_tokens": pa.array(np.bincount(doc, minlength=docs)),
                    "n_known": pa.array(np.bincount(doc, by_length[0] > 0, docs).astype(np.int64)),
                    "base_score": pa.array(np.bincount(doc, base, docs)),
                    "score": pa.array(np.bincount(doc, np.log10(chance), docs)),
                }
                yield pa.RecordBatch.from_pydict(out).filter(rows.column("asked"))

    counts = _counts_for_chunks(chunks, bits).groupBy("chunk").agg(F.collect_list(F.struct("shard", "counts")).alias("shards"))
    schema = StructType().add("kept", kept)
    for name, kind in (("n_tokens", "long"), ("n_known", "long"), ("base_score", "double"), ("score", "double")):
        schema.add(name, kind)
    scored = chunks.join(counts, "chunk").mapInArrow(sums, schema)
    return scored.select("kept.*", "n_tokens", "n_known", "base_score", "score")
