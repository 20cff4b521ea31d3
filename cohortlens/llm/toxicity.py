"""Toxicity: a linear classifier over character n-grams scaled by naive Bayes ratios.

Each hashed n-gram of three to six characters has a log-count ratio: how much more
often toxic training texts hold it than clean ones, smoothed.  A text's features are
these ratios of the n-grams it holds; logistic regression weighs them.  N-grams seen
in few texts, or about as often in both classes, tell little and are left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm import linear
from cohortlens.llm.words import ROLL, mix, pieces

BUCKETS = 1 << 20
MAX_TRAINING_ROWS = 20_000
#: Tasks that count n-grams of the training rows.
SHARDS = 6
LENGTHS = (3, 4, 5, 6)
#: Added to the texts that hold an n-gram, dealt to both classes by their size.
SMOOTHING = 16.0
LEAST_RATIO = 1.0


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every character n-gram, in lower case."""
    texts = pc.utf8_lower(texts)
    sizes = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
    chars = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64)
    doc = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
    docs, found, h = [], [], np.zeros(len(chars), np.uint64)
    for n in range(1, LENGTHS[-1] + 1):
        h = h[: max(len(chars) - n + 1, 0)] * ROLL + chars[n - 1 :]
        if n in LENGTHS:
            inside = doc[: len(h)] == doc[n - 1 :]
            docs.append(doc[: len(h)][inside])
            found.append((mix(h[inside]) >> np.uint64(44)).astype(np.int32))
    return np.concatenate(docs), np.concatenate(found)


def log_ratios(rows: DataFrame, smoothing: float = SMOOTHING) -> np.ndarray:
    """Log-count ratio of each bucket from rows (text, label); zero below LEAST_RATIO.

    Smoothing adds the same share to both classes, whatever their sizes.  An n-gram seen
    once thus has a ratio near zero; equal counts would make it speak for the smaller
    class, and every text in an unfamiliar language would look toxic.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Sums a shard before it sends anything: at most one row a bucket leaves a task.
        held = np.zeros((2, BUCKETS), np.int32)
        for batch in batches:
            toxic = batch.column("label").to_numpy()
            at = 0
            for part in pieces(batch.column("text"), linear.PIECE_BYTES):
                doc, bucket = linear.distinct(*ngrams(part))
                for label in (0, 1):
                    held[label] += np.bincount(bucket[toxic[at + doc] == label], minlength=BUCKETS).astype(np.int32)
                at += len(part)
        used = np.flatnonzero(held.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, held[0, used], held[1, used])], ["bucket", "clean", "toxic"])

    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    added = smoothing / max(sum(sizes.values()), 1)
    clean, toxic = (F.log(F.sum(c) / max(sizes.get(y, 0), 1) + added) for y, c in enumerate(("clean", "toxic")))
    shards = rows.select("text", "label").repartition(SHARDS)
    ratios = shards.mapInArrow(count, "bucket long, clean int, toxic int").groupBy("bucket").agg((toxic - clean).alias("ratio"))
    found = ratios.where(F.abs("ratio") >= LEAST_RATIO).toArrow()
    out = np.zeros(BUCKETS)
    out[found["bucket"].to_numpy()] = found["ratio"].to_numpy()
    return out


def fit(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Callable[[Column], Column]:
    """Learn from documents(doc_id, text) and labels(doc_id, toxic); returns text -> probability of toxic 1.

    About `max_rows` labelled rows are used.  Null or empty text has no n-grams and
    gets the intercept's probability; without labels every score is 0.5.
    """
    rows = linear.training_rows(documents, labels, "toxic", max_rows)
    ratio = log_ratios(rows)
    rows = rows.select("doc_id", "label", linear.feature_sets(ngrams, ratio != 0)("text").alias("features"))
    weights = linear.fit(rows, BUCKETS, scale=ratio, rate=0.3, l1=1.0)
    return linear.scorer(ngrams, np.append(weights[:-1] * ratio, weights[-1]))
