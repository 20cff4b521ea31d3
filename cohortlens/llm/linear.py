"""Logistic regression over hashed features, fitted in Spark and scored per batch.

Every training row is the set of its feature numbers, below a fixed number of
buckets.  The training rows are a sample of bounded size, so one task runs the
follow-the-regularised-leader updates over all of them.  Only the weights, one number a
bucket at most, reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.words import pieces

# A text has several features a byte, so these pieces are smaller than elsewhere.
PIECE_BYTES = 400_000
Features = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def distinct(doc: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each feature of a text once, by text."""
    key = np.unique((doc.astype(np.uint64) << np.uint64(32)) | feature.astype(np.uint64))
    return (key >> np.uint64(32)).astype(np.int64), (key & np.uint64(0xFFFFFFFF)).astype(np.int64)


def feature_sets(features: Features, keep: np.ndarray | None = None) -> Callable[[Column], Column]:
    """A column function: text to its distinct features, those marked in `keep` only."""

    @F.arrow_udf("array<int>")
    def of(texts: pa.Array) -> pa.Array:
        values, ends = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for part in pieces(texts, PIECE_BYTES):
            doc, feature = features(part)
            if keep is not None:
                doc, feature = doc[keep[feature]], feature[keep[feature]]
            doc, feature = distinct(doc, feature)
            ends.append(ends[-1][-1] + np.cumsum(np.bincount(doc, minlength=len(part))))
            values.append(feature.astype(np.int32))
        return pa.ListArray.from_arrays(np.concatenate(ends).astype(np.int32), np.concatenate(values))

    return of


def training_rows(documents: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Texts with a 0/1 `label`, from about `max_rows` labelled rows picked by a hash of their id.

    The picked ids are few, so the join broadcasts them and moves no text.
    """
    labels = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
    share = min(1.0, max_rows / max(labels.count(), 1))
    picked = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    return documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")


def fit(
    rows: DataFrame, buckets: int, scale: np.ndarray | None = None, epochs: int = 4, rate: float = 0.1, l1: float = 0.5
) -> np.ndarray:
    """Weights from rows (doc_id, features array<int>, label); the last entry is the intercept.

    scale: a value for each feature when present, else 1.  No rows give zero weights.
    """

    def updates(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("doc_id")
        value = np.ones(buckets + 1) if scale is None else np.append(scale, 1.0)
        z, n = np.zeros(buckets + 1), np.zeros(buckets + 1)

        def weights(at):
            shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
            return -shrunk / ((1 + np.sqrt(n[at])) / rate)

        examples = [(np.append(f, buckets).astype(np.int64), y) for f, y in zip(part["features"], part["label"], strict=True)]
        order = np.random.default_rng(7)
        for _ in range(epochs):
            for k in order.permutation(len(examples)):
                at, y = examples[k]
                x, w = value[at], weights(at)
                slope = (probability(w @ x) - y) * x
                step = (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / rate
                z[at] += slope - step * w
                n[at] += slope * slope
        w = weights(slice(None))
        used = np.flatnonzero(w)
        return pd.DataFrame({"bucket": used, "weight": w[used]})

    out = np.zeros(buckets + 1)
    fitted = rows.groupBy(F.lit(0).alias("all")).applyInPandas(updates, "bucket long, weight double").toArrow()
    out[fitted["bucket"].to_numpy()] = fitted["weight"].to_numpy()
    return out


def probability(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def scorer(features: Features, weights: np.ndarray) -> Callable[[Column], Column]:
    """A column function: text to the model's probability of label 1."""
    used, intercept = weights[:-1] != 0, weights[-1]

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        scores = [np.zeros(0)]
        for part in pieces(texts, PIECE_BYTES):
            doc, feature = features(part)
            there = used[feature]
            doc, feature = distinct(doc[there], feature[there])
            scores.append(probability(intercept + np.bincount(doc, weights[feature], len(part))))
        return pa.array(np.concatenate(scores))

    return of
