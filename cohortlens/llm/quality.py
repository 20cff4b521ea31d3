"""Text quality: logistic regression over hashed word n-grams.

Words are runs of letters and digits, or runs of other signs, so that decoration
around a word counts apart from it; a word equal to the one before it is read as a
repetition mark.  Single words and pairs are hashed into buckets, the weights are
fitted by `linear.fit`, and a text's score is the sum of the weights of its
distinct n-grams, passed through the logistic function.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from cohortlens.llm import linear
from cohortlens.llm.words import split, windows

BUCKETS = 1 << 18
MAX_TRAINING_ROWS = 20_000
_REPEATED = np.uint64(1)

_KINDS = np.full(256, 2, np.uint8)
_KINDS[[9, 10, 11, 12, 13, 32]] = 0
_KINDS[[*range(48, 58), *range(97, 123), *range(128, 256)]] = 1
_KINDS[65:91] = 1


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every word and word pair."""
    words = split(texts, kinds=_KINDS)
    h = words.hashes()
    same = np.flatnonzero((h[1:] == h[:-1]) & (words.doc[1:] == words.doc[:-1])) + 1
    h[same] = _REPEATED
    pairs, at = windows(h, words.doc, 2)
    singles, alone = windows(h, words.doc, 1)
    both = np.concatenate([singles, pairs]) & np.uint64(BUCKETS - 1)
    return np.concatenate([words.doc[alone], words.doc[at]]), both.astype(np.int64)


def fit(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Callable[[Column], Column]:
    """Learn from documents(doc_id, text) and labels(doc_id, quality); returns text -> probability of quality 1.

    About `max_rows` labelled rows are used.  Null or empty text has no words and
    gets the intercept's probability; without labels every score is 0.5.
    """
    rows = linear.training_rows(documents, labels, "quality", max_rows)
    rows = rows.select("doc_id", "label", linear.feature_sets(ngrams)("text").alias("features"))
    return linear.scorer(ngrams, linear.fit(rows, BUCKETS))
