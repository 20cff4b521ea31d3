"""Periodic runs: stretches of a text in which the same words come round again and again.

A run is a maximal stretch of words with a smallest period.  Every run holds a Lyndon
word as long as its period, the longest one at its place under one of the two orders of
the alphabet.  The first phase of a suffix sorter finds these words directly: it groups
suffixes by their longest Lyndon prefix, from the greatest group to the smallest.  Each
word found is then extended to both sides by longest common extensions, which gives the
run.  Words before the grouping that cannot lie in any run are left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.words import ROLL, ROLL_INVERSE, pieces, split, windows

MIN_WORDS = 24
MIN_EXPONENT = 3
#: The longest phrase used to leave out words that cannot lie in a run.
PHRASE_WORDS = 8


def lyndon_array(letters: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place of `letters`.

    Groups hold suffixes that begin with the same Lyndon word, in order of these words.
    They are taken from the greatest down.  Each suffix of a group belongs to the nearest
    place before it that no group taken so far holds; that place's word grows by the
    group's word, once for each suffix that belongs to it, and moves up to a new group.
    """
    size = len(letters)
    # Groups, as parallel lists: their places, their word's length, the next group below and above.
    places: list[list[int]] = []
    length: list[int] = []
    below: list[int] = []
    above: list[int] = []
    group = [0] * size
    by_letter: dict[int, list[int]] = {}
    for i, letter in enumerate(letters):
        by_letter.setdefault(letter, []).append(i)
    for rank, letter in enumerate(sorted(by_letter)):
        places.append(by_letter[letter])
        length.append(1)
        below.append(rank - 1)
        above.append(rank + 1)
        for i in by_letter[letter]:
            group[i] = rank
    top = len(places) - 1
    above[top:] = [-1]
    # open_at[i + 1]: a place at or before i on the way to the nearest one not taken yet, plus one.
    open_at = list(range(size + 1))
    now = top
    while now >= 0:
        members = [i for i in places[now] if group[i] == now]
        places[now] = members
        for i in members:
            open_at[i + 1] = i
        owned: dict[int, int] = {}
        for i in members:
            at = i
            while open_at[at] != at:
                open_at[at] = open_at[open_at[at]]
                at = open_at[at]
            open_at[i + 1] = at
            if at:
                owned[at - 1] = owned.get(at - 1, 0) + 1
        word = length[now]
        by_count: dict[int, list[int]] = {}
        for place, count in owned.items():
            by_count.setdefault(count, []).append(place)
        for count in sorted(by_count, reverse=True):
            raised: dict[int, int] = {}
            for place in by_count[count]:
                old = group[place]
                new = raised.get(old)
                if new is None:
                    new = raised[old] = len(places)
                    places.append([])
                    length.append(length[old] + count * word)
                    below.append(old)
                    above.append(above[old])
                    if above[old] >= 0:
                        below[above[old]] = new
                    above[old] = new
                places[new].append(place)
                group[place] = new
        now = below[now]
    return [length[g] for g in group]


class _Extensions:
    """Longest common extensions by halving over prefix hashes."""

    def __init__(self, letters: np.ndarray):
        n = self.size = len(letters)
        powers = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, ROLL)]))
        self.back = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, ROLL_INVERSE)]))
        self.total = np.concatenate([[np.uint64(0)], np.cumsum(letters * powers[:-1])])

    def _same(self, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
        total, back = self.total, self.back
        return (total[a + size] - total[a]) * back[a] == (total[b + size] - total[b]) * back[b]

    def _longest(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
        found = np.zeros(len(a), np.int64)
        size = 1 << max(int(most.max(initial=0)).bit_length() - 1, 0)
        while size:
            try_ = found + size
            at = np.flatnonzero(try_ <= most)
            begin = try_[at] if step < 0 else 0
            ok = self._same(a[at] - begin, b[at] - begin, try_[at])
            found[at[ok]] = try_[at[ok]]
            size >>= 1
        return found

    def right(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many letters from a and from b (b > a) on are the same."""
        return self._longest(a, b, self.size - b, 1)

    def left(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many letters before a and before b are the same."""
        return self._longest(a, b, a, -1)


def runs(letters: np.ndarray, min_words: int = MIN_WORDS, min_exponent: int = MIN_EXPONENT) -> np.ndarray:
    """Rows (start, length, period) of all runs in 64-bit `letters`, by start, then period.

    A run has at least `min_words` letters and `min_exponent` (two or more) periods.
    """
    if not len(letters):
        return np.zeros((0, 3), np.int64)
    extensions, found = _Extensions(letters), []
    ranks = np.unique(letters, return_inverse=True)[1]
    place = np.arange(len(letters))
    for order in (ranks, -ranks):
        period = np.array(lyndon_array(order.tolist()), np.int64)
        inside = np.flatnonzero(place + period < len(letters))
        period = period[inside]
        end = inside + period + extensions.right(inside, inside + period)
        start = inside - extensions.left(inside, inside + period)
        long = end - start >= np.maximum(min_words, min_exponent * period)
        found.append(np.stack([start, end - start, period], axis=1)[long])
    found = np.unique(np.concatenate(found), axis=0)
    sure = []
    for start, length, period in found.tolist():
        # Equal hashes of different stretches would make a run too long: compare the letters.
        same = letters[start : start + length - period] == letters[start + period : start + length]
        edges = np.flatnonzero(np.diff(np.concatenate([[0], same.view(np.int8), [0]])))
        for first, last in edges.reshape(-1, 2).tolist():
            if last - first + period >= max(min_words, min_exponent * period):
                sure.append((start + first, last - first + period, period))
    return np.array(sorted(set(sure), key=lambda r: (r[0], r[2])), np.int64).reshape(-1, 3)


def _stretches(hashes: np.ndarray, doc: np.ndarray, phrase: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of stretches in which every phrase occurs again in its text."""
    phrases, at = windows(hashes, doc, phrase)
    if not len(at):
        return at, at
    key = phrases ^ (doc[at].astype(np.uint64) * ROLL)
    _, inverse, counts = np.unique(key, return_inverse=True, return_counts=True)
    at = at[counts[inverse] > 1]
    if not len(at):
        return at, at
    new = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(doc[at], prepend=-1) != 0))
    return at[new], at[np.append(new[1:], len(at)) - 1] + phrase


def _runs_of_texts(texts: pa.Array, min_words: int, min_exponent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, length, period) of all runs, the first word of each text, and the text of each word."""
    words = split(texts)
    hashes, begin = words.hashes(), np.searchsorted(words.doc, np.arange(len(texts) + 1))
    # A phrase recurs inside its run if the run is as long as two periods and the phrase less one word.
    phrase = max(1, min(PHRASE_WORDS, (min_words + 5) // 3))
    start, end = _stretches(hashes, words.doc, phrase)
    keep = end - start >= min_words
    start, end = start[keep], end[keep]
    if not len(start):
        return np.zeros((0, 4), np.int64), begin, words.doc
    # One sequence of all stretches; a letter that occurs nowhere else ends each.
    size = end - start + 1
    first = np.cumsum(size) - size
    source = np.repeat(start - first, size) + np.arange(size.sum())
    letters = hashes[np.minimum(source, len(hashes) - 1)]
    letters[first + size - 1] = np.arange(len(size))
    found = runs(letters, min_words, min_exponent)
    at = source[found[:, 0]]
    doc = words.doc[at]
    return np.column_stack([doc, at - begin[doc], found[:, 1:]]), begin, words.doc


def collapse_runs(documents: DataFrame, min_words: int = MIN_WORDS, min_exponent: int = MIN_EXPONENT) -> DataFrame:
    """documents(doc_id, text) to (doc_id, n_words, runs, text), one row for each row.

    runs: array<struct<start, length, period>> of every run with at least `min_words` words
    and `min_exponent` (three or more) periods, by start, then period; start numbers the
    text's words from 0.  text: the words joined by one space, without those that lie in a
    run after its first period.

    Words end at ASCII white space and are compared as they are.  Null and empty texts have
    no words and no runs, and become empty.  A text is worked on whole, however long, in
    memory that grows with its length.  Repeated rows give repeated results; other columns
    are ignored.
    """
    if min_exponent < 3:
        raise ValueError("runs need at least three periods")

    @F.arrow_udf("struct<n_words:long,runs:array<struct<start:long,length:long,period:long>>,text:string>")
    def collapsed(texts: pa.Array) -> pa.Array:
        out = []
        for part in pieces(texts):
            found, begin, doc = _runs_of_texts(part, min_words, min_exponent)
            ends = np.searchsorted(found[:, 0], np.arange(len(part) + 1)).astype(np.int32)
            lists = pa.StructArray.from_arrays([pa.array(found[:, k]) for k in (1, 2, 3)], ["start", "length", "period"])
            change = np.zeros(len(doc) + 1, np.int64)
            at = begin[found[:, 0]] + found[:, 1]
            np.add.at(change, at + found[:, 3], 1)
            np.add.at(change, at + found[:, 2], -1)
            gone = np.cumsum(change[:-1]) > 0
            texts_out = []
            for k, raw in enumerate(part.cast(pa.binary()).to_pylist()):
                own = raw.split()
                if ends[k] < ends[k + 1]:
                    own = [own[i] for i in np.flatnonzero(~gone[begin[k] : begin[k + 1]])]
                texts_out.append(b" ".join(own))
            columns = [pa.array(np.diff(begin)), pa.ListArray.from_arrays(ends, lists), pa.array(texts_out, pa.binary()).cast(pa.string())]
            out.append(pa.StructArray.from_arrays(columns, ["n_words", "runs", "text"]))
        return pa.concat_arrays(out)

    found = documents.select("doc_id", collapsed(F.col("text")).alias("found"))
    return found.select("doc_id", "found.n_words", "found.runs", "found.text")
