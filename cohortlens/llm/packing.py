"""Packing of tokenized documents into training sequences of power-of-two length.

A document's token count is written in binary: whole pieces of the greatest length
first, then one piece for each remaining binary digit.  Every piece is a sequence of
its own, so no sequence crosses documents and none needs padding.  Sequences of one
length form a bucket and are batched together: write them with
`partitionBy("length")`.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.words import pieces, split

LONGEST = 2048
END_ID = 1
_PIECE = "array<struct<start:long,doc_tokens:long,token_ids:binary>>"
_CLOSING = np.zeros(256, bool)
_CLOSING[list(b".,;:!?*$%&#")] = True
_ALNUM = np.zeros(256, bool)
_ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True


def cuts(tokens: int, longest: int = LONGEST) -> list[int]:
    """Piece lengths of a document: powers of two, greatest first, that add up to `tokens`."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


class WordTokenizer:
    """Token ids of whole batches, for a tokenizer that never joins words across white space.

    Ids of each distinct word are looked up once and kept, up to `most` words a process.
    Signs that close a word are taken as a word of their own, which such a tokenizer's
    pattern does too.
    """

    def __init__(self, path: str, most: int = 600_000):
        from tokenizers import Tokenizer

        self.full, self.most = Tokenizer.from_file(path), most
        # The byte-level alphabet: printable Latin-1 characters stand for themselves, other bytes for 256 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        self.letters = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in printable)}
        self.forget()

    def forget(self) -> None:
        self.known, self.begin, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _look_up(self, words: list[str]) -> list[list[int]]:
        out: list = [None] * len(words)
        model, rest = self.full.model, []
        for k, w in enumerate(words):
            if w.isalpha() and w == w.lower() and unicodedata.is_normalized("NFC", w):
                shown = w if w.isascii() else w.encode().decode("latin-1").translate(self.letters)
                out[k] = [t.id for t in model.tokenize(shown)]
            else:
                rest.append(k)
        for k, e in zip(rest, self.full.encode_batch_fast([words[k] for k in rest], add_special_tokens=False), strict=True):
            out[k] = e.ids
        return out

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and each text's number of them."""
        words = split(texts)
        data = words.data
        if b"<|" not in data.tobytes():  # else a special token's name could be changed or cut
            data = data.copy()
            follows = np.append(data[1:], 0)
            data[_UPPER[data] & (follows < 128)] += 32
            close = words.end.copy()
            while len(live := np.flatnonzero((close - words.start > 1) & _CLOSING[data[close - 1]])):
                close[live] -= 1
            close = np.where(_ALNUM[data[close - 1]], close, words.end)
            cut = close < words.end
            order = np.argsort(np.concatenate([words.start, close[cut]]), kind="stable")
            words.start, words.end = (
                np.concatenate([words.start, close[cut]])[order],
                np.concatenate([close, words.end[cut]])[order],
            )
            words.doc = np.concatenate([words.doc, words.doc[cut]])[order]
        words.data = data
        h = words.hashes()
        seen, first, back = np.unique(h, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, seen)
        new = np.flatnonzero((at == len(self.known)) | (np.append(self.known, np.uint64(0))[at] != seen))
        if len(new) and len(self.known) + len(new) > self.most:
            self.forget()
            new = np.arange(len(seen))
        if len(new):
            raw = data.tobytes()
            found = self._look_up([raw[words.start[k] : words.end[k]].decode("utf-8", "replace") for k in first[new]])
            count = np.fromiter(map(len, found), np.int64, len(found))
            begin = len(self.ids) + np.cumsum(count) - count
            self.ids = np.concatenate([self.ids, np.fromiter((i for f in found for i in f), np.uint32, int(count.sum()))])
            place = np.searchsorted(self.known, seen[new])
            self.known = np.insert(self.known, place, seen[new])
            self.begin, self.count = np.insert(self.begin, place, begin), np.insert(self.count, place, count)
        at = np.searchsorted(self.known, seen)[back]
        count = self.count[at]
        shift = np.repeat(self.begin[at] - (np.cumsum(count) - count), count)
        sizes = np.bincount(words.doc, count, words.docs).astype(np.int64)
        return self.ids[shift + np.arange(len(shift))], sizes


_tokenizers: dict[str, WordTokenizer] = {}


def pack(documents: DataFrame, tokenizer: str, longest: int = LONGEST) -> DataFrame:
    """Sequences of documents(doc_id, text): doc_id, start, length, token_ids, doc_tokens, sequence_id, offset.

    tokenizer: path, readable on every executor, of a `tokenizers` file whose pattern
    never crosses white space.  token_ids holds unsigned little-endian 32-bit ids; the
    document's last id is END_ID.  A null or empty text is that one id.  Repeated
    documents are packed once each.
    """

    @F.arrow_udf(_PIECE)
    def cut(texts: pa.Array) -> pa.Array:
        if tokenizer not in _tokenizers:
            _tokenizers[tokenizer] = WordTokenizer(tokenizer)
        out = []
        for part in pieces(texts):
            ids, sizes = _tokenizers[tokenizer](part)
            ids = np.insert(ids, np.cumsum(sizes), END_ID).astype("<u4")
            lengths = [cuts(n, longest) for n in (sizes + 1).tolist()]
            count = np.fromiter(map(len, lengths), np.int64, len(lengths))
            flat = np.fromiter((n for x in lengths for n in x), np.int64, int(count.sum()))
            ends = np.cumsum(flat)
            begin = np.cumsum(sizes + 1) - (sizes + 1)
            blob = pa.Array.from_buffers(
                pa.binary(), len(flat), [None, pa.py_buffer(np.append(0, ends * 4).astype(np.int32)), pa.py_buffer(ids)]
            )
            piece = pa.StructArray.from_arrays(
                [pa.array(ends - flat - np.repeat(begin, count)), pa.array(np.repeat(sizes + 1, count)), blob],
                ["start", "doc_tokens", "token_ids"],
            )
            out.append(pa.ListArray.from_arrays(np.append(0, np.cumsum(count)).astype(np.int32), piece))
        return pa.concat_arrays(out)

    length = (F.length("piece.token_ids") / 4).cast("long")
    rows = documents.select("doc_id", F.explode(cut("text")).alias("piece"))
    rows = rows.select("doc_id", "piece.start", length.alias("length"), "piece.token_ids", "piece.doc_tokens")
    return rows.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
