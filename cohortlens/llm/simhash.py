"""Near duplicates by SimHash: fingerprints that differ in few bits are linked.

All pairs of distinct fingerprints within the radius are found exactly.  Fingerprints
are dealt into tiles by the number of ones in each half.  Two fingerprints differ in at
least as many bits as these counts do, so tile pairs whose counts lie further apart
than the radius are never compared; the others are, by numpy exclusive-or and bit
counts.  A tile sends on one link for each linked fingerprint, never all pairs of a group.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cohortlens.llm.components import connected_components
from cohortlens.llm.words import pieces

TILE_ROWS = 50_000
_HALF = 0xFFFFFFFF


def fingerprint(text: Column, shingle: int) -> Column:
    """64-bit SimHash of a text's runs of `shingle` words, as a long.

    A-Z count as a-z, words end at ASCII white space, repeats count.  A bit is set when
    it is set in over half of the runs' XXH64 values (seed 42).  A shorter text is one
    run; null or a text without words gives 0.
    """

    def of_words(words: list[bytes]) -> np.ndarray:
        joined = b" ".join(words)
        ends = list(accumulate(map(len, words), lambda a, n: a + n + 1))
        starts = [0, *(e + 1 for e in ends)]
        last = ends[shingle - 1 :] or ends[-1:]
        return np.array([xxh64_intdigest(joined[s:e], 42) for s, e in zip(starts, last, strict=False)], "<u8")

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts), np.uint64)
        at = 0
        for part in pieces(texts):
            for raw in part.cast(pa.binary()).to_pylist():
                if words := raw.lower().split():
                    h = of_words(words)
                    ones = sum(
                        np.unpackbits(h[k : k + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
                        for k in range(0, len(h), 65536)
                    )
                    out[at] = np.packbits(2 * ones > len(h), bitorder="little").view("<u8")[0]
                at += 1
        return pa.array(out.view(np.int64))

    return of(text)


def _merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of a[i] and b[i] for each i; parent holds each entry's smallest member."""
    while True:
        a, b = parent[a], parent[b]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent[parent] != parent).any():
            parent[:] = parent[parent]


def links(prints: DataFrame, radius: int, tile_rows: int = TILE_ROWS) -> DataFrame:
    """(a, b) links that connect all rows of prints(node, fingerprint) within `radius` bits.

    Fingerprints must be distinct.  Pairs within the radius are connected through the
    links, directly or by way of others, and no other rows are.
    """
    tiles = prints.select(
        "node",
        "fingerprint",
        F.bit_count(F.col("fingerprint").bitwiseAND(F.lit(_HALF))).alias("low"),
        F.bit_count(F.shiftrightunsigned("fingerprint", 32)).alias("high"),
    )
    # At most 33 x 33 counts; a tile with more rows is cut into parts.
    parts = {(r["low"], r["high"]): -(-r["count"] // tile_rows) for r in tiles.groupBy("low", "high").count().collect()}
    routes = defaultdict(list)
    for low, high in parts:
        for other in parts:
            if other >= (low, high) and abs(other[0] - low) + abs(other[1] - high) <= radius:
                for p in range(parts[low, high]):
                    routes[low, high, p] += [(*other, q) for q in range(parts[other]) if other > (low, high) or q >= p]
    if not routes:
        return prints.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    spark = prints.sparkSession
    numbers = {tile: k for k, tile in enumerate(sorted(routes))}
    route = spark.createDataFrame(
        [(*tile, numbers[tile], [numbers[t] for t in to]) for tile, to in routes.items()], "low int, high int, part int, own int, tiles array<int>"
    )
    split = spark.createDataFrame([(*k, n) for k, n in parts.items()], "low int, high int, parts int")
    dealt = (
        tiles.join(F.broadcast(split), ["low", "high"])
        .withColumn("part", F.pmod(F.xxhash64("fingerprint"), "parts").cast("int"))
        .join(F.broadcast(route), ["low", "high", "part"])
        .select("node", "fingerprint", "own", F.explode("tiles").alias("tile"))
        .select("tile", "node", "fingerprint", (F.col("own") == F.col("tile")).alias("inside"))
    )

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        """Every row of the tile against every row sent to it."""
        part = part.sort_values("node")
        bits, inside = part["fingerprint"].to_numpy().view(np.uint64), np.flatnonzero(part["inside"])
        parent = np.arange(len(part))
        step = max(1, 1_000_000 // len(part))
        for k in range(0, len(inside), step):
            rows = inside[k : k + step]
            a, b = np.nonzero(np.bitwise_count(bits[rows][:, None] ^ bits) <= radius)
            other = rows[a] != b
            _merge(parent, rows[a[other]], b[other])
        linked = np.flatnonzero(parent != np.arange(len(part)))
        nodes = part["node"].to_numpy()
        return pd.DataFrame({"a": nodes[linked], "b": nodes[parent[linked]]})

    return dealt.groupBy("tile").applyInPandas(compare, "a long, b long")


def near_duplicates(documents: DataFrame, shingle: int, radius: int) -> DataFrame:
    """documents(doc_id, text) to (doc_id, fingerprint long, component_id), one row for each row.

    component_id is the smallest doc_id reachable over fingerprints that differ in at
    most `radius` bits, the document's own included.  Rows without an id take part only
    through an equal fingerprint, and have a null component if no row with an id shares it.
    """
    marks = documents.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")).checkpoint()
    prints = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node is not null")
    found = connected_components(links(prints, radius))
    groups = prints.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marks.join(groups, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def without_copies(documents: DataFrame, shingle: int, radius: int) -> DataFrame:
    """The documents without near duplicates: of each group, the one with the smallest doc_id.

    Of rows that repeat an id, one stays.  Rows without an id all stay.
    """
    found = near_duplicates(documents.where("doc_id is not null"), shingle, radius)
    copies = found.where("doc_id != component_id").select("doc_id").distinct()
    kept = documents.where("doc_id is not null").join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return kept.select(documents.columns).unionByName(documents.where("doc_id is null"))
