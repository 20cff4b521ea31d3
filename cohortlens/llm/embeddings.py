"""Near duplicates among embedding vectors, by nearest neighbour descent.

Every vector has a list of its nearest neighbours.  The first lists come from random
projections: in the order of its signs under random planes, a vector is compared with
those around it.  Then each vector brings its neighbours together, which compare each
other, until hardly any new links appear.  A list is saturated when all its neighbours
are links: more may be missing.  It is enlarged to the vector's whole group, which is
compared in tiles; only counts leave a tile.  Last, a sample of vectors is compared with
all others.  If too many of its links are missing, the search goes on with longer lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components

NEIGHBOURS = 8
PROJECTIONS = 8
RECALL = 0.99
AUDITED = 1000
TILE_ROWS = 2000
#: Vectors compared at once; longer groups are cut into blocks that overlap by half.
BLOCK = 64


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of unit length from a list array; shorter vectors end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(sizes), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(axis=1, keepdims=True, initial=1e-300)
    return out / np.sqrt((out * out).sum(axis=1, keepdims=True))


def _signs(vector: Column, tables: int, seed: int) -> Column:
    """For each of `tables` sets of random planes, on which side of 64 planes a vector lies."""

    @F.arrow_udf("array<long>")
    def of(vectors: pa.Array) -> pa.Array:
        rows = _matrix(vectors)
        planes = np.random.default_rng(seed).standard_normal((rows.shape[1], tables * 64))
        sides = np.packbits(rows @ planes > 0, axis=1).view(">i8").astype(np.int64)
        return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * tables, pa.array(sides.ravel()))

    return of(vector)


def _nearest(sorted_rows: DataFrame, most: int) -> DataFrame:
    """(node, other, cosine): each row's best `most` others among rows next to it with the same group.

    sorted_rows(group, node, embedding, worst) come in order of group; only others with a
    cosine above `worst` are returned.
    """

    def compare(groups: list[tuple[int, int]], node: np.ndarray, rows: np.ndarray, worst: np.ndarray) -> pa.RecordBatch:
        first, last = np.array(groups, np.int64).reshape(-1, 2).T
        wide = int((last - first).max(initial=1))
        at = first[:, None] + np.arange(wide)
        real = at < last[:, None]
        at = np.where(real, at, 0)
        block = rows[at]
        cosine = block @ block.transpose(0, 2, 1)
        usable = real[:, :, None] & real[:, None, :] & (node[at][:, :, None] != node[at][:, None, :])
        cosine = np.where(usable & (cosine > worst[at][:, :, None]), cosine, -9.0)
        if wide > most:
            best = np.argpartition(cosine, -most, axis=2)[:, :, -most:]
        else:
            best = np.broadcast_to(np.arange(wide), cosine.shape)
        values = np.take_along_axis(cosine, best, axis=2)
        g, row, k = np.nonzero(values > -9.0)
        columns = [node[at[g, row]], node[at[g, best[g, row, k]]], values[g, row, k]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["node", "other", "cosine"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            if len(held) < 4 * BLOCK:
                continue
            cut, keep = _cut(held["group"].to_numpy(), closed=False)
            yield from found(held, cut)
            held = held.slice(keep)
        if held is not None and len(held):
            yield from found(held, _cut(held["group"].to_numpy(), closed=True)[0])

    def found(table: pa.Table, cut: list[tuple[int, int]]) -> Iterator[pa.RecordBatch]:
        node, rows, worst = table["node"].to_numpy(), _matrix(table["embedding"]), table["worst"].to_numpy()
        for k in range(0, len(cut), 256):
            yield compare(cut[k : k + 256], node, rows, worst)

    return sorted_rows.mapInArrow(blocks, "node long, other long, cosine double")


def _cut(group: np.ndarray, closed: bool) -> tuple[list[tuple[int, int]], int]:
    """Blocks of equal neighbours in `group`, and where the rows begin that wait for more of the last one."""
    ends = np.append(np.flatnonzero(group[1:] != group[:-1]) + 1, len(group))
    out, begin = [], 0
    for end in ends.tolist():
        while end - begin > BLOCK:
            out.append((begin, begin + BLOCK))
            begin += BLOCK // 2
        if end < len(group) or closed:
            out.append((begin, end))
            begin = end
    return out, begin


def _best(found: DataFrame, most: int) -> DataFrame:
    """Each node's nearest `most` others, with their place in the list."""
    once = found.groupBy("node", "other").agg(F.max("cosine").alias("cosine"))
    order = Window.partitionBy("node").orderBy(F.desc("cosine"), "other")
    return once.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)


def _by_projection(nodes: DataFrame, most: int, seed: int) -> DataFrame:
    """Neighbours among the vectors next to each other in the order of their signs."""
    tables = nodes.select("node", "space", "embedding", F.posexplode(_signs(F.col("embedding"), PROJECTIONS, seed)).alias("table", "signs"))
    order = ["space", "table", "signs", F.xxhash64("node", "table")]
    rows = tables.repartitionByRange(*order).sortWithinPartitions(*order)
    return _nearest(rows.select(F.xxhash64("space", "table").alias("group"), "node", "embedding", F.lit(-2.0).alias("worst")), most)


def _by_neighbours(nodes: DataFrame, graph: DataFrame, most: int) -> DataFrame:
    """Neighbours among the neighbours that a vector has, or is one of."""
    lists = graph.select(F.col("node").alias("group"), F.col("other").alias("node"))
    lists = lists.union(graph.select("other", "node")).union(nodes.select("node", "node")).distinct()
    worst = graph.where(F.col("place") == most).select("node", F.col("cosine").alias("worst"))
    known = nodes.select("node", "embedding").join(worst, "node", "left").fillna(-2.0, ["worst"])
    # Ranges, not hashes: a vector that is everyone's neighbour is spread over several tasks.
    order = ["group", F.xxhash64("node")]
    rows = lists.join(known, "node").repartitionByRange(*order).sortWithinPartitions(*order)
    return _nearest(rows.select("group", "node", "embedding", "worst"), most)


def _links_in_groups(full: DataFrame, threshold: float) -> DataFrame:
    """(node, links): links of each row of full(component, node, copies, embedding) within its component."""
    parts = full.groupBy("component").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("parts"))
    own = full.join(parts, "component").withColumn("own", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    dealt = own.withColumn("to", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.select("component", F.least("own", "to").alias("a"), F.greatest("own", "to").alias("b"), "own", "node", "copies", "embedding")

    def count(tile: pa.Table) -> pa.Table:
        rows, own, copies = _matrix(tile["embedding"]), tile["own"].to_numpy(), tile["copies"].to_numpy()
        a, b = tile["a"][0].as_py(), tile["b"][0].as_py()
        left, right = np.flatnonzero(own == a), np.flatnonzero(own == b)
        links = np.zeros(len(rows), np.int64)
        near = rows[left] @ rows[right].T >= threshold
        if a == b:
            np.fill_diagonal(near, False)
        else:
            links[right] = copies[left] @ near
        links[left] = near @ copies[right]
        return pa.table({"node": tile["node"], "links": links})

    return dealt.groupBy("component", "a", "b").applyInArrow(count, "node long, links long")


def _grouped(nodes: DataFrame, graph: DataFrame, most: int, threshold: float) -> DataFrame:
    """(node, links, component_id) of every node from the neighbour lists."""
    near = graph.where(F.col("cosine") >= threshold)
    full = near.where(F.col("place") == most).select("node")
    component = connected_components(near.select(F.col("node").alias("a"), F.col("other").alias("b")))
    pair = near.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
    marks = full.withColumn("full", F.lit(True))
    # Two saturated vectors that are linked share a component, where all their links are counted.
    open_ = pair.join(marks.toDF("a", "full_a"), "a", "left").join(marks.toDF("b", "full_b"), "b", "left")
    open_ = open_.where("full_a is null or full_b is null").select("a", "b")
    listed = open_.union(open_.select("b", "a")).toDF("node", "other")
    listed = listed.join(nodes.select(F.col("node").alias("other"), "copies"), "other").select("node", F.col("copies").alias("links"))
    held = nodes.join(full, "node", "left_semi").join(component, "node").select("component", "node", "copies", "embedding")
    links = listed.union(_links_in_groups(held, threshold)).groupBy("node").agg(F.sum("links").alias("links"))
    joined = nodes.select("node", "copies").join(links, "node", "left").join(component, "node", "left")
    return joined.select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "node").alias("component_id")
    )


def recall(nodes: DataFrame, found: DataFrame, threshold: float, sample: int = AUDITED) -> float:
    """Share of the links of `sample` vectors, picked by hash, that found(node, links) has."""
    picked = nodes.orderBy(F.xxhash64("node"), "node").limit(sample).select("node", "space", "embedding").toArrow()
    if not len(picked):
        return 1.0
    ids, spaces = picked["node"].to_numpy(), picked["space"].to_numpy()
    vectors = [v.as_py() for v in picked["embedding"]]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(ids), np.int64)
        for batch in batches:
            rows = _matrix(pa.concat_arrays([batch.column("embedding"), pa.array(vectors, batch.schema.field("embedding").type)]))
            near = rows[: len(batch)] @ rows[len(batch) :].T >= threshold
            near &= batch.column("space").to_numpy()[:, None] == spaces
            copies = batch.column("copies").to_numpy()[:, None] - (batch.column("node").to_numpy()[:, None] == ids)
            total += (near * copies).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total)], ["node", "true"])

    true = nodes.select("node", "space", "copies", "embedding").mapInArrow(count, "node long, true long")
    sums = true.groupBy("node").agg(F.sum("true").alias("true")).join(found, "node").agg(F.sum("links"), F.sum("true")).first()
    return sums[0] / sums[1] if sums[1] else 1.0


def near_duplicates(vectors: DataFrame, threshold: float) -> DataFrame:
    """vectors(vec_id, embedding, label) to (vec_id, n_links, component_id, kept), one row for each row.

    Two vectors are linked if their labels are equal and their cosine is `threshold` or more.
    n_links: other vectors linked directly.  component_id: smallest vec_id reachable over
    links, its own included.  kept: whether that is its own.  No link is false; the share of
    all links found is measured on AUDITED vectors, and at least RECALL.

    Vectors link with nothing if they, their id or their label are null, if they are empty or
    zero, or if they hold a null or a component that is not finite.  Vectors of different length
    are not linked.  Equal vectors are compared once; repeated rows count as vectors of their
    own.  Other columns are ignored.
    """
    rows = vectors.select("vec_id", "embedding", "label")
    good = "vec_id is not null and label is not null and forall(embedding, x -> x is not null and abs(x) < double('inf')) and exists(embedding, x -> x != 0)"
    classes = rows.where(good).groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    nodes = classes.withColumn("space", F.xxhash64("label", F.size("embedding"))).checkpoint()
    most, seed, graph = NEIGHBOURS, 0, None
    while True:
        found = _by_projection(nodes, most, seed)
        graph = _best(found if graph is None else found.union(graph.drop("place")), most).checkpoint()
        links = before = graph.where(F.col("cosine") >= threshold).count()
        while True:
            graph = _best(_by_neighbours(nodes, graph, most).union(graph.drop("place")), most).checkpoint()
            before, links = links, graph.where(F.col("cosine") >= threshold).count()
            if links <= 1.001 * before:
                break
        groups = _grouped(nodes, graph, most, threshold).checkpoint()
        if recall(nodes, groups, threshold) >= RECALL:
            break
        most, seed = 2 * most, seed + 1
    known = nodes.select("label", "embedding", "node").join(groups, "node").drop("node")
    ids = F.coalesce(F.when(F.expr(good), F.col("component_id")), F.col("vec_id"))
    out = rows.join(known, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce(F.when(F.expr(good), F.col("links")), F.lit(0)).cast("long").alias("n_links"), ids.alias("component_id")
    )
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
