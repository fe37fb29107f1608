"""Exact links between embeddings by a dual traversal of cover trees.

On the unit sphere a cosine of at least ``least`` means a distance of at most
``reach``. Vectors form nodes around centres, nodes form blocks, and each block
has a small cover tree: nested sets of centres whose radii halve from level to
level. Two nodes can hold a link only if their centres are no further apart than
both covering radii and ``reach`` together; all other pairs are left out at the
highest level that shows it, with everything below them. Only the vectors of node
pairs that are left at the lowest level are compared.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.llm.components import connected_components
from headroom.llm.storage import Scratch

BLOCK = 2048
LEVELS = (1.0, 0.5, 0.25)
SLACK = 1e-7  # for rounding, when whole nodes are left out


def unit(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of a list column as unit vectors in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * (a @ b.T)))


def cover_levels(rows: np.ndarray) -> list[np.ndarray]:
    """For each radius of ``LEVELS`` the centre of every row; centres of a level are centres of the next."""
    levels, best, near = [], np.full(len(rows), np.inf), np.zeros(len(rows), np.int32)
    for radius in LEVELS:
        while best[far := int(best.argmax())] > radius:
            d = np.sqrt(np.maximum(0, 2 - 2 * (rows @ rows[far])))
            d[far] = 0
            closer = d < best
            best[closer], near[closer] = d[closer], far
        levels.append(near.copy())
    return levels


def linked(a: np.ndarray, b: np.ndarray, trees: tuple[np.ndarray, np.ndarray], least: float) -> tuple[np.ndarray, np.ndarray, int]:
    """Rows of ``a`` and ``b`` with a cosine of at least ``least``, by descending both trees together.

    Returns their places and how many pairs of vectors were compared.
    """
    reach = math.sqrt(2 - 2 * least) + SLACK
    left, right = np.arange(len(a)), np.arange(len(b))  # rows whose nodes still have a partner
    above_left, above_right = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)  # their nodes one level up
    meet = np.ones((1, 1), bool)  # which nodes of both sides may hold links
    for level in range(len(LEVELS)):
        sides = []
        for rows, tree, chosen, above in ((a, trees[0], left, above_left), (b, trees[1], right, above_right)):
            # A node is told by its centre and the node above: rows near a border may share one without the other.
            nodes, of = np.unique(above * len(rows) + tree[chosen, level], return_inverse=True)
            parent, centre = np.divmod(nodes, len(rows))
            radius = np.zeros(len(nodes))
            gap = rows[chosen] - rows[centre][of]
            np.maximum.at(radius, of, np.sqrt(np.einsum("ij,ij->i", gap, gap)))
            sides.append((rows[centre], of, radius, parent))
        (ca, oa, ra, up_a), (cb, ob, rb, up_b) = sides
        # Single precision is enough to leave out whole nodes, with slack for its rounding.
        apart = (ra[:, None] + (rb + reach)).astype(np.float32)
        near = ca.astype(np.float32) @ cb.astype(np.float32).T >= 1 - apart * apart / 2 - np.float32(1e-4)
        meet = near & meet[np.ix_(up_a, up_b)]
        some_left, some_right = meet.any(axis=1)[oa], meet.any(axis=0)[ob]
        left, above_left = left[some_left], oa[some_left]
        right, above_right = right[some_right], ob[some_right]

    found, compared = [(np.zeros(0, np.int64), np.zeros(0, np.int64))], 0
    order = np.argsort(above_left, kind="stable")
    for mine in np.split(left[order], np.flatnonzero(np.diff(above_left[order])) + 1) if len(left) else []:
        node = above_left[np.searchsorted(left, mine[0])]
        others = right[meet[node, above_right]]
        i, j = np.nonzero(a[mine] @ b[others].T >= least)
        found.append((mine[i], others[j]))
        compared += len(mine) * len(others)
    i, j = (np.concatenate(x) for x in zip(*found))
    return i, j, compared


def spanning_links(i: np.ndarray, j: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A few links that connect the same ids as the links between places ``i`` and ``j``."""
    label = np.arange(len(ids))
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    tied = np.flatnonzero(label != np.arange(len(ids)))
    return ids[tied], ids[label[tied]]


def similar_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", least: float = 0.9,
                    max_nodes: int = 256) -> DataFrame:
    """Link all vectors whose cosine is at least ``least``.

    Returns per row: vec_id, n_links (other rows linked directly), component_id
    (the smallest id reachable over links, its own included) and kept (whether it
    is that row). At most ``max_nodes`` sampled vectors serve as the upper centres.

    Vectors that are null, empty, zero or hold null or non-finite components link
    with nothing, nor do vectors of different lengths. Equal vectors are compared
    once and linked with each other. An empty table gives an empty result.
    """
    spark, scratch = vectors.sparkSession, Scratch(vectors.sparkSession)
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("node", F.when(usable, F.xxhash64("embedding")))
    distinct = scratch.store(rows.where("node is not null").groupBy("node").agg(
        F.count("*").alias("n"), F.first("embedding").alias("embedding")).withColumn("size", F.size("embedding")))

    found = []
    for size, count in [(r["size"], r["count"]) for r in distinct.groupBy("size").count().collect()]:
        mine = distinct.where(F.col("size") == size)
        centres = mine.orderBy("node").limit(min(max_nodes, -(-count // BLOCK))).select("embedding").toArrow()
        found.append(_compare(spark, scratch, mine, unit(centres.column("embedding")), least))
    if not found:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = scratch.store(_union(found))

    links = found.where("other is not null").select("node", "other")
    component = connected_components(links).toDF("node", "component")
    direct = found.where("other is null").groupBy("node").agg(F.sum("n_links").alias("n_links"))
    known = distinct.select("node", "n").join(direct, "node", "left").join(component, "node", "left")
    known = known.select("node", (F.coalesce("n_links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                         F.coalesce("component", "node").alias("component"))
    result = rows.select("vec_id", "node").join(known, "node", "left")
    least_id = result.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("component_id"))
    result = result.join(least_id, "component", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _union(frames: list[DataFrame]) -> DataFrame:
    whole = frames[0]
    for frame in frames[1:]:
        whole = whole.union(frame)
    return whole


def _compare(spark, scratch: Scratch, distinct: DataFrame, centres: np.ndarray, least: float) -> DataFrame:
    """Links between distinct vectors: counts (node, n_links) and connecting links (node, other)."""

    def place(batches):
        for batch in batches:
            if batch.num_rows:
                d = distances(unit(batch.column("embedding")), centres)
                yield pa.RecordBatch.from_pydict({**{k: batch.column(k) for k in ("node", "n", "embedding")},
                                                  "place": d.argmin(axis=1).astype(np.int32), "gap": d.min(axis=1)})

    kind = distinct.schema["embedding"].dataType.simpleString()
    placed = scratch.store(distinct.mapInArrow(place, f"node long, n long, embedding {kind}, place int, gap double"))
    nodes = {r["place"]: (r["radius"], -(-r["count"] // BLOCK)) for r in
             placed.groupBy("place").agg(F.max("gap").alias("radius"), F.count("*").alias("count")).collect()}

    def build(block: pa.Table) -> pa.Table:
        levels = np.stack(cover_levels(unit(block.column("embedding"))), axis=1)
        tree = pa.FixedSizeListArray.from_arrays(pa.array(levels.ravel()), len(LEVELS)).cast(pa.list_(pa.int32()))
        return block.append_column("tree", tree).append_column("row", pa.array(np.arange(len(block), dtype=np.int32)))

    blocks = {k: b for k, (_, b) in nodes.items()}
    n_blocks = F.create_map(*[F.lit(x) for k in blocks.items() for x in k])
    blocked = placed.select("node", "n", "embedding", "place", F.pmod("node", n_blocks[F.col("place")]).cast("int").alias("block"))
    blocked = scratch.store(blocked.groupBy("place", "block").applyInArrow(
        build, f"node long, n long, embedding {kind}, place int, block int, tree array<int>, row int"))

    reach, gaps = math.sqrt(2 - 2 * least) + SLACK, distances(centres, centres)
    near = [(a, b, blocks[b]) for a in nodes for b in nodes if gaps[a, b] <= nodes[a][0] + nodes[b][0] + reach]
    near = spark.createDataFrame(near, "place int, partner int, partner_blocks int")
    own, other = F.struct("place", "block"), F.struct(F.col("partner").alias("place"), F.col("partner_block").alias("block"))
    sides = (blocked.join(F.broadcast(near), "place")  # at most max_nodes ** 2 pairs of nodes
             .withColumn("partner_block", F.explode(F.expr("sequence(0, partner_blocks - 1)")))
             .select(F.least(own, other).alias("low"), F.greatest(own, other).alias("high"), (own <= other).alias("first"),
                     "node", "n", "embedding", "tree", "row"))

    def compare(pair: pa.Table) -> pa.Table:
        pair = pair.sort_by([("first", "descending"), ("row", "ascending")])
        first = pair.column("first").to_numpy()
        same = pair.column("low")[0] == pair.column("high")[0]
        cut = len(pair) if same else int(first.sum())
        rows, ids, n = unit(pair.column("embedding")), pair.column("node").to_numpy(), pair.column("n").to_numpy()
        tree = pair.column("tree").combine_chunks().flatten().to_numpy().reshape(len(pair), -1)
        if same:
            i, j, _ = linked(rows, rows, (tree, tree), least)
            i, j = i[i < j], j[i < j]
            i, j = np.append(i, j), np.append(j, i)
            counts = np.bincount(i, n[j], minlength=len(ids))
        elif 0 < cut < len(pair):
            i, j, _ = linked(rows[:cut], rows[cut:], (tree[:cut], tree[cut:]), least)
            j = j + cut
            counts = np.bincount(i, n[j], minlength=len(ids)) + np.bincount(j, n[i], minlength=len(ids))
        else:
            i, j, counts = np.zeros(0, int), np.zeros(0, int), np.zeros(len(ids))
        a, b = spanning_links(i, j, ids)
        some = counts > 0
        return pa.table({"node": np.concatenate([ids[some], a]),
                         "n_links": pa.array(np.concatenate([counts[some].astype(np.int64), np.zeros(len(a), np.int64)])),
                         "other": pa.array(np.concatenate([np.zeros(some.sum(), np.int64), b]),
                                           mask=np.arange(some.sum() + len(b)) < some.sum())})

    return sides.groupBy("low", "high").applyInArrow(compare, "node long, n_links long, other long")
