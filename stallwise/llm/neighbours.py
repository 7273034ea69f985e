"""Nearest neighbours by inner product, with one navigable small-world graph per shard.

Vectors are dealt to shards by id. Each shard's graph has layers: every layer holds a fraction of the nodes of the one
below, and a search descends from the smallest to the full one. Layers are flat arrays of neighbour numbers, one row
per node, so whole blocks of searches walk a graph together. All queries visit all shards, and the best of their
results are merged.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallwise.llm.common import stored

LINKS = 16
BUILD_BEAM = 64
BLOCK = 256


def keep_diverse(points: np.ndarray, nodes: np.ndarray, others: np.ndarray, width: int) -> np.ndarray:
    """For each node up to ``width`` of its candidates ``others`` (-1: none): near ones that lead different ways.

    A candidate is passed over while a chosen one is nearer to it than the node is; places left go to the nearest.
    """
    others = np.where(others == nodes[:, None], -1, others)
    others = -np.sort(-others, axis=1)
    others[:, 1:][others[:, 1:] == others[:, :-1]] = -1
    near = np.where(others < 0, -np.inf, np.einsum("bcd,bd->bc", points[others], points[nodes]))
    order = np.argsort(-near, axis=1, kind="stable")
    others, near = np.take_along_axis(others, order, 1), np.take_along_axis(near, order, 1)
    between = np.matmul(points[others], points[others].transpose(0, 2, 1))
    chosen = np.zeros(others.shape, bool)
    for c in range(others.shape[1]):
        blocked = (chosen & (between[:, c] > near[:, c, None])).any(axis=1)
        chosen[:, c] = ~blocked & (chosen.sum(axis=1) < width)
    first = np.argsort(~chosen, axis=1, kind="stable")[:, :width]
    kept = np.take_along_axis(others, first, 1)
    return np.pad(kept, ((0, 0), (0, width - kept.shape[1])), constant_values=-1)


class SmallWorld:
    """A layered graph over the rows of ``vectors``; ``layers[0]`` holds all nodes, in the order of ``row``."""

    def __init__(self, vectors: np.ndarray):
        norms = (vectors.astype(np.float64) ** 2).sum(axis=1)
        # One more coordinate gives all points the same length; then the largest inner product is the smallest distance.
        lift = np.sqrt(np.maximum(norms.max(initial=0) - norms, 0))
        height = np.floor(-np.log(1 - np.random.default_rng(len(vectors)).random(len(vectors))) / np.log(LINKS))
        self.row = np.argsort(-height, kind="stable")
        self.points = np.concatenate([vectors, lift[:, None]], axis=1).astype(np.float32)[self.row]
        sizes = [int((height >= h).sum()) for h in range(int(height.max(initial=0)) + 1)]
        self.layers: list[np.ndarray] = []
        for size in reversed(sizes):
            self.layers.insert(0, np.full((size, LINKS * (2 if size == len(vectors) else 1)), -1, np.int32))
            self._link(size)

    def _link(self, size: int) -> None:
        """Add the nodes of the lowest layer so far block by block; those of the layer above come first."""
        layer, start = self.layers[0], 0
        while start < size:
            nodes = np.arange(start, min(size, start + min(BLOCK, max(start, 64))))
            found = np.broadcast_to(nodes, (len(nodes), len(nodes)))
            if start:
                found = np.concatenate([found, self._walk(self.points[nodes], BUILD_BEAM, start)[0]], axis=1)
            near = np.where(found < 0, -np.inf, np.einsum("bcd,bd->bc", self.points[found], self.points[nodes]))
            best = np.take_along_axis(found, np.argsort(-near, axis=1)[:, :BUILD_BEAM + 1], 1)
            layer[nodes] = keep_diverse(self.points, nodes, best, layer.shape[1])
            self._link_back(layer, nodes)
            start = nodes[-1] + 1

    def _link_back(self, layer: np.ndarray, nodes: np.ndarray) -> None:
        to, back = layer[nodes].ravel(), np.repeat(nodes, layer.shape[1])
        order = np.argsort(to[to >= 0], kind="stable")
        to, back = to[to >= 0][order], back[to >= 0][order]
        targets, first, counts = np.unique(to, return_index=True, return_counts=True)
        for lot in range(0, int(counts.max(initial=0)), layer.shape[1]):  # a node may be wanted by many
            more = np.flatnonzero(counts > lot)
            place = first[more, None] + lot + np.arange(layer.shape[1])
            extra = np.where(place < (first + counts)[more, None], back[np.minimum(place, len(back) - 1)], -1)
            both = np.concatenate([layer[targets[more]], extra], axis=1)
            for part in np.array_split(np.arange(len(more)), len(more) // BLOCK + 1):
                layer[targets[more[part]]] = keep_diverse(self.points, targets[more[part]], both[part], layer.shape[1])

    def _walk(self, queries: np.ndarray, beam: int, linked: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` best nodes found for each query in the lowest layer, whose first ``linked`` nodes are linked."""
        at = np.zeros((len(queries), 1), np.int64)
        for layer in self.layers[:0:-1]:
            at, _ = self._search(layer, queries, at, 4, len(layer))
        at = np.sort(np.where(at < linked, at, 0), axis=1)  # what the layer above found may not be linked here yet
        at[:, 1:][at[:, 1:] == at[:, :-1]] = -1
        return self._search(self.layers[0], queries, at, beam, linked)

    def _search(self, layer, queries, at, beam, size) -> tuple[np.ndarray, np.ndarray]:
        everyone = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), size + 1), bool)  # the last column stands for "no node"
        seen[:, -1] = True
        seen[everyone, at] = True
        near = np.where(at < 0, -np.inf, np.einsum("bcd,bd->bc", self.points[at], queries))
        done = at < 0
        while not done.all():
            step = np.argsort(np.where(done, np.inf, -near), axis=1, kind="stable")[:, :4]
            fresh = ~np.take_along_axis(done, step, 1)
            np.put_along_axis(done, step, True, 1)
            new = np.where(fresh[:, :, None], layer[np.take_along_axis(at, step, 1)], -1).reshape(len(queries), -1)
            new = np.sort(new, axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            new = np.where(seen[everyone, new], -1, new)
            seen[everyone, new] = True
            score = np.where(new < 0, -np.inf, np.einsum("bcd,bd->bc", self.points[new], queries))
            at, near = np.concatenate([at, new], axis=1), np.concatenate([near, score], axis=1)
            done = np.concatenate([done, new < 0], axis=1)
            best = np.argsort(-near, axis=1, kind="stable")[:, :beam]
            at, near, done = (np.take_along_axis(x, best, 1) for x in (at, near, done))
        return at, near

    def arrays(self) -> tuple:
        return self.row, self.points, self.layers

    @classmethod
    def of_arrays(cls, row: np.ndarray, points: np.ndarray, layers: list[np.ndarray]) -> SmallWorld:
        world = cls.__new__(cls)
        world.row, world.points, world.layers = row, points, layers
        return world

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Row numbers of about the ``beam`` vectors with the largest inner product, -1 where there are fewer."""
        lifted = np.concatenate([queries, np.zeros((len(queries), 1))], axis=1).astype(np.float32)
        found, _ = self._walk(lifted, beam, len(self.points))
        return np.where(found < 0, -1, self.row[found])


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector of finite components that are not all zero."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)).select(
        "vec_id", "embedding", F.size("embedding").alias("size"))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def build_index(vectors: DataFrame, shards: int) -> DataFrame:
    """Store a graph for each of ``shards`` shards and return them: ``size`` (of the vectors), ``shard``, ``graph``.

    Every usable row is in the index; of rows that share an id, the first in order of their vectors. Equal vectors of a shard are one node, so many copies do not cut off a graph.
    """
    def build(rows: pa.Table) -> pa.Table:
        values = _matrix(rows["embedding"])
        ids = rows["vec_id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        if (ids[order][1:] == ids[order][:-1]).any():
            order = np.lexsort((*values.T[::-1], ids))
            order = order[np.concatenate(([True], ids[order][1:] != ids[order][:-1]))]
        values, ids = values[order], ids[order]
        _, first, node = np.unique(values + 0.0, axis=0, return_index=True, return_inverse=True)
        by_node = np.argsort(node.ravel(), kind="stable")
        ends = np.cumsum(np.bincount(node.ravel()))
        graph = pickle.dumps((SmallWorld(values[first]).arrays(), values[first], ids[by_node], ends))
        return pa.table({"size": pa.array([values.shape[1]], pa.int32()), "shard": pa.array([rows["shard"][0].as_py()],
                         pa.int64()), "graph": pa.array([graph], pa.binary())})

    dealt = usable(vectors).withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
    return stored(dealt.groupBy("size", "shard").applyInArrow(build, "size int, shard long, graph binary"), "graphs")


def nearest(index: DataFrame, queries: DataFrame, shards: int, k: int = 20, beam: int = 96) -> DataFrame:
    """The ``k`` rows nearest to each query (``vec_id``, ``embedding``), without rows that bear the query's own id.

    Returns ``query_id``, ``rank`` (from 1, ties to the smaller id), ``vec_id`` and ``score``, the inner product in
    double precision. Queries meet only vectors of their own length. Unusable queries give no rows. A query id that stands
    on several rows is searched once, with the first of its vectors in order.
    """
    once = usable(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding")).withColumn("size", F.size("embedding"))
    sent = once.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    both = (index.withColumns({"vec_id": F.lit(None).cast("long"), "embedding": F.lit(None).cast(
        sent.schema["embedding"].dataType)}).unionByName(sent.withColumn("graph", F.lit(None).cast("binary"))))

    def answer(graph, values, ids, ends, query_ids, vectors) -> list[tuple]:
        rows, starts, world = [], np.concatenate(([0], ends[:-1])), SmallWorld.of_arrays(*graph)
        for query, vector, found in zip(query_ids, vectors, world.search(vectors, max(beam, 2 * k))):
            found = found[found >= 0]
            score = (values[found].astype(np.float64) * vector.astype(np.float64)).sum(axis=1)
            best = sorted((-s, int(i)) for s, n in zip(score.tolist(), found)
                          for i in ids[starts[n]:min(ends[n], starts[n] + k + 1)] if i != query)[:k]
            rows += [(query, i, -s) for s, i in best]
        return rows

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, parts = None, None
        for batch in batches:
            sizes, numbers, graphs = (batch.column(c) for c in ("size", "shard", "graph"))
            keys = list(zip(sizes.to_pylist(), numbers.to_pylist()))
            start = 0
            while start < len(keys):
                if graphs[start].is_valid:
                    at, parts = keys[start], pickle.loads(graphs[start].as_py())
                    start += 1
                    continue
                end = start + 1
                while end < len(keys) and end - start < BLOCK and keys[end] == keys[start] and not graphs[end].is_valid:
                    end += 1
                if keys[start] == at:
                    part = batch.slice(start, end - start)
                    rows = answer(*parts, part.column("vec_id").to_pylist(), _matrix(part.column("embedding")))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 3,
                                                        (pa.int64(), pa.int64(), pa.float64()))],
                        ["query_id", "vec_id", "score"])
                start = end

    found = (both.repartition(shards, "size", "shard").sortWithinPartitions("size", "shard", F.col("graph").isNull())
             .mapInArrow(search, "query_id long, vec_id long, score double"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
