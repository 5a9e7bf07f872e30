"""Approximate nearest neighbours by largest inner product, in graphs of small shards."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phredflow.llm.store import settle

NEIGHBOURS = 20

#: Vectors in a shard.
SHARD_VECTORS = 1 << 14

#: Links of a vector on the upper layers; the ground layer has twice as many.
LINKS = 16

#: Candidates kept while linking and while searching.
LINK_WIDTH = 64
SEARCH_WIDTH = 128

#: Searches that walk the graph together.
WALKERS = 256


@dataclass
class Graph:
    """Hierarchical navigable small-world graph over the vectors of one shard.

    Vectors are points whose added last coordinate gives all the same length, so the nearest point
    is the one with the largest inner product. They come in random order, and each layer holds the
    first ``LINKS``-th part of the one below. A layer is a flat array with a row of neighbours per
    point, -1 where there is none, and is walked towards the query from where the layer above ended.
    """

    points: np.ndarray
    layers: list[np.ndarray] = field(default_factory=list)

    @classmethod
    def build(cls, vectors: np.ndarray, links: int = LINKS) -> Graph:
        squares = (vectors.astype(np.float64) ** 2).sum(1)
        extra = np.sqrt(np.maximum(squares.max(initial=0) - squares, 0))
        graph = cls(np.column_stack([vectors, extra]).astype(np.float32))
        size, tops = len(vectors), 0
        while size > links * links:
            size //= links
            tops += 1
        graph.layers = [np.full((len(vectors) // links**k or 1, links * (1 if k else 2)), -1, np.int32) for k in range(tops + 1)]
        start = 0
        while start < len(vectors):
            end = min(len(vectors), max(start * 5 // 4, start + 64), start + 2 * WALKERS)
            graph._insert(np.arange(start, end))
            start = end
        return graph

    def _insert(self, new: np.ndarray) -> None:
        """Link new points to their nearest among the earlier ones and among each other."""
        for k, layer in enumerate(self.layers):
            here = new[new < len(layer)]
            if not len(here):
                continue
            close = self.points[here] @ self.points[here].T
            np.fill_diagonal(close, -np.inf)
            inner = np.argsort(-close, axis=1, kind="stable")[:, : layer.shape[1]]
            found = here[inner]
            found[np.take_along_axis(close, inner, 1) == -np.inf] = -1
            if here[0]:
                found = np.column_stack([self._search(self.points[here], LINK_WIDTH, k, int(here[0])), found])
            layer[here] = self._spread(here, found, layer.shape[1])
            self._link_back(layer, here)

    def _spread(self, owners: np.ndarray, found: np.ndarray, most: int) -> np.ndarray:
        """Of the points found for each owner, near ones in different directions.

        A point is left out while one already taken is closer to it than the owner is; such points
        fill what room is left.
        """
        scores = np.einsum("nd,nmd->nm", self.points[owners], self.points[found])
        scores[(found < 0) | (found == owners[:, None])] = -np.inf
        order = np.argsort(-scores, axis=1, kind="stable")[:, : 2 * most + 8]
        found, scores = np.take_along_axis(found, order, 1), np.take_along_axis(scores, order, 1)
        vectors = self.points[found]
        between = vectors @ vectors.transpose(0, 2, 1)
        taken = np.zeros(found.shape, bool)
        for i in range(found.shape[1]):
            hidden = (taken[:, :i] & (between[:, i, :i] > scores[:, i, None])).any(1)
            taken[:, i] = ~hidden & (scores[:, i] > -np.inf)
        rank = np.where(taken, 0, 1) + np.where(scores > -np.inf, 0, 2)
        order = np.argsort(rank, axis=1, kind="stable")[:, :most]
        chosen = np.where(np.take_along_axis(scores, order, 1) > -np.inf, np.take_along_axis(found, order, 1), -1)
        return np.pad(chosen, ((0, 0), (0, most - chosen.shape[1])), constant_values=-1)

    def _link_back(self, layer: np.ndarray, new: np.ndarray) -> None:
        """Tell the neighbours of new points about them; each keeps its best links."""
        owner, other = np.repeat(new, layer.shape[1]), layer[new].ravel()
        owner, other = owner[other >= 0], other[other >= 0]
        order = np.argsort(other, kind="stable")
        owner, other = owner[order], other[order]
        told, first, counts = np.unique(other, return_index=True, return_counts=True)
        nth = np.arange(len(other)) - np.repeat(first, counts)
        near = nth < 2 * layer.shape[1]
        offers = np.full((len(told), int(min(counts.max(initial=0), 2 * layer.shape[1]))), -1, np.int64)
        offers[np.repeat(np.arange(len(told)), counts)[near], nth[near]] = owner[near]
        offers[(offers[:, :, None] == layer[told][:, None, :]).any(2)] = -1
        for a in range(0, len(told), WALKERS):
            part = told[a : a + WALKERS]
            layer[part] = self._spread(part, np.column_stack([layer[part], offers[a : a + WALKERS]]), layer.shape[1])

    def _search(self, queries: np.ndarray, width: int, ground: int = 0, size: int | None = None) -> np.ndarray:
        """Walk down to layer ``ground``: the nearest ``width`` points found there, -1 where fewer."""
        parts = []
        for a in range(0, len(queries), WALKERS):
            at = np.zeros((min(WALKERS, len(queries) - a), 1), np.int64)
            for k in range(len(self.layers) - 1, ground - 1, -1):
                at = self._walk(queries[a : a + WALKERS], at, self.layers[k], width if k == ground else 4, size)
            parts.append(at)
        return np.concatenate(parts)

    def _walk(self, queries: np.ndarray, starts: np.ndarray, layer: np.ndarray, width: int, size: int | None) -> np.ndarray:
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(layer) + 1), bool)
        seen[:, -1] = True
        found = np.full((len(queries), width), -1, np.int64)
        scores = np.full((len(queries), width), -np.inf, np.float32)
        done = np.ones((len(queries), width), bool)
        n = min(starts.shape[1], width)
        found[:, :n] = starts[:, :n]
        scores[:, :n] = np.where(found[:, :n] >= 0, np.einsum("nd,nmd->nm", queries, self.points[found[:, :n]]), -np.inf)
        seen[rows, found] = True
        done[:, :n] = found[:, :n] < 0
        active = np.arange(len(queries))
        while len(active):
            # Each walker looks at the neighbours of its two best points that it has not left yet.
            open_scores = np.where(done[active], -np.inf, scores[active])
            best = np.argpartition(-open_scores, 1, axis=1)[:, :2] if width > 1 else np.zeros((len(active), 1), np.int64)
            going = np.take_along_axis(open_scores, best, 1).max(1) > -np.inf
            active, best = active[going], best[going]
            if not len(active):
                break
            from_points = np.where(np.take_along_axis(done[active], best, 1), -1, np.take_along_axis(found[active], best, 1))
            done[active[:, None], best] = True
            near = np.where(from_points[:, :, None] >= 0, layer[from_points], -1).reshape(len(active), -1).astype(np.int64)
            near = np.sort(near, axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            near[seen[active[:, None], near]] = -1
            seen[active[:, None], near] = True
            near_scores = np.where(near >= 0, np.einsum("nd,nmd->nm", queries[active], self.points[near]), -np.inf)
            all_scores = np.column_stack([scores[active], near_scores])
            keep = np.argpartition(-all_scores, width - 1, axis=1)[:, :width]
            scores[active] = np.take_along_axis(all_scores, keep, 1)
            found[active] = np.take_along_axis(np.column_stack([found[active], near]), keep, 1)
            done[active] = np.take_along_axis(np.column_stack([done[active], near < 0]), keep, 1)
        order = np.argsort(-scores, axis=1, kind="stable")
        return np.take_along_axis(found, order, 1)

    def search(self, queries: np.ndarray, width: int = SEARCH_WIDTH) -> np.ndarray:
        """The points nearest to each query, nearest first, -1 where fewer than ``width``."""
        return self._search(np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32), width)


class Shard:
    """Vectors of one shard with their ids; equal vectors are one point of the graph."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.lexsort((ids, np.unique(vectors, axis=0, return_inverse=True)[1].ravel())) if len(ids) else np.zeros(0, np.int64)
        ids, vectors = ids[order], vectors[order]
        first = np.flatnonzero(np.append(True, (vectors[1:] != vectors[:-1]).any(1))) if len(ids) else np.zeros(0, np.int64)
        shuffled = np.random.default_rng(0).permutation(len(first))
        self.ids, self.vectors = ids, vectors
        self.first, self.last = first[shuffled], np.append(first[1:], len(ids))[shuffled]
        self.graph = Graph.build(vectors[self.first])

    def search(self, query_ids: np.ndarray, queries: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Up to ``n`` nearest rows of each query but its own: query ids, vector ids, inner products."""
        points = self.graph.search(queries, max(SEARCH_WIDTH, 2 * n))
        rows, place = np.nonzero(points >= 0)
        point = points[rows, place]
        # Of equal vectors, the n + 1 smallest ids are enough, whether or not the query is among them.
        sizes = np.minimum(self.last[point] - self.first[point], n + 1)
        member = np.arange(sizes.sum()) + np.repeat(self.first[point] - np.cumsum(sizes) + sizes, sizes)
        rows = np.repeat(rows, sizes)
        other = self.ids[member] != query_ids[rows]
        rows, member = rows[other], member[other]
        scores = np.concatenate([(queries[r].astype(np.float64) * self.vectors[m]).sum(1) for r, m in zip(np.array_split(rows, 1 + len(rows) // 10**5), np.array_split(member, 1 + len(rows) // 10**5))])
        order = np.lexsort((self.ids[member], -scores, rows))
        rows, member, scores = rows[order], member[order], scores[order]
        nth = np.arange(len(rows)) - np.searchsorted(rows, rows)
        return query_ids[rows[nth < n]], self.ids[member[nth < n]], scores[nth < n]


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _search(batches: Iterable[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """Per shard, the vectors come first; once they are linked, the queries walk the graph."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    current = shard = None
    for batch in batches:
        group = batch["shard"].to_numpy() * 2 + batch["is_query"].to_numpy(zero_copy_only=False)
        edges = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
        for a, b in zip(edges, edges[1:]):
            part = batch.slice(a, b - a)
            ids, vectors = part["vec_id"].to_numpy(), _vectors(part["vector"])
            if group[a] // 2 != current:
                current, shard, held = group[a] // 2, None, []
            if not group[a] % 2:
                held.append((ids, vectors))
                continue
            if not held:
                continue
            shard = shard or Shard(*(np.concatenate(side) for side in zip(*held)))
            for start in range(0, len(ids), 4 * WALKERS):
                found = shard.search(ids[start : start + 4 * WALKERS], vectors[start : start + 4 * WALKERS], n)
                yield pa.RecordBatch.from_arrays([pa.array(side) for side in found], ["query_id", "vec_id", "score"])


def nearest_neighbours(embeddings: DataFrame, queries: DataFrame, n: int = NEIGHBOURS, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """The ``n`` nearest ``embeddings`` found for each query: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``embedding``. Nearest is the largest inner product, in double
    precision, then the smaller ``vec_id``; a query's own id is left out. Every shard of about
    ``shard_vectors`` vectors links them in a graph of its own and answers all queries, which reach it
    in blocks; its best ``n`` are merged with those of other shards. Vectors that are null, all zero,
    of another length than most, or hold null or non-finite components take no part. Columns besides
    the two are not read.
    """
    usable = lambda rows: rows.select("vec_id", F.col("embedding").alias("vector")).where(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("vector", lambda x: x != 0)
    )
    vectors = usable(embeddings)
    lengths = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").take(1)
    length, n_vectors = (lengths[0]["length"], lengths[0]["count"]) if lengths else (0, 0)
    n_shards = -(-n_vectors // shard_vectors) or 1
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(n_shards)).cast("bigint")
    kept = vectors.where(F.size("vector") == length).select(shard.alias("shard"), F.lit(False).alias("is_query"), "vec_id", "vector")
    asked = usable(queries).where(F.size("vector") == length).select(F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_shards - 1).cast("bigint"))).alias("shard"), F.lit(True).alias("is_query"), "vec_id", "vector")
    rows = kept.unionByName(asked).repartition(n_shards, "shard").sortWithinPartitions("shard", "is_query")
    found = settle(rows.mapInArrow(partial(_search, n=n), "query_id bigint, vec_id bigint, score double"), "shard-neighbours")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select("query_id", "rank", "vec_id", "score")
