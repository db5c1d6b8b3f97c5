"""Approximate nearest neighbours by largest inner product, over sharded graphs.

Vectors are dealt into shards of bounded size. In each shard a directed graph is
built: a greedy search from the entry point proposes neighbours for a new vector, and
pruning keeps an edge only if no kept neighbour is much closer to its end, which leaves
long edges between regions. Queries walk every shard's graph with a beam and the best
of all shards are kept.

An extra coordinate gives all vectors of a shard the same length, so that the nearest
one is the one with the largest inner product. Equal vectors share a node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARD = 4096
DEGREE = 24
BEAM = 64
RELAX = 1.2
BATCH = 256
EXPAND = 4


class PrunedGraph:
    """A navigable graph over the distinct vectors of one shard."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        distinct, node = np.unique(vectors[order], axis=0, return_inverse=True)
        by_node = np.argsort(node.ravel(), kind="stable")
        self.members = np.split(ids[order][by_node], np.cumsum(np.bincount(node.ravel()))[:-1])
        self.exact = distinct.astype(np.float64)
        squares = (self.exact**2).sum(axis=1)
        self.points = np.column_stack([self.exact, np.sqrt(squares.max() - squares)]).astype(np.float32)
        n = len(self.points)
        self.edges = np.full((n, 2 * DEGREE), -1, np.int32)
        self.degree = np.zeros(n, np.int32)
        self.entry = int(((self.points - self.points.mean(axis=0))**2).sum(axis=1).argmin())
        rest = np.random.default_rng(0).permutation(n)
        rest = np.concatenate([[self.entry], rest[rest != self.entry]])
        # The first batch has no graph to search: all its vectors are candidates.
        first = rest[:BATCH]
        self._connect(first, np.tile(first, (len(first), 1)))
        for at in range(BATCH, n, BATCH):
            batch = rest[at:at + BATCH]
            self._connect(batch, self.search(self.points[batch]))

    def _distance(self, to: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Squared distances between each row of ``to`` and its row of nodes (-1: infinite)."""
        d = ((self.points[nodes] - to[:, None])**2).sum(axis=2)
        d[nodes < 0] = np.inf
        return d

    def _prune(self, nodes: np.ndarray, found: np.ndarray) -> np.ndarray:
        """Up to ``DEGREE`` diverse neighbours for each node among those found."""
        away = self._distance(self.points[nodes], found)
        away[found == nodes[:, None]] = np.inf
        order = np.argsort(away, axis=1, kind="stable")
        found, away = np.take_along_axis(found, order, 1), np.take_along_axis(away, order, 1)
        kept = np.full((len(nodes), DEGREE), -1, np.int32)
        rows, there = np.arange(len(nodes)), self.points[found]
        for i in range(DEGREE):
            nearest = away.argmin(axis=1)
            live = np.isfinite(away[rows, nearest])
            if not live.any():
                break
            kept[live, i] = found[rows, nearest][live]
            between = ((there - there[rows, nearest][:, None])**2).sum(axis=2)
            away[RELAX**2 * between <= away] = np.inf
            away[rows, nearest] = np.inf
        return kept

    def _connect(self, nodes: np.ndarray, found: np.ndarray) -> None:
        kept = self._prune(nodes, found)
        self.edges[nodes, :DEGREE] = kept
        self.degree[nodes] = (kept >= 0).sum(axis=1)
        full = set()
        for node, row in zip(nodes.tolist(), kept.tolist(), strict=True):
            for other in row:
                if other < 0:
                    break
                if self.degree[other] == 2 * DEGREE:
                    self._shorten(np.array([other]))
                if node not in self.edges[other, :self.degree[other]]:
                    self.edges[other, self.degree[other]] = node
                    self.degree[other] += 1
                    full.add(other)
        self._shorten(np.array([x for x in full if self.degree[x] > DEGREE * 3 // 2], np.int64))

    def _shorten(self, nodes: np.ndarray) -> None:
        if len(nodes):
            kept = self._prune(nodes, self.edges[nodes].astype(np.int64))
            self.edges[nodes] = -1
            self.edges[nodes, :DEGREE] = kept
            self.degree[nodes] = (kept >= 0).sum(axis=1)

    def search(self, queries: np.ndarray, beam: int = BEAM) -> np.ndarray:
        """The nearest nodes to each query that a beam search finds (-1: none)."""
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(self.points) + 1), bool)  # the last column takes the -1
        nodes = np.full((len(queries), beam), -1, np.int64)
        nodes[:, 0] = self.entry
        seen[:, self.entry] = True
        away = self._distance(queries, nodes)
        done = nodes < 0
        while not done.all():
            # The nearest nodes not yet expanded; a beam is sorted by distance.
            nexts = np.argsort(done, axis=1, kind="stable")[:, :EXPAND]
            chosen = np.where(done[rows, nexts], -1, nodes[rows, nexts])
            done[rows, nexts] = True
            around = np.where(chosen[:, :, None] >= 0, self.edges[chosen], -1).reshape(len(queries), -1).astype(np.int64)
            around[seen[rows, around]] = -1
            around.sort(axis=1)
            around[:, 1:][around[:, 1:] == around[:, :-1]] = -1
            around = around[:, (around >= 0).any(axis=0)]
            seen[rows, around] = True
            seen[:, -1] = False
            nodes = np.concatenate([nodes, around], axis=1)
            away = np.concatenate([away, self._distance(queries, around)], axis=1)
            done = np.concatenate([done, around < 0], axis=1)
            best = np.argsort(away, axis=1, kind="stable")[:, :beam]
            nodes, away, done = nodes[rows, best], away[rows, best], done[rows, best]
        return nodes

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, up to ``k`` ids other than its own with their exact inner products."""
        found = self.search(np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32), max(BEAM, 2 * k))
        for own, query, nodes in zip(query_ids, queries.astype(np.float64), found, strict=True):
            nodes = nodes[nodes >= 0]
            products = (self.exact[nodes] * query).sum(axis=1)
            members = [self.members[n][:k + 1] for n in nodes]
            ids = np.concatenate(members)
            values = np.repeat(products, [len(m) for m in members])
            ids, values = ids[ids != own], values[ids != own]
            best = np.lexsort((ids, -values))[:k]
            yield ids[best], values[best]


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, shard: int = SHARD) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query.

    Both tables have ``vec_id`` and ``embedding``; other columns are not read. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the exact product in double
    precision, ties to the smaller id; fewer rows if there are fewer candidates. A query
    does not find its own id. Vectors that are null, zero or hold a null or non-finite
    number take no part, vectors of different lengths don't meet, and of rows with the same
    id the smallest vector counts.
    """
    def usable(df: DataFrame) -> DataFrame:
        real = df.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("v")).where(
            "id is not null and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('Infinity')) and exists(v, x -> x <> 0)")
        return real.groupBy("id").agg(F.min("v").alias("v")).withColumn("length", F.size("v"))

    points = usable(vectors)
    shards = max(1, -(-points.count() // shard))
    placed = points.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    asked = usable(queries).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    rows = placed.withColumn("asks", F.lit(False)).unionByName(asked.withColumn("asks", F.lit(True)))
    rows = rows.select("length", "shard", "asks", "id", "v").repartitionByRange(shards, "shard", "length").sortWithinPartitions("length", "shard", "asks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, held, graph = None, [], [], None
        for batch in batches:
            keys = np.array([batch[c].to_numpy(zero_copy_only=False) for c in ("length", "shard", "asks")]).T
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(batch)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if a == b:
                    continue
                part = batch.slice(a, b - a)
                if key != tuple(keys[a][:2]):
                    key, ids, held, graph = tuple(keys[a][:2]), [], [], None
                if not keys[a][2]:
                    ids.append(part["id"].to_numpy())
                    held.append(_matrix(part["v"]))
                    continue
                if graph is None and held:
                    graph = PrunedGraph(np.concatenate(ids), np.concatenate(held))
                    held = []
                for at in range(0, len(part) if graph else 0, BATCH):
                    asking = part.slice(at, BATCH)
                    found = list(graph.nearest(asking["id"].to_numpy(), _matrix(asking["v"]), k))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.repeat(asking["id"].to_numpy(), [len(i) for i, _ in found])),
                        pa.array(np.concatenate([i for i, _ in found])), pa.array(np.concatenate([s for _, s in found]))],
                        names=["query_id", "vec_id", "score"])

    found = rows.mapInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest embeddings to every twentieth one."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
