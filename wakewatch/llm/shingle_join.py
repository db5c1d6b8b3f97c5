"""Finds documents that share most of their word shingles.

Two documents are linked when the Jaccard similarity of their sets of five-word
shingles is at least 0.75. Documents with equal sets are joined first and count as
one from then on. The rest is done in small neighbourhoods:

1. Documents that agree in one of ``BANDS`` short sketches (three minima of hashed
   shingles each) meet at the smallest of their ids. A linked pair misses all
   sketches with a chance below one in a billion.
2. In each neighbourhood, shingles are hashed into groups, and the counts by group
   make a document a point. An R-tree holds the points; the sum of the smaller
   counts by group bounds how many shingles two documents, or two branches of the
   tree, can share. Only pairs above the bound have their sets compared.

A neighbourhood too large for one task is dealt out in parts that all hold its
first document, which links a large group of near copies without a large task. Of such
neighbourhoods, the documents not joined with the first one then meet all the others,
so no link between parts is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakewatch.llm.word_hashes import MULTIPLIER, by_bytes, mix, words
from wakewatch.llm.worker_memory import tidy
from wakewatch.operators.components import components
from wakewatch.workspace import materialize

WORDS = 5
PERCENT = 75
BANDS, ROWS = 40, 3
GROUPS = 128
LEAF = 64
PART = 4096
MAX_BROADCAST_IDS = 1_000_000
BYTES_AT_ONCE = 1_000_000
_HASHES = np.random.default_rng(11).integers(1, 1 << 32, (BANDS * ROWS, 2), np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.StringArray) -> Iterator[np.ndarray]:
    """The distinct shingles of each text as sorted hashes; a text with fewer than five
    words has one shingle of all its words, and one without words has none."""
    hashes, starts = words(texts)
    rolled = np.zeros(max(0, len(hashes) - WORDS + 1), np.uint64)
    for i in range(WORDS):
        rolled = rolled * MULTIPLIER + hashes[i:i + len(rolled)]
    rolled = mix(rolled)
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        if b - a >= WORDS:
            yield np.unique(rolled[a:b - WORDS + 1])
        elif b > a:
            short = np.array([b - a], np.uint64)
            for i in range(a, b):
                short = short * MULTIPLIER + hashes[i:i + 1]
            yield mix(short)
        else:
            yield np.zeros(0, np.uint64)


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """For each set (none of them empty) one number a band; similar sets agree in some."""
    flat = np.concatenate(sets)
    flat = (flat >> np.uint64(32)).astype(np.uint32) ^ flat.astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.zeros((len(sets), BANDS), np.uint64)
    for i, (factor, offset) in enumerate(_HASHES):
        h = flat * factor
        h ^= h >> np.uint32(15)
        h *= offset
        out[:, i // ROWS] = out[:, i // ROWS] * MULTIPLIER + np.minimum.reduceat(h, starts)
    return mix(out + np.arange(BANDS, dtype=np.uint64))


@tidy
def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in by_bytes(batch, BYTES_AT_ONCE):
            sets = list(shingle_sets(part["text"]))
            full = [s for s in sets if len(s)]
            bands = iter(sketch(full).view(np.int64)) if full else iter(())
            same = [int(mix(np.bitwise_xor.reduce(mix(s + MULTIPLIER)) + s.sum(keepdims=True)).view(np.int64)[0]) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays([
                part["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(same, pa.int64()),
                pa.array([next(bands) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_hash", "bands"])


@tidy
def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in by_bytes(batch, BYTES_AT_ONCE):
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array([s.tobytes() for s in shingle_sets(part["text"])], pa.binary())], names=["id", "shingles"])


def linked(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets reach the similarity."""
    shared = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * shared >= PERCENT * (len(a) + len(b) - shared)


class CountTree:
    """A packed R-tree over documents as points: how many shingles fall in each group.

    Links are only looked for between documents not yet joined; ``joined`` has the
    same number for those that are from the start.
    """

    def __init__(self, ids: list[int], sets: list[np.ndarray], joined: list[int]):
        order = sorted(range(len(ids)), key=lambda i: (len(sets[i]), ids[i]))
        self.ids, self.sets = [ids[i] for i in order], [sets[i] for i in order]
        self.sizes = np.array([len(s) for s in self.sets])
        self.points = np.array([np.bincount((s >> np.uint64(40)).astype(np.int64) % GROUPS, minlength=GROUPS) for s in self.sets], np.int32)
        self.leaves = [slice(i, i + LEAF) for i in range(0, len(ids), LEAF)]
        self.most = np.array([self.points[leaf].max(axis=0) for leaf in self.leaves])
        self.joined = np.array(joined, np.int64)[order]

    @staticmethod
    def can_link(shared: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
        """Whether so many shared shingles could be enough for sets of these sizes."""
        return (100 + PERCENT) * shared >= PERCENT * (size_a + size_b)

    def links(self) -> Iterator[tuple[int, int]]:
        """Enough links to connect all documents that are linked, directly or through others."""
        smallest = self.sizes[[leaf.start for leaf in self.leaves]]
        for i, leaf in enumerate(self.leaves):
            bound = np.minimum(self.most[i], self.most[i:]).sum(axis=1)
            for j in np.flatnonzero(self.can_link(bound, smallest[i], smallest[i:])) + i:
                yield from self._between(leaf, self.leaves[j])

    def _between(self, left: slice, right: slice) -> Iterator[tuple[int, int]]:
        first = right.start
        for a in range(left.start, min(left.stop, len(self.ids))):
            others = np.arange(max(first, a + 1), min(right.stop, len(self.ids)))
            others = others[self.joined[others] != self.joined[a]]
            if not len(others):
                continue
            shared = np.minimum(self.points[a], self.points[others]).sum(axis=1)
            others = others[self.can_link(shared, self.sizes[a], self.sizes[others])]
            while len(others):
                b, others = others[0], others[1:]
                if linked(self.sets[a], self.sets[b]):
                    yield self.ids[a], self.ids[b]
                    self.joined[self.joined == self.joined[b]] = self.joined[a]
                    others = others[self.joined[others] != self.joined[a]]


@tidy
def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins each neighbourhood; its rows follow each other."""
    def found(ids: list[int], sets: list[np.ndarray], joined: list[int]) -> pa.RecordBatch:
        pairs = list(CountTree(ids, sets, joined).links()) if len(set(joined)) > 1 else []
        return pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], names=["a", "b"])

    held, ids, sets, joined = None, [], [], []
    for batch in batches:
        for lead, part, i, s, j in zip(*(batch[c].to_pylist() for c in ("lead", "part", "id", "shingles", "joined")), strict=True):
            if (lead, part) != held:
                if held:
                    yield found(ids, sets, joined)
                held, ids, sets, joined = (lead, part), [], [], []
            ids.append(i)
            sets.append(np.frombuffer(s, np.uint64))
            joined.append(j)
    if held:
        yield found(ids, sets, joined)


def _meet(texts: DataFrame, dealt: DataFrame, ids: DataFrame) -> DataFrame:
    """Links between documents in the same part of a neighbourhood.

    ``dealt`` has ``lead``, ``part``, ``id`` and ``joined`` (equal for documents known to be
    in one group), ``ids`` the distinct ids in it.
    """
    ids = materialize(ids)
    few = F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
    sets = texts.join(few, texts["doc_id"] == few["id"], "left_semi").mapInArrow(_sets, "id long, shingles binary")
    return dealt.join(sets, "id").repartition("lead", "part").sortWithinPartitions("lead", "part").select(
        "lead", "part", "id", "shingles", "joined").mapInArrow(_links, "a long, b long")


def _between_parts(texts: DataFrame, near: DataFrame, parts: DataFrame, classes: DataFrame) -> DataFrame | None:
    """Links across the parts of large neighbourhoods, or None if none can be missing.

    Documents in the group of the neighbourhood's first one are joined already. The others
    are dealt out in blocks, and every block meets every part.
    """
    group = F.coalesce("component_id", "id").alias("joined")
    first = classes.select(F.col("id").alias("lead"), F.col("component_id").alias("first_joined"))
    placed = materialize(near.join(parts.where("parts > 1"), "lead").join(classes, "id", "left").select("lead", "parts", "id", group).join(
        first, "lead", "left").withColumn("apart", F.col("joined") != F.coalesce("first_joined", "lead")).drop("first_joined"))
    blocks = placed.where("apart").groupBy("lead").agg(F.ceil(F.count("*") / PART).cast("int").alias("blocks"))
    if blocks.isEmpty():
        return None
    own_part, own_block = F.pmod(F.xxhash64("id"), "parts"), F.pmod(F.xxhash64("id", F.lit(1)), "blocks")
    part = F.explode(F.array_union(
        F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: own_part * F.col("blocks") + b),
        F.when(F.col("apart"), F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: p * F.col("blocks") + own_block)).otherwise(
            F.array().cast("array<bigint>")))).alias("part")
    dealt = placed.join(blocks, "lead").select("lead", part, "id", "joined")
    return _meet(texts, dealt, placed.join(blocks, "lead", "left_semi").select("id").distinct())


def near_copies(documents: DataFrame) -> DataFrame:
    """Groups documents that are linked, directly or through others.

    Returns a row for each row of ``documents``: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` reachable. A null or empty text has no
    shingles and no link. Rows with the same ``doc_id`` count as one document; a row
    without one is linked with nothing. Other columns are not read.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    found = materialize(texts.mapInArrow(_sketches, "doc_id long, n_shingles long, set_hash long, bands array<long>"))
    known = found.where("doc_id is not null and n_shingles > 0")
    equal = known.groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("id"))
    members = materialize(known.select("doc_id", "set_hash", "n_shingles").distinct().join(equal, ["set_hash", "n_shingles"]).select("doc_id", "id"))
    firsts = members.where("doc_id = id").select("id").distinct()

    banded = known.select(F.col("doc_id").alias("id"), F.explode("bands").alias("band")).join(firsts, "id", "left_semi")
    leads = banded.groupBy("band").agg(F.min("id").alias("lead"), F.max("id").alias("last")).where("lead < last").select("band", "lead")
    near = materialize(banded.join(leads, "band").select("lead", "id").where("id <> lead").distinct())
    parts = near.groupBy("lead").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    dealt = near.join(parts, "lead").select("lead", F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"), "id").unionByName(
        parts.select("lead", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("lead").alias("id")))

    links = _meet(texts, dealt.withColumn("joined", F.col("id")), near.select("id").unionByName(near.select(F.col("lead").alias("id"))).distinct())
    classes = components(links.unionByName(members.where("doc_id <> id").select(F.col("doc_id").alias("a"), F.col("id").alias("b"))))
    more = _between_parts(texts, near, parts, classes)
    if more is not None:
        classes = components(more.unionByName(classes.select(F.col("id").alias("a"), F.col("component_id").alias("b"))))
    return found.join(classes, found["doc_id"] == classes["id"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_copies(documents: DataFrame) -> DataFrame:
    """The documents with all their columns, of each group only the one with the smallest id.

    Of rows with the same ``doc_id`` the first by text stays; rows without one all stay.
    """
    groups = materialize(near_copies(documents))

    def few(ids: DataFrame) -> DataFrame:
        ids = materialize(ids.withColumnRenamed("doc_id", "gone").distinct())
        return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids

    rows = documents.select(F.struct("*").alias("d"), F.col("doc_id").cast("long").alias("id")).join(
        few(groups.where("doc_id <> component_id").select("doc_id")), F.col("id") == F.col("gone"), "left_anti")
    repeated = few(groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    place = F.row_number().over(Window.partitionBy("id").orderBy("d.text"))
    once = rows.join(repeated, F.col("id") == F.col("gone"), "left_semi").withColumn("place", place).where("place = 1").drop("place")
    return rows.join(repeated, F.col("id") == F.col("gone"), "left_anti").unionByName(once).select("d.*")


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies each document of the corpus belongs to."""
    return near_copies(spark.read.parquet(f"{tables}/documents.parquet"))
