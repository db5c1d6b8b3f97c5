"""Finds passages that several documents share, and cuts the repeats.

Texts are cut into chunks by their content: a gear hash rolls over the last 16 bytes, and a
chunk ends at each word where the hash is the smallest of ``PLACES`` neighbouring places.
Chunks differ in length, and text inserted or deleted elsewhere leaves those of a passage as
they are. A chunk is taken together with those after it until there are ``min_words`` words.
If the digest of these words also occurs in a document with a smaller id, they are a repeat,
word for word and in a row, and repeats that overlap make up a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakewatch.llm.word_hashes import BLOCK, MULTIPLIER, by_bytes, hash_words, lower, mix, text_bytes, word_spans
from wakewatch.llm.worker_memory import tidy
from wakewatch.workspace import materialize

WINDOW = 16
PLACES = 7
MIN_WORDS = 12
BYTES_AT_ONCE = 1_000_000
MAX_BROADCAST_ROWS = 100_000
_GEAR = np.random.default_rng(3).integers(0, 1 << 32, 256, np.uint32)


def gear_hashes(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The rolling hash of the 16 bytes before each position of ``at`` (ascending)."""
    out = np.zeros(len(at), np.uint32)
    for block in range(0, len(data), BLOCK):
        begin = max(0, block - WINDOW)
        rolled = _GEAR[data[begin:block + BLOCK]]
        for k in (1, 2, 4, 8):  # each step doubles the bytes covered
            rolled[k:] += rolled[:-k] << np.uint32(k)
        a, b = np.searchsorted(at, (block + 1, block + BLOCK + 1))
        out[a:b] = rolled[at[a:b] - 1 - begin]
    return out


def word_end_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The rolling hash at the end of each word, over words in lower case with one space between."""
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts] = 1
    edges[ends] -= 1
    inside = np.cumsum(edges[:-1], dtype=np.int8).view(bool)
    plain = np.where(inside, lower(data), np.uint8(32))
    inside[1:] |= inside[:-1]  # the first space after a word stays
    return gear_hashes(plain[inside], np.cumsum(inside)[ends - 1])


def chunk_ends(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, head: np.ndarray) -> np.ndarray:
    """The words (by number) that begin a chunk, and the number of words at the end.

    ``head`` says where each text's words begin; a text begins and ends a chunk.
    """
    place = np.arange(len(starts))
    # Each place's hash, then its number, so that the smallest tells where it is.
    ranked = word_end_hashes(data, starts, ends).astype(np.uint64) << np.uint64(32) | place.astype(np.uint64)
    text = np.searchsorted(head, place, "right") - 1
    none = np.iinfo(np.uint64).max
    ranked[place - head[text] < PLACES - 1] = none  # the hash still covers the text before
    padded = np.concatenate([ranked, np.full(PLACES - 1, none)])
    least = padded[:len(ranked)].copy()
    for k in range(1, PLACES):
        np.minimum(least, padded[k:k + len(ranked)], out=least)
    cuts = np.unique(least[least != none] & np.uint64(0xFFFFFFFF)).astype(np.int64) + 1
    return np.union1d(head, cuts)


def runs(texts: pa.StringArray, n_words: int) -> dict[str, np.ndarray]:
    """From every chunk on, the chunks that make up ``n_words`` words: the text's number, the
    first word and how many there are, where they start and how long they are (in characters,
    up to the next word) and their digest. Lengths are small numbers, which shuffle as fewer bytes."""
    data, offsets = text_bytes(texts)
    starts, ends = word_spans(data, offsets)
    if len(starts) < n_words:
        return {c: np.zeros(0, np.int64) for c in ("text", "word", "n_words", "start", "n_chars", "digest")}
    head = np.searchsorted(starts, offsets)
    begin = chunk_ends(data, starts, ends, head)
    text = np.searchsorted(head, begin, "right") - 1
    to = np.searchsorted(begin, begin + n_words)
    last = np.append(head, len(starts))[text + 1]
    stop = np.append(begin, len(starts) + 1)[to]
    keep = stop <= last
    begin, stop, text = begin[keep], stop[keep], text[keep]

    hashes = hash_words(data, starts, ends)
    digest = (stop - begin).astype(np.uint64)
    for k in range(int((stop - begin).max(initial=0))):
        more = np.flatnonzero(begin + k < stop)
        digest[more] = digest[more] * MULTIPLIER + hashes[begin[more] + k]
    characters = np.concatenate([np.zeros(1, np.int64), np.cumsum((data & 0xC0) != 0x80)])
    end = np.minimum(np.append(starts, len(data))[stop], offsets[text + 1])
    start = characters[starts[begin]]
    return {"text": text, "word": begin - head[text], "n_words": stop - begin, "start": start - characters[offsets[text]],
            "n_chars": characters[end] - start, "digest": mix(digest).view(np.int64)}


@tidy
def _run_rows(batches: Iterator[pa.RecordBatch], n_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in by_bytes(batch, BYTES_AT_ONCE):
            found = runs(part["text"], n_words)
            owner = pa.array(found.pop("text"))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].take(owner), part["text_hash"].take(owner), *[pa.array(v, pa.int64() if c == "digest" else pa.int32()) for c, v in found.items()]],
                names=["doc_id", "text_hash", *found])


def passages(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of at least ``min_words`` words that a document with a smaller id has too.

    Returns ``doc_id``, ``text_hash`` (of the text it is in), ``start`` and ``n_chars`` (in
    characters), ``n_words`` and ``first_doc_id``, the smallest id that has part of it. A
    passage consists of runs of chunks that overlap or adjoin, each of which one earlier
    document has in a row. Repeats of about 30 words and more are found,
    shorter ones if their chunks happen to fit; some words at either end of a
    repeat may be left out. White space and the case of A-Z make no difference. Rows with the same ``doc_id``
    count as one document. Rows with a null text or id have no passages, and other columns
    are not read.
    """
    texts = documents.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    rows = texts.mapInArrow(lambda batches: _run_rows(batches, min_words), "doc_id long, text_hash long, word int, n_words int, start int, n_chars int, digest long")
    shared = rows.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    repeats = rows.join(shared.select("digest", "first"), "digest").where("doc_id > first").select(
        "doc_id", "text_hash", "word", (F.col("word") + F.col("n_words")).alias("word_stop"), "start", (F.col("start") + F.col("n_chars")).alias("stop"), "first").distinct()
    order = Window.partitionBy("doc_id", "text_hash").orderBy("word", "word_stop")
    covered = F.max("word_stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("word") > covered, F.lit(True)).cast("int")
    return repeats.withColumn("begins", begins).withColumn("passage", F.sum("begins").over(order)).groupBy("doc_id", "text_hash", "passage").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop"), (F.max("word_stop") - F.min("word")).alias("n_words"), F.min("first").alias("first_doc_id")
    ).select("doc_id", "text_hash", "start", (F.col("stop") - F.col("start")).alias("n_chars"), "n_words", "first_doc_id")


def without_repeats(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents with all their columns, their text without the passages found.

    A document of which nothing but white space is left goes; others keep their row.
    """
    cuts = materialize(passages(documents, min_words).groupBy("doc_id", "text_hash").agg(
        F.array_sort(F.collect_list(F.struct("start", F.expr("start + n_chars").alias("stop")))).alias("cuts")))
    side = F.broadcast(cuts) if cuts.count() <= MAX_BROADCAST_ROWS else cuts
    whole = documents.select(F.struct("*").alias("d"))
    joined = whole.join(side, (F.col("d.doc_id") == side["doc_id"]) & (F.xxhash64("d.text") == side["text_hash"]), "left")
    # What is kept lies between the end of one cut and the start of the next.
    kept = F.expr("""array_join(transform(sequence(0, size(cuts)), i -> substring(d.text,
        if(i = 0, 0, cuts[i - 1].stop) + 1,
        if(i = size(cuts), length(d.text), cuts[i].start) - if(i = 0, 0, cuts[i - 1].stop))), '')""")
    text = F.when(F.col("cuts").isNull(), F.col("d.text")).otherwise(kept)
    return joined.select(F.col("d"), F.col("cuts").isNotNull().alias("cut"), text.alias("left")).where(
        r"not cut or left rlike '[^\\x20\\x09-\\x0D]'").select(
        *[F.col("left").alias("text") if c == "text" else F.col(f"d.`{c}`") for c in documents.columns])


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Every passage of the corpus that an earlier document has too."""
    return passages(spark.read.parquet(f"{tables}/documents.parquet"))
