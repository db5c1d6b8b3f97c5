"""Groups spelling variants: words that differ by one inserted, deleted or replaced letter.

Each word is closed with a mark and rotated so that every letter comes last once. A
rotation without its last letter is then a prefix that all words share which differ in that
letter alone, and a word that lacks the letter has this prefix as a whole rotation. Sorted
by prefix, neighbours stand next to each other, and one scan finds them. Such a group has
one word for each letter of the alphabet at most, however many words there are.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakewatch.workspace import materialize

LETTERS = "A-Za-zÀ-ÿ"
MIN_CHARS, MIN_COUNT, DOMINANCE = 7, 2, 10
END = "\x00"
WHOLE, SHORTER, REPEATED = 0, 1, 2  # kinds of rotation
_NONE = np.iinfo(np.int64).max


def document_words(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Every run of at least ``min_chars`` letters in the whole texts, with A-Z in lower
    case: ``doc_id``, ``word``. A null text has none."""
    text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return documents.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{min_chars},}}"), F.lit(0))).alias("word"))


def rotations(words: DataFrame) -> DataFrame:
    """The rotations of each word as ``prefix``, whole and without their last letter.

    Of a repeated letter, only the last place counts as its deletion (``kind``), so that a
    pair of words meets once.
    """
    places = words.select("word", "n", F.length("word").alias("size"), F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at"))
    head, tail = F.expr("substring(word, 1, at)"), F.expr("substring(word, at + 1)")
    rest = F.expr("substring(word, at + 2)")
    repeated = F.expr("substring(word, at + 1, 1) = substring(word, at + 2, 1)")
    whole = places.select(F.concat(tail, F.lit(END), head).alias("prefix"), F.lit(WHOLE).alias("kind"), "n", "word")
    shorter = places.where("at < size").select(
        F.concat(rest, F.lit(END), head).alias("prefix"), F.when(repeated, REPEATED).otherwise(SHORTER).alias("kind"), "n", "word")
    return whole.unionByName(shorter)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of a group: how many neighbours it has there and the most frequent one.

    Rows come sorted by prefix, then from the most frequent word on; a group that reaches
    into the next batch waits for it.
    """
    held: pa.Table | None = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows])
        starts = _group_starts(rows)
        held = rows.slice(starts[-1])
        if len(starts) > 1:
            yield from _neighbours(rows.slice(0, starts[-1]), starts[:-1])
    if held is not None and len(held):
        yield from _neighbours(held, np.zeros(1, np.int64))


def _group_starts(rows: pa.Table) -> np.ndarray:
    prefix = rows["prefix"].combine_chunks()
    changes = pc.not_equal(prefix.slice(1), prefix.slice(0, len(prefix) - 1))
    return np.concatenate([np.zeros(1, np.int64), np.flatnonzero(changes.to_numpy(zero_copy_only=False)) + 1])


def _neighbours(rows: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
    sizes = np.diff(np.append(starts, len(rows)))
    keep = np.flatnonzero(np.repeat(sizes > 1, sizes))
    if not len(keep):
        return
    rows, sizes = rows.take(pa.array(keep)), sizes[sizes > 1]
    starts, group = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(sizes)), sizes)
    kind, place = rows["kind"].to_numpy(), np.arange(len(rows))

    def first(those: np.ndarray) -> np.ndarray:
        return np.minimum.reduceat(np.where(those, place, _NONE), starts)[group]

    whole, shorter = kind == WHOLE, kind == SHORTER
    best = first(~whole)
    second = first(~whole & (place != best))
    # A word missing the letter is near those that have it, and they are near each other.
    other = np.where(place == best, second, best)
    other = np.where(whole, first(shorter), np.where(shorter, np.minimum(other, first(whole)), other))
    n_whole, n_shorter = np.add.reduceat(whole, starts, dtype=np.int64)[group], np.add.reduceat(shorter, starts, dtype=np.int64)[group]
    near = np.where(whole, n_shorter, sizes[group] - n_whole - 1 + np.where(shorter, n_whole, 0))
    found = np.flatnonzero(near)
    if len(found):
        top = rows.take(pa.array(other[found]))
        yield pa.RecordBatch.from_arrays(
            [a.combine_chunks() if isinstance(a, pa.ChunkedArray) else a for a in (rows["word"].take(pa.array(found)), pa.array(near[found]), top["word"], top["n"])],
            names=["word", "near", "form", "form_n"])


def spelling_variants(words: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT, dominance: int = DOMINANCE) -> DataFrame:
    """The usual form of each word that occurs at least ``min_count`` times.

    ``words`` has a row for each occurrence in its column ``word``; null and shorter words
    are left out and other columns are not read. Returns ``word``, ``n`` (occurrences),
    ``n_near`` (words one letter away), ``form`` and ``form_n``: the most frequent of these,
    on a tie the first in code-point order, if it occurs at least ``dominance`` times as
    often, else null. ``root`` follows forms to the last one. Words are compared exactly
    and hold no zero character.
    """
    counts = materialize(words.where(F.length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))
    order = [F.col("prefix"), F.col("n").desc(), F.col("word")]
    found = rotations(counts).repartition("prefix").sortWithinPartitions(*order).mapInArrow(_scan, "word string, near long, form string, form_n long")
    near = found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("top"))
    usual = F.col("n") * dominance <= -F.col("top.n")
    forms = materialize(counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("top.form")).alias("form"), F.when(usual, -F.col("top.n")).alias("form_n")))
    return forms.join(_roots(forms), "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last form from each word that has one. Every pass doubles the steps taken, and
    each step multiplies the frequency, so a few passes do."""
    steps = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = materialize(steps.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        if steps.where("moved").isEmpty():
            return steps.drop("moved")
        steps = steps.drop("moved")
