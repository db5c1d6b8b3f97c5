"""Finds and removes test items of benchmarks in training documents.

A generalised suffix automaton holds every run of words of all items. A document's words
stream through it, and at each word it tells the longest run ending there that some item
has. Where that reaches the window length, the words are an item's. Words that no item has
end every run, so only stretches of words known from the items are followed.

Items are taken in blocks of bounded size, each with an automaton of its own that the
documents meet one after the other, so memory does not grow with the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakewatch.llm.word_hashes import by_bytes, hash_words, text_bytes, word_spans
from wakewatch.llm.worker_memory import tidy
from wakewatch.workspace import materialize

WINDOW = 10
BLOCK_WORDS = 100_000
BYTES_AT_ONCE = 2_000_000
_LETTER = np.zeros(256, bool)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


class ItemAutomaton:
    """All runs of words that occur in a list of items, each given as word hashes."""

    def __init__(self, items: list[np.ndarray], window: int):
        self.window = window
        self.words = np.unique(np.concatenate([np.zeros(0, np.uint64), *items]))
        self._next: list[dict[int, int]] = [{}]
        self._shorter, self._size = [-1], [0]  # the state of the longest suffix elsewhere; the longest run
        self.shortest = min([window, *(len(i) for i in items if len(i))])
        numbers = [np.searchsorted(self.words, i).tolist() for i in items]
        for item in numbers:
            at = 0
            for word in item:
                at = self._extend(at, word)
        self._marks: list[tuple[int, ...]] = [()] * len(self._size)
        ends: dict[int, set[int]] = {}  # by state, the lengths of items that are one short window
        for item in numbers:
            if 0 < len(item) < window:
                ends.setdefault(self._state_of(item), set()).add(len(item))
        for state in sorted(range(1, len(self._size)), key=self._size.__getitem__):
            self._marks[state] = (*self._marks[self._shorter[state]], *[state * (window + 1) + n for n in sorted(ends.get(state, ()))])

    def _extend(self, last: int, word: int) -> int:
        """Adds a word after the run that ends in state ``last``; returns the new state."""
        known = self._next[last].get(word)
        if known is not None and self._size[known] == self._size[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = self._add({}, self._size[last] + 1, 0)
        at = last
        while at >= 0 and word not in self._next[at]:
            self._next[at][word] = new
            at = self._shorter[at]
        if at >= 0:
            old = self._next[at][word]
            self._shorter[new] = old if self._size[old] == self._size[at] + 1 else self._split(at, word, old)
        return new

    def _add(self, following: dict[int, int], size: int, shorter: int) -> int:
        self._next.append(following)
        self._size.append(size)
        self._shorter.append(shorter)
        return len(self._size) - 1

    def _split(self, at: int, word: int, old: int) -> int:
        """Gives the shorter runs of state ``old`` a state of their own."""
        new = self._add(dict(self._next[old]), self._size[at] + 1, self._shorter[old])
        self._shorter[old] = new
        while at >= 0 and self._next[at].get(word) == old:
            self._next[at][word] = new
            at = self._shorter[at]
        return new

    def _state_of(self, item: list[int]) -> int:
        at = 0
        for word in item:
            at = self._next[at][word]
        return at

    def windows(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """The place of each window's last word and the window's mark.

        A mark stands for the same words wherever they occur: state times ``window + 1``
        plus the number of words.
        """
        following, shorter, size, window, marks = self._next, self._shorter, self._size, self.window, self._marks
        state = longest = 0
        for place, word in enumerate(words):
            while state and word not in following[state]:
                state = shorter[state]
                longest = size[state]
            if word in following[state]:
                state = following[state][word]
                longest += 1
            if longest < self.shortest:
                continue
            for mark in marks[state]:
                if mark % (window + 1) <= longest:
                    yield place, mark
            if longest >= window:
                at = state
                while size[shorter[at]] >= window:
                    at = shorter[at]
                yield place, at * (window + 1) + window

    def match(self, hashes: np.ndarray) -> tuple[list[tuple[int, int]], set[int]]:
        """The stretches of a text's words that windows cover, and the windows' marks."""
        number = np.minimum(np.searchsorted(self.words, hashes), max(0, len(self.words) - 1))
        known = np.concatenate([[False], self.words[number] == hashes if len(self.words) else np.zeros(len(hashes), bool), [False]])
        edges = np.flatnonzero(known[1:] != known[:-1])
        covered: list[tuple[int, int]] = []
        marks: set[int] = set()
        for a, b in edges.reshape(-1, 2)[edges[1::2] - edges[::2] >= self.shortest].tolist():
            for place, mark in self.windows(number[a:b].tolist()):
                marks.add(mark)
                first, stop = a + place + 1 - mark % (self.window + 1), a + place + 1
                while covered and covered[-1][1] >= first:
                    first = min(first, covered.pop()[0])
                covered.append((first, stop))
        return covered, marks


def _words(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of all words, where each text's words begin, and the texts' offsets."""
    data, offsets = text_bytes(texts)
    starts, ends = word_spans(data, offsets, _LETTER)
    return hash_words(data, starts, ends), starts, ends, np.searchsorted(starts, offsets), offsets


SPANS = pa.list_(pa.struct([("word", pa.int32()), ("word_stop", pa.int32()), ("start", pa.int32()), ("stop", pa.int32())]))


@tidy
def _matches(batches: Iterator[pa.RecordBatch], automaton: ItemAutomaton, block: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in by_bytes(batch, BYTES_AT_ONCE):
            hashes, starts, ends, heads, offsets = _words(part["text"])
            spans, marks = [], []
            for i, (a, b) in enumerate(zip(heads[:-1].tolist(), heads[1:].tolist(), strict=True)):
                covered, found = automaton.match(hashes[a:b])
                marks.append([(block << 40) + m for m in found])
                spans.append([])
                if covered:  # in characters, for cutting
                    data = np.frombuffer(part["text"][i].as_buffer(), np.uint8)
                    before = np.concatenate([np.zeros(1, np.int64), np.cumsum((data & 0xC0) != 0x80)])
                    spans[-1] = [{"word": f, "word_stop": s, "start": before[starts[a + f] - offsets[i]], "stop": before[ends[a + s - 1] - offsets[i]]} for f, s in covered]
            yield pa.RecordBatch.from_arrays(
                [part["id"], part["text_hash"], pa.array(np.diff(heads), pa.int64()), pa.array(spans, SPANS), pa.array(marks, pa.list_(pa.int64()))],
                names=["id", "text_hash", "n_words", "spans", "marks"])


def _item_blocks(items: DataFrame, window: int) -> Iterator[ItemAutomaton]:
    """Automata over all items, of about ``BLOCK_WORDS`` words each; one at least."""
    block: list[np.ndarray] = []
    for row in items.select("text").where("text is not null").distinct().toLocalIterator():
        hashes = _words(pa.array([row.text]))[0]
        if block and sum(map(len, block)) + len(hashes) > BLOCK_WORDS:
            yield ItemAutomaton(block, window)
            block = []
        block.append(hashes)
    yield ItemAutomaton(block, window)


def _overlap(texts: DataFrame, automata: list) -> DataFrame:
    """For each distinct row of ``id`` and ``text``: its words, spans and window marks."""
    rows = texts.select("id", F.xxhash64("text").alias("text_hash"), F.coalesce("text", F.lit("")).alias("text"))
    schema = (f"id {texts.schema['id'].dataType.simpleString()}, text_hash long, n_words long, "
              "spans array<struct<word: int, word_stop: int, start: int, stop: int>>, marks array<long>")

    def one(block: int, automaton) -> DataFrame:
        return rows.mapInArrow(lambda batches: _matches(batches, automaton.value, block), schema)

    found = reduce(DataFrame.unionByName, [one(i, a) for i, a in enumerate(automata)])
    return found.groupBy("id", "text_hash").agg(
        F.max("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_set("spans"))).alias("spans"), F.flatten(F.collect_set("marks")).alias("marks"))


#: Words in any of the sorted spans, which may overlap if they come from several blocks.
_HIT = """aggregate(spans, named_struct('n', 0L, 'stop', 0), (a, s) -> named_struct(
    'n', a.n + greatest(0, s.word_stop - greatest(a.stop, s.word)), 'stop', greatest(a.stop, s.word_stop)), a -> a.n)"""


def _broadcast_items(documents: DataFrame, items: DataFrame, window: int) -> list:
    return [documents.sparkSession.sparkContext.broadcast(a) for a in _item_blocks(items, window)]


def benchmark_overlap(documents: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """How much of each document is text of benchmark items.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other
    columns are not read. Words are runs of digits, letters a-z in either case and
    characters beyond ASCII. ``window`` words in a row of an item, or all words of a shorter
    item, count wherever they occur. Returns ``doc_id``, ``text_hash``, ``n_words``,
    ``n_hit`` (words inside such windows), ``spans`` (their places in words and characters)
    and ``items`` (the sorted ids, as text, of items with a window there). A null text has no
    words, rows equal in id and text give one row, and items without id are found but not named.
    """
    automata = _broadcast_items(documents, items, window)
    found = materialize(_overlap(documents.select(F.col("doc_id").alias("id"), "text"), automata))
    own = _overlap(items.where("item_id is not null").select(F.col("item_id").cast("string").alias("id"), "text"), automata)
    # An item longer than the window has all its full windows, a shorter one itself alone.
    named = own.select(F.col("id").alias("item"), "n_words", F.explode("marks").alias("mark")).where(
        F.col("mark") % (1 << 40) % (window + 1) == F.least("n_words", F.lit(window))).select("item", "mark").distinct()
    pairs = found.select("id", "text_hash", F.explode("marks").alias("mark")).join(named, "mark").groupBy("id", "text_hash").agg(
        F.array_sort(F.collect_set("item")).alias("items"))
    same = F.col("f.id").eqNullSafe(F.col("p.id")) & F.col("f.text_hash").eqNullSafe(F.col("p.text_hash"))
    return found.alias("f").join(pairs.alias("p"), same, "left").select(
        F.col("f.id").alias("doc_id"), "f.text_hash", "n_words", F.expr(_HIT).alias("n_hit"), "spans", F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def without_benchmarks(documents: DataFrame, items: DataFrame, window: int = WINDOW, max_share: float = 0.5) -> DataFrame:
    """The documents with all their columns, without the benchmark items in their texts.

    Spans covered by windows are cut out; a document goes as a whole if they hold more than
    ``max_share`` of its words.
    """
    found = benchmark_overlap(documents, items, window).where("n_hit > 0").select(
        F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), (F.col("n_hit") > F.col("n_words") * max_share).alias("gone"), "spans")
    whole = documents.select(F.struct("*").alias("d"))
    joined = whole.join(found, F.col("d.doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("d.text") == F.col("hash")), "left")
    left = F.expr("""aggregate(spans, named_struct('text', '', 'at', 0), (a, s) -> named_struct(
        'text', concat(a.text, substring(d.text, a.at + 1, greatest(0, s.start - a.at))), 'at', greatest(a.at, s.stop)),
        a -> concat(a.text, substring(d.text, a.at + 1)))""")
    text = F.when(F.col("spans").isNull(), F.col("d.text")).otherwise(left)
    return joined.where("gone is null or not gone").select(*[text.alias("text") if c == "text" else F.col(f"d.`{c}`") for c in documents.columns])


def document_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents hold text of the benchmark items, how many words, and of which items."""
    found = benchmark_overlap(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
