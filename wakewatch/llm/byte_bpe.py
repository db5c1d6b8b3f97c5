"""Byte-level BPE encoding and decoding in linear time.

A piece of text is encoded without replaying its merges. The trie of an
Aho-Corasick automaton over the vocabulary (bytes written as Latin-1 characters)
gives the longest token from any position. From the left, the longest token is
taken as long as it can stand beside the token before it, that is, as long as
merging the two would leave this boundary in place; otherwise a shorter one is
tried, and when none is left the last token is taken back. Whether two tokens can stand beside
each other is worked out once and remembered. The ids equal those of merging
pairs by rank.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakewatch.llm.chunk_cache import ChunkCache, in_groups
from wakewatch.llm.worker_memory import forget, give_back, keep

#: How text is split before encoding; merges never cross the pieces.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
#: What an encoder remembers; its Python process may live on beside other work.
MAX_PAIRS, MAX_CHUNKS = 100_000, 150_000
CHARS_AT_ONCE = 2_000_000
TWO_SPACES = re.compile(r"\s\s")


def parse_ranks(lines: Iterable[bytes]) -> dict[bytes, int]:
    """Token bytes by rank, from lines of base64 text and rank."""
    return {base64.b64decode(t): int(r) for t, r in (x.split() for x in lines if x.strip())}


class ByteBpe:
    """Encoder and decoder for one vocabulary, given as token bytes with ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._pieces = regex.compile(pattern).findall
        self.tokens = [b""] * (max(ranks.values()) + 1)
        self._by_text: dict[str, int] = {}
        self._matches = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.tokens[rank] = token
            self._by_text[token.decode("latin-1")] = rank
            self._matches.add_word(token.decode("latin-1"), rank)
        self._matches.make_automaton()
        self._longest = max(map(len, self.tokens))
        self.decimal = [str(i) for i in range(len(self.tokens))]
        self._halves: dict[int, tuple[int, int]] = {}
        self._fits: dict[tuple[int, int], bool] = {}
        self._cache = ChunkCache(lambda chunks: [self._chunk(c) for c in chunks], MAX_CHUNKS)

    def _split(self, rank: int) -> tuple[int, int]:
        """The two tokens whose merge makes this one; a single byte is both itself."""
        if rank not in self._halves:
            token = self.tokens[rank]
            parts = [bytes([b]) for b in token]
            while len(parts) > 2:
                r, i = min((self._ranks.get(a + b, len(self.tokens)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                parts[i:i + 2] = [self.tokens[r]]
            self._halves[rank] = (self._ranks[parts[0]], self._ranks[parts[-1]])
        return self._halves[rank]

    def _stand_together(self, left: int, right: int) -> bool:
        """True if no merge crosses the boundary between the two tokens.

        Walks back in time along both: the later-made token is undone first, and
        the tokens then facing each other must not merge before that moment.
        """
        a, b, made, answer = left, right, len(self.tokens), True
        while True:
            across = self._ranks.get(self.tokens[a] + self.tokens[b])
            if across is not None and across < made:
                answer = False
                break
            whole_a, whole_b = len(self.tokens[a]) == 1, len(self.tokens[b]) == 1
            if whole_a and whole_b:
                break
            # A merge at the right of the boundary happens after an equal one at its left.
            if whole_b or (not whole_a and a > b):
                made, a = a, self._split(a)[1]
            else:
                made, b = b + 1, self._split(b)[0]
        if len(self._fits) < MAX_PAIRS:
            self._fits[left, right] = answer
        return answer

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one piece."""
        whole = self._ranks.get(piece)
        if whole is not None:
            return [whole]
        text, fits = piece.decode("latin-1"), self._fits
        # Mostly, the longest tokens from the left stand beside each other.
        out = [rank for _, rank in self._matches.iter_long(text)]
        for i, pair in enumerate(zip(out, out[1:]), 1):
            fit = fits.get(pair)
            if not (self._stand_together(*pair) if fit is None else fit):
                return self._search(text, out[:i], len(self.tokens[pair[1]]) - 1)
        return out

    def _search(self, text: str, out: list[int], untried_length: int) -> list[int]:
        """The ids of a piece that begins with the tokens of ``out``, unless some are taken back.

        After them, a token of at most ``untried_length`` bytes is tried.
        """
        length, longest = len(text), self._longest
        rank_of, reach = self._by_text.get, self._matches.longest_prefix
        dead: set[int] = set()  # positions from which no way leads to the end
        # For each token taken and the next one: where it starts, and the longest length not tried.
        sizes = [len(self.tokens[r]) for r in out]
        starts, untried = [0, *accumulate(sizes)], [*[n - 1 for n in sizes], untried_length]
        while starts[-1] < length:
            at, size, last = starts[-1], untried[-1], out[-1] if out else None
            while size:
                rank = rank_of(text[at:at + size])
                size -= 1
                if rank is None or at + size + 1 in dead:
                    continue
                if last is not None:
                    fit = self._fits.get((last, rank))
                    if not (self._stand_together(last, rank) if fit is None else fit):
                        continue
                untried[-1] = size
                out.append(rank)
                at += size + 1
                starts.append(at)
                untried.append(reach(text[at:at + longest]))
                break
            else:
                dead.add(at)
                starts.pop()
                untried.pop()
                out.pop()
        return out

    def _chunk(self, chunk: str) -> bytes:
        pieces = self._pieces(chunk)
        if len(pieces) == 1:
            return array("I", self.encode_piece(chunk.encode())).tobytes()
        known = self._cache.known.get  # a word may be known without the mark or line break behind it
        return b"".join([known(p) or array("I", self.encode_piece(p.encode())).tobytes() for p in pieces])

    def encode_batch(self, texts: list[str]) -> list[memoryview]:
        """The ids of each text, as a view of unsigned 32-bit integers.

        Texts are cut before each single space, which never changes the pieces;
        texts with white space next to white space are cut by the pattern alone.
        """
        chunks = []
        for t in texts:
            if TWO_SPACES.search(t):
                chunks.append(self._pieces(t))
            else:
                first, *rest = t.split(" ")
                chunks.append([first, *[" " + c for c in rest]])
        return [memoryview(ids).cast("I") for ids in self._cache.join(chunks)]

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def _encode_with(documents: DataFrame, ranks_path: str, columns: Callable[[ByteBpe, list[str]], list[pa.Array]], schema: str,
                 after_task: Callable[[], None] = give_back) -> DataFrame:
    """Encodes every whole text in groups; ``columns`` gives what to return of a group.

    The content of the rank file (under 1 MB for 50,000 tokens) is broadcast.
    """
    with open(ranks_path, "rb") as f:
        ranks = documents.sparkSession.sparkContext.broadcast(f.read())
    name = hashlib.sha256(ranks.value).hexdigest()
    names = ["doc_id", *[c.split()[0] for c in schema.split(", ")]]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = keep(name, lambda: ByteBpe(parse_ranks(ranks.value.splitlines())))
        for batch in batches:
            at = 0
            for texts in in_groups((x.as_py() for x in batch["text"]), CHARS_AT_ONCE):
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(at, len(texts)), *columns(bpe, texts)], names=names)
                at += len(texts)
        after_task()

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(encode, f"doc_id long, {schema}")


def encode_documents(documents: DataFrame, ranks_path: str) -> DataFrame:
    """The ids of every whole text: ``doc_id``, ``n_tokens`` and ``tokens``, a row for each row.

    A null text counts as empty, which has no ids. Other columns are not read.
    ``ranks_path`` is a file of base64 tokens and ranks that the driver can read.
    """
    def columns(bpe: ByteBpe, texts: list[str]) -> list[pa.Array]:
        ids = bpe.encode_batch(texts)
        ends = np.cumsum([0, *map(len, ids)])
        values = np.frombuffer(b"".join(ids), np.int32)
        return [pa.array(np.diff(ends)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))]

    # Other stages share the workers: the encoder goes with its task, and is built again in about a second.
    return _encode_with(documents, ranks_path, columns, "n_tokens long, tokens array<int>", forget)


def token_digests(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Encodes every whole text and decodes it again, as ``encode_documents`` does.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (SHA-256 of the decimal ids joined by one
    space) and ``decoded_sha256`` (of the decoded bytes).
    """
    def columns(bpe: ByteBpe, texts: list[str]) -> list[pa.Array]:
        ids = [x.tolist() for x in bpe.encode_batch(texts)]
        return [
            pa.array([len(x) for x in ids], pa.int64()),
            pa.array([hashlib.sha256(" ".join(map(bpe.decimal.__getitem__, x)).encode()).hexdigest() for x in ids], pa.string()),
            pa.array([hashlib.sha256(bpe.decode(x)).hexdigest() for x in ids], pa.string())]

    return _encode_with(documents, ranks_path, columns, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Byte-level BPE ids of every document, as digests, with the text decoded from them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_digests(spark.read.parquet(f"{tables}/documents.parquet"), ranks)
