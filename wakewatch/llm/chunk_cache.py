"""Encodes a text word by word, remembering the ids of words seen before.

Most words of a corpus are frequent, so a dictionary answers for them and only
the rest reach the tokenizer. The dictionary stops growing at a fixed number of
entries; later words are encoded each time they occur, so memory is bounded and
the result does not depend on what is remembered.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

MAX_ENTRIES = 400_000
MAX_KEY_CHARS = 64


class ChunkCache:
    """Maps chunks of text to the bytes of their ids.

    ``encode`` takes a list of distinct chunks and returns the bytes of each.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], max_entries: int = MAX_ENTRIES):
        self._encode = encode
        self.known: dict[str, bytes] = {}
        self._max = max_entries

    def join(self, texts: list[list[str]]) -> list[bytes]:
        """For each list of chunks, the ids of all of them in order."""
        known = self.known
        unseen = list({c for chunks in texts for c in chunks if c not in known})
        extra: dict[str, bytes] = {}
        for chunk, ids in zip(unseen, self._encode(unseen) if unseen else (), strict=True):
            if len(known) < self._max and len(chunk) <= MAX_KEY_CHARS:
                known[chunk] = ids
            else:
                extra[chunk] = ids
        if not extra:
            return [b"".join(map(known.__getitem__, chunks)) for chunks in texts]
        return [b"".join([known[c] if c in known else extra[c] for c in chunks]) for chunks in texts]


def in_groups(texts: Iterable[str], chars: int = 4_000_000) -> Iterable[list[str]]:
    """Groups consecutive texts up to about ``chars`` characters, so that the
    lists of words held at once stay small; a longer text is a group of its own."""
    group, size = [], 0
    for t in texts:
        if group and size + len(t) > chars:
            yield group
            group, size = [], 0
        group.append(t)
        size += len(t)
    if group:
        yield group
