"""Encoding texts word by word where a tokenizer treats words independently."""

from __future__ import annotations

from collections.abc import Callable, Iterable

# Encoded words that a process remembers before it starts afresh.
MAX_WORDS = 1_000_000


class WordCache:
    """Looks up the ids of words, encoding each new word once.

    Ids are bytes that hold 32-bit little-endian integers. A word takes about 170 bytes of memory.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], max_words: int = MAX_WORDS):
        self._encode = encode
        self._max_words = max_words
        self._known: dict[str, bytes] = {}
        self.get = self._known.get

    def ids(self, words: list[str]) -> bytes:
        """The ids of all words in a row."""
        found = list(map(self.get, words))
        if None in found:
            if len(self._known) > self._max_words:
                self._known.clear()
            new = list(set(words).difference(self._known))
            self._known.update(zip(new, self._encode(new)))
            found = map(self._known.__getitem__, words)
        return b"".join(found)
