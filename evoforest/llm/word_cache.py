"""Memory of encoded words, so that a tokenizer sees a frequent word rarely."""

from __future__ import annotations

from collections.abc import Callable


class WordCache(dict):
    """Token ids of words, as little-endian 32-bit integers in byte strings, encoded when first asked for.

    Words are kept in two generations of about ``limit`` each: when the young one is full it becomes
    the old one, from which words that are met again move back. So frequent words stay, and memory
    is bounded."""

    def __init__(self, encode: Callable[[str], bytes], limit: int = 250_000):
        super().__init__()
        self.encode, self.limit = encode, limit
        self.old: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.limit:
            self.old = dict(self)
            self.clear()
        ids = self[word] = self.old.get(word) or self.encode(word)
        return ids

    def encode_text(self, words: list[str]) -> bytes:
        return b"".join(map(self.__getitem__, words))
