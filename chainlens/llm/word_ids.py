"""Ids of the words that a worker has met, so that it encodes each of them once."""

from __future__ import annotations

from sys import getsizeof


class WordIds:
    """``ids``: each word's ids as the bytes of 32-bit integers. ``held``: bytes of memory, about."""

    def __init__(self):
        self.ids: dict[str, bytes] = {}
        self.held = 0

    def keep(self, word: str, ids: bytes) -> None:
        self.ids[word] = ids
        self.held += _size(word, ids)

    def make_room(self, limit: int) -> None:
        """Beyond ``limit`` bytes, forget the later half: frequent words are met early."""
        while self.ids and self.held > limit:
            for word in list(self.ids)[len(self.ids) // 2:]:
                self.held -= _size(word, self.ids.pop(word))


def _size(word: str, ids: bytes) -> int:
    return getsizeof(word) + getsizeof(ids) + 100
