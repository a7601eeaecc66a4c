"""Texts as arrays of word hashes, for work on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import xxhash

#: Distinct words that a task remembers before it starts afresh.
MAX_WORDS = 500_000
#: Characters of text that a task works on at a time; a longer text is taken alone.
CHUNK_CHARS = 2_000_000


class WordHashes(dict):
    """The hash of each word, computed once; ``form`` gives the string that stands for a word."""

    def __init__(self, form: Callable[[str], str] = str.lower) -> None:
        super().__init__()
        self.form = form

    def __missing__(self, word: str) -> int:
        if len(self) >= MAX_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(self.form(word).encode("utf-8", "surrogatepass"))
        return value

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def chunks(texts: Iterable[str | None]) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts of about ``CHUNK_CHARS`` characters in all, with the index of the first; null is empty."""
    first, held, chars = 0, [], 0
    for i, text in enumerate(texts):
        text = text or ""
        if held and chars + len(text) > CHUNK_CHARS:
            yield first, held
            first, held, chars = i, [], 0
        held.append(text)
        chars += len(text)
    if held:
        yield first, held


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` words."""
    out = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(out)]
    return mixed(out)
