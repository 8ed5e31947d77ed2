"""Words and word shingles of many texts at once, as NumPy arrays over an Arrow string column.

A word is a run of bytes other than space and the control characters tab to carriage return.
Hashes are 64 bits wide and depend on nothing but the words themselves. A word's blocks of eight
bytes are each scrambled with their place in it before they are added, so no rearrangement of
letters keeps the sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Texts are worked on in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 2 << 20
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_FACTOR = 0x9E3779B97F4A7C15
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
#: Keeps the first 0 to 8 bytes of a block.
_HEAD = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one (the splitmix64 finaliser)."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def seeds(count: int, salt: int = 0) -> np.ndarray:
    """Fixed pseudo-random odd 64-bit integers."""
    start = np.uint64((salt * 0xD1B54A32D192ED03 + _FACTOR) % (1 << 64))
    return mix(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(_FACTOR) + start) | np.uint64(1)


_PLACE = seeds(16, salt=2)


def run_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the runs `data[start[i]:end[i]]`; none is empty."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))  # the eight bytes from each place on
    size = end - start
    total = mix((blocks[start] & _HEAD[np.minimum(size, 8)]) + np.uint64(_FACTOR))
    wide = np.flatnonzero(size > 8)
    if len(wide):
        more = (size[wide] - 1) >> 3
        first = np.cumsum(more) - more
        place = np.arange(1, int(more.sum()) + 1) - np.repeat(first, more)
        at = np.repeat(start[wide], more) + 8 * place
        part = blocks[at] & _HEAD[np.minimum(np.repeat(end[wide], more) - at, 8)]
        part += mix((place + 1).astype(np.uint64) * np.uint64(_FACTOR))
        total[wide] += np.add.reduceat(mix(part), first)
    return mix(total + size.astype(np.uint64) * np.uint64(_FACTOR))


@dataclass
class Words:
    """The words of some texts, in order: `first[i]:first[i + 1]` are the words of text i."""

    data: np.ndarray  # the texts' bytes
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, the bytes, each text's bounds in them); null texts are empty."""
    texts = texts.cast(pa.large_string())
    texts = texts.fill_null("") if texts.null_count else texts
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    low = 0
    while low < len(texts):
        high = int(np.searchsorted(bounds, bounds[low] + size, "right")) - 1
        high = min(max(high, low + 1), len(texts))
        yield low, raw[bounds[low] : bounds[high]], bounds[low : high + 1] - bounds[low]
        low = high


def run_starts(inside: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Whether a run of bytes that are `inside` starts at each byte; no run goes on into the next text."""
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    edges = bounds[:-1][np.diff(bounds) > 0]
    opens[edges] = inside[edges]
    return opens


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point, whether it is a letter, and its lower case if that is one code point."""
    points = np.arange(0x110000, dtype=np.uint32)
    points[0xD800:0xE000] = 0  # no characters
    text = points.view("U1")
    folded = np.char.lower(text).astype("U1").view(np.uint32).copy()
    single = np.char.str_len(np.char.lower(text.astype("U3"))) == 1
    return np.char.isalpha(text), np.where(single, folded, points)


@dataclass
class Characters:
    """The characters of UTF-8 text: where their bytes start, which are letters, and their lower case."""

    start: np.ndarray
    is_letter: np.ndarray
    folded: np.ndarray

    def text(self, low: int, high: int) -> str:
        """The characters `low:high` in lower case."""
        return self.folded[low:high].astype("<u4").tobytes().decode("utf-32-le")


def find_characters(data: np.ndarray) -> Characters:
    start = np.flatnonzero(data & 0xC0 != 0x80)
    point = data[start].astype(np.uint32)
    wide = np.flatnonzero(point >= 0xC0)
    at, lead = start[wide], point[wide]
    size = 2 + (lead >= 0xE0) + (lead >= 0xF0)
    full = lead & (0x7F >> size)
    for k in (1, 2, 3):
        more = k < size
        full[more] = full[more] << 6 | data[np.minimum(at[more] + k, len(data) - 1)] & 0x3F
    point[wide] = np.minimum(full, 0x10FFFF)
    letters, lower = _letters()
    return Characters(start, letters[point], lower[point])


def find_words(data: np.ndarray, bounds: np.ndarray, fold: bool = True) -> Words:
    """Words and their hashes in the texts that `bounds` cuts from `data`.

    With `fold`, words that differ only in the case of A-Z have equal hashes.
    """
    inside = ~SPACE[data]
    opens = run_starts(inside, bounds)
    start = np.flatnonzero(opens)
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | opens[1:]
    end = np.flatnonzero(closes) + 1
    hashes = run_hashes(_FOLDED[data] if fold else data, start, end)
    return Words(data, np.searchsorted(start, bounds), start, end, hashes)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed runs of `size` words per text, ascending, and each text's bounds in them.

    A text of fewer words has its whole word sequence as its one shingle; a text without words
    has none.
    """
    count = np.diff(words.first)
    total = len(words.hashes)
    if not total:
        return np.zeros(0, np.uint64), np.zeros(len(count) + 1, np.int64)
    out = np.zeros(total, np.uint64)
    left = np.repeat(words.first[1:], count) - np.arange(total)  # words from here to the text's end
    for k in range(min(size, total)):
        part = words.hashes[k:] * _PLACE[k]
        part[left[: total - k] <= k] = 0
        out[: total - k] += part
    wide = np.minimum(np.repeat(count, count), size)
    out = mix(out + wide.astype(np.uint64) * _PLACE[-1])
    keep = left >= wide
    owner = words.text_of_word()[keep]
    out = out[keep]
    order = np.lexsort((out, owner))
    out, owner = out[order], owner[order]
    fresh = np.ones(len(out), bool)
    fresh[1:] = (out[1:] != out[:-1]) | (owner[1:] != owner[:-1])
    out, owner = out[fresh], owner[fresh]
    return out, np.searchsorted(owner, np.arange(len(count) + 1))
