"""Token ids of whole texts from the ids of their distinct pieces.

A piece runs from white space to the end of the word that follows it. Byte-level BPE never joins
a character that isn't white space with white space after it, so a text's ids are its pieces' ids
in order, and each distinct piece needs encoding only once. White space beyond ASCII is left
inside a piece, which is always safe.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from topicframe.llm import words

#: Texts are matched with known pieces in slices of about this many bytes.
SLICE_BYTES = 4 << 20
#: Distinct pieces remembered between slices; beyond this the memory starts afresh.
MAX_KNOWN = 1_500_000

#: First bytes of characters that include white space beyond ASCII.
_WIDE = np.isin(np.arange(256), (0xC2, 0xE1, 0xE2, 0xE3))

#: Encodes texts: their ids in one array, and each text's bounds in it.
Encoder = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


def piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the pieces of the texts that `bounds` cuts from `data` begin."""
    space = words.SPACE[data]
    opens = space.copy()
    opens[1:] &= ~space[:-1]
    high = np.flatnonzero(opens)
    high = high[(high > 0) & (data[high - 1] >= 0x80)]
    opens[high[_WIDE[data[high - 2]] | _WIDE[data[np.maximum(high - 3, 0)]]]] = False
    opens[bounds[:-1][np.diff(bounds) > 0]] = True
    return np.flatnonzero(opens)


def gather(values: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """`values[start[i]:start[i] + size[i]]` for every i, one after another."""
    ends = np.cumsum(size)
    step = np.repeat(start - (ends - size), size)
    step += np.arange(len(step))
    return values[step]


class PieceCodec:
    """Encodes string arrays; `encode` is asked for each piece that isn't remembered."""

    def __init__(self, encode: Encoder):
        self._encode = encode
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(0, np.uint64)
        self._start = np.zeros(0, np.int64)
        self._size = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.int32)

    def _learn(self, pieces: list[str], hashes: np.ndarray) -> None:
        ids, first = self._encode(pieces)
        start = np.concatenate([self._start, first[:-1] + len(self._ids)])
        size = np.concatenate([self._size, np.diff(first)])
        self._ids = np.concatenate([self._ids, ids.astype(np.int32)])
        merged = np.concatenate([self._hashes, hashes])
        order = np.argsort(merged, kind="stable")
        self._hashes, self._start, self._size = merged[order], start[order], size[order]

    def _slice(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = piece_starts(data, bounds)
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(bounds), np.int64)
        ends = np.append(starts[1:], len(data))
        hashes = words.run_hashes(data, starts, ends)
        distinct, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._hashes) > MAX_KNOWN:
            self._forget()
        at = np.searchsorted(self._hashes, distinct)
        known = np.zeros(len(distinct), bool)
        inside = at < len(self._hashes)
        known[inside] = self._hashes[at[inside]] == distinct[inside]
        if not known.all():
            raw = data.tobytes()
            new = sample[~known]
            self._learn([raw[a:b].decode() for a, b in zip(starts[new], ends[new])], distinct[~known])
            at = np.searchsorted(self._hashes, distinct)
        at = at[which]
        size = self._size[at]
        total = np.concatenate([[0], np.cumsum(size)])
        return gather(self._ids, self._start[at], size), total[np.searchsorted(starts, bounds)]

    def encode(self, texts: pa.Array) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """(index of the first text, ids, each text's bounds in them) for slices of `texts`.

        Null and empty texts have no ids.
        """
        return [(low, *self._slice(data, bounds)) for low, data, bounds in words.slices(texts, SLICE_BYTES)]
