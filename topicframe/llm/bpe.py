"""Byte-level BPE encoding and decoding with an index of pair occurrences.

All new words of a partition are encoded together. An index maps the rank of each adjacent pair
to all positions where it stands. Ranks are taken in ascending order: a rank's positions merge at
once, and the pairs this makes join the lists of their own ranks, which are always higher. Every
word thereby takes its merges in the order the vocabulary demands.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicframe.llm import words
from topicframe.llm.pieces import PieceCodec, gather
from topicframe.llm.tables import sparing

#: The words that byte-level BPE merges within.
SPLIT = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: itself if printable, else from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class Bpe:
    """A byte-level BPE vocabulary, read from the text of its JSON file."""

    def __init__(self, source: str):
        spec = json.loads(source)
        letters, vocab = byte_letters(), spec["model"]["vocab"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        spelled = {i: bytes(letters[c] for c in token) for token, i in vocab.items()}
        spelled |= {i: token.encode() for token, i in self.added.items()}
        self.spelling = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.byte_ids = np.zeros(256, np.int64)
        for letter, b in letters.items():
            self.byte_ids[b] = vocab[letter]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        pairs = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int64).reshape(-1, 3)
        codes = pairs[:, 0] << 32 | pairs[:, 1]
        self._order = np.argsort(codes, kind="stable")
        self._codes = codes[self._order]
        self._pairs = pairs
        self._find_added = regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) or r"(?!)")

    def _ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids, -1 for a pair that never merges."""
        code = a << 32 | b
        at = np.searchsorted(self._codes, code)
        at[at == len(self._codes)] = 0
        return np.where(self._codes[at] == code, self._order[at], -1) if len(self._codes) else np.full(len(code), -1)

    def merge(self, data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words that `first` cuts from the bytes `data`, and each word's bounds in them."""
        n = len(data)
        symbol = np.append(self.byte_ids[data], -1)  # the last place ends every search
        after = np.arange(1, n + 2)
        before = np.arange(-1, n)
        ends = first[1:] - 1
        after[ends], before[first[:-1]] = n, n
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def note(at: np.ndarray) -> None:
            at = at[(at < n)]
            at = at[after[at] < n]
            rank = self._ranks(symbol[at], symbol[after[at]])
            at, rank = at[rank >= 0], rank[rank >= 0]
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            cuts = np.flatnonzero(np.diff(rank, prepend=-1))
            for r, places in zip(rank[cuts].tolist(), np.split(at, cuts[1:]) if len(cuts) else []):
                if r not in index:
                    heapq.heappush(active, r)
                index.setdefault(r, []).append(places)

        note(np.arange(n))
        while active:
            rank = heapq.heappop(active)
            a, b, new = self._pairs[rank]
            at = np.concatenate(index.pop(rank))
            at = at[(symbol[at] == a) & (symbol[after[at]] == b)]
            if a == b:  # of overlapping pairs, every second one merges, from the left
                at = np.unique(at)
                chained = np.zeros(len(at), bool)
                chained[1:] = after[at[:-1]] == at[1:]
                place = np.arange(len(at))
                head = np.maximum.accumulate(np.where(chained, 0, place))
                at = at[(place - head) % 2 == 0]
            gone = after[at]
            symbol[at], symbol[gone] = new, -1
            after[at] = after[gone]
            before[after[at]] = at
            note(np.unique(np.concatenate([at, before[at]])))
        kept = np.flatnonzero(symbol[:n] >= 0)
        return symbol[kept], np.searchsorted(kept, first)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts, and each text's bounds in them. An added token's text gives its id."""
        seen: dict[str, int] = {}
        out: list[int] = []  # the place of a word in `seen`, or -1 less an added token's id
        counts = []
        for text in texts:
            size, low = len(out), 0
            for found in [*self._find_added.finditer(text), None]:
                part = text[low : found.start() if found else None]
                out += [seen.setdefault(w, len(seen)) for w in SPLIT.findall(part)]
                if found:
                    out.append(-1 - self.added[found[0]])
                    low = found.end()
            counts.append(len(out) - size)
        raw = [w.encode() for w in seen]
        first = np.concatenate([[0], np.cumsum([len(w) for w in raw], dtype=np.int64)])
        ids, first = self.merge(np.frombuffer(b"".join(raw), np.uint8), first)
        extra = np.array(sorted(self.added.values()), np.int64)
        which = np.array(out, np.int64)
        plain = which >= 0
        start, size = np.zeros(len(which), np.int64), np.ones(len(which), np.int64)
        start[plain], size[plain] = first[which[plain]], np.diff(first)[which[plain]]
        start[~plain] = len(ids) + np.searchsorted(extra, -1 - which[~plain])
        bounds = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])]
        return gather(np.concatenate([ids, extra]), start, size), bounds

    @property
    def spelled(self) -> tuple[np.ndarray, np.ndarray]:
        """Every token's bytes one after another, and the bounds of each."""
        bounds = np.concatenate([[0], np.cumsum([len(s) for s in self.spelling])])
        return np.frombuffer(b"".join(self.spelling), np.uint8), bounds


@lru_cache(maxsize=2)
def _bpe(source: str) -> tuple[Bpe, PieceCodec, tuple[np.ndarray, np.ndarray]]:
    """Kept for all tasks of a Python worker."""
    bpe = Bpe(source)
    return bpe, PieceCodec(bpe.encode), bpe.spelled


def encode_texts(texts: pa.Array, codec: PieceCodec) -> Iterator[pa.Array]:
    """Lists of ids, for slices of `texts` in order."""
    for _, ids, bounds in codec.encode(texts):
        yield pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids, pa.int32()))


def decode_ids(ids: pa.Array, spelled: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.Array]:
    """Texts of lists of ids, for slices in order. Bytes that aren't UTF-8 give U+FFFD."""
    data, edges = spelled
    size = np.diff(edges)
    ids = ids.fill_null([]) if ids.null_count else ids
    flat, first = ids.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(pa.compute.list_value_length(ids).to_numpy(), dtype=np.int64)])
    low = 0
    while low < len(ids):
        high = min(max(int(np.searchsorted(first, first[low] + words.SLICE_BYTES // 2, "right")) - 1, low + 1), len(ids))
        part = flat[first[low] : first[high]]
        length = size[part]
        out = gather(data, edges[part], length)
        bounds = np.concatenate([[0], np.cumsum(length)])[first[low : high + 1] - first[low]]
        whole = out.tobytes()
        heads = bounds[:-1][bounds[:-1] < len(out)]
        try:
            whole.decode()
            cut = bool((out[heads] & 0xC0 == 0x80).any())
        except UnicodeDecodeError:
            cut = True
        if cut:
            yield pa.array([whole[a:b].decode(errors="replace") for a, b in zip(bounds[:-1], bounds[1:])], pa.string())
        else:
            yield pa.StringArray.from_buffers(high - low, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(whole))
        low = high


def encode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id, ids array<int>` for each row: the whole text's token ids.

    `vocabulary` is the text of a tokenizer's JSON file. Null and empty texts have an empty list.
    The text of an added token (such as an end mark) gives that token's id. Rows that repeat are
    each encoded, null ids too. Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _bpe(vocabulary)[1]
        for batch in batches:
            low = 0
            for ids in encode_texts(batch.column(1), codec):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, len(ids)), ids], names=["id", "ids"])
                low += len(ids)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(sparing(run), "id long, ids array<int>")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """`id, ids, text` for rows `id, ids`: the ids' text, special tokens included; null ids give ''."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = _bpe(vocabulary)[2]
        for batch in batches:
            low = 0
            for text in decode_ids(batch.column(1), spelled):
                part = batch.slice(low, len(text))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), text], names=["id", "ids", "text"])
                low += len(text)

    return encoded.select("id", "ids").mapInArrow(sparing(run), "id long, ids array<int>, text string")
