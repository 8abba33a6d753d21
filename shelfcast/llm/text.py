"""Words of whole text columns as NumPy arrays.

Tasks that read every word of a corpus work on Arrow string buffers directly:
word bounds, 64-bit word hashes and hashes of word windows are computed for a
few megabytes of documents at a time, without a Python object per word. A word
is a run of bytes other than space and ``\\t \\n \\v \\f \\r``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

IS_WORD = np.ones(256, dtype=bool)
IS_WORD[[32, 9, 10, 11, 12, 13]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_MIX1, _MIX2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], dtype=np.uint64)
_LONG_SPAN = 1024


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * _MIX1
    x = (x ^ (x >> np.uint64(27))) * _MIX2
    return x ^ (x >> np.uint64(31))


def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two sequences in this order, from the hashes of each."""
    return mix(left * np.uint64(0x9E3779B97F4A7C15) + right)


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``max_bytes`` of text, one row at least and 32,768 at most."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // max_bytes + np.arange(len(batch)) // 32768
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(batch)] if len(batch) else [0]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each text begins (and the last ends); a null text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    off = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8)[off[0] : off[-1]], off - off[0]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64 bits for each ``data[start:end]``; spans of up to eight bytes never collide with others of their length."""
    size = end - start
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    eight = np.ndarray((len(padded) - 7,), dtype="<u8", buffer=padded, strides=(1,))
    out = mix((eight[start] & _LOW_BYTES[np.minimum(size, 8)]) + mix(size.astype(np.uint64)))
    for i in np.flatnonzero(size > _LONG_SPAN):
        out[i] = xxhash.xxh3_64_intdigest(data[start[i] : end[i]].tobytes())
    more, at = np.flatnonzero((size > 8) & (size <= _LONG_SPAN)), 8
    while len(more):
        part = eight[start[more] + at] & _LOW_BYTES[np.minimum(size[more] - at, 8)]
        out[more] = chain(out[more], part)
        at += 8
        more = more[size[more] > at]
    return out


class Words:
    """Word bounds of an Arrow column of texts; a null text has no words.

    ``first[d]:first[d + 1]`` are the words of document ``d``; word ``i`` is
    ``data[start[i]:end[i]]``.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        raw, self.offsets = text_buffer(texts)
        self.data = LOWER[raw] if lower else raw
        n = len(self.data)
        word = IS_WORD[self.data]
        begins, ends = word.copy(), word.copy()
        begins[1:] &= ~word[:-1]
        ends[:-1] &= ~word[1:]
        filled = np.flatnonzero(np.diff(self.offsets))
        heads, tails = self.offsets[filled], self.offsets[filled + 1] - 1
        begins[heads], ends[tails] = word[heads], word[tails]
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, self.offsets) if n else np.zeros(len(texts) + 1, dtype=np.int64)
        self.counts = np.diff(self.first)
        self.doc = np.repeat(np.arange(len(texts)), self.counts)

    def __len__(self) -> int:
        return len(self.start)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.start, self.end)

    def whole_windows(self, size: int) -> np.ndarray:
        """For each word, whether ``size`` words of its document start there."""
        return np.arange(len(self)) + size <= self.first[1:][self.doc]

    def joined(self, keep: np.ndarray) -> pa.Array:
        """Each document's kept words, joined by one space."""
        start, end, doc = self.start[keep], self.end[keep], self.doc[keep]
        followed = np.zeros(len(start), dtype=bool)
        followed[:-1] = doc[1:] == doc[:-1]
        edge = np.zeros(len(self.data) + 2, dtype=np.int8)
        np.add.at(edge, start, 1)
        np.add.at(edge, end + followed, -1)
        taken = np.cumsum(edge[:-2], dtype=np.int8).astype(bool)
        data = self.data.copy()
        data[end[followed]] = 32
        lengths = np.bincount(doc, weights=end - start + followed, minlength=len(self.counts)).astype(np.int64)
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        return pa.Array.from_buffers(
            pa.large_string(), len(self.counts), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data[taken].tobytes())]
        ).cast(pa.string())


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """For each word, the hash of the ``size`` words that start there; the last ``size - 1`` entries mean nothing."""
    out, done, span, width = None, 0, hashes, 1
    while True:
        if size & width:
            out = span if out is None else chain(out, _shifted(span, done))
            done += width
        if done == size:
            return out
        span = chain(span, _shifted(span, width))
        width *= 2


def _shifted(values: np.ndarray, by: int) -> np.ndarray:
    out = np.zeros_like(values)
    out[: max(0, len(values) - by)] = values[by:]
    return out
