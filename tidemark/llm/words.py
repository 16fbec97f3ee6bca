"""Words and word windows of whole Arrow text columns, without a Python object per word.

A word is a run of characters outside blank, tab, line feed, vertical tab, form feed and
carriage return. All of these are single bytes in UTF-8, so words are found and hashed on
the column's bytes. A word's hash is a polynomial over its bytes modulo 2**64, taken from
running sums, then mixed; a window's hash combines the hashes of its words in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; working arrays take some tens of times as much. A longer
#: document is handled alone and whole.
CHUNK_BYTES = 2_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[i for i in range(0x21, 0x7F) if not chr(i).isalnum()]] = 0x20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64) * 2 + 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection of uint64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS = {base: powers(base, CHUNK_BYTES + 1) for base in (_BASE, _INVERSE)}


def _power(base: int, n: int) -> np.ndarray:
    return _POWERS[base][:n] if n <= len(_POWERS[base]) else powers(base, n)


@dataclass
class Words:
    """Words of consecutive documents. Document d has words first[d] up to first[d + 1]."""

    data: np.ndarray  # the documents' bytes
    offsets: np.ndarray  # where each document's bytes start, and the end
    start: np.ndarray  # byte position of each word
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the window that starts at each word, and whether it ends in the same document."""
        n = len(self.hashes)
        inside = np.arange(n) + size <= np.repeat(self.first[1:], np.diff(self.first))
        terms = self.hashes * _power(_BASE, n)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
        out = np.zeros(n, np.uint64)
        if n >= size:
            out[: n - size + 1] = mix((total[size:] - total[:-size]) * _power(_INVERSE, n - size + 1))
        return out, inside


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most chunk_bytes of text, one row at least."""
    sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        before = sizes[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(sizes, before + chunk_bytes, side="right")))
        yield at, to
        at = to


def split_words(texts: pa.Array, lower: bool = False, plain: bool = False) -> Words:
    """Words of a string column; a null text has none. With `plain`, punctuation parts words as a blank does."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    if plain:
        data = _PLAIN[data]
        # Typographic quotes, dashes and bullets (U+2000 to U+203F) start with these two bytes.
        at = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
        data[at] = data[at + 1] = data[at + 2] = 0x20
    is_word = ~_SPACE[data]
    begins, ends = is_word.copy(), is_word.copy()
    begins[1:] &= ~is_word[:-1]
    ends[:-1] &= ~is_word[1:]
    # A text's edges also part words: the next document's first word is a word of its own.
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    begins[edges] = is_word[edges]
    ends[edges - 1] = is_word[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power(_BASE, len(data)), dtype=np.uint64, out=total[1:])
    hashes = mix((total[end] - total[start]) * _power(_INVERSE, len(data) + 1)[start])
    return Words(data, offsets, start, end, np.searchsorted(start, offsets), hashes)


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each key, from batches sorted by it; one group is in memory at a time."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for low, high in zip(cuts, cuts[1:], strict=False):
            if low == high:
                continue
            if held and keys[low] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(low, high - low))
            last = keys[low]
    if held:
        yield pa.Table.from_batches(held)
