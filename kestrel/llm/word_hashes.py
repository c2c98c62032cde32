"""Hashes of words and of runs of words, for whole batches of texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

#: Texts are handled in slices of about this many bytes, which bounds the arrays in memory.
SLICE_BYTES = 2_000_000
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2 ** 64
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def slices(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray]]:
    """Yield ``(first row, words, hashes, edges)``: row ``first + i`` has the words
    ``edges[i]:edges[i + 1]``.  Words are runs of characters other than space, tab, line feed,
    vertical tab, form feed and carriage return; NULL has none.  ``lower`` folds A-Z first."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(sizes, (sizes[row - 1] if row else 0) + SLICE_BYTES, "right")))
        part = texts.slice(row, stop - row)
        split = pc.ascii_split_whitespace(pc.ascii_lower(part) if lower else part)
        words = split.flatten()
        real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
        edges = np.concatenate(([0], np.cumsum(real)))[split.offsets.to_numpy() - split.offsets[0].as_py()]
        words = words.filter(pa.array(real))
        coded = words.dictionary_encode()
        distinct = np.fromiter(map(xxh3_64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
        hashes = distinct[coded.indices.to_numpy(zero_copy_only=False)] if len(words) else np.empty(0, np.uint64)
        yield row, words, hashes, edges
        row = stop
        del part, split, words, coded
    pa.default_memory_pool().release_unused()  # else the process keeps it, also through later work


def windows(hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    """Hash of each run of words ``starts[i]:starts[i] + lengths[i]``; equal runs have equal hashes."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * _powers(_BASE, len(hashes)), dtype=np.uint64)))
    shift = _powers(_INVERSE, len(hashes) + 1)
    return mix((sums[starts + lengths] - sums[starts]) * shift[starts] + np.asarray(lengths, np.uint64))
