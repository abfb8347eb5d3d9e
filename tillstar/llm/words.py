"""Words of Arrow text columns as 64-bit hashes, computed over whole byte blocks with numpy.

A word's hash is a polynomial in its lower-cased bytes, taken from running
sums over the block, so the cost per byte does not depend on word lengths.
Two different words share a hash with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19
_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Everything in ASCII but letters and digits; other bytes belong to letters.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    x = np.asarray(x, _U)
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_LETTER = mix64(np.arange(1, 257, dtype=_U) * _U(0xD1B54A32D192ED03))
_LETTER[65:91] = _LETTER[97:123]  # A-Z count as a-z
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, _U)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


@dataclass
class Words:
    """The words of some consecutive rows.

    ``hashes``, ``starts`` and ``ends`` (byte positions in ``data``) have one
    entry per word; row i has the words from ``rows[i]`` to ``rows[i + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    _sums: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.rows)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), self.counts())

    def prefixes(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the first ``size`` bytes of the words that are longer, and those words' indexes."""
        at = np.flatnonzero(self.ends - self.starts > size)
        s = self.starts[at]
        return mix64((self._sums[s + size] - self._sums[s]) * _power(_INVERSE, len(self._sums))[s]), at


def byte_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive rows of a text column as (first row, bytes, row offsets).

    A block holds about ``block_bytes``, or one longer text whole. Null is empty.
    """
    text = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = text.buffers()
    offsets = np.frombuffer(offsets, np.int64)[text.offset : text.offset + len(text) + 1] if len(text) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(text):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last
    pa.default_memory_pool().release_unused()  # Python workers live on between tasks


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACE) -> Words:
    """Hash the maximal runs of bytes that are no separators; a word never crosses rows."""
    n = len(data)
    inside = np.zeros(n + 2, bool)
    np.logical_not(separators[data], out=inside[1 : n + 1])
    begins = inside[1 : n + 1] & ~inside[:n]
    stops = inside[1 : n + 1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < n)]
    begins[edges] = inside[edges + 1]
    stops[edges - 1] = inside[edges]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    sums = np.zeros(n + 1, _U)
    np.cumsum(_LETTER[data] * _power(_BASE, n), out=sums[1:])
    hashes = mix64((sums[ends] - sums[starts]) * _power(_INVERSE, n + 1)[starts])
    return Words(data, offsets, hashes, starts, ends, np.searchsorted(starts, offsets), sums)


def runs(w: Words, size: int, skip: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` words in a row (with ``skip`` words left out between each two), and their rows.

    Runs never cross rows.
    """
    step, row = 1 + skip, w.row_of_word()
    reach = (size - 1) * step
    n = max(0, len(w.hashes) - reach)
    out = np.full(n, size + 31 * skip, _U)
    for k in range(size):
        out = mix64(out * _U(0x2545F4914F6CDD1D) + w.hashes[k * step : k * step + n])
    whole = row[:n] == row[reach : reach + n]
    return out[whole], row[:n][whole]


def shingle_sets(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingles, sorted: (hashes, row offsets).

    A row with fewer than ``size`` words has the whole sequence as its one
    shingle; a row without words has none.
    """
    hashes, row = runs(w, size)
    counts = w.counts()
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = np.array([_sequence(w.hashes[w.rows[i] : w.rows[i + 1]]) for i in short], _U)
        hashes, row = np.concatenate([hashes, whole]), np.concatenate([row, short])
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    hashes, row = hashes[new], row[new]
    return hashes, np.searchsorted(row, np.arange(len(counts) + 1))


def _sequence(hashes: np.ndarray) -> int:
    out = np.array([len(hashes) + 7], _U)
    for h in hashes:
        out = mix64(out * _U(0x2545F4914F6CDD1D) + h)
    return int(out[0])
