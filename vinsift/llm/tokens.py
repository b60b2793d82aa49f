"""Word and shingle hashes of whole Arrow text columns, computed with numpy.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return, with A-Z lower-cased. Words are identified by 64-bit
hashes: a position-weighted sum of one random number per byte, then mixed. Texts
are handled as one byte buffer per slice, so no Python code runs per word.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5

# Slices hold about this many bytes of text; one longer text is a slice of its own.
SLICE_BYTES = 1 << 21

_U = np.uint64
_STEP = 0x5851F42D4C957F2D      # odd and 5 mod 8: its powers repeat only after 2**62 steps
_SPACES = b" \t\n\x0b\x0c\r"


class Runs(NamedTuple):
    """Values of several texts in one array; text i owns ``values[first[i]:first[i + 1]]``."""

    values: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _byte_values() -> tuple[np.ndarray, np.ndarray]:
    values = mix(np.arange(1, 257, dtype=_U) * _U(0x9E3779B97F4A7C15))
    values[65:91] = values[97:123]
    blank = np.zeros(256, dtype=bool)
    blank[list(_SPACES)] = True
    values[blank] = 0
    return values, blank


_VALUES, _BLANK = _byte_values()
_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_STEP, -1, 1 << 64)
    out = []
    for base in (_STEP, inverse):
        p = np.full(n, base, dtype=_U)
        p[0] = 1
        out.append(np.cumprod(p, dtype=_U))
    return out[0], out[1]


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``max_bytes`` bytes of text each."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(sizes):
        done = int(sizes[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, done + max_bytes, side="right")))
        yield start, stop
        start = stop


def text_bytes(column: pa.Array) -> Runs:
    """The UTF-8 bytes of each text; a null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, dtype=np.uint8)
    return Runs(raw[offsets[0]:offsets[-1]], offsets - offsets[0])


def words(column: pa.Array) -> Runs:
    """Hashes of each text's words, in order."""
    raw, first = text_bytes(column)
    if not len(raw):
        return Runs(np.empty(0, dtype=_U), np.zeros(len(column) + 1, dtype=np.int64))
    blank = _BLANK[raw]
    begins = ~blank
    begins[1:] &= blank[:-1]
    edges = first[:-1][first[:-1] < len(raw)]
    begins[edges] = ~blank[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return Runs(np.empty(0, dtype=_U), np.zeros(len(column) + 1, dtype=np.int64))
    up, down = _powers(1 << max(21, int(len(raw) - 1).bit_length()))
    sums = np.add.reduceat(_VALUES[raw] * up[:len(raw)], starts)
    return Runs(mix(sums * down[starts]), np.searchsorted(starts, first))


def bare_words(column: pa.Array) -> tuple[Runs, np.ndarray]:
    """Hashes of each text's words without punctuation, and the place of each among all words of its text.

    ASCII punctuation and typographic quotes, dashes and bullets are dropped, and so are words of nothing else.
    """
    raw, first = text_bytes(column)
    blank = _BLANK[raw]
    kept = ~blank & ~_PUNCTUATION[raw]
    for i in np.flatnonzero((raw[:-2] == 0xE2) & (raw[1:-1] == 0x80)):
        kept[i:i + 3] = False
    begins = ~blank
    begins[1:] &= blank[:-1]
    edges = first[:-1][first[:-1] < len(raw)]
    begins[edges] = ~blank[edges]
    number = np.concatenate([[0], np.cumsum(begins)])
    stays = kept | blank
    offsets = np.concatenate([[0], np.cumsum(stays)])[first]
    found = words(pa.Array.from_buffers(pa.large_binary(), len(column),
                                        [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(raw[stays])]))
    return found, np.unique(number[1:][kept]) - 1 - np.repeat(number[first[:-1]], np.diff(found.first))


def owners(runs: Runs) -> np.ndarray:
    """The text number of every value."""
    return np.repeat(np.arange(len(runs.first) - 1), np.diff(runs.first))


def shingles(found: Runs, size: int = SHINGLE_WORDS) -> Runs:
    """Hashes of each text's runs of ``size`` words; a shorter text is one run, an empty text none."""
    values, first = found
    n = len(values)
    counts = np.diff(first)
    left = np.repeat(first[1:], counts) - np.arange(n)
    total = np.zeros(n, dtype=_U)
    for j in range(size):
        term = np.zeros(n, dtype=_U)
        term[:n - j] = values[j:] * _U(pow(0x9E3779B97F4A7C15, 2 * j + 1, 1 << 64))
        total += np.where(left > j, term, _U(0))
    opens = left >= size
    short = first[:-1][(counts > 0) & (counts < size)]
    opens[short] = True
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return Runs(mix(total[opens]), np.concatenate(([0], np.cumsum(made))))


def distinct(runs: Runs) -> Runs:
    """Each text's distinct values, ascending."""
    parts = [np.unique(runs.values[a:b]) for a, b in zip(runs.first[:-1], runs.first[1:])]
    sizes = np.fromiter((len(p) for p in parts), dtype=np.int64, count=len(parts))
    values = np.concatenate(parts) if parts else runs.values[:0]
    return Runs(values, np.concatenate(([0], np.cumsum(sizes))))


def sum_runs(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values`` (one row per value) over each text; zero for texts without values."""
    out = np.zeros((len(first) - 1,) + values.shape[1:], dtype=values.dtype)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        out[full] = np.add.reduceat(values, first[full], axis=0)
    return out


def list_column(runs: Runs, dtype=np.int64) -> pa.Array:
    """An Arrow list column with one list per text."""
    return pa.ListArray.from_arrays(pa.array(runs.first.astype(np.int32)), pa.array(runs.values.view(dtype)))
