"""Vectorised word scanning over the UTF-8 bytes of whole Arrow text columns.

Texts are never turned into Python word lists: word borders, word hashes and
n-gram hashes come from numpy passes over the column's own byte buffer, in
slices of about ``SLICE_BYTES`` so that memory stays flat whatever the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_SPACES = (0x20, *range(0x09, 0x0E))


@dataclass(frozen=True)
class Alphabet:
    """Which bytes belong to words; A-Z are read as a-z when ``fold`` is set."""

    word_bytes: bytes
    fold: bool = True


#: Words are runs of anything but ASCII white space.
SPACED = Alphabet(bytes(b for b in range(256) if b not in _SPACES))
SPACED_CASED = Alphabet(SPACED.word_bytes, fold=False)
#: Words are runs of ASCII letters and digits and of any non-ASCII character.
ALPHANUMERIC = Alphabet(bytes(b for b in range(256) if b >= 0x80 or chr(b).isalnum()))


@dataclass
class Words:
    """Words of some consecutive texts: byte borders in ``data``, hashes, and the first word of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # n_texts + 1 positions in the arrays above


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and its n + 1 text borders; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    body = column.buffers()[2]
    return (np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)), offsets


def slices(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``most`` bytes, or of one longer text."""
    at, n = 0, len(offsets) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield at, min(to, n)
        at = min(to, n)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: every input bit reaches every output bit."""
    x = (x ^ (x >> _U(33))) * _U(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> _U(33))) * _U(0xC4CEB9FE1A85EC53)
    return x ^ (x >> _U(33))


@lru_cache(maxsize=8)
def _byte_table(alphabet: Alphabet) -> tuple[np.ndarray, np.ndarray]:
    inside = np.zeros(256, bool)
    inside[list(alphabet.word_bytes)] = True
    value = mix(np.arange(1, 257, dtype=np.uint64))
    if alphabet.fold:
        value[65:91] = value[97:123]
    return inside, np.where(inside, value, _U(0))


_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            table = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers[0], _powers[1]


def words(data: np.ndarray, offsets: np.ndarray, alphabet: Alphabet) -> Words:
    """Every word of the texts between the given borders; a word never crosses a text border."""
    body, borders = data[offsets[0]:offsets[-1]], offsets - offsets[0]
    inside_of, value_of = _byte_table(alphabet)
    inside = np.zeros(len(body) + 2, bool)
    inside[1:-1] = inside_of[body]
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    inner = borders[(borders > 0) & (borders < len(body))]
    begins[inner] = inside[1:-1][inner]
    stops[inner - 1] = inside[1:-1][inner - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    if len(starts):
        up, down = _power_tables(len(body))
        sums = np.add.reduceat(value_of[body] * up[:len(body)], starts)
        hashes = mix(sums * down[starts])
    else:
        hashes = np.zeros(0, np.uint64)
    return Words(body, starts, ends, hashes, np.searchsorted(starts, borders))


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash for every run of ``n`` consecutive words (text borders are the caller's matter)."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        total = total * _U(_BASE) + hashes[k:len(hashes) - n + 1 + k]
    return mix(total + _U(n))


def shingle_sets(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct ``n``-word shingles as sorted hashes, and their n_texts + 1 borders.

    A text of fewer words has its whole word sequence as its only shingle; one
    without words has none.
    """
    counts = np.diff(found.first)
    per_text = np.where(counts >= n, counts - n + 1, (counts > 0).astype(np.int64))
    borders = np.concatenate(([0], np.cumsum(per_text)))
    out = np.zeros(borders[-1], np.uint64)
    all_windows = window_hashes(found.hashes, n)
    full = np.flatnonzero(counts >= n)
    if len(full):
        take = np.repeat(found.first[full] - borders[full], per_text[full])
        spots = _ranges(borders[full], per_text[full])
        out[spots] = all_windows[spots + take]
    for m in range(1, n):
        short = np.flatnonzero(counts == m)
        if len(short):
            out[borders[short]] = window_hashes(found.hashes, m)[found.first[short]]
    for a, b in zip(borders[:-1].tolist(), borders[1:].tolist()):
        if b - a > 1:
            out[a:b].sort()
    fresh = np.ones(len(out), bool)
    fresh[1:] = out[1:] != out[:-1]
    fresh[borders[:-1][per_text > 0]] = True
    kept = np.concatenate(([0], np.cumsum(fresh)))[borders]
    return out[fresh], kept


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each pair, end to end."""
    if not len(starts):
        return np.zeros(0, np.int64)
    before = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)


ranges = _ranges
