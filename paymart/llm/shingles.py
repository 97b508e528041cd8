"""Word shingles and their sketches for batches of texts, in numpy.

Texts are handled as the flat UTF-8 bytes of an Arrow string column. Work runs over slices of
about a megabyte of text, so memory does not depend on the size of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

WORDS = 5
SLICE_BYTES = 1 << 20
COORDINATES = 128

_MULTIPLIER = 0x9E3779B97F4A7C15
_SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Ranges of rows with about ``most`` bytes of text: first row, end row, the bytes, and
    where each text starts in them (with the end as last entry). Null texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def word_spans(inside: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and how many words precede each text.

    ``inside`` marks the bytes that belong to words; no word spans two texts."""
    if not len(inside):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(starts), np.int64)
    change = np.empty(len(inside) + 1, bool)
    change[0], change[-1] = inside[0], inside[-1]
    np.not_equal(inside[1:], inside[:-1], out=change[1:-1])
    borders = starts[1:-1]
    borders = borders[(borders > 0) & (borders < len(inside))]
    joined = np.unique(borders[inside[borders] & inside[borders - 1]])
    edges = np.flatnonzero(change)
    begin, end = (np.insert(side, np.searchsorted(side, joined), joined) for side in (edges[::2], edges[1::2]))
    return begin, end, np.searchsorted(begin, starts)


def _power_table(base: int, size: int) -> np.ndarray:
    """Powers 0 to ``size`` of ``base`` modulo 2**64."""
    table = np.full(size + 1, base, np.uint64)
    table[0] = 1
    return np.cumprod(table, dtype=np.uint64)


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64."""
    return _power_table(_MULTIPLIER, size), _power_table(pow(_MULTIPLIER, -1, 2**64), size)


def _powers_to(size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers; tables for single texts beyond a slice are not kept."""
    return _powers(SLICE_BYTES) if size <= SLICE_BYTES else _powers.__wrapped__(size)


def word_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    up, down = _powers_to(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=total[1:])
    return mix((total[end] - total[begin]) * down[begin])


def shingle_sets(data: np.ndarray, starts: np.ndarray, words: int = WORDS) -> list[np.ndarray]:
    """The sorted distinct shingles of each text, as hashes.

    Words are runs without ASCII white space, with A-Z in lower case. A text with fewer words
    than a shingle has its whole word sequence as the only shingle; one without words none."""
    data = _LOWER[data]
    begin, end, first = word_spans(~_SPACES[data], starts)
    hashes = word_hashes(data, begin, end)
    weights = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words if len(runs) else 0):
        runs += hashes[k : k + len(runs)] * weights[k]
    runs = mix(runs)
    sets = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= words:
            own = np.sort(runs[a : b - words + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif b > a:
            sets.append(mix((hashes[a:b] * weights[: b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            sets.append(runs[:0])
    return sets


def sketches(sets: list[np.ndarray], size: int = COORDINATES) -> np.ndarray:
    """A similarity sketch of ``size`` 16-bit coordinates for each non-empty set.

    Every round throws each element into one hashed bin and the least value stays. A bin that
    is filled in an early round keeps that value, so rounds end as soon as no bin is empty; if
    ``size`` rounds leave gaps, one more round per bin offers it all elements. Two sets agree
    in each coordinate with a probability equal to their similarity, and the share of equal
    coordinates is as concentrated as with independent hash functions."""
    lengths = np.array([len(s) for s in sets])
    owner, items = np.repeat(np.arange(len(sets)), lengths), np.concatenate([*sets, np.zeros(0, np.uint64)])
    empty = np.uint64(2**64 - 1)
    bins = np.full(len(sets) * size, empty)
    for turn in range(2 * size):
        values = mix(items + np.uint64((turn + 1) * _MULTIPLIER % 2**64))
        at = owner * size + ((values % np.uint64(size)).astype(np.int64) if turn < size else turn - size)
        np.minimum.at(bins, at, (values >> np.uint64(8)) | np.uint64(turn << 56))
        open_sets = (bins.reshape(-1, size) == empty).any(axis=1)
        rest = open_sets[owner]
        if not rest.any():
            break
        owner, items = owner[rest], items[rest]
    return mix(bins).astype(np.uint16).reshape(-1, size)
