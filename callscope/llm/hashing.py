"""Vectorised hashing of text bytes and words, for use inside Arrow tasks.

Texts of one Arrow batch are treated as one byte array, so that numpy works on
long arrays whatever the length of the single texts.  All hashes are 64 bits
wide and the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Odd multiplier of the positional hashes and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
#: The most bytes whose words are hashed together.
PIECE_BYTES = 1 << 19

#: One random 64-bit value for each byte.
BYTE_VALUES = np.random.default_rng(20_260_302).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]
#: Words are runs of bytes other than the space and 0x09 to 0x0D.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Looser words also end at ASCII punctuation.
IS_MARK = IS_SPACE.copy()
IS_MARK[[b for b in range(33, 127) if not chr(b).isalnum()]] = True


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.empty(size, dtype=np.uint64)
    out[0] = 1
    filled, step = 1, base
    while filled < size:
        take = min(filled, size - filled)
        out[filled:filled + take] = out[:take] * np.uint64(step)
        filled, step = filled + take, step * step % (1 << 64)
    return out


def powers(size: int, inverse: bool = False) -> np.ndarray:
    """``BASE ** i`` (or of its inverse) for i below ``size``, modulo 2**64."""
    room = 1 << max(20, int(size - 1).bit_length())
    return _powers(BASE_INVERSE if inverse else BASE, room)[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the bounds of its texts; null is an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if len(column) == 0 or data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def blocks(bounds: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``most`` bytes together; a longer text makes a range of its own."""
    first, rows = 0, len(bounds) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most, side="right")) - 1)
        yield first, last
        first = last


def word_hashes(data: np.ndarray, bounds: np.ndarray,
                separators: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word, A-Z lower-cased; returns hashes and each text's bounds among them."""
    hashes, places, at = [], [], 0
    is_space, values_of = separators[data], np.where(separators, np.uint64(0), LOWER_VALUES)
    while at < len(data):
        end = min(at + PIECE_BYTES, len(data))
        if end < len(data):  # never cut inside a word
            back = np.flatnonzero(is_space[at:end][::-1])
            if len(back):
                end -= int(back[0])
            else:
                ahead = np.flatnonzero(is_space[end:])
                end = end + int(ahead[0]) if len(ahead) else len(data)
        piece, space = data[at:end], is_space[at:end]
        starts = ~space
        starts[1:] &= space[:-1]
        inside = bounds[np.searchsorted(bounds, at):np.searchsorted(bounds, end)] - at
        starts[inside] = ~space[inside]
        starts = np.flatnonzero(starts)
        if len(starts):
            values = values_of[piece]
            values *= powers(len(piece))
            hashes.append(np.add.reduceat(values, starts) * powers(len(piece), inverse=True)[starts])
            places.append(starts + at)
        at = end
    if not hashes:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(bounds), dtype=np.int64)
    return mix(np.concatenate(hashes)), np.searchsorted(np.concatenate(places), bounds)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` words of a text; a shorter text is one shingle, an empty one has none."""
    lengths = np.diff(bounds)
    counts = np.where(lengths >= size, lengths - size + 1, np.minimum(lengths, 1))
    out_bounds = np.concatenate(([0], np.cumsum(counts)))
    if len(words) >= size:
        rolled = np.zeros(len(words) - size + 1, dtype=np.uint64)
        for i in range(size):
            rolled *= np.uint64(BASE)
            rolled += words[i:len(words) - size + 1 + i]
    else:
        rolled = np.zeros(0, dtype=np.uint64)
    full = np.zeros(len(words) + 1, dtype=np.int64)  # +1 where a text's valid starts begin, -1 behind them
    long_enough = lengths >= size
    np.add.at(full, bounds[:-1][long_enough], 1)
    np.add.at(full, bounds[1:][long_enough] - size + 1, -1)
    valid = np.cumsum(full[:-1])[:len(rolled)] > 0
    out = np.empty(out_bounds[-1], dtype=np.uint64)
    short = np.flatnonzero((lengths > 0) & ~long_enough)
    is_short = np.zeros(len(out), dtype=bool)
    is_short[out_bounds[short]] = True
    out[~is_short] = rolled[valid]
    for i in short:
        value = int(lengths[i])
        for w in words[bounds[i]:bounds[i + 1]]:
            value = (value * BASE + int(w)) % (1 << 64)
        out[out_bounds[i]] = value
    return mix(out), out_bounds
