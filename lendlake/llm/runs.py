"""Hashes of all words of many texts at once, in numpy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

SPACES = (32, *range(9, 14))
# Random numbers by place in the word and byte: their sum is the word's hash, so
# two different words share one with a chance of 2 ** -64.  In longer words every piece of 64
# bytes is weighted by the next power of an odd number.
_TABLE = np.random.default_rng(20).integers(0, 1 << 64, 64 * 256, dtype=np.uint64)
_WEIGHT = np.uint64(0x9E3779B97F4A7C15)


class Runs(NamedTuple):
    """Words of several texts in order: 64-bit hash, last two bytes, number of the text."""

    hashes: np.ndarray
    endings: np.ndarray
    owner: np.ndarray


def word_kinds() -> np.ndarray:
    """Byte classes under which a word is whatever stands between white space."""
    kinds = np.ones(256, np.uint8)
    kinds[list(SPACES)] = 0
    return kinds


def symbol_kinds() -> np.ndarray:
    """Byte classes that also part letters, digits and punctuation."""
    kinds = word_kinds()
    kinds[33:128] = 3
    kinds[ord("0"):ord("9") + 1] = 2
    kinds[ord("A"):ord("Z") + 1] = kinds[ord("a"):ord("z") + 1] = 1
    return kinds


def runs_of(texts: list[str], kinds: np.ndarray, lower: bool) -> Runs:
    """Runs of bytes of one kind other than 0; ``lower`` folds A-Z."""
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = b" " + b" ".join(raw) + b" "
    data = np.frombuffer(data.lower() if lower else data, np.uint8)
    kind = kinds[data]
    bounds = np.append(0, np.flatnonzero(np.diff(kind)) + 1).astype(np.int32)
    ends = np.append(bounds[1:], np.int32(len(data)))
    place = np.arange(len(data), dtype=np.int32) - np.repeat(bounds, ends - bounds)
    values = _TABLE.take((place & 63) << 8 | data)
    if (longest := int((ends - bounds).max())) > 64:
        powers = np.full(longest // 64 + 1, _WEIGHT)
        powers[0] = 1  # so that a word's hash doesn't depend on the words beside it
        values *= np.cumprod(powers)[place >> 6]
    run = kind[bounds] > 0
    hashes, bounds, ends = np.add.reduceat(values, bounds)[run], bounds[run], ends[run]
    before = np.where(ends - bounds > 1, data[ends - 2], 0).astype(np.uint16)
    begins = np.cumsum([1] + [len(r) + 1 for r in raw[:-1]])
    return Runs(hashes, before << np.uint16(8) | data[ends - 1],
                np.searchsorted(begins, bounds, side="right") - 1)


def bucket(hashes: np.ndarray, bits: int, salt: int = 0) -> np.ndarray:
    """Numbers of ``bits`` bits, spread anew for every ``salt``."""
    mixed = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15 + 2 * salt)
    return (mixed >> np.uint64(64 - bits)).astype(np.int64)
