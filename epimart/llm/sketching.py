"""Similarity sketches of sets whose every coordinate is filled, however small the set.

Each round throws every element of a set into a hashed bin with a hashed value; a bin keeps the smallest value of the
first round that reached it. A large set fills all bins in one round, so an element is hashed once instead of once per
coordinate. After as many hashed rounds as there are bins, round ``i`` throws everything into bin ``i``, which
guarantees that no bin stays empty. Two sets agree in a coordinate with a probability equal to their Jaccard
similarity, and the share of equal coordinates is as concentrated as with independent hash functions.
"""

from __future__ import annotations

import numpy as np

from epimart.llm.textkit import mix

EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_VALUE = np.uint64((1 << 52) - 1)


def throw(sketch: np.ndarray, row: np.ndarray, items: np.ndarray, turn: int) -> None:
    """Play one round: put ``items`` (hashes) of the sets ``row`` into bins of ``sketch`` that earlier rounds left."""
    bins = sketch.shape[1]
    value = mix(items + np.uint64((turn + 1) * 0xD1342543DE82EF95 % (1 << 64)))
    place = (value >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32) if turn < bins else np.full(len(items), turn - bins, np.uint64)
    value &= _VALUE  # the bin follows from the bits above
    value |= np.uint64(turn) << np.uint64(52)
    np.minimum.at(sketch.reshape(-1), row * bins + place.astype(np.int64), value)


def fill(sketch: np.ndarray, items: np.ndarray, bounds: np.ndarray, first_turn: int = 0) -> None:
    """Play rounds from ``first_turn`` until every bin of every non-empty set is filled.

    ``items[bounds[i]:bounds[i + 1]]`` are the hashes of set ``i``; repeated elements change nothing.
    """
    open_sets = np.flatnonzero(np.diff(bounds) > 0)
    for turn in range(first_turn, 2 * sketch.shape[1]):
        open_sets = open_sets[(sketch[open_sets] == EMPTY).any(axis=1)]
        if not len(open_sets):
            return
        counts = bounds[open_sets + 1] - bounds[open_sets]
        ends = np.cumsum(counts)
        position = np.arange(ends[-1]) + np.repeat(bounds[open_sets] - (ends - counts), counts)
        throw(sketch, np.repeat(open_sets, counts), items[position], turn)


def new_sketch(sets: int, bins: int) -> np.ndarray:
    return np.full((sets, bins), EMPTY, dtype=np.uint64)


def band_keys(sketch: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per set and band of ``rows`` coordinates; equal where all coordinates of the band are."""
    keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(sketch), 1))
    for r in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + sketch[:, r : bands * rows : rows])
    return keys.view(np.int64)
