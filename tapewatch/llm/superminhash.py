"""SuperMinHash signatures of sets of 64-bit hashes.

Every element of a set walks through its own random permutation of the m
signature places.  In step j it offers the value j + r, with r in [0, 1), to the
place that its permutation names.  A place keeps its least offer, so a place
filled in one step cannot change in a later one, and the walk ends as soon as
every place is filled: after one or two steps for a set much larger than m.
The places of one set are correlated, which makes the share of equal places a
less variable estimate of the Jaccard similarity than independent MinHash.
"""

from __future__ import annotations

import numpy as np

from tapewatch.llm.words import mix

EMPTY = np.iinfo(np.uint64).max
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)
_SEEDS = mix(np.arange(1, 1025, dtype=np.uint64))


def _draws(elements: np.ndarray, step: int) -> np.ndarray:
    """A fresh random 64-bit value for each element, which must be well mixed itself."""
    x = elements ^ _SEEDS[step]
    x *= _STEP
    x ^= x >> np.uint64(32)
    x *= _STEP
    x ^= x >> np.uint64(29)
    return x


def signature(elements: np.ndarray, places: int) -> np.ndarray:
    """The signature of a non-empty set, as one 64-bit value for each place."""
    held = np.full(places, EMPTY, np.uint64)
    order = previous = None
    rows = np.arange(len(elements))
    for j in range(places):
        draw = _draws(elements, j)
        pick = ((draw >> np.uint64(32)) * np.uint64(places - j) >> np.uint64(32)).astype(np.int64) + j
        if j == 0:
            target = pick
        else:
            if order is None:  # each element's permutation, after the first swap
                order = np.empty((len(elements), places), np.int16)
                order[:] = np.arange(places)
                order[rows, previous] = 0
            target = order[rows, pick]
            order[rows, pick] = order[:, j]
        previous = pick
        free = held[target] == EMPTY
        # The step leads the offer; the low bits of the draw are its random part.
        offers = (np.uint64(j) << np.uint64(32)) | (draw[free] & np.uint64(0xFFFFFFFF))
        np.minimum.at(held, target[free], offers)
        if held.max() != EMPTY:
            break
    return held


def bands(signatures: np.ndarray, rows: int) -> np.ndarray:
    """One hash for each band of ``rows`` places, for a matrix with a signature in each row."""
    out = np.zeros((len(signatures), signatures.shape[1] // rows), np.uint64)
    for k in range(rows):
        out = mix(out + signatures[:, k::rows] + np.uint64(k + 1))
    return mix(out + np.arange(out.shape[1], dtype=np.uint64) * _STEP)
