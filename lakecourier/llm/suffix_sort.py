"""Sort one block of suffixes using a difference cover.

For any two positions there is a common shift, smaller than `PERIOD`, that moves both onto the
cover. Only the suffixes on the cover (three in seven) are sorted bytewise. Any two suffixes can
then be compared by their first seven bytes, with ties broken by two of those precomputed ranks
regardless of the length of the common prefix.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lakecourier.llm.batches import run_starts

PERIOD = 7
DIFFERENCE_COVER = (0, 1, 3)

_SHIFTS = [
    [
        next(
            s
            for s in range(PERIOD)
            if (a + s) % PERIOD in DIFFERENCE_COVER
            and (b + s) % PERIOD in DIFFERENCE_COVER
        )
        for b in range(PERIOD)
    ]
    for a in range(PERIOD)
]


def suffix_ranks(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Rank the suffixes at `starts` by their first `depth` bytes.

    A suffix's rank is the number of strictly smaller suffixes, i.e. its suffix array index, with
    ties sharing the lowest index. Each suffix must be at least `depth` bytes long, and `depth` must
    be at least `PERIOD`.
    """
    padded = np.concatenate([text, np.zeros(PERIOD + 1, np.uint8)])
    sample_idx, sample_ranks = _rank_cover(padded, starts, depth)
    windows = np.ndarray(len(text), ">u8", padded, strides=(1,))
    prefix_ranks = np.unique(
        windows[starts] >> np.uint64(64 - 8 * PERIOD), return_inverse=True
    )[1]

    def build_keys(suffixes: np.ndarray, shift: int) -> np.ndarray:
        return (
            prefix_ranks[suffixes] << 32
            | sample_ranks[shift][sample_idx[starts[suffixes] + shift]]
        )

    # Suffixes in the same residue class sort identically under any of that class's shifts.
    residues = starts % PERIOD
    classes = [np.flatnonzero(residues == a) for a in range(PERIOD)]
    classes = [
        members[np.argsort(build_keys(members, _SHIFTS[a][a]))]
        for a, members in enumerate(classes)
    ]
    keys = [
        {s: build_keys(members, s) for s in set(_SHIFTS[a])}
        for a, members in enumerate(classes)
    ]
    ranks = np.zeros(len(starts), np.int64)
    for a, members in enumerate(classes):
        ranks[members] = sum(
            keys[b][s].searchsorted(keys[a][s]) for b, s in enumerate(_SHIFTS[a])
        )
    return ranks


def min_value_by_rank(ranks: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each element, the minimum of `values` over all elements with the same rank."""
    order = np.argsort(ranks)
    group_starts = run_starts(ranks[order])
    min_values = np.empty_like(values)
    group_sizes = np.diff(group_starts, append=len(order))
    min_values[order] = np.repeat(
        np.minimum.reduceat(values[order], group_starts), group_sizes
    )
    return min_values


def _rank_cover(
    padded: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each cover position's index in sorted order, and the ranks of those indices by shift.

    After a shift of `s` only `depth - s` bytes may be compared, so adjacent suffixes whose longest
    common prefix (LCP) is at least that long get the same rank.
    """
    is_needed = np.zeros(len(padded), bool)
    for shift in range(PERIOD):
        is_needed[starts + shift] = True
    sample = np.flatnonzero(is_needed)
    sample = sample[np.isin(sample % PERIOD, DIFFERENCE_COVER)]
    prefixes = sliding_window_view(padded, depth)[sample]
    order = np.argsort(prefixes.view(f"S{depth}").ravel())
    prefixes = prefixes[order]
    mismatches = prefixes[1:] != prefixes[:-1]
    lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), depth)
    sample_idx = np.zeros(len(padded), np.int32)
    sample_idx[sample[order]] = np.arange(len(sample))
    return sample_idx, [
        np.cumsum(np.append(False, lcp < depth - s)) for s in range(PERIOD)
    ]
