"""MinHash signatures for all subsequences of a text, without computing each one separately.

In the Cartesian tree of a text's token hashes, every subsequence that lies within a node's subtree and contains the
node has that node's hash as its MinHash. One such compact window represents all of them (Peng, Wang and Deng,
"Near-Duplicate Sequence Search at Scale for Large Language Model Memorization Evaluation", 2023). A text of n tokens
has about 2n / t compact windows that contain a subsequence of length t.
"""

from typing import NamedTuple

import numpy as np
from xxhash import xxh64_intdigest

_LOW_32_MASK = np.uint64(0xFFFFFFFF)
# An odd multiplier and its inverse modulo 2 ** 32.
_SCRAMBLE = 0x9E3779B1
_UNSCRAMBLE = pow(_SCRAMBLE, -1, 1 << 32)


class Signatures(NamedTuple):
    """Parallel arrays: all subsequences starting at positions `first` through `last` share `signature`."""

    first: np.ndarray
    last: np.ndarray
    signature: np.ndarray


def odd_multipliers(namespace: str, count: int) -> np.ndarray:
    """Return deterministic pseudo-random odd multipliers, each of which permutes the 64-bit hash space."""
    return np.array(
        [xxh64_intdigest(namespace.encode(), seed) | 1 for seed in range(count)],
        np.uint64,
    )


def compact_windows(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, span: int
) -> np.ndarray:
    """Find the nodes whose subtrees have at least `span` tokens in the Cartesian tree of each text `[start, end)`.

    Returns the rows `left`, `center` and `right`: each node's position (`center`) and subtree bounds, sorted by
    position. All trees are built top-down, one level at a time. The low 32 bits of each hash are replaced by its
    scrambled position, which locates each minimum and keeps the tree shallow when a text repeats one token.
    """
    priorities = np.append(hashes, _LOW_32_MASK).astype("<u8", copy=False)
    priorities.view("<u4")[::2] = (
        np.arange(len(priorities), dtype=np.uint32) * _SCRAMBLE
    )
    # Subtrees are listed from right to left, so that `reduceat` skips the gaps between them.
    left = starts[::-1]
    right = ends[::-1]
    nodes = [np.zeros((3, 0), np.int64)]
    while (is_long_enough := right - left >= span).any():
        left = left[is_long_enough]
        right = right[is_long_enough]
        min_priority = np.minimum.reduceat(priorities, _interleave(left, right))[::2]
        center = (min_priority * _UNSCRAMBLE & _LOW_32_MASK).astype(np.int64)
        nodes.append(np.stack([left, center, right]))
        left = _interleave(center + 1, left)
        right = _interleave(right, center)
    windows = np.concatenate(nodes, axis=1)
    return windows[:, np.argsort(windows[1])]


def band_signatures(
    tokens: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    span: int,
    multipliers: np.ndarray,
) -> Signatures:
    """Group the subsequences of `span` tokens by their MinHash values under all hash functions of one LSH band.

    Each function's compact windows partition the start positions into intervals. Intersecting those intervals across
    the functions gives the ranges in which every MinHash is constant.
    """
    intervals = []
    for multiplier in multipliers:
        hashes = tokens * multiplier
        left, center, right = compact_windows(hashes, starts, ends, span)
        first, last = np.maximum(left, center - span + 1), np.minimum(
            center, right - span
        )
        intervals.append(Signatures(first, last, hashes[center]))

    first = np.sort(
        np.concatenate([minhashes.first for minhashes in intervals]), kind="stable"
    )
    first = first[np.diff(first, prepend=-1) > 0]
    covering = [
        (minhashes, np.searchsorted(minhashes.first, first, "right") - 1)
        for minhashes in intervals
    ]
    last = np.min([minhashes.last[idx] for minhashes, idx in covering], axis=0)
    signature = np.sum(
        [minhashes.signature[idx] for minhashes, idx in covering],
        axis=0,
        dtype=np.uint64,
    )

    is_boundary = np.ones(len(first) + 1, bool)
    is_boundary[1:-1] = (signature[1:] != signature[:-1]) | (first[1:] != last[:-1] + 1)
    return Signatures(
        first[is_boundary[:-1]], last[is_boundary[1:]], signature[is_boundary[:-1]]
    )


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    return np.column_stack([even, odd]).ravel()
