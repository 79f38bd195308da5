"""Word shingling, and exact shingle-based alignment of two excerpts."""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from storepulse.llm.tasks import enumerate_groups, sizes_to_offsets

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Shifts and multipliers of the SplitMix64 finalizer, which makes each input bit affect every output bit.
_MIXING_STEPS = (
    (30, np.uint64(0xBF58476D1CE4E5B9)),
    (27, np.uint64(0x94D049BB133111EB)),
)
# The direction in which each of a match's four bounds moves as the match expands.
_EXPANSION_SIGNS = np.array([-1, 1, -1, 1])


@dataclass(frozen=True)
class SimilarityCriteria:
    """Thresholds for similar passages: at least `min_words` words each, and a minimum shingle Jaccard similarity."""

    min_words: int = 50
    shingle_words: int = 5
    min_similarity: float = 0.8

    @property
    def span(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def max_lacking(self) -> int:
        """The maximum number of shingles in a minimum-length passage that a similar passage can be missing."""
        return math.floor(
            round(self.span * (1 - self.min_similarity) / (1 + self.min_similarity), 9)
        )


class ShingledText(NamedTuple):
    """A text's word shingle hashes (`tokens`) and their byte offsets (`begins` and `ends`)."""

    tokens: np.ndarray
    begins: np.ndarray
    ends: np.ndarray


class Match(NamedTuple):
    """Matching token ranges: `[start, stop)` in the target excerpt and `[source_start, source_stop)` in the source."""

    start: int
    stop: int
    source_start: int
    source_stop: int
    similarity: float = 1.0


def shingle(text: bytes, shingle_words: int) -> ShingledText:
    """Compute the word shingles of UTF-8 text, ignoring differences in case and whitespace."""
    data = np.frombuffer(b" " + text + b" ", np.uint8)
    is_space = (data == ord(" ")) | (
        data - np.uint8(ord("\t")) <= ord("\r") - ord("\t")
    )
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    word_hashes = _hash_words(text.lower(), boundaries[::2], boundaries[1::2])
    num_shingles = max(0, len(word_hashes) - shingle_words + 1)
    tokens = word_hashes[:num_shingles]
    for offset in range(1, shingle_words):
        tokens = tokens * _HASH_MULTIPLIER + word_hashes[offset : offset + num_shingles]
    return ShingledText(
        tokens, boundaries[::2][:num_shingles], boundaries[1::2][shingle_words - 1 :]
    )


def shingle_batch(texts: Sequence[bytes], shingle_words: int) -> Iterator[ShingledText]:
    """Yield the shingles of each text. Batching many short texts is much faster than processing them one by one."""
    tokens, begins, ends = shingle(b" ".join(texts), shingle_words)
    offsets = sizes_to_offsets([len(text) + 1 for text in texts])
    for offset, start, stop in zip(
        offsets, np.searchsorted(begins, offsets), np.searchsorted(ends, offsets[1:])
    ):
        yield ShingledText(
            tokens[start:stop], begins[start:stop] - offset, ends[start:stop] - offset
        )


def find_shared_runs(target: Sequence[int], source: Sequence[int]) -> list[Match]:
    """Return maximal runs of matching tokens that together cover every `target` token found in `source`."""
    source_positions = _index_token_positions(source)
    runs = []
    pos = 0
    while pos < len(target):
        candidates = []
        for source_pos in source_positions.get(target[pos], ()):
            if not candidates or source_pos >= candidates[-1].source_stop:
                candidates.append(_extend_match(target, source, pos, source_pos))
        if candidates:
            runs.append(max(candidates, key=lambda run: run.stop - run.start))
        pos = runs[-1].stop if candidates else pos + 1
    return runs


def find_similar_spans(
    target: Sequence[int],
    source: Sequence[int],
    runs: list[Match],
    span: int,
    min_similarity: float,
) -> list[Match]:
    """Return chains of consecutive `runs` that have at least `span` tokens on both sides and meet `min_similarity`.

    Each result therefore begins and ends with shared text. Chains contained in another result are dropped; the rest
    may overlap, and are sorted by both start and stop.
    """
    if not runs:
        return []
    starts, stops, source_starts, source_stops, _ = zip(*runs)
    [merged] = _with_similarity(
        target,
        source,
        [(min(starts), max(stops), min(source_starts), max(source_stops))],
    )
    if min(merged.stop - merged.start, merged.source_stop - merged.source_start) < span:
        return []
    if merged.similarity >= min_similarity:
        return [merged]

    bounds = np.array([starts, stops, source_starts, source_stops]).T * _EXPANSION_SIGNS
    cumsum = _unshared_prefix_counts(target, source)
    source_cumsum = _unshared_prefix_counts(source, target)
    matches = []
    for first_run in range(len(runs)):
        chains = np.maximum.accumulate(bounds[first_run:]) * _EXPANSION_SIGNS
        start, stop, source_start, source_stop = chains.T
        length = stop - start
        source_length = source_stop - source_start
        is_candidate = (np.minimum(length, source_length) >= span) & (
            stop > (matches[-1].stop if matches else 0)
        )
        if not is_candidate[-1]:
            break
        # Unshared tokens give an upper bound on the similarity, which prunes most chains before exact scoring.
        target_only = cumsum[stop] - cumsum[start]
        source_only = source_cumsum[source_stop] - source_cumsum[source_start]
        max_shared = np.minimum(length - target_only, source_length - source_only)
        is_candidate &= (
            max_shared / (max_shared + target_only + source_only) >= min_similarity
        )
        scored = _with_similarity(target, source, chains[is_candidate].tolist())
        if similar := [match for match in scored if match.similarity >= min_similarity]:
            while matches and matches[-1].start >= similar[-1].start:
                matches.pop()
            matches.append(similar[-1])
    return matches


def count_per_subsequence(flags: np.ndarray, span: int) -> np.ndarray:
    """Count the set flags in each sliding window of length `span`."""
    prefix_sums = sizes_to_offsets(flags)
    return prefix_sums[span:] - prefix_sums[:-span]


def _hash_words(text: bytes, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word to 64 bits by summing its 8-byte chunks, each mixed with its distance to the end of the word."""
    uint64_view = np.ndarray(len(text), "<u8", text + bytes(8), strides=1)
    word_idx, chunk_idx = enumerate_groups((ends - begins + 7) >> 3)
    starts = begins[word_idx] + (chunk_idx << 3)
    remaining_bytes = (ends[word_idx] - starts).view(np.uint64)
    hashes = (
        uint64_view[starts] << ((8 - np.minimum(remaining_bytes, 8)) << 3)
    ) + remaining_bytes * _HASH_MULTIPLIER
    for shift, multiplier in _MIXING_STEPS:
        hashes ^= hashes >> shift
        hashes *= multiplier
    return np.add.reduceat(hashes ^ hashes >> 31, np.flatnonzero(chunk_idx == 0))


def _index_token_positions(tokens: Sequence[int]) -> Mapping[int, Sequence[int]]:
    # Fast path: most excerpts have no duplicate shingles and need no Python loop.
    positions = dict(zip(tokens, zip(range(len(tokens)))))
    if len(positions) < len(tokens):
        positions = defaultdict(list)
        for pos, token in enumerate(tokens):
            positions[token].append(pos)
    return positions


def _extend_match(
    target: Sequence[int], source: Sequence[int], pos: int, source_pos: int
) -> Match:
    offset = source_pos - pos
    start = pos
    stop = pos + 1
    min_start = max(0, -offset)
    max_stop = min(len(target), len(source) - offset)
    while start > min_start and target[start - 1] == source[start - 1 + offset]:
        start -= 1
    while stop < max_stop and target[stop] == source[stop + offset]:
        stop += 1
    return Match(start, stop, start + offset, stop + offset)


def _with_similarity(
    target: Sequence[int], source: Sequence[int], spans: Sequence[Sequence[int]]
) -> Iterator[Match]:
    """Yield each span with its Jaccard similarity, computed incrementally. Each span must contain the previous one."""
    target_set = set()
    source_set = set()
    union = set()
    prev = None
    for start, stop, source_start, source_stop in spans:
        prev = prev or Match(start, start, source_start, source_start)
        added = target[start : prev.start], target[prev.stop : stop]
        source_added = (
            source[source_start : prev.source_start],
            source[prev.source_stop : source_stop],
        )
        target_set.update(*added)
        source_set.update(*source_added)
        union.update(*added, *source_added)
        prev = Match(
            start,
            stop,
            source_start,
            source_stop,
            (len(target_set) + len(source_set) - len(union)) / len(union),
        )
        yield prev


def _unshared_prefix_counts(
    tokens: Sequence[int], other_tokens: Sequence[int]
) -> np.ndarray:
    """Return prefix counts of the tokens missing from `other_tokens`. Duplicates count only at their last position."""
    last_positions = dict(zip(tokens, range(len(tokens))))
    is_unshared = np.zeros(len(tokens), bool)
    is_unshared[
        [last_positions[token] for token in last_positions.keys() - other_tokens]
    ] = True
    return sizes_to_offsets(is_unshared)
