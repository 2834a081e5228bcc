"""Exact comparison of word sequences by edit distance and weighted common subsequence."""

from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np

from footfall.llm.arrays import bounds, portions, find_run_offsets
from footfall.llm.words import window_hashes

SequencePair = tuple[np.ndarray, np.ndarray]

_FIRST_SLACK = 4
_PIECE_WORDS, _ANCHOR_WORDS = 128, 3
_CELLS_AT_ONCE = 1 << 16
_FAR = 1 << 29


def max_allowed_edits(longer_lengths: np.ndarray, similarity: float) -> np.ndarray:
    """Return the maximum edit distance at which pairs of these lengths still meet the ``similarity`` threshold."""
    return np.floor(longer_lengths * (1 - similarity) + 1e-9).astype(np.int64)


def are_similar(pairs: Sequence[SequencePair], similarity: float) -> np.ndarray:
    """Return, for each pair, whether ``1 - edit distance / longer length`` is at least ``similarity``.

    Common prefixes and suffixes are trimmed, and pairs with too few shared words are pruned. A piecewise alignment in
    a narrow band then confirms most true matches. The remaining pairs are aligned in full, widening the band until it
    covers every alignment within the edit budget, so the result is exact.
    """
    max_edits = max_allowed_edits(
        np.array([max(map(len, pair)) for pair in pairs]), similarity
    )
    pairs = [_trim_common_affixes(*sorted(pair, key=len)) for pair in pairs]
    short_lens, long_lens = (
        np.array([len(pair[side]) for pair in pairs], np.int64) for side in (0, 1)
    )
    # Each additional diagonal an alignment reaches costs one more insertion and one more deletion.
    max_slack = (max_edits - (long_lens - short_lens)) // 2
    is_similar = np.zeros(len(pairs), bool)
    pending, slack = np.flatnonzero(max_slack >= 0), _FIRST_SLACK
    common_counts = np.array(
        [_count_common_words(*pairs[index]) for index in pending], np.int64
    )
    pending = pending[long_lens[pending] - common_counts <= max_edits[pending]]
    if len(pending):
        is_similar[pending] = (
            _compute_piecewise_distances([pairs[index] for index in pending], slack)
            <= max_edits[pending]
        )
        pending = pending[~is_similar[pending]]
    while len(pending):
        slack = min(slack * 4, max_slack[pending].max())
        is_similar[pending] = (
            compute_banded_distances([pairs[index] for index in pending], slack)
            <= max_edits[pending]
        )
        pending = pending[~is_similar[pending] & (max_slack[pending] > slack)]
    return is_similar


def _compute_piecewise_distances(
    pairs: Sequence[SequencePair], slack: int
) -> np.ndarray:
    """Return an upper bound on each edit distance. Batching a long pair's segments takes far fewer iterations."""
    segments = [
        [sorted(segment, key=len) for segment in _split_at_anchors(*pair)]
        for pair in pairs
    ]
    distances = compute_banded_distances(list(chain.from_iterable(segments)), slack)
    return np.add.reduceat(
        distances, bounds([len(pair_segments) for pair_segments in segments])[:-1]
    )


def _split_at_anchors(
    shorter: np.ndarray, longer: np.ndarray
) -> Iterator[SequencePair]:
    """Split both sequences at shared n-grams, choosing the match closest to the previous split's diagonal."""
    start = other_start = 0
    if splits := range(_PIECE_WORDS, len(shorter) - _PIECE_WORDS, _PIECE_WORDS):
        anchors, other_anchors = (
            window_hashes(text.astype(np.uint64), _ANCHOR_WORDS)
            for text in (shorter, longer)
        )
        lookahead = len(longer) - len(shorter) + _PIECE_WORDS
        for split in splits:
            expected = other_start + split - start
            matches = other_start + np.flatnonzero(
                other_anchors[other_start : expected + lookahead] == anchors[split]
            )
            if len(matches):
                other_split = matches[np.abs(matches - expected).argmin()]
                yield shorter[start:split], longer[other_start:other_split]
                start, other_start = split, other_split
    yield shorter[start:], longer[other_start:]


def _trim_common_affixes(shorter: np.ndarray, longer: np.ndarray) -> SequencePair:
    for _ in range(2):
        prefix_len = (shorter != longer[: len(shorter)]).tobytes().find(1) % (
            len(shorter) + 1
        )
        shorter = shorter[prefix_len:][::-1]
        longer = longer[prefix_len:][::-1]
    return shorter, longer


def _count_common_words(first: np.ndarray, second: np.ndarray) -> int:
    """Return the size of the multiset intersection, an upper bound on the matches in any alignment."""
    words, counts = np.unique(first, return_counts=True)
    second_sorted = np.sort(second)
    return np.minimum(
        counts,
        second_sorted.searchsorted(words, "right") - second_sorted.searchsorted(words),
    ).sum()


def compute_banded_distances(pairs: Sequence[SequencePair], slack: int) -> np.ndarray:
    """Return an upper bound on the edit distance of each (shorter, longer) pair.

    The bound is exact if an optimal alignment stays within ``slack`` diagonals of those between the start and end
    corners of the DP matrix. Pairs of similar shape are batched, and their bands are filled together row by row.
    """
    heights = np.array([len(first) for first, _ in pairs])
    widths = np.array([len(second) for _, second in pairs]) - heights + 2 * slack + 1
    shape_keys = [np.log2(widths).astype(int), np.log2(heights + 1).astype(int)]
    order = np.lexsort([-heights, *shape_keys])
    distances = np.empty(len(pairs), np.int64)
    for start, stop in pairwise(find_run_offsets(*(key[order] for key in shape_keys))):
        group = order[start:stop]
        for chunk in portions(widths[group], _CELLS_AT_ONCE):
            distances[group[chunk]] = _align(
                [pairs[index] for index in group[chunk]], slack
            )
    return distances


def _align(pairs: Sequence[SequencePair], slack: int) -> np.ndarray:
    """Fill the DP bands of pairs sorted by descending height. A band is no longer updated after its last row."""
    heights = np.array([len(first) for first, _ in pairs])
    end_offsets = np.array([len(second) for _, second in pairs]) - heights + slack
    width = end_offsets.max() + slack + 1
    row_words = np.zeros((len(pairs), heights[0]), pairs[0][0].dtype)
    col_words = np.zeros((len(pairs), heights[0] + width), row_words.dtype)
    for index, (first, second) in enumerate(pairs):
        row_words[index, : len(first)] = first
        col_words[index, slack : slack + len(second)] = second

    # Each cell stores its distance minus its offset in the band, so insertions reduce to a running minimum.
    bands = np.full((len(pairs), width), -slack, np.int32)
    bands[:, :slack] = _FAR
    for row, n_active in enumerate(
        np.searchsorted(-heights, -np.arange(heights[0])).tolist()
    ):
        prev_row = bands[:n_active]
        cells = prev_row + (
            col_words[:n_active, row : row + width] != row_words[:n_active, row, None]
        )
        np.minimum(cells[:, :-1], prev_row[:, 1:] + 2, out=cells[:, :-1])
        np.minimum.accumulate(cells, axis=1, out=prev_row)
    return bands[np.arange(len(pairs)), end_offsets] + end_offsets


def max_common_subsequence_weight(
    query: np.ndarray, weights: np.ndarray, text: np.ndarray
) -> float:
    """Return the maximum total weight of a common subsequence of ``query`` and ``text``."""
    best = np.zeros(len(text) + 1)
    for word, weight in zip(query.tolist(), weights.tolist()):
        np.maximum.accumulate(
            np.maximum(best[1:], best[:-1] + weight * (text == word)), out=best[1:]
        )
    return best[-1]
