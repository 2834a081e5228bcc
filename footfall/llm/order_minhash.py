"""Order MinHash, after Marçais et al., "Locality-sensitive hashing for the edit distance" (2019)."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from footfall.llm.arrays import bounds, splitmix64, concat_ranges, find_run_offsets
from footfall.llm.words import window_hashes

_RANKS_PER_BATCH = 1 << 18
_FEWEST_SKETCHES, _MANY_SKETCHES = 16, 512


@dataclass(frozen=True)
class OrderMinHash:
    """Computes sketches that match only if two texts share shingles with the same multiplicity and relative order.

    Each of the ``sketches`` hash functions selects the ``picks`` shingles with the smallest hashes. A shingle is
    ``shingle_words`` words labelled with its occurrence number. A sketch hashes the selected shingles in text order.
    """

    shingle_words: int = 5
    picks: int = 2
    sketches: int = 48

    @classmethod
    def for_similarity(
        cls, similarity: float, false_negative_rate: float = 0.03
    ) -> "OrderMinHash":
        """Choose enough sketches to detect pairs at exactly this edit similarity, assuming scattered edits.

        ``false_negative_rate`` is the target probability that such a pair shares no sketch. A similarity of 0.8 needs
        90 sketches; low thresholds fall back to a single pick per sketch.
        """
        intact_prob = similarity**cls.shingle_words
        jaccard = min(intact_prob / (2 - intact_prob), 0.5)
        n_one_pick, n_two_picks = (
            math.ceil(math.log(false_negative_rate) / math.log1p(-(jaccard**picks)))
            for picks in (1, 2)
        )
        picks, sketches = (
            (2, n_two_picks) if n_two_picks <= _MANY_SKETCHES else (1, n_one_pick)
        )
        return cls(picks=picks, sketches=max(sketches, _FEWEST_SKETCHES))

    @cached_property
    def _seeds(self) -> np.ndarray:
        return splitmix64(np.arange(1, self.sketches + 1)) | np.uint64(1)

    def sketch(
        self, words: np.ndarray, lengths: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute the sketches of a non-empty array of word hashes. A text shorter than a shingle is one shingle.

        If ``lengths`` is given, ``words`` holds several texts. Their sketches are concatenated; empty texts have none.
        """
        shingles, counts = self._shingles(
            words, np.array([len(words)]) if lengths is None else lengths[lengths > 0]
        )
        text_ids = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
        labelled_hashes = (
            splitmix64(shingles + count_prior_occurrences(shingles + text_ids)) >> 32
        ).astype(np.uint32)
        sketches = self._seeds
        for selected in shingles[self._least_places(labelled_hashes, bounds(counts))]:
            sketches = splitmix64(sketches + selected)
        return sketches.view(np.int64).ravel()

    def _shingles(
        self, words: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated shingle hashes of all texts and the shingle count per text."""
        starts = bounds(lengths)[:-1]
        counts = np.maximum(lengths - self.shingle_words + 1, 1)
        windows = np.pad(
            window_hashes(words, self.shingle_words), (0, self.shingle_words)
        )
        for text_id in np.flatnonzero(lengths < self.shingle_words):
            text_words = words[starts[text_id] : starts[text_id] + lengths[text_id]]
            windows[starts[text_id]] = window_hashes(text_words, len(text_words))[0]
        return windows[concat_ranges(starts, counts)], counts

    def _least_places(
        self, labelled_hashes: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the min-hash shingle positions, indexed by (pick, text, hash function), with picks in text order."""
        multipliers = self._seeds.astype(np.uint32)[:, None]
        rows = np.arange(self.sketches)
        positions = np.empty((self.picks, len(offsets) - 1, self.sketches), np.intp)
        for text_id, (start, stop) in enumerate(pairwise(offsets.tolist())):
            step = max(1, _RANKS_PER_BATCH // (stop - start))
            for first in range(0, self.sketches, step):
                ranks = multipliers[first : first + step] * labelled_hashes[start:stop]
                for pick in range(self.picks):
                    positions[pick, text_id, first : first + step] = min_positions = (
                        ranks.argmin(axis=1)
                    )
                    ranks[rows[: len(ranks)], min_positions] = 0xFFFFFFFF
        return np.sort(positions, axis=0) + offsets[:-1, None]


def count_prior_occurrences(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of earlier elements with the same value."""
    prior_counts = np.zeros(len(values), np.uint64)
    order = np.argsort(values)
    run_offsets = find_run_offsets(values[order])
    duplicate_runs = np.flatnonzero(np.diff(run_offsets) > 1)
    run_lengths = run_offsets[duplicate_runs + 1] - run_offsets[duplicate_runs]
    # Re-sorting only the positions of duplicate values is several times faster than a stable sort of all values.
    key_offsets = np.repeat(duplicate_runs * len(values), run_lengths)
    prior_counts[
        np.sort(
            key_offsets + order[concat_ranges(run_offsets[duplicate_runs], run_lengths)]
        )
        - key_offsets
    ] = concat_ranges(0, run_lengths)
    return prior_counts
