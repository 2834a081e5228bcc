"""Inverted file (IVF) index over unit vectors. Each query is compared only with the vectors in its nearest cells."""

from collections.abc import Iterator

import numpy as np

_VECTORS_PER_CELL = 256
_KMEANS_ITERATIONS = 6
_COSINES_PER_BATCH = 1 << 19


class CosineIndex:
    """Index that assigns each vector to the cell of its nearest centroid, trained with spherical k-means."""

    def __init__(self, vectors: np.ndarray):
        centroids = np.random.default_rng(0).choice(
            vectors, -(-len(vectors) // _VECTORS_PER_CELL), replace=False
        )
        for _ in range(_KMEANS_ITERATIONS):
            assignments, sums = (vectors @ centroids.T).argmax(axis=1), np.zeros_like(
                centroids
            )
            np.add.at(sums, assignments, vectors)
            centroids = sums / np.maximum(
                np.linalg.norm(sums, axis=1, keepdims=True), 1e-20
            )
        nonempty_cells = np.unique(assignments)
        self._vectors = vectors
        self._centres = centroids[nonempty_cells]
        self._members = [np.flatnonzero(assignments == cell) for cell in nonempty_cells]

    def close_pairs(
        self, queries: np.ndarray, min_similarity: float, num_probes: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Search the ``num_probes`` nearest cells for pairs with a cosine similarity of at least ``min_similarity``.

        Yields batches of (query indices, vector indices, cosine similarities).
        """
        probe_mask = np.ones((len(self._centres), len(queries)), bool)
        if num_probes < len(self._centres):
            centroid_scores = queries @ self._centres.T
            probe_mask[:] = (
                centroid_scores
                >= np.partition(centroid_scores, -num_probes)[:, -num_probes, None]
            ).T
        for members, query_indices in zip(
            self._members, map(np.flatnonzero, probe_mask)
        ):
            vectors = self._vectors[members].T
            batch_size = _COSINES_PER_BATCH // len(members) + 1
            for batch in np.split(
                query_indices, range(batch_size, len(query_indices), batch_size)
            ):
                is_contiguous = len(batch) and batch[-1] - batch[0] < len(batch)
                cosines = (
                    queries[slice(batch[0], batch[-1] + 1) if is_contiguous else batch]
                    @ vectors
                )
                rows, columns = np.divmod(
                    np.flatnonzero(cosines >= min_similarity), len(members)
                )
                yield batch[rows], members[columns], cosines[rows, columns]
