"""Inverted lists with product-quantised residuals (IVF-PQ; Jegou, Douze and Schmid, 2011) for unit vectors."""

from dataclasses import dataclass

import numpy as np

SUBSPACE_WIDTH = 8
_NUM_CODEWORDS = 256
_KMEANS_ITERATIONS = 8
_MATRIX_ELEMENTS_PER_CHUNK = 1 << 20


@dataclass(frozen=True)
class Quantizer:
    """A two-level coarse quantizer with one codebook per subspace and the data's effective dimensionality.

    The cells of the first-level ``centroids`` are subdivided by a shared set of second-level centroids, ``offsets``.
    Each (centroid, offset) pair has its own inverted list, so a few thousand of each keep the lists short even for
    billions of vectors.
    """

    centroids: np.ndarray
    offsets: np.ndarray
    codebooks: np.ndarray
    used_dimensions: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_cells: int, lists_per_cell: int = 1
    ) -> "Quantizer":
        """Fit with k-means. ``sample`` must be in random order, and its dimension a multiple of ``SUBSPACE_WIDTH``."""
        centroids = _fit_kmeans(sample, num_cells)
        residuals = sample - centroids[_find_nearest_centroids(sample, centroids)]
        # Reverse the rows: the first ones seeded the centroids, so their residuals are too small to seed the offsets.
        offsets = _fit_kmeans(residuals[::-1], lists_per_cell)
        residuals -= offsets[_find_nearest_centroids(residuals, offsets)]
        codebooks = np.stack(
            [
                _fit_kmeans(subvectors, _NUM_CODEWORDS)
                for subvectors in _split_subspaces(residuals)
            ]
        )
        centred = sample - sample.mean(axis=0)
        covariance = centred.T @ centred
        effective_dimensions = max(
            1.0, np.trace(covariance) ** 2 / max((covariance**2).sum(), 1e-300)
        )
        return cls(centroids, offsets, codebooks, effective_dimensions)

    def centres(self, list_ids: np.ndarray | int) -> np.ndarray:
        """Return the centroids of the given inverted lists, relative to which residuals are computed."""
        cell_ids, offset_ids = np.divmod(list_ids, len(self.offsets))
        return self.centroids[cell_ids] + self.offsets[offset_ids]

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's inverted list id, PQ code (one byte per subspace) and L2 reconstruction error."""
        cell_ids = _find_nearest_centroids(vectors, self.centroids)
        list_ids = cell_ids * len(self.offsets) + _find_nearest_centroids(
            vectors - self.centroids[cell_ids], self.offsets
        )
        residuals = _split_subspaces(vectors - self.centres(list_ids))
        codes = np.stack(
            [
                _find_nearest_centroids(subvectors, codebook)
                for subvectors, codebook in zip(residuals, self.codebooks)
            ]
        )
        errors = residuals - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        return list_ids, codes.T.astype(np.uint8), np.sqrt((errors**2).sum(axis=(0, 2)))

    def lists_within(
        self, vectors: np.ndarray, margin: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted (row, list id) pairs where the list's boundaries are within ``margin`` of the row at both levels."""
        row_ids, cell_ids = _find_cells_within_margin(vectors, self.centroids, margin)
        chunk_size = max(1, _MATRIX_ELEMENTS_PER_CHUNK // max(self.offsets.shape))
        row_id_chunks = []
        list_id_chunks = []
        for start in range(0, len(row_ids), chunk_size):
            chunk_rows = row_ids[start : start + chunk_size]
            chunk_cells = cell_ids[start : start + chunk_size]
            pair_indices, offset_ids = _find_cells_within_margin(
                vectors[chunk_rows] - self.centroids[chunk_cells], self.offsets, margin
            )
            row_id_chunks.append(chunk_rows[pair_indices])
            list_id_chunks.append(
                chunk_cells[pair_indices] * len(self.offsets) + offset_ids
            )
        return np.concatenate(row_id_chunks), np.concatenate(list_id_chunks)

    def asymmetric_distances(
        self, vectors: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute squared distances by table lookup, with a row per code in the list and a column per unquantised vector."""
        distances = np.zeros((len(codes), len(vectors)), np.float32)
        for subvectors, codebook, subspace_codes in zip(
            _split_subspaces(vectors - self.centres(list_id)), self.codebooks, codes.T
        ):
            distances += _squared_distances(
                codebook.astype(np.float32), subvectors.astype(np.float32)
            )[subspace_codes]
        return distances


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    return vectors.reshape(len(vectors), -1, SUBSPACE_WIDTH).swapaxes(0, 1)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    distances = left @ (-2 * right.T)
    distances += (left**2).sum(axis=1)[:, None]
    distances += (right**2).sum(axis=1)
    return np.maximum(distances, 0, out=distances)


def _find_cells_within_margin(
    points: np.ndarray, centroids: np.ndarray, margin: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return (point, centroid) pairs where the point is within ``margin`` of the bisector of that centroid and its nearest one."""
    distances = _squared_distances(points, centroids)
    centroid_distances = np.sqrt(
        _squared_distances(centroids[distances.argmin(axis=1)], centroids)
    )
    return np.nonzero(
        distances - distances.min(axis=1, keepdims=True)
        <= 2 * margin * centroid_distances + 1e-9
    )


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunk_size = max(1, _MATRIX_ELEMENTS_PER_CHUNK // len(centroids))
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    chunks = (
        points[start : start + chunk_size]
        for start in range(0, len(points), chunk_size)
    )
    return np.concatenate(
        [(chunk @ centroids.T - half_squared_norms).argmax(axis=1) for chunk in chunks]
    )


def _fit_kmeans(points: np.ndarray, count: int) -> np.ndarray:
    points = points.astype(np.float32)
    centroids = points[:count].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _find_nearest_centroids(points, centroids)
        cluster_sizes = np.bincount(assignments, minlength=len(centroids))
        cluster_sums = np.column_stack(
            [np.bincount(assignments, column, len(centroids)) for column in points.T]
        )
        centroids[cluster_sizes > 0] = (
            cluster_sums[cluster_sizes > 0] / cluster_sizes[cluster_sizes > 0, None]
        )
    return centroids.astype(float)
