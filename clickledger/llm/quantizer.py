"""An inverted file index with product-quantised residuals (IVF-PQ) for unit vectors.

See Jégou, Douze and Schmid, "Product Quantization for Nearest Neighbor Search", 2011.
"""

import math
from dataclasses import dataclass

import numpy as np

SUBSPACE_DIMENSIONS = 8
CODEWORDS = 256
KMEANS_PASSES = 8
TRAINING_ROWS_PER_CENTRE = 40
CALIBRATION_PAIRS = 4000
SCORES_PER_STEP = 2**20


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero rows in double precision, rescaling first to avoid overflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors.astype(np.float64), -exponents)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _partial_squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared distances from points to centres, omitting each point's squared norm."""
    scores = points @ (-2 * centres.T)
    scores += np.square(centres).sum(axis=1)
    return scores


def _split_into_chunks(points: np.ndarray, centres: np.ndarray) -> list[np.ndarray]:
    return np.array_split(
        points, math.ceil(len(points) * len(centres) / SCORES_PER_STEP)
    )


def _find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    chunks = _split_into_chunks(points, centres)
    return np.concatenate(
        [_partial_squared_distances(chunk, centres).argmin(axis=1) for chunk in chunks]
    )


def _kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    points = rng.permutation(points)[: n_clusters * TRAINING_ROWS_PER_CENTRE]
    centres = points[:n_clusters].copy()
    for _ in range(KMEANS_PASSES):
        labels = _find_nearest_centres(points, centres)
        sizes = np.bincount(labels, minlength=len(centres))
        sums = np.stack(
            [np.bincount(labels, column, len(centres)) for column in points.T], axis=1
        )
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def _split_into_subspaces(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(
        vectors, math.ceil(vectors.shape[1] / SUBSPACE_DIMENSIONS), axis=1
    )


def _calibrate_probe_count(
    sample: np.ndarray,
    centres: np.ndarray,
    cosine: float,
    recall: float,
    rng: np.random.Generator,
) -> int:
    """Estimate the probes needed to reach `recall` for neighbours at the `cosine` threshold."""
    points = rng.choice(sample, CALIBRATION_PAIRS)
    orthogonal = rng.standard_normal(points.shape)
    orthogonal -= points * (orthogonal * points).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-6)
    neighbour_list_ids = _find_nearest_centres(
        cosine * points + math.sqrt(1 - cosine**2) * orthogonal, centres
    )
    probe_counts = []
    for chunk, list_ids in zip(
        _split_into_chunks(points, centres),
        _split_into_chunks(neighbour_list_ids, centres),
    ):
        scores = _partial_squared_distances(chunk, centres)
        probe_counts.append(
            (scores <= np.take_along_axis(scores, list_ids[:, None], 1)).sum(axis=1)
        )
    return math.ceil(np.quantile(np.concatenate(probe_counts), recall))


@dataclass(frozen=True)
class Quantizer:
    """An IVF-PQ model: inverted list centres, a codebook per residual subspace, and a probe count."""

    centres: np.ndarray
    codebooks: list[np.ndarray]
    probes: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, lists: int, cosine: float, recall: float
    ) -> "Quantizer":
        """Train on 80% of the sample and calibrate the probe count on the held-out rows."""
        rng = np.random.default_rng(0)
        sample = rng.permutation(normalize_rows(sample).astype(np.float32))
        training = sample[len(sample) // 5 :]
        held_out = sample[: len(sample) // 5 + 1]
        centres = _kmeans(training, lists, rng)
        residuals = training - centres[_find_nearest_centres(training, centres)]
        codebooks = [
            _kmeans(subvectors, CODEWORDS, rng)
            for subvectors in _split_into_subspaces(residuals)
        ]
        probes = _calibrate_probe_count(held_out, centres, cosine, recall, rng)
        return cls(centres, codebooks, probes)

    def nearest_lists(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the inverted lists to probe for each vector, with its assigned list first."""
        kth = [0, self.probes - 1]
        return np.concatenate(
            [
                np.argpartition(_partial_squared_distances(chunk, self.centres), kth)[
                    :, : self.probes
                ].copy()
                for chunk in _split_into_chunks(
                    unit_vectors.astype(np.float32), self.centres
                )
            ]
        )

    def encode(
        self, unit_vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's PQ codes and L2 reconstruction error."""
        codes = []
        squared_errors = np.zeros(len(unit_vectors))
        residuals = (unit_vectors - self.centres[list_ids]).astype(np.float32)
        for subvectors, codebook in zip(
            _split_into_subspaces(residuals), self.codebooks
        ):
            codes.append(_find_nearest_centres(subvectors, codebook))
            squared_errors += np.square(subvectors - codebook[codes[-1]]).sum(axis=1)
        return np.stack(codes, axis=1).astype(np.uint8), np.sqrt(squared_errors)

    def squared_distances(
        self, unit_vectors: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric squared distances using lookup tables.

        Rows correspond to the list's encoded vectors, and columns to the exact query vectors.
        """
        residuals = (unit_vectors - self.centres[list_id]).astype(np.float32)
        distances = np.tile(np.square(residuals).sum(axis=1), (len(codes), 1))
        for subvectors, codebook, code in zip(
            _split_into_subspaces(residuals), self.codebooks, codes.T
        ):
            lookup_table = (-2 * codebook) @ subvectors.T
            lookup_table += np.square(codebook).sum(axis=1, keepdims=True)
            distances += lookup_table.take(code, axis=0)
        return distances
