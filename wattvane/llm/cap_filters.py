"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, SODA 2016).

A filter is a direction, and a vector passes it if their inner product exceeds a threshold. A
code's directions are all concatenations of one random codeword per block. There are billions of
filters, but those that a vector passes can be enumerated from the per-block scores alone.
"""

import math
from dataclasses import dataclass

import numpy as np

from wattvane.llm.batches import offsets, concat_ranges
from wattvane.llm.vectors import normalize_rows

_NUM_CODEWORDS = 512
_MIN_BLOCKS = 3
_MIN_BLOCK_WIDTH = 16
_MIN_FILTERS = 6
# Ratio of total filters to filters in use, so that unrelated vectors rarely collide.
_SPARSITY = 100
_CALIBRATION_PAIRS = 2000


@dataclass(frozen=True)
class CapFilters:
    """Independent product codes. ``words[c, b]`` projects a vector to its scores in block ``b``."""

    words: np.ndarray
    threshold: float

    @classmethod
    def design(
        cls,
        n_vectors: int,
        dim: int,
        min_cosine: float,
        false_negative_rate: float,
        seed: int = 0,
    ) -> "CapFilters":
        """Build enough codes to meet ``false_negative_rate`` for pairs at ``min_cosine``.

        The codes are random, so calibration on synthetic pairs applies to any dataset.
        """
        rng = np.random.default_rng(seed)
        n_filters = max(n_vectors, 1) * _MIN_FILTERS * _SPARSITY
        n_blocks = max(_MIN_BLOCKS, math.ceil(math.log(n_filters, _NUM_CODEWORDS)))
        left, right = _sample_pairs_at_cosine(min_cosine, max(dim, 2), rng)
        trial_codebook = _generate_codebook(left.shape[1], n_blocks, rng)
        threshold = float(
            np.quantile(_nth_highest_score(left @ trial_codebook, _MIN_FILTERS), 0.9)
        )

        trial_filters = cls(trial_codebook[None], threshold)
        collisions = set(zip(*trial_filters.decode(left))) & set(
            zip(*trial_filters.decode(right))
        )
        miss_rate = 1 - len({row for row, _ in collisions}) / (_CALIBRATION_PAIRS + 10)
        n_codes = math.ceil(math.log(false_negative_rate) / math.log(miss_rate))
        codebooks = [_generate_codebook(dim, n_blocks, rng) for _ in range(n_codes)]
        return cls(np.stack(codebooks), threshold)

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and filter ID of every filter each vector passes, sorted by row.

        Product codes cover the sphere unevenly, so the threshold is lowered per vector as needed
        to pass at least ``_MIN_FILTERS`` filters in each code.
        """
        matches = []
        for code_index, codebook in enumerate(self.words):
            scores = unit_vectors.astype(np.float32) @ codebook
            thresholds = np.minimum(
                self.threshold, _nth_highest_score(scores, _MIN_FILTERS)
            )
            rows, filter_ids = _find_codes_above_threshold(scores, thresholds - 1e-6)
            matches.append((rows, filter_ids * len(self.words) + code_index))
        rows, filter_ids = map(np.concatenate, zip(*matches))
        order = np.argsort(rows, kind="stable")
        return rows[order], filter_ids[order]


def _generate_codebook(dim: int, n_blocks: int, rng: np.random.Generator) -> np.ndarray:
    """Generate random codewords for each block and combine them with a random rotation."""
    block_dim = max(_MIN_BLOCK_WIDTH, math.ceil(dim / n_blocks))
    rotation = np.linalg.qr(rng.standard_normal((n_blocks * block_dim, dim))).Q
    codewords = normalize_rows(
        rng.standard_normal((n_blocks, _NUM_CODEWORDS, block_dim))
    ) / math.sqrt(n_blocks)
    codebook = codewords @ rotation.reshape(n_blocks, block_dim, dim)
    return np.ascontiguousarray(codebook.transpose(0, 2, 1), np.float32)


def _sample_pairs_at_cosine(
    cosine: float, dim: int, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    base, noise = normalize_rows(rng.standard_normal((2, _CALIBRATION_PAIRS, dim)))
    orthogonal = normalize_rows(
        noise - (noise * base).sum(axis=1, keepdims=True) * base
    )
    return base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal


def _nth_highest_score(scores: np.ndarray, n: int) -> np.ndarray:
    """Return each vector's ``n``-th highest sum of one score per block."""
    sums = np.zeros((scores.shape[1], 1))
    for top_n in np.partition(scores, -n, axis=2)[:, :, -n:]:
        sums = np.sort((sums[:, :, None] + top_n[:, None, :]).reshape(len(top_n), -1))[
            :, -n:
        ]
    return sums[:, 0]


def _find_codes_above_threshold(
    scores: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find all combinations of one codeword per block whose total score meets the row's threshold.

    A partial combination is pruned once the best codewords in the remaining blocks cannot reach
    the threshold, so the cost is proportional to the output size.
    """
    max_scores = scores.max(axis=2)
    max_loss = max_scores.sum(axis=0, dtype=np.float64) - thresholds
    rows, filter_ids, slack = (
        np.arange(len(thresholds)),
        np.zeros(len(thresholds), np.int64),
        max_loss,
    )
    for losses in max_scores[:, :, None] - scores:
        candidate_rows, candidate_codewords = np.nonzero(
            losses <= max_loss[:, None].astype(np.float32)
        )
        counts = np.bincount(candidate_rows, minlength=len(thresholds))
        codewords = candidate_codewords[
            concat_ranges(offsets(counts)[rows], counts[rows])
        ]
        rows, filter_ids, slack = [
            np.repeat(array, counts[rows]) for array in (rows, filter_ids, slack)
        ]
        slack = slack - losses[rows, codewords]
        feasible = slack >= 0
        rows, filter_ids, slack = (
            rows[feasible],
            (filter_ids * _NUM_CODEWORDS + codewords)[feasible],
            slack[feasible],
        )
    return rows, filter_ids
