"""The linear fits that MLlib lacks: one model per group, and Huber loss with a fixed threshold.

Both reduce the rows to sums of products in an ordinary aggregation. What is solved afterwards is
a system with one equation per term, however many rows there were.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Directions in which the scaled features vary less than this count as not varying at all.
_SINGULARITY_TOLERANCE = 1e-12

# A fit has converged when the next step promises to lower the loss by less than this share.
_CONVERGENCE_TOLERANCE = 1e-13


def linear_prediction(
    coefficients: Column | Sequence[float], features: Sequence[str]
) -> Column:
    """A model's prediction, given its coefficients with the intercept first."""
    terms = (
        coefficients[i] * F.col(name).cast("double")
        for i, name in enumerate(features, 1)
    )
    return sum(terms, start=F.lit(coefficients[0]))


def product_sums(
    features: Sequence[str], label: Column, weight: Column | None = None
) -> list[Column]:
    """Aggregates: the sums of all products of two among 1, the features and the label.

    The first is the number of rows. Sums of two sets of rows add up to those of their union.
    """
    terms = [F.lit(1.0), *(F.col(name).cast("double") for name in features), label]
    products = (a * b for a, b in combinations_with_replacement(terms, 2))
    return [
        F.sum(product if weight is None else weight * product) for product in products
    ]


def solve_least_squares(sums: Column) -> Column:
    """Turn an array of ``product_sums`` into a struct of ``coefficients`` and training ``rmse``."""

    @F.arrow_udf("coefficients ARRAY<DOUBLE>, rmse DOUBLE")
    def fit(packed: pa.Array) -> pa.Array:
        products = _unpack_symmetric_matrices(
            packed.flatten().to_numpy().reshape(len(packed), -1)
        )
        coefficients = _solve_normal_equations(products)
        squared_error = products[:, -1, -1] - (coefficients * products[:, :-1, -1]).sum(
            axis=1
        )
        rmse = np.sqrt(np.maximum(squared_error, 0) / products[:, 0, 0])
        return pa.StructArray.from_arrays(
            [list(coefficients), rmse], ["coefficients", "rmse"]
        )

    return fit(sums)


class HuberFit(NamedTuple):
    """Coefficients with the intercept first, and how well they fit how many rows."""

    coefficients: list[float]
    n_rows: int
    mean_loss: float


def fit_huber(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    threshold: float,
    max_passes: int = 100,
) -> HuberFit | None:
    """Minimise a loss that is quadratic up to ``threshold`` and linear beyond; ``None`` if empty.

    Each pass is one aggregation, so cache ``rows``. A step weighs the rows beyond the threshold by
    a share ``caution`` of their reweighted-least-squares weight. At 1 that always lowers the loss
    but slowly, and near 0 it is Newton's step, which ends exactly at the minimum. The share falls
    after every step that helps and rises after one that does not.
    """
    median, n_rows = rows.agg(
        F.percentile_approx(label, 0.5, 100), F.count("*")
    ).first()
    if n_rows == 0:
        return None

    def evaluate(coefficients: np.ndarray) -> _HuberIteration:
        return _run_huber_iteration(rows, features, label, threshold, coefficients)

    best = evaluate(np.array([median, *(0.0 for _ in features)]))
    caution = 1.0
    for _ in range(max_passes):
        system = best.within + caution * best.beyond
        system[:, -1] = best.within[:, -1] + best.beyond[:, -1]
        step = _solve_normal_equations(system[None])[0]
        expected_gain = step @ system[:-1, -1]
        if expected_gain <= _CONVERGENCE_TOLERANCE * best.loss:
            return HuberFit(
                (best.coefficients + step).tolist(), n_rows, best.loss / n_rows
            )
        trial = evaluate(best.coefficients + step)
        if trial.loss < best.loss:
            best, caution = trial, caution / 30
        elif caution < 1:
            caution = min(1.0, max(caution * 10, 1e-6))
        else:
            return HuberFit(best.coefficients.tolist(), n_rows, best.loss / n_rows)
    raise ArithmeticError(f"the Huber fit did not converge in {max_passes} passes")


class _HuberIteration(NamedTuple):
    """A model's loss, and its weighted product sums on either side of the threshold."""

    coefficients: np.ndarray
    loss: float
    within: np.ndarray
    beyond: np.ndarray


def _run_huber_iteration(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    threshold: float,
    coefficients: np.ndarray,
) -> _HuberIteration:
    size = F.abs("residual")
    capped = F.least(size, F.lit(threshold))
    sums = product_sums(features, F.col("residual"), F.col("weight"))
    # As a column, the model is data to the generated code, which is therefore compiled only once.
    sides = (
        rows.withColumn("model", F.explode(F.lit([coefficients.tolist()])))
        .withColumn(
            "residual", F.col(label) - linear_prediction(F.col("model"), features)
        )
        .withColumn("weight", threshold / F.greatest(size, F.lit(threshold)))
        .groupBy((size > threshold).alias("is_beyond"))
        .agg(
            F.sum(capped * (size - capped / 2)).alias("loss"),
            F.array(sums).alias("sums"),
        )
        .collect()
    )
    packed = np.zeros((2, len(sums)))
    for side in sides:
        packed[int(side.is_beyond)] = side.sums
    return _HuberIteration(
        coefficients,
        sum(side.loss for side in sides),
        *_unpack_symmetric_matrices(packed),
    )


def _unpack_symmetric_matrices(packed: np.ndarray) -> np.ndarray:
    """Symmetric matrices from rows that hold their upper triangles."""
    size = int(np.sqrt(2 * packed.shape[1]))
    upper, lower = np.triu_indices(size)
    matrices = np.zeros((len(packed), size, size))
    matrices[:, upper, lower] = matrices[:, lower, upper] = packed
    return matrices


def _solve_normal_equations(products: np.ndarray) -> np.ndarray:
    """Solve normal equations; constant or collinear features give one of the equally good fits."""
    gram = products[:, :-1, :-1]
    moments = products[:, :-1, -1]
    norms = np.sqrt(np.diagonal(gram, axis1=1, axis2=2))
    scale = np.divide(1, norms, out=np.zeros_like(norms), where=norms > 0)
    scaled = gram * scale[:, :, None] * scale[:, None, :]
    inverse = np.linalg.pinv(scaled, _SINGULARITY_TOLERANCE, hermitian=True)
    return scale * np.einsum("gij,gj->gi", inverse, scale * moments)
