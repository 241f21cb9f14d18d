"""Minimum covariance determinant (MCD) estimation for many populations of any size.

The MCD is the mean and covariance of the most concentrated subset of the points, which makes it
robust to outliers. As in FAST-MCD (Rousseeuw and Van Driessen, 1999), several initial estimates are
tried on a bounded sample, and the best is refined on all points by concentration steps (C-steps):
select the points nearest to the estimate and re-estimate from them. Each C-step is one aggregation
with map-side combining, so the work is spread over all tasks even when population sizes are skewed.

Every covariance is ridge-regularised (Boudt et al., 2020), since a coordinate may be constant.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    collect_list,
    lit,
    log,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from changeweir.llm.batches import with_arrow_columns
from changeweir.operators.lookup import reference_lookup
from changeweir.sources.scratch import stash

# ``whitening`` is the inverse Cholesky factor in row-major order. ``radius`` is the squared-distance
# cutoff of the last C-step's subset, and ``log_det`` is the objective that the C-steps minimise.
_ESTIMATE_SCHEMA = (
    "centre array<double>, whitening array<double>, radius double, log_det double"
)

_INITIAL_SAMPLE_SIZE = 1500
_RANDOM_STARTS = 12
# A C-step aggregates points into shells (buckets by distance from the estimate). Shells are about
# 0.2% wide at the previous radius, where the next cutoff is expected, and widen away from it.
_MIN_SHELL_WIDTH = 0.005
_SHELLS_PER_FOLD = 2.5


def chi_square_cdf(value: float, dof: int) -> float:
    """Return the chi-square CDF at ``value`` for ``dof`` degrees of freedom."""
    shape, x = dof / 2, value / 2
    log_terms = (
        (shape + n) * math.log(x) - x - math.lgamma(shape + n + 1) for n in range(400)
    )
    return math.fsum(map(math.exp, log_terms))


def chi_square_quantile(share: float, dof: int) -> float:
    """Return the chi-square quantile at probability ``share``, for up to 100 degrees of freedom."""
    low, high = 0.0, 300.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi_square_cdf(middle, dof) < share else (low, middle)
        )
    return high


def squared_distance(point_col: str, estimate_col: str, dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of an array column from a column of estimates."""
    whitened_exprs = (
        " + ".join(
            f"{estimate_col}.whitening[{row * dimensions + n}] * "
            f"({point_col}[{n}] - {estimate_col}.centre[{n}])"
            for n in range(row + 1)
        )
        for row in range(dimensions)
    )
    return F.expr(" + ".join(f"pow({expr}, 2)" for expr in whitened_exprs))


@dataclass(frozen=True)
class RobustCovariance:
    """Distributed, ridge-regularised MCD estimator.

    ``resolution`` is the deviation considered negligible for each coordinate; its square is the
    ridge term. ``support`` is the fraction of points assumed to be inliers. Iteration stops when no
    C-step reduces a log-determinant by at least ``tolerance``.
    """

    resolution: Sequence[float]
    support: float = 0.75
    tolerance: float = 0.02

    def fit(self, points: DataFrame, min_points: int) -> DataFrame:
        """Fit an ``estimate`` for each ``population`` that has at least ``min_points`` rows.

        ``points`` must have the columns ``population``, ``point`` and an ``identity`` that is
        nearly unique within a population. It is scanned several times.
        """
        sizes = points.groupBy("population").count().filter(col("count") >= min_points)
        estimates = stash(
            self._starts(points, stash(sizes, "populations")), "estimates"
        )
        unconverged = estimates
        while True:
            refined = self._concentrated(
                points, unconverged.select("population", "estimate")
            )
            estimates = stash(
                estimates.filter("settled").unionByName(refined), "estimates"
            )
            unconverged = estimates.filter("not settled")
            if unconverged.isEmpty():
                return estimates.drop("settled")

    def _starts(self, points: DataFrame, sizes: DataFrame) -> DataFrame:
        is_sampled = pmod(xxhash64("identity"), col("count")) < _INITIAL_SAMPLE_SIZE
        samples = (
            reference_lookup(points, sizes, ["population"])
            .filter(is_sampled)
            .groupBy("population")
            .agg(sort_array(collect_list("point")).alias("sample"))
        )
        solver = _LocalSteps(self.resolution, self.support)

        def fit_samples(samples: pa.ListArray) -> list:
            matrices = (
                s.values.flatten().to_numpy().reshape(len(s), -1) for s in samples
            )
            return [list(map(solver.best_start, matrices))]

        schema = f"estimate struct<{_ESTIMATE_SCHEMA}>"
        initial_estimates = with_arrow_columns(
            samples, [col("sample")], fit_samples, schema
        )
        return initial_estimates.select(
            "population", "estimate", lit(False).alias("settled")
        )

    def _concentrated(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        """Run one C-step on all points of the populations in ``estimates``."""
        coordinates = ["1D", *[f"point[{n}]" for n in range(len(self.resolution))]]
        sums = [
            f"sum({a} * {b})" for a, b in combinations_with_replacement(coordinates, 2)
        ]
        distance = squared_distance("point", "estimate", len(self.resolution))
        log_ratio = log(distance / col("estimate.radius") + 1e-9)
        shell = F.round(asinh(log_ratio / _MIN_SHELL_WIDTH) * _SHELLS_PER_FOLD).cast(
            "int"
        )
        shells = (
            reference_lookup(points, estimates, ["population"])
            .groupBy("population", shell.alias("shell"))
            .agg(F.expr(f"array({', '.join(sums)})").alias("moments"))
            .groupBy("population")
            .agg(sort_array(collect_list(struct("shell", "moments"))).alias("shells"))
            .join(estimates, "population")
        )
        solver = _LocalSteps(self.resolution, self.support)
        tolerance = self.tolerance

        def update_estimates(shells: pa.ListArray, previous: pa.StructArray) -> list:
            updated = list(
                map(solver.from_shells, shells.to_pylist(), previous.to_pylist())
            )
            gains = previous.field("log_det").to_numpy() - [
                new["log_det"] for new in updated
            ]
            return [updated, gains < tolerance]

        schema = f"estimate struct<{_ESTIMATE_SCHEMA}>, settled boolean"
        inputs = [col("shells"), col("estimate")]
        return with_arrow_columns(shells, inputs, update_estimates, schema).drop(
            "shells"
        )


class _LocalSteps:
    """In-memory MCD computations on one population's sample or moments, both of bounded size."""

    def __init__(self, resolution: Sequence[float], support: float):
        self._support = support
        self._dimensions = len(resolution)
        self._ridge = np.diag(np.square(resolution))
        # The consistency factor corrects for the lower variance of a truncated normal distribution.
        cutoff = chi_square_quantile(self._support, self._dimensions)
        self._consistency = self._support / chi_square_cdf(cutoff, self._dimensions + 2)

    def best_start(self, sample: np.ndarray) -> dict:
        """Return the best converged estimate, starting from the median and from random points."""
        indices = np.random.default_rng(0).integers(len(sample), size=_RANDOM_STARTS)
        fits = (
            self._converged(sample, c)
            for c in [np.median(sample, axis=0), *sample[indices]]
        )
        # Reset log_det, as the sample's determinant is not comparable with the full population's.
        return min(fits, key=lambda estimate: estimate["log_det"]) | {
            "log_det": math.inf
        }

    def _converged(self, sample: np.ndarray, centre: np.ndarray) -> dict:
        estimate = self._estimate(centre, 0 * self._ridge, 0) | {"log_det": math.inf}
        while True:
            whitening = estimate["whitening"].reshape(self._ridge.shape)
            distances = np.square((sample - estimate["centre"]) @ whitening.T).sum(
                axis=1
            )
            nearest = np.argsort(distances)[: math.ceil(self._support * len(sample))]
            scatter = np.atleast_2d(np.cov(sample[nearest], rowvar=False, bias=True))
            updated = self._estimate(
                sample[nearest].mean(axis=0), scatter, distances[nearest[-1]]
            )
            if updated["log_det"] > estimate["log_det"] - 1e-6:
                return updated
            estimate = updated

    def from_shells(self, shells: list[dict], previous: dict) -> dict:
        """Re-estimate from the shells within the support, weighting the boundary shell pro rata."""
        moments = np.array([shell["moments"] for shell in shells])
        counts = moments[:, 0]
        weights = np.clip(
            (self._support * counts.sum() - np.cumsum(counts)) / counts + 1, 0, 1
        )
        means = np.zeros((self._dimensions + 1,) * 2)
        means[np.triu_indices_from(means)] = weights @ moments / (weights @ counts)
        means += np.triu(means, 1).T
        last = shells[np.flatnonzero(weights)[-1]]["shell"]
        radius = previous["radius"] * math.exp(
            _MIN_SHELL_WIDTH * math.sinh(last / _SHELLS_PER_FOLD)
        )
        centre = means[0, 1:]
        return self._estimate(centre, means[1:, 1:] - np.outer(centre, centre), radius)

    def _estimate(self, centre: np.ndarray, scatter: np.ndarray, radius: float) -> dict:
        factor = np.linalg.cholesky(self._consistency * scatter + self._ridge)
        return {
            "centre": centre,
            "whitening": np.linalg.inv(factor).ravel(),
            "radius": max(radius, 1e-6),
            "log_det": 2 * np.log(np.diag(factor)).sum(),
        }
