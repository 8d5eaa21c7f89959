"""Market segmentation with k-means on standardized year, log price and mileage.

Lloyd's algorithm needs dozens of iterations from a random start. The centroids are therefore initialized on a histogram
of the points, whose size is bounded by its grid, and then converge in two or three passes over the full dataset.
"""

from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    lit,
    ln,
    max_by,
    rint,
    stddev_pop,
    when,
    zeroifnull,
)

from forecourt.functions.expressions import sum_columns, any_of, as_double, clamp
from forecourt.sinks.journal import Journal

Centroids = list[list[float]]

_FEATURE_COLUMNS = ("year_axis", "price_axis", "mileage_axis")


@dataclass(frozen=True)
class Segments:
    """A k-means model. Features are scaled as ``(feature - mean) * factor``; a segment is a centroid's index."""

    means: list[float]
    factors: list[float]
    centres: Centroids

    @classmethod
    def fit(
        cls,
        listings: DataFrame,
        k: int = 8,
        seed: int = 42,
        tolerance: float = 0.01,
        bins_per_stddev: int = 3,
        grid_stddevs: int = 6,
    ) -> "Segments":
        """Fit segments until at most a ``tolerance`` fraction of listings are closer to another segment's mean.

        Produces ``k`` segments if there are at least that many distinct points. The initialization histogram has
        ``bins_per_stddev`` bins per standard deviation out to ``grid_stddevs``, or 37 ** 3 bins by default. Points
        outside the grid go into the edge bins but keep their actual values.
        """
        means = array(*(zeroifnull(avg(x)) for x in _features()))
        factors = array(
            *(
                when(F.min(x) < F.max(x), 1 / stddev_pop(x)).otherwise(0.0)
                for x in _features()
            )
        )
        scaler = cls(
            *listings.agg(means, factors).first(),
            centres=[[0.0] * len(_FEATURE_COLUMNS)],
        )
        points = scaler._with_point(listings)
        histogram = _histogram(points, bins_per_stddev, bins_per_stddev * grid_stddevs)
        if not len(histogram):
            return scaler
        initial_centroids = _weighted_k_means(
            histogram[:, :-1], histogram[:, -1], k, np.random.default_rng(seed)
        )
        return replace(
            scaler, centres=_refine_centroids(points, initial_centroids, k, tolerance)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Segments":
        """Load the latest model saved at ``path``."""
        entry = Journal(spark, path).last()
        if entry is None:
            raise FileNotFoundError(f"No segments have been saved at {path}")
        return cls(**entry)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the scaling parameters and centroids, so new listings can be assigned without refitting."""
        Journal(spark, path).append(**asdict(self))

    def assign(self, listings: DataFrame) -> DataFrame:
        """Add ``segment``, the index of the nearest centroid."""
        with_distances = self._with_point(listings).withColumn(
            "distances", _squared_distances(self.centres)
        )
        return with_distances.select(
            *listings.columns, _nearest_centroid("distances").alias("segment")
        )

    def _with_point(self, listings: DataFrame) -> DataFrame:
        scaling_params = zip(
            _FEATURE_COLUMNS, _features(), self.means, self.factors, strict=True
        )
        return listings.withColumns(
            {name: (x - mean) * factor for name, x, mean, factor in scaling_params}
        )


def _features() -> tuple[Column, ...]:
    return as_double("year"), ln("price_usd"), as_double("mileage_km")


def _squared_distances(centroids: Centroids) -> Column:
    """Return an array of the point's squared distances to each centroid."""
    features = [col(name) for name in _FEATURE_COLUMNS]
    return array(
        *(
            sum_columns(
                (x - coord) ** 2 for x, coord in zip(features, centroid, strict=True)
            )
            for centroid in centroids
        )
    )


def _nearest_centroid(distances_col: str) -> Column:
    return array_position(distances_col, array_min(distances_col)).cast("int") - 1


def _histogram(points: DataFrame, bins_per_stddev: int, max_bin: int) -> np.ndarray:
    """Return one row per non-empty bin: the mean of its points, followed by their count."""
    bin_indices = (
        clamp(rint(col(name) * bins_per_stddev), -max_bin, max_bin)
        for name in _FEATURE_COLUMNS
    )
    bins = points.groupBy(*bin_indices).agg(*map(avg, _FEATURE_COLUMNS), count("*"))
    return np.array([row[len(_FEATURE_COLUMNS) :] for row in sorted(bins.collect())])


def _weighted_k_means(
    bin_means: np.ndarray,
    weights: np.ndarray,
    k: int,
    rng: np.random.Generator,
    n_init: int = 4,
    n_iter: int = 30,
) -> Centroids:
    """Run weighted k-means++ on the histogram ``n_init`` times and return the lowest-cost centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((bin_means[:, None] - centroids) ** 2).sum(axis=2)

    def fit_once() -> np.ndarray:
        centroids = np.empty((0, bin_means.shape[1]))
        sampling_weights = weights
        while len(centroids) < k and sampling_weights.any():
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(bin_means, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(n_iter):
            labels = squared_distances(centroids).argmin(axis=1)
            member_weights = (labels == np.unique(labels)[:, None]) * weights
            centroids = (
                member_weights @ bin_means / member_weights.sum(axis=1, keepdims=True)
            )
        return centroids

    runs = [fit_once() for _ in range(n_init)]
    return min(
        runs, key=lambda centroids: weights @ squared_distances(centroids).min(axis=1)
    ).tolist()


def _refine_centroids(
    points: DataFrame, centroids: Centroids, k: int, tolerance: float
) -> Centroids:
    """Run Lloyd's algorithm on all points, seeding missing segments from the farthest points of splittable ones.

    Each iteration assigns points using the previous one's means, and counts reassignments to check for convergence.
    """
    aggregations = (
        count("*").alias("size"),
        count_if(col("segment") != _nearest_centroid("former_distances")).alias(
            "moved"
        ),
        array(*map(avg, _FEATURE_COLUMNS)).alias("mean"),
        any_of(F.min(name) < F.max(name) for name in _FEATURE_COLUMNS).alias("mixed"),
        F.max(array_min("distances")).alias("reach"),
        array(
            *(max_by(name, array_min("distances")) for name in _FEATURE_COLUMNS)
        ).alias("farthest"),
    )
    candidate = None
    prev_distances = array(lit(0.0))
    while True:
        distances = _squared_distances(centroids)
        with_distances = points.withColumns(
            {"distances": distances, "former_distances": prev_distances}
        )
        assigned = with_distances.withColumn("segment", _nearest_centroid("distances"))
        segments = sorted(assigned.groupBy("segment").agg(*aggregations).collect())
        if candidate and sum(row.moved for row in segments) <= tolerance * sum(
            row.size for row in segments
        ):
            return candidate
        splittable = sorted(
            (row for row in segments if row.mixed), key=lambda row: -row.reach
        )
        new_centroids = [row.farthest for row in splittable[: k - len(segments)]]
        is_complete = not new_centroids and len(segments) == len(centroids)
        candidate = centroids if is_complete else None
        prev_distances = distances
        centroids = [row.mean for row in segments] + new_centroids
