"""Predict a car's fuel type from its make, model and year.

Each group that a listing belongs to votes for its most frequent fuel, and the highest-confidence vote wins. Confidence
is that fuel's share of the group, smoothed to penalize small groups. A listing that matches no group falls back to the
most frequent vote across all groups.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, mode, struct

from forecourt.models.kinds import CAR_LEVELS, explode_by_level, with_group_stats
from forecourt.operators.names import with_name_keys
from forecourt.sinks.snapshots import publish_snapshot, read_snapshot

_LEVELS = {"of_year": ["year"], **CAR_LEVELS}

# Pseudo-count added to each group's size, which lowers the confidence of small groups.
_SMOOTHING = 0.5


@dataclass(frozen=True)
class FuelModel:
    """A persisted fuel classifier holding each group's most frequent fuel and its confidence."""

    votes: DataFrame

    @classmethod
    def train(cls, listings: DataFrame, path: str) -> "FuelModel":
        """Fit the model on listings with a ``known_fuel`` and save it to ``path``."""
        labelled = with_name_keys(listings.where("known_fuel IS NOT NULL"))
        counts = (
            explode_by_level(labelled, _LEVELS, "known_fuel")
            .groupBy("level", "kind", "known_fuel")
            .count()
        )
        votes = counts.groupBy("level", "kind").agg(
            (F.max("count") / (F.sum("count") + _SMOOTHING)).alias("confidence"),
            F.min(struct(-col("count"), "known_fuel")).known_fuel.alias("fuel"),
        )
        publish_snapshot(votes, path)
        return cls.load(listings.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FuelModel":
        """Load the latest model saved at ``path``."""
        return cls(read_snapshot(spark, path).rows)

    def score(self, listings: DataFrame) -> DataFrame:
        """Add ``predicted_fuel``, which is null only if the training set was empty."""
        with_votes = with_group_stats(with_name_keys(listings), _LEVELS, self.votes)
        default_fuel = self.votes.agg(mode("fuel", deterministic=True)).scalar()
        return with_votes.select(
            *listings.columns,
            coalesce(greatest(*_LEVELS).fuel, default_fuel).alias("predicted_fuel")
        )


def holdout_accuracy(scored: DataFrame) -> Row:
    """Return the accuracy of the model and of a majority-class baseline on labelled ``held_out`` rows."""
    majority_fuel = (
        scored.where("NOT held_out")
        .agg(mode("known_fuel", deterministic=True))
        .scalar()
    )
    holdout = scored.where("held_out AND known_fuel IS NOT NULL").withColumn(
        "commonest", majority_fuel
    )
    return holdout.selectExpr(
        "count(*) AS held_out_rows",
        "avg(int(predicted_fuel = known_fuel)) AS model_accuracy",
        "avg(int(commonest = known_fuel)) AS baseline_accuracy",
    ).first()
