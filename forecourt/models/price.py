"""Predict a fair asking price from a car's attributes.

Log price is modelled as a linear trend in age, mileage and owner count, plus a vehicle group premium. Premiums use
hierarchical shrinkage: make and model towards model name, and model name towards make. Smaller groups shrink more.
Training takes two aggregations regardless of data size.
"""

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    least,
    lit,
    ln,
    percentile_approx,
    zeroifnull,
)

from forecourt.functions.expressions import sum_columns, clamp
from forecourt.models.kinds import CAR_LEVELS, explode_by_level, with_group_stats
from forecourt.operators.names import with_name_keys
from forecourt.rules import Rules
from forecourt.sinks.snapshots import publish_snapshot, read_snapshot

# Weight of the coarser level's premium, as a pseudo-count of listings.
_PRIOR_WEIGHT = 0.5


@dataclass(frozen=True)
class TrendLimits:
    """Caps that keep outliers from skewing the trend. Saved with the model.

    Mileage and owner count are capped at ``mileage_km`` and ``owners``. The trend's log price is clamped between 0
    and ``log_price``, which keeps every prediction finite.
    """

    mileage_km: float = 1e6
    owners: int = 10
    log_price: float = 25


@dataclass(frozen=True)
class PriceModel:
    """A persisted price model. ``weights`` is None if the training set was empty."""

    premiums: DataFrame
    weights: list[float] | None
    current_year: int
    limits: TrendLimits

    @classmethod
    def train(
        cls,
        listings: DataFrame,
        path: str,
        rules: Rules,
        limits: TrendLimits = TrendLimits(),
    ) -> "PriceModel":
        """Fit the model on curated listings and save it to ``path``."""
        features = _trend_features(rules.current_year, limits)
        log_price = ln("price_usd")
        weights = _fit_least_squares(listings, features, log_price)
        residuals = with_name_keys(listings).withColumn(
            "residual", log_price - _predict_trend(features, weights, limits)
        )
        grouped = explode_by_level(residuals, CAR_LEVELS, "residual").groupBy(
            "level", "kind"
        )
        premiums = grouped.agg(
            F.count("*").alias("adverts"), F.sum("residual").alias("total")
        )
        publish_snapshot(
            premiums,
            path,
            weights=weights,
            current_year=rules.current_year,
            limits=asdict(limits),
        )
        return cls.load(listings.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PriceModel":
        """Load the latest model saved at ``path``."""
        premiums, metadata = read_snapshot(spark, path)
        return cls(
            premiums,
            metadata["weights"],
            metadata["current_year"],
            TrendLimits(**metadata["limits"]),
        )

    def score(self, listings: DataFrame) -> DataFrame:
        """Add ``predicted_price``. The listing's own price is not used as an input."""
        premium = lit(0.0)
        for level in CAR_LEVELS:
            total = zeroifnull(f"{level}.total")
            count = zeroifnull(f"{level}.adverts")
            premium = (total + _PRIOR_WEIGHT * premium) / (count + _PRIOR_WEIGHT)
        price = exp(
            _predict_trend(
                _trend_features(self.current_year, self.limits),
                self.weights,
                self.limits,
            )
            + premium
        )
        with_premiums = with_group_stats(
            with_name_keys(listings), CAR_LEVELS, self.premiums
        )
        return with_premiums.select(*listings.columns, price.alias("predicted_price"))


def holdout_error(scored: DataFrame) -> Row:
    """Return the median relative error on ``held_out`` rows for the model and a median-training-price baseline."""
    baseline_price = (
        scored.where("NOT held_out").agg(percentile_approx("price_usd", 0.5)).scalar()
    )
    holdout = scored.where("held_out").withColumn("flat_price", baseline_price)
    return holdout.selectExpr(
        "count(*) AS held_out_rows",
        "percentile_approx(abs(predicted_price - price_usd) / price_usd, 0.5) AS model_error",
        "percentile_approx(abs(flat_price - price_usd) / price_usd, 0.5) AS baseline_error",
    ).first()


def _trend_features(current_year: int, limits: TrendLimits) -> list[Column]:
    """Return the regression features, scaled to roughly unit magnitude."""
    age_decades = (current_year - col("year")) / 10
    mileage = least("mileage_km", lit(limits.mileage_km)) / 1e5
    owners = least(coalesce("num_owners", lit(2)), lit(limits.owners)) / 5
    return [lit(1.0), age_decades, age_decades * age_decades, mileage, owners]


def _predict_trend(
    features: list[Column], weights: list[float] | None, limits: TrendLimits
) -> Column:
    if weights is None:
        return lit(None).cast("double")
    return clamp(
        sum_columns(x * weight for x, weight in zip(features, weights, strict=True)),
        0,
        limits.log_price,
    )


def _fit_least_squares(
    df: DataFrame, features: list[Column], target: Column
) -> list[float] | None:
    """Aggregate the normal equations in Spark and solve the resulting small system locally."""
    sums = df.agg(
        *(
            F.sum(feature * other)
            for feature in features
            for other in [*features, target]
        )
    ).first()
    if sums[0] is None:
        return None
    equations = np.reshape(sums, (len(features), -1))
    return np.linalg.lstsq(equations[:, :-1], equations[:, -1], rcond=1e-10)[0].tolist()
