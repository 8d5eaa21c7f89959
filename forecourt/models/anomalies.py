"""Detect anomalous listings using a histogram-based outlier score (HBOS).

Each feature is binned and compared within a peer group: price among similar cars, mileage and owner count among cars of
similar age, and the format of each raw numeric field among all listings. A feature's surprisal is the log ratio of the
peer group's largest bin count to the count of the listing's bin. Training only requires counting, and every score can
be attributed to individual features.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    greatest,
    inline,
    lit,
    ln,
    log1p,
    percentile_approx,
    pmod,
    sqrt,
    struct,
    when,
)

from forecourt.columns import NUMERIC_FIELDS
from forecourt.functions.expressions import sum_columns
from forecourt.functions.hashing import hash_key
from forecourt.functions.text import fold, shape, strip_lower
from forecourt.models.kinds import with_group_stats
from forecourt.operators.cleaning import (
    vehicle_age,
    filter_usable,
    with_cleaned_columns,
)
from forecourt.operators.versions import latest_versions
from forecourt.rules import Rules
from forecourt.scratch import materialize

Features = dict[str, tuple[Column, Column]]

_NUMERIC_COLUMNS = tuple(field.clean for field in NUMERIC_FIELDS)


def score_anomalies(
    raw_df: DataFrame,
    rules: Rules,
    flagged_fraction: float = 0.01,
    max_owners: int = 12,
    num_format_bins: int = 1 << 16,
) -> DataFrame:
    """Return the latest version of each listing with its ``score`` (total surprisal) and ``main_reason``.

    ``flagged`` marks approximately the highest-scoring ``flagged_fraction`` of listings for manual review. Owner counts
    above ``max_owners`` share one bin. Each field's formats are hashed into ``num_format_bins`` bins to bound the size
    of its histogram.
    """
    listings = materialize(_encode_latest_listings(raw_df, rules, num_format_bins))
    features = _build_features(rules, max_owners)
    with_surprisal = with_group_stats(
        listings, features, materialize(_compute_surprisal(listings, features))
    )

    score = sum_columns(col(name).surprise for name in features)
    top_feature = greatest(
        *(struct(f"{name}.surprise", lit(name).alias("aspect")) for name in features)
    )
    main_reason = when(score > 0, top_feature.aspect).alias("main_reason")
    scored = materialize(
        with_surprisal.select(
            "listing_id", *_NUMERIC_COLUMNS, score.alias("score"), main_reason
        )
    )
    threshold = scored.agg(percentile_approx("score", 1 - flagged_fraction)).scalar()
    return scored.withColumn("flagged", col("score") > threshold)


def _encode_latest_listings(
    raw_df: DataFrame, rules: Rules, num_format_bins: int
) -> DataFrame:
    """Return the latest version of each listing, with its make/model and field formats hashed to integers."""
    text_cols = ("car_make", "model_name", *(field.raw for field in NUMERIC_FIELDS))
    format_bins = (
        pmod(F.hash(shape(strip_lower(field.raw))), num_format_bins).alias(
            f"{field.label}_format"
        )
        for field in NUMERIC_FIELDS
    )
    model_key = hash_key(fold("car_make"), fold("model_name")).alias("model")
    latest = latest_versions(
        filter_usable(with_cleaned_columns(raw_df), rules),
        [*_NUMERIC_COLUMNS, *text_cols],
    )
    return latest.select("listing_id", *_NUMERIC_COLUMNS, model_key, *format_bins)


def _compute_surprisal(listings: DataFrame, features: Features) -> DataFrame:
    """Compute each bin's ``surprise`` in its peer group, keyed by feature index (``level``) and bin hash (``kind``)."""
    bins = (
        struct(
            lit(level).alias("level"),
            hash_key(peer_group).alias("peers"),
            hash_key(peer_group, feature_bin).alias("kind"),
        )
        for level, (peer_group, feature_bin) in enumerate(features.values())
    )
    counts = (
        listings.select(inline(array(*bins))).groupBy("level", "peers", "kind").count()
    )
    # Each feature has a bounded number of bins, which bounds the size of each window partition.
    max_count = F.max("count").over(Window.partitionBy("level", "peers"))
    return counts.select(
        "level", "kind", ln((max_count + 1) / (col("count") + 1)).alias("surprise")
    )


def _build_features(rules: Rules, max_owners: int) -> Features:
    """Map each feature name to its peer group and bin expressions."""
    age_group = floor(2 * sqrt(vehicle_age(rules)))
    price_bin = floor(2 * ln("price_usd"))
    owners = col("num_owners")
    return {
        "price_for_age": (age_group, price_bin),
        "mileage_for_age": (age_group, floor(2 * log1p("mileage_km"))),
        "owners_for_age": (
            age_group,
            when(owners > max_owners, max_owners + 1).otherwise(owners),
        ),
        **{
            f"rare_{field.label}_format": (lit(0), col(f"{field.label}_format"))
            for field in NUMERIC_FIELDS
        },
        "price_for_model": (struct("model", age_group), price_bin),
    }
