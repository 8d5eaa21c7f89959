"""Infer which field a CSV column holds from its values alone.

Uses a naive Bayes classifier with two features per value: its text with digits masked (``$99,999``, ``diesel``) and its
format with words masked too (``9 a``), so a column of unseen words can still be classified by format. Features are
hashed into a fixed number of buckets, which bounds the model size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    element_at,
    explode,
    floor,
    get,
    lit,
    ln,
    mode,
    pmod,
    regexp_replace,
    sequence,
    size,
    try_divide,
    try_element_at,
    when,
)

from forecourt.columns import HEADERS
from forecourt.functions.csv_text import unquote
from forecourt.functions.expressions import sum_if
from forecourt.functions.text import missing_to_null, strip_lower
from forecourt.scratch import materialize
from forecourt.sources.feeds import with_fields

BUCKETS = 1 << 16

_COLUMN_KEY = ["file_id", "pos"]
_SMOOTHING = 1e-6


def extract_column_features(lines: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Count records per ``file_id``, ``pos`` and masked value, with hashed features in ``clues`` (null if missing)."""
    masked_text = col("wording")
    hashes = (
        F.hash(lit("wording"), masked_text),
        F.hash(lit("format"), regexp_replace(masked_text, r"\p{L}+", "a")),
    )
    features = when(
        masked_text.isNotNull(), array(*(pmod(value, buckets) for value in hashes))
    )
    masked_lines = lines.where("record_no > 0").withColumn(
        "line_text", regexp_replace("line_text", "[0-8]", "9")
    )
    return (
        with_fields(masked_lines)
        .withColumn("pos", explode(sequence(lit(1), size("header"))))
        .groupBy(*_COLUMN_KEY, try_element_at("fields", "pos").alias("field"))
        .count()
        .withColumn("wording", strip_lower(missing_to_null(unquote(col("field")))))
        .select(*_COLUMN_KEY, features.alias("clues"), "count")
    )


def train(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute each feature's log likelihood per expected header, from the columns labelled with a ``header_name``.

    The result has at most one row per bucket. Its ``weights`` are integers, so identical columns get identical
    scores regardless of summation order.
    """

    def log_likelihood(count: Column) -> Column:
        frequency = try_divide(count, F.sum(count).over(Window.partitionBy()))
        # A header with no training values gets a lower likelihood than any unseen feature.
        return floor(1000 * ln(coalesce(frequency + _SMOOTHING, lit(_SMOOTHING / 2))))

    return (
        features.join(labels, _COLUMN_KEY)
        .withColumn("clue", explode("clues"))
        .groupBy("clue")
        .agg(
            array(
                *(sum_if(col("header_name") == name, "count") for name in HEADERS)
            ).alias("seen")
        )
        .select(
            "clue",
            array(*map(log_likelihood, _unpack_by_name("seen"))).alias("weights"),
        )
    )


def predict(features: DataFrame, model: DataFrame) -> DataFrame:
    """Return the ``predicted_name`` of each column that has at least one feature seen in training."""
    scores = array(
        *(F.sum(col("count") * weight) for weight in _unpack_by_name("weights"))
    )
    best_position = array_position("scores", array_max("scores")).cast("int")
    return (
        features.withColumn("clue", explode("clues"))
        .join(broadcast(model), "clue")
        .groupBy(*_COLUMN_KEY)
        .agg(scores.alias("scores"))
        .select(
            *_COLUMN_KEY,
            element_at(lit(list(HEADERS)), best_position).alias("predicted_name")
        )
    )


def infer_mappings(
    columns: DataFrame, lines: DataFrame, min_records: int, buckets: int = BUCKETS
) -> DataFrame:
    """Train on the ``columns`` that are not ``held_out``, then add ``predicted_name`` to training and holdout columns.

    Columns with fewer than ``min_records`` values are dropped. Those with no known feature get the most frequent label.
    Features are hashed into ``buckets``, which bounds the model's row count and therefore the broadcast size.
    """
    features = materialize(extract_column_features(lines, buckets))
    record_counts = features.groupBy(*_COLUMN_KEY).agg(F.sum("count").alias("records"))
    columns = materialize(
        columns.join(
            record_counts.where(col("records") >= min_records), _COLUMN_KEY, "semi"
        )
    )
    labels = columns.where("NOT held_out").select(*_COLUMN_KEY, "header_name")
    majority_label = labels.agg(mode("header_name", deterministic=True)).scalar()
    predictions = columns.join(
        predict(features, train(features, labels)), _COLUMN_KEY, "left"
    )
    return predictions.withColumn(
        "predicted_name", coalesce("predicted_name", majority_label)
    )


def _unpack_by_name(array_col: str) -> list[Column]:
    """Unpack an array column into one column per expected header."""
    return [get(array_col, index) for index in range(len(HEADERS))]
