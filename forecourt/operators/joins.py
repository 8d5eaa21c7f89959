"""Joins that stay parallel when the join keys are heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from forecourt.functions.expressions import as_double
from forecourt.functions.hashing import hash_key
from forecourt.scratch import (
    materialize,
    materialize_and_count,
    materialize_and_measure,
)
from forecourt.session import get_shuffle_partitions

ROWS_PER_TILE = 2000

# Pieces (chunks of rows) are hash-partitioned, so each must be much smaller than a partition to balance the tasks.
_PIECES_PER_TASK = 4

# Use enough hash buckets that the small keys in any one bucket do not add up to a full piece.
_BUCKETS_PER_PIECE = 16


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with at most one row per key, using null-safe key equality.

    No broadcast is forced. Spark broadcasts the table if it is small enough, and otherwise shuffles and splits hot
    keys. Adaptive query execution (AQE) only splits a skewed join when both sides come directly from a shuffle, which
    is not true of a table just grouped by the same keys. Joining on a struct of the keys introduces that shuffle.
    """
    join_key = struct(*keys)
    keyed_table = table.withColumn("_lookup_key", join_key).drop(*keys)
    return rows.join(keyed_table, join_key == col("_lookup_key"), how).drop(
        "_lookup_key"
    )


def salted_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], weight: str
) -> DataFrame:
    """Run a :func:`lookup` with hot keys salted. The table's ``weight`` column holds each key's count in ``rows``.

    AQE measures compressed bytes, so it underestimates keys with near-identical rows. This salts keys by row count
    instead. There can only be a few hot keys per task, which bounds the size of their broadcast. Each row's salt is
    derived from its input partition ID, so it is stable across retries.
    """
    table, metrics = materialize_and_measure(
        table, total=F.sum(weight), heaviest=F.max(weight)
    )
    rows_per_salt = (metrics["total"] or 0) / (
        _PIECES_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    )
    if not rows_per_salt or metrics["heaviest"] <= rows_per_salt:
        return lookup(rows, table.drop(weight), keys)

    table = table.withColumn("_salts", ceil(col(weight) / rows_per_salt)).drop(weight)
    hot_keys = broadcast(table.where("_salts > 1").select(*keys, "_salts"))
    salted = lookup(rows, hot_keys, keys).withColumn(
        "_salt", zeroifnull(spark_partition_id() % col("_salts"))
    )
    replicated = table.withColumn("_salt", explode(sequence(lit(0), col("_salts") - 1)))
    return lookup(
        salted.drop("_salts"), replicated.drop("_salts"), [*keys, "_salt"]
    ).drop("_salt")


def split_by_key_skew(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Materialize the input and return two DataFrames: rows whose key fits easily in one task, and rows with hot keys.

    Keys are counted in hash buckets, of which only a few per task can be hot, regardless of cardinality or row count.
    A small key that shares a bucket with a hot key is treated as hot. A bucket that fits in one tile is never hot.
    """
    rows, total = materialize_and_count(rows)
    num_pieces = _PIECES_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    bucket = pmod(hash_key(*keys), lit(_BUCKETS_PER_PIECE * num_pieces))
    hot = (
        rows.groupBy(bucket.alias("bucket"))
        .count()
        .where(col("count") > max(total / num_pieces, ROWS_PER_TILE))
    )
    is_hot = bucket.isin([row.bucket for row in hot.collect()])
    return rows.where(~is_hot), rows.where(is_hot)


def self_join_size(rows: DataFrame, key: str, weight: str | None = None) -> DataFrame:
    """Compute the exact row count of an inner self-join on ``key``, and each key's share, without running the join.

    ``weight`` names an optional frequency weight column. Pair counts are decimals because they can overflow 64 bits.
    """
    row_count = F.sum(weight) if weight else count("*")
    pair_count = (row_count.cast("decimal(19, 0)") * row_count).cast("decimal(38, 0)")
    sizes = (
        rows.where(isnotnull(key))
        .groupBy(key)
        .agg(row_count.alias("row_count"), pair_count.alias("pair_count"))
    )
    with_total = sizes.withColumn(
        "total_pairs", sizes.agg(F.sum("pair_count")).scalar()
    )
    return with_total.withColumn(
        "pair_share", as_double("pair_count") / as_double("total_pairs")
    )


def filter_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows with duplicate keys and each key's ``count``, materialized for a downstream self-join."""
    return materialize(
        lookup(rows, rows.groupBy(*keys).count().where("count > 1"), keys, "inner")
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Inner join on non-null keys that may be skewed on both sides. Each input is read twice.

    AQE sees a join's input bytes, not its output cardinality. This counts each key's rows and splits them into salt
    buckets of about ``rows_per_tile`` rows, then joins each pair of buckets (a tile) independently.
    """
    tagged_keys = left.select(*keys, lit(True).alias("is_left")).union(
        right.select(*keys, lit(False))
    )
    salt_counts = tagged_keys.groupBy(*keys).agg(
        ceil(count_if("is_left") / rows_per_tile).alias("_lefts"),
        ceil(count_if(~col("is_left")) / rows_per_tile).alias("_rights"),
    )
    tile_keys = [*keys, "_left", "_right"]

    def add_salts(df: DataFrame, side: str, other_side: str) -> DataFrame:
        with_counts = lookup(
            df, salt_counts.where("_lefts > 0 AND _rights > 0"), keys, "inner"
        )
        other_salts = explode(sequence(lit(0), col(f"{other_side}s") - 1)).alias(
            other_side
        )
        salted = with_counts.select(
            *df.columns,
            pmod(xxhash64(*df.columns), f"{side}s").alias(side),
            other_salts,
        )
        # An explicit partition count stops AQE from coalescing tiles that are small in bytes back into one task.
        return salted.repartition(get_shuffle_partitions(df.sparkSession), *tile_keys)

    pairs = add_salts(left, "_left", "_right").join(
        add_salts(right, "_right", "_left").hint("merge"), tile_keys
    )
    return pairs.drop("_left", "_right")


def band_self_join(
    rows: DataFrame,
    keys: Sequence[str],
    band: str,
    row_id: str,
    rows_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Return each unordered pair of distinct rows with equal keys and an equal or adjacent integer ``band``.

    Pairs are returned as structs ``a`` and ``b``, without the key columns. Each key is salted on both sides in
    proportion to its row count, so hot keys are joined in tiles of about ``rows_per_tile`` rows per side, while
    small keys are not salted at all. ``row_id`` must be unique.
    """
    num_salts = ceil(col("count") / rows_per_tile)
    candidates = filter_duplicate_keys(rows, keys).select(
        *keys,
        struct(*(name for name in rows.columns if name not in keys)).alias("row"),
        num_salts.alias("tiles"),
        pmod(xxhash64(row_id), num_salts).alias("tile"),
    )
    row, row_salt = col("row"), col("tile")
    all_salts = explode(sequence(lit(0), col("tiles") - 1))

    # Replicate side a to match both its own band (step 0) and the next band (step 1).
    side_a = candidates.withColumn("step", explode(lit([0, 1]))).select(
        *keys,
        "step",
        row.alias("a"),
        (row[band] + col("step")).alias("band"),
        row_salt.alias("tile_a"),
        all_salts.alias("tile_b"),
    )
    side_b = candidates.select(
        *keys,
        row.alias("b"),
        row[band].alias("band"),
        all_salts.alias("tile_a"),
        row_salt.alias("tile_b"),
    )
    # Force a sort-merge join: the planner's size estimate ignores tile replication, so it could broadcast a large side.
    pairs = side_a.join(side_b.hint("merge"), [*keys, "band", "tile_a", "tile_b"])
    return pairs.where(
        (col("step") == 1) | (col("a")[row_id] < col("b")[row_id])
    ).select("a", "b")
