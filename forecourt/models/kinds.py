"""Vehicle group statistics at several levels of granularity, so rare spellings can back off to a coarser group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, posexplode, struct

from forecourt.functions.expressions import ColumnOrName
from forecourt.functions.hashing import hash_key
from forecourt.operators.names import NAME_KEYS

# Maps each level's name to its grouping columns. The group key (``kind``) is a 64-bit hash of their values.
Levels = Mapping[str, Sequence[ColumnOrName]]

# Ordered from coarsest to finest.
CAR_LEVELS: Levels = {
    "of_make": ["make_key"],
    "of_model": ["model_key"],
    "of_both": NAME_KEYS,
}


def explode_by_level(df: DataFrame, levels: Levels, *value_cols: str) -> DataFrame:
    """Explode each row into one per level, with ``value_cols``, the ``level`` index and the group key (``kind``)."""
    group_keys = array(*(hash_key(*group_cols) for group_cols in levels.values()))
    return df.select(*value_cols, posexplode(group_keys).alias("level", "kind"))


def with_group_stats(df: DataFrame, levels: Levels, stats: DataFrame) -> DataFrame:
    """Add a struct column per level with the group's row from the stored ``stats`` table, or null for unseen groups.

    Levels are joined separately, finest first. Even if that level is too large to broadcast, adaptive query
    execution knows the sizes of the coarser ones by then, and avoids another shuffle for those that are small.
    """
    stats_struct = struct(
        *(name for name in stats.columns if name not in ("level", "kind"))
    )
    for index, (name, group_cols) in reversed(list(enumerate(levels.items()))):
        level_stats = stats.where(col("level") == index).select(
            "kind", stats_struct.alias(name)
        )
        df = (
            df.withColumn("kind", hash_key(*group_cols))
            .join(level_stats, "kind", "left")
            .drop("kind")
        )
    return df
