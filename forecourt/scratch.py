"""Store intermediate results in the cluster's shared checkpoint directory, where they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, lit

from forecourt.files import TemporaryFolder
from forecourt.session import is_local_mode

_FOLDERS: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may go without one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared directory that exists for the lifetime of the application, and return its path."""
    return TemporaryFolder(
        spark, get_checkpoint_dir(spark), f"forecourt-{purpose}"
    ).location


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads from it.

    Unlike caching, this truncates the lineage and gives the optimizer the actual size for choosing join strategies.
    """
    spark = rows.sparkSession
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark), "forecourt-step")
    path = f"{folder.location}/rows"
    rows.write.parquet(path)
    materialized = spark.read.schema(rows.schema).parquet(path)
    _FOLDERS[materialized] = folder
    return materialized


def release(*dfs: DataFrame) -> None:
    """Delete scratch tables that are no longer needed. DataFrames not returned by :func:`materialize` are ignored."""
    for df in dfs:
        if folder := _FOLDERS.pop(df, None):
            folder.remove()


def materialize_and_measure(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the named aggregates in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized, observation.get


def materialize_and_count(
    rows: DataFrame, condition: Column | bool = True
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count those that match ``condition`` in the same pass."""
    materialized, metrics = materialize_and_measure(
        rows, count=count_if(lit(condition))
    )
    return materialized, metrics["count"]


@contextmanager
def stored(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block and delete the scratch table on exit."""
    materialized = materialize(rows)
    try:
        yield materialized
    finally:
        release(materialized)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` on the executors for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
