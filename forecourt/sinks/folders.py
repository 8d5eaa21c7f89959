"""Parquet datasets, either partitioned by model year or written as a single file for small reports."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from forecourt.files import exists, escape_glob, glob_paths
from forecourt.sources.literals import create_empty_df

log = logging.getLogger(__name__)


def overwrite_folder(df: DataFrame, path: str, partitions: tuple[str, ...] = ()) -> int:
    """Overwrite ``path`` with ``df`` and return the row count."""
    return _write(df, path, partitions, scope="static")


def overwrite_single_file(df: DataFrame, path: str) -> int:
    """Overwrite ``path`` with exactly one data file. Intended for aggregated reports.

    Only the result is shuffled to the writing task; ``coalesce(1)`` would run the aggregation in that task too.
    """
    return overwrite_folder(df.repartition(1), path)


def overwrite_partitioned_by_year(df: DataFrame, path: str) -> int:
    """Overwrite ``path`` with ``df`` partitioned by year, removing all existing partitions."""
    return _write(_rebalance_by_year(df), path, partitions=("year",), scope="static")


def replace_year_partitions(df: DataFrame, path: str) -> int:
    """Overwrite only the year partitions present in ``df``."""
    return _write(_rebalance_by_year(df), path, partitions=("year",), scope="dynamic")


def overwrite_batches(df: DataFrame, path: str) -> int:
    """Overwrite ``path`` with ``df`` partitioned as ``year=<year>/batch=<batch>``."""
    return _write(
        _rebalance_by_year(df), path, partitions=("year", "batch"), scope="static"
    )


def replace_batches(df: DataFrame, path: str) -> int:
    """Overwrite only the ``year=<year>/batch=<batch>`` partitions present in ``df``, so retries are idempotent."""
    return _write(
        df.hint("rebalance", "year", "batch"),
        path,
        partitions=("year", "batch"),
        scope="dynamic",
    )


def add_batch(df: DataFrame, path: str, batch: int) -> int:
    """Write ``df`` to the ``batch=<batch>`` partition, overwriting it so that retries are idempotent."""
    return overwrite_folder(df, f"{path}/batch={batch}")


def read_folder(
    spark: SparkSession, path: str, schema: StructType | str, batch: int | None = None
) -> DataFrame:
    """Read a dataset written by this module, in schema column order. The result is empty if nothing was written yet.

    If ``batch`` is given, only that batch's files are listed and read, regardless of how many other batches exist.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if batch is None:
        input_paths = [escape_glob(path)] if exists(spark, path) else []
    else:
        patterns = (
            f"{escape_glob(path)}/batch={batch}",
            f"{escape_glob(path)}/year=*/batch={batch}",
        )
        input_paths = [
            escape_glob(batch_path)
            for pattern in patterns
            for batch_path in glob_paths(spark, pattern)
        ]
    if not input_paths:
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*input_paths)
        .select(*schema.names)
    )


def _rebalance_by_year(df: DataFrame) -> DataFrame:
    """Rebalance by year to avoid small files. Unlike a repartition, this splits a skewed year across tasks."""
    return df.hint("rebalance", "year")


def _write(df: DataFrame, path: str, partitions: tuple[str, ...], scope: str) -> int:
    observation = Observation()
    writer = df.observe(observation, count("*").alias("rows")).write.mode("overwrite")
    writer.option("partitionOverwriteMode", scope).partitionBy(*partitions).parquet(
        path
    )
    row_count = observation.get["rows"]
    log.info("Wrote %d rows to %s", row_count, path)
    return row_count
