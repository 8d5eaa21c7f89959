"""Materialize and clean up an operator's intermediate tables.

Tables are stored in the cluster's shared checkpoint directory, so losing an executor only requires recomputing part of
the current step. Disk space is freed early: a step's shuffle files are deleted once its table is written, and the
tables are deleted once the operator has produced its result.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, Self

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import coalesce, lit

from forecourt.scratch import materialize, materialize_and_measure, release
from forecourt.session import get_shuffle_partitions

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a table that persists for the lifetime of the application."""
    with _enable_shuffle_cleanup(df.sparkSession):
        return materialize(df)


def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Repartition and group by ``keys`` for processing that is expensive relative to the data size.

    Near-duplicates compress so well that adaptive query execution (AQE), which uses compressed sizes, would coalesce
    their groups into a few tasks. An explicit partition count prevents this.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)


class Workspace:
    """Context manager that tracks intermediate tables and releases them on exit."""

    def __init__(self) -> None:
        self._tables: list[DataFrame] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        release(*self._tables)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as an intermediate table and return a DataFrame backed by it."""
        self._tables.append(store(df))
        return self._tables[-1]

    def store_and_measure(
        self, df: DataFrame, aggregate: Column
    ) -> tuple[DataFrame, Any]:
        """Like :meth:`store`, but also compute and return ``aggregate`` over the rows."""
        with _enable_shuffle_cleanup(df.sparkSession):
            table, metrics = materialize_and_measure(
                df, value=coalesce(aggregate, lit(0))
            )
        self._tables.append(table)
        return table, metrics["value"]

    def with_group_figures(
        self, table: DataFrame, keys: list[str], **aggregates: Column
    ) -> DataFrame:
        """Add the named group aggregates to each row of a materialized table, tolerating skewed keys.

        A window function would send each group to one task, whereas ``groupBy`` allows partial aggregation. The result
        is materialized before being joined back because AQE only splits a skewed key in a join of two plain tables.
        """
        group_stats = table.groupBy(*keys).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        return table.join(self.store(group_stats), keys)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager shuffle file cleanup, unless the session sets the option explicitly.

    Spark otherwise keeps shuffle files until garbage collection.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
