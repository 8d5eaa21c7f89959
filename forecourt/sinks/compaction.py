"""Compaction of the small files that repeated loads leave in year partitions."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, pmod

from forecourt.files import paths_overlap
from forecourt.functions.hashing import row_position_hash
from forecourt.operators.joins import lookup
from forecourt.sources.literals import create_local_df

TARGET_FILE_BYTES = 128 << 20


def compact_year_partitions(
    spark: SparkSession, source: str, target: str, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact plain year partitions into ``target``, in files of about ``file_bytes``, keeping all partition columns.

    The source is not modified, so an interrupted run cannot lose or duplicate rows, and a rerun overwrites the target.
    Switch readers to the target once its ``_SUCCESS`` file exists. Tables that a job still appends to are compacted in
    place by :meth:`forecourt.sinks.batches.BatchedYears.compact`.

    Returns ``files_before`` and ``files_after`` per ``year``.
    """
    if paths_overlap(spark, source, target):
        raise ValueError("The target of a compaction must lie apart from its source")

    def count_files(sizes: DataFrame, alias: str) -> DataFrame:
        return sizes.groupBy("year").agg(F.sum("files").alias(alias))

    source_sizes = folder_sizes(spark, source)
    partition_cols = source_sizes.drop("files", "bytes").columns
    df = spark.read.parquet(source).withColumn("_place", row_position_hash())
    repartitioned_df = repartition_by_file_size(
        df, source_sizes, partition_cols, file_bytes
    )
    repartitioned_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy(*partition_cols).parquet(target)
    return count_files(source_sizes, "files_before").join(
        count_files(folder_sizes(spark, target), "files_after"), "year"
    )


def folder_sizes(
    spark: SparkSession, base: str, patterns: Sequence[str] = ()
) -> DataFrame:
    """Return ``files`` and ``bytes`` for all or the matching partitions under ``base``, using only the file listing."""
    files_df = spark.read.load(
        list(patterns) or base,
        format="binaryFile",
        pathGlobFilter="*.parquet",
        basePath=base,
    )
    partition_cols = files_df.drop(
        "path", "modificationTime", "length", "content"
    ).columns
    return files_df.groupBy(*partition_cols).agg(
        count("*").alias("files"), F.sum("length").alias("bytes")
    )


def repartition_by_file_size(
    df: DataFrame, sizes: DataFrame, partition_cols: Sequence[str], file_bytes: int
) -> DataFrame:
    """Repartition to one task per output file, whatever the partition size, distributing rows by the ``_place`` hash.

    Like the size listing it is built from, the file plan has one row per partition, so it is small enough to broadcast.
    """
    plan_rows, total_files = [], 0
    for *partition_values, size_bytes in (
        sizes.groupBy(*partition_cols).sum("bytes").collect()
    ):
        num_files = math.ceil(size_bytes / file_bytes)
        plan_rows.append((*partition_values, total_files, num_files))
        total_files += num_files
    plan_df = create_local_df(
        df.sparkSession,
        plan_rows,
        f"{df.select(*partition_cols).schema.toDDL()}, _first_file int, _files int",
    )
    file_index = (col("_first_file") + pmod("_place", "_files")).cast("int")
    repartitioned_df = lookup(df, broadcast(plan_df), partition_cols).repartitionById(
        max(total_files, 1), file_index
    )
    return repartitioned_df.drop("_place", "_first_file", "_files")
