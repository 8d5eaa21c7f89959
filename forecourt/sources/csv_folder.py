"""Readers for a folder of CSV files, either as a feed with per-file headers or as an export with a uniform header."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    struct,
    to_json,
    when,
    zeroifnull,
)

from forecourt.columns import CRITICAL_FIELDS, FIELDS, RAW_COLUMNS
from forecourt.files import list_input_files, get_last_glob_match
from forecourt.scratch import materialize
from forecourt.sources.byte_order_marks import BYTE_ORDER_MARK, starts_with_bom
from forecourt.sources.feeds import Feed, with_header_metadata

_BROADCAST_BYTES = 64 << 20


def read_export(spark: SparkSession, location: str) -> DataFrame:
    """Read raw records from CSV files that share the same header, using Spark's built-in CSV reader.

    This takes one scan and no shuffle regardless of file size, but cannot validate files individually: a mismatched
    header fails the job. Headers may use the sellers' column names (case-insensitive) or the cleaned names. Only the
    critical columns are required.
    """
    _list_nonempty_files(spark, location)
    df = spark.read.csv(
        location, header=True, enforceSchema=False, escape='"', recursiveFileLookup=True
    )
    df = df.withColumnsRenamed(
        {name: field.raw for field in FIELDS for name in (field.header, field.clean)}
    )
    missing_fields = [field for field in FIELDS if field.raw not in df.columns]
    if missing_critical := [
        field.header for field in missing_fields if field in CRITICAL_FIELDS
    ]:
        raise ValueError(f"The files at {location} lack the columns {missing_critical}")
    return df.withColumns(
        {field.raw: lit(None).cast("string") for field in missing_fields}
    ).select(*RAW_COLUMNS)


def folder_feed(spark: SparkSession, location: str) -> Feed:
    """Build a feed from all UTF-8 files under a path or glob pattern, recursively. A file's ``file_id`` is its URI.

    A single reader handles any file size, compression and line ending, and splits large files across tasks. It runs
    once, eagerly: lines are materialized in read order with their position in the task. A small table of input splits
    then maps those positions to record numbers, so the lines are never sorted, however often they are reused.
    """
    file_ids = list_input_files(_list_nonempty_files(spark, location)).select(
        _normalize_uri("uri").alias("file_id")
    )
    raw_lines = spark.read.text(location, recursiveFileLookup=True).select(
        _normalize_uri("_metadata.file_path").alias("file_id"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("place"),
        # The ID increments only when evaluated, so only non-empty lines are numbered.
        when(col("value") != "", monotonically_increasing_id()).alias("line_no"),
        col("value").alias("line_text"),
    )
    lines = materialize(raw_lines)
    splits = materialize(_describe_splits(lines, file_ids))
    # Add a header row for every file. The header is not necessarily the first line that the reader returned.
    header_rows = splits.where("split_start < 0").select("file_id", "split_start")
    parts = (
        lines.where("line_no IS NOT NULL")
        .drop("place")
        .unionByName(header_rows, allowMissingColumns=True)
    )
    return Feed(parts, partial(_number_lines, _as_hash_join_side(splits)))


def _describe_splits(lines: DataFrame, file_ids: DataFrame) -> DataFrame:
    """Compute each split's line-to-record offset (``shift``) and file header. Each file gets a sentinel split at -1."""
    # Keep strings out of the aggregates: they would force a sort-based aggregation of all lines in each task.
    splits = lines.groupBy("file_id", "split_start").agg(
        count("line_no").alias("lines"),
        F.min("line_no").alias("first_no"),
        (F.min("place") == F.min(when(isnotnull("line_no"), col("place")))).alias(
            "opens_with_text"
        ),
    )
    splits = materialize(
        splits.unionByName(
            file_ids.withColumn("split_start", lit(-1)), allowMissingColumns=True
        )
    )
    first_lines = lines.join(
        _as_hash_join_side(splits.select(col("first_no").alias("line_no"))),
        "line_no",
        "semi",
    )
    with_first_lines = splits.unionByName(
        first_lines.select("file_id", "split_start", "line_text"),
        allowMissingColumns=True,
    )
    files = with_first_lines.groupBy("file_id").agg(
        min_by("line_text", when(isnotnull("line_text"), col("split_start"))).alias(
            "first_line"
        ),
        expr("count_if(split_start = 0 AND opens_with_text) > 0").alias(
            "opens_with_text"
        ),
    )
    # A BOM is part of the first line. If that line is otherwise empty, the BOM alone is the header.
    headers = files.withColumn("marked", starts_with_bom("file_id")).selectExpr(
        "file_id",
        "marked AND NOT opens_with_text AS mark_alone",
        f"if(marked, '{BYTE_ORDER_MARK}' || if(opens_with_text, first_line, ''), first_line) AS header_line",
    )
    lines_before = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("split_start")
    ) - col("lines")
    offsets = splits.select(
        "file_id", "split_start", (lines_before - col("first_no")).alias("shift")
    )
    return with_header_metadata(
        offsets.join(headers, "file_id").withColumn(
            "shift", expr("shift + int(mark_alone)")
        )
    )


def _number_lines(splits: DataFrame, parts: DataFrame) -> DataFrame:
    numbered_lines = parts.join(splits, ["file_id", "split_start"]).withColumn(
        "record_no", expr("line_no + shift")
    )
    return numbered_lines.where("split_start < 0 OR record_no > 0").withColumns(
        {
            "record_no": zeroifnull("record_no"),
            "line_text": coalesce("line_text", "header_line"),
        }
    )


def _as_hash_join_side(splits: DataFrame) -> DataFrame:
    """Hint materialized splits as the build side of a hash join, so that the lines are not buffered or sorted.

    Uses a broadcast join if the measured size is small enough, and a shuffle hash join otherwise.
    """
    (size_bytes,) = splits.agg(F.sum(octet_length(to_json(struct("*"))))).first()
    return splits.hint(
        "broadcast" if size_bytes <= _BROADCAST_BYTES else "shuffle_hash"
    )


def _list_nonempty_files(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per non-empty file. Raise ``FileNotFoundError`` if there are no files at all."""
    if get_last_glob_match(spark, location) is not None:
        files = spark.read.load(location, format="binaryFile", recursiveFileLookup=True)
        if not list_input_files(files).isEmpty():
            return files
    raise FileNotFoundError(f"No input has landed at {location}")


def _normalize_uri(uri: str) -> Column:
    """Normalize URIs such as ``file:///a`` to ``file:/a``."""
    return regexp_replace(uri, r"\A([^:/]+):///", "$1:/")
