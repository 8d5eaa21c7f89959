"""Parsing of sellers' CSV files into lines and records, using each file's own header.

Files arrive as a table of uploads (``file_id``, ``csv_text``) or as a folder (:mod:`forecourt.sources.csv_folder`).
Both are represented as a :class:`Feed`, which produces *feed lines*: one row per non-empty line, with

* ``file_id``, ``line_text`` and ``record_no``, which is 0 for the header and numbers the records from 1;
* the columns added by :func:`with_header_metadata`, which are constant within a file.

A file with no lines still produces one row, with ``record_no`` 0 and no text, so that validation can reject it.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_position,
    coalesce,
    col,
    get,
    lit,
    nullifzero,
    posexplode_outer,
    reverse,
    size,
    sort_array,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from forecourt.columns import HEADERS, RAW_COLUMNS
from forecourt.functions.csv_text import (
    first_line,
    split_blocks,
    split_fields,
    split_lines,
    unquote,
)
from forecourt.functions.expressions import evaluate_once
from forecourt.functions.text import empty_to_null

HEADER_COLUMNS = (
    "header_line",
    "header",
    "positions",
    "absent_names",
    "repeated_names",
)


@dataclass(frozen=True)
class Feed:
    """A set of CSV files.

    ``parts`` holds at least one row per ``file_id``, and ``split`` converts those rows to feed lines. Filters are
    applied before splitting, so excluded files are never parsed.
    """

    parts: DataFrame
    split: Callable[[DataFrame], DataFrame]

    @property
    def id_type(self) -> str:
        """The SQL type of ``file_id``."""
        return dict(self.parts.dtypes)["file_id"]

    def lines(self) -> DataFrame:
        """Return the feed lines of all files."""
        return self.split(self.parts).select(
            "file_id", "record_no", "line_text", *HEADER_COLUMNS
        )

    def file_ids(self) -> DataFrame:
        """Return the distinct ``file_id`` values."""
        return self.parts.select("file_id").distinct()

    def only(self, file_ids: DataFrame) -> "Feed":
        """Keep only the files whose ``file_id`` is in ``file_ids``."""
        return replace(self, parts=self.parts.join(file_ids, "file_id", "semi"))

    def without(self, file_ids: DataFrame) -> "Feed":
        """Exclude the files whose ``file_id`` is in ``file_ids``."""
        return replace(self, parts=self.parts.join(file_ids, "file_id", "anti"))

    def where(self, condition: Column) -> "Feed":
        """Filter the files by a condition on ``file_id``."""
        return replace(self, parts=self.parts.where(condition))


def feed_from_uploads(uploads: DataFrame, lines_per_block: int | None = None) -> Feed:
    """Build a feed from a table of uploads. Each is parsed by the task that reads it, in one scan and with no shuffle.

    For a few very large uploads, set ``lines_per_block`` to split every file into blocks of that many lines and
    repartition them across the cluster before parsing. The resulting lines are the same.
    """
    return Feed(
        uploads.select("file_id", "csv_text"), partial(_split_uploads, lines_per_block)
    )


def upload_headers(uploads: DataFrame) -> DataFrame:
    """Return one row per upload, replacing its text with the columns from :func:`with_header_metadata`."""
    return with_header_metadata(_with_header_line(uploads).drop("csv_text"))


def with_header_metadata(df: DataFrame) -> DataFrame:
    """Add the metadata columns derived from ``header_line``.

    ``header`` lists the column names as written. ``positions`` holds the zero-based index of each expected column: its
    last occurrence if duplicated, or null if missing. ``absent_names`` counts the missing expected columns, and
    ``repeated_names`` counts the names that occur more than once.
    """
    with_header_df = df.withColumn("header", _header_names())
    return evaluate_once(with_header_df, "header").withColumns(_header_metadata_exprs())


def with_fields(lines: DataFrame) -> DataFrame:
    """Split each line into a ``fields`` array, preserving quotes."""
    return lines.withColumn("fields", split_fields("line_text"))


def with_raw_columns(lines: DataFrame) -> DataFrame:
    """Add the eight raw columns, using their positions in the file's header. Empty or missing fields are null."""
    return with_fields(lines).withColumns(_raw_column_exprs()).drop("fields")


def read_records(lines: DataFrame) -> DataFrame:
    """Parse string-typed records from the files whose header has every expected column and no duplicates."""
    valid_lines = lines.where(
        "record_no > 0 AND absent_names = 0 AND repeated_names = 0"
    )
    return evaluate_once(
        with_raw_columns(valid_lines).select("file_id", "record_no", *RAW_COLUMNS),
        *RAW_COLUMNS
    )


def _with_header_line(texts: DataFrame) -> DataFrame:
    return texts.withColumn("header_line", first_line("csv_text"))


def _split_uploads(lines_per_block: int | None, texts: DataFrame) -> DataFrame:
    """Split uploads into feed lines. Blocks have a fixed line count, so records can be numbered without a sort."""
    blocks = _with_header_line(texts)
    lines_before = lit(0)
    if lines_per_block:
        block = posexplode_outer(split_blocks("csv_text", lines_per_block)).alias(
            "block_no", "csv_text"
        )
        blocks = blocks.select("file_id", "header_line", block).repartition(
            "file_id", "block_no"
        )
        lines_before = zeroifnull("block_no") * lines_per_block
    lines = with_header_metadata(blocks).select(
        "*", posexplode_outer(split_lines("csv_text")).alias("place", "line_text")
    )
    return lines.withColumn(
        "record_no", (lines_before + zeroifnull("place")).cast("bigint")
    )


@cache
def _header_names() -> Column:
    return coalesce(transform(split_fields("header_line"), unquote), array())


@cache
def _header_metadata_exprs() -> dict[str, Column]:
    header = col("header")
    expected = lit(list(HEADERS))

    def find_last_index(name: Column) -> Column:
        position_from_end = nullifzero(array_position(reverse(header), name))
        return size(header) - position_from_end.cast("int")

    # Sorting makes duplicate names adjacent.
    sorted_names = sort_array(header)
    duplicates = zip_with(
        sorted_names,
        F.slice(sorted_names, 2, size(header)),
        lambda x, y: when(x == y, x),
    )
    return {
        "positions": transform(expected, find_last_index),
        "absent_names": size(array_except(expected, header)),
        "repeated_names": size(array_distinct(array_compact(duplicates))),
    }


@cache
def _raw_column_exprs() -> dict[str, Column]:
    fields = (
        get("fields", get("positions", index)) for index in range(len(RAW_COLUMNS))
    )
    return {
        name: empty_to_null(unquote(field))
        for name, field in zip(RAW_COLUMNS, fields, strict=True)
    }
