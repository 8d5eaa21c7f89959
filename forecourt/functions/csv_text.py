"""Split CSV text into lines and fields without normalising it.

Spark's CSV reader applies one file's header to all files, renames duplicate columns, drops byte-order marks and pads
short lines. That hides the defects the quality gates check for, so the text is split with column expressions instead.

A line ends at LF, CRLF or CR. A field that starts with a double quote may contain commas and doubled quotes, and
extends to the end of the line if it is never closed. Any other quote is treated as literal text.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    when,
)

from forecourt.functions.expressions import ColumnOrName, as_column

# Repeated groups are possessive, so matching takes linear time and constant stack space on input of any length.
_LINE = r"[^\r\n]+"
_INSIDE_QUOTES = '(?:[^"]+|"")*+'
_FIELD = f'(?:"{_INSIDE_QUOTES}"?)?[^,]*'
# One segment of a quoted field: text followed by an escaped quote, the closing quote plus the rest, or end of input.
_QUOTED_STRETCH = r'(?s)\G(?:\A")?+([^"]*+)(?:"(")|"(.*)|\z)'


def first_line(text: ColumnOrName) -> Column:
    """Return the first non-empty line, or null if there is none."""
    return regexp_substr(text, lit(_LINE))


def split_lines(text: ColumnOrName) -> Column:
    """Split text into non-empty lines, without line terminators."""
    return array_remove(split(replace(text, lit("\r"), lit("\n")), "\n"), "")


def split_blocks(text: ColumnOrName, lines_per_block: int) -> Column:
    """Split text into blocks of ``lines_per_block`` non-empty lines. The last block may have fewer."""
    return regexp_extract_all(
        text, lit(rf"(?:{_LINE}[\r\n]*){{1,{lines_per_block}}}+"), 0
    )


def split_fields(line: ColumnOrName) -> Column:
    """Split a line into fields, preserving quotes. Most lines have no quotes and use a plain comma split."""
    line = as_column(line)
    quoted_fields = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD})"), 1)
    return when(line.contains('"'), quoted_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes and unescape doubled quotes in a field from :func:`split_fields`."""
    return when(
        field.startswith('"'), regexp_replace(field, _QUOTED_STRETCH, "$1$2$3")
    ).otherwise(field)


def is_unclosed(field: Column) -> Column:
    """Return whether a field from :func:`split_fields` has an unterminated quote."""
    return field.rlike(rf'\A"{_INSIDE_QUOTES}\z')
