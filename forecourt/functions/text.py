"""Predicates and normalisation for user-entered text."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_replace,
    rlike,
    when,
)

from forecourt.functions.expressions import ColumnOrName, as_column

# Placeholders that sellers use for missing values, in lowercase.
MISSING_TOKENS = ("", "n/a", "na", "null", "none", "#n/a", "-", "unknown")

# Unlike SQL's trim, this also covers tabs, non-breaking spaces and full-width spaces.
_SPACE = r"\p{IsWhite_Space}"


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def strip_lower(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace and convert to lowercase."""
    return lower(
        regexp_replace(
            text, rf"\A{_SPACE}++|{_SPACE}(?<!{_SPACE}{{2}}){_SPACE}*+\z", ""
        )
    )


def is_missing(text: ColumnOrName, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """Check for null or a placeholder such as ``N/A``, ignoring case and padding. Never returns null."""
    token_pattern = "|".join(re.escape(token) for token in tokens)
    return coalesce(
        rlike(text, lit(rf"(?iu)\A{_SPACE}*+(?:{token_pattern}){_SPACE}*+\z")),
        lit(True),
    )


def missing_to_null(text: ColumnOrName) -> Column:
    """Replace values that match :func:`is_missing` with null."""
    return when(~is_missing(text), as_column(text))


def is_padded(text: ColumnOrName) -> Column:
    """Return whether the text has leading or trailing whitespace."""
    return as_column(text).rlike(rf"\A{_SPACE}|{_SPACE}\z")


def has_four_digits(text: ColumnOrName) -> Column:
    """Return whether the text contains four consecutive Unicode digits, as in a year."""
    return as_column(text).rlike(r"\p{Nd}{4}")


def fold(text: ColumnOrName) -> Column:
    """Normalise text to a match key of lowercase letters and digits. Return null if the key is empty."""
    return empty_to_null(regexp_replace(lower(text), r"[^\p{L}\p{Nd}]+", ""))


def shape(text: ColumnOrName) -> Column:
    """Return a format mask with ``9`` per digit sequence and ``a`` per word: ``$12,450 USD`` gives ``$9,9 a``."""
    return regexp_replace(regexp_replace(text, "[0-9]+", "9"), r"\p{L}+", "a")
