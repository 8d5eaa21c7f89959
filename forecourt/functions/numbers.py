"""Parse numbers from messy text. Unparseable or overflowing values become null instead of raising an error."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_replace, regexp_substr

from forecourt.functions.expressions import ColumnOrName
from forecourt.functions.text import empty_to_null


def parse_year(text: ColumnOrName) -> Column:
    """Parse the first four consecutive digits as a year: ``03/2014`` gives 2014, ``'14`` gives null."""
    return regexp_substr(text, lit("[0-9]{4}")).cast("int")


def parse_amount(text: ColumnOrName) -> Column:
    """Parse a price or distance as a 32-bit float, using only the digits and dots in the text.

    Signs and units are ignored: ``$12,345`` gives 12345, ``-500`` gives 500 and ``12k`` gives 12.
    """
    # Failed casts incur a costly Java exception, so first convert the many values that strip down to "" to null.
    amount = empty_to_null(regexp_replace(text, "[^0-9.]+", "")).try_cast("float")
    return nullif(amount, lit(math.inf))


def parse_count(text: ColumnOrName) -> Column:
    """Parse the first digit sequence as an integer: ``2nd`` and ``2.0`` give 2, ``two`` gives null."""
    return regexp_substr(text, lit("[0-9]+")).try_cast("int")
