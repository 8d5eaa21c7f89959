"""Distributed row numbering for groups too large for one task, ordered by columns of any type."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    zeroifnull,
)

from forecourt.functions.expressions import ColumnOrName
from forecourt.llm.workspace import store
from forecourt.operators.ordered import SlicedOrder

# monotonically_increasing_id() uses this many low bits for the row index and stores the partition id above them.
_ROW_BITS = 33


def with_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a zero-based row number within each group as ``output_col``. Ties are ordered arbitrarily.

    A global sort splits the rows into range partitions of roughly equal size, which serve as the slices for a running
    count per group. Ties are broken by input partition id, so a large run of equal rows also spans several partitions.
    """
    sorted_rows = df.withColumn("_origin", spark_partition_id()).orderBy(
        *keys, *order_by, "_origin"
    )
    # Materialize the ids before they are used, so a task retry cannot change them.
    with_ids = store(sorted_rows.withColumn("_place", monotonically_increasing_id()))
    with_counts = SlicedOrder(
        keys, ["_place"], shiftright("_place", _ROW_BITS)
    ).with_running_sums(with_ids, _rows=lit(1))
    numbered = with_counts.withColumn(output_col, zeroifnull("_rows_before"))
    return numbered.drop("_origin", "_place", "_rows_before", "_rows_overall")
