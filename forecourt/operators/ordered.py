"""Window functions for groups that are too large for one task.

A window partitioned by a key sends all of that key's rows to a single task. Here each group is first split into
*slices*, which are contiguous ranges of its sort order, and windows run within each slice. Values are propagated
across slices by a second window over the boundary rows only. No task then holds more than one slice, or a few rows
per slice, and the results match those of a regular window.

Smaller slices hold fewer rows but add more boundaries, so slice width depends on the session's shuffle partition count.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    equal_null,
    first,
    floor,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    log2,
    row_number,
    signum,
    size,
    struct,
    unix_micros,
    when,
)

from forecourt.functions.dates import DAY_MICROS
from forecourt.functions.expressions import ColumnOrName, as_double
from forecourt.scratch import materialize
from forecourt.session import get_shuffle_partitions

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)
_ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)
_NULL_SLICE = -(1 << 62)
_MIN_TASKS = 16


def time_slice(rows: DataFrame, moment: str) -> Column:
    """Return the slice number for a timestamp column. Each day is split into one slice per task."""
    return floor(unix_micros(moment) / (DAY_MICROS / _task_count(rows)))


def magnitude_slice(rows: DataFrame, number: str) -> Column:
    """Return the log-scale slice number for a numeric column. Each doubling is split into one slice per task."""
    return floor(
        signum(number) * log2(1 + F.abs(as_double(number))) * _task_count(rows)
    )


class SlicedOrder:
    """A sliced window partitioned by ``keys`` and sorted by ``order_by``, which must be unique within each group.

    ``slice_no`` is an integer expression. Each of its values must cover one contiguous range of the sort order.
    """

    def __init__(
        self, keys: Sequence[str], order_by: Sequence[str], slice_no: Column
    ) -> None:
        self._order = order_by
        self._slice_no = coalesce(slice_no, lit(_NULL_SLICE))
        self._in_slice = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
        # A group's boundary rows share the partition where `_inner` is null; other rows stay partitioned by slice.
        self._across = Window.partitionBy(*keys, "_inner").orderBy(*order_by)

    def with_previous(
        self, rows: DataFrame, value: ColumnOrName, output_col: str
    ) -> DataFrame:
        """Add ``lag(value)`` as ``output_col``. The value must not be null."""
        sliced = self._sliced(rows).withColumns(
            {
                "_previous": lag(value).over(self._in_slice),
                "_next": lead("_slice").over(self._in_slice),
            }
        )
        marked = _mark_slice_boundaries(sliced, isnull("_previous") | isnull("_next"))
        lagged = marked.withColumn(
            output_col, coalesce("_previous", lag(value).over(self._across))
        )
        return lagged.drop("_slice", "_inner", "_previous", "_next")

    def runs(self, rows: DataFrame, value: str, previous: str, end: str) -> DataFrame:
        """Keep the first row of each run of equal values. Requires non-null values and a single non-null sort column.

        The ``previous`` column holds the previous run's value, and ``end`` holds the start of the next run.
        """
        (order_col,) = self._order
        is_run_start = ~equal_null(value, previous)
        slice_runs = (
            self._sliced(rows)
            .withColumn(previous, lag(value).over(self._in_slice))
            .where(is_run_start)
            .withColumns(
                {
                    end: lead(order_col).over(self._in_slice),
                    "_place": row_number().over(self._in_slice),
                }
            )
        )
        # A slice's first row may continue an earlier run, which then ends at the slice's second row.
        return (
            _mark_slice_boundaries(slice_runs, (col("_place") <= 2) | isnull(end))
            .withColumn(previous, coalesce(previous, lag(value).over(self._across)))
            .where(is_run_start)
            .withColumn(end, coalesce(end, lead(order_col).over(self._across)))
            .drop("_slice", "_inner", "_place")
        )

    def with_nearby(
        self, rows: DataFrame, value: str, radius: int, output_col: str
    ) -> DataFrame:
        """Add an array of the non-null ``value`` from the current row and up to ``radius`` rows on each side."""
        frames = {"_behind": (-radius, -1), "_ahead": (1, radius)}
        is_truncated = {side: size(side) < radius for side in frames}

        def collect_neighbours(window: WindowSpec, side: str) -> Column:
            return collect_list(value).over(window.rowsBetween(*frames[side]))

        sliced = self._sliced(rows).withColumns(
            {side: collect_neighbours(self._in_slice, side) for side in frames}
        )
        before, after = (
            when(is_truncated[side], collect_neighbours(self._across, side)).otherwise(
                col(side)
            )
            for side in frames
        )
        marked = _mark_slice_boundaries(
            sliced, is_truncated["_behind"] | is_truncated["_ahead"]
        )
        return marked.withColumn(output_col, concat(before, array(value), after)).drop(
            "_slice", "_inner", *frames
        )

    def with_running_sums(self, rows: DataFrame, **values: ColumnOrName) -> DataFrame:
        """For each value, add ``<name>_before`` (sum of the preceding rows) and ``<name>_overall`` (group total).

        As with SQL ``SUM``, each is null when there are no non-null inputs.
        """
        return self._with_running(
            rows, values, F.sum, lambda a, b: coalesce(a + b, a, b)
        )

    def with_running_maxima(self, rows: DataFrame, **values: ColumnOrName) -> DataFrame:
        """Like :meth:`with_running_sums`, but computes the maximum."""
        return self._with_running(rows, values, F.max, greatest)

    def _with_running(
        self,
        rows: DataFrame,
        values: Mapping[str, ColumnOrName],
        aggregate: Callable[[ColumnOrName], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Compute running aggregates per slice, then merge in earlier slices' totals via each slice's first row."""

        def aggregate_over(
            inputs: Mapping[str, ColumnOrName], window: WindowSpec
        ) -> Column:
            return struct(
                *(
                    aggregate(value).over(window).alias(name)
                    for name, value in inputs.items()
                )
            )

        is_first = row_number().over(self._in_slice) == 1
        sliced = self._sliced(rows).withColumns(
            {
                "_local": aggregate_over(
                    values, self._in_slice.rowsBetween(*_PRECEDING_ROWS)
                ),
                "_total": when(
                    is_first,
                    aggregate_over(values, self._in_slice.rowsBetween(*_ALL_ROWS)),
                ),
            }
        )
        totals = {name: f"_total.{name}" for name in values}
        propagated = _mark_slice_boundaries(sliced, isnotnull("_total")).withColumns(
            {
                "_carried": aggregate_over(
                    totals, self._across.rowsBetween(*_PRECEDING_ROWS)
                ),
                "_overall": aggregate_over(
                    totals, self._across.rowsBetween(*_ALL_ROWS)
                ),
            }
        )
        results = {}
        for name in values:
            preceding_total = first(f"_carried.{name}").over(self._in_slice)
            results[f"{name}_before"] = combine(col(f"_local.{name}"), preceding_total)
            results[f"{name}_overall"] = first(f"_overall.{name}").over(self._in_slice)
        return propagated.withColumns(results).drop(
            "_slice", "_inner", "_local", "_total", "_carried", "_overall"
        )

    def _sliced(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("_slice", self._slice_no)


def with_count_ranks(groups: DataFrame, count_col: str) -> DataFrame:
    """Rank groups by descending row count, without sorting all groups in a single task.

    Adds ``count_rank`` (equal for ties), ``rows_at_or_above`` (rows in groups at least this large), ``all_rows`` and
    ``all_groups``. The window runs over the *distinct* counts. N rows can produce at most sqrt(2N) distinct counts,
    which is under 1.5 million for a trillion rows.
    """
    groups = materialize(groups)
    histogram = groups.groupBy(count_col).agg(
        count("*").alias("tier_groups"), F.sum(count_col).alias("tier_rows")
    )
    running_window = Window.orderBy(desc(count_col))
    full_window = running_window.rowsBetween(*_ALL_ROWS)
    ranked = histogram.select(
        count_col,
        (F.sum("tier_groups").over(running_window) - col("tier_groups") + 1).alias(
            "count_rank"
        ),
        F.sum("tier_rows").over(running_window).alias("rows_at_or_above"),
        F.sum("tier_rows").over(full_window).alias("all_rows"),
        F.sum("tier_groups").over(full_window).alias("all_groups"),
    )
    return groups.join(ranked, count_col)


def first_rows(rows: DataFrame, order_col: str, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the lowest values in ``order_col``, which must be a non-null integer column.

    A plain top-k sends ``limit`` rows from every input partition to one task. To avoid this, a range filter is widened
    from the minimum until it matches enough rows. Each count reads one column and skips files using their statistics.
    """
    min_value, max_value = rows.agg(F.min(order_col), F.max(order_col)).first()
    width = max(limit, 1)
    while min_value is not None and min_value + width < max_value:
        candidates = rows.where(col(order_col) <= min_value + width)
        if candidates.count() >= limit:
            return candidates.orderBy(order_col).limit(limit)
        width *= 8
    return rows.orderBy(order_col).limit(limit)


def _mark_slice_boundaries(sliced: DataFrame, is_boundary: Column) -> DataFrame:
    return sliced.withColumn("_inner", when(~is_boundary, col("_slice")))


def _task_count(rows: DataFrame) -> int:
    return max(get_shuffle_partitions(rows.sparkSession), _MIN_TASKS)
