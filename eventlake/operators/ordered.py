"""Running aggregates, row numbers and exact percentiles within groups of any size.

A window function sorts each entire group in one task. These operators split a group into ordered
slices, process the slices in parallel, and propagate only one summary row per slice.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_first,
    first,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from eventlake.operators.joins import broadcast_if_small, join_on
from eventlake.session import materialize, shuffle_partitions

_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)


class RunningAggregate(NamedTuple):
    """An aggregate that can merge its own partial results, such as sum, min or max.

    If ``total`` is set, the aggregate over the entire group is also added under that column name.
    """

    aggregate: Callable[[str], Column]
    value: Column
    total: str | None = None


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] | Column,
    slice_by: Column,
    aggregates: Mapping[str, RunningAggregate],
    *,
    descending: bool = False,
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group (null for the first row).

    ``order`` is either a list of columns that uniquely orders each group or a single integer
    expression. The expression may have ties, in which case tied rows do not precede each other.

    ``slice_by`` must be non-decreasing in ``order``. Choose it so that both the rows per slice and
    the slices per group fit in one task, e.g. a time bucket for rows with distinct timestamps.
    """
    direction = desc_nulls_first if descending else asc_nulls_first
    inputs = {name: spec.value for name, spec in aggregates.items()}
    totals = {spec.total: name for name, spec in aggregates.items() if spec.total}
    sliced = rows.withColumns({"_slice": slice_by, "_is_row": lit(True), **inputs})

    def aggregate(name: str) -> Column:
        return aggregates[name].aggregate(name)

    group_window = Window.partitionBy(*keys)
    preceding_slices = group_window.orderBy(direction("_slice")).rowsBetween(
        *_PRECEDING_ROWS_FRAME
    )
    # Spark reuses ``rows`` across both branches only if both read every column. This count filters
    # nothing, but prevents column pruning on the summary branch, which would cause a second scan.
    pruning_guard = count_if(F.hash(*rows.columns) != 0).alias("_needs_all")
    prefix_aggregates = (
        sliced.groupBy(*keys, "_slice")
        .agg(pruning_guard, *(aggregate(name).alias(name) for name in aggregates))
        .filter("_needs_all >= 0")
        .select(
            *keys,
            "_slice",
            lit(False).alias("_is_row"),
            *(
                aggregate(name).over(preceding_slices).alias(name)
                for name in aggregates
            ),
            *(
                aggregate(name).over(group_window).alias(total)
                for total, name in totals.items()
            ),
        )
        .dropna("all", subset=[*aggregates, *totals])
    )
    # The prefix aggregate row sorts first in its slice and summarizes all preceding slices.
    slice_window = Window.partitionBy(*keys, "_slice")
    if isinstance(order, Column):
        sort_key = when(col("_is_row"), order)
        preceding_rows = slice_window.orderBy(direction(sort_key)).rangeBetween(
            *_PRECEDING_ROWS_FRAME
        )
    else:
        ordered_window = slice_window.orderBy("_is_row", *map(direction, order))
        preceding_rows = ordered_window.rowsBetween(*_PRECEDING_ROWS_FRAME)
    results = {name: aggregate(name).over(preceding_rows) for name in aggregates}
    results |= {total: first(total).over(preceding_rows) for total in totals}
    return (
        sliced.unionByName(prefix_aggregates, allowMissingColumns=True)
        .withColumns(results)
        .filter("_is_row")
        .drop("_slice", "_is_row")
    )


def with_position(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Add ``position``, the zero-based row number within each group, sorted by ``order``.

    Ties are broken arbitrarily. Intended for a small number of large groups.
    """
    sliced = _range_partition_and_sort(rows, [*keys, *order])
    preceding_slices = (
        Window.partitionBy(*keys).orderBy("_range").rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    preceding_count = coalesce(F.sum("_rows").over(preceding_slices), lit(0))
    offsets = (
        sliced.groupBy(*keys, "_range")
        .agg(count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .select(*keys, "_range", (preceding_count - col("_first")).alias("_shift"))
    )
    joined = join_on(sliced, broadcast_if_small(offsets), [*keys, "_range"])
    return joined.select(
        *rows.columns, (col("_serial") + col("_shift")).alias("position")
    )


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    *other_aggregates: Column,
    slice_by: Column | None = None,
) -> DataFrame:
    """Compute exact percentiles for each group using the nearest-rank method.

    ``histogram`` has one row per group and value, with its ``count``. ``other_aggregates`` are
    computed over the same rows. If the value range is known, pass ``slice_by`` as for
    ``with_preceding_aggregates``; otherwise the histogram is sorted once into evenly sized slices.
    """
    if slice_by is None:
        histogram = _range_partition_and_sort(histogram, [*keys, value_col])
        slice_by = col("_range")
    aggregates = {"_below": RunningAggregate(F.sum, col("count"), total="_total")}
    cumulative = with_preceding_aggregates(
        histogram, keys, [value_col], slice_by, aggregates
    )
    cumulative_count = coalesce("_below", lit(0)) + col("count")
    percentile_cols = [
        F.min(
            when(cumulative_count * 100 >= col("_total") * percent, col(value_col))
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    return cumulative.groupBy(*keys).agg(*percentile_cols, *other_aggregates)


def _range_partition_and_sort(
    rows: DataFrame, order: Sequence[str | Column]
) -> DataFrame:
    """Sort rows into evenly sized range partitions.

    Adds ``_range``, the partition ID, and ``_serial``, a consecutive ID within each partition.

    Ties are broken by input partition ID, so even large numbers of identical rows are distributed.
    The result is materialized because Spark resamples the range bounds each time it runs a sort.
    """
    sorted_rows = (
        rows.withColumn("_origin", spark_partition_id())
        .repartitionByRange(shuffle_partitions(rows.sparkSession), *order, "_origin")
        .sortWithinPartitions(*order)
    )
    id_cols = {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
    return materialize(sorted_rows.withColumns(id_cols).drop("_origin"))
