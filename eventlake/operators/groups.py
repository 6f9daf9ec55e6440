"""Apply a user-defined function once per group, for groups of any size."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable,
    schema: str,
    *,
    order: Sequence[str] = (),
    use_arrow: bool = False,
) -> DataFrame:
    """Call ``func`` once per group, with all of the group's rows sorted by ``order``.

    If ``func`` is type-hinted to take and return an ``Iterator`` of pandas DataFrames or Arrow
    record batches, the group is streamed in batches and need not fit in memory. Otherwise it is
    passed as one DataFrame or Arrow table. Avoid side effects in ``func``, as tasks can be retried.

    Each call runs in a single task. For running aggregates over skewed groups, use
    ``ordered.with_preceding_aggregates``, which distributes the work across tasks.
    """
    groups = rows.repartition(*keys).sortWithinPartitions(*keys, *order).groupBy(*keys)
    return (groups.applyInArrow if use_arrow else groups.applyInPandas)(func, schema)
