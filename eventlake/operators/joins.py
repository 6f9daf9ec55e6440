"""Join helpers with null-safe keys, size-checked broadcasts and salting for hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
)

from eventlake.session import materialize

MAX_BROADCAST_BYTES = 32 * 2**20
ROWS_PER_SALT = 100_000


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left join on key columns with the same names on both sides."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), join_conditions, how).drop(
        *right_keys.values()
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Materialize the small side of a join and broadcast it if it is within the size limit.

    This avoids shuffling the large side, which adaptive query execution alone would already have
    started to do. Larger lookups use a sort-merge join, where Spark can split skewed partitions.
    """
    lookup = materialize(lookup)
    return lookup.hint("broadcast" if _fits_broadcast(lookup) else "merge")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    count_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table that has one row per key, using the null-safe ``join_on``.

    ``count_col`` is the lookup column holding the number of matching rows for each key.

    Small lookups are broadcast. Otherwise, each hot key's lookup row is replicated across several
    salts. Input rows are salted by partition ID, which distributes even identical rows.
    """
    lookup = materialize(lookup)
    if _fits_broadcast(lookup):
        return join_on(rows, broadcast(lookup), keys, how)
    num_salts = greatest(ceil(col(count_col) / ROWS_PER_SALT), lit(1))
    hot_keys = broadcast_if_small(
        lookup.filter(num_salts > 1).select(*keys, num_salts.alias("_salts"))
    )
    salted_rows = join_on(
        rows.withColumn("_salt", spark_partition_id()), hot_keys, keys, "left"
    )
    return join_on(
        salted_rows.withColumn("_salt", col("_salt") % coalesce("_salts", lit(1))),
        lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1))).hint(
            "merge"
        ),
        [*keys, "_salt"],
        how,
    ).drop("_salt", "_salts")


def outer_join_counts(keys: Sequence[str], *count_dfs: DataFrame) -> DataFrame:
    """Combine count DataFrames by key in a single shuffle, filling missing counts with 0."""
    combined = count_dfs[0]
    for df in count_dfs[1:]:
        combined = combined.unionByName(df, allowMissingColumns=True)
    totals = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in combined.columns
        if name not in keys
    ]
    return combined.groupBy(*keys).agg(*totals)


def with_group_total(
    aggregated: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Add ``total``, the group sum of ``column``, without forcing a group into one partition."""
    rows = materialize(aggregated)
    if not keys:
        return rows.withColumn("total", rows.agg(F.sum(column)).scalar())
    return join_on(rows, rows.groupBy(*keys).agg(F.sum(column).alias("total")), keys)


def _fits_broadcast(lookup: DataFrame) -> bool:
    size_bytes = lookup.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES
