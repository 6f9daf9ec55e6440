"""Expand deduplicated rows back into duplicates using their counts.

Spark detects skew by compressed size, so it misses large numbers of identical rows. Jobs that must
preserve duplicates therefore process one row per duplicate group and expand it at the end.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from eventlake.session import shuffle_partitions

COPIES_PER_CHUNK = 10_000


def repeat_rows(rows: DataFrame, count: str) -> DataFrame:
    """Repeat each row according to its ``count`` column, distributing large counts across tasks."""
    output_cols = [name for name in rows.columns if name != count]
    remaining = sequence(count, lit(1), lit(-COPIES_PER_CHUNK))
    chunks = rows.filter(col(count) > 0).select(
        *output_cols, explode(remaining).alias("_remaining")
    )
    copy_indices = sequence(lit(1), least("_remaining", lit(COPIES_PER_CHUNK)))
    return (
        chunks.repartition(shuffle_partitions(rows.sparkSession), *chunks.columns)
        .withColumn("_copy", explode(copy_indices))
        .select(*output_cols)
    )
