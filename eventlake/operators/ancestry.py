"""Find roots and depths in a parent-child hierarchy that may have missing parents or cycles."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from eventlake.operators.joins import join_on
from eventlake.session import Scratch, materialize_as_parquet


def find_roots(nodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Follow ``parent`` to find the ``root`` and ``depth`` of each distinct ``node`` in its group.

    ``status`` is ``rooted`` if the path ends at a node with no parent, ``orphaned`` if it ends at a
    node whose parent is not found, and ``cyclic`` (with null root and depth) if it enters a cycle.

    Uses pointer jumping: each iteration extends every unresolved path with the path of its next
    ancestor, doubling its length, so a tree of depth d takes log2(d) iterations. Each iteration
    resolves at least one path while any is resolvable, so if none is resolved, only cycles remain.
    """
    with Scratch(nodes.sparkSession) as scratch:
        return materialize_as_parquet(_walk_to_roots(nodes, keys, scratch))


def _walk_to_roots(
    nodes: DataFrame, keys: Sequence[str], scratch: Scratch
) -> DataFrame:
    paths = scratch.write(
        nodes.select(
            *keys,
            "node",
            when(col("parent").isNull(), "rooted").alias("status"),
            col("node").alias("root"),
            lit(0).cast("bigint").alias("depth"),
            "parent",
        )
    )
    is_unresolved = col("status").isNull()
    resolved_dfs: list[DataFrame] = []
    reachable_paths = paths
    previous_count = None
    unresolved_count = paths.filter(is_unresolved).count()
    while unresolved_count not in (0, previous_count):
        resolved_dfs.append(paths.filter(~is_unresolved))
        extended = scratch.write(
            _extend_walks(paths.filter(is_unresolved), reachable_paths, keys)
        )
        paths = extended.drop("ending")
        # A previously resolved path can only be needed again if it was matched in this iteration.
        # Prune the rest so that the join input shrinks with the remaining work.
        resolved_ancestors = (
            extended.filter("ending IS NOT NULL").select(*keys, "ending.*").distinct()
        )
        reachable_paths = paths.unionByName(resolved_ancestors)
        previous_count = unresolved_count
        unresolved_count = paths.filter(is_unresolved).count()

    return reduce(DataFrame.unionByName, resolved_dfs, paths).select(
        *keys,
        "node",
        coalesce("status", lit("cyclic")).alias("status"),
        when(~is_unresolved, col("root")).alias("root"),
        when(~is_unresolved, col("depth")).alias("depth"),
    )


def _extend_walks(
    paths: DataFrame, reachable_paths: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run one pointer-jumping step. ``root`` is the last node reached and ``parent`` the next."""
    ancestor_paths = reachable_paths.select(
        *keys,
        col("node").alias("parent"),
        struct("status", "root", "depth", "parent").alias("onward"),
    )
    status = when(col("onward").isNull(), "orphaned").otherwise(col("onward.status"))
    ancestor = col("onward").withField("node", col("parent"))
    return join_on(paths, ancestor_paths, [*keys, "parent"], "left").select(
        *keys,
        "node",
        status.alias("status"),
        coalesce("onward.root", "root").alias("root"),
        (col("depth") + coalesce(col("onward.depth") + 1, lit(0))).alias("depth"),
        col("onward.parent").alias("parent"),
        when(col("onward.status").isNotNull(), ancestor).alias("ending"),
    )
