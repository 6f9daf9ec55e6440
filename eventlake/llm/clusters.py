"""Cluster rows by the connected components of a graph of distinct values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from eventlake.operators.components import connected_components
from eventlake.session import Scratch


def smallest_reachable(
    nodes: DataFrame, edges: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add ``component``, a key shared by connected nodes, and ``component_id``, the minimum
    ``first_id`` in that component.

    ``nodes`` has one row per ``key``, and ``edges`` connects ``source`` keys to ``target`` keys.
    """
    components = connected_components(edges).withColumnRenamed("node", "key")
    members = scratch.write(components.join(nodes.select("key", "first_id"), "key"))
    min_ids = scratch.write(
        members.groupBy("component").agg(F.min("first_id").alias("least"))
    )
    assignments = members.join(min_ids, "component").select("key", "component", "least")
    return nodes.join(assignments, "key", "left").select(
        *nodes.columns,
        coalesce("component", "key").alias("component"),
        coalesce("least", "first_id").alias("component_id"),
    )
