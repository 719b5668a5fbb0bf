"""Connected components of rows that share groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_connected(members: DataFrame, node: str, groups: list[str]) -> DataFrame:
    """``node, first``: each node with the smallest node that shared groups connect it to.

    ``members`` has a row per node and group.  In each turn every node takes the
    smallest label found in any of its groups, then the label which that label
    has taken itself, so that labels travel twice as far from turn to turn.  It
    ends when no group holds two labels.  Groups are only reduced to their
    smallest and largest label, never gathered, so one may hold most nodes.
    """
    labels = members.select(node).distinct().withColumn("first", F.col(node))
    while True:
        found = members.join(labels, node).groupBy(*groups).agg(F.min("first").alias("low"), F.max("first").alias("high")).checkpoint()
        near = members.join(found, groups).groupBy(node).agg(F.min("low").alias("first"))
        if found.filter("low < high").isEmpty():
            return near
        ahead = near.select(F.col(node).alias("first"), F.col("first").alias("further"))
        labels = near.join(ahead, "first").select(node, F.col("further").alias("first"))
