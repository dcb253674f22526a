"""Cluster telephone numbers that redials link to the same contact or household."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull

from dialscope.operators.components import connected_components, deduplicate_edges
from dialscope.operators.skew import SkewAwareLookup
from dialscope.scratch import Workspace, checkpoint


def _build_call_edges(call_numbers: DataFrame, workspace: Workspace) -> DataFrame:
    """Link each number in a call to the call's smallest number, connecting them with a linear edge count."""
    node_ranges = call_numbers.groupBy("callid").agg(
        F.min("node").alias("a"), F.max("node").alias("b")
    )
    min_node_lookup = SkewAwareLookup(
        workspace.store(node_ranges.filter("callid IS NOT NULL AND a <> b").drop("b")),
        "callid",
    )
    return deduplicate_edges(
        min_node_lookup.attach(call_numbers.withColumnRenamed("node", "b"), "inner")
    )


def cluster_linked_numbers(calls: DataFrame) -> DataFrame:
    """Return every dialled number with its cluster id (the cluster's smallest number) and cluster size.

    Two numbers are linked if they share a call id; a cluster is a connected component of those links.
    """
    call_numbers = calls.filter(isnotnull("dialednum")).selectExpr(
        "callid", "dialednum AS node"
    )
    with Workspace(calls.sparkSession, "number-links") as workspace:
        members = connected_components(
            _build_call_edges(call_numbers, workspace), workspace
        )
        cluster_stats = members.groupBy("root").agg(
            F.min("member").alias("least"), count("*").alias("members")
        )
        linked_numbers = SkewAwareLookup(workspace.store(cluster_stats), "root").attach(
            members
        )
        numbers = call_numbers.selectExpr("node AS member").distinct()
        return checkpoint(
            numbers.join(linked_numbers, "member", "left").selectExpr(
                "member AS dialednum",
                "coalesce(least, member) AS cluster_id",
                "coalesce(members, 1) AS cluster_size",
            )
        )
