"""Connected components by iterative graph contraction.

Each node picks the lowest-ranked of itself and its neighbors as its leader, edges are relabeled
to connect the leaders, and this repeats on the contracted graph until no edges remain. Ranking by
a reseeded hash shrinks any graph, including long chains, by an expected constant factor per step
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from roadlake.operators.joins import Lookup
from roadlake.sources.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node linked to another by ``(node, other)`` edges.

    A component is identified by one of its nodes.
    """
    graph_df = _to_undirected(edges_df)
    leader_dfs = []
    for step in count():
        if graph_df.isEmpty():
            break
        leaders = Lookup(_select_leaders(graph_df, step), ["node"])
        graph_df = _to_undirected(
            _relabel_and_reverse_edges(
                _relabel_and_reverse_edges(graph_df, leaders), leaders
            )
        )
        leader_dfs.append(leaders.rows)

    # Resolve in reverse order so that the smaller mappings from later steps are joined first.
    resolved_df = (
        leader_dfs.pop()
        if leader_dfs
        else graph_df.withColumnRenamed("other", "leader")
    )
    for leader_df in reversed(leader_dfs):
        joined_df = Lookup(resolved_df.toDF("leader", "final"), ["leader"]).join_to(
            leader_df
        )
        resolved_df = joined_df.select(
            "node", coalesce("final", "leader").alias("leader")
        )
    return resolved_df.withColumnRenamed("leader", "component")


def _to_undirected(edges_df: DataFrame) -> DataFrame:
    node, other = col("node"), col("other")
    both_directions = array(
        struct(node, other), struct(other.alias("node"), node.alias("other"))
    )
    return materialize(
        edges_df.filter(node != other).select(inline(both_directions)).distinct()
    )


def _select_leaders(graph_df: DataFrame, step: int) -> DataFrame:
    def rank(name: str) -> Column:
        # Reuse each ranking for two steps, which a star graph needs to contract fully.
        return col(name) if step < 2 else xxhash64(name, lit(step // 2))

    min_neighbor_df = graph_df.groupBy("node").agg(
        min_by("other", rank("other")).alias("other")
    )
    leader = when(rank("other") < rank("node"), col("other")).otherwise(col("node"))
    return min_neighbor_df.select("node", leader.alias("leader"))


def _relabel_and_reverse_edges(graph_df: DataFrame, leaders: Lookup) -> DataFrame:
    """Replace each edge's source node with its leader, then reverse the edge."""
    return (
        leaders.join_to(graph_df, "inner")
        .select("other", "leader")
        .toDF("node", "other")
    )
