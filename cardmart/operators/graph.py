"""Connected components for graphs of any size and diameter."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from cardmart.operators.joins import lookup
from cardmart.session import materialize, materialize_summary, materialize_unless_small

# Reuse each node ordering for a few steps, because a star needs two under one ordering to contract.
_STEPS_PER_ORDER = 3


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` in the undirected edges (``a``, ``b``) with its ``component`` label.

    Each component is labelled by one of its nodes. Uses randomised contraction (Bögeholz, Brand
    and Todor, "In-database connected component analysis", 2020): every node merges into the minimum
    of itself and its neighbours under a random ordering. The graph never grows and is expected to
    shrink by a constant factor per ordering, so even a long chain takes a logarithmic number of
    steps. The first ordering is the nodes' natural order, under which a star centred on its
    smallest node contracts in one step.
    """
    mappings = []
    remaining_edges_df = _distinct_edges(edges_df)
    while not remaining_edges_df.isEmpty():
        mapping_df = _find_min_neighbors(
            remaining_edges_df, seed=len(mappings) // _STEPS_PER_ORDER
        )
        mappings.append(mapping_df)
        remaining_edges_df = _distinct_edges(
            _relabel(remaining_edges_df, mapping_df, "a", "b")
        )

    # Compose the mappings in reverse so each join involves only the nodes remaining at that step.
    labels_df = (
        mappings.pop() if mappings else remaining_edges_df.toDF("node", "component")
    )
    for mapping_df in reversed(mappings):
        labels_df = materialize_summary(
            _relabel(mapping_df, labels_df, "component"), "labels"
        )
    return labels_df.select("node", "component")


def _distinct_edges(edges_df: DataFrame) -> DataFrame:
    normalized_df = edges_df.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize_summary(normalized_df.distinct(), "edges")


def _find_min_neighbors(edges_df: DataFrame, seed: int) -> DataFrame:
    neighbors_df = edges_df.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
    )
    sort_key = xxhash64("neighbour", lit(seed)) if seed else "neighbour"
    min_neighbor = min_by("neighbour", sort_key)
    return materialize_summary(
        neighbors_df.groupBy("node").agg(min_neighbor.alias("component")), "merges"
    )


def _relabel(df: DataFrame, labels_df: DataFrame, *columns: str) -> DataFrame:
    """Replace nodes in ``columns`` with their component labels; unlabelled nodes are unchanged."""
    result_df = df
    for column in columns:
        lookup_df = labels_df.selectExpr(f"node AS {column}", "component AS _label")
        joined_df = lookup(result_df, lookup_df, [column], "left", probe=df)
        result_df = joined_df.withColumn(column, coalesce("_label", column)).drop(
            "_label"
        )
    return result_df


def with_component_totals(
    members_df: DataFrame, edges_df: DataFrame, aggregations: Mapping[str, Column]
) -> DataFrame:
    """Add to each member row the aggregates over the connected component of its ``node``.

    A node with no edges forms its own component.
    """
    labelled_df = materialize(
        _relabel(members_df, connected_components(edges_df), "node"), "members"
    )
    totals_df = labelled_df.groupBy("node").agg(
        *(agg.alias(name) for name, agg in aggregations.items())
    )
    return lookup(
        labelled_df, materialize_unless_small(totals_df, "components"), ["node"]
    ).drop("node")
