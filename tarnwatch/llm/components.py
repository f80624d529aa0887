"""Compute connected components of a graph with 64-bit node ids by randomized contraction.

In each step, every node merges into the neighbour, itself included, with the lowest random
priority (Bögeholz, Brand and Todor, 2020). Both chains and stars lose a constant fraction of
their nodes, so the number of steps is logarithmic. Once the remaining edge count is small enough,
a single-task union-find completes the result. Each step is materialized to shared storage.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tarnwatch.functions.values import seeded_hash
from tarnwatch.operators.columns import (
    with_columns,
    select_columns,
    aggregate_by,
    explode_rows,
)
from tarnwatch.operators.skew import lookup_join
from tarnwatch.runtime import materialize, materialize_with_metrics

# Maximum number of edges for the single-task union-find.
LINKS_PER_TASK = 500_000


def union_find(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, len(left))
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[roots]


def spanning_links(adjacency_df: DataFrame) -> DataFrame:
    """Reduce (``node``, ``neighbours``) rows to sparse edges (``a``, ``b``), preserving connectivity."""

    def sparsify_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            neighbours = batch["neighbours"]
            source_nodes = np.repeat(
                batch["node"].to_numpy(), neighbours.value_lengths().to_numpy()
            )
            nodes, roots = union_find(source_nodes, neighbours.flatten().to_numpy())
            yield pa.record_batch({"a": nodes, "b": roots})

    linked_df = adjacency_df.select("node", "neighbours").filter("size(neighbours) > 0")
    return linked_df.mapInArrow(sparsify_edges, "a bigint, b bigint")


def connected_components(links: DataFrame, step: int = 0) -> DataFrame:
    """Return the ``component`` of each ``node`` that an edge (``a``, ``b``) connects to another.

    A component's id is the id of one of its nodes.
    """
    links, metrics = materialize_with_metrics(links.select("a", "b").filter("a != b"))
    if metrics.n_rows <= LINKS_PER_TASK:
        return links.repartition(1).mapInArrow(
            _solve_components_locally, "node bigint, component bigint"
        )

    candidates = explode_rows(
        links, [], ({"node": x, "choice": y} for x in "ab" for y in "ab")
    )
    priority = seeded_hash(["choice"], step, "contraction")
    targets = materialize(
        aggregate_by(candidates, ["node"], target=f"min_by(choice, {priority})")
    )
    for endpoint in "ab":
        joined_df = lookup_join(
            links, targets.withColumnRenamed("node", endpoint), [endpoint]
        )
        links = materialize(
            with_columns(joined_df, **{endpoint: "target"}).select("a", "b").distinct()
        )
    target_components = connected_components(links, step + 1).withColumnRenamed(
        "node", "target"
    )
    labelled_df = lookup_join(targets, target_components, ["target"])
    return select_columns(labelled_df, "node", component="coalesce(component, target)")


def _solve_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        links = pa.Table.from_batches(batches)
        nodes, roots = union_find(links["a"].to_numpy(), links["b"].to_numpy())
        yield pa.record_batch({"node": nodes, "component": roots})


def with_component(df: DataFrame, links: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    labelled_df = lookup_join(df, connected_components(links), ["node"])
    return with_columns(labelled_df, component="coalesce(component, node)")


def with_group_representative(df: DataFrame, links: DataFrame, order: str) -> DataFrame:
    """Group rows whose nodes are equal or connected, and pick a representative for each group.

    Adds ``leader``, the group's minimum struct of the ``order`` fields, along with ``is_leader``
    and ``group_size``. ``df`` is read several times and should be materialized.
    """
    ranked_df = with_columns(with_component(df, links), rank=f"struct({order})")
    groups = aggregate_by(
        ranked_df, ["component"], leader="min(rank)", group_size="count(*)"
    )
    return select_columns(
        lookup_join(ranked_df, groups.filter("group_size > 1"), ["component"]),
        *df.columns,
        leader="coalesce(leader, rank)",
        is_leader="coalesce(leader = rank, true)",
        group_size="coalesce(group_size, 1)",
    )
