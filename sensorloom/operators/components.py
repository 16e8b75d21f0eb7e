"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from sensorloom.operators.slicing import Slicing
from sensorloom.scratch import materialize, release

# Number of Arrow batches a task buffers at a time: one million edges at the default batch size.
_BATCHES_PER_CHUNK = 100
_LINKS_PER_TASK = 1_000_000


def connected_components(edges: DataFrame, at_most: int | None = None) -> DataFrame:
    """Assign a ``component`` to each connected ``node`` in the undirected edge list (``a``, ``b``).

    Each component is labelled with one of its node IDs. Every task first reduces its local edges
    to star graphs. While stars from different tasks overlap, each node is contracted into the node
    with the lowest hash among itself and its neighbours. This shrinks the graph by a constant
    factor in expectation, so even a long chain takes a logarithmic number of iterations.

    Larger partitions leave fewer overlaps. Pass an upper bound on the edge count as ``at_most``
    to coalesce partitions from the first iteration.
    """
    graph = _build_star_edges(edges, at_most)
    merge_maps = []
    while _has_overlapping_stars(graph):
        merge_maps.append(
            materialize(_choose_merge_targets(graph, seed=len(merge_maps)))
        )
        previous_graph = graph
        graph = _build_star_edges(
            _relabel_endpoints(graph, merge_maps[-1]), graph.count()
        )
        release(previous_graph)

    endpoints = graph.select(
        explode(array("a", "b")).alias("node"), col("a").alias("component")
    )
    components = endpoints.distinct()
    for merge_map in reversed(merge_maps):
        target_components = components.withColumnRenamed("node", "target")
        resolved = Slicing.of(merge_map, ["target"], ["node"]).attach(
            merge_map, target_components, "left"
        )
        components = resolved.select(
            "node", coalesce("component", "target").alias("component")
        )
    return components


def _build_star_edges(edges: DataFrame, at_most: int | None) -> DataFrame:
    """Build root (``a``) to leaf (``b``) edges that preserve connectivity, and truncate lineage."""
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    distinct_edges = canonical_edges.filter(col("a") != col("b")).distinct()
    if at_most is not None:
        distinct_edges = distinct_edges.coalesce(at_most // _LINKS_PER_TASK + 1)
    return materialize(
        distinct_edges.mapInArrow(_build_partition_star_edges, distinct_edges.schema)
    )


def _build_partition_star_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        endpoints = pa.concat_arrays(
            [batch[column] for column in "ab" for batch in chunk]
        ).dictionary_encode()
        nodes = endpoints.dictionary
        roots = label_components(*np.split(endpoints.indices.to_numpy(), 2), len(nodes))
        leaves = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            [nodes.take(roots[leaves]), nodes.take(leaves)], chunk[0].schema
        )


def label_components(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Label each node in ``range(size)`` with the smallest node index in its component."""
    labels = np.arange(size)
    while (labels_differ := labels[a] != labels[b]).any():
        a = labels[a[labels_differ]]
        b = labels[b[labels_differ]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _has_overlapping_stars(star_edges: DataFrame) -> bool:
    """Return whether any leaf appears in more than one edge."""
    endpoints = star_edges.select(posexplode(array("a", "b")).alias("is_leaf", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_leaf").alias("is_leaf"), count("*").alias("links")
    )
    return not degrees.filter((col("is_leaf") == 1) & (col("links") > 1)).isEmpty()


def _choose_merge_targets(graph: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = [
        struct(
            xxhash64(lit(seed), endpoint).alias("priority"), col(endpoint).alias("node")
        )
        for endpoint in ("a", "b")
    ]
    candidates = graph.select(
        explode(array("a", "b")).alias("node"), least(*hashed_endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("target"))


def _relabel_endpoints(graph: DataFrame, merge_map: DataFrame) -> DataFrame:
    """Replace both endpoints with their merge targets, slicing high-degree nodes to avoid skew."""
    relabelled = graph
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        targets = merge_map.select(
            col("node").alias(endpoint), col("target").alias(f"new_{endpoint}")
        )
        relabelled = Slicing.of(graph, [endpoint], [other_endpoint]).attach(
            relabelled, targets
        )
    return relabelled.select(col("new_a").alias("a"), col("new_b").alias("b"))
