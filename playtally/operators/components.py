"""Connected components of a graph given as an edge list.

Alternating large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014) converge in a number of iterations that is logarithmic in the path length. The small-star
step partitions edges by node, and each task merges its edges in batches of bounded size. The same merge
runs map-side before the shuffle, so each task emits only a few edges for a high-degree node.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.operators.hot_keys import lookup_join
from playtally.session import shuffle_partitions
from playtally.sources.scratch import materialize

# Merging a batch of this many edges uses about 100 MB of memory.
MAX_LINKS_PER_BATCH = 2**19


def connected_components(
    edges: DataFrame, links_at_once: int = MAX_LINKS_PER_BATCH
) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where the root is the smallest node in its component.

    ``edges`` has two string or two integer columns. Internally, each edge points from a node to a smaller ``root``.
    ``links_at_once`` is the batch size, which bounds task memory and does not affect the result.
    """
    edge_cols = edges.columns
    edges = edges.select(
        F.greatest(*edge_cols).alias("node"), F.least(*edge_cols).alias("root")
    ).filter("node != root")
    while True:
        edges = materialize(_small_star_step(edges, links_at_once), "links")
        if _has_converged(edges):
            return edges
        edges = _large_star(edges)


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest node that its root points to, if any."""
    min_roots = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    return lookup_join(edges, min_roots, ["root"]).select(
        "node", F.coalesce("smallest", "root").alias("root")
    )


def _small_star_step(edges: DataFrame, batch_size: int) -> DataFrame:
    """Connect each node and all of its roots to the smallest of those roots."""
    num_partitions = shuffle_partitions(edges.sparkSession)
    by_node = (
        _merge_components_in_partitions(edges, batch_size)
        .repartition(num_partitions, "node")
        .sortWithinPartitions("node")
    )
    return _merge_components_in_partitions(by_node, batch_size)


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(
        F.expr("stack(2, node, true, root, false)").alias("name", "has_root")
    )
    degrees = endpoints.groupBy("name").agg(
        F.count("*").alias("links"), F.bool_or("has_root").alias("has_root")
    )
    return degrees.filter("has_root AND links > 1").isEmpty()


def _merge_components_in_partitions(edges: DataFrame, batch_size: int) -> DataFrame:
    """Map each node to its smallest connected node within each partition-local batch of about ``batch_size`` edges."""

    # Both functions are nested so they are pickled by value and executors do not need to import this package.
    def merge_edges(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = pa.chunked_array(
            [batch[column] for column in ("node", "root") for batch in buffer]
        )
        node_ids = pc.unique(endpoints).sort()
        left, right = np.split(pc.index_in(endpoints, value_set=node_ids).to_numpy(), 2)
        root = np.arange(len(node_ids))
        while (root[left] != root[right]).any():
            np.minimum.at(
                root,
                np.maximum(root[left], root[right]),
                np.minimum(root[left], root[right]),
            )
            while (root[root] != root).any():
                root = root[root]
        non_roots = np.flatnonzero(root != np.arange(len(node_ids)))
        return pa.record_batch(
            {"node": node_ids.take(non_roots), "root": node_ids.take(root[non_roots])}
        )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in (
            batch.slice(i, batch_size)
            for batch in batches
            for i in range(0, len(batch), batch_size)
        ):
            if sum(map(len, buffer)) >= batch_size:
                # In sorted input the largest node may have more edges, so carry its edge over to the next batch.
                merged = merge_edges(buffer)
                yield merged[:-1]
                buffer = [merged[-1:]]
            buffer.append(chunk)
        if buffer:
            yield merge_edges(buffer)

    return edges.mapInArrow(merge_partition, edges.schema.toNullable())
