"""Distributed connected components for graphs too large for one machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from dialscope.operators.skew import SkewAwareLookup
from dialscope.scratch import Workspace

# Maximum number of edges a task holds in memory at a time.
EDGES_PER_CHUNK = 1_000_000


def deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate edges, ordering the endpoints so that `a` < `b`."""
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _select_representatives(edges: DataFrame, seed: int, chunk_links: int) -> DataFrame:
    """Map each node to a connected representative (`leader`) whose seeded hash is at most that of any neighbour.

    Each task finds local components one chunk of edges at a time and emits each component's minimum-hash
    node as the candidate for its members. This acts as a map-side combine: it works with any partitioning
    and is most effective on full chunks.
    """

    # Nested functions are serialized with the task, so executors do not need this package installed.
    def find_local_representatives(chunk: pa.Table) -> pa.RecordBatch:
        endpoints = (
            pa.chunked_array(chunk["a"].chunks + chunk["b"].chunks)
            .combine_chunks()
            .dictionary_encode()
        )
        hashes = np.empty(len(endpoints.dictionary), dtype=np.int64)
        hashes[endpoints.indices] = np.concatenate([chunk["a_hash"], chunk["b_hash"]])
        hash_order = np.argsort(hashes)
        a, b = np.split(np.argsort(hash_order)[endpoints.indices], 2)
        parent = np.arange(len(hash_order))
        while (parent[a] != parent[b]).any():
            np.minimum.at(
                parent,
                np.maximum(parent[a], parent[b]),
                np.minimum(parent[a], parent[b]),
            )
            while (parent[parent] != parent).any():
                parent = parent[parent]
        nodes = endpoints.dictionary.take(hash_order)
        return pa.record_batch({"node": nodes, "leader": nodes.take(parent)})

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= chunk_links:
                yield find_local_representatives(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield find_local_representatives(pa.Table.from_batches(buffer))

    def seeded_hash(col_name: str) -> Column:
        return xxhash64(lit(seed), col_name)

    node_type = dict(edges.dtypes)["a"]
    return (
        edges.coalesce(edges.count() // chunk_links + 1)
        .withColumns({"a_hash": seeded_hash("a"), "b_hash": seeded_hash("b")})
        .mapInArrow(generate_candidates, f"node {node_type}, leader {node_type}")
        .groupBy("node")
        .agg(min_by("leader", seeded_hash("leader")).alias("leader"))
    )


def _relabel_nodes(
    df: DataFrame, col_name: str, representatives: SkewAwareLookup
) -> DataFrame:
    """Replace each node in `col_name` with its representative, leaving unmatched nodes unchanged."""
    joined = representatives.attach(df.withColumnRenamed(col_name, "node"))
    return joined.withColumn(col_name, coalesce("leader", "node")).drop(
        "node", "leader"
    )


def connected_components(
    edges: DataFrame, workspace: Workspace, chunk_links: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return each node in the `a`-`b` edge list as `member`, with the `root` that identifies its component.

    Iteratively contracts nodes onto their representatives until no edges remain (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020). Each iteration shrinks the graph by a constant
    factor on average, so even a long chain takes a logarithmic number of progressively cheaper iterations.
    """
    levels = []
    edges = workspace.store(edges)
    while not levels or not edges.isEmpty():
        representatives = SkewAwareLookup(
            workspace.store(_select_representatives(edges, len(levels), chunk_links)),
            "node",
        )
        levels.append(representatives)
        edges = workspace.store(
            deduplicate_edges(
                _relabel_nodes(
                    _relabel_nodes(edges, "a", representatives), "b", representatives
                )
            )
        )

    # Resolve each level's representatives to their roots, from the most contracted level back to the first.
    roots = levels.pop()
    for level in reversed(levels):
        resolved = _relabel_nodes(level.table.toDF("member", "root"), "root", roots)
        roots = SkewAwareLookup(
            workspace.store(resolved.selectExpr("member AS node", "root AS leader")),
            "node",
        )
    return roots.table.toDF("member", "root")
