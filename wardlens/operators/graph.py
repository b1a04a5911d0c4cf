"""Chain resolution and connected components over edges (`node`, `target`) between 64-bit ids.

Both first solve each chunk of edges locally, which covers nearly everything when the edges are sorted by `near`, the
columns that connected nodes share. Only cross-chunk edges need distributed iteration, and the number of iterations is
logarithmic in their count. A task holds one chunk in memory at a time, regardless of partition size.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, xxhash64

from wardlens.operators.joins import lookup_join
from wardlens.sources.scratch import materialize

# Session config for the number of edges per chunk. Each edge uses about 150 bytes of Python worker memory.
CHUNK_EDGES_CONF = "spark.wardlens.graphChunkLinks"
_DEFAULT_CHUNK_EDGES = str(2**20)


def resolve_chains(edges: DataFrame, near: Sequence[str] = ()) -> DataFrame:
    """Return, for each `node`, the `target` at the end of its chain and the number of `hops` to reach it.

    Each node must have at most one outgoing edge, and the graph must be acyclic.
    """
    compressed = materialize(_compress_paths_in_chunks(_sort_for_locality(edges, near)))
    target_nodes = compressed.select(col("target").alias("node")).distinct()
    boundary_edges = materialize(
        compressed.join(target_nodes, "node", "left_semi").withColumn(
            "moved", lit(True)
        )
    )
    while not boundary_edges.filter("moved").isEmpty():
        boundary_edges = materialize(_jump_pointers(boundary_edges, boundary_edges))
    return _jump_pointers(compressed, boundary_edges).drop("moved")


def connected_components(edges: DataFrame, near: Sequence[str] = ()) -> DataFrame:
    """Label each `node` that appears in an edge with its `component`, the smallest node id it is connected to."""
    return _compute_components(materialize(edges), near)


def sum_by_component(
    nodes: DataFrame, edges: DataFrame, near: Sequence[str] = ()
) -> DataFrame:
    """Label every `node` with its `component`, and replace its other columns with their sums over that component.

    A node without edges forms its own component.
    """
    value_columns = [column for column in nodes.columns if column != "node"]
    labeled = materialize(nodes.join(connected_components(edges, near), "node", "left"))
    isolated = labeled.filter(col("component").isNull()).withColumn(
        "component", col("node")
    )
    connected = labeled.dropna(subset="component")
    totals = connected.groupBy("component").agg(
        *(F.sum(column).alias(column) for column in value_columns)
    )
    with_totals = lookup_join(
        connected.drop(*value_columns), totals, "component", row_id="node"
    )
    return isolated.unionByName(with_totals).select("node", "component", *value_columns)


def _sort_for_locality(edges: DataFrame, near: Sequence[str]) -> DataFrame:
    return edges.orderBy(*near, "node").select("node", "target")


def _jump_pointers(edges: DataFrame, next_edges: DataFrame) -> DataFrame:
    """Extend each edge with the edge in `next_edges` that starts at its target."""
    lookup = next_edges.select(
        col("node").alias("target"),
        col("target").alias("next"),
        col("hops").alias("more"),
    )
    return lookup_join(edges, lookup, "target", row_id="node").select(
        "node",
        coalesce("next", "target").alias("target"),
        (col("hops") + coalesce("more", lit(0))).alias("hops"),
        col("next").isNotNull().alias("moved"),
    )


def _compute_components(edges: DataFrame, near: Sequence[str] = ()) -> DataFrame:
    """Label components within each chunk of the materialized `edges`, then merge the components that share a node."""
    edge_count = edges.count()
    # Every chunk boundary adds work to the next iteration, so use only as many partitions as full chunks require.
    num_partitions = 1 + edge_count // _get_chunk_size(edges)
    local_labels = materialize(
        _label_components_in_chunks(
            _sort_for_locality(edges, near).coalesce(num_partitions)
        )
    )
    components = materialize(
        local_labels.groupBy("node")
        .agg(F.min("component").alias("component"))
        .coalesce(num_partitions)
    )
    max_cross_edges = local_labels.count() - components.count()
    if not max_cross_edges:
        return components
    cross_edges = lookup_join(
        local_labels, components.toDF("node", "target"), "node", "component"
    )
    cross_edges = _canonicalize_edges(
        cross_edges.selectExpr("component AS node", "target")
    )
    merged = (
        _compute_components(cross_edges)
        if 2 * max_cross_edges <= edge_count
        else _components_by_contraction(cross_edges)
    )
    return materialize(
        _relabel_nodes(
            components, "component", merged.toDF("node", "target"), row_id="node"
        )
    )


def _components_by_contraction(canonical_edges: DataFrame) -> DataFrame:
    """Fallback when chunking barely shrinks a graph. Contracting nodes into their smallest neighbour halves it in two passes."""
    roots = materialize(
        resolve_chains(
            canonical_edges.groupBy("node").agg(F.min("target").alias("target"))
        ).drop("hops")
    )
    edges = canonical_edges.withColumn("link", xxhash64("node", "target"))
    contracted = _canonicalize_edges(
        _relabel_nodes(
            _relabel_nodes(edges, "node", roots, "link"),
            "target",
            roots,
            "link",
            probe=edges,
        )
    )
    root_components = _compute_components(contracted).toDF("node", "target")
    return materialize(
        _relabel_nodes(roots, "target", root_components, row_id="node").unionByName(
            root_components
        )
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge towards its smaller node, and deduplicate."""
    endpoints = greatest("node", "target").alias("node"), least("node", "target").alias(
        "target"
    )
    return materialize(
        edges.filter(col("node") != col("target")).select(*endpoints).distinct()
    )


def _relabel_nodes(
    df: DataFrame,
    column: str,
    mapping: DataFrame,
    row_id: str,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Replace each node id in `column` with its `target` in `mapping`, leaving unmapped ids unchanged."""
    lookup = mapping.select(col("node").alias(column), col("target").alias("_merged"))
    joined = lookup_join(df, lookup, column, row_id, probe=probe)
    return joined.withColumn(column, coalesce("_merged", column)).select(df.columns)


def _get_chunk_size(edges: DataFrame) -> int:
    return int(edges.sparkSession.conf.get(CHUNK_EDGES_CONF, _DEFAULT_CHUNK_EDGES))


def _map_chunks(
    edges: DataFrame, process_chunk: Callable[[pa.Table], pa.RecordBatch], schema: str
) -> DataFrame:
    chunk_size = _get_chunk_size(edges)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            while sum(map(len, buffer)) > chunk_size:
                table = pa.Table.from_batches(buffer)
                yield process_chunk(table[:chunk_size])
                buffer = table[chunk_size:].to_batches()
        if buffer:
            yield process_chunk(pa.Table.from_batches(buffer))

    return edges.mapInArrow(process_partition, schema)


def _compress_paths_in_chunks(edges: DataFrame) -> DataFrame:
    """Follow each chain by pointer jumping until it ends or leaves its chunk."""

    def compress_paths(chunk: pa.Table) -> pa.RecordBatch:
        node, target = (column.to_numpy() for column in chunk.sort_by("node").columns)
        index = np.searchsorted(node, target).clip(max=len(node) - 1)
        in_chunk = node[index] == target
        pointer = np.where(in_chunk, index, np.arange(len(node)))
        hops = in_chunk.astype(np.int64)
        while (pointer[pointer] != pointer).any():
            pointer, hops = pointer[pointer], hops + hops[pointer]
        return pa.record_batch(
            {"node": node, "target": target[pointer], "hops": hops + 1}
        )

    return _map_chunks(edges, compress_paths, "node bigint, target bigint, hops bigint")


def _label_components_in_chunks(edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node it is connected to within each chunk."""

    def label_components(chunk: pa.Table) -> pa.RecordBatch:
        node, index = np.unique(
            np.concatenate([column.to_numpy() for column in chunk.columns]),
            return_inverse=True,
        )
        left, right = index.reshape(2, -1)
        root = np.arange(len(node))
        while (root[left] != root[right]).any():
            np.minimum.at(
                root,
                np.maximum(root[left], root[right]),
                np.minimum(root[left], root[right]),
            )
            while (root[root] != root).any():
                root = root[root]
        return pa.record_batch({"node": node, "component": node[root]})

    return _map_chunks(edges, label_components, "node bigint, component bigint")
