"""Compute connected components without collecting a large component into a single task.

Edges point from a child to a smaller parent. Each iteration first runs a local union-find over the
children in each task and their parents, then redirects every edge to its parent's smallest parent.
These are the small-star and large-star operations of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). At convergence, each node points to its component's minimum node.

Edges are grouped only by child, which gets at most one parent from each union-find. A high-degree
parent is only ever used as a join key, where adaptive query execution (AQE) handles the skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    greatest,
    isnotnull,
    least,
    lit,
    size,
    struct,
)

from tallyweir.folders import scratch_folder
from tallyweir.llm.batches import map_batches
from tallyweir.llm.storage import materialize_narrow

Pairs = tuple[np.ndarray, np.ndarray]

# Arrow batches per union-find. This bounds memory usage regardless of partition size.
_BATCHES_PER_CHUNK = 32

_NODE_TYPE = "struct<label: long, key: long>"
_EDGE_SCHEMA = f"child {_NODE_TYPE}, parent {_NODE_TYPE}, unsettled boolean"


def find_component_roots(num_nodes: int, edges: Iterable[Pairs]) -> np.ndarray:
    """Return the smallest zero-based index in each node's component. Edges are not retained."""
    roots = np.arange(num_nodes)
    for src, dst in edges:
        while (unmerged := roots[src] != roots[dst]).any():
            src = roots[src[unmerged]]
            dst = roots[dst[unmerged]]
            np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
    return roots


def propagate_min_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the minimum ``label`` in the component of each node ``key``, including its own.

    ``edges`` has the columns ``one`` and ``other``, which are rows of ``nodes`` as structs. The
    result is materialized so that AQE can split hot keys in downstream joins.
    """
    spark = edges.sparkSession
    endpoints = [struct(f"{side}.label", f"{side}.key") for side in ("one", "other")]
    parent_edges = edges.select(greatest(*endpoints), least(*endpoints), lit(True))
    parent_edges = parent_edges.toDF("child", "parent", "unsettled")

    # Each union-find writes its own file, so a task retry with a different row order is safe.
    # A checkpoint would inherit the join's size estimate, whose digit count doubles each iteration.
    with scratch_folder(spark, "links") as scratch_dir:
        for iteration in count():
            _link_to_local_roots(parent_edges).write.parquet(
                f"{scratch_dir}/{iteration}"
            )
            parent_edges = spark.read.schema(_EDGE_SCHEMA).parquet(
                f"{scratch_dir}/{iteration}"
            )
            if parent_edges.filter("unsettled").isEmpty():
                break
            parent_edges = _link_to_grandparents(parent_edges)
        labels = nodes.union(parent_edges.select("child.key", "parent.label"))
        return materialize_narrow(
            labels.groupBy("key").agg(F.min("label").alias("label"))
        )


def _link_to_local_roots(edges: DataFrame) -> DataFrame:
    """Link each node to the smallest node reachable through edges in the same task."""
    parents = collect_set("parent")
    not_converged = bool_or("unsettled") | (size(parents) > 1)
    children = edges.groupBy("child").agg(
        parents.alias("parents"), not_converged.alias("unsettled")
    )
    return map_batches(children, _merge_local_components, _EDGE_SCHEMA)


def _link_to_grandparents(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if any, and flag the updated edges."""
    # The join key must differ from the grouping key, or AQE cannot split the skewed join.
    grandparents = edges.groupBy("child").agg(F.min("parent").alias("grandparent"))
    grandparents = grandparents.select("child.key", "grandparent")
    return edges.join(grandparents, col("parent.key") == col("key"), "left").select(
        "child",
        coalesce("grandparent", "parent").alias("parent"),
        isnotnull("grandparent").alias("unsettled"),
    )


def _merge_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batches = iter(batches)
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        rows = pa.concat_batches(chunk)
        endpoint_arrays = rows["child"], rows["parents"].flatten()
        endpoints = np.vstack(
            [np.column_stack(array.flatten()) for array in endpoint_arrays]
        )
        nodes, node_indices = np.unique(endpoints, axis=0, return_inverse=True)
        children = node_indices[rows["parents"].value_parent_indices().to_numpy()]
        roots = find_component_roots(
            len(nodes), [(children, node_indices[len(rows) :])]
        )
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {
                "child": _to_node_array(nodes[non_roots]),
                "parent": _to_node_array(nodes[roots[non_roots]]),
                "unsettled": np.full(len(non_roots), rows["unsettled"].true_count > 0),
            }
        )


def _to_node_array(pairs: np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(pairs.T.copy()), ["label", "key"])
