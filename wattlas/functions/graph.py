"""Connected components for graphs with long paths, high-degree nodes and a giant component.

Each iteration's edges are written to the work directory instead of being checkpointed. A checkpoint
inherits the size estimate of the join that produced it, and that estimate squares every iteration.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlas.functions.skew import salted_join
from wattlas.sources.storage import new_work_dir

# Contraction stops once a single task can process the remaining edges in about 50 MB.
MAX_EDGES_PER_TASK = 250_000


def label_local_components(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each node from 0 to ``n_nodes - 1`` with the smallest node ID in its component."""
    roots = np.arange(n_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        a, b = roots[a], roots[b]
        a, b = a[a != b], b[a != b]
    return roots


def label_remaining_graph(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield (node, component label) pairs for the edges that remain after contraction."""
    edges = list(batches)
    if edges:
        endpoints = pa.concat_arrays(
            [batch[col] for col in "ab" for batch in edges]
        ).dictionary_encode()
        nodes = endpoints.dictionary
        roots = label_local_components(
            len(nodes), *endpoints.indices.to_numpy().reshape(2, -1)
        )
        yield pa.record_batch({"a": nodes, "b": nodes.take(roots)})


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Assign a component ``label`` to every ``node`` of an undirected edge list (``a``, ``b``).

    A label is one of the component's nodes. Self-loops and edges with a null endpoint are ignored.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020). Each iteration maps every
    node to the lowest-hash node among itself and its neighbours, then merges nodes with the same
    representative. The graph shrinks by a constant factor per iteration, regardless of diameter.
    """
    spark = edges_df.sparkSession
    work_dir = new_work_dir(spark, "components")
    edges_df = edges_df.select("a", "b")
    mappings = []
    for iteration in itertools.count():
        edges_df.filter(F.col("a") != F.col("b")).distinct().write.parquet(
            f"{work_dir}/{iteration}"
        )
        edges_df = spark.read.schema(edges_df.schema).parquet(f"{work_dir}/{iteration}")
        if edges_df.count() <= MAX_EDGES_PER_TASK:
            break

        node_priority, neighbour_priority = (
            F.struct(
                F.xxhash64(F.lit(iteration), col).alias("hash"),
                F.col(col).alias("name"),
            )
            for col in ("a", "b")
        )
        mapping_df = (
            edges_df.union(edges_df.select("b", "a"))
            .groupBy("a")
            .agg(F.min(F.least(node_priority, neighbour_priority))["name"])
            .toDF("node", "label")
            .checkpoint()
        )
        mappings.append(mapping_df)
        a_mapped_df = salted_join(
            edges_df, mapping_df.toDF("a", "new_a"), ["a"], ["b"]
        ).checkpoint()
        edges_df = salted_join(
            a_mapped_df, mapping_df.toDF("b", "new_b"), ["b"], ["a"]
        ).select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )

    labels_df = edges_df.coalesce(1).mapInArrow(label_remaining_graph, edges_df.schema)
    labels_df = labels_df.toDF("node", "label").checkpoint()

    # Propagate labels in reverse order, so each join is only as large as that iteration's graph.
    for mapping_df in reversed(mappings):
        labels_df = (
            salted_join(
                mapping_df,
                labels_df.toDF("label", "later"),
                ["label"],
                ["node"],
                "left",
            )
            .select("node", F.coalesce("later", "label").alias("label"))
            .checkpoint()
        )
    return labels_df
