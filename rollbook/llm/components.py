"""Connected components for graphs of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode

from rollbook.llm.tasks import compact_for_write, ship_package
from rollbook.operators.graphs import follow_chains
from rollbook.operators.joins import lookup_join
from rollbook.sources.scratch import materialize, materialize_with_metrics, release

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each non-isolated ``node`` with the minimum node id in its ``component``.

    Edges are undirected, with integer ``source`` and ``target`` columns. Each round attaches every node to its lowest
    neighbour and contracts the resulting trees, which at least halves the node count every two rounds. Once the
    remaining edge count is at most ``edges_per_task``, a single task finishes the labelling in memory.
    """
    ship_package(edges.sparkSession)
    canonical_edges = edges.filter("source <> target").selectExpr(
        "greatest(source, target) AS source", "least(source, target) AS target"
    )
    edges, metrics = materialize_with_metrics(
        compact_for_write(canonical_edges.distinct()), links=count("*")
    )
    if metrics["links"] <= edges_per_task:
        labels = materialize(
            edges.coalesce(1).mapInArrow(
                _label_in_memory, "node bigint, component bigint"
            )
        )
        release(edges)
        return labels

    chains = follow_chains(edges.groupBy("source").agg(F.min("target").alias("target")))
    roots = chains.selectExpr("source AS node", "target AS component")
    contracted = connected_components(
        _relabel(_relabel(edges, "source", roots), "target", roots), edges_per_task
    )
    nodes = edges.select(explode(array("source", "target")).alias("node")).distinct()
    node_roots = _relabel(
        nodes.withColumn("component", col("node")), "component", roots
    )
    labels = materialize(
        _relabel(node_roots, "component", contracted).select("node", "component")
    )
    release(edges, contracted)
    return labels


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = lookup_join(df, labels.toDF(column, "label"), column)
    return joined.withColumn(column, coalesce("label", column)).drop("label")


def _label_in_memory(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [np.stack([batch["source"], batch["target"]]) for batch in batches]
    nodes, edges = np.unique(
        np.concatenate([np.zeros((2, 0), np.int64), *edges], axis=1),
        return_inverse=True,
    )
    edges = edges.reshape(2, -1)
    labels = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(labels, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
        edges = labels[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield pa.record_batch({"node": nodes, "component": nodes[labels]})
