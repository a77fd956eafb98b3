"""Iterative graph traversal. The number of iterations is logarithmic in the length of a chain.

Edges (``links``) are rows of ``source`` and ``target``. They connect only within groups defined by the
``by`` columns, which are part of every join key; no group is ever collected into a single partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    getbit,
    lit,
    when,
    zeroifnull,
)

from rollbook.operators.joins import lookup_join
from rollbook.sources.scratch import materialize, materialize_with_metrics, release

# Number of joins between materializations. They all reuse the same shuffled or broadcast table.
_JUMPS_PER_PASS = 3


def follow_chains(
    links: DataFrame, by: Sequence[str] = (), weight: Column | None = None
) -> DataFrame:
    """Traverse from each ``source``, which has exactly one outgoing edge, to a terminal node or a cycle.

    If the chain terminates, ``cycle_id`` is null, ``target`` is the terminal node, and ``length`` and
    ``weight`` are totals over the traversed edges. Otherwise ``cycle_id`` is the minimum node in the cycle.

    Uses pointer jumping: each row represents a segment of its chain and is extended with the segment
    that starts at its target. If two consecutive segments have the same minimum node, that node was
    visited twice, so together they cover the whole cycle.
    """
    segments = materialize(
        links.select(
            *by,
            "source",
            "target",
            lit(1).cast("bigint").alias("length"),
            (lit(0) if weight is None else weight).cast("bigint").alias("weight"),
            col("source").alias("lowest"),
            lit(None).cast(links.schema["source"].dataType).alias("cycle_id"),
            lit(False).alias("ended"),
        )
    )
    while True:
        active = segments.filter("NOT ended")
        next_segments = segments.select(
            *by,
            col("source").alias("target"),
            *(
                col(name).alias(f"next_{name}")
                for name in segments.columns[len(by) + 1 :]
            ),
        )
        for _ in range(_JUMPS_PER_PASS):
            active = active.join(next_segments, [*by, "target"], "left").selectExpr(
                *by,
                "source",
                "coalesce(next_target, target) AS target",
                "length + coalesce(next_length, 0) AS length",
                "weight + coalesce(next_weight, 0) AS weight",
                "least(lowest, next_lowest) AS lowest",
                "coalesce(cycle_id, next_cycle_id, CASE WHEN lowest = next_lowest THEN lowest END) AS cycle_id",
                "coalesce(next_ended, true) AS ended",
            )
        updated_segments, metrics = materialize_with_metrics(
            active.unionByName(segments.filter("ended")),
            undecided=expr("count_if(NOT ended AND cycle_id IS NULL)"),
        )
        release(segments)
        segments = updated_segments
        if not metrics["undecided"]:
            return segments.drop("lowest", "ended")


def advance_nodes(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Advance each row's ``node`` by ``steps`` edges, or set it to null if its chain ends first.

    Each ``source`` has one outgoing edge. Uses binary lifting: iteration k computes the 2^k-th successor of every node
    and advances the rows with bit k set in ``steps``. No intermediate table is larger than ``links`` or ``rows``.
    """
    rows, metrics = materialize_with_metrics(rows, farthest=zeroifnull(F.max("steps")))
    jump_table = links.selectExpr("source AS node", "target AS landing")
    for bit in range(metrics["farthest"].bit_length()):
        previous_tables = jump_table, rows
        if bit:
            doubled_jumps = lookup_join(
                jump_table.toDF("start", "node"), jump_table, "node", "inner"
            )
            jump_table = materialize(
                doubled_jumps.selectExpr("start AS node", "landing")
            )
        next_node = when(getbit("steps", lit(bit)) == 1, col("landing")).otherwise(
            col("node")
        )
        rows = materialize(
            lookup_join(rows, jump_table, "node")
            .withColumn("node", next_node)
            .select(rows.columns)
        )
        release(*previous_tables)
    release(jump_table)
    return rows


def find_cycle_members(links: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each cycle ``node`` with ``cycle_id``, ``cycle_length`` and ``tail_count`` (nodes leading into the cycle)."""
    # All non-terminating chains have advanced by the same number of edges. This only rotates each cycle,
    # so their final targets are exactly the nodes of the cycle.
    nodes = (
        follow_chains(links, by)
        .filter("cycle_id IS NOT NULL")
        .groupBy(*by, "cycle_id", col("target").alias("node"))
        .count()
    )
    cycles = nodes.groupBy(*by, "cycle_id").agg(
        count("*").cast("int").alias("cycle_length"),
        (F.sum("count") - count("*")).alias("tail_count"),
    )
    return lookup_join(nodes.drop("count"), cycles, [*by, "cycle_id"], "inner")


def transitive_closure(links: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each ``source`` with every reachable ``target`` and the shortest path length as ``distance``.

    Uses path doubling: once all paths up to a given length are known, each shortest path up to twice as long
    is a path of exactly that length followed by another known path. The graph may contain cycles.
    """
    pair_keys = [*by, "source", "target"]
    paths = materialize(links.select(*pair_keys, lit(1).alias("distance")).distinct())
    max_distance = 1
    while True:
        frontier = paths.filter(col("distance") == max_distance).select(
            *by, "source", col("target").alias("via")
        )
        extended = frontier.join(
            paths.withColumnRenamed("source", "via"), [*by, "via"]
        ).select(*pair_keys, (col("distance") + max_distance).alias("distance"))
        max_distance *= 2
        shortest = (
            paths.unionByName(extended)
            .groupBy(pair_keys)
            .agg(F.min("distance").alias("distance"))
        )
        previous_paths = paths
        paths, metrics = materialize_with_metrics(
            shortest, unfinished=count_if(col("distance") == max_distance)
        )
        release(previous_paths)
        if not metrics["unfinished"]:
            return paths


def propagate_labels(
    links: DataFrame, labels: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Assign each ``source`` the labels of all reachable nodes, with the shortest path length as ``distance``.

    A label consists of the remaining columns of a ``labels`` row. Labels propagate backwards along edges until no
    distance improves, so the transitive closure is never built. The edge count never grows either: an edge bypasses
    its target only if the target has at most one outgoing edge, which still halves every chain per iteration.
    """
    is_edge = col("target").isNotNull()
    rows = labels.unionByName(links, allowMissingColumns=True).distinct()
    state, totals = materialize_with_metrics(
        rows.withColumn("distance", is_edge.cast("bigint")), links=count_if(is_edge)
    )
    while True:
        links = state.filter(is_edge)
        node_labels = state.filter(~is_edge).select(*rows.columns, "distance")
        messages = node_labels.unionByName(
            _shortcut_targets(links, by), allowMissingColumns=True
        ).withColumnRenamed("source", "via")
        hops = links.selectExpr(*by, "source", "target AS via", "distance AS step")
        # A path longer than the total edge count must contain a cycle.
        propagated = (
            lookup_join(hops, messages, [*by, "via"], "inner")
            .select(*rows.columns, (col("step") + col("distance")).alias("distance"))
            .filter(col("distance") <= totals["links"])
        )
        previous_state = state
        state, metrics = materialize_with_metrics(
            propagated.unionByName(
                node_labels.withColumn("before", col("distance")),
                allowMissingColumns=True,
            )
            .groupBy(rows.columns)
            .agg(F.min("distance").alias("distance"), F.min("before").alias("before")),
            closer=count_if(~is_edge & ~col("distance").eqNullSafe(col("before"))),
        )
        release(previous_state)
        if not metrics["closer"]:
            return state.filter(~is_edge).select(*labels.columns, "distance")


def _shortcut_targets(links: DataFrame, by: Sequence[str]) -> DataFrame:
    """Map each node to the new target for its incoming edges: its only successor, or itself if it has several."""
    has_single_edge = count("*") == 1
    return links.groupBy(*by, "source").agg(
        when(has_single_edge, F.min("target")).otherwise(col("source")).alias("target"),
        when(has_single_edge, F.min("distance")).otherwise(0).alias("distance"),
    )
