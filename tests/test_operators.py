"""Tests for the generic operators, checked against pure Python reference implementations."""

import random
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import HealthCheck, example, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rollbook.operators import constraints
from rollbook.operators.changes import (
    delete_rows,
    insert_rows,
    count_affected_rows,
    update_rows,
)
from rollbook.operators.graphs import (
    find_cycle_members,
    follow_chains,
    propagate_labels,
    transitive_closure,
)
from rollbook.operators.joins import lookup_join, filter_by_keys
from rollbook.operators.ordering import (
    OrderedGroups,
    RunningAggregate,
    assign_ids,
    quantile_buckets,
    nearest,
    next_id,
)
from rollbook.operators.overlap import find_overlapping_sets
from rollbook.sources.scratch import materialize
from rollbook.sources.tables import create_table_from_rows
from tests.support import create_dataframe, collect_sorted_rows, settings

few_examples = hypothesis_settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
bigints = st.integers(-(2**63), 2**63 - 1)


@pytest.fixture(autouse=True)
def several_partitions(spark):
    no_coalesce_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "5",
    }
    with settings(spark, no_coalesce_conf):
        yield


@few_examples
@given(
    wanted=st.dictionaries(bigints, st.none() | st.booleans(), min_size=20),
    start=st.integers(-9, 2**40),
)
@example(wanted={}, start=1)
@example(wanted={key: key > 40 for key in range(50)}, start=1)
def test_assigned_ids_are_gapless_and_ordered(spark, wanted, start):
    df = create_dataframe(
        spark, wanted.items(), "key bigint, wanted boolean"
    ).repartition(3)
    numbered_df = assign_ids(df, ["key"], start, step=-2, only=col("wanted"))
    ids = {
        key: start - 2 * index
        for index, key in enumerate(sorted(filter(wanted.get, wanted)))
    }
    assert collect_sorted_rows(numbered_df, "key", "id") == [
        (key, ids.get(key)) for key in sorted(wanted)
    ]


@pytest.mark.parametrize("compiled", [True, False])
def test_subset_ids_are_gapless_and_use_same_sort_order(spark, compiled):
    wanted = {
        key: None if key % 7 == 0 else key % 3 > 0 and not 20 < key < 70
        for key in range(100)
    }
    df = create_dataframe(
        spark, wanted.items(), "key bigint, wanted boolean"
    ).repartition(3)
    no_codegen_conf = {
        "spark.sql.codegen.wholeStage": "false",
        "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    }
    with settings(spark, {} if compiled else no_codegen_conf):
        numbered_df = assign_ids(
            df, ["key"], only=col("key") % 2 == 0, subsets={"wanted_id": col("wanted")}
        )
    even_keys = range(0, 100, 2)
    ids, wanted_ids = (
        {key: id for id, key in enumerate(keys, 1)}
        for keys in (even_keys, filter(wanted.get, even_keys))
    )
    assert collect_sorted_rows(numbered_df, "key", "id", "wanted_id") == [
        (key, ids.get(key), wanted_ids.get(key)) for key in wanted
    ]


def test_next_id(spark):
    assert [
        next_id(create_dataframe(spark, rows, "id bigint"))
        for rows in ([], [(-5,)], [(2**40,), (3,)])
    ] == [1, -4, 2**40 + 1]


@few_examples
@given(
    st.dictionaries(
        bigints,
        st.tuples(st.sampled_from([1, 1, 1, 2]), st.none() | st.integers(-9, 9)),
        min_size=30,
    )
)
@example({})
@example({seq: (seq % 20, seq % 7 or None) for seq in range(60)})
@example({2**63 - 1: (1, 1), 2**63 - 2: (1, 2), -(2**63): (1, 3)})
def test_running_aggregates_carry_across_buckets_within_group(spark, events):
    df = create_dataframe(
        spark,
        [(seq, *event) for seq, event in events.items()],
        "seq bigint, key int, value int",
    )
    value = col("value")
    aggregates = {
        "total": RunningAggregate(F.sum, value),
        "peak": RunningAggregate(F.max, value),
        "low": RunningAggregate(F.min, value, after=True),
        "previous": RunningAggregate(nearest, value),
        "next": RunningAggregate(nearest, value, after=True),
    }
    non_null_events = [
        (seq, key, value)
        for seq, (key, value) in sorted(events.items())
        if value is not None
    ]
    expected = []
    for seq, (key, _) in sorted(events.items()):
        before = [
            value
            for other_seq, other_key, value in non_null_events
            if other_key == key and other_seq < seq
        ]
        after = [
            value
            for other_seq, other_key, value in non_null_events
            if other_key == key and other_seq > seq
        ]
        total, peak, previous = (
            (sum(before), max(before), before[-1]) if before else [None] * 3
        )
        low, following = (min(after), after[0]) if after else [None] * 2
        expected.append((seq, total, peak, low, previous, following))
    assert (
        collect_sorted_rows(
            OrderedGroups(df, ["key"], "seq").with_running(df, **aggregates),
            "seq",
            *aggregates,
        )
        == expected
    )


def test_quantile_buckets_are_balanced_for_skewed_values(spark):
    df = spark.range(1000).selectExpr(
        "CASE WHEN id < 900 THEN id ELSE id * 1000000000 END AS seq"
    )
    sizes = [
        count
        for _, count in collect_sorted_rows(
            df.groupBy(quantile_buckets(df, "seq").alias("span")).count()
        )
    ]
    assert len(sizes) == 5 and max(sizes) <= 250


def build_chain_graphs() -> dict[int, dict[int, int]]:
    """Build random graphs, a long chain, and cycles of edge-case lengths with lower-id and higher-id tails."""
    rng = random.Random(3)
    graphs = [{node: rng.randrange(45) for node in range(40)} for _ in range(20)]
    graphs.append({node: node + 1 for node in range(300)})
    for length in (1, 2, 3, 4, 6, 16, 17, 64, 100):
        cycle = {node: (node + 1) % length for node in range(length)}
        graphs.append(
            cycle
            | {node: node + 1 for node in range(-70, 0)}
            | {500: 501, 501: length - 1}
        )
    return dict(enumerate(graphs))


def walk_chain(edges: dict[int, int], node: int) -> tuple[list[int], int]:
    path = []
    while node in edges and node not in path:
        path.append(node)
        node = edges[node]
    return path, node


def create_edges_df(spark, graphs):
    rows = [
        (graph, source, target)
        for graph, edges in graphs.items()
        for source, target in edges.items()
    ]
    return create_dataframe(spark, rows, "graph int, source bigint, target bigint")


def test_follow_chains_matches_reference_traversal(spark):
    graphs = build_chain_graphs()
    actual = collect_sorted_rows(
        follow_chains(create_edges_df(spark, graphs), ["graph"], weight=col("source"))
    )
    assert len(actual) == sum(map(len, graphs.values()))
    for graph, source, target, length, weight, cycle_id in actual:
        path, end_node = walk_chain(graphs[graph], source)
        if end_node in path:
            assert cycle_id == min(path[path.index(end_node) :])
        else:
            assert (target, length, weight, cycle_id) == (
                end_node,
                len(path),
                sum(path),
                None,
            )


def test_cycle_members_match_reference_traversal(spark):
    graphs, expected = build_chain_graphs(), []
    for graph, edges in graphs.items():
        walks = {node: walk_chain(edges, node) for node in edges}
        visit_counts = Counter(node for path, _ in walks.values() for node in path)
        expected += [
            (graph, node, min(path), len(path), visit_counts[node] - len(path))
            for node, (path, end_node) in walks.items()
            if end_node == node
        ]
    members_df = find_cycle_members(create_edges_df(spark, graphs), ["graph"])
    assert collect_sorted_rows(
        members_df, "graph", "node", "cycle_id", "cycle_length", "tail_count"
    ) == sorted(expected)


def build_branching_edges() -> list[tuple[int, int, int]]:
    """Build random graphs with duplicate edges, a long cycle, and a DAG with two outgoing edges per non-sink node."""
    rng = random.Random(5)
    edges = [
        (graph, rng.randrange(25), rng.randrange(25))
        for graph in range(5)
        for _ in range(35)
    ]
    cycle = [(8, node, (node + 1) % 33) for node in range(33)]
    dag = [(9, node, node - step) for node in range(2, 14) for step in (1, 2)]
    return edges + edges[:10] + cycle + dag


def compute_shortest_paths(
    edges: list[tuple[int, int, int]],
) -> list[tuple[int, int, int, int]]:
    paths = []
    for graph, source in {edge[:2] for edge in edges}:
        distances, frontier, distance = {}, {source}, 0
        while (
            frontier := {dst for g, src, dst in edges if g == graph and src in frontier}
            - distances.keys()
        ):
            distance += 1
            distances |= dict.fromkeys(frontier, distance)
        paths += [
            (graph, source, *target_distance) for target_distance in distances.items()
        ]
    return sorted(paths)


def test_transitive_closure_distances_match_breadth_first_search(spark):
    edges = build_branching_edges()
    closure_df = transitive_closure(
        create_dataframe(spark, edges, "graph int, source int, target int"), ["graph"]
    )
    assert collect_sorted_rows(closure_df) == compute_shortest_paths(edges)


def test_labels_propagate_from_nearest_labelled_node(spark):
    edges = build_branching_edges()
    label_by_node = {0: "rare", 1: "common", 7: "common", 20: "common"}
    labels = [
        (graph, *node_label)
        for graph in range(10)
        for node_label in label_by_node.items()
    ]
    expected = dict.fromkeys(labels, 0)
    for graph, source, target, distance in sorted(
        compute_shortest_paths(edges), key=lambda path: path[3]
    ):
        if target in label_by_node:
            expected.setdefault((graph, source, label_by_node[target]), distance)
    propagated_df = propagate_labels(
        create_dataframe(spark, edges, "graph int, source int, target int"),
        create_dataframe(spark, labels * 2, "graph int, source int, label string"),
        ["graph"],
    )
    assert collect_sorted_rows(propagated_df) == sorted(
        (*row, distance) for row, distance in expected.items()
    )


@pytest.mark.parametrize(("min_shared", "tile_size"), [(1, 4), (3, 4), (5, 100)])
def test_overlaps_are_exact_with_high_fanout_members(spark, min_shared, tile_size):
    rng = random.Random(min_shared)
    sets_by_member = {
        member: rng.sample(range(30), rng.choice([1, 2, 3, 4, 9]))
        for member in range(90)
    }
    sets_by_member |= {100: range(30), 101: range(0, 30, 2), 102: range(25)}
    overlap_counts = Counter(
        pair
        for sets in sets_by_member.values()
        for pair in combinations(sorted(sets), 2)
    )
    df = create_dataframe(
        spark,
        [
            (set_id, member)
            for member, sets in sets_by_member.items()
            for set_id in sets
        ],
        "set int, member int",
    )
    assert collect_sorted_rows(
        find_overlapping_sets(df, min_shared, tile_size)
    ) == sorted(
        (*pair, count) for pair, count in overlap_counts.items() if count >= min_shared
    )


@pytest.mark.parametrize("tile_size", [1, 2, 100])
def test_overlaps_ignore_nulls_and_set_sizes_include_unshared_members(spark, tile_size):
    sets_by_member = {
        1: [1, 2, 3, None],
        2: [1, 2],
        3: [1, 2],
        4: [2, 3],
        5: [1],
        6: [None],
        None: [1, 2, 3],
    }
    df = create_dataframe(
        spark,
        [
            (set_id, member)
            for member, sets in sets_by_member.items()
            for set_id in sets
        ],
        "set int, member int",
    )
    assert collect_sorted_rows(
        find_overlapping_sets(df, 3, tile_size, with_sizes=True)
    ) == [(1, 2, 3, 4, 4)]


def test_member_of_every_set_does_not_cause_pair_explosion(spark):
    hot_member_df = spark.range(200_000).selectExpr("id AS set", "0 AS member")
    rare_member_df = spark.range(2).selectExpr("id AS set", "1 AS member")
    assert collect_sorted_rows(
        find_overlapping_sets(hot_member_df.union(rare_member_df), 2)
    ) == [(0, 1, 2)]


def test_lookup_join_splits_skewed_partition_unlike_plain_join(spark):
    skewed_df = spark.range(0, 60_000, numPartitions=6).selectExpr(
        "if(id % 3 > 0, 7, id) AS key", "hash(id) AS noise"
    )
    skewed_df = materialize(skewed_df)
    lookup_df = spark.range(60_000).groupBy((col("id") % 50_000).alias("key")).count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "20",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }

    def uses_skew_join(joined_df) -> bool:
        totals_df = joined_df.groupBy("key").agg(
            F.count("*").alias("rows"), F.sum("noise"), F.sum("count")
        )
        assert sum(totals_df.toArrow()["rows"].to_pylist()) == 60_000
        return "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()

    with settings(spark, skew_join_conf):
        assert uses_skew_join(lookup_join(skewed_df, lookup_df, "key"))
        assert not uses_skew_join(skewed_df.join(lookup_df, "key", "left"))


def test_filter_by_keys_avoids_shuffle_when_key_count_is_overestimated(spark, capsys):
    keys_df = spark.range(5_000_000).filter("id % 1000000 = 0")
    matched_df = filter_by_keys(spark.range(3_000_000), keys_df)
    matched_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert collect_sorted_rows(matched_df) == [(0,), (1_000_000,), (2_000_000,)]


def test_null_join_keys_never_match(spark):
    df = create_dataframe(spark, [(1,), (2,), (None,)], "key int")
    keys_df = create_dataframe(spark, [(1,), (None,)], "key int")
    assert collect_sorted_rows(lookup_join(df, keys_df, "key", found="found")) == [
        (None, False),
        (1, True),
        (2, False),
    ]
    assert collect_sorted_rows(filter_by_keys(df, keys_df.union(keys_df))) == [(1,)]


def test_insert_update_and_delete(spark):
    course_df = create_table_from_rows(
        spark,
        "course",
        [(1, "Basic", 3, None, 9), {"id": 2, "name": "Next", "professor_id": 9}],
    )
    course_df = insert_rows(
        course_df,
        create_dataframe(
            spark, [("Last", 3, "ignored")], "name string, id bigint, note string"
        ),
    )
    updates_df = create_dataframe(
        spark,
        [
            (1, "Math", None, True),
            (2, "Physics", None, False),
            (10, "Nowhere", 1, True),
        ],
        "id bigint, name string, professor_id bigint, set_professor_id boolean",
    )
    course_df = update_rows(course_df, updates_df)
    assert collect_sorted_rows(course_df) == [
        (1, "Math", 3, None, None),
        (2, "Physics", None, None, 9),
        (3, "Last", None, None, None),
    ]

    keys_df = create_dataframe(spark, [(1,), (1,), (10,), (None,)], "wanted bigint")
    assert collect_sorted_rows(count_affected_rows(course_df, keys_df)) == [
        (None, 1, 0),
        (1, 2, 1),
        (10, 1, 0),
    ]
    assert collect_sorted_rows(delete_rows(course_df, keys_df), "id") == [(2,), (3,)]


def test_empty_string_counts_as_null_and_length_is_in_bytes(spark):
    df = create_dataframe(
        spark,
        [(1, ""), (2, " "), (3, None), (4, "é" * 128), (5, "x" * 255)],
        "id int, name string",
    )
    assert collect_sorted_rows(
        constraints.check_not_null(df, ["id", "name"]), "id", "column_name"
    ) == [(1, "name"), (3, "name")]
    assert collect_sorted_rows(
        constraints.check_length(df, {"name": 255}), "id", "byte_length"
    ) == [(4, 256)]


def test_require_no_violations_raises_on_failed_check(spark):
    df = create_dataframe(spark, [(1, 1), (2, None), (3, 7)], "id int, parent_id int")
    constraints.require_no_violations(
        constraints.check_foreign_key(df.filter("id < 3"), "parent_id", df), "Orphans."
    )
    with pytest.raises(
        constraints.ConstraintViolation, match="Orphans.*'parent_id': 7"
    ):
        constraints.require_no_violations(
            constraints.check_foreign_key(df, "parent_id", df), "Orphans."
        )
