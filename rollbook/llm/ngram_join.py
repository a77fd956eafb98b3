"""Exact Jaccard similarity self-join on word shingle sets, using R-trees over count vectors.

A single index over the corpus would not fit in memory, so the sets are first partitioned into cells of bounded size
such that every similar pair is co-located in at least one cell:

1. Identical sets are deduplicated into one equivalence *class*, regardless of the number of copies.
2. Similar sets share one of their rarest shingles (prefix filtering). Classes connected by such shingles form a
   *neighbourhood*. Most classes do not belong to one.
3. Small neighbourhoods share a cell. Large ones are split into tiles, with one cell per pair of tiles.

Each cell indexes its sets in a ``CountTree``, queries it for candidate pairs, and verifies those candidates.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from rollbook.llm.arrays import lengths_to_offsets, concat_ranges, segment_sums
from rollbook.llm.columns import text_hash
from rollbook.llm.components import connected_components
from rollbook.llm.count_tree import CountTree, count_vectors
from rollbook.llm.shingles import JaccardThreshold, RankedSets, summarize_shingle_sets
from rollbook.llm.tasks import compact_for_write
from rollbook.operators.joins import lookup_join
from rollbook.session import get_shuffle_partitions
from rollbook.sources.scratch import materialize, materialize_with_metrics, release

# Tile size in shingles. Each set adds a fixed overhead for its count vector and candidate pairs.
MAX_TILE_WEIGHT = 500_000
_SET_WEIGHT = 250


class SimilarPairs(NamedTuple):
    """Links (``class_id``, ``other_class_id``, ``similarity``) and members (``doc_id``, ``class_id``, ``n_links``)."""

    links: DataFrame
    members: DataFrame


def near_duplicate_groups(
    docs: DataFrame,
    words: int = 5,
    similarity: float = 0.8,
    tile_weight: int = MAX_TILE_WEIGHT,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the lowest id in its connected component).

    Two texts are linked if their sets of ``words``-word shingles have a Jaccard similarity of at least ``similarity``.
    A shorter text yields a single shingle. Null texts and texts without words have no shingles and are never linked.
    Duplicate rows are treated like any other copies. ``component_id`` is null only if all ids in the component are.
    """
    grouped = _ShingleJoin(docs, words, similarity, tile_weight).grouped_rows()
    return grouped.select(
        "document.doc_id", "n_shingles", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    similarity: float = 0.8,
    tile_weight: int = MAX_TILE_WEIGHT,
) -> DataFrame:
    """Keep the row with the lowest id in each of the ``near_duplicate_groups``, preserving all columns.

    Each text without words forms its own group. Rows with the same id and text are deduplicated.
    """
    join = _ShingleJoin(docs, words, similarity, tile_weight)
    duplicates = materialize(
        compact_for_write(
            join.grouped_rows().filter("document <> leader").select("document")
        )
    )
    release(join.sets, join.classes)
    rows = docs.select(_document_key(), struct("*").alias("row")).dropDuplicates(
        ["document"]
    )
    return rows.join(duplicates, "document", "left_anti").select("row.*")


def find_similar_pairs(
    docs: DataFrame,
    words: int = 5,
    similarity: float = 0.8,
    tile_weight: int = MAX_TILE_WEIGHT,
) -> SimilarPairs:
    """Return all similar pairs of distinct shingle sets, plus each row's class and number of linked rows.

    A class is identified by its lowest id; copies are not expanded into pairs. Edge cases are handled as in
    ``near_duplicate_groups``. Prefer that function when thousands of distinct texts are all similar to each other.
    """
    join = _ShingleJoin(docs, words, similarity, tile_weight)
    links = join.all_links()
    for side in ("source", "target"):
        lookup = join.classes.selectExpr(
            f"node AS {side}", f"first.doc_id AS {side}_id", f"copies AS {side}_copies"
        )
        links = lookup_join(links, lookup, side)
    link_counts = (
        links.selectExpr(
            "stack(2, source, target_copies, target, source_copies) AS (node, rows)"
        )
        .groupBy("node")
        .agg(F.sum("rows").alias("partners"))
    )
    members = lookup_join(
        join.rows, lookup_join(join.classes, link_counts, "node"), "fingerprint"
    ).select(
        "document.doc_id",
        coalesce("first", "document").doc_id.alias("class_id"),
        expr("coalesce(copies - 1, 0) + coalesce(partners, 0) AS n_links"),
    )
    pairs = links.selectExpr(
        "least(source_id, target_id) AS class_id",
        "greatest(source_id, target_id) AS other_class_id",
        "similarity",
    )
    return SimilarPairs(pairs, members)


class _ShingleJoin:
    """Equivalence classes and neighbourhoods of a corpus. Each class is keyed by the ``node`` of one of its rows."""

    def __init__(
        self, docs: DataFrame, words: int, similarity: float, tile_weight: int
    ):
        self._limit = JaccardThreshold(similarity)
        self._tile_weight = tile_weight
        self.sets = summarize_shingle_sets(
            docs.select(
                _document_key(), monotonically_increasing_id().alias("node"), "text"
            ),
            words,
            partial(_summarize_sets, limit=self._limit),
            "n_shingles bigint, fingerprint binary, n_shared bigint, prefix array<bigint>, shared array<bigint>",
        )
        self.rows = self.sets.select("document", "n_shingles", "fingerprint")
        classes = (
            self.sets.filter("fingerprint IS NOT NULL")
            .groupBy("fingerprint")
            .agg(
                F.min("document").alias("first"),
                count("*").alias("copies"),
                F.min(when(col("n_shared") > 0, col("node"))).alias("node"),
                F.max("n_shingles").alias("size"),
                F.max("n_shared").alias("n_shared"),
            )
        )
        self.classes = materialize(compact_for_write(classes))
        self._placed, self._loads = self._place_in_neighbourhoods()

    def grouped_rows(self) -> DataFrame:
        """Return every row with the canonical document of its connected component as ``leader``.

        Only connectivity is needed, not every pair. Two random partitionings of a large neighbourhood connect its
        dense clusters in linear time, after which only tiles from different components need to be compared.
        """
        links = materialize(
            compact_for_write(
                self._compare(self._own_cells(self._placed), every_pair=False)
            )
        )
        components = connected_components(links)
        if self._loads["large"]:
            large = lookup_join(self._placed.filter("parts > 1"), components, "node")
            dense = large.groupBy("component").agg(
                (F.sum("weight") > self._tile_weight / 2).alias("dense")
            )
            large = lookup_join(large, dense, "component").withColumn(
                "kin", when(col("dense"), col("component"))
            )
            tile_links = self._compare(self._tile_pairs(large), every_pair=False)
            old_components = components
            components = connected_components(links.unionByName(tile_links))
            release(old_components)
        release(links)

        linked = lookup_join(self.classes, components, "node", "inner")
        leaders = lookup_join(
            linked,
            linked.groupBy("component").agg(F.min("first").alias("leader")),
            "component",
        )
        classes = lookup_join(
            self.classes, leaders.select("fingerprint", "leader"), "fingerprint"
        )
        rows = lookup_join(
            self.rows, classes.select("fingerprint", "first", "leader"), "fingerprint"
        )
        return rows.select(
            "document",
            "n_shingles",
            coalesce("leader", "first", "document").alias("leader"),
        )

    def all_links(self) -> DataFrame:
        large = self._placed.filter("parts > 1").withColumn(
            "kin", lit(None).cast("bigint")
        )
        cells = self._own_cells(self._placed.filter("parts = 1")).unionByName(
            self._tile_pairs(large)
        )
        return materialize(self._compare(cells, every_pair=True))

    def _place_in_neighbourhoods(self) -> tuple[DataFrame, dict[str, int]]:
        """Return the classes that belong to a ``neighbourhood``, with its partition count as ``parts``."""
        prefixes = lookup_join(
            self.sets.filter("n_shared > 0"),
            self.classes.select("node"),
            "node",
            "left_semi",
        )
        postings = materialize(
            compact_for_write(
                prefixes.selectExpr("node AS source", "explode(prefix) AS shingle")
            )
        )
        shingles = postings.groupBy("shingle").agg(
            F.min("source").alias("target"), count("*").alias("holders")
        )
        neighbourhoods = connected_components(
            lookup_join(postings, shingles.filter("holders > 1"), "shingle", "inner")
        )
        weights = self.classes.selectExpr(
            "node", "size", "n_shared", f"n_shared + {_SET_WEIGHT} AS weight"
        )
        assigned = lookup_join(
            neighbourhoods.toDF("node", "neighbourhood"), weights, "node"
        )
        assigned = lookup_join(
            assigned,
            assigned.groupBy("neighbourhood").agg(self._parts()),
            "neighbourhood",
        )
        result = materialize_with_metrics(
            compact_for_write(assigned),
            weight=F.sum("weight"),
            large=expr("count_if(parts > 1)"),
        )
        release(postings, neighbourhoods)
        return result

    def _parts(self) -> Column:
        return least(ceil(F.sum("weight") / self._tile_weight), count("*")).alias(
            "parts"
        )

    def _own_cells(self, classes: DataFrame) -> DataFrame:
        """Assign each small neighbourhood to one shared cell, and each class of a large one to two random cells."""
        n_shared_cells = max(
            get_shuffle_partitions(classes.sparkSession),
            (self._loads["weight"] or 0) // self._tile_weight,
        )
        shared_cell = array(pmod(xxhash64("neighbourhood"), lit(n_shared_cells)))
        salted_cells = array(
            *(
                xxhash64("neighbourhood", lit(seed), _partition_id(seed))
                for seed in (1, 2)
            )
        )
        cell = explode(when(col("parts") == 1, shared_cell).otherwise(salted_cells))
        return classes.select(
            "node",
            cell.alias("cell"),
            lit(True).alias("probes"),
            lit(True).alias("indexed"),
        )

    def _tile_pairs(self, classes: DataFrame) -> DataFrame:
        """Create a cell for each pair of tiles in a neighbourhood whose bounds allow a match.

        Pairs within the same dense component (``kin``) are skipped. A tile holds sets with a similar size and a similar
        fraction of private shingles. A set's ``slack`` measures how far its shared shingles exceed the overlap required
        to match a set of the same size. Two sets cannot match if their combined slack is negative.
        """
        threshold = self._limit
        size = col("size")
        n_shared = col("n_shared")
        max_private = size * (threshold.of - threshold.shared) / threshold.of + 1
        buckets = floor(log2(size) * 4), floor((size - n_shared) / max_private * 8)
        members = classes.drop("parts").withColumn(
            "group", xxhash64("neighbourhood", *buckets, "kin")
        )
        group_bounds = members.groupBy("neighbourhood", "kin", "group").agg(
            self._parts(),
            F.min(size).alias("smallest"),
            F.max(size).alias("largest"),
            F.max(
                n_shared * (threshold.shared + threshold.of)
                - size * 2 * threshold.shared
            ).alias("slack"),
        )
        groups = materialize(compact_for_write(group_bounds))
        smaller_size = least("a.largest", "b.largest")
        larger_size = greatest("a.smallest", "b.smallest")
        tiles = (
            groups.alias("a")
            .join(groups.alias("b"), "neighbourhood")
            .filter(
                "a.group <= b.group AND coalesce(a.kin <> b.kin, true) AND a.slack + b.slack >= 0"
            )
            .filter(self._limit.reached(smaller_size, smaller_size, larger_size))
            .selectExpr(
                "a.group AS one",
                "b.group AS other",
                "b.parts",
                "explode(sequence(0, a.parts - 1)) AS part",
            )
            .repartition("one", "other", "part")
            .selectExpr(
                "*",
                "explode(sequence(IF(one = other, part, 0), parts - 1)) AS other_part",
            )
            .selectExpr(
                "xxhash64(one, part, other, other_part) AS cell",
                "one = other AND part = other_part AS alone",
                "stack(2, one, part, true, other, other_part, false) AS (group, part, probes)",
            )
            .filter("probes OR NOT alone")
            .withColumn("indexed", expr("alone OR NOT probes"))
        )
        members = lookup_join(
            members, groups.select("group", "parts"), "group"
        ).withColumn("part", _partition_id(0))
        return members.join(tiles, ["group", "part"]).select(
            "node", "cell", "probes", "indexed"
        )

    def _compare(self, cells: DataFrame, every_pair: bool) -> DataFrame:
        threshold = self._limit
        return (
            lookup_join(
                cells,
                self.sets.filter("n_shared > 0").select("node", "n_shingles", "shared"),
                "node",
                "inner",
            )
            .groupBy("cell")
            .applyInArrow(
                lambda sets: _join_cell(sets, threshold, every_pair),
                "source bigint, target bigint, similarity double",
            )
        )


def _document_key() -> Column:
    """Build a key that identifies a document and sorts the canonical document first."""
    return struct(col("doc_id").isNull().alias("unnamed"), "doc_id", text_hash()).alias(
        "document"
    )


def _partition_id(seed: int) -> Column:
    return pmod(xxhash64("node", lit(seed)), col("parts"))


def _summarize_sets(
    sets: RankedSets, limit: JaccardThreshold
) -> dict[str, np.ndarray | pa.Array]:
    """Summarize each set, keeping shingles only for possible matches and only once per distinct set in a block."""
    fingerprints = pa.array(
        sets.fingerprints.view("S16").ravel(), pa.binary(16), mask=sets.sizes == 0
    )
    n_prefix = (
        np.maximum(limit.prefix_length(sets.sizes) - sets.n_private, 0) * ~sets.repeated
    )
    n_shared = np.where(n_prefix > 0, sets.sizes - sets.n_private, 0)
    keys = sets.keys.view(np.int64)
    return {
        "n_shingles": sets.sizes,
        "fingerprint": fingerprints.cast(pa.binary()),
        "n_shared": n_shared,
        "prefix": sets.after_private(keys, n_prefix),
        "shared": sets.after_private(keys, n_shared),
    }


def _join_cell(sets: pa.Table, limit: JaccardThreshold, every_pair: bool) -> pa.Table:
    """Join a cell's probe sets to its indexed sets, skipping already connected pairs unless ``every_pair`` is set."""
    shared = sets["shared"].combine_chunks()
    keys = shared.flatten().to_numpy()
    lengths = shared.value_lengths().to_numpy()
    nodes, sizes, is_indexed = (
        sets[name].to_numpy() for name in ("node", "n_shingles", "indexed")
    )
    probes = np.flatnonzero(sets["probes"].to_numpy())
    indexed = np.flatnonzero(is_indexed)
    vectors = count_vectors(keys, lengths)
    offsets = lengths_to_offsets(lengths)
    shingle_ids = np.unique(keys, return_inverse=True)[1]
    last_probe = np.full(len(keys), -1)
    labels = np.arange(len(nodes))

    sources, targets, similarities = [], [], []
    for query, hits in CountTree(vectors[indexed], sizes[indexed]).candidates(
        vectors[probes], sizes[probes], limit
    ):
        probe, candidates = probes[query], indexed[hits]
        candidates = candidates[
            (labels[candidates] != labels[probe])
            & ((candidates < probe) | ~is_indexed[probe])
        ]
        if not len(candidates):
            continue
        last_probe[shingle_ids[offsets[probe] : offsets[probe + 1]]] = probe
        overlaps = segment_sums(
            last_probe[
                shingle_ids[concat_ranges(offsets[candidates], lengths[candidates])]
            ]
            == probe,
            lengths_to_offsets(lengths[candidates]),
        )
        matches = np.flatnonzero(
            limit.reached(overlaps, sizes[probe], sizes[candidates])
        )
        if not every_pair:
            matched_labels, first_indices = np.unique(
                labels[candidates[matches]], return_index=True
            )
            labels[np.isin(labels, matched_labels)] = labels[probe]
            matches = matches[first_indices]
        sources += [nodes[probe]] * len(matches)
        targets += nodes[candidates[matches]].tolist()
        similarities += (overlaps / (sizes[probe] + sizes[candidates] - overlaps))[
            matches
        ].tolist()
    endpoints = np.array([sources, targets], np.int64)
    return pa.table(
        {
            "source": endpoints[0],
            "target": endpoints[1],
            "similarity": np.array(similarities),
        }
    )
