"""Filtering stage of the line similarity join: find duplicate lines and candidate pairs of similar lines.

Each line emits one posting per prefix word and one for its full word set. Postings are shuffled as packed arrays and
sharded by word, and the length, positional and parity filters then prune nearly all of them.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rollbook.llm.arrays import (
    extend_hashes,
    segment_ids,
    compress_array,
    concat_ranges,
    run_offsets,
    slice_by_weight,
    decompress_array,
)
from rollbook.llm.shingles import JaccardThreshold, RankedSets, rank_sets
from rollbook.llm.tasks import CACHED_BYTES, text_blocks
from rollbook.llm.word_counts import WordCounts, count_words
from rollbook.llm.words import split_words
from rollbook.session import get_shuffle_partitions

# Posting kinds. RARE (rare word) and WHOLE (full word set) postings are sharded by word or set. CROWDED (hot word) and
# COPY (known duplicate line) postings can go to any shard and are passed through.
RARE, WHOLE, CROWDED, COPY = range(4)

# ``rest`` counts the set's remaining words, including this one. Each word flips one of 128 parity bits, so Hamming
# distance is a lower bound on how many words two sets differ in. ``check`` distinguishes sets with equal bitmaps.
_POSTING_DTYPE = np.dtype(
    [("kind", "i1")]
    + [(name, "i4") for name in ("word", "size", "rest", "check")]
    + [(name, "i8") for name in ("doc_id", "line", "low_bits", "high_bits")]
)
_FILTERED_POSTINGS_SCHEMA = (
    "kind tinyint, word int, size int, rest int, doc_id bigint, line bigint, low_bits bigint, high_bits bigint, "
    "earlier_doc_id bigint, earlier_line bigint"
)

_POSTINGS_PER_SHARD = 250_000
_PAIRS_PER_BATCH = 100_000
_NO_MATCH = np.iinfo(np.int64).max


def build_filtered_postings(
    texts: DataFrame, limit: JaccardThreshold, crowded_above: int
) -> DataFrame:
    """Build and filter postings from rows of ``doc_id``, ``text`` and ``first_line`` (the ID of the first line).

    Returns a ``COPY`` posting for each line with the same word set as an earlier line, all ``CROWDED`` postings, and
    the ``RARE`` postings of candidate pairs. Each ``RARE`` posting references its best earlier candidate, or null if
    it is only a candidate for later lines.
    """
    spark = texts.sparkSession
    counts = count_words(texts)
    n_postings = counts.total * (1.05 - limit.shared / limit.of)
    n_shards = max(get_shuffle_partitions(spark), int(n_postings / _POSTINGS_PER_SHARD))
    broadcast_counts = spark.sparkContext.broadcast(counts)

    def shard_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            chunks = text_blocks([batch], CACHED_BYTES)
            postings = _concat_postings(
                [
                    _build_postings(chunk, broadcast_counts.value, limit, crowded_above)
                    for chunk in chunks
                ]
            )
            shard_keys = np.where(
                postings["kind"] <= WHOLE,
                postings["word"],
                _hash_fields(postings, "doc_id", "line"),
            )
            order = np.argsort(shard_keys % n_shards)
            shards, postings = shard_keys[order] % n_shards, postings.take(order)
            offsets = run_offsets(shards)
            packed = [
                compress_array(postings[start:stop], _POSTING_DTYPE)
                for start, stop in zip(offsets, offsets[1:])
            ]
            yield pa.record_batch(
                {
                    "shard": shards[offsets[:-1]],
                    "postings": pa.array(packed, pa.binary()),
                }
            )

    # Sort for determinism, so a task retried after executor loss sends the same postings to the same shards.
    sharded = texts.sortWithinPartitions("doc_id", "first_line").mapInArrow(
        shard_postings, "shard bigint, postings binary"
    )
    return sharded.groupBy("shard").applyInArrow(
        lambda shard: _filter_postings(shard, limit), _FILTERED_POSTINGS_SCHEMA
    )


def _build_postings(
    batch: pa.RecordBatch,
    counts: WordCounts,
    limit: JaccardThreshold,
    crowded_above: int,
) -> np.ndarray:
    is_new_doc = np.diff(
        [batch["doc_id"].to_numpy(), batch["first_line"].to_numpy()]
    ).any(axis=0)
    batch = batch.filter(np.append(True, is_new_doc))
    lines = pc.split_pattern(pc.ascii_lower(batch["text"].fill_null("")), "\n")
    n_lines = lines.value_lengths().to_numpy()
    words = split_words(lines.flatten())
    word_ids, hashes = pd.factorize(words.hashes(), sort=True)
    sets = rank_sets(hashes, counts.estimates(hashes), word_ids, np.diff(words.bounds))
    fingerprints = sets.fingerprints.view(np.int64)

    set_postings = np.zeros(len(sets.sizes), _POSTING_DTYPE)
    set_postings["kind"], set_postings["size"] = (
        np.where(sets.repeated, COPY, WHOLE),
        sets.sizes,
    )
    set_postings["doc_id"] = np.repeat(batch["doc_id"].to_numpy(), n_lines)
    set_postings["line"] = concat_ranges(batch["first_line"].to_numpy(), n_lines)
    set_postings["word"], set_postings["check"] = fingerprints.T
    set_postings["low_bits"], set_postings["high_bits"] = _parity_bitmaps(sets)

    needs_prefix = (
        limit.reached(sets.sizes, sets.sizes, sets.sizes + 1) & ~sets.repeated
    )
    n_prefix = (
        np.maximum(limit.prefix_length(sets.sizes) - sets.n_private, 0) * needs_prefix
    )
    line_indices = segment_ids(n_prefix)
    positions = concat_ranges(sets.bounds[:-1] + sets.n_private, n_prefix)
    prefix_postings = set_postings.take(line_indices)
    prefix_postings["kind"] = np.where(
        sets.frequencies[positions] > crowded_above, CROWDED, RARE
    )
    prefix_postings["word"], prefix_postings["rest"] = (
        sets.keys[positions],
        sets.bounds[line_indices + 1] - positions,
    )

    # Full-set postings don't need a parity bitmap, so those fields store the full fingerprint instead.
    set_postings["low_bits"], set_postings["high_bits"] = fingerprints.T
    return _concat_postings([set_postings.compress(sets.sizes > 0), prefix_postings])


def _parity_bitmaps(sets: RankedSets) -> np.ndarray:
    bit = (sets.keys >> np.uint64(32)) & np.uint64(63)
    half = (sets.keys >> np.uint64(38)) & np.uint64(1)
    bit_masks = np.pad(np.stack([half, half ^ np.uint64(1)]) << bit, [(0, 0), (1, 0)])
    prefix_xor = np.bitwise_xor.accumulate(bit_masks, axis=1)[:, sets.bounds]
    return (prefix_xor[:, 1:] ^ prefix_xor[:, :-1]).astype(np.int64)


def _filter_postings(shard: pa.Table, limit: JaccardThreshold) -> pa.Table:
    postings = _concat_postings(
        [
            decompress_array(packed.as_py(), _POSTING_DTYPE)
            for packed in shard["postings"]
        ]
    )
    kinds = postings["kind"]
    is_duplicate = _is_duplicate_posting(postings)
    kinds[is_duplicate & (kinds == WHOLE)] = COPY
    rare = np.flatnonzero((kinds == RARE) & ~is_duplicate)
    rare = rare[
        np.argsort(
            postings["word"][rare].astype(np.int64) << 32 | postings["size"][rare]
        )
    ]
    closest, is_candidate = _find_candidate_pairs(postings.take(rare), limit)

    has_candidate, candidates = closest != _NO_MATCH, np.full(len(postings), -1)
    candidates[rare[has_candidate]] = rare[closest[has_candidate] & 0xFFFFFFFF]
    kept_indices = np.append(
        rare[has_candidate | is_candidate], np.flatnonzero(kinds >= CROWDED)
    )
    candidates = candidates[kept_indices]
    posting_cols = {
        name: postings[name][kept_indices]
        for name in _POSTING_DTYPE.names
        if name != "check"
    }
    earlier_cols = {
        f"earlier_{name}": pa.array(postings[name][candidates], mask=candidates < 0)
        for name in ("doc_id", "line")
    }
    return pa.table(posting_cols | earlier_cols)


def _is_duplicate_posting(postings: np.ndarray) -> np.ndarray:
    """Return a mask of the postings already emitted by an earlier line with the same word set."""
    dedup_key = ["kind", "word", "check", "low_bits", "high_bits"]
    line_key = ["doc_id", "line"]
    colliding = np.flatnonzero(
        pd.Index(_hash_fields(postings, "word", "check")).duplicated(keep=False)
    )
    colliding = colliding[
        np.lexsort((postings["line"][colliding], postings["doc_id"][colliding]))
    ]
    is_duplicate = np.zeros(len(postings), bool)
    candidates = pd.DataFrame(
        {name: postings[name][colliding] for name in (*dedup_key, *line_key)}
    )
    is_duplicate[colliding] = (
        candidates[line_key]
        != candidates.groupby(dedup_key, sort=False).transform("first")
    ).any(axis=1)
    return is_duplicate


def _find_candidate_pairs(
    postings: np.ndarray, limit: JaccardThreshold
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each posting with subsequent postings for the same word, within the length and positional filter bounds.

    ``postings`` must be sorted by word and size. For each posting, returns its closest earlier candidate (Hamming
    distance in the high 32 bits, candidate index in the low 32 bits) and whether it is a candidate for a later line.
    """
    word, size, rest, doc_id, line, low_bits, high_bits = (
        postings[name].astype(np.int64)
        for name in ("word", "size", "rest", "doc_id", "line", "low_bits", "high_bits")
    )
    group_key = segment_ids(np.diff(run_offsets(word))) << 42
    starts = np.arange(1, len(postings) + 1)
    stops = np.searchsorted(
        group_key + size, group_key + limit.largest_partner(rest, size), "right"
    )
    n_pairs = np.maximum(stops - starts, 0)

    closest = np.full(len(postings), _NO_MATCH)
    is_candidate = np.zeros(len(postings), bool)
    for batch in slice_by_weight(n_pairs, _PAIRS_PER_BATCH):
        small, large = segment_ids(n_pairs[batch]) + batch.start, concat_ranges(
            starts[batch], n_pairs[batch]
        )
        xor_bits = (
            (bits[small] ^ bits[large]).view(np.uint64)
            for bits in (low_bits, high_bits)
        )
        hamming_distance = sum(map(np.bitwise_count, xor_bits)).astype(np.int64)
        max_overlap = np.minimum(
            rest[large], (size[small] + size[large] - hamming_distance) >> 1
        )
        passed = limit.reached(max_overlap, size[small], size[large])
        small, large, hamming_distance = (
            small[passed],
            large[passed],
            hamming_distance[passed],
        )
        in_order = (doc_id[small] < doc_id[large]) | (
            (doc_id[small] == doc_id[large]) & (line[small] < line[large])
        )
        earlier = np.where(in_order, small, large)
        later = np.where(in_order, large, small)
        np.minimum.at(closest, later, hamming_distance << 32 | earlier)
        is_candidate[earlier] = True
    return closest, is_candidate


def _hash_fields(postings: np.ndarray, *fields: str) -> np.ndarray:
    hashes = np.zeros(len(postings), np.uint64)
    for name in fields:
        hashes = extend_hashes(hashes, postings[name].astype(np.uint64))
    return hashes.view(np.int64)


def _concat_postings(arrays: list[np.ndarray]) -> np.ndarray:
    """Concatenate postings as raw bytes, since NumPy would otherwise copy them field by field."""
    return np.concatenate([array.view(np.uint8) for array in arrays]).view(
        _POSTING_DTYPE
    )
