import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from rollbook.llm import prefilter, tasks
from rollbook.llm.arrays import compress_array, decompress_array
from rollbook.llm.columns import redact_spans, prefix_sums
from rollbook.llm.components import connected_components
from rollbook.llm.word_counts import count_words
from rollbook.llm.words import split_words
from tests.support import create_dataframe, collect_sorted_rows


@given(st.lists(st.none() | st.text("ab \n\0é😀", max_size=40), max_size=8))
def test_word_hashes_match_iff_words_match(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    tokens = [
        words.data[start:end].tobytes() for start, end in zip(words.starts, words.ends)
    ]
    assert [
        tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ] == [(text or "").encode().split() for text in texts]
    assert (
        len(set(tokens))
        == len(set(words.hashes()))
        == len(set(zip(tokens, words.hashes())))
    )


@given(st.lists(st.integers(0, 2**64 - 1)))
def test_array_compression_round_trips(values):
    assert (
        decompress_array(
            compress_array(np.array(values, np.uint64), np.uint64), np.uint64
        ).tolist()
        == values
    )


def test_text_blocks_are_bounded_and_preserve_all_rows():
    texts = ["x" * 30, None, "", "y" * 500, "z" * 30, "z" * 30, "z" * 30]
    batches = [
        pa.record_batch({"text": pa.array(chunk, pa.string())})
        for chunk in (texts[:1], [], texts[1:5], texts[5:])
    ]
    blocks = [block["text"].to_pylist() for block in tasks.text_blocks(batches, 100)]
    assert blocks == [texts[:3], texts[3:4], texts[4:6], texts[6:]]


def test_prefix_sums_carry_across_chunk_boundaries(spark):
    arrays = [list(range(length)) for length in (0, 1, 256, 257, 1000)]
    sums_df = create_dataframe(
        spark, [(array,) for array in arrays], "numbers array<int>"
    ).select(prefix_sums(col("numbers")))
    assert collect_sorted_rows(sums_df.toDF("sums")) == [
        (np.cumsum(array).tolist(),) for array in arrays
    ]


def test_redact_spans_merges_overlapping_spans(spark):
    spans = [("late", 9, 10), ("inner", 3, 4), ("first", 2, 5), ("longer", 4, 7)]
    rows = [("😀123456789!", spans), ("untouched", []), (None, [])]
    texts_df = create_dataframe(
        spark,
        rows,
        "text string, spans array<struct<kind: string, start: int, end: int>>",
    )
    assert collect_sorted_rows(
        texts_df.select(redact_spans(col("text"), col("spans")).alias("text"))
    ) == [
        (None,),
        ("untouched",),
        ("😀1[first]78[late]!",),
    ]


def test_word_counts_are_not_underestimated(spark):
    counts = count_words(
        create_dataframe(
            spark, [("The the\nthe once",), (None,), ("THE",)], "text string"
        ).repartition(3)
    )
    assert counts.estimates(
        split_words(pa.array(["the once never"])).hashes()
    ).tolist() == [4, 1, 0]
    assert counts.total == 5


@pytest.mark.parametrize("masks", [1, 1 << 21])
def test_bitmap_saturation_does_not_change_semi_join_result(spark, monkeypatch, masks):
    monkeypatch.setattr(prefilter, "_MASKS", masks)
    matched_df = prefilter.prefiltered_semi_join(
        spark.range(1000), spark.range(0, 2000, 3)
    )
    assert collect_sorted_rows(matched_df) == [(key,) for key in range(0, 1000, 3)]


@pytest.mark.parametrize("links_per_task", [20, 1000])
def test_connected_components_are_independent_of_task_size(spark, links_per_task):
    path_nodes = np.random.default_rng(1).permutation(100).tolist()
    star_edges = [(2**40, leaf) for leaf in range(-20, 0)]
    edges_df = create_dataframe(
        spark,
        [*zip(path_nodes, path_nodes[1:]), *star_edges, *star_edges, (500, 500)],
        "source bigint, target bigint",
    )
    assert dict(
        collect_sorted_rows(connected_components(edges_df, links_per_task))
    ) == {
        **dict.fromkeys(path_nodes, 0),
        **dict.fromkeys([2**40, *range(-20, 0)], -20),
    }
