import pickle
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rollbook.llm import jobs, tokenizing
from rollbook.llm.corpus import read_table
from rollbook.llm.packing import assemble_sequences, pack_balanced, pack_documents
from rollbook.llm.tokenizing import TextEncoder, WordEncoder
from rollbook.llm.vocabularies import resolve_vocabulary_path
from tests.llm.support import EDGE_CASE_ROWS, create_documents, generate_words
from tests.support import collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    "~",
    " ~ ",
    "'s",
    "<|endoftext|>",
    "ΣΑΣ",
    "İ",
    "e\N{COMBINING ACUTE ACCENT}",
    " ",
    "\n",
    "\x1c",
    "\x85",
    "42",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(resolve_vocabulary_path("word_bpe_49k.json")))


def get_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None)
@given(
    texts=st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        ),
        max_size=4,
    )
)
def test_word_encoder_matches_tokenizer(encoder, tokenizer, texts):
    ids, lengths = encoder.encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, np.cumsum(lengths))[:-1]] == [
        get_token_ids(tokenizer, t) for t in texts
    ]


def test_cache_eviction_does_not_change_token_ids(encoder, tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_IDS", 3)
    unpickled_encoder = pickle.loads(pickle.dumps(encoder))
    for text in ["one two three", "three four", "one"]:
        assert unpickled_encoder.encode(pa.array([text]))[0].tolist() == get_token_ids(
            tokenizer, text
        )


def test_whitespace_preserving_tokenizer_requires_text_encoder():
    path = resolve_vocabulary_path("byte_bpe_50k.json")
    with pytest.raises(ValueError, match="word by word"):
        WordEncoder(path)
    assert (
        Tokenizer.from_file(str(path)).decode(
            TextEncoder(path).encode(pa.array(["a  b\n"]))[0]
        )
        == "a  b\n"
    )


@given(st.lists(st.integers(1, 40), max_size=30), st.integers(1, 16))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(lengths, capacity):
    n_sequences = -(-sum(lengths) // capacity)
    used = [0] * n_sequences
    cost = [0] * n_sequences
    packed_positions = defaultdict(list)
    for document, start, length, sequence, offset in pack_balanced(
        lengths, capacity, attention=0.5
    ):
        candidates = [i for i in range(n_sequences) if used[i] + length <= capacity]
        fills_largest_gap = length == capacity - min(used)
        assert sequence in candidates and offset == used[sequence]
        assert fills_largest_gap or cost[sequence] == min(cost[i] for i in candidates)
        used[sequence] += length
        cost[sequence] += length + 0.5 * length**2
        packed_positions[document] += range(start, start + length)
    assert [sorted(packed_positions[document]) for document in range(len(lengths))] == [
        list(range(n)) for n in lengths
    ]


def test_quadratic_attention_cost_separates_short_and_long_documents():
    def assign_sequences(attention: float) -> list[int]:
        return [
            piece.sequence
            for piece in sorted(pack_balanced([5, 3, 3, 2], 10, attention))
        ]

    assert (assign_sequences(0), assign_sequences(1)) == ([0, 1, 1, 0], [0, 1, 1, 1])


def test_packing_is_lossless_and_independent_of_partitioning(spark, encoder, tokenizer):
    rng = random.Random(1)
    rows = [
        (id, " ".join(generate_words(rng, rng.choice([3, 30, 3000]))))
        for id in range(30)
    ] + EDGE_CASE_ROWS
    docs_df = create_documents(spark, rows)
    pieces_df = pack_documents(
        docs_df, encoder, end_id=2, capacity=100, pool_bytes=20_000
    )
    assert collect_sorted_rows(pieces_df) == collect_sorted_rows(
        pack_documents(docs_df.repartition(1), encoder, 2, 100, pool_bytes=20_000)
    )

    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(pieces_df, 7, 100).collect()
    }
    recovered = [
        (
            str(piece.doc_id),
            piece.doc_tokens,
            piece.start + i,
            sequences[piece.sequence_id][piece.offset + i],
        )
        for piece in pieces_df.collect()
        for i in range(piece.length)
    ]
    expected = [(str(id), [*get_token_ids(tokenizer, text), 2]) for id, text in rows]
    assert sorted(recovered) == sorted(
        (id, len(ids), *indexed_token)
        for id, ids in expected
        for indexed_token in enumerate(ids)
    )
    assert len(recovered) > 0.99 * 100 * len(sequences)


@pytest.mark.parametrize(("text", "padding"), [("a b c", 0), ("a b c d", 11)])
def test_pads_sequence_unless_length_is_power_of_two(
    spark, encoder, tokenizer, text, padding
):
    pieces_df = pack_documents(
        create_documents(spark, [(1, text)]), encoder, end_id=2, capacity=16
    )
    ids = assemble_sequences(pieces_df, pad_id=258, capacity=16).first().ids
    assert np.frombuffer(ids, "<u4").tolist() == [
        *get_token_ids(tokenizer, text),
        2,
        *[258] * padding,
    ]


def test_distributes_rows_with_same_id_across_pools(spark, encoder):
    pieces_df = pack_documents(
        create_documents(spark, [(None, "same")] * 300),
        encoder,
        end_id=2,
        pool_bytes=600,
    )
    sizes = [
        count
        for _, count in collect_sorted_rows(pieces_df.groupBy("sequence_id").count())
    ]
    assert sum(sizes) == 300 and max(sizes) < 60
    assert pack_documents(create_documents(spark, []), encoder, end_id=2).isEmpty()


def test_checksums_match_document_token_ids(spark, small_sample, tokenizer):
    ids_by_doc = {
        row.doc_id: [*get_token_ids(tokenizer, row.text), 2]
        for row in read_table(spark, small_sample, "documents").collect()
    }
    pieces = jobs.packed_pieces(spark, small_sample).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4")
        )
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert len({piece.sequence_id for piece in pieces}) == -(-total_tokens // 4096)
