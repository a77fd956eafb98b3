import random

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from rollbook.llm.corpus import DOCUMENT_COLUMNS, SCHEMAS
from rollbook.sources.scratch import materialize
from tests.llm.support import EDGE_CASE_ROWS, create_documents, generate_words
from tests.support import create_dataframe, collect_sorted_rows


def write_input_folder(spark, folder, document_rows, benchmark_rows=()) -> str:
    for name, rows in [("documents", document_rows), ("benchmark", benchmark_rows)]:
        create_dataframe(spark, rows, SCHEMAS[name]).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def test_each_stage_filters_expected_documents(spark, tmp_path, encoder):
    rng = random.Random(1)
    first, second, third, fourth, benchmark_text = (
        " ".join(generate_words(rng, 60, 10**9)) for _ in range(5)
    )
    texts = {
        1: f"{first}\n{second}",
        2: "12345 !!!",
        3: f"{second}\n{first}",
        4: f"{third}\n{first} too",
        5: f"{first} {second}",
        6: f"{fourth} {benchmark_text}",
    }
    rows = [(id, text, "en", "web", len(text)) for id, text in texts.items()]
    folder = write_input_folder(spark, tmp_path, rows, [(0, benchmark_text)])
    docs_df, ids_per_stage = create_documents(spark, rows, SCHEMAS["documents"]), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.columns == DOCUMENT_COLUMNS
        ids_per_stage.append([id for (id,) in collect_sorted_rows(docs_df, "doc_id")])
    assert ids_per_stage == [[1, 3, 4, 5, 6], [1, 4, 5, 6], [1, 4, 6], [1, 4]]
    assert collect_sorted_rows(docs_df) == [
        rows[0],
        (4, third, "en", "web", len(third)),
    ]

    packed = {
        row.doc_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in corpus_pipeline.run(spark, folder).collect()
    }
    assert packed == {
        id: [*encoder.encode(pa.array([text]))[0], 2]
        for id, text in [(1, texts[1]), (4, third)]
    }


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("language_id", 6),
        ("line_dedup", 9),
        ("near_duplicates", 8),
        ("decontamination", 9),
        ("packing", 9),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, n_rows):
    docs_df = create_documents(
        spark,
        [(*row, None if row[0] else "en", None, None) for row in EDGE_CASE_ROWS],
        SCHEMAS["documents"],
    )
    folder = write_input_folder(spark, tmp_path, [], [(None, None)])
    assert (
        len(
            collect_sorted_rows(
                dict(corpus_pipeline.STAGES)[name](spark, docs_df, folder)
            )
        )
        == n_rows
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, write_input_folder(spark, tmp_path, []))
        )
        == []
    )
