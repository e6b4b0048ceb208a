"""Tests for the corpus pipeline, using a synthetic corpus with one test case per stage."""

import pytest

import corpus_pipeline
from tablescout.llm.documents import materialize
from tablescout.session import create_local_dataframe
from tests.llm.corpora import collect_by_doc_id, documents, generate_text
from tests.support import collect_sorted_rows

FOOTER = generate_text(12, 100)
ITEM = generate_text(20, 101)
ROWS = [
    (0, f"{generate_text(200, 0)}\n{FOOTER}"),
    (1, None),
    (2, ""),
    (3, "buy now " * 40),
    (4, f"{generate_text(200, 0)}\n{FOOTER}"),
    (5, f"{generate_text(50_000, 5)}\n{FOOTER}!"),
    (6, f"{generate_text(200, 0)} and so on"),
    (7, f"{generate_text(80, 7)} {ITEM}"),
    *[(8, generate_text(80, 8))] * 2,
    (None, generate_text(80, 9)),
]


@pytest.fixture
def folder(spark, tmp_path):
    create_local_dataframe(
        spark, [(0, ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_expected_documents(spark, folder):
    docs = documents(spark, ROWS, [None] * len(ROWS))
    input_dtypes, ids_by_stage = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, folder), name)
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")]
        )
        if name == "line_dedup":
            assert collect_by_doc_id(docs)[5].text == generate_text(
                50_000, 5
            ) and collect_by_doc_id(docs)[5].n_chars == len(generate_text(50_000, 5))
    assert ids_by_stage[:4] == [
        [0, 4, 5, 6, 7, 8, 8, None],
        [0, 5, 6, 7, 8, 8, None],
        [0, 5, 7, 8, None],
        [0, 5, 8, None],
    ]
    assert set(ids_by_stage[4]) == set(ids_by_stage[3]) and len(ids_by_stage[3]) < len(
        ids_by_stage[4]
    ) <= 2 * len(ids_by_stage[3])


def test_empty_corpus_produces_empty_mix(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()


def test_drops_near_duplicate_with_one_word_edit_per_line(spark, folder):
    lines = [generate_text(25, 200 + n).split() for n in range(4)]
    edited_lines = [
        ["altogether", *lines[0]],
        lines[1][:-1],
        *([*line[:12], "otherwise", *line[13:]] for line in lines[2:]),
    ]
    texts = ["\n".join(map(" ".join, text)) for text in (lines, edited_lines)]
    documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    assert set(
        collect_sorted_rows(corpus_pipeline.run(spark, folder), "doc_id", "text")
    ) == {(0, texts[0])}
