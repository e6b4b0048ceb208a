"""Test search queries and retrieval metrics on synthetic 2-D embeddings with hand-computed distances."""

from datetime import timedelta

from tablescout.operators.context import DEFAULT_INSTRUCTIONS
from tablescout.plans import ask, index, search
from tablescout.plans.inputs import DIMS
from tests.support import NOON, make_describe_rows, failing, make_text_row


def point(x, y=0):
    return [float(x), float(y)] + [0.0] * (DIMS - 2)


def make_store_tables(*entries):
    """Build the store tables from (text row, position) pairs.

    A position is an x coordinate, a full embedding, or None for a text with no vector.
    """
    vectors = [
        (
            text[0],
            "m",
            DIMS,
            position if isinstance(position, list) else point(position),
        )
        for text, position in entries
        if position is not None
    ]
    return {"object_texts": [text for text, _ in entries], "text_vectors": vectors}


def saved(question="q", top_k=None, at=(0,), wanted=None, question_id=1):
    return (question_id, question, top_k, point(*at), wanted)


def test_prompts_list_tables_first_and_render_nulls_as_none(result_of):
    tables = make_store_tables(
        (make_text_row(1, None), 1),
        (make_text_row(2, "About", "table"), -1),
        (make_text_row(3, obj_type="table"), 1),
    )
    context = "- TABLE: bank.core.t (int) — About\n- COLUMN: bank.core.t.c (int) — None"
    assert result_of(
        ask.export_prompts,
        saved_questions=[saved(" q", 2), saved("", 0, question_id=2)],
        **tables,
    ) == [
        (
            1,
            2,
            context,
            DEFAULT_INSTRUCTIONS,
            f"Sual:  q\n{DEFAULT_INSTRUCTIONS}\nMetadata:\n{context}\nCavab:",
        ),
        (
            2,
            0,
            "",
            DEFAULT_INSTRUCTIONS,
            f"Sual: \n{DEFAULT_INSTRUCTIONS}\nMetadata:\n\nCavab:",
        ),
    ]


def test_distinct_search_deduplicates_objects_except_those_with_null_names(result_of):
    duplicates = (
        (make_text_row(1), 3),
        (make_text_row(2), 2),
        (make_text_row(3), -2),
        (make_text_row(4), None),
    )
    tables = make_store_tables(
        *duplicates,
        (make_text_row(5, table=None), 2),
        (make_text_row(6, table=None), 1),
    )
    actual = result_of(
        search.distinct_object_search, saved_questions=[saved()], **tables
    )
    assert actual == [(1, 1, 6, 1, 1), (1, 2, 2, 2, 3), (1, 3, 5, 2, 1)]


def test_table_intent_restricts_search_to_tables(result_of):
    tables = make_store_tables(
        (make_text_row(1, obj_type="TABLE"), 1),
        (make_text_row(2), 1),
        (make_text_row(3, obj_type="table"), 5),
    )
    questions = [saved("Hansı CƏDVƏL?"), saved("sütun", 1, question_id=2)]
    actual = result_of(search.intent_scoped_search, saved_questions=questions, **tables)
    assert actual == [(1, 1, True, 3, "table", 5), (2, 1, False, 1, "TABLE", 1)]


def test_rank_tables_breaks_score_ties_by_best_rank(result_of):
    tables = make_store_tables(
        *(
            (make_text_row(n, table=name), n)
            for n, name in enumerate([None, "z", "a", "a", "z"], start=1)
        )
    )
    assert result_of(
        search.rank_tables, saved_questions=[saved(top_k=0)], **tables
    ) == [
        (1, 1, "bank", "core", "z", 49 + 46, 2, 2),
        (1, 2, "bank", "core", "a", 48 + 47, 2, 3),
    ]


def test_search_matches_names_and_ranks_empty_text_above_unrelated_text(result_of):
    texts = [
        make_text_row(1, "other", table=None, column=None),
        make_text_row(2, None, table=None, column=None),
    ]
    texts += [
        make_text_row(3, None, table="LOAN", column=None),
        make_text_row(4, "", table=None, column="loan"),
    ]
    actual = result_of(
        search.search_with_names, saved_questions=[saved("Loan?")], object_texts=texts
    )
    assert actual == [(1, 1, 3, 0), (1, 2, 4, 0), (1, 3, 2, 1), (1, 4, 1, 1.414214)]


def test_hybrid_search_sums_reciprocal_ranks_and_breaks_ties_by_id(result_of):
    texts = [
        make_text_row(1, "rare"),
        make_text_row(2, None),
        make_text_row(3, "common"),
        make_text_row(4, None, column="common_common"),
    ]
    tables = make_store_tables(*zip(texts, [None, 1, 3, 2]))
    fused_score = round(1 / 62 + 1 / 63, 9)
    assert result_of(
        search.hybrid_search,
        saved_questions=[saved("Rare, common common", 0)],
        **tables,
    ) == [
        (1, 1, 3, 3, 2, fused_score),
        (1, 2, 4, 2, 3, fused_score),
        (1, 3, 1, None, 1, round(1 / 61, 9)),
        (1, 4, 2, 1, None, round(1 / 61, 9)),
    ]


def test_retrieval_quality_counts_labels_for_unknown_tables_as_misses(result_of):
    tables = make_store_tables(
        (make_text_row(1, table="a"), 1), (make_text_row(2, table="b"), 1)
    )
    questions = [
        saved(wanted=label, question_id=n)
        for n, label in enumerate(["a", "b", "B", "absent", None])
    ]
    actual = result_of(search.retrieval_quality, saved_questions=questions, **tables)
    assert actual == [
        (1, 4, 1, 0.25, 0.25),
        *((k, 4, 2, 0.5, 0.375) for k in (3, 5, 12, 50)),
    ]


def test_zero_vector_appears_only_in_euclidean_results(result_of):
    tables = make_store_tables(
        (make_text_row(1), 0), (make_text_row(2), point(1, 1)), (make_text_row(3), 9)
    )
    questions = [saved(at=(1,)), saved(question_id=2)]
    assert result_of(search.metric_agreement, saved_questions=questions, **tables) == [
        (1, 2, 1, 1, 3)
    ]


def test_most_cited_tables_deduplicates_requests_and_includes_uncited_tables(result_of):
    table_a_entries = ((make_text_row(n, table="a"), 1) for n in range(2, 13))
    tables = make_store_tables(
        (make_text_row(1, table=None), 0),
        *table_a_entries,
        (make_text_row(13, table="b"), 1),
    )
    later = NOON + timedelta(hours=1)
    requests = [(1, NOON, None, point(1))] * 2 + [
        (2, later, None, point(0)),
        (3, later, None, None),
    ]
    assert [
        row[2:]
        for row in result_of(search.most_cited_tables, ask_requests=requests, **tables)
    ] == [
        ("a", 22, 2, 1, later),
        ("b", 1, 1, 0, NOON),
    ]
    assert result_of(search.most_cited_tables, ask_requests=requests[2:])[1] == (
        "bank",
        "core",
        "b",
        0,
        0,
        0,
        None,
    )


def test_unanswered_questions_ignores_zero_vectors(result_of):
    tables = make_store_tables(
        (make_text_row(1), 0),
        (make_text_row(2), point(0.5, 2)),
        (make_text_row(3), point(0.5, -2)),
    )
    embeddings = [point(0.5), point(0.5), point(0), point(0.5, 1.25)]
    requests = [
        (n, NOON, '{"question": "q"}' if n else "{", embedding)
        for n, embedding in enumerate(embeddings)
    ]
    actual = result_of(search.unanswered_questions, ask_requests=requests, **tables)
    assert actual == [(0, NOON, None, 2, 2), (1, NOON, "q", 2, 2)]


def test_stale_references_uses_only_latest_readable_crawl(result_of):
    rows = make_describe_rows("dropped", [("c", "int", "")]) + failing(
        make_describe_rows("locked", [], week=1), "describe"
    )
    rows += make_describe_rows(
        "t", [(" c ", "int ", ""), ("c", "date", ""), ("retyped", None, "")], week=1
    )
    texts = [
        make_text_row(1),
        make_text_row(2, column="C"),
        make_text_row(3, column="retyped"),
        make_text_row(4, table="locked"),
    ]
    texts += [
        make_text_row(5, table="dropped"),
        make_text_row(6, obj_type="view", table="dropped"),
        make_text_row(7, table=None),
    ]
    tables = make_store_tables(*((text, 1) for text in texts))
    actual = result_of(
        search.stale_references,
        saved_questions=[saved(top_k=1)],
        describe_rows=rows,
        **tables,
    )
    assert actual == [
        (1, 2, 2, "column_gone"),
        (1, 3, 3, "type_changed"),
        (1, 5, 5, "table_gone"),
    ]


def test_ivf_recall_increases_with_probes_despite_empty_list_from_tied_centroids(
    result_of,
):
    tables = make_store_tables(
        *(
            (make_text_row(n), position)
            for n, position in enumerate([1, 2, point(0, 1), -1, 0], start=1)
        )
    )
    actual = result_of(
        index.ivf_recall_by_probes,
        saved_questions=[saved(at=(1,)), saved(question_id=2)],
        **tables,
    )
    assert actual == [
        (1, 2, 4, 2, 0.5),
        (3, 3, 4, 3, 0.75),
        *((probes, 4, 4, 4, 1) for probes in (10, 30, 100)),
    ]
