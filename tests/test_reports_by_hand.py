"""Test the crawl, store and log reports against hand-computed results on small synthetic tables."""

import json
from datetime import timedelta

from tablescout.jobs.provision import GOLD_TABLES
from tablescout.plans import ask, catalog_reports, gold, harvest, store
from tablescout.schemas import BIGINT, record
from tests.support import (
    MONDAY,
    NOON,
    make_describe_rows,
    failing,
    collect_sorted_rows,
    make_text_row,
    write_parquet,
)

WEEKS = [MONDAY + timedelta(weeks=n) for n in range(3)]
ID = [("id", "int", "Key")]


def test_key_checks_ignore_null_foreign_keys(spark, tmp_path):
    keys_by_table = {
        "bank_customer": [(1,), (1,), (None,)],
        "customer_loan": [(10, 1), (11, None), (12, 2), (None, 2)],
        "payment": [(20, 10), (21, 13)],
    }
    for name, _, columns in GOLD_TABLES.values():
        schema = record(
            **{column: BIGINT for column, *_ in columns if column.endswith("_id")}
        )
        write_parquet(tmp_path / f"{name}.parquet", keys_by_table.get(name, []), schema)
    assert collect_sorted_rows(gold.gold_key_checks(spark, str(tmp_path))) == [
        ("bank_customer", "null_key", "customer_id", None, 1),
        ("bank_customer", "repeated_key", "customer_id", 1, 2),
        ("customer_loan", "null_key", "loan_id", None, 1),
        ("customer_loan", "orphan", "customer_id", 2, 2),
        ("payment", "orphan", "loan_id", 13, 1),
    ]


def test_run_summary_deduplicates_rows_and_excludes_contents_of_failed_tables(
    result_of,
):
    valid_rows = make_describe_rows(
        "a", [*ID, ("x", "int", " "), ("y", "int", None), ("#z", "int", "Z")], "About"
    )
    rows = (
        2 * valid_rows
        + make_describe_rows("b", ID)
        + failing(make_describe_rows("c", ID, "About"), "describe_extended", None)
    )
    rows += failing(make_describe_rows("a", ID, week=1), "describe")
    assert result_of(harvest.harvest_run_summary, describe_rows=rows) == [
        ("bank", WEEKS[0], 3, 1, 1, 4, 2, 5),
        ("bank", WEEKS[1], 1, 1, 0, 0, 0, 0),
    ]


def test_table_details_use_last_duplicate_field_and_first_exact_property_match(
    result_of,
):
    properties = (
        "Table Properties",
        "[old.format-version=1,format-version=2,format-version=3]",
        "",
    )
    rows = make_describe_rows(
        "a",
        [("Type", "int", "")],
        details=[("Owner", "first", ""), ("Owner", "last", ""), properties],
    )
    rows += make_describe_rows(
        "b", ID, trailer=[("# Partitioning", "", "")], details=[("Type", "MANAGED", "")]
    )
    assert result_of(catalog_reports.table_details, describe_rows=rows) == [
        ("bank", "core", "a", None, None, "last", None, "2", False),
        ("bank", "core", "b", "MANAGED", None, None, None, None, True),
    ]


def test_crawl_status_keeps_last_error_of_recovered_table(result_of):
    rows = (
        make_describe_rows("dropped", ID)
        + failing(make_describe_rows("back", ID), "describe", "busy")
        + make_describe_rows("back", ID, week=2)
    )
    rows += failing(
        failing(make_describe_rows("sick", ID, week=1), "describe", "b"),
        "describe_extended",
        "a",
    )
    rows += failing(make_describe_rows("sick", ID, week=2), "describe", None)
    assert [
        row[2:]
        for row in result_of(catalog_reports.table_crawl_status, describe_rows=rows)
    ] == [
        ("back", WEEKS[0], WEEKS[2], WEEKS[2], 0, "busy", "ok"),
        ("dropped", WEEKS[0], WEEKS[0], WEEKS[0], 0, None, "dropped"),
        ("sick", WEEKS[1], WEEKS[2], None, 2, "a", "failing"),
    ]


def test_coverage_treats_blank_comments_as_missing_and_rolls_up(result_of):
    rows = make_describe_rows(
        "a", [*ID, ("x", "int", "\xa0"), ("y", "int", None)]
    ) + make_describe_rows("no_columns", [])
    rows += make_describe_rows("b", [("x", "int", "")], namespace="raw")
    assert result_of(catalog_reports.documentation_coverage, describe_rows=rows) == [
        ("all", None, None, 2, 1, 4, 1, 1 / 4),
        ("catalog", "bank", None, 2, 1, 4, 1, 1 / 4),
        ("namespace", "bank", "core", 1, 0, 3, 1, 1 / 3),
        ("namespace", "bank", "raw", 1, 1, 1, 0, 0),
    ]


def test_most_common_type_ties_are_broken_lexicographically(result_of):
    rows = make_describe_rows("a", [*ID, ("x", "int", "")])
    rows += make_describe_rows(
        "b", [("ID", " int ", ""), ("x", None, "")], namespace="raw"
    )
    rows += make_describe_rows("c", [("Id", "date", "")]) + make_describe_rows(
        "d", [("id", "date", "")]
    )
    assert result_of(catalog_reports.column_type_conflicts, describe_rows=rows) == [
        ("id", "date", 2, 1, "date", 0.5),
        ("id", "int", 2, 2, "date", 0.5),
    ]


def test_comment_suggestions_prefer_same_namespace_and_break_ties_lexicographically(
    result_of,
):
    comments = [
        ("core", None),
        ("core", "b"),
        ("core", "a"),
        ("raw", "z"),
        ("raw", "z"),
        ("new", " "),
    ]
    tables = (
        make_describe_rows(f"t{n}", [("id", "int", comment)], namespace=namespace)
        for n, (namespace, comment) in enumerate(comments)
    )
    rows = sum(tables, make_describe_rows("t6", [("id", "date", "")]))
    assert [
        (row[2], *row[5:])
        for row in result_of(
            catalog_reports.suggest_missing_comments, describe_rows=rows
        )
    ] == [
        ("t0", "namespace", "a", 1),
        ("t6", None, None, 0),
        ("t5", "all", "z", 2),
    ]


def test_schema_drift_skips_failed_crawls_and_ignores_column_order_and_whitespace(
    result_of,
):
    before = [*ID, ("gone", "int", None), ("note", "int", "old"), ("same", "int", None)]
    after = [("same", " int", " "), ("note", "int", "new"), ("id", "date", "Day")]
    after += [("new", "int", ""), ("same", "date", "")]
    rows = (
        make_describe_rows("t", before)
        + failing(make_describe_rows("t", before, week=1), "describe")
        + make_describe_rows("t", after, week=2)
    )
    assert [
        row[3:] for row in result_of(catalog_reports.schema_drift, describe_rows=rows)
    ] == [
        (WEEKS[2], "gone", WEEKS[0], "removed", "int", None, "", None),
        (WEEKS[2], "id", WEEKS[0], "type_changed", "int", "date", "Key", "Day"),
        (WEEKS[2], "new", WEEKS[0], "added", None, "int", None, ""),
        (WEEKS[2], "note", WEEKS[0], "comment_changed", "int", "int", "old", "new"),
    ]


def test_key_hints_are_deduplicated_and_get_first_matching_status(result_of):
    rows = make_describe_rows(
        "a", [("x", "int", "(B.ID) (b.id) (b.other) (c.id) (d.id) (a.x)")]
    )
    rows += make_describe_rows("B", ID) + failing(
        make_describe_rows("c", ID), "describe"
    )
    assert [
        row[5:]
        for row in result_of(catalog_reports.key_hint_links, describe_rows=2 * rows)
    ] == [
        ("a", "x", "resolved"),
        ("b", "id", "resolved"),
        ("b", "other", "no_column"),
        ("c", "id", "unreadable"),
        ("d", "id", "no_table"),
    ]


def make_staged_vector_rows(*id_model_pairs):
    return [
        (n, text_id, model, None, None, NOON)
        for n, (text_id, model) in enumerate(id_model_pairs)
    ]


def test_orphan_vectors_ignores_null_ids_and_reports_every_orphan_row(result_of):
    staged_rows = make_staged_vector_rows((1, "m"), (None, "m"), (2, "m"), (2, None))
    orphans = result_of(
        store.orphan_vectors,
        object_texts=[make_text_row(1)],
        staged_vectors=staged_rows,
    )
    assert orphans == [(2, 2, "m", NOON), (3, 2, None, NOON)]


def test_single_null_id_violates_vector_key_constraint(result_of):
    vectors = [(text_id, "m", 1, [1.0]) for text_id in (1, 2)]
    staged_rows = make_staged_vector_rows(
        (1, "M"), (3, "m"), (4, None), (4, None), (None, "m")
    )
    actual = result_of(
        store.duplicate_vector_keys, text_vectors=vectors, staged_vectors=staged_rows
    )
    assert actual == [(1, 1, 1, 2), (4, 0, 2, 0), (None, 0, 1, 1)]


def test_reports_duplicate_and_incomplete_object_keys(result_of):
    texts = [
        make_text_row(1),
        make_text_row(2),
        make_text_row(3, None),
        make_text_row(4, column="C"),
        make_text_row(5, table=None),
    ]
    texts += [make_text_row(n, obj_type="table", column=None) for n in (6, 9)]
    assert [row[2:] for row in result_of(store.duplicate_keys, object_texts=texts)] == [
        ("t", "c", 3),
        (None, "c", 1),
    ]
    assert result_of(store.reingested_objects, object_texts=texts) == [
        ("column", "bank", "core", "t", "c", 3, 1, 3, 2),
        ("table", "bank", "core", "t", None, 2, 6, 9, 1),
    ]


def test_repeated_questions_deduplicates_requests_and_skips_questions_without_tokens(
    result_of,
):
    questions = ["İd  nədir?", "id, nədir", "once", "?", "?"]
    rows = [
        (n, NOON + timedelta(hours=n), json.dumps({"question": text}), None)
        for n, text in enumerate(questions)
    ]
    assert result_of(ask.repeated_questions, ask_requests=2 * rows) == [
        ("id nədir", 2, 2, NOON, NOON + timedelta(hours=1), "id, nədir")
    ]
