"""Small input tables covering the edge cases that the jobs must handle.

All data, including the malformed request bodies, is synthetic.
"""

import json
import math
from datetime import datetime, timedelta

import numpy as np

from tablescout.schemas import BIGINT, record
from tablescout.sources.tables import DECLARED_SCHEMAS
from tests.support import (
    NOON,
    make_describe_rows,
    failing,
    item,
    make_payload,
    write_parquet,
)

# The hour from 02:00 on this date does not exist in the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)


def _make_vector(seed, scale=1.0, nudge=0.0):
    values = np.random.default_rng(seed).normal(
        size=64
    ) + nudge * np.random.default_rng(1000).normal(size=64)
    return (values / np.linalg.norm(values) * scale).astype(np.float32).tolist()


def _make_describe_rows():
    id_col = ("id", "bigint", "Açar")
    name_col = ("name", "string", None)
    partition_info = [
        ("# Partition Information", "", ""),
        ("# col_name", "data_type", "comment"),
        name_col,
    ]
    partition_transforms = [
        ("", "", ""),
        ("# Partitioning", "", ""),
        ("Part 0", "bucket(4, id)", ""),
    ]
    properties = (
        "Table Properties",
        "[export.format-version=7,format-version=2,format-version=1]",
        "",
    )
    owners = [("Owner", "first", ""), ("Owner", None, "")]
    padded_cols = [("\u00a0id\t", " int ", "\u2003"), ("\x1cflag\x1f", None, "\x1d")]
    padded_cols += [(" ", "int", "blank"), ("#lines", "int", "")]
    rows = [
        *make_describe_rows("account", [id_col, name_col], "Hesablar"),
        *failing(make_describe_rows("account", [id_col], week=1), "describe"),
        *make_describe_rows(
            "account", [("id", "int", "Açar"), ("opened", "date", "İlk gün")], week=2
        ),
        *make_describe_rows(
            "account",
            [id_col, name_col, ("id", "string", "again")],
            " Hesablar\n",
            week=3,
            trailer=partition_info,
        ),
        *make_describe_rows("gone", [id_col], "Silinmiş"),
        *make_describe_rows(
            "Loan",
            [id_col, ("acc", "bigint", "(ACCOUNT.ID) (account.id) (account.nothing)")],
            "",
            week=3,
        ),
        *make_describe_rows(
            "loan",
            [("old", "int", "((gone.id)) (ancient.id) (loan.old) (a.b.c)")],
            week=3,
        ),
        *make_describe_rows(
            "fee",
            [("loan_id", "bigint", "(LOAN.id)"), ("NAME", "varchar(9)", "Ad")],
            week=3,
        ),
        *make_describe_rows(
            "ring_a", [("b", "int", "(ring_b.a) (fee.loan_id)")], week=3
        ),
        *make_describe_rows("ring_b", [("a", "int", "(ring_a.b) (locked.id)")], week=3),
        *make_describe_rows(
            "note",
            [
                ("UserComment", "string", "Rəy"),
                ("Type", "int", ""),
                ("Comment", "date", ""),
            ],
            week=3,
        ),
        *make_describe_rows(
            "padded",
            [*padded_cols, (None, None, None), id_col],
            week=3,
            details=[("Comment", None, "Last cell")],
        ),
        *make_describe_rows(
            "event",
            [id_col],
            week=3,
            trailer=partition_transforms,
            details=[properties, *owners],
        ),
        *failing(
            failing(make_describe_rows("locked", [id_col], week=2), "describe", "z"),
            "describe_extended",
            "b",
        ),
        *failing(
            make_describe_rows("locked", [id_col], "Bağlı", week=3), "describe", None
        ),
        *failing(
            make_describe_rows("half", [id_col, ("name", "string", "Ad")], week=3),
            "describe_extended",
        ),
        *make_describe_rows(
            "account",
            [id_col, name_col, ("id2", "bigint", "(fee.loan_id)")],
            namespace="ə.x",
            week=3,
        ),
        *make_describe_rows(
            "wide",
            [(f"c{n}", "int", "Say" if n % 3 else "") for n in range(230)],
            "Enli",
            catalog="",
            week=1,
        ),
        *make_describe_rows("zone", [name_col], catalog="", week=1),
    ]
    return rows + rows[::5]


def _make_ingest_requests():
    valid_body = make_payload(
        item("Birinci İSTİQAMƏT", table_name="t"),
        item("", obj_type="view", table_name="t", catalog=None),
    )
    bodies = [
        valid_body,
        None,
        "",
        "null",
        '"text"',
        f"[{valid_body}]",
        valid_body[:-5],
        valid_body + " trailing",
        valid_body + valid_body,
        "{}",
        '{"items": null}',
        '{"items": {}}',
        '{"items": "[]"}',
        '{"Items": []}',
        ' {"items": [], "extra": {"a": 1, "a": 2}}\n',
        r'{"items": [5], "items": [{"obj_type": 1, "obj_type": "table", "description": "\u0259 \"x\" \ud83d\ude00"}]}',
        '{"items": [{"obj_type": "table", "description": "d", "description": null}]}',
        make_payload(item(), None, 5, [item()], json.dumps(item())),
        make_payload(
            item(), item(5), item(obj_type=True), {"Obj_Type": "x", "description": "d"}
        ),
        make_payload(item(catalog=1.5), item(source_ref={"a": 1}), item(data_type=[])),
        make_payload(
            item("5", table_name="true", data_type="{}", unknown=5),
            item("x" * 8000, table_name="t"),
        ),
        make_payload(item("söz " * 2001, table_name="t"), item("fine", table_name="u")),
    ]
    rows = [
        (n, NOON + timedelta(minutes=20 * (n % 7)), body)
        for n, body in enumerate(bodies, start=1)
    ]
    resend_delays = [
        timedelta(0),
        timedelta(0),
        timedelta(hours=24),
        timedelta(hours=48, microseconds=1),
        timedelta(hours=70),
    ]
    rows += [
        (100 - n, DST_GAP_TIMESTAMP + delay, valid_body)
        for n, delay in enumerate(resend_delays)
    ]
    return rows + rows[::3]


def _make_store_rows():
    zero_vector = [0.0] * 64
    entries = [
        (
            "table",
            "bank",
            "core",
            "account",
            None,
            None,
            "core.account: Hesablar",
            "describe_extended",
            _make_vector(1),
        ),
        (
            "column",
            "bank",
            "core",
            "account",
            "id",
            "bigint",
            "Açar",
            "describe",
            _make_vector(2),
        ),
        (
            "column",
            "bank",
            "core",
            "account",
            "id",
            "int",
            "Açar",
            "describe",
            _make_vector(2),
        ),
        ("column", "bank", "core", "account", "id", "int", "Açar", "by hand", None),
        (
            "column",
            "bank",
            "core",
            "account",
            "name",
            "string",
            "name sütunu, tipi: string",
            "describe",
            _make_vector(3),
        ),
        (
            "column",
            "bank",
            "core",
            "account",
            "opened",
            "date",
            "İlk\ngün",
            "describe",
            _make_vector(2, nudge=0.4),
        ),
        (
            "column",
            "bank",
            "core",
            "gone",
            "id",
            "",
            "Açar",
            "describe",
            _make_vector(2, nudge=0.9),
        ),
        (
            "column",
            "bank",
            "core",
            "gone",
            "kept",
            None,
            "",
            "by hand",
            _make_vector(4, scale=3),
        ),
        (
            "column",
            "bank",
            "core",
            "locked",
            "id",
            "DECIMAL(9,2)",
            "",
            "describe",
            _make_vector(5),
        ),
        (
            "column",
            "bank",
            "core",
            "padded",
            None,
            None,
            None,
            "describe",
            _make_vector(6),
        ),
        (
            "column",
            "risk",
            "core",
            "account",
            "id",
            "bigint",
            "açar",
            "describe",
            _make_vector(2, scale=2),
        ),
        (
            "column",
            None,
            "core",
            "account",
            "id",
            "(odd)",
            "%s {0}",
            "describe",
            zero_vector,
        ),
        ("TABLE", "bank", None, "fee", None, None, None, "describe", None),
        ("view", None, None, None, None, None, "hesab", None, _make_vector(7)),
        ("view", None, None, None, None, None, "hesab", None, _make_vector(7)),
    ]
    texts = [(3 * n, *entry[:-1]) for n, entry in enumerate(entries, start=1)]
    vectors = [
        (
            3 * n,
            "emb-v1" if np.linalg.norm(entry[-1]) > 1.5 else "emb-v2",
            64,
            entry[-1],
        )
        for n, entry in enumerate(entries, start=1)
        if entry[-1]
    ]
    return texts, vectors


def _make_staged_vectors():
    valid_vector = _make_vector(8)
    results = [
        (3, "emb-v2", 64, valid_vector, 1),
        (3, "", 64, _make_vector(9), 1),
        (3, "emb-v2", 64, [math.nan, *valid_vector[1:]], 2),
        (6, "emb-v2", 64, [0.0] * 64, 5),
        (6, "emb-v2", 64, valid_vector, 4),
        (12, "emb-v3", 64, valid_vector, 0),
        (36, "emb-v2", 64, valid_vector, 0),
        (None, None, None, None, 0),
        (1000, "emb-v2", 64, valid_vector, 0),
        (1000, None, 64, valid_vector, 0),
        (9, "emb-v2", None, valid_vector, 0),
        (9, "emb-v2", 64, None, 0),
        (9, "emb-v2", 0, [], 0),
        (9, "emb-v2", 63, valid_vector, 0),
        (9, "emb-v2", 64, [None] * 64, 0),
        (9, "emb-v2", 64, [*valid_vector[1:], None], 0),
        (9, "emb-v2", 64, [-math.inf, *valid_vector[1:]], 0),
    ]
    return [
        (n, *result[:-1], NOON + timedelta(hours=result[-1]))
        for n, result in enumerate(results, start=1)
    ]


def _make_ask_requests():
    top_k_values = ["0", "1", '"007"', "999999999"]
    top_k_values += [
        "1000000000",
        "-3",
        "2.5",
        "12.0",
        "1e1",
        "null",
        '""',
        '"5\\n"',
        "true",
        "[1]",
    ]
    bodies = [
        *(
            f'{{"question": "Hesab CƏDVƏLİ?", "top_k": {top_k}}}'
            for top_k in top_k_values
        ),
        '{"question": "hesab  cədvəli", "top_k": "x", "top_k": 3}',
        '{"question": 5, "question": " a stable\\nkey "}',
        '{"question": "", "nested": {"top_k": null}}',
        '{"question": "?!"}',
        '{"question": 5}',
        '{"Question": "açar"}',
        '{"question": "açar"',
        '[{"question": "açar"}]',
        None,
    ]
    embeddings = [
        _make_vector(2),
        _make_vector(1),
        _make_vector(20),
        _make_vector(2, nudge=0.5),
        [0.0] * 64,
        _make_vector(7),
        None,
    ]
    rows = [
        (n, NOON + timedelta(hours=n), body, embeddings[n % 7])
        for n, body in enumerate(bodies)
    ]
    rows.append((50, NOON, '{"question": "açar"}', None))
    return rows + rows[::4]


def _make_saved_questions():
    return [
        (1, "hesab açarı", None, _make_vector(2), "account"),
        (2, "hesab açarı", 2, _make_vector(2), "gone"),
        (
            3,
            "Which TABLE has the account?",
            1200,
            _make_vector(1, nudge=0.2),
            "unknown",
        ),
        (4, "", 0, [0.0] * 64, None),
        (5, " İlk gün id id", -1, _make_vector(30), "locked"),
        (6, "...", 3, [0.0] * 64, "account"),
    ]


def write(data_dir):
    """Write all input tables to ``data_dir``."""
    texts, vectors = _make_store_rows()
    tables = {
        "describe_rows": _make_describe_rows(),
        "ingest_requests": _make_ingest_requests(),
        "object_texts": texts,
        "text_vectors": vectors,
        "staged_vectors": _make_staged_vectors(),
        "ask_requests": _make_ask_requests(),
        "saved_questions": _make_saved_questions(),
    }
    for name, rows in tables.items():
        write_parquet(data_dir / f"{name}.parquet", rows, DECLARED_SCHEMAS[name])

    key_columns_by_table = {
        "bank_customer": ("customer_id", "branch_id"),
        "customer_loan": ("loan_id", "customer_id"),
        "payment": ("payment_id", "loan_id"),
        "loan_schedule": ("schedule_id", "loan_id"),
        "card_transaction": ("txn_id", "customer_id"),
    }
    for name, columns in key_columns_by_table.items():
        rows = [(1, 1), (1, 1), (2, None), (None, 9), (None, 9), (3, 2)]
        write_parquet(
            data_dir / f"{name}.parquet", rows, record(**dict.fromkeys(columns, BIGINT))
        )
