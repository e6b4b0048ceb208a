"""Small synthetic corpora for tests."""

from random import Random

from tablescout.session import create_local_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Names that the operators use for intermediate or output columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "note",
    "text_hash",
    "record",
    "plan",
    "size",
    "line",
    "clean",
    "n_rows",
    "rank",
    "kept",
    "spans",
    "a.b",
)

_SYLLABLES = "ba ko ri tu men sal dor vi né ßu".split()


def words(n, seed):
    """Generate ``n`` random words, mixing synthetic ones with English stop words."""
    rng = Random(seed)
    return [
        (
            rng.choice(["the", "of", "and"])
            if rng.random() < 0.2
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(n)
    ]


def generate_text(n, seed):
    return " ".join(words(n, seed))


def documents(spark, texts, sources=None):
    """Build a DataFrame from texts (ids start at 0) or (id, text) pairs, with extra columns whose names conflict."""
    pairs = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    sources = sources or ["web"] * len(pairs)
    rows = [
        (*pair, None, source, None, *["extra"] * len(CONFLICTING_COLUMN_NAMES))
        for pair, source in zip(pairs, sources)
    ]
    return create_local_dataframe(
        spark,
        rows,
        ", ".join(
            [
                DOCUMENTS_SCHEMA,
                *(f"`{name}` string" for name in CONFLICTING_COLUMN_NAMES),
            ]
        ),
    )


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "Arrow", "Pandas"))
