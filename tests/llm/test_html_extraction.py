"""Tests for main-text extraction from HTML, using synthetic pages and user comments."""

import tracemalloc
from random import Random
from string import ascii_lowercase

import numpy as np
import pytest

from tablescout.llm.html_blocks import leaf_blocks
from tablescout.llm.html_extraction import (
    describe,
    extract_main_text,
    predict_main_texts,
    train_labeller,
)
from tablescout.llm.html_labels import SyntheticPage, labels_from_markup
from tablescout.llm.lstm import BiLstm, PackedSequences
from tablescout.session import create_local_dataframe
from tablescout.sources.tables import read_table
from tests.llm.corpora import generate_text, words
from tests.support import read_pandas, collect_sorted_rows

ARTICLE_BLOCKS = [
    generate_text(4, 0),
    *(f"{generate_text(length, length)}." for length in (60, 35, 5, 80)),
]
TITLE = f"<h1>{ARTICLE_BLOCKS[0]}</h1>"
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in ARTICLE_BLOCKS[1:])
MENU_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{word}">{word}</a>' for word in words(5, 1))
    + "</ul>"
)
BOILERPLATE_TEXT = f"{generate_text(25, 2)}."
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{MENU_HTML}</nav></header><main><article>{TITLE}<aside>{BOILERPLATE_TEXT}</aside>{BODY}
        </article><section id=comments><h2>Comments</h2><article class=comment><p>{BOILERPLATE_TEXT}</article></section></main>
        <form><label>Your mail<input></label><button>Go</button></form><footer><p>{BOILERPLATE_TEXT}</footer>""",
    "named": f"""<div class="cookieNotice">{BOILERPLATE_TEXT}</div><div id=nav>{MENU_HTML}</div><div class="wrap has-sidebar">
        <div class="post-content">{TITLE}{BODY}<div class="ad-slot">{BOILERPLATE_TEXT}</div></div>
        <div class=sidebar><p>{BOILERPLATE_TEXT}</div>
        <div class=comments><div><p>{BOILERPLATE_TEXT}</div><div><p>{BOILERPLATE_TEXT}</div></div></div><div id=footer>{BOILERPLATE_TEXT}</div>""",
    "bare": f"""<div class=x1>{MENU_HTML}</div><div class=q7>{TITLE}{BODY}</div>
        <div><h3>More</h3>{MENU_HTML}</div><div>{BOILERPLATE_TEXT}</div>""",
    "custom elements": f"""<site-nav>{MENU_HTML}</site-nav><blog-post>{TITLE}<amp-ad><p>{BOILERPLATE_TEXT}</amp-ad>{BODY}</blog-post>
        <user-comments><p>{BOILERPLATE_TEXT}<p>{BOILERPLATE_TEXT}</user-comments><app-footer><p>{BOILERPLATE_TEXT}</app-footer>""",
    "table": f"<table><tr><td>{MENU_HTML}<td><div>{TITLE}{BODY}</div></table><div>{BOILERPLATE_TEXT}</div>",
}


@pytest.fixture(scope="module")
def labeller(spark, data_dir):
    return train_labeller(read_table(spark, data_dir, "pages"))


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<P>a <B>b</B>c\n\t d&nbsp;&amp;lt; &#x1F600;<p> e", ["a bc d &lt; 😀", "e"]),
        (
            '<title>t</title><script>x="</p><p>y"</script><style>p{}</style><!-- <p>z -->a',
            ["a"],
        ),
        ('<p title="1>0">a < b</div><br>c<br> <br>d', ["a < b", "c", "d"]),
        (
            "<p>a<br>b<span hidden>x<span>y</span>z</span> c<svg><text>x</text></svg>d</p>",
            ["a b cd"],
        ),
        (
            '<div style="display: none"><p>x</div><div class="not hidden">a</div><p',
            ["a"],
        ),
        ("a<script>never closed<p>b", ["a"]),
        (
            "<x-card><p>a <user-name>b</user-name>,<o:p></o:p><x-tip hidden>x</x-tip> c</x-card>d",
            ["a b, c", "d"],
        ),
        ("<p>a <picture><source><img></picture> <ruby>b<rt>c</rt></ruby>", ["a bc"]),
        pytest.param(
            f"&#{'9' * 5000};&#{'0' * 5000}65;&#{'0' * 5000}",
            ["\ufffdA\ufffd"],
            id="long references",
        ),
    ],
)
def test_leaf_blocks_extracts_visible_text(html, expected):
    assert [block.text for block in leaf_blocks(html)] == expected


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    sequences = PackedSequences(
        np.array([2, 0, 4]),
        rng.normal(size=(6, 3)),
        np.full(6, 2),
        rng.integers(5, size=12),
    )
    labels = np.array([1, 0, np.nan, 1, 0, 1])
    model = BiLstm(np.arange(4), 3, rng)
    model.weights = {
        name: values.astype(float) for name, values in model.weights.items()
    }

    def compute_loss():
        logits = model.logits(sequences)
        return np.nansum(np.logaddexp(0, logits) - labels * logits) / len(labels)

    for name, gradient in model.gradients(sequences, labels).items():
        loss_before = compute_loss()
        perturbation = 1e-7 * rng.normal(size=gradient.shape)
        model.weights[name] += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        ), name


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(labeller, layout):
    assert list(predict_main_texts([f"<html><body>{LAYOUTS[layout]}"], labeller)) == [
        "\n".join(ARTICLE_BLOCKS)
    ]


def test_accuracy_on_held_out_pages(labeller, large_data_dir):
    held_out_pages = [
        leaf_blocks(html) for html in read_pandas(large_data_dir, "pages").html[-1000:]
    ]
    labels = np.concatenate([labels_from_markup(blocks) for blocks in held_out_pages])
    assert (
        np.mean((labeller.logits(describe(held_out_pages, {})) > 0) == labels) > 0.999
    )

    rng, vocabulary = Random(99), words(5000, 99)
    synthetic_pages = [SyntheticPage(vocabulary, rng) for _ in range(200)]
    predictions = (
        labeller.logits(
            describe([leaf_blocks(page.html) for page in synthetic_pages], {})
        )
        > 0
    )
    assert (
        np.mean(
            predictions == np.concatenate([page.labels for page in synthetic_pages])
        )
        > 0.97
    )


def test_deep_nesting_with_unique_class_names_bounds_memory_and_preserves_predictions(
    labeller,
):
    def build_nested_html(depth):
        rng = Random(0)
        class_names = ("".join(rng.choices(ascii_lowercase, k=9)) for _ in range(depth))
        return "<article>" + "".join(
            f"<div class={name}><p>{ARTICLE_BLOCKS[3]}</p>" for name in class_names
        )

    n_main_blocks = np.count_nonzero(
        labeller.logits(describe([leaf_blocks(build_nested_html(100))], {})) > 0
    )
    assert list(predict_main_texts([build_nested_html(100)], labeller)) == [
        "\n".join([ARTICLE_BLOCKS[3]] * n_main_blocks)
    ]
    tracemalloc.start()
    list(predict_main_texts([build_nested_html(3000)], labeller))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 50 << 20


def test_edge_case_rows(spark, labeller):
    long_page = f"<nav>{MENU_HTML}</nav><article>{TITLE}{BODY * 1000}</article>"
    deep_page = f"<article>{'<div>' * 5000}<p>{ARTICLE_BLOCKS[1]}"
    rows = [
        (None, None),
        (1, ""),
        (2, "<p> </p>"),
        (3, long_page),
        (4, deep_page),
        (4, deep_page),
    ]
    pages_df = create_local_dataframe(
        spark,
        [(*row, "extra") for row in rows],
        "page_id bigint, html string, text string",
    )
    long_text = "\n".join(ARTICLE_BLOCKS[:1] + ARTICLE_BLOCKS[1:] * 1000)
    expected = [
        (1, ""),
        (2, ""),
        (3, long_text),
        (4, ARTICLE_BLOCKS[1]),
        (4, ARTICLE_BLOCKS[1]),
        (None, ""),
    ]
    assert (
        collect_sorted_rows(extract_main_text(pages_df, labeller), "page_id", "text")
        == expected
    )
    assert extract_main_text(
        pages_df.limit(0), train_labeller(pages_df.limit(0), made_up_pages=5)
    ).isEmpty()
