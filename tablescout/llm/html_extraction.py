"""Main-text extraction with a recurrent block labeller (Leonhardt, Anand and Khosla, 2020).

A page is a sequence of leaf blocks, each represented by its tag path, its hashed words and a few numeric features.
A bidirectional LSTM reads the whole sequence, so each block is classified in the context of the entire page.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, compress
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)
from xxhash import xxh32_intdigest

from tablescout.llm.batches import chunk_by_size, hash_words
from tablescout.llm.html_blocks import Block, Element, leaf_blocks
from tablescout.llm.html_labels import (
    BOILERPLATE_SELECTORS,
    WRAPPER_CLASSES,
    SyntheticPage,
    labels_from_markup,
)
from tablescout.llm.lstm import BiLstm, PackedSequences

WORD_BUCKETS = 64
# Repeat count of the token shared by all boilerplate selectors, which lets rare selectors learn from common ones.
BOILERPLATE_WEIGHT = 4
BLOCKS_PER_BATCH = 8_192
PAGES_PER_MINIBATCH = 32


def extract_main_text(pages: DataFrame, labeller: BiLstm) -> DataFrame:
    """Add a ``text`` column with the blocks of ``html`` that the labeller classifies as main text, one per line.

    Each row is processed independently and without truncation. Null, empty or text-free HTML yields an empty string.
    """

    @arrow_udf("string")
    def main_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                predict_main_texts((html.as_py() or "" for html in batch), labeller),
                pa.string(),
                size=len(batch),
            )

    return pages.withColumn("text", main_text(make_valid_utf8("html")))


def train_labeller(
    pages: DataFrame,
    max_pages: int = 200,
    max_page_bytes: int = 250_000,
    made_up_pages: int = 2_000,
    epochs: int = 6,
) -> BiLstm:
    """Train a labeller on labels from ``html_labels``. Training is deterministic and also works on an empty table.

    It uses a sample of at most ``max_pages`` pages, each no larger than ``max_page_bytes``.
    """
    sample_key = pmod(xxhash64("html"), lit(1 << 52)) / (1 << 52)
    candidates = pages.filter(
        (octet_length("html") <= max_page_bytes)
        & (sample_key * pages.count() < 4 * max_pages)
    )
    sample = [
        leaf_blocks(html)
        for (html,) in candidates.select("html")
        .distinct()
        .orderBy(sample_key)
        .limit(max_pages)
        .collect()
    ]
    examples = [
        (blocks, labels) for blocks in sample if (labels := labels_from_markup(blocks))
    ]

    words = [
        word for blocks in sample for block in blocks for word in block.text.split()
    ]
    rng = Random(0)
    synthetic_pages = (
        SyntheticPage(words or WRAPPER_CLASSES * 50, rng) for _ in range(made_up_pages)
    )
    return fit_labeller(
        examples + [(leaf_blocks(page.html), page.labels) for page in synthetic_pages],
        epochs,
    )


def fit_labeller(
    examples: Sequence[tuple[Sequence[Block], Sequence[float]]], epochs: int
) -> BiLstm:
    """Fit a labeller to one (blocks, labels) pair per page. Labels are 1 (main text), 0 (boilerplate) or NaN (unknown)."""
    rng, path_cache = np.random.default_rng(0), {}
    sorted_examples = sorted(
        examples, key=lambda example: len(example[0]) * rng.uniform(0.5, 1)
    )
    batches = []
    for batch in chunk_by_size(sorted_examples, lambda example: 1, PAGES_PER_MINIBATCH):
        pages, labels = zip(*batch)
        batches.append(
            (describe(pages, path_cache), np.concatenate(labels, dtype=np.float32))
        )
    labeller = BiLstm(
        np.concatenate([sequences.tokens for sequences, _ in batches]),
        batches[0][0].dense.shape[1],
        rng,
    )
    labeller.fit(batches, epochs, rng)
    return labeller


def predict_main_texts(htmls: Iterable[str], labeller: BiLstm) -> Iterator[str]:
    """Yield the predicted main text of each page."""
    vocabulary = set(labeller.vocabulary.tolist())

    def is_known_selector(selector: str) -> bool:
        """Reject out-of-vocabulary selectors, which add no signal and would bloat the paths of deeply nested pages."""
        return selector in BOILERPLATE_SELECTORS or _hash_token(selector) in vocabulary

    for pages in chunk_by_size(map(leaf_blocks, htmls), len, BLOCKS_PER_BATCH):
        is_main = iter(
            (labeller.logits(describe(pages, {}, is_known_selector)) > 0).tolist()
            if any(pages)
            else ()
        )
        for blocks in pages:
            yield "\n".join(block.text for block in compress(blocks, is_main))


def describe(
    pages: Sequence[Sequence[Block]],
    path_cache: dict,
    selector_filter: Callable[[str], bool] = lambda selector: True,
) -> PackedSequences:
    """Build the labeller's input features. ``path_cache`` memoizes tag paths; ``selector_filter`` picks their selectors."""
    blocks = list(chain.from_iterable(pages))
    n_words = np.array([block.text.count(" ") + 1 for block in blocks])
    buckets = (
        hash_words(" ".join(block.text for block in blocks).encode().lower())
        % WORD_BUCKETS
    )
    flat_indices = np.repeat(
        np.arange(len(blocks)) * WORD_BUCKETS, n_words
    ) + buckets.view(np.int64)
    word_features = np.bincount(
        flat_indices, minlength=len(blocks) * WORD_BUCKETS
    ).reshape(-1, WORD_BUCKETS) / (n_words[:, None] + 10)

    element_cache: dict[Element | None, tuple] = {None: (frozenset(), (), ())}
    bags_by_page = [
        [
            _hash_tag_path(block.element, element_cache, path_cache, selector_filter)
            for block in page
        ]
        for page in pages
    ]
    block_features = list(
        chain.from_iterable(map(_compute_block_features, pages, bags_by_page))
    )
    dense = np.column_stack(
        [word_features, np.log(n_words) / 2 - 1, block_features]
    ).astype(np.float32)
    bags = list(chain.from_iterable(bags_by_page))
    lengths, bag_sizes = (
        np.array([len(part) for part in parts]) for parts in (pages, bags)
    )
    return PackedSequences(
        lengths, dense, bag_sizes, np.fromiter(chain.from_iterable(bags), np.int64)
    )


def _compute_block_features(
    blocks: Sequence[Block], bags: Sequence[tuple]
) -> Iterator[tuple]:
    """Yield the numeric features of each block.

    These are a bias term, link density, terminal punctuation, the fraction of the page's non-link text in
    siblings and in blocks with the same tag path, whether the last heading's parent is still open, and the
    tree distance up and down from the previous block.
    """
    chars_by_parent = Counter()
    chars_by_path = Counter()
    for (text, element, link_chars, _), bag in zip(blocks, bags):
        chars_by_parent[element.parent] += len(text) - link_chars
        chars_by_path[bag, element.depth] += len(text) - link_chars
    total_chars = chars_by_parent.total() + 1
    prev_depth = 0
    heading_parent_depth = math.inf
    for (text, element, link_chars, shared_depth), bag in zip(blocks, bags):
        up = prev_depth - shared_depth
        down = element.depth - shared_depth
        prev_depth = element.depth
        if shared_depth < heading_parent_depth:
            heading_parent_depth = (
                element.depth - 1 if element.tag in ("h1", "h2") else math.inf
            )
        text_fractions = (
            chars_by_parent[element.parent] / total_chars,
            chars_by_path[bag, element.depth] / total_chars,
        )
        distance_features = (
            up > 0,
            up > 1,
            down > 1,
            up == down,
            min(up, 6) / 3,
            min(down, 6) / 3,
        )
        yield 1, link_chars / len(text), text[
            -1
        ] in ".!?", *text_fractions, heading_parent_depth < math.inf, *distance_features


def _hash_tag_path(
    leaf: Element,
    element_cache: dict,
    path_cache: dict,
    selector_filter: Callable[[str], bool],
) -> tuple[int, ...]:
    """Hash all tags and names on the path to ``leaf``, plus separate tokens for its own tag and the nearest names."""
    uncached, element = [], leaf
    while element not in element_cache:
        uncached.append(element)
        element = element.parent
    for element in reversed(uncached):
        ancestor_selectors, nearest_names, _ = element_cache[element.parent]
        nearest_names = (
            tuple(filter(selector_filter, element.names))
            if element.names
            else nearest_names
        )
        key = (ancestor_selectors, element.tag, nearest_names)
        if key not in path_cache:
            selectors = ancestor_selectors.union(
                nearest_names, filter(selector_filter, [element.tag])
            )
            tokens = sorted(
                selectors.union(
                    f"={selector}" for selector in (element.tag, *nearest_names)
                )
            )
            tokens += (
                []
                if BOILERPLATE_SELECTORS.isdisjoint(selectors)
                else ["furniture"] * BOILERPLATE_WEIGHT
            )
            path_cache[key] = (
                selectors,
                nearest_names,
                tuple(map(_hash_token, tokens)),
            )
        element_cache[element] = path_cache[key]
    return element_cache[leaf][2]


def _hash_token(token: str) -> int:
    return xxh32_intdigest(token.encode())
