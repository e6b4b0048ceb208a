"""Count tokens with vectorized BPE merges over ragged arrays.

The pre-tokens of a batch are concatenated into one array of symbols. In each step, all pre-tokens merge
their lowest-ranked pair in parallel, and those with no mergeable pair left record their final symbol count.
Only the normalizer and pre-tokenizer come from the ``tokenizers`` package, as they depend on its Unicode tables.
"""

import json
import re
from collections.abc import Iterator, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from tablescout.llm.batches import chunk_by_size
from tablescout.llm.documents import text_or_empty

BYTES_PER_PORTION = 1 << 20
MAX_REMEMBERED_BYTES = 4 << 20
NO_MERGE = np.iinfo(np.int32).max


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_tokens``, the token count of each text under a BPE tokenizer in JSON format.

    No special tokens are added and no truncation or padding is applied; a special token that appears in a text
    counts as one token. Rows are counted independently, and a null or empty text has 0 tokens. The tokenizer
    file is only read on the driver.
    """
    counter = TokenCounter(Path(tokenizer_file).read_text(encoding="utf-8"))

    @arrow_udf("bigint")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = chunk_by_size(
                (text.as_py() for text in texts), len, BYTES_PER_PORTION
            )
            yield pa.array(chain.from_iterable(map(counter.count, chunks)), pa.int64())

    return docs.withColumn("n_tokens", count_tokens_udf(text_or_empty().cast("binary")))


class MergeTable:
    """The merge rules of a BPE model, stored as sorted arrays."""

    def __init__(self, model: dict):
        unsupported = (
            "dropout",
            "unk_token",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        if "merges" not in model or any(model.get(option) for option in unsupported):
            raise ValueError(
                f"Only BPE models without {', '.join(unsupported)} are supported"
            )
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        pairs = np.array(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges],
            np.int64,
        )
        self.ranks = np.argsort(pairs).astype(np.int32)
        self.pairs = pairs[self.ranks]
        self.merged = np.array(
            [vocabulary[left + right] for left, right in merges], np.int64
        )

        chars = [token for token in vocabulary if len(token) == 1]
        # Symbol IDs by code point: row 0 within a word, row 1 at its end. The last column is for unknown characters.
        self.symbols = np.full((2, max(map(ord, chars)) + 2), -1, np.int64)
        for char in chars:
            self.symbols[:, ord(char)] = vocabulary[char], vocabulary.get(
                char + suffix, -1
            )

    def surviving_symbols(self, pre_tokens: Sequence[str]) -> np.ndarray:
        """Return the number of tokens in each pre-token after all merges are applied."""
        counts = np.zeros(len(pre_tokens), np.int64)
        pre_token_ids = np.repeat(
            np.arange(len(pre_tokens), dtype=np.int32),
            [len(token) for token in pre_tokens],
        )
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), np.uint32)
        is_word_end = np.diff(pre_token_ids, append=-1) != 0
        symbols = self.symbols[
            is_word_end.astype(np.int8),
            np.minimum(code_points, self.symbols.shape[1] - 1),
        ]
        symbols, pre_token_ids = symbols[symbols >= 0], pre_token_ids[symbols >= 0]
        ranks = self._ranks_at(np.arange(len(symbols)), symbols, pre_token_ids)

        while len(symbols):
            starts = np.flatnonzero(np.diff(pre_token_ids, prepend=-1))
            lengths = np.diff(starts, append=len(pre_token_ids))
            min_ranks = np.minimum.reduceat(ranks, starts)
            finished = min_ranks == NO_MERGE
            counts[pre_token_ids[starts[finished]]] = lengths[finished]

            keep_mask = np.repeat(~finished, lengths)
            merge_positions = _drop_overlapping_merges(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )
            symbols[merge_positions] = self.merged[ranks[merge_positions]]
            keep_mask[merge_positions + 1] = False
            ranks[merge_positions] = ranks[merge_positions - 1] = -1
            symbols = symbols[keep_mask]
            pre_token_ids = pre_token_ids[keep_mask]
            ranks = ranks[keep_mask]
            stale_positions = np.flatnonzero(ranks < 0)
            ranks[stale_positions] = self._ranks_at(
                stale_positions, symbols, pre_token_ids
            )
        return counts

    def _ranks_at(
        self, positions: np.ndarray, symbols: np.ndarray, pre_token_ids: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair starting at each position, or ``NO_MERGE`` if it has none."""
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        pairs = symbols[positions] << 32 | symbols[next_positions]
        indices = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        is_mergeable = (
            (self.pairs[indices] == pairs)
            & (next_positions > positions)
            & (pre_token_ids[next_positions] == pre_token_ids[positions])
        )
        return np.where(is_mergeable, self.ranks[indices], NO_MERGE)


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, because overlapping pairs ("aaa") merge left to right."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) % 2 == 0]


class TokenCounter:
    """Counts the tokens in UTF-8 texts. Tokens never cross word boundaries, so counts are cached per word."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.table = MergeTable(config["model"])
        self.normalizer = tokenizer.normalizer
        self.pre_tokenizer = tokenizer.pre_tokenizer
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self.specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        drops_spaces = not self.pre_tokenizer.pre_tokenize_str(" ")
        self.split_words = (
            bytes.split if drops_spaces else re.compile(rb"(?<=[!-~])(?= )").split
        )
        self.known: dict[bytes, int] = {}
        self.known_bytes = 0

    def count(self, texts: Sequence[bytes]) -> list[int]:
        if self.known_bytes > MAX_REMEMBERED_BYTES:
            self.known, self.known_bytes = {}, 0
        words_by_text = [self.split_words(text) for text in texts]
        uncached_words = list(
            set(chain.from_iterable(words_by_text)).difference(self.known)
        )
        self.known.update(
            zip(uncached_words, self._count_words(uncached_words).tolist())
        )
        self.known_bytes += sum(map(len, uncached_words))
        return [sum(map(self.known.__getitem__, words)) for words in words_by_text]

    def _count_words(self, words: Sequence[bytes]) -> np.ndarray:
        counts = np.zeros(len(words), np.int64)
        pre_tokens, word_ids = [], []
        for word_id, word in enumerate(words):
            parts = self.specials.split(word.decode(errors="replace"))
            counts[word_id] = len(parts) - 1
            for part in filter(None, parts):
                normalized = (
                    self.normalizer.normalize_str(part)
                    if self.normalizer is not None
                    else part
                )
                for pre_token, _ in self.pre_tokenizer.pre_tokenize_str(normalized):
                    pre_tokens.append(pre_token)
                    word_ids.append(word_id)
        np.add.at(
            counts,
            np.array(word_ids, np.int64),
            self.table.surviving_symbols(pre_tokens),
        )
        return counts
