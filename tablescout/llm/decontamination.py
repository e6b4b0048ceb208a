"""Benchmark decontamination with spaced seeds (Ma, Tromp and Li, 2002).

A seed hashes the words at a mask's ``#`` positions and skips its ``-`` positions, so it tolerates
substitutions there. Corpus seeds are joined to benchmark seeds, and each candidate alignment is
verified word by word. A fixed-size Bloom filter drops nearly all seeds of clean documents before the
shuffle; a benchmark that saturates the filter slows the job but does not change the results.
"""

import logging
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    make_valid_utf8,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
)

from tablescout.llm.arrays import count_covered_positions, indices, let, prefix_scan
from tablescout.llm.batches import (
    append_columns,
    iter_text_chunks,
    hash_windows,
    hash_words,
)
from tablescout.llm.documents import (
    KEY,
    KEY_SCHEMA,
    join_annotations,
    select_keyed_texts,
    materialize,
    unique_column_name,
)
from tablescout.operators.joins import null_safe_join, union_all

log = logging.getLogger(__name__)

FILTER_ADDRESS_BITS = 20
FILTER_SHIFTS = (0, 6, 12)

_SEEDED = (
    f"{KEY_SCHEMA}, words array<bigint>, seeds array<bigint>, starts array<bigint>"
)
_ASCII_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)


class Overlap(NamedTuple):
    """Match settings: a leak is ``window`` consecutive words matching an item with at most ``substitutions`` changes.

    For every placement of the substitutions, one of the ``masks`` must fit in the window with no ``#`` on a
    substituted word. Items shorter than the window but with at least ``shortest_item`` words use ``short_masks``.
    """

    window: int = 13
    substitutions: int = 2
    masks: Sequence[str] = ("#######", "###-#--###", "##--###-#-#")
    shortest_item: int = 7
    short_masks: Sequence[str] = ("##-##",)

    def for_short_items(self) -> "Overlap":
        return Overlap(self.shortest_item, min(self.substitutions, 1), self.short_masks)

    def offsets(self) -> list[list[int]]:
        return [
            [i for i, char in enumerate(mask.strip("-")) if char == "#"]
            for mask in self.masks
        ]

    def is_lossless(self) -> bool:
        seeds = [
            {start + offset for offset in mask}
            for mask in self.offsets()
            for start in range(self.window - mask[-1])
        ]
        substitution_sets = combinations(range(self.window), self.substitutions)
        return all(
            any(seed.isdisjoint(substituted) for seed in seeds)
            for substituted in substitution_sets
        )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: Overlap = Overlap()
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` (number of leaked items) and ``longest_leak`` (in words) to ``docs``.

    See ``find_leaks``. Null and empty texts are never flagged, and nothing is flagged if the benchmark is empty.
    Duplicate rows get identical results.
    """
    leaks_by_item = (
        find_leaks(docs, benchmark, overlap)
        .groupBy(*KEY, "item_id")
        .agg(F.max("n_words").alias("n_words"))
    )
    annotations = leaks_by_item.groupBy(*KEY).agg(
        count("*").alias("n_items"), F.max("n_words").alias("longest_leak")
    )

    def build_columns(annotation: Column) -> dict[str, Column]:
        counts = {
            name: coalesce(annotation[name], lit(0))
            for name in ("n_items", "longest_leak")
        }
        return {"contaminated": annotation.isNotNull(), **counts}

    return join_annotations(
        docs, materialize(annotations, "contaminated"), build_columns
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: Overlap = Overlap()
) -> DataFrame:
    """Return the rows of ``docs`` that contain no leak, unchanged."""
    clean_col = unique_column_name(docs, "clean")
    contaminated_keys = materialize(
        find_leaks(docs, benchmark, overlap).select(*KEY).distinct(), "contaminated"
    )
    return (
        join_annotations(
            docs, contaminated_keys, lambda match: {clean_col: match.isNull()}
        )
        .filter(col(clean_col))
        .drop(clean_col)
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, overlap: Overlap = Overlap()
) -> DataFrame:
    """Return (doc_id, text_hash, item_id, first_word, n_words) for each alignment that leaks an item (item_id, text).

    Words are case-insensitive runs of letters and digits; ``n_words`` counts those covered by matching windows.
    An item shorter than the window must match in full, with at most one substitution. Items shorter than
    ``shortest_item`` are indistinguishable from ordinary text and are skipped; a warning logs their count.
    """
    short_overlap = overlap.for_short_items()
    if not (overlap.is_lossless() and short_overlap.is_lossless()):
        raise ValueError(f"The masks would miss some leaks of {overlap}")

    def compute_seeds(
        texts: DataFrame, masks: list[list[int]], bloom: Broadcast | None = None
    ) -> DataFrame:
        valid_texts = select_keyed_texts(texts).withColumn(
            "text", make_valid_utf8("text")
        )
        with_seeds = valid_texts.mapInArrow(
            partial(_extract_seeds, masks=masks, bloom=bloom), _SEEDED
        )
        return materialize(with_seeds.dropDuplicates(KEY), "seeds")

    benchmark_docs = benchmark.select("item_id", "text").toDF("doc_id", "text")
    n_words = size("words")
    long_items = compute_seeds(benchmark_docs, overlap.offsets()).filter(
        n_words >= overlap.window
    )
    short_items = compute_seeds(benchmark_docs, short_overlap.offsets()).filter(
        n_words.between(short_overlap.window, overlap.window - 1)
    )
    masks = overlap.offsets() + (
        [] if short_items.isEmpty() else short_overlap.offsets()
    )

    item_key = ("item_id", "item_hash")
    exploded_seeds = inline(arrays_zip("seeds", "starts"))
    items = union_all(long_items, short_items).toDF(
        *item_key, "wanted", "seeds", "starts"
    )
    if (
        n_skipped := select_keyed_texts(benchmark_docs).select(*KEY).distinct().count()
        - items.count()
    ):
        log.warning("%d benchmark items are too short to be searched", n_skipped)
    item_seeds = items.select(
        *item_key,
        size("wanted").alias("length"),
        exploded_seeds.alias("seed", "item_at"),
    )
    candidates = compute_seeds(
        docs,
        masks,
        docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(item_seeds)),
    )

    seed_hits = candidates.select(*KEY, exploded_seeds.alias("seed", "at")).join(
        item_seeds, "seed"
    )
    alignment = struct(
        *item_key, "length", (col("at") - col("item_at")).cast("int").alias("shift")
    )
    alignments = seed_hits.groupBy(*KEY).agg(collect_set(alignment).alias("alignments"))
    aligned_docs = null_safe_join(
        candidates.select(*KEY, "words"), alignments, KEY, "inner"
    )
    spans = aligned_docs.select(
        *KEY, inline(transform("alignments", _add_aligned_words))
    )
    return null_safe_join(spans, items.select(*item_key, "wanted"), item_key).select(
        *KEY, "item_id", inline(_verify_alignment(overlap))
    )


def _add_aligned_words(alignment: Column) -> Column:
    """Add the fields ``found`` (the document words aligned with the item) and ``first`` (their start index)."""
    start = greatest(alignment["shift"], lit(0))
    aligned_words = F.slice(
        "words", start + 1, alignment["shift"] + alignment["length"] - start
    )
    return alignment.withField("first", start).withField("found", aligned_words)


def _verify_alignment(overlap: Overlap) -> Column:
    """Return an array of one (first_word, n_words) struct if ``found`` leaks the item words ``wanted``, else null."""
    span_start = col("first")
    item_length = col("length")
    window_size = least(item_length, lit(overlap.window))
    max_mismatches = when(
        item_length < overlap.window, overlap.for_short_items().substitutions
    ).otherwise(overlap.substitutions)
    mismatches = transform(
        "found",
        lambda word, i: (word != col("wanted")[span_start + i - col("shift")]).cast(
            "int"
        ),
    )

    def find_matching_windows(prefix_sums: Column) -> Column:
        return F.filter(
            indices(size(prefix_sums) - window_size),
            lambda i: prefix_sums[i + window_size] - prefix_sums[i] <= max_mismatches,
        )

    def summarize_leak(starts: Column) -> Column:
        leak = struct(
            (span_start + starts[0]).alias("first_word"),
            count_covered_positions(starts, window_size).alias("n_words"),
        )
        return when(size(starts) > 0, array(leak))

    return let(
        let(prefix_scan(mismatches, lambda acc, x: acc + x), find_matching_windows),
        summarize_leak,
    )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter: each seed sets a few bits in one of ``2 ** FILTER_ADDRESS_BITS`` 64-bit blocks."""
    one, seed = lit(1).cast("bigint"), col("seed")
    bit_masks = (
        call_function(
            "shiftleft", one, shiftright(seed, shift).bitwiseAND(63).cast("int")
        )
        for shift in FILTER_SHIFTS
    )
    seed_bits = seeds.select(
        shiftrightunsigned(seed, 64 - FILTER_ADDRESS_BITS).alias("address"),
        explode(array(*bit_masks)).alias("bit"),
    )
    nonzero_blocks = (
        seed_bits.groupBy("address").agg(bit_or("bit").alias("bits")).toArrow()
    )
    blocks = np.zeros(1 << FILTER_ADDRESS_BITS, np.int64)
    blocks[nonzero_blocks["address"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    return blocks.view(np.uint64)


def _probe_bloom_filter(seeds: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that pass the Bloom filter."""
    blocks = bloom[(seeds >> (64 - FILTER_ADDRESS_BITS)).view(np.int64)]
    positions = np.flatnonzero(blocks)
    for shift in FILTER_SHIFTS:
        positions = positions[
            blocks[positions] >> (seeds[positions] >> shift & 63) & 1 == 1
        ]
    return positions


def _extract_seeds(
    batches: Iterator[pa.RecordBatch],
    masks: list[list[int]],
    bloom: Broadcast | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield the key, word hashes, seeds and seed starts of each text that has seeds, filtered by ``bloom`` if given."""
    for keys, texts in iter_text_chunks(batches):
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(pa.array(texts)), r"[^\x00-\x7F\pL\pN\pM]", " "
        )
        doc_words = [
            hash_words(text.translate(_ASCII_PUNCTUATION_TO_SPACE))
            for text in normalized.cast("binary").to_pylist()
        ]
        words = np.concatenate(doc_words)
        doc_bounds = np.cumsum([0, *map(len, doc_words)])

        seed_records = []
        for mask in masks:
            hashes = hash_windows(words, mask)
            positions = (
                np.arange(len(hashes))
                if bloom is None
                else _probe_bloom_filter(hashes, bloom.value)
            )
            doc_indices = doc_bounds.searchsorted(positions, "right") - 1
            columns = np.stack(
                [
                    doc_indices,
                    hashes[positions].view(np.int64),
                    positions - doc_bounds[doc_indices],
                ]
            )
            seed_records.append(
                columns[:, positions + mask[-1] < doc_bounds[doc_indices + 1]]
            )
        seed_records = np.concatenate(seed_records, axis=1)
        doc_indices, seeds, starts = seed_records[:, seed_records[0].argsort()].copy()
        rows, offsets = np.unique(doc_indices, return_index=True)
        offsets = np.append(offsets, len(doc_indices)).astype(np.int32)
        yield append_columns(
            keys.take(rows),
            words=pa.array(
                [doc_words[row].view(np.int64) for row in rows], pa.list_(pa.int64())
            ),
            seeds=pa.ListArray.from_arrays(offsets, seeds),
            starts=pa.ListArray.from_arrays(offsets, starts),
        )
