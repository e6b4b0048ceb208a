"""Exact substring deduplication with a suffix array that is sharded by content.

Each window of ``min_bytes`` selects an anchor (minimizer): its fixed-length substring with the lowest hash.
Identical windows select identical anchors, so all occurrences of a window land in the same bucket. Consecutive
windows that share an anchor are grouped into an excerpt. Only hashes are shuffled until an anchor is known to
repeat; the excerpts are then deduplicated, and each task scans the suffix array of a few buckets at a time.
Word-level repeats use the same scan, over texts in which each word is encoded as a fixed-width code.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    countDistinct,
    count_if,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    min_by,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    udf,
    unhex,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from tablescout.llm.arrays import let, prefix_scan
from tablescout.llm.batches import (
    to_record_batches,
    append_columns,
    chunk_by_size,
    iter_sorted_groups,
    iter_text_chunks,
    hash_words,
)
from tablescout.llm.documents import (
    KEY,
    KEY_SCHEMA,
    join_annotations,
    repartition_by_keys,
    prefiltered_join,
    select_keyed_texts,
    materialize,
    text_or_empty,
)
from tablescout.llm.suffix_array import (
    RollingHash,
    SuffixArray,
    build_suffix_array,
    find_maximal_repeats,
)
from tablescout.operators.joins import null_safe_join, union_all

EXCERPTS_PER_SHARD = 1024
WINDOWS_AT_ONCE = 1 << 16
WINDOWS_PER_CUT = (16, 1)

_WORD_CODE = np.dtype("<u4")
_EXCERPT_FIELDS = ("start", "size", "lead", "anchor", "excerpt")
_FOUND = pa.schema(
    {
        "bucket": pa.int64(),
        "part": pa.int64(),
        "at": pa.int32(),
        "length": pa.int32(),
        "piece": pa.binary(),
    }
)


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, min_words: int | None = None
) -> DataFrame:
    """Add ``removed``, the maximal (start, end) spans of repeated UTF-8 bytes, and ``kept``, the remaining bytes.

    A byte is repeated if it lies in a substring of ``min_bytes`` that also occurs elsewhere, in the same text
    or another. All occurrences are removed. ``kept`` is binary because a span may end mid-character. Null, empty
    and shorter texts are left intact. Duplicate rows count as repeats of each other and are removed entirely.

    This rule misses long passages whose words are short or spaced differently. If ``min_words`` is set, the
    ``repeated_words`` column also lists the maximal (start, end) spans, in word offsets, covered by repeats of
    that many words. These are reported but not removed. Words are split on ASCII whitespace and compared by
    32-bit hash.
    """
    spans_by_column = {"removed": _find_repeated_spans(docs, min_bytes)}
    if min_words is not None:
        spans_by_column["repeated_words"] = _find_repeated_spans(
            docs, min_words, _WORD_CODE.itemsize, _encode_words
        )
    spans = union_all(
        *(df.withColumnRenamed("runs", name) for name, df in spans_by_column.items()),
        fill_missing=True,
    )
    annotations = spans.groupBy(*KEY).agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in spans_by_column)
    )

    def build_span_columns(annotation: Column) -> dict[str, Column]:
        return {name: coalesce(annotation[name], F.array()) for name in spans_by_column}

    annotated = join_annotations(
        docs, materialize(annotations, "repeat-notes"), build_span_columns
    )
    return annotated.withColumn(
        "kept", _remove_spans(text_or_empty().cast("binary"), col("removed"))
    )


def find_repeat_groups(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Return (repeat_id, length, n_occurrences, doc_id, start) for each occurrence of each repeat, in UTF-8 bytes.

    A repeat extends only as far as its set of occurrences stays the same. If part of a passage is shared more
    widely, the passage can therefore be split into several groups: that part with all its occurrences, and the
    text on either side of it.
    """
    start = col("start")
    length = col("length")
    first_start = col("first")
    matches = materialize(
        _scan_for_repeats(docs, min_bytes, _iter_occurrences), "repeat-pieces"
    )
    with_first_start = null_safe_join(
        matches, matches.groupBy("piece").agg(F.min(start).alias("first")), ["piece"]
    )
    # A repeat that spans several excerpts is found as overlapping pieces with the same documents and relative offsets.
    signature = F.sum(xxhash64(*KEY, start - first_start).cast("decimal(20)")).alias(
        "shape"
    )
    pieces = with_first_start.groupBy("piece", first_start, length).agg(
        signature, count("*").alias("n_occurrences")
    )
    window = Window.partitionBy("shape").orderBy(first_start, length)
    prev_max_end = F.max(first_start + length).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = pieces.withColumn(
        "opens", coalesce(first_start > prev_max_end, lit(True))
    )
    groups = flagged.withColumn("chain", count_if("opens").over(window)).groupBy(
        "shape", "chain", "n_occurrences"
    )
    groups = groups.agg(
        min_by("piece", first_start).alias("piece"),
        (F.max(first_start + length) - F.min(first_start)).alias("length"),
    )
    repeat_id = xxhash64("piece", length).alias("repeat_id")
    occurrences = null_safe_join(matches.drop("length"), groups, ["piece"], "inner")
    return occurrences.select(repeat_id, length, "n_occurrences", "doc_id", start)


def _encode_words(text: bytes) -> bytes:
    return hash_words(text).astype(_WORD_CODE).tobytes()


def _find_repeated_spans(
    docs: DataFrame, min_units: int, unit: int = 1, encode: Callable | None = None
) -> DataFrame:
    """Return (doc_id, text_hash, runs) with the maximal spans covered by repeats, in whole units of ``unit`` bytes."""
    start = ceil(col("start") / unit)
    end = floor((col("start") + col("length")) / unit)
    merged_spans = let(
        sort_array(collect_set(struct(start.alias("start"), end.alias("end")))),
        _merge_spans,
    )
    with ExitStack() as scope:
        spans = _scan_for_repeats(
            docs,
            min_units * unit,
            partial(_iter_covered_spans, unit=unit),
            encode,
            scope,
        )
        return materialize(
            spans.groupBy(*KEY).agg(merged_spans.alias("runs")), "repeated-runs"
        )


def _scan_for_repeats(
    docs: DataFrame,
    min_bytes: int,
    report: Callable,
    encode: Callable | None = None,
    scope: ExitStack | None = None,
) -> DataFrame:
    """Return (doc_id, text_hash, start, length, piece) for each match from ``report``, mapped to document offsets.

    If ``encode`` is given, each text is encoded before scanning. The result is readable until ``scope`` closes.
    """
    texts = select_keyed_texts(docs).withColumn("text", col("text").cast("binary"))
    schema = ", ".join([KEY_SCHEMA, *(f"{name} bigint" for name in _EXCERPT_FIELDS)])
    raw_excerpts = texts.mapInArrow(
        partial(_list_excerpts, min_bytes=min_bytes, encode=encode), schema
    )
    excerpts = materialize(raw_excerpts, "excerpts", scope)
    repeated_anchors = excerpts.groupBy("anchor").count().where("count > 1")
    is_frequent = (col("count") > EXCERPTS_PER_SHARD).alias("frequent")
    anchors = materialize(
        repeated_anchors.select("anchor", is_frequent), "repeated-anchors", scope
    )
    candidates = materialize(
        prefiltered_join(excerpts, anchors, ["anchor"]), "repeat-candidates", scope
    )

    distinct_excerpts = _deduplicate_excerpts(texts, candidates, encode, scope)
    # Only frequent anchors can have oversized buckets, so skip counting and rewriting the many others.
    split_parts = _cut_crowded_buckets(
        distinct_excerpts.where("frequent"), min_bytes, scope
    )
    parts = union_all(distinct_excerpts.where("NOT frequent"), split_parts).drop(
        "frequent"
    )
    distinct_parts = parts.groupBy("bucket", "part", "bytes").agg(
        F.sum("copies").alias("copies")
    )
    shards = repartition_by_keys(distinct_parts, "bucket").sortWithinPartitions(
        "bucket"
    )
    matches = shards.mapInArrow(
        partial(_scan_shards, min_bytes=min_bytes, report=report),
        from_arrow_schema(_FOUND),
    )
    excerpt_matches = null_safe_join(
        parts.drop("bytes", "lead", "copies").distinct(),
        matches,
        ["bucket", "part"],
        "inner",
    )
    start = (col("start") + col("offset") + col("at")).alias("start")
    return null_safe_join(
        candidates, excerpt_matches, ["anchor", "excerpt"], "inner"
    ).select(*KEY, start, "length", "piece")


def _list_excerpts(
    batches: Iterator[pa.RecordBatch], min_bytes: int, encode: Callable | None
) -> Iterator[pa.RecordBatch]:
    """Yield each excerpt's position and size, its anchor's offset (``lead``), and the anchor and excerpt hashes."""
    rolling_hash = RollingHash()
    n_candidates = 1 << max((2 * min_bytes // 3).bit_length() - 1, 0)
    anchor_bytes = min_bytes - n_candidates + 1

    def find_anchor_offsets(chunk: bytes) -> np.ndarray:
        keys = rolling_hash(chunk, anchor_bytes).view(np.int64)
        keys &= -1 << 32
        keys |= np.arange(len(keys))
        for level in range(n_candidates.bit_length() - 1):
            keys = np.minimum(keys[: -(1 << level)], keys[1 << level :])
        return keys.astype(np.int32)

    def iter_excerpts(text: bytes) -> Iterator[tuple]:
        n_windows = len(text) - min_bytes + 1
        chunk_starts = range(0, n_windows, WINDOWS_AT_ONCE)
        anchors = np.concatenate(
            [
                find_anchor_offsets(text[pos : pos + WINDOWS_AT_ONCE + min_bytes - 1])
                + pos
                for pos in chunk_starts
            ]
        )
        starts = [0, *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist()]
        for start, next_start, anchor in zip(
            starts, [*starts[1:], n_windows], anchors[starts].tolist()
        ):
            excerpt = text[start : next_start + min_bytes - 1]
            anchor_hash = xxh3_64_intdigest(text[anchor : anchor + anchor_bytes])
            yield start, len(excerpt), anchor - start, anchor_hash, xxh3_64_intdigest(
                excerpt
            )

    for keys, texts in iter_text_chunks(batches):
        texts = [encode(text) for text in texts] if encode else texts
        values_by_doc = (
            chain.from_iterable(iter_excerpts(text)) if len(text) >= min_bytes else ()
            for text in texts
        )
        rows_by_doc = [
            np.fromiter(values, np.uint64).reshape(-1, len(_EXCERPT_FIELDS))
            for values in values_by_doc
        ]
        doc_keys = keys.take(
            np.repeat(np.arange(len(texts)), [len(rows) for rows in rows_by_doc])
        )
        yield append_columns(
            doc_keys,
            **dict(
                zip(
                    _EXCERPT_FIELDS, np.concatenate(rows_by_doc).view(np.int64).T.copy()
                )
            ),
        )


def _deduplicate_excerpts(
    texts: DataFrame,
    candidates: DataFrame,
    encode: Callable | None,
    scope: ExitStack | None,
) -> DataFrame:
    """Return the bytes of each distinct excerpt, read from its first occurrence, with its count in ``copies``."""
    first_occurrences = candidates.groupBy(
        "anchor", "frequent", "excerpt", "size", "lead"
    ).agg(F.min(struct(*KEY, "start")).alias("first"), count("*").alias("copies"))
    excerpt_ref = struct(
        "anchor", "frequent", "excerpt", "lead", "copies", "first.start", "size"
    )
    refs_by_doc = first_occurrences.groupBy("first.doc_id", "first.text_hash").agg(
        collect_list(excerpt_ref).alias("wanted")
    )

    def extract_excerpts(text: Column) -> Column:
        def with_bytes(excerpt: Column) -> Column:
            return excerpt.withField(
                "bytes", substring(text, excerpt["start"] + 1, excerpt["size"])
            )

        return transform("wanted", with_bytes)

    source_docs = prefiltered_join(
        texts, materialize(refs_by_doc, "wanted-excerpts", scope), KEY
    )
    encoded_text = (
        udf(encode, "binary", useArrow=False)("text") if encode else col("text")
    )
    extracted = source_docs.select(inline(let(encoded_text, extract_excerpts)))
    part_columns = {"bucket": col("anchor"), "part": col("excerpt"), "offset": lit(0)}
    return materialize(
        extracted.drop("start", "size").withColumns(part_columns),
        "distinct-excerpts",
        scope,
    )


def _cut_crowded_buckets(
    parts: DataFrame, min_bytes: int, scope: ExitStack | None
) -> DataFrame:
    """Split skewed buckets with too many distinct excerpts, such as those at the edges of a common passage.

    Identical windows start at the same distance from their anchor. Each excerpt is therefore split at fixed
    distances, and each part is bucketed by the bytes that all its windows share. After the last pass, a split
    bucket holds a single distinct window.
    """
    lead, cell = col("lead"), col("cell")
    for cell_size in (min(size, min_bytes) for size in WINDOWS_PER_CUT):
        bucket_sizes = parts.groupBy("bucket").agg(countDistinct("part").alias("crowd"))
        skewed_buckets = materialize(
            bucket_sizes.where(col("crowd") > EXCERPTS_PER_SHARD),
            "crowded-buckets",
            scope,
        )
        if skewed_buckets.isEmpty():
            break
        last_window = F.length("bytes") - min_bytes
        cell_end = lead - cell * cell_size
        cells = sequence(
            ((lead - last_window) / cell_size).cast("int"),
            (lead / cell_size).cast("int"),
        )
        first = greatest(cell_end - cell_size + 1, lit(0))
        last = least(cell_end, last_window)
        content = substring("bytes", first + 1, last - first + min_bytes)
        split_parts = prefiltered_join(
            parts, skewed_buckets.drop("crowd"), ["bucket"]
        ).withColumn("cell", explode(cells))
        split_parts = split_parts.withColumns(
            {
                "bucket": xxhash64(
                    "anchor",
                    cell,
                    substring("bytes", cell_end + 1, min_bytes - cell_size + 1),
                ),
                "part": xxhash64(content),
                "bytes": content,
                "offset": col("offset") + first,
                "lead": lead - first,
            }
        )
        unsplit_parts = parts.join(skewed_buckets, "bucket", "left_anti")
        parts = materialize(
            union_all(unsplit_parts, split_parts.drop("cell")), "cut-excerpts", scope
        )
    return parts


def _scan_shards(
    batches: Iterator[pa.RecordBatch], min_bytes: int, report: Callable
) -> Iterator[pa.RecordBatch]:
    rolling_hash = RollingHash()
    for shard in chunk_by_size(
        iter_sorted_groups(batches), len, EXCERPTS_PER_SHARD // 4
    ):
        buckets, parts, strings, copies = zip(*chain.from_iterable(shard))
        suffix_array = build_suffix_array(strings, copies, min_bytes, rolling_hash)
        matches = report(
            strings, suffix_array, find_maximal_repeats(suffix_array, min_bytes)
        )
        yield from to_record_batches(
            (
                (buckets[string_id], parts[string_id], *rest)
                for string_id, *rest in matches
            ),
            _FOUND,
        )


def _iter_occurrences(
    strings: tuple[bytes, ...], array: SuffixArray, repeats: Iterable
) -> Iterator[tuple]:
    """Yield each occurrence of each repeat, with a digest of the repeated bytes."""
    for length, first, end in repeats:
        digest = hashlib.blake2b(
            strings[array.strings[first]][array.offsets[first] :][:length],
            digest_size=16,
        ).digest()
        for string_id, offset in set(
            zip(array.strings[first:end], array.offsets[first:end])
        ):
            yield string_id, offset, length, digest


def _iter_covered_spans(
    strings: tuple[bytes, ...], array: SuffixArray, repeats: Iterable, unit: int
) -> Iterator[tuple]:
    """Yield repeat occurrences merged within each string, so that nested repeats add no extra rows.

    Spans that may meet inside a code of ``unit`` bytes are not merged, because neither may cover the whole code.
    """
    max_lengths = np.zeros(len(array.strings), np.int32)
    for length, first, end in repeats:
        np.maximum(max_lengths[first:end], length, out=max_lengths[first:end])
    spans = [[] for _ in strings]
    for string_id, start, length in sorted(
        zip(array.strings, array.offsets, max_lengths.tolist())
    ):
        if length and spans[string_id] and start + unit - 1 <= spans[string_id][-1][1]:
            spans[string_id][-1][1] = max(spans[string_id][-1][1], start + length)
        elif length:
            spans[string_id].append([start, start + length])
    return (
        (string_id, start, end - start, None)
        for string_id, string_spans in enumerate(spans)
        for start, end in string_spans
    )


def _merge_spans(runs: Column) -> Column:
    """Merge overlapping or adjacent spans in a sorted array of (start, end) structs."""

    def merge(running_max_end: Column) -> Column:
        def build_spans(group_starts: Column) -> Column:
            def build_span(group_start: Column, i: Column) -> Column:
                end = running_max_end[coalesce(get(group_starts, i + 1), F.size(runs))]
                return struct(
                    runs[group_start]["start"].alias("start"), end.alias("end")
                )

            return transform(group_starts, build_span)

        start_indices = transform(
            runs,
            lambda span, i: when((i == 0) | (span["start"] > running_max_end[i]), i),
        )
        return let(array_compact(start_indices), build_spans)

    return let(prefix_scan(runs["end"], greatest), merge)


def _remove_spans(data: Column, runs: Column) -> Column:
    """Remove sorted, disjoint spans from ``data``. Segments are hex-encoded because ``concat_ws`` needs strings."""

    def concat_remaining(content: Column) -> Column:
        starts = array_prepend(runs["end"], 0)
        ends = concat(runs["start"], F.array(F.length(content)))
        segments = zip_with(
            starts,
            ends,
            lambda start, end: F.hex(substring(content, start + 1, end - start)),
        )
        return unhex(concat_ws("", segments))

    return when(F.size(runs) > 0, let(data, concat_remaining)).otherwise(data)
