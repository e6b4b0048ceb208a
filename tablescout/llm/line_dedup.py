"""Line deduplication using a deletion-neighbourhood join (Bocek, Hunt and Stiller, 2007) in DataFrame functions.

Two lines are within k edits if and only if deleting at most one character from each line, at each of
k gaps, yields the same variant with the same gap positions. All lines that share such a join key are
therefore near duplicates, so each is compared only with the earliest one, avoiding an all-pairs
comparison within the group.

A line produces about twice as many keys as it has characters. Exact duplicates are therefore collapsed
first, and lines that provably have no neighbour are filtered out before key generation.

Near duplicates mostly differ by whole words, so the same join can also run on words instead of characters.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_position,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    explode,
    explode_outer,
    floor,
    greatest,
    inline_outer,
    levenshtein,
    lit,
    md5,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    split,
    struct,
    substr,
    substring,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tablescout.llm.arrays import indices, let, prefix_scan
from tablescout.llm.documents import (
    KEY,
    WORD,
    join_annotations,
    repartition_by_keys,
    prefiltered_join,
    select_keyed_texts,
    materialize,
    text_or_empty,
    words_of,
)
from tablescout.operators.joins import null_safe_join, union_all

BLOCK_CHARS = 64
GAP = "\n"
# Shorter lines that differ by one word too often have different meanings, causing false positives.
MIN_WORDS = 8


def deduplicate_lines(
    docs: DataFrame,
    max_edits: int = 1,
    with_counts: bool = True,
    min_words: int | None = MIN_WORDS,
) -> DataFrame:
    """Remove the lines reported by ``find_duplicate_lines`` from ``docs``.

    ``with_counts`` adds ``n_equal_lines`` and ``n_near_lines`` columns. The remaining lines keep their
    order. A text with no duplicate lines, including a null text, is unchanged. A text whose lines are
    all removed becomes empty.
    """
    removed_lines = (
        find_duplicate_lines(docs, max_edits, min_words)
        .groupBy(*KEY)
        .agg(
            collect_list("line_no").alias("line_nos"),
            count_if(col("distance") == 0).alias("n_equal_lines"),
            count_if(col("distance") > 0).alias("n_near_lines"),
        )
    )

    def build_output_columns(annotation: Column) -> dict[str, Column]:
        def drop_duplicate_lines(lines: Column) -> Column:
            return transform(
                array_except(indices(F.size(lines)), annotation["line_nos"]),
                lambda i: lines[i],
            )

        deduplicated_text = array_join(
            let(split(text_or_empty(), "\n"), drop_duplicate_lines), "\n"
        )
        counts = {
            name: coalesce(annotation[name], lit(0))
            for name in ("n_equal_lines", "n_near_lines")
            if with_counts
        }
        return {
            "text": when(annotation.isNull(), col("text")).otherwise(deduplicated_text),
            **counts,
        }

    return join_annotations(
        docs, materialize(removed_lines, "removed-lines"), build_output_columns
    )


def find_duplicate_lines(
    docs: DataFrame, max_edits: int = 1, min_words: int | None = None
) -> DataFrame:
    """Return (doc_id, text_hash, line_no, earlier, distance) rows for lines within ``max_edits`` of an earlier line.

    An edit inserts, deletes or replaces one character, and the cost per line is O(length ** ``max_edits``).
    Lines are split on ``\\n`` and ordered by id (nulls first), text hash and zero-based ``line_no``.
    The ``earlier`` line may be in the same document and may itself be a duplicate. Lines without words
    are never duplicates. Rows with the same id and text count as one document, not as duplicates.

    If ``min_words`` is set, two lines with at least that many words are also one edit apart if they differ
    only in whitespace and in one inserted, deleted or replaced word.
    """
    position, line = col("place"), col("line")
    lines = select_keyed_texts(docs).select(
        *KEY, posexplode(split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.filter(line.rlike(WORD)).select(
        struct(*KEY, "line_no").alias("place"), line
    )
    signature_columns = [
        position,
        unhex(md5(line)).alias("digest"),
        _segment_hashes(line, col("length"), max_edits),
    ]
    if max_edits and min_words:
        signature_columns.append(_half_line_hashes(line, min_words))
    signatures = materialize(
        lines.withColumn("length", F.length(line)).select(*signature_columns), "lines"
    )

    repeated_digests = (
        signatures.groupBy("digest")
        .agg(F.min(position).alias("earlier"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    exact_duplicates = null_safe_join(
        signatures.select("digest", position), repeated_digests, ["digest"], "inner"
    ).filter(position != col("earlier"))
    duplicates = exact_duplicates.select(
        position, "earlier", lit(0).alias("distance")
    ).distinct()
    if max_edits:
        is_word_level = col("by_word")
        candidate_positions = _find_candidate_lines(signatures, "segments").withColumn(
            "by_word", lit(False)
        )
        if min_words:
            candidate_positions = union_all(
                candidate_positions,
                _find_candidate_lines(signatures, "halves").withColumn(
                    "by_word", lit(True)
                ),
            )
        candidate_lines = materialize(
            prefiltered_join(lines, candidate_positions, ["place"]).distinct(),
            "suspect-lines",
        )
        near_duplicates = _find_char_edit_neighbours(
            candidate_lines.filter(~is_word_level).drop("by_word"), max_edits
        )
        if min_words:
            near_duplicates = union_all(
                near_duplicates,
                _find_word_edit_neighbours(
                    candidate_lines.filter(is_word_level).drop("by_word")
                ),
            )
        earliest_matches = near_duplicates.groupBy(position).agg(
            F.min(struct("earlier", "distance")).alias("earliest")
        )
        duplicates = union_all(
            duplicates, earliest_matches.select(position, "earliest.*")
        )
    return duplicates.select("place.*", "earlier", "distance")


def _segment_hashes(line: Column, length: Column, max_edits: int) -> Column:
    """Return blocking keys such that lines within ``max_edits`` share at least one (Li, Deng, Wang and Feng, 2011).

    If the shorter line is split into ``max_edits + 1`` segments, at least one segment is unedited. It appears
    in the longer line, shifted by no more than the number of edits on either side of it.
    """
    hashes = []
    for length_diff in range(max_edits + 1):
        shorter_length = length - length_diff
        for i in range(max_edits + 1):
            start, end = (
                floor(shorter_length * boundary / (max_edits + 1)).cast("int")
                for boundary in (i, i + 1)
            )
            for shift in range(
                max(-i, length_diff - max_edits + i),
                min(i, length_diff + max_edits - i) + 1,
            ):
                hashes.append(
                    xxhash64(
                        shorter_length,
                        lit(i),
                        substring(line, start + shift + 1, end - start),
                    )
                )
    return array(*hashes).alias("segments")


def _half_line_hashes(line: Column, min_words: int) -> Column:
    """Return blocking keys such that lines within one word edit share at least one: a half of the shorter line."""

    def hash_halves(normalized_line: Column) -> Column:
        def build_hashes(n_words: Column) -> Column:
            half_sizes = (
                floor((n_words - length_diff) / 2).cast("int") for length_diff in (0, 1)
            )
            signed_counts = (size * sign for size in half_sizes for sign in (1, -1))
            hashes = (
                xxhash64(
                    count,
                    call_function("substring_index", normalized_line, lit(" "), count),
                )
                for count in signed_counts
            )
            return when(n_words >= min_words, array_distinct(array(*hashes)))

        return let(
            octet_length(normalized_line)
            - octet_length(replace(normalized_line, lit(" ")))
            + 1,
            build_hashes,
        )

    return let(trim(regexp_replace(line, r"\s(?:\s+|(?<! ))", " ")), hash_halves).alias(
        "halves"
    )


def _find_candidate_lines(signatures: DataFrame, hashes_col: str) -> DataFrame:
    """Return the first position of each line that shares a hash in ``hashes_col`` with a different line."""
    segments = signatures.select(
        explode(hashes_col).alias("segment"), "digest", "place"
    )
    has_distinct_lines = F.min(xxhash64("digest")) != F.max(xxhash64("digest"))
    shared_segments = (
        segments.groupBy("segment")
        .agg(has_distinct_lines.alias("shared"))
        .filter("shared")
        .select("segment")
    )
    candidates = prefiltered_join(
        segments, materialize(shared_segments, "shared-segments"), ["segment"]
    )
    return materialize(
        candidates.groupBy("digest").agg(F.min("place").alias("place")).drop("digest"),
        "suspects",
    )


def _find_char_edit_neighbours(lines: DataFrame, max_edits: int) -> DataFrame:
    """Given distinct (place, line) rows, return (place, earlier, distance) rows that include each line's earliest neighbour."""
    keys = _char_deletion_keys(repartition_by_keys(lines, "place"), max_edits)
    # Lines that share a key differ only at its gaps, so the alphabet size bounds each window partition.
    candidate_pairs = keys.select(
        "place", F.min("place").over(Window.partitionBy("key")).alias("earlier")
    )
    return _verify_pairs(
        candidate_pairs,
        lines,
        _bounded_edit_distance(array("line", "earlier_line"), max_edits),
    )


def _find_word_edit_neighbours(lines: DataFrame) -> DataFrame:
    """Like ``_find_char_edit_neighbours``, but for neighbours within one word edit."""
    keys = repartition_by_keys(lines, "place").select(
        "place",
        explode_outer(let(words_of(col("line")), _word_deletion_keys)).alias("key"),
    )
    # Aggregate instead of using a window: any word can fill a gap, so the rows per key are unbounded.
    key_groups = keys.groupBy("key").agg(
        F.min("place").alias("earlier"), F.count("*").alias("n")
    )
    candidate_pairs = prefiltered_join(
        keys,
        materialize(key_groups.filter("n > 1").drop("n"), "shared-variants"),
        ["key"],
    ).drop("key")
    return _verify_pairs(
        candidate_pairs,
        lines,
        _within_one_word(array("line", "earlier_line")).cast("int"),
    )


def _verify_pairs(
    candidate_pairs: DataFrame, lines: DataFrame, distance: Column
) -> DataFrame:
    """Return (place, earlier, distance) rows for pairs whose ``line`` and ``earlier_line`` have a positive ``distance``."""
    distinct_pairs = candidate_pairs.filter(col("place") != col("earlier")).distinct()
    line_pairs = null_safe_join(
        null_safe_join(distinct_pairs, lines, ["place"]),
        lines.toDF("earlier", "earlier_line"),
        ["earlier"],
    )
    return line_pairs.select("place", "earlier", distance.alias("distance")).filter(
        "distance > 0"
    )


def _word_deletion_keys(words: Column) -> Column:
    """Hash the prefix and suffix around each gap that deletes zero or one word, in time linear in the word count."""

    def build_keys(prefix_hashes: Column, suffix_hashes: Column) -> Column:
        def hash_variants(n_deleted: int) -> Column:
            n_remaining = F.size(words) - n_deleted
            return transform(
                indices(n_remaining + 1),
                lambda i: xxhash64(prefix_hashes[i], suffix_hashes[n_remaining - i]),
            )

        return concat(hash_variants(0), hash_variants(1))

    return let(
        transform(array(words, reverse(words)), _prefix_hashes),
        lambda hashes: build_keys(hashes[0], hashes[1]),
    )


def _within_one_word(line_pair: Column) -> Column:
    def common_prefix_length(left: Column, right: Column) -> Column:
        return (
            array_position(
                array_append(
                    zip_with(left, right, lambda a, b: a.eqNullSafe(b)), False
                ),
                False,
            )
            - 1
        )

    def has_at_most_one_mismatch(left: Column, right: Column) -> Column:
        n_matching = common_prefix_length(left, right) + common_prefix_length(
            reverse(left), reverse(right)
        )
        return n_matching >= greatest(F.size(left), F.size(right)) - 1

    def is_within_one_edit(word_arrays: Column) -> Column:
        return (
            F.abs(F.size(word_arrays[0]) - F.size(word_arrays[1])) <= 1
        ) & has_at_most_one_mismatch(word_arrays[0], word_arrays[1])

    return let(transform(line_pair, words_of), is_within_one_edit)


def _char_deletion_keys(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return (place, key) rows for every placement of ``max_edits`` gaps, each deleting zero or one character.

    All gaps but the last are inserted into the line as markers. For the last gap, a variant's hash is the XOR
    of its block hashes: blocks before the gap come from the original line, and blocks after it from the line
    shifted by one character. Each variant therefore rehashes only one block, regardless of line length.
    """
    line = col("line")
    offset = col("at")
    block_index = col("n")
    for _ in range(max_edits - 1):
        gapped_lines = [
            concat(F.left(line, offset), lit(GAP), substr(line, offset + 1 + n_deleted))
            for n_deleted in (0, 1)
        ]
        lines = lines.withColumn("at", explode(indices(F.length(line) + 1)))
        lines = lines.select("place", explode(array(*gapped_lines)).alias("line"))

    def build_block_structs(original_blocks: Column, shifted_blocks: Column) -> Column:
        def attach_hashes(original_hashes: Column, shifted_hashes: Column) -> Column:
            def build_struct(shifted_block: Column, i: Column) -> Column:
                other_blocks_hash = (
                    original_hashes[i]
                    .bitwiseXOR(shifted_hashes[i + 1])
                    .bitwiseXOR(element_at(shifted_hashes, -1))
                )
                fields = {
                    "n": i,
                    "own": original_blocks[i],
                    "shifted": shifted_block,
                    "others": other_blocks_hash,
                }
                line_hash = element_at(original_hashes, -1).alias("whole")
                return struct(
                    *(value.alias(name) for name, value in fields.items()), line_hash
                )

            return transform(shifted_blocks, build_struct)

        return let(
            _prefix_hashes(original_blocks),
            lambda original_hashes: let(
                _prefix_hashes(shifted_blocks),
                lambda shifted_hashes: attach_hashes(original_hashes, shifted_hashes),
            ),
        )

    # Pad with two markers so that the gap after the last character falls inside a block.
    padded_line = concat(line, lit(2 * GAP))
    blocks = let(
        _split_into_blocks(padded_line),
        lambda original_blocks: let(
            _split_into_blocks(substr(padded_line, lit(2))),
            lambda shifted_blocks: build_block_structs(original_blocks, shifted_blocks),
        ),
    )
    gaps = lines.select("place", inline_outer(blocks)).withColumn(
        "at", explode(indices(F.length("shifted")))
    )
    edited_block_hash = xxhash64(
        block_index, concat(F.left("own", offset), substr("shifted", offset + 1))
    )
    variant_hashes = (col("whole"), col("others").bitwiseXOR(edited_block_hash))
    return gaps.select(
        "place",
        explode(
            array(
                *(
                    xxhash64(variant_hash, block_index, offset)
                    for variant_hash in variant_hashes
                )
            )
        ).alias("key"),
    )


def _bounded_edit_distance(line_pair: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance, or -1 if it exceeds ``max_edits``.

    The computation takes quadratic time, so common leading and trailing blocks are stripped first.
    """

    def strip_prefix_and_reverse(lines: Column) -> Column:
        block_matches = zip_with(
            _split_into_blocks(lines[0]),
            _split_into_blocks(lines[1]),
            lambda a, b: a.eqNullSafe(b),
        )
        start = (
            array_position(array_append(block_matches, False), False) - 1
        ) * BLOCK_CHARS + 1
        return transform(lines, lambda line: reverse(substr(line, start)))

    trimmed_pair = let(
        let(line_pair, strip_prefix_and_reverse), strip_prefix_and_reverse
    )
    return let(trimmed_pair, lambda lines: levenshtein(lines[0], lines[1], max_edits))


def _prefix_hashes(pieces: Column) -> Column:
    return prefix_scan(transform(pieces, lambda piece, i: xxhash64(i, piece)), _xor)


def _split_into_blocks(text: Column) -> Column:
    return regexp_extract_all(text, lit(f"(?s).{{1,{BLOCK_CHARS}}}"), 0)


def _xor(left: Column, right: Column) -> Column:
    return left.bitwiseXOR(right)
