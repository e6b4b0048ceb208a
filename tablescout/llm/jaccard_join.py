"""Near-duplicate detection using a Chosen Path similarity join on word shingles, with exact verification.

Documents with identical shingle sets are collapsed into one set. Buckets from ``chosen_paths`` are compared
in tiles of bounded weight: sketches first select the candidate texts for each tile, which are then verified
exactly. Each pair is assigned to the first bucket its sets share, so links are counted within each tile
without materializing the pairs.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    signum,
    sort_array,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from tablescout.llm.batches import (
    to_record_batches,
    append_columns,
    iter_sorted_groups,
    iter_text_chunks,
    hash_windows,
    hash_words,
)
from tablescout.llm.chosen_paths import SKETCH_TOKENS, build_leaf_buckets
from tablescout.llm.documents import (
    KEY,
    KEY_SCHEMA,
    join_annotations,
    repartition_by_keys,
    prefiltered_join,
    select_keyed_texts,
    materialize,
    unique_column_name,
)
from tablescout.operators.graph import union_roots, merge_components
from tablescout.operators.joins import null_safe_join, top_n_per_group, union_all

SHINGLES_PER_BLOCK = 1_000_000
SETS_PER_BLOCK = 1_000
TOKENS_PER_PRODUCT = 2_048
SKETCH_MARGIN = 5

_MEMBERS = pa.schema(
    {
        "tile": pa.int64(),
        "set_id": pa.binary(),
        "side": pa.int32(),
        "earlier": pa.list_(pa.int64()),
    }
)
_LINKS = pa.schema({"node": pa.binary(), "root": pa.binary(), "n_links": pa.int64()})


def near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, recall: float = 0.999
) -> DataFrame:
    """Return ``docs`` with ``n_links``, ``class_id`` and ``is_duplicate`` columns added.

    Two rows are linked if their sets of ``words``-word shingles have a Jaccard similarity of at least
    ``threshold``. There are no false positives, and each link is found with probability at least ``recall``.
    Each connected component forms a cluster. Its first document, ordered by id (nulls first) and then by
    text hash, provides the ``class_id`` and is the only one not marked as a duplicate.

    A text shorter than ``words`` words is a single shingle. A text without words has no links. Identical
    rows are linked to each other and get the same results.
    """
    output_columns = ("n_links", "class_id", "is_duplicate")
    return join_annotations(
        docs,
        _cluster_documents(docs, words, threshold, recall),
        lambda annotation: {name: annotation[name] for name in output_columns},
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, recall: float = 0.999
) -> DataFrame:
    """Keep one unmodified row per ``near_duplicates`` cluster, even if its first document has several rows."""
    count_col = unique_column_name(docs, "n_rows")
    rank_col = unique_column_name(docs, "rank")
    representatives = _cluster_documents(docs, words, threshold, recall).where(
        ~col("is_duplicate")
    )
    unique_rows = (
        join_annotations(
            docs, representatives, lambda annotation: {count_col: annotation["n_rows"]}
        )
        .where(col(count_col) == 1)
        .drop(count_col)
    )
    repeated_docs = representatives.where("n_rows > 1")
    if repeated_docs.isEmpty():
        return unique_rows
    repeated_rows = (
        join_annotations(
            docs, repeated_docs, lambda annotation: {count_col: annotation["n_rows"]}
        )
        .where(col(count_col) > 1)
        .drop(count_col)
    )
    return union_all(
        unique_rows,
        top_n_per_group(
            repeated_rows, ["doc_id", "text"], [to_json(struct("*"))], 1, rank_col
        ).drop(rank_col),
    )


def _cluster_documents(
    docs: DataFrame, words: int, threshold: float, recall: float
) -> DataFrame:
    """Return one row per document with its key, row count and clustering results."""
    if not (words > 0 and 0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("Expected words > 0, 0 < threshold <= 1 and 0 < recall < 1")
    texts = select_keyed_texts(docs).withColumn("text", col("text").cast("binary"))
    schema = f"{KEY_SCHEMA}, set_id binary, n_shingles bigint, sketch array<int>"
    profiles = materialize(
        texts.mapInArrow(partial(_compute_sketches, words=words), schema),
        "shingle-profiles",
    )
    doc_key = struct(*KEY)
    shingle_sets = (
        profiles.where("n_shingles > 0")
        .groupBy("set_id")
        .agg(
            greatest(
                F.max("n_shingles"), lit(SHINGLES_PER_BLOCK // SETS_PER_BLOCK)
            ).alias("weight"),
            first("sketch").alias("sketch"),
            count("*").alias("copies"),
            F.min(doc_key).alias("first"),
        )
    )
    shingle_sets = materialize(shingle_sets, "shingle-sets")

    links = materialize(_links(texts, shingle_sets, words, threshold, recall), "links")
    linked_sets = null_safe_join(
        links.groupBy("node").agg(F.sum("n_links").alias("n_links")),
        merge_components(links.drop("n_links")),
        ["node"],
    )
    linked_sets = materialize(
        linked_sets.withColumnRenamed("node", "set_id"), "linked-sets"
    )
    representatives = (
        shingle_sets.join(linked_sets, "set_id")
        .groupBy("root")
        .agg(F.min("first").alias("head"))
    )
    clustered_sets = null_safe_join(
        shingle_sets.select("set_id", "copies", "first"),
        null_safe_join(linked_sets, representatives, ["root"]),
        ["set_id"],
    )
    clustered_sets = materialize(clustered_sets, "classified-sets")

    doc_counts = profiles.groupBy(*KEY, "set_id").agg(count("*").alias("n_rows"))
    clustered_docs = null_safe_join(doc_counts, clustered_sets, ["set_id"])
    representative_key = coalesce("head", "first", doc_key)
    n_links = coalesce("n_links", lit(0)) + coalesce("copies", lit(1)) - 1
    output_columns = [
        n_links.alias("n_links"),
        representative_key["doc_id"].alias("class_id"),
        (representative_key != doc_key).alias("is_duplicate"),
    ]
    return materialize(
        clustered_docs.select(*KEY, "n_rows", *output_columns), "classes"
    )


def _links(
    texts: DataFrame,
    shingle_sets: DataFrame,
    words: int,
    threshold: float,
    recall: float,
) -> DataFrame:
    """Return (node, root, n_links) rows with each set's component root and linked row count, per tile."""
    leaves = build_leaf_buckets(
        shingle_sets.select("set_id", "weight", "sketch"), threshold, recall
    )
    leaves_by_load_desc = sort_array(collect_set(struct("load", "path")), asc=False)
    bucket_assignments = materialize(
        leaves.groupBy("set_id").agg(leaves_by_load_desc.alias("leaves")), "routes"
    )

    def partition_by_tile(df: DataFrame, *columns: str) -> DataFrame:
        return repartition_by_keys(
            df.select(*_MEMBERS.names, *columns), "tile"
        ).sortWithinPartitions("tile", "set_id")

    tiled_sketches = partition_by_tile(
        _split_into_tiles(
            prefiltered_join(
                shingle_sets.select("set_id", "sketch"), bucket_assignments, ["set_id"]
            )
        ),
        "sketch",
    )
    candidates = tiled_sketches.mapInArrow(
        partial(_filter_candidates, threshold=threshold), from_arrow_schema(_MEMBERS)
    )
    tile_assignments = candidates.groupBy("set_id").agg(
        collect_list(struct("tile", "side", "earlier")).alias("seats")
    )
    candidate_keys = materialize(
        tile_assignments.join(
            shingle_sets.select("set_id", "copies", "first.*"), "set_id"
        ),
        "wanted-texts",
    )
    candidate_texts = prefiltered_join(texts, candidate_keys, KEY).dropDuplicates(
        ["set_id"]
    )
    tiled_texts = partition_by_tile(
        candidate_texts.select("set_id", "copies", "text", inline("seats")),
        "copies",
        "text",
    )
    return tiled_texts.mapInArrow(
        partial(_verify_candidates, words=words, threshold=threshold),
        from_arrow_schema(_LINKS),
    )


def _split_into_tiles(bucketed_sets: DataFrame) -> DataFrame:
    """Split each bucket into blocks, with one tile per block (``side`` 0) and per block pair (sides -1 and 1)."""
    members = bucketed_sets.select("*", posexplode("leaves").alias("n", "leaf"))
    n_blocks = ceil(col("leaf.load") / SHINGLES_PER_BLOCK)
    own_block = pmod(xxhash64("set_id"), n_blocks)
    other_block = col("other")
    return members.withColumn(
        "other", explode(sequence(lit(0), n_blocks - 1))
    ).withColumns(
        {
            "tile": xxhash64(
                "leaf.path",
                least(own_block, other_block),
                greatest(own_block, other_block),
            ),
            "side": signum(own_block - other_block).cast("int"),
            "earlier": F.slice("leaves.path", 1, col("n")),
        }
    )


def hash_shingles(text: bytes, words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the text's ``words``-word shingles."""
    word_hashes = hash_words(text)
    if not len(word_hashes):
        return word_hashes
    shingle_hashes = np.sort(
        hash_windows(word_hashes, range(min(words, len(word_hashes))))
    )
    return shingle_hashes[np.append(True, shingle_hashes[1:] != shingle_hashes[:-1])]


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], words: int
) -> Iterator[pa.RecordBatch]:
    multipliers = (
        np.random.default_rng(0).integers(
            1 << 32, size=(SKETCH_TOKENS, 1), dtype=np.uint32
        )
        | 1
    )

    def compute_minhash(tokens: np.ndarray) -> np.ndarray:
        """Rank tokens by their permuted low 32 bits and return the high 32 bits of each permutation's minimum."""
        if not len(tokens):
            return np.zeros(SKETCH_TOKENS, np.int32)
        low_bits = tokens.astype(np.uint32)
        chunk_size = max(1, (1 << 17) // len(tokens))
        min_indices = [
            (multipliers[start : start + chunk_size] * low_bits).argmin(axis=1)
            for start in range(0, SKETCH_TOKENS, chunk_size)
        ]
        return (tokens[np.concatenate(min_indices)] >> 32).astype(np.int32)

    for keys, texts in iter_text_chunks(batches):
        shingle_sets = [hash_shingles(text, words) for text in texts]
        offsets = np.arange(len(shingle_sets) + 1, dtype=np.int32) * SKETCH_TOKENS
        yield append_columns(
            keys,
            set_id=pa.array([xxh3_128_digest(tokens) for tokens in shingle_sets]),
            n_shingles=pa.array([len(tokens) for tokens in shingle_sets]),
            sketch=pa.ListArray.from_arrays(
                offsets,
                np.concatenate([compute_minhash(tokens) for tokens in shingle_sets]),
            ),
        )


def _filter_candidates(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Keep tile members with a sketch similarity at most ``SKETCH_MARGIN`` standard deviations below ``threshold``."""
    min_overlap = SKETCH_TOKENS * threshold - SKETCH_MARGIN * math.sqrt(
        SKETCH_TOKENS * threshold * (1 - threshold)
    )

    def iter_candidates() -> Iterator[tuple]:
        for tile in iter_sorted_groups(batches):
            _, _, sides, earlier, sketches = zip(*tile)
            pair_mask = _assigned_pairs_mask(sides, earlier)
            if pair_mask.any():
                tokens = np.array(sketches, np.int64) * SKETCH_TOKENS + np.arange(
                    SKETCH_TOKENS
                )
                pair_mask &= _intersection_sizes(tokens) >= min_overlap
                yield from (tile[i][:-1] for i in np.flatnonzero(pair_mask.any(axis=1)))

    return to_record_batches(iter_candidates(), _MEMBERS)


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], words: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    def iter_links() -> Iterator[tuple]:
        for tile in iter_sorted_groups(batches):
            _, set_ids, sides, earlier, row_counts, texts = zip(*tile)
            shingle_sets = [hash_shingles(text, words) for text in texts]
            sizes = np.array([len(tokens) for tokens in shingle_sets], np.int32)
            overlaps = _intersection_sizes(shingle_sets)
            adjacency = _assigned_pairs_mask(sides, earlier) & (
                overlaps / (sizes[:, None] + sizes - overlaps) >= threshold
            )
            n_links = adjacency @ np.array(row_counts)
            roots = union_roots(np.arange(len(tile)), *np.nonzero(np.triu(adjacency)))
            yield from (
                (set_ids[i], set_ids[roots[i]], n_links[i])
                for i in np.flatnonzero(n_links)
            )

    return to_record_batches(iter_links(), _LINKS)


def _assigned_pairs_mask(
    sides: Sequence[int], earlier: Sequence[np.ndarray]
) -> np.ndarray:
    """Return a mask of the pairs this tile must compare: those that share no earlier bucket.

    In a two-block tile, only pairs on opposite sides are included.
    """
    side_ids = np.array(sides) if sides[0] else np.arange(len(sides))
    return (side_ids[:, None] != side_ids) & (_intersection_sizes(earlier) == 0)


def _intersection_sizes(token_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes using matrix products over the tokens that occur in multiple sets.

    Only the off-diagonal entries are meaningful.
    """
    overlaps = np.zeros((len(token_sets), len(token_sets)), np.int32)
    tokens = np.concatenate(token_sets)
    order = tokens.argsort()
    equals_previous = np.zeros(len(tokens) + 1, bool)
    equals_previous[1:-1] = tokens[order[1:]] == tokens[order[:-1]]
    is_shared = equals_previous[1:] | equals_previous[:-1]
    if not is_shared.any():
        return overlaps
    row_indices = np.repeat(
        np.arange(len(token_sets)), [len(token_set) for token_set in token_sets]
    )[order[is_shared]]
    col_indices = (~equals_previous[:-1][is_shared]).cumsum() - 1
    for col_start in range(0, col_indices[-1] + 1, TOKENS_PER_PRODUCT):
        start, end = col_indices.searchsorted(
            (col_start, col_start + TOKENS_PER_PRODUCT)
        )
        incidence = np.zeros(
            (len(token_sets), col_indices[end - 1] - col_start + 1), np.float32
        )
        incidence[row_indices[start:end], col_indices[start:end] - col_start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return overlaps
