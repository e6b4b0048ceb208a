"""Information-theoretic PII sanitization (Sánchez and Batet, "C-sanitized", 2016) using DataFrame functions.

The protected entities are the identifiers found by the detectors. Redacting them is not enough if
another term, such as a rare name, can re-identify one of them. A term t discloses the fraction
``PMI(c; t) / IC(c)`` of an entity c, where ``IC(c) = -log p(c)`` is the entity's information content
and ``PMI(c; t) = log p(c | t) / p(c)``. All probabilities are estimated from counts over the whole corpus.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    countDistinct,
    element_at,
    explode,
    explode_outer,
    flatten,
    greatest,
    inline,
    length,
    lit,
    log,
    lower,
    map_from_entries,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    to_json,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tablescout.llm.arrays import indices, let, prefix_scan
from tablescout.llm.documents import (
    KEY,
    join_annotations,
    repartition_by_keys,
    prefiltered_join,
    select_keyed_texts,
    materialize,
    text_or_empty,
)
from tablescout.llm.identifiers import (
    DETECTORS,
    Detector,
    find_identifiers,
    label_matches,
    find_match_spans,
)
from tablescout.operators.joins import null_safe_join

TERM = r"[\p{L}\p{N}\p{M}]++"
STEM_CHARS = 3
SHINGLE_TERMS = 3
MINHASH_BANDS = 16
MINHASHES_PER_BAND = 2
REMOVED = "[removed]"
# Broadcast the per-document replacements up to this size to avoid shuffling the corpus.
MAX_BROADCAST_BYTES = 32 << 20


class SanitizationPolicy(NamedTuple):
    """Settings for which entities are protected and how much of one a term may disclose.

    A term co-occurs with an entity if it is within ``reach`` characters of it. Near-duplicates are not
    independent evidence, so documents with a full-text Jaccard similarity of at least ``copy_similarity``
    count as one supporting document (a witness). A term needs a support of at least ``min_witnesses``.
    """

    detectors: Sequence[Detector] = DETECTORS
    max_disclosure: float = 0.9
    min_witnesses: int = 2
    reach: int = 300
    copy_similarity: float = 0.7


def sanitize(
    docs: DataFrame, policy: SanitizationPolicy = SanitizationPolicy()
) -> DataFrame:
    """Return ``docs`` with ``spans`` (start, end, kind, replacement) and the redacted text in ``sanitized``.

    Span offsets are in code points, end exclusive. Spans are ordered by start, then by detector, with
    terms last. An identifier is replaced by its kind in brackets. Every occurrence of a disclosing term is
    generalized to its prefix, or removed if it is too short or the prefix also discloses too much. When
    spans overlap, the first span's replacement covers them all. Null or empty text has no spans and is
    sanitized to an empty string. Duplicate rows get identical results.
    """
    risky_terms = materialize(
        disclosing_terms(docs, policy).select("term"), "disclosing-terms"
    )
    risky_stems = risky_terms.select(
        col("term").alias("stem"), lit(True).alias("stem_discloses")
    )
    terms_with_stems = null_safe_join(
        risky_terms.withColumn("stem", _stem(col("term"))), risky_stems, ["stem"]
    )
    replacement = coalesce(
        when(col("stem_discloses").isNull(), col("stem")), lit(REMOVED)
    )
    replacements = materialize(
        terms_with_stems.select("term", replacement.alias("replacement")),
        "replacements",
    )

    matched_terms = prefiltered_join(
        select_keyed_texts(docs).select(
            *KEY, explode(_extract_terms(col("text"))).alias("term")
        ),
        replacements,
        ["term"],
    )
    annotations = matched_terms.groupBy(*KEY).agg(
        map_from_entries(collect_set(struct("term", "replacement"))).alias("terms")
    )
    annotations = materialize(annotations, "terms-by-document")
    if (
        annotations.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES:
        annotations = broadcast(annotations)
    annotated_docs = join_annotations(
        docs,
        annotations,
        lambda annotation: {
            "spans": _spans(text_or_empty(), annotation["terms"], policy.detectors)
        },
    )
    return annotated_docs.withColumn(
        "sanitized", _apply_replacements(text_or_empty(), col("spans"))
    )


def disclosing_terms(
    docs: DataFrame, policy: SanitizationPolicy = SanitizationPolicy()
) -> DataFrame:
    """Return (term, disclosure) rows for lowercase terms and stems that exceed ``max_disclosure`` for any entity."""

    def count_and_filter_support(df: DataFrame, *group_keys: str) -> DataFrame:
        per_doc = df.select(*group_keys, *KEY, "witness").distinct()
        counts = per_doc.groupBy(*group_keys).agg(
            countDistinct("witness").alias("witnesses"), count("*").alias("n")
        )
        return counts.filter(col("witnesses") >= policy.min_witnesses)

    mentions = materialize(_extract_mentions(docs, policy), "mentions")
    text_counts = mentions.groupBy("entity").agg(countDistinct("text_hash").alias("n"))
    recurring_entities = text_counts.filter(col("n") >= policy.min_witnesses).select(
        "entity"
    )
    mentions = materialize(
        null_safe_join(mentions, recurring_entities, ["entity"], "inner"),
        "recurring-mentions",
    )
    texts = prefiltered_join(
        select_keyed_texts(docs).drop("doc_id"),
        mentions.select("text_hash").distinct(),
        ["text_hash"],
    ).distinct()
    canonical_mapping = _map_to_canonical_texts(
        materialize(texts, "mentioning-texts"), policy.copy_similarity
    )
    mentions = null_safe_join(mentions, canonical_mapping, ["text_hash"]).withColumn(
        "witness", coalesce("original", "text_hash")
    )

    entities = count_and_filter_support(mentions, "entity").select(
        "entity", col("witnesses").alias("n_entity")
    )
    context_terms = null_safe_join(mentions, entities, ["entity"], "inner").withColumn(
        "term", explode(_extract_terms_and_stems(col("nearby")))
    )
    cooccurrences = materialize(
        count_and_filter_support(context_terms, "entity", "n_entity", "term"),
        "entity-terms",
    )

    candidate_terms = materialize(
        cooccurrences.select("term").distinct(), "candidate-terms"
    )
    doc_frequencies = (
        select_keyed_texts(docs)
        .select(explode(_extract_terms_and_stems(col("text"))).alias("term"))
        .groupBy("term")
        .count()
    )
    pair_stats = null_safe_join(
        cooccurrences,
        prefiltered_join(doc_frequencies, candidate_terms, ["term"]),
        ["term"],
        "inner",
    )

    term_support = greatest(col("count") - col("n"), lit(0)) + col("witnesses")
    prior = col("n_entity") / max(docs.count(), 1)
    disclosure = try_divide(log(col("witnesses") / term_support / prior), -log(prior))
    term_scores = pair_stats.groupBy("term").agg(F.max(disclosure).alias("disclosure"))
    return term_scores.filter(col("disclosure") > policy.max_disclosure)


def _map_to_canonical_texts(texts: DataFrame, min_similarity: float) -> DataFrame:
    """Map near-duplicates among distinct (text_hash, text) rows to a canonical text, as (text_hash, original) rows.

    Each text is compared only with the lowest-hash text in each of its MinHash LSH buckets, which avoids an
    all-pairs comparison in large buckets. Candidates are verified by exact Jaccard similarity, so there may
    be rare false negatives but no false positives.
    """
    text_hash = col("text_hash")
    canonical_hash = col("original")

    def hash_band(band_index: int) -> Column:
        seeds = range(
            band_index * MINHASHES_PER_BAND, (band_index + 1) * MINHASHES_PER_BAND
        )
        return xxhash64(*(F.min(xxhash64("shingle", lit(seed))) for seed in seeds))

    def jaccard(shingle_sets: Column) -> Column:
        return size(array_intersect(shingle_sets[0], shingle_sets[1])) / size(
            array_union(shingle_sets[0], shingle_sets[1])
        )

    shingles = repartition_by_keys(texts, "text_hash").select(
        text_hash, explode_outer(_shingle_hashes(col("text"))).alias("shingle")
    )
    sketches = shingles.groupBy(text_hash).agg(
        array(*map(hash_band, range(MINHASH_BANDS))).alias("bands")
    )
    bands = materialize(sketches, "sketches").select(
        text_hash, explode("bands").alias("band")
    )
    representatives = bands.groupBy("band").agg(F.min(text_hash).alias("original"))
    candidates = (
        null_safe_join(bands, representatives, ["band"])
        .filter(text_hash != canonical_hash)
        .select(text_hash, canonical_hash)
        .distinct()
    )
    text_pairs = null_safe_join(
        null_safe_join(candidates, texts, ["text_hash"]),
        texts.toDF("original", "other"),
        ["original"],
    )
    is_similar = (
        let(transform(array("text", "other"), _shingle_hashes), jaccard)
        >= min_similarity
    )
    edges = (
        repartition_by_keys(text_pairs, "text_hash")
        .groupBy(text_hash)
        .agg(F.min(when(is_similar, canonical_hash)).alias("original"))
    )
    edges = materialize(edges.filter(canonical_hash.isNotNull()), "copies")
    while True:
        two_hop_edges = null_safe_join(
            edges, edges.toDF("original", "further"), ["original"]
        )
        if two_hop_edges.filter(col("further").isNotNull()).isEmpty():
            return edges
        edges = materialize(
            two_hop_edges.select(
                text_hash, coalesce("further", canonical_hash).alias("original")
            ),
            "copies",
        )


def _shingle_hashes(text: Column) -> Column:
    """Return the distinct hashes of all shingles of ``SHINGLE_TERMS`` terms. A shorter text forms a single shingle."""

    def hash_shingles(terms: Column) -> Column:
        starts = indices(greatest(size(terms) - SHINGLE_TERMS + 1, lit(1)))
        return transform(
            starts, lambda start: xxhash64(F.slice(terms, start + 1, SHINGLE_TERMS))
        )

    return array_distinct(
        let(regexp_extract_all(lower(text), lit(TERM), 0), hash_shingles)
    )


def _extract_terms(text: Column) -> Column:
    return array_distinct(
        transform(regexp_extract_all(text, lit(TERM), 0), lambda term: lower(term))
    )


def _stem(term: Column) -> Column:
    """Generalize a term to its first ``STEM_CHARS`` characters plus ``*``, or return null if it is too short."""
    return when(
        length(term) > STEM_CHARS, concat(substring(term, 1, STEM_CHARS), lit("*"))
    )


def _extract_terms_and_stems(text: Column) -> Column:
    """Return the distinct terms of a text followed by their distinct stems."""
    return let(
        _extract_terms(text),
        lambda terms: concat(
            terms, array_compact(array_distinct(transform(terms, _stem)))
        ),
    )


def _extract_mentions(docs: DataFrame, policy: SanitizationPolicy) -> DataFrame:
    """Return one row per detected identifier, with its hash in ``entity`` and whole-word context in ``nearby``."""
    text = col("text")
    padding = lit(" " * policy.reach)

    def build_mentions(spans: Column) -> Column:
        def build_mention(span: Column, chars: Column) -> Column:
            left_context = array_join(
                F.slice(chars, span["start"].cast("int") + 1, policy.reach), ""
            )
            right_context = array_join(
                F.slice(
                    chars, span["end"].cast("int") + policy.reach + 1, policy.reach
                ),
                "",
            )
            return struct(
                xxhash64(span["kind"], lower(span["value"])).alias("entity"),
                regexp_replace(
                    concat_ws(" ", left_context, right_context),
                    rf"^{TERM}|{TERM}\z",
                    "",
                ).alias("nearby"),
            )

        padded_chars = split(concat(padding, text, padding), "")
        return when(
            size(spans) > 0,
            let(
                padded_chars,
                lambda chars: transform(spans, lambda span: build_mention(span, chars)),
            ),
        )

    return select_keyed_texts(docs).select(
        *KEY, inline(let(find_identifiers(text, policy.detectors), build_mentions))
    )


def _spans(text: Column, replacements: Column, detectors: Sequence[Detector]) -> Column:
    def lookup_replacement(match: Column) -> Column:
        return try_element_at(replacements, lower(match["value"]))

    def add_replacement(span: Column) -> Column:
        placeholder = concat(lit("["), span["kind"], lit("]"))
        replacement = when(span["order"] < len(detectors), placeholder).otherwise(
            lookup_replacement(span)
        )
        return span.dropFields("order", "value").withField("replacement", replacement)

    term_spans = F.filter(
        find_match_spans(text, TERM),
        lambda match: lookup_replacement(match).isNotNull(),
    )
    term_spans = when(
        replacements.isNotNull(), label_matches(term_spans, "term", len(detectors))
    )
    spans = flatten(array_compact(array(find_identifiers(text, detectors), term_spans)))
    return transform(sort_array(spans), add_replacement)


def _apply_replacements(text: Column, spans: Column) -> Column:
    def redact(chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(
                F.slice(chars, start.cast("int") + 1, (end - start).cast("int")), ""
            )

        def build_segment(span: Column, i: Column) -> Column:
            start = span["start"]
            return when(
                start >= max_ends[i],
                concat(slice_text(max_ends[i], start), span["replacement"]),
            )

        return concat(
            array_join(transform(spans, build_segment), ""),
            slice_text(element_at(max_ends, -1), size(chars)),
        )

    running_max_ends = prefix_scan(spans["end"], greatest)
    redacted_text = let(
        split(text, ""),
        lambda chars: let(running_max_ends, lambda max_ends: redact(chars, max_ends)),
    )
    return when(size(spans) > 0, redacted_text).otherwise(text)
