"""License detection by hashing normalized text, based on the SPDX license matching guidelines.

Text is normalized to remove differences with no legal significance, then hashed and joined to the
digests of known licenses. Any other change in wording prevents a match.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    lit,
    lower,
    md5,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
)

from tablescout.llm.arrays import let
from tablescout.llm.documents import (
    KEY,
    join_annotations,
    select_keyed_texts,
    materialize,
)
from tablescout.llm.known_licenses import iter_license_texts
from tablescout.session import create_local_dataframe

# Maps equivalent spellings and phrases to their canonical form.
EQUIVALENT_WORDS = {
    "acknowledgement": "acknowledgment",
    "authorisation": "authorization",
    "authorised": "authorized",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "favour": "favor",
    "https": "http",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "organisation": "organization",
    "per cent": "percent",
    "programme": "program",
    "share alike": "sharealike",
    "sub license": "sublicense",
    "sublicence": "sublicense",
    "whilst": "while",
}

_PARAGRAPH_BREAK = r"\n(?:[^\p{L}\p{N}\n]*+\n)++"
_LINE_START = r"(?m)^[^\p{L}\p{N}\n(©]*+"
_COPYRIGHT = r"(?:©|\(c\) *\d{4}|copyright:? *(?:©|\(c\)|\d|[<\[{]))(?:(?!all rights reserved|licen[cs]ed under).)*+"
_LIST_NUMBER = r"\(?[0-9a-z][.)] "
_GRANT_VERBS = "available|distributed|licensed|published|released"
_GRANT_PREFIX = (
    rf"^(?:this \p{{L}}+ is )?(?:{_GRANT_VERBS}) under (?:the terms of )?(?:the |a )?"
)
_VERSION = r" (?:version |v ?)?(\d+)(?: 0\b)?"
_RIGHTS_RESERVED = "all rights reserved "


def scan_licenses(
    docs: DataFrame, known_licenses: DataFrame | None = None
) -> DataFrame:
    """Return ``docs`` with ``licenses`` (sorted identifiers of all matches) and ``is_license_text`` columns added.

    The full text is looked up first, which determines ``is_license_text``. If it does not match, whole
    paragraphs and lines are looked up to find embedded notices and headers. All paragraphs of a license
    must be present and consecutive.

    ``known_licenses`` has (license, text) rows, as returned by ``read_licenses``, and defaults to
    ``iter_license_texts``. Null, empty and wordless texts match nothing. A text shared by two licenses
    matches both, and identical rows get the same results.
    """
    if known_licenses is None:
        known_licenses = create_local_dataframe(
            docs.sparkSession, iter_license_texts(), "license string, text string"
        )
    license_digests = materialize(
        _build_license_digests(known_licenses), "known-licenses"
    )

    parts = select_keyed_texts(docs).select(
        *KEY, posexplode(_split_into_parts(col("text"))).alias("n", "part")
    )
    # Wrap the digest in explode() so it is computed once, and not again for the join's null check.
    part_digests = parts.select(
        *KEY, "n", explode(array(_digest(canonical(col("part"))))).alias("digest")
    )
    part_matches = part_digests.join(license_digests, "digest").withColumn(
        "first", col("n") - col("place")
    )
    match_runs = part_matches.groupBy(
        *KEY, "license", "wording", "n_parts", "first"
    ).agg(collect_set("place").alias("places"))
    complete_runs_by_doc = match_runs.filter(size("places") == col("n_parts")).groupBy(
        *KEY
    )
    is_full_text_match = F.min("first") == 0
    full_text_licenses = collect_set(when(col("first") == 0, col("license")))
    matched_licenses = when(is_full_text_match, full_text_licenses).otherwise(
        collect_set("license")
    )
    matches = complete_runs_by_doc.agg(
        sort_array(matched_licenses).alias("licenses"),
        is_full_text_match.alias("whole"),
    )

    def build_output_columns(annotation: Column) -> dict[str, Column]:
        return {
            "licenses": coalesce(annotation["licenses"], array()),
            "is_license_text": annotation["whole"].eqNullSafe(True),
        }

    return join_annotations(
        docs, materialize(matches, "license-matches"), build_output_columns
    )


def read_licenses(spark: SparkSession, directory: str) -> DataFrame:
    """Read (license, text) rows from a directory with one ``<identifier>.txt`` file per license (SPDX list layout)."""
    identifier = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return spark.read.text(directory, wholetext=True).select(
        identifier.alias("license"), col("value").alias("text")
    )


def canonical(text: Column) -> Column:
    """Lowercase the text, standardize spelling, and strip punctuation, list numbers and copyright lines.

    Common notice prefixes and version formats are also normalized. "All rights reserved" is
    stripped as part of a copyright line unless it ends the text.
    """

    def normalize_spelling(padded_text: Column) -> Column:
        def replace_variant(acc: Column, replacement: tuple[str, str]) -> Column:
            return replace(acc, *(lit(f" {form} ") for form in replacement))

        has_variant = padded_text.rlike(f" (?:{'|'.join(EQUIVALENT_WORDS)}) ")
        return trim(
            when(
                has_variant,
                reduce(replace_variant, EQUIVALENT_WORDS.items(), padded_text),
            ).otherwise(padded_text)
        )

    stripped = regexp_replace(
        lower(text), f"{_LINE_START}(?:{_COPYRIGHT}|{_LIST_NUMBER})", ""
    )
    words = regexp_extract_all(
        replace(stripped, lit(" & "), lit(" and ")), lit(r"[\p{L}\p{N}]++"), 0
    )
    spelling_normalized = let(
        concat_ws(" ", lit(""), words, lit("")), normalize_spelling
    )
    phrasing_normalized = regexp_replace(
        replace(spelling_normalized, lit(_RIGHTS_RESERVED)),
        _GRANT_PREFIX,
        "licensed under ",
    )
    return regexp_replace(phrasing_normalized, _VERSION, " $1")


def _digest(form: Column) -> Column:
    return unhex(md5(form))


def _split_into_parts(text: Column) -> Column:
    """Return the full text, then its paragraphs in order (if several), then any lines that are not whole paragraphs."""

    def build_parts(paragraphs: Column) -> Column:
        text_and_paragraphs = when(
            size(paragraphs) > 1, concat(array(text), paragraphs)
        ).otherwise(paragraphs)
        return concat(text_and_paragraphs, array_except(split(text, "\n"), paragraphs))

    return let(split(text, _PARAGRAPH_BREAK), build_parts)


def _build_license_digests(known_licenses: DataFrame) -> DataFrame:
    """Return (license, wording, n_parts, place, digest) rows, hashing each text both whole and by paragraph."""
    segmentations = explode(array(array("text"), split("text", _PARAGRAPH_BREAK)))
    normalized_parts = array_remove(transform("parts", canonical), "")
    license_variants = (
        known_licenses.select("license", segmentations.alias("parts"))
        .select("license", normalized_parts.alias("forms"))
        .distinct()
    )
    return license_variants.select(
        "license",
        xxhash64("forms").alias("wording"),
        size("forms").alias("n_parts"),
        posexplode(transform("forms", _digest)).alias("place", "digest"),
    )
