"""Build the answer model's input from search hits: ordered references, context lines and a prompt.

Windows and aggregations are keyed by question, so each group's size is bounded by that question's ``top_k``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    format_string,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from tablescout.functions.text import empty_to_null, null_to_empty
from tablescout.schemas import REFERENCE_FIELDS, TABLE_KEY

# English translation: answer briefly and precisely in Azerbaijani; use only this metadata; give fully
# qualified table names where needed.
DEFAULT_INSTRUCTIONS = (
    "Suala Azərbaycan dilində, qısa və dəqiq cavab yaz.\n"
    "Yalnız bu metadataya əsaslan, özündən heç nə əlavə etmə.\n"
    "Cədvəli göstərmək lazım olduqda onun tam adını kataloq.sxem.cədvəl şəklində yaz."
)
# Placeholders are the question, instructions and context. "Sual" means "Question" and "Cavab" means "Answer".
PROMPT_TEMPLATE = "Sual: %s\n%s\nMetadata:\n%s\nCavab:"
# Placeholder for a null name or description.
NULL_TEXT = "None"


def is_table() -> Column:
    """Return a predicate matching table objects. All other object types are rendered as columns."""
    return col("obj_type") == "table"


def attach_texts(hits: DataFrame, texts: DataFrame) -> DataFrame:
    """Join hits to ``texts`` to add the ``REFERENCE_FIELDS`` describing each matched object."""
    return hits.join(texts.select("text_id", *REFERENCE_FIELDS), "text_id")


def order_tables_first(hits: DataFrame) -> DataFrame:
    """Add ``position``, ordering each question's hits with tables first and then by rank."""
    window = Window.partitionBy("question_id").orderBy(~is_table(), "rank")
    return hits.withColumn("position", row_number().over(window))


def render_hits(hits: DataFrame) -> DataFrame:
    """Add each object's fully qualified name (``fq_name``) and its formatted context ``line``."""

    def fill_null(field: str) -> Column:
        return coalesce(field, lit(NULL_TEXT))

    fq_name = concat_ws(
        ".", *map(fill_null, TABLE_KEY), when(~is_table(), fill_null("column_name"))
    )
    label = when(is_table(), "- TABLE: ").otherwise("- COLUMN: ")
    data_type = null_to_empty(concat(lit(" ("), empty_to_null("data_type"), lit(")")))
    line = concat(label, "fq_name", data_type, lit(" — "), fill_null("description"))
    return hits.withColumn("fq_name", fq_name).withColumn("line", line)


def build_ranked_references(hits: DataFrame, texts: DataFrame) -> DataFrame:
    """Build user-facing references by joining hits to their metadata, ordering tables first and rendering them."""
    return render_hits(order_tables_first(attach_texts(hits, texts)))


def assemble_context(questions: DataFrame, references: DataFrame) -> DataFrame:
    """Add ``reference_ids``, ``references`` and ``context``; all three are empty for a question without hits."""
    entry = struct(
        "position", "text_id", "line", struct(*REFERENCE_FIELDS).alias("fields")
    )
    aggregated = references.groupBy("question_id").agg(
        sort_array(collect_list(entry)).alias("_entries")
    )
    entries = coalesce("_entries", array())
    columns = {
        "reference_ids": entries["text_id"],
        "references": entries["fields"],
        "context": array_join(entries["line"], "\n"),
    }
    return (
        questions.join(aggregated, "question_id", "left")
        .withColumns(columns)
        .drop("_entries")
    )


def build_prompts(
    contexts: DataFrame, instructions: str = DEFAULT_INSTRUCTIONS
) -> DataFrame:
    """Add the ``prompt`` for each question and context."""
    return contexts.withColumn(
        "prompt",
        format_string(PROMPT_TEMPLATE, "question", lit(instructions), "context"),
    )
