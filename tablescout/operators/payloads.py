"""Ingest payloads: JSON documents ``{"items": [...]}`` that are accepted or rejected atomically."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    nullif,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from tablescout.functions.json_values import (
    as_string,
    is_string,
    get_field,
    parse_body,
    parse_objects,
)
from tablescout.operators.constraints import is_accepted
from tablescout.schemas import CRAWL_KEY, ITEM_FIELDS

REQUIRED_FIELDS = ("obj_type", "description")


def _parse_item(element: Column) -> Column:
    type_mismatches = (
        ~is_string(get_field(element, field))
        for field in ITEM_FIELDS
        if field not in REQUIRED_FIELDS
    )
    error = when(element.isNull(), "not_object")
    for field in REQUIRED_FIELDS:
        error = error.when(
            ~is_string(get_field(element, field)).eqNullSafe(True), f"bad_{field}"
        )
    error = error.when(reduce(or_, type_mismatches), "bad_optional_field")
    return struct(
        *(as_string(get_field(element, field)).alias(field) for field in ITEM_FIELDS),
        error.alias("fault"),
    )


def parse_payloads(requests: DataFrame) -> DataFrame:
    """Parse and validate each ``body``, adding three columns.

    * ``items``: each element's item fields and validation error (``fault``), or null if there is no item array.
    * ``reject_reason``: 'not_object', 'no_items', 'bad_item', or null for a valid payload.
    * ``first_bad_item``: the 1-based position of the first invalid element.
    """
    items = transform(parse_objects("body", "items", ITEM_FIELDS), _parse_item)
    first_invalid_pos = array_position(
        transform("items", lambda item: item["fault"].isNotNull()), True
    )
    no_items_reason = when(
        parse_body("body", ["items"]).isNull(), "not_object"
    ).otherwise("no_items")
    reason = when(col("items").isNull(), no_items_reason).when(
        col("first_bad_item").isNotNull(), "bad_item"
    )
    # Explode a one-element array so that downstream filters cannot inline the expression and parse the JSON again.
    return (
        requests.withColumn("items", explode(array(items)))
        .withColumn("first_bad_item", nullif(first_invalid_pos, lit(0)).cast("int"))
        .withColumn("reject_reason", reason)
    )


def accepted_count() -> Column:
    """Return the number of items in a parsed payload, or 0 if it was rejected."""
    return when(is_accepted(), size("items")).otherwise(0).cast("bigint")


def build_ingest_receipts(payloads: DataFrame) -> DataFrame:
    """Build a receipt for each parsed payload, with its accepted item count or reject reason."""
    receipt_cols = (
        is_accepted().alias("ok"),
        accepted_count().alias("n_accepted"),
        "reject_reason",
        "first_bad_item",
    )
    return payloads.select("payload_id", *receipt_cols).distinct()


def validate_items(payloads: DataFrame) -> DataFrame:
    """Explode parsed payloads into one row per item, with a 1-based ``item_seq`` and its own ``reject_reason``.

    A valid item in a rejected payload gets the reason 'bad_sibling'.
    """
    passthrough_cols = payloads.drop(
        "body", "items", "reject_reason", "first_bad_item"
    ).columns
    reason = coalesce("item.fault", when(~is_accepted(), "bad_sibling"))
    return payloads.select(
        *passthrough_cols, "reject_reason", posexplode("items").alias("index", "item")
    ).select(
        *passthrough_cols,
        (col("index") + 1).alias("item_seq"),
        *(f"item.{field}" for field in ITEM_FIELDS),
        reason.alias("reject_reason"),
    )


def extract_accepted_items(payloads: DataFrame) -> DataFrame:
    """Return the items of the parsed payloads that passed validation."""
    return validate_items(payloads.filter(is_accepted())).drop("reject_reason")


def build_payloads(batched_items: DataFrame) -> DataFrame:
    """Build one JSON ``body`` per crawl and ``batch_no``, with items in harvest order and explicit null fields."""
    sortable_item = struct(
        "namespace", "table_name", "row_seq", struct(*ITEM_FIELDS).alias("item")
    )
    document = struct(sort_array(collect_list(sortable_item))["item"].alias("items"))
    body = to_json(document, {"ignoreNullFields": "false"})
    return batched_items.groupBy(*CRAWL_KEY, "batch_no").agg(body.alias("body"))
