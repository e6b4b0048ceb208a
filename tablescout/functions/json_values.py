"""Strict parsing of JSON request bodies with ``from_json``.

Validation must distinguish ``"5"`` from ``5`` and reject trailing content, but ``from_json``
parses both values to the same string and ignores anything after the document. The variant type is
not an option because it rejects duplicate keys. Instead, every string in a body, including keys, is
prefixed with a one-letter tag before parsing. A *tagged value* is null for JSON null or a missing key,
the tag plus the decoded text for a string, and JSON text otherwise. Duplicate keys resolve to the last value.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    substr,
    transform,
    when,
)

# No JSON number, literal, array or object starts with this letter.
_STRING_TAG = "s"
_STRING_LITERAL = r'(?s)"([^"\\]*+(?:\\.[^"\\]*+)*+"?)'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def _tagged_fields_ddl(keys: Sequence[str]) -> str:
    return ", ".join(f"{_STRING_TAG}{key}: string" for key in keys)


def parse_body(body: Column | str, keys: Sequence[str]) -> Column:
    """Parse ``keys`` from a body for use with ``get_field``. Return null unless the body is a single JSON object."""
    return _parse_json_object(body, _tagged_fields_ddl(keys))


def parse_objects(body: Column | str, array_key: str, keys: Sequence[str]) -> Column:
    """Parse ``keys`` from each element of the array under ``array_key``, for use with ``get_field``.

    Non-object elements become null. The result is null unless the body is a single object containing that array.
    """
    # Bodies that match the expected schema parse in one pass. Others fall back to parsing one level at a time.
    fast_path = get_field(
        _parse_json_object(
            body, f"{_STRING_TAG}{array_key}: array<struct<{_tagged_fields_ddl(keys)}>>"
        ),
        array_key,
    )
    elements = from_json(
        get_field(parse_body(body, [array_key]), array_key), "array<string>"
    )
    return coalesce(
        fast_path, transform(elements, lambda element: _as_object(element, keys))
    )


def _parse_json_object(body: Column | str, fields_ddl: str) -> Column:
    tagged = regexp_replace(body, _STRING_LITERAL, f'"{_STRING_TAG}$1')
    # The untagged sentinel key "end" cannot occur in a body, so reaching it proves there is no trailing content.
    wrapped = concat(lit('{"parts": ['), tagged, lit(', {"end": true}]}'))
    schema = (
        f"struct<parts: array<struct<{fields_ddl}, end: boolean>>, malformed: string>"
    )

    def unwrap_object(envelope: Column) -> Column:
        return when(
            envelope["malformed"].isNull() & get(envelope["parts"], 1)["end"],
            get(envelope["parts"], 0),
        )

    # Bind the parsed envelope to a lambda variable so that it is evaluated only once.
    return transform(
        array(from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), unwrap_object
    )[0]


def get_field(parsed: Column, key: str) -> Column:
    """Return the tagged value for ``key`` in a parsed object."""
    return parsed[_STRING_TAG + key]


def is_string(value: Column) -> Column:
    """Return whether a tagged value is a JSON string, or null if the value is null or missing."""
    return value.startswith(_STRING_TAG)


def as_string(value: Column) -> Column:
    """Return the decoded text of a tagged value, or null if it is not a string."""
    return when(is_string(value), substr(value, lit(2)))


def _as_object(value: Column, keys: Sequence[str]) -> Column:
    return when(
        value.startswith("{"), from_json(value, f"struct<{_tagged_fields_ddl(keys)}>")
    )
