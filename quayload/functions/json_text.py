"""Parse JSON text with a declared schema, distinguishing type mismatches from syntax errors.

On a type mismatch ``from_json`` nulls only the affected value, which is what loads need. However,
it also tolerates some syntax errors and returns a partial result as if it were complete. Records
flagged as corrupt therefore get a second, syntax-only pass. Valid records are parsed only once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    forall,
    from_json,
    lit,
    map_from_arrays,
    map_values,
    regexp_replace,
    schema_of_variant,
    struct,
    substring,
    try_element_at,
    try_parse_json,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from quayload.functions.evaluation import bind_once
from quayload.functions.times import STRICT_DATE_OPTIONS

CORRUPT_RECORD_COLUMN = "_rejected_text"
NOT_AN_OBJECT = "not_an_object"
BAD_FIELD = "bad_field"

_LEADING_BOM_AND_WHITESPACE = r"\A\x{FEFF}?[ \t\r\n]*"
# Maps Spark variant type name prefixes to JSON type names. All other types are numbers.
_JSON_TYPES_BY_PREFIX = {
    "STRI": "string",
    "BOOL": "boolean",
    "VOID": "null",
    "OBJE": "object",
    "ARRA": "array",
}


def try_decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8; null if they are invalid."""
    return try_validate_utf8(data.cast("string"))


def with_corrupt_record_field(schema: StructType) -> StructType:
    """Append the corrupt record field, where Spark stores text it could not fully parse."""
    return StructType(
        [*schema.fields, StructField(CORRUPT_RECORD_COLUMN, StringType())]
    )


def is_json_object(text: Column) -> Column:
    """Check whether text is a well-formed JSON object, without materializing its values."""
    return _with_parsed(text, StructType(), _is_fully_parsed)


def is_json_document(text: Column) -> Column:
    """Check whether text is a well-formed JSON object or array."""
    return is_json_object(_wrap_in_envelope(text))


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse one JSON object into a struct of ``fault`` and ``payload``.

    ``fault`` is null for a valid object. It is `BAD_FIELD` if a declared field at any depth has
    the wrong type, in which case only that field is null. It is `NOT_AN_OBJECT` if the text is
    not a well-formed object, in which case the payload is null.
    """

    def classify(parsed: Column) -> Column:
        payload = parsed.dropFields(CORRUPT_RECORD_COLUMN)
        return (
            when(_is_fully_parsed(parsed), _parse_result(None, payload))
            .when(
                is_json_object(parsed[CORRUPT_RECORD_COLUMN]),
                _parse_result(BAD_FIELD, payload),
            )
            .otherwise(_parse_result(NOT_AN_OBJECT, lit(None)))
        )

    return _with_parsed(text, schema, classify)


def parse_records(
    text: Column, record_type: DataType, options: Mapping[str, str] | None = None
) -> Column:
    """Parse a JSON object or array of objects into an array of records; null if it is neither."""

    def extract_records(parsed: Column) -> Column:
        return when(
            _is_fully_parsed(parsed) | is_json_object(parsed[CORRUPT_RECORD_COLUMN]),
            parsed["records"],
        )

    envelope_schema = StructType([StructField("records", ArrayType(record_type))])
    return _with_parsed(
        _wrap_in_envelope(text), envelope_schema, extract_records, options
    )


def json_type_name(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, object or array."""
    type_prefix = substring(schema_of_variant(value), 1, 4)
    json_types = map_from_arrays(
        lit(list(_JSON_TYPES_BY_PREFIX)), lit(list(_JSON_TYPES_BY_PREFIX.values()))
    )
    return coalesce(try_element_at(json_types, type_prefix), lit("number"))


def parse_variant_map(text: Column) -> Column:
    """Parse a JSON object into a map of variants; null for any other text."""
    return try_parse_json(text).try_cast("map<string,variant>")


def parse_string_map(text: Column) -> Column:
    """Parse a JSON object of strings into a map; any other text yields an empty map."""
    variant_map = parse_variant_map(text)
    all_strings = forall(
        map_values(variant_map), lambda value: json_type_name(value) == "string"
    )
    string_map = when(all_strings, variant_map.cast("map<string,string>"))
    return coalesce(string_map, create_map().cast("map<string,string>"))


def _with_parsed(
    text: Column,
    schema: StructType,
    func: Callable[[Column], Column],
    options: Mapping[str, str] | None = None,
) -> Column:
    parser_options = {
        **STRICT_DATE_OPTIONS,
        **(options or {}),
        "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    }
    return bind_once(
        from_json(text, with_corrupt_record_field(schema), parser_options), func
    )


def _wrap_in_envelope(text: Column) -> Column:
    """Wrap a document as ``{"records": [...]}``; Spark reports parse errors only for objects."""
    starts_with_bracket = text.startswith("{") | text.startswith("[")
    body = when(starts_with_bracket, text).otherwise(
        regexp_replace(text, _LEADING_BOM_AND_WHITESPACE, "")
    )
    wrapped_object = concat(lit('{"records":['), body, lit("]}"))
    wrapped_array = concat(lit('{"records":'), body, lit("}"))
    return when(body.startswith("{"), wrapped_object).when(
        body.startswith("["), wrapped_array
    )


def _is_fully_parsed(parsed: Column) -> Column:
    return parsed.isNotNull() & parsed[CORRUPT_RECORD_COLUMN].isNull()


def _parse_result(error_code: str | None, payload: Column) -> Column:
    return struct(
        lit(error_code).cast("string").alias("fault"), payload.alias("payload")
    )
