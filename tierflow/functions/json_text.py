"""Strict JSON parsing on top of ``from_json``.

This module works around three ``from_json`` behaviors that are unsafe for raw data:

* It ignores anything after the first value. Each input is therefore wrapped in an envelope that
  only passes validation if the input is exactly one value.
* ``"12"`` and ``12`` are indistinguishable when read as strings. Where the type matters, every
  JSON string is first tagged with a leading space, which no other value can have.
* It converts fractional numbers to doubles. Numbers are quoted first where their exact digits
  must be preserved.
"""

import re
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    map_values,
    regexp_replace,
    replace,
    struct,
    substr,
    to_json,
    transform,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
    "maxStringLen": str(2**31 - 1),
}
_STRING_TAG = " "
_NUMBER_TAG = "#"
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
# Matches everything before the next number with a fraction or exponent that is outside a string.
_BEFORE_FLOAT_PATTERN = r'\G(?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE]))*+'


def parse_json(text: Column, data_type: str) -> Column:
    """Parse text as ``data_type``, returning null unless all of it is valid JSON for that type."""
    return get(_parse_single_value(text, data_type), 0)


def parse_object(text: Column, fields: Mapping[str, str]) -> Column:
    """Parse a JSON object into a struct with the given field names and types.

    Numbers in string fields keep their exact digits.
    """
    if names := [
        re.escape(name) for name, data_type in fields.items() if data_type == "string"
    ]:
        numeric_field_pattern = (
            rf'("(?:{"|".join(names)})"\s*+:\s*+)({_NUMBER_PATTERN})'
        )
        text = regexp_replace(text, numeric_field_pattern, '$1"$2"')
    return parse_json(text, _build_struct_ddl(fields))


def is_json(text: Column) -> Column:
    """Return true if the text is exactly one JSON value of any type."""
    return _parse_single_value(text, "string").isNotNull()


def extract_fields_as_text(text: Column, *keys: str) -> Column:
    """Extract top-level fields as a struct of strings, or null if the text is not a JSON object."""
    return parse_object(text, dict.fromkeys(keys, "string"))


def extract_string_fields(text: Column, *keys: str) -> Column:
    """Extract fields like ``extract_fields_as_text``, but return null for non-string values."""

    def untag_fields(fields: Column) -> Column:
        values = (_extract_string(fields[_STRING_TAG + key]).alias(key) for key in keys)
        return when(fields.isNotNull(), struct(*values))

    tagged_schema = _build_struct_ddl({_STRING_TAG + key: "string" for key in keys})
    return _evaluate_once(parse_json(_tag_strings(text), tagged_schema), untag_fields)


def member_types(text: Column) -> Column:
    """Return an array of (field_name, json_type) structs for a JSON object's keys.

    For duplicate keys, only the last occurrence is kept.
    """

    def deduplicate_keys(entries: Column) -> Column:
        keys, size = entries["key"], F.size(entries)
        return when(F.size(array_distinct(keys)) == size, entries).otherwise(
            F.filter(
                entries, lambda e, i: ~array_contains(F.slice(keys, i + 2, size), e.key)
            )
        )

    def describe_field(entry: Column) -> Column:
        return struct(
            _extract_string(entry["key"]).alias("field_name"),
            _json_type(entry["value"]).alias("json_type"),
        )

    entries = map_entries(parse_json(_tag_strings(text), "map<string,string>"))
    return transform(_evaluate_once(entries, deduplicate_keys), describe_field)


def extract_array_items(text: Column, key: str) -> Column:
    """Extract the items of a JSON array, or of the value under ``key``, as single-line JSON.

    A non-array value under the key is treated as a single item. Numbers keep their exact digits.
    The result is null if the text cannot be parsed or the key is missing or null.
    """
    tagged_key = _STRING_TAG + key

    def parse_items(tagged_json: Column) -> Column:
        single_item = parse_json(
            tagged_json, _build_struct_ddl({tagged_key: "string"})
        )[tagged_key]
        return coalesce(
            parse_json(tagged_json, _build_struct_ddl({tagged_key: "array<string>"}))[
                tagged_key
            ],
            parse_json(tagged_json, "array<string>"),
            _evaluate_once(
                single_item, lambda value: when(value.isNotNull(), array(value))
            ),
        )

    def serialize_item(item: Column) -> Column:
        quoted = btrim(to_json(array(_extract_string(item))), lit("[]"))
        return (
            when(item.isNull(), "null")
            .when(item.startswith(_STRING_TAG), quoted)
            .when(item.startswith(_NUMBER_TAG), substr(item, lit(2)))
            .otherwise(
                _remove_tags(regexp_replace(item, f'"{_NUMBER_TAG}([^"]*+)"', "$1"))
            )
        )

    float_pattern = rf"({_BEFORE_FLOAT_PATTERN})({_NUMBER_PATTERN})(?!\s*+:)"
    tagged_json = regexp_replace(
        _tag_strings(text), float_pattern, f'$1"{_NUMBER_TAG}$2"'
    )
    return transform(_evaluate_once(tagged_json, parse_items), serialize_item)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]


def _parse_single_value(text: Column, data_type: str) -> Column:
    """Parse exactly one JSON value into a single-element array, or return null.

    The envelope keys before and after the input contain its hash. The input cannot feasibly
    contain its own hash, so it can neither close the envelope early nor inject another one.
    """
    schema = f"body map<string, array<{data_type}>>, malformed string"

    def parse(text: Column) -> Column:
        start_key, end_key = (
            concat(lit(prefix), xxhash64(text).cast("string")) for prefix in "<>"
        )
        parts = '{"body":{"', start_key, '":[', text, '],"', end_key, '":[]}}'

        def unwrap_envelope(parsed: Column) -> Column:
            keys_match = map_keys(parsed.body) == array(start_key, end_key)
            items = get(map_values(parsed.body), 0)
            return when(
                keys_match & parsed.malformed.isNull() & (F.size(items) == 1), items
            )

        return _evaluate_once(
            from_json(concat(*map(lit, parts)), schema, _STRICT_JSON_OPTIONS),
            unwrap_envelope,
        )

    return _evaluate_once(text, parse)


def _build_struct_ddl(fields: Mapping[str, str]) -> str:
    return (
        "struct<"
        + ",".join(f"`{name}`:{data_type}" for name, data_type in fields.items())
        + ">"
    )


def _tag_strings(text: Column) -> Column:
    """Insert the string tag after every quote. After a closing quote it is harmless whitespace.

    Unicode-escaped quotes are normalized first, so that every quote is tagged and
    ``_remove_tags`` is an exact inverse.
    """
    for old, new in ((r"\\", r"\u005c"), (r"\u0022", r"\""), ('"', '"' + _STRING_TAG)):
        text = replace(text, lit(old), lit(new))
    return text


def _remove_tags(value: Column) -> Column:
    return replace(value, lit('"' + _STRING_TAG), lit('"'))


def _extract_string(value: Column) -> Column:
    return when(value.startswith(_STRING_TAG), _remove_tags(substr(value, lit(2))))


def _json_type(value: Column) -> Column:
    return (
        when(value.isNull(), "null")
        .when(value.startswith(_STRING_TAG), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"\A-?\d+\z"), "integer")
        .otherwise("float")
    )
