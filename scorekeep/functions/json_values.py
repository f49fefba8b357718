"""Strict, typed access to JSON stored in VARIANT columns.

Spark's variant casts are permissive: "3.5" and true are both coerced to numbers, and any value can
be cast to a string. These getters return null unless the value has the requested JSON type.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    lit,
    map_concat,
    map_filter,
    parse_json,
    schema_of_variant,
    substring,
    to_json,
    to_variant_object,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

_END_SENTINEL = secrets.token_hex(8)

# Maps the first three letters of a variant's Spark type to its JSON type.
_KINDS = {
    "STR": "string",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "VOI": "null",
    "OBJ": "object",
}


def parse_with_sentinel(text: Column) -> Column:
    """Parse `text` as the first element of an array whose second element is a random sentinel.

    Spark's parser rejects trailing commas, NaN and duplicate keys, but ignores anything after the
    first value. The sentinel is the second element only if `text` is exactly one JSON value, which
    `enclosed_value` verifies.
    """
    return try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))


def enclosed_value(enclosed: Column) -> Column:
    """Unwrap the output of `parse_with_sentinel`, or return null if it was not strict JSON."""
    return when(
        string_at(enclosed, "$[1]") == _END_SENTINEL, value_at(enclosed, "$[0]")
    )


def value_at(variant: Column, path: str) -> Column:
    """Return the variant at `path`, or null if the path does not exist."""
    return try_variant_get(variant, path, "variant")


def string_at(variant: Column, path: str) -> Column:
    """Return the string at `path`. Strings are the only JSON values that Spark casts to binary."""
    return try_variant_get(variant, path, "binary").cast("string")


def number_at(variant: Column, path: str) -> Column:
    """Return the number at `path` as a double. No other type's JSON text parses as a number."""
    return to_json(value_at(variant, path)).try_cast("double")


def integer_at(variant: Column, path: str, integer_type: str) -> Column:
    """Return the value at `path` if it is an integer literal that fits `integer_type`."""
    is_integer = schema_of_variant(value_at(variant, path)) == "BIGINT"
    return when(is_integer, try_variant_get(variant, path, integer_type))


def field_of(variant: Column, key: str, data_type: str) -> Column:
    """Return the field `key` of a JSON object as a string, double, int or bigint."""
    if data_type == "string":
        return string_at(variant, f"$.{key}")
    if data_type == "double":
        return number_at(variant, f"$.{key}")
    return integer_at(variant, f"$.{key}", data_type)


def elements_at(variant: Column, path: str) -> Column:
    """Return the JSON array at `path` as an array of variants."""
    return try_variant_get(variant, path, "array<variant>")


def members(variant: Column) -> Column:
    """Return a JSON object's fields as a map of variants, or null for any other type."""
    return try_variant_get(variant, "$", "map<string,variant>")


def kind_of(variant: Column) -> Column:
    """Return the JSON type name: string, number, boolean, null, array or object."""
    type_map = create_map(*[lit(item) for pair in _KINDS.items() for item in pair])
    json_type = try_element_at(type_map, substring(schema_of_variant(variant), 1, 3))
    return when(elements_at(variant, "$").isNotNull(), "array").otherwise(json_type)


def with_member(variant: Column, key: str, value: Column) -> Column:
    """Set the field `key` of a JSON object to the variant `value`, preserving other fields."""
    other_fields = map_filter(members(variant), lambda name, _: name != key)
    replacement = create_map(lit(key), coalesce(value, parse_json(lit("null"))))
    return to_variant_object(map_concat(other_fields, replacement))
