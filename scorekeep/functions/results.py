"""Expressions for parsing nested evaluation results and selecting their winners.

A result is `{"win_model": name, "eval": [entry, ...]}`. Entries are ranked by highest `avg`, with
ties broken by lowest `std`, then lowest `task_duration_sec`, then earliest position in the array.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    array_position,
    array_size,
    coalesce,
    get,
    lit,
    size,
    sort_array,
    struct,
    substring_index,
    to_variant_object,
    transform,
    when,
)

from scorekeep.functions.json_values import elements_at, field_of, string_at
from scorekeep.model import ENTRY_FIELDS, SCORE_RANGE, STATISTICS

RANKING_FIELDS = ("model_name", "avg", "std", "task_duration_sec")
ENTRY_TYPES = {
    "model_name": "string",
    **dict.fromkeys(STATISTICS, "double"),
    "task_duration_sec": "int",
}

# The standard layout written by evaluation runs: fixed keys in a fixed order, with simple literals.
_NAME_PATTERN = r'"[^"\\\x00-\x1f]{0,200}+"'
_VALUE_PATTERNS = {
    "string": _NAME_PATTERN,
    "double": r"\d(?:\.\d{1,20}+)?+",
    "int": r"[1-9]\d{0,8}+",
}
_MEMBERS_PATTERN = ", ?".join(
    f'"{field}": ?{_VALUE_PATTERNS[ENTRY_TYPES[field]]}' for field in ENTRY_FIELDS
)
_ENTRY_PATTERN = rf"\{{{_MEMBERS_PATTERN}\}}"
_STANDARD_LAYOUT_PATTERN = rf'\A\{{"win_model": ?{_NAME_PATTERN}, ?"eval": ?\[{_ENTRY_PATTERN}(?:, ?{_ENTRY_PATTERN})*+\]\}}\z'


def has_standard_layout(text: Column) -> Column:
    """Check for the standard layout, which guarantees strict JSON with correctly typed fields."""
    return text.rlike(_STANDARD_LAYOUT_PATTERN)


def extract_standard_winner(text: Column) -> Column:
    """Extract the winner, the second quoted string, from text that passes `has_standard_layout`."""
    return substring_index(substring_index(text, '"', 4), '"', -1)


def build_entries_ddl(field_types: Mapping[str, str] = ENTRY_TYPES) -> str:
    """Build the DDL schema for an array of entries with the given field types."""
    return f"array<struct<{', '.join(f'{field}: {data_type}' for field, data_type in field_types.items())}>>"


def declared_winner(result: Column) -> Column:
    """Return the winner declared in the VARIANT `result`, without validating it."""
    return string_at(result, "$.win_model")


def extract_raw_entries(result: Column) -> Column:
    """Return the entries of the VARIANT `result` as variants, or null if it has no `eval` array."""
    return elements_at(result, "$.eval")


def cast_entries(entries: Column, field_types: Mapping[str, str]) -> Column:
    """Cast the output of `extract_raw_entries` to structs with the given field types.

    Missing fields and fields of the wrong type become null.
    """
    return transform(
        entries,
        lambda entry: struct(
            *[
                field_of(entry, field, data_type).alias(field)
                for field, data_type in field_types.items()
            ]
        ),
    )


def entry_count(entries: Column) -> Column:
    """Return the number of entries, or 0 if the array is null."""
    return coalesce(array_size(entries), lit(0))


def is_usable(entry: Column) -> Column:
    """Check that `entry` has a model name and a mean within the score range."""
    return entry["model_name"].isNotNull() & entry["avg"].between(*SCORE_RANGE)


def _with_rank_keys(entries: Column) -> Column:
    infinity = lit(float("inf"))
    return transform(
        entries,
        lambda entry, index: struct(
            (-entry["avg"]).alias("avg"),
            coalesce(entry["std"], infinity).alias("std"),
            coalesce(entry["task_duration_sec"].cast("double"), infinity).alias(
                "duration"
            ),
            index.alias("place"),
            entry.alias("entry"),
        ),
    )


def rank_entries(entries: Column) -> Column:
    """Sort the usable entries from best to worst. Null tie-breakers sort last."""
    return sort_array(_with_rank_keys(F.filter(entries, is_usable)))["entry"]


def winner(entries: Column) -> Column:
    """Return the top-ranked model, ignoring the score range, or null if no entry has a mean."""
    scored_entries = F.filter(entries, lambda entry: entry["avg"].isNotNull())
    return array_min(_with_rank_keys(scored_entries))["entry"]["model_name"]


def expected_winner(entries: Column, is_challenge: Column) -> Column:
    """Return the model a result should declare: top-ranked for a challenge, else first listed."""
    return when(is_challenge, winner(entries)).otherwise(get(entries, 0)["model_name"])


def deduplicate_by_model(entries: Column) -> Column:
    """Deduplicate `entries` by model name, keeping the first occurrence."""
    model_names = entries["model_name"]
    deduplicated = F.filter(
        entries,
        lambda entry, index: array_position(model_names, entry["model_name"])
        == index + 1,
    )
    return when(size(array_distinct(model_names)) == size(entries), entries).otherwise(
        deduplicated
    )


def build_result(entries: Column) -> Column:
    """Build a VARIANT result, including its winner, from an array of entry structs."""
    return to_variant_object(
        struct(winner(entries).alias("win_model"), entries.alias("eval"))
    )
