"""Profile free-form columns for drift in model names, judge lists and result schemas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    array_repeat,
    btrim,
    coalesce,
    col,
    concat,
    count,
    count_if,
    flatten,
    get,
    length,
    lit,
    map_entries,
    posexplode,
    regexp_count,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from scorekeep.functions import results
from scorekeep.functions.json_values import kind_of, members
from scorekeep.functions.logic import null_as_false
from scorekeep.functions.text import normalize_model_name
from scorekeep.model import ENTRY_FIELDS
from scorekeep.operators.frames import with_column_computed_once
from scorekeep.operators.results import has_variant_results, unpack, with_parsed_result
from scorekeep.sources.inputs import collect_judge_names


def unknown_model_names(evals: DataFrame, candidates: DataFrame) -> DataFrame:
    """Find model names in results but not in `candidates`, with usage counts and likely matches."""
    names = concat(array("win_model"), coalesce("entries.model_name", array()))
    candidate_names = candidates.select(col("model_name").alias("suggested_name"))
    unknown_names = (
        unpack(evals, ["model_name"])
        .select("suite_id", posexplode(names).alias("index", "name"))
        .filter(col("name").isNotNull())
        .groupBy("name", "suite_id")
        .agg(
            count_if(col("index") > 0).alias("entry_uses"),
            count_if(col("index") == 0).alias("winner_uses"),
        )
        .join(candidate_names, col("name") == col("suggested_name"), "left_anti")
        .groupBy("name")
        .agg(
            F.sum("entry_uses").alias("entry_uses"),
            F.sum("winner_uses").alias("winner_uses"),
            count("*").alias("suites"),
        )
    )
    return unknown_names.join(
        candidate_names,
        normalize_model_name(col("name")) == col("suggested_name"),
        "left",
    )


def _parse_judge_names(text: Column) -> Column:
    """Parse a stringified list into sorted, distinct names. Return null if it is not a list."""
    tokens = split(substr(text, lit(2), length(text) - 2), ",")
    names = array_remove(transform(tokens, lambda token: btrim(token, lit(" '\""))), "")
    return when(
        text.startswith("[") & text.endswith("]"), sort_array(array_distinct(names))
    )


def summarize_panel_usage(evals: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count rows and spelling variants per track and judge panel, parsing each variant once."""
    standard_panel = lit(collect_judge_names(candidates)).cast("array<string>")
    return (
        evals.groupBy("track", "eval_model")
        .count()
        .groupBy("track", _parse_judge_names(col("eval_model")).alias("judges"))
        .agg(F.sum("count").alias("cnt"), count("eval_model").alias("spellings"))
        .select(
            "track",
            array_join("judges", ",").alias("panel"),
            "cnt",
            "spellings",
            null_as_false(col("judges") == standard_panel).alias("is_standard"),
        )
    )


def _describe_field(level: str, key: Column, json_type: Column) -> Column:
    return struct(
        lit(level).alias("level"), key.alias("key_name"), json_type.alias("kind")
    )


def _describe_fields(value: Column, level: str) -> Column:
    descriptors = transform(
        map_entries(members(value)),
        lambda member: _describe_field(level, member["key"], kind_of(member["value"])),
    )
    return coalesce(descriptors, array())


def _standard_shape(entry_count: Column) -> Column:
    """Build the field descriptors for a standard-layout result with `entry_count` entries."""

    def build_descriptors(level: str, field_types: dict[str, str]) -> Column:
        return array(
            *[
                _describe_field(level, lit(key), lit(json_type))
                for key, json_type in field_types.items()
            ]
        )

    entry_fields = build_descriptors(
        "entry", dict.fromkeys(ENTRY_FIELDS, "number") | {"model_name": "string"}
    )
    result_fields = build_descriptors(
        "result", {"win_model": "string", "eval": "array"}
    )
    return concat(result_fields, flatten(array_repeat(entry_fields, entry_count)))


def profile_result_shapes(evals: DataFrame) -> DataFrame:
    """Count occurrences of each key and JSON type in results and their entries.

    Nearly all rows share a few shapes, so rows are aggregated by shape before the fields are
    exploded. JSON strings in the standard layout skip parsing because their shape can be derived
    from the entry count.
    """
    json = col("eval_json")
    result = col("result")
    standard_entry_count = col("usual_entries")
    if has_variant_results(evals):
        prepared_evals = evals.withColumn("usual_entries", lit(None).cast("int"))
    else:
        entry_count = when(
            results.has_standard_layout(json), regexp_count(json, lit('"model_name":'))
        )
        prepared_evals = with_column_computed_once(evals, "usual_entries", entry_count)
        prepared_evals = prepared_evals.withColumn(
            "eval_json", when(standard_entry_count.isNull(), json)
        )
    entry_fields = transform(
        results.extract_raw_entries(result),
        lambda entry: _describe_fields(entry, "entry"),
    )
    shape = concat(
        _describe_fields(result, "result"), coalesce(flatten(entry_fields), array())
    )
    shape_counts = (
        with_column_computed_once(with_parsed_result(prepared_evals), "shape", shape)
        .groupBy("track", "usual_entries", "shape")
        .agg(count("*").alias("rows"), F.min("id").alias("first_id"))
        .withColumn("shape", coalesce(_standard_shape(standard_entry_count), "shape"))
    )
    is_first_in_row = ~col("field").eqNullSafe(get("shape", col("index") - 1))
    return (
        with_column_computed_once(shape_counts, "shape", sort_array("shape"))
        .select("*", posexplode("shape").alias("index", "field"))
        .groupBy("track", "field.level", "field.key_name", "field.kind")
        .agg(
            F.sum("rows").alias("occurrences"),
            F.sum(when(is_first_in_row, col("rows"))).alias("stored_rows"),
            F.min("first_id").alias("first_id"),
        )
    )
