"""Parse and flatten the nested results in a DataFrame of evaluations.

`eval_json` may be a JSON string, as in delivered files, or a VARIANT, as in the stored tables.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, get, posexplode, struct, to_json, when
from pyspark.sql.types import VariantType

from scorekeep.functions import results
from scorekeep.functions.json_values import enclosed_value, parse_with_sentinel
from scorekeep.functions.logic import let, all_not_null
from scorekeep.model import ENTRY_FIELDS, SCORE_RANGE, SLOT_KEYS
from scorekeep.operators.frames import with_column_computed_once
from scorekeep.operators.ranking import get_latest_per_key


def with_strict_json(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Parse `json_col` into the VARIANT `output_col`, or null if it is not strictly valid JSON."""
    parsed = with_column_computed_once(
        df, output_col, parse_with_sentinel(col(json_col))
    )
    return with_column_computed_once(
        parsed, output_col, enclosed_value(col(output_col))
    )


def has_variant_results(evals: DataFrame) -> bool:
    """Return whether `eval_json` is a VARIANT column rather than a string."""
    return isinstance(evals.schema["eval_json"].dataType, VariantType)


def with_parsed_result(evals: DataFrame) -> DataFrame:
    """Add `result`: the full `eval_json` as a VARIANT, or null if it is missing or malformed."""
    if has_variant_results(evals):
        return evals.withColumn("result", col("eval_json"))
    return with_strict_json(evals, "eval_json", "result")


def result_text(evals: DataFrame) -> Column:
    """Return `eval_json` as a JSON string."""
    return to_json("eval_json") if has_variant_results(evals) else col("eval_json")


def to_stored_result_type(evals: DataFrame, result: Column) -> Column:
    """Convert the VARIANT `result` to the type of `eval_json` in `evals` (string or VARIANT)."""
    return result if has_variant_results(evals) else to_json(result)


def unpack(
    evals: DataFrame, fields: Sequence[str] = (), duration_type: str = "double"
) -> DataFrame:
    """Add `readable`, the declared `win_model` and, if `fields` are given, typed `entries`.

    Values that are missing or of the wrong type become null, as does `entries` if the result has no
    entry array. An integer `duration_type` accepts only whole-number durations. Each field adds
    parsing cost, so request only those needed.
    """
    all_types = results.ENTRY_TYPES | {"task_duration_sec": duration_type}
    types = {field: all_types[field] for field in fields}
    return (_unpack_variants if has_variant_results(evals) else _unpack_texts)(
        evals, types
    )


def _unpack_variants(evals: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Unpack VARIANT results, projecting paths first so the Parquet scan reads only those paths."""
    result = col("eval_json")
    unpacked = evals.withColumns(
        {"readable": result.isNotNull(), "win_model": results.declared_winner(result)}
    )
    if not types:
        return unpacked
    unpacked = unpacked.withColumn("entries", results.extract_raw_entries(result))
    return with_column_computed_once(
        unpacked, "entries", results.cast_entries(col("entries"), types)
    )


def _unpack_texts(evals: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Unpack JSON string results, with a fast path for the standard layout.

    `from_json` is twice as fast as parsing via VARIANT, but too permissive. It is used only where
    the layout makes that safe, which covers nearly all rows.
    """

    def unpack_strict(result: Column) -> Column:
        struct_fields = [results.declared_winner(result).alias("win_model")]
        if types:
            struct_fields.append(
                results.cast_entries(results.extract_raw_entries(result), types).alias(
                    "eval"
                )
            )
        return when(result.isNotNull(), struct(*struct_fields))

    raw_json = col("eval_json")
    if types:
        fast_path = from_json(
            raw_json, f"win_model string, eval {results.build_entries_ddl(types)}"
        )
    else:
        fast_path = struct(results.extract_standard_winner(raw_json).alias("win_model"))
    unpacked = when(results.has_standard_layout(raw_json), fast_path).otherwise(
        let(let(parse_with_sentinel(raw_json), enclosed_value), unpack_strict)
    )
    columns = {
        "readable": all_not_null("_unpacked"),
        "win_model": col("_unpacked.win_model"),
    }
    if types:
        columns["entries"] = col("_unpacked.eval")
    return (
        with_column_computed_once(evals, "_unpacked", unpacked)
        .withColumns(columns)
        .drop("_unpacked")
    )


def explode_entries(unpacked: DataFrame) -> DataFrame:
    """Explode `entries` into one row per entry, with its fields and a 1-based `entry_no`."""
    other_cols = [
        name for name in unpacked.columns if name not in ("entries", "eval_json")
    ]
    return unpacked.select(
        *other_cols, posexplode("entries").alias("index", "entry")
    ).select(*other_cols, (col("index") + 1).alias("entry_no"), "entry.*")


def flat_entries(evals: DataFrame) -> DataFrame:
    """Return one row per entry, with the evaluation's columns, `win_model` and the typed fields."""
    return explode_entries(unpack(evals, ENTRY_FIELDS, duration_type="int"))


def get_valid_entries(
    evals: DataFrame, extra_fields: Sequence[str] = (), duration_type: str = "double"
) -> DataFrame:
    """Return one row per entry that has a `model_name` and an `avg` within the score range."""
    entries = explode_entries(
        unpack(evals, ("model_name", "avg", *extra_fields), duration_type)
    )
    return entries.filter(results.is_usable(struct("model_name", "avg")))


def with_ranking(evals: DataFrame) -> DataFrame:
    """Add `ranking`: the valid entries, sorted best first within each row."""
    unpacked = unpack(evals, results.RANKING_FIELDS)
    return with_column_computed_once(
        unpacked, "ranking", results.rank_entries(col("entries"))
    )


def with_model_ranking(evals: DataFrame) -> DataFrame:
    """Add `ranking` like `with_ranking`, deduplicated to the best entry per model."""
    return with_column_computed_once(
        with_ranking(evals), "ranking", results.deduplicate_by_model(col("ranking"))
    )


def get_hourly_scores(current_evals: DataFrame) -> DataFrame:
    """Return the serving model's `score` per slot, from the latest row with an in-range score."""
    scores = unpack(current_evals.filter(all_not_null(*SLOT_KEYS)), ["avg"]).select(
        "id", *SLOT_KEYS, get("entries", 0)["avg"].alias("score")
    )
    return get_latest_per_key(
        scores.filter(col("score").between(*SCORE_RANGE)), SLOT_KEYS, "id"
    )
