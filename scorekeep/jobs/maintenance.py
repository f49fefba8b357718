"""Maintenance and repair jobs for stored evaluations.

Each repair first finds the rows to change and materializes them as its report. Only the files
containing those rows are rewritten, so a rerun costs one scan and changes nothing. Each row is
evaluated independently, so ids may be null or duplicated.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    exists,
    explode,
    expr,
    lit,
    size,
    struct,
    to_json,
    to_variant_object,
    transform,
    transform_values,
    when,
    xxhash64,
)

from scorekeep.functions import results
from scorekeep.functions.json_values import members, number_at, string_at, with_member
from scorekeep.functions.logic import null_as_false, let, all_not_null
from scorekeep.functions.rules import statistics_in_order, times_in_order
from scorekeep.functions.text import normalize_model_name
from scorekeep.functions.times import utc_literal
from scorekeep.model import (
    CHALLENGE,
    CONTENT_COLUMNS,
    SCORE_RANGE,
    SLOT_KEYS,
    STATISTICS,
    Track,
)
from scorekeep.operators.frames import union_all, with_column_computed_once
from scorekeep.operators.results import (
    to_stored_result_type,
    explode_entries,
    unpack,
    with_parsed_result,
)
from scorekeep.session import materialize, materialize_and_measure
from scorekeep.sources.inputs import collect_model_names, with_track
from scorekeep.sources.store import EvalStore, EvalTable
from scorekeep.sources.tables import Table, affected_files

OLD_SCORE_RANGE = (0, 1)
SCORE_FIELDS = ("min", "avg", "max")


def run_on_both_tables(
    store: EvalStore, job: Callable[[EvalTable], DataFrame]
) -> DataFrame:
    """Run one of this module's jobs on both tables and return the reports with their `track`."""
    return union_all(
        with_track(report, track) for track, report in store.on_each_table(job).items()
    )


def remove_repeats(table: EvalTable) -> DataFrame:
    """Deduplicate by slot, keeping the latest row. Rows with a null slot key are all retained.

    Returns one row per duplicated slot, with the retained `id` and the `removed_rows` count. Slots
    are aggregated per file, so the rows of a skewed slot are never shuffled into a single task.
    """
    slot_window = Window.partitionBy(*SLOT_KEYS)
    retained_row_index = when(col("kept._file") == col("_file"), col("kept._row"))
    duplicates_df, files = materialize_and_measure(
        table.located()
        .filter(all_not_null(*SLOT_KEYS))
        .groupBy(*SLOT_KEYS, "_file")
        .agg(
            F.max(struct("id", "_file", "_row")).alias("newest"),
            count("*").alias("rows"),
        )
        .withColumns(
            {
                "kept": F.max("newest").over(slot_window),
                "total": F.sum("rows").over(slot_window),
            }
        )
        .filter(col("total") > 1)
        .withColumn("_spared", retained_row_index),
        collect_set(when(expr("_spared IS NULL OR rows > 1"), col("_file"))),
    )
    if files:
        retained_indexes_df = duplicates_df.select(
            *SLOT_KEYS, "_file", coalesce("_spared", lit(-1)).alias("_only")
        )
        joined_df = table.located(files).join(
            retained_indexes_df, [*SLOT_KEYS, "_file"], "left"
        )
        table.exchange(files, joined_df.filter("_only IS NULL OR _only = _row"))
    return duplicates_df.filter(all_not_null("_spared")).select(
        "kept.id", *SLOT_KEYS, (col("total") - 1).alias("removed_rows")
    )


def with_validation_errors(evals: DataFrame, track: Track) -> DataFrame:
    """Add `faults`: a row's sorted, comma-separated validation errors, or '' if it is valid."""
    is_readable = col("readable")
    entries = col("entries")
    error_conditions = {
        "bad_json": col("eval_json").isNotNull() & ~is_readable,
        "entry_count": is_readable
        & (results.entry_count(entries) != track.lineup_size),
        "null_column": ~all_not_null("id", *CONTENT_COLUMNS),
        "score_order": exists(
            entries, lambda entry: ~null_as_false(statistics_in_order(entry))
        ),
        "time_order": ~times_in_order(),
    }
    errors = concat_ws(
        ",", *[when(error_conditions[name], name) for name in sorted(error_conditions)]
    )
    validated_df = with_column_computed_once(
        unpack(evals, SCORE_FIELDS), "faults", errors
    )
    return validated_df.select(*evals.columns, "faults")


def _archive_rows(target: Table, df: DataFrame, within: Column) -> None:
    """Insert the rows of `df` missing from `target`, before they are deleted from the source table.

    A failure between the two steps loses no data, and the next run completes the move. The
    fingerprint distinguishes rows that share an id because the table was dropped and reloaded.
    """
    hashed_df = df.withColumn("fingerprint", xxhash64(to_json(struct("*"))))
    target.insert(target.missing(hashed_df, ["id", "fingerprint"], within))


def quarantine_of(table: EvalTable) -> Table:
    """Return the quarantine table for invalid rows from `table`."""
    return table.sibling(
        f"{table.short_name}_quarantine", "faults STRING, fingerprint BIGINT"
    )


def quarantine_faulty(table: EvalTable) -> DataFrame:
    """Move invalid rows to the quarantine table and return them with their `faults`.

    The validation pass also observes the maximum id, which saves a full scan when replacing files.
    """
    quarantine_table = quarantine_of(table)
    is_valid = col("faults") == ""
    quarantine_table.create()
    id_metrics = Observation()
    validated_df = with_validation_errors(table.located(), table.track).observe(
        id_metrics, F.max("id").alias("highest")
    )
    invalid_df, files = materialize_and_measure(
        validated_df.filter(~is_valid), affected_files()
    )
    quarantined_df = invalid_df.drop("_file", "_row")
    if files:
        _archive_rows(quarantine_table, quarantined_df, within=lit(True))
        table.note_seen_id(id_metrics.get["highest"])
        table.exchange(
            files,
            with_validation_errors(table.located(files), table.track).filter(is_valid),
        )
    return quarantined_df


def archive_of(table: EvalTable) -> Table:
    """Return the archive table for old rows from `table`."""
    return table.sibling(f"{table.short_name}_archive", "fingerprint BIGINT")


def archive(table: EvalTable, before: datetime) -> DataFrame:
    """Move rows that start earlier than `before` to the archive and return their count per date."""
    archive_table = archive_of(table)
    start = col("test_set_from")
    archive_table.create()
    is_old = start < utc_literal(before)
    grouped = (
        table.located()
        .filter(is_old)
        .groupBy(start.cast("date").alias("eval_date"), "_file")
    )
    counts_df, files = materialize_and_measure(grouped.count(), affected_files())
    if files:
        _archive_rows(archive_table, table.read().filter(is_old), within=is_old)
        table.exchange(files, table.located(files).filter(~null_as_false(is_old)))
    return counts_df.groupBy("eval_date").agg(F.sum("count").alias("archived_rows"))


def _correct_results(
    table: EvalTable,
    add_columns: Callable[[DataFrame], DataFrame],
    needs_repair: Column,
    new_result: Column,
    *report_columns: Column | str,
) -> DataFrame:
    """Write `new_result` to the rows matching `needs_repair` and return them with `report_columns`.

    `add_columns` adds any columns the expressions need. `new_result` and `report_columns` may also
    reference the old value as `result`, and `report_columns` the new value as `corrected`.
    """
    stored_df = table.located()
    corrected_df, files = materialize_and_measure(
        with_column_computed_once(
            with_parsed_result(add_columns(stored_df).filter(needs_repair)),
            "corrected",
            new_result,
        )
        .withColumn("eval_json", to_stored_result_type(stored_df, col("corrected")))
        .select(*stored_df.columns, *report_columns),
        affected_files(),
    )
    if files:
        unchanged_df = (
            add_columns(table.located(files))
            .filter(~null_as_false(needs_repair))
            .select(*stored_df.columns)
        )
        table.exchange(files, union_all([unchanged_df, corrected_df]))
    return corrected_df


def repair_winners(table: EvalTable) -> DataFrame:
    """Correct declared winners that are inconsistent with the entries and return the corrections."""
    expected_winner = results.expected_winner(
        col("entries"), lit(table.track == CHALLENGE)
    )

    def with_expected_winner(df: DataFrame) -> DataFrame:
        return with_column_computed_once(
            unpack(df, results.RANKING_FIELDS), "new_winner", expected_winner
        )

    needs_repair = all_not_null("entries") & ~col("win_model").eqNullSafe(
        col("new_winner")
    )
    new_result = with_member(
        col("result"), "win_model", col("new_winner").cast("variant")
    )
    corrected_df = _correct_results(
        table, with_expected_winner, needs_repair, new_result, "win_model", "new_winner"
    )
    return corrected_df.select(
        "id", *SLOT_KEYS, col("win_model").alias("old_winner"), "new_winner"
    )


def repair_model_names(table: EvalTable, candidates: DataFrame) -> DataFrame:
    """Normalize model names that differ from a candidate only in case, padding or punctuation.

    Returns each corrected row's `id` once per `old_name`, with the `new_name`.
    """
    known_names = collect_model_names(candidates)

    def is_misspelt(name: Column) -> Column:
        return ~name.isin(known_names) & normalize_model_name(name).isin(known_names)

    def normalize_field(value: Column, key: str) -> Column:
        name = string_at(value, f"$.{key}")
        normalized = with_member(value, key, normalize_model_name(name).cast("variant"))
        return when(is_misspelt(name), normalized).otherwise(value)

    def normalize_entries(result: Column) -> Column:
        entries = transform(
            results.extract_raw_entries(result),
            lambda entry: normalize_field(entry, "model_name"),
        )
        normalized = with_member(result, "eval", to_variant_object(entries))
        return when(results.extract_raw_entries(result).isNull(), result).otherwise(
            normalized
        )

    names = concat(array("win_model"), coalesce("entries.model_name", array()))
    misspelt_names = array_distinct(F.filter(names, is_misspelt))

    def with_misspelt_names(df: DataFrame) -> DataFrame:
        return with_column_computed_once(
            unpack(df, ["model_name"]), "misspelt", misspelt_names
        )

    new_result = let(normalize_field(col("result"), "win_model"), normalize_entries)
    return (
        _correct_results(
            table, with_misspelt_names, size("misspelt") > 0, new_result, "misspelt"
        )
        .select("id", explode("misspelt").alias("old_name"))
        .withColumn("new_name", normalize_model_name(col("old_name")))
    )


def _is_on_old_scale(scores: Column) -> Column:
    low, high = OLD_SCORE_RANGE
    min_score = array_min(scores)
    return (min_score >= low) & (min_score < high) & (array_max(scores) <= high)


def _rescale_entry(entry: Column) -> Column:
    low, high = SCORE_RANGE

    def rescale(key: Column, value: Column) -> Column:
        offset = when(key == "std", 0).when(key.isin(*STATISTICS), low).cast("tinyint")
        old_value = number_at(value, "$")
        # Use decimal so 0.57 becomes 3.28, not 3.2800000000000002; fall back to double on overflow.
        typed_values = [old_value.try_cast("decimal(30,24)"), old_value]
        return coalesce(
            *[(offset + x * (high - low)).cast("variant") for x in typed_values], value
        )

    return coalesce(to_variant_object(transform_values(members(entry), rescale)), entry)


def migrate_scale(table: EvalTable) -> DataFrame:
    """Convert results from the old 0 to 1 scale to the 1 to 5 scale and return their new entries.

    A result whose scores are all exactly 1 is valid on both scales and is left unchanged, which
    also makes the migration idempotent.
    """
    scores = concat(*[col("entries")[field] for field in SCORE_FIELDS])
    unpack_scores = partial(unpack, fields=SCORE_FIELDS)
    result = col("result")
    rescaled = to_variant_object(
        transform(results.extract_raw_entries(result), _rescale_entry)
    )
    field_types = {
        field: results.ENTRY_TYPES[field] for field in ("model_name", *STATISTICS)
    }
    entries = results.cast_entries(
        results.extract_raw_entries(col("corrected")), field_types
    ).alias("entries")
    new_result = with_member(result, "eval", rescaled)
    corrected_df = _correct_results(
        table, unpack_scores, _is_on_old_scale(scores), new_result, entries
    )
    return explode_entries(corrected_df.select("id", "entries"))


def compact(table: EvalTable) -> DataFrame:
    """Rewrite the table, range-partitioned by task type and time.

    Every append adds files that span all task types. After compaction, a filter on type or period
    can skip most files. Returns each type's row count (`rows`) and file count before and after.
    """

    def count_files_per_type(df: DataFrame, output_column: str) -> DataFrame:
        counts_df = df.groupBy("type", col("_metadata.file_path")).count()
        return counts_df.groupBy("type").agg(
            F.sum("count").alias("rows"), count("*").alias(output_column)
        )

    stored_df = table.read()
    before_df = materialize(count_files_per_type(stored_df, "files_before")).drop(
        "rows"
    )
    sort_columns = ["test_set_from", "id"]
    table.replace(
        stored_df.repartitionByRange(*table.cluster_by, *sort_columns),
        then_by=sort_columns,
    )
    return (
        union_all([before_df, count_files_per_type(table.read(), "files_after")])
        .groupBy("type")
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("rows", "files_before", "files_after")
            ]
        )
    )
