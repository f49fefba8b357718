"""Data quality checks for evaluations with a `track` column.

The `check_*` functions return `track`, `suite_id`, `rule`, `checked_rows` and `violations`. A rule
skips rows whose inputs are null; those are reported once, by `not_null`. Each function evaluates
all of its rules in a shared aggregation.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    lit,
    posexplode_outer,
    size,
    struct,
    when,
    zeroifnull,
)

from scorekeep.functions import results
from scorekeep.functions.logic import all_of, null_as_false, all_not_null
from scorekeep.functions.rules import (
    has_known_type,
    statistics_in_order,
    times_in_order,
)
from scorekeep.functions.times import track_setting, track_window
from scorekeep.model import (
    CHALLENGE,
    CONTENT_COLUMNS,
    CREATION_DELAY,
    DURATION_RANGE,
    ENTRY_FIELDS,
    JUDGE_PANEL_TEXT,
    STD_RANGE,
    TASK_TYPES,
    TEST_SET_SIZE_RANGE,
)
from scorekeep.operators.frames import with_column_computed_once
from scorekeep.operators.grid import expand_by_track
from scorekeep.operators.results import unpack
from scorekeep.operators.series import with_previous_time

SUITE_KEY = ("track", "suite_id")


def _build_rule_counts(checked_rows: Column, violations: Column) -> Column:
    return struct(
        zeroifnull(checked_rows).cast("bigint").alias("checked_rows"),
        zeroifnull(violations).cast("bigint").alias("violations"),
    )


def _count_outcomes(passed: Column) -> Column:
    return _build_rule_counts(count(passed), count_if(~passed))


def _explode_rule_counts(
    suite_counts: DataFrame, rule_counts: Mapping[str, Column]
) -> DataFrame:
    counts_map = create_map(
        *[item for name in rule_counts for item in (lit(name), rule_counts[name])]
    )
    return suite_counts.select(
        *SUITE_KEY, explode(counts_map).alias("rule", "tally")
    ).select(*SUITE_KEY, "rule", "tally.*")


def _build_rule_report(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count each rule's outcomes: true passes, false fails and null is skipped."""
    suite_counts = (
        df.select(*SUITE_KEY, *[passed.alias(name) for name, passed in rules.items()])
        .groupBy(*SUITE_KEY)
        .agg(*[_count_outcomes(col(name)).alias(name) for name in rules])
    )
    return _explode_rule_counts(suite_counts, {name: col(name) for name in rules})


def check_rows(evals: DataFrame, panel_text: str = JUDGE_PANEL_TEXT) -> DataFrame:
    """Validate the top-level columns of every row."""
    start = col("test_set_from")
    end = col("test_set_to")
    rules = {
        "not_null": all_not_null("id", *CONTENT_COLUMNS) & col("readable"),
        "window_length": end - start == track_window(),
        "created_delay": col("created_at") - end == lit(CREATION_DELAY),
        "time_order": times_in_order(),
        "size_range": col("test_set_size").between(*TEST_SET_SIZE_RANGE),
        "known_type": has_known_type(),
        "judge_list": col("eval_model") == panel_text,
    }
    return _build_rule_report(unpack(evals), rules)


def _flag_unknown_model(
    df: DataFrame, candidates: DataFrame, model_name: Column, flag_col: str
) -> DataFrame:
    known_models = candidates.select(col("model_name").alias(flag_col))
    joined = df.join(known_models, model_name == col(flag_col), "left")
    return joined.withColumn(flag_col, model_name.isNotNull() & col(flag_col).isNull())


def check_results(evals: DataFrame, candidates: DataFrame) -> DataFrame:
    """Validate parseable nested results against four row-level and four entry-level rules."""
    entries, entry = col("entries"), col("entry")
    model_names = array_compact("entries.model_name")
    expected_winner = results.expected_winner(entries, col("track") == CHALLENGE.name)
    row_rules = {
        "entry_count": size(entries) == track_setting(lambda track: track.lineup_size),
        "distinct_models": size(array_distinct(model_names)) == size(model_names),
        "winner": null_as_false(col("win_model") == expected_winner),
    }
    entry_rules = {
        "strict_order": statistics_in_order(entry, strictly=True),
        "loose_order": statistics_in_order(entry),
        "duration_range": entry["task_duration_sec"].between(*DURATION_RANGE),
        "std_range": entry["std"].between(*STD_RANGE),
    }

    df = unpack(evals, ENTRY_FIELDS).withColumn("entries", coalesce(entries, array()))
    outcomes = struct(*[passed.alias(name) for name, passed in row_rules.items()])
    df = with_column_computed_once(df, "outcomes", when(col("readable"), outcomes))
    df = _flag_unknown_model(df, candidates, col("win_model"), "strange_winner")
    df = df.select("*", posexplode_outer(entries).alias("index", "entry"))
    df = _flag_unknown_model(df, candidates, entry["model_name"], "strange_entry")

    # Count row-level rules on the first entry only. Group rows with unknown models by id, so
    # that each is counted once no matter how many unknown models it contains.
    is_first_entry = zeroifnull("index") == 0
    rules = {
        name: when(is_first_entry, col("outcomes")[name]) for name in row_rules
    } | entry_rules
    unknown_model_row_id = when(col("strange_winner") | col("strange_entry"), col("id"))
    suite_counts = (
        df.groupBy(*SUITE_KEY, unknown_model_row_id.alias("strange_row"))
        .agg(*[_count_outcomes(passed).alias(name) for name, passed in rules.items()])
        .groupBy(*SUITE_KEY)
        .agg(
            count("strange_row").alias("strange_rows"),
            *[
                _build_rule_counts(
                    F.sum(f"{name}.checked_rows"), F.sum(f"{name}.violations")
                ).alias(name)
                for name in rules
            ],
        )
    )
    known_models_counts = _build_rule_counts(
        col("winner.checked_rows"), col("strange_rows")
    )
    return _explode_rule_counts(
        suite_counts,
        {"known_models": known_models_counts} | {name: col(name) for name in rules},
    )


def _count_rows_per_period(evals: DataFrame) -> DataFrame:
    """Count rows per suite and `test_set_from`, with a `rows` total and one column per task type."""
    type_counts = [count_if(col("type") == name).alias(name) for name in TASK_TYPES]
    return evals.groupBy(*SUITE_KEY, "test_set_from").agg(
        count("*").alias("rows"), *type_counts
    )


def _planned_row_count() -> Column:
    return col("num_periods").cast("bigint") * len(TASK_TYPES)


def check_grid(evals: DataFrame, suites: DataFrame) -> DataFrame:
    """Validate each planned suite's grid of periods and task types, even if it has no rows."""
    plans = suites.select("suite_id", "num_periods")
    expected_periods = col("num_periods")
    start = col("test_set_from")
    period_rules = {
        "rows_per_period": col("rows") == len(TASK_TYPES),
        "types_per_period": all_of(col(name) == 1 for name in TASK_TYPES),
        "period_step": start - col("previous_from") == track_window(),
    }
    period_counts = (
        with_previous_time(
            _count_rows_per_period(evals), SUITE_KEY, "test_set_from", "previous_from"
        )
        .groupBy(*SUITE_KEY)
        .agg(
            count(start).alias("periods"),
            *[F.sum(name).alias(name) for name in ("rows", *TASK_TYPES)],
            *[
                _count_outcomes(when(start.isNotNull(), passed)).alias(name)
                for name, passed in period_rules.items()
            ],
        )
    )
    unknown_type_counts = (
        evals.filter(~has_known_type())
        .groupBy(*SUITE_KEY, "type")
        .count()
        .join(plans, "suite_id")
        .groupBy(*SUITE_KEY)
        .agg(_count_outcomes(col("count") == expected_periods).alias("other_types"))
    )

    def flag_mismatch(count_col: str, expected: Column) -> Column:
        return (zeroifnull(count_col) != expected).cast("bigint")

    rule_counts = {
        "row_count": _build_rule_counts(
            lit(1), flag_mismatch("rows", _planned_row_count())
        ),
        "period_count": _build_rule_counts(
            lit(1), flag_mismatch("periods", expected_periods)
        ),
        "rows_per_type": _build_rule_counts(
            zeroifnull("other_types.checked_rows") + len(TASK_TYPES),
            zeroifnull("other_types.violations")
            + sum(flag_mismatch(t, expected_periods) for t in TASK_TYPES),
        ),
    } | {
        name: _build_rule_counts(col(f"{name}.checked_rows"), col(f"{name}.violations"))
        for name in period_rules
    }
    suite_counts = (
        expand_by_track(plans)
        .join(period_counts, list(SUITE_KEY), "left")
        .join(unknown_type_counts, list(SUITE_KEY), "left")
    )
    return _explode_rule_counts(suite_counts, rule_counts)


def summarize_load(evals: DataFrame, suites: DataFrame) -> DataFrame:
    """Summarize the loaded rows per track and suite, and reconcile the counts with the plan."""
    load_stats = (
        _count_rows_per_period(evals)
        .groupBy(*SUITE_KEY)
        .agg(
            F.sum("rows").alias("row_count"),
            count("test_set_from").alias("unique_times"),
            F.min("test_set_from").alias("first_from"),
            F.max("test_set_from").alias("last_from"),
            *[F.sum(name).alias(name) for name in TASK_TYPES],
        )
    )
    expected_periods = col("num_periods")
    return load_stats.join(suites, "suite_id", "left").select(
        *SUITE_KEY,
        "row_count",
        "unique_times",
        "first_from",
        "last_from",
        _planned_row_count().alias("expected_rows"),
        null_as_false(col("row_count") == _planned_row_count()).alias("row_count_ok"),
        null_as_false(col("unique_times") == expected_periods).alias("periods_ok"),
        null_as_false(
            all_of(col(name) == expected_periods for name in TASK_TYPES)
        ).alias("types_ok"),
    )


def check_ids(evals: DataFrame) -> DataFrame:
    """Count rows, null ids and duplicate ids (excluding first occurrences) per track."""
    row_count, id_count = count("*"), count("id")
    return evals.groupBy("track").agg(
        row_count.alias("checked_rows"),
        (row_count - id_count).alias("missing_ids"),
        (id_count - count_distinct("id")).alias("repeated_ids"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )
