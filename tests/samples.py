"""Sample evaluations with synthetic statistics that follow a plan and pass all validation rules."""

from functools import partial

from pyspark.sql.functions import col, xxhash64

from scorekeep.functions.draws import draw_integer
from scorekeep.jobs import loading
from scorekeep.jobs.assemble import assemble
from scorekeep.jobs.planning import plan_runs
from scorekeep.model import (
    DURATION_RANGE,
    FULL_PLAN_PERIODS,
    SLOT_KEYS,
    TEST_SET_SIZE_RANGE,
)
from tests.support import START, make_candidate, make_dataframe


def sample_evaluations(suites, candidates, track):
    key = xxhash64("track", *SLOT_KEYS, "pos")
    avg = draw_integer(key, "avg", 300, 450)
    result_columns = {
        "avg_score": avg / 100,
        "min_score": (avg - draw_integer(key, "min", 30, 80)) / 100,
        "max_score": (avg + draw_integer(key, "max", 20, 50)) / 100,
        "std_score": draw_integer(key, "std", 20, 80) / 100,
        "task_duration_sec": draw_integer(key, "duration", *DURATION_RANGE),
        "test_set_size": draw_integer(key, "size", *TEST_SET_SIZE_RANGE),
        "reported_at": col("created_at"),
        "result_id": key,
    }
    return assemble(plan_runs(suites, candidates).withColumns(result_columns), track)


def load_samples(spark, schema, periods=FULL_PLAN_PERIODS):
    """Append one sample suite to the tables in `schema` and return its check results."""
    suite = {"suite_id": 1, "start_time": START, "num_periods": periods}
    suites = make_dataframe(spark, "eval_suites", [suite])
    candidates = make_dataframe(
        spark, "candidate_models", [make_candidate(f"m{n}") for n in range(22)]
    )
    build_evaluations = partial(sample_evaluations, suites, candidates)
    return loading.load_and_check(schema, build_evaluations, suites).checks
