"""Expand the suites' plans into slots and sample a model line-up for each."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, posexplode, row_number, xxhash64

from scorekeep.functions.times import schedule_columns, track_setting, track_window
from scorekeep.model import SLOT_KEYS, TASK_TYPES, TRACKS
from scorekeep.operators.grid import generate_planned_periods
from scorekeep.operators.sampling import with_distinct_samples


def plan_runs(suites: DataFrame, candidates: DataFrame, seed: int = 0) -> DataFrame:
    """Return one row per planned slot and line-up position, with the model sampled for it.

    Models are sampled uniformly without replacement; `model_name` is null once they are exhausted.
    """
    slots_df = (
        generate_planned_periods(suites)
        .withColumn("type", explode(lit(list(TASK_TYPES))))
        .withColumn("key", xxhash64(lit(seed).cast("bigint"), "track", *SLOT_KEYS))
    )
    max_lineup_size = max(track.lineup_size for track in TRACKS)
    lineup = F.slice("picks", 1, track_setting(lambda track: track.lineup_size))
    model_index = row_number().over(Window.orderBy("model_name")) - 1
    models_df = candidates.select("model_name").coalesce(1)
    plan_columns = ["track", *SLOT_KEYS, "test_set_to", "created_at"]
    return (
        with_distinct_samples(
            slots_df, "picks", col("key"), max_lineup_size, models_df.count()
        )
        .withColumns(schedule_columns(track_window()))
        .select(*plan_columns, posexplode(lineup).alias("place", "pick"))
        .join(models_df.withColumn("pick", model_index), "pick", "left")
        .select(*plan_columns, (col("place") + 1).alias("pos"), "model_name")
    )
