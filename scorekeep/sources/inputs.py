"""The input tables and their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from scorekeep.functions.times import from_instant, utc_literal
from scorekeep.model import FIRST_PERIOD, FULL_PLAN_PERIODS, TRACKS, Track
from scorekeep.operators.frames import repartition_small_scan, union_all
from scorekeep.operators.results import has_variant_results

CATALOG_PREFIX = "catalog:"
DEFAULT_SUITE_ID = 1

# Model names embedded as query plan literals are sent to every task, so their count is capped.
MAX_LISTED_MODELS_KEY = "spark.scorekeep.maxListedModels"
MAX_LISTED_MODELS = 100_000


def evaluation_schema(result_type: str) -> str:
    """Return the DDL schema of an evaluation table that stores `eval_json` as `result_type`."""
    return (
        "id BIGINT, suite_id BIGINT, type STRING, eval_model STRING, test_set_from TIMESTAMP_NTZ, "
        f"test_set_to TIMESTAMP_NTZ, test_set_size INT, eval_json {result_type}, "
        "created_at TIMESTAMP_NTZ"
    )


SCHEMAS = {
    **{track.table: evaluation_schema("STRING") for track in TRACKS},
    "candidate_models": "model_name STRING, family STRING, is_judge BOOLEAN",
    "eval_suites": "suite_id BIGINT, suite_name STRING, start_time TIMESTAMP_NTZ, num_periods INT",
    "incoming_evals": (
        "delivery_id BIGINT, suite_id BIGINT, track STRING, type STRING, eval_model STRING, "
        "test_set_from TIMESTAMP_NTZ, test_set_to TIMESTAMP_NTZ, test_set_size INT, "
        "eval_json STRING, created_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"
    ),
    "eval_lines": "line_id BIGINT, track STRING, line_text STRING",
    "model_results": (
        "result_id BIGINT, suite_id BIGINT, track STRING, type STRING, "
        "test_set_from TIMESTAMP_NTZ, pos INT, test_set_size INT, model_name STRING, "
        "avg_score DOUBLE, min_score DOUBLE, max_score DOUBLE, std_score DOUBLE, "
        "task_duration_sec INT, reported_at TIMESTAMP_NTZ"
    ),
    "test_items": "item_id BIGINT, suite_id BIGINT, lang STRING, channel STRING, prompt STRING",
    "judge_scores": (
        "score_id BIGINT, suite_id BIGINT, track STRING, type STRING, item_id BIGINT, "
        "item_time TIMESTAMP_NTZ, model_name STRING, judge_name STRING, score DECIMAL(4,2), "
        "duration_sec INT, scored_at TIMESTAMP_NTZ"
    ),
}


@dataclass(frozen=True)
class InputTables:
    """Reads the input tables from the location given by `place`.

    `place` is either a directory with a `<name>.parquet` file or subdirectory per table, or
    `catalog:<schema>` for tables in a catalog schema, such as those written by the jobs.
    Catalog tables may have time-zone-aware timestamps and may omit `suite_id`, in which case all
    rows belong to a default suite. That suite uses the standard plan if `eval_suites` is missing.
    """

    spark: SparkSession
    place: str

    def table(self, name: str) -> DataFrame:
        """Read the input table `name`."""
        if self.place.startswith(CATALOG_PREFIX):
            return self._catalog_table(name)
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.place}/{name}.parquet"
        )

    def _catalog_table(self, name: str) -> DataFrame:
        qualified_name = f"{self.place.removeprefix(CATALOG_PREFIX)}.{name}"
        if name == "eval_suites" and not self.spark.catalog.tableExists(qualified_name):
            df = self.spark.range(1, numPartitions=1).select(
                lit(None).cast("string").alias("suite_name"),
                utc_literal(FIRST_PERIOD).alias("start_time"),
                lit(FULL_PLAN_PERIODS).alias("num_periods"),
            )
        else:
            df = self.spark.table(qualified_name)
        column_types = dict(df.dtypes)

        def normalize_column(column: str) -> Column:
            if column == "suite_id" and column not in column_types:
                return lit(DEFAULT_SUITE_ID).cast("bigint").alias(column)
            if column_types.get(column) == "timestamp":
                return from_instant(col(column)).alias(column)
            return col(column)

        return df.select(
            *map(normalize_column, StructType.fromDDL(SCHEMAS[name]).names)
        )

    def evaluations(self) -> DataFrame:
        """Union the evaluations of both tracks, adding a `track` column to identify the source."""
        return union_all(with_track(self.table(track.table), track) for track in TRACKS)

    def evaluations_to_parse(self, *tracks: Track) -> DataFrame:
        """Read the evaluations of `tracks` (default: both), repartitioned as needed for parsing."""
        dfs_by_track = {track: self.table(track.table) for track in tracks or TRACKS}
        return union_all(
            with_track(
                df if has_variant_results(df) else repartition_small_scan(df, "id"),
                track,
            )
            for track, df in dfs_by_track.items()
        )


def with_track(df: DataFrame, track: Track) -> DataFrame:
    """Prepend a `track` column containing the track name."""
    return df.select(lit(track.name).alias("track"), "*")


def collect_model_names(models_df: DataFrame) -> list[str]:
    """Collect sorted model names to the driver, for per-row lookups and model-indexed vectors."""
    limit = int(
        models_df.sparkSession.conf.get(MAX_LISTED_MODELS_KEY, str(MAX_LISTED_MODELS))
    )
    rows = models_df.select("model_name").limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(
            f"a roster may list at most {limit} models; raise {MAX_LISTED_MODELS_KEY}"
        )
    return sorted(row.model_name for row in rows)


def collect_judge_names(candidates: DataFrame) -> list[str]:
    """Collect the sorted names of the candidates on the judge panel."""
    return collect_model_names(candidates.filter("is_judge"))
