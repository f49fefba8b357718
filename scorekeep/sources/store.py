"""The two evaluation tables, one per track, with increasing ids and clustering by task type."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    raise_error,
)

from scorekeep.model import CONTENT_COLUMNS, TRACKS, Track
from scorekeep.operators.frames import union_all
from scorekeep.operators.results import (
    to_stored_result_type,
    result_text,
    with_parsed_result,
)
from scorekeep.session import run_concurrently, make_unique_name
from scorekeep.sources.inputs import evaluation_schema, with_track
from scorekeep.sources.tables import EditableTable, create_scratch_schema

LAST_ID_PROPERTY = "scorekeep.last_id"
GENERATION_PROPERTY = "scorekeep.life"

Outcome = TypeVar("Outcome")


@dataclass(frozen=True)
class AppendResult:
    """The number of `rows` appended and their id range, (`after_id`, `last_id`]."""

    rows: int
    after_id: int
    last_id: int


def with_new_ids(df: DataFrame, after_id: int) -> DataFrame:
    """Assign each row a unique id greater than `after_id`.

    Each task uses its own block of 2**33 ids, so tasks share no counter and can be retried.
    Ids are not consecutive; 64 bits are enough for about a billion write tasks.
    """
    return df.withColumn("id", monotonically_increasing_id() + lit(after_id + 1))


def _enforce_not_null(evals_df: DataFrame) -> DataFrame:
    """Add checks that fail the write job if any content column is null."""
    return evals_df.withColumns(
        {
            name: coalesce(name, raise_error(f"a new evaluation has a null {name}"))
            for name in CONTENT_COLUMNS
        }
    )


class EvalTable(EditableTable):
    """The evaluation table for one track."""

    def __init__(self, spark: SparkSession, schema: str, track: Track, columns: str):
        super().__init__(spark, schema, track.table, columns, cluster_by=["type"])
        self.track = track

    def last_id(self) -> int:
        """Return the highest id assigned so far, even if its row was deleted; 0 for a new table.

        The data is checked too, because a job may fail before recording its ids in the catalog.
        Filtering on the recorded high-water mark lets file statistics skip older data.
        """
        recorded_id = int(self.noted(LAST_ID_PROPERTY) or 0)
        max_row = (
            self.read()
            .select("id")
            .filter(col("id") > recorded_id)
            .orderBy(desc("id"))
            .first()
        )
        return max_row.id if max_row else recorded_id

    def note_last_id(self) -> int:
        """Record `last_id` as a table property and return it."""
        last_id = self.last_id()
        self.note({LAST_ID_PROPERTY: last_id})
        return last_id

    def note_seen_id(self, observed_id: int | None) -> None:
        """Advance the high-water mark to `observed_id`, so `last_id` scans only higher ids."""
        if observed_id is not None and observed_id > int(
            self.noted(LAST_ID_PROPERTY) or 0
        ):
            self.note({LAST_ID_PROPERTY: observed_id})

    def numbered(self, evals_df: DataFrame, after_id: int) -> DataFrame:
        """Convert `evals_df` to table rows with ids above `after_id`. Content must be non-null."""
        converted_df = evals_df.withColumn(
            "eval_json", to_stored_result_type(self.read(), col("eval_json"))
        )
        return with_new_ids(_enforce_not_null(converted_df), after_id)

    def append(self, evals_df: DataFrame) -> AppendResult:
        """Append `evals_df` with new ids, without deduplicating. Content must be non-null."""
        after_id = self.last_id()
        observation = Observation()
        metrics = count("*").alias("rows"), F.max("id").alias("last_id")
        self.insert(self.numbered(evals_df, after_id).observe(observation, *metrics))
        result = AppendResult(
            observation.get["rows"], after_id, observation.get["last_id"] or after_id
        )
        self.note({LAST_ID_PROPERTY: result.last_id})
        return result

    def replace(self, rows: DataFrame, then_by: Sequence[str] = ()) -> None:
        """Overwrite the table with `rows`. Ids of removed rows are never reused."""
        self.note_last_id()
        super().replace(rows, then_by)

    def exchange(self, files: Sequence[str], rows: DataFrame) -> None:
        """Replace the contents of `files` with `rows`. Ids of removed rows are never reused."""
        self.note_last_id()
        super().exchange(files, rows)

    def undo(self) -> None:
        """Roll back the latest `exchange`. Ids that it assigned are never reused."""
        self.note_last_id()
        super().undo()

    def life(self) -> str:
        """Get or create the generation id, which changes if the table is dropped and recreated."""
        if not (generation_id := self.noted(GENERATION_PROPERTY)):
            generation_id = make_unique_name(self.track.name)
            self.note({GENERATION_PROPERTY: generation_id})
        return generation_id


class EvalStore:
    """Both evaluation tables in the catalog schema `schema`.

    Results are stored as VARIANT. With `results_as_text` they are stored as strings, for imported
    tables that may contain malformed JSON. `extra_columns` is the DDL for any additional columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        schema: str,
        results_as_text: bool = False,
        extra_columns: str | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.results_as_text = results_as_text
        columns = evaluation_schema("STRING" if results_as_text else "VARIANT")
        if extra_columns:
            columns = f"{columns}, {extra_columns}"
        self._tables = {
            track: EvalTable(spark, schema, track, columns) for track in TRACKS
        }

    def __getitem__(self, track: Track) -> EvalTable:
        return self._tables[track]

    @property
    def tables(self) -> list[EvalTable]:
        """The tables of the current and challenge tracks, in that order."""
        return list(self._tables.values())

    def create(self) -> None:
        """Create the tables if they do not exist."""
        for table in self.tables:
            table.create()

    def drop(self) -> None:
        """Drop the tables and their data if they exist."""
        for table in self.tables:
            table.drop()

    def read(self) -> DataFrame:
        """Return the union of both tables, with a `track` column identifying the source."""
        return union_all(with_track(table.read(), table.track) for table in self.tables)

    def on_each_table(
        self, func: Callable[[EvalTable], Outcome]
    ) -> dict[Track, Outcome]:
        """Run `func` on both tables concurrently and return the results by track."""
        return dict(zip(TRACKS, run_concurrently(self.spark, func, self.tables)))

    def copy_from(self, evals_df: DataFrame) -> None:
        """Load `evals_df` into empty tables, routing rows by `track` and preserving their ids.

        Malformed JSON is stored as a VARIANT string, so the copy is lossless.
        """
        if self.results_as_text:
            converted_df = evals_df.withColumn("eval_json", result_text(evals_df))
        else:
            parsed_or_raw = coalesce("result", col("eval_json").cast("variant"))
            converted_df = with_parsed_result(evals_df).withColumn(
                "eval_json", parsed_or_raw
            )
        self.create()
        self.on_each_table(
            lambda table: table.insert(
                converted_df.filter(col("track") == table.track.name)
            )
        )


def create_scratch_store(
    evals_df: DataFrame, results_as_text: bool = False
) -> EvalStore:
    """Create a store in a scratch schema and load `evals_df` into it, for trial runs of a job."""
    spark = evals_df.sparkSession
    store = EvalStore(spark, create_scratch_schema(spark), results_as_text)
    store.copy_from(evals_df)
    return store
