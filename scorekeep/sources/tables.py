"""Catalog tables in plain Parquet with crash-safe writes.

Each table has one writer at a time. Inserts add files, and updates rewrite only the files that
contain the affected rows. Replaced files are retained in the table's `_changes` directory.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, lit

from scorekeep.functions.logic import all_of
from scorekeep.functions.times import extent, within_extent
from scorekeep.session import make_scratch_path, session_settings, make_unique_name
from scorekeep.sources.files import FileSystemClient

BATCHES_PER_COMPACTION = 500
JOURNAL_PROPERTY = "scorekeep.journal"
UNDO_PROPERTY = "scorekeep.undoable"

# Lets AQE coalesce the partitions of a cached batch, so a small batch writes few files.
CACHE_COALESCE_CONFIG = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def create_schema(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create the catalog schema `name` if it does not exist, and return its name."""
    location_clause = f" LOCATION {to_sql_literal(location)}" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name}{location_clause}")
    return name


def create_scratch_schema(spark: SparkSession) -> str:
    """Create an empty schema in the shared scratch directory and return its name."""
    return create_schema(
        spark, make_unique_name("scorekeep"), make_scratch_path(spark, "tables")
    )


def to_sql_literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@contextmanager
def held_with_extents(rows: DataFrame, *times: str) -> Iterator[dict[str, Column]]:
    """Cache `rows` within the context and yield a min/max range filter per column in `times`.

    Yields an empty dict if `rows` is empty.
    """
    with session_settings(rows.sparkSession, CACHE_COALESCE_CONFIG):
        rows.persist()
    try:
        row_count, *time_ranges = rows.agg(count("*"), *map(extent, times)).first()
        yield {
            time: within_extent(time, bounds)
            for time, bounds in zip(times, time_ranges)
            if row_count
        }
    finally:
        rows.unpersist()


def _with_file_metadata(scan_df: DataFrame) -> DataFrame:
    return scan_df.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _row"
    )


def affected_files() -> Column:
    """Return an aggregate of the distinct file names of rows from `EditableTable.located`."""
    return collect_set("_file")


@dataclass(frozen=True)
class StagedChange:
    """Data staged in `folder`, and the file `moves` needed to commit it."""

    folder: str
    moves: list[tuple[str, str]]


class Table:
    """A managed table created from the DDL string `columns`.

    If the table already exists with different columns, writes use its existing schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        schema: str,
        name: str,
        columns: str,
        cluster_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = schema
        self.short_name = name
        self.name = f"{schema}.{name}"
        self.columns = columns
        self.cluster_by = tuple(cluster_by)

    def create(self) -> None:
        """Create the table and its catalog schema if they do not exist."""
        create_schema(self.spark, self.schema)
        cluster_clause = (
            f" CLUSTER BY ({', '.join(self.cluster_by)})" if self.cluster_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.columns}) USING parquet{cluster_clause}"
        )

    def read(self) -> DataFrame:
        """Refresh and read the table, so rows added by other sessions are included."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def noted(self, key: str) -> str | None:
        """Return the table property `key`, or None if it is not set."""
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()).get(
            key
        )

    def note(self, properties: Mapping[str, object]) -> None:
        """Set table properties in a single statement."""
        assignments = (
            f"'{key}' = {to_sql_literal(str(value))}"
            for key, value in properties.items()
        )
        self.spark.sql(
            f"ALTER TABLE {self.name} SET TBLPROPERTIES ({', '.join(assignments)})"
        )

    @property
    def column_names(self) -> list[str]:
        """The table's column names in the catalog."""
        return self.spark.table(self.name).columns

    def sibling(self, name: str, extra_columns: str = "") -> "Table":
        """Return a `Table` in the same schema with the same columns, plus `extra_columns`."""
        columns = ", ".join(filter(None, [self.read().schema.toDDL(), extra_columns]))
        return Table(self.spark, self.schema, name, columns, self.cluster_by)

    def _laid_out(self, rows: DataFrame, then_by: Sequence[str] = ()) -> DataFrame:
        """Select the table's columns and sort each partition by `cluster_by`, then `then_by`.

        For Parquet tables, clustering columns are only metadata. Sorting each file is what lets
        filters skip row groups and pages, and it needs no shuffle.
        """
        projected_df = rows.select(*self.column_names)
        sort_cols = [*self.cluster_by, *then_by]
        return (
            projected_df.sortWithinPartitions(*sort_cols) if sort_cols else projected_df
        )

    def insert(self, rows: DataFrame, then_by: Sequence[str] = ()) -> None:
        """Append `rows`, matching columns by name."""
        self._laid_out(rows, then_by).write.insertInto(self.name)
        # Streaming queries write through their own session, leaving this one's file listing stale.
        self.spark.catalog.refreshTable(self.name)

    def stage(self, rows: DataFrame, instead_of: Sequence[str] = ()) -> StagedChange:
        """Write `rows` to a hidden staging directory, to replace the files in `instead_of`."""
        location = self._location()
        schema = self.spark.table(self.name).schema
        change_dir = f"{location}/_changes/{make_unique_name('change')}"
        added_dir = f"{change_dir}/added"
        self._laid_out(rows.to(schema)).write.parquet(added_dir)
        new_files = FileSystemClient(self.spark).data_files(added_dir)
        moves = [(f"{added_dir}/{name}", f"{location}/{name}") for name in new_files]
        for name in map(unquote, instead_of):
            moves.append((f"{location}/{name}", f"{change_dir}/retired/{name}"))
        return StagedChange(change_dir, moves)

    def missing(
        self, rows: DataFrame, keys: Sequence[str], predicate: Column
    ) -> DataFrame:
        """Return the `rows` whose `keys` are not in the table yet, for idempotent writes.

        Only existing rows matching `predicate` are checked, so file statistics can skip the rest.
        """
        existing_df = (
            self.read()
            .filter(predicate)
            .select(*[col(key).alias(f"_{key}") for key in keys])
        )
        join_condition = all_of(col(key).eqNullSafe(col(f"_{key}")) for key in keys)
        return rows.join(existing_df, join_condition, "left_anti")

    def insert_once(self, rows: DataFrame, keys: Sequence[str], time: str) -> None:
        """Insert the `rows` whose `keys` are new. A key must always have the same `time` value."""
        with held_with_extents(rows, time) as range_filters:
            if range_filters:
                self.insert(self.missing(rows, keys, range_filters[time]))

    def replace(self, rows: DataFrame, then_by: Sequence[str] = ()) -> None:
        """Atomically overwrite the table with `rows`, which may be derived from the table itself.

        The rows are written in full to a second table, and then the two swap locations, so readers
        never see a partial write. The second table is retained as a backup. The two never share a
        location, so dropping a backup is safe wherever a run was interrupted.
        """
        backup_table = self.sibling(make_unique_name(f"{self.short_name}__backup"))
        backup_table.create()
        try:
            backup_table.insert(rows, then_by)
        except Exception:
            backup_table.drop()
            raise
        old_location = self._location()
        new_location = backup_table._location()
        backup_table._point_to(f"{new_location}_vacant")
        self._point_to(new_location)
        backup_table._point_to(old_location)

    def backups(self) -> list[str]:
        """Return the names of the backup tables created by `replace`."""
        pattern = to_sql_literal(f"{self.short_name}__backup_*")
        matches = self.spark.sql(
            f"SHOW TABLES IN {self.schema} LIKE {pattern}"
        ).collect()
        return [f"{self.schema}.{row.tableName}" for row in matches]

    def drop(self) -> None:
        """Drop the table, its backups and their data if they exist."""
        if not self.spark.catalog.databaseExists(self.schema):
            return
        for name in (self.name, *self.backups()):
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _location(self) -> str:
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        return next(row.data_type for row in details if row.col_name == "Location")

    def _point_to(self, location: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {to_sql_literal(location)}"
        )


class EditableTable(Table):
    """A copy-on-write table: updates rewrite only the files that contain the affected rows.

    A change is staged first, and is committed when its journal is recorded in the catalog. New
    files are then moved in before old ones are moved out. If that is interrupted, plain SQL readers
    may see duplicates, but never miss rows, until the next `read` replays the journal.
    """

    def read(self) -> DataFrame:
        """Complete any interrupted commit, then read the table."""
        self._finish_journal()
        return super().read()

    def located(self, files: Sequence[str] | None = None) -> DataFrame:
        """Read the table, or only `files`, adding the `_file` name and `_row` index of each row."""
        table_df = self.read()
        if files is None:
            return _with_file_metadata(table_df)
        if not files:
            return _with_file_metadata(table_df).limit(0)
        location = self._location()
        reader = self.spark.read.schema(table_df.schema)
        return _with_file_metadata(
            reader.parquet(*[f"{location}/{unquote(name)}" for name in files])
        )

    def exchange(self, files: Sequence[str], rows: DataFrame) -> None:
        """Replace the entire contents of `files` with `rows`."""
        change = self.stage(rows, instead_of=files)
        self._apply(f"{change.folder}/journal.json", change.moves, undoable=True)

    def undo(self) -> None:
        """Roll back the latest `exchange`, provided only appends have happened since."""
        self._finish_journal()
        journal_path = self.noted(UNDO_PROPERTY)
        if not journal_path or not journal_path.startswith(f"{self._location()}/"):
            raise ValueError(f"{self.name} has no change that can be taken back")
        moves = json.loads(FileSystemClient(self.spark).read_text(journal_path))
        self._apply(
            make_unique_name(f"{journal_path}_undo"),
            [move[::-1] for move in reversed(moves)],
        )

    def commit(self, change: StagedChange, *other_changes: StagedChange) -> None:
        """Atomically commit `change` together with any changes staged for other tables."""
        moves = [move for staged in (change, *other_changes) for move in staged.moves]
        self._apply(f"{change.folder}/journal.json", moves)

    def _apply(
        self, journal_path: str, moves: Sequence[Sequence[str]], undoable: bool = False
    ) -> None:
        self._finish_journal()
        FileSystemClient(self.spark).write_text(journal_path, json.dumps(moves))
        self.note(
            {
                JOURNAL_PROPERTY: journal_path,
                UNDO_PROPERTY: journal_path if undoable else "",
            }
        )
        self._finish_journal()

    def _finish_journal(self) -> None:
        if journal_path := self.noted(JOURNAL_PROPERTY):
            fs = FileSystemClient(self.spark)
            for source, target in json.loads(fs.read_text(journal_path)):
                fs.move(source, target)
            self.note({JOURNAL_PROPERTY: ""})
            self.spark.catalog.refreshTable(self.name)


class UpsertTable:
    """A merge-on-read table with one row per key, where upserts write only the changed rows.

    Parquet does not support in-place updates, so an upsert appends a new row version to
    `<name>_versions`, and the view `<name>` selects the latest version of each key.
    """

    def __init__(
        self,
        spark: SparkSession,
        schema: str,
        name: str,
        columns: str,
        keys: Sequence[str],
    ):
        self.spark = spark
        self.name = f"{schema}.{name}"
        self.keys = tuple(keys)
        self.versions = Table(
            spark, schema, f"{name}_versions", f"{columns}, version BIGINT"
        )

    def create(self) -> None:
        """Create the table and its view if they do not exist."""
        self.versions.create()
        self.spark.sql(f"""
            CREATE VIEW IF NOT EXISTS {self.name} AS
            SELECT * EXCEPT (age)
            FROM (
                SELECT *, row_number() OVER (
                    PARTITION BY {", ".join(self.keys)} ORDER BY version DESC
                ) AS age
                FROM {self.versions.name}
            )
            WHERE age = 1
            """)

    def read(self) -> DataFrame:
        """Return the latest row for each key, with its `version`."""
        self.spark.catalog.refreshTable(self.versions.name)
        return self.spark.table(self.name)

    def upsert(self, rows: DataFrame, version: Column | int) -> None:
        """Upsert `rows` by key. The operation is idempotent."""
        self.versions.insert(rows.withColumn("version", lit(version)))

    def upsert_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch and compact periodically. Can be passed to `foreachBatch`."""
        self.upsert(rows, version=batch_id)
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            self.compact()

    def compact(self) -> None:
        """Rewrite the table without superseded versions to keep reads fast."""
        self.versions.replace(self.read())
