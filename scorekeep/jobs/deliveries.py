"""Append, reload and upsert completed evaluations delivered by upstream systems."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_set,
    lit,
    sha2,
    struct,
    to_json,
    when,
    xxhash64,
)

from scorekeep.functions.logic import null_as_false, all_not_null
from scorekeep.functions.times import extent, within_extent
from scorekeep.model import SLOT_KEYS, TRACK_NAMES, Track
from scorekeep.operators.frames import union_all
from scorekeep.operators.hot_keys import aggregate_with_salts, salted_join
from scorekeep.operators.ranking import get_latest_per_key
from scorekeep.operators.results import to_stored_result_type, with_parsed_result
from scorekeep.session import materialize_and_measure
from scorekeep.sources.inputs import with_track
from scorekeep.sources.store import AppendResult, EvalStore, EvalTable, with_new_ids
from scorekeep.sources.tables import affected_files

log = logging.getLogger(__name__)

ACCEPTED = "stored"


@dataclass(frozen=True)
class DeliveryReport:
    """A run's append result for each track and its count of rejected deliveries."""

    appended: dict[Track, AppendResult]
    rejected: int


def validate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Add the parsed `result` and a `status` holding the first validation error, or `ACCEPTED`."""
    status = (
        when(~col("track").isin(*TRACK_NAMES), "bad_track")
        .when(~all_not_null(*deliveries.columns), "null_column")
        .when(col("result").isNull(), "bad_json")
        .otherwise(ACCEPTED)
    )
    return with_parsed_result(deliveries).withColumn("status", status)


def filter_accepted(validated_df: DataFrame, track: Track) -> DataFrame:
    """Return the accepted deliveries for `track`, with `eval_json` parsed."""
    accepted_df = validated_df.filter(
        (col("track") == track.name) & (col("status") == ACCEPTED)
    )
    return accepted_df.withColumn("eval_json", col("result")).drop("result", "status")


def append_deliveries(store: EvalStore, deliveries: DataFrame) -> DeliveryReport:
    """Append every valid delivery to its track's table, including duplicates and existing slots."""
    store.create()
    validated_df = validate_deliveries(deliveries)
    appended = store.on_each_table(
        lambda table: table.append(filter_accepted(validated_df, table.track))
    )
    stored_count = sum(result.rows for result in appended.values())
    rejected_count = deliveries.count() - stored_count
    log.info(
        "stored %d deliveries in %s and rejected %d",
        stored_count,
        store.schema,
        rejected_count,
    )
    return DeliveryReport(appended, rejected_count)


def reload_from_deliveries(store: EvalStore, deliveries: DataFrame) -> DeliveryReport:
    """Drop both tables and fully reload them from `deliveries`."""
    store.drop()
    return append_deliveries(store, deliveries)


def upsert_deliveries(
    store: EvalStore,
    deliveries: DataFrame,
    examine: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Upsert the latest valid delivery for each slot into the tables.

    A delivery updates every stored row in its slot, preserving ids, or is inserted if none match.
    Returns all table rows, each with its `action`: kept, updated or inserted.

    `examine` may add columns to those rows before the shuffle that assigns the action. Extracting
    fields from `eval_json` at that point avoids shuffling the entire column.
    """
    store.create()
    validated_df = validate_deliveries(deliveries)
    merged_by_track = store.on_each_table(
        lambda table: _upsert(
            table, filter_accepted(validated_df, table.track), examine
        )
    )
    return union_all(with_track(df, track) for track, df in merged_by_track.items())


def _serialize_content(content: Column) -> Column:
    return to_json(content, {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"})


def _partial_digest(content: Column) -> Column:
    """Hash all but `eval_json`, which is costly to serialize. A match does not prove equality."""
    return xxhash64(_serialize_content(content.dropFields("eval_json")))


def _full_digest(content: Column) -> Column:
    return sha2(_serialize_content(content), 256)


def _match_stored_rows(
    latest_df: DataFrame,
    stored_df: DataFrame,
    content: Sequence[str],
    digest: Callable[[Column], Column],
) -> DataFrame:
    """Return one row per delivery and `_file` containing its slot, with a `differs` flag.

    `_file` is null for new slots. Also computes `highest_id` and the salts, saving a scan for each.
    """
    aggregates = [
        when(F.min("digest") == F.max("digest"), F.min("digest")).alias(
            "common_digest"
        ),
        F.max("id").alias("highest_id"),
    ]
    hashed_df = stored_df.withColumn("digest", digest(struct(*content)))
    summary_df = aggregate_with_salts(
        hashed_df, [*SLOT_KEYS, "_file"], aggregates, spread_by=["id"]
    )
    differs = ~null_as_false(col("common_digest") == digest(col("delivered")))
    matches_df = latest_df.join(summary_df.hint("merge"), list(SLOT_KEYS), "left")
    return matches_df.withColumn("differs", differs).drop("common_digest")


def _upsert(
    table: EvalTable, deliveries: DataFrame, examine: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Upsert `deliveries`, scanning only the periods they cover and rewriting only changed files.

    `eval_json` is compared only in files where the other columns show no change.

    Both sides of every join grow with the data, so all are sort-merge joins. Without hints, Spark
    attributes nearly all of a file's size to the VARIANT and broadcasts millions of rows once that
    column is pruned.
    """
    stored_df = table.located()
    content = [name for name in table.column_names if name not in ("id", *SLOT_KEYS)]
    latest_df, period_bounds = materialize_and_measure(
        get_latest_per_key(deliveries, SLOT_KEYS, "received_at", "delivery_id")
        .withColumn("eval_json", to_stored_result_type(stored_df, col("eval_json")))
        .select(*SLOT_KEYS, struct(*content).alias("delivered")),
        extent("test_set_from"),
    )
    in_range = within_extent("test_set_from", period_bounds)
    differing_files = collect_set(when(col("differs"), col("_file")))
    matches_df, (has_changes, files, matched_files, max_id) = materialize_and_measure(
        _match_stored_rows(
            latest_df, stored_df.filter(in_range), content, _partial_digest
        ),
        struct(
            bool_or("differs"), differing_files, affected_files(), F.max("highest_id")
        ),
    )
    if files_to_check := sorted(set(matched_files) - set(files)):
        compared_df = _match_stored_rows(
            latest_df,
            table.located(files_to_check).filter(in_range),
            content,
            _full_digest,
        )
        files = [*files, *compared_df.agg(differing_files).first()[0]]

    is_new = lit(False)
    if has_changes or files:
        table.note_seen_id(max_id)
        last_id = table.note_last_id()
        is_new = col("id") > last_id
        updated_df = (
            table.located(files)
            .join(matches_df.hint("merge"), [*SLOT_KEYS, "_file"], "left")
            .withColumn("final", coalesce("delivered", struct(*content)))
            .select("id", *SLOT_KEYS, "final.*")
        )
        inserts_df = matches_df.filter(col("_file").isNull()).select(
            *SLOT_KEYS, "delivered.*"
        )
        table.exchange(
            files, union_all([updated_df, with_new_ids(inserts_df, last_id)])
        )

    matched_slots_df = (
        matches_df.filter(all_not_null("_salts"))
        .groupBy(*SLOT_KEYS)
        .agg(bit_or("_salts").alias("_salts"), lit(True).alias("touched"))
        .hint("merge")
    )
    action = when(is_new, "inserted").when(col("touched"), "updated").otherwise("kept")
    final_df = examine(table.read())
    merged_df = salted_join(
        final_df.hint("merge"),
        matched_slots_df,
        SLOT_KEYS,
        spread_by=["id"],
        how="left",
    )
    return merged_df.select(*final_df.columns, action.alias("action"))
