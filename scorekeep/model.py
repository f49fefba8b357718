"""Evaluation domain model: tracks, task types, validation limits and keys.

A *suite* is one evaluated application. For every time window and task type it holds one
*evaluation* per track. An evaluation's nested *result* names a winner and lists one *entry* of
score statistics per model.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta


@dataclass(frozen=True)
class Track:
    """An evaluation schedule: its target table, window duration and number of models."""

    name: str
    table: str
    window: timedelta
    lineup_size: int


CURRENT = Track("current", "current_model_eval", timedelta(hours=1), lineup_size=1)
CHALLENGE = Track(
    "challenge", "challenge_model_eval", timedelta(hours=6), lineup_size=5
)
TRACKS = (CURRENT, CHALLENGE)
TRACK_NAMES = tuple(track.name for track in TRACKS)

# Expected values for a valid evaluation. Ranges are inclusive.
TASK_TYPES = ("EXTRACT", "MATCH", "COMPARE", "SUMMARY")
JUDGE_PANEL_TEXT = "['orvane-4-2', 'tessik-7-1', 'dovrin-2-6']"
CREATION_DELAY = timedelta(minutes=30)
SCORE_RANGE = (1, 5)
STD_RANGE = (0.2, 0.8)
DURATION_RANGE = (10, 300)
TEST_SET_SIZE_RANGE = (5000, 30000)

# The standard suite plan, which produces 500 evaluations per track.
FIRST_PERIOD = datetime(2025, 12, 15)
FULL_PLAN_PERIODS = 125

# Answers scoring below this threshold count as low quality.
LOW_SCORE_THRESHOLD = 3

# Within one track, a series is a suite's history for one task type and a slot is one window of it.
SERIES_KEYS = ("suite_id", "type")
SLOT_KEYS = (*SERIES_KEYS, "test_set_from")

# An answer is one model's response to one occurrence of a test item. Judges score answers.
ANSWER_KEYS = ("item_id", "item_time", "model_name", "track")

# The columns of a stored evaluation, excluding its id, and the fields of an entry.
CONTENT_COLUMNS = (
    "suite_id",
    "type",
    "eval_model",
    "test_set_from",
    "test_set_to",
    "test_set_size",
    "eval_json",
    "created_at",
)
STATISTICS = ("avg", "min", "max", "std")
ENTRY_FIELDS = ("model_name", *STATISTICS, "task_duration_sec")
