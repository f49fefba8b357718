"""Small edge-case input tables with many ties, nulls, type mismatches and malformed JSON.

All data, including the corrupted text, is synthetic. Values are drawn from small sets so that key
collisions and ties occur at every level.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from scorekeep.model import (
    CHALLENGE,
    CREATION_DELAY,
    CURRENT,
    JUDGE_PANEL_TEXT,
    TASK_TYPES,
    TRACKS,
)
from tests.support import START

# Daylight saving time starts in New York on the following day.
BASE_TIME = datetime(2026, 3, 7)

JUDGES = ["ava-1", "bo-2", "cy-3"]
CANDIDATES = [*JUDGES, "ava-2", "bo-3", "cy-4", "dee-1", "dee-2", "Zed-1", "élan-1"]
UNKNOWN_MODEL_NAMES = [
    "AVA-1",
    " bo_2 ",
    "cy.3",
    "",
    "～",
    "\U0001f600",
    "it's",
    "ÉLAN-1",
]
EDGE_CASE_TYPES = [None, "", "match", "MATCH ", "OTHER"]
EDGE_CASE_VALUES = [
    None,
    "n/a",
    "3.5",
    True,
    False,
    [4],
    {"x": 1},
    0,
    -1,
    7,
    12.5,
    35.0,
    2**40,
    "NaN",
]
EDGE_CASE_PANELS = [
    None,
    "",
    "[",
    "[]",
    "[ , '' ]",
    "ava-1",
    " ['ava-1']",
    "['ava-1']\n",
    "['cy-3', \"ava-1\",bo-2,'ava-1']",
    "['ava-1', 'bo-2', 'cy-3']",
    "['ava-1',\t'bo-2', 'Zed-1']",
]
EDGE_CASE_RESULTS = [
    None,
    "",
    " ",
    "null",
    "12",
    '"text"',
    "[]",
    "{}",
    "pending",
    '{"win_model": "ava-1"',
    "{'win_model': 'ava-1'}",
    '{"win_model": "ava-1",}',
    '{"win_model": "ava-1", "eval": [NaN]}',
    '{"win_model": "ava-1", "eval": [-Infinity]}',
    '{"win_model": "ava-1", "win_model": "bo-2"}',
    '{"win_model": "ava-1", "eval": [{"avg": 3, "avg": 4}]}',
    '{"win_model": "ava-1"} trailing',
    '{"win_model": "ava-1"}]',
    '{"win_model": "ava-1"},"x"]',
    '{"win_model": "ava-1"}, {}',
    ' {"win_model": "ava-1", "note": "NaN,]", "": null, "a.b": 1e2} ',
    '{"Win_Model": "ava-1", "EVAL": []}',
    '{"win_model": 5, "eval": "[]"}',
    '{"win_model": "ava-1", "eval": {"model_name": "ava-1", "avg": 4}}',
]
EDGE_CASE_TIMESTAMPS = [
    "2026-02-30T00:00:00Z",
    "2026-03-07T24:00:00Z",
    "2026-03-07T23:59:60Z",
    "2026-03-07 00:00:00Z",
    "2026-03-07T00:00:00",
    "2026-03-07T00:00:00.5Z",
    "2026-03-07T00:00:00+0900",
    "2026-03-07T00:00:00+09:60",
    "2026-03-07T00:00:00Z\n",
    "0000-01-01T00:00:00Z",
]
TIME_OFFSETS = [
    timedelta(minutes=20),
    timedelta(hours=9),
    timedelta(microseconds=1),
    -timedelta(0, 0.25),
]


class _EdgeCaseGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def mostly(self, default, edge_cases, rate=0.06):
        return self.pick(edge_cases) if self.random.random() < rate else default

    def with_copies(self, rows):
        rows = rows + self.random.choices(rows, k=len(rows) // 10)
        self.random.shuffle(rows)
        return rows

    def entry(self, name, avg):
        fields = {
            "model_name": self.mostly(name, UNKNOWN_MODEL_NAMES + JUDGES),
            "avg": avg,
            "min": self.mostly(round(avg * 0.75, 2), [avg, 1, 0.99]),
            "max": self.mostly(round(avg * 1.1, 2), [avg, 5, 5.01] if avg > 1 else [1]),
            "std": self.pick([0, 0.2, 0.2, 0.5, 0.8, 0.81]),
            "task_duration_sec": self.pick([9, 10, 10, 120, 300, 301]),
        }
        record = {
            key: self.mostly(value, EDGE_CASE_VALUES, 0.02)
            for key, value in fields.items()
        }
        record.pop(self.mostly(None, list(fields)), None)
        return self.mostly(record, EDGE_CASE_VALUES, 0.02)

    def result(self, track, period):
        size = self.mostly(track.lineup_size, [0, 1, 2, 9])
        if track == CHALLENGE:
            means = [3, 3.5, 3.745, 4.1, 4.1]
        else:
            means = [3.1 + period // 50 % 2] * 30 + [1, 2.2, 3.09, 3.105, 5]
        means = self.mostly(means, [[0, 0.57, 1], [1]], 0.04)
        names = self.random.sample(CANDIDATES, size)
        if track == CURRENT and names:
            names[0] = self.mostly(CANDIDATES[period // 70 % 2], CANDIDATES, 0.03)
        entries = [self.entry(name, self.pick(means)) for name in names]
        winner = self.mostly(
            min(names, default=None), UNKNOWN_MODEL_NAMES + EDGE_CASE_VALUES, 0.04
        )
        return {"win_model": winner, "eval": entries}

    def evaluation(self, track):
        suite_id = self.pick([1, 1, 1, 1, 1, 1, 2, 3, 9])
        period = self.random.randrange(200 if suite_id == 1 else 4)
        start = (
            BASE_TIME + period * track.window + self.mostly(timedelta(0), TIME_OFFSETS)
        )
        durations = [
            timedelta(0),
            -track.window,
            timedelta(days=40),
            timedelta(0, 1.5),
            *TIME_OFFSETS,
        ]
        end = start + self.mostly(track.window, durations, 0.03)
        eval_json = json.dumps(
            self.result(track, period), ensure_ascii=self.pick([True, False])
        )
        return {
            "suite_id": suite_id,
            "type": self.mostly(
                self.pick(TASK_TYPES[: 2 if suite_id == 1 else 4]), EDGE_CASE_TYPES
            ),
            "eval_model": self.mostly(JUDGE_PANEL_TEXT, EDGE_CASE_PANELS),
            "test_set_from": self.mostly(
                start, [None, START, datetime(1969, 12, 31, 23)], 0.03
            ),
            "test_set_to": self.mostly(end, [None], 0.02),
            "test_set_size": self.mostly(
                self.pick([5000, 9000, 30000]), [None, 0, -1, 2**31 - 1]
            ),
            "eval_json": self.mostly(eval_json, EDGE_CASE_RESULTS, 0.1),
            "created_at": self.mostly(end + CREATION_DELAY, [None, end, start]),
        }

    def stored(self, track):
        ids = self.random.sample(range(-5, 5000), 1200)
        return [{"id": eval_id} | self.evaluation(track) for eval_id in ids]

    def delivery(self, delivery_id):
        track = self.pick(TRACKS)
        arrival_offset = timedelta(days=self.random.randrange(6)) - self.pick(
            [timedelta(0), *TIME_OFFSETS]
        )
        return self.evaluation(track) | {
            "delivery_id": delivery_id,
            "track": self.mostly(track.name, ["Current", "", "shadow"]),
            "received_at": BASE_TIME + arrival_offset,
        }

    def line(self, line_id):
        track = self.pick(TRACKS)
        record = {
            "suite_id": line_id,
            "type": "MATCH",
            "eval_model": "[]",
            "test_set_size": 9,
        }
        for key in ("test_set_from", "test_set_to", "created_at"):
            timestamp = "2026-03-08T02:30:00" + self.pick(
                ["Z", "+09:00", "-03:30", "-00:45"]
            )
            record[key] = self.mostly(timestamp, EDGE_CASE_TIMESTAMPS)
        record["eval_json"] = self.result(track, 0)
        text = json.dumps(
            {key: self.mostly(v, EDGE_CASE_VALUES, 0.04) for key, v in record.items()}
        )
        edge_cases = [
            f"  {text} ",
            f"{text}\n{text}",
            f"{text}\r\n \rx",
            text * 2,
            text[:-9],
            "\t",
        ]
        return {
            "line_id": line_id,
            "track": self.mostly(track.name, ["shadow", "a/b", "007", ""]),
            "line_text": self.mostly(
                text, edge_cases * 4 + EDGE_CASE_RESULTS[1:], 0.25
            ),
        }

    def model_result(self, result_id):
        track = self.pick(TRACKS)

        def sample_statistic(*values):
            return self.mostly(
                self.pick(values), [None, float("nan"), float("-inf")], 0.03
            )

        return {
            "result_id": result_id,
            "suite_id": self.pick([1, 2, 3, 9]),
            "track": self.mostly(track.name, ["shadow"]),
            "type": self.mostly(self.pick(TASK_TYPES), EDGE_CASE_TYPES[1:], 0.01),
            "test_set_from": BASE_TIME
            + timedelta(days=1)
            + self.random.randrange(4) * track.window,
            "pos": self.random.randrange(7),
            "test_set_size": self.mostly(self.pick([5000, 9000]), [None, -1]),
            "model_name": self.mostly(
                self.pick(CANDIDATES), [None, *UNKNOWN_MODEL_NAMES]
            ),
            "avg_score": sample_statistic(4.099, 4.101, 4.095, 3.0, 1.005),
            "min_score": sample_statistic(0.96, 1.0, 2.675),
            "max_score": sample_statistic(5.04, 4.995, 4.5),
            "std_score": sample_statistic(0.199, 0.204, 0.5),
            "task_duration_sec": self.mostly(self.pick([10, 20]), [None]),
            "reported_at": BASE_TIME + timedelta(seconds=self.random.randrange(3)),
        }

    def scores(self):
        delays = [
            timedelta(minutes=minutes) for minutes in (-900, 30, 31, 90, 390, 391, 3000)
        ]
        for _ in range(350):
            start = BASE_TIME + timedelta(hours=self.pick([0, 5, 6, 24, 26]))
            item_fields = {
                "suite_id": self.pick([1, 1, 2, 3, 4, 5]),
                "track": self.mostly(self.pick(TRACKS).name, ["shadow"]),
                "type": self.mostly(self.pick(TASK_TYPES[:2]), EDGE_CASE_TYPES[1:]),
                "item_id": self.random.randrange(70),
                "item_time": start + self.mostly(timedelta(0), TIME_OFFSETS, 0.4),
            }
            for model in self.random.sample(
                CANDIDATES[5:] + UNKNOWN_MODEL_NAMES[4:6], self.pick([1, 2, 5])
            ):
                for judge in self.mostly(
                    JUDGES, [JUDGES[:1], JUDGES * 2, ["guest", "bo-2"]], 0.3
                ):
                    value = self.mostly(
                        self.pick("3344"), ["0.99", "1", "3.01", "5", "5.01", ""]
                    )
                    delay = self.mostly(
                        timedelta(minutes=self.pick([1, 2])), delays, 0.15
                    )
                    yield item_fields | {
                        "model_name": model,
                        "judge_name": judge,
                        "score": Decimal(value) if value else None,
                        "duration_sec": self.pick([None, None, 10, 20]),
                        "scored_at": item_fields["item_time"] + delay,
                    }

    def item(self, item_id):
        return {
            "item_id": item_id,
            "suite_id": 1,
            "lang": self.pick([None, "en", "EN", "É", "UNKNOWN"]),
            "channel": self.pick([None, "forum", "Forum", ""]),
            "prompt": self.pick([None, "", " ", "mulzel kasin?", "バカド " * 3000]),
        }


def tables(seed):
    """Generate rows for every input table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    periods_by_suite = {1: 1100, 2: 4, 3: 3, 4: 2, 5: 0, 6: -2}
    scores = list(generator.scores())
    generator.random.shuffle(scores)
    return {
        "candidate_models": [
            {
                "model_name": name,
                "family": name.split("-")[0],
                "is_judge": name in JUDGES,
            }
            for name in CANDIDATES
        ],
        "eval_suites": [
            {"suite_id": suite_id, "start_time": BASE_TIME, "num_periods": num_periods}
            for suite_id, num_periods in periods_by_suite.items()
        ],
        **{track.table: generator.stored(track) for track in TRACKS},
        "incoming_evals": generator.with_copies(
            [generator.delivery(i) for i in range(500)]
        ),
        "eval_lines": [generator.line(i) for i in range(400)],
        "model_results": generator.with_copies(
            [generator.model_result(i) for i in range(700)]
        ),
        "judge_scores": generator.with_copies(
            [row | {"score_id": i} for i, row in enumerate(scores)]
        ),
        "test_items": [generator.item(i) for i in range(60)],
    }
