"""Brute-force reference implementations of computations that cannot be expressed in SQL."""

import json
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import product

import numpy as np

from tests.support import read_rows


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def _refuse(_):
    raise ValueError


def _reject_duplicate_keys(pairs):
    return dict(pairs) if len(dict(pairs)) == len(pairs) else _refuse(pairs)


def _number_or_none(value):
    return value if type(value) in (int, float) else None


def parse_entries(row):
    try:
        result = json.loads(
            row["eval_json"],
            parse_constant=_refuse,
            object_pairs_hook=_reject_duplicate_keys,
        )
        entries = result["eval"] if isinstance(result["eval"], list) else []
    except (ValueError, TypeError, KeyError):
        return []
    return [entry if isinstance(entry, dict) else {} for entry in entries]


def get_valid_entries(row):
    return [
        entry
        for entry in parse_entries(row)
        if isinstance(entry.get("model_name"), str)
        and 1 <= (_number_or_none(entry.get("avg")) or 0) <= 5
    ]


def finishers(row):
    def sort_key(entry):
        tie_breakers = (
            _number_or_none(entry.get(name)) for name in ("std", "task_duration_sec")
        )
        return -entry["avg"], *[
            np.inf if value is None else value for value in tie_breakers
        ]

    names = [
        entry["model_name"] for entry in sorted(get_valid_entries(row), key=sort_key)
    ]
    return list(dict.fromkeys(names))


def counted_scores(folder):
    scores_by_id = {row["score_id"]: row for row in read_rows(folder, "judge_scores")}
    return [
        row
        for row in scores_by_id.values()
        if row["score"] is not None and 1 <= row["score"] <= 5
    ]


def exact_mean(scores):
    return Fraction(sum(row["score"] for row in scores)) / len(scores)


def build_hourly_series(folder):
    latest_scores = {}
    for row in sorted(
        read_rows(folder, "current_model_eval"), key=lambda row: row["id"]
    ):
        score = _number_or_none((parse_entries(row) or [{}])[0].get("avg")) or 0
        if 1 <= score <= 5 and None not in (row["type"], row["test_set_from"]):
            latest_scores[row["suite_id"], row["type"], row["test_set_from"]] = score
    series = defaultdict(list)
    for (suite_id, task_type, timestamp), score in sorted(latest_scores.items()):
        series[suite_id, task_type].append((timestamp, score))
    return series


def elo(folder):
    rows = [
        row
        for row in read_rows(folder, "challenge_model_eval")
        if None not in (row["type"], row["test_set_from"]) and len(finishers(row)) >= 2
    ]
    for (suite_id, task_type), series in group_rows(rows, "suite_id", "type").items():
        ratings, contests = defaultdict(lambda: 1000.0), defaultdict(int)
        for row in sorted(series, key=lambda row: (row["test_set_from"], row["id"])):
            names = finishers(row)
            prev_ratings = [ratings[name] for name in names]
            for i, j in product(range(len(names)), repeat=2):
                if i != j:
                    expected = 1 / (
                        1 + 10 ** ((prev_ratings[j] - prev_ratings[i]) / 400)
                    )
                    ratings[names[i]] += 32 / (len(names) - 1) * ((i < j) - expected)
            for name in names:
                contests[name] += 1
        for name, rating in ratings.items():
            keys = {"suite_id": suite_id, "type": task_type, "model_name": name}
            yield keys | {"contests": contests[name], "rating": rating}


def bradley_terry(folder):
    rows = [
        row
        for row in read_rows(folder, "challenge_model_eval")
        if row["type"] is not None
    ]
    for (task_type,), challenges in group_rows(rows, "type").items():
        rankings = [
            ranking for ranking in map(finishers, challenges) if len(ranking) >= 2
        ]
        names = sorted({name for ranking in rankings for name in ranking})
        wins = np.zeros((len(names) + 1, len(names) + 1))
        wins[-1, :-1] = wins[:-1, -1] = 1
        for ranking in rankings:
            for rank, name in enumerate(ranking):
                for loser in ranking[rank + 1 :]:
                    wins[names.index(name), names.index(loser)] += 1
        games = wins + wins.T
        strength = np.ones(len(wins))
        for _ in range(20_000 if names else 0):
            strength = wins.sum(axis=1) / (
                games / np.add.outer(strength, strength)
            ).sum(axis=1)
        for index, name in enumerate(names):
            yield {
                "type": task_type,
                "model_name": name,
                "games": int(games[index, :-1].sum()),
                "wins": int(wins[index, :-1].sum()),
                "strength": float(strength[index] / strength[:-1].sum()),
            }


def abilities(folder):
    for (task_type,), scores in group_rows(counted_scores(folder), "type").items():
        cells = group_rows(scores, "model_name", "item_id")
        observed = np.array([float(exact_mean(cell)) for cell in cells.values()])
        param_index = {
            name: index for index, name in enumerate({n for key in cells for n in key})
        }
        design = np.zeros((len(cells), len(param_index)))
        for index, (model, item) in enumerate(cells):
            design[index, [param_index[model], param_index[item]]] = 1, -1
        ridge_matrix = design.T @ design + np.eye(len(param_index))
        solution = np.linalg.solve(
            ridge_matrix, design.T @ (observed - observed.mean())
        )
        for model in {model for model, _ in cells}:
            model_scores = observed[design[:, param_index[model]] == 1]
            yield {
                "type": task_type,
                "model_name": model,
                "items": len(model_scores),
                "raw_mean": float(model_scores.mean()),
                "adjusted_mean": float(observed.mean() + solution[param_index[model]]),
            }


def _split_segments(values):
    def cost(segment):
        return sum(value * value for value in segment) - Fraction(
            sum(segment) ** 2, len(segment)
        )

    candidates = range(6, len(values) - 5)
    split = min(
        candidates, key=lambda i: cost(values[:i]) + cost(values[i:]), default=None
    )
    if (
        split is None
        or cost(values) - cost(values[:split]) - cost(values[split:]) <= 2500
    ):
        return [values]
    return _split_segments(values[:split]) + _split_segments(values[split:])


def change_points(folder):
    for (suite_id, task_type), series in build_hourly_series(folder).items():
        timestamps = [timestamp for timestamp, _ in series]
        scaled_scores = [
            int((Decimal(str(v)) * 100).quantize(1, ROUND_HALF_UP)) for _, v in series
        ]
        for segment in _split_segments(scaled_scores):
            segment_timestamps = timestamps[: len(segment)]
            timestamps = timestamps[len(segment) :]
            yield {
                "suite_id": suite_id,
                "type": task_type,
                "first_from": segment_timestamps[0],
                "last_from": segment_timestamps[-1],
                "evaluations": len(segment),
                "mean_score": sum(segment) / len(segment) / 100,
            }


def compute_win_probabilities(folder):
    """Yield bootstrap win probabilities: exact for up to five items, else from 20,000 resamples."""
    scores = [row for row in counted_scores(folder) if row["track"] == "challenge"]
    for row in scores:
        item_time = row["item_time"]
        row["start"] = item_time.replace(
            hour=item_time.hour // 6 * 6, minute=0, second=0, microsecond=0
        )
    rng = np.random.default_rng(0)
    for window_key, test_set in group_rows(scores, "suite_id", "type", "start").items():
        cells = group_rows(test_set, "model_name", "item_id")
        models, items = (sorted(set(keys)) for keys in zip(*cells))
        score_matrix = np.array(
            [
                [float(exact_mean(cells[m, i])) if cells[m, i] else 0 for i in items]
                for m in models
            ]
        )
        num_items = len(items)
        if num_items <= 5:
            sample_indices = np.array(list(product(range(num_items), repeat=num_items)))
        else:
            sample_indices = rng.integers(num_items, size=(20_000, num_items))
        resampled = score_matrix[:, sample_indices]
        means = (
            resampled.sum(axis=2) / np.maximum((resampled > 0).sum(axis=2), 1)
        ).round(9)
        is_winner = means == means.max(axis=0)
        for model, probability in zip(
            models, (is_winner / is_winner.sum(axis=0)).mean(axis=1)
        ):
            yield (*window_key, model, num_items), probability


def compute_suite_means(folder):
    """Return the sorted candidate names and each suite's mean score per evaluated candidate.

    Within a suite, candidates are ordered by first appearance.
    """
    candidates = {row["model_name"] for row in read_rows(folder, "candidate_models")}
    suite_scores = defaultdict(lambda: defaultdict(list))
    for row in sorted(
        read_rows(folder, "challenge_model_eval"), key=lambda row: row["id"]
    ):
        for entry in get_valid_entries(row):
            if entry["model_name"] in candidates:
                suite_scores[row["suite_id"]][entry["model_name"]].append(entry["avg"])
    means = {
        s: {m: float(np.mean(v)) for m, v in scores.items()}
        for s, scores in suite_scores.items()
    }
    return sorted(candidates), means
