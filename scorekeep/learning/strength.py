"""Bradley-Terry strengths on a common scale, fitted from challenges among subsets of models."""

import logging

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from scorekeep.analysis.challenges import head_to_head
from scorekeep.learning.pair_systems import Links

log = logging.getLogger(__name__)

MAX_NEWTON_STEPS = 500
CONVERGENCE_TOLERANCE = 1e-12


def _win_probability(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_log_strengths(
    links: Links, a_wins: np.ndarray, b_wins: np.ndarray
) -> np.ndarray:
    """Maximize the log-likelihood with Newton's method, damping steps to prevent overshooting."""
    log_strength = np.zeros(len(links.names))
    for _ in range(MAX_NEWTON_STEPS):
        log_odds = log_strength[links.a] - log_strength[links.b]
        a_win_prob = _win_probability(log_odds)
        b_win_prob = _win_probability(-log_odds)
        win_prob_vs_dummy = _win_probability(log_strength)
        loss_prob_vs_dummy = _win_probability(-log_strength)
        residual = a_wins * b_win_prob - b_wins * a_win_prob
        step = links.solve(
            weights=(a_wins + b_wins) * a_win_prob * b_win_prob,
            anchors=2 * win_prob_vs_dummy * loss_prob_vs_dummy,
            target=links.per_model(residual, -residual)
            + loss_prob_vs_dummy
            - win_prob_vs_dummy,
        )
        step_bound = 2 * np.abs(step).max()
        if step_bound < CONVERGENCE_TOLERANCE:
            return log_strength
        log_strength += step * np.log1p(step_bound) / step_bound
    log.warning(
        "the strengths still moved by %g after %d steps", step_bound, MAX_NEWTON_STEPS
    )
    return log_strength


def _fit_task_type(meetings: pd.DataFrame) -> pd.DataFrame:
    meetings = meetings.sort_values(["model_a", "model_b"])
    links = Links.between(meetings["model_a"], meetings["model_b"])
    a_wins = meetings["a_wins"].to_numpy(float)
    b_wins = meetings["b_wins"].to_numpy(float)
    log_strength = _fit_log_strengths(links, a_wins, b_wins)
    strength = np.exp(log_strength - log_strength.max())
    return pd.DataFrame(
        {
            "type": meetings["type"].iloc[0],
            "model_name": links.names,
            "games": links.per_model(a_wins + b_wins, a_wins + b_wins).astype("int64"),
            "wins": links.per_model(a_wins, b_wins).astype("int64"),
            "strength": strength / strength.sum(),
        }
    )


def fit_bradley_terry(challenges: DataFrame) -> DataFrame:
    """Fit maximum-likelihood strengths per task type, normalized to sum to 1.

    Each pair of models in a challenge counts as one game, which model i wins with probability
    s_i / (s_i + s_j). One win and one loss against a dummy opponent of strength 1 keep estimates
    finite for unbeaten and winless models. The likelihood depends only on the head-to-head counts,
    so the challenges are read once.
    """
    return (
        head_to_head(challenges)
        .select("type", "model_a", "model_b", "a_wins", "b_wins")
        .groupBy("type")
        .applyInPandas(
            _fit_task_type,
            "type STRING, model_name STRING, games BIGINT, wins BIGINT, strength DOUBLE",
        )
    )
