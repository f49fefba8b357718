"""Per-suite score predictions for untried candidates, and clustering of suites by score profile."""

import logging

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    desc,
    explode,
    lit,
    map_from_arrays,
    map_from_entries,
    pandas_udf,
    rint,
    sort_array,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from scorekeep.functions.numbers import clamp, widen_to_decimal
from scorekeep.model import SCORE_RANGE
from scorekeep.operators.frames import with_column_computed_once
from scorekeep.operators.matchups import generate_matchups
from scorekeep.operators.results import get_valid_entries
from scorekeep.session import run_concurrently, materialize, materialize_and_measure
from scorekeep.sources.inputs import collect_model_names

log = logging.getLogger(__name__)

MIN_TRIED_MODELS = 8
MIN_NOISE_VARIANCE = 1e-6
PROFILES_PER_TASK = 200_000
MIN_TASKS = 3
RESTARTS = 3
MAX_ITERATIONS = 100

# Fixed-point scale: means are summed as integers so that the result is independent of row order.
UNITS_PER_POINT = 10**15


def _compute_observed_means(challenges: DataFrame, model_names: list[str]) -> DataFrame:
    """Compute `observed_avg` and the first entry's sort key per suite and evaluated candidate."""
    scaled_avg = widen_to_decimal(rint(col("avg") * UNITS_PER_POINT).cast("bigint"))
    sort_key = widen_to_decimal(col("id")) * 2**31 + col("entry_no")
    return (
        get_valid_entries(challenges)
        .where(col("model_name").isin(model_names))
        .groupBy("suite_id", "model_name")
        .agg(
            (avg(scaled_avg).cast("double") / UNITS_PER_POINT).alias("observed_avg"),
            F.min(sort_key).alias("first_entry"),
        )
    )


def _collect_map_by_model(value: Column) -> Column:
    return map_from_entries(collect_list(struct("model_name", value)))


def _map_to_ordered_array(model_names: list[str], map_col: str) -> Column:
    """Return a map's values as an array ordered by `model_names`, with null for missing models."""
    names = lit(model_names).cast("array<string>")
    return transform(names, lambda name: try_element_at(map_col, name))


def _fit_gaussian(
    train_df: DataFrame, model_names: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate model means and covariances across suites from pairwise-complete observations."""
    suite_scores = train_df.groupBy("suite_id").agg(
        sort_array(collect_list(struct("model_name", "observed_avg"))).alias("lineup")
    )
    moments = (
        generate_matchups(suite_scores, "lineup", with_self=True)
        .groupBy("a.model_name", "b.model_name")
        .agg(avg("a.observed_avg"), covar_pop("a.observed_avg", "b.observed_avg"))
        .collect()
    )
    model_index = {name: index for index, name in enumerate(model_names)}
    means = {a: mean for a, b, mean, _ in moments if a == b}
    default_mean = np.mean(sorted(means.values()) or SCORE_RANGE)
    covariance = np.zeros((len(model_names), len(model_names)))
    for a, b, _, value in moments:
        covariance[model_index[a], model_index[b]] = covariance[
            model_index[b], model_index[a]
        ] = value

    # Covariances estimated from different sets of suites can be inconsistent. The smaller half of
    # the eigenvalues mostly reflects that error, so clip them to a noise floor.
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    noise_floor = (
        max(np.median(eigenvalues), -eigenvalues.min(), MIN_NOISE_VARIANCE)
        if model_names
        else 0
    )
    covariance = (eigenvectors * np.maximum(eigenvalues, noise_floor)) @ eigenvectors.T
    return np.array([means.get(name, default_mean) for name in model_names]), covariance


def predict_untried(challenges: DataFrame, candidates: DataFrame) -> DataFrame:
    """Predict the mean score for every suite and candidate, whether evaluated or not.

    A suite's scores are treated as one sample from a multivariate Gaussian over the candidates,
    and missing scores are imputed with their conditional mean given the observed ones. Fitting is
    a single aggregation with one row per candidate pair. For suites with enough evaluated models,
    the first model is held out to measure prediction error.
    """
    model_names = collect_model_names(candidates)
    suite_window = Window.partitionBy("suite_id")
    is_first = col("first_entry") == F.min("first_entry").over(suite_window)
    observed_means = materialize(
        _compute_observed_means(challenges, model_names).withColumn(
            "held_out", is_first & (count("*").over(suite_window) >= MIN_TRIED_MODELS)
        )
    )
    means, covariance = _fit_gaussian(
        observed_means.where(~col("held_out")), model_names
    )

    def impute_scores(scores: np.ndarray) -> np.ndarray:
        is_observed = ~np.isnan(scores)
        weights = np.linalg.solve(
            covariance[np.ix_(is_observed, is_observed)], (scores - means)[is_observed]
        )
        return means + covariance[:, is_observed] @ weights

    @pandas_udf("array<double>")
    def predict(known_scores: pd.Series) -> pd.Series:
        return known_scores.map(impute_scores)

    suites = observed_means.groupBy("suite_id").agg(
        _collect_map_by_model(col("observed_avg")).alias("observed"),
        _collect_map_by_model(when(~col("held_out"), col("observed_avg"))).alias(
            "known"
        ),
        F.max(when(col("held_out"), col("model_name"))).alias("held_out_model"),
    )
    predictions = map_from_arrays(
        lit(model_names).cast("array<string>"),
        predict(_map_to_ordered_array(model_names, "known")),
    )
    return suites.select(
        "*", explode(predictions).alias("model_name", "predicted")
    ).select(
        "suite_id",
        "model_name",
        try_element_at("observed", "model_name").alias("observed_avg"),
        col("model_name").eqNullSafe(col("held_out_model")).alias("held_out"),
        clamp(col("predicted"), *SCORE_RANGE).alias("predicted_avg"),
    )


def _build_profiles(challenges: DataFrame, model_names: list[str]) -> DataFrame:
    """Build a mean-centred score vector (0 if missing) per suite with enough evaluated models."""
    suites = (
        _compute_observed_means(challenges, model_names)
        .groupBy("suite_id")
        .agg(
            count("*").alias("tried_models"),
            _collect_map_by_model(col("observed_avg")).alias("observed"),
        )
        .where(col("tried_models") >= MIN_TRIED_MODELS)
    )
    means = _map_to_ordered_array(model_names, "observed")
    total = aggregate(array_compact(means), lit(0.0), lambda acc, x: acc + x)
    profile = transform(
        means, lambda mean: zeroifnull(F.round(mean - col("level"), 13))
    )
    return with_column_computed_once(
        suites, "level", total / col("tried_models")
    ).select("suite_id", "tried_models", profile.alias("profile"))


def _euclidean_distance(centroid: Column) -> Column:
    squared_diffs = zip_with("profile", centroid, lambda x, y: (x - y) * (x - y))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def _run_k_means(features_df: DataFrame, clusters: int, seed: int) -> DataFrame:
    """Add `cluster_no` using the lowest-cost model from several k-means restarts."""
    params = {"predictionCol": "cluster_no", "solver": "row", "maxIter": MAX_ITERATIONS}
    restart_seeds = range(seed * RESTARTS, (seed + 1) * RESTARTS)
    estimators = [
        KMeans(k=clusters, seed=restart_seed, **params)
        for restart_seed in restart_seeds
    ]
    models = run_concurrently(
        features_df.sparkSession,
        lambda estimator: estimator.fit(features_df),
        estimators,
    )
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.9g}")
    )
    if best_model.summary.numIter >= MAX_ITERATIONS:
        log.warning("the clusters had not settled after %d iterations", MAX_ITERATIONS)
    return best_model.transform(features_df)


def _fill_empty_clusters(assignments: DataFrame, clusters: int) -> DataFrame:
    """Reseed any clusters that k-means left empty and add each suite's `distance` to its centroid.

    Among clusters with non-identical profiles, the profile farthest from its centroid seeds an
    empty cluster. Members of its cluster that are closer to it than to the centroid move with it.
    """
    for _ in range(clusters):
        stats_df = assignments.groupBy("cluster_no").agg(
            Summarizer.mean(col("features")), F.min("profile") != F.max("profile")
        )
        stats = {
            cluster_no: (mean.toArray().tolist(), is_splittable)
            for cluster_no, mean, is_splittable in stats_df.collect()
        }
        centroids = [
            stats[cluster_no][0] if cluster_no in stats else [0.0]
            for cluster_no in range(clusters)
        ]
        assignments = assignments.withColumn(
            "distance", _euclidean_distance(lit(centroids)[col("cluster_no")])
        )
        empty_clusters = [
            cluster_no for cluster_no in range(clusters) if cluster_no not in stats
        ]
        splittable_clusters = [
            cluster_no
            for cluster_no, (_, is_splittable) in stats.items()
            if is_splittable
        ]
        if not (empty_clusters and splittable_clusters):
            break
        eligible_suites = assignments.where(col("cluster_no").isin(splittable_clusters))
        farthest_suite = eligible_suites.orderBy(
            desc(F.round("distance", 12)), "suite_id"
        ).first()
        is_closer = _euclidean_distance(lit(farthest_suite.profile)) < col("distance")
        should_reassign = (col("cluster_no") == farthest_suite.cluster_no) & is_closer
        cluster_no = when(should_reassign, empty_clusters[0]).otherwise(
            col("cluster_no")
        )
        assignments = assignments.withColumn("cluster_no", cluster_no)
    return assignments


def cluster_suites(
    challenges: DataFrame, candidates: DataFrame, clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster suites by score profile using k-means, keeping the best of several restarts.

    `distance` is the Euclidean distance from a suite's profile to its cluster centroid.
    """
    model_names = collect_model_names(candidates)
    profiles, num_profiles = materialize_and_measure(
        _build_profiles(challenges, model_names), count("*")
    )

    # K-means initialization samples per partition, so partitioning and order must be deterministic.
    features_df = (
        profiles.repartition(num_profiles // PROFILES_PER_TASK + MIN_TASKS, "suite_id")
        .sortWithinPartitions("suite_id")
        .withColumn("features", array_to_vector(col("profile")))
    )
    if num_profiles == 0:
        assignments = features_df.withColumn("cluster_no", lit(0))
    else:
        assignments = _run_k_means(features_df, clusters, seed)
    final_assignments = _fill_empty_clusters(assignments, clusters)
    return final_assignments.select(
        "suite_id", "tried_models", "cluster_no", "distance"
    )
