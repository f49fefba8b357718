"""Estimate model ability adjusted for item difficulty, to compare models tested on different items.

An observation is a model's mean score on an item, fitted as overall mean + ability - difficulty
with a ridge penalty of 1 on both. Given the abilities, each difficulty has a closed form.
Substituting it leaves a linear system in the abilities alone, whose terms are sums over items. The
items are therefore scanned once, with no iteration over item-level data.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, sort_array, struct

from scorekeep.functions.numbers import mean_score
from scorekeep.learning.pair_systems import Links
from scorekeep.operators.frames import group_without_partial_agg
from scorekeep.operators.matchups import generate_matchups
from scorekeep.operators.scores import counted_scores, sum_aggregates


def _fit_task_type(terms: pd.DataFrame) -> pd.DataFrame:
    terms = terms.sort_values(["model_a", "model_b"])
    links = Links.between(terms["model_a"], terms["model_b"])
    is_diagonal = links.a == links.b
    diagonal = {
        name: terms[name].to_numpy()[is_diagonal]
        for name in ("items", "total", "share", "pooled")
    }
    overall_mean = diagonal["total"].sum() / diagonal["items"].sum()
    ability = links.solve(
        weights=np.where(is_diagonal, 0.0, terms["share"]),
        anchors=1 + diagonal["share"],
        target=diagonal["total"]
        - diagonal["pooled"]
        - overall_mean * diagonal["share"],
    )
    return pd.DataFrame(
        {
            "type": terms["type"].iloc[0],
            "model_name": links.names,
            "items": diagonal["items"],
            "raw_mean": diagonal["total"] / diagonal["items"],
            "adjusted_mean": overall_mean + ability,
        }
    )


def estimate_adjusted_ability(scores: DataFrame) -> DataFrame:
    """Return the raw mean and the mean at average item difficulty, per task type and model."""
    item_keys = ["item_id", "type"]
    item_weight = 1 / (count("*") + 1)
    observations_df = (
        counted_scores(scores, *item_keys, "model_name")
        .groupBy(*item_keys, "model_name")
        .agg(*sum_aggregates())
        .withColumn("observed", mean_score(col("total"), col("scores")))
    )
    lineups_df = group_without_partial_agg(observations_df, *item_keys).agg(
        sort_array(collect_list(struct("model_name", "observed"))).alias("lineup"),
        item_weight.alias("share"),
        (item_weight * F.sum("observed")).alias("pooled"),
    )
    terms_df = (
        generate_matchups(lineups_df, "lineup", with_self=True)
        .groupBy(
            "type",
            col("a.model_name").alias("model_a"),
            col("b.model_name").alias("model_b"),
        )
        .agg(
            count("*").alias("items"),
            F.sum("a.observed").alias("total"),
            F.sum("share").alias("share"),
            F.sum("pooled").alias("pooled"),
        )
    )
    return terms_df.groupBy("type").applyInPandas(
        _fit_task_type,
        "type STRING, model_name STRING, items BIGINT, raw_mean DOUBLE, adjusted_mean DOUBLE",
    )
