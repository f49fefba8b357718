"""Predicting from the prompt which answers will score low, so that they can be judged first."""

import logging
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    floor,
    inline,
    lit,
    log2,
    size,
    struct,
)

from scorekeep.functions.text import lower_ascii
from scorekeep.functions.times import utc_literal
from scorekeep.model import LOW_SCORE_THRESHOLD
from scorekeep.operators.frames import spread
from scorekeep.operators.scores import counted_scores, sum_aggregates
from scorekeep.session import materialize_and_measure, make_scratch_path

log = logging.getLogger(__name__)

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
NUM_HASHED_FEATURES = 2**16
MAX_ITERATIONS = 20

# L2 regularization strength, relative to the loss summed over all training examples.
PRIOR_PRECISION = 30.0


def _categorical_term(feature_name: str, value: Column) -> Column:
    return concat_ws("=", lit(feature_name), value.cast("string"))


def _with_terms(items: DataFrame) -> DataFrame:
    """Add `terms`: the full prompt's distinct tokens, length bucket, language and channel."""
    tokenizer = RegexTokenizer(
        inputCol="prompt", outputCol="words", pattern=WORD_PATTERN, gaps=False
    )
    categorical_terms = array(
        _categorical_term("length", floor(log2(size("words") + 1))),
        _categorical_term("lang", lower_ascii(col("lang"))),
        _categorical_term("channel", col("channel")),
    )
    return tokenizer.transform(items.fillna("", ["prompt"])).withColumn(
        "terms", concat(array_distinct("words"), categorical_terms)
    )


def _build_examples(
    scores: DataFrame, items: DataFrame, cut_off: datetime
) -> DataFrame:
    is_low = col("total") < col("scores") * (100 * LOW_SCORE_THRESHOLD)
    answers_by_item = (
        counted_scores(scores, "item_id", "model_name", "item_time")
        .groupBy("item_id", "model_name")
        .agg(*sum_aggregates(), F.min("item_time").alias("first_time"))
        .transform(spread, "item_id")
        .groupBy("item_id")
        .agg(
            (F.min("first_time") >= utc_literal(cut_off)).alias("is_new"),
            collect_list(struct("model_name", is_low.alias("is_low"))).alias("answers"),
        )
    )
    examples = (
        _with_terms(answers_by_item.join(items, "item_id"))
        .select("item_id", "is_new", "terms", inline("answers"))
        .withColumn(
            "terms",
            array_append("terms", _categorical_term("model", col("model_name"))),
        )
    )
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(examples).drop("terms")


def _fit(train_df: DataFrame, num_examples: int) -> LogisticRegressionModel:
    """Fit a logistic regression, then save and reload it through the shared scratch directory.

    A freshly fitted model references its session, which cannot always be serialized to executors.
    The reloaded model holds only its coefficients.
    """
    estimator = LogisticRegression(
        regParam=PRIOR_PRECISION / num_examples,
        standardization=False,
        maxIter=MAX_ITERATIONS,
    )
    model_path = make_scratch_path(train_df.sparkSession, "low_score_model")
    model = estimator.fit(train_df.withColumn("label", col("is_low").cast("double")))
    if model.summary.totalIterations >= MAX_ITERATIONS:
        previous_loss, final_loss = model.summary.objectiveHistory[-2:]
        log.warning(
            "the loss still fell by %g in iteration %d",
            previous_loss - final_loss,
            MAX_ITERATIONS,
        )
    model.save(model_path)
    return LogisticRegressionModel.load(model_path)


def predict_low_score_risk(
    scores: DataFrame, items: DataFrame, cut_off: datetime
) -> DataFrame:
    """Predict the low-score `risk` of each answer to an item first used at or after `cut_off`.

    A logistic regression on hashed tokens is trained on earlier items only. `is_low` is the
    ground-truth label.
    """
    is_train = ~col("is_new")
    examples, (num_train, num_positive) = materialize_and_measure(
        _build_examples(scores, items, cut_off),
        struct(count_if(is_train), count_if(is_train & col("is_low"))),
    )
    test_df = examples.filter("is_new")
    if 0 < num_positive < num_train:
        test_df = _fit(examples.filter(is_train), num_train).transform(test_df)
        risk = vector_to_array(col("probability"))[1]
    else:
        risk = lit((num_positive + 1) / (num_train + 2))
    return test_df.select("item_id", "model_name", "is_low", risk.alias("risk"))
