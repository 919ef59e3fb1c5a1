"""Small linear models that predict a review's outcome or impute a missing amount.

Inputs are named categorical features: codes or buckets. Every feature value, however rare, is
hashed to a binary indicator, so model size is bounded regardless of the data, and null or unseen
values need no special handling. Models are fitted to convergence with Spark ML.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.columns import named
from plumbline.runtime import (
    checkpoint_with_metrics,
    create_small_df,
    choose_task_count,
)

HASH_BUCKETS = 1 << 20
MAX_ITERATIONS = 2000
# The classifier's L2 penalty, in rows. It shrinks the weights of rarer features towards zero.
PRIOR_ROWS = 1.0
SCORE_DIGITS = 6


def feature_tokens(features: Mapping[str, Column]) -> Column:
    """Encode features as tokens like ``channel=web``. A null feature yields only its name."""
    return F.array(
        *[
            F.concat_ws("=", F.lit(name), v.cast("string"))
            for name, v in features.items()
        ]
    )


def magnitude_bucket(amount: Column, base: float = 2.0) -> Column:
    """Round an amount down to a power of ``base``. Return 0 below 1, and -1 if negative."""
    power = F.round(F.pow(F.lit(base), F.floor(F.log(float(base), amount))))
    return (
        F.when(F.isnan(amount), amount)
        .when(amount < 0, -1)
        .when(amount < 1, 0)
        .otherwise(power)
    )


def get_latest_labels(
    reviews_df: DataFrame, key_col: str, label_col: str, order: Sequence[str]
) -> DataFrame:
    """Return the latest non-null review ``label`` for each key."""
    labelled_df = reviews_df.filter(named(label_col).isNotNull())
    latest_label = F.max_by(named(label_col), F.struct(*map(named, order)))
    return labelled_df.groupBy(named(key_col)).agg(latest_label.alias("label"))


def train_classifier(training_df: DataFrame, model_path: str) -> None:
    """Fit a logistic regression on ``tokens`` and a boolean ``label``; save it to a new path."""
    # One empty example per class keeps the fit defined if a class is missing or the input is empty.
    labelled_df = training_df.selectExpr("tokens", "double(label) AS label")
    prior_df = create_small_df(
        labelled_df.sparkSession, [([], 0.0), ([], 1.0)], labelled_df.schema.toDDL()
    )
    hashed_df, stats = checkpoint_with_metrics(
        _with_hashed_features(labelled_df.union(prior_df)), rows=F.count("*")
    )
    vectorizer = _indicators(hashed_df, "features")
    # A fixed row order makes the floating-point sums, and therefore the model, deterministic.
    num_partitions = choose_task_count(labelled_df.sparkSession, stats["rows"])
    sorted_df = (
        hashed_df.drop("tokens")
        .repartition(num_partitions)
        .sortWithinPartitions("_slots", "label")
    )
    estimator = LogisticRegression(
        regParam=PRIOR_ROWS / stats["rows"], standardization=False
    )
    PipelineModel(
        [vectorizer, _fit_to_convergence(estimator, vectorizer.transform(sorted_df))]
    ).save(model_path)


def classify(rows: DataFrame, model_path: str) -> DataFrame:
    """Apply a saved classifier to each row's ``tokens`` and add a ``score`` from 0 to 1."""
    predictions_df = PipelineModel.load(model_path).transform(
        _with_hashed_features(rows)
    )
    score = F.round(vector_to_array("probability")[1], SCORE_DIGITS)
    return predictions_df.select(*rows.columns, score.alias("score"))


def estimate_amounts(
    rows: DataFrame,
    amount_col: str,
    training_filter: Column,
    scale_col: str,
    features: Mapping[str, Column],
) -> DataFrame:
    """Add an ``estimate`` of a positive amount, predicted from ``scale_col`` and ``features``.

    The model is linear in log space, so it minimises relative error. It is trained only on rows
    that match ``training_filter`` and have a positive amount. Estimates are clipped to the range
    of the training amounts, and are null if there are no training rows.
    """

    def safe_log(name: str) -> Column:
        value = named(name).cast("double")
        return F.when(value < math.inf, F.log(value))

    # Without a scale, the features must explain the whole amount, so they get separate weights.
    is_scale_missing = safe_log(scale_col).isNull()
    no_scale_features = {
        f"{name} without scale": F.when(is_scale_missing, feature)
        for name, feature in features.items()
    }
    input_cols = {
        "tokens": feature_tokens({**features, **no_scale_features}),
        "_scale": safe_log(scale_col),
    }
    training_df, stats = checkpoint_with_metrics(
        rows.filter(training_filter)
        .withColumns({**input_cols, "_label": safe_log(amount_col)})
        .transform(_with_hashed_features)
        .select("_slots", "_scale", "_label")
        .filter("_label IS NOT NULL"),
        centre=F.avg("_scale"),
        low=F.min("_label"),
        high=F.max("_label"),
    )
    if stats["low"] is None:
        return rows.withColumn("estimate", F.lit(None).cast("double"))

    centred_scale = F.coalesce(F.col("_scale") - (stats["centre"] or 0.0), F.lit(0.0))
    assembler = VectorAssembler(
        inputCols=["_indicators", "_scale"], outputCol="_features"
    )
    feature_pipeline = PipelineModel(
        [_indicators(training_df, "_indicators"), assembler]
    )
    estimator = LinearRegression(
        featuresCol="_features",
        labelCol="_label",
        predictionCol="_predicted",
        regParam=1e-4,
    )
    model = _fit_to_convergence(
        estimator,
        feature_pipeline.transform(training_df.withColumn("_scale", centred_scale)),
    )
    hashed_df = _with_hashed_features(rows.withColumns(input_cols))
    features_df = feature_pipeline.transform(
        hashed_df.withColumn("_scale", centred_scale)
    )
    clipped_prediction = F.least(
        F.greatest("_predicted", F.lit(stats["low"])), F.lit(stats["high"])
    )
    estimate = F.exp(clipped_prediction).alias("estimate")
    return model.transform(features_df).select(*map(named, rows.columns), estimate)


def _with_hashed_features(rows: DataFrame) -> DataFrame:
    buckets_sql = (
        f"transform(tokens, token -> string(pmod(xxhash64(token), {HASH_BUCKETS})))"
    )
    return rows.withColumn("_slots", F.expr(buckets_sql))


def _indicators(training_df: DataFrame, output_col: str) -> CountVectorizerModel:
    """Build a binary vectorizer over observed hash buckets. Unseen ones would get zero weight."""
    buckets_df = training_df.select(F.explode("_slots").alias("slot")).distinct()
    vocabulary = sorted(row.slot for row in buckets_df.collect()) or [""]
    return CountVectorizerModel.from_vocabulary(
        vocabulary, "_slots", output_col, binary=True
    )


def _fit_to_convergence(estimator: Estimator, training_df: DataFrame) -> Model:
    model = estimator.setMaxIter(MAX_ITERATIONS).fit(training_df)
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"the model did not converge in {MAX_ITERATIONS} iterations"
        )
    return model
