"""Evaluation of the tier classifier: confusion matrix, feature lift and feature drift."""

from __future__ import annotations

from datetime import date
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    floor,
    greatest,
    inline,
    lit,
    log,
    log1p,
    sha2,
    struct,
    substring,
)

from jointstats.operators.classifier import MAX_CATEGORIES, FeatureColumns
from jointstats.operators.integrity import stability_index
from jointstats.operators.rows import filter_date_range, union_with_label
from jointstats.plans.agreement import INFERENCE, MERCHANT, TIERS, TRAINING
from jointstats.plans.modelling.tier_model import (
    DEMOGRAPHIC_FEATURES,
    LABEL_COLUMN,
    build_joint_examples,
    filter_labelled,
    train,
)
from jointstats.plans.parties import DataDir, Parties
from jointstats.plans.registry import job
from jointstats.runtime import run_concurrently, materialize

_PROVIDER_FEATURES = FeatureColumns(categorical=("is_verified_user",))
_ACTIVITY_TABLES = {
    "log_orders": "merchant_orders",
    "log_items": "merchant_order_items",
}

FEATURE_SETS = {
    "prior": FeatureColumns(),
    "provider": _PROVIDER_FEATURES,
    "joint": _PROVIDER_FEATURES + DEMOGRAPHIC_FEATURES,
    "shopping": _PROVIDER_FEATURES
    + DEMOGRAPHIC_FEATURES
    + FeatureColumns(tuple(_ACTIVITY_TABLES)),
}

# Keeps one confidently wrong prediction from dominating the log loss.
PROBABILITY_FLOOR = 0.01


def train_test_split(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the labelled examples into training and test sets, roughly 75/25.

    The split uses a hash of the `email` column, so all users of an account land in the same set.
    """
    is_test = substring(sha2("email", 256), 1, 1) <= "3"
    flagged_df = materialize(
        filter_labelled(examples).withColumn("held_out", is_test).drop("email")
    )
    return flagged_df.where(~col("held_out")), flagged_df.where("held_out")


@job
def tier_model_evaluate(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    salt: str,
    max_categories: int = MAX_CATEGORIES,
) -> DataFrame:
    """Compute the tier classifier's confusion matrix on held-out accounts."""
    train_df, test_df = train_test_split(
        build_joint_examples(Parties(spark, data_dir), salt, "email")
    )
    confusion_cells = [
        struct(
            lit(actual).alias(LABEL_COLUMN),
            lit(predicted).alias("predicted_account_tier"),
            count_if(col(LABEL_COLUMN) == actual).alias("tier_users"),
            count_if(
                (col(LABEL_COLUMN) == actual) & (col("prediction") == predicted)
            ).alias("predicted_users"),
        )
        for actual, predicted in product(TIERS, repeat=2)
    ]
    predictions = train(train_df, max_categories=max_categories).predict(test_df)
    return predictions.agg(array(confusion_cells).alias("cells")).select(
        inline("cells")
    )


@job
def joint_feature_lift(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    salt: str,
    max_categories: int = MAX_CATEGORIES,
) -> DataFrame:
    """Compare log loss and accuracy across feature sets to measure the lift from merchant data."""
    parties = Parties(spark, data_dir)
    share = parties.open_share(MERCHANT)
    examples = build_joint_examples(parties, salt, "email", "is_verified_user")
    for feature, table in _ACTIVITY_TABLES.items():
        activity = (
            share.table(table).groupBy("user_id").agg(log1p(count("*")).alias(feature))
        )
        examples = examples.join(activity, "user_id", "left").fillna({feature: 0.0})
    train_df, test_df = train_test_split(examples)
    train_count = train_df.count()

    def evaluate(features: FeatureColumns) -> DataFrame:
        model = train(train_df, features, max_categories)
        loss = -log(
            greatest(model.probability_of(col(LABEL_COLUMN)), lit(PROBABILITY_FLOOR))
        )
        return model.predict(test_df).agg(
            lit(train_count).cast("long").alias("train_users"),
            count("*").alias("test_users"),
            avg(loss).alias("log_loss"),
            avg(col("prediction").eqNullSafe(col(LABEL_COLUMN)).cast("int")).alias(
                "accuracy"
            ),
        )

    tasks = [partial(evaluate, features) for features in FEATURE_SETS.values()]
    return union_with_label(
        dict(zip(FEATURE_SETS, run_concurrently(spark, tasks))), "feature_set"
    )


@job
def cohort_feature_drift(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    training_day: date = TRAINING.day,
    inference_day: date = INFERENCE.day,
) -> DataFrame:
    """Measure each feature's drift between the training and inference cohorts."""
    parties = Parties(spark, data_dir)
    days = {"training": training_day, "inference": inference_day}
    orders = parties["merchant_orders"].select("user_id", "created_at")
    cohorts = union_with_label(
        {name: filter_date_range(orders, "created_at", days[name]) for name in days},
        "cohort",
    )
    membership = cohorts.groupBy("user_id").agg(
        *[bool_or(col("cohort") == name).alias(name) for name in days]
    )
    users = parties.buyers(*DEMOGRAPHIC_FEATURES.columns).join(membership, "user_id")
    buckets = {name: col(name) for name in DEMOGRAPHIC_FEATURES.categorical}
    buckets["age"] = floor(col("age") / 10)
    drift = stability_index(users, buckets, *days)
    return drift.withColumnsRenamed(
        {"first_rows": "training_users", "second_rows": "inference_users"}
    )
