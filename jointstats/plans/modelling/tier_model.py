"""Training and inference for the account tier classifier.

A model retains information from its training data, so training counts as egress and reads the
merchant's users through an open share. Scoring persists nothing and uses a protected view.
The jobs' `max_categories` limits model size; training fails if the features have more categories.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    desc,
    floor,
    inline,
    least,
    lit,
)

from jointstats.operators.classifier import (
    MAX_CATEGORIES,
    Classifier,
    FeatureColumns,
    fit_classifier,
)
from jointstats.operators.joins import filter_referenced_rows
from jointstats.operators.ordering import with_global_row_number
from jointstats.operators.rows import filter_date_range, union_all
from jointstats.operators.tokens import TOKEN
from jointstats.plans.agreement import (
    INFERENCE,
    MERCHANT,
    PAID_TIERS,
    PROVIDER,
    TIERS,
    TRAINING,
)
from jointstats.plans.parties import (
    DataDir,
    Parties,
    get_output_dataset,
    tokenised_users,
)
from jointstats.plans.registry import job
from jointstats.runtime import materialize
from jointstats.sharing.egress import export, get_exportable_rows
from jointstats.sharing.restricted import RestrictedFrame
from jointstats.sharing.views import ProtectedView
from jointstats.sources.dataset import Dataset

MODEL_NAME = "account_tier_predictor"
LABEL_COLUMN = "account_tier"
DEMOGRAPHIC_FEATURES = FeatureColumns(
    ("age",), ("gender", "state", "country", "traffic_source")
)


def get_shared_demographics(parties: Parties, salt: str) -> DataFrame:
    """Read each merchant user's ID, token and demographics from the merchant's open share."""
    shared_users = parties.open_share(MERCHANT).table("merchant_users")
    return tokenised_users(shared_users, salt, *DEMOGRAPHIC_FEATURES.columns)


def build_joint_examples(
    parties: Parties, salt: str, *account_columns: str
) -> DataFrame:
    """Return one row per joint customer with both IDs, demographics and the account tier."""
    users = get_shared_demographics(parties, salt)
    accounts = parties.accounts(salt).select(
        TOKEN, "provider_user_id", LABEL_COLUMN, *account_columns
    )
    return users.join(accounts, TOKEN).select(
        "user_id",
        "provider_user_id",
        *DEMOGRAPHIC_FEATURES.columns,
        LABEL_COLUMN,
        *account_columns,
    )


def filter_labelled(examples: DataFrame) -> DataFrame:
    """Keep the examples whose label is one of `TIERS`."""
    return examples.where(col(LABEL_COLUMN).isin(*TIERS))


def train(
    examples: DataFrame | RestrictedFrame,
    features: FeatureColumns = DEMOGRAPHIC_FEATURES,
    max_categories: int = MAX_CATEGORIES,
) -> Classifier:
    """Fit the tier classifier. Fails if any share the examples come from disallows egress."""
    return fit_classifier(
        filter_labelled(get_exportable_rows(examples)),
        LABEL_COLUMN,
        features,
        max_categories,
    )


def get_model_name(day: date | None = None) -> str:
    """Return the model name for customers who ordered on `day`, or for all customers if None."""
    return f"{MODEL_NAME}_{day:%Y_%m_%d}" if day else MODEL_NAME


def save_model(model: Classifier, dataset: Dataset, day: date | None = None) -> None:
    """Create or overwrite a saved classifier, recording its training day."""
    model_df = model.to_frame(dataset.spark).withColumn(
        "training_day", lit(day).cast("date")
    )
    dataset.write(get_model_name(day), model_df)


def load_model(dataset: Dataset, day: date | None = None) -> Classifier:
    """Load a saved classifier, raising `ValueError` if its training day does not match `day`."""
    model_rows = dataset[get_model_name(day)].collect()
    if (trained_on := model_rows[0].training_day) != day:
        raise ValueError(
            f"{get_model_name(day)} was trained on {trained_on or 'all customers'}"
        )
    return Classifier.from_rows(model_rows)


def load_or_train_model(
    dataset: Dataset,
    get_examples: Callable[[], DataFrame],
    day: date | None = None,
    max_categories: int = MAX_CATEGORIES,
) -> Classifier:
    """Load the classifier for `day` (or all customers), training and saving it first if missing."""
    if get_model_name(day) not in dataset:
        save_model(train(get_examples(), max_categories=max_categories), dataset, day)
    return load_model(dataset, day)


def score_customers(
    model: Classifier, users: ProtectedView, accounts: DataFrame
) -> DataFrame:
    """Predict the tier of each user with a match in `accounts`, keeping the account columns."""
    customers = (
        users.select("id", *DEMOGRAPHIC_FEATURES.columns).join(accounts, TOKEN).rows()
    )
    return model.predict(customers).select(
        col("id").alias("user_id"),
        *accounts.drop(TOKEN).columns,
        col("prediction").alias("predicted_account_tier"),
        model.labelled_probabilities().alias("predicted_account_tier_probs"),
    )


@job
def tier_training_features(
    spark: SparkSession, data_dir: DataDir, *, salt: str
) -> DataFrame:
    """Return the classifier's training data: each joint customer's demographics and tier."""
    return build_joint_examples(Parties(spark, data_dir), salt)


@job
def tier_model_train(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    salt: str,
    max_categories: int = MAX_CATEGORIES,
    output_dir: str | None = None,
) -> DataFrame:
    """Train and save the tier classifier, then score the training set with the saved model."""
    examples = materialize(
        filter_labelled(build_joint_examples(Parties(spark, data_dir), salt))
    )
    dataset = get_output_dataset(spark, output_dir) / PROVIDER
    save_model(train(examples, max_categories=max_categories), dataset)
    model = load_model(dataset)
    probabilities = [
        model.probability_of(tier).alias(f"p_{tier.lower()}") for tier in TIERS
    ]
    return model.predict(examples).select(
        "user_id", "provider_user_id", LABEL_COLUMN, *probabilities
    )


@job
def tier_model_predict(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    salt: str,
    training_day: date = TRAINING.day,
    inference_day: date = INFERENCE.day,
    max_categories: int = MAX_CATEGORIES,
    output_dir: str | None = None,
) -> DataFrame:
    """Score the customers who ordered on the inference day with the training day's classifier.

    If no model has been saved for the training day, one is trained first.
    """
    parties = Parties(spark, data_dir)
    dataset = get_output_dataset(spark, output_dir) / PROVIDER
    share = parties.open_share(MERCHANT)
    days = (
        {inference_day}
        if get_model_name(training_day) in dataset
        else {training_day, inference_day}
    )
    orders_by_day = {
        day: filter_date_range(share.table("merchant_orders"), "created_at", day)
        for day in days
    }

    # Deduplicate and hash only the buyers from these days, and hash the accounts only once.
    all_orders = union_all(orders_by_day.values())
    user_versions = filter_referenced_rows(
        share.table("merchant_users"), all_orders, "id", "user_id"
    )
    buyers = materialize(
        tokenised_users(user_versions, salt, *DEMOGRAPHIC_FEATURES.columns)
    )
    accounts = parties.accounts(salt).select(
        TOKEN, "provider_user_id", "email", LABEL_COLUMN
    )
    accounts = materialize(filter_referenced_rows(accounts, buyers, TOKEN, TOKEN))

    def get_cohort(day: date) -> DataFrame:
        return filter_referenced_rows(buyers, orders_by_day[day], "user_id", "user_id")

    def get_training_examples() -> DataFrame:
        return get_cohort(training_day).join(accounts, TOKEN)

    model = load_or_train_model(
        dataset, get_training_examples, training_day, max_categories
    )
    users = get_cohort(inference_day).withColumnRenamed("user_id", "id")
    return score_customers(
        model, parties.protect("merchant_users", users), accounts.drop(LABEL_COLUMN)
    )


@job
def tier_model_weights(
    spark: SparkSession, data_dir: DataDir, *, salt: str, output_dir: str | None = None
) -> DataFrame:
    """Return the saved classifier's log-odds weights for each feature and tier.

    Weights are relative to the average customer, and are per unit for numeric features. If no
    classifier has been saved yet, one is first trained on all joint customers.
    """
    dataset = get_output_dataset(spark, output_dir) / PROVIDER
    model = load_or_train_model(
        dataset, lambda: build_joint_examples(Parties(spark, data_dir), salt)
    )
    tier_weights = arrays_zip(
        col("labels").alias(LABEL_COLUMN), col("weights").alias("weight")
    )
    return model.to_frame(spark).select(
        "feature", col("name").alias("term"), inline(tier_weights)
    )


@job
def upsell_targets(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    salt: str,
    max_categories: int = MAX_CATEGORIES,
    output_dir: str | None = None,
) -> DataFrame:
    """Export Free accounts for a campaign, in deciles of descending paid-tier probability."""
    examples = materialize(
        filter_labelled(build_joint_examples(Parties(spark, data_dir), salt))
    )
    model = train(examples, max_categories=max_categories)
    paid_probability = sum(model.probability_of(tier) for tier in PAID_TIERS)
    accounts = (
        model.predict(examples.where(col(LABEL_COLUMN) == "Free"))
        .groupBy("provider_user_id")
        .agg(
            count("*").alias("matched_users"),
            least(avg(paid_probability), lit(1.0)).alias("upgrade_score"),
        )
    )
    ranked_df = with_global_row_number(
        accounts, [desc("upgrade_score"), "provider_user_id"], "position"
    )
    decile = floor(10 * (col("position") - 1) / max(ranked_df.count(), 1)) + 1
    targets = ranked_df.select(
        *accounts.columns, decile.cast("int").alias("score_decile")
    )
    return export(
        targets, get_output_dataset(spark, output_dir) / PROVIDER, "upsell_targets"
    )
