"""Streaming jobs for user data: maintaining the shareable user table and scoring new accounts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, collect_set, lit, pmod, xxhash64

from jointstats.operators.classifier import Classifier
from jointstats.operators.tokens import TOKEN, with_token
from jointstats.operators.versions import latest_per_key
from jointstats.plans.agreement import MERCHANT, PROVIDER
from jointstats.plans.modelling.tier_model import (
    LABEL_COLUMN,
    load_or_train_model,
    get_shared_demographics,
)
from jointstats.plans.parties import DataDir, Parties, get_output_dataset
from jointstats.plans.registry import job
from jointstats.runtime import new_scratch_folder, get_shuffle_partitions
from jointstats.sources.dataset import Dataset
from jointstats.streaming.changelog import ChangeLog
from jointstats.streaming.stream import Stream

SHAREABLE_COLUMNS = (
    "age",
    "gender",
    "state",
    "country",
    "traffic_source",
    "created_at",
)

_SCORES_SCHEMA = "user_id bigint, provider_user_id bigint, predicted_account_tier string, probability double"


def user_tokens(users: DataFrame, salt: str, dataset: Dataset) -> Stream:
    """Upsert each user's latest row into `shareable`, tokenized and without name, address or email.

    Those PII columns break ties between versions with the same timestamp, so deduplication happens
    in the streaming state, which stays in the merchant's checkpoint. Only the selected versions are
    written.
    """
    latest_users = with_token(latest_per_key(users, ["id"], ["created_at"]), salt)
    changes = latest_users.select("id", TOKEN, *SHAREABLE_COLUMNS)

    def with_batch_id(batch_df: DataFrame, batch_id: int) -> DataFrame:
        return batch_df.withColumn("batch_id", lit(batch_id).cast("long"))

    keep_latest = partial(latest_per_key, keys=["id"], order=["batch_id"])
    users_log = ChangeLog(
        dataset / "shareable", with_batch_id(changes, 0).schema, keep_latest
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        users_log.append(with_batch_id(batch_df, batch_id), batch_id)

    return Stream.updating(
        changes, dataset, write_batch, lambda: users_log.read().drop("batch_id")
    )


def build_tier_scoring_stream(
    accounts: DataFrame,
    users: DataFrame,
    model: Classifier,
    salt: str,
    dataset: Dataset,
) -> Stream:
    """Append a tier prediction for each incoming account that matches a tokenized user.

    `users` is written once, partitioned by token hash, so each batch prunes unneeded partitions.
    """
    bucket = pmod(xxhash64(TOKEN), get_shuffle_partitions(dataset.spark))
    scratch = Dataset(dataset.spark, new_scratch_folder(dataset.spark, "users").path)
    partitioned_users = scratch.write(
        "users", users.withColumn("bucket", bucket), partition_by=["bucket"]
    )
    scratch.folder.delete_on_exit()
    account_tokens = with_token(accounts, salt).select("provider_user_id", TOKEN)
    scores_log = ChangeLog(dataset / "scores", _SCORES_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_buckets = batch_df.agg(collect_set(bucket)).first()[0]
        candidate_users = partitioned_users.where(col("bucket").isin(batch_buckets))
        scores = model.predict(candidate_users.join(batch_df, TOKEN)).select(
            "user_id",
            "provider_user_id",
            col("prediction").alias("predicted_account_tier"),
            array_max("probabilities").alias("probability"),
        )
        scores_log.append(scores, batch_id)

    return Stream.updating(account_tokens, dataset, write_batch, scores_log.read)


@job
def stream_user_tokens(
    spark: SparkSession, data_dir: DataDir, *, salt: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the merchant's user changes into a tokenized, shareable table."""
    users = Parties(spark, data_dir).stream("merchant_users")
    dataset = get_output_dataset(spark, output_dir) / MERCHANT / "user_tokens"
    return user_tokens(users, salt, dataset).catch_up()


@job
def stream_tier_scoring(
    spark: SparkSession, data_dir: DataDir, *, salt: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the tier of each new wallet account using the saved classifier.

    If no model covering all customers has been saved, one is trained before the stream starts.
    """
    parties = Parties(spark, data_dir)
    provider_dataset = get_output_dataset(spark, output_dir) / PROVIDER
    users = get_shared_demographics(parties, salt)
    tiers = parties.accounts(salt).select(TOKEN, LABEL_COLUMN)
    model = load_or_train_model(provider_dataset, lambda: users.join(tiers, TOKEN))
    accounts = parties.stream("provider_users")
    return build_tier_scoring_stream(
        accounts, users, model, salt, provider_dataset / "tier_scores"
    ).catch_up()
