"""Jobs that generate, rotate and audit the email tokens used as the cross-party join key."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    when,
)

from jointstats.functions import encryption
from jointstats.operators.joins import find_hot_keys, join_with_duplicates
from jointstats.operators.rows import union_with_label
from jointstats.operators.tokens import (
    TOKEN,
    carry_forward_tokens,
    pseudonymize,
    stored_token,
    backfill_tokens,
    token_count_aggregates,
    token_state,
    with_token,
)
from jointstats.operators.versions import distinct_rows
from jointstats.plans.agreement import MERCHANT, PROVIDER
from jointstats.plans.parties import DataDir, Parties, get_output_dataset
from jointstats.plans.registry import job
from jointstats.runtime import run_concurrently, ensure_min_parallelism
from jointstats.sharing.routines import make_hash_routine
from jointstats.sources.dataset import Dataset

logger = logging.getLogger(__name__)

# Maps each party to its user table name and id column.
USER_TABLES = {
    MERCHANT: ("merchant_users", "id"),
    PROVIDER: ("provider_users", "provider_user_id"),
}

PSEUDONYMIZED_VIEW = "shared_customers"


class BackfillResult(NamedTuple):
    """A backfilled table and the number of rows that were missing a token beforehand."""

    table: DataFrame
    rows_updated: int


def write_backfilled(
    table: DataFrame, salt: str, dataset: Dataset, name: str
) -> BackfillResult:
    """Backfill missing tokens and overwrite the stored table, counting them in the same pass."""
    observation = Observation()
    observed = table.observe(
        observation, count_if(stored_token(table).isNull()).alias("missing")
    )
    result = BackfillResult(
        dataset.write(name, backfill_tokens(observed, salt)), observation.get["missing"]
    )
    logger.info("updated %d rows of %s", result.rows_updated, name)
    return result


@job
def email_token_backfill(
    spark: SparkSession, data_dir: DataDir, *, salt: str, output_dir: str | None = None
) -> DataFrame:
    """Write both user tables with missing tokens backfilled and existing tokens preserved.

    Rows always come from the source. Tokens from a previous run are carried forward by id and
    email.
    """

    def backfill(df: DataFrame, dataset: Dataset, name: str) -> DataFrame:
        if name in dataset:
            df = carry_forward_tokens(
                df, dataset[name], dict(USER_TABLES.values())[name]
            )
        return write_backfilled(df, salt, dataset, name).table

    return _rewrite_user_tables(spark, data_dir, output_dir, backfill)


@job
def token_rotation(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    new_salt: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Write both user tables with every token regenerated from the new salt.

    Previous table versions still contain the old tokens. Each party's `<name>_versions` table lists
    their folders, and the rotation is complete only once the owner has deleted them.
    """

    def rotate_tokens(df: DataFrame, dataset: Dataset, name: str) -> DataFrame:
        rotated = dataset.write(name, with_token(df, new_salt))
        dataset.report_versions(name)
        return rotated

    return _rewrite_user_tables(spark, data_dir, output_dir, rotate_tokens).drop(
        "email"
    )


@job
def token_audit(spark: SparkSession, data_dir: DataDir, *, salt: str) -> DataFrame:
    """Check token coverage by counting rows and tokens in both user tables."""
    parties = Parties(spark, data_dir)
    token_columns = [TOKEN] if TOKEN in parties["merchant_users"].columns else []
    tables = {
        "merchant_users": parties.users("email", *token_columns),
        "provider_users": parties["provider_users"],
    }

    def audit(df: DataFrame) -> DataFrame:
        flagged = df.withColumn("was_missing", stored_token(df).isNull())
        row_count, *token_counts = token_count_aggregates()
        updated_count = count_if("was_missing").alias("rows_updated")
        return backfill_tokens(flagged, salt).agg(
            row_count, updated_count, *token_counts
        )

    return union_with_label(
        {name: audit(df) for name, df in tables.items()}, "table_name"
    )


@job
def stale_token_audit(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    salt: str,
    retired_salts: Sequence[str],
) -> DataFrame:
    """Count provider accounts and merchant matches by the salt that produced the stored token.

    A join on stored tokens would drop shared customers whose token is not current.
    """
    parties = Parties(spark, data_dir)
    salts = {
        "current": salt,
        **{f"retired_{i}": old_salt for i, old_salt in enumerate(retired_salts, 1)},
    }
    accounts = parties["provider_users"].withColumn("token_state", token_state(salts))
    merchant_tokens = distinct_rows(with_token(parties["merchant_users"], salt), TOKEN)
    return (
        with_token(accounts, salt)
        .join(merchant_tokens.withColumn("known", lit(True)), TOKEN, "left")
        .groupBy("token_state")
        .agg(count("*").alias("accounts"), count("known").alias("known_to_merchant"))
    )


@job
def shared_identifier_report(
    spark: SparkSession, data_dir: DataDir, *, salt: str
) -> DataFrame:
    """List tokens shared by multiple ids, to explain why users outnumber distinct tokens."""
    users = Parties(spark, data_dir).users("email").where(isnotnull("email"))
    id_stats = users.groupBy("email").agg(
        count("*").alias("id_count"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )
    shared_emails = id_stats.where(col("id_count") > 1)
    return pseudonymize(shared_emails, salt, ["id_count", "first_id", "last_id"])


@job
def hash_routine_call(
    spark: SparkSession, data_dir: DataDir, *, salt: str
) -> DataFrame:
    """Apply the shared hash routine to the merchant's users and return each email's token."""
    return Parties(spark, data_dir)["merchant_users"].transform(make_hash_routine(salt))


@job
def token_join_back(spark: SparkSession, data_dir: DataDir, *, salt: str) -> DataFrame:
    """Join the hash routine's tokens back to the users for verification.

    The routine does not deduplicate, so m users with the same email produce m * m rows. Use
    `with_token` to add tokens without this fan-out.
    """
    parties = Parties(spark, data_dir)
    users = parties.users().drop(TOKEN)
    tokens = parties.users("email").transform(make_hash_routine(salt))
    hot_keys = find_hot_keys(parties["merchant_users"], "email")
    return join_with_duplicates(users, tokens, "email", hot_keys).select(
        *users.columns, TOKEN
    )


@job
def pseudonymized_view(
    spark: SparkSession, data_dir: DataDir, *, salt: str
) -> DataFrame:
    """Offer age and country by token in the view `shared_customers`, with no raw identifier."""
    users = Parties(spark, data_dir).users("email", "age", "country")
    pseudonymize(users, salt, ["age", "country"]).createOrReplaceTempView(
        PSEUDONYMIZED_VIEW
    )
    return spark.table(PSEUDONYMIZED_VIEW)


@job
def deterministic_encrypt(
    spark: SparkSession, data_dir: DataDir, *, key: str
) -> DataFrame:
    """Encrypt both parties' emails with the same key, match on ciphertext, then decrypt."""
    parties = Parties(spark, data_dir)

    def encrypt_emails(party: str) -> DataFrame:
        table_name, _ = USER_TABLES[party]
        emails = ensure_min_parallelism(parties[table_name].select("email").dropna())
        return emails.select(
            encryption.encrypt(col("email"), key).alias("encrypted_email")
        )

    ciphertexts = union_with_label(
        {party: encrypt_emails(party) for party in USER_TABLES}, "party"
    )
    party_flags = ciphertexts.groupBy("encrypted_email").agg(
        *[bool_or(col("party") == party).alias(party) for party in USER_TABLES]
    )
    decrypted = encryption.decrypt(col("encrypted_email"), key)
    source_parties = array_compact(
        array([when(col(party), party) for party in USER_TABLES])
    )
    return party_flags.withColumn("decrypted_email", decrypted).select(
        explode(source_parties).alias("party"),
        "decrypted_email",
        "encrypted_email",
        (col(MERCHANT) & col(PROVIDER)).alias("in_both"),
    )


def _rewrite_user_tables(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None,
    write_fn: Callable[[DataFrame, Dataset, str], DataFrame],
) -> DataFrame:
    """Write each party's source user table with `write_fn` and return the union of the results."""
    parties = Parties(spark, data_dir)
    output = get_output_dataset(spark, output_dir)

    def rewrite_table(party: str) -> tuple[str, DataFrame]:
        name, id_column = USER_TABLES[party]
        dataset = output / party
        df = write_fn(parties[name], dataset, name)
        return name, df.select(col(id_column).alias("row_id"), "email", TOKEN)

    tables = run_concurrently(
        spark, [partial(rewrite_table, party) for party in USER_TABLES]
    )
    return union_with_label(dict(tables), "table_name")
