"""Access to both parties' input tables and to the jobs' output location."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, when

from jointstats.operators.rows import column_named, exclude_statuses
from jointstats.operators.tokens import TOKEN, with_token
from jointstats.operators.versions import distinct_rows, latest_per_key
from jointstats.plans.agreement import (
    COHORT_TABLES,
    TABLE_OWNERS,
    PARTY_TABLES,
    POLICIES,
    TRAINING,
    EXCLUDED_ORDER_STATUSES,
    Cohort,
    get_other_party,
)
from jointstats.runtime import new_scratch_folder
from jointstats.sharing.exchange import Exchange
from jointstats.sharing.open_share import OpenShare
from jointstats.sharing.restricted import RestrictedFrame
from jointstats.sharing.views import ProtectedView
from jointstats.sources.dataset import Dataset
from jointstats.sources.tables import CATALOG_PREFIX, TableAddress, SourceTables

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Locations:
    """Input locations for parties that store their tables separately.

    Attributes:
        merchant: Location of the merchant's tables: source tables or a job's output folder.
        provider: Location of the provider's tables, with the same options.
        other: Location of tables owned by neither party, such as requests and logs. Defaults to
            `merchant`.
        exchange: Folder of published listings. If set, a protected view uses the policy of the
            listing named after its table instead of the agreed policy.
        cohort: The cohort to read when a location contains cohort tables.
    """

    merchant: str
    provider: str
    other: str | None = None
    exchange: str | None = None
    cohort: Cohort = TRAINING


# One location for all tables, or one per party.
DataDir = str | Locations


def get_output_dataset(spark: SparkSession, output_dir: str | None) -> Dataset:
    """Return the dataset at `output_dir`, defaulting to a new folder in shared scratch storage."""
    dataset = Dataset(spark, output_dir or new_scratch_folder(spark, "output").path)
    logger.info("storing tables under %s", dataset.folder.path)
    return dataset


def get_latest_users(users: DataFrame, *columns: str) -> DataFrame:
    """Return the latest record per merchant user, with `id` and `columns` (default: all columns).

    Ties on `created_at` are broken by the other columns in schema order. Columns after the last
    requested one cannot affect the result, so they are pruned.
    """
    output_columns = ["id", *columns] if columns else users.columns
    tiebreakers = [name for name in users.columns if name not in ("id", "created_at")]
    while tiebreakers and tiebreakers[-1] not in output_columns:
        tiebreakers.pop()
    versions = users.select("id", "created_at", *map(column_named, tiebreakers))
    return latest_per_key(versions, ["id"], ["created_at"]).select(
        *map(column_named, output_columns)
    )


def tokenised_users(users: DataFrame, salt: str, *columns: str) -> DataFrame:
    """Return one row per merchant user with `user_id`, the latest email's token and `columns`."""
    tokenised_df = with_token(get_latest_users(users, "email", *columns), salt)
    return tokenised_df.withColumnRenamed("id", "user_id").select(
        "user_id", TOKEN, *columns
    )


def valid_orders(orders: DataFrame) -> DataFrame:
    """Keep the orders that have a status and were neither cancelled nor returned."""
    return exclude_statuses(orders, "status", EXCLUDED_ORDER_STATUSES)


def lookup_policy(table_name: Column) -> Column:
    """Return the agreed policy for `table_name` as a struct, or null if the table has none."""
    return coalesce(
        *[
            when(table_name == name, policy.to_column())
            for name, policy in POLICIES.items()
        ]
    )


class Parties(SourceTables):
    """Accessor for the merchant's and the provider's tables.

    Stored tokens may be stale, so methods that take a salt recompute them.
    """

    def __init__(self, spark: SparkSession, data_dir: DataDir) -> None:
        locations = (
            data_dir
            if isinstance(data_dir, Locations)
            else Locations(data_dir, data_dir)
        )
        super().__init__(spark, locations.other or locations.merchant)
        self.locations = locations

    def address(self, name: str) -> TableAddress:
        """Resolve a table in its owner's location, an owner-named subfolder or a cohort."""
        if name not in TABLE_OWNERS:
            return super().address(name)
        location = str(getattr(self.locations, TABLE_OWNERS[name]))
        candidates = [TableAddress(location, name)]
        if not location.startswith(CATALOG_PREFIX):
            candidates.append(TableAddress(f"{location}/{TABLE_OWNERS[name]}", name))
        # Training cohort tables have no suffix, so they must not shadow another cohort's tables.
        suffix = self.locations.cohort.suffix
        candidates.insert(
            0 if suffix else len(candidates),
            TableAddress(location, COHORT_TABLES[name] + suffix),
        )
        if self.locations.other:
            candidates.append(super().address(name))
        return next(
            (candidate for candidate in candidates if candidate.exists(self.spark)),
            candidates[0],
        )

    def protect(self, name: str, df: DataFrame) -> ProtectedView:
        """Wrap `df` in a protected view for the other party, using the policy of table `name`."""
        policy = POLICIES[name]
        if self.locations.exchange:
            exchange = Exchange(Dataset(self.spark, self.locations.exchange))
            policy = exchange.policy(name, get_other_party(TABLE_OWNERS[name]))
        return ProtectedView(f"{name}_view", df, policy)

    def users(self, *columns: str) -> DataFrame:
        """Return the latest record for each merchant user; see `get_latest_users`."""
        return get_latest_users(self["merchant_users"], *columns)

    def buyers(self, *columns: str) -> DataFrame:
        """Return the latest merchant users, keyed by `user_id` to match orders and items."""
        return self.users(*columns).withColumnRenamed("id", "user_id")

    def tokenised_users(self, salt: str, *columns: str) -> DataFrame:
        """Return the latest merchant users with their tokens."""
        return tokenised_users(self["merchant_users"], salt, *columns)

    def accounts(self, salt: str) -> DataFrame:
        """Return the provider's accounts with their tokens."""
        return with_token(self["provider_users"], salt)

    def payments(self, *columns: str) -> DataFrame:
        """Return each payment's `transaction_id` and `columns`, deduplicating retried loads."""
        return distinct_rows(self["provider_transactions"], "transaction_id", *columns)

    def users_view(self, salt: str, *columns: str) -> ProtectedView:
        """Return a protected view of the merchant's users for the provider to query."""
        return self.protect("merchant_users", self.tokenised_users(salt, *columns))

    def accounts_view(self, salt: str) -> ProtectedView:
        """Return a protected view of the provider's accounts for the merchant to query."""
        return self.protect("provider_users", self.accounts(salt))

    def payments_view(self) -> ProtectedView:
        """Return a protected view of the provider's payment rows for the merchant to query."""
        return self.protect("provider_transactions", self["provider_transactions"])

    def open_share(self, party: str) -> OpenShare:
        """Return an open share of all of one party's tables, for a trusted partner."""
        return OpenShare(party, self.subset(PARTY_TABLES[party]))

    def joint_customers(
        self, salt: str, user_columns: Sequence[str], account_columns: Sequence[str]
    ) -> RestrictedFrame:
        """Return one row per merchant user with an account, joined through `accounts_view`."""
        accounts = self.accounts_view(salt).select(*account_columns)
        return accounts.join(self.tokenised_users(salt, *user_columns), TOKEN)

    def matched_users(
        self, salt: str, user_columns: Sequence[str], account_columns: Sequence[str]
    ) -> DataFrame:
        """Return the `joint_customers` rows without policy enforcement, for owner-run jobs."""
        accounts = self.accounts(salt).select(TOKEN, *account_columns)
        return self.tokenised_users(salt, *user_columns).join(accounts, TOKEN)
