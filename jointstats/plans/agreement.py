"""Data sharing agreement between the two parties: tables, policies, cohorts and shared constants."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from jointstats.operators.tokens import TOKEN
from jointstats.sharing.policy import Policy

# The two parties and the trusted exchange operator. Each has a dataset with the same name.
MERCHANT = "merchant"
PROVIDER = "provider"
EXCHANGE = "exchange"

PARTY_TABLES = {
    MERCHANT: ("merchant_users", "merchant_orders", "merchant_order_items"),
    PROVIDER: ("provider_users", "provider_transactions"),
}

TABLE_OWNERS = {
    table: party for party, tables in PARTY_TABLES.items() for table in tables
}

# Maps each source table to its cohort table name, without the cohort suffix.
COHORT_TABLES = {
    "merchant_orders": "orders",
    "merchant_order_items": "order_items",
    "merchant_users": "users",
    "provider_users": "provider_users",
    "provider_transactions": "transactions",
}

# Minimum number of distinct people in a released group.
MIN_UNITS = 110

# Policies for the tables that can be shared as protected views.
POLICIES = {
    "merchant_users": Policy(
        join_columns=(TOKEN,),
        withheld=("email", "first_name", "last_name", "street_address"),
    ),
    "provider_users": Policy(
        join_columns=(TOKEN,),
        min_units=MIN_UNITS,
        privacy_unit=TOKEN,
        withheld=("email",),
    ),
    "provider_transactions": Policy(join_columns=("order_id",)),
}

# The listing through which the provider exports the merchant's demographics, and its policy.
EXPORT_LISTING = "merchant_users_export"
EXPORT_POLICY = replace(POLICIES["merchant_users"], allow_egress=True)

# Attributes that the provider receives for each shared customer.
ENRICHMENT_COLUMNS = ("age", "gender", "country", "traffic_source")

# Listing name of the hash routine.
HASH_ROUTINE = "hash_tvf"

# Wallet account tiers, statuses that void an order, and query kinds that count as data egress.
TIERS = ("Free", "Premium", "Business")
PAID_TIERS = ("Premium", "Business")
EXCLUDED_ORDER_STATUSES = ("Cancelled", "Returned")
EGRESS_KINDS = ("export", "train")

# Declared schemas of the provider's tables. Non-nullable fields are required.
PROVIDER_SCHEMAS = {
    "provider_users": StructType()
    .add("provider_user_id", LongType(), nullable=False)
    .add("email", StringType(), nullable=False)
    .add("date_of_birth", DateType())
    .add("city", StringType())
    .add("account_tier", StringType())
    .add("is_verified_user", BooleanType()),
    "provider_transactions": StructType()
    .add("transaction_id", StringType(), nullable=False)
    .add("order_id", LongType(), nullable=False)
    .add("provider_user_id", LongType(), nullable=False)
    .add("transaction_amount", DoubleType())
    .add("transaction_timestamp", TimestampNTZType())
    .add("status", StringType()),
}


@dataclass(frozen=True)
class Cohort:
    """The orders of one `day` (or all days if None), stored in tables named with `suffix`."""

    name: str
    day: date | None
    suffix: str

    def __str__(self) -> str:
        return f"{self.name}={self.day}" if self.day else self.name

    @classmethod
    def parse(cls, spec: str) -> Cohort:
        """Parse `<name>=<yyyy-mm-dd>`, or a bare name for a cohort that covers all days."""
        name, _, day = spec.partition("=")
        suffix = "" if name == TRAINING.name else f"_{name}"
        return cls(name, date.fromisoformat(day) if day else None, suffix)


TRAINING = Cohort("training", date(2025, 9, 23), "")
INFERENCE = Cohort("inference", date(2025, 9, 24), "_inference")
HISTORY = Cohort("history", None, "_history")
COHORTS = (TRAINING, INFERENCE)

SEED = 42


def get_other_party(party: str) -> str:
    """Return the counterparty of `party`."""
    return PROVIDER if party == MERCHANT else MERCHANT
