"""The data exchange: a persistent catalog through which subscribers access shares and templates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, create_map, lit, struct
from pyspark.sql.types import StructType

from jointstats.runtime import create_local_dataframe
from jointstats.sharing.open_share import OpenShare
from jointstats.sharing.policy import POLICY_TYPE, Policy, PolicyViolation
from jointstats.sharing.routines import Routine, apply_egress_rule
from jointstats.sharing.templates import Template
from jointstats.sharing.views import ProtectedView
from jointstats.sources.dataset import Dataset
from jointstats.sources.schemas import conform_to_schema
from jointstats.sources.tables import TableAddress, NamedTables

VIEW, ROUTINE, OPEN = "view", "routine", "open"

LISTING_SCHEMA = (
    "listing_id string not null, owner_org string not null, kind string not null, "
    "resource string, tables map<string, struct<location: string, name: string>>, "
    f"policy {POLICY_TYPE}, subscribers array<string>"
)

_TEMPLATE_SCHEMA = "name string, owner_org string, definition string"

Share = ProtectedView | Routine | OpenShare


class Exchange:
    """Catalog of listings with their policies and subscribers. Shared data stays with its owners.

    A listing's `kind` is `VIEW`, `ROUTINE` or `OPEN`, its `resource` names a table or routine, and
    `tables` holds the addresses of the shared tables so that any later session can load them.
    Routines contain secrets and are not persisted; the operator supplies them through `routines`.
    A listing's view is named `<listing_id>_view`.
    """

    def __init__(
        self, dataset: Dataset, routines: Mapping[str, Routine] | None = None
    ) -> None:
        self._dataset = dataset
        self._routines = routines or {}

    def __contains__(self, listing_id: str) -> bool:
        return self._listing(listing_id) is not None

    def listings(self) -> DataFrame:
        """Return the stored listings."""
        return self._table("listings", LISTING_SCHEMA)

    def publish(self, listings: DataFrame) -> None:
        """Upsert listings by `listing_id`. The input must conform to `LISTING_SCHEMA`."""
        listings = conform_to_schema(listings, StructType.fromDDL(LISTING_SCHEMA))
        unchanged = self.listings().join(listings, "listing_id", "left_anti")
        self._dataset.write(
            "listings", listings.unionByName(unchanged).hint("rebalance")
        )

    def publish_views(
        self,
        owner: str,
        views: Mapping[str, tuple[TableAddress, Policy]],
        subscribers: Sequence[str],
    ) -> None:
        """Publish an owner's tables as protected views. `views` is keyed by listing id."""
        rows = [
            (
                name,
                owner,
                VIEW,
                name,
                {name: address._asdict()},
                asdict(policy),
                list(subscribers),
            )
            for name, (address, policy) in views.items()
        ]
        self.publish(create_local_dataframe(self._dataset.spark, rows, LISTING_SCHEMA))

    def subscribe(self, listing_id: str, subscriber: str) -> Share:
        """Return a listing's share with its stored policy applied. Requires a subscription."""
        return self._share(self._subscribed(listing_id, subscriber))

    def policy(self, listing_id: str, subscriber: str) -> Policy:
        """Return a protected view's stored policy. Requires a subscription."""
        return Policy.from_row(self._subscribed(listing_id, subscriber).policy)

    def own_table(self, listing_id: str, owner: str) -> DataFrame:
        """Return a protected view's underlying table with no policy applied. Requires ownership."""
        listing = self._listing(listing_id)
        if listing is None or (listing.owner_org, listing.kind) != (owner, VIEW):
            raise PolicyViolation(f"{listing_id} is not a protected view of {owner}")
        return TableAddress(*listing.tables[listing.resource]).read(self._dataset.spark)

    def register_views(self) -> None:
        """Register the protected views and open shares for SQL access in this session."""
        table_listings = (
            self.listings().where(col("kind") != ROUTINE).drop("subscribers")
        )
        for listing in table_listings.toLocalIterator():
            self._share(listing).register()

    def define(self, owner: str, templates: Mapping[str, Template]) -> None:
        """Upsert templates over the owner's views. Nothing is stored if any violates a policy."""
        spark = self._dataset.spark
        referenced_ids = {
            name for template in templates.values() for name in template.listings
        }
        owned_listings = self.listings().where(
            (col("owner_org") == owner) & (col("kind") == VIEW)
        )
        matched_listings = owned_listings.where(
            col("listing_id").isin(referenced_ids)
        ).collect()
        views = {
            listing.listing_id: self._share(listing) for listing in matched_listings
        }
        if unmatched_ids := referenced_ids - views.keys():
            raise PolicyViolation(
                f"{sorted(unmatched_ids)} are not protected views of {owner}"
            )
        for template in templates.values():
            template.check(spark, views)

        existing = self._table("templates", _TEMPLATE_SCHEMA)
        is_replaced = col("name").isin(list(templates))
        if not existing.where(is_replaced & (col("owner_org") != owner)).isEmpty():
            raise PolicyViolation("a template of that name belongs to another owner")
        rows = [
            (name, owner, template.to_json()) for name, template in templates.items()
        ]
        updates = create_local_dataframe(spark, rows, _TEMPLATE_SCHEMA).coalesce(1)
        self._dataset.write("templates", updates.union(existing.where(~is_replaced)))

    def call(
        self,
        name: str,
        subscriber: str,
        subscriber_tables: Mapping[str, DataFrame],
        requests: DataFrame,
    ) -> DataFrame:
        """Run a stored template via `Template.answer`. Requires a subscription to all its views."""
        row = (
            self._table("templates", _TEMPLATE_SCHEMA)
            .where(col("name") == name)
            .first()
        )
        if row is None:
            raise KeyError(f"no template {name!r}")
        template = Template.from_json(row.definition)
        views = {
            listing_id: self.subscribe(listing_id, subscriber)
            for listing_id in template.listings
        }
        return template.answer(subscriber_tables, views, requests)

    def _table(self, name: str, schema: str) -> DataFrame:
        if name in self._dataset:
            return self._dataset[name]
        return create_local_dataframe(self._dataset.spark, [], schema)

    def _listing(self, listing_id: str) -> Row | None:
        return self.listings().where(col("listing_id") == listing_id).first()

    def _subscribed(self, listing_id: str, subscriber: str) -> Row:
        listing = self._listing(listing_id)
        if listing is None:
            raise KeyError(f"no listing {listing_id!r}")
        if subscriber is None or subscriber not in (listing.subscribers or ()):
            raise PolicyViolation(f"{subscriber} does not subscribe to {listing_id}")
        return listing

    def _share(self, listing: Row) -> Share:
        if listing.kind == ROUTINE:
            return apply_egress_rule(
                self._routines[listing.resource], listing.policy.allow_egress
            )
        addresses = {
            name: TableAddress(*address) for name, address in listing.tables.items()
        }
        tables = NamedTables(self._dataset.spark, addresses)
        if listing.kind == OPEN:
            return OpenShare(listing.listing_id, tables)
        policy = Policy.from_row(listing.policy)
        return ProtectedView(
            f"{listing.listing_id}_view", tables[listing.resource], policy
        )


def to_address_map(addresses: Mapping[str, TableAddress]) -> Column:
    """Convert table addresses to a map literal for a listing's `tables` column."""
    entries = (
        (
            lit(name),
            struct([lit(value).alias(key) for key, value in address._asdict().items()]),
        )
        for name, address in addresses.items()
    )
    return create_map(*(column for entry in entries for column in entry))
