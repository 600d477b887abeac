"""Access policies for shared tables."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, Row
from pyspark.sql.functions import from_json, lit

POLICY_TYPE = (
    "struct<join_columns: array<string>, min_units: bigint, privacy_unit: string, "
    "withheld: array<string>, allow_egress: boolean>"
)


class PolicyViolation(Exception):
    """Raised when an operation on shared data violates the owner's policy."""


@dataclass(frozen=True)
class Policy:
    """Restrictions on how a subscriber may use a protected table.

    Attributes:
        join_columns: Allowed join keys. The table can be read only through an inner equi-join on
            one or more of them.
        min_units: Aggregation threshold. If set, only aggregates are returned, and only for groups
            with at least this many distinct values of `privacy_unit`.
        privacy_unit: The column that identifies a person.
        withheld: Raw identifier columns that the subscriber cannot access.
        allow_egress: Whether results may be exported or used for model training. All other
            restrictions still apply.
    """

    join_columns: tuple[str, ...]
    min_units: int | None = None
    privacy_unit: str | None = None
    withheld: tuple[str, ...] = ()
    allow_egress: bool = False

    def __post_init__(self) -> None:
        if not self.join_columns:
            raise ValueError("a policy needs at least one join column")
        if (self.min_units is None) != (self.privacy_unit is None):
            raise ValueError("min_units and privacy_unit go together")
        if self.min_units is not None and self.min_units < 1:
            raise ValueError("min_units must be positive")
        if set(self.withheld) & {*self.join_columns, self.privacy_unit}:
            raise ValueError("join columns and the privacy unit cannot be withheld")

    def to_column(self) -> Column:
        """Convert the policy to a literal column of type `POLICY_TYPE`."""
        return from_json(lit(json.dumps(asdict(self))), POLICY_TYPE)

    @classmethod
    def from_row(cls, row: Row) -> Policy:
        """Build a policy from a `POLICY_TYPE` struct value."""
        join_columns = tuple(row.join_columns)
        withheld = tuple(row.withheld)
        return cls(
            join_columns, row.min_units, row.privacy_unit, withheld, row.allow_egress
        )
