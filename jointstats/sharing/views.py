"""Protected views: tables that a partner can query only as their policy allows."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NoReturn

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit, raise_error

from jointstats.operators.joins import intersect_keys
from jointstats.operators.rows import project_except, quote_identifier
from jointstats.operators.versions import distinct_rows
from jointstats.sharing.marks import view_only
from jointstats.sharing.policy import Policy, PolicyViolation
from jointstats.sharing.restricted import RestrictedFrame, as_restricted


class ProtectedView:
    """A policy-enforcing view of an owner's table.

    No data is copied, and all policy checks run before any data is read.
    """

    def __init__(self, name: str, df: DataFrame, policy: Policy) -> None:
        if missing_cols := {*policy.join_columns, policy.privacy_unit} - {
            *df.columns,
            None,
        }:
            raise ValueError(
                f"{name} lacks the policy's columns {sorted(missing_cols)}"
            )
        self.name = name
        self.policy = policy
        shared_df = project_except(df, policy.withheld)
        self._rows = shared_df if policy.allow_egress else view_only(shared_df)

    @property
    def columns(self) -> list[str]:
        """The names of the shared columns."""
        return self._rows.columns

    def select(self, *columns: str) -> ProtectedView:
        """Project the view to `columns` plus the columns that its policy requires."""
        required_cols = (*self.policy.join_columns, self.policy.privacy_unit, *columns)
        selected_cols = [
            name for name in dict.fromkeys(required_cols) if name is not None
        ]
        if not all(
            isinstance(name, str) and name in self.columns for name in selected_cols
        ):
            raise PolicyViolation(f"{self.name} shares only the columns {self.columns}")
        return ProtectedView(self.name, self._rows.select(selected_cols), self.policy)

    def distinct(self) -> ProtectedView:
        """Deduplicate the view's rows. Duplicates are combined map-side, before the shuffle."""
        return ProtectedView(self.name, self._rows.distinct(), self.policy)

    def join(
        self,
        other: DataFrame | RestrictedFrame,
        on: str | Sequence[str],
        how: str = "inner",
    ) -> RestrictedFrame:
        """Join the subscriber's rows to the view on keys that the policy allows."""
        if how != "inner":
            raise PolicyViolation(f"{self.name} allows only an inner join")
        join_keys = self._allowed(on)
        other = as_restricted(other)
        shared = RestrictedFrame(self._rows).joinable_only_on(self.policy.join_columns)
        privacy_unit = self.policy.privacy_unit
        min_units = self.policy.min_units
        if privacy_unit in join_keys:
            # Copy the privacy unit after the join so that it is not shuffled twice, and so that
            # Spark can reuse the join's partitioning when counting distinct units.
            return other.join(shared, join_keys).with_threshold(privacy_unit, min_units)
        return other.join(
            shared.with_threshold(privacy_unit, min_units) if privacy_unit else shared,
            join_keys,
        )

    def overlap(self, subscriber_df: DataFrame, on: str) -> RestrictedFrame:
        """Return the distinct keys present in both `subscriber_df` and the view."""
        self._allow_key_lookup(subscriber_df, on)
        return RestrictedFrame(intersect_keys(subscriber_df, self._rows, on))

    def mark_overlap(
        self, subscriber_df: DataFrame, on: str, flag_col: str
    ) -> RestrictedFrame:
        """Flag the subscriber's rows whose key is in the view. Reveals no more than `overlap`."""
        self._allow_key_lookup(subscriber_df, on)
        view_keys_df = distinct_rows(self._rows, on).withColumn(flag_col, lit(True))
        flagged_df = subscriber_df.join(view_keys_df, on, "left").withColumn(
            flag_col, isnotnull(flag_col)
        )
        return RestrictedFrame(flagged_df)

    def rows(self) -> NoReturn:
        """Always raise `PolicyViolation`: a protected view cannot be read directly."""
        raise PolicyViolation(self._join_rule())

    def preview(self) -> NoReturn:
        """Always raise `PolicyViolation`, like `rows`."""
        self.rows()

    def register(self) -> None:
        """Register a temporary view of the same name that SQL users can describe but not read."""
        error_expr = raise_error(self._join_rule())
        columns = [
            error_expr.cast(field.dataType).alias(field.name)
            for field in self._rows.schema
        ]
        schema_only_df = (
            self._rows.sparkSession.range(1)
            .where(error_expr.cast("boolean"))
            .select(columns)
        )
        schema_only_df.createOrReplaceTempView(quote_identifier(self.name))

    def _allowed(self, on: str | Sequence[str]) -> list[str]:
        join_keys = list(on) if isinstance(on, (list, tuple)) else [on]
        allowed_keys = self.policy.join_columns
        if not join_keys or not all(
            isinstance(key, str) and key in allowed_keys for key in join_keys
        ):
            raise PolicyViolation(self._join_rule())
        return join_keys

    def _allow_key_lookup(self, subscriber_df: DataFrame, on: str) -> None:
        """Raise unless the policy allows the equivalent join and row-level access to its result."""
        self.select().join(subscriber_df.select(self._allowed(on)), on)
        if self.policy.min_units is not None:
            raise PolicyViolation(
                f"{self.name} has a threshold and can only be aggregated"
            )

    def _join_rule(self) -> str:
        columns = " or ".join(self.policy.join_columns)
        return f"{self.name} can be read only through an equality join on {columns}"
