"""Row-level security, column-level security and data masking within one organisation.

Restrictions are applied to results at query time, and the restricted views are never stored. Shares
are built from the underlying tables, so they do not inherit these restrictions.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    arrays_overlap,
    col,
    collect_set,
    explode,
    lit,
    when,
)

from jointstats.functions.logic import is_true
from jointstats.operators.rows import project_except

WILDCARD_SCOPE = "*"


@dataclass(frozen=True)
class MaskRule:
    """A column's masking function and the roles allowed to see its unmasked values."""

    mask: Callable[[Column], Column]
    clear_roles: tuple[str, ...] = ()

    def clears(self, role: Column) -> Column:
        """Return whether `role` may see unmasked values; false for an unknown or null role."""
        return is_true(role.isin(*self.clear_roles))

    def apply(self, value: Column, is_authorised: Column) -> Column:
        """Return the original value where `is_authorised` is true, otherwise the masked value."""
        return when(is_authorised, value).otherwise(self.mask(value))


def mask_columns(
    df: DataFrame, rules: Mapping[str, MaskRule], role: Column | str
) -> DataFrame:
    """Apply the masking rules for `role`, which is a role name or a column of per-row roles."""
    return df.withColumns(
        {
            name: rule.apply(col(name), rule.clears(lit(role)))
            for name, rule in rules.items()
        }
    )


def select_visible_columns(
    df: DataFrame,
    column_tags: Mapping[str, Collection[str]],
    role_grants: Mapping[str, Collection[str]],
    role: str,
) -> DataFrame:
    """Select the columns that are untagged or whose tags have all been granted to `role`.

    Hidden columns cannot be selected, filtered on or sorted on downstream.
    """
    granted_tags = set(role_grants.get(role, ()))
    return project_except(
        df,
        [
            name
            for name in column_tags
            if not granted_tags.issuperset(column_tags[name])
        ],
    )


def filter_entitled_rows(
    df: DataFrame,
    entitlements: DataFrame,
    principal_col: str,
    scope_col: str,
    privileged: Column | None = None,
) -> DataFrame:
    """Return each row once per principal entitled to its scope or to `WILDCARD_SCOPE`.

    For a single user's view, filter the entitlements or the result by principal. `privileged` is a
    predicate on entitlements; the output column of the same name is true if it holds for any of the
    principal's entitlements that cover the row.

    Entitlements are first collapsed so that at most one per principal covers a row. Each row is
    then joined on two keys, its own scope and the wildcard, so the result needs no deduplication.
    """
    privileged = lit(False) if privileged is None else privileged
    principal_scopes = (
        entitlements.dropna(subset=[principal_col, scope_col])
        .groupBy(principal_col)
        .agg(
            collect_set(scope_col).alias("_scopes"),
            collect_set(when(privileged, col(scope_col))).alias("_privileged_in"),
        )
    )
    has_wildcard = array_contains("_scopes", WILDCARD_SCOPE)
    effective_scopes = when(has_wildcard, lit([WILDCARD_SCOPE])).otherwise(
        col("_scopes")
    )
    grants = principal_scopes.select(
        principal_col, "_privileged_in", explode(effective_scopes).alias("_key")
    )
    join_keys = array_distinct(array(scope_col, lit(WILDCARD_SCOPE)))
    return (
        df.withColumn("_key", explode(join_keys))
        .join(grants, "_key")
        .withColumn("privileged", is_true(arrays_overlap("_privileged_in", join_keys)))
        .drop("_key", "_privileged_in")
    )
