"""Query plan marker for DataFrames that may be viewed but not exported."""

from __future__ import annotations

from pyspark.sql import DataFrame

from jointstats.sharing.policy import PolicyViolation

_VIEW_ONLY_MARKER = "_view_only"


def view_only(df: DataFrame) -> DataFrame:
    """Mark `df` as view-only. The marker is an alias, so it propagates to every derived plan."""
    return df.alias(_VIEW_ONLY_MARKER)


def is_view_only(df: DataFrame) -> bool:
    """Return whether any input of `df` is view-only. Also true if the plan string is truncated."""
    plan = df._jdf.queryExecution().analyzed().toString()
    return f"SubqueryAlias {_VIEW_ONLY_MARKER}" in plan or plan.endswith(" characters")


def require_egress_allowed(df: DataFrame) -> DataFrame:
    """Return `df` unchanged, raising `PolicyViolation` if any input share disallows egress."""
    if is_view_only(df):
        raise PolicyViolation("an input share does not allow its results to be saved")
    return df
