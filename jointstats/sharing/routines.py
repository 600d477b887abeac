"""The shared hash routine."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from jointstats.functions.hidden import require_secret
from jointstats.operators.tokens import IDENTIFIER_COLUMN, with_token
from jointstats.sharing.marks import view_only

Routine = Callable[[DataFrame], DataFrame]


def make_hash_routine(salt: str) -> Routine:
    """Create a table function that lets a partner tokenise emails without access to the salt.

    The function takes any DataFrame with a string column `email` and returns `email` and
    `hashed_email` for each row. Use it with `DataFrame.transform`. Callers can use it to test
    guessed emails (a dictionary attack), so share it only with partners trusted with that ability.
    """
    require_secret(salt, "salt")

    def tokenise(df: DataFrame) -> DataFrame:
        if (IDENTIFIER_COLUMN, "string") not in df.dtypes:
            raise TypeError(
                f"the routine takes a table with a string column {IDENTIFIER_COLUMN!r}"
            )
        return with_token(df.select(IDENTIFIER_COLUMN), salt)

    return tokenise


def apply_egress_rule(routine: Routine, allow_egress: bool) -> Routine:
    """Apply a listing's egress rule: without egress, results can be viewed but not saved."""
    return routine if allow_egress else lambda df: view_only(routine(df))
