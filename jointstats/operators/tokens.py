"""Add, refresh and validate a table's join token."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    struct,
    when,
)

from jointstats.functions.tokens import salted_token
from jointstats.operators.joins import salted_lookup_join
from jointstats.operators.rows import project_except

IDENTIFIER_COLUMN = "email"
TOKEN = "hashed_email"


def with_token(
    df: DataFrame,
    salt: str,
    source_col: str = IDENTIFIER_COLUMN,
    token_col: str = TOKEN,
) -> DataFrame:
    """Compute the token for every row, overwriting any stored value."""
    return df.withColumn(token_col, salted_token(source_col, salt))


def stored_token(df: DataFrame, token_col: str = TOKEN) -> Column:
    """Return the existing token column, or a null literal if the table does not have one."""
    return col(token_col) if token_col in df.columns else lit(None).cast("string")


def backfill_tokens(
    df: DataFrame,
    salt: str,
    source_col: str = IDENTIFIER_COLUMN,
    token_col: str = TOKEN,
) -> DataFrame:
    """Add the token column if it is missing and fill its nulls. Existing tokens are unchanged."""
    return df.withColumn(
        token_col, coalesce(stored_token(df, token_col), salted_token(source_col, salt))
    )


def carry_forward_tokens(
    df: DataFrame, previous_df: DataFrame, id_column: str
) -> DataFrame:
    """Reuse the token from `previous_df` for the same id and email, falling back to the row's own."""
    join_key = struct(id_column, IDENTIFIER_COLUMN)
    lookup_df = previous_df.groupBy(join_key.alias("_owner")).agg(
        F.max(stored_token(previous_df)).alias("_token")
    )
    joined_df = salted_lookup_join(
        df.withColumn("_owner", join_key), lookup_df, "_owner", "left"
    )
    return joined_df.withColumn(TOKEN, coalesce("_token", stored_token(df))).drop(
        "_owner", "_token"
    )


def pseudonymize(
    df: DataFrame,
    salt: str,
    keep_cols: Sequence[str],
    source_col: str = IDENTIFIER_COLUMN,
    token_col: str = TOKEN,
) -> DataFrame:
    """Return a newly computed token and `keep_cols`; all other columns become inaccessible."""
    return project_except(
        with_token(df, salt, source_col, token_col).select(token_col, *keep_cols),
        [source_col],
    )


def token_count_aggregates(token_col: str = TOKEN) -> list[Column]:
    """Return aggregates to validate tokenisation: `total_rows`, `hashed_rows` and `unique_hashes`."""
    return [
        count("*").alias("total_rows"),
        count(token_col).alias("hashed_rows"),
        count_distinct(token_col).alias("unique_hashes"),
    ]


def token_state(
    salts: Mapping[str, str],
    source_col: str = IDENTIFIER_COLUMN,
    token_col: str = TOKEN,
) -> Column:
    """Return the name of the first salt that reproduces the stored token.

    The result is 'missing' if the token is null, and 'unknown' if no salt matches.
    """
    state = when(isnull(token_col), "missing")
    for name, salt in salts.items():
        state = state.when(col(token_col) == salted_token(source_col, salt), name)
    return state.otherwise("unknown")
