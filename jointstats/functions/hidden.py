"""Helpers for loading secrets and using them in Spark expressions without leaking them."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Column, SparkSession


def require_secret(secret: str | None, description: str) -> str:
    """Return `secret`, or raise ValueError if it is missing or empty. The error omits its value."""
    if not isinstance(secret, str) or not secret:
        raise ValueError(f"a non-empty {description} is required")
    return secret


def get_secret_from_env(name: str) -> str:
    """Read a secret from the required environment variable `JOINTSTATS_<NAME>`."""
    env_var = f"JOINTSTATS_{name.upper()}"
    return require_secret(
        os.environ.get(env_var), f"{name} (as an argument or in {env_var})"
    )


def secret_literal(secret: str | bytes) -> Column:
    """Return a constant column whose value does not appear in query plans.

    Spark prints literals in `explain` output, analysis errors and the event log. A scalar subquery
    over a one-row local table holds the value as data instead, so it is never printed, and
    evaluating it does not trigger a Spark job.
    """
    return (
        SparkSession.active().createDataFrame(pa.table({"secret": [secret]})).scalar()
    )
