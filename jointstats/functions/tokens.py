"""One-way join tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    base64,
    coalesce,
    concat,
    isnotnull,
    lit,
    sha2,
    unhex,
    when,
)

from jointstats.functions.hidden import secret_literal, require_secret


def salted_token(identifier: Column | str, salt: str) -> Column:
    """Base64 of the SHA-256 digest of the unaltered identifier followed by the salt.

    Parties that use the same salt get the same 44 characters for the same identifier, so they can
    join without exchanging it. Null gives null.
    """
    salted = concat(identifier, secret_literal(require_secret(salt, "salt")))
    token = base64(unhex(sha2(salted, 256)))
    # A join adds `token IS NOT NULL` below itself. In this form the optimizer reduces that to a
    # test of the identifier, which reaches the scan, instead of hashing every row twice.
    return when(isnotnull(identifier), coalesce(token, lit("")))
