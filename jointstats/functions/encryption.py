"""Deterministic encryption of identifiers, so two parties can use ciphertexts as join keys.

Values are encrypted with AES-256-GCM using a synthetic initialisation vector (IV) derived from the
value's HMAC (Rogaway and Shrimpton, "Deterministic Authenticated-Encryption", 2006). Equal
plaintexts produce equal ciphertexts; only equality and plaintext length are leaked.
"""

from __future__ import annotations

import hmac

from pyspark.sql import Column
from pyspark.sql.functions import (
    aes_decrypt,
    aes_encrypt,
    base64,
    concat,
    lit,
    replace,
    sha2,
    substring,
    unbase64,
    unhex,
)

from jointstats.functions.hidden import secret_literal, require_secret

_IV_BYTES = 12

# Block size and pad bytes of HMAC-SHA-256 (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def encrypt(text: Column, key: str) -> Column:
    """Encrypt `text` and return the base64-encoded ciphertext. Nulls are preserved."""
    plaintext = text.cast("binary")
    iv = substring(hmac_sha256(plaintext, _derive_subkey(key, "vector")), 1, _IV_BYTES)
    cipher_key = secret_literal(_derive_subkey(key, "cipher"))
    ciphertext = aes_encrypt(plaintext, cipher_key, lit("GCM"), lit("DEFAULT"), iv)
    # Strip the line breaks that Spark inserts into long base64 strings.
    return replace(base64(ciphertext), lit("\r\n"))


def decrypt(ciphertext: Column, key: str) -> Column:
    """Decrypt a base64-encoded ciphertext. A wrong key or tampered ciphertext fails the job."""
    cipher_key = secret_literal(_derive_subkey(key, "cipher"))
    return aes_decrypt(unbase64(ciphertext), cipher_key, lit("GCM")).cast("string")


def hmac_sha256(message: Column, key: bytes) -> Column:
    """Compute the HMAC-SHA-256 of a binary column. The key must be at most 64 bytes."""
    if len(key) > _BLOCK_BYTES:
        raise ValueError(f"the key is longer than {_BLOCK_BYTES} bytes")
    digest = message
    for pad in (_INNER_PAD, _OUTER_PAD):
        padded_key = bytes(byte ^ pad for byte in key.ljust(_BLOCK_BYTES, b"\0"))
        digest = unhex(sha2(concat(secret_literal(padded_key), digest), 256))
    return digest


def _derive_subkey(key: str, purpose: str) -> bytes:
    return hmac.digest(require_secret(key, "key").encode(), purpose.encode(), "sha256")
