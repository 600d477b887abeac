"""Test column functions against Python reference implementations."""

import base64
import hashlib
import hmac
import math
import re
import uuid
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from jointstats.functions import draws, encryption, masking
from jointstats.functions.logic import is_finite
from jointstats.functions.money import money_sum
from jointstats.functions.tokens import salted_token
from tests.comparison import assert_rows, get_query_plan

# The emails, salts and keys in this file are synthetic test data.
EMAILS = [
    "ann@example.com",
    "Ann@example.com",
    " ann@example.com",
    "",
    "zo\u00eb@example.com",
    "zoe\u0308@example.com",
    "\U0001f4e6" * 300,
]


@pytest.fixture(scope="module")
def emails(frame):
    return frame("email string", *[(email,) for email in (*EMAILS, None)])


def test_token_is_salted_sha256_of_raw_email(emails):
    digests = [hashlib.sha256(f"{email}pepper".encode()).digest() for email in EMAILS]
    expected = zip(EMAILS, [base64.b64encode(digest).decode() for digest in digests])
    assert_rows(
        emails.select("email", salted_token("email", "pepper")),
        [*expected, (None, None)],
    )


@pytest.mark.parametrize("secret", [None, ""])
def test_secrets_are_required(spark, secret):
    with pytest.raises(ValueError, match="salt"):
        salted_token("email", secret)
    with pytest.raises(ValueError, match="key"):
        encryption.encrypt(col("email"), secret)


def test_secrets_do_not_leak_into_query_plans(emails):
    protected_df = emails.select(
        salted_token("email", "pepper"), encryption.encrypt(col("email"), "open sesame")
    )
    plan = get_query_plan(protected_df)
    assert "pepper" not in plan and "open sesame" not in plan
    assert not re.search("0x[0-9A-F]", plan)


def test_encryption_is_deterministic_and_reversible(emails):
    encrypted_df = emails.union(emails).withColumn(
        "sealed", encryption.encrypt(col("email"), "one")
    )
    rows = encrypted_df.withColumn(
        "opened", encryption.decrypt(col("sealed"), "one")
    ).collect()
    assert all(row.opened == row.email for row in rows)
    assert set(Counter(row.sealed for row in rows).values()) == {2}
    for row in rows:
        if row.email:
            assert row.email.encode() not in base64.b64decode(row.sealed, validate=True)


def test_decrypt_fails_with_wrong_key(emails):
    ciphertext = encryption.encrypt(col("email"), "one")
    with pytest.raises(PySparkException, match="AES_CRYPTO_ERROR"):
        emails.select(encryption.decrypt(ciphertext, "two")).collect()


def test_hmac_matches_standard_library(emails):
    signature = F.hex(encryption.hmac_sha256(emails.email.cast("binary"), b"k"))
    expected = [
        (hmac.digest(b"k", email.encode(), "sha256").hex().upper(),) for email in EMAILS
    ]
    assert_rows(emails.dropna().select(signature), expected)


def test_synthetic_values_are_uniform_independent_and_include_bounds(spark):
    key = col("id")
    day = draws.synthetic_date(key, date(2000, 2, 28), date(2000, 3, 1), "day", 1)
    counts = (
        spark.range(9000)
        .groupBy(day, draws.synthetic_choice(key, "abc", "letter", 1))
        .count()
    )
    rows = counts.collect()
    assert {row[0] for row in rows} == {
        date(2000, 2, 28),
        date(2000, 2, 29),
        date(2000, 3, 1),
    }
    assert len(rows) == 9 and all(880 < row[2] < 1120 for row in rows)


def test_row_ids_are_distinct_version_4_uuids(spark):
    ids = [
        row[0]
        for row in spark.range(500).select(draws.row_uuid(col("id"), "t", 1)).collect()
    ]
    assert len(set(ids)) == 500
    assert all(
        str(uuid.UUID(text)) == text and uuid.UUID(text).version == 4 for text in ids
    )


def test_noise_follows_laplace_distribution(spark):
    noise = draws.laplace_noise(col("id").cast("string"), 3.0, "count", "secret")
    values = np.sort(spark.range(20_000).select(noise).toArrow()[0].to_numpy())
    expected_cdf = np.where(
        values < 0, np.exp(values / 3) / 2, 1 - np.exp(-values / 3) / 2
    )
    assert np.abs(expected_cdf - np.linspace(0, 1, len(values))).max() < 0.015


def test_money_sum_is_exact_for_cents_and_does_not_round_other_values(frame):
    groups = {
        "cents": [0.1] * 10 + [0.2, None],
        "fractions": [0.001, 1 / 3],
        "huge": [1e308, -0.5],
        "infinite": [1.0, math.inf],
        "undefined": [math.inf, -math.inf],
        "empty": [None],
    }
    rows = [(name, amount) for name, amounts in groups.items() for amount in amounts]
    amounts_df = frame("name string, amount double", *rows)
    sums = dict(amounts_df.groupBy("name").agg(money_sum("amount")).collect())
    assert sums["cents"] == 1.2 and sums["fractions"] == pytest.approx(
        0.001 + 1 / 3, abs=1e-15
    )
    assert (sums["huge"], sums["infinite"], sums["empty"]) == (1e308, math.inf, None)
    assert math.isnan(sums["undefined"])


def test_is_finite_is_false_for_null_nan_and_infinity(frame):
    df = frame("amount double", (-1.0,), (None,), (math.nan,), (-math.inf,))
    assert_rows(df.where(~is_finite(df.amount)), [(None,), (math.nan,), (-math.inf,)])


def test_masking_functions(frame):
    df = frame("text string", ("a@b@example.com",), ("plain",), ("",), ("a@",), (None,))
    masks = (masking.mask_email, masking.mask_all_but_last_four, masking.mask_as_null)
    assert_rows(
        df.select([mask(df.text) for mask in masks]),
        [
            ("XXXXX@example.com", "XXXXX.com", None),
            ("XXXXX", "XXXXXlain", None),
            ("XXXXX", "XXXXX", None),
            ("XXXXX@", "XXXXX", None),
            (None, None, None),
        ],
    )
