"""Tests for table storage, file formats, strict JSON loading and checkpoint directories."""

import json
import logging
import math
import random
import tempfile
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import upper

from jointstats.plans.agreement import PROVIDER_SCHEMAS
from jointstats.runtime import (
    CHECKPOINT_DIR_KEY,
    run_concurrently,
    materialize,
    get_shared_folder,
)
from jointstats.sources.dataset import Dataset
from jointstats.sources.formats import FILE_FORMATS
from jointstats.sources.jsonl import load_files, parse_lines, read_lines
from jointstats.sources.schemas import conform_to_schema
from jointstats.sources.tables import SourceTables
from tests.comparison import assert_rows, assert_same_rows

ACCOUNTS = PROVIDER_SCHEMAS["provider_users"]
PAYMENTS = PROVIDER_SCHEMAS["provider_transactions"]


def make_account_line(**fields):
    return json.dumps({"provider_user_id": 1, "email": "a"} | fields)


def payment(**fields):
    return json.dumps(
        {"transaction_id": "t", "order_id": 1, "provider_user_id": 2} | fields
    )


# Synthetic lines, most deliberately invalid, mapped to their rejection reason (None if valid).
ACCOUNT_LINES = {
    make_account_line(): None,
    f" \t{make_account_line(extra={'deep': [1, None]}, city=None)}\r": None,
    make_account_line(provider_user_id=-(2**63), date_of_birth="2024-02-29"): None,
    make_account_line()[:-1] + ', "x": {"k": 1, "k": 2}, "x": 3}': None,
    make_account_line()[:-1] + ', "email": 5}': "wrong_type",
    make_account_line()[:-1]: "malformed",
    make_account_line() + " trailing": "malformed",
    make_account_line() + make_account_line(): "malformed",
    f"{make_account_line()},{make_account_line()}": "malformed",
    make_account_line() + "]": "malformed",
    f"[{make_account_line()}]": "malformed",
    make_account_line().replace('"', "'"): "malformed",
    make_account_line(extra=math.nan): "malformed",
    "null": "malformed",
    "{}": "missing_required",
    make_account_line(email=None, city=5): "missing_required",
    make_account_line().replace("email", "Email"): "missing_required",
    make_account_line(provider_user_id="1"): "wrong_type",
    make_account_line(provider_user_id=1.0): "wrong_type",
    make_account_line(provider_user_id=True): "wrong_type",
    make_account_line(provider_user_id=2**63): "wrong_type",
    make_account_line(email=5): "wrong_type",
    make_account_line(city={"name": "x"}): "wrong_type",
    make_account_line(is_verified_user="true"): "wrong_type",
    make_account_line(is_verified_user=1): "wrong_type",
    make_account_line(date_of_birth="2023-02-29"): "wrong_type",
    make_account_line(date_of_birth="2023-2-9"): "wrong_type",
    make_account_line(date_of_birth="2023-02-09\n"): "wrong_type",
    make_account_line(date_of_birth="2023-02-09T00:00:00Z"): "wrong_type",
    make_account_line(date_of_birth=""): "wrong_type",
}

TIMESTAMP_CASES = {
    "2025-11-02T05:30:00Z": datetime(2025, 11, 2, 5, 30),
    "2025-11-02T06:30:00+00:00": datetime(2025, 11, 2, 6, 30),
    "2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30),
    "2025-09-23T23:45:00.000001-03:30": datetime(2025, 9, 24, 3, 15, 0, 1),
    "2025-09-23T10:15:00,5+0700": datetime(2025, 9, 23, 3, 15, 0, 500000),
    "2025-09-23T10:15+07": datetime(2025, 9, 23, 3, 15),
    "2025-09-23T10:15:00": None,
    "2025-09-31T10:15:00Z": None,
    "2025-09-23T25:15:00Z": None,
    "2025-09-23": None,
}


@pytest.fixture
def dataset(spark, tmp_path):
    return Dataset(spark, tmp_path / "dataset")


def test_parse_lines_reports_first_rejection_reason_and_skips_blank_lines(frame):
    lines_df = frame(
        "line_text string", *[(line,) for line in (*ACCOUNT_LINES, "", " \t", None)]
    )
    assert_rows(parse_lines(lines_df, ACCOUNTS).drop("record"), ACCOUNT_LINES.items())


def test_timestamps_require_offset_and_normalize_to_utc_in_any_session_time_zone(
    frame, configure
):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    rows = [(text, payment(transaction_timestamp=text)) for text in TIMESTAMP_CASES]
    parsed_df = parse_lines(frame("text string, line_text string", *rows), PAYMENTS)
    expected = [
        (text, ts, None if ts else "wrong_type") for text, ts in TIMESTAMP_CASES.items()
    ]
    assert_rows(
        parsed_df.select("text", "record.transaction_timestamp", "reason"), expected
    )


def test_numbers_are_parsed_without_precision_loss(frame):
    amounts = [
        0,
        35.99,
        0.1 + 0.2,
        1e-320,
        10**21,
        1.7976931348623157e308,
        123456.78901234567,
    ]
    lines_df = frame(
        "line_text string",
        *[(payment(transaction_amount=amount),) for amount in amounts],
    )
    parsed_rows = (
        parse_lines(lines_df, PAYMENTS).select("record.transaction_amount").collect()
    )
    assert [row[0] for row in parsed_rows] == [float(amount) for amount in amounts]


def test_load_is_atomic_per_file(spark, dataset, tmp_path, caplog):
    caplog.set_level(logging.INFO, "jointstats")
    input_dir = tmp_path / "files"
    (input_dir / "late").mkdir(parents=True)
    (input_dir / "good.jsonl").write_text(
        f"{make_account_line(city='Zürich')}\n\n{make_account_line(city='Zürich')}\n"
    )
    not_utf8 = f'{make_account_line()}\n{{"provider_user_id": 2, "email": "zoë"}}'
    (input_dir / "late" / "bad.jsonl").write_text(not_utf8, "latin-1")
    loaded_df = load_files(read_lines(spark, input_dir), ACCOUNTS, dataset, "accounts")
    assert_rows(loaded_df, [(1, "a", None, "Zürich", None, None)] * 2)
    [rejected] = dataset["accounts_rejected_files"].collect()
    assert (Path(rejected.file_name).name, rejected.bad_lines) == ("bad.jsonl", 1)
    assert "wrote 2 rows to accounts" in caplog.text

    load_files(read_lines(spark, input_dir / "late"), ACCOUNTS, dataset, "accounts")
    assert (
        dataset["accounts"].isEmpty()
        and dataset["accounts"].schema == ACCOUNTS.toNullable()
    )


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_write_read_round_trip_preserves_rows(frame, dataset, file_format):
    rng = random.Random(6)
    characters = ' \t\r\n",\\#aé\0\x85\u2028\ufeff\U0001f4e6'
    texts = ["".join(rng.choices(characters, k=n % 6)) for n in range(900)]
    timestamp = datetime(2025, 9, 23, 1, 2, 3, 4)
    df = frame(
        "a string, id bigint, amount double, at timestamp_ntz, day date, b string",
        *[(text, 1, 0.1 + 0.2, timestamp, None, text[::-1]) for text in texts],
        ("null", 2**63 - 1, math.nan, datetime(1, 1, 1), date(1950, 1, 1), None),
        (None, -(2**63), -math.inf, None, None, "\\N"),
        (None,) * 6,
    )
    dataset.write("table", df, file_format)
    assert_same_rows(dataset["table"], df)


def test_table_can_be_overwritten_from_itself_and_survives_failed_write(frame, dataset):
    assert "t" not in dataset
    dataset.write(
        "t", frame("provider_user_id bigint, email string", (1, "a"), (2, None))
    )
    original_path = dataset.location("t")
    dataset.write("t", dataset["t"].withColumn("email", upper("email")))
    with pytest.raises(Exception, match="required field email is null"):
        dataset.write("t", conform_to_schema(dataset["t"], ACCOUNTS[:2]))
    assert_rows(dataset["t"], [(1, "A"), (2, None)])
    assert dataset.superseded("t") == [original_path] and Path(original_path).is_dir()


def test_source_tables_can_be_read_from_catalog(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS shop")
    spark.range(3).write.saveAsTable("shop.orders")
    tables = SourceTables(spark, "catalog:shop")
    assert tables["orders"].count() == 3 and tables.stream("orders").isStreaming


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_DIR_KEY) in path for path in files)


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_local_mode_creates_missing_checkpoint_dir_once(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    assert (
        get_shared_folder(session).path
        == get_shared_folder(session).path
        == checkpoint_dirs[1]
    )


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
