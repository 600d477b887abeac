"""Tests that streams match batch results regardless of arrival order, batching and restarts."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from jointstats.catalog import load_reference_sql
from jointstats.operators.classifier import Classifier, Term
from jointstats.plans.modelling.tier_model import save_model
from jointstats.sources.dataset import Dataset
from jointstats.sources.tables import SourceTables
from jointstats.streaming import payments, sessions, users
from jointstats.streaming.changelog import ChangeLog
from tests.comparison import assert_rows, assert_same_rows, query, run_sql
from tests.failures import crash_before_commit
from tests.tables import read_rows

SECOND_BATCH = "000000000001-000000000001"

# Each entry is (job, tables loaded incrementally, write at which to crash the second batch).
STREAMS = [
    (payments.stream_payment_ingest, ["provider_load_lines"], SECOND_BATCH),
    (
        payments.stream_transaction_verification,
        ["merchant_orders", "provider_transactions"],
        None,
    ),
    (payments.stream_tier_spend, ["provider_transactions"], "published"),
    (users.stream_user_tokens, ["merchant_users"], SECOND_BATCH),
    (sessions.stream_usage_sessions, ["share_query_log"], SECOND_BATCH),
]


@pytest.mark.parametrize(
    ("job", "tables", "stop"), STREAMS, ids=[s[0].__name__ for s in STREAMS]
)
def test_matches_batch_after_restarts(
    spark, awkward_dir, make_tables, tmp_path, job, tables, stop
):
    make_tables(provider_users=read_rows(awkward_dir, "provider_users"))
    for batch in range(3):
        data_dir = make_tables(
            **{name: read_rows(awkward_dir, name)[batch::3] for name in tables}
        )
        if batch == 1 and stop:
            with crash_before_commit(stop), pytest.raises(StreamingQueryException):
                job(spark, data_dir, output_dir=tmp_path / "output")
        else:
            result = job(spark, data_dir, output_dir=tmp_path / "output")
    assert_same_rows(result, run_sql(load_reference_sql(job), data_dir))


def test_invalid_payment_lines_are_quarantined(spark, small_dir, tmp_path):
    lines_df = SourceTables(spark, small_dir).stream("provider_load_lines")
    dataset = Dataset(spark, tmp_path)
    streaming_query = payments.payment_ingest(lines_df, dataset).start(
        "100 milliseconds"
    )
    try:
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    invalid_rows = query(
        "SELECT line_text, reason FROM payment_lines JOIN landed USING (line_id) WHERE reason > ''",
        small_dir,
    )
    quarantine_df = payments.get_quarantine_log(lines_df, dataset).read()
    assert invalid_rows
    assert_rows(
        quarantine_df.select("line_text", "reason"),
        [row.values() for row in invalid_rows],
    )


def test_payment_verification_window_bounds_are_inclusive(spark, make_tables):
    created_at = datetime(2025, 9, 23)
    epsilon = timedelta(microseconds=1)
    earliest = created_at - timedelta(minutes=5)
    latest = created_at + timedelta(hours=24)
    times = {
        "early": earliest - epsilon,
        "first": earliest,
        "last": latest,
        "late": latest + epsilon,
    }
    transactions = [
        {"transaction_id": name, "order_id": 1, "transaction_timestamp": ts}
        for name, ts in times.items()
    ]
    data_dir = make_tables(
        merchant_orders=[{"order_id": 1, "created_at": created_at}],
        provider_transactions=transactions * 2,
    )
    verified_df = payments.stream_transaction_verification(spark, data_dir)
    assert_rows(verified_df.select("transaction_id"), [("first",), ("last",)])


def test_group_is_suppressed_until_account_threshold_is_met(
    spark, make_tables, tmp_path
):
    def process_payments(account_ids, day):
        rows = [
            {
                "transaction_id": f"{account_id}-{day}",
                "provider_user_id": account_id,
                "transaction_timestamp": datetime(2025, 9, day),
            }
            for account_id in account_ids
        ]
        data_dir = make_tables(provider_transactions=rows)
        return payments.stream_tier_spend(
            spark, data_dir, output_dir=tmp_path / "output"
        )

    make_tables(
        provider_users=[{"provider_user_id": n, "email": str(n)} for n in range(110)]
    )
    assert_rows(process_payments(range(109), day=1), [])
    assert_rows(process_payments(range(1, 110), day=2), [(None, None, 110, 218, 0.0)])


def test_shareable_user_files_contain_no_identifiers(spark, small_dir, tmp_path):
    users.stream_user_tokens(spark, small_dir, output_dir=tmp_path)
    files = [str(path) for path in Path(tmp_path).rglob("shareable/**/*.parquet")]
    stored_columns = spark.read.option("mergeSchema", True).parquet(*files).columns
    assert not {"first_name", "last_name", "email", "street_address"} & set(
        stored_columns
    )


def test_accounts_are_scored_once_as_they_arrive(spark, make_tables, tmp_path):
    output_dir = tmp_path / "output"
    uniform_model = Classifier(
        ("Free", "Premium"), (Term(None, "intercept", None, [0.0, 0.0]),)
    )
    save_model(uniform_model, Dataset(spark, output_dir / "provider"))
    make_tables(
        merchant_users=[{"id": n, "email": email} for n, email in enumerate("aab")]
    )
    for account_id, email in [(10, "a"), (11, "b"), (12, "unknown")]:
        data_dir = make_tables(
            provider_users=[{"provider_user_id": account_id, "email": email}]
        )
        scores_df = users.stream_tier_scoring(spark, data_dir, output_dir=output_dir)
    assert_rows(
        scores_df, [(0, 10, "Free", 0.5), (1, 10, "Free", 0.5), (2, 11, "Free", 0.5)]
    )


def test_change_log_is_idempotent_per_batch_and_compacts(spark, frame, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("amount").alias("amount"))

    schema = "key string, amount bigint"
    log = ChangeLog(Dataset(spark, tmp_path), schema, sum_by_key, parts_per_merge=3)
    assert_rows(log.read(), [])
    for batch_id in (0, 1, 1, 2, 2, 3):
        log.append(frame(schema, ("a", 10**batch_id)), batch_id)
    assert_rows(log.read(), [("a", 1111)])
    assert len(log.read().inputFiles()) == 2
    assert [int(Path(path).name[:12]) for path in log.superseded()] == [0, 1]


def test_change_log_compaction_limits_write_amplification_and_part_count(
    spark, tmp_path
):
    log = ChangeLog(Dataset(spark, tmp_path), "id bigint")
    for batch_id in range(100):
        log.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert_rows(log.read(), [(n,) for n in range(100)])
    assert (
        sum(pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet"))
        < 200
    )
    assert len({Path(path).parent for path in log.read().inputFiles()}) == 6 + 4


def test_order_key_skewed_in_later_batch_is_distributed_across_tasks(
    spark, make_tables, tmp_path
):
    created_at = datetime(2025, 9, 23)
    output_dir = tmp_path / "output"
    data_dir = make_tables(merchant_orders=[{"order_id": 1, "created_at": created_at}])
    payments.stream_transaction_verification(spark, data_dir, output_dir=output_dir)
    payment = {"order_id": 1, "transaction_timestamp": created_at}
    make_tables(
        provider_transactions=[
            {"transaction_id": str(n), **payment} for n in range(4000)
        ]
    )
    payments.stream_transaction_verification(spark, data_dir, output_dir=output_dir)
    rows_per_task = [
        pq.read_metadata(path).num_rows for path in output_dir.rglob("rows/*.parquet")
    ]
    assert sum(rows_per_task) == 4000 and max(rows_per_task) < 1000
