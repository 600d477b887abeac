"""Test the output, idempotency and crash recovery of the preparation jobs."""

import json
import logging
import uuid
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pytest

from jointstats.plans.agreement import PROVIDER_SCHEMAS, TIERS
from jointstats.plans.collaboration.end_to_end import cohort_rehearsal
from jointstats.plans.preparation import (
    cohorts,
    history,
    loading,
    partner_tables,
    tokenising,
)
from jointstats.plans.preparation.snapshots import ShopTables
from jointstats.sources.dataset import Dataset
from jointstats.sources.tables import SourceTables
from tests.comparison import assert_rows, assert_same_rows, query
from tests.failures import SimulatedCrash, crash_before_commit

SAMPLED_ORDERS_SQL = """
    SELECT order_id, email, city, total_price, o.created_at, status
    FROM valid_orders o JOIN item_totals USING (order_id) JOIN users u ON u.id = user_id
    WHERE email IS NOT NULL AND {condition}
    QUALIFY row_number() OVER (ORDER BY sha256('42|sample|' || order_id)) <= count(*) OVER () // 2
    ORDER BY order_id
"""

# The salts and JSON lines in this file are synthetic test data.
SALT = "a salt for these tests"


def make_order(order_id, user_id, day, loaded=20):
    times = {
        "created_at": datetime(2025, 9, day, 12),
        "loaded_at": datetime(2025, 9, loaded),
    }
    return {"order_id": order_id, "user_id": user_id, "status": "Complete", **times}


def items(*order_ids):
    return [
        {"id": n, "order_id": order_id, "sale_price": 1.5}
        for n, order_id in enumerate(order_ids)
    ]


def users(*ids):
    return [{"id": user_id, "email": f"{user_id}@example.com"} for user_id in ids]


def make_landed_lines(table, *texts):
    common = {
        "file_name": "f",
        "target_table": table,
        "landed_at": datetime(2025, 10, 1),
    }
    return [{"line_id": n, "line_text": text, **common} for n, text in enumerate(texts)]


@pytest.fixture
def output(spark, tmp_path):
    return Dataset(spark, tmp_path / "output")


def test_derives_accounts_and_payments_from_sampled_orders(
    spark, awkward_dir, output, configure, caplog
):
    sampled = query(SAMPLED_ORDERS_SQL.format(condition="true"), awkward_dir)
    with caplog.at_level(logging.INFO, "jointstats"):
        job = partner_tables.partner_payments_derive
        payments = job(spark, awkward_dir, output_dir=output.folder.path).collect()
    accounts_df = (output / "provider")["provider_users"]
    accounts = {row.provider_user_id: row for row in accounts_df.collect()}
    assert (
        f"sampled {len(sampled)} of" in caplog.text
        and f"wrote {len(accounts)} " in caplog.text
    )

    assert sorted(accounts) == list(range(1, accounts_df.count() + 1))
    latest_city_by_email = {row["email"]: row["city"] for row in sampled}
    assert_rows(accounts_df.select("email", "city"), latest_city_by_email.items())
    group_counts = Counter(
        (row.account_tier, row.is_verified_user) for row in accounts.values()
    )
    assert {tier for tier, _ in group_counts} == set(TIERS)
    assert list(group_counts.values()) == pytest.approx(
        [len(accounts) / 6] * 6, rel=0.2
    )
    assert {row.date_of_birth.year for row in accounts.values()} == set(
        range(1950, 2006)
    )

    assert len({uuid.UUID(row.transaction_id) for row in payments}) == len(sampled)
    actual = [
        (row.order_id, accounts[row.provider_user_id].email, *row[3:])
        for row in payments
    ]
    assert_rows(
        actual, [[row[name] for name in row if name != "city"] for row in sampled]
    )

    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_same_rows(
        partner_tables.partner_users_derive(spark, awkward_dir), accounts_df
    )


def test_cohort_rehearsal_matches_all_generated_payments_and_accounts(
    spark, sample_dir
):
    training_day_filter = "o.created_at::DATE = '2025-09-23'"
    sampled = query(
        SAMPLED_ORDERS_SQL.format(condition=training_day_filter), sample_dir
    )
    report = cohort_rehearsal(spark, sample_dir).collect()
    members = Counter()
    for row in report:
        members[row.analysis] += row.members
    assert members["verified_orders"] == len(sampled)
    assert members["enriched_accounts"] == len({row["email"] for row in sampled})
    assert (
        members["enriched_accounts"] <= members["by_tier"] <= members["by_verification"]
    )
    assert {row.group_value for row in report} == {None, "true", "false", *TIERS}


def test_cohort_steps_run_separately_and_rerun_after_crash(spark, make_tables, output):
    data_dir = make_tables(
        merchant_orders=[make_order(n, n, day=23) for n in range(5)],
        merchant_order_items=items(0, 1, 2, 3, 4, 4, 99),
        merchant_users=users(0, 1, 2, 3, 4, 4, 99),
    )
    merchant = output / "shop"
    provider = output / "wallet"

    def run_step(step):
        output_dirs = {
            "merchant_dir": merchant.folder.path,
            "provider_dir": provider.folder.path,
        }
        return cohorts.cohort_build(
            spark, data_dir, salt=SALT, step=step, **output_dirs
        )

    with pytest.raises(KeyError):
        run_step("hash")
    with crash_before_commit("transactions"), pytest.raises(SimulatedCrash):
        run_step("all")
    assert run_step("generate").where("hashed_rows IS NOT NULL").count() == 0
    counts = {tuple(row[:2]): row[2:] for row in run_step("hash").collect()}
    assert counts["training", "order_items"] == (6, None, None)
    assert counts["training", "users"] == (5, 5, 5)
    assert counts["training", "provider_users"] == (2, 2, 2)
    assert counts["inference", "provider_users"] == (0, 0, 0)
    assert len(merchant.folder.names()) == 6 and len(provider.folder.names()) == 4
    expected_schema = PROVIDER_SCHEMAS["provider_transactions"].toNullable()
    assert provider["transactions_inference"].schema == expected_schema
    source = SourceTables(spark, data_dir)
    assert merchant["users"].columns == [
        *source["merchant_users"].columns,
        "hashed_email",
    ]
    assert merchant["order_items"].schema == source["merchant_order_items"].schema


@pytest.mark.parametrize("options", [{"salt": ""}, {"salt": None}, {"step": "publish"}])
def test_invalid_cohort_options_fail_before_any_write(
    spark, small_dir, output, options
):
    with pytest.raises(ValueError):
        cohorts.cohort_build(
            spark, small_dir, merchant_dir=output.folder.path, **options
        )
    assert output.folder.names() == []


def test_backfill_resumes_and_rotation_never_mixes_salts(
    spark, make_tables, output, caplog
):
    accounts = [
        {"provider_user_id": 1, "email": "1@example.com", "hashed_email": "stale"}
    ]
    data_dir = make_tables(merchant_users=users(1, 2), provider_users=accounts)
    options = {"output_dir": output.folder.path}
    caplog.set_level(logging.INFO, "jointstats")
    with crash_before_commit("provider_users"), pytest.raises(SimulatedCrash):
        tokenising.email_token_backfill(spark, data_dir, salt=SALT, **options)
    assert "updated 2 rows of merchant_users" in caplog.text
    initial_df = (output / "merchant")["merchant_users"]
    tokenising.email_token_backfill(spark, data_dir, salt="another salt", **options)
    assert "updated 0 rows of merchant_users" in caplog.text and SALT not in caplog.text
    assert_same_rows((output / "merchant")["merchant_users"], initial_df)

    with crash_before_commit("merchant_users"), pytest.raises(SimulatedCrash):
        tokenising.token_rotation(spark, data_dir, **options)
    assert_same_rows((output / "merchant")["merchant_users"], initial_df)
    rotated_df = tokenising.token_rotation(spark, data_dir, **options)
    tokens = {row.hashed_email for row in rotated_df.collect()}
    assert len(tokens) == 2 and not tokens & {
        "stale",
        *(row[-1] for row in initial_df.collect()),
    }


def test_rerun_tokenises_new_and_changed_source_rows(spark, make_tables, output):
    def append_user(user_id, email):
        return make_tables(
            merchant_users=[{"id": user_id, "email": email}],
            provider_users=[{"provider_user_id": ord(email), "email": email}],
        )

    options = {"output_dir": output.folder.path}
    first = tokenising.email_token_backfill(
        spark, append_user(1, "a"), salt=SALT, **options
    ).collect()
    second = tokenising.email_token_backfill(
        spark, append_user(1, "b"), salt="new", **options
    ).collect()
    assert set(first) < set(second) and len(second) == 4
    assert len({row.hashed_email for row in second} - {None}) == 2
    assert (
        tokenising.token_rotation(spark, append_user(2, "c"), **options)
        .dropna()
        .count()
        == 6
    )

    merchant = output / "merchant"
    old_versions = [(folder, False) for folder in merchant.superseded("merchant_users")]
    assert len(old_versions) == 2
    current_version = (merchant.location("merchant_users"), True)
    assert_rows(merchant["merchant_users_versions"], [*old_versions, current_version])


def test_ciphertexts_map_one_to_one_to_emails(spark, awkward_dir):
    rows = tokenising.deterministic_encrypt(spark, awkward_dir).collect()
    expected = query(
        """
        SELECT *, count(*) OVER (PARTITION BY email) = 2 FROM (
            SELECT 'merchant', email FROM merchant_users WHERE email IS NOT NULL
            UNION SELECT 'provider', email FROM provider_users
        )
        """,
        awkward_dir,
    )
    actual = [(row.party, row.decrypted_email, row.in_both) for row in rows]
    assert_rows(actual, [row.values() for row in expected])
    pairs = {(row.decrypted_email, row.encrypted_email) for row in rows}
    assert (
        len(pairs) == len(dict(pairs)) == len({ciphertext for _, ciphertext in pairs})
    )


def test_snapshot_backfill_resumes_after_crash_and_rebuilds_one_partition(
    spark, make_tables, output
):
    def make_history(**table_rows):
        source = ShopTables.from_sources(SourceTables(spark, make_tables(**table_rows)))
        return history.SnapshotHistory(source, output)

    first_day = date(2025, 9, 1)
    second_day = date(2025, 9, 2)
    snapshots = make_history(
        merchant_orders=[make_order(1, 7, day=1), make_order(2, 7, day=2)],
        merchant_order_items=items(1, 2, 3, 4),
        merchant_users=users(7),
    )
    snapshots.rebuild([first_day])
    first_day_files = snapshots.read([first_day]).orders.inputFiles()
    with crash_before_commit("users"), pytest.raises(SimulatedCrash):
        snapshots.backfill()
    assert [table.count() for table in snapshots.read()] == [1, 1, 1]
    snapshots.backfill()
    assert [table.count() for table in snapshots.read()] == [2, 2, 2]

    snapshots = make_history(
        merchant_orders=[make_order(3, 7, day=1), make_order(4, 7, day=2)]
    )
    snapshots.rebuild([second_day])
    items_df = snapshots.read().order_items.select("order_id", "snapshot_day")
    assert_rows(items_df, [(1, first_day), (2, second_day), (4, second_day)])
    assert snapshots.read([first_day]).orders.inputFiles() == first_day_files


def test_refresh_rewrites_only_days_with_late_orders_and_is_idempotent(
    spark, make_tables, output
):
    late_orders = [
        make_order(3, 7, 2, loaded=25),
        make_order(4, 8, 2, loaded=26),
        make_order(5, None, 3, loaded=26),
    ]
    data_dir = make_tables(
        merchant_orders=[
            make_order(1, 7, day=1),
            make_order(2, 7, day=2),
            *late_orders,
        ],
        merchant_order_items=items(1, 3, 3),
        merchant_users=users(7, 8),
    )

    def refresh():
        report = history.snapshot_late_refresh(
            spark, data_dir, output_dir=output.folder.path
        )
        return [(row.snapshot_day.day, *row[1:]) for row in sorted(report.collect())]

    assert refresh() == [
        (1, 1, 1, 1, 0, 0, 0),
        (2, 3, 2, 2, 2, 2, 1),
        (3, 1, 0, 0, 1, 0, 0),
    ]
    assert refresh() == [
        (1, 1, 1, 1, 0, 0, 0),
        (2, 3, 2, 2, 0, 0, 0),
        (3, 1, 0, 0, 0, 0, 0),
    ]
    assert len(list(Path(output.folder.path).rglob("snapshot_day=2025-09-01"))) == 3


def test_account_upsert_keeps_tokens_in_sync_and_is_idempotent(
    spark, make_tables, output
):
    existing = [
        {"provider_user_id": n, "email": "old", "hashed_email": "kept"} for n in (1, 2)
    ]
    changes = [
        json.dumps({"provider_user_id": n, "email": e})
        for n, e in [(1, "old"), (2, "new")]
    ]
    data_dir = make_tables(
        provider_users=existing,
        provider_load_lines=make_landed_lines("provider_users", *changes, " oops", " "),
    )

    def upsert():
        return loading.provider_users_upsert(
            spark, data_dir, output_dir=output.folder.path
        )

    merged_df = upsert()
    assert_rows(
        merged_df.selectExpr("email", "length(hashed_email)"), [("old", 4), ("new", 44)]
    )
    with crash_before_commit("provider_users"), pytest.raises(SimulatedCrash):
        upsert()
    assert_same_rows((output / "provider")["provider_users"], merged_df)
    assert_same_rows(upsert(), merged_df)
    quarantine_df = (output / "provider")["provider_users_quarantine"]
    assert_rows(quarantine_df.select("line_text", "reason"), [(" oops", "malformed")])


def test_transactions_upsert_is_idempotent(spark, small_dir, output):
    first_df, second_df = (
        loading.transactions_upsert(spark, small_dir, output_dir=output.folder.path)
        for _ in range(2)
    )
    assert_same_rows(second_df.drop("change_kind"), first_df.drop("change_kind"))


def test_invalid_lines_are_quarantined_and_counted_per_file(spark, make_tables, output):
    valid_line = '{"provider_user_id": 1, "email": "a"}'
    lines = make_landed_lines("provider_users", valid_line, " {} ", "", None)
    lines.append(lines[0] | {"line_id": 9, "file_name": "g", "target_table": "refunds"})
    data_dir = make_tables(provider_load_lines=lines)
    loading.load_reject_report(spark, data_dir, output_dir=output.folder.path)
    quarantine_df = (output / "provider")["quarantine"].select("line_text", "reason")
    assert_rows(
        quarantine_df, [(" {} ", "missing_required"), (valid_line, "unknown_target")]
    )
    assert_rows((output / "provider")["load_report"], [("f", 1, 1), ("g", 0, 1)])


def test_export_supersedes_previous_version_and_round_trips_through_strict_load(
    spark, small_dir, output
):
    for _ in range(2):
        loading.transactions_jsonl_export(
            spark, small_dir, output_dir=output.folder.path
        )
    versions = dict((output / "provider")["transactions_export_versions"].collect())
    assert sorted(versions.values()) == [False, True]
    export_path = max(versions, key=versions.get)
    loaded_df = loading.provider_transactions_load(spark, small_dir, files=export_path)
    assert_same_rows(loaded_df, SourceTables(spark, small_dir)["provider_transactions"])
