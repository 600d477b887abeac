"""Test predicate pushdown, skew handling, shuffle volume and fault tolerance."""

import re
import uuid
from datetime import date, datetime

import pytest

from jointstats.plans.agreement import TRAINING
from jointstats.plans.collaboration.end_to_end import cohort_rehearsal
from jointstats.plans.collaboration.fraud import payment_rings
from jointstats.plans.collaboration.listings import listing_governed_exports
from jointstats.plans.governance import disclosure
from jointstats.plans.governance.usage import budget_alerts, privacy_budget_ledger
from jointstats.plans.parties import Parties
from jointstats.plans.preparation.cohorts import cohort_build
from jointstats.plans.preparation.history import SnapshotHistory
from jointstats.plans.preparation.snapshots import (
    ShopTables,
    filter_cohort_orders,
    valid_order_totals,
)
from jointstats.sources.dataset import Dataset
from tests.comparison import assert_rows, get_query_plan, written_plans

NUM_ROWS = 9000


def get_physical_plan(df):
    return get_query_plan(df).partition("== Physical Plan ==")[2]


def test_cohort_date_filter_is_pushed_down(spark, small_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "500"})
    plan = get_physical_plan(
        filter_cohort_orders(Parties(spark, small_dir)["merchant_orders"], TRAINING)
    )
    assert "GreaterThanOrEqual(created_at,2025-09-23" in plan
    assert "LessThan(created_at,2025-09-24" in plan


def test_cohort_build_deduplicates_only_buyers_and_writes_users_once(
    spark, small_dir, tmp_path
):
    with written_plans(spark) as plans:
        cohort_build(spark, small_dir, merchant_dir=tmp_path, provider_dir=tmp_path)
    (plan,) = [plan for plan in plans if "max(struct(created_at" in plan]
    physical_plan = plan.partition("== Physical Plan ==")[2]
    assert physical_plan.index("partial_max(struct(created_at") < physical_plan.index(
        "LeftSemi"
    )
    dataset = Dataset(spark, tmp_path)
    assert not any(dataset.superseded(table) for table in dataset.folder.names())


def test_multi_day_rebuild_pushes_down_date_range(
    spark, small_dir, configure, tmp_path
):
    configure({"spark.sql.maxMetadataStringLength": "500"})
    source = ShopTables.from_sources(Parties(spark, small_dir))
    history = SnapshotHistory(source, Dataset(spark, tmp_path))
    with written_plans(spark) as plans:
        history.rebuild([date(2025, 9, 17), date(2025, 9, 20)])
    assert "GreaterThanOrEqual(created_at,2025-09-17" in plans[0]
    assert "LessThan(created_at,2025-09-21" in plans[0]


def collect_stage_ids(spark, action):
    """Run the action and return its stage IDs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = []
    for job_id in tracker.getJobIdsForGroup(job_group):
        # In long sessions the status store evicts skipped stages first; those ran no tasks.
        retained = [
            stage
            for stage in tracker.getJobInfo(job_id).stageIds
            if tracker.getStageInfo(stage)
        ]
        assert len(retained) >= store.job(job_id).numCompletedStages()
        stages += retained
    return stages


def measure_max_task_share(spark, action):
    """Run the action and return the largest fraction of any large shuffle read by a single task."""
    store, shares = spark._jsc.sc().statusStore(), []
    for stage in collect_stage_ids(spark, action):
        if (
            total := store.lastStageAttempt(stage).shuffleReadRecords()
        ) >= NUM_ROWS / 6:
            tasks = store.taskList(stage, 0, 1000)
            task_metrics = [
                tasks.apply(n).taskMetrics().get() for n in range(tasks.size())
            ]
            shares += [
                metrics.shuffleReadMetrics().recordsRead() / total
                for metrics in task_metrics
            ]
    return max(shares)


def count_shuffled_rows(spark, action):
    """Run the action and return the total number of shuffle records written."""
    store = spark._jsc.sc().statusStore()
    stages = set(collect_stage_ids(spark, action))
    return sum(store.lastStageAttempt(stage).shuffleWriteRecords() for stage in stages)


@pytest.mark.parametrize(
    "job", [cohort_rehearsal, payment_rings, privacy_budget_ledger]
)
def test_hot_key_is_distributed_across_tasks(spark, make_tables, configure, job):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    day = datetime(2025, 9, 23)
    keys = {n: n if n % 3 else 0 for n in range(NUM_ROWS)}
    order_fields = {"status": "Complete", "created_at": day}
    log_fields = {
        "listing_id": "one",
        "query_kind": "noisy_aggregate",
        "queried_at": day,
    }
    data_dir = make_tables(
        merchant_users=[{"id": n, "email": str(key)} for n, key in keys.items()],
        merchant_orders=[{"order_id": n, "user_id": n, **order_fields} for n in keys],
        merchant_order_items=[{"id": n, "order_id": n} for n in keys],
        provider_transactions=[
            {"order_id": n, "provider_user_id": key}
            for n, key in [*keys.items(), (0, 1)]
        ],
        share_query_log=[
            {
                "log_id": n,
                "subscriber_email": str(key),
                "epsilon": 0.01 + n / 1e7,
                **log_fields,
            }
            for n, key in keys.items()
        ],
    )
    # Eight balanced tasks read 0.125 each. Without skew handling, the hot key (a third of the rows)
    # and the other keys in its partition would total 0.42.
    assert measure_max_task_share(spark, lambda: job(spark, data_dir).collect()) < 0.25


@pytest.mark.parametrize("job", [valid_order_totals, budget_alerts, payment_rings])
def test_results_are_unchanged_after_losing_all_shuffle_output(
    spark, small_dir, configure, job
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    spark_env = spark._jsc.sc().env()
    result_df = job(spark, small_dir)
    expected = result_df.collect()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert expected
    assert_rows(result_df, expected)


@pytest.fixture
def two_large_countries(make_tables):
    return make_tables(
        merchant_users=[
            {"id": n, "email": str(n), "country": "AB"[n % 2]} for n in range(NUM_ROWS)
        ],
        provider_users=[
            {"provider_user_id": n, "email": str(n)} for n in range(NUM_ROWS)
        ],
    )


def test_released_subtotals_do_not_replicate_customer_rows(spark, two_large_countries):
    def run_suppression():
        df = disclosure.complementary_suppression(spark, two_large_countries)
        assert_rows(
            df.select("number_of_customers"), [(NUM_ROWS,)] * 4 + [(NUM_ROWS // 2,)] * 8
        )

    # Matching customers takes at most three shuffles. Replicating rows per subtotal would add eight.
    assert count_shuffled_rows(spark, run_suppression) < 4 * NUM_ROWS


def test_suppression_audit_counts_only_customers_in_small_cells(
    spark, two_large_countries, make_tables
):
    make_tables(merchant_users=[{"id": -1, "email": "0", "country": "C"}])

    def run_audit():
        cells = disclosure.suppression_audit(spark, two_large_countries).collect()
        primary_cells = [cell for cell in cells if cell.status == "primary"]
        assert [(cell.country, cell.number_of_customers) for cell in primary_cells] == [
            ("C", 1)
        ] * 4

    assert count_shuffled_rows(spark, run_audit) < 4 * NUM_ROWS


def test_additional_listings_of_same_table_do_not_recompute_analysis(
    spark, make_tables, tmp_path
):
    share = {
        "share_kind": "protected",
        "owner_org": "merchant",
        "table_name": "merchant_users",
    }
    make_tables(
        merchant_users=[{"id": n, "email": str(n)} for n in range(NUM_ROWS)],
        provider_users=[
            {"provider_user_id": n, "email": str(n)} for n in range(NUM_ROWS)
        ],
    )
    expected = []

    def add_listings_and_export(**egress_by_listing):
        for name, allowed in egress_by_listing.items():
            listing = {
                **share,
                "listing_id": name,
                "allow_egress": allowed,
                "subscribers": [name],
            }
            data_dir = make_tables(share_listings=[listing])
            outcome = (
                ("saved", NUM_ROWS, NUM_ROWS)
                if allowed
                else ("view_only", NUM_ROWS, None)
            )
            expected.append((name, *outcome))
        result_df = listing_governed_exports(
            spark, data_dir, output_dir=tmp_path / "output"
        )
        assert_rows(result_df, expected)

    shuffled_for_one = count_shuffled_rows(
        spark, lambda: add_listings_and_export(a=False)
    )
    shuffled_for_five = count_shuffled_rows(
        spark, lambda: add_listings_and_export(b=True, c=False, d=True, e=None)
    )
    assert shuffled_for_five < 1.1 * shuffled_for_one
    exports = tmp_path.glob("output/provider/exports/*")
    assert sorted(folder.name for folder in exports) == ["listing_b", "listing_d"]
