"""End-to-end collaboration pipelines, from raw tables to released reports."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from jointstats.operators.joins import filter_referenced_rows
from jointstats.operators.rows import union_with_label
from jointstats.operators.tokens import with_token
from jointstats.plans.agreement import (
    COHORTS,
    EXCHANGE,
    HISTORY,
    MERCHANT,
    PROVIDER,
    TRAINING,
    Cohort,
)
from jointstats.plans.collaboration.listings import provider_exchange
from jointstats.plans.collaboration.segments import spend_by_tier
from jointstats.plans.collaboration.stored_tokens import joint_analyses, publish_tables
from jointstats.plans.parties import DataDir, Locations, Parties, get_output_dataset
from jointstats.plans.preparation.cohorts import build_cohorts
from jointstats.plans.preparation.snapshots import ShopTables, filter_cohort_orders
from jointstats.plans.registry import job
from jointstats.runtime import run_concurrently, materialize
from jointstats.sharing.exchange import Exchange
from jointstats.sharing.restricted import RestrictedFrame
from jointstats.sources.dataset import Dataset

# Labels for the `cohort_rehearsal` output, which names each analysis after what it counts.
_END_TO_END_TABLES = {
    "verification": "verified_orders",
    "enrichment": "enriched_accounts",
    "segmentation": "by_tier",
    "verified_users": "by_verification",
}


def build_cohort_reports(
    parties: Parties, salt: str, cohorts: Sequence[Cohort], output: Dataset
) -> dict[str, RestrictedFrame]:
    """Build each cohort's `spend_by_tier` report from tables that each party writes to its dataset.

    The provider's views do not allow egress, so the reports can be read but not exported.
    """
    exchange, snapshots = run_concurrently(
        parties.spark,
        [
            partial(provider_exchange, parties, salt, output),
            partial(_write_merchant_cohorts, parties, salt, cohorts, output / MERCHANT),
        ],
    )
    accounts_view = exchange.subscribe("provider_users", MERCHANT)
    payments_view = exchange.subscribe("provider_transactions", MERCHANT)
    return {
        cohort.name: spend_by_tier(users_df, orders_df, accounts_view, payments_view)
        for cohort, (users_df, orders_df) in zip(cohorts, snapshots)
    }


@job
def raw_to_cohort_segmentation(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    salt: str,
    cohorts: Sequence[Cohort] = (*COHORTS, HISTORY),
    output_dir: str | None = None,
) -> DataFrame:
    """Run the full pipeline from the source tables to each cohort's thresholded tier report."""
    output = get_output_dataset(spark, output_dir)
    reports = build_cohort_reports(Parties(spark, data_dir), salt, cohorts, output)
    return union_with_label(
        {name: report.rows() for name, report in reports.items()}, "cohort"
    )


@job
def cohort_rehearsal(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    salt: str,
    cohort: Cohort = TRAINING,
    output_dir: str | None = None,
) -> DataFrame:
    """Dry-run the four joint analyses on one generated cohort, joining on its stored tokens.

    Requires no provider data and previews what would be released from the merchant's data: one
    row per analysis and released group, with its count of orders, accounts or customers.
    """
    output = get_output_dataset(spark, output_dir)
    source_tables = ShopTables.from_sources(Parties(spark, data_dir))
    build_cohorts(
        source_tables, output / MERCHANT, output / PROVIDER, salt, cohorts=[cohort]
    )
    party_paths = ((output / party).folder.path for party in (MERCHANT, PROVIDER))
    cohort_parties = Parties(spark, Locations(*party_paths, cohort=cohort))
    exchange = Exchange(output / EXCHANGE)
    publish_tables(cohort_parties, exchange, output / MERCHANT)
    report_df = joint_analyses(cohort_parties, exchange, enrichment_columns=())
    relabelled_df = report_df.replace(_END_TO_END_TABLES, subset="analysis")
    return relabelled_df.withColumnRenamed("result_count", "members")


def _write_merchant_cohorts(
    parties: Parties, salt: str, cohorts: Sequence[Cohort], dataset: Dataset
) -> list[tuple[DataFrame, DataFrame]]:
    """Write and return each cohort's users and orders. Users are deduplicated and hashed only once."""
    all_users_df = materialize(with_token(parties.users(), salt))
    all_orders_df = parties["merchant_orders"]

    def write_cohort(cohort: Cohort) -> tuple[DataFrame, DataFrame]:
        orders_df = dataset.write(
            f"orders{cohort.suffix}", filter_cohort_orders(all_orders_df, cohort)
        )
        buyers_df = filter_referenced_rows(all_users_df, orders_df, "id", "user_id")
        users_df = dataset.write(f"users{cohort.suffix}", buyers_df)
        return users_df.withColumnRenamed("id", "user_id"), orders_df

    return run_concurrently(
        parties.spark, [partial(write_cohort, cohort) for cohort in cohorts]
    )
