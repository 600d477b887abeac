"""Build the training and inference cohorts: snapshots, partner tables and tokens."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from jointstats.functions.hidden import require_secret
from jointstats.operators.rows import union_with_label
from jointstats.operators.tokens import TOKEN, token_count_aggregates
from jointstats.plans.agreement import (
    COHORT_TABLES,
    COHORTS,
    MERCHANT,
    TABLE_OWNERS,
    PROVIDER,
    SEED,
    Cohort,
)
from jointstats.plans.parties import DataDir, Parties, get_output_dataset
from jointstats.plans.preparation.partner_tables import write_partner_tables
from jointstats.plans.preparation.snapshots import (
    ShopTables,
    compute_order_totals,
    write_snapshots,
)
from jointstats.plans.preparation.tokenising import write_backfilled
from jointstats.plans.registry import job
from jointstats.runtime import run_concurrently
from jointstats.sources.dataset import Dataset

STEPS = ("all", "generate", "hash")


class CohortTables:
    """The five tables of each cohort: three owned by the merchant and two by the provider."""

    def __init__(
        self, merchant: Dataset, provider: Dataset, cohorts: Sequence[Cohort]
    ) -> None:
        self._merchant = merchant
        self._provider = provider
        self._cohorts = cohorts
        datasets = {MERCHANT: merchant, PROVIDER: provider}
        self._owners = {
            table: datasets[TABLE_OWNERS[name]] for name, table in COHORT_TABLES.items()
        }

    def read(self, table: str, cohort: Cohort) -> DataFrame:
        """Read one of a cohort's stored tables."""
        return self._owners[table][table + cohort.suffix]

    def generate(self, source: ShopTables, seed: int, salt: str | None = None) -> None:
        """Overwrite all tables: snapshot the merchant's, then derive the provider's from them.

        If `salt` is given, the user tables are written with tokens and `tokenise` is not needed.
        """

        def write_provider_tables(cohort: Cohort, snapshot: ShopTables) -> None:
            write_partner_tables(
                compute_order_totals(snapshot),
                seed,
                self._provider,
                cohort.suffix,
                salt,
            )

        snapshots = write_snapshots(source, self._cohorts, self._merchant, salt)
        tasks = [
            partial(write_provider_tables, *args)
            for args in zip(self._cohorts, snapshots)
        ]
        run_concurrently(self._merchant.spark, tasks)

    def tokenise(self, salt: str) -> None:
        """Backfill missing tokens in both parties' stored user tables."""
        tasks = []
        for cohort in self._cohorts:
            for table in ("users", "provider_users"):
                dataset = self._owners[table]
                name = table + cohort.suffix
                tasks.append(
                    partial(write_backfilled, dataset[name], salt, dataset, name)
                )
        run_concurrently(self._merchant.spark, tasks)

    def summary(self) -> DataFrame:
        """Return row and token counts per table; token counts are null without a token column."""

        def count_rows_and_tokens(df: DataFrame) -> DataFrame:
            if TOKEN in df.columns:
                return df.agg(*token_count_aggregates())
            null_counts = dict.fromkeys(
                ("hashed_rows", "unique_hashes"), lit(None).cast("long")
            )
            return df.agg(count("*").alias("total_rows")).withColumns(null_counts)

        def summarise_cohort(cohort: Cohort) -> DataFrame:
            table_counts = {
                name: count_rows_and_tokens(self.read(name, cohort))
                for name in self._owners
            }
            return union_with_label(table_counts, "table_name")

        return union_with_label(
            {cohort.name: summarise_cohort(cohort) for cohort in self._cohorts},
            "cohort",
        )


def build_cohorts(
    source: ShopTables,
    merchant: Dataset,
    provider: Dataset,
    salt: str,
    step: str = "all",
    cohorts: Sequence[Cohort] = COHORTS,
    seed: int = SEED,
) -> CohortTables:
    """Run one of the `STEPS`, writing each party's tables to its own dataset.

    Every table is fully overwritten, so an interrupted run can be completed by rerunning it.
    """
    if step not in STEPS:
        raise ValueError(f"step must be one of {', '.join(STEPS)}")
    require_secret(salt, "salt")
    tables = CohortTables(merchant, provider, cohorts)
    if step == "hash":
        tables.tokenise(salt)
    else:
        tables.generate(source, seed, salt if step == "all" else None)
    return tables


@job
def cohort_build(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    salt: str,
    step: str = "all",
    merchant_dir: str | None = None,
    provider_dir: str | None = None,
    cohorts: Sequence[Cohort] = COHORTS,
    seed: int = SEED,
) -> DataFrame:
    """Build each cohort's tables: the merchant's snapshot, synthetic provider data, and tokens.

    `step` is 'generate', 'hash' (tokenise previously generated tables), or 'all'. Returns the row
    and token counts of the stored tables.
    """
    source = ShopTables.from_sources(Parties(spark, data_dir))
    merchant = get_output_dataset(spark, merchant_dir)
    provider = get_output_dataset(spark, provider_dir)
    return build_cohorts(
        source, merchant, provider, salt, step, cohorts, seed
    ).summary()
