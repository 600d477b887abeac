"""Test the filter, deduplication, upsert, join, sampling and row numbering operators."""

import hashlib
from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, desc, least, lit, spark_partition_id, when

from jointstats.operators import joins, rows, versions
from jointstats.operators.ordering import assign_dense_ids, with_global_row_number
from jointstats.operators.sampling import exact_sample
from jointstats.operators.tokens import backfill_tokens
from tests.comparison import assert_rows, assert_same_rows, get_query_plan

FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize("time_type", ["timestamp_ntz", "timestamp"])
def test_filter_date_range_uses_half_open_interval(frame, time_type):
    df = frame(
        f"id int, at {time_type}",
        (1, datetime(2025, 9, 22, 23, 59, 59, 999999)),
        (2, datetime(2025, 9, 23)),
        (3, datetime(2025, 9, 23, 23, 59, 59, 999999)),
        (4, datetime(2025, 9, 24)),
        (5, None),
    )
    day = date(2025, 9, 23)
    assert_rows(rows.filter_date_range(df, "at", day).select("id"), [(2,), (3,)])
    assert rows.filter_date_range(df, "at", day, date(2025, 9, 25)).count() == 3


def test_exclude_statuses_matches_exactly_and_drops_nulls(frame):
    df = frame(
        "status string", ("Returned",), ("Returned ",), ("returned",), ("",), (None,)
    )
    filtered_df = rows.exclude_statuses(df, "status", ["Returned"])
    assert_rows(filtered_df, [("Returned ",), ("returned",), ("",)])


def test_excluded_column_cannot_be_selected_filtered_or_sorted_on(frame):
    df = frame("a int, b int, c int", (1, 2, 3))
    projected_df = rows.project_except(df, ["b"], {"c": "d"})
    assert projected_df.columns == ["a", "d"]
    for operation in (projected_df.select, projected_df.where, projected_df.orderBy):
        for column in (col("b"), df.b):
            with pytest.raises(AnalysisException):
                operation(column > 0)


@pytest.mark.parametrize("partitions", [1, 5])
def test_latest_per_key_returns_one_whole_row_regardless_of_partitioning(
    frame, partitions
):
    df = frame(
        "name string, id int, city string, at int",
        ("old", 1, "z", 1),
        ("new", 1, None, 2),
        ("timeless", 1, "z", None),
        ("～", 2, "a", 5),
        ("\U0001f4e6", 2, "b", 5),
        (None, 2, "z", 5),
        ("only", 3, "c", None),
    )
    latest_df = versions.latest_per_key(
        df.repartition(partitions), ["id"], ["at"], "versions"
    )
    expected = [
        ("new", 1, None, 2, 3),
        ("\U0001f4e6", 2, "b", 5, 3),
        ("only", 3, "c", None, 1),
    ]
    assert_rows(latest_df, expected)


def test_get_latest_records_preserves_null_values(frame):
    df = frame(
        "email string, city string, n int", ("a", "x", 1), ("a", None, 2), ("b", "y", 3)
    )
    latest_df = versions.get_latest_records(df, "email", ["city"], "n")
    assert_rows(latest_df, [("a", None), ("b", "y")])


def test_upsert_overwrites_all_fields_with_latest_change(frame):
    target_df = frame("id int, value string", (1, "kept"), (1, "kept"), (2, "old"))
    changes_df = frame(
        "id int, value string, at int", (2, "newer", 1), (2, None, 2), (3, "new", 1)
    )
    merged_df = versions.upsert_changes(
        target_df, changes_df, "id", ["value"], ["at"]
    ).drop("stored")
    assert_rows(
        merged_df, [(1, "kept", "kept"), (2, None, "updated"), (3, "new", "inserted")]
    )


def test_backfill_fills_only_nulls_and_is_idempotent(frame):
    df = frame(
        "email string, hashed_email string", ("a", "stale"), ("b", ""), ("c", None)
    )
    backfilled_df = backfill_tokens(df, "first salt")
    assert sorted(len(row.hashed_email) for row in backfilled_df.collect()) == [
        0,
        5,
        44,
    ]
    assert_same_rows(backfill_tokens(backfilled_df, "second salt"), backfilled_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_distributes_hot_and_null_keys(
    spark, configure, how
):
    configure(FORCE_SHUFFLE_CONF)
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id"))
    fact_df = spark.range(6000).select(key.alias("key"), "id")
    dimension_df = spark.range(5000).groupBy(col("id").alias("key")).count()
    joined_df = joins.salted_lookup_join(fact_df, dimension_df, "key", how)
    assert_same_rows(joined_df, fact_df.join(dimension_df, "key", how))
    partition_sizes = [
        row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


def test_hot_keys_do_not_leak_into_query_plan(frame):
    df = frame("email string", *[("ann@example.com",)] * 3)
    assert "ann@" not in get_query_plan(
        joins.salted_lookup_join(df, df.distinct(), "email")
    )


def test_joins_handle_duplicate_null_and_unmatched_keys(frame):
    parent_df = frame("key int, tag string", (1, "a"), (1, "a"), (2, "b"), (None, "n"))
    child_df = frame("id int, key int", (10, 1), (11, 1), (12, 3), (13, None))
    assert_rows(joins.child_rows(parent_df, child_df, "key"), [(10, 1), (11, 1)] * 2)
    assert_rows(
        joins.filter_referenced_rows(parent_df, child_df, "key", "key"), [(1, "a")] * 2
    )
    assert_rows(joins.intersect_keys(parent_df, child_df, "key"), [(1,)])
    assert_rows(
        joins.join_with_duplicates(child_df, parent_df, "key"),
        [(1, 10, "a"), (1, 11, "a")] * 2,
    )
    remapped_df = joins.remap_foreign_key(child_df, parent_df.distinct(), "key", "tag")
    assert_rows(remapped_df, [(10, "a"), (11, "a")])


@pytest.mark.parametrize(
    ("population", "fraction", "size"),
    [
        (0, 0.5, 0),
        (1, 0.5, 0),
        (7, 0.5, 3),
        (8, 1, 8),
        (100, 0.29, 29),
        (60_001, 0.5, 30_000),
    ],
)
def test_exact_sample_selects_rows_with_lowest_hashes(
    spark, population, fraction, size
):
    sample = exact_sample(spark.range(population), fraction, "id", 42)
    ranked = sorted(
        range(population), key=lambda n: hashlib.sha256(b"42|sample|%d" % n).digest()
    )
    assert (sample.size, sample.population) == (size, population)
    assert sorted(sample.rows.toArrow()["id"].to_pylist()) == sorted(ranked[:size])


@pytest.mark.parametrize("keys", [[1, 1], [1, None]])
def test_exact_sample_rejects_duplicate_or_null_keys(frame, keys):
    with pytest.raises(ValueError, match="sampling key"):
        exact_sample(frame("id int", *[(key,) for key in keys]), 0.5, "id", 42)


def test_global_row_numbers_are_consecutive_across_partitions_with_many_ties(
    spark, configure
):
    configure(FORCE_SHUFFLE_CONF)
    scores_df = spark.range(1000).withColumn("score", least(col("id") % 10, lit(3)))
    expected_order = sorted(range(1000), key=lambda n: (-min(n % 10, 3), n))
    numbered_df = with_global_row_number(scores_df, [desc("score"), "id"], "position")
    assert_rows(numbered_df.select("position", "id"), enumerate(expected_order, 1))


def test_dense_ids_are_contiguous_and_independent_of_partitioning(spark, configure):
    baseline_df = assign_dense_ids(spark.range(300), "id", "number", 1)
    configure(FORCE_SHUFFLE_CONF)
    repartitioned_df = assign_dense_ids(
        spark.range(300).repartition(7), "id", "number", 1
    )
    assert sorted(row.number for row in baseline_df.collect()) == list(range(1, 301))
    assert_same_rows(repartitioned_df, baseline_df)
