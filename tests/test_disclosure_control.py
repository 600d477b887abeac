"""Test generalisation, complementary suppression and differentially private releases."""

import logging
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import concat

from jointstats.operators.noise import (
    BoundedValue,
    PrivacyParams,
    dp_aggregate,
    noisy_large_groups,
)
from jointstats.operators.suppression import compute_suppression_pattern
from jointstats.operators.thresholds import generalise
from jointstats.plans.governance import disclosure, noisy_releases
from tests.comparison import assert_rows, assert_same_rows, get_query_plan, query


def find_recoverable_cells(pattern, dimensions):
    """Return the suppressed cells that equal a linear combination of released cells."""
    leaf_cells = [cell for cell in pattern if cell.grouped_by == ",".join(dimensions)]

    def get_leaf_mask(cell):
        group_cols = [name for name in dimensions if name in cell.grouped_by.split(",")]
        return [
            all(cell[name] == leaf[name] for name in group_cols) for leaf in leaf_cells
        ]

    released_matrix = np.array(
        [get_leaf_mask(cell) for cell in pattern if cell.status == "released"], float
    )
    projection = np.linalg.pinv(released_matrix, rtol=1e-9) @ released_matrix
    suppressed = [cell for cell in pattern if cell.status != "released"]
    return [
        cell
        for cell in suppressed
        if np.allclose(projection @ get_leaf_mask(cell), get_leaf_mask(cell))
    ]


def test_generalises_locations_only_as_far_as_needed(frame):
    users_df = frame(
        "country string, city string, email string",
        *[("A", "big", email) for email in "abc"],
        *[("A", "one person", "d")] * 3,
        ("A", None, "e"),
        ("A", "small", "f"),
        *[("B", None, email) for email in "ghi"],
        ("B", "left over", "j"),
        ("B", "left over", None),
    )
    assert_rows(
        generalise(users_df, ["country", "city"], "email", 3).drop("email"),
        [("A", "big", "city")] * 3
        + [("A", None, "country")] * 5
        + [("B", None, "city")] * 3
        + [(None, None, None)] * 2,
    )


@pytest.mark.parametrize("dimensions", ["ab", "abc"])
def test_suppressed_cells_are_unrecoverable_in_sparse_table(frame, dimensions):
    rng = random.Random(5)
    values = ["total", "x", "", None, "rare"]
    weights = [30, 20, 10, 3, 0.2]
    rows = [(*rng.choices(values, weights, k=3), unit // 2) for unit in range(3000)]
    df = frame("a string, b string, c string, unit int", *rows)
    pattern = compute_suppression_pattern(df, dimensions, "unit", 20).collect()
    assert {"primary", "released"} <= {cell.status for cell in pattern}
    assert find_recoverable_cells(pattern, dimensions) == []


@pytest.mark.parametrize("min_units", [0, 1, 20])
def test_distinct_unit_counts_are_exact_near_threshold(frame, min_units):
    rows = [
        (f"has {size}", "x", unit) for size in (19, 20, 21, 500) for unit in range(size)
    ]
    rows += [
        ("same people", b, unit)
        for b in ("x", "y", None)
        for unit in (*range(19), None)
    ]
    rows += [(None, "y" if unit % 2 else None, unit) for unit in range(20)] * 3
    rows += [("nobody", "z", None)] * 30
    df = frame("a string, b string, unit int", *rows)

    expected = []
    for grouping_set in ("a,b", "a", "b", "total"):
        units_by_cell, group_cols = {}, grouping_set.split(",")
        for *values, unit in rows:
            cell = tuple(
                value if name in group_cols else None
                for name, value in zip("ab", values)
            )
            units_by_cell.setdefault(cell, []).append(unit)
        for cell, units in units_by_cell.items():
            expected.append(
                (grouping_set, *cell, len(units), len(set(units) - {None}) < min_units)
            )
    pattern = compute_suppression_pattern(df, "ab", "unit", min_units).collect()
    assert_rows([(*cell[:4], cell.status == "primary") for cell in pattern], expected)


def test_single_primary_cell_suppresses_minimum_cost_hypercube(frame):
    sizes = {
        "ax": 1,
        "ay": 10,
        "az": 50,
        "bx": 10,
        "by": 10,
        "bz": 50,
        "cx": 50,
        "cy": 50,
        "cz": 9,
    }
    rows = [(*cell, f"{cell}{n}") for cell, size in sizes.items() for n in range(size)]
    pattern_df = compute_suppression_pattern(
        frame("a string, b string, u string", *rows), "ab", "u", 5
    )
    suppressed_df = pattern_df.where("status != 'released'").select(
        concat("a", "b"), "status"
    )
    assert_rows(
        suppressed_df,
        [("ax", "primary")] + [(c, "complementary") for c in ("ay", "bx", "by")],
    )


@pytest.mark.parametrize("seed", range(3))
def test_selects_minimum_cost_hypercube_with_high_cardinality_dimensions(frame, seed):
    rng = random.Random(seed)
    sizes = {
        cell: rng.randint(20, 30) for cell in product(range(12), range(12), range(2))
    }
    # The minimum-cost hypercube includes the costliest cell along both of the primary cell's long axes.
    sizes |= dict.fromkeys(product((0, 11), (0, 11), (0, 1)), 3)
    sizes |= {(0, 0, 0): 1, (11, 0, 0): 31, (0, 11, 0): 31}
    rows = [(*cell, f"{cell}{n}") for cell, size in sizes.items() for n in range(size)]
    pattern_df = compute_suppression_pattern(
        frame("a int, b int, c int, u string", *rows), "abc", "u", 3
    )

    cube = Counter()
    for cell, size in sizes.items():
        cube.update(dict.fromkeys(product(*((coord, None) for coord in cell)), size))
    costs = [
        sum(
            cube[corner]
            for corner in product(*((0, coord) for coord in opposite_corner))
        )
        - 1
        for opposite_corner in cube
        if 0 not in opposite_corner
    ]
    assert sum(
        row.rows for row in pattern_df.collect() if row.status == "complementary"
    ) == min(costs)


def test_customer_release_is_accurate_and_protected_without_over_suppression(
    spark, awkward_dir
):
    dimensions = ("country", "account_tier", "traffic_source")
    pattern = disclosure.suppression_audit(spark, awkward_dir).collect()
    cube = query(
        """
        SELECT country, account_tier, traffic_source, count(*) AS n, count(DISTINCT email) < 110
        FROM matched GROUP BY CUBE (country, account_tier, traffic_source)
        """,
        awkward_dir,
    )
    counts = [(*cell[1:5], cell.status == "primary") for cell in pattern]
    assert_rows(counts, [tuple(cell.values()) for cell in cube])
    assert find_recoverable_cells(pattern, dimensions) == []
    released = [cell[:5] for cell in pattern if cell.status == "released"]
    assert len(released) > 3 * sum(cell.status == "complementary" for cell in pattern)
    assert_rows(disclosure.complementary_suppression(spark, awkward_dir), released)


def test_dp_aggregate_bounds_contributions_and_returns_only_public_groups(frame):
    payments_df = frame(
        "unit int, day string, amount double",
        *[(1, "secret", 1.0)] * 9,
        *[(1, "c", 40.0)] * 3,
        (1, "a", -7.0),
        (1, "b", 1.0),
        (2, "a", None),
        (3, "a", 2.5),
    )
    public_groups_df = frame("day string", ("a",), ("b",), ("c",), ("c",))
    low_noise_params = PrivacyParams(epsilon=1e15, max_groups=2)
    release = dp_aggregate(
        payments_df,
        "unit",
        public_groups_df,
        low_noise_params,
        BoundedValue("amount", -1, 50),
    )
    totals_df = release.rows.drop("noisy_mean")
    assert_rows(totals_df, [("a", 3.0, 1.5), ("b", 0.0, 0.0), ("c", 1.0, 50.0)])
    assert release.rows.where("day = 'b'").first().noisy_mean is None
    assert "amount" not in get_query_plan(release.rows)


def test_noise_is_scaled_to_sensitivity_and_independent(spark, frame):
    empty_df = frame("unit int, id bigint, amount double")
    groups_df = spark.range(4000)
    bounded_value = BoundedValue("amount", -10, 4)
    release = dp_aggregate(
        empty_df,
        "unit",
        groups_df,
        PrivacyParams(0.5, max_groups=3, seed=1),
        bounded_value,
    )
    noise = release.rows.toPandas()
    assert (release.epsilon, release.delta) == (0.5, 0)
    assert noise.noisy_count.abs().mean() == pytest.approx(12, rel=0.06)
    assert noise.noisy_sum.abs().mean() == pytest.approx(120, rel=0.06)
    assert abs(noise.noisy_count.corr(noise.noisy_sum)) < 0.06


def test_noise_is_deterministic_only_when_seeded(frame):
    accounts_df = frame("city string", *[("x",)] * 100)

    def make_release(seed):
        return noisy_large_groups(
            accounts_df, ["city"], PrivacyParams(1.0, seed=seed), 22
        )

    assert_same_rows(make_release(7).rows, make_release(7).rows)
    assert make_release(None).rows.collect() != make_release(None).rows.collect()
    assert 0 < make_release(7).delta < 1e-9


@pytest.mark.parametrize("epsilon", [0, -1, float("inf"), float("nan")])
def test_epsilon_must_be_positive_and_finite(epsilon):
    with pytest.raises(ValueError, match="epsilon"):
        PrivacyParams(epsilon)


def test_dp_tier_spend_approximates_exact_totals(spark, awkward_dir, caplog):
    exact_rows = query(
        """
        SELECT account_tier, count(*) AS accounts, sum(least(greatest(spend, 0), 500)) AS spend
        FROM provider_users JOIN (
            SELECT provider_user_id, sum(transaction_amount) AS spend
            FROM payments WHERE isfinite(transaction_amount) GROUP BY ALL
        ) USING (provider_user_id)
        WHERE account_tier IN ('Free', 'Premium', 'Business') GROUP BY ALL ORDER BY ALL
        """,
        awkward_dir,
    )
    with caplog.at_level(logging.INFO, "jointstats"):
        noisy_rows = sorted(noisy_releases.dp_tier_spend(spark, awkward_dir).collect())
    assert "epsilon 1 " in caplog.text
    for row, exact_row in zip(noisy_rows, exact_rows, strict=True):
        assert row.account_tier == exact_row["account_tier"]
        assert 0 < abs(row.noisy_accounts - exact_row["accounts"]) < 40
        assert 0 < abs(row.noisy_spend - exact_row["spend"]) < 20_000
        assert row.noisy_mean == row.noisy_spend / row.noisy_accounts


def test_dp_daily_payers_approximates_exact_counts(spark, awkward_dir):
    exact_rows = query(
        """
        SELECT paid_on, count(*) AS accounts FROM (
            SELECT transaction_timestamp::DATE AS paid_on FROM payments
            WHERE strftime(transaction_timestamp, '%Y-%m') = '2025-09'
            GROUP BY provider_user_id, paid_on
            QUALIFY row_number() OVER (
                PARTITION BY provider_user_id ORDER BY count(*) DESC, paid_on) <= 3
        ) GROUP BY paid_on
        """,
        awkward_dir,
    )
    exact_counts = {row["paid_on"]: row["accounts"] for row in exact_rows}

    def compute_abs_errors(**options):
        noisy_rows = noisy_releases.dp_daily_payers(
            spark, awkward_dir, **options
        ).collect()
        return [abs(count - exact_counts.get(day, 0)) for day, count in noisy_rows]

    assert (
        len(seeded_errors := compute_abs_errors(test_seed=1)) == 30
        and 1.5 < np.mean(seeded_errors) < 5
    )
    assert max(compute_abs_errors(epsilon=1e9)) < 1e-6


def test_dp_city_counts_approximates_exact_counts_above_threshold(spark, awkward_dir):
    exact_rows = query(
        "SELECT city, count(city) AS n FROM provider_users GROUP BY city", awkward_dir
    )
    exact_counts = {row["city"]: row["n"] for row in exact_rows}
    noisy_counts = dict(
        noisy_releases.dp_city_counts(spark, awkward_dir, test_seed=1).collect()
    )
    assert {
        city for city in exact_counts if exact_counts[city] >= 42
    } <= noisy_counts.keys()
    assert all(
        count >= 22 and 0 < abs(count - exact_counts[city]) < 20
        for city, count in noisy_counts.items()
    )
