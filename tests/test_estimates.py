"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from jointstats.operators.sketches import estimate_overlap, build_set_sketch
from jointstats.plans.collaboration import estimates
from jointstats.sources.dataset import Dataset
from tests.comparison import query


@pytest.mark.parametrize(
    ("left", "right"),
    [
        (range(400_000), range(300_000, 600_000)),
        (range(400_000), range(50)),
        (range(5), range(5, 9)),
        (range(3), range(0)),
    ],
)
def test_estimates_overlap_from_bounded_size_sketches(spark, left, right):
    sketches = [
        build_set_sketch(spark.range(ids.start, ids.stop), "id")
        for ids in (left, right)
    ]
    assert all(len(sketch.first().summary) < 70_000 for sketch in sketches)
    sizes = estimate_overlap(*sketches).first()
    union_size = len({*left, *right})
    assert sizes[:3] == pytest.approx((len(left), len(right), union_size), rel=0.02)
    assert sizes.shared == pytest.approx(
        len(left) + len(right) - union_size, abs=0.02 * union_size
    )
    assert 0 <= sizes.shared <= min(sizes.left, sizes.right)


def test_approx_overlap_size_is_within_tolerance(spark, awkward_dir, tmp_path):
    [exact] = query(
        """
        SELECT count(DISTINCT m.email) AS merchant, count(DISTINCT p.email) AS provider,
            count(DISTINCT coalesce(m.email, p.email)) AS either, merchant + provider - either
        FROM merchant_users m FULL JOIN provider_users p ON m.email = p.email
        """,
        awkward_dir,
    )
    [sizes] = estimates.approx_overlap_size(
        spark, awkward_dir, output_dir=tmp_path
    ).collect()
    assert tuple(sizes) == pytest.approx(tuple(exact.values()), rel=0.02)
    assert all(
        "token_summary" in Dataset(spark, tmp_path / p)
        for p in ("merchant", "provider")
    )


def test_approx_rolling_reach_is_within_tolerance(spark, awkward_dir):
    exact = query(
        """
        WITH paid AS (
            SELECT created_at::DATE AS paid_on, user_id FROM merchant_orders
            SEMI JOIN payments USING (order_id) WHERE user_id IS NOT NULL AND paid_on IS NOT NULL
        )
        SELECT paid_on, count(*) AS orders, count(DISTINCT user_id) AS daily, (
            SELECT count(DISTINCT user_id) FROM paid w
            WHERE w.paid_on BETWEEN paid.paid_on - 6 AND paid.paid_on
        ) AS weekly
        FROM paid GROUP BY paid_on ORDER BY paid_on
        """,
        awkward_dir,
    )
    reach = sorted(estimates.approx_rolling_reach(spark, awkward_dir).collect())
    for row, expected in zip(reach, exact, strict=True):
        assert row[:2] == (expected["paid_on"], expected["orders"])
        assert row[2:] == pytest.approx(
            (expected["daily"], expected["weekly"]), rel=0.02
        )


def test_approx_amount_quantiles_are_within_rank_tolerance(spark, awkward_dir):
    exact = query(
        """
        SELECT account_tier, list(transaction_amount ORDER BY transaction_amount) AS amounts
        FROM payments JOIN provider_users USING (provider_user_id)
        WHERE isfinite(transaction_amount) GROUP BY account_tier
        """,
        awkward_dir,
    )
    amounts_by_tier = {row["account_tier"]: row["amounts"] for row in exact}
    rows = estimates.approx_amount_quantiles(spark, awkward_dir).collect()
    assert {row.account_tier for row in rows} == amounts_by_tier.keys()
    for row in rows:
        amounts = amounts_by_tier[row.account_tier]
        assert row.payment_count == len(amounts)
        for name, quantile in estimates.QUANTILES.items():
            low = bisect_left(amounts, row[name]) + 1
            high = bisect_right(amounts, row[name])
            tolerance = 0.001 * len(amounts) + 1
            assert (
                low <= high
                and low - tolerance <= quantile * len(amounts) <= high + tolerance
            )
