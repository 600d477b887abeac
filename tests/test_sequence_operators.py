"""Tests for operators that partition hot keys or large graphs, against pure Python references."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from numpy import array

from jointstats.operators import components
from jointstats.operators.budgets import grant_within_budget, quota_alerts
from jointstats.operators.timelines import assign_session_numbers, trailing_count
from tests.comparison import assert_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
SKEWED_KEYS = ["hot"] * 6 + ["a", "b", "z", None]


def brute_force_connected_components(nodes, edges):
    """Map each node to the minimum node ID in its component, using label propagation."""
    labels = {node: node for node in nodes}
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def test_quota_alerts_across_range_partitions(frame, configure):
    configure(NO_COALESCE_CONF)
    rng = random.Random(1)
    usage = [
        (rng.choice(SKEWED_KEYS), seq, rng.choice([0, 1, 5, 9])) for seq in range(500)
    ]
    usage += [("sudden", 500, 500), ("sudden", 501, 600)]
    totals, expected = Counter(), []
    for key, seq, amount in usage:
        before, totals[key] = totals[key], totals[key] + amount
        crossed = [
            percent
            for percent in (10, 50, 90, 100)
            if before < 10 * percent <= totals[key]
        ]
        expected += [(key, seq, amount, totals[key], percent) for percent in crossed]
    df = frame("key string, turn int, amount bigint", *usage)
    assert_rows(
        quota_alerts(df, ["key"], ["turn"], "amount", 1000, (10, 50, 90, 100)), expected
    )


def test_budget_grants_across_range_partitions(frame, configure):
    configure(NO_COALESCE_CONF)
    rng = random.Random(2)
    requests = []
    for seq in range(900):
        costs = [None, 0.0, -1.0, 0.1, 0.1, 2.0, 4.0, rng.random() / (seq + 1)]
        requests.append((rng.choice(SKEWED_KEYS), seq, rng.choice(costs)))
    requests += [("exact", 900 + seq, 1.0) for seq in range(4)]
    spent, expected = Counter(), []
    for key, seq, cost in requests:
        granted = cost is not None and cost > 0 and spent[key] + cost <= 3
        spent[key] += cost if granted else 0.0
        expected.append((key, seq, cost, granted, spent[key]))
    df = frame("key string, turn int, cost double", *requests)
    assert_rows(grant_within_budget(df, ["key"], ["turn"], "cost", 3.0), expected)


@pytest.mark.parametrize(
    "start", [datetime(1969, 12, 31, 23, 30), datetime(2025, 3, 9, 1, 45)]
)
def test_trailing_count_bounds_are_inclusive_in_any_session_time_zone(
    frame, configure, start
):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    rng = random.Random(3)
    window = timedelta(minutes=10)
    events = []
    for _ in range(300):
        offset = timedelta(
            minutes=5 * rng.randrange(20), microseconds=rng.randint(-1, 1)
        )
        events.append((rng.choice(SKEWED_KEYS), start + offset))
    expected = [
        (
            key,
            ts,
            sum(
                other_key == key and ts - window <= other_ts <= ts
                for other_key, other_ts in events
            ),
        )
        for key, ts in set(events)
    ]
    df = frame("key string, at timestamp_ntz", *events, ("hot", None))
    assert_rows(trailing_count(df, "key", "at", window, "recent"), expected)


def test_session_continues_when_inactivity_equals_gap(frame):
    def ts(minutes, microseconds=0):
        return datetime(2025, 1, 1) + timedelta(
            minutes=minutes, microseconds=microseconds
        )

    spans_df = frame(
        "id int, key string, first timestamp_ntz, last timestamp_ntz",
        (1, "a", ts(0), ts(20)),
        (2, "a", ts(1), ts(2)),
        (3, "a", ts(50), ts(50)),
        (4, "a", ts(80, 1), ts(81)),
        (5, "b", ts(500), ts(500)),
    )
    sessions_df = assign_session_numbers(
        spans_df, "key", "first", "last", timedelta(minutes=30), "session"
    )
    assert_rows(
        sessions_df.select("id", "session"), [(1, 0), (2, 0), (3, 0), (4, 1), (5, 0)]
    )


def test_connected_components_with_long_chain_hub_and_random_edges(frame):
    rng = random.Random(4)
    chain = rng.sample(range(-200, 200), 400)
    edges = list(zip(chain, chain[1:])) + [
        (2**63 - 1, leaf) for leaf in range(1000, 1300)
    ]
    edges += [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(150)]
    roots = brute_force_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    sizes = Counter(roots.values())
    edges_df = frame(
        "a bigint, b bigint", *edges, *edges[:9], (5000, 5000), (5001, None)
    )
    expected = [(node, root, sizes[root]) for node, root in roots.items()]
    assert_rows(components.connected_components(edges_df), expected)


@given(
    st.lists(st.tuples(st.integers(0, 24), st.integers(0, 24)), min_size=1, max_size=40)
)
def test_local_connected_components_match_brute_force(edges):
    roots = components._min_connected_nodes(25, *array(edges).T)
    assert dict(enumerate(roots)) == brute_force_connected_components(range(25), edges)


def test_shared_value_produces_star_edges_instead_of_all_pairs(frame):
    rows = [(node, "hot") for node in range(100)] + [
        (200, "own"),
        (201, None),
        (202, None),
    ]
    edges_df = components.build_edges_by_shared_value(
        frame("id int, email string", *rows), "id", "email"
    )
    assert_rows(edges_df, [(0, node) for node in range(100)])
