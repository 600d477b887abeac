"""Tests for declarative, owner-defined analysis templates and their policy enforcement."""

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from jointstats.plans.collaboration.templates import (
    CUSTOMER_COUNT_TEMPLATES,
    owner_defined_templates,
)
from jointstats.sharing.egress import get_exportable_rows
from jointstats.sharing.exchange import Exchange
from jointstats.sharing.measures import Measure
from jointstats.sharing.policy import Policy, PolicyViolation
from jointstats.sharing.requests import Parameter
from jointstats.sharing.templates import Join, Template
from jointstats.sharing.views import ProtectedView
from jointstats.sources.dataset import Dataset
from jointstats.sources.tables import store
from tests.comparison import assert_rows, query

REQUESTS_SCHEMA = "request_id int, requested_threshold int, town string, least int"

MEAN_SCORE_TEMPLATE = Template(
    inputs={"people": "person int, town string, age int"},
    joins=[Join("scores", "person")],
    parameters=[Parameter("town", "town"), Parameter("least", "age", "at_least")],
    groups=["grade"],
    measures={"score": Measure("mean", "score")},
)


@pytest.fixture
def exchange(spark, frame, tmp_path):
    """Return an exchange that publishes five people's scores with an aggregation threshold of 2."""
    dataset = Dataset(spark, tmp_path)
    rows = [(1, "a", 10), (2, "a", 20), (3, "a", 60), (4, "b", 1), (5, "b", 3)]
    address = store(
        dataset, "scores", frame("person int, grade string, score int", *rows)
    )
    scores_exchange = Exchange(dataset)
    policy = Policy(("person",), 2, "person")
    scores_exchange.publish_views("owner", {"scores": (address, policy)}, ["ann"])
    return scores_exchange


def test_calling_template_by_name_enforces_view_policy(
    spark, frame, exchange, tmp_path
):
    exchange.define("owner", {"mean_score": MEAN_SCORE_TEMPLATE})
    inputs = {
        "people": frame(
            "person int, town string, age int", *((n, "x", n) for n in range(9))
        )
    }
    requests_df = frame(
        REQUESTS_SCHEMA,
        (1, None, None, None),
        (2, 3, "x", None),
        (3, 1, None, None),
        (4, None, "x' OR '1' = '1", None),
        (5, None, "x", 3),
    )
    reloaded_exchange = Exchange(Dataset(spark, tmp_path))
    result_df = reloaded_exchange.call("mean_score", "ann", inputs, requests_df)
    assert_rows(
        result_df,
        [
            (1, "released", "a", 30.0),
            (1, "released", "b", 2.0),
            (2, "released", "a", 30.0),
            (3, "refused", None, None),
            (4, "suppressed", None, None),
            (5, "released", "b", 2.0),
        ],
    )
    with pytest.raises(PolicyViolation):
        get_exportable_rows(result_df)
    with pytest.raises(PolicyViolation):
        reloaded_exchange.call("mean_score", "bob", inputs, requests_df)


def test_templates_violating_policy_are_not_stored(exchange, tmp_path):
    inputs_with_grades = {**MEAN_SCORE_TEMPLATE.inputs, "grades": "grade string"}
    invalid_overrides = [
        {"inputs": {"grades": "grade string"}, "joins": [Join("scores", "grade")]},
        {
            "inputs": inputs_with_grades,
            "joins": [*MEAN_SCORE_TEMPLATE.joins, Join("grades", "grade")],
        },
        {"groups": ["person"]},
        {"groups": ["no such column"]},
        {"measures": {}},
        {"measures": {"top": F.max("score")}},
        {"joins": [Join("another listing", "person")]},
    ]
    for overrides in invalid_overrides:
        with pytest.raises(PolicyViolation):
            exchange.define("owner", {"bad": replace(MEAN_SCORE_TEMPLATE, **overrides)})
    with pytest.raises(PolicyViolation):
        exchange.define("ann", {"not theirs": MEAN_SCORE_TEMPLATE})
    assert not (tmp_path / "templates").exists()


def test_batched_requests_match_individual_requests(frame):
    rng = random.Random(0)
    towns, ages = ["x", "y", None], [1, 2, 3, None]
    rows = [
        (rng.randrange(40), rng.choice(towns), rng.choice(ages)) for _ in range(300)
    ]
    people_df = frame("person int, town string, age int", *rows)
    scores = [(n, "ab"[n % 2], rng.choice([0.25, 7.0, None])) for n in range(40)]
    scores = frame("person int, grade string, score double", *scores)
    view = ProtectedView("scores", scores, Policy(("person",), 16, "person"))
    measures = {
        "rows": Measure("count"),
        "ages": Measure("count_distinct", "age"),
        "young": Measure("share", "age", among=[1]),
        "sum": Measure("sum", "age"),
        "money": Measure("money_sum", "score"),
        "mean": Measure("mean", "score"),
        "ratio": Measure("ratio", "score", "age"),
    }
    requests = [
        (1, None, None, None),
        (2, None, "x", None),
        (3, None, None, 2),
        (4, None, "y", 3),
    ]
    expected = []
    for request_id, _, town, min_age in requests:
        filtered_df = people_df.where(col("town") == town) if town else people_df
        filtered_df = (
            filtered_df.where(col("age") >= min_age) if min_age else filtered_df
        )
        groups = (
            view.join(filtered_df, "person")
            .aggregate(["grade"], measures)
            .rows()
            .collect()
        )
        expected += [(request_id, "released", *group) for group in groups]
        expected += [] if groups else [(request_id, "suppressed", *[None] * 8)]
    joined_view = view.join(people_df, "person")
    result_df = joined_view.answer(
        frame(REQUESTS_SCHEMA, *requests),
        MEAN_SCORE_TEMPLATE.parameters,
        ["grade"],
        measures,
    )
    assert_rows(result_df, expected)


def test_job_loads_template_definition_from_file(spark, small_dir, tmp_path):
    total_count_template = replace(
        CUSTOMER_COUNT_TEMPLATES["by_tier"], parameters=[], groups=[]
    )
    definition_path = tmp_path / "everyone.json"
    definition_path.write_text(total_count_template.to_json())
    result_df = owner_defined_templates(
        spark, small_dir, definition_file=str(definition_path)
    )
    counts_df = (
        result_df.where("outcome = 'released'").select("number_of_customers").distinct()
    )
    assert_rows(
        counts_df,
        [row.values() for row in query("SELECT count(*) FROM matched", small_dir)],
    )
