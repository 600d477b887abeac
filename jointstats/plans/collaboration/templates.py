"""The provider's analysis templates, and jobs that run them and detect differencing attack risk."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_and,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    min_by,
    size,
)

from jointstats.operators.rows import union_all
from jointstats.operators.tokens import TOKEN
from jointstats.plans.agreement import MERCHANT, MIN_UNITS, PROVIDER
from jointstats.plans.collaboration.listings import provider_exchange
from jointstats.plans.parties import DataDir, Parties, get_output_dataset
from jointstats.plans.registry import job
from jointstats.runtime import run_concurrently, materialize
from jointstats.sharing.measures import Measure
from jointstats.sharing.requests import (
    Parameter,
    count_distinct_per_request_set,
    tag_matching_requests,
)
from jointstats.sharing.templates import Join, Template

_PROFILE_COLUMNS = ("country", "traffic_source", "age")
_USERS_SCHEMA = (
    f"user_id bigint, {TOKEN} string, country string, traffic_source string, age bigint"
)

# User filters that a request can set.
PARAMETERS = (
    Parameter("country", "country"),
    Parameter("traffic_source", "traffic_source"),
    Parameter("min_age", "age", "at_least"),
    Parameter("max_age", "age", "at_most"),
)

CUSTOMER_COUNT_TEMPLATES = {
    name: Template(
        inputs={"users": _USERS_SCHEMA},
        joins=[Join("provider_users", TOKEN)],
        parameters=PARAMETERS,
        groups=[column],
        measures={"number_of_customers": Measure("count")},
    )
    for name, column in {
        "by_tier": "account_tier",
        "by_verification": "is_verified_user",
    }.items()
}

WALLET_SPEND_TEMPLATE = Template(
    inputs={"orders": "order_id bigint, user_id bigint", "users": _USERS_SCHEMA},
    joins=[
        Join("provider_transactions", "order_id"),
        Join("users", "user_id"),
        Join("provider_users", TOKEN),
    ],
    parameters=PARAMETERS,
    groups=["account_tier", "is_verified_user"],
    measures={
        "number_of_customers": Measure("count_distinct", "user_id"),
        "total_amount": Measure("money_sum", "transaction_amount"),
    },
)


@job
def query_template_batch(
    spark: SparkSession, data_dir: DataDir, *, salt: str
) -> DataFrame:
    """Run each template request subject to the privacy threshold, or report why it has no result."""
    parties = Parties(spark, data_dir)
    requests = parties["template_requests"]
    inputs = {"users": materialize(parties.tokenised_users(salt, *_PROFILE_COLUMNS))}
    views = {"provider_users": parties.accounts_view(salt)}

    def run_template(name: str, template: Template) -> DataFrame:
        result = template.answer(
            inputs, views, requests.where(col("template_name") == name)
        )
        return result.withColumn("group_value", col(*template.groups).cast("string"))

    results = run_concurrently(
        spark,
        [partial(run_template, *item) for item in CUSTOMER_COUNT_TEMPLATES.items()],
    )
    outcome = coalesce("outcome", lit("refused")).alias("outcome")
    request_results = requests.join(union_all(results), "request_id", "left")
    return request_results.select(
        "request_id", outcome, "group_value", "number_of_customers"
    )


@job
def owner_defined_templates(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    salt: str,
    name: str = "wallet_spend",
    definition_file: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Register a template on the provider's shares and run every request against it.

    `definition_file` contains a JSON-serialised `Template` whose inputs are the merchant's `users`
    and, optionally, its `orders`. The default template returns customer counts and spend by tier
    and verification flag.
    """
    parties = Parties(spark, data_dir)
    template = WALLET_SPEND_TEMPLATE
    if definition_file:
        definition = spark.read.text(definition_file, wholetext=True).first().value
        template = Template.from_json(definition)
    exchange = provider_exchange(parties, salt, get_output_dataset(spark, output_dir))
    exchange.define(PROVIDER, {name: template})
    inputs = {
        "users": parties.tokenised_users(
            salt, "gender", "city", "state", *_PROFILE_COLUMNS
        ),
        "orders": parties["merchant_orders"],
    }
    return exchange.call(name, MERCHANT, inputs, parties["template_requests"])


@job
def differencing_risk(
    spark: SparkSession, data_dir: DataDir, *, salt: str
) -> DataFrame:
    """Find pairs of allowed requests whose results can be subtracted to expose a small group."""
    parties = Parties(spark, data_dir)
    requests = parties["template_requests"].where(isnotnull("template_name"))
    customers = parties.matched_users(salt, _PROFILE_COLUMNS, [])
    tagged = tag_matching_requests(customers, [TOKEN], requests, PARAMETERS)
    # Split the audiences into disjoint segments: count the tokens matching each exact request set.
    segments = materialize(
        count_distinct_per_request_set(tagged, [], [TOKEN], "tokens").toDF(
            "requests", "tokens"
        )
    )
    segments = segments.withColumn("request_id", explode("requests"))
    smallest_request_set = min_by("requests", size("requests"))
    audience_sizes = (
        segments.groupBy("request_id")
        .agg(F.sum("tokens").alias("units"), smallest_request_set.alias("peers"))
        .join(requests.select("request_id", "template_name"), "request_id")
    )
    # A superset covers every segment of the narrow audience, so any one segment lists all candidates.
    narrow_requests = audience_sizes.where(col("units") >= MIN_UNITS).select(
        "template_name",
        col("request_id").alias("narrow_request_id"),
        col("units").alias("narrow_units"),
        explode("peers").alias("wide_request_id"),
    )
    wide_requests = audience_sizes.select(
        "template_name", col("request_id").alias("wide_request_id"), "units"
    )
    return (
        narrow_requests.join(wide_requests, ["template_name", "wide_request_id"])
        .withColumn("exposed_units", col("units") - col("narrow_units"))
        .where(col("exposed_units").between(1, MIN_UNITS - 1))
        .join(
            segments.withColumnRenamed("request_id", "narrow_request_id"),
            "narrow_request_id",
        )
        .groupBy(
            "narrow_request_id", "wide_request_id", "narrow_units", "exposed_units"
        )
        .agg(
            bool_and(array_contains("requests", col("wide_request_id"))).alias("within")
        )
        .where("within")
        .drop("within")
    )
