"""Tests for policy enforcement in protected views, open shares and the exchange."""

from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, raise_error, rand, when

from jointstats.operators.ordering import with_global_row_number
from jointstats.operators.tokens import TOKEN
from jointstats.plans.agreement import POLICIES
from jointstats.plans.collaboration import listings
from jointstats.plans.parties import Parties
from jointstats.plans.preparation.tokenising import (
    PSEUDONYMIZED_VIEW,
    pseudonymized_view,
)
from jointstats.sharing.egress import export, get_exportable_rows
from jointstats.sharing.exchange import Exchange
from jointstats.sharing.measures import Measure
from jointstats.sharing.policy import Policy, PolicyViolation
from jointstats.sharing.routines import make_hash_routine
from jointstats.sharing.views import ProtectedView
from jointstats.sources.dataset import Dataset
from jointstats.sources.tables import TableAddress
from tests.comparison import assert_rows

COUNT_MEASURES = {"customers": Measure("count")}


def protect(name, df, allow_egress=False):
    return ProtectedView(name, df, replace(POLICIES[name], allow_egress=allow_egress))


@pytest.fixture(scope="module")
def unreadable(spark):
    """Return a factory for DataFrames that raise an error as soon as a row is evaluated."""
    error_col = raise_error("a row was read").cast("string")
    return lambda *columns: spark.range(1).select(
        [error_col.alias(name) for name in columns]
    )


@pytest.fixture(scope="module")
def customers(frame):
    """Return joined customers with group sizes below, at and above the aggregation threshold."""
    tokens = {
        size: [f"{size}-{n}" for n in range(int(size))]
        for size in ("109", "110", "120")
    }
    tokens["one person"] = ["same"] * 500
    tokens["shared email"] = [f"shared-{n % 109}" for n in range(110)]
    tokens["with null"] = [f"null-{n}" for n in range(109)] + [None]
    rows = [(token, tier) for tier in tokens for token in tokens[tier]]
    users_df = frame(f"{TOKEN} string, tier string", *rows)
    return protect("provider_users", users_df.distinct()).join(
        users_df.drop("tier"), TOKEN
    )


@pytest.mark.parametrize(
    "arguments",
    [
        {"join_columns": ()},
        {"join_columns": ("a",), "min_units": 5},
        {"join_columns": ("a",), "privacy_unit": "a"},
        {"join_columns": ("a",), "min_units": 0, "privacy_unit": "a"},
        {"join_columns": ("a",), "withheld": ("a",)},
    ],
)
def test_inconsistent_policies_are_rejected(arguments):
    with pytest.raises(ValueError):
        Policy(**arguments)


def test_aggregation_threshold_counts_distinct_tokens(customers):
    assert_rows(
        customers.aggregate(["tier"], COUNT_MEASURES).rows(),
        [("110", 110), ("120", 120)],
    )


def test_value_filter_is_applied_before_threshold(customers):
    assert_rows(
        customers.where_among("tier", ["109"]).aggregate([], COUNT_MEASURES).rows(), []
    )
    assert_rows(
        customers.where_among("tier", ["109", "110"])
        .aggregate([], COUNT_MEASURES)
        .rows(),
        [(219,)],
    )


def test_report_filter_is_not_evaluated_on_suppressed_groups(customers):
    leaky_filter = when(col("tier") == "109", raise_error(col("tier"))).otherwise(True)
    assert (
        customers.aggregate(["tier"], COUNT_MEASURES).rows().where(leaky_filter).count()
        == 2
    )


FORBIDDEN_USES = {
    "bare read": lambda view, df: view.rows(),
    "preview": lambda view, df: view.preview(),
    "raw identifier": lambda view, df: view.select("email"),
    "join on another column": lambda view, df: view.join(df, "city"),
    "join on a further column": lambda view, df: view.join(df, [TOKEN, "city"]),
    "join on nothing": lambda view, df: view.join(df, []),
    "join on an expression": lambda view, df: view.join(df, lit(True)),
    "outer join": lambda view, df: view.join(df, TOKEN, "right"),
    "join with itself": lambda view, df: view.join(view, TOKEN),
    "list of tokens": lambda view, df: view.overlap(df, TOKEN),
    "flagged tokens": lambda view, df: view.mark_overlap(df, TOKEN, "known"),
    "joined rows": lambda view, df: view.join(df, TOKEN).rows(),
    "later join": lambda view, df: view.join(df, TOKEN).join(df.toDF("CITY"), "CITY"),
    "join on a copy": lambda view, df: (
        view.join(df, TOKEN)
        .with_columns({"town": col("city")})
        .join(df.toDF("town"), "town")
    ),
    "forged unit": lambda view, df: view.join(df, TOKEN).with_columns(
        {"_PRIVACY_UNIT_0": rand()}
    ),
    "measure of one person": lambda view, df: view.join(df, TOKEN).aggregate(
        [], {"x": Measure("mean", when(col(TOKEN) == "ann", F.length("city")))}
    ),
    "expression among values": lambda view, df: Measure(
        "share", "city", among=[col(TOKEN)]
    ),
    "measure of the hidden unit": lambda view, df: view.join(df, TOKEN).aggregate(
        [], {"x": Measure("count", "_privacy_unit_0")}
    ),
    "all rows in a window": lambda view, df: view.join(df, TOKEN).with_columns(
        {"x": collect_list("city").over(Window.partitionBy())}
    ),
    "grouping by an expression": lambda view, df: view.join(df, TOKEN).aggregate(
        [raise_error(col("city"))], COUNT_MEASURES
    ),
    "filter that quotes a row": lambda view, df: view.join(df, TOKEN).where(
        raise_error(col("city")).isNull()
    ),
    "filter among expressions": lambda view, df: view.join(df, TOKEN).where_among(
        "city", [raise_error(col("city"))]
    ),
    "error of a mean of text": lambda view, df: view.join(df, TOKEN).aggregate(
        [], {"x": Measure("mean", "city")}
    ),
    "error of a filter by number": lambda view, df: view.join(df, TOKEN).where_among(
        "city", [1]
    ),
    "error of a numeric key": lambda view, df: view.join(
        df.withColumn(TOKEN, lit(1)), TOKEN
    ),
    "revealing measure": lambda view, df: Measure("max", "city"),
    "raw aggregate": lambda view, df: view.join(df, TOKEN).aggregate(
        [], {"x": F.max("city")}
    ),
}


@pytest.mark.parametrize("use", FORBIDDEN_USES)
def test_forbidden_uses_are_rejected_before_any_read_even_with_egress(unreadable, use):
    view = protect(
        "provider_users", unreadable(TOKEN, "email", "city"), allow_egress=True
    )
    with pytest.raises(PolicyViolation):
        FORBIDDEN_USES[use](view, unreadable(TOKEN))


@pytest.mark.parametrize("table", POLICIES)
def test_protected_tables_cannot_be_previewed(unreadable, table):
    with pytest.raises(PolicyViolation):
        protect(table, unreadable(TOKEN, "order_id")).preview()


def test_withheld_columns_are_inaccessible_after_join(unreadable):
    view = protect("merchant_users", unreadable(TOKEN, "email", "last_name", "age"))
    joined = view.join(unreadable(TOKEN), TOKEN)
    assert joined.columns == [TOKEN, "age"]
    for relation in (joined, joined.rows()):
        with pytest.raises(AnalysisException):
            relation.where(col("email").isNull())


def test_each_input_threshold_applies_to_its_own_privacy_unit(frame):
    segments_df = frame(
        "id int, segment string", *[(n, "abc"[n // 3]) for n in range(9)]
    )
    people_df = frame("id int, person int", *enumerate([1, 2, 3, 4, 4, 4, 5, 6, 7]))
    homes_df = frame("id int, home int", *enumerate([1, 1, 2, 3, 4, 5, 6, 6, 6]))
    joined = ProtectedView("people", people_df, Policy(("id",), 3, "person")).join(
        segments_df, "id"
    )
    joined = ProtectedView("homes", homes_df, Policy(("id",), 2, "home")).join(
        joined, "id"
    )
    assert_rows(
        joined.computed_once().aggregate(["segment"], COUNT_MEASURES).rows(), [("a", 3)]
    )


def test_egress_requires_permission_from_every_input_in_lineage(spark, frame, tmp_path):
    df = frame("id int", (1,))
    output = Dataset(spark, tmp_path / "output")
    restricted = ProtectedView("closed", df, Policy(("id",)))
    exportable = ProtectedView(
        "free", df, replace(restricted.policy, allow_egress=True)
    )
    restricted_df = restricted.join(df, "id").rows()
    blocked_results = [
        restricted,
        restricted.overlap(df, "id"),
        exportable.join(restricted.join(df, "id"), "id").aggregate([], COUNT_MEASURES),
        df.union(restricted_df.groupBy().count()),
        with_global_row_number(restricted_df, ["id"], "position"),
        exportable.join(restricted_df, "id").computed_once(),
        exportable.overlap(restricted_df, "id").computed_once(),
        exportable.mark_overlap(restricted_df, "id", "known").computed_once(),
        ProtectedView("shared on", restricted_df, exportable.policy)
        .join(df, "id")
        .computed_once(),
    ]
    for result in blocked_results:
        with pytest.raises(PolicyViolation):
            export(result, output, "result")
    with pytest.raises(PolicyViolation):
        output.write("result", restricted_df)
    assert output.folder.names() == []
    assert_rows(export(exportable.join(df, "id"), output, "result"), [(1,)])


@pytest.mark.parametrize("length", ["0", "60"])
def test_egress_is_denied_when_plan_string_is_truncated(frame, configure, length):
    df = frame("id int", (1,))
    restricted_df = ProtectedView("closed", df, Policy(("id",))).join(df, "id").rows()
    configure({"spark.sql.maxPlanStringLength": length})
    with pytest.raises(PolicyViolation):
        get_exportable_rows(restricted_df.groupBy("id").count())


@pytest.mark.parametrize("schema", ["address string", "email int"])
def test_hash_routine_requires_string_email_column(frame, schema):
    with pytest.raises(TypeError, match="email"):
        frame(schema).transform(make_hash_routine("salt made up for the test"))


def test_open_share_is_queryable_by_name_and_read_only(spark, make_tables):
    data_dir = make_tables(merchant_orders=[{"order_id": 2}, {"order_id": 1}])
    share = Parties(spark, data_dir).open_share("merchant")
    share.register()
    with pytest.raises(AnalysisException):
        spark.sql(
            "INSERT INTO merchant_merchant_orders SELECT * FROM merchant_merchant_orders"
        )
    assert_rows(
        spark.sql("SELECT order_id FROM merchant_merchant_orders"), [(1,), (2,)]
    )
    with pytest.raises(KeyError):
        share.table("provider_users")


def test_pseudonymized_view_exposes_no_identifiers(spark, small_dir):
    pseudonymized_view(spark, small_dir)
    for column in ("id", "email", "last_name", "street_address"):
        with pytest.raises(AnalysisException):
            spark.sql(f"SELECT * FROM {PSEUDONYMIZED_VIEW} WHERE {column} IS NULL")


def test_published_listings_are_accessible_only_to_subscribers(
    spark, make_tables, tmp_path
):
    defaults = {
        "share_kind": "protected",
        "owner_org": "provider",
        "subscribers": ["ann"],
    }
    requests = [
        {
            **defaults,
            "listing_id": "accounts",
            "table_name": "provider_users",
            "allow_egress": True,
        },
        {**defaults, "listing_id": "odd.id`", "table_name": "provider_transactions"},
        {**defaults, "listing_id": "hasher", "routine_name": "hash_tvf"},
        {**defaults, "listing_id": "everything", "share_kind": "open"},
        {**defaults, "listing_id": "not theirs", "table_name": "merchant_users"},
    ]
    data_dir = make_tables(share_listings=requests)
    output_dir = tmp_path / "output"
    for _ in range(2):
        listings.publish_listings(spark, data_dir, output_dir=output_dir)
    new_session = spark.newSession()
    routines = {"hash_tvf": make_hash_routine("salt made up for the test")}
    exchange = Exchange(Dataset(new_session, output_dir / "exchange"), routines)
    exchange.register_views()
    assert new_session.table("everything_provider_transactions").count() == 0

    assert exchange.listings().count() == 4
    accounts = exchange.subscribe("accounts", "ann")
    assert accounts.policy == replace(POLICIES["provider_users"], allow_egress=True)
    assert TOKEN in accounts.columns and "email" not in accounts.columns
    open_share = exchange.subscribe("everything", "ann")
    assert open_share.table_names == ["provider_transactions", "provider_users"]
    tokens_df = open_share.table("provider_users").transform(
        exchange.subscribe("hasher", "ann")
    )
    assert tokens_df.columns == ["email", TOKEN]
    with pytest.raises(PolicyViolation):
        get_exportable_rows(tokens_df)
    with pytest.raises(PolicyViolation):
        exchange.subscribe("accounts", "bob")
    with pytest.raises(KeyError):
        exchange.subscribe("not theirs", "ann")
    assert spark.table("accounts_view").columns == accounts.columns
    for projection in ("*", "count(*)"):
        with pytest.raises(PySparkException, match="only through an equality join"):
            spark.sql(f"SELECT {projection} FROM accounts_view").collect()


def test_publish_upserts_by_listing_id(spark, tmp_path):
    exchange = Exchange(Dataset(spark, tmp_path))
    address = TableAddress("somewhere", "table")
    exchange.publish_views(
        "owner", dict.fromkeys("ab", (address, Policy(("id",)))), ["ann"]
    )
    exchange.publish_views("owner", {"a": (address, Policy(("id",), 5, "id"))}, ["bob"])
    listings_df = exchange.listings().select(
        "listing_id", "policy.min_units", "subscribers"
    )
    assert_rows(listings_df, [("a", 5, ["bob"]), ("b", None, ["ann"])])
