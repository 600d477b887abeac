"""Tests for data masking, column-level grants and row-level entitlements."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from jointstats.operators.access import filter_entitled_rows, mask_columns
from jointstats.plans.governance import staff_access
from jointstats.plans.preparation.tokenising import pseudonymized_view
from tests.comparison import assert_rows, assert_same_rows


@pytest.mark.parametrize("role", ["developer", "Analyst", "intern", None])
def test_email_is_masked_for_unauthorized_roles(frame, role):
    customers_df = frame("email string", ("ann@example.com",))
    masked_df = mask_columns(
        customers_df, {"email": staff_access.EMAIL_MASK_RULE}, role
    )
    assert_rows(masked_df, [("XXXXX@example.com",)])


def test_masking_does_not_affect_shared_views(spark, small_dir):
    before = pseudonymized_view(spark, small_dir).toArrow()
    staff_access.mask_by_role(spark, small_dir, roles=["developer"]).collect()
    assert_same_rows(pseudonymized_view(spark, small_dir), before)


def test_hidden_columns_cannot_be_selected_or_filtered_on(spark, small_dir):
    accounts_df = staff_access.column_level_filter(spark, small_dir)
    for operation in (accounts_df.select, accounts_df.where):
        with pytest.raises(AnalysisException):
            operation(col("date_of_birth").isNull())


def test_role_without_grants_sees_only_untagged_columns(spark, small_dir):
    accounts_df = staff_access.column_level_filter(spark, small_dir, role="visitor")
    assert accounts_df.columns == ["provider_user_id", "account_tier"]


@pytest.mark.parametrize(
    ("staff_email", "ids"), [("ann", [(1,)]), ("stranger", []), ("", [])]
)
def test_staff_member_sees_only_entitled_countries(
    spark, make_tables, staff_email, ids
):
    grants = {"ann": "A", "bob": "*"}
    data_dir = make_tables(
        merchant_users=[{"id": 1, "country": "A"}, {"id": 2, "country": "B"}],
        staff_entitlements=[
            {"staff_email": name, "country": grants[name]} for name in grants
        ],
    )
    visible_df = staff_access.row_level_filter(spark, data_dir, staff_email=staff_email)
    assert_rows(visible_df.select("id"), ids)


def test_overlapping_entitlements_deduplicate_to_highest_privilege(frame):
    users_df = frame("id int, country string", (1, "A"), (2, "B"), (3, None), (4, "*"))
    entitlements_df = frame(
        "staff string, country string, senior boolean",
        ("all", "*", False),
        ("all", "A", True),
        ("one", "B", None),
        ("one", "B", False),
        ("none", None, True),
        ("none", "a", True),
        (None, "*", True),
    )
    visible_df = filter_entitled_rows(
        users_df, entitlements_df, "staff", "country", col("senior")
    )
    expected = [("all", 1, True), ("one", 2, False)] + [
        ("all", n, False) for n in (2, 3, 4)
    ]
    assert_rows(visible_df.select("staff", "id", "privileged"), expected)
