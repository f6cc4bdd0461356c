"""Row-level security tests. The users and email addresses are synthetic."""

from itertools import product

import pytest

from tallyhouse.model.sales import USER_RLS
from tallyhouse.plans.access.grants import expand_grants
from tallyhouse.plans.access.visibility import filter_by_grants
from tallyhouse.session import create_metadata_df
from tests.comparing import sort_rows, collect_sorted

USER = "ann@example.invalid"
FACT_ROWS = list(
    product(["N", "S", "ALL", None], ["Acme", "Bolt", "All", None], ["Kit", None])
)


def get_visible_rows(spark, grants: list[tuple], user: str = USER) -> list[tuple]:
    fact_df = create_metadata_df(
        spark, FACT_ROWS, "bu_code string, customer_name string, item_type string"
    )
    rls_rows = [
        ("root@example.invalid", "All", "All", "All"),
        *((USER, *grant) for grant in grants),
    ]
    return collect_sorted(
        filter_by_grants(
            fact_df,
            expand_grants(create_metadata_df(spark, rls_rows, USER_RLS.schema)),
            user,
        )
    )


@pytest.mark.parametrize(
    "grant", list(product(["All", "N"], ["All", "Acme"], ["All", "Kit"]))
)
def test_filters_rows_for_each_wildcard_combination(spark, grant):
    expected = [
        r
        for r in FACT_ROWS
        if all(g in ("All", v) for g, v in zip(grant, r, strict=True))
    ]
    assert get_visible_rows(spark, [grant]) == sort_rows(expected)


def test_grants_are_unioned_without_cross_matching_or_duplicate_rows(spark):
    grants = [("n", "ACME", "kit"), ("s", "Bolt", "kit"), ("N, n,", " acme", "all")]
    assert get_visible_rows(spark, grants, f" {USER.upper()}") == [
        ("N", "Acme", None),
        ("N", "Acme", "Kit"),
        ("S", "Bolt", "Kit"),
    ]


def test_blank_grant_fields_and_unknown_users_return_no_rows(spark):
    assert (
        get_visible_rows(
            spark, [("All", " ", "All"), (None, "All", "All"), (" , ", "All", "All")]
        )
        == []
    )
    assert (
        get_visible_rows(spark, [("All", "All", "All")], user="nobody@example.invalid")
        == []
    )
