"""Determine which sales rows each user may see.

A grant matches a row if each of its three scopes is the wildcard or equals the row's value. As a
single join condition, that would require a nested loop join of all rows and grants, so it is split
into equi-joins instead.
"""

from itertools import compress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    struct,
    when,
)

from tallyhouse.functions.money import total
from tallyhouse.operators.relational import (
    all_of,
    any_of,
    lookup_join,
    sum_or_zero,
    union_all,
)
from tallyhouse.plans.access.grants import SCOPES, WILDCARD, normalize_scope
from tallyhouse.plans.marts.star import mart
from tallyhouse.session import materialize

_LEAF_TO_ROOT_SCOPES = ("customer_name", "item_type")


def filter_by_grants(fact: DataFrame, grants: DataFrame, user: str) -> DataFrame:
    """Return the fact rows matching any of the user's grants, without duplicating them.

    A user with no grants gets no rows. One lookup join is used for each combination of scopes that
    the user's grants restrict, so there are at most seven.
    """
    user_grants = materialize(
        grants.filter(col("user_email") == user.strip(" ").lower())
    )
    is_restricted = {scope: col(scope) != WILDCARD for scope in SCOPES}
    df = fact.withColumns({f"_{scope}": normalize_scope(scope) for scope in SCOPES})
    match_conditions = []
    for i, scope_mask in enumerate(
        sorted(user_grants.select(*is_restricted.values()).distinct().collect())
    ):
        scopes = list(compress(SCOPES, scope_mask))
        if not scopes:
            return fact
        join_keys = [f"_{scope}" for scope in scopes]
        scoped_grants = user_grants.filter(
            all_of(is_restricted[scope] == (scope in scopes) for scope in SCOPES)
        )
        df = lookup_join(
            df,
            scoped_grants.select(*scopes, lit(True)).toDF(*join_keys, f"_grant_{i}"),
            join_keys,
        )
        match_conditions.append(isnotnull(f"_grant_{i}"))
    return df.filter(any_of(match_conditions)).select(*fact.columns)


def user_with_most_grants(grants: DataFrame) -> str | None:
    """Return the user with the most grants, excluding users with an unrestricted grant."""
    is_unrestricted = all_of(col(scope) == WILDCARD for scope in SCOPES)
    top_user = (
        grants.groupBy("user_email")
        .agg(count("*").alias("grants"), bool_or(is_unrestricted).alias("unrestricted"))
        .filter(~col("unrestricted"))
        .orderBy(desc("grants"), "user_email")
        .first()
    )
    return top_user and top_user.user_email


def access_filtered_sales(
    spark: SparkSession, source: str, user: str | None = None
) -> DataFrame:
    """Return the sales rows visible to ``user``.

    Defaults to the restricted user with the most grants, as a preview for administrators.
    """
    fact = mart(spark, source, "sales_fact")
    grants = mart(spark, source, "grants")
    if user is None:
        user = user_with_most_grants(grants) or ""
    return filter_by_grants(fact, grants, user).select(
        lit(user).alias("user_email"),
        "transaction_nsid",
        "transaction_line_nsid",
        *SCOPES,
        "amount_usd",
    )


def compute_visible_totals(fact: DataFrame, grants: DataFrame) -> DataFrame:
    """Compute the count and USD total of the fact rows visible to each user.

    The fact table is rolled up into a hierarchy of subsidiary code, item type and customer. Each
    grant joins at the highest level it fully covers, so users are never joined to customers that
    their grants do not name.
    """
    measures = ("lines", "usd")
    leaf_totals = materialize(
        fact.groupBy(*(normalize_scope(scope).alias(scope) for scope in SCOPES)).agg(
            count("*").alias("lines"), F.sum("amount_usd").alias("usd")
        )
    )
    rollup_levels = [leaf_totals]
    for scope in _LEAF_TO_ROOT_SCOPES:
        grouped = rollup_levels[-1].withColumn(scope, lit(WILDCARD)).groupBy(*SCOPES)
        rollup_levels.append(
            grouped.agg(*(F.sum(name).alias(name) for name in measures))
        )

    visible = (
        union_all(rollup_levels)
        .withColumn("node", struct(*SCOPES, *measures))
        .withColumn("bu_code", _explode_with_wildcard("bu_code"))
        .withColumn("item_type", _explode_with_wildcard("item_type"))
        .join(grants, list(SCOPES))
        .select("user_email", "node.*")
        .distinct()
    )
    # Avoid double counting: a grant on a whole branch supersedes grants on its descendants.
    for scope in _LEAF_TO_ROOT_SCOPES:
        group_keys = [
            name for name in visible.columns if name not in (scope, *measures)
        ]
        visible = visible.groupBy(*group_keys).agg(
            *(_wildcard_total_or_sum(scope, name) for name in measures)
        )

    total_lines = leaf_totals.agg(sum_or_zero("lines")).scalar()
    return (
        union_all([visible, grants.select("user_email", lit(1).alias("grant"))])
        .groupBy("user_email")
        .agg(
            count("grant").alias("grant_count"),
            sum_or_zero("lines").alias("visible_lines"),
            total("usd").alias("visible_usd"),
        )
        .withColumn("sees_everything", col("visible_lines") == total_lines)
    )


def access_user_totals(spark: SparkSession, source: str) -> DataFrame:
    """Report the sales totals visible to each user, for access reviews."""
    return compute_visible_totals(
        mart(spark, source, "sales_fact"), mart(spark, source, "grants")
    )


def _explode_with_wildcard(scope: str) -> Column:
    return explode(array_distinct(array(scope, lit(WILDCARD))))


def _wildcard_total_or_sum(scope: str, measure: str) -> Column:
    wildcard_total = F.sum(when(col(scope) == WILDCARD, col(measure)))
    return coalesce(wildcard_total, F.sum(measure)).alias(measure)
