"""Product assortment reports: ABC classes, revenue bridge, seasonality and market baskets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    isnotnull,
    lit,
    map_from_entries,
    month,
    struct,
    try_element_at,
    when,
)

from tallyhouse.functions.money import coalesce_zero, safe_divide, total
from tallyhouse.operators.cooccurrence import find_frequent_items, find_frequent_pairs
from tallyhouse.operators.ordered import RunningSum, SlicedWindow, Total
from tallyhouse.operators.relational import lookup_join, filter_not_null
from tallyhouse.plans.io import open_tables
from tallyhouse.plans.marts.facts import filter_revenue_lines
from tallyhouse.plans.marts.star import mart
from tallyhouse.session import materialize


def assign_abc_classes(
    sales_df: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank items with positive revenue and classify each by the share of higher-ranked items."""
    item_revenue_df = (
        filter_revenue_lines(sales_df, "item_nsid", "amount_usd")
        .groupBy("item_nsid")
        .agg(F.sum("amount_usd").alias("revenue_usd"))
        .filter(col("revenue_usd") > 0)
        .withColumns({"greatest_first": -col("revenue_usd"), "one": lit(1)})
    )
    window = SlicedWindow([], ["greatest_first", "item_nsid"])
    ranked_df = window.measure(
        window.slice(item_revenue_df),
        place=RunningSum("one"),
        so_far=RunningSum("revenue_usd"),
        overall=Total("revenue_usd"),
    )
    preceding_x100 = (col("so_far") - col("revenue_usd")) * 100
    total_usd = col("overall")
    abc_class = when(preceding_x100 < total_usd * a_percent, "A").when(
        preceding_x100 < total_usd * b_percent, "B"
    )
    return ranked_df.select(
        "item_nsid",
        "place",
        "revenue_usd",
        safe_divide(col("so_far"), total_usd).alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def item_abc_classes(spark: SparkSession, source: str) -> DataFrame:
    """Classify items by revenue as top sellers (A), mid-range (B) or long tail (C)."""
    return assign_abc_classes(mart(spark, source, "sales_fact"))


def build_revenue_bridge(sales_df: DataFrame) -> DataFrame:
    """Break down each category's year-over-year revenue change into its components.

    Items sold in only one of the two years are new or lost. For the others, ``volume_usd`` is the
    quantity change at the prior-year price and ``price_usd`` is the remainder. ``other_usd`` is the
    change in lines without an item or a quantity, so the components reconcile to the cent.
    """
    attributed_item = when(isnotnull("quantity"), col("item_nsid")).alias("item_nsid")
    yearly_df = materialize(
        filter_revenue_lines(sales_df, "amount_usd")
        .groupBy(
            "item_category", attributed_item, F.year("transaction_date").alias("year")
        )
        .agg(F.sum("amount_usd").alias("usd"), F.sum("quantity").alias("units"))
    )
    first_year, last_year = yearly_df.agg(F.min("year"), F.max("year")).first()
    year = col("year")
    sales_year = col("sales_year")

    def lag_years(years: int, measure: str) -> Column:
        return F.max(when(year == sales_year - years, col(measure)))

    per_item_df = (
        yearly_df.withColumn("sales_year", explode(array(year, year + 1)))
        .filter((sales_year > lit(first_year)) & (sales_year <= lit(last_year)))
        .groupBy("item_category", "item_nsid", "sales_year")
        .agg(
            lag_years(1, "usd").alias("was"),
            lag_years(0, "usd").alias("now"),
            (safe_divide(lag_years(0, "units"), lag_years(1, "units")) - 1).alias(
                "unit_growth"
            ),
        )
    )
    prior_usd = col("was")
    current_usd = col("now")
    delta = coalesce_zero(current_usd) - coalesce_zero(prior_usd)
    has_item = isnotnull("item_nsid")
    # The first cast removes floating-point error, which would otherwise affect half-cent rounding.
    volume_effect = coalesce_zero(
        (prior_usd * col("unit_growth")).try_cast("decimal(24,6)")
    )
    return per_item_df.groupBy("item_category", "sales_year").agg(
        total(prior_usd).alias("prior_usd"),
        total(when(has_item & prior_usd.isNull(), delta)).alias("new_items_usd"),
        total(when(has_item & current_usd.isNull(), delta)).alias("lost_items_usd"),
        total(when(has_item, volume_effect)).alias("volume_usd"),
        total(when(has_item, current_usd - prior_usd - volume_effect)).alias(
            "price_usd"
        ),
        total(when(~has_item, delta)).alias("other_usd"),
        total(current_usd).alias("revenue_usd"),
    )


def price_volume_bridge(spark: SparkSession, source: str) -> DataFrame:
    """Attribute each category's revenue change to price, volume and assortment changes."""
    return build_revenue_bridge(mart(spark, source, "sales_fact"))


def compute_seasonal_indexes(sales_df: DataFrame) -> DataFrame:
    """Compute each pattern's net quantity per calendar month and its ratio to the monthly mean."""
    per_pattern_df = (
        filter_revenue_lines(sales_df, "item_pattern", "transaction_date", "quantity")
        .groupBy("item_pattern", month("transaction_date").alias("month"))
        .agg(F.sum("quantity").alias("quantity"))
        .groupBy("item_pattern")
        .agg(
            map_from_entries(collect_list(struct("month", "quantity"))).alias(
                "by_month"
            ),
            F.sum("quantity").alias("whole_year"),
        )
    )
    net_qty = coalesce(try_element_at("by_month", "calendar_month"), lit(0)).cast(
        "decimal(28,4)"
    )
    total_qty = col("whole_year")
    return per_pattern_df.withColumn(
        "calendar_month", explode(lit(list(range(1, 13))))
    ).select(
        "item_pattern",
        "calendar_month",
        net_qty.alias("net_quantity"),
        when(total_qty > 0, safe_divide(net_qty * 12, total_qty)).alias(
            "seasonal_index"
        ),
    )


def pattern_seasonality(spark: SparkSession, source: str) -> DataFrame:
    """Report monthly seasonal indexes, to check that each item pattern sells in its season."""
    return compute_seasonal_indexes(mart(spark, source, "sales_fact"))


def find_item_associations(lines_df: DataFrame, min_baskets: int = 10) -> DataFrame:
    """Return item pairs in at least ``min_baskets`` transactions, with confidence and lift."""
    basket_items_df = materialize(
        filter_not_null(lines_df, "transaction_nsid", "item_nsid")
        .select(col("transaction_nsid").alias("basket"), col("item_nsid").alias("item"))
        .distinct()
    )
    frequent_items_df = find_frequent_items(basket_items_df, min_baskets)
    pairs_df = find_frequent_pairs(basket_items_df, min_baskets)
    pairs_df = lookup_join(
        pairs_df, frequent_items_df.toDF("item_a", "a_baskets"), ["item_a"]
    )
    pairs_df = lookup_join(
        pairs_df, frequent_items_df.toDF("item_b", "b_baskets"), ["item_b"]
    )

    basket_count = basket_items_df.agg(count_distinct("basket")).scalar()
    pair_count = col("pair_baskets")
    a_count = col("a_baskets")
    b_count = col("b_baskets")
    return pairs_df.select(
        "*",
        (pair_count / a_count).alias("confidence_ab"),
        (pair_count / b_count).alias("confidence_ba"),
        (pair_count / a_count * basket_count / b_count).alias("lift"),
    )


def items_bought_together(
    spark: SparkSession, source: str, min_baskets: int = 10
) -> DataFrame:
    """Report items frequently bought together, as candidates for bundles and cross-selling."""
    return find_item_associations(
        open_tables(spark, source).raw("transactionline"), min_baskets
    )
