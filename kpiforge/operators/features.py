"""Row features of the enriched order-line view."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.functions import numeric as N
from kpiforge.functions.calendar import calendar_columns
from kpiforge.functions.mappings import (CATEGORY_BUCKETS, PAYMENT_TYPE_GROUPS, STATE_REGIONS,
                                         invert_groups, lookup)
from kpiforge.operators.retail_cleaning import assign_detail_ids, valid_order_lines
from kpiforge.sources.tables import ORDER_LINE_TEXT

ENRICHED_BASE = ["detail_id", "order_id", "order_date", "customer_name", "state", "city", "amount",
                 "profit", "quantity", "category", "sub_category", "payment_mode"]

# Line amount bounds of the order value segments.
HIGH_VALUE_FROM = 5000
MID_VALUE_FROM = 2000


def order_lines(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Cleaned lines joined to their cleaned order (inner join on order_id).

    The physical join is left to Spark: a broadcast when the order side is
    measured small, else a sort-merge join. Adaptive execution splits its hot
    order ids unless a grouping by order id follows; reports sum lines per
    order first instead.
    """
    return details.join(orders.drop("etl_loaded_at"), "order_id", "inner")


def profit_flag(profit: Column) -> Column:
    return (F.when(profit > 0, F.lit("Profitable"))
            .when(profit < 0, F.lit("Loss"))
            .otherwise(F.lit("Break Even")))


def order_value_segment(amount: Column, high_from=HIGH_VALUE_FROM, mid_from=MID_VALUE_FROM) -> Column:
    return (F.when(amount >= F.lit(high_from), F.lit("High Value"))
            .when(amount >= F.lit(mid_from), F.lit("Mid Value"))
            .otherwise(F.lit("Low Value")))


def feature_columns(high_from=HIGH_VALUE_FROM, mid_from=MID_VALUE_FROM,
                    regions: dict[str, list[str]] = STATE_REGIONS) -> list[Column]:
    amount, profit = F.col("amount"), F.col("profit")
    return [
        N.percent_of(profit, amount).alias("profit_margin_pct"),
        N.rounded_ratio(amount, F.col("quantity")).alias("revenue_per_unit"),
        profit_flag(profit).alias("profit_flag"),
        *calendar_columns(F.col("order_date")),
        lookup(F.col("category"), CATEGORY_BUCKETS).alias("category_bucket"),
        lookup(F.col("state"), invert_groups(regions)).alias("state_region"),
        lookup(F.col("payment_mode"), PAYMENT_TYPE_GROUPS).alias("payment_type_group"),
        order_value_segment(amount, high_from, mid_from).alias("order_value_segment"),
    ]


def order_enriched(orders: DataFrame, details: DataFrame, **options) -> DataFrame:
    """Each cleaned line with its order, ratios, flags, calendar fields and
    business groupings (31 columns)."""
    lines = order_lines(orders, details)
    return lines.select(*ENRICHED_BASE, *feature_columns(**options))


def enriched_valid_lines(orders: DataFrame, raw_lines: DataFrame, **options) -> DataFrame:
    """The enriched view straight from raw lines, which are shuffled once; line ids are assigned after the join."""
    joined = valid_order_lines(raw_lines, orders, keep_raw=True)
    numbered = assign_detail_ids(joined, [f"_raw_{c}" for c in ORDER_LINE_TEXT])
    return numbered.select(*ENRICHED_BASE, *feature_columns(**options))
