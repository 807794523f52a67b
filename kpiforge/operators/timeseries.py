"""Seasonal calibration of retail products and fleet series.

Retail: a product is an observed (category, sub_category) pair. Its history is
pooled by calendar month (all years together) into a dense 12-row table, from
which a baseline (mean monthly units, typical price and cost) and a season
index per month are derived.

Fleet: a series is one licence class of the validated panel. Its last rows
(the trailing window) give a log-linear trend, a seasonal index per calendar
month, and the latest ratios used by the capacity projection.

Every grouping here is per product or per series, and a product or series has
at most one row per month, so windows and collected lists are bounded by the
number of months, never by the number of order lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PRODUCT = ["category", "sub_category"]
SERIES = "license_class"

# Season index floor for a month with no sales, and the clip range.
ZERO_MONTH_INDEX = 0.35
INDEX_MIN, INDEX_MAX = 0.25, 3.0
# Smallest baseline monthly demand.
MIN_MONTHLY = 0.2
# Clip range of the forecast growth slope, per month.
SLOPE_LIMIT = 0.025
# Window rows that a series needs, and the least spread of its deviations, before a month can be exceptional.
EXCEPTION_ROWS = 24
LEAST_SPREAD = 1e-9


# ------------------------------------------------------------------ retail

def seasonal_base(lines: DataFrame) -> DataFrame:
    """Dense (category, sub_category, month) table of units, sales, profit,
    selling price and unit cost, pooling all years. ``lines`` are order lines,
    or their sums per order and product, with the order date.

    Months without sales get zero units and money. A price or cost that cannot
    be computed (no units) is filled with the median of the positive values of
    the same sub-category across categories, or 0 when there is none.
    """
    observed = (lines.groupBy(*PRODUCT, F.month("order_date").alias("month"))
                .agg(F.sum(F.col("quantity").cast("bigint")).alias("quantity"),
                     F.sum("amount").cast("decimal(22,2)").alias("sales"), F.sum("profit").cast("decimal(22,2)").alias("profit")))
    # A product has at most 12 observed months: gather them into a map and
    # expand to all 12, one pass over the line aggregate instead of a self-join.
    months = observed.groupBy(*PRODUCT).agg(F.map_from_entries(F.collect_list(F.struct(
        "month", F.struct("quantity", "sales", "profit")))).alias("_m"))
    grid = months.select(*PRODUCT, "_m", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    hit = F.col("_m")[F.col("month")]
    dense = grid.select(*PRODUCT, "month",
                        F.coalesce(hit["quantity"], F.lit(0).cast("bigint")).alias("quantity"),
                        F.coalesce(hit["sales"], F.lit(0).cast("decimal(22,2)")).alias("sales"),
                        F.coalesce(hit["profit"], F.lit(0).cast("decimal(22,2)")).alias("profit"))
    units = F.col("quantity")
    raw = dense.select(
        "*",
        F.when(units > 0, (F.col("sales") / units).cast("double")).alias("_asp"),
        F.when(units > 0, ((F.col("sales") - F.col("profit")) / units).cast("double")).alias("_cost"))
    # The dense table has 12 rows per product, so a window per sub-category
    # is small and saves a second pass over the line aggregate.
    same_sub = Window.partitionBy("sub_category")
    asp_fill = F.median(F.when(F.col("_asp") > 0, F.col("_asp"))).over(same_sub)
    cost_fill = F.median(F.when(F.col("_cost") > 0, F.col("_cost"))).over(same_sub)
    return raw.select(*PRODUCT, "month", "quantity", "sales", "profit",
                      F.coalesce("_asp", asp_fill, F.lit(0.0)).alias("asp"),
                      F.coalesce("_cost", cost_fill, F.lit(0.0)).alias("unit_cost"))


def product_baseline(base: DataFrame) -> DataFrame:
    """Per product: ``monthly`` mean units (at least 0.2), median positive
    selling price ``asp`` and median non-negative unit ``cost``."""
    return base.groupBy(*PRODUCT).agg(
        F.greatest(F.lit(MIN_MONTHLY), F.avg("quantity")).alias("monthly"),
        F.median(F.when(F.col("asp") > 0, F.col("asp"))).alias("asp"),
        F.median(F.when(F.col("unit_cost") >= 0, F.col("unit_cost"))).alias("cost"))


def season_index_expr(quantity: Column, monthly: Column) -> Column:
    raw = quantity.cast("double") / monthly
    floored = F.when(raw == 0, F.lit(ZERO_MONTH_INDEX)).otherwise(raw)
    return F.least(F.lit(INDEX_MAX), F.greatest(F.lit(INDEX_MIN), floored))


def demand_season_index(base: DataFrame, baseline: DataFrame) -> DataFrame:
    """Per product and month: units relative to the product's mean month, with
    an empty month at 0.35 and the result clipped to [0.25, 3]."""
    return (base.join(baseline.select(*PRODUCT, "monthly"), PRODUCT)
            .select(*PRODUCT, "month", season_index_expr(F.col("quantity"), F.col("monthly")).alias("season_index")))


# ------------------------------------------------------------------ fleet

def trailing_window(panel: DataFrame, n: int = 36) -> DataFrame:
    """The last ``n`` rows of each series, numbered x = 0.. from the oldest kept
    row (rows, not calendar months), with ``is_latest`` on the newest."""
    newest_first = Window.partitionBy(SERIES).orderBy(F.desc("month_year"))
    whole = Window.partitionBy(SERIES)
    ranked = panel.select(SERIES, "month_year", "trips_per_day",
                          F.row_number().over(newest_first).alias("_rn"), F.count(F.lit(1)).over(whole).alias("_n"))
    kept = F.least(F.col("_n"), F.lit(n))
    return (ranked.where(F.col("_rn") <= n)
            .select(SERIES, "month_year", "trips_per_day", (kept - F.col("_rn")).cast("int").alias("x"),
                    (F.col("_rn") == 1).alias("is_latest")))


def log_trend(window: DataFrame) -> DataFrame:
    """Least-squares fit of ln(1 + trips) = intercept + raw_slope * x per series;
    ``slope`` is raw_slope clipped to +-0.025, or 0 with two rows or fewer."""
    y = F.log1p(F.col("trips_per_day").cast("double"))
    x = F.col("x").cast("double")
    fit = window.groupBy(SERIES).agg(F.count(F.lit(1)).cast("int").alias("row_count"),
                                     F.regr_slope(y, x).alias("_b"), F.regr_intercept(y, x).alias("_a"))
    enough = F.col("row_count") > 2
    return fit.select(SERIES, "row_count", F.when(enough, F.col("_b")).alias("raw_slope"),
                      F.when(enough, F.col("_a")).alias("intercept"),
                      F.when(enough, F.least(F.lit(SLOPE_LIMIT), F.greatest(F.lit(-SLOPE_LIMIT), F.col("_b"))))
                      .otherwise(F.lit(0.0)).alias("slope"))


def with_trend(window: DataFrame, trend: DataFrame, panel: DataFrame) -> DataFrame:
    """Window rows with ``level``, the trips that the unclipped trend gives their month.

    A series of two rows or fewer has the mean trips of the whole series instead.
    """
    series_mean = panel.groupBy(SERIES).agg(F.avg("trips_per_day").alias("_mean"))
    fitted = F.expm1(F.col("intercept") + F.col("raw_slope") * F.col("x"))
    level = F.when(F.col("row_count") > 2, fitted).otherwise(F.col("_mean"))
    return window.join(trend, SERIES).join(series_mean, SERIES).select(*window.columns, level.alias("level"))


def seasonal_index(window: DataFrame, trend: DataFrame, panel: DataFrame) -> DataFrame:
    """Per series and calendar month in the window: mean of trips / max(trend, 1),
    divided by the mean of the series' monthly means.

    The trend is that of :func:`with_trend`. The index of a series without any
    trips is NULL.
    """
    ratios = (with_trend(window, trend, panel)
              .select(SERIES, F.month("month_year").alias("month"),
                      (F.col("trips_per_day") / F.greatest("level", F.lit(1.0))).alias("_ratio")))
    monthly = ratios.groupBy(SERIES, "month").agg(F.avg("_ratio").alias("_m"))
    # A series has 12 months at most; a join with their mean would work out all the steps above twice in one task.
    mean = F.avg("_m").over(Window.partitionBy(SERIES))
    return monthly.select(SERIES, "month", F.try_divide("_m", mean).alias("seasonal_index"))


def exception_months(window: DataFrame, trend: DataFrame, season: DataFrame, panel: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Every window month with the trips that trend and season lead to expect, and whether it is exceptional.

    Deviations are logarithms of actual over expected trips. ``z`` sets each
    against the mean and spread of its own series. It is NULL, and no month
    exceptional, in a series of under two years, where season and exception
    can't be told apart, and in one without any spread.
    """
    expected = F.greatest("level", F.lit(1.0)) * F.coalesce("seasonal_index", F.lit(1.0))
    months = (with_trend(window, trend, panel).withColumn("month", F.month("month_year")).join(season, [SERIES, "month"], "left")
              .withColumn("expected_trips", expected)
              .withColumn("_deviation", F.log((1 + F.col("trips_per_day")) / (1 + F.col("expected_trips")))))
    spread = months.groupBy(SERIES).agg(F.count("*").alias("_n"), F.avg("_deviation").alias("_mean"), F.stddev_samp("_deviation").alias("_sd"))
    known = (F.col("_n") >= EXCEPTION_ROWS) & (F.col("_sd") >= LEAST_SPREAD)
    scored = months.join(spread, SERIES).withColumn("z", F.when(known, (F.col("_deviation") - F.col("_mean")) / F.col("_sd")))
    return scored.select(SERIES, "month_year", "trips_per_day", "expected_trips", "z",
                         F.coalesce(F.abs("z") >= threshold, F.lit(False)).alias("is_exception"))


LATEST_FIELDS = ["month_year", "trips_per_day", "farebox_per_day", "unique_drivers", "vehicles_per_day",
                 "avg_minutes_per_trip", "avg_hours_per_day_per_vehicle", "trips_per_day_shared"]


def latest_rows(panel: DataFrame) -> DataFrame:
    """Each series' row with the latest month, as flat ``last_*`` columns."""
    last = F.max_by(F.struct(*LATEST_FIELDS), F.col("month_year"))
    return (panel.groupBy(SERIES).agg(last.alias("_last"))
            .select(SERIES, *[F.col(f"_last.{c}").alias(f"last_{c}") for c in LATEST_FIELDS]))


def latest_ratios(panel: DataFrame) -> DataFrame:
    """Per series, from its latest month: trips per active vehicle, fare per
    trip (NULL without farebox or trips) and shared-trip share (0 without)."""
    last = latest_rows(panel)
    trips = F.col("last_trips_per_day").cast("double")
    positive = F.col("last_trips_per_day") > 0
    return last.select(
        SERIES, F.col("last_month_year").alias("last_month"),
        (trips / F.greatest(F.col("last_vehicles_per_day"), F.lit(1))).alias("tpv"),
        F.when(F.col("last_farebox_per_day").isNotNull() & positive,
               F.col("last_farebox_per_day") / trips).alias("fare_per_trip"),
        F.when(F.col("last_trips_per_day_shared").isNotNull() & positive,
               F.col("last_trips_per_day_shared") / trips).otherwise(F.lit(0.0)).alias("shared"))
