"""Monthly fleet panel: cleaning, validated load, views and reports.

The panel has one row per (month, licence class). Sums and means skip NULLs
and averages are unweighted. "Total trips" adds daily trip rates and "total
drivers" adds distinct-driver counts across classes, as the report defines
them; neither is a count of distinct trips or people.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.functions import numeric as N
from kpiforge.operators import quality
from kpiforge.operators.quality import DataContractError, count_if

COUNT_COLUMNS = ["trips_per_day", "farebox_per_day", "unique_drivers", "unique_vehicles", "vehicles_per_day"]
AVG_COLUMNS = ["avg_days_vehicles_on_road", "avg_hours_per_day_per_vehicle", "avg_days_drivers_on_road",
               "avg_hours_per_day_per_driver", "avg_minutes_per_trip"]
PERCENT_COLUMN = "percent_of_trips_paid_with_credit_card"
SHARED_COLUMN = "trips_per_day_shared"
PANEL_COLUMNS = ["month_year", "license_class", *COUNT_COLUMNS, *AVG_COLUMNS, PERCENT_COLUMN, SHARED_COLUMN]
NUMERIC_COLUMNS = PANEL_COLUMNS[2:]

# Columns the validated load needs, and those that may not hold a NULL.
REQUIRED_COLUMNS = ["month_year", "license_class", "trips_per_day", "farebox_per_day", "unique_drivers",
                    "unique_vehicles", "vehicles_per_day", "avg_hours_per_day_per_vehicle", "avg_minutes_per_trip",
                    "trips_per_day_shared"]
CRITICAL_COLUMNS = ["month_year", "license_class", "trips_per_day", "unique_drivers", "unique_vehicles",
                    "vehicles_per_day", "avg_hours_per_day_per_vehicle", "avg_minutes_per_trip"]
SERIES_KEY = ["month_year", "license_class"]

PANEL_COMMENTS = {
    "month_year": "First day of the reported month",
    "license_class": "Fleet licence class, as reported",
    "trips_per_day": "Average daily trips",
    "farebox_per_day": "Average daily fare revenue; NULL where not reported",
    "unique_drivers": "Distinct drivers in the month",
    "unique_vehicles": "Distinct vehicles in the month",
    "vehicles_per_day": "Average vehicles on the road per day",
    "avg_days_vehicles_on_road": "Average days a vehicle was on the road",
    "avg_hours_per_day_per_vehicle": "Average hours per day per vehicle",
    "avg_days_drivers_on_road": "Average days a driver was on the road",
    "avg_hours_per_day_per_driver": "Average hours per day per driver",
    "avg_minutes_per_trip": "Average minutes per trip",
    "percent_of_trips_paid_with_credit_card": "Share of trips paid by credit card, 0 to 100",
    "trips_per_day_shared": "Shared trips per day; NULL where not offered",
}


def normalize_name(name: str) -> str:
    """strip, lower-case, space and slash to underscore, percent sign to 'percent'."""
    return name.strip().lower().replace(" ", "_").replace("/", "_").replace("%", "percent")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column by :func:`normalize_name`; fail on a collision."""
    names = [normalize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, new in zip(df.columns, names):
        if new in seen:
            raise DataContractError(f"columns {seen[new]!r} and {raw!r} both normalise to {new!r}")
        seen[new] = raw
    return df.toDF(*names)


MONTH_TEXT = r"^[0-9]{4}-[0-9]{2}\z"


def parse_month(c: Column, strict: bool = True) -> Column:
    """``yyyy-mm`` text to the month's first day. With ``strict`` any other
    non-NULL text fails the running job; otherwise it becomes NULL."""
    parsed = F.when(c.rlike(MONTH_TEXT), F.call_function("try_to_date", F.concat(c, F.lit("-01")),
                                                            F.lit("yyyy-MM-dd")))
    if not strict:
        return parsed
    bad = c.isNotNull() & parsed.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit("month_year is not yyyy-mm: "), c))).otherwise(parsed)


def bad_months(raw: DataFrame) -> DataFrame:
    """Raw rows whose month text does not parse."""
    df = normalize_column_names(raw)
    return df.where(F.col("month_year").isNotNull() & parse_month(F.col("month_year"), strict=False).isNull())


def parse_panel(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Typed panel columns from the raw report text (no de-duplication)."""
    df = normalize_column_names(raw)
    cols = [parse_month(F.col("month_year"), strict).alias("month_year"), F.col("license_class")]
    cols += [N.parse_count(c).alias(c) for c in COUNT_COLUMNS]
    cols += [N.parse_decimal_double(c).alias(c) for c in AVG_COLUMNS]
    cols += [N.parse_percent(PERCENT_COLUMN).alias(PERCENT_COLUMN), N.parse_count(SHARED_COLUMN).alias(SHARED_COLUMN)]
    return df.select(*cols)


def clean_monthly(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Cleaned panel: normalised headers, parsed values, exact repeats dropped.

    Repeats are compared on parsed values, so rows that differ only by
    thousands separators collapse too.
    """
    return parse_panel(raw, strict).dropDuplicates(PANEL_COLUMNS)


def load_monthly_checked(panel: DataFrame) -> DataFrame:
    """Validated panel: fail, naming the problem, on missing columns, a NULL in
    a critical column, or a repeated (month, class) key; else return the rows.

    The checks run as one aggregation over the (month, class) groups and bring
    a single row back to the driver.
    """
    quality.require_columns(panel, REQUIRED_COLUMNS)
    per_key = panel.groupBy(*SERIES_KEY).agg(
        F.count(F.lit(1)).alias("_n"), *[count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in CRITICAL_COLUMNS])
    summary = per_key.agg(F.coalesce(count_if(F.col("_n") > 1), F.lit(0)).alias("repeated"),
                          *[F.coalesce(F.sum(f"_null_{c}"), F.lit(0)).alias(c) for c in CRITICAL_COLUMNS]).first()
    nulls = {c: summary[c] for c in CRITICAL_COLUMNS if summary[c]}
    if nulls:
        raise DataContractError("NULL values in critical columns: " +
                                ", ".join(f"{c} ({n} rows)" for c, n in nulls.items()))
    if summary["repeated"]:
        raise DataContractError(f"repeated (month_year, license_class) keys: {summary['repeated']}")
    return panel


# ------------------------------------------------------------------ views

def monthly_mobility(panel: DataFrame) -> DataFrame:
    """The fourteen panel columns, unchanged."""
    return panel.select(*PANEL_COLUMNS)


def _ratio_if_positive(num: str, den: str) -> Column:
    return F.when(F.col(den) > 0, F.col(num).cast("double") / F.col(den))


def mobility_kpis(panel: DataFrame) -> DataFrame:
    """Panel rows with trips per vehicle and per driver (NULL unless the divisor is above 0)."""
    return panel.select(*PANEL_COLUMNS, _ratio_if_positive("trips_per_day", "unique_vehicles").alias("trips_per_vehicle"),
                        _ratio_if_positive("trips_per_day", "unique_drivers").alias("trips_per_driver"))


def mobility_monthly_summary(panel: DataFrame) -> DataFrame:
    """Per month across classes: totals, plain means and ratios of sums."""
    t = panel.groupBy("month_year").agg(
        F.sum("trips_per_day").alias("total_trips"), F.sum("unique_drivers").alias("total_drivers"),
        F.sum("unique_vehicles").alias("total_vehicles"), F.sum("farebox_per_day").alias("total_farebox"),
        F.avg("trips_per_day").alias("avg_trips_per_day"), F.avg("farebox_per_day").alias("avg_farebox_per_day"),
        F.avg(PERCENT_COLUMN).alias("avg_credit_card_percent"), F.avg(SHARED_COLUMN).alias("avg_shared_trips"))
    return (t.select("*", F.try_divide("total_trips", "total_vehicles").alias("trips_per_vehicle"),
                     F.try_divide("total_trips", "total_drivers").alias("trips_per_driver"))
            .orderBy("month_year"))


# ------------------------------------------------------------------ reports

def mobility_overview(panel: DataFrame) -> DataFrame:
    return panel.agg(F.min("month_year").alias("first_month"), F.max("month_year").alias("last_month"),
                     F.sum("trips_per_day").alias("total_trips_per_day"),
                     F.avg("trips_per_day").alias("avg_trips_per_day"),
                     F.avg("unique_drivers").alias("avg_unique_drivers"),
                     F.avg("unique_vehicles").alias("avg_unique_vehicles"))


def mobility_overall_kpis(panel: DataFrame) -> DataFrame:
    return panel.agg(F.sum("trips_per_day").alias("total_trips"), F.avg("trips_per_day").alias("avg_trips_per_day"),
                     F.avg("unique_drivers").alias("avg_unique_drivers"),
                     F.avg("unique_vehicles").alias("avg_unique_vehicles"),
                     F.avg("farebox_per_day").alias("avg_farebox_per_day"))


def trips_by_class(panel: DataFrame) -> DataFrame:
    return (panel.groupBy("license_class")
            .agg(F.sum("trips_per_day").alias("total_trips"), F.avg("trips_per_day").alias("avg_trips_per_day"),
                 F.avg("unique_drivers").alias("avg_unique_drivers"))
            .orderBy(F.desc_nulls_last("total_trips"), "license_class"))


def monthly_trip_trend(panel: DataFrame) -> DataFrame:
    return panel.groupBy("month_year").agg(F.sum("trips_per_day").alias("total_trips")).orderBy("month_year")


def drivers_vs_vehicles(panel: DataFrame) -> DataFrame:
    return (panel.groupBy("month_year")
            .agg(F.sum("unique_drivers").alias("total_drivers"), F.sum("unique_vehicles").alias("total_vehicles"))
            .orderBy("month_year"))


def license_class_counts(panel: DataFrame) -> DataFrame:
    return quality.value_counts(panel, "license_class", "record_count")


def describe_panel(panel: DataFrame) -> DataFrame:
    """Summary statistics of the twelve numeric panel columns."""
    return quality.describe_numeric(panel, NUMERIC_COLUMNS)


def shape_report(df: DataFrame, with_nulls_for: list[str] | None = None) -> DataFrame:
    """Rows (metric, column_name, value): row and column counts, NULLs per
    column and repeated rows, in two aggregation passes over the table."""
    cols = with_nulls_for or df.columns
    entries = [(("row_count", "*"), F.count(F.lit(1))), (("column_count", "*"), F.lit(len(df.columns)))]
    entries += [(("null_count", c), count_if(F.col(c).isNull())) for c in cols]
    rows = quality.one_row_to_rows(df, entries, ["metric", "column_name"], "value")
    dups = quality.duplicate_row_count(df).select(F.lit("duplicate_rows").alias("metric"),
                                                  F.lit("*").alias("column_name"),
                                                  F.col("duplicate_rows").alias("value"))
    return rows.unionByName(dups)


def warehouse_checks(table: DataFrame, table_name: str = "monthly_mobility") -> DataFrame:
    """Load checks of the stored panel: row count, NULLs per column and records per class."""
    entries = [(("row_count", table_name), F.count(F.lit(1)))]
    entries += [(("null_count", c), count_if(F.col(c).isNull())) for c in PANEL_COLUMNS]
    counts = quality.one_row_to_rows(table, entries, ["check_name", "item"], "value")
    per_class = (table.groupBy("license_class").agg(F.count(F.lit(1)).alias("value"))
                 .select(F.lit("record_count").alias("check_name"), F.col("license_class").alias("item"), "value"))
    return counts.unionByName(per_class)
