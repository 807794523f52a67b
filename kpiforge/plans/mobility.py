"""Fleet jobs: each takes ``(spark, data_dir)`` and reads the raw monthly report there.

``data_dir`` holds ``mobility_monthly_reports.parquet``. Reports run over the
cleaned panel; calibration and projections run over the validated panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kpiforge.operators import mobility as mob
from kpiforge.operators import quality
from kpiforge.operators.quality import DataContractError
from kpiforge.sources import tables
from kpiforge.sources.warehouse import Warehouse

PANEL_TABLE = "monthly_mobility"
VIEWS = ("monthly_mobility_view", "mobility_kpis", "monthly_summary")


def raw_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.mobility_monthly_reports(spark, data_dir)


def cleaned_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return mob.clean_monthly(raw_report(spark, data_dir))


def checked_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return mob.load_monthly_checked(cleaned_panel(spark, data_dir))


def mobility_clean_monthly(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Clean the raw report and replace the cleaned CSV file; return the panel."""
    panel = cleaned_panel(spark, data_dir)
    Warehouse(spark, root, "mobility").write_csv(panel, "monthly_cleaned")
    return panel


def mobility_load_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated cleaned panel; fails on missing columns, critical NULLs or repeated keys."""
    return checked_panel(spark, data_dir)


def mobility_ingest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the raw report in order, with type, row count and NULL count."""
    return quality.profile_schema(raw_report(spark, data_dir))


def mobility_raw_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape, NULLs per column and repeated rows of the raw report."""
    return mob.shape_report(raw_report(spark, data_dir))


def mobility_cleaned_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape, NULLs per column and remaining repeated rows of the cleaned panel."""
    return mob.shape_report(cleaned_panel(spark, data_dir))


def publish_views(warehouse: Warehouse, panel: DataFrame) -> None:
    warehouse.publish_view(VIEWS[0], mob.monthly_mobility(panel))
    warehouse.publish_view(VIEWS[1], mob.mobility_kpis(panel))
    warehouse.publish_view(VIEWS[2], mob.mobility_monthly_summary(panel))


def load_warehouse(panel: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace the documented panel table, publish the views, return load checks."""
    table = warehouse.save(mob.monthly_mobility(panel), PANEL_TABLE,
                           comment="Monthly fleet report by licence class, cleaned",
                           column_comments=mob.PANEL_COMMENTS)
    publish_views(warehouse, table)
    return mob.warehouse_checks(table, PANEL_TABLE)


def mobility_warehouse_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the cleaned panel into the warehouse table and return its checks."""
    return load_warehouse(cleaned_panel(spark, data_dir), Warehouse(spark, root, "mobility"))


def mobility_full_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Profile, clean, validate and load the report; return the cleaned panel.

    Months are checked first, so a report with a month that does not parse
    fails before anything is written. The reports are stored as tables.
    """
    raw = raw_report(spark, data_dir)
    bad = mob.bad_months(raw).limit(1).collect()
    if bad:
        raise DataContractError(f"month_year is not yyyy-mm: {bad[0]['month_year']!r}")
    warehouse = Warehouse(spark, root, "mobility")
    warehouse.save(quality.profile_schema(raw), "raw_profile", comment="Columns of the raw monthly report")
    warehouse.save(mob.shape_report(raw), "raw_quality", comment="Shape and missing values of the raw report")
    panel = mob.clean_monthly(raw)
    warehouse.write_csv(panel, "monthly_cleaned")
    warehouse.save(mob.shape_report(panel), "cleaned_validation", comment="Shape and missing values, cleaned")
    warehouse.save(mob.describe_panel(panel), "cleaned_statistics", comment="Statistics of numeric columns")
    warehouse.save(load_warehouse(panel, warehouse), "load_checks", comment="Counts of the loaded panel")
    return warehouse.table(PANEL_TABLE)


def mobility_kpis_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return mob.mobility_kpis(cleaned_panel(spark, data_dir))


def mobility_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return mob.mobility_monthly_summary(cleaned_panel(spark, data_dir))


def mobility_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return mob.mobility_overview(cleaned_panel(spark, data_dir))


def mobility_overall_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return mob.mobility_overall_kpis(cleaned_panel(spark, data_dir))


def trips_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return mob.trips_by_class(cleaned_panel(spark, data_dir))


def monthly_trip_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return mob.monthly_trip_trend(cleaned_panel(spark, data_dir))


def drivers_vs_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return mob.drivers_vs_vehicles(cleaned_panel(spark, data_dir))


def license_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return mob.license_class_counts(cleaned_panel(spark, data_dir))


def describe_mobility_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return mob.describe_panel(cleaned_panel(spark, data_dir))


def mobility_report_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """``n`` rows of the raw report as delivered; which ones is open."""
    return raw_report(spark, data_dir).limit(n)
