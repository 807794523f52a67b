"""Readers for the raw input tables, stored as Parquet files named after the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_HEADER_TEXT = ["order_id", "order_date", "customer_name", "state", "city"]
ORDER_LINE_TEXT = ["order_id", "amount", "profit", "quantity", "category", "sub_category", "payment_mode"]

MOBILITY_REPORT_COLUMNS = [
    "month_year", "license_class", "trips_per_day", "farebox_per_day", "unique_drivers",
    "unique_vehicles", "vehicles_per_day", "avg_days_vehicles_on_road",
    "avg_hours_per_day_per_vehicle", "avg_days_drivers_on_road", "avg_hours_per_day_per_driver",
    "avg_minutes_per_trip", "percent_of_trips_paid_with_credit_card", "trips_per_day_shared",
]

RETAIL_POLICY_COLUMNS = ["scenario", "demand_change", "inventory_cover", "price_change",
                         "return_rate", "replenishment_multiplier"]
MOBILITY_POLICY_COLUMNS = ["scenario", "demand_change", "active_vehicle_change", "driver_supply_change",
                           "trip_time_change", "productivity_change", "shared_trip_change",
                           "emission_factor_change"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def raw_order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order header export: five text columns bound by position, plus loaded_date."""
    return read_table(spark, data_dir, "raw_order_headers").select(*ORDER_HEADER_TEXT, "loaded_date")


def raw_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order line export: seven text columns bound by position, plus loaded_date."""
    return read_table(spark, data_dir, "raw_order_lines").select(*ORDER_LINE_TEXT, "loaded_date")


def mobility_monthly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly fleet report as published, every value as text."""
    return read_table(spark, data_dir, "mobility_monthly_reports")


def retail_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_policies").select(*RETAIL_POLICY_COLUMNS)


def mobility_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mobility_policies").select(*MOBILITY_POLICY_COLUMNS)
