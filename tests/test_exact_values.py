"""Hand-worked values and guards. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from kpiforge.operators import changes, mobility, quality, retail_reports as rr
from kpiforge.operators.quality import DataContractError
from kpiforge.plans import mobility as mobility_jobs
from kpiforge.plans import planning as planning_jobs
from kpiforge.plans import retail as retail_jobs


def test_counts_on_an_empty_table_are_zero(spark):
    empty = spark.createDataFrame([], "a string")
    assert tuple(quality.null_counts(empty).first()) == (0, 0)
    assert quality.blank_counts(empty, ["a"]).first()[0] == 0


def test_spend_percentile_rounds_halves_up(spark):
    # 81 customers: the 24th lowest has 23 of 80 others below, 28.75 percent.
    day = dt.date(2024, 1, 1)
    totals = spark.createDataFrame([(f"c{n:02}", 1, Decimal(n), Decimal(0), day, day) for n in range(81)],
                                   "customer_name string, order_count long, total_spend decimal(22,2), total_profit decimal(22,2), "
                                   "first_order_date date, last_order_date date")
    found = {r.customer_name: r.spend_percentile for r in rr.segments_from_totals(totals).collect()}
    assert (found["c00"], found["c23"], found["c80"]) == (0.0, 28.8, 100.0)


def test_summary_divides_by_negative_totals(spark):
    panel = spark.createDataFrame([("2024-01", 10, -4, 0)], "month_year string, trips_per_day long, unique_vehicles long, unique_drivers long")
    for name in ("farebox_per_day", mobility.PERCENT_COLUMN, mobility.SHARED_COLUMN):
        panel = panel.withColumn(name, F.lit(1))
    row = mobility.mobility_monthly_summary(panel).first()
    assert (row.trips_per_vehicle, row.trips_per_driver) == (-2.5, None)


def test_colliding_renames_fail(spark):
    orders = spark.createDataFrame([("B-1",), ("B-2",)], "order_id string")
    none = changes.deletion_set(spark, None)
    with pytest.raises(DataContractError, match="one new id"):
        changes.cascade_changes(orders, orders, none, changes.rename_map(spark, {"B-1": "B-9", "B-2": "B-9"}))


def test_preview_shows_raw_rows(spark, data_root):
    path = f"{data_root}/odd"
    shown = mobility_jobs.mobility_report_preview(spark, path, 7)
    assert shown.count() == 7
    assert shown.exceptAll(mobility_jobs.raw_report(spark, path)).count() == 0


def test_fleet_calibration_is_worked_out_once(spark):
    # Two made-up years in which every December has twice the trips of other months.
    rows = [("Taxi", dt.date(2022 + at // 12, at % 12 + 1, 1), 200 if at % 12 == 11 else 100) for at in range(24)]
    panel = spark.createDataFrame(rows, "license_class string, month_year date, trips_per_day long")
    for name in ("farebox_per_day", "unique_drivers", "vehicles_per_day", "avg_minutes_per_trip", "avg_hours_per_day_per_vehicle", "trips_per_day_shared"):
        panel = panel.withColumn(name, F.lit(1))
    steps = planning_jobs.fleet_calibration(panel)[:4]
    for step, name in zip(steps, ("fleet-window", "fleet-trend", "fleet-season", "fleet-latest")):
        assert step.inputFiles() and all(name in file for file in step.inputFiles())
    index = {row.month: row.seasonal_index for row in steps[2].collect()}
    assert len(index) == 12 and sum(index.values()) == pytest.approx(12) and max(index, key=index.get) == 12


def test_each_guard_names_the_problem(spark, data_root):
    df = spark.createDataFrame([(1, "a"), (1, None)], "id int, name string")
    with pytest.raises(DataContractError, match="price"):
        quality.require_columns(df, ["id", "price"])
    with pytest.raises(DataContractError, match="violations"):
        quality.check_constraints(df, not_null=["name"], unique=["id"], fail=True).collect()
    with pytest.raises(DataContractError, match="violations"):
        retail_jobs.constraint_violations(spark, os.path.join(data_root, "odd"), fail=True).collect()
    orders = spark.createDataFrame([("B-1",), ("B-1",), ("B-2",)], "order_id string")
    lines = spark.createDataFrame([("B-2",), ("B-3",)], "order_id string")
    with pytest.raises(DataContractError, match="B-1"):
        planning_jobs.validated_order_lines(orders, lines)
    with pytest.raises(DataContractError, match="B-3"):
        planning_jobs.validated_order_lines(orders.distinct(), lines)
