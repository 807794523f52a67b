"""Monte Carlo runs against the expected values of their draws, their laws and their files."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from kpiforge.functions.draws import normal, uniform
from kpiforge.operators import simulation
from kpiforge.plans import planning
from kpiforge.sources import tables


def test_draws_have_their_distribution(spark):
    drawn = spark.range(200_000).select(uniform(F.lit(1), F.col("id")).alias("u"), normal(F.lit(1), F.col("id")).alias("n"),
                                        normal(F.lit(2), F.col("id")).alias("other")).toPandas()
    assert 0 < drawn.u.min() < 1e-4 and 1 - 1e-4 < drawn.u.max() < 1
    assert np.allclose([drawn.u.mean(), drawn.n.mean(), drawn.n.std(), (drawn.n.abs() > 1.96).mean()], [0.5, 0, 1, 0.05], atol=0.01)
    assert abs(np.corrcoef(drawn.n, drawn.other)[0, 1]) < 0.01


@pytest.fixture(scope="module")
def path(data_root):
    return os.path.join(data_root, "sf0.001")


def spread(df):
    return {(row.scenario, row.metric): row for row in df.collect()}


def test_fleet_runs_vary_around_the_projection(spark, path, tmp_path):
    found = spread(planning.mobility_scenario_simulation(spark, path, runs=60, root=str(tmp_path)))
    expected = planning.service_kpis(spark, path).collect()
    assert len(found) == 9 * len(expected)
    for row in expected:
        vehicles = found[row.scenario, "active_vehicles_per_day_mean"]
        assert vehicles.p05 < vehicles.mean < vehicles.p95
        # Fleets of a few vehicles are held at one or more, which lifts the mean a little.
        assert vehicles.mean == pytest.approx(row.active_vehicles_per_day_mean, rel=0.05)
    again = spread(planning.mobility_scenario_simulation(spark, path, runs=60, root=str(tmp_path)))
    assert all(again[key].mean == pytest.approx(row.mean, rel=1e-9) for key, row in found.items())
    record = spark.read.json(f"{tmp_path}/planning/files/fleet_simulation_record").first()
    assert (record.runs, record.seed, record.horizon, len(record.policies)) == (60, 42, 12, len(expected))
    first = spark.read.option("header", True).csv(f"{tmp_path}/planning/files/fleet_simulation_first_run")
    assert first.select("run").distinct().count() == 1 and first.count() > 0


def test_inventory_runs_keep_the_laws_of_the_ledger(spark, path):
    _, baseline, season = planning.retail_calibration(spark, path)
    policies = tables.retail_policies(spark, path)
    many = simulation.inventory_runs(baseline, season, policies, 200, 7).toPandas()
    assert np.allclose(many.gross_units_sold + many.lost_units, many.demand_units)
    assert (many.ending_inventory >= 0).all() and (many.returned_units <= many.gross_units_sold).all()
    # Demand is drawn around the seasonal forecast.
    forecast = planning.seasonal_demand_forecast(spark, path).toPandas()
    means = many.groupby(["scenario", "category", "sub_category", "step"]).demand_units.mean().rename("drawn").reset_index()
    both = forecast.merge(means)
    assert len(both) == len(forecast)
    assert (abs(both.drawn - both.expected_units) <= 6 * np.sqrt(both.expected_units / 200)).all()
    # The first run is the same however many follow it.
    order = ["scenario", "category", "sub_category", "step"]
    alone = simulation.inventory_runs(baseline, season, policies, 1, 7).toPandas().sort_values(order, ignore_index=True)
    assert alone.equals(many[many.run == 1].sort_values(order, ignore_index=True))


def test_retail_simulation(spark, path, tmp_path):
    found = spread(planning.retail_scenario_simulation(spark, path, runs=30, scenarios=["baseline", "stress"], root=str(tmp_path)))
    assert len(found) == 16 and all(row.p05 <= row.mean <= row.p95 for row in found.values())
    assert found["stress", "fill_rate_pct"].mean < found["baseline", "fill_rate_pct"].mean
    runs = spark.read.option("header", True).csv(f"{tmp_path}/planning/files/inventory_simulation_runs")
    assert runs.count() == 60
