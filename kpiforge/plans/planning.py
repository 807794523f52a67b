"""Planning jobs: calibration, forecasts, what-if projections and backtests.

Each job takes ``(spark, data_dir)``. Retail planning reads the cleaned,
enriched order lines and ``retail_policies``; fleet planning reads the
validated panel and ``mobility_policies``. Calibration is computed once per
job and joined to every scenario.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiforge.operators import features, planning as pl, quality, simulation, timeseries as ts
from kpiforge.operators.quality import DataContractError
from kpiforge.plans import mobility as mobility_jobs
from kpiforge.plans import retail as retail_jobs
from kpiforge.session import stored
from kpiforge.sources import tables
from kpiforge.sources.warehouse import Warehouse

HORIZON = 12
TRAILING_ROWS = 36
RUNS, SEED = 500, 42


# ------------------------------------------------------------------ retail calibration

def retail_calibration(spark: SparkSession, data_dir: str, lines: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Seasonal base, product baseline and season index, from lines that are shuffled once to meet their orders.

    ``lines`` are those with their order date, where the caller has them already.
    """
    lines = retail_jobs.lines_of_orders(spark, data_dir) if lines is None else lines
    base = stored(ts.seasonal_base(lines), "seasonal_base")
    baseline = ts.product_baseline(base)
    season = ts.demand_season_index(base, baseline)
    return base, baseline, season


def product_seasonal_base(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail_calibration(spark, data_dir)[0]


def product_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail_calibration(spark, data_dir)[1]


def demand_season_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail_calibration(spark, data_dir)[2]


def seasonal_demand_forecast(spark: SparkSession, data_dir: str, horizon: int = HORIZON) -> DataFrame:
    _, baseline, season = retail_calibration(spark, data_dir)
    return pl.seasonal_demand_forecast(baseline, season, tables.retail_policies(spark, data_dir), horizon)


def _ledger(spark, data_dir, horizon=HORIZON, scenarios=None):
    base, baseline, season = retail_calibration(spark, data_dir)
    policies = tables.retail_policies(spark, data_dir)
    ledger = pl.inventory_backtest(base, baseline, season, policies, horizon, scenarios)
    return base, baseline, policies, ledger


def inventory_backtest(spark: SparkSession, data_dir: str, horizon: int = HORIZON) -> DataFrame:
    return _ledger(spark, data_dir, horizon)[3]


def unit_economics(spark: SparkSession, data_dir: str, horizon: int = HORIZON) -> DataFrame:
    _, baseline, policies, ledger = _ledger(spark, data_dir, horizon)
    return pl.unit_economics(ledger, baseline, policies)


def inventory_kpis(spark: SparkSession, data_dir: str, horizon: int = HORIZON) -> DataFrame:
    base, baseline, policies, ledger = _ledger(spark, data_dir, horizon)
    return pl.inventory_kpis(pl.ledger_economics(ledger, baseline, policies), base)


def distribution_summary(spark: SparkSession, data_dir: str, horizon: int = HORIZON) -> DataFrame:
    """Spread of per-product inventory KPIs within each scenario."""
    base, baseline, policies, ledger = _ledger(spark, data_dir, horizon)
    per_product = pl.inventory_kpis(pl.ledger_economics(ledger, baseline, policies), base, by=["scenario", *ts.PRODUCT])
    return pl.distribution_summary(per_product, ["scenario"], pl.INVENTORY_METRICS)


def inventory_policy_grid(spark: SparkSession, data_dir: str, horizon: int = HORIZON) -> DataFrame:
    """Inventory KPIs of every product under every pair of stock cover and replenishment level, the most profitable one marked."""
    base, baseline, season = retail_calibration(spark, data_dir)
    grid = pl.policy_grid(tables.retail_policies(spark, data_dir))
    ledger = pl.inventory_backtest(base, baseline, season, grid, horizon)
    kpis = pl.inventory_kpis(pl.ledger_economics(ledger, baseline, grid), base, by=["scenario", *ts.PRODUCT])
    named = kpis.join(grid.select("scenario", "inventory_cover", "replenishment_multiplier"), "scenario")
    return pl.chosen_policy(named).select(*ts.PRODUCT, "inventory_cover", "replenishment_multiplier", *pl.INVENTORY_METRICS, "chosen")


# ------------------------------------------------------------------ fleet calibration

def fleet_calibration(panel: DataFrame, n: int = TRAILING_ROWS):
    """Trailing window, trend, seasonal index, latest rows and ratios.

    All but the ratios are stored. Later steps read each of them several times, and
    a task that works them out anew holds the memory of all their sorts at once.
    """
    window = stored(ts.trailing_window(panel, n), "fleet-window")
    trend = stored(ts.log_trend(window), "fleet-trend")
    season = stored(ts.seasonal_index(window, trend, panel), "fleet-season")
    latest = stored(ts.latest_rows(panel), "fleet-latest")
    ratios = ts.latest_ratios(panel)
    return window, trend, season, latest, ratios


def trailing_series_window(spark: SparkSession, data_dir: str, n: int = TRAILING_ROWS) -> DataFrame:
    return ts.trailing_window(mobility_jobs.checked_panel(spark, data_dir), n)


def series_log_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet_calibration(mobility_jobs.checked_panel(spark, data_dir))[1]


def series_seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet_calibration(mobility_jobs.checked_panel(spark, data_dir))[2]


def latest_series_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.latest_ratios(mobility_jobs.checked_panel(spark, data_dir))


def fleet_exception_months(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Recent months of each fleet series in which trips were far from what its trend and season lead to expect."""
    panel = stored_panel(spark, data_dir)
    window, trend, season, _, _ = fleet_calibration(panel)
    return ts.exception_months(window, trend, season, panel, threshold)


def stored_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated fleet panel, parsed and checked once for all the steps that read it."""
    return stored(mobility_jobs.checked_panel(spark, data_dir), "fleet-panel")


def trend_forecast(spark: SparkSession, data_dir: str, horizon: int = HORIZON) -> DataFrame:
    _, trend, season, latest, _ = fleet_calibration(stored_panel(spark, data_dir))
    return pl.trend_forecast(latest, trend, season, horizon)


def held_out_forecasts(panel: DataFrame, months: int = HORIZON) -> tuple[DataFrame, DataFrame]:
    """Training rows, and forecast beside actual trips for the rows in the last ``months`` months of each series.

    Everything a forecast uses comes from the series' earlier rows. Series
    without any have no forecast; months without a row are not forecast.
    """
    ends = ts.latest_rows(panel).select(ts.SERIES, F.add_months("last_month_year", -months).alias("training_end"))
    split = panel.join(ends, ts.SERIES)
    training = split.where("month_year <= training_end").drop("training_end")
    _, trend, season, latest, _ = fleet_calibration(training)
    held = (split.where("month_year > training_end").join(latest.select(ts.SERIES, "last_month_year"), ts.SERIES)
            .select(ts.SERIES, "month_year", "trips_per_day", F.months_between("month_year", "last_month_year").cast("int").alias("step")))
    forecasts = pl.forecast_steps(held.select(ts.SERIES, "step"), latest, trend, season)
    return training, held.join(forecasts.drop("month_year"), [ts.SERIES, "step"])


def series_forecast_backtest(spark: SparkSession, data_dir: str, months: int = HORIZON, root: str | None = None) -> DataFrame:
    """How far the trend forecast was off in the last months of each fleet series.

    The forecast and actual trips of each held-out month are kept as table ``held_out_forecasts``.
    """
    training, forecasts = held_out_forecasts(stored_panel(spark, data_dir), months)
    forecasts = Warehouse(spark, root, "planning").save(forecasts, "held_out_forecasts")
    return (training.groupBy(ts.SERIES).agg(F.count("*").alias("training_rows")).join(pl.forecast_errors(forecasts), ts.SERIES)
            .select(ts.SERIES, "training_rows", "held_out_rows", "mae", "bias", "wape_pct"))


def _capacity(spark, data_dir, horizon=HORIZON, scenarios=None):
    panel = stored_panel(spark, data_dir)
    _, trend, season, latest, ratios = fleet_calibration(panel)
    forecast = pl.trend_forecast(latest, trend, season, horizon)
    return panel, pl.capacity_what_if(forecast, latest, ratios, tables.mobility_policies(spark, data_dir), scenarios)


def capacity_what_if(spark: SparkSession, data_dir: str, horizon: int = HORIZON) -> DataFrame:
    return _capacity(spark, data_dir, horizon)[1]


def service_kpis(spark: SparkSession, data_dir: str, horizon: int = HORIZON) -> DataFrame:
    return pl.service_kpis(_capacity(spark, data_dir, horizon)[1], horizon)


# ------------------------------------------------------------------ manifests and whole jobs

MANIFEST_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()), T.StructField("source_rows", T.LongType()),
    T.StructField("distinct_orders", T.LongType()), T.StructField("first_month", T.DateType()),
    T.StructField("last_month", T.DateType()), T.StructField("horizon", T.IntegerType()),
    T.StructField("scenarios", T.ArrayType(T.StringType())),
])


def retail_manifest(lines: DataFrame, horizon: int, scenarios: list[str]) -> DataFrame:
    """One record: rows and distinct orders of the lines that have a cleaned order, horizon and scenarios."""
    return lines.agg(F.count(F.lit(1)).alias("source_rows"), F.count_distinct("order_id").alias("distinct_orders")) \
        .select(F.lit("retail").alias("dataset"), "source_rows", "distinct_orders",
                F.lit(None).cast("date").alias("first_month"), F.lit(None).cast("date").alias("last_month"),
                F.lit(horizon).alias("horizon"),
                F.array(*[F.lit(s) for s in scenarios]).cast("array<string>").alias("scenarios"))


def mobility_manifest(panel: DataFrame, horizon: int, scenarios: list[str]) -> DataFrame:
    """One record: panel rows, first and last month, horizon and scenarios."""
    return panel.agg(F.count(F.lit(1)).alias("source_rows"), F.min("month_year").alias("first_month"),
                     F.max("month_year").alias("last_month")) \
        .select(F.lit("mobility").alias("dataset"), "source_rows", F.lit(None).cast("bigint").alias("distinct_orders"),
                "first_month", "last_month", F.lit(horizon).alias("horizon"),
                F.array(*[F.lit(s) for s in scenarios]).cast("array<string>").alias("scenarios"))


def _names(policies: DataFrame, scenarios: list[str] | None) -> list[str]:
    """Names of the chosen scenarios; fails on one that has no policy."""
    return pl.scenario_names(pl.chosen_policies(policies, scenarios), scenarios)


def source_manifest(spark: SparkSession, data_dir: str, horizon: int = HORIZON,
                    retail_scenarios: list[str] | None = None, mobility_scenarios: list[str] | None = None,
                    root: str | None = None) -> DataFrame:
    """One manifest record per planning input, also written as JSON files."""
    retail = retail_manifest(retail_jobs.lines_of_orders(spark, data_dir), horizon,
                             _names(tables.retail_policies(spark, data_dir), retail_scenarios))
    mobility = mobility_manifest(mobility_jobs.checked_panel(spark, data_dir), horizon,
                                 _names(tables.mobility_policies(spark, data_dir), mobility_scenarios))
    warehouse = Warehouse(spark, root, "planning")
    warehouse.write_json(retail, "retail_manifest")
    warehouse.write_json(mobility, "mobility_manifest")
    return retail.unionByName(mobility)


def check_order_lines(orders: DataFrame, details: DataFrame) -> None:
    """Fail when an order id repeats or a line has no order (one aggregation of ids each, a single row to the driver)."""
    repeated = quality.duplicate_keys(orders, ["order_id"]).limit(1).collect()
    if repeated:
        raise DataContractError(f"order id seen twice: {repeated[0]['order_id']!r}")
    orphan = details.select("order_id").distinct().join(orders.select("order_id"), "order_id", "left_anti").limit(1).collect()
    if orphan:
        raise DataContractError(f"line without an order: {orphan[0]['order_id']!r}")


def validated_order_lines(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Lines joined to their orders, after :func:`check_order_lines`."""
    check_order_lines(orders, details)
    return features.order_lines(orders, details)


def retail_inventory_scenarios(spark: SparkSession, data_dir: str, horizon: int = HORIZON,
                               scenarios: list[str] | None = None, root: str | None = None) -> DataFrame:
    """Whole retail what-if job: checks, calibration, ledger, KPIs and files.

    The cleaned tables are written first and the rest reads them back, so
    every step starts from stored data rather than re-running the cleaning.
    Lines are stored with the date of their order, so they meet it only once.
    """
    warehouse = Warehouse(spark, root, "planning")
    headers, raw_lines = retail_jobs.raw_inputs(spark, data_dir)
    stamp = retail_jobs.source_load_time(spark, data_dir)
    from kpiforge.operators import retail_cleaning as rc
    orders = warehouse.save(rc.clean_orders(headers, stamp), "scenario_orders")
    lines = warehouse.save(rc.clean_details(raw_lines, orders, stamp, order_columns=("order_date",)), "scenario_details")
    check_order_lines(orders, lines)
    policies = tables.retail_policies(spark, data_dir)
    base = warehouse.save(ts.seasonal_base(lines), "seasonal_base")
    baseline = ts.product_baseline(base)
    season = ts.demand_season_index(base, baseline)
    ledger = warehouse.save(pl.inventory_backtest(base, baseline, season, policies, horizon, scenarios),
                            "inventory_ledger")
    rows = pl.ledger_economics(ledger, baseline, policies)
    kpis = warehouse.save(pl.inventory_kpis(rows, base), "inventory_kpis")
    per_product = pl.inventory_kpis(rows, base, by=["scenario", *ts.PRODUCT])
    warehouse.write_csv(rows, "inventory_ledger")
    warehouse.write_csv(kpis, "inventory_kpis")
    warehouse.write_csv(pl.distribution_summary(per_product, ["scenario"], pl.INVENTORY_METRICS),
                        "inventory_distribution")
    warehouse.write_json(retail_manifest(lines, horizon, pl.scenario_names(policies, scenarios)), "retail_manifest")
    return kpis


def mobility_capacity_scenarios(spark: SparkSession, data_dir: str, horizon: int = HORIZON,
                                scenarios: list[str] | None = None, root: str | None = None) -> DataFrame:
    """Whole fleet what-if job: validated panel, calibration once, forecast,
    capacity projection, service KPIs and files."""
    warehouse = Warehouse(spark, root, "planning")
    panel = warehouse.save(mobility_jobs.checked_panel(spark, data_dir), "validated_panel")
    policies = tables.mobility_policies(spark, data_dir)
    _, trend, season, latest, ratios = fleet_calibration(panel)
    forecast = pl.trend_forecast(latest, trend, season, horizon)
    state = warehouse.save(pl.capacity_what_if(forecast, latest, ratios, policies, scenarios), "capacity_state")
    kpis = warehouse.save(pl.service_kpis(state, horizon), "service_kpis")
    warehouse.write_csv(state, "capacity_state")
    warehouse.write_csv(kpis, "service_kpis")
    warehouse.write_json(mobility_manifest(panel, horizon, pl.scenario_names(policies, scenarios)),
                         "mobility_manifest")
    return kpis


def write_runs(warehouse: Warehouse, name: str, kpis: DataFrame, metrics: list[str], first: DataFrame, record: DataFrame) -> DataFrame:
    """Write the KPIs of every run, their spread, the months of the first run and the record of a simulation; return the spread."""
    kpis = warehouse.save(kpis, f"{name}_runs")
    summary = warehouse.save(pl.distribution_summary(kpis, ["scenario"], metrics), f"{name}_summary")
    warehouse.write_csv(kpis, f"{name}_runs")
    warehouse.write_csv(summary, f"{name}_summary")
    warehouse.write_csv(first, f"{name}_first_run")
    warehouse.write_json(record, f"{name}_record")
    return summary


def simulation_record(manifest: DataFrame, policies: DataFrame, runs: int, seed: int) -> DataFrame:
    """The manifest of a simulation's input, with its runs, its seed and the policy rows it used."""
    used = policies.agg(F.sort_array(F.collect_list(F.struct(*policies.columns))).alias("policies"))
    return manifest.crossJoin(used).withColumns({"runs": F.lit(runs), "seed": F.lit(seed)})


def mobility_scenario_simulation(spark: SparkSession, data_dir: str, runs: int = RUNS, horizon: int = HORIZON, seed: int = SEED,
                                 scenarios: list[str] | None = None, root: str | None = None) -> DataFrame:
    """How far the service KPIs of each fleet scenario vary by chance, over many runs of the capacity projection."""
    panel = stored_panel(spark, data_dir)
    policies = pl.chosen_policies(tables.mobility_policies(spark, data_dir), scenarios)
    _, trend, season, latest, ratios = fleet_calibration(panel)
    rows = stored(pl.fleet_rows(pl.trend_forecast(latest, trend, season, horizon), latest, ratios, policies), "fleet-rows")
    kpis = pl.service_kpis(simulation.fleet_runs(rows, runs, seed), horizon, by=simulation.RUN)
    manifest = mobility_manifest(panel, horizon, pl.scenario_names(policies))
    return write_runs(Warehouse(spark, root, "planning"), "fleet_simulation", kpis, pl.SERVICE_METRICS,
                      simulation.fleet_runs(rows, 1, seed), simulation_record(manifest, policies, runs, seed))


def retail_scenario_simulation(spark: SparkSession, data_dir: str, runs: int = RUNS, horizon: int = HORIZON, seed: int = SEED,
                               scenarios: list[str] | None = None, root: str | None = None) -> DataFrame:
    """How far the inventory KPIs of each retail scenario vary by chance, over many runs of the stock ledger."""
    policies = pl.chosen_policies(tables.retail_policies(spark, data_dir), scenarios)
    # Calibration and record both read the lines, which are stored with the date of their order.
    lines = stored(retail_jobs.lines_of_orders(spark, data_dir).select("order_id", *ts.PRODUCT, "order_date", "quantity", "amount", "profit"), "order-lines")
    base, baseline, season = retail_calibration(spark, data_dir, lines)

    def ledger(runs: int) -> DataFrame:
        return pl.ledger_economics(simulation.inventory_runs(baseline, season, policies, runs, seed, horizon), baseline, policies)

    kpis = pl.inventory_kpis(ledger(runs), base, by=simulation.RUN)
    manifest = retail_manifest(lines, horizon, pl.scenario_names(policies))
    return write_runs(Warehouse(spark, root, "planning"), "inventory_simulation", kpis, pl.INVENTORY_METRICS,
                      ledger(1), simulation_record(manifest, policies, runs, seed))


def manifest_json(df: DataFrame) -> list[dict]:
    """Manifest records as plain dictionaries (a handful of rows)."""
    return [json.loads(r[0]) for r in df.select(F.to_json(F.struct(*df.columns))).collect()]
