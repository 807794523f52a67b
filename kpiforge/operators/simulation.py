"""Monte Carlo runs of the planning scenarios.

A run repeats a what-if projection with random draws in place of expected
values. A draw depends on the seed, the run and the row it belongs to, never
on partitions or on the number of runs, so reruns and recomputed tasks give
the same rows, and the first run can be computed alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.functions.draws import normal
from kpiforge.operators import planning as pl
from kpiforge.operators.timeseries import PRODUCT, SERIES

RUN = ["scenario", "run"]


def spread_out(rows: DataFrame) -> DataFrame:
    """The rows over all tasks: few and narrow as they are, each is about to become thousands."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def fleet_deviations() -> dict[str, Column]:
    """Standard deviation of each fleet lever: a share of its forecast or latest value, with a least value."""
    c = F.col
    return {"demand": F.greatest(F.lit(1.0), 0.045 * c("base")),
            "vehicles": F.greatest(F.lit(1.0), 0.025 * c("last_vehicles_per_day")),
            "drivers": F.greatest(F.lit(1.0), 0.02 * c("last_unique_drivers")),
            "minutes": F.greatest(F.lit(0.1), 0.025 * c("last_avg_minutes_per_trip"))}


def fleet_runs(rows: DataFrame, runs: int, seed: int) -> DataFrame:
    """The projection of :func:`planning.fleet_rows` in every run, with normal draws of demand, vehicles, drivers and minutes."""
    spread = fleet_deviations()
    drawn = {name: F.greatest(F.lit(least), mean + spread[name] * normal(
        F.lit(seed), F.lit(name), F.col("scenario"), F.col(SERIES), F.col("month_year"), F.col("run")))
        for name, (least, mean) in pl.fleet_levers().items()}
    every = spread_out(rows).withColumn("run", F.explode(F.sequence(F.lit(1), F.lit(runs))))
    return pl.fleet_state(every.withColumns(drawn), RUN)


LEDGER = ", ".join(["scenario string", *[f"{name} string" for name in PRODUCT], "run int, step int, month int", *[f"{name} double" for name in (
    "demand_units", "gross_units_sold", "lost_units", "ending_inventory", "replenishment_order", "returned_units")]])


def replay(product: tuple, runs: int, horizon: int, seed: int) -> pd.DataFrame:
    """All runs of one product under one scenario: the order-up-to rule over Poisson demand, with binomial returns."""
    steps = np.arange(horizon)
    index = np.array(product.season)
    demands, returns = (np.random.default_rng([seed, product.key % 2**64, part]) for part in range(2))
    mean = np.maximum(0.0, product.monthly * index[steps % 12] * (1 + product.demand_change))
    demand = demands.poisson(mean, (runs, horizon)).astype(float)
    sold, left, ordered = np.empty_like(demand), np.empty_like(demand), np.empty_like(demand)
    stock, order = np.full(runs, product.monthly * product.inventory_cover), np.zeros(runs)
    for step in steps:
        stock = stock + order
        sold[:, step] = np.minimum(stock, demand[:, step])
        stock = stock - sold[:, step]
        target = product.monthly * index[(step + 1) % 12] * product.inventory_cover
        order = np.maximum(0.0, (target - stock) * product.replenishment_multiplier)
        left[:, step], ordered[:, step] = stock, order
    returned = returns.binomial(np.floor(sold).astype(np.int64), min(1.0, max(0.0, product.return_rate)))
    return pd.DataFrame({
        "scenario": product.scenario, **{name: getattr(product, name) for name in PRODUCT},
        "run": np.repeat(np.arange(1, runs + 1), horizon), "step": np.tile(steps + 1, runs), "month": np.tile(steps % 12 + 1, runs),
        "demand_units": demand.ravel(), "gross_units_sold": sold.ravel(), "lost_units": (demand - sold).ravel(),
        "ending_inventory": left.ravel(), "replenishment_order": ordered.ravel(), "returned_units": returned.ravel().astype(float)})


def inventory_runs(baseline: DataFrame, season: DataFrame, policies: DataFrame, runs: int, seed: int, horizon: int = 12,
                   scenarios: list[str] | None = None) -> DataFrame:
    """The stock ledger of every run, scenario and product, with the units returned at each step.

    A task holds the runs of one product and scenario at a time.
    """
    months = season.groupBy(*PRODUCT).agg(F.sort_array(F.collect_list(F.struct("month", "season_index")))["season_index"].alias("season"))
    rows = pl.with_scenarios(baseline.select(*PRODUCT, "monthly").join(months, PRODUCT), policies, scenarios)

    def replayed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for product in batch.itertuples():
                yield replay(product, runs, horizon, seed)

    return spread_out(rows.withColumn("key", F.xxhash64("scenario", *PRODUCT))).mapInPandas(replayed, LEDGER)
