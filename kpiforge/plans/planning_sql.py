"""Reference SQL (DuckDB dialect) stating what the planning jobs return.

The statements read the raw tables, registered as views under their own
names, and rebuild the cleaned lines and the cleaned panel with the shared
CTEs of the retail and fleet SQL. The stock ledger is a recursive CTE, an
independent statement of the month-by-month order-up-to rule.
"""

from __future__ import annotations

from kpiforge.plans.mobility_sql import PANEL_CTE
from kpiforge.plans.retail_sql import CLEANED_CTES

HORIZON = 12
TRAILING_ROWS = 36

# Dense product-by-month table, baseline and season index.
_CALIBRATION = f""",
_obs AS (
  SELECT category, sub_category, CAST(month(order_date) AS INTEGER) AS month,
         CAST(sum(quantity) AS BIGINT) AS quantity, sum(amount) AS sales, sum(profit) AS profit
  FROM lines GROUP BY ALL
), _dense AS (
  SELECT p.category, p.sub_category, m.month, coalesce(o.quantity, 0) AS quantity,
         coalesce(o.sales, 0) AS sales, coalesce(o.profit, 0) AS profit
  FROM (SELECT DISTINCT category, sub_category FROM _obs) p
  CROSS JOIN (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13)) m
  LEFT JOIN _obs o USING (category, sub_category, month)
), _raw AS (
  SELECT *, CASE WHEN quantity > 0 THEN CAST(sales AS DOUBLE) / quantity END AS _asp,
         CASE WHEN quantity > 0 THEN CAST(sales - profit AS DOUBLE) / quantity END AS _cost
  FROM _dense
), _fill AS (
  SELECT sub_category, median(_asp) FILTER (WHERE _asp > 0) AS asp_fill,
         median(_cost) FILTER (WHERE _cost > 0) AS cost_fill
  FROM _raw GROUP BY sub_category
), base AS (
  SELECT category, sub_category, month, quantity, sales, profit,
         coalesce(_asp, asp_fill, 0.0) AS asp, coalesce(_cost, cost_fill, 0.0) AS unit_cost
  FROM _raw JOIN _fill USING (sub_category)
), baseline AS (
  SELECT category, sub_category, greatest(0.2, avg(quantity)) AS monthly,
         median(asp) FILTER (WHERE asp > 0) AS asp, median(unit_cost) FILTER (WHERE unit_cost >= 0) AS cost
  FROM base GROUP BY category, sub_category
), season AS (
  SELECT b.category, b.sub_category, b.month,
         least(3.0, greatest(0.25, CASE WHEN b.quantity / l.monthly = 0 THEN 0.35 ELSE b.quantity / l.monthly END))
           AS season_index
  FROM base b JOIN baseline l USING (category, sub_category)
)"""

_RETAIL = CLEANED_CTES + _CALIBRATION

PRODUCT_SEASONAL_BASE = _RETAIL + "\nSELECT * FROM base"

PRODUCT_BASELINE = _RETAIL + "\nSELECT * FROM baseline"

DEMAND_SEASON_INDEX = _RETAIL + "\nSELECT * FROM season"

SEASONAL_DEMAND_FORECAST = _RETAIL + f"""
SELECT p.scenario, b.category, b.sub_category, s.step, CAST((s.step - 1) % 12 + 1 AS INTEGER) AS month,
       b.monthly * si.season_index * (1 + p.demand_change) AS expected_units
FROM baseline b
CROSS JOIN (SELECT CAST(range AS INTEGER) AS step FROM range(1, {HORIZON + 1})) s
CROSS JOIN retail_policies p
LEFT JOIN season si ON si.category = b.category AND si.sub_category = b.sub_category
                   AND si.month = (s.step - 1) % 12 + 1"""

# Month-by-month stock ledger: receive last order, sell, then order up to
# next month's target.
_LEDGER = f""",
ledger_run AS (
  SELECT p.scenario, b.category, b.sub_category, 0 AS step, 0 AS month,
         CAST(NULL AS DOUBLE) AS demand_units, CAST(NULL AS DOUBLE) AS gross_units_sold,
         CAST(NULL AS DOUBLE) AS lost_units, b.monthly * p.inventory_cover AS ending_inventory,
         CAST(0.0 AS DOUBLE) AS replenishment_order
  FROM baseline b CROSS JOIN retail_policies p
  UNION ALL
  SELECT scenario, category, sub_category, step, month, demand_units, sold, demand_units - sold,
         on_hand - sold,
         greatest(0.0, (monthly * next_index * inventory_cover - (on_hand - sold)) * replenishment_multiplier)
  FROM (
    SELECT r.scenario, r.category, r.sub_category, r.step + 1 AS step, r.step % 12 + 1 AS month,
           sb.quantity * (1 + p.demand_change) AS demand_units,
           r.ending_inventory + r.replenishment_order AS on_hand,
           least(r.ending_inventory + r.replenishment_order, sb.quantity * (1 + p.demand_change)) AS sold,
           b.monthly, p.inventory_cover, p.replenishment_multiplier, nx.season_index AS next_index
    FROM ledger_run r
    JOIN retail_policies p ON p.scenario = r.scenario
    JOIN baseline b ON b.category = r.category AND b.sub_category = r.sub_category
    JOIN base sb ON sb.category = r.category AND sb.sub_category = r.sub_category AND sb.month = r.step % 12 + 1
    JOIN season nx ON nx.category = r.category AND nx.sub_category = r.sub_category
                  AND nx.month = (r.step % 12 + 1) % 12 + 1
    WHERE r.step < {HORIZON}
  )
), ledger AS (
  SELECT scenario, category, sub_category, CAST(step AS INTEGER) AS step, CAST(month AS INTEGER) AS month,
         demand_units, gross_units_sold, lost_units, ending_inventory, replenishment_order
  FROM ledger_run WHERE step > 0
), economics AS (
  SELECT scenario, category, sub_category, step, returned_units, net_units,
         net_units * price AS revenue, gross_units_sold * cost AS cogs,
         0.08 * returned_units * price AS return_handling_cost,
         net_units * price - gross_units_sold * cost - 0.08 * returned_units * price AS profit
  FROM (
    SELECT l.scenario, l.category, l.sub_category, l.step, l.gross_units_sold,
           floor(l.gross_units_sold) * p.return_rate AS returned_units,
           l.gross_units_sold - floor(l.gross_units_sold) * p.return_rate AS net_units,
           b.asp * (1 + p.price_change) AS price, b.cost
    FROM ledger l JOIN retail_policies p USING (scenario) JOIN baseline b USING (category, sub_category)
  )
), ledger_money AS (
  SELECT * FROM ledger JOIN economics USING (scenario, category, sub_category, step)
)"""

_LEDGER_SQL = "WITH RECURSIVE " + _RETAIL[len("WITH "):] + _LEDGER


def _inventory_kpis(by: str) -> str:
    return f"""SELECT {by}, sum(revenue) AS revenue, sum(profit) AS profit, sum(gross_units_sold) AS units_sold,
  sum(lost_units) AS lost_units,
  100 * sum(gross_units_sold) / greatest(sum(demand_units), 1.0) AS fill_rate_pct,
  100 * sum(returned_units) / greatest(sum(gross_units_sold), 1.0) AS return_rate_pct,
  avg(ending_inventory) AS avg_inventory,
  sum(cogs) / greatest(avg(ending_inventory) * (SELECT avg(unit_cost) FROM base), 1.0) AS inventory_turns
FROM ledger_money GROUP BY {by}"""


INVENTORY_BACKTEST = _LEDGER_SQL + "\nSELECT * FROM ledger"

UNIT_ECONOMICS = _LEDGER_SQL + "\nSELECT * FROM economics"

INVENTORY_KPIS = _LEDGER_SQL + "\n" + _inventory_kpis("scenario")

# The same ledger under every pair of inventory cover and replenishment multiplier, all else being equal.
INVENTORY_POLICY_GRID = _LEDGER_SQL.replace("WITH RECURSIVE ", """WITH RECURSIVE retail_policies AS (
  SELECT inventory_cover || '/' || replenishment_multiplier AS scenario, 0.0::DOUBLE AS demand_change, inventory_cover,
         0.0::DOUBLE AS price_change, 0.05::DOUBLE AS return_rate, replenishment_multiplier
  FROM (SELECT DISTINCT inventory_cover FROM main.retail_policies)
  CROSS JOIN (SELECT DISTINCT replenishment_multiplier FROM main.retail_policies)
), """, 1) + f"""
SELECT category, sub_category, inventory_cover, replenishment_multiplier, revenue, profit, units_sold, lost_units,
  fill_rate_pct, return_rate_pct, avg_inventory, inventory_turns,
  row_number() OVER (PARTITION BY category, sub_category
                     ORDER BY round(profit, 2) DESC NULLS LAST, inventory_cover, replenishment_multiplier) = 1 AS chosen
FROM ({_inventory_kpis("scenario, category, sub_category")}) JOIN retail_policies USING (scenario)"""

_METRICS = ["revenue", "profit", "units_sold", "lost_units", "fill_rate_pct", "return_rate_pct",
            "avg_inventory", "inventory_turns"]

DISTRIBUTION_SUMMARY = _LEDGER_SQL + f""",
per_product AS ({_inventory_kpis("scenario, category, sub_category")}),
stacked AS (
  {" UNION ALL ".join(f"SELECT scenario, '{m}' AS metric, CAST({m} AS DOUBLE) AS v FROM per_product"
                      for m in _METRICS)}
)
SELECT scenario, metric, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std,
       quantile_cont(v, 0.05) AS p05, quantile_cont(v, 0.95) AS p95
FROM stacked GROUP BY scenario, metric"""

# ------------------------------------------------------------------ fleet

_FLEET = PANEL_CTE + f""", window_rows AS (
  SELECT license_class, month_year, trips_per_day,
         CAST(least(n, {TRAILING_ROWS}) - rn AS INTEGER) AS x, rn = 1 AS is_latest
  FROM (SELECT *, row_number() OVER (PARTITION BY license_class ORDER BY month_year DESC) AS rn,
               count(*) OVER (PARTITION BY license_class) AS n FROM panel)
  WHERE rn <= {TRAILING_ROWS}
), trend AS (
  SELECT license_class, CAST(count(*) AS INTEGER) AS row_count,
         CASE WHEN count(*) > 2 THEN regr_slope(ln(1 + trips_per_day), x) END AS raw_slope,
         CASE WHEN count(*) > 2 THEN regr_intercept(ln(1 + trips_per_day), x) END AS intercept,
         CASE WHEN count(*) > 2 THEN least(0.025, greatest(-0.025, regr_slope(ln(1 + trips_per_day), x)))
              ELSE 0.0 END AS slope
  FROM window_rows GROUP BY license_class
), _month_ratio AS (
  SELECT w.license_class, CAST(month(w.month_year) AS INTEGER) AS month,
         avg(w.trips_per_day / greatest(CASE WHEN t.row_count > 2 THEN exp(t.intercept + t.raw_slope * w.x) - 1
                                             ELSE m.mean_trips END, 1.0)) AS r
  FROM window_rows w JOIN trend t USING (license_class)
  JOIN (SELECT license_class, avg(trips_per_day) AS mean_trips FROM panel GROUP BY license_class) m
    USING (license_class)
  GROUP BY ALL
), season AS (
  SELECT license_class, month, r / avg(r) OVER (PARTITION BY license_class) AS seasonal_index FROM _month_ratio
), latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY license_class ORDER BY month_year DESC) AS rn
                 FROM panel) WHERE rn = 1
), ratios AS (
  SELECT license_class, month_year AS last_month,
         CAST(trips_per_day AS DOUBLE) / greatest(vehicles_per_day, 1) AS tpv,
         CASE WHEN farebox_per_day IS NOT NULL AND trips_per_day > 0
              THEN CAST(farebox_per_day AS DOUBLE) / trips_per_day END AS fare_per_trip,
         CASE WHEN trips_per_day_shared IS NOT NULL AND trips_per_day > 0
              THEN CAST(trips_per_day_shared AS DOUBLE) / trips_per_day ELSE 0.0 END AS shared
  FROM latest
), forecast AS (
  SELECT l.license_class, s.step, CAST(l.month_year + to_months(s.step) AS DATE) AS month_year,
         l.trips_per_day * exp(t.slope * s.step) * coalesce(si.seasonal_index, 1.0) AS base
  FROM latest l JOIN trend t USING (license_class)
  CROSS JOIN (SELECT CAST(range AS INTEGER) AS step FROM range(1, {HORIZON + 1})) s
  LEFT JOIN season si ON si.license_class = l.license_class
                     AND si.month = month(l.month_year + to_months(s.step))
), _levers AS (
  SELECT p.scenario, f.license_class, f.month_year, l.avg_minutes_per_trip AS last_minutes,
         l.unique_drivers AS last_drivers, l.avg_hours_per_day_per_vehicle AS last_hours, r.tpv, r.fare_per_trip,
         r.shared, p.productivity_change, p.shared_trip_change, p.emission_factor_change,
         greatest(0.0, f.base * (1 + p.demand_change)) AS demand,
         greatest(1.0, l.vehicles_per_day * (1 + p.active_vehicle_change)) AS vehicles,
         greatest(1.0, l.unique_drivers * (1 + p.driver_supply_change)) AS drivers,
         greatest(1.0, l.avg_minutes_per_trip * (1 + p.trip_time_change)) AS minutes
  FROM forecast f JOIN latest l USING (license_class) JOIN ratios r USING (license_class)
  CROSS JOIN mobility_policies p
), _capacity AS (
  SELECT *, vehicles * tpv * (last_minutes / minutes) * (1 + productivity_change)
              * least(1.1, greatest(0.45, drivers / greatest(last_drivers, 1))) AS capacity
  FROM _levers
), _served AS (
  SELECT *, least(demand, greatest(0.0, capacity)) AS served FROM _capacity
), _shared AS (
  SELECT *, least(served, served * shared * (1 + shared_trip_change)) AS shared_trips FROM _served
), state AS (
  SELECT scenario, license_class, month_year, demand, capacity, served,
         greatest(0.0, demand - served) AS unmet, 100 * served / greatest(demand, 1.0) AS service_rate_pct,
         demand / greatest(capacity, 1.0) AS capacity_pressure, vehicles, drivers, minutes, shared_trips,
         served * fare_per_trip AS farebox_covered,
         vehicles * last_hours * (1 + emission_factor_change) * (1 - 0.25 * shared_trips / greatest(served, 1.0))
           AS emissions_index
  FROM _shared
)"""

TRAILING_SERIES_WINDOW = _FLEET + "\nSELECT * FROM window_rows"

SERIES_LOG_TREND = _FLEET + "\nSELECT * FROM trend"

SERIES_SEASONAL_INDEX = _FLEET + "\nSELECT * FROM season"

FLEET_EXCEPTION_MONTHS = _FLEET + """, expected AS (
  SELECT w.license_class, w.month_year, w.trips_per_day,
         greatest(CASE WHEN t.row_count > 2 THEN exp(t.intercept + t.raw_slope * w.x) - 1 ELSE m.mean_trips END, 1.0)
           * coalesce(CASE WHEN isfinite(s.seasonal_index) THEN s.seasonal_index END, 1.0) AS expected_trips
  FROM window_rows w JOIN trend t USING (license_class)
  JOIN (SELECT license_class, avg(trips_per_day) AS mean_trips FROM panel GROUP BY license_class) m USING (license_class)
  LEFT JOIN season s ON s.license_class = w.license_class AND s.month = month(w.month_year)
), deviations AS (
  SELECT *, ln((1 + trips_per_day) / (1 + expected_trips)) AS deviation FROM expected
), scores AS (
  SELECT *, CASE WHEN count(*) OVER series >= 24 AND stddev_samp(deviation) OVER series >= 1e-9
                 THEN (deviation - avg(deviation) OVER series) / stddev_samp(deviation) OVER series END AS z
  FROM deviations WINDOW series AS (PARTITION BY license_class)
)
SELECT license_class, month_year, trips_per_day, expected_trips, z, coalesce(abs(z) >= 3, false) AS is_exception FROM scores"""

LATEST_SERIES_RATIOS = _FLEET + "\nSELECT * FROM ratios"

TREND_FORECAST = _FLEET + "\nSELECT * FROM forecast"

CAPACITY_WHAT_IF = _FLEET + "\nSELECT * FROM state"

SERVICE_KPIS = _FLEET + f""",
_monthly AS (
  SELECT scenario, month_year, sum(served) AS served, sum(unmet) AS unmet, sum(vehicles) AS vehicles,
         sum(shared_trips) AS shared, sum(emissions_index) AS emissions, sum(demand) AS demand,
         sum(capacity_pressure * demand) AS pressure_w, sum(minutes * served) AS minutes_w,
         sum(farebox_covered) AS farebox
  FROM state GROUP BY scenario, month_year
)
SELECT scenario, sum(served) / {HORIZON}.0 AS served_trips_per_day_mean,
       sum(unmet) / {HORIZON}.0 AS unmet_trips_per_day_mean,
       CASE WHEN sum(demand) <> 0 THEN 100 * sum(served) / sum(demand) END AS service_rate_pct,
       CASE WHEN sum(demand) <> 0 THEN sum(pressure_w) / sum(demand) END AS capacity_pressure_mean,
       CASE WHEN sum(served) <> 0 THEN sum(minutes_w) / sum(served) END AS avg_minutes_per_trip_weighted,
       sum(vehicles) / {HORIZON}.0 AS active_vehicles_per_day_mean,
       sum(shared) / {HORIZON}.0 AS shared_trips_per_day_mean,
       avg(farebox) AS farebox_per_day_covered_mean,
       sum(emissions) / {HORIZON}.0 AS emissions_index_mean
FROM _monthly GROUP BY scenario"""

# The whole what-if jobs return exactly the per-scenario KPIs.
RETAIL_INVENTORY_SCENARIOS = INVENTORY_KPIS
MOBILITY_CAPACITY_SCENARIOS = SERVICE_KPIS

SOURCE_MANIFEST = CLEANED_CTES + f""",
_panel AS ({PANEL_CTE} SELECT * FROM panel)
SELECT 'retail' AS dataset, count(*) AS source_rows, count(DISTINCT order_id) AS distinct_orders,
       CAST(NULL AS DATE) AS first_month, CAST(NULL AS DATE) AS last_month, {HORIZON} AS horizon,
       (SELECT list(scenario) FROM retail_policies) AS scenarios
FROM lines
UNION ALL
SELECT 'mobility', count(*), NULL, min(month_year), max(month_year), {HORIZON},
       (SELECT list(scenario) FROM mobility_policies)
FROM _panel"""
