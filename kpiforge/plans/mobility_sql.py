"""Reference SQL (DuckDB dialect) stating what the fleet jobs return.

Each constant is one SELECT over ``mobility_monthly_reports`` registered as a
view under its own name.
"""

from __future__ import annotations

_COUNTS = ["trips_per_day", "farebox_per_day", "unique_drivers", "unique_vehicles", "vehicles_per_day"]
_AVGS = ["avg_days_vehicles_on_road", "avg_hours_per_day_per_vehicle", "avg_days_drivers_on_road",
         "avg_hours_per_day_per_driver", "avg_minutes_per_trip"]
_PCT = "percent_of_trips_paid_with_credit_card"
_SHARED = "trips_per_day_shared"
PANEL_COLUMNS = ["month_year", "license_class", *_COUNTS, *_AVGS, _PCT, _SHARED]


def _count(c: str, strip: str = ",") -> str:
    s = f"replace({c}, '{strip}', '')"
    return f"(CASE WHEN regexp_full_match({s}, '-?[0-9]+') THEN TRY_CAST({s} AS BIGINT) END)"


def _double(c: str) -> str:
    return rf"(CASE WHEN regexp_full_match({c}, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST({c} AS DOUBLE) END)"


_MONTH = ("(CASE WHEN regexp_full_match(month_year, '[0-9]{4}-[0-9]{2}') "
          "THEN CAST(try_strptime(month_year || '-01', '%Y-%m-%d') AS DATE) END)")

_PARSED = ",\n  ".join(
    [f"{_MONTH} AS month_year", "license_class"]
    + [f"{_count(c)} AS {c}" for c in _COUNTS]
    + [f"{_double(c)} AS {c}" for c in _AVGS]
    + [f"CAST({_count(_PCT, '%')} AS DOUBLE) AS {_PCT}", f"{_count(_SHARED)} AS {_SHARED}"])

PANEL_CTE = f"""WITH panel AS (SELECT DISTINCT
  {_PARSED}
FROM mobility_monthly_reports)
"""

CLEANED_PANEL = PANEL_CTE + "SELECT * FROM panel"

MOBILITY_KPIS_VIEW = PANEL_CTE + """SELECT *,
  CASE WHEN unique_vehicles > 0 THEN trips_per_day / unique_vehicles END AS trips_per_vehicle,
  CASE WHEN unique_drivers > 0 THEN trips_per_day / unique_drivers END AS trips_per_driver
FROM panel"""

MOBILITY_MONTHLY_SUMMARY = PANEL_CTE + f"""SELECT month_year, CAST(sum(trips_per_day) AS BIGINT) AS total_trips,
  CAST(sum(unique_drivers) AS BIGINT) AS total_drivers, CAST(sum(unique_vehicles) AS BIGINT) AS total_vehicles,
  CAST(sum(farebox_per_day) AS BIGINT) AS total_farebox, avg(trips_per_day) AS avg_trips_per_day,
  avg(farebox_per_day) AS avg_farebox_per_day, avg({_PCT}) AS avg_credit_card_percent,
  avg({_SHARED}) AS avg_shared_trips,
  sum(trips_per_day) / nullif(sum(unique_vehicles), 0) AS trips_per_vehicle,
  sum(trips_per_day) / nullif(sum(unique_drivers), 0) AS trips_per_driver
FROM panel GROUP BY month_year ORDER BY month_year"""

MOBILITY_OVERVIEW = PANEL_CTE + """SELECT min(month_year) AS first_month, max(month_year) AS last_month,
  CAST(sum(trips_per_day) AS BIGINT) AS total_trips_per_day, avg(trips_per_day) AS avg_trips_per_day,
  avg(unique_drivers) AS avg_unique_drivers, avg(unique_vehicles) AS avg_unique_vehicles FROM panel"""

MOBILITY_OVERALL_KPIS = PANEL_CTE + """SELECT CAST(sum(trips_per_day) AS BIGINT) AS total_trips,
  avg(trips_per_day) AS avg_trips_per_day, avg(unique_drivers) AS avg_unique_drivers,
  avg(unique_vehicles) AS avg_unique_vehicles, avg(farebox_per_day) AS avg_farebox_per_day FROM panel"""

TRIPS_BY_CLASS = PANEL_CTE + """SELECT license_class, CAST(sum(trips_per_day) AS BIGINT) AS total_trips,
  avg(trips_per_day) AS avg_trips_per_day, avg(unique_drivers) AS avg_unique_drivers
FROM panel GROUP BY license_class ORDER BY total_trips DESC NULLS LAST, license_class"""

MONTHLY_TRIP_TREND = PANEL_CTE + """SELECT month_year, CAST(sum(trips_per_day) AS BIGINT) AS total_trips
FROM panel GROUP BY month_year ORDER BY month_year"""

DRIVERS_VS_VEHICLES = PANEL_CTE + """SELECT month_year, CAST(sum(unique_drivers) AS BIGINT) AS total_drivers,
  CAST(sum(unique_vehicles) AS BIGINT) AS total_vehicles FROM panel GROUP BY month_year ORDER BY month_year"""

LICENSE_CLASS_COUNTS = PANEL_CTE + """SELECT license_class, count(*) AS record_count FROM panel
GROUP BY license_class ORDER BY record_count DESC, license_class"""


def _describe() -> str:
    parts = []
    for c in PANEL_COLUMNS[2:]:
        parts.append(f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean,
  CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, CAST(min({c}) AS DOUBLE) AS min,
  quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75,
  CAST(max({c}) AS DOUBLE) AS max FROM panel""")
    return PANEL_CTE + "\nUNION ALL ".join(parts)


DESCRIBE_MOBILITY_NUMERIC = _describe()

_RAW_COLUMNS = PANEL_COLUMNS


def _shape(table: str, cols: list[str], prefix: str = "") -> str:
    parts = [f"SELECT 'row_count' AS metric, '*' AS column_name, count(*) AS value FROM {table}",
             f"SELECT 'column_count', '*', {len(cols)}"]
    parts += [f"SELECT 'null_count', '{c}', count(*) FILTER (WHERE {c} IS NULL) FROM {table}" for c in cols]
    parts.append(f"SELECT 'duplicate_rows', '*', coalesce(sum(n - 1), 0) FROM "
                 f"(SELECT count(*) AS n FROM {table} GROUP BY {', '.join(cols)})")
    body = "\n  UNION ALL ".join(parts)
    return (prefix + f"SELECT metric, column_name, CAST(value AS BIGINT) AS value FROM ({body})")


MOBILITY_RAW_QUALITY_CHECK = _shape("mobility_monthly_reports", _RAW_COLUMNS)
MOBILITY_CLEANED_VALIDATION = _shape("panel", PANEL_COLUMNS, PANEL_CTE)

MOBILITY_INGEST_PROFILE = "\nUNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS ordinal, '{c}' AS column_name, 'string' AS data_type, "
    f"count(*) AS row_count, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM mobility_monthly_reports"
    for i, c in enumerate(_RAW_COLUMNS))

MOBILITY_WAREHOUSE_LOAD = PANEL_CTE + "SELECT check_name, item, CAST(value AS BIGINT) AS value FROM (" + "\n  UNION ALL ".join(
    ["SELECT 'row_count' AS check_name, 'monthly_mobility' AS item, count(*) AS value FROM panel"]
    + [f"SELECT 'null_count', '{c}', count(*) FILTER (WHERE {c} IS NULL) FROM panel" for c in PANEL_COLUMNS]
    + ["SELECT 'record_count', license_class, count(*) FROM panel GROUP BY license_class"]) + ")"
