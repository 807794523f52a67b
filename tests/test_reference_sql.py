"""Every query with a reference SQL statement returns the same rows as it.

The SQL runs in DuckDB over the same raw Parquet tables, so it checks the
whole chain: parsing, cleaning, enrichment and the query itself. Both the
small scale and the odd copy (NULLs, repeated rows and keys) are compared.
"""

from __future__ import annotations

import os

import pytest

from kpiforge.operators.quality import DataContractError
from kpiforge.plans import mobility as M
from kpiforge.plans import mobility_sql as MS
from kpiforge.plans import planning as P
from kpiforge.plans import planning_sql as PS
from kpiforge.plans import retail as R
from kpiforge.plans import retail_sql as RS
from tests.compare import assert_same, duck

CASES = {
    # retail audits, staging and cleaning
    "duplicate_order_keys": (R.duplicate_order_keys, RS.DUPLICATE_ORDER_KEYS),
    "non_numeric_line_values": (R.non_numeric_line_values, RS.NON_NUMERIC_LINE_VALUES),
    "malformed_order_dates": (R.malformed_order_dates, RS.MALFORMED_ORDER_DATES),
    "non_positive_line_values": (R.non_positive_line_values, RS.NON_POSITIVE_LINE_VALUES),
    "distinct_dimension_values": (R.distinct_dimension_values, RS.DISTINCT_DIMENSION_VALUES),
    "constraint_violations": (R.constraint_violations, RS.CONSTRAINT_VIOLATIONS),
    "retail_pre_load_audit": (R.retail_pre_load_audit, RS.RETAIL_PRE_LOAD_AUDIT),
    "retail_stage_load": (R.retail_stage_load, RS.STAGE_ROW_COUNTS),
    "retail_clean_orders": (R.retail_clean_orders, RS.CLEANED_ORDERS),
    "retail_clean_details": (lambda spark, path: R.retail_clean_details(spark, path).drop("detail_id", "etl_loaded_at"), RS.CLEANED_LINES_WITHOUT_ID),
    "rejected_header_rows": (R.rejected_header_rows, RS.REJECTED_HEADER_ROWS),
    "rejected_line_rows": (R.rejected_line_rows, RS.REJECTED_LINE_ROWS),
    "orphan_order_lines": (R.orphan_order_lines, RS.ORPHAN_LINES),
    "line_measure_ranges": (R.line_measure_ranges, RS.LINE_MEASURE_RANGES),
    "retail_post_load_validation": (R.retail_post_load_validation, RS.RETAIL_POST_LOAD_VALIDATION),
    "retail_load_log": (R.retail_load_log, RS.RETAIL_LOAD_LOG),
    # retail reports
    "order_enriched": (lambda spark, path: R.order_enriched(spark, path).drop("detail_id"), RS.ENRICHED_WITHOUT_ID),
    "kpi_totals": (R.kpi_totals, RS.KPI_TOTALS),
    "avg_order_value": (R.avg_order_value, RS.AVG_ORDER_VALUE),
    "overall_profit_margin": (R.overall_profit_margin, RS.OVERALL_PROFIT_MARGIN),
    "sales_by_state": (R.sales_by_state, RS.SALES_BY_STATE),
    "sales_by_category": (R.sales_by_category, RS.SALES_BY_CATEGORY),
    "sales_by_subcategory": (R.sales_by_subcategory, RS.SALES_BY_SUBCATEGORY),
    "monthly_sales_trend": (R.monthly_sales_trend, RS.MONTHLY_SALES_TREND),
    "quarterly_sales": (R.quarterly_sales, RS.QUARTERLY_SALES),
    "top_customers": (R.top_customers, RS.TOP_CUSTOMERS),
    "subcategory_revenue_rank": (R.subcategory_revenue_rank, RS.SUBCATEGORY_REVENUE_RANK),
    "profit_by_category": (R.profit_by_category, RS.PROFIT_BY_CATEGORY),
    "sales_by_payment_mode": (R.sales_by_payment_mode, RS.SALES_BY_PAYMENT_MODE),
    "top_cities": (R.top_cities, RS.TOP_CITIES),
    "yearly_sales": (R.yearly_sales, RS.YEARLY_SALES),
    "profitability_quadrants": (R.profitability_quadrants, RS.PROFITABILITY_QUADRANTS),
    "sales_by_region": (R.sales_by_region, RS.SALES_BY_REGION),
    "monthly_kpi": (R.monthly_kpi, RS.MONTHLY_KPI),
    "customer_segments": (R.customer_segments, RS.CUSTOMER_SEGMENTS),
    "product_performance": (R.product_performance, RS.PRODUCT_PERFORMANCE),
    "kpi_summary": (R.kpi_summary, RS.KPI_SUMMARY),
    "customer_retention_cohorts": (R.customer_retention_cohorts, RS.CUSTOMER_RETENTION_COHORTS),
    "products_bought_together": (R.products_bought_together, RS.PRODUCTS_BOUGHT_TOGETHER),
    # fleet panel and reports
    "mobility_clean_monthly": (M.mobility_clean_monthly, MS.CLEANED_PANEL),
    "mobility_load_checked": (M.mobility_load_checked, MS.CLEANED_PANEL),
    "mobility_ingest_profile": (M.mobility_ingest_profile, MS.MOBILITY_INGEST_PROFILE),
    "mobility_raw_quality_check": (M.mobility_raw_quality_check, MS.MOBILITY_RAW_QUALITY_CHECK),
    "mobility_cleaned_validation": (M.mobility_cleaned_validation, MS.MOBILITY_CLEANED_VALIDATION),
    "mobility_warehouse_load": (M.mobility_warehouse_load, MS.MOBILITY_WAREHOUSE_LOAD),
    "mobility_full_refresh": (M.mobility_full_refresh, MS.CLEANED_PANEL),
    "mobility_kpis_view": (M.mobility_kpis_view, MS.MOBILITY_KPIS_VIEW),
    "mobility_monthly_summary": (M.mobility_monthly_summary, MS.MOBILITY_MONTHLY_SUMMARY),
    "mobility_overview": (M.mobility_overview, MS.MOBILITY_OVERVIEW),
    "mobility_overall_kpis": (M.mobility_overall_kpis, MS.MOBILITY_OVERALL_KPIS),
    "trips_by_class": (M.trips_by_class, MS.TRIPS_BY_CLASS),
    "monthly_trip_trend": (M.monthly_trip_trend, MS.MONTHLY_TRIP_TREND),
    "drivers_vs_vehicles": (M.drivers_vs_vehicles, MS.DRIVERS_VS_VEHICLES),
    "license_class_counts": (M.license_class_counts, MS.LICENSE_CLASS_COUNTS),
    "describe_mobility_numeric": (M.describe_mobility_numeric, MS.DESCRIBE_MOBILITY_NUMERIC),
    # retail calibration, ledger and KPIs
    "product_seasonal_base": (P.product_seasonal_base, PS.PRODUCT_SEASONAL_BASE),
    "product_baseline": (P.product_baseline, PS.PRODUCT_BASELINE),
    "demand_season_index": (P.demand_season_index, PS.DEMAND_SEASON_INDEX),
    "seasonal_demand_forecast": (P.seasonal_demand_forecast, PS.SEASONAL_DEMAND_FORECAST),
    "inventory_backtest": (P.inventory_backtest, PS.INVENTORY_BACKTEST),
    "unit_economics": (P.unit_economics, PS.UNIT_ECONOMICS),
    "inventory_kpis": (P.inventory_kpis, PS.INVENTORY_KPIS),
    "distribution_summary": (P.distribution_summary, PS.DISTRIBUTION_SUMMARY),
    "inventory_policy_grid": (P.inventory_policy_grid, PS.INVENTORY_POLICY_GRID),
    "retail_inventory_scenarios": (P.retail_inventory_scenarios, PS.RETAIL_INVENTORY_SCENARIOS),
    # fleet calibration, projection and KPIs
    "trailing_series_window": (P.trailing_series_window, PS.TRAILING_SERIES_WINDOW),
    "series_log_trend": (P.series_log_trend, PS.SERIES_LOG_TREND),
    "series_seasonal_index": (P.series_seasonal_index, PS.SERIES_SEASONAL_INDEX),
    "fleet_exception_months": (P.fleet_exception_months, PS.FLEET_EXCEPTION_MONTHS),
    "latest_series_ratios": (P.latest_series_ratios, PS.LATEST_SERIES_RATIOS),
    "trend_forecast": (P.trend_forecast, PS.TREND_FORECAST),
    "capacity_what_if": (P.capacity_what_if, PS.CAPACITY_WHAT_IF),
    "service_kpis": (P.service_kpis, PS.SERVICE_KPIS),
    "mobility_capacity_scenarios": (P.mobility_capacity_scenarios, PS.MOBILITY_CAPACITY_SCENARIOS),
    "source_manifest": (P.source_manifest, PS.SOURCE_MANIFEST),
}

# Queries over the validated panel; the odd copy has NULL critical values,
# so these must refuse it rather than return rows.
VALIDATED_PANEL = {"mobility_load_checked", "trailing_series_window", "series_log_trend", "series_seasonal_index", "latest_series_ratios",
                   "fleet_exception_months",
                   "trend_forecast", "capacity_what_if", "service_kpis", "mobility_capacity_scenarios",
                   "source_manifest"}

DATASETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request, data_root):
    path = os.path.join(data_root, request.param)
    return request.param, path, duck(path)


@pytest.mark.parametrize("name", list(CASES))
def test_query_matches_reference_sql(spark, dataset, name):
    label, path, con = dataset
    job, sql = CASES[name]
    if label == "odd" and name in VALIDATED_PANEL:
        with pytest.raises(DataContractError):
            job(spark, path).collect()
        return
    assert_same(job(spark, path), con, sql)
