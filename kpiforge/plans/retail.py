"""Retail jobs: each takes ``(spark, data_dir)`` and reads the raw exports there.

``data_dir`` holds ``raw_order_headers.parquet`` and ``raw_order_lines.parquet``.
Report jobs are lazy plans over the cleaned tables, so Catalyst prunes every
column a report does not need, down to the Parquet scan. Jobs that must leave
tables behind (staging, cleaning, refresh) write them through a
:class:`~kpiforge.sources.warehouse.Warehouse` and return DataFrames over the
stored copies.

The load timestamp written to ``etl_loaded_at`` defaults to the newest
``loaded_date`` of the delivered exports, as a scalar subquery, so a rerun on
the same input writes the same tables.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.operators import approximate, features, prediction, quality, retail_cleaning as rc, retail_reports as rr
from kpiforge.session import stored
from kpiforge.sources import csv, tables
from kpiforge.sources.warehouse import Warehouse

STAGED_ORDERS = "stg_orders"
STAGED_DETAILS = "stg_details"


def load_time(headers: DataFrame, lines: DataFrame) -> Column:
    """Newest loaded_date of either export, as a timestamp_ntz scalar."""
    newest = (headers.select("loaded_date").unionByName(lines.select("loaded_date"))
              .select(F.max("loaded_date").cast("timestamp_ntz")))
    return newest.scalar()


def source_load_time(spark: SparkSession, data_dir: str) -> Column:
    """Newest loaded_date of the two exports in ``data_dir``; reads only that column."""
    return load_time(tables.read_table(spark, data_dir, "raw_order_headers"),
                     tables.read_table(spark, data_dir, "raw_order_lines"))


def _loaded_at(value, spark, data_dir):
    if value is None:
        return source_load_time(spark, data_dir)
    if isinstance(value, (_dt.date, _dt.datetime, str)):
        return F.lit(value).cast("timestamp_ntz")
    return value


def raw_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.raw_order_headers(spark, data_dir), tables.raw_order_lines(spark, data_dir)


def cleaned_tables(spark: SparkSession, data_dir: str, loaded_at=None) -> tuple[DataFrame, DataFrame]:
    """Lazy cleaned orders and cleaned lines over the raw exports."""
    headers, lines = raw_inputs(spark, data_dir)
    stamp = _loaded_at(loaded_at, spark, data_dir)
    orders = rc.clean_orders(headers, stamp)
    details = rc.clean_details(lines, orders, stamp)
    return orders, details


def enriched_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched lines from one join of valid lines and cleaned orders, numbered afterwards."""
    headers, lines = raw_inputs(spark, data_dir)
    return features.enriched_valid_lines(rc.clean_orders(headers, F.lit(None)), lines)


def lines_of_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines with the columns of their cleaned order."""
    headers, lines = raw_inputs(spark, data_dir)
    return rc.valid_order_lines(lines, rc.clean_orders(headers, F.lit(None)))


def _details(spark, data_dir):
    return cleaned_tables(spark, data_dir)[1]


def orders_with_sums(spark, data_dir, keys=None):
    """Cleaned orders with the sums of their lines: lines are summed first, so a bulk order joins as one row."""
    headers, lines = raw_inputs(spark, data_dir)
    return features.order_lines(rc.clean_orders(headers, F.lit(None)), rr.order_sums(rc.valid_lines(lines), keys))


# ------------------------------------------------------------------ audits

def duplicate_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order ids delivered more than once, compared exactly."""
    headers = tables.raw_order_headers(spark, data_dir)
    return quality.duplicate_keys(headers, ["order_id"], out="occurrences")


def non_numeric_line_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines whose amount, profit or quantity is not a plain signed decimal."""
    return quality.non_numeric_rows(tables.raw_order_lines(spark, data_dir), ["amount", "profit", "quantity"])


def malformed_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw headers whose order date is not shaped dd-dd-dddd."""
    return quality.malformed_dates(tables.raw_order_headers(spark, data_dir), "order_date")


def non_positive_line_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines whose amount or quantity is a number of zero or less."""
    return quality.non_positive_rows(tables.raw_order_lines(spark, data_dir), ["amount", "quantity"])


def orphan_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid cleaned lines dropped because no cleaned order carries their id."""
    headers, lines = raw_inputs(spark, data_dir)
    orders = rc.clean_orders(headers, F.lit(None))
    return rc.orphan_lines(lines, orders)


def distinct_dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted raw domains of category, sub-category, payment mode and state."""
    headers, lines = raw_inputs(spark, data_dir)
    return quality.distinct_values({"raw_order_lines": (lines, ["category", "sub_category", "payment_mode"]),
                                    "raw_order_headers": (headers, ["state"])})


def line_measure_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range check of cleaned line measures."""
    return quality.measure_ranges(_details(spark, data_dir))


def constraint_violations(spark: SparkSession, data_dir: str, fail: bool = False) -> DataFrame:
    """Rows of the staged tables that would break the cleaned tables' rules."""
    headers, lines = raw_inputs(spark, data_dir)
    return quality.retail_constraint_violations(headers, lines, fail=fail)


def retail_pre_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of the staged text before cleaning, one row per check and column."""
    headers, lines = raw_inputs(spark, data_dir)
    return quality.retail_pre_load_audit(headers, lines)


def order_export_profile(spark: SparkSession, headers_dir: str, lines_dir: str) -> DataFrame:
    """Profile of every delivered CSV export, to find deliveries that changed form before they are loaded."""
    profiles = [quality.profile_files(csv.read_named_exports(spark, folder, columns), csv.export_files(spark, folder), columns)
                .select(F.lit(name).alias("table_name"), "*")
                for name, folder, columns in (("order_header_files", headers_dir, tables.ORDER_HEADER_TEXT), ("order_line_files", lines_dir, tables.ORDER_LINE_TEXT))]
    return profiles[0].unionByName(profiles[1])


def rejected_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of raw header rows that do not become cleaned orders."""
    return rc.rejected_headers(tables.raw_order_headers(spark, data_dir))


def rejected_line_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of raw line rows that do not become cleaned lines."""
    headers, lines = raw_inputs(spark, data_dir)
    return rc.rejected_lines(lines, rc.clean_orders(headers, F.lit(None)))


def retail_post_load_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks of the cleaned tables: NULLs, repeated keys, orphans, row counts."""
    headers, lines = raw_inputs(spark, data_dir)
    stamp = source_load_time(spark, data_dir)
    # Several checks read each table, so it is cleaned once and stored.
    orders = stored(rc.clean_orders(headers, stamp), "cleaned-orders")
    details = stored(rc.clean_details(lines, orders, stamp), "cleaned-details")
    return quality.retail_post_load_validation(headers, lines, orders, details)


# ------------------------------------------------------------------ staged and cleaned tables

def stage(spark: SparkSession, data_dir: str, warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Copy both raw exports unchanged into all-text staging tables."""
    headers, lines = raw_inputs(spark, data_dir)
    staged_orders = warehouse.save(headers, STAGED_ORDERS, comment="Order header export as delivered")
    staged_details = warehouse.save(lines, STAGED_DETAILS, comment="Order line export as delivered")
    return staged_orders, staged_details


def retail_stage_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stage the raw exports and report staged row counts."""
    warehouse = Warehouse(spark, root, "retail")
    staged_orders, staged_details = stage(spark, data_dir, warehouse)
    return quality.row_counts({STAGED_ORDERS: staged_orders, STAGED_DETAILS: staged_details},
                              label="table_name", out="row_count")


ORDER_COMMENTS = {
    "order_id": "Normalised order id, upper case, at most 20 characters",
    "order_date": "Order date",
    "customer_name": "Customer name, title case",
    "state": "State of delivery, title case",
    "city": "City of delivery, title case",
    "etl_loaded_at": "Load timestamp",
}
DETAIL_COMMENTS = {
    "detail_id": "Surrogate line id",
    "order_id": "Order id, references cleaned_orders",
    "amount": "Line sales amount in rupees",
    "profit": "Line profit in rupees; negative for a loss",
    "quantity": "Units, above 0",
    "category": "Product category, title case",
    "sub_category": "Product sub-category, title case",
    "payment_mode": "Standardised payment mode",
    "etl_loaded_at": "Load timestamp",
}


def write_cleaned_orders(headers: DataFrame, loaded_at, warehouse: Warehouse) -> DataFrame:
    outcomes = warehouse.save(rc.header_outcomes(headers), "order_outcomes", partition_by=["outcome"],
                              comment="Raw header rows by what became of them")
    orders = warehouse.save(rc.loaded_orders(outcomes, loaded_at), "cleaned_orders",
                            comment="One valid order header per order id", column_comments=ORDER_COMMENTS)
    warehouse.save(rc.rejected_rows(outcomes), "rejected_orders",
                   comment="Raw header rows that did not become cleaned orders, with the reason")
    return orders


def write_cleaned_details(lines: DataFrame, orders: DataFrame, loaded_at, warehouse: Warehouse) -> DataFrame:
    outcomes = warehouse.save(rc.line_outcomes(lines, orders), "detail_outcomes", partition_by=["outcome"],
                              comment="Raw line rows by what became of them")
    details = warehouse.save(rc.loaded_details(outcomes, loaded_at), "cleaned_details",
                             comment="Valid order lines of cleaned orders", column_comments=DETAIL_COMMENTS)
    warehouse.save(rc.rejected_rows(outcomes), "rejected_details",
                   comment="Raw line rows that did not become cleaned lines, with the reason")
    return details


def retail_clean_orders(spark: SparkSession, data_dir: str, loaded_at=None, root: str | None = None) -> DataFrame:
    """Write cleaned_orders and its quarantine; return the cleaned orders."""
    headers = tables.raw_order_headers(spark, data_dir)
    warehouse = Warehouse(spark, root, "retail")
    return write_cleaned_orders(headers, _loaded_at(loaded_at, spark, data_dir), warehouse)


def retail_clean_details(spark: SparkSession, data_dir: str, loaded_at=None, root: str | None = None) -> DataFrame:
    """Write cleaned_details and its quarantine; return the cleaned lines."""
    headers, lines = raw_inputs(spark, data_dir)
    warehouse = Warehouse(spark, root, "retail")
    stamp = _loaded_at(loaded_at, spark, data_dir)
    orders = rc.clean_orders(headers, stamp)
    return write_cleaned_details(lines, orders, stamp, warehouse)


def retail_load_log(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Add this run's counts of every delivered batch to the load log, and return them.

    The log keeps the entries of all runs, each with its ``run_id`` and the time ``logged_at``.
    """
    headers, lines = raw_inputs(spark, data_dir)
    # The log counts the headers, and the lines look for their order among them, so they are judged once and stored.
    judged = stored(rc.header_outcomes(headers).select("order_id", "loaded_date", "n", "outcome"), "header-outcomes")
    orders = judged.where(F.col("outcome") == rc.LOADED).select(rc.order_key().alias("order_id"))
    outcomes = {"raw_order_headers": judged, "raw_order_lines": rc.line_outcomes(lines, orders)}
    run = uuid.uuid4().hex
    log = Warehouse(spark, root, "retail").append(
        rc.load_log(outcomes).select("*", F.lit(run).alias("run_id"), F.current_timestamp().alias("logged_at")), "load_log",
        comment="Rows delivered, loaded, repeated and invalid in each batch, for every run")
    return log.where(F.col("run_id") == run).drop("run_id", "logged_at")


def order_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched order-line view over the cleaned tables."""
    return enriched_lines(spark, data_dir)


# ------------------------------------------------------------------ reports

def kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rr.kpi_totals(orders_with_sums(spark, data_dir))


def avg_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return rr.avg_order_value(orders_with_sums(spark, data_dir))


def overall_profit_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    return rr.overall_profit_margin(_details(spark, data_dir))


def sales_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return rr.sales_by_state(orders_with_sums(spark, data_dir))


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return rr.sales_by_category(_details(spark, data_dir))


def sales_by_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    return rr.sales_by_subcategory(_details(spark, data_dir))


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return rr.monthly_sales_trend(orders_with_sums(spark, data_dir))


def quarterly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return rr.quarterly_sales(orders_with_sums(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return rr.top_customers(orders_with_sums(spark, data_dir))


def subcategory_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return rr.subcategory_revenue_rank(_details(spark, data_dir))


def profit_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return rr.profit_by_category(_details(spark, data_dir))


def sales_by_payment_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return rr.sales_by_payment_mode(_details(spark, data_dir))


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return rr.top_cities(orders_with_sums(spark, data_dir))


def yearly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return rr.yearly_sales(orders_with_sums(spark, data_dir))


def profitability_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    return rr.profitability_quadrants(_details(spark, data_dir))


def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return rr.sales_by_region(orders_with_sums(spark, data_dir))


def monthly_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    return rr.monthly_kpi(orders_with_sums(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer view; the per-customer totals are stored once, because the
    distributed rank reads them several times."""
    return rr.segments_from_totals(stored(rr.customer_totals(orders_with_sums(spark, data_dir)), "customer_totals"))


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return rr.product_performance(orders_with_sums(spark, data_dir, ["category", "sub_category"]))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, details = cleaned_tables(spark, data_dir)
    return rr.kpi_summary(orders, details)


# ------------------------------------------------------------------ approximate reports

def approx_monthly_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order month: HLL estimates of distinct customers and orders."""
    return approximate.approx_monthly_uniques(orders_with_sums(spark, data_dir))


def approx_customer_spend_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's exact spend and tier with an approximate spend
    percentile, found without a global sort of all customers."""
    totals = stored(rr.customer_totals(orders_with_sums(spark, data_dir)), "customer_totals")
    ranked = approximate.approx_percent_rank(totals, "total_spend", "approx_spend_percentile")
    return ranked.select("customer_name", "total_spend", rr.customer_tier(F.col("total_spend")).alias("customer_tier"),
                         "approx_spend_percentile")


def repeat_order_prediction(spark: SparkSession, data_dir: str, window: int = 90, cutoff: _dt.date | None = None) -> DataFrame:
    """Which customers will order again within the window, beside what they did."""
    orders = stored(orders_with_sums(spark, data_dir).select("customer_name", "order_date"), "customer-orders")
    return prediction.repeat_orders(orders, window, cutoff)


def customer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first month order again in every later month."""
    return rr.retention_cohorts(orders_with_sums(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products of common orders; the baskets are stored once, because pairs, products and the total all read them."""
    products = orders_with_sums(spark, data_dir, ["category", "sub_category"])
    return rr.product_pairs(stored(rr.baskets(products), "baskets"))
