"""Lines find their orders without moving whole lines more often than needed. All rows here are made up."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from kpiforge.plans import planning
from kpiforge.plans import retail as retail_jobs

DAY = dt.date(2024, 1, 5)
REST = ("10.5", "2", "1", "Clothing", "Saree", "UPI")


@pytest.fixture(scope="module")
def raw(spark):
    headers = spark.createDataFrame([("B-1", "5-1-2024", "Asha Rao", "Kerala", "Kochi", DAY)],
                                    "order_id string, order_date string, customer_name string, state string, city string, loaded_date date")
    lines = spark.createDataFrame([("B-1", *REST, DAY), (" b-1 ", *REST, DAY), ("B-2", *REST, DAY), ("B-2", *REST, DAY), ("b-2", *REST, DAY), (None, *REST, DAY)],
                                  "order_id string, amount string, profit string, quantity string, category string, sub_category string, payment_mode string, loaded_date date")
    return headers, lines


@pytest.fixture
def no_broadcasts(spark):
    """Tables as large as those that are never sent to all tasks."""
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")
    before = [spark.conf.get(name) for name in names]
    for name, value in zip(names, ("-1", "false")):
        spark.conf.set(name, value)
    yield
    for name, value in zip(names, before):
        spark.conf.set(name, value)


def shuffled_columns(df):
    """The columns of each shuffle in the plan."""
    plan = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    nodes = [node for node in plan.split("\n\n") if "Exchange" in node.split("\n")[0]]
    return [re.search(r"Input.*?: \[(.*)\]", node)[1].split(", ") for node in nodes]


@pytest.fixture
def raw_dir(raw, tmp_path):
    headers, lines = raw
    headers.write.parquet(str(tmp_path / "raw_order_headers.parquet"))
    lines.write.parquet(str(tmp_path / "raw_order_lines.parquet"))
    return str(tmp_path)


def test_validation_reads_lines_that_are_cleaned_once(spark, raw_dir):
    checks = retail_jobs.retail_post_load_validation(spark, raw_dir)
    assert any("cleaned-details" in file for file in checks.inputFiles())
    found = {(row.check_name, row.item): row.value for row in checks.collect()}
    assert found["orphan_lines", "cleaned_details"] == 0 and found["row_count", "cleaned_details"] == 2 and found["row_count", "stg_details"] == 6


def test_simulation_and_its_record_share_stored_lines(spark, raw_dir, tmp_path, monkeypatch):
    policies = spark.createDataFrame([("base", 0.0, 1.0, 0.0, 0.1, 1.0)], "scenario string, demand_change double, inventory_cover double, price_change double, return_rate double, replenishment_multiplier double")
    policies.write.parquet(str(tmp_path / "retail_policies.parquet"))
    monkeypatch.setattr(planning, "write_runs", lambda warehouse, name, kpis, metrics, first, record: record)
    record = planning.retail_scenario_simulation(spark, raw_dir, runs=1)
    assert any("order-lines" in file for file in record.inputFiles())
    assert [(row.source_rows, row.distinct_orders) for row in record.collect()] == [(2, 1)]
