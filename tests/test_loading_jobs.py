"""Full refresh, incremental upsert, cascaded changes, clustered layout and
the approximate reports, checked against SQL, brute force or exact values."""

from __future__ import annotations

import os

import pytest
from kpiforge.plans import retail as R
from tests.compare import duck

DATASETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request, data_root):
    path = os.path.join(data_root, request.param)
    return request.param, path, duck(path)


def test_approx_monthly_uniques_within_bounds(spark, dataset):
    _, path, _ = dataset
    approx = {(r[0], r[1]): r for r in R.approx_monthly_unique_customers(spark, path).collect()}
    exact = R.monthly_kpi(spark, path).collect()
    assert set(approx) == {(r["order_year"], r["order_month"]) for r in exact}
    for r in exact:
        a = approx[(r["order_year"], r["order_month"])]
        for est, true in ((a["approx_unique_customers"], r["unique_customers"]),
                          (a["approx_order_count"], r["order_count"])):
            assert est == true if true <= 100 else abs(est - true) <= 0.03 * true


def test_approx_spend_percentile_within_one_point_and_monotone(spark, dataset):
    _, path, _ = dataset
    approx = {r["customer_name"]: r for r in R.approx_customer_spend_percentiles(spark, path).collect()}
    exact = R.customer_segments(spark, path).collect()
    assert set(approx) == {r["customer_name"] for r in exact}
    for r in exact:
        a = approx[r["customer_name"]]
        assert a["total_spend"] == r["total_spend"] and a["customer_tier"] == r["customer_tier"]
        assert abs(a["approx_spend_percentile"] - r["spend_percentile"]) <= 1.0
    by_spend = sorted(approx.values(), key=lambda r: r["total_spend"])
    for lo, hi in zip(by_spend, by_spend[1:]):
        assert lo["approx_spend_percentile"] <= hi["approx_spend_percentile"]
        if lo["total_spend"] == hi["total_spend"]:
            assert lo["approx_spend_percentile"] == hi["approx_spend_percentile"]
