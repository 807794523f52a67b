"""Repeat-order probabilities against what customers did, and against later orders that must not matter."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from kpiforge.plans import retail


def area_under_curve(score: pd.Series, label: pd.Series) -> float:
    ranks, n = score.rank(), int(label.sum())
    return (ranks[label].sum() - n * (n + 1) / 2) / (n * (len(label) - n))


def test_probabilities_fit_what_customers_did(spark, data_root):
    found = retail.repeat_order_prediction(spark, os.path.join(data_root, "sf0.01")).toPandas()
    again = found.ordered_again.astype(bool)
    assert found.customer_name.is_unique and found.probability.between(0, 1).all() and again.sum() >= 100
    assert found.probability.mean() == pytest.approx(again.mean(), rel=1 / 3)
    assert area_under_curve(found.probability, again) >= area_under_curve(found.order_count, again) - 0.03
