"""Business lookup values used by the retail features and reports.

They are small, fixed literals, so they compile into ``CASE``/map lookups
inside whole-stage code generation instead of joins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical payment modes, keyed by the trimmed, upper-cased raw text.
PAYMENT_MODES = {
    "COD": "COD",
    "EMI": "EMI",
    "UPI": "UPI",
    "CREDIT CARD": "Credit Card",
    "DEBIT CARD": "Debit Card",
}

# Category to merchandising bucket; other categories are "Other".
CATEGORY_BUCKETS = {
    "Electronics": "Tech & Gadgets",
    "Furniture": "Home & Office",
    "Clothing": "Fashion & Apparel",
}

# Canonical payment mode to payment type; other modes are "Other".
PAYMENT_TYPE_GROUPS = {
    "COD": "Cash",
    "EMI": "Deferred",
    "UPI": "Digital",
    "Credit Card": "Card",
    "Debit Card": "Card",
}

# Region of each state for the enriched line view; other states are "Other".
STATE_REGIONS = {
    "North": ["Uttar Pradesh", "Delhi", "Punjab", "Rajasthan", "Haryana",
              "Himachal Pradesh", "Uttarakhand", "Jammu & Kashmir"],
    "West": ["Maharashtra", "Gujarat", "Goa"],
    "Central": ["Madhya Pradesh", "Chhattisgarh"],
    "South": ["Karnataka", "Tamil Nadu", "Andhra Pradesh", "Telangana", "Kerala"],
    "East": ["West Bengal", "Odisha", "Jharkhand", "Bihar"],
    "Northeast": ["Assam"],
}

# The regional sales report's own, shorter map; other states are "Other".
REPORT_STATE_REGIONS = {
    "North": ["Uttar Pradesh", "Delhi", "Punjab", "Rajasthan", "Haryana"],
    "West": ["Maharashtra", "Gujarat", "Goa"],
    "Central": ["Madhya Pradesh", "Chhattisgarh"],
    "South": ["Karnataka", "Tamil Nadu", "Andhra Pradesh", "Telangana", "Kerala"],
    "East": ["West Bengal", "Odisha", "Bihar"],
}


def invert_groups(groups: dict[str, list[str]]) -> dict[str, str]:
    return {member: group for group, members in groups.items() for member in members}


def lookup(c: Column, mapping: dict[str, str], default: str | None = "Other") -> Column:
    """Exact-match lookup of ``c`` in a literal map, with a default."""
    expr = None
    for key, value in mapping.items():
        cond = c == F.lit(key)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    if expr is None:
        return F.lit(default).cast("string")
    return expr.otherwise(F.lit(default).cast("string"))
