"""Random draws as column expressions.

A draw depends on its key alone, not on the row's partition or on earlier
draws, so a rerun or a recomputed task gives the same values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(*key: Column) -> Column:
    """A number above 0 and below 1 for a key without NULLs."""
    return (F.shiftrightunsigned(F.xxhash64(*key), 12) + 0.5) / 2.0**52


def normal(*key: Column) -> Column:
    """A standard normal draw for a key without NULLs, by the Box-Muller transform of two uniform ones."""
    return F.sqrt(-2 * F.log(uniform(*key, F.lit("radius")))) * F.cos(2 * math.pi * uniform(*key, F.lit("angle")))
