"""VIN slicing as built-in column expressions (characters are code points)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wmi(vin: Column | str) -> Column:
    """World manufacturer code: characters 1-3, shorter for short VINs."""
    return F.substring(F.col(vin) if isinstance(vin, str) else vin, 1, 3)


def vehicle_attrs(vin: Column | str) -> Column:
    """Vehicle-attribute section used as features: characters 4-10.

    Shorter or empty for short VINs, null for a null VIN.
    """
    return F.substring(F.col(vin) if isinstance(vin, str) else vin, 4, 7)
