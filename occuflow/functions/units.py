"""Unit conversion and the stand-in occupancy rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 5/9 as the nearest double; the grouping (x - 32) * (5 / 9) is kept on purpose,
# because (x - 32) * 5 / 9 rounds differently for about a third of inputs.
FIVE_NINTHS = 5.0 / 9.0


def fahrenheit_to_celsius(f: Column) -> Column:
    """Degrees Fahrenheit to Celsius, unrounded; null stays null and NaN stays NaN."""
    return (f - F.lit(32.0)) * F.lit(FIVE_NINTHS)


def standin_occupancy(light_level: Column, co2: Column) -> Column:
    """The stand-in model: occupied (1) when ``light_level + co2 / 4 >= 400``, else 0."""
    return F.when(light_level + co2 / F.lit(4.0) >= F.lit(400.0), F.lit(1)).otherwise(F.lit(0))


def standin_score(light_level: Column, co2: Column) -> Column:
    """The score the stand-in rule thresholds."""
    return light_level + co2 / F.lit(4.0)
