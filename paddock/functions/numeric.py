"""Numeric helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(c: Column, places: int) -> Column:
    """Round half away from zero (Spark's ``round``) on a double column."""
    return F.round(c.cast("double"), places)


def round_half_even(c: Column, places: int) -> Column:
    """Round half to even (banker's rounding)."""
    return F.bround(c.cast("double"), places)


def nan_to_null(c: Column) -> Column:
    """NULL is the only 'missing' marker: turn NaN into NULL."""
    return F.when(~F.isnan(c), c)


def safe_ratio(num: Column, den: Column, default: Column | float | None = 0.0) -> Column:
    """num / den, or ``default`` when den is 0 or NULL."""
    r = F.try_divide(num.cast("double"), den.cast("double"))
    return r if default is None else F.coalesce(r, F.lit(default))


def confidence_tier(p: Column) -> Column:
    """'high' beyond 0.8 / below 0.2, 'medium' beyond 0.65 / below 0.35, else 'low'."""
    return (F.when((p > 0.8) | (p < 0.2), "high")
            .when((p > 0.65) | (p < 0.35), "medium")
            .otherwise("low"))
