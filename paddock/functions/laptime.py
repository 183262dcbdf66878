"""Lap-time strings to milliseconds, as a JVM-side column expression.

Accepted forms after trimming white space (the cleaner's integer rules):

* ``M:SS.f``  -> M*60000 + SS*1000 + f
* ``S.f``     -> S*1000 + f
* ``M:S:mmm`` -> M*60000 + S*1000 + mmm, with mmm exactly three digits

The fraction ``f`` is right-padded with zeros or cut to three digits.  A bare
integer, an hour form such as ``1:32:45.678``, an empty or other string gives
NULL, and so does a parsed value <= 0 or above the plausibility limit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_LAP_MS = 300_000

_MIN_SEC_FRAC = r"^(\d+):(\d+)\.(\d+)$"
_SEC_FRAC = r"^(\d+)\.(\d+)$"
_MIN_SEC_MS = r"^(\d+):(\d+):(\d{3})$"


def strip_ws(c: Column) -> Column:
    """Trim leading and trailing white space of any kind (not only blanks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _part(s: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(s, pattern, idx).try_cast("long")


def _frac3(s: Column, pattern: str, idx: int) -> Column:
    # rpad both pads short fractions and cuts long ones to three characters
    return F.rpad(F.regexp_extract(s, pattern, idx), 3, "0").try_cast("long")


def _mins_secs(m: Column, s: Column, ms: Column) -> Column:
    return F.try_add(F.try_add(F.try_multiply(m, F.lit(60000)), F.try_multiply(s, F.lit(1000))), ms)


def lap_time_ms(col: Column | str, max_ms: int = MAX_LAP_MS) -> Column:
    """Parse a lap-time string column into milliseconds (bigint), NULL when invalid."""
    c = F.col(col) if isinstance(col, str) else col
    s = strip_ws(c)
    parsed = (
        F.when(s.rlike(_MIN_SEC_FRAC),
               _mins_secs(_part(s, _MIN_SEC_FRAC, 1), _part(s, _MIN_SEC_FRAC, 2), _frac3(s, _MIN_SEC_FRAC, 3)))
        .when(s.rlike(_SEC_FRAC),
              F.try_add(F.try_multiply(_part(s, _SEC_FRAC, 1), F.lit(1000)), _frac3(s, _SEC_FRAC, 2)))
        .when(s.rlike(_MIN_SEC_MS),
              _mins_secs(_part(s, _MIN_SEC_MS, 1), _part(s, _MIN_SEC_MS, 2), _part(s, _MIN_SEC_MS, 3)))
    )
    return F.when((parsed > 0) & (parsed <= max_ms), parsed).cast("long")
