"""Masking of secret-looking members inside JSON payloads.

A member is masked when its lower-cased name contains any of the markers
below, at any depth, inside arrays too.  The walk runs in an Arrow-batched
pandas UDF: JSON of arbitrary shape has no fixed schema to express it with
built-in column functions.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MASK = "***MASKED***"

# Substrings of member names that mark a secret (compared lower-case).
SENSITIVE_MARKERS = ("password", "secret", "token", "api_key", "db_password", "credentials", "auth",
                     "private_key", "connection_string")


def is_sensitive(name: str, markers=SENSITIVE_MARKERS) -> bool:
    low = name.lower()
    return any(m in low for m in markers)


def mask_value(obj, markers=SENSITIVE_MARKERS):
    """Return ``obj`` with every sensitive member's value replaced, recursing into dicts and lists."""
    if isinstance(obj, dict):
        return {k: (MASK if is_sensitive(k, markers) else mask_value(v, markers)) for k, v in obj.items()}
    if isinstance(obj, list):
        return [mask_value(v, markers) for v in obj]
    return obj


def mask_text(text: str | None) -> str | None:
    """Mask one JSON document; text that is not valid JSON is returned unchanged."""
    if text is None:
        return None
    try:
        doc = json.loads(text)
    except ValueError:
        return text
    return json.dumps(mask_value(doc), ensure_ascii=False)


@F.pandas_udf(T.StringType())
def _mask_series(s: pd.Series) -> pd.Series:
    return s.map(mask_text)


def mask_json(col: Column) -> Column:
    """Column expression: the JSON document with sensitive members masked."""
    return _mask_series(col)
