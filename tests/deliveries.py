"""Where the test deliveries are, and how results are compared."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

DATA_DIR = os.environ["TEST_DATA_DIR"]
SMALL = os.path.join(DATA_DIR, "sf0.001")
ODD = os.path.join(DATA_DIR, "odd")


def normalize(value):
    """Comparable form of a result cell: numbers rounded to 6 places."""
    if isinstance(value, bool) or value is None:
        return value
    if isinstance(value, (float, Decimal)):
        return round(float(value), 6)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(normalize(v) for v in row) for row in df.collect()]
