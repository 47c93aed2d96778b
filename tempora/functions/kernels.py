"""Gaussian kernel weights of the temperature forecast.

Each weight is ``exp(-(x / h)^2)``: no factor one half, no normalisation and
no cut-off.  In double precision such a weight becomes exactly 0.0 once
``x / h`` passes about 27.3, which :func:`zero_beyond` turns into an exact
bound used to skip pairs whose weight is zero.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default bandwidths of the forecast: 30 km, 3 days, 1.5 hours.
H_DISTANCE_KM = 30.0
H_DATE_DAYS = 3.0
H_TIME_HOURS = 1.5

# Days in the year used to fold the date gap; gaps above 182 days become 365 - gap.
YEAR_DAYS = 365
HALF_YEAR_DAYS = 182


def gaussian(x, h) -> Column:
    """``exp(-(x/h)^2)`` for a column ``x`` and bandwidth ``h`` (number or column)."""
    h = h if isinstance(h, Column) else F.lit(float(h))
    r = x / h
    return F.exp(-(r * r))


def folded_day_gap(date_col: Column, target) -> Column:
    """Absolute day gap folded once: ``g`` if ``g <= 182`` else ``365 - g``.

    There is no modulo: a gap of 365 days folds to 0 but one of 730 days to -365.
    """
    g = F.abs(F.datediff(target, date_col))
    return F.when(g <= HALF_YEAR_DAYS, g).otherwise(F.lit(YEAR_DAYS) - g)


def hour_gap(seconds: Column, slot_seconds) -> Column:
    """Hours between a time of day and a slot, with no wrap at midnight."""
    return F.abs(seconds - slot_seconds) / 3600.0


def zero_beyond(h: float) -> float:
    """Smallest ``x >= 0`` with ``exp(-(x/h)^2) == 0.0`` in double precision, less a margin.

    Any ``x`` strictly above the returned value has a weight of exactly 0.0.
    """
    lo, hi = 0.0, 40.0 * h
    while math.exp(-((hi / h) ** 2)) != 0.0:
        hi *= 2
    for _ in range(200):
        mid = (lo + hi) / 2
        if math.exp(-((mid / h) ** 2)) == 0.0:
            hi = mid
        else:
            lo = mid
    return hi


def nonzero_day_offsets(h_date: float) -> list[int]:
    """Signed day offsets ``date - target`` whose folded gap may have a non-zero weight.

    One day of margin covers last-digit differences between exp implementations;
    a listed offset whose weight is 0.0 adds nothing.
    """
    limit = zero_beyond(h_date) + 1.0
    span = YEAR_DAYS + int(math.ceil(limit)) + 1
    out = []
    for off in range(-span, span + 1):
        g = abs(off)
        days = g if g <= HALF_YEAR_DAYS else YEAR_DAYS - g
        if abs(days) <= limit:
            out.append(off)
    return out
