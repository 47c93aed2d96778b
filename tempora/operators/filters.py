"""Row filters on readings and on per-station aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.functions.calendar import in_years


def keep_years(df: DataFrame, first: int, last: int) -> DataFrame:
    """Readings dated in calendar years ``first``..``last``, both included."""
    return df.filter(in_years(first, last))


def keep_above(df: DataFrame, threshold: float, col: str = "value") -> DataFrame:
    """Rows whose ``col`` is strictly greater than ``threshold``."""
    return df.filter(F.col(col) > F.lit(float(threshold)))


def keep_band(df: DataFrame, col: str, lo: float, hi: float, inclusive: bool = True) -> DataFrame:
    """Rows with ``lo <= col <= hi`` (``inclusive``) or ``lo < col < hi``."""
    c = F.col(col)
    lo_c, hi_c = F.lit(float(lo)), F.lit(float(hi))
    return df.filter(c.between(lo_c, hi_c) if inclusive else (c > lo_c) & (c < hi_c))
