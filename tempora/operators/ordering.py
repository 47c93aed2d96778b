"""Total orders and top-k views of results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_by_measure(df: DataFrame, measure: str, *keys: str) -> DataFrame:
    """Descending on ``measure`` (minima too), ties broken by ``keys`` ascending."""
    return df.orderBy(F.col(measure).desc(), *[F.col(k).asc() for k in keys])


def newest_first(df: DataFrame) -> DataFrame:
    """Year, then month, both descending."""
    return df.orderBy(F.col("year").desc(), F.col("month").desc())


def top_rows(df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of an ordered DataFrame, as ``show()`` displays them.

    On a sorted input Spark plans this as a single top-k
    (``TakeOrderedAndProject``) rather than a full sort.
    """
    return df.limit(n)
