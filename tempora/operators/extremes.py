"""Rows that reach their group's extreme value, ties and repeats kept.

The extreme per group is a map-side combined aggregate; the readings are
then matched against it with a broadcast hash join on (group keys, value).
When the number of groups has a known bound (years of a range, regions
times years) the aggregate is broadcast and the readings are never
shuffled: at any scale the plan is one streaming pass over the readings
plus a tiny aggregate, with no per-group sort and no group held in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.operators.joins import broadcast_when_small
from tempora.workspace import materialize

# Largest table of group extremes broadcast against the readings.
EXTREME_BROADCAST_ROWS = 1_000_000


def group_extreme(df: DataFrame, keys: list[str], col: str, which: str) -> DataFrame:
    agg = F.max(col) if which == "max" else F.min(col)
    return df.groupBy(*keys).agg(agg.alias(col))


def rows_at_extreme(df: DataFrame, keys: list[str], col: str, which: str, max_groups: int | None = None) -> DataFrame:
    """Every row of ``df`` whose ``col`` equals the ``which`` ('max' or 'min') of its group.

    ``max_groups`` is a proven bound on the number of groups; with it the
    aggregate is broadcast directly.  Without a bound the aggregate is
    written once to the shared folder and counted: it is broadcast when it
    has at most ``EXTREME_BROADCAST_ROWS`` rows, and joined by a shuffle
    join otherwise, so the readings are shuffled only if the groups are many.
    """
    if which not in ("max", "min"):
        raise ValueError("which must be 'max' or 'min'")
    ext = group_extreme(df, keys, col, which)
    if max_groups is not None:
        ext = F.broadcast(ext)
    else:
        ext = broadcast_when_small(materialize(ext, "group-extremes"), EXTREME_BROADCAST_ROWS)
    return df.join(ext, keys + [col], "left_semi").select(*df.columns)
