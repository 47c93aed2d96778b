"""Typed columns from `;`-separated text lines already loaded as a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def iso_date(text: Column) -> Column:
    """The date of a ``YYYY-MM-DD`` text, or null.

    A cast is several times as fast as a date pattern, but takes other forms
    too: a text of ten characters is none of them if its hyphens are in place
    and it ends with a digit.
    """
    formed = (F.length(text) == 10) & (F.substring(text, 5, 1) == "-") & (F.substring(text, 8, 1) == "-") & F.substring(text, 10, 1).between("0", "9")
    return F.when(formed, text.try_cast("date"))


def lines_to_table(lines: DataFrame, schema: T.StructType, sep: str = ";", col: str = "line", strict: bool = False) -> DataFrame:
    """Split each line on ``sep`` into the named, typed fields of ``schema``.

    One trailing carriage return is removed; fields past the schema are
    ignored.  A field that is missing, empty or does not convert becomes
    null, so no line stops the job; use the delivery validation of
    :mod:`tempora.plans.ingest` to tell good lines from bad ones.

    With ``strict``, a line with too few fields stops the job, and so does a
    date or number that is empty, not convertible or ``NaN`` when its column
    is read.
    """
    line = F.col(col)
    ended = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
    # Split in a step of its own, or every field would split the line again.
    lines, fields = lines.select(col, F.split(ended, sep, -1).alias("_fields")), F.col("_fields")
    if strict:
        short = F.raise_error(F.concat(F.lit("too few fields in line: "), F.coalesce(F.col(col), F.lit("null"))))
        lines = lines.where(F.when(F.size(fields) >= len(schema.fields), True).otherwise(short.cast("boolean")))
    out = []
    for i, f in enumerate(schema.fields):
        raw = F.get(fields, i)
        if isinstance(f.dataType, T.DateType):
            value = iso_date(raw)
        elif isinstance(f.dataType, T.StringType):
            value = F.when(raw != "", raw)
        else:
            value = raw.try_cast(f.dataType)
        if strict and not isinstance(f.dataType, T.StringType):
            bad = value.isNull() | F.isnan(value) if isinstance(f.dataType, T.FractionalType) else value.isNull()
            value = F.when(bad, F.raise_error(F.concat(F.lit(f"no valid {f.name} in line: "), F.coalesce(F.col(col), F.lit("null"))))).otherwise(value)
        out.append(value.alias(f.name))
    return lines.select(*out)
