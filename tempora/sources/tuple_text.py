"""Tuple text: one Python-style tuple per line, such as ``(2013, 7, '10000', 14.75)``.

Strings are single-quoted, integers plain, doubles plain decimals with at
least one digit after the point, dates quoted ISO text and nulls ``None``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _double_text(c: Column) -> Column:
    # Plain decimal notation: Spark prints 1.0E7 for large doubles, so go
    # through a wide decimal and trim trailing zeros, keeping one digit.
    plain = F.regexp_replace(c.cast("decimal(38,16)").cast("string"), "0+$", "")
    plain = F.regexp_replace(plain, r"\.$", ".0")
    return F.when(F.isnan(c), F.lit("nan")).otherwise(plain)


def _field_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.StringType, T.DateType, T.TimestampType)):
        s = c.cast("string")
        s = F.regexp_replace(F.regexp_replace(s, r"\\", r"\\\\"), "'", r"\\'")
        text = F.concat(F.lit("'"), s, F.lit("'"))
    elif isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        text = _double_text(c.cast("double"))
    elif isinstance(dtype, T.BooleanType):
        text = F.when(c, F.lit("True")).otherwise(F.lit("False"))
    elif isinstance(dtype, T.StructType):
        text = _struct_text(c, dtype)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("None"))


def _struct_text(c: Column, dtype: T.StructType) -> Column:
    parts = [_field_text(c.getField(f.name), f.dataType) for f in dtype.fields]
    return _join_tuple(parts)


def _join_tuple(parts: list[Column]) -> Column:
    if len(parts) == 1:
        return F.concat(F.lit("("), parts[0], F.lit(",)"))
    return F.concat(F.lit("("), F.concat_ws(", ", *parts), F.lit(")"))


def tuple_lines(df: DataFrame) -> DataFrame:
    """One ``line`` per row: the row rendered as a Python tuple literal."""
    parts = [_field_text(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields]
    return df.select(_join_tuple(parts).alias("line"))


def write_tuple_text(df: DataFrame, path: str) -> None:
    """Write ``df`` as tuple text part files; refuse an existing folder."""
    tuple_lines(df).write.mode("error").text(path)
