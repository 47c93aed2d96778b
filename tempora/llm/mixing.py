"""Drawing documents so that a corpus has wanted shares of sources, languages and topics.

Token weights are raked: cells of equal source, language and topic are scaled
to meet the wanted shares of each in turn, until all hold at once.  Every
document is then drawn with its cell's probability, set so that the mix has a
stated size.  Values and cells too small for their part of it are drawn whole,
and the others make up for what they lack.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tempora.llm.word_pieces import parts_of, texts_of
from tempora.workspace import RunFolder

#: For each column, the power its values' token shares are raised to: 1 keeps
#: them, less makes them more even.  A mapping of value to share sets them.
MARGINS: dict[str, float | Mapping[str, float]] = {"source": 0.85, "lang": 0.85, "topic": 1.0}

#: The mix's part of all tokens.
SIZE = 0.8

#: Up to so many cells are raked in the driver's memory, more as Spark tables.
CELLS = 50_000

#: Raking ends when a round changes no value's tokens by more than this part of them.
TOLERANCE = 1e-6


#: Digits and symbols.
MARKS = b"0123456789#*$%&|<>"


def form(text: str) -> tuple[int, str]:
    """A text's number of words and its form.

    The form is data (a twentieth of the characters are digits or symbols),
    list (under eight words a line), long form (a thousand words or more) or
    prose.
    """
    raw = text.encode()
    words = len(raw.split())
    if 20 * (len(raw) - len(raw.translate(None, MARKS))) >= len(text):
        return words, "data"
    if words < 8 * (raw.count(b"\n") + 1):
        return words, "list"
    return words, "long form" if words >= 1000 else "prose"


def topic(text: str) -> str:
    """The form of a text, as a topic for corpora that have none of their own."""
    return form(text)[1]


def with_topic(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, its number of words, and its ``topic``.

    Columns of these names are replaced.  To weigh documents by a vocabulary's
    tokens instead of words, use ``token_counts.with_token_counts`` with
    ``topic`` as a label.
    """
    names = [c for c in docs.columns if c not in ("n_tokens", "topic")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts_of(batches):
            forms = [form(t) for t in texts_of(batch, text)]
            words, topics = pa.array([n for n, _ in forms], pa.int64()), pa.array([t for _, t in forms], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), words, topics], names=[*names, "n_tokens", "topic"])

    added = [StructField("n_tokens", LongType()), StructField("topic", StringType())]
    return docs.select(*names).mapInArrow(read, StructType([*docs.select(*names).schema.fields, *added]))


def wanted_shares(tokens: np.ndarray, values: list[str | None], margin: float | Mapping[str, float]) -> np.ndarray:
    """The share of all tokens that each value is to have."""
    if isinstance(margin, Mapping):
        shares = np.array([margin.get(v, 0.0) for v in values], dtype=float)
    else:
        shares = np.where(tokens > 0, tokens, 0.0) ** margin * (tokens > 0)
    return shares / shares.sum() if shares.sum() else shares


def reachable_shares(tokens: np.ndarray, shares: np.ndarray, size: float) -> np.ndarray:
    """``shares`` of a mix with ``size`` of all ``tokens``, none above what its value has."""
    drawn = tokens * fill(tokens, np.divide(shares, tokens, out=np.zeros(len(tokens)), where=tokens > 0), size)
    return drawn / drawn.sum() if drawn.sum() else drawn


def fill(tokens: np.ndarray, scale: np.ndarray, size: float) -> np.ndarray:
    """Chances in proportion to ``scale``, but at most 1, at which ``size`` of all ``tokens`` are drawn.

    If those with a scale have fewer tokens than that, all of them are drawn.
    """
    order = np.argsort(-scale, kind="stable")
    n, s = tokens[order], scale[order]
    whole = np.cumsum(n) - n
    rest = np.cumsum((n * s)[::-1])[::-1]
    factor = np.divide(size * tokens.sum() - whole, rest, out=np.zeros(len(n)), where=rest > 0)
    fits = np.flatnonzero((factor * s <= 1) & (rest > 0)) if len(n) else []
    return np.minimum(1.0, factor[fits[0]] * scale) if len(fits) else (scale > 0).astype(float)


def unsettled(changes: list[float]) -> bool:
    """Whether raking goes on after rounds with these largest ``changes``.

    Empty cells can leave no way to meet all margins at once.  The changes
    then stop shrinking; raking ends with the last margin met and a warning.
    """
    if changes[-1] < TOLERANCE:
        return False
    if len(changes) > 10 and changes[-1] > 0.9 * changes[-11]:
        warnings.warn(f"The wanted shares can't all be met: some value is off by {changes[-1]:.2g} of its share.", stacklevel=3)
        return False
    return True


def rake(tokens: np.ndarray, codes: list[np.ndarray], wanted: list[np.ndarray]) -> np.ndarray:
    """Scales for the cells' ``tokens`` at which each margin has its ``wanted`` shares, by iterative proportional fitting."""
    scale, changes = np.where(tokens > 0, 1.0, 0.0), [np.inf]
    while unsettled(changes):
        worst = 0.0
        for code, share in zip(codes, wanted, strict=True):
            have = np.bincount(code, weights=scale * tokens, minlength=len(share))
            total = have.sum()
            step = np.divide(share * total, have, out=np.zeros(len(share)), where=have > 0)
            worst = max(worst, float(np.abs(step[have > 0] - 1).max(initial=0)))
            scale = scale * step[code]
        changes.append(worst)
    return scale


def draw(docs: DataFrame, margins: Mapping[str, float | Mapping[str, float]], size: float = 0.5, seed: int = 7, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` (with ``n_tokens`` and the columns of ``margins``) with each row's ``probability`` and whether it is ``drawn``.

    The drawn documents have about ``size`` of all tokens.  A value with fewer
    tokens than its share of that is drawn whole, and the column's other values
    make up for it.

    A document's luck is a hash of its id and text: runs agree, and repeated
    rows are drawn together.  Null values of a column are a value.  Documents
    without tokens weigh nothing and have their cell's probability, or 1 in a
    cell of such documents.  An empty table gives an empty result.

    Every value of a column has a share of its own, however many there are.
    Columns named ``probability`` or ``drawn`` are replaced.
    """
    docs = docs.drop("probability", "drawn")
    names, spark = list(margins), docs.sparkSession
    run, columns = RunFolder(spark, "mix"), {f"_{c}": value_label(F.col(c)) for c in names}
    sums = docs.select("n_tokens", *(v.alias(c) for c, v in columns.items())).groupBy(*columns).agg(F.coalesce(F.sum("n_tokens"), F.lit(0)).cast("double").alias("_n"))
    cells = run.write(sums, "cells")
    few = cells.count() <= CELLS
    chances = F.broadcast(few_chances(cells, margins, size)) if few else many_chances(cells, margins, size, run)
    luck = F.pmod(F.xxhash64(F.lit(seed), key, text), F.lit(1 << 52)) / float(1 << 52)
    return docs.withColumns(columns).join(chances, list(columns)).drop(*columns).withColumn("drawn", luck < F.col("probability"))


def value_label(column: Column) -> Column:
    """A column's value after a space, or a lone dash for null."""
    return F.when(column.isNull(), "-").otherwise(F.concat(F.lit(" "), column))


def few_chances(cells: DataFrame, margins: Mapping[str, float | Mapping[str, float]], size: float) -> DataFrame:
    """``cells`` (a label per margin, and their tokens ``_n``) with each one's ``probability`` instead of its tokens."""
    rows = cells.collect()
    tokens = np.array([r["_n"] for r in rows], dtype=float)
    codes, wanted = [], []
    for c, margin in margins.items():
        values = {v: i for i, v in enumerate(sorted({r[f"_{c}"] for r in rows}))}
        codes.append(np.array([values[r[f"_{c}"]] for r in rows], dtype=np.int64))
        have = np.bincount(codes[-1], weights=tokens, minlength=len(values))
        wanted.append(reachable_shares(have, wanted_shares(have, [None if v == "-" else v[1:] for v in values], margin), size))
    chance = np.where(tokens > 0, fill(tokens, rake(tokens, codes, wanted), size), 1.0)
    table = [(*r[:-1], float(p)) for r, p in zip(rows, chance, strict=True)]
    return cells.sparkSession.createDataFrame(table, ", ".join([*(f"_{c} string" for c in margins), "probability double"]))


def many_chances(cells: DataFrame, margins: Mapping[str, float | Mapping[str, float]], size: float, run: RunFolder) -> DataFrame:
    """``few_chances`` for any number of cells and values: sums and scales stay in tables of ``run``."""
    goal = size * cells.agg(F.sum("_n")).first()[0]
    wanted = {}
    for c, margin in margins.items():
        have = cells.groupBy(f"_{c}").agg(F.sum("_n").alias("_n"))
        if isinstance(margin, Mapping):
            shares = [("-" if v is None else f" {v}", float(share)) for v, share in margin.items()]
            have = have.join(cells.sparkSession.createDataFrame(shares, f"_{c} string, _share double"), f"_{c}", "left")
        else:
            have = have.withColumn("_share", F.pow("_n", F.lit(float(margin))))
        values = run.write(have.withColumn("_scale", F.when(F.col("_n") > 0, F.coalesce("_share", F.lit(0.0)) / F.col("_n")).otherwise(0.0)), f"values-{c}")
        drawn = values.select(f"_{c}", (F.col("_n") * filled(values, goal)).alias("_want"))
        total = drawn.agg(F.sum("_want")).first()[0] or 1.0
        wanted[c] = run.write(drawn.withColumn("_want", F.col("_want") * goal / total), f"wanted-{c}")
    scaled, last = cells.withColumn("_scale", F.when(F.col("_n") > 0, 1.0).otherwise(0.0)), ""
    changes = [np.inf]
    while unsettled(changes):
        i, worst = len(changes), 0.0
        for c in margins:
            have = scaled.groupBy(f"_{c}").agg(F.sum(F.col("_scale") * F.col("_n")).alias("_have")).join(wanted[c], f"_{c}")
            steps = run.write(have.select(f"_{c}", F.when(F.col("_have") > 0, F.col("_want") / F.col("_have")).otherwise(0.0).alias("_step"), "_have"), f"steps-{i}-{c}")
            worst = max(worst, steps.where("_have > 0").agg(F.max(F.abs(F.col("_step") - 1))).first()[0] or 0.0)
            scaled = run.write(scaled.join(steps.drop("_have"), f"_{c}").withColumn("_scale", F.col("_scale") * F.col("_step")).drop("_step"), f"scaled-{i}-{c}")
            if last:
                run.drop(last)
            last = f"scaled-{i}-{c}"
        changes.append(worst)
    chance = F.when(F.col("_n") > 0, filled(scaled, goal)).otherwise(1.0)
    return scaled.select(*(f"_{c}" for c in margins), chance.alias("probability"))


def filled(table: DataFrame, goal: float) -> Column:
    """``fill`` for a table with tokens ``_n`` and scales ``_scale``, of which ``goal`` tokens are to be drawn."""
    factor, n, s = 0.0, F.col("_n"), F.col("_scale")
    while True:
        whole = s * factor >= 1
        drawn, rest = table.agg(F.sum(F.when(whole, n).otherwise(0.0)), F.sum(F.when(whole, 0.0).otherwise(n * s))).first()
        if not rest:
            return F.when(s > 0, 1.0).otherwise(0.0)
        above = (goal - drawn) / rest
        if above <= factor * (1 + 1e-12):
            return F.least(F.lit(1.0), s * factor)
        factor = above
