"""Packing of documents into fixed-length training sequences.

The histogram of piece lengths decides the layout.  Patterns of up to three
lengths that fill a sequence exactly are given repeat counts by non-negative
least squares against the histogram; the counts are rounded down, and what
that leaves is packed best-fit, longest first.  The layout is made on the
driver from one count per length, whatever the size of the corpus.  Every
piece then finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tempora.llm.word_pieces import parts_of, texts_of, word_pieces
from tempora.workspace import RunFolder

Layout = list[tuple[tuple[int, ...], int]]

#: Share of the fitted repeats that is used.  The rest leaves best-fit packing
#: some pieces of every length, short ones included, to fill its gaps with.
FITTED = 0.9


def exact_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """All sets of two or three of ``lengths`` that sum to ``capacity``: a row each, 0 for no third."""
    present = np.zeros(capacity + 1, dtype=bool)
    present[lengths] = True
    found = []
    for a in lengths[lengths * 2 <= capacity]:
        if present[capacity - a]:
            found.append((a, capacity - a, 0))
        b = lengths[(lengths >= a) & (lengths <= (capacity - a) // 2)]
        b = b[present[capacity - a - b]]
        found.extend(zip([a] * len(b), b, capacity - a - b, strict=True))
    return np.array(found, dtype=np.int64).reshape(-1, 3)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, tolerance: float = 0.05) -> np.ndarray:
    """Non-negative repeats of each pattern whose total use of each length is nearest to ``counts``.

    The active-set method of Lawson and Hanson, with the inverse of the normal
    equations kept up to date.  It ends when no further pattern's lengths lack
    ``tolerance`` of the mean count, or half a piece.  At most one pattern for
    each length is in use at a time.
    """
    target = counts.astype(float)
    target[0] = 0.0
    size = int((target > 0).sum()) + 1
    least = max(0.5, tolerance * target.sum() / size)
    inverse, wanted = np.zeros((size, size)), np.zeros(size)
    used, now = np.zeros(size, dtype=np.int64), np.zeros(size)
    barred = np.zeros(len(patterns), dtype=bool)
    n = 0
    while len(patterns) and n < size:
        rest = target - np.bincount(patterns[used[:n]].ravel(), np.repeat(now[:n], 3), minlength=len(target))
        rest[0] = 0.0
        gain = rest[patterns].sum(axis=1)
        gain[used[:n]] = gain[barred] = -np.inf
        new = int(gain.argmax())
        if gain[new] <= least:
            break
        added = np.bincount(patterns[new], minlength=len(target)).astype(float)
        added[0] = 0.0
        inner = added[patterns[used[:n]]].sum(axis=1)
        projected = inverse[:n, :n] @ inner
        apart = added @ added - inner @ projected
        if apart < 1e-9:
            barred[new] = True
            continue
        inverse[:n, :n] += np.outer(projected, projected / apart)
        inverse[:n, n] = inverse[n, :n] = -projected / apart
        inverse[n, n] = 1 / apart
        used[n], now[n], wanted[n] = new, 0.0, target[patterns[new]].sum()
        n += 1
        while n:
            best = inverse[:n, :n] @ wanted[:n]
            low = np.flatnonzero(best <= 1e-9)
            if not len(low):
                now[:n] = best
                break
            step = float((now[low] / np.maximum(now[low] - best[low], 1e-12)).min())
            now[:n] += step * (best - now[:n])
            for i in low[now[low] <= 1e-9][::-1].tolist():
                n -= 1
                for x in (used, now, wanted):
                    x[i] = x[n]
                if i < n:
                    inverse[[i, n], : n + 1] = inverse[[n, i], : n + 1]
                    inverse[: n + 1, [i, n]] = inverse[: n + 1, [n, i]]
                inverse[:n, :n] -= np.outer(inverse[:n, n], inverse[:n, n] / inverse[n, n])
    repeats = np.zeros(len(patterns))
    repeats[used[:n]] = now[:n]
    return repeats


def best_fit(counts: np.ndarray, capacity: int) -> Layout:
    """Best-fit packing of ``counts[length]`` pieces, longest first, many equal sequences at a time."""
    open_: dict[int, Layout] = {}
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        for space in sorted(s for s in open_ if s >= length):
            each, kept = space // length, []
            for pattern, n in open_.pop(space):
                full = min(n, left // each)
                left -= full * each
                if full:
                    open_.setdefault(space - each * length, []).append((pattern + (length,) * each, full))
                if full < n and left:
                    open_.setdefault(space - left * length, []).append((pattern + (length,) * left, 1))
                    full, left = full + 1, 0
                if full < n:
                    kept.append((pattern, n - full))
            if kept:
                open_.setdefault(space, []).extend(kept)
            if not left:
                break
        each = capacity // length
        for times, n in ((each, left // each), (left % each, 1)):
            if times and n:
                open_.setdefault(capacity - times * length, []).append(((length,) * times, n))
    return [group for groups in open_.values() for group in groups]


def plan_layout(counts: np.ndarray, capacity: int) -> Layout:
    """Patterns of lengths and how many sequences follow each, for ``counts[length]`` pieces."""
    left = counts.astype(np.int64).copy()
    layout: Layout = [((capacity,), int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    patterns = exact_patterns(np.flatnonzero(left), capacity)
    repeats = np.floor(FITTED * fit_repeats(patterns, left)).astype(np.int64)
    for p in np.argsort(-repeats, kind="stable"):
        if not repeats[p]:
            break
        lengths, need = np.unique(patterns[p][patterns[p] > 0], return_counts=True)
        n = min(int(repeats[p]), int((left[lengths] // need).min()))
        if n > 0:
            left[lengths] -= n * need
            layout.append((tuple(int(x) for x in patterns[p] if x), n))
    return layout + best_fit(left, capacity)


def pack(pieces: DataFrame, capacity: int, key: list[str]) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which has a ``length`` from 1 to ``capacity``.

    ``key`` names the columns that tell pieces apart; rows equal in all of
    them are interchangeable.  Pieces are ranked within their length in parts
    of bounded size, so a length that many documents share is spread over
    tasks.  Other columns are kept.  No pieces give no rows.
    """
    run = RunFolder(pieces.sparkSession, "packing")
    rows = pieces.count()
    parts = max(64, rows // 200_000)
    dealt = pieces.withColumn("_part", F.pmod(F.xxhash64(*key), F.lit(parts)))
    sizes = run.write(dealt.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n")), "sizes")
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect():
        counts[r["length"]] = r["n"]

    lengths, firsts, sequences, offsets = [], [], [], []
    seen, sequence = np.zeros(capacity + 1, dtype=np.int64), 0
    for pattern, n in plan_layout(counts, capacity):
        at = 0
        for length in pattern:
            lengths.append(length)
            firsts.append(int(seen[length]))
            sequences.append(sequence)
            offsets.append(at)
            seen[length] += n
            at += length
        sequence += n
    wide = rows + 1
    slot = np.array(lengths, dtype=np.int64) * wide + np.array(firsts, dtype=np.int64)
    order = np.argsort(slot)
    slot, first = slot[order], np.array(firsts, dtype=np.int64)[order]
    sequence_of, offset_of = np.array(sequences, dtype=np.int64)[order], np.array(offsets, dtype=np.int64)[order]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(slot, length.to_numpy(np.int64) * wide + rank.to_numpy(np.int64), side="right") - 1
        return pd.DataFrame({"sequence_id": sequence_of[at] + rank.to_numpy(np.int64) - first[at], "offset": offset_of[at]})

    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("length", "_part").orderBy(*key)) - 1
    ranked = dealt.withColumn("_rank", inside).join(starts, ["length", "_part"])
    placed = ranked.withColumn("_place", place(F.col("length"), F.col("_before") + F.col("_rank")))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """The ids of every text and ``end_id``, as pieces of at most ``capacity`` tokens.

    Columns: doc_id, piece, start, length, ids (little-endian unsigned 32-bit
    integers).  A document that fits is one piece; a longer one is cut into
    full pieces, after a shorter first one if it doesn't divide evenly.  A
    null text is empty: its one piece holds the end id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, end = word_pieces(tokenizer), np.array([end_id], dtype="<u4").tobytes()
        for batch in parts_of(batches):
            found = []
            for doc_id, ids in zip(batch.column("doc_id"), pieces.encode(texts_of(batch)), strict=True):
                ids += end
                bounds = [0, *range((len(ids) // 4 - 1) % capacity + 1, len(ids) // 4 + 1, capacity)]
                found += [(doc_id, k, a, b - a, ids[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True))]
            columns = list(zip(*found, strict=True)) or [[]] * 5
            kinds = [batch.column("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    One row for each piece: doc_id, piece, start, length, ids_crc32 (of its
    ids), sequence_id and offset.  Only the spans are packed; the ids can be
    had again from :func:`token_pieces` or a token store.  Repeated rows and
    null ids are packed row by row.
    """
    run = RunFolder(docs.sparkSession, "pieces")
    pieces = token_pieces(docs, tokenizer, capacity, end_id).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(run.write(pieces, "spans"), capacity, ["doc_id", "piece", "ids_crc32", "start"])
