"""Removal of long byte strings that a corpus holds more than once.

A string is a repeat if its ``length`` bytes start anywhere else, in the same
document or another.  Every string of that length is assigned to an anchor:
the short string in it with the least hash.  Equal strings have equal anchors
at equal places, so only stretches of text around the same anchor can share
one, and there they are lined up column by column.

Stretches around an anchor that some differ in are sorted by the column-wise
construction of a collection's Burrows-Wheeler transform: starting at the last
column, each round puts one more symbol in front of every stretch, sorts by it
while keeping the order so far, and updates the common prefixes of neighbours.
A string that starts in a column is a repeat if its common prefix with a
neighbour is ``length`` or more.  Rounds are bounded by the stretch, not by
the longest document, and equal stretches go through it once, with their
number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.workspace import RunFolder

#: Bytes of an anchor, and string starts looked at together.
ANCHOR, STARTS = 24, 1 << 19
#: Stretches that are sorted together; an anchor with more different ones is taken apart string by string.
SORTED = 20_000

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype="u8")
    out[0] = 1
    return np.multiply.accumulate(out)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Anchors:
    """Finds the stretches of a text whose strings of ``length`` bytes share an anchor."""

    def __init__(self, length: int):
        self.length, self.span = length, length - ANCHOR + 1
        self.up, self.down = powers(BASE, STARTS + length + 1), powers(BASE_INVERSE, STARTS + length + 1)

    def stretches(self, text: np.ndarray) -> list[np.ndarray]:
        """First string start, number of starts, anchor's place after the first, anchor's hash and stretch's hash."""
        found = [self._block(text[i : i + STARTS + self.length - 1], i) for i in range(0, len(text) - self.length + 1, STARTS)]
        return [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, "i8")] * 5

    def _block(self, text: np.ndarray, at: int) -> tuple[np.ndarray, ...]:
        n, w = len(text), self.span
        sums = np.zeros(n + 1, dtype="u8")
        np.cumsum(text * self.up[:n], out=sums[1:])
        short = mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * self.down[: n - ANCHOR + 1])
        # The place in the low bits makes the first of equal anchors the least.
        ranked = np.full(-(-len(short) // w) * w, 0xFFFFFFFFFFFFFFFF, dtype="u8")
        ranked[: len(short)] = (short & np.uint64(~0xFFFFF & 0xFFFFFFFFFFFFFFFF)) | np.arange(len(short), dtype="u8")
        rows = ranked.reshape(-1, w)
        ahead = np.minimum.accumulate(rows, axis=1).ravel()
        back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        starts = n - self.length + 1
        anchor = (np.minimum(back[:starts], ahead[w - 1 : w - 1 + starts]) & np.uint64(0xFFFFF)).astype("i8")
        first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        size = np.diff(np.r_[first, starts])
        place = anchor[first] - first
        whole = (sums[first + size + self.length - 1] - sums[first]) * self.down[first]
        whole = mixed(whole + (place * 512 + size).astype("u8") * np.uint64(0xA0761D6478BD642F))
        return first + at, size, place, short[anchor[first]].view("i8"), whole.view("i8")


def repeated_starts(groups: np.ndarray, columns: np.ndarray, length: int, last: int) -> np.ndarray:
    """Which strings of ``length`` symbols, by row and first column up to ``last``, stand in another row of the same group.

    ``groups`` is sorted; ``columns`` holds a stretch in each row, lined up.
    """
    n, width = columns.shape
    found = np.zeros((n, last), dtype=bool)
    order, common = np.arange(n), np.zeros(n + 1, dtype=np.int32)
    begins = np.r_[True, groups[1:] != groups[:-1]]
    for c in range(width - 1, -1, -1):
        symbol = columns[order, c]
        apart = np.r_[False, symbol[1:] != symbol[:-1]] & ~begins
        common[:n][~begins] += 1
        if apart.any():
            # Only groups whose symbols differ change their order.
            some = np.flatnonzero(np.isin(groups, groups[apart]))
            ranked = some[np.lexsort((symbol[some], groups[some]))]
            near = np.zeros(len(some), dtype=np.int32)
            joined = np.flatnonzero(np.r_[False, (groups[ranked[1:]] == groups[ranked[:-1]]) & (symbol[ranked[1:]] == symbol[ranked[:-1]])])
            bounds = np.column_stack([ranked[joined - 1] + 1, ranked[joined] + 1]).ravel()
            if len(bounds):
                near[joined] = np.minimum.reduceat(common, bounds)[::2]
            order[some], common[some] = order[ranked], near
        if c < last:
            long = np.flatnonzero(common[:n] >= length)
            found[order[long], c] = found[order[long - 1], c] = True
    return found


def document_key(docs: DataFrame) -> list[Column]:
    """Tells rows with different texts apart; rows equal in both have the same repeats."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("mark")]


STRETCH = "doc long, mark long, first long, size int, place int, anchor long, whole long"
PIECE = "anchor long, whole long, size int, place int, n long, bytes binary"
KINDS = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}


def batch_of(columns: list, schema: str) -> pa.RecordBatch:
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, KINDS[k]) for c, (_, k) in zip(columns, fields, strict=True)], names=[f for f, _ in fields])


def find_stretches(texts: DataFrame, length: int) -> DataFrame:
    """The stretches of every text (doc, mark, text) that is long enough."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = Anchors(length)
        for batch in batches:
            found, sizes = [], []
            for text in batch.column("text"):
                found.append(anchors.stretches(np.frombuffer(text.as_buffer(), "u1")))
                sizes.append(len(found[-1][0]))
            keys = [np.repeat(batch.column(c).to_numpy(), sizes) for c in ("doc", "mark")]
            if sum(sizes):
                yield batch_of(keys + [np.concatenate(c) for c in zip(*found, strict=True)], STRETCH)

    return texts.where(F.octet_length("text") >= length).mapInArrow(find, STRETCH)


def cut_pieces(texts: DataFrame, length: int) -> DataFrame:
    """The bytes of the stretches listed in ``wanted`` beside each text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, wanted in zip(batch.column("text"), batch.column("wanted").to_pylist(), strict=True):
                data = text.as_py().encode()
                rows += [(w["anchor"], w["whole"], w["size"], w["place"], w["n"], data[w["first"] : w["first"] + w["size"] + length - 1]) for w in wanted]
                if len(rows) > 20_000:
                    yield batch_of(list(zip(*rows, strict=True)), PIECE)
                    rows = []
            if rows:
                yield batch_of(list(zip(*rows, strict=True)), PIECE)

    return texts.select("text", "wanted").mapInArrow(cut, PIECE)


RUNS = "anchor long, whole long, low int, high int"


def sort_pieces(pieces: DataFrame, length: int) -> DataFrame:
    """Runs of string starts, from ``low`` up to ``high`` after a piece's first, that another piece of its anchor repeats."""
    span = length - ANCHOR + 1

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def runs(rows: list[tuple]) -> pa.RecordBatch:
            anchor, whole, size, place, _, data = (list(c) for c in zip(*rows, strict=True))
            # 255 is no byte of a text, so a string never matches past a piece's end.
            columns = np.full((len(rows), span + length - 1), 255, dtype="u1")
            for i, (p, d) in enumerate(zip(place, data, strict=True)):
                columns[i, span - 1 - p : span - 1 - p + len(d)] = np.frombuffer(d, "u1")
            found = repeated_starts(np.array(anchor), columns, length, span)
            begin = span - 1 - np.array(place)
            at = np.arange(span)
            found &= (at >= begin[:, None]) & (at < (begin + size)[:, None])
            edges = np.diff(np.pad(found.astype("i1"), ((0, 0), (1, 1))), axis=1)
            (row, low), (_, high) = np.nonzero(edges == 1), np.nonzero(edges == -1)
            return batch_of([np.array(anchor)[row], np.array(whole)[row], low - begin[row], high - begin[row]], RUNS)

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if len(held) >= SORTED and row[0] != held[-1][0]:
                    yield runs(held)
                    held = []
                held.append(row)
        if held:
            yield runs(held)

    return pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(sort, RUNS)


def single_strings(pieces: DataFrame, length: int) -> DataFrame:
    """The same runs as :func:`sort_pieces`, by counting each string; for anchors with too many pieces to sort in one task."""
    start = F.explode(F.sequence(F.lit(0), F.col("size") - 1)).alias("low")
    strings = pieces.select("anchor", "whole", start, "bytes")
    text = F.expr(f"substring(bytes, low + 1, {length})")
    strings = strings.select("anchor", "whole", "low", F.xxhash64(text).alias("a"), F.crc32(text).alias("b"))
    repeated = strings.groupBy("anchor", "a", "b").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    return strings.join(repeated, ["anchor", "a", "b"]).select("anchor", "whole", "low", (F.col("low") + 1).alias("high"))


def remove_repeats(docs: DataFrame, length: int = 200, carry: tuple[str, ...] = (), as_text: bool = False, sorted_together: int = SORTED) -> DataFrame:
    """(doc_id, the columns of ``carry``, n_bytes, n_removed, n_spans, kept) for every row of ``docs`` (doc_id, text).

    ``kept`` holds the UTF-8 bytes of the text that are in no repeat, or
    ``as_text`` the characters of which no byte is;
    ``n_spans`` counts the stretches removed.  Repeats are judged on the texts
    as given, so no copy of a repeat is spared.  A null text is empty.  Rows
    that are repeated count as two documents and lose what they share.  An
    empty table gives an empty result.
    """
    run = RunFolder(docs.sparkSession, "repeats")
    texts = docs.select(*document_key(docs), "text")
    stretches = run.write(find_stretches(texts, length), "stretches")
    by_anchor = stretches.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high"))
    # Written first, so that the join below has plain exchanges on both sides and Spark can split a common anchor.
    repeated = run.write(by_anchor.where("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("differ")), "anchors")
    shared = run.write(stretches.join(repeated, "anchor"), "shared")
    run.drop("stretches")

    differing = shared.where("differ")
    one = F.min(F.struct("doc", "mark", "first", "size", "place")).alias("one")
    kinds = run.write(differing.groupBy("anchor", "whole").agg(F.count(F.lit(1)).alias("n"), one), "kinds")
    wanted = F.collect_list(F.struct("anchor", "whole", "n", "one.first", "one.size", "one.place")).alias("wanted")
    listed = kinds.groupBy(F.col("one.doc").alias("doc"), F.col("one.mark").alias("mark")).agg(wanted)
    pieces = run.write(cut_pieces(texts.join(listed, ["doc", "mark"]), length), "pieces")
    many = pieces.groupBy("anchor").agg(F.count(F.lit(1)).alias("m")).where(F.col("m") > sorted_together).select("anchor")
    runs = sort_pieces(pieces.join(many, "anchor", "left_anti"), length).union(single_strings(pieces.join(many, "anchor", "left_semi"), length))

    whole = kinds.where("n > 1").select("anchor", "whole", F.lit(0).alias("low"), F.col("one.size").alias("high"))
    partly = differing.join(runs.union(whole), ["anchor", "whole"])
    span = F.struct((F.col("first") + F.col("low")).alias("a"), (F.col("first") + F.col("high") + length - 1).alias("b"))
    spans = partly.select("doc", "mark", span.alias("span")).union(
        shared.where("not differ").select("doc", "mark", F.struct(F.col("first").alias("a"), (F.col("first") + F.col("size") + length - 1).alias("b")))
    )
    removed = run.write(spans.groupBy("doc", "mark").agg(F.sort_array(F.collect_set("span")).alias("spans")), "removed")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                data, kept, at, n = (text or "").encode(), [], 0, 0
                for s in spans or []:
                    if s["a"] > at or not n:
                        kept.append(data[at : s["a"]])
                        n += 1
                    at = max(at, s["b"])
                kept.append(data[at:])
                left = b"".join(kept)
                rows.append((len(data), len(data) - len(left), n, left.decode(errors="ignore") if as_text else left))
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string() if as_text else pa.binary()]
            found = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in same), *found], names=[*same, "n_bytes", "n_removed", "n_spans", "kept"])

    same = ["doc_id", *carry]
    kinds = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in same)
    both = docs.select(*same, "text", *document_key(docs)).join(removed, ["doc", "mark"], "left").select(*same, "text", "spans")
    return both.mapInArrow(cut, f"{kinds}, n_bytes long, n_removed long, n_spans long, kept {'string' if as_text else 'binary'}")
