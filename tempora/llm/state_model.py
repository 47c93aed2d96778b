"""Scoring of texts with a hidden Markov model of their words.

The model emits symbols: the most frequent words have one each, all others
share a fixed number of classes, within which a word's probability follows its
count.  Baum-Welch training adds up expected counts in every task over all
training texts; the driver sees their sum, whose size the model fixes.  A
text's score is exact: one scaled forward pass over its symbols, plus the
words' probabilities within their classes.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.llm.simhash import LOWER
from tempora.llm.word_pieces import texts_of
from tempora.workspace import RunFolder

#: Words with a symbol of their own, and classes of the others.  The end of a text is the last symbol.
WORDS, CLASSES = 12_000, 2_000
END, SYMBOLS = WORDS + CLASSES, WORDS + CLASSES + 1
#: Most frequent words whose counts every task knows; the others' are joined.
COMMON = 200_000
#: Training reads texts in runs of this many symbols, each with up to ``CONTEXT`` symbols of its text on either side,
#: beyond which the states no longer depend on each other.  ``BLOCK`` symbols are in work at a time.
RUN, CONTEXT, BLOCK = 480, 32, 1 << 19
#: Training ends when a round raises the mean log10 probability of a symbol by less than this.
SETTLED = 1e-3

#: Symbols of a text, and where among them a run begins and ends; the others are its context.
Run = tuple[np.ndarray, int, int]


def words_of(text: str) -> list[bytes]:
    """The words of ``text``, A to Z in lower case: runs of anything but space and the control characters 9 to 13."""
    return text.encode().translate(LOWER).split()


@dataclass
class StateModel:
    """First-state, transition and emission probabilities; emissions have a row for each symbol."""

    first: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    @classmethod
    def start(cls, shares: np.ndarray, states: int, seed: int) -> StateModel:
        """States that seldom change and differ by chance from the symbols' ``shares``."""
        emits = shares[:, None] * np.random.default_rng(seed).gamma(2.0, 0.5, (len(shares), states))
        moves = np.full((states, states), 0.02 / max(1, states - 1))
        np.fill_diagonal(moves, 0.98 if states > 1 else 1.0)
        return cls(np.full(states, 1 / states), moves, emits / emits.sum(axis=0))

    @classmethod
    def fit(cls, counts: np.ndarray, shares: np.ndarray, prior: float = 1000.0) -> StateModel:
        """The model of the expected ``counts``: a row for each state with its first, move and symbol counts.

        ``prior`` symbols of the overall ``shares`` are added to each state, so no symbol is impossible.
        """
        states = len(counts)
        first, moves, emits = counts[:, 0] + 1, counts[:, 1 : states + 1] + 1, counts[:, states + 1 :].T + prior * shares[:, None]
        return cls(first / first.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))

    def log10(self, sequences: list[np.ndarray]) -> np.ndarray:
        """The log10 probability of each sequence of symbols, by the forward recursion scaled at each step."""
        lengths = np.array([len(s) for s in sequences], dtype=np.int64)
        order = np.argsort(-lengths, kind="stable")
        flat = np.concatenate([*sequences, np.zeros(0, np.uint16)])
        starts = (np.cumsum(lengths) - lengths)[order]
        active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        total, ahead, ones = np.zeros(len(order)), np.tile(self.first, (len(order), 1)), np.ones(len(self.first))
        for t, n in enumerate(active):
            now = ahead[:n] * self.emits[flat[starts[:n] + t]]
            scale = now @ ones
            total[:n] += np.log10(scale)
            ahead = (now / scale[:, None]) @ self.moves
        out = np.empty(len(order))
        out[order] = total
        return out

    def expect(self, runs: list[Run]) -> tuple[np.ndarray, float]:
        """Expected counts over ``runs`` of texts, as :meth:`fit` takes them, and the log10 probability of their symbols.

        A run's context shapes its states but isn't counted.  Only a text's
        first run counts for the first states; the others count the move into them.
        """
        states = len(self.first)
        runs = sorted(runs, key=lambda r: len(r[0]), reverse=True)
        lengths = np.array([len(r) for r, _, _ in runs])
        begins, ends = np.array([r[1:] for r in runs]).T
        active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
        table = np.zeros((lengths[0], len(runs)), dtype=np.int64)
        for i, (r, _, _) in enumerate(runs):
            table[: len(r), i] = r
        steps = np.arange(lengths[0])[:, None]
        own = (steps >= begins) & (steps < ends)
        table[~own & (steps < lengths)] += SYMBOLS
        usual = np.linalg.matrix_power(self.moves, 1 << 12)[0]
        emits, moves, first, usual, ones = (x.astype("f4") for x in (self.emits, self.moves, self.first, usual, np.ones(states)))
        here, seen, scales = [], [], []
        ahead = np.where(begins[:, None] == 0, first, usual)
        for t, n in enumerate(active):
            seen.append(emits[table[t, :n] % SYMBOLS])
            now = ahead[:n] * seen[t]
            scales.append(1 / np.maximum(now @ ones, 1e-30))
            here.append(now * scales[t][:, None])
            ahead = here[t] @ moves
        likelihood = -sum(float(np.log10(scales[t][own[t, :n]]).sum(dtype=float)) for t, n in enumerate(active))
        counts, moved = np.zeros((states, 1 + states + SYMBOLS)), np.zeros((states, states))
        after = np.ones((len(runs), states), dtype="f4")
        for t in range(len(active) - 1, -1, -1):
            n = active[t]
            seen[t] *= after[:n]
            seen[t] *= scales[t][:, None]
            back = seen[t] @ moves.T
            if t:
                mine = slice(None) if own[t, :n].all() else own[t, :n]
                moved += here[t - 1][:n][mine].T @ seen[t][mine]
                here[t] *= after[:n]
                after[:n] = back
            else:
                here[0] *= after[:n]
        symbols, shares = np.concatenate([table[t, :n] for t, n in enumerate(active)]), np.concatenate(here)
        counts[:, 0] = here[0][begins == 0].sum(axis=0)
        counts[:, 1 : states + 1] = moved * self.moves
        for k in range(states):
            counts[k, states + 1 :] = np.bincount(symbols, weights=shares[:, k], minlength=SYMBOLS)[:SYMBOLS]
        return counts, likelihood


def runs_of(symbols: np.ndarray) -> Iterator[Run]:
    """The runs of a text of ``symbols`` with their context."""
    for i in range(0, len(symbols), RUN):
        before = min(i, CONTEXT)
        yield symbols[i - before : i + RUN + CONTEXT], before, before + min(RUN, len(symbols) - i)


def blocks_of(runs: Iterable[Run], size: int) -> Iterator[list[Run]]:
    """``runs`` in lists of about ``size`` symbols."""
    block, held = [], 0
    for r in runs:
        block.append(r)
        held += len(r[0])
        if held >= size:
            yield block
            block, held = [], 0
    if block:
        yield block


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over all rows of ``texts`` (text), counted in each task before they are added up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], names=["word", "n"])
            held.clear()
            return out

        for batch in batches:
            for text in texts_of(batch):
                held.update(words_of(text))
                if len(held) > 500_000:
                    yield flush()
        yield flush()

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def common_words(counts: DataFrame, most: int = COMMON) -> list[tuple[bytes, int]]:
    """The most frequent words and their counts, as many as fit ``most`` without parting words of like counts."""
    level = F.floor(16 * F.log2("n")).alias("level")
    left, least = most, None
    for r in counts.groupBy(level).agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("level")).collect():
        left -= r["words"]
        if left < 0:
            break
        least = r["level"]
    if least is None:
        return []
    found = counts.where(level >= least).collect()
    return sorted(((bytes(r["word"]), r["n"]) for r in found), key=lambda w: (-w[1], w[0]))


class Vocabulary:
    """What every task knows of the common words and of the classes."""

    def __init__(self, common: list[tuple[bytes, int]], classes: dict[int, tuple[int, int]]):
        self.place = {w: i for i, (w, _) in enumerate(common)}
        #: log10 of what a word's count plus one is divided by within its class.
        self.size = np.log10([sum(classes.get(c, (0, 0))) + 1 for c in range(CLASSES)])
        self.logs = np.log10([n + 1 for _, n in common] or [1])
        self.symbols = np.array([i if i < WORDS else WORDS + crc32(w) % CLASSES for i, (w, _) in enumerate(common)] or [0], dtype=np.uint16)

    def read(self, text: str) -> tuple[np.ndarray, int, float, float, list[bytes], list[int]]:
        """Symbols with the end; then how many words are common and the sum of their log10(count + 1); then what the
        words with a symbol of their own take from that sum, with the class sizes of the others; then the words that
        aren't common, with frequencies."""
        words = words_of(text)
        get = self.place.get
        places = np.fromiter([get(w, -1) for w in words], dtype=np.int64, count=len(words))
        common = places >= 0
        symbols = self.symbols[places]
        rest = [words[i] for i in np.flatnonzero(~common).tolist()]
        symbols[~common] = [WORDS + crc32(w) % CLASSES for w in rest]
        logs, own = self.logs[places], symbols < WORDS
        inside = -logs[own].sum() - self.size[symbols[~own] - WORDS].sum()
        rare = Counter(rest)
        return np.append(symbols, np.uint16(END)), int(common.sum()), float(logs[common].sum()), float(inside), list(rare), list(rare.values())


def train(sequences: DataFrame, shares: np.ndarray, states: int, seed: int, settled: float = SETTLED) -> StateModel:
    """Baum-Welch over all rows of ``sequences`` (symbols: little-endian unsigned 16-bit integers).

    It goes on for as many rounds as raise the mean log10 probability of a symbol by ``settled`` or more.
    """
    model, reached = StateModel.start(shares, states, seed), -math.inf

    def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, likelihood = np.zeros((states, 1 + states + SYMBOLS)), 0.0
        runs = (r for b in batches for x in b.column("symbols") for r in runs_of(np.frombuffer(x.as_buffer(), "<u2")))
        for block in blocks_of(runs, BLOCK):
            counts, found = model.expect(block)
            total += counts
            likelihood += found
        yield counts_batch([*enumerate(total), (states, np.array([likelihood]))])

    while True:
        parts = sequences.select("symbols").mapInArrow(expected, "state int, counts binary")
        sums = {r["state"]: np.frombuffer(r["counts"], "<f8") for r in parts.repartition(states, "state").mapInArrow(add_counts, "state int, counts binary").collect()}
        if not sums:
            return model
        counts = np.array([sums[k] for k in range(states)])
        model = StateModel.fit(counts, shares)
        mean = sums[states][0] / max(1.0, counts[:, states + 1 :].sum())
        if mean - reached < settled:
            return model
        reached = mean


def counts_batch(rows: Iterable[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    rows = list(rows)
    return pa.RecordBatch.from_arrays([pa.array([k for k, _ in rows], pa.int32()), pa.array([c.astype("<f8").tobytes() for _, c in rows], pa.binary())], names=["state", "counts"])


def add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of the counts of each state."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for state, counts in zip(batch.column("state").to_pylist(), batch.column("counts"), strict=True):
            total[state] = total.get(state, 0) + np.frombuffer(counts.as_buffer(), "<f8")
    yield counts_batch(total.items())


def held_out(doc_id: Column) -> Column:
    """One document in seven, by a checksum of its id; a null id is none of them."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 7 == 2


def score_documents(docs: DataFrame, states: int = 8, seed: int = 1, settled: float = SETTLED) -> DataFrame:
    """Log10 probabilities of every text of ``docs`` (doc_id, text), learned from those that aren't held out.

    Columns: doc_id, held_out, n_tokens (words and the end), n_known (tokens
    seen in training), train_tokens, base_score (of single tokens by their
    counts plus one) and score (of the model).  A null text is empty and has
    the end alone.  Repeated rows and null ids are scored row by row.  An
    empty table gives an empty result; with no training texts every word is
    unknown.
    """
    spark = docs.sparkSession
    run = RunFolder(spark, "scores")
    rows = docs.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out"))
    counts = run.write(word_counts(rows.where(~F.col("held_out"))), "counts")
    ends = rows.where(~F.col("held_out")).count()
    sums = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("words")).first()
    n_tokens, n_distinct = sums["n"] + ends, sums["words"] + (ends > 0)

    common = common_words(counts)
    own = spark.createDataFrame([(bytearray(w),) for w, _ in common[:WORDS]], "word binary")
    classed = counts.join(F.broadcast(own), "word", "left_anti").groupBy((F.crc32("word") % CLASSES).alias("c"))
    classes = {r["c"]: (r["n"], r["words"]) for r in classed.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect()}
    shares = np.ones(SYMBOLS)
    shares[: len(common[:WORDS])] += [n for _, n in common[:WORDS]]
    shares[[WORDS + c for c in classes]] += [n for n, _ in classes.values()]
    shares[END] += ends
    shares /= shares.sum()
    vocabulary = spark.sparkContext.broadcast(Vocabulary(common, classes))

    fields = {"n_known": pa.int64(), "logs": pa.float64(), "inside": pa.float64(), "rare": pa.list_(pa.binary()), "times": pa.list_(pa.int64())}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols, *rest = list(zip(*map(vocabulary.value.read, texts_of(batch)), strict=True)) or [[]] * 6
            columns = [pa.array([s.astype("<u2").tobytes() for s in symbols], pa.binary()), *(pa.array(c, k) for c, k in zip(rest, fields.values(), strict=True))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), *columns], names=["doc_id", "held_out", "symbols", *fields])

    kind = docs.schema["doc_id"].dataType.simpleString()
    read_rows = rows.mapInArrow(read, f"doc_id {kind}, held_out boolean, symbols binary, n_known long, logs double, inside double, rare array<binary>, times array<long>")
    sequences = run.write(read_rows.withColumn("row", F.monotonically_increasing_id()), "sequences")
    model = spark.sparkContext.broadcast(train(sequences.where(~F.col("held_out")), shares, states, seed, settled))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.value.log10([np.frombuffer(x.as_buffer(), "<u2") for x in batch.column("symbols")])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(found, pa.float64())], names=[*kept, "symbols_score"])

    kept = ["row", "doc_id", "held_out", "n_tokens", "n_known", "logs", "inside"]
    sized = sequences.withColumn("n_tokens", (F.length("symbols") / 2).cast("long"))
    scored = sized.select(*kept, "symbols").mapInArrow(score, f"row long, doc_id {kind}, held_out boolean, n_tokens long, n_known long, logs double, inside double, symbols_score double")

    words = sequences.select("row", F.explode(F.arrays_zip("rare", "times")).alias("w")).select("row", "w.rare", "w.times")
    found = words.join(counts.withColumnRenamed("word", "rare"), "rare")
    joined = found.groupBy("row").agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_logs"))
    more, more_logs = F.coalesce("more", F.lit(0)), F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
    end_log = math.log10(ends + 1)
    return scored.join(joined, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + more + (1 if ends else 0)).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (more_logs + end_log - F.col("n_tokens") * math.log10(n_tokens + n_distinct + 1)).alias("base_score"),
        (F.col("symbols_score") + more_logs + F.col("inside")).alias("score"),
    )
