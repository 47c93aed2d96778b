"""Quality rules judged by host.

Every document is tested against a few rules.  A host's share of failing
documents is shrunk towards that of all hosts with a beta prior fitted to the
hosts themselves, so a host with few documents isn't judged on chance.
Documents of a host whose shrunk share is too high are dropped with it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.word_pieces import parts_of, texts_of
from tempora.workspace import RunFolder

#: Characters that prose has little of.
SYMBOLS = "#*$%&|<>"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and words in repeated three-word runs.

    Words are runs of anything but space and the control characters 9 to 13.
    A line with a word that equals an earlier line is a repeated line.  A word
    counts as repeated if any run of three words that holds it occurs twice.
    """
    data = text.encode()
    words = data.split()
    n = len(words)
    n_chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
    lines = Counter(data.split(b"\n"))
    repeated_lines = sum(k - 1 for line, k in lines.items() if k > 1 and line.split())
    runs = list(zip(words, words[1:], words[2:], strict=False))
    n_repeat = 0
    if len(set(runs)) < len(runs):
        times, covered = Counter(runs), 0
        for i, run in enumerate(runs):
            if times[run] > 1:
                n_repeat += i + 3 - max(covered, i)
                covered = i + 3
    return n, n_chars, sum(map(text.count, SYMBOLS)), repeated_lines, n_repeat


def document_rules(docs: DataFrame, host: str = "source", carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """(the columns of ``carry``, host, the five counts, base_failed, failed) for every row of ``docs`` (text, host).

    ``base_failed``: under 50 words, or over half of the words in repeated
    runs.  ``failed``: that, or more than one symbol in every five words, a
    tenth of the words' worth of repeated lines, or words longer than 15
    characters on average.  A null text has no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts_of(batches):
            found = list(zip(*map(text_counts, texts_of(batch)), strict=True)) or [[]] * len(COUNTS)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in same), *(pa.array(c, pa.int64()) for c in found)],
                names=[*same, *COUNTS],
            )

    same = [*carry, "host"]
    rows = docs.select(*carry, F.col(host).cast("string").alias("host"), *([] if "text" in carry else ["text"]))
    counted = rows.mapInArrow(count, ", ".join([*(f"{c} {rows.schema[c].dataType.simpleString()}" for c in same), *(f"{c} long" for c in COUNTS)]))
    n = F.col("n_words")
    base = (n < 50) | (100 * F.col("n_repeat_words") > 50 * n)
    other = (5 * F.col("n_symbols") > n) | (10 * F.col("n_dup_lines") > n) | (F.col("word_chars") > 15 * n)
    return counted.withColumn("base_failed", base).withColumn("failed", base | other)


def host_verdicts(rules: DataFrame, worst_rate: float = 0.5) -> DataFrame:
    """(host, n_docs, n_failed, rate, host_kept) for every host of ``rules`` (host, failed).

    The beta prior has the mean of all documents and the spread of the hosts'
    shares beyond that of chance, both by moments.  ``rate`` is the host's
    posterior mean; a host over ``worst_rate`` isn't kept.  Documents without
    a host are one host, null.
    """
    hosts = rules.groupBy("host").agg(F.count(F.lit(1)).alias("n_docs"), F.sum(F.col("failed").cast("long")).alias("n_failed"))
    n, bad = F.col("n_docs"), F.col("n_failed")
    sums = hosts.agg(
        F.sum("n_docs").alias("docs"),
        F.sum("n_failed").alias("failed"),
        F.count(F.lit(1)).alias("hosts"),
        F.sum(bad * bad / n).alias("squares"),
    ).first()
    mean = (sums["failed"] or 0) / max(1, sums["docs"] or 0)
    strength = prior_strength(mean, sums["docs"] or 0, sums["hosts"], sums["squares"] or 0.0)
    rate = (bad + F.lit(mean * strength)) / (n + F.lit(strength))
    return hosts.withColumn("rate", rate).withColumn("host_kept", F.col("rate") <= worst_rate)


def prior_strength(mean: float, docs: int, hosts: int, squares: float) -> float:
    """How many documents the prior is worth: its two parameters' sum.

    ``squares`` sums failed² / documents over the hosts.  Their excess over
    chance gives the correlation within a host.  Where there is none, or just
    one host, the prior is worth all documents.
    """
    chance = mean * (1 - mean)
    if docs <= hosts or not chance:
        return float(max(1, docs))
    within = ((squares - docs * mean * mean) / chance - (hosts - 1)) / (docs - hosts)
    return min(1 / within - 1, float(docs)) if 0 < within < 1 else float(docs if within <= 0 else 1)


def judge_documents(docs: DataFrame, host: str = "source", worst_rate: float = 0.5) -> DataFrame:
    """The rules of every row of ``docs`` with its host's verdict: ``kept`` unless it failed the base rules or its host did.

    An empty table gives an empty result; repeated rows and null ids are
    judged row by row.
    """
    rules = RunFolder(docs.sparkSession, "rules").write(document_rules(docs, host), "documents")
    return with_verdicts(rules, host_verdicts(rules, worst_rate))


def with_verdicts(rules: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``rules`` with their hosts' rate and verdict, and ``kept``."""
    verdicts = verdicts.select(F.col("host").alias("_host"), "rate", "host_kept")
    joined = rules.join(verdicts, F.col("host").eqNullSafe(F.col("_host")), "left").drop("_host")
    return joined.withColumn("kept", ~F.col("base_failed") & F.col("host_kept"))
