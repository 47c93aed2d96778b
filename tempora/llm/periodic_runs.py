"""Stretches of text that repeat a few words over and over.

A run is a stretch of consecutive words that repeats with a period and can't
be made longer on either side.  Every run holds a Lyndon word of its period's
length: one smaller than all its own ends, under the order of the words or its
reverse.  So the longest Lyndon word at each place, under both orders, is a
candidate root, and extending it to both sides as far as the text agrees with
itself one period on gives the run.

How far two places agree is read off suffix trees of the words and of their
reversal (Ukkonen's construction).  A tour of a tree lists the suffixes in
order with the depth at which each leaves the one before; the lowest of those
depths between two suffixes is how far they agree, found in constant time from
a table of minima.

Trees are grown only where a run can be: behind its first period, every word
of a run stands at most one period after its last occurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tempora.llm.word_pieces import parts_of, texts_of

#: Ends every sequence of words; smaller than all of them.
END = -1
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class SuffixTree:
    """The suffix tree of a sequence of numbers from 0 on.

    ``start`` holds where each node's label begins in the sequence, ``depth``
    the length of the path down to it, and ``below`` its children by their
    label's first number, or None for a leaf.
    """

    def __init__(self, sequence: list[int]):
        self.sequence = s = [*sequence, END]
        size = len(s)
        start, end, link, below = [0], [0], [0], [{}]
        node = edge = length = waiting = 0
        for i, symbol in enumerate(s):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = i
                child = below[node].get(s[edge])
                if child is None:
                    below[node][s[edge]] = len(start)
                    start.append(i), end.append(size), link.append(0), below.append(None)
                    inner = node
                else:
                    span = end[child] - start[child]
                    if length >= span:
                        node, edge, length = child, edge + span, length - span
                        continue
                    split = start[child] + length
                    if s[split] == symbol:
                        if unlinked:
                            link[unlinked] = node
                        length += 1
                        break
                    inner = len(start)
                    below[node][s[edge]] = inner
                    start.append(start[child]), end.append(split), link.append(0)
                    below.append({s[split]: child, symbol: inner + 1})
                    start[child] = split
                    start.append(i), end.append(size), link.append(0), below.append(None)
                if unlinked:
                    link[unlinked] = inner
                unlinked = inner
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1
        self.start, self.end, self.below = start, end, below

    def tour(self, backwards: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes in order, and how far each agrees with the one before.

        ``backwards`` turns the order of the numbers round; the end stays the smallest.
        """
        size = len(self.sequence)
        start, end, below = self.start, self.end, self.below
        suffixes, shared = [], []
        ahead = [(0, 0, 0)]
        while ahead:
            node, depth, left = ahead.pop()
            depth += end[node] - start[node]
            children = below[node]
            if children is None:
                suffixes.append(size - depth)
                shared.append(left)
                continue
            order = sorted(children, reverse=not backwards)
            if backwards and order[0] == END:
                order.append(order.pop(0))
            ahead.extend((children[c], depth, depth) for c in order[:-1])
            ahead.append((children[order[-1]], depth, left))
        return np.array(suffixes), np.array(shared)


class Agreement:
    """How far a sequence agrees with itself from any two places on."""

    def __init__(self, suffixes: np.ndarray, shared: np.ndarray):
        self.rank = ranks(suffixes)
        self.lowest = [shared.astype(np.int32)]
        while (step := 1 << len(self.lowest) - 1) * 2 <= len(shared):
            below = self.lowest[-1]
            self.lowest.append(np.minimum(below[:-step], below[step:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of different places, the number of equal items on end."""
        a, b = self.rank[a], self.rank[b]
        first, last = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(last - first)[1] - 1
        found = np.empty(len(a), np.int64)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.lowest[k][first[at]], self.lowest[k][last[at] - (1 << k)])
        return found


def ranks(suffixes: np.ndarray) -> np.ndarray:
    """Each suffix's place in the order."""
    rank = np.empty_like(suffixes)
    rank[suffixes] = np.arange(len(suffixes))
    return rank


def lyndon_lengths(rank: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word at each place: up to the next smaller suffix."""
    order = rank.tolist()
    ends = [0] * (len(order) - 1)
    open_places: list[int] = []
    for i, r in enumerate(order):
        while open_places and order[open_places[-1]] > r:
            j = open_places.pop()
            ends[j] = i - j
        open_places.append(i)
    return np.array(ends, dtype=np.int64)


def runs_within(symbols: np.ndarray, keep: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The runs (start, length, period) of a sequence that ``keep`` accepts by length and period, in order."""
    n = len(symbols)
    tree = SuffixTree(symbols.tolist())
    suffixes, shared = tree.tour()
    ahead = Agreement(suffixes, shared)
    back = Agreement(*SuffixTree(symbols[::-1].tolist()).tour())
    found = []
    for rank in (ahead.rank, ranks(tree.tour(backwards=True)[0])):
        root = np.arange(n)
        period = lyndon_lengths(rank)
        right = ahead(root, root + period)
        # Place i - 1 is place n - i of the reversal, whose place n is the end.
        left = back(n - root, n - root - period)
        found.append(np.stack([root - left, left + period + right, period], axis=1))
    runs = np.unique(np.concatenate(found), axis=0)
    runs = runs[keep(runs[:, 1], runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def last_seen(symbols: np.ndarray) -> np.ndarray:
    """How many places back each item stood last; more than there are if it didn't."""
    order = np.argsort(symbols, kind="stable")
    gaps = np.full(len(symbols), 2 * len(symbols) + 1)
    again = symbols[order[1:]] == symbols[order[:-1]]
    gaps[order[1:][again]] = np.diff(order)[again]
    return gaps


def stretches(symbols: np.ndarray, min_length: int, min_power: int) -> list[tuple[int, int]]:
    """Parts of a sequence, as (start, end), that hold all its runs and one more item on each side of them.

    A run of period p goes on for at least ``needed`` items after its first p,
    each last seen at most p places back.  Periods are looked for up to one
    power of two after another.
    """
    n, gaps, found, longest = len(symbols), last_seen(symbols), [], 1
    while (least := longest // 2 + 1) * min_power <= n:
        needed = max(min_length - longest, (min_power - 1) * least)
        near = np.flatnonzero(gaps > longest)
        begins, ends = np.concatenate([[0], near + 1]), np.concatenate([near, [n]])
        for i in np.flatnonzero(ends - begins >= needed):
            found.append((max(0, int(begins[i]) - longest - 1), min(n, int(ends[i]) + 1)))
        longest *= 2
    merged: list[tuple[int, int]] = []
    for a, b in sorted(found):
        if merged and a <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
        else:
            merged.append((a, b))
    return merged


def find_runs(words: list[bytes], min_length: int = 6, min_power: int = 4) -> np.ndarray:
    """All runs (start, length, period) of ``words`` of ``min_length`` words and ``min_power`` periods or more, in order."""

    def keep(length: np.ndarray, period: np.ndarray) -> np.ndarray:
        return length >= np.maximum(min_length, min_power * period)

    if min_power < 2:
        raise ValueError("a run has two periods or more")
    numbers: dict[bytes, int] = {}
    symbols = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64)
    found = [runs_within(symbols[a:b], keep) + [a, 0, 0] for a, b in stretches(symbols, min_length, min_power)]
    return np.concatenate(found) if found else np.empty((0, 3), np.int64)


def without_repetition(words: list[bytes], runs: np.ndarray) -> bytes:
    """``words`` joined by spaces, of each run only the first period."""
    if not len(runs):
        return b" ".join(words)
    kept = np.ones(len(words), bool)
    for start, length, period in runs.tolist():
        kept[start + period : start + length] = False
    return b" ".join([words[i] for i in np.flatnonzero(kept)])


def periodic_runs(docs: DataFrame, min_length: int = 6, min_power: int = 4) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for every row of ``docs`` (doc_id, text).

    Words are runs of anything but space and the control characters 9 to 13,
    numbered from 0.  ``runs`` lists every run of at least ``min_length`` words
    and ``min_power`` periods as start, length and smallest period, by start,
    then period.  ``collapsed`` has the words joined by single spaces, without
    those that a run holds after its first period.

    A null or empty text has no words, no runs and an empty ``collapsed``.
    Repeated rows and null ids are searched row by row, an empty table gives
    an empty result, and other columns are not read.  Memory follows the
    longest repeating stretch of a text, by about a kilobyte a word.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts_of(batches):
            words = [t.encode().split() for t in texts_of(batch)]
            runs = [find_runs(w, min_length, min_power) for w in words]
            rows = np.concatenate([np.empty((0, 3), np.int64), *runs])
            offsets = np.cumsum([0, *map(len, runs)], dtype=np.int32)
            listed = pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()], fields=list(RUN))
            collapsed = [without_repetition(w, r).decode() for w, r in zip(words, runs, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, words), pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), listed), pa.array(collapsed, pa.string())],
                names=["doc_id", "n_words", "runs", "collapsed"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    run = "array<struct<start: long, length: long, period: long>>"
    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {kind}, n_words long, runs {run}, collapsed string")
