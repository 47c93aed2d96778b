"""Runs of repeated words, against brute force over small made-up texts."""

import random

import pytest

from tempora.llm.periodic_runs import find_runs, periodic_runs


def runs_by_hand(words, min_length=6, min_power=4):
    """Every stretch that repeats with its smallest period and can't be made longer."""
    found = []
    for p in range(1, len(words) // min_power + 1):
        start = 0
        while start + p < len(words):
            end = start
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            length, part = end - start + p, words[start : end + p]
            smallest = not any(part[q:] == part[:-q] for q in range(1, p))
            if end > start and smallest and length >= max(min_length, min_power * p):
                found.append((start, length, p))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_words(chance):
    words = []
    for _ in range(chance.randint(0, 6)):
        root = [b"%d" % chance.randrange(chance.choice([1, 2, 4])) for _ in range(chance.randint(1, 7))]
        words += (root * 9)[: chance.randint(1, 40)]
    return words


@pytest.mark.parametrize("limits", [(6, 4), (2, 2), (10, 3)])
def test_runs(limits):
    chance = random.Random(7)
    for _ in range(400):
        words = made_up_words(chance)
        assert [tuple(r) for r in find_runs(words, *limits).tolist()] == runs_by_hand(words, *limits)


def collapsed_by_hand(words):
    gone = {i for s, length, p in runs_by_hand(words) for i in range(s + p, s + length)}
    return b" ".join(w for i, w in enumerate(words) if i not in gone).decode()


@pytest.mark.parametrize("table", ["odd_docs", "no_docs"])
def test_odd_rows(table, request):
    docs = request.getfixturevalue(table)
    want = []
    for r in docs.collect():
        words = (r.text or "").encode().split()
        want.append((r.doc_id, len(words), runs_by_hand(words), collapsed_by_hand(words)))
    found = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_long_text(spark):
    """A phrase said 20,000 times between two long stretches without repetition."""
    text = " ".join([*map(str, range(30_000)), *["so", "they", "say"] * 20_000, *map(str, range(30_000))])
    (r,) = periodic_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [tuple(x) for x in r.runs] == [(30_000, 60_000, 3)]
    assert r.n_words == 120_000 and len(r.collapsed.split()) == 60_003
