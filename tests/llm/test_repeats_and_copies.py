"""Repeated strings and near copies, against brute force over small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from tempora.llm import repeated_bytes, simhash


def cut_by_hand(texts, length):
    places = defaultdict(list)
    for d, t in enumerate(texts):
        for i in range(len(t) - length + 1):
            places[t[i : i + length]].append((d, i))
    gone = [np.zeros(len(t) + 1, bool) for t in texts]
    for some in places.values():
        if len(some) > 1:
            for d, i in some:
                gone[d][i : i + length] = True
    return [(len(t), int(g.sum()), int((np.diff(g.astype(int)) == 1).sum() + g[0]), bytes(b for b, x in zip(t, g, strict=False) if not x)) for t, g in zip(texts, gone, strict=True)]


def made_up_texts(seed):
    """Texts that share passages, whole or with a changed letter, next to runs of one letter and short periods."""
    chance = random.Random(seed)
    letters = "abcdé ü"
    passages = ["".join(chance.choices(letters, k=chance.randint(30, 160))) for _ in range(8)]
    passages += ["a" * 90, "ab" * 50, "xyz" * 40]
    texts = []
    for _ in range(60):
        parts = []
        for _ in range(chance.randint(0, 5)):
            p = chance.choice(passages)
            i = chance.randrange(len(p))
            parts += [chance.choice([p, p[:i] + "Q" + p[i + 1 :], p[i:]]), "".join(chance.choices(letters, k=chance.randint(0, 25)))]
        texts.append("".join(parts))
    return texts + texts[:4] + ["", "short"]


@pytest.mark.parametrize("together", [20_000, 3])
@pytest.mark.parametrize("length", [32, 40])
def test_repeats(spark, length, together):
    texts = made_up_texts(length)
    rows = [(i if i % 9 else None, t) for i, t in enumerate(texts)]
    found = repeated_bytes.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), length, sorted_together=together)
    want = Counter((i, *c) for (i, _), c in zip(rows, cut_by_hand([t.encode() for t in texts], length), strict=True))
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()) == want


@pytest.mark.parametrize("table", ["odd_docs", "no_docs"])
def test_repeats_of_odd_rows(table, request):
    docs = request.getfixturevalue(table)
    rows = docs.collect()
    want = Counter((r.doc_id, *c) for r, c in zip(rows, cut_by_hand([(r.text or "").encode() for r in rows], 200), strict=True))
    found = repeated_bytes.remove_repeats(docs, 200).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == want


def test_stretches_cross_blocks(monkeypatch):
    text = np.frombuffer(random.Random(3).randbytes(5000), "u1")
    whole = repeated_bytes.Anchors(40).stretches(text)
    monkeypatch.setattr(repeated_bytes, "STARTS", 700)
    parts = repeated_bytes.Anchors(40).stretches(text)
    for first, size, *_ in (whole, parts):
        assert np.array_equal(np.concatenate([np.arange(a, a + n) for a, n in zip(first, size, strict=True)]), np.arange(5000 - 39))


def print_by_hand(text, shingle):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components_by_hand(values, radius):
    group = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= radius and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    return group


@pytest.mark.parametrize("table", ["documents", "odd_docs", "no_docs"])
def test_near_duplicates(table, request):
    docs = request.getfixturevalue(table)
    rows = docs.collect()
    prints = [print_by_hand(r.text, 3) for r in rows]
    group = components_by_hand(prints, 2)
    least = {g: min((r.doc_id for r, h in zip(rows, group, strict=True) if h == g and r.doc_id is not None), default=None) for g in set(group)}
    want = Counter((r.doc_id, f"{p:016x}", least[g]) for r, p, g in zip(rows, prints, group, strict=True))
    assert Counter(map(tuple, simhash.near_duplicates(docs, 3, 2).collect())) == want


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_linked_groups(radius):
    chance = np.random.default_rng(radius)
    for _ in range(30):
        n = int(chance.integers(0, 150))
        keys = np.sort(chance.integers(0, 12, n))
        near = [sum(1 << int(b) for b in set(chance.integers(0, 64, chance.integers(0, 6)))) for _ in range(n)]
        values = np.array(near, dtype="u8")
        a, b = simhash.link_groups(keys, values, radius)
        found = simhash.merge(np.arange(n), a, b)
        for k in set(keys.tolist()):
            some = np.flatnonzero(keys == k)
            want = components_by_hand([near[i] for i in some], radius)
            assert len(set(zip(want, found[some].tolist(), strict=True))) == len(set(want)) == len(set(found[some].tolist()))


def test_long_chain_of_links_is_one_component(spark):
    values = [(1 << i) - 1 for i in range(0, 63, 2)]
    run = repeated_bytes.RunFolder(spark, "chain")
    links = simhash.close_links(spark.createDataFrame([(v,) for v in values], "bits long"), 2)
    assert Counter(map(tuple, simhash.connect(links, run).collect())) == Counter((v, 0) for v in values[1:])
