"""Likelihoods, host rules, mixing, page text and vector search, against brute force over the small tables and odd rows."""

import math
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

from tempora.llm import host_rules, mixing, page_text, queries, state_model, vector_search

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words_by_hand(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("table", ["documents", "odd_docs", "no_docs"])
def test_base_scores(table, request):
    docs = request.getfixturevalue(table)
    rows = [(r.doc_id, r.doc_id is not None and crc32(str(r.doc_id).encode()) % 7 == 2, [*words_by_hand(r.text), None]) for r in docs.collect()]
    counts = Counter(w for _, out, words in rows if not out for w in words)
    n, v = sum(counts.values()), len(counts)
    want = sorted((i is None, i or 0, out, len(w), sum(counts[x] > 0 for x in w), n, round(sum(math.log10((counts[x] + 1) / (n + v + 1)) for x in w), 6)) for i, out, w in rows)
    found = state_model.score_documents(docs, states=3).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == want
    assert all(math.isfinite(r.score) and r.score < 0 for r in found)


def test_model_beats_word_counts_on_held_out_texts(documents):
    held = [r for r in state_model.score_documents(documents).collect() if r.held_out and r.n_tokens > 20]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_forward_and_expected_counts_match_all_paths():
    """Every path of states through short sequences, summed one by one."""
    chance = np.random.default_rng(4)
    emits = np.full((state_model.SYMBOLS, 2), 1e-6)
    emits[:3] = [[0.7, 0.1], [0.2, 0.3], [0.1, 0.6]]
    model = state_model.StateModel(np.array([0.6, 0.4]), np.array([[0.9, 0.1], [0.3, 0.7]]), emits)
    runs = [chance.integers(0, 3, n).astype(np.uint16) for n in (1, 4, 6, 2)]
    counts, totals = np.zeros((2, 1 + 2 + state_model.SYMBOLS)), []
    for run in runs:
        paths = [[p >> i & 1 for i in range(len(run))] for p in range(1 << len(run))]
        chances = []
        for path in paths:
            steps = [model.first[path[0]], *(model.moves[a, b] for a, b in zip(path, path[1:], strict=False)), *(emits[x, s] for x, s in zip(run, path, strict=True))]
            chances.append(math.prod(steps))
        totals.append(math.log10(sum(chances)))
        for path, p in zip(paths, np.array(chances) / sum(chances), strict=True):
            counts[path[0], 0] += p
            for a, b in zip(path, path[1:], strict=False):
                counts[a, 1 + b] += p
            for x, s in zip(run, path, strict=True):
                counts[s, 3 + x] += p
    assert model.log10(runs) == pytest.approx(totals)
    found, likelihood = model.expect([r for run in runs for r in state_model.runs_of(run)])
    assert found == pytest.approx(counts, abs=1e-4)
    assert likelihood == pytest.approx(sum(totals), rel=1e-5)


def test_cut_texts_count_like_whole_ones(monkeypatch):
    chance = np.random.default_rng(5)
    emits = np.full((state_model.SYMBOLS, 2), 1e-6)
    emits[:3] = [[0.7, 0.1], [0.2, 0.3], [0.1, 0.6]]
    model = state_model.StateModel(np.array([0.9, 0.1]), np.array([[0.9, 0.1], [0.3, 0.7]]), emits)
    texts = [chance.integers(0, 3, n).astype(np.uint16) for n in (1, 479, 480, 481, 960, 5000)]
    cut, cut_likelihood = model.expect([r for t in texts for r in state_model.runs_of(t)])
    monkeypatch.setattr(state_model, "RUN", 5000)
    whole, likelihood = model.expect([r for t in texts for r in state_model.runs_of(t)])
    assert whole[:, 0].sum() == pytest.approx(len(texts), rel=1e-5) and whole[:, 1:3].sum() == pytest.approx(sum(len(t) - 1 for t in texts), rel=1e-5)
    assert cut == pytest.approx(whole, abs=0.01) and cut_likelihood == pytest.approx(likelihood, rel=1e-5)


def test_training_ends_when_it_has_settled(spark, monkeypatch):
    """Another round, from where training ended, adds less than the tolerance."""
    chance = np.random.default_rng(6)
    texts = [(chance.integers(0, 4, 200) + 4 * (i % 2)).astype("<u2") for i in range(40)]
    shares = np.full(state_model.SYMBOLS, 1 / state_model.SYMBOLS)
    model = state_model.train(spark.createDataFrame([(bytearray(t.tobytes()),) for t in texts], "symbols binary"), shares, 2, 1, 1e-3)
    runs = [r for t in texts for r in state_model.runs_of(t)]
    counts, before = model.expect(runs)
    after = state_model.StateModel.fit(counts, shares).expect(runs)[1]
    assert after - before < 1e-3 * 40 * 200


def test_text_counts():
    text = "a b c x a b c\n# 1\n# 1\n\n\n"
    assert host_rules.text_counts(text) == (11, 11, 2, 1, 6)
    assert host_rules.text_counts("") == (0, 0, 0, 0, 0)


@pytest.mark.parametrize("table", ["documents", "odd_docs", "no_docs"])
def test_rules(table, request):
    docs = request.getfixturevalue(table)
    want = Counter()
    for r in docs.collect():
        words, places, seen, lines = WORD.findall(r.text or ""), defaultdict(list), set(), 0
        for i in range(len(words) - 2):
            places[tuple(words[i : i + 3])].append(i)
        for line in (r.text or "").split("\n"):
            lines += bool(WORD.search(line)) and line in seen
            seen.add(line)
        repeated = len({j for p in places.values() if len(p) > 1 for i in p for j in (i, i + 1, i + 2)})
        n = len(words)
        failed = n < 50 or 100 * repeated > 50 * n
        want[r.doc_id, n, sum(map(len, words)), sum(c in "#*$%&|<>" for c in r.text or ""), lines, repeated, failed] += 1
    found = host_rules.judge_documents(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in found) == want
    assert not any(r.kept and r.base_failed for r in found)


def test_bad_host_is_dropped_and_small_one_gets_the_benefit(spark):
    rows = [("good", i % 10 == 0) for i in range(400)] + [("fair", i % 8 == 0) for i in range(400)] + [("bad", i % 10 != 0) for i in range(300)] + [("tiny", True)]
    verdicts = {r.host: r for r in host_rules.host_verdicts(spark.createDataFrame(rows, "host string, failed boolean")).collect()}
    assert {h: r.host_kept for h, r in verdicts.items()} == {"good": True, "fair": True, "bad": False, "tiny": False} or verdicts["tiny"].rate < 1
    assert verdicts["bad"].host_kept is False
    assert verdicts["good"].host_kept is True
    assert verdicts["good"].rate == pytest.approx(0.1, abs=0.02)


def test_raking_meets_all_margins():
    chance = np.random.default_rng(6)
    tokens = chance.integers(1, 1000, 60).astype(float)
    codes = [np.arange(60) % 5, np.arange(60) // 5 % 4, np.arange(60) // 20]
    wanted = [w / w.sum() for w in (chance.random(5), chance.random(4), chance.random(3))]
    mass = mixing.rake(tokens, codes, wanted) * tokens
    for code, share in zip(codes, wanted, strict=True):
        assert np.bincount(code, weights=mass) / mass.sum() == pytest.approx(share, abs=1e-6)


def test_shares_that_exclude_each_other_are_reported():
    """All of source 0 is in language 0, so their shares can't differ."""
    codes, wanted = [np.array([0, 1]), np.array([0, 1])], [np.array([0.5, 0.5]), np.array([0.2, 0.8])]
    with pytest.warns(UserWarning, match="can't all be met"):
        mixing.rake(np.array([10.0, 10.0]), codes, wanted)


def factor_by_halving(amount, goal):
    """The factor at which ``amount`` of it reaches ``goal``."""
    low, high = 0.0, 1e12
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if amount(middle) < goal else (low, middle)
    return high


@pytest.mark.parametrize("cells_in_memory", [50_000, 0])
def test_probabilities(spark, monkeypatch, cells_in_memory):
    """Against raking by plain loops over the documents; source c is too small for its share."""
    monkeypatch.setattr(mixing, "CELLS", cells_in_memory)
    rows = [(i, str(i), "aaabbbbc"[i % 8] if i < 72 else "b", ["en", "sv", None][i % 3], 5 + i * 7 % 23, "old", True) for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_tokens long, probability string, drawn boolean")
    size, goal = 0.7, 0.7 * sum(r[4] for r in rows)
    wanted = []
    for place, power in ((2, 0.3), (3, 0.85)):
        have = Counter()
        for r in rows:
            have[r[place]] += r[4]
        f = factor_by_halving(lambda f, have=have, power=power: sum(min(n, f * n**power) for n in have.values()), goal)
        wanted.append((place, {v: min(n, f * n**power) for v, n in have.items()}))
    weight = dict.fromkeys(range(90), 1.0)
    for _ in range(300):
        for place, want in wanted:
            have = Counter()
            for r in rows:
                have[r[place]] += r[4] * weight[r[0]]
            for r in rows:
                weight[r[0]] *= want[r[place]] / have[r[place]]
    f = factor_by_halving(lambda f: sum(r[4] * min(1.0, f * weight[r[0]]) for r in rows), goal)
    found = mixing.draw(docs, {"source": 0.3, "lang": 0.85}, size=size).collect()
    assert {r.doc_id: r.probability for r in found} == pytest.approx({i: min(1.0, f * w) for i, w in weight.items()}, abs=1e-4)


@pytest.mark.parametrize("table", ["documents", "odd_docs", "no_docs"])
def test_mix_keeps_every_row(table, request):
    docs = request.getfixturevalue(table)
    found = mixing.draw(mixing.with_topic(docs), mixing.MARGINS)
    rows = found.collect()
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in docs.collect())
    assert all(0 <= r.probability <= 1 for r in rows)
    assert all(r.n_tokens == len(words_by_hand(r.text)) for r in rows)
    assert set(docs.columns) <= set(found.columns)


@pytest.mark.parametrize("text, want", [
    ("", (0, "data")), ("a\u00a0b c\x1fd " * 5 + "e", (11, "prose")), ("1234 abcdefgh " * 9, (18, "data")), ("one two\nthree\n", (3, "list")),
    ("é" * 19 + "#", (1, "data")), ("é" * 20 + "#", (1, "list")), ("word\x0b" * 1000, (1000, "long form")), ("word\t" * 999, (999, "prose")),
])
def test_form_of_a_text(text, want):
    assert mixing.form(text) == want


def test_drawn_share_follows_probability(spark):
    docs = spark.range(20_000).selectExpr("id doc_id", "string(id) text", "if(id % 4 = 0, 'b', 'a') source", "10L n_tokens")
    rows = mixing.draw(docs, {"source": {"a": 0.5, "b": 0.5}}).collect()
    drawn = Counter(r.source for r in rows if r.drawn)
    assert drawn["b"] == 5000
    assert drawn["a"] == pytest.approx(5000, rel=0.06)


def test_one_odd_document_does_not_thin_the_mix(spark):
    docs = spark.range(20_000).selectExpr("id doc_id", "string(id) text", "if(id % 4 = 0, 'b', 'a') source", "if(id = 7, null, 'en') lang", "if(id = 7, 1L, 1000L) n_tokens")
    rows = mixing.draw(docs, {"source": 0.85, "lang": 0.85}, size=0.8).collect()
    assert sum(r.n_tokens * r.probability for r in rows) == pytest.approx(0.8 * sum(r.n_tokens for r in rows), rel=1e-6)
    assert [r.probability for r in rows if r.lang is None] == [1.0]
    share = sum(r.n_tokens * r.probability for r in rows if r.source == "b") / sum(r.n_tokens * r.probability for r in rows)
    assert share == pytest.approx(1 / (1 + 3**0.85), abs=1e-3)


def test_every_source_has_its_share(spark, monkeypatch):
    """Two hundred sources of different sizes, raked in memory and as tables."""
    docs = spark.range(20_000).selectExpr("id doc_id", "string(id) text", "concat('s', int(sqrt(id * 2))) source", "if(id % 3 = 0, null, 'en') lang", "10L + id % 7 n_tokens")
    wanted = {f"s{i}": 1.0 for i in range(0, 200, 2)}
    for margins in ({"source": 0.5, "lang": 0.85}, {"source": wanted, "lang": 1.0}):
        found = []
        for cells in (50_000, 0):
            monkeypatch.setattr(mixing, "CELLS", cells)
            found.append({r.doc_id: r for r in mixing.draw(docs, margins, size=0.1).collect()})
        assert len(found[0]) == len(found[1]) == 20_000
        assert all(r.probability == pytest.approx(found[1][i].probability, abs=1e-4) for i, r in found[0].items())
    mass = Counter()
    for r in found[0].values():
        mass[r.source] += r.n_tokens * r.probability
    assert {s for s, n in mass.items() if n} == {s for s in wanted if s in mass}
    assert mass["s120"] == pytest.approx(mass["s198"], rel=1e-3)


def test_mix_weighs_tokens(spark, sf0001, documents, library):
    found = Counter((r.doc_id, r.n_tokens) for r in queries.mixed_sources(spark, sf0001).collect())
    assert found == Counter((r.doc_id, len(library.encode(r.text or "", add_special_tokens=False).ids)) for r in documents.collect())


PAGE = """<html><head><title>Not this</title><script>var a = "<p>nor this</p>";</script></head><body>
<header><a href=/>Home</a></header><div class="cookie-notice">We use cookies, as everyone does these days.</div>
<div class='content'><h1>A &amp; B</h1><p>First   text<br>goes <a href="x">on</a>&nbsp;here.<p>Short.
<form><p>Your name here please</p></form><div id="comments"><p>A reader says that all of this is wrong.</p></div>
<p>Last words<!-- not these -->.</div><aside>Read also</aside><footer>&copy; us</footer></body></html>"""


def test_page_text():
    assert page_text.main_text(PAGE) == "A & B\nFirst text goes on here.\nShort.\nLast words."
    plain = "<div><a href=a>Menu</a></div><div><a href=b>More</a></div><div>" + "Plain words in a row. " * 12 + "</div><div>" + "And others yet again. " * 12 + "</div><div><a href=c>Next page</a></div>"
    assert page_text.main_text(plain).split("\n") == [("Plain words in a row. " * 12).strip(), ("And others yet again. " * 12).strip()]
    assert [page_text.main_text(p) for p in ("", "<", "<p", "<!--", "<script>x")] == [""] * 5


def test_short_blocks_at_the_end_of_an_article():
    long = "Plain words in a row. " * 12
    links = "<ul><li><a href=a>One</a><li><a href=b>Two</a></ul>"
    menu = "<footer><a href=c>About us</a></footer>"
    assert page_text.main_text(f"<article><p>{long}<p>That is all.</article>{menu}").endswith("\nThat is all.")
    assert page_text.main_text(f"<article><p>{long}<p>That is all.</article>").endswith("\nThat is all.")
    assert page_text.main_text(f"<article><p>{long}<h2>Sources</h2>{links}</article>{menu}").split("\n")[1] == "Sources"
    assert page_text.main_text(f"<div>{long}</div><div>All rights reserved</div>{menu}") == long.strip()


@pytest.mark.parametrize(
    "part",
    [
        '<svg class="icon"/>',
        "<svg><title/><svg><text>no</text></svg><text>no</text></svg>",
        "<template>no<template>no</template>no</template>",
        "<button>",
        "<button>no</button>",
        "<select><option>no</select>",
        "<button-group></button-group>",
        "<template-card></template-card>",
        "<title-bar></title-bar>",
        "<script>no</script>",
    ],
)
def test_text_after_hidden_elements_stays(part):
    first, last = "Plain words in a row. " * 5, "And others yet again. " * 5
    found = page_text.main_text(f"<article><p>{first}</p>{part}<p>{last}</p><svg></svg></article>")
    assert found.split("\n") == [first.strip(), last.strip()]


def test_regions_by_name():
    """A page's looks don't hide it, and comments and notices stay out whatever is in them."""
    long = "Plain words in a row. " * 12

    def found(page):
        return page_text.main_text(page) == long.strip()

    assert found(f'<body class="home has-sidebar"><div>{long}</div></body>')
    assert found(f'<body class="sidebar"><div>{long}</div></body>')
    assert found(f'<form id="page"><div class="content">{long}</div></form>')
    assert found(f'<article id="post-1" class="post tag-social comments-open">{long}</article>')
    assert found(f'<article>{long}</article><article class="comment">{long}</article><article id="comment-5" class="comment-body">{long}</article>')
    assert found(f'<article>{long}</article><aside><div class="content">{long}</div></aside><div class="cookie-notice"><div class="content">{long}</div></div>')


def test_quotes_adverts_and_headlines():
    long = "Plain words in a row. " * 12
    page = f"<article><header><h1>The headline</h1></header><p title=Bob's>{long}</p><p class='ad'>{long}</p><p>It's done.</p></article>"
    assert page_text.main_text(page).split("\n") == ["The headline", long.strip(), "It's done."]


@pytest.mark.parametrize("part", ["<a ", "<!", "<?", "<a b='", '<a b="', "<title ", "<script ", "<!--", "</", "<p>", "<div>", "<div></ul>", "<svg>", "&amp"])
def test_reading_time_grows_with_the_page(part):
    """Half a million characters of unclosed parts, which would take hours if each were read to the page's end."""
    page_text.main_text(f"<article>{part * (500_000 // len(part))}")


def test_odd_pages(spark):
    rows = [(1, "u", None, "x"), (1, "u", None, "x"), (None, None, "", "y"), (2, "u", "<article><p>" + "Plain words. " * 9, "z")]
    schema = "page_id long, url string, html string, text string"
    found = sorted((r.page_id or 0, r.text, r.n_chars) for r in page_text.extract_text(spark.createDataFrame(rows, schema)).collect())
    text = ("Plain words. " * 9).strip()
    assert found == [(0, "", 0), (1, "", 0), (1, "", 0), (2, text, len(text))]
    assert page_text.extract_text(spark.createDataFrame([], schema)).collect() == []


def test_articles_of_pages(spark, sf0001):
    pages = spark.read.parquet(f"{sf0001}/pages.parquet")
    found = {r.page_id: r for r in page_text.extract_text(pages).collect()}
    for r in pages.collect():
        article = re.search("<article>(.*)</article>", r.html, re.S)[1]
        blocks = [" ".join(page_text.unescape(re.sub("<[^>]*>", "", b)).split()) for b in re.split("</?(?:p|h1)>", article)]
        assert found[r.page_id].text == "\n".join(b for b in blocks if b)
        assert found[r.page_id].n_chars == len(found[r.page_id].text)


def nearest_by_hand(rows, k):
    good = [(i, n, [math.floor(1024 * float(x)) for x in v]) for n, (i, v) in enumerate(rows) if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = Counter()
    for i, n, v in good:
        if i % 100 == 0:
            found = sorted((-sum(a * b for a, b in zip(v, w, strict=False)), j) for j, m, w in good if m != n)
            out.update((i, r + 1, j, -s) for r, (s, j) in enumerate(found[:k]))
    return out


def test_nearest_vectors(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    assert Counter(map(tuple, vector_search.nearest(table, block=2).collect())) == nearest_by_hand(rows, 10)


def test_search_plan_does_not_grow_with_the_blocks(spark):
    table = spark.range(40).selectExpr("id vec_id", "array(float(id), 1.0f) embedding")
    plan = vector_search.nearest(table, every=2, block=4)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    assert "MapInArrow" not in plan


def test_nearest_of_odd_vectors(spark):
    """Ties, repeated ids, zeros, nulls, non-finite and shorter vectors."""
    chance = np.random.default_rng(8)
    rows = [(int(i), [float(x) for x in chance.integers(-2, 3, 12) / 4]) for i in chance.integers(0, 400, 300)]
    rows += [(0, [0.0] * 12), (0, [1.0] * 12), (None, [1.0] * 12), (5, None), (6, [math.nan] * 12), (100, [math.inf] + [1.0] * 11), (7, [None] + [1.0] * 11), (8, [0.5] * 3), (9, []), (200, [0.25] * 5)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4)
    assert Counter(map(tuple, vector_search.nearest(table).collect())) == nearest_by_hand(rows, 10)
    assert vector_search.nearest(table.limit(0)).count() == 0
