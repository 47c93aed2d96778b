"""Token stores, token counts and packing, against the tokenizer run on every whole text."""

import gc
import random
import weakref
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from tempora.llm import packing, token_counts, token_store, word_pieces
from tempora.workspace import fresh_dir


def ids_of(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("kept", [500_000, 40])
def test_words_encode_as_whole_texts(kept, vocabulary, library, monkeypatch):
    """Also with a memory that soon forgets."""
    monkeypatch.setattr(word_pieces, "WORDS_KEPT", kept)
    monkeypatch.setattr(word_pieces, "TEXT_BLOCK", 500)
    parts = ["ж", "ł", "ß", "Σ", "µ", "×", "\u0301", "漢", "²", "Word", "x,", " then ", "\n\n", "I'll","a", "b", " ", "  ", "\n", " \n", "\t", "'s", "'", "1", "é", "<|endoftext|>", "\x1c", "　", ".", "word", " word", "\r\n", "🙂", "<|", "y" * 90]
    chance = random.Random(5)
    texts = ["".join(chance.choices(parts, k=chance.randint(0, 14))) for _ in range(3000)]
    want = [ids_of(library, t) for t in texts]
    found = word_pieces.WordPieces(vocabulary, word_pieces.packed).encode(texts)
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == want
    assert list(word_pieces.WordPieces(vocabulary, len).count(texts)) == list(map(len, want))


@pytest.mark.parametrize("table", ["documents", "odd_docs", "no_docs"])
def test_counts(table, request, vocabulary, library):
    docs = request.getfixturevalue(table)
    want = Counter((r.doc_id, len((r.text or "").encode()), n := len(ids_of(library, r.text)), n > 512) for r in docs.collect())
    assert Counter(map(tuple, token_counts.count_tokens(docs, vocabulary).collect())) == want


def test_worker_holds_the_words_of_one_vocabulary(vocabulary):
    ids = word_pieces.word_pieces(vocabulary)
    assert word_pieces.word_pieces(vocabulary) is ids
    counts = weakref.ref(word_pieces.word_counts(vocabulary))
    assert word_pieces.word_pieces(vocabulary) is not ids
    gc.collect()
    assert counts() is None


@pytest.mark.parametrize("table", ["documents", "odd_docs", "no_docs"])
def test_labels_come_with_the_counts(table, request, vocabulary, library):
    docs = request.getfixturevalue(table)
    found = token_counts.with_token_counts(docs, vocabulary, ["doc_id", "lang"], {"end": lambda t: t[-3:]})
    assert found.columns == ["doc_id", "lang", "end", "n_tokens"]
    want = Counter((r.doc_id, r.lang, (r.text or "")[-3:], len(ids_of(library, r.text))) for r in docs.collect())
    assert Counter(map(tuple, found.collect())) == want


@pytest.mark.parametrize("table", ["documents", "odd_docs", "no_docs"])
def test_store_round_trip(table, request, spark, vocabulary, library):
    docs = request.getfixturevalue(table)
    store = fresh_dir(spark, "store")
    token_store.write_token_store(docs, store, vocabulary, end_id=0, tokens_per_file=5000)
    found = sorted(token_store.read_token_store(spark, store).collect(), key=lambda r: r.start)
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])][: len(found)]
    order = [(-1 if r.doc_id is None else r.doc_id) for r in found]
    assert order == sorted(order)
    want = Counter((r.doc_id, *ids_of(library, r.text), 0) for r in docs.collect())
    assert Counter((r.doc_id, *np.frombuffer(r.ids, "<u4").tolist()) for r in found) == want


def test_any_token_is_read_alone():
    chance = np.random.default_rng(1)
    ids = (chance.integers(0, 1 << 32, 9000) >> chance.integers(0, 33, 9000)).astype("u4")
    data = token_store.encode_codes([3, None], [4000, 5000], ids)
    touched = []

    def read(offset, size):
        touched.append(size)
        return data[offset : offset + size]

    codes = token_store.DirectCodes(read)
    touched.clear()
    places = [0, 511, 512, 4095, 8999, *chance.integers(0, 9000, 300).tolist()]
    assert [codes.token(i) for i in places] == ids[places].tolist()
    assert max(touched) <= 64
    assert codes.tokens(1234, 7777).tolist() == ids[1234:7777].tolist()
    assert codes.documents() == [(3, 0, 4000), (None, 4000, 9000)]
    with pytest.raises(IndexError):
        codes.token(9000)


@pytest.mark.parametrize("table", ["documents", "odd_docs", "no_docs"])
@pytest.mark.parametrize("capacity", [64, 1024])
def test_packing(table, capacity, request, vocabulary, library):
    docs = request.getfixturevalue(table)
    found = packing.pack_documents(docs, vocabulary, capacity=capacity, end_id=2).collect()
    want = Counter()
    for r in docs.collect():
        ids = [*ids_of(library, r.text), 2]
        first = (len(ids) - 1) % capacity + 1
        for k, a in enumerate([0, *range(first, len(ids), capacity)]):
            piece = ids[a : first if k == 0 else a + capacity]
            want[r.doc_id, k, a, len(piece), crc32(np.array(piece, "<u4").tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == want
    sequences = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [a for a, _ in sorted(places)] == [0, *ends[:-1]]
        assert ends[-1] <= capacity
    least = -(-sum(r.length for r in found) // capacity)
    assert len(sequences) <= least * 1.02 + 1


def test_layout_uses_every_piece_and_few_sequences():
    lengths = (np.random.default_rng(2).lognormal(6.3, 1.2, 60_000).astype(int)) % 1024 + 1
    counts = np.bincount(lengths, minlength=1025)
    used = np.zeros_like(counts)
    layout = packing.plan_layout(counts, 1024)
    for pattern, n in layout:
        assert sum(pattern) <= 1024
        np.add.at(used, list(pattern), n)
    assert (used == counts).all()
    assert sum(n for _, n in layout) <= -(-int(lengths.sum()) // 1024) * 1.001 + 1


def test_length_shared_by_most_pieces_is_spread(spark):
    pieces = spark.range(5000).select("id", F.when(F.col("id") % 3 == 0, 7).otherwise(1).cast("long").alias("length"))
    found = packing.pack(pieces, 10, ["id"])
    assert found.count() == 5000
    assert found.select("sequence_id", "offset").distinct().count() == 5000
