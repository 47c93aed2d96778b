"""Byte-level BPE pieces of whole texts, encoding each distinct word once per worker.

A byte-level tokenizer splits a text into pre-tokens before it merges bytes,
and no pre-token ever crosses a space that is followed by a visible
character.  A text can therefore be cut before each such space, every
distinct word encoded once, and the results put together again: the ids are
exactly those of the whole text.

Within a word, letters and what follows them are pre-tokens of their own, so
"word", "word," and "word." share the work of their letters.
"""

from __future__ import annotations

import re
import struct
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from operator import mul

import pyarrow as pa

WORD_START = re.compile(r" (?=\S)")
SPACE_RUN = re.compile(r" (?:\s|$)")
#: Letters of the Latin, Greek and Cyrillic scripts, and a word that begins with them and goes on, if at all, with an ASCII character that is none.
LETTERS = "A-Za-zÀ-ÖØ-öø-ˁΑ-ΡΣ-ϵЀ-ҁ"
STEM = re.compile(rf"([{LETTERS}]+)([\x00-@\[-`{{-\x7f].*)?", re.DOTALL)

#: Words met since the memory was last turned over that make it turn over again; it holds twice as many at most.
WORDS_KEPT = 750_000
#: The same for numbers of tokens, which take less room than ids.
COUNTS_KEPT = 1_200_000
#: Characters of text encoded together.
TEXT_BLOCK = 400_000
#: Longer words, such as unbroken junk, are not remembered.
LONGEST_KEPT = 80


def split_words(text: str) -> list[str]:
    """``text`` cut before each space followed by a visible character; those spaces are left out."""
    return WORD_START.split(text) if SPACE_RUN.search(text) else text.split(" ")


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it prints, else the next from 256 on."""
    prints = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b) if b in prints else chr(next(others)) for b in range(256)]


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class WordPieces[Value: (bytes, int)]:
    """A byte-level BPE vocabulary with a memory of the words it has met.

    ``value`` makes of a list of ids what is remembered of a word: the ids
    packed, or their number.  A text's value is the sum of its words' values.
    A full memory, of ``kept`` words or ``WORDS_KEPT``, forgets the words not
    met lately, which changes no result.
    """

    def __init__(self, path: str, value: Callable[[list[int]], Value], kept: int | None = None):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        if "ByteLevel(add_prefix_space=False" not in str(self.library.pre_tokenizer) or self.library.normalizer:
            raise ValueError(f"{path} is not a byte-level vocabulary without prefix space and normalizer")
        self.library.no_truncation()
        self.library.no_padding()
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.value = value
        self.kept = WORDS_KEPT if kept is None else kept
        self.tokenize = self.library.model.tokenize
        self.characters = dict(enumerate(byte_characters()))
        self.space = self.characters[ord(" ")]
        self.known: dict[str, Value] = {}
        self.earlier: dict[str, Value] = {}
        self.endings: dict[str, Value] = {}

    def whole(self, texts: list[str]) -> list[Value]:
        """Each text's value, encoded as it stands."""
        found = self.library.encode_batch_fast(texts, add_special_tokens=False)
        return [self.value(e.ids) for e in found]

    def letters(self, word: str) -> Value:
        """The value of a word of letters behind a space, which is one pre-token."""
        text = word if word.isascii() else word.encode().decode("latin-1").translate(self.characters)
        return self.value([t.id for t in self.tokenize(self.space + text)])

    def learn(self, words: set[str]) -> None:
        """Get to know ``words``, each as it stands after a space."""
        known, earlier = self.known, self.earlier
        if len(known) > self.kept:
            self.earlier, self.known = earlier, known = known, {}
        new = words.difference(known)
        again = {w: earlier[w] for w in new if w in earlier}
        known.update(again)
        new.difference_update(again)
        rest, ended = [], []
        for word in new:
            if not (found := STEM.fullmatch(word)):
                rest.append(word)
            elif found[2]:
                ended.append(found)
            else:
                known[word] = self.letters(word)
        known.update(zip(rest, self.whole([" " + w for w in rest]), strict=True))
        if len(self.endings) > self.kept:
            self.endings.clear()
        endings = list({f[2] for f in ended}.difference(self.endings))
        self.endings.update(zip(endings, self.whole(endings), strict=True))
        for found in ended:
            word, stem, ending = found[0], found[1], found[2]
            if stem not in known:
                known[stem] = self.letters(stem)
            known[word] = known[stem] + self.endings[ending]

    def _split(self, texts: list[str]) -> Iterator[tuple[list[Value], list[list[str]]]]:
        """Blocks of texts as the values of their beginnings and the words after them, which are then known."""
        for block in text_blocks(texts):
            split = [[t] if any(s in t for s in self.special) else split_words(t) for t in block]
            firsts = self.whole([words.pop(0) for words in split])
            words = set().union(*split)
            self.learn(words)
            yield firsts, split
            for long in [w for w in words if len(w) > LONGEST_KEPT]:
                del self.known[long]

    def encode(self: WordPieces[bytes], texts: list[str]) -> Iterator[bytes]:
        """The packed ids of each text, as the tokenizer gives them for the whole text without added special tokens."""
        for firsts, split in self._split(texts):
            get = self.known.__getitem__
            for first, words in zip(firsts, split, strict=True):
                yield first + b"".join(map(get, words))

    def count(self: WordPieces[int], texts: list[str]) -> Iterator[int]:
        """The number of tokens of each text: its words' frequencies times their numbers of pieces."""
        for firsts, split in self._split(texts):
            get = self.known.__getitem__
            for first, words in zip(firsts, split, strict=True):
                frequency = Counter(words)
                yield first + sum(map(mul, map(get, frequency), frequency.values()))


def text_blocks(texts: list[str]) -> Iterator[list[str]]:
    """``texts`` in order, in lists of about ``TEXT_BLOCK`` characters."""
    block, size = [], 0
    for t in texts:
        block.append(t)
        size += len(t)
        if size >= TEXT_BLOCK:
            yield block
            block, size = [], 0
    if block:
        yield block


@lru_cache(maxsize=1)
def loaded(path: str, value: Callable[[list[int]], bytes | int], kept: int | None = None) -> WordPieces:
    """The vocabulary last asked for; another one takes its place, so that a worker never holds the words of two."""
    return WordPieces(path, value, kept)


def word_pieces(path: str) -> WordPieces[bytes]:
    """The vocabulary at ``path`` for ids, loaded once per worker and shared by its tasks."""
    return loaded(path, packed)


def word_counts(path: str) -> WordPieces[int]:
    """The vocabulary at ``path`` for numbers of tokens, loaded once per worker and shared by its tasks."""
    return loaded(path, len, COUNTS_KEPT)


def parts_of(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """``batches`` in parts of at most ``rows``, so that what is made of their texts takes little memory at a time."""
    for batch in batches:
        for i in range(0, batch.num_rows, rows):
            yield batch.slice(i, rows)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """A column's texts, a null one as the empty text."""
    return [t or "" for t in batch.column(column).to_pylist()]
