"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are 64 bits.  To find those within a few bits of each other, the
bits are cut into eight bytes: two fingerprints that differ in at most two
bits agree in at least six bytes, so they meet under one of the 28 keys made
by leaving out two bytes.  No key can hold more than 2^16 different
fingerprints, however large a group of near copies is.

Under a key, fingerprints are compared bit-sliced: one bit plane for each bit,
64 fingerprints to a word.  Planes shifted by one place after another line up
each fingerprint with the next, the one after that and so on; carry-save
counters add up all distances at once, and a block is given up as soon as all
its distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.word_pieces import texts_of
from tempora.workspace import RunFolder

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Hashes whose bits are counted at once.
HASH_BLOCK = 1 << 16


def fingerprint(text: str, shingle: int) -> int:
    """The SimHash of ``text``: a bit is set if more than half of its shingles' hashes have it set.

    Shingles are ``shingle`` words on end, joined by spaces, repeats included;
    a text of fewer words is one shingle and one without words gives zero.
    """
    words = text.encode().translate(LOWER).split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle)), strict=False) if len(words) >= shingle else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(run), 42) for run in runs], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), HASH_BLOCK):
        bits = np.unpackbits(hashes[i : i + HASH_BLOCK].view("u1"), bitorder="little")
        counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, bits) for every row of ``docs`` (doc_id, text); a null text is an empty one."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle) for t in texts_of(batch)], dtype="u8")
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view("i8"))], names=["doc_id", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(hash_texts, f"doc_id {kind}, bits long")


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Bit ``b`` of every value, packed 64 to a word, in row ``b``; a word of zeros ends each row."""
    bits = np.unpackbits(values.astype("<u8").view("u1").reshape(-1, 8), axis=1, bitorder="little")
    packed = np.packbits(bits.T, axis=1, bitorder="little")
    padded = np.zeros((64, packed.shape[1] + -packed.shape[1] % 8 + 8), dtype="u1")
    padded[:, : packed.shape[1]] = packed
    return padded.view("<u8")


def within(planes: np.ndarray, shift: int, valid: np.ndarray, radius: int) -> np.ndarray:
    """Which values of the planes differ from the one ``shift`` places on by at most ``radius`` bits.

    ``valid`` marks, packed alike, the places that are to be compared.  The
    counter has as many bits as the radius needs; ``over`` holds the places
    whose count has run past it.
    """
    words, bits = shift // 64, np.uint64(shift % 64)
    size = planes.shape[1] - 1 - words
    counter = [np.zeros(size, "<u8") for _ in range((radius + 1).bit_length())]
    over = ~valid[:size]
    for k, plane in enumerate(planes):
        ahead = plane[words : words + size]
        if bits:
            ahead = (ahead >> bits) | (plane[words + 1 : words + 1 + size] << (np.uint64(64) - bits))
        carry = plane[:size] ^ ahead
        for digit in counter:
            digit ^= carry
            carry = carry & ~digit
        reached = ~over
        for d, digit in enumerate(counter):
            reached = reached & (digit if (radius + 1) >> d & 1 else ~digit)
        over |= reached | carry
        if k % 8 == 7 and (over == ALL).all():
            break
    return np.flatnonzero(np.unpackbits((~over).view("u1"), bitorder="little"))


def merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels`` after joining the groups of each pair ``a``, ``b``; a group's label is its first member."""
    while len(a := a[(apart := labels[a] != labels[b])]):
        b = b[apart]
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        parent = np.arange(len(labels))
        np.minimum.at(parent, high, low)
        while not np.array_equal(up := parent[parent], parent):
            parent = up
        labels = parent[labels]
    return labels


def link_groups(keys: np.ndarray, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within the runs of equal ``keys``: each value that has a partner, and the first value it is linked to.

    A run of n values gives less than n links, which connect exactly those
    that steps of at most ``radius`` bits connect.
    """
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, int)
    sizes = np.diff(np.r_[starts, len(keys)])
    found = [(np.zeros(0, int), np.zeros(0, int))]
    # Runs of like size go together, so that few places are lined up with one past the end of their run.
    power = np.ceil(np.log2(np.maximum(sizes, 1))).astype(int)
    for p in np.unique(power[power > 0]):
        size = sizes[power == p]
        ends = np.cumsum(size)
        places = np.repeat(starts[power == p] - ends + size, size) + np.arange(ends[-1])
        planes = bit_planes(values[places])
        if len(size) == 1:
            differing = np.bitwise_or.reduce(values[places]) ^ np.bitwise_and.reduce(values[places])
            planes = planes[[b for b in range(64) if int(differing) >> b & 1]]
        at, ends = np.arange(len(places)), np.repeat(ends, size)
        labels = at
        for shift in range(1, int(size.max())):
            inside = np.packbits(at + shift < ends, bitorder="little")
            near = within(planes, shift, np.pad(inside, (0, -len(inside) % 8 + 8)).view("<u8"), radius)
            labels = merge(labels, near, near + shift)
        linked = np.flatnonzero(labels != at)
        found.append((places[linked], places[labels[linked]]))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def close_links(distinct: DataFrame, radius: int) -> DataFrame:
    """(a, b) links that connect all ``bits`` of ``distinct`` within ``radius`` of each other; a > b."""
    kept = [set(range(8)) - set(out) for out in combinations(range(8), radius)]
    masks = [int.from_bytes(bytes(255 * (k in some) for k in range(8)), "little", signed=True) for some in kept]
    keys = F.posexplode(F.array(*(F.col("bits").bitwiseAND(F.lit(m)) for m in masks))).alias("way", "key")
    dealt = distinct.select("bits", keys).repartition("way", "key").sortWithinPartitions("way", "key")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.zeros(0, "i8")] * 3

        def linked(way: np.ndarray, key: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
            run = np.cumsum(np.r_[0, (way[1:] != way[:-1]) | (key[1:] != key[:-1])]) if len(way) else way
            a, b = link_groups(run, bits.view("u8"), radius)
            a, b = bits[a], bits[b]
            return pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], names=["a", "b"])

        for batch in batches:
            new = [batch.column(c).to_numpy(zero_copy_only=False).astype("i8") for c in ("way", "key", "bits")]
            way, key, bits = (np.concatenate(x) for x in zip(rest, new, strict=True))
            last = np.flatnonzero((way != way[-1]) | (key != key[-1])) if len(way) else []
            cut = int(last[-1]) + 1 if len(last) else 0
            rest = [way[cut:], key[cut:], bits[cut:]]
            yield linked(way[:cut], key[:cut], bits[:cut])
        yield linked(*rest)

    return dealt.mapInArrow(link, "a long, b long").distinct()


def connect(links: DataFrame, run: RunFolder) -> DataFrame:
    """(a, b) for every node ``a`` of the links but the least of its component, which is ``b``.

    Alternates two steps until nothing changes: each node's greater
    neighbours, then its lesser ones, are tied to the least node it knows.
    Every round is written to the shared folder, so none is computed twice.
    """

    def tie(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("a").agg(F.min("b").alias("least"))
        return pairs.join(least, "a")

    current, state, k = run.write(links, "links-0"), None, 0
    while True:
        seen = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return current
        state, k = seen, k + 1
        both = current.union(current.select(F.col("b"), F.col("a")))
        large = tie(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        small = tie(large)
        tied = small.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        current = run.write(tied.union(small.select("a", F.col("least").alias("b"))).distinct(), f"links-{k}")
        run.drop(f"links-{k - 1}")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest doc_id that links reach, null only if all
    of them are null.  Texts without words have the fingerprint zero and are
    linked like others.  Equal fingerprints are compared once, however many
    documents share them.  An empty table gives an empty result.
    """
    run = RunFolder(docs.sparkSession, "simhash")
    rows = run.write(fingerprints(docs, shingle), "rows")
    distinct = run.write(rows.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct")
    tied = connect(close_links(distinct, radius), run)
    member = distinct.join(tied.select(F.col("a").alias("bits"), F.col("b").alias("root")), "bits", "left")
    member = member.withColumn("root", F.coalesce("root", "bits"))
    components = member.groupBy("root").agg(F.min("first").alias("component_id"))
    named = run.write(member.join(components, "root").select("bits", "component_id"), "named")
    hexadecimal = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return rows.join(named, "bits").select("doc_id", hexadecimal.alias("fingerprint"), "component_id")
