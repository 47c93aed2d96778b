"""A store of token ids in which any token can be read without decoding a block.

Ids are written as directly addressable codes.  Level 0 holds the lowest
eight bits of every id; a continuation bitmap beside it marks the ids that
need more, and the next level holds the next eight bits of just those, and so
on.  A rank directory gives the number of marks before every 512th one, so
the place of a token in the next level takes one directory entry and at most
64 bytes of bitmap.

File layout, little-endian, every section at the offset the header names:

=================  =====================================================
header             magic, documents, tokens, then offset and size of each section
ids                document ids, int64, and a byte each that is 1 for a null id
bounds             first token of each document and the end, uint64
level 0 to 3       chunks (bytes), continuation bitmap, rank directory (uint64)
=================  =====================================================
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.llm.word_pieces import parts_of, texts_of, word_pieces

MAGIC = 0x31434144
#: Files that one task reads back, where there are more than the cluster has cores for.
FILES_PER_TASK = 16
LEVELS = 4
MARKS = 512
SECTIONS = ["ids", "nulls", "bounds"] + [f"{part}{k}" for k in range(LEVELS) for part in ("chunks", "more", "ranks")]
HEADER = 3 + 2 * len(SECTIONS)

MANIFEST = "path string, first_id long, first_tie long, last_id long, last_tie long, n_docs long, n_tokens long"
MANIFEST_ARROW = pa.schema([(f.split()[0], pa.string() if f.endswith("string") else pa.int64()) for f in MANIFEST.split(", ")])


def encode_codes(doc_ids: list[int | None], lengths: list[int], ids: np.ndarray) -> bytes:
    """One file of directly addressable codes for ``ids``, the ids of all documents on end."""
    parts = {
        "ids": np.array([i or 0 for i in doc_ids], dtype="<i8"),
        "nulls": np.array([i is None for i in doc_ids], dtype="u1"),
        "bounds": np.cumsum([0, *lengths]).astype("<u8"),
    }
    rest = ids.astype("<u4")
    for k in range(LEVELS):
        more = rest > 0xFF
        parts[f"chunks{k}"] = (rest & 0xFF).astype("u1")
        parts[f"more{k}"] = np.packbits(more, bitorder="little")
        marks = np.add.reduceat(more, np.arange(0, len(more), MARKS), dtype="<u8") if len(more) else []
        parts[f"ranks{k}"] = np.cumsum([0, *marks]).astype("<u8")
        rest = rest[more] >> 8
    data = [parts[s].tobytes() for s in SECTIONS]
    sizes = [len(d) for d in data]
    offsets = np.cumsum([8 * HEADER, *sizes[:-1]])
    header = np.array([MAGIC, len(doc_ids), len(ids), *np.column_stack([offsets, sizes]).ravel()], dtype="<u8")
    return header.tobytes() + b"".join(data)


class DirectCodes:
    """Reads a file of codes through ``read(offset, size)``, touching only the bytes it needs."""

    def __init__(self, read: Callable[[int, int], bytes]):
        self.read = read
        header = np.frombuffer(read(0, 8 * HEADER), dtype="<u8")
        if header[0] != MAGIC:
            raise ValueError("not a file of token codes")
        self.n_docs, self.n_tokens = int(header[1]), int(header[2])
        self.at = {s: (int(header[3 + 2 * i]), int(header[4 + 2 * i])) for i, s in enumerate(SECTIONS)}

    def _part(self, section: str, first: int, last: int, kind: str = "u1") -> np.ndarray:
        width = np.dtype(kind).itemsize
        return np.frombuffer(self.read(self.at[section][0] + first * width, (last - first) * width), dtype=kind)

    def _rank(self, k: int, i: int) -> int:
        """Marks before place ``i`` of level ``k``."""
        start = i // MARKS
        before = int(self._part(f"ranks{k}", start, start + 1, "<u8")[0])
        bits = np.unpackbits(self._part(f"more{k}", start * MARKS // 8, (i + 7) // 8), bitorder="little")
        return before + int(bits[: i - start * MARKS].sum())

    def token(self, i: int) -> int:
        """The ``i``-th token of the file."""
        if not 0 <= i < self.n_tokens:
            raise IndexError(i)
        value = 0
        for k in range(LEVELS):
            value |= int(self._part(f"chunks{k}", i, i + 1)[0]) << (8 * k)
            if not self._part(f"more{k}", i // 8, i // 8 + 1)[0] >> (i % 8) & 1:
                break
            i = self._rank(k, i)
        return value

    def tokens(self, first: int, last: int) -> np.ndarray:
        """Tokens ``first`` to ``last`` (exclusive)."""
        out = np.zeros(last - first, dtype="<u4")
        places, a, b = np.arange(last - first), first, last
        for k in range(LEVELS):
            if a == b:
                break
            out[places] |= self._part(f"chunks{k}", a, b).astype("<u4") << np.uint32(8 * k)
            bits = np.unpackbits(self._part(f"more{k}", a // 8, (b + 7) // 8), bitorder="little")
            marked = np.flatnonzero(bits[a % 8 : a % 8 + b - a])
            places, a = places[marked], self._rank(k, a)
            b = a + len(marked)
        return out

    def documents(self) -> list[tuple[int | None, int, int]]:
        """Id, first token and end of every document."""
        ids = self._part("ids", 0, self.n_docs, "<i8").tolist()
        nulls = self._part("nulls", 0, self.n_docs).tolist()
        bounds = self._part("bounds", 0, self.n_docs + 1, "<u8").tolist()
        return [(None if n else i, a, b) for i, n, a, b in zip(ids, nulls, bounds[:-1], bounds[1:], strict=True)]


def open_codes(uri: str) -> DirectCodes:
    """A file of codes in any store that pyarrow reads."""
    where, path = fs.FileSystem.from_uri(uri)
    file = where.open_input_file(path)
    return DirectCodes(lambda offset, size: file.read_at(size, offset))


def write_token_store(docs: DataFrame, folder: str, tokenizer: str, end_id: int, tokens_per_file: int = 4_000_000) -> DataFrame:
    """Encode every text of ``docs`` (doc_id long, text) and write the ids in ascending doc_id order.

    Each document's ids end with ``end_id``.  Files hold about
    ``tokens_per_file`` tokens, so a task's memory doesn't grow with the
    corpus.  A task names its files anew at each attempt, and the manifest,
    which Spark commits, lists those of the attempts that succeeded: a lost
    executor leaves at most files that nothing refers to.  A null text is
    empty and gives the end id alone.  Null ids come first; rows with equal
    ids are ordered by a hash of their text, which also splits an id that many
    rows share over several tasks.  Returns the manifest.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, end = word_pieces(tokenizer), np.array([end_id], dtype="<u4").tobytes()
        where, base = fs.FileSystem.from_uri(folder)
        keys: list[tuple] = []
        lengths: list[int] = []
        data: list[bytes] = []

        def flush() -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.dac"
            where.create_dir(base, recursive=True)
            with where.open_output_stream(f"{base}/{name}") as out:
                out.write(encode_codes([k for k, _ in keys], lengths, np.frombuffer(b"".join(data), dtype="<u4")))
            row = [f"{folder}/{name}", *keys[0], *keys[-1], len(keys), sum(lengths)]
            for x in (keys, lengths, data):
                x.clear()
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, MANIFEST_ARROW, strict=True)], schema=MANIFEST_ARROW)

        held = 0
        for batch in parts_of(batches):
            rows = zip(batch.column("doc_id").to_pylist(), batch.column("tie").to_pylist(), pieces.encode(texts_of(batch)), strict=True)
            for doc_id, tie, ids in rows:
                keys.append((doc_id, tie))
                data.append(ids + end)
                lengths.append(len(ids) // 4 + 1)
                held += lengths[-1]
                if held >= tokens_per_file:
                    yield flush()
                    held = 0
        if keys:
            yield flush()

    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("tie"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
    )
    ordered.mapInArrow(write, MANIFEST).write.mode("error").parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a store: doc_id, start (tokens of all documents before it), n_tokens, ids.

    ``ids`` are little-endian unsigned 32-bit integers.  Only the manifest, a
    row for each file, is put in order in one place.
    """
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    keys = [F.asc_nulls_first("first_id"), "first_tie", F.asc_nulls_first("last_id"), "last_tie", "path"]
    order = Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("path", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist(), strict=True):
                codes = open_codes(path)
                docs, ids = codes.documents(), codes.tokens(0, codes.n_tokens)
                for i in range(0, len(docs), 256):
                    some = docs[i : i + 256]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([d for d, _, _ in some], pa.int64()),
                            pa.array([before + a for _, a, _ in some], pa.int64()),
                            pa.array([b - a for _, a, b in some], pa.int64()),
                            pa.array([ids[a:b].tobytes() for _, a, b in some], pa.binary()),
                        ],
                        names=["doc_id", "start", "n_tokens", "ids"],
                    )

    n_files = manifest.count()
    tasks = min(n_files, max(-(-n_files // FILES_PER_TASK), spark.sparkContext.defaultParallelism))
    return files.repartition(max(1, tasks)).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
