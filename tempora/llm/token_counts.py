"""Token counts of whole texts without producing their ids.

Each distinct pre-token's pieces are counted once per worker; a text's count
is the sum over its pre-tokens of frequency times pieces.  The counts stay with
the worker, for all its tasks: joining every text's frequencies to one table
of the whole corpus would shuffle many times the text, and a count is cheaper
to repeat in another worker than to send.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tempora.llm.word_pieces import parts_of, texts_of, word_counts


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of ``docs`` (doc_id, text).

    ``tokenizer`` is the path of a byte-level BPE vocabulary.  No begin, end
    or padding tokens are added; special strings inside a text count as the
    one token that the tokenizer makes of them.  A null text is an empty one:
    no bytes, no tokens.  Repeated rows and null ids are counted row by row;
    an empty table gives an empty result; other columns are not read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = word_counts(tokenizer)
        for batch in parts_of(batches):
            tokens = pa.array(pieces.count(texts_of(batch)), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), tokens], names=["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = rows.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def with_token_counts(docs: DataFrame, tokenizer: str, columns: Sequence[str], labels: Mapping[str, Callable[[str], str]] | None = None) -> DataFrame:
    """The ``columns`` of every row of ``docs`` and ``n_tokens``, the tokens of its ``text``, counted as in ``count_tokens``.

    ``labels`` names further columns and the function that reads each one from
    a text, so that texts are sent to the workers once.
    """
    labels = dict(labels or {})
    names = [c for c in columns if c != "n_tokens" and c not in labels]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = word_counts(tokenizer)
        for batch in parts_of(batches):
            texts = texts_of(batch)
            read = [pa.array(map(label, texts), pa.string()) for label in labels.values()]
            tokens = pa.array(pieces.count(texts), pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *read, tokens], names=[*names, *labels, "n_tokens"])

    added = [*(StructField(c, StringType()) for c in labels), StructField("n_tokens", LongType())]
    return docs.select(*dict.fromkeys([*names, "text"])).mapInArrow(count, StructType([*docs.select(*names).schema.fields, *added]))
