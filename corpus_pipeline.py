"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it kept, as Parquet, and returns the
columns of the documents table; the last returns the packed sequences' pieces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.llm import host_rules, mixing, packing, repeated_bytes, simhash, token_counts
from tempora.llm.queries import vocabulary
from tempora.workspace import RunFolder, materialize

DOCUMENT = ["doc_id", "text", "lang", "source", "n_chars"]

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail the quality rules or whose host does.

    The rules are read twice, for the hosts and for the documents, which takes
    less than keeping a copy of the texts.
    """
    verdicts = host_rules.host_verdicts(host_rules.document_rules(docs))
    rules = host_rules.document_rules(docs, carry=tuple(DOCUMENT))
    return host_rules.with_verdicts(rules, verdicts).where("kept").select(*DOCUMENT)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id.

    Rows are told apart by id and text, so repeated and null ids do no harm;
    of rows equal in both, one is left.
    """
    key = ["doc", "mark"]
    keyed = docs.select(*repeated_bytes.document_key(docs), *DOCUMENT)
    groups = simhash.near_duplicates(keyed.select(F.struct(*key).alias("doc_id"), "text"), shingle=3, radius=2)
    first = groups.where("doc_id = component_id").select("doc_id.*").distinct()
    return keyed.join(first, key).dropDuplicates(key).select(*DOCUMENT)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the 200-byte strings that stand in the corpus more than once out of the texts.

    A character of which a part was cut goes too.  Every document stays, if
    only as an empty text.
    """
    cut = repeated_bytes.remove_repeats(docs, length=200, carry=("lang", "source"), as_text=True)
    return cut.withColumns({"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}).select(*DOCUMENT)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents for more even shares of sources and languages."""
    counted = token_counts.with_token_counts(docs, vocabulary(), DOCUMENT, {"topic": mixing.topic})
    return mixing.draw(materialize(counted, "counted"), mixing.MARGINS, mixing.SIZE).where("drawn").select(*DOCUMENT)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences of 1024 tokens."""
    return packing.pack_documents(docs, vocabulary(), capacity=1024, end_id=2)


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("mixed sources", mixed_sources),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each result written and read again by the next."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), RunFolder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        docs = folder.write(stage(spark, docs, sf_dir), f"stage-{i}")
    return docs
