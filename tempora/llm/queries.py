"""The corpus jobs over a folder of tables, with their production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.llm import host_rules, mixing, packing, page_text, repeated_bytes, simhash, state_model, token_counts, token_store, vector_search
from tempora.workspace import fresh_dir, materialize


def vocabulary() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to a store and check each document's from its files."""
    store = fresh_dir(spark, "tokens")
    token_store.write_token_store(read(spark, folder, "documents"), store, vocabulary(), end_id=0)
    docs = token_store.read_token_store(spark, store)
    return docs.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    packed = packing.pack_documents(read(spark, folder, "documents"), vocabulary(), capacity=1024, end_id=2)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_text(read(spark, folder, "pages"))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that the corpus holds more than once."""
    cut = repeated_bytes.remove_repeats(read(spark, folder, "documents"), length=200)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability in a mix with flatter sources and languages, and whether it is drawn."""
    docs = read(spark, folder, "documents").withColumn("mark", F.xxhash64("text"))
    counted = token_counts.with_token_counts(docs, vocabulary(), ["doc_id", "source", "lang", "mark"], {"topic": mixing.topic})
    drawn = mixing.draw(materialize(counted, "counted"), mixing.MARGINS, mixing.SIZE, text="mark")
    return drawn.select("doc_id", "source", "lang", "topic", "n_tokens", "probability", "drawn")


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document."""
    return token_counts.count_tokens(read(spark, folder, "documents"), vocabulary(), limit=512)


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability under single-word counts and under a hidden Markov model."""
    return state_model.score_documents(read(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles differ in at most two bits."""
    return simhash.near_duplicates(read(spark, folder, "documents"), shingle=3, radius=2)


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts of every document and whether it and its host pass."""
    judged = host_rules.judge_documents(read(spark, folder, "documents"))
    return judged.select("doc_id", *host_rules.COUNTS, "base_failed", "kept", "host", "rate")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best partners of one embedding in a hundred, among all."""
    return vector_search.nearest(read(spark, folder, "embeddings"), every=100, k=10)
