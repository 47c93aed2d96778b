"""Exact search for the vectors with the highest inner product.

Vectors are held by column.  For each query, scores are summed over a few
dimensions at a time, those where the query has most of its mass first.  What
the remaining dimensions can still add or take is at most the product of the
remaining norms, so after each block the vectors that can't reach the best
ones any more are dropped and the columns of the others moved together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tempora.workspace import RunFolder

#: Dimensions summed between two rounds of dropping, and vectors searched at once.
DIMENSIONS = 8
VECTORS = 16_384


def best_rows(columns: np.ndarray, ids: np.ndarray, query: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``k`` highest inner products, ties to smaller ``ids``; ``own`` places take no part.

    ``columns`` has a row for each dimension and whole numbers throughout.
    """
    order = np.argsort(-np.abs(query), kind="stable")
    mass = query[order].astype(float) ** 2
    at = np.flatnonzero(~own)
    score = np.zeros(len(at), dtype=columns.dtype)
    left = (columns.astype(float) ** 2).sum(axis=0)[at] if len(at) > k else None
    for i in range(0, len(order), DIMENSIONS):
        some = order[i : i + DIMENSIONS]
        part = columns[some] if len(at) == columns.shape[1] else columns[np.ix_(some, at)]
        score = score + query[some] @ part
        if left is not None and len(at) > k:
            left = left - (part.astype(float) ** 2).sum(axis=0)
            # A little over the true bound, so that rounding never drops a vector.
            slack = np.sqrt(np.maximum(left, 0) * mass[i + DIMENSIONS :].sum()) * (1 + 1e-9) + 1
            least = np.partition(score - slack, len(at) - k)[len(at) - k]
            kept = score + slack >= least
            at, score, left = at[kept], score[kept], left[kept]
    top = np.lexsort((ids[at], -score))[:k]
    return at[top], score[top]


#: What the tasks find: the query's row and id, a vector's id and its score.
FOUND = "query long, query_id long, vec_id long, score long"


def nearest(vectors: DataFrame, every: int = 100, k: int = 10, scale: int = 1024, block: int = 2048) -> DataFrame:
    """The ``k`` highest-scoring rows for each row of ``vectors`` (vec_id, embedding) whose id ``every`` divides.

    Components are turned into floor(``scale`` * x); the score is the inner
    product of these.  Returns (query_id, rank, vec_id, score), rank from 1,
    ties to the smaller vec_id.  Rows with a null id or vector, or one that
    holds a null or non-finite component, take no part; missing dimensions of
    shorter vectors count as zero.  With repeated ids, each row is a query of
    its own and finds the others.

    Queries are sent to the tasks in blocks of about ``block``, and each block
    reads all vectors once.  Its result is written before the next one is
    fetched, so the driver holds one block at a time.
    """
    run = RunFolder(vectors.sparkSession, "search")
    # Cheap to say and exact: a sum over the components is finite if all are (as doubles of single precision).
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & good)
    table = run.write(rows.select("vec_id", whole.alias("v"), F.monotonically_increasing_id().alias("row")), "vectors")
    queries = table.where(F.col("vec_id") % every == 0)
    blocks = -(-queries.count() // block)
    for b in range(blocks):
        some = queries.where(F.pmod(F.xxhash64("row"), F.lit(blocks)) == b).collect()
        run.write(table.mapInArrow(searcher([(r["row"], r["vec_id"], r["v"]) for r in some], k), FOUND), f"found-{b}")
    if blocks:
        found = table.sparkSession.read.schema(FOUND).parquet(*(f"{run.path}/found-{b}" for b in range(blocks)))
    else:
        found = table.sparkSession.createDataFrame([], FOUND)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def matrix(vectors: list[np.ndarray], dimensions: int) -> np.ndarray:
    """``vectors`` as columns of ``dimensions`` rows, in doubles if all their inner products are exact in them."""
    out = np.zeros((dimensions, len(vectors)), dtype=np.int64)
    for i, v in enumerate(vectors):
        out[: len(v), i] = v[:dimensions]
    return out


def searcher(queries: list[tuple[int, int, list[int]]], k: int):
    """A task's search: the best ``k`` of its vectors for each (row, id, vector) of ``queries``."""
    longest = max((len(v) for _, _, v in queries), default=0)
    asked = matrix([np.array(v, dtype=np.int64) for _, _, v in queries], longest)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in queries]
        for batch in batches:
            for i in range(0, batch.num_rows, VECTORS):
                part = batch.slice(i, VECTORS)
                ids, rows = (part.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "row"))
                columns = matrix([v.values.to_numpy() for v in part.column("v")], longest)
                exact = float(np.abs(asked).max(initial=0)) * float(np.abs(columns).max(initial=0)) * max(1, longest) < 2**53
                table, wanted = (columns.astype(float), asked.astype(float)) if exact else (columns, asked)
                for q, (row, _, _) in enumerate(queries):
                    at, score = best_rows(table, ids, wanted[:, q], rows == row, k)
                    best[q] = sorted(best[q] + list(zip(-score.astype(np.int64), ids[at], strict=True)))[:k]
        flat = [(row, vec, found, -score) for (row, vec, _), some in zip(queries, best, strict=True) for score, found in some]
        columns = list(zip(*flat, strict=True)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query", "query_id", "vec_id", "score"])

    return search
