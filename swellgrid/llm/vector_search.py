"""Exact top-k search by inner product, block at a time.

Vectors are stored in blocks of neighbouring rows, each with its matrix and
the least and greatest value of every component.  These bound the score that
any row of a block can reach for a query, so a query visits the blocks by
falling bound and stops once the bound is below its k-th best score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..plans.publish import publish
from .batches import read_table

#: Rows of a block, and of the groups of blocks and of queries that meet in one task.
BLOCK_ROWS = 256
GROUP_ROWS = 4096
QUERY_ROWS = 1024

_PACKED = "n int, ids binary, vectors binary"


def quantized(vector: Column, scale: int = 256) -> Column:
    """Components as whole numbers, floor(scale x component)."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def usable(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def _pack(rows_each: int):
    """Gather a partition's rows into matrices of so many rows."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = [], []

        def flush() -> pa.RecordBatch:
            width = max(map(len, vectors))
            matrix = np.zeros((len(vectors), width), np.int64)
            for row, vector in zip(matrix, vectors):
                row[: len(vector)] = vector
            out = pa.RecordBatch.from_pydict({
                "n": pa.array([len(ids)], pa.int32()), "ids": pa.array([np.array(ids, np.int64).tobytes()], pa.binary()),
                "vectors": pa.array([matrix.tobytes()], pa.binary()),
            })
            ids.clear()
            vectors.clear()
            return out

        for batch in batches:
            for i, v in zip(batch.column("id").to_pylist(), batch.column("vector").to_pylist()):
                ids.append(i)
                vectors.append(v)
                if len(ids) == rows_each:
                    yield flush()
        if ids:
            yield flush()

    return pack


def _unpack(n: int, ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, np.int64), np.frombuffer(vectors, np.int64).reshape(n, -1)


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact a @ b.T of whole numbers, in floating point where that can't round."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width < 2**52:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def best_in_blocks(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int, block_rows: int = BLOCK_ROWS) -> Iterator[tuple[int, int, int]]:
    """The k best (query, row, score) of each query, ties to smaller ids; rows with the query's id don't count."""
    blocks = []
    for at in range(0, len(ids), block_rows):
        order = np.argsort(ids[at: at + block_rows], kind="stable") + at
        blocks.append((ids[order], rows[order]))
    top = np.stack([block.max(axis=0) for _, block in blocks])
    low = np.stack([block.min(axis=0) for _, block in blocks])
    bounds = _product(np.maximum(queries, 0), top) + _product(np.minimum(queries, 0), low)
    visits = np.argsort(-bounds, axis=1, kind="stable")
    best: list[list[tuple[int, int]]] = [[] for _ in query_ids]
    for turn in range(len(blocks)):
        for b in np.unique(visits[:, turn]):
            live = [q for q in np.flatnonzero(visits[:, turn] == b) if len(best[q]) < k or bounds[q, b] >= -best[q][-1][0]]
            if not live:
                continue
            block_ids, block = blocks[b]
            for q, scores in zip(live, _product(queries[live], block)):
                order = np.argsort(-scores, kind="stable")[: k + 1] if (block_ids == query_ids[q]).sum() <= 1 else np.argsort(-scores, kind="stable")
                found = [(-int(scores[i]), int(block_ids[i])) for i in order if block_ids[i] != query_ids[q]]
                best[q] = sorted(best[q] + found[:k])[:k]
    for q, found in zip(query_ids.tolist(), best):
        for score, i in found:
            yield q, i, -score


def search(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The k highest inner products of each query with all rows but its own.

    ``vectors`` has ``id`` and ``vector`` (whole numbers).  Rows are told apart
    by id: rows with the query's id are no candidates.  Shorter vectors count
    as filled up with zeros.  Rows without an id take no part.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col("id").isNotNull())
    strongest = F.array_position(F.transform("vector", lambda x: F.abs(x)), F.array_max(F.transform("vector", lambda x: F.abs(x))))
    groups = max(1, math.ceil(rows.count() / GROUP_ROWS))
    packed = publish(spark, rows.repartitionByRange(groups, strongest, "id").select("id", "vector").mapInArrow(_pack(GROUP_ROWS), _PACKED), "vector-blocks")
    asked = publish(spark, rows.where(is_query).distinct().repartitionByRange(max(1, groups // 200), "id").mapInArrow(_pack(QUERY_ROWS), _PACKED)
                    .toDF("q_n", "q_ids", "q_vectors").withColumn("pack", F.monotonically_increasing_id()), "vector-queries")
    packs = [r.pack for r in asked.select("pack").collect()]
    met = packed.withColumn("pack", F.explode(F.lit(packs).cast("array<long>"))).join(asked, "pack")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                found = list(best_in_blocks(*_unpack(r["q_n"], r["q_ids"], r["q_vectors"]), *_unpack(r["n"], r["ids"], r["vectors"]), k))
                columns = zip(*found) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return met.drop("pack").mapInArrow(score, "query_id long, id long, score long").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    rows = read_table(spark, data_dir, "embeddings").where(usable(F.col("embedding")))
    found = search(rows.select(F.col("vec_id").alias("id"), quantized(F.col("embedding")).alias("vector")), F.col("id") % 50 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
