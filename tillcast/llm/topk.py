"""Exact top-k inner products in three phases with a uniform threshold.

A score is the sum of two parts, one for each half of the dimensions. Vectors
and queries are dealt into blocks, and a task compares one block of each.

1. Each task returns, for every query, its best entries by either part. The
   k-th best full score among all of them is a safe cutoff: at least k scores
   reach it.
2. The cutoff goes back to the tasks with the queries. A score can reach it only
   if one of its parts reaches half of it, so only such entries are collected.
3. Their full scores are resolved exactly, and those below the cutoff dropped.

A task returns at most k entries for a query, so equal scores of many copies of
one vector don't add up. Components are whole numbers, and their products are
summed without rounding.

Cases: null vectors and those with null or non-finite components take no part;
shorter vectors count as filled up with zeros; a query never finds rows with its
own id; repeated rows count once; equal scores go by smaller id; fewer than k
candidates give fewer rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.llm.common import settled, ship_package

QUERY_BLOCK = 1024
VECTOR_BLOCK = 4096


def whole_vectors(table: DataFrame, id_: str, vector: str, scale: int = 256) -> DataFrame:
    """vec_id and components as floor(scale * x), for vectors whose components are all finite."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    values = F.transform(vector, lambda x: x.cast("double"))
    return (table.select(F.col(id_).alias("vec_id"), values.alias("x"))
            .where(F.col("vec_id").isNotNull() & F.forall("x", number))
            .select("vec_id", F.transform("x", lambda x: F.floor(x * scale)).alias("x")))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    lists = column.combine_chunks()
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    length = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width))
    out[np.repeat(np.arange(len(lists)), length),
        np.arange(len(values)) - np.repeat(np.cumsum(length) - length, length)] = values
    return out


def _best(keys: np.ndarray, k: int) -> np.ndarray:
    """Columns of the k largest keys of each row, in any order."""
    return np.argpartition(-keys, k - 1, axis=1)[:, :k] if keys.shape[1] > k else np.tile(
        np.arange(keys.shape[1]), (len(keys), 1))


def _compare(vectors: DataFrame, queries: DataFrame, blocks: tuple[int, int], width: int, k: int) -> DataFrame:
    """Entries (query_id, vec_id, score) of every pair of blocks; those that can reach the query's cutoff, if it has one."""
    query_blocks, vector_blocks = blocks
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    left = queries.select("*", block(query_blocks).alias("a"), every(vector_blocks).alias("b"))
    right = vectors.select("*", block(vector_blocks).alias("b"), every(query_blocks).alias("a"))
    half = width // 2

    def score(q: pa.Table, v: pa.Table) -> pa.Table:
        empty = pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "vec_id", "score")})
        if not len(q) or not len(v):
            return empty
        v = v.sort_by("vec_id")
        query, vector = q.column("vec_id").to_numpy(), v.column("vec_id").to_numpy()
        x, y = _matrix(q.column("x"), width), _matrix(v.column("x"), width)
        parts = [x[:, :half] @ y[:, :half].T, x[:, half:] @ y[:, half:].T]
        full = parts[0] + parts[1]
        full[query[:, None] == vector[None, :]] = -np.inf
        earlier = np.arange(len(vector)) / len(vector)
        if "cutoff" in q.column_names:
            cutoff = q.column("cutoff").to_numpy()[:, None]
            enough = (parts[0] >= cutoff / 2) | (parts[1] >= cutoff / 2)
            full[~enough | (full < cutoff)] = -np.inf
            best = _best(full - earlier, k)
        else:
            best = np.concatenate([_best(np.where(np.isinf(full), -np.inf, p) - earlier, k) for p in parts], axis=1)
        row = np.repeat(np.arange(len(query)), best.shape[1])
        column = best.ravel()
        found = full[row, column]
        good = np.isfinite(found)
        return pa.table({"query_id": query[row[good]], "vec_id": vector[column[good]],
                         "score": found[good].astype(np.int64)})

    ship_package(vectors.sparkSession)
    return left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInArrow(
        score, "query_id long, vec_id long, score long")


def _first(entries: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return entries.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score of each query's k largest inner products with the other vectors."""
    vectors = settled(vectors.distinct())
    queries = vectors.where(is_query)
    total, width = vectors.agg(F.count(F.lit(1)), F.max(F.size("x"))).first()
    blocks = (-(-queries.count() // QUERY_BLOCK) or 1, -(-total // VECTOR_BLOCK) or 1)
    lists = _compare(vectors, queries, blocks, width or 1, k).distinct()
    cutoffs = _first(lists, k).groupBy("query_id").agg(
        F.when(F.count(F.lit(1)) == k, F.min("score")).alias("cutoff"))
    lowest = float(-1 << 60)
    asked = queries.join(cutoffs, queries["vec_id"] == cutoffs["query_id"], "left").select(
        "vec_id", "x", F.coalesce(F.col("cutoff").cast("double"), F.lit(lowest)).alias("cutoff"))
    entries = _compare(vectors, settled(asked), blocks, width or 1, k)
    return _first(entries, k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding with all others."""
    table = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return top_products(whole_vectors(table, "vec_id", "embedding"), F.col("vec_id") % 50 == 0)
