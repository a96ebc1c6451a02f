"""Exact search for the vectors with the largest inner products.

Candidates are dealt into shards and each shard is sorted into buckets of
similar length, longest first.  Once a query has k results, its k-th score and
the greatest length in a bucket give the cosine that a vector there would need.
Above 1 the query is done with the shard.  A high threshold prunes by one
coordinate, which bounds the cosine; a low one prunes by length alone.  What is
left is verified by its product.  Shards hand on k results for each query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelkit.sources.tables import source_scan

#: Candidates in a shard and queries in a block, at most on average; vectors in a bucket.
SHARD, BLOCK, BUCKET = 65536, 8192, 1024
#: Local cosine threshold from which coordinates prune better than lengths.
COORDINATE_FROM = 0.6


def integer_vectors(table: DataFrame, scale: int = 64) -> DataFrame:
    """(vec_id, vec) with each component x as floor(scale * x).

    Rows without a vec_id or vector, and vectors that hold a null, NaN or infinite component, are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (table.where("vec_id is not null and embedding is not null").where(F.coalesce(finite, F.lit(False)))
            .select(F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(scale * x.cast("double"))).alias("vec")))


def _matrix(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors; shorter vectors are filled with zeros, which add nothing to a product."""
    lists = table["vec"].combine_chunks()
    lengths = np.diff(np.asarray(lists.offsets))
    out = np.zeros((len(lists), width))
    out[np.arange(width) < lengths[:, None]] = np.asarray(lists.flatten())
    return table["vec_id"].to_numpy(), out


class _Best:
    """The k best results of every query so far."""

    def __init__(self, queries: int, k: int):
        self.k, self.least = k, np.full(queries, -np.inf)
        self.query, self.score, self.id = (np.empty(0, t) for t in (np.int64, np.float64, np.int64))

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        query, score, ids = (np.concatenate(x) for x in ((self.query, query), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, query))
        query, score, ids = query[order], score[order], ids[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        keep = rank < self.k
        self.least[query[rank == self.k - 1]] = score[rank == self.k - 1]
        self.query, self.score, self.id = query[keep], score[keep], ids[keep]


def _search(k: int):
    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        width = max([0, *(int(np.diff(np.asarray(t["vec"].combine_chunks().offsets)).max()) for t in (queries, candidates) if len(t))])
        (query_ids, q), (ids, p) = _matrix(queries, width), _matrix(candidates, width)
        q_length, length = np.linalg.norm(q, axis=1), np.linalg.norm(p, axis=1)
        order = np.lexsort((ids, -length))
        ids, p, length = ids[order], p[order], length[order]
        exact = np.float64 if q_length.max(initial=0) * length.max(initial=0) < 2**53 else np.int64
        q, p, best = q.astype(exact), p.astype(exact), _Best(len(q), k)
        focus = np.abs(q).argmax(axis=1) if width else np.zeros(len(q), np.int64)
        slack = 1e-9  # rounding must never prune
        for at in range(0, len(p), BUCKET):
            own, own_ids, own_length = p[at:at + BUCKET], ids[at:at + BUCKET], length[at:at + BUCKET]
            with np.errstate(divide="ignore", invalid="ignore"):
                cosine = np.where(best.least > 0, best.least / (q_length * own_length[0]), -1.0)
            by_length = np.flatnonzero(cosine < COORDINATE_FROM)
            found = []
            if len(by_length):
                # Lengths fall inside the bucket: what the least demanding query needs is a prefix.
                needed = np.where(best.least > 0, best.least, 0)[by_length] / np.maximum(q_length[by_length], 1e-300)
                rows = np.searchsorted(-own_length, -needed.min() * (1 - slack), "right")
                scores = q[by_length] @ own[:rows].T
                i, j = np.nonzero((scores >= best.least[by_length, None]) & (query_ids[by_length, None] != own_ids[:rows]))
                found.append((by_length[i], scores[i, j], own_ids[j]))
            by_coordinate = np.flatnonzero((cosine >= COORDINATE_FROM) & (cosine <= 1 + slack))
            if len(by_coordinate):
                unit = own / np.maximum(own_length, 1e-300)[:, None]
            for i in by_coordinate:
                a, b = q[i, focus[i]] / q_length[i], unit[:, focus[i]]
                bound = a * b + np.sqrt(np.maximum(1 - a * a, 0)) * np.sqrt(np.maximum(1 - b * b, 0))
                rows = np.flatnonzero(bound * own_length * q_length[i] >= best.least[i] * (1 - slack))
                scores = own[rows] @ q[i]
                good = (scores >= best.least[i]) & (own_ids[rows] != query_ids[i])
                found.append((np.full(good.sum(), i), scores[good], own_ids[rows[good]]))
            if found:
                best.add(*(np.concatenate(x) for x in zip(*found)))
        return pa.table({"query_id": query_ids[best.query], "vec_id": best.id, "score": best.score.astype(np.int64)})
    return search


def nearest(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k largest products with other candidates, ties to smaller vec_id.

    Both tables hold (vec_id, vec) with integer components.  A query with fewer
    than k candidates gets them all.  Every query meets every shard of
    candidates, so work grows with the product of both tables.
    """
    spark = queries.sparkSession
    n, m = candidates.count(), queries.count()
    shards = max(-(-n // SHARD), min(spark.sparkContext.defaultParallelism, -(-n // BUCKET)), 1)
    blocks = max(-(-m // BLOCK), 1)
    deal = lambda x: F.pmod(F.xxhash64("vec_id"), F.lit(x))
    every = lambda x: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(x - 1).cast("long")))
    asked = queries.select("vec_id", "vec", deal(blocks).alias("block"), every(shards).alias("shard"))
    held = candidates.select("vec_id", "vec", deal(shards).alias("shard"), every(blocks).alias("block"))
    found = (asked.groupBy("shard", "block").cogroup(held.groupBy("shard", "block"))
             .applyInArrow(_search(k), "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors most similar to each vector whose id is divisible by 20."""
    vectors = integer_vectors(source_scan(spark, tables_dir, "embeddings"))
    return nearest(vectors.where("vec_id % 20 = 0"), vectors, 20)
