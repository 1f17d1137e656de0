"""Exact top-k search by inner product over sparse integer vectors.

Every candidate is scored: no index is approximate and none is skipped. The
candidates and the queries are cut into blocks, and each pair of blocks is one
group of work with a bounded size. Within a group the candidates are turned
into postings, for every term the rows that have it with their weights. A
query adds the postings of its terms, one term at a time, to a dense array of
scores; a partition selection keeps the best rows, and the blocks' winners are
merged by Spark.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CANDIDATE_BLOCK = 16_384
QUERY_BLOCK = 4_096


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of vectors, shorter ones filled with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray,
                  k: int) -> list[tuple[int, int, int]]:
    """``(query id, id, score)`` of every query's ``k`` best rows, ties to smaller ids."""
    postings = []
    for term in range(min(rows.shape[1], queries.shape[1])):
        where = np.flatnonzero(rows[:, term])
        # a term that all rows have needs no row numbers
        postings.append((slice(None) if len(where) == len(rows) else where, rows[where, term]))
    out = []
    for query_id, query in zip(query_ids, queries[:, :len(postings)]):
        scores = np.zeros(len(rows), np.int64)
        for term in np.flatnonzero(query):
            where, weights = postings[term]
            scores[where] += query[term] * weights
        others = np.flatnonzero(ids != query_id)
        mine = scores[others]
        if len(mine) > k:
            least = np.partition(mine, len(mine) - k)[len(mine) - k]
            others, mine = others[mine >= least], mine[mine >= least]
        for i in np.lexsort((ids[others], -mine))[:k]:
            out.append((int(query_id), int(ids[others[i]]), int(mine[i])))
    return out


def exact_top_k(queries: DataFrame, candidates: DataFrame, k: int, key: str = "vec_id",
                vector: str = "vector") -> DataFrame:
    """``(query_id, rank, key, score)``: the ``k`` candidates with the highest inner products per query.

    Both tables have a key and an array of integers; a missing or zero entry is
    a term that the row lacks. Ranks start at 1 and ties go to the smaller key.
    Rows with the query's own key are not its candidates. Of query rows that share
    a key, that with the smallest vector counts. Rows with a null key,
    vector or entry take no part; with fewer than ``k`` candidates all are
    returned, and an empty table gives an empty result.
    """
    def usable(df: DataFrame) -> DataFrame:
        return (df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("vector"))
                .where(F.col("id").isNotNull() & F.coalesce(F.forall("vector", F.isnotnull), F.lit(False))))

    # a repeated query would find each candidate as often
    queries, candidates = usable(queries).groupBy("id").agg(F.min("vector").alias("vector")), usable(candidates)
    n_queries = max(1, -(-queries.count() // QUERY_BLOCK))
    n_candidates = max(1, -(-candidates.count() // CANDIDATE_BLOCK))

    def blocks(df: DataFrame, own: str, n: int, other: str, n_other: int) -> DataFrame:
        # by hash, so that a task that runs again deals its rows alike
        return (df.withColumn(own, F.pmod(F.xxhash64("id", "vector"), F.lit(n)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))
                # the work of a pair of blocks is far larger than its rows, so pairs aren't gathered by size
                .repartition(min(n * n_other, 10_000), "q", "c"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            left, right = left.combine_chunks(), right.combine_chunks()
            found = best_of_block(left["id"].to_numpy(), _matrix(left["vector"].chunk(0)),
                                  right["id"].to_numpy(), _matrix(right["vector"].chunk(0)), k)
        columns = list(zip(*found)) or [[], [], []]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "id", "score"])

    found = (blocks(queries, "q", n_queries, "c", n_candidates).groupBy("q", "c")
             .cogroup(blocks(candidates, "c", n_candidates, "q", n_queries).groupBy("q", "c"))
             .applyInArrow(search, "query_id long, id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))
