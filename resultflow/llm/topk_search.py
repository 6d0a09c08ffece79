"""Exact search for the best-scoring vectors of each query by MaxScore."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from resultflow.llm.frames import stored


def scaled_vectors(vectors: DataFrame, id_column: str = "vec_id", value_column: str = "embedding", scale: int = 256) -> DataFrame:
    """``id, weights`` with each component as floor(scale * component).

    Vectors that are null or hold a null, infinite or undefined component are
    left out, and so are rows without an id.
    """
    values = F.col(value_column)
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(id_column).isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col(id_column).cast("long").alias("id"),
        F.transform(values, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("weights"))


def best_of_shard(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int):
    """The k best rows of a shard for each query: positions of queries, row ids and scores.

    A term is one component, its postings the rows' weights there; their largest
    and smallest weight bound what the term can add to a query's score.  Terms
    whose bounds together can't lift a row to the query's k-th best score so far
    are non-essential.  The essential ones are traversed for all rows; the
    others are looked up only for rows that can still compete.  Rows come in
    growing portions, so that good bounds are found early.
    """
    exact = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * max(1, rows.shape[1]) < 2**52
    kind = np.float64 if exact else np.int64
    queries, rows = queries.astype(kind), rows.astype(kind)
    ends = queries * rows.max(axis=0), queries * rows.min(axis=0)
    most, least = np.maximum(*ends), np.minimum(*ends)
    order = np.argsort(most - least, axis=1, kind="stable")
    reach = least.sum(axis=1)[:, None] + np.cumsum(np.take_along_axis(most - least, order, axis=1), axis=1)
    bar = np.full(len(queries), -np.inf if exact else np.iinfo(np.int64).min, kind)
    best_q, best_id, best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, kind)
    start, size = 0, 16 * k
    while start < len(rows):
        part, ids = rows[start:start + size], row_ids[start:start + size]
        optional = np.zeros(queries.shape, bool)
        np.put_along_axis(optional, order, reach < bar[:, None], axis=1)
        looked_up = np.where(optional, queries, 0)
        traversed = np.flatnonzero(~optional.all(axis=0))
        scores = np.where(optional, 0, queries)[:, traversed] @ part[:, traversed].T
        competing = scores + np.where(optional, most, 0).sum(axis=1)[:, None] >= bar[:, None]
        if optional.any() and np.count_nonzero(competing) > competing.size // 50:
            scores += looked_up @ part.T  # looking up most rows is quicker for all at once
            competing &= scores >= bar[:, None]
            q, r = np.nonzero(competing)
            scores = scores[q, r]
        else:
            q, r = np.nonzero(competing)
            scores = scores[q, r] + np.einsum("ij,ij->i", looked_up[q], part[r])
        kept = (query_ids[q] != ids[r]) & (scores >= bar[q])
        q, r, scores = q[kept], r[kept], scores[kept]
        best_q, best_id, best = np.append(best_q, q), np.append(best_id, ids[r]), np.append(best, scores)
        rank = np.lexsort((best_id, -best, best_q))
        best_q, best_id, best = best_q[rank], best_id[rank], best[rank]
        place = np.arange(len(best_q)) - np.searchsorted(best_q, best_q)
        bar[best_q[place == k - 1]] = best[place == k - 1]
        best_q, best_id, best = best_q[place < k], best_id[place < k], best[place < k]
        start, size = start + size, max(1, min(size * 4, 4_000_000 // len(queries)))
    return best_q, best_id, best.astype(np.int64)


def _matrix(weights: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of weights as rows of one matrix, short ones filled up with zeros."""
    weights = weights.combine_chunks()
    lengths = weights.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(weights), max(1, width)), np.int64)
    matrix[np.arange(max(1, width)) < lengths[:, None]] = weights.flatten().to_numpy(zero_copy_only=False)
    return matrix


def _search(k: int):
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)] * 3
        if len(queries) and len(rows):
            width = max(pc.max(pc.list_value_length(table["weights"])).as_py() for table in (queries, rows))
            query_ids = queries["id"].to_numpy()
            place, ids, scores = best_of_shard(_matrix(queries["weights"], width), query_ids,
                                               _matrix(rows["weights"], width), rows["id"].to_numpy(), k)
            found = [query_ids[place], ids, scores]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))
    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, queries_per_block: int = 4096, rows_per_shard: int = 8192) -> DataFrame:
    """For each query the ``k`` vectors with the highest inner product, without the query's own row.

    Both frames have ``id`` and ``weights`` (integers).  Every block of queries
    meets every shard of vectors in one bounded task; the shards' best are then
    merged.  Returns ``query_id, rank`` (from 1), ``vec_id, score``; equal scores
    go by the smaller ``vec_id``.  With fewer than ``k`` other vectors all are
    returned.  Missing components of shorter vectors count as 0.
    """
    vectors, queries = stored(vectors, "vectors"), stored(queries, "queries")
    shards = max(1, -(-vectors.count() // rows_per_shard))
    blocks = max(1, -(-queries.count() // queries_per_block))
    own = lambda parts: F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    placed = queries.withColumn("block", own(blocks)).withColumn("shard", every(shards)).groupBy("block", "shard")
    sharded = vectors.withColumn("shard", own(shards)).withColumn("block", every(blocks)).groupBy("block", "shard")
    found = placed.cogroup(sharded).applyInArrow(_search(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
