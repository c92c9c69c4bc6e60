"""Nearest neighbours by a block matrix join.

Queries and candidates are dealt into blocks and every query block meets every
candidate block once. In a tile, vectors are rounded to int8 and one matrix
product gives all distances up to a known rounding error. Only candidates whose
lowest possible distance is within the k-th highest possible one can be among
the k nearest; their distances are computed again from the original vectors, in
double precision. So the result is exact. Each tile's short sorted lists are
merged by heaps, ``MERGE_TILES`` at a time.

Defined cases: null and zero vectors and those with a null or non-finite
component take no part; vectors of another length than the query's aren't
compared with it; of a repeated query id the smallest vector counts; repeated
candidate rows are each listed; ties go to the smaller id; no query or no
candidate gives no row.
"""

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 8192
QUERIES_AT_ONCE = 256
MERGE_TILES = 64
LISTS = "query_id long, block long, ids array<long>, distances array<double>"


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id``, ``vector`` and ``width`` of the rows that can be compared."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (
        df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
        .where(F.col("id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
        .withColumn("width", F.size("vector"))
    )


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 components, the scale of each row, and the norm of what rounding took away."""
    scale = np.abs(vectors).max(axis=1) / 127
    codes = np.rint(vectors / scale[:, None])
    return codes.astype(np.int8), scale, np.linalg.norm(vectors - codes * scale[:, None], axis=1)


def int8_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of int8 rows: float32 holds every sum of 1,024 such terms exactly."""
    total = np.zeros((len(a), len(b)))
    for i in range(0, a.shape[1], 1024):
        total += a[:, i : i + 1024].astype(np.float32) @ b[:, i : i + 1024].astype(np.float32).T
    return total


def nearest_in_tile(query_ids, queries, ids, vectors, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The k nearest candidates of each query, nearest first: ids and distances."""
    codes, scale, error = quantise(vectors)
    square = (codes.astype(np.int64) ** 2).sum(axis=1) * scale**2
    out = []
    for i in range(0, len(queries), QUERIES_AT_ONCE):
        some = slice(i, i + QUERIES_AT_ONCE)
        own_codes, own_scale, own_error = quantise(queries[some])
        own_square = (own_codes.astype(np.int64) ** 2).sum(axis=1) * own_scale**2
        middle = own_square[:, None] + square - 2 * own_scale[:, None] * scale * int8_products(own_codes, codes)
        # Rounding in double precision adds at most a small share of the squares.
        slack = np.sqrt((own_square[:, None] + square) * 1e-12)
        reach = own_error[:, None] + error + slack
        middle = np.sqrt(np.maximum(middle, 0))
        highest = np.where(query_ids[some, None] == ids, np.inf, middle + reach)
        limit = np.partition(highest, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
        for q, vector in enumerate(queries[some]):
            near = np.flatnonzero((middle[q] - reach[q] <= limit[q]) & (ids != query_ids[i + q]))
            exact = np.sqrt(((vectors[near] - vector) ** 2).sum(axis=1))
            best = np.lexsort((ids[near], exact))[:k]
            out.append((ids[near][best], exact[best]))
    return out


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col="vec_id", vector_col="embedding") -> DataFrame:
    """Each query's ``k`` nearest rows of ``vectors`` but its own: query_id, rank, vec_id, score (distance)."""
    candidates = usable_vectors(vectors, id_col, vector_col)
    asked = usable_vectors(queries, id_col, vector_col).groupBy("id", "width").agg(F.min("vector").alias("vector"))
    asked = asked.groupBy("id").agg(F.min_by("vector", "width").alias("vector")).withColumn("width", F.size("vector"))
    query_blocks = -(-asked.count() // QUERY_BLOCK) or 1
    blocks = -(-candidates.count() // CANDIDATE_BLOCK) or 1
    # Blocks are dealt by row number, so that repeated vectors or ids spread over all of them.
    deal = lambda n: F.monotonically_increasing_id() % n
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))
    left = asked.withColumn("query_block", deal(query_blocks)).withColumn("block", each(blocks))
    right = candidates.withColumn("block", deal(blocks)).withColumn("query_block", each(query_blocks))

    def tile(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if own.empty or others.empty:
            return pd.DataFrame(columns=["query_id", "block", "ids", "distances"], dtype=object)
        found = nearest_in_tile(
            own["id"].to_numpy(), np.stack(own["vector"]).astype(np.float64), others["id"].to_numpy(), np.stack(others["vector"]).astype(np.float64), k
        )
        return pd.DataFrame({"query_id": own["id"], "block": others["block"].iloc[0], "ids": [f[0] for f in found], "distances": [f[1] for f in found]})

    def merge(lists: pd.DataFrame) -> pd.DataFrame:
        merged = heapq.merge(*(zip(d, i) for d, i in zip(lists["distances"], lists["ids"])))
        best = [pair for pair, _ in zip(merged, range(k))]
        return pd.DataFrame(
            {"query_id": lists["query_id"].iloc[:1], "block": lists["block"].iloc[:1] // MERGE_TILES, "ids": [[i for _, i in best]], "distances": [[d for d, _ in best]]}
        )

    key = ["query_block", "block", "width"]
    lists = left.groupBy(key).cogroup(right.groupBy(key)).applyInPandas(tile, LISTS)
    while blocks > 1:
        lists = lists.groupBy("query_id", F.expr(f"block div {MERGE_TILES}")).applyInPandas(merge, LISTS)
        blocks = -(-blocks // MERGE_TILES)
    return lists.select("query_id", F.posexplode(F.arrays_zip("ids", "distances")).alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).cast("int").alias("rank"), F.col("hit.ids").alias("vec_id"), F.col("hit.distances").alias("score")
    )
