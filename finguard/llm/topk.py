"""Exact top-k inner-product search with block-at-a-time pruning.

Vectors are turned into integers; their dimensions act as terms. Candidates lie in blocks of
successive ids that know each term's largest and smallest value. A query sums what each term
can add at most, which bounds every score in a block; it takes blocks from the highest bound
down, scores all of a block's vectors from their stored values, and stops when the next
bound is below its k-th best score. Nothing is approximated.

The queries are a stated set. Tiles of queries meet tiles of candidates as separate tasks of
bounded size, and each query's best of every tile are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finguard.llm.common import range_borders, range_part

SCALE = 64
BLOCK = 512
QUERY_TILE = 4096
CANDIDATE_TILE = 16384


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Integer-valued rows, shorter vectors padded with zeros."""
    if len(vectors) and all(len(v) == width for v in vectors):
        return np.stack(vectors.to_numpy()).astype(np.float64)
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors, strict=True):
        row[: len(v)] = v
    return out


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int,
           block: int = BLOCK) -> list[list[tuple[int, int]]]:
    """Each query's k best (score, id) among ``vectors`` but its own id, ties to smaller ids."""
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    largest = max(np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1], 0)
    # The narrowest type in which all sums are exact.
    kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    begins = np.arange(0, len(ids), block)
    high = np.maximum.reduceat(vectors, begins)
    low = np.minimum.reduceat(vectors, begins)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    turns = np.argsort(-bounds, axis=1, kind="stable")
    best = [np.empty((0, 2), np.int64) for _ in query_ids]
    enough = np.full(len(query_ids), -np.inf)
    active = np.arange(len(query_ids))
    for turn in range(len(begins)):
        active = active[bounds[active, turns[active, turn]] >= enough[active]]
        if not active.size:
            break
        at = turns[active, turn]
        for b in np.unique(at):
            mine = active[at == b]
            part = slice(begins[b], begins[b] + block)
            scores = queries[mine] @ vectors[part].T
            good = (scores >= enough[mine][:, None]) & (ids[part][None, :] != query_ids[mine][:, None])
            for i, row, chosen in zip(mine, scores, good, strict=True):
                found = np.flatnonzero(chosen)
                if not found.size:
                    continue
                merged = np.concatenate([best[i], np.stack([row[found].astype(np.int64), ids[part][found]], axis=1)])
                best[i] = merged[np.lexsort((merged[:, 1], -merged[:, 0]))[:k]]
                if len(best[i]) == k:
                    enough[i] = best[i][-1, 0]
    return [[(int(s), int(v)) for s, v in rows] for rows in best]


def top_k(embeddings: DataFrame, is_query: Column, k: int = 20, query_tile: int = QUERY_TILE,
          candidate_tile: int = CANDIDATE_TILE) -> DataFrame:
    """query_id, rank (from 1), vec_id, score: each query's k best among all other rows.

    ``embeddings`` has vec_id and embedding; a component x counts as floor(64 * x). Vectors
    that are null or empty or hold a null or non-finite component take no part, nor do rows
    without an id; a shorter vector's missing components count as 0. A repeated query id is
    one query (its smallest vector); it skips all rows with its own id. Sums beyond 64 bits
    are not supported.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = embeddings.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("vector"),
        is_query.alias("asks"),
    )
    total, asking, width = vectors.agg(
        F.count(F.lit(1)), F.count_if("asks"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    tiles = max(1, -(-total // candidate_tile))
    query_tiles = max(1, -(-asking // query_tile))
    _, borders = range_borders(vectors, F.col("vec_id"), tiles)
    asked = vectors.where("asks").groupBy("vec_id").agg(F.min("vector").alias("vector")).select(
        "vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(query_tiles)).cast("int").alias("q"),
        F.explode(F.sequence(F.lit(0), F.lit(len(borders)))).alias("c"))
    candidates = vectors.select(
        "vec_id", "vector", range_part(F.col("vec_id"), borders).alias("c"),
        F.explode(F.sequence(F.lit(0), F.lit(query_tiles - 1))).alias("q"))

    def tile(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(left) and len(right):
            found = search(_matrix(left["vector"], width), left["vec_id"].to_numpy(),
                           _matrix(right["vector"], width), right["vec_id"].to_numpy(), k)
            rows = [(q, v, s) for q, best in zip(left["vec_id"], found, strict=True) for s, v in best]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    best = asked.groupBy("q", "c").cogroup(candidates.groupBy("q", "c")).applyInPandas(
        tile, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
