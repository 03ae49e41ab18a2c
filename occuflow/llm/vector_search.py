"""Exact top-k search by inner product, with a pivot table to skip candidates.

Every vector gets its distances to a set of pivots once. The triangle
inequality turns two such rows into a lower bound of the distance between two
vectors, the largest bound over all pivots counting, and that into an upper
bound of their inner product. For each query the candidates of a block are
scored in the order of their bounds, and scoring stops where no bound reaches
the k-th best score any more, so the result is exact.

Queries and candidates meet block by block: each pair of blocks is one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from occuflow.session import materialize

PIVOTS = 32
QUERY_BLOCK, CANDIDATE_BLOCK = 1024, 8192
STEP = 256  # candidates scored between two looks at the bounds
RESULT = "query_id long, vec_id long, score long"


def _matrix(vectors, width: int = 0) -> np.ndarray:
    """The vectors as rows, filled with zeros up to the longest or to ``width``."""
    width = max([width, *map(len, vectors)])
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def _with_pivot_distances(vectors: DataFrame) -> DataFrame:
    """Add each vector's distances to ``PIVOTS`` pivots, the vectors whose hashed ids come first."""
    pivots = [r.vector for r in vectors.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()]

    def distances(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            width = max(map(len, pivots))
            own = _matrix(batch["vector"], width)
            fixed = _matrix(pivots, own.shape[1])
            apart = [np.sqrt(((own - pivot) ** 2).sum(axis=1)) for pivot in fixed]
            yield batch.assign(pivots=list(np.stack(apart, axis=1)))

    return vectors.mapInPandas(distances, "id long, vector array<long>, pivots array<double>")


def _best_of_blocks(k: int):
    """The k best candidates of one block for every query of another."""

    def best(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(candidates):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        candidates = candidates.sort_values("id", ignore_index=True)
        ids = candidates["id"].to_numpy()
        rows = _matrix(candidates["vector"])
        asked = _matrix(queries["vector"], rows.shape[1])
        rows = _matrix(rows, asked.shape[1])
        if np.abs(rows).max(initial=1) * np.abs(asked).max(initial=1) * rows.shape[1] >= 2**53:
            raise ValueError("inner products of these vectors are too large to be exact")
        table, norms = np.stack(candidates["pivots"]), (rows**2).sum(axis=1)
        found = []
        for query_id, query, distances in zip(queries["id"], asked, queries["pivots"]):
            apart = np.abs(table - distances).max(axis=1)
            norm = query @ query
            # Rounding must not push a bound below the true score.
            bounds = (norm + norms - apart**2) / 2 + 1e-9 * (norm + norms) + 0.5
            bounds[ids == query_id] = -np.inf
            order = np.argsort(-bounds, kind="stable")
            places, scores = np.empty(0, np.int64), np.empty(0)
            for start in range(0, len(order), STEP):
                if bounds[order[start]] < (scores[-1] if len(scores) == k else -np.inf) or bounds[order[start]] == -np.inf:
                    break
                new = order[start : start + STEP]
                new = new[bounds[new] > -np.inf]
                places = np.concatenate([places, new])
                scores = np.concatenate([scores, rows[new] @ query])
                top = np.lexsort((places, -scores))[:k]
                places, scores = places[top], scores[top]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[places], "score": scores.astype(np.int64)}))
        return pd.concat(found, ignore_index=True)

    return best


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For each vector that ``is_query`` selects, the ``k`` others with the highest inner product.

    ``vectors`` has a unique long ``id`` and ``vector``, an array of integers;
    rows with a null vector, or a null in it, take no part, and a shorter
    vector counts as filled up with zeros. Returns query_id, rank (from 1),
    vec_id and score; equal scores rank by the smaller vec_id. A query with
    fewer than ``k`` others gets them all.
    """
    whole = vectors.where("vector is not null and not exists(vector, x -> x is null)").select("id", "vector")
    table = materialize(_with_pivot_distances(whole), "pivot_table")
    queries = table.where(is_query)
    n_candidates, n_queries = table.count(), queries.count()
    blocks, query_blocks = -(-n_candidates // CANDIDATE_BLOCK) or 1, -(-n_queries // QUERY_BLOCK) or 1
    place = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = queries.withColumn("query_block", place(query_blocks)).withColumn("block", every(blocks))
    right = table.withColumn("block", place(blocks)).withColumn("query_block", every(query_blocks))
    found = (
        left.groupBy("query_block", "block")
        .cogroup(right.groupBy("query_block", "block"))
        .applyInPandas(_best_of_blocks(k), RESULT)
    )
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
