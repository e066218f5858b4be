"""Nearest neighbours by cosine through collision counting.

Vectors are scaled to length one and projected on many random lines. Each
projection is one sorted array, in which a query opens a window around its own
value. A vector that falls into the windows of enough projections is verified
exactly. Windows widen until a vector as near as the last neighbour found would
almost surely have been met often enough.

Rows and queries are dealt into blocks and every pair of blocks is one task's
work, so memory is bounded and no vector is left out.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.sources.tables import read_table

PROJECTIONS = 96  # at most 255: collisions are counted in one byte
THRESHOLD = .6  # share of projections in which a vector must collide
_NEEDED = math.ceil(THRESHOLD * PROJECTIONS)
_SAFETY = 2.5  # standard deviations of the collision count


def _sure_width() -> float:
    """Half a window's width, per unit of distance, that meets a vector often enough."""
    for width in np.arange(.5, 6, .01):
        meets = math.erf(width / math.sqrt(2))
        if meets * PROJECTIONS - _SAFETY * math.sqrt(PROJECTIONS * meets * (1 - meets)) >= _NEEDED:
            return float(width)
    raise ValueError("too few projections for this threshold")


def search_block(rows: np.ndarray, row_ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
                 k: int) -> list[tuple[int, int, float]]:
    """The ``k`` nearest rows of one block for each query: (query, row, cosine)."""
    lengths, query_lengths = np.linalg.norm(rows, axis=1), np.linalg.norm(queries, axis=1)
    lines = np.random.default_rng(17).standard_normal((rows.shape[1], PROJECTIONS))
    values = (rows / lengths[:, None] @ lines).T
    order = np.argsort(values, axis=1)
    values = np.take_along_axis(values, order, axis=1)
    places = np.empty(order.shape, np.min_scalar_type(len(rows)))  # of each row in each sorted array
    np.put_along_axis(places, order, np.arange(len(rows), dtype=places.dtype)[None], axis=1)
    offsets, collided = np.empty_like(places), np.empty(places.shape, bool)
    centres = (queries / query_lengths[:, None] @ lines).T
    sure, widths, unfinished, found = _sure_width(), np.full(len(queries), .25), np.arange(len(queries)), []
    while len(unfinished):
        edges = [(np.searchsorted(v, c - widths[unfinished]), np.searchsorted(v, c + widths[unfinished], "right"))
                 for v, c in zip(values, centres[:, unfinished])]
        starts, ends = np.array(edges, places.dtype).transpose(1, 2, 0)
        wider = []
        for q, start, end in zip(unfinished, starts, ends):
            # places before a window wrap around to large numbers
            np.less(np.subtract(places, start[:, None], out=offsets), (end - start)[:, None], out=collided)
            met = np.flatnonzero(np.add.reduce(collided.view(np.uint8), axis=0, dtype=np.uint8) >= _NEEDED)
            near = met[row_ids[met] != query_ids[q]]
            scores = np.einsum("ij,j->i", rows[near], queries[q]) / (lengths[near] * query_lengths[q])
            if len(met) < len(rows):
                last = math.sqrt(max(2 - 2 * np.partition(scores, -k)[-k], 1e-12)) if len(near) >= k else math.inf
                if widths[q] < sure * last:
                    widths[q] = 2 * widths[q] if last == math.inf else sure * last
                    wider.append(q)
                    continue
            best = np.lexsort((row_ids[near], -scores))[:k]
            found += [(int(query_ids[q]), int(row_ids[near[i]]), float(scores[i])) for i in best]
        unfinished = np.array(wider, np.int64)
    return found


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, block_rows: int = 8192,
                       block_queries: int = 32768) -> DataFrame:
    """The ``k`` rows nearest by cosine to every row that ``is_query`` selects.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.
    Vectors that are null, empty or zero, hold null or non-finite components, or
    differ in length from most take no part. Of rows that share a ``vec_id`` the
    one with the greatest vector counts. A query is never its own neighbour;
    equal scores go to the smaller ``vec_id``. Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``; fewer than ``k`` rows where there are
    fewer candidates, none for an empty table.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = (vectors.where(F.col("vec_id").isNotNull() & whole & F.exists("embedding", lambda x: x != 0))
             .select("vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("is_query")))
    sizes = (valid.groupBy(F.size("embedding").alias("length"))
             .agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_query").alias("queries"))
             .orderBy(F.desc("rows"), "length").first())
    length, rows, queries = sizes or (0, 0, 0)
    row_blocks, query_blocks = -(-rows // block_rows) or 1, -(-queries // block_queries) or 1
    valid = valid.where(F.size("embedding") == length)

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        single = df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
        return single.select(
            "vec_id", "embedding", F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))).alias(other))

    def search(own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = search_block(np.stack(own["embedding"]).astype(float), own["vec_id"].to_numpy(),
                             np.stack(asked["embedding"]).astype(float), asked["vec_id"].to_numpy(),
                             k) if len(own) and len(asked) else []
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    blocks = ["row_block", "query_block"]
    nearest = (dealt(valid, "row_block", row_blocks, "query_block", query_blocks).groupBy(blocks)
               .cogroup(dealt(valid.where("is_query"), "query_block", query_blocks, "row_block", row_blocks)
                        .groupBy(blocks))
               .applyInPandas(search, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (nearest.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def run_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest rows of ``embeddings`` for every fiftieth vector."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
