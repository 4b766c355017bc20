"""Approximate nearest neighbours with an inverted multi-index.

Vectors are scaled to unit length, so that the nearest by distance are those of the largest cosine. Each
half of a vector is quantised by its own centroids; a cell is a pair of centroids. A query visits cells in
the order of its summed distance to both centroids, found with a heap, until they hold enough vectors, and
the vectors of those cells are ranked by their exact cosine.

Centroids come from a bounded sample; every vector is indexed. Equal vectors tie and rank by id, so only the
smallest ids of a batch's equal vectors can appear in a result and the others are not copied to the cells.
Cells are cut into blocks of bounded size before queries meet them.

Vectors that are null, zero, hold a null or a non-finite component, or differ in length from most take no part.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.tables import stored
from sightline.session import ship_package
from sightline.sources.tables import load

SAMPLE_ROWS = 20_000
CENTROIDS = 128
BLOCK_ROWS = 8_192
SHARE = 0.3


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, embedding) whose vector can have a cosine, with components as doubles."""
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    rows = vectors.where(F.col("vec_id").isNotNull() & finite).select("vec_id", values.alias("embedding"))
    width = rows.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    return rows.where(F.size("embedding") == (width.width if width else 0))


def fit_centroids(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """k-means centroids of the sampled half vectors."""
    centres = points[np.random.default_rng(3).permutation(len(points))[:count]].copy()
    for _ in range(rounds):
        nearest = _distances(points, centres).argmin(axis=1)
        for c in np.unique(nearest):
            centres[c] = points[nearest == c].mean(axis=0)
    return centres


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points**2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres**2).sum(axis=1)


def cells_by_distance(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, wanted: int) -> Iterator[int]:
    """Non-empty cells in the order of summed distance until they hold ``wanted`` vectors."""
    rows, cols = left.argsort(kind="stable"), right.argsort(kind="stable")
    heap, reached = [(left[rows[0]] + right[cols[0]], 0, 0)], 0
    while heap and reached < wanted:
        _, i, j = heapq.heappop(heap)
        size = sizes[rows[i], cols[j]]
        if size:
            reached += size
            yield int(rows[i] * len(right) + cols[j])
        if j + 1 < len(cols):
            heapq.heappush(heap, (left[rows[i]] + right[cols[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (left[rows[i + 1]] + right[cols[0]], i + 1, 0))


def _entry_batches(centres: list[np.ndarray], k: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors, ids = _matrix(batch.column("embedding")), batch.column("vec_id").to_numpy()
            order = ids.argsort(kind="stable")
            copies = pd.Series([v.tobytes() for v in vectors[order]])
            order = order[(copies.groupby(copies).cumcount() <= k).to_numpy()]
            unit = _unit(vectors[order])
            half = unit.shape[1] // 2
            left, right = (_distances(part, c).argmin(axis=1) for part, c in zip((unit[:, :half], unit[:, half:]), centres))
            yield pa.RecordBatch.from_arrays([pa.array(left), pa.array(right), pa.array(ids[order]), batch.column("embedding").take(pa.array(order))], ["first", "second", "vec_id", "embedding"])

    return run


def _visit_batches(centres: list[np.ndarray], sizes: np.ndarray, wanted: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            unit = _unit(_matrix(batch.column("embedding")))
            half = unit.shape[1] // 2
            left, right = _distances(unit[:, :half], centres[0]), _distances(unit[:, half:], centres[1])
            rows = []
            for query, vector, a, b in zip(batch.column("vec_id").to_pylist(), batch.column("embedding").to_pylist(), left, right):
                visits: dict[int, list[int]] = {}
                for cell in cells_by_distance(a, b, sizes, wanted):
                    visits.setdefault(cell // len(b), []).append(cell % len(b))
                rows += [{"query_id": query, "query": vector, "first": first, "seconds": seconds} for first, seconds in visits.items()]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("query_id", pa.int64()), ("query", pa.list_(pa.float64())), ("first", pa.int64()), ("seconds", pa.list_(pa.int64()))]))

    return run


def _rank_block(k: int) -> Callable:
    """The best ``k`` of a block's vectors for each query, among the cells that the query visits."""

    def run(entries: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if entries.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        entries = entries.sort_values("vec_id", kind="stable")
        ids, second, vectors = entries["vec_id"].to_numpy(), entries["second"].to_numpy(), _unit(np.stack(entries["embedding"].to_numpy()))
        out = []
        for start in range(0, len(queries), 512):
            part = queries.iloc[start : start + 512]
            query_ids, unit = part["query_id"].to_numpy(), _unit(np.stack(part["query"].to_numpy()))
            visited = np.zeros((len(part), CENTROIDS), bool)
            for row, cells in enumerate(part["seconds"]):
                visited[row, cells] = True
            scores = np.full((len(part), len(ids)), -np.inf)
            for cell in np.unique(second):
                rows, columns = np.flatnonzero(visited[:, cell]), np.flatnonzero(second == cell)
                scores[np.ix_(rows, columns)] = unit[rows] @ vectors[columns].T
            scores[query_ids[:, None] == ids[None]] = -np.inf
            best = np.argsort(-np.round(scores, 12), axis=1, kind="stable")[:, :k]
            out.append(pd.DataFrame({"query_id": np.repeat(query_ids, best.shape[1]), "vec_id": ids[best].ravel(), "score": np.take_along_axis(scores, best, axis=1).ravel()}))
        found = pd.concat(out)
        return found[np.isfinite(found["score"])]

    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, share: float = SHARE) -> DataFrame:
    """The ``k`` vectors of the largest cosine found for each query: (query_id, rank, vec_id, score).

    ``vectors`` and ``queries`` have vec_id and embedding; a query's own id is no candidate. ``share`` is
    the part of all indexed vectors, 2,000 at least, that a query's cells hold; more raise recall and work.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vectors, queries = usable(vectors), usable(queries)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("embedding").toArrow().column("embedding")
    result = "query_id long, vec_id long, score double"
    if not len(sample) or queries.isEmpty():
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    unit = _unit(_matrix(sample))
    half = unit.shape[1] // 2
    centres = [fit_centroids(part, CENTROIDS) for part in (unit[:, :half], unit[:, half:])]

    entries = stored(vectors.mapInArrow(_entry_batches(centres, k), "first long, second long, vec_id long, embedding array<double>"), "vector_cells")
    sizes = np.zeros((len(centres[0]), len(centres[1])), np.int64)
    for row in entries.groupBy("first", "second").count().collect():
        sizes[row["first"], row["second"]] = row["count"]
    wanted = max(2_000, math.ceil(share * sizes.sum()))
    turns = -(-queries.count() // BLOCK_ROWS)
    blocks = spark.createDataFrame([(i, max(1, -(-int(n) // BLOCK_ROWS))) for i, n in enumerate(sizes.sum(axis=1))], "first long, blocks long")
    numbers = lambda last: F.explode(F.sequence(F.lit(0).cast("long"), last))
    entries = entries.join(F.broadcast(blocks), "first").select("first", "second", "vec_id", "embedding", F.pmod(F.xxhash64("vec_id"), "blocks").alias("block"), numbers(F.lit(turns - 1).cast("long")).alias("turn"))
    visits = queries.mapInArrow(_visit_batches(centres, sizes, wanted), "query_id long, query array<double>, first long, seconds array<long>")
    visits = visits.join(F.broadcast(blocks.withColumnRenamed("blocks", "n")), "first").select("first", "query_id", "query", "seconds", numbers(F.col("n") - 1).alias("block"), F.pmod(F.xxhash64("query_id"), F.lit(turns)).cast("long").alias("turn"))
    at = ["first", "block", "turn"]
    found = entries.groupBy(*at).cogroup(visits.groupBy(*at)).applyInPandas(_rank_block(k), result)
    order = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", 12)), "vec_id")
    return found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all embeddings."""
    vectors = load(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 50 == 0))
