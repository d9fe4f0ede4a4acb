"""Exact nearest vectors by inner product over a pivot-distance index.

Vectors are keyed by their nearest pivot and their distance to it and stored in
that order, in blocks that each cover one narrow ring around a pivot. A query
walks the rings from the nearest on; by the triangle inequality a ring bounds
the inner product of all its vectors, so the walk skips every ring that cannot
reach the query's k-th best score. One more coordinate puts all vectors on a
sphere, where a smaller distance is a higher inner product.

Pivots come from a bounded sample; every vector is indexed and the result is
exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lares.llm.staging import stage

PIVOTS = 32
PIVOT_SAMPLE = 4096
BLOCK_ROWS = 4096

BLOCK_SCHEMA = "block long, pivot int, low double, high double, ids binary, vectors binary"
QUERY_SCHEMA = "walk long, query_ids binary, queries binary, floors binary, pivot int, near double, far double"
FOUND_SCHEMA = "query_id long, rank int, vec_id long, score long"


def scaled(embedding: str, scale: int = 64) -> Column:
    """Whole-number components ``floor(scale * x)``; null for a vector with a null or non-finite one."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    whole = F.transform(F.col(embedding), lambda x: F.floor(x.cast("double") * scale))
    return F.when(~F.exists(F.col(embedding).cast("array<double>"), odd), whole)


def choose_pivots(sample: np.ndarray, count: int, rounds: int = 5) -> np.ndarray:
    """Cluster centres of the sample."""
    centres = np.unique(sample, axis=0)[:: max(1, len(np.unique(sample, axis=0)) // count)][:count]
    for _ in range(rounds):
        nearest = distances(sample, centres).argmin(1)
        centres = np.array([sample[nearest == k].mean(0) if (nearest == k).any() else c for k, c in enumerate(centres)])
    return centres


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def inner(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors."""
    top = a.shape[1] * max(1, np.abs(a).max(initial=0)) * max(1, np.abs(b).max(initial=0))
    if top < 2**53:
        return (a.astype("f8") @ b.astype("f8").T).astype("i8")
    return a.astype(object) @ b.astype(object).T


class Space:
    """The sphere that the vectors are lifted to, and its pivots."""

    def __init__(self, dims: int, square: float, sample: np.ndarray, pivots: int):
        self.dims, self.square = dims, square
        self.pivots = choose_pivots(self.lift(sample), pivots)

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        v = vectors.astype("f8")
        return np.column_stack([v, np.sqrt(np.maximum(self.square - (v * v).sum(1), 0))])

    def from_queries(self, queries: np.ndarray) -> np.ndarray:
        """Distances of queries, which have no lift, to the pivots."""
        return distances(np.column_stack([queries.astype("f8"), np.zeros(len(queries))]), self.pivots)

    def slack(self, queries: np.ndarray) -> np.ndarray:
        """Room for rounding in the bounds on scores."""
        return 1 + 1e-6 * ((queries.astype("f8") ** 2).sum(1) + self.square)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores and their ids, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        kept = scores >= least
        scores, ids = scores[kept], ids[kept]
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def build_index(vectors: DataFrame, space: Space) -> DataFrame:
    """Store the vectors (vec_id, vector) in blocks, each with one pivot and a range of distances."""

    def key(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                away = distances(space.lift(np.stack(frame["vector"])), space.pivots)
                yield frame.assign(pivot=away.argmin(1).astype("int32"), distance=away.min(1))

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = TaskContext.get().partitionId() << 32
        for frame in frames:
            for pivot, rows in frame.groupby("pivot"):
                for at in range(0, len(rows), BLOCK_ROWS):
                    part = rows.iloc[at : at + BLOCK_ROWS]
                    ids, held = part["vec_id"].to_numpy("i8").tobytes(), np.stack(part["vector"]).astype("i8").tobytes()
                    edges = part["distance"].iloc[0], part["distance"].iloc[-1]
                    yield pd.DataFrame([(block, pivot, *edges, ids, held)], columns=BLOCK_COLUMNS)
                    block += 1

    order = ["pivot", "distance", "vec_id"]
    keyed = stage(vectors.mapInPandas(key, "vec_id long, vector array<long>, pivot int, distance double"), "keyed")
    ranged = keyed.repartitionByRange(*order).sortWithinPartitions(*order)
    return stage(ranged.mapInPandas(pack, BLOCK_SCHEMA), "blocks")


BLOCK_COLUMNS = [part.split()[0] for part in BLOCK_SCHEMA.split(", ")]


def plan_walks(blocks: DataFrame, space: Space, k: int, every: int) -> DataFrame:
    """The queries of each block, with a score each is sure to reach and the rings it may need.

    The k-th best score within a query's own block is such a floor.
    """

    def plan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                ids = np.frombuffer(row.ids, "i8")
                vectors = np.frombuffer(row.vectors, "i8").reshape(len(ids), -1)
                asked = np.flatnonzero(ids % every == 0)
                if not len(asked):
                    continue
                queries = vectors[asked]
                floors = np.full(len(asked), -np.inf)
                if len(ids) > k:
                    scores = inner(queries, vectors).astype("f8")
                    scores[ids[asked][:, None] == ids[None, :]] = -np.inf
                    floors = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k]
                squares = (queries.astype("f8") ** 2).sum(1) + space.square
                reach = np.sqrt(np.maximum(squares - 2 * (floors - space.slack(queries)), 0))
                away = space.from_queries(queries)
                yield pd.DataFrame(
                    {
                        "walk": row.block,
                        "query_ids": ids[asked].tobytes(),
                        "queries": queries.tobytes(),
                        "floors": floors.tobytes(),
                        "pivot": np.arange(len(space.pivots), dtype="int32"),
                        "near": (away - reach[:, None]).min(0),
                        "far": (away + reach[:, None]).max(0),
                    }
                )

    return stage(blocks.mapInPandas(plan, QUERY_SCHEMA), "walks")


def walk_rings(steps: DataFrame, space: Space, k: int) -> DataFrame:
    """Follow each walk over its rings, nearest first, and return the best scores of its queries."""

    def finish(queries: np.ndarray, kept: list) -> pd.DataFrame:
        rows = [
            (int(q), rank, int(i), int(s))
            for q, (scores, ids) in zip(queries, kept)
            for rank, (s, i) in enumerate(zip(scores, ids), 1)
        ]
        return pd.DataFrame(rows, columns=["query_id", "rank", "vec_id", "score"]).astype({"rank": "int32"})

    def walk(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        for frame in frames:
            for row in frame.itertuples():
                if row.walk != current:
                    if current is not None:
                        yield finish(query_ids, kept)
                    current = row.walk
                    query_ids = np.frombuffer(row.query_ids, "i8")
                    queries = np.frombuffer(row.queries, "i8").reshape(len(query_ids), -1)
                    floors = np.frombuffer(row.floors, "f8").copy()
                    away, slack = space.from_queries(queries), space.slack(queries)
                    squares = (queries.astype("f8") ** 2).sum(1) + space.square
                    kept = [(np.empty(0, "i8"), np.empty(0, "i8"))] * len(query_ids)
                gap = np.maximum(np.maximum(row.low - away[:, row.pivot], away[:, row.pivot] - row.high), 0)
                open_ = np.flatnonzero((squares - gap * gap) / 2 + slack >= floors)
                if not len(open_):
                    continue
                ids = np.frombuffer(row.ids, "i8")
                scores = inner(queries[open_], np.frombuffer(row.vectors, "i8").reshape(len(ids), -1))
                for q, found in zip(open_, scores):
                    other = (ids != query_ids[q]) & (found >= floors[q])
                    kept[q] = best(np.append(kept[q][0], found[other]), np.append(kept[q][1], ids[other]), k)
                    if len(kept[q][0]) == k:
                        floors[q] = max(floors[q], float(kept[q][0][-1]))
        if current is not None:
            yield finish(query_ids, kept)

    return steps.mapInPandas(walk, FOUND_SCHEMA)


def nearest_vectors(
    embeddings: DataFrame, k: int = 20, every: int = 20, scale: int = 64, pivots: int = PIVOTS
) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors, exactly.

    ``embeddings`` has vec_id and embedding. Queries are the rows whose vec_id is
    divisible by ``every``. Components are taken as ``floor(scale * x)``. Returns
    query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id.
    Rows with a null vec_id, a null vector, or null or non-finite components
    take no part, nor do vectors of another length than most have.
    """
    rows = embeddings.select("vec_id", scaled("embedding", scale).alias("vector")).where(
        "vec_id is not null and size(vector) > 0"
    )
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    rows = stage(rows.select("*", square.alias("square")), "vectors")
    lengths = rows.groupBy(F.size("vector").alias("dims")).agg(F.count("*").alias("n"), F.max("square").alias("top"))
    most = lengths.orderBy(F.desc("n"), "dims").first()
    if most is None:
        return embeddings.sparkSession.createDataFrame([], FOUND_SCHEMA)
    rows = rows.where(F.size("vector") == most["dims"]).select("vec_id", "vector")
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).toPandas()["vector"]
    space = Space(most["dims"], most["top"], np.stack(sample), pivots)
    blocks = build_index(rows, space)
    walks = plan_walks(blocks, space, k, every)
    rings = blocks.select("block", "pivot", "low", "high")
    reached = walks.select("walk", "pivot", "near", "far").join(rings, "pivot").where("near <= high and far >= low")
    gap = F.greatest(F.col("near") - F.col("low"), F.col("low") - F.col("far"), F.lit(0.0))
    pairs = reached.select("walk", "block", F.when(F.col("walk") == F.col("block"), -1.0).otherwise(gap).alias("gap"))
    queries = walks.where("pivot = 0").select("walk", "query_ids", "queries", "floors")
    steps = pairs.join(queries, "walk").join(blocks, "block")
    return walk_rings(steps.repartition("walk").sortWithinPartitions("walk", "gap"), space, k)
