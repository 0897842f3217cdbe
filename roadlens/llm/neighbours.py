"""Approximate nearest neighbours by a permutation index.

A vector is represented by the order in which it sees a common set of pivots, nearest first,
cut off after PREFIX of them. Each pivot's inverted file lists the vectors that have it in
their prefix, with its position there. For a query only the files of its own pivots are
read; what they add up to is the footrule distance between the two orders (pivots outside a
prefix count as next in line):

    distance = constant - 2 * sum over shared pivots of (PREFIX - later of the two positions)

The best candidates by that distance are ranked again by their true inner products.

Inner products are made into a distance by one more coordinate that gives all vectors the
same length. The index is cut into shards and the queries into blocks of bounded size, each
pair of which is a task of its own; every shard is searched, so recall doesn't fall with
size. Equal vectors are indexed once, with as many of their smallest ids as a result can show.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.llm.tables import read_table
from roadlens.session import ensure_checkpoint_dir

PIVOTS = 256
PREFIX = 64
#: Candidates of a shard that are ranked by their true inner products: so many, and a share of its vectors.
CANDIDATES = 400
CANDIDATE_SHARE = 0.06
#: Vectors whose order agrees with the query's to this degree are all candidates, so that a crowd of
#: almost equal vectors is ranked in full.
ALIKE = 0.75
SHARD_VECTORS = 10_000
BLOCK_QUERIES = 5_000


def usable(vector: Column) -> Column:
    """Whether a vector is neither NULL nor zero and has only finite components."""
    fine = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


class PermutationIndex:
    """The inverted files of a set of vectors (rows)."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray, longest: float):
        self.vectors, self.longest = vectors, longest
        rest = np.sqrt(np.maximum(0, longest**2 - (vectors**2).sum(axis=1)))
        self.pivots, self.prefix = pivots, min(PREFIX, len(pivots))
        order = self._order(np.column_stack([vectors, rest]))
        vector = np.repeat(np.arange(len(vectors)), self.prefix)
        position = np.tile(np.arange(self.prefix, dtype=np.int16), len(vectors))
        by_pivot = np.argsort(order.ravel(), kind="stable")
        ends = np.cumsum(np.bincount(order.ravel(), minlength=len(pivots)))[:-1]
        self.files = list(zip(np.split(vector[by_pivot], ends), np.split(position[by_pivot], ends)))

    def _order(self, extended: np.ndarray) -> np.ndarray:
        """Pivots from the nearest on. All lengths are equal, so that is the largest product."""
        return np.argsort(-(extended @ self.pivots.T), axis=1, kind="stable")[:, :self.prefix]

    def nearest(self, queries: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query the candidates' rows and inner products."""
        wanted = min(len(self.vectors), CANDIDATES + int(CANDIDATE_SHARE * len(self.vectors)))
        alike = ALIKE * self.prefix * (self.prefix + 1) / 2
        found = []
        for query, order in zip(queries, self._order(np.column_stack([queries, np.zeros(len(queries))]))):
            shared = np.zeros(len(self.vectors), np.int16)
            for position, pivot in enumerate(order):
                rows, positions = self.files[pivot]
                shared[rows] += self.prefix - np.maximum(positions, np.int16(position))
            least = min(alike, np.partition(shared, -wanted)[-wanted])
            best = np.flatnonzero(shared >= least)
            found.append((best, self.vectors[best] @ query))
        return found


def choose_pivots(sample: np.ndarray, longest: float) -> np.ndarray:
    """Up to PIVOTS rows of a sample, with the extra coordinate, no two of them almost equal."""
    rest = np.sqrt(np.maximum(0, longest**2 - (sample**2).sum(axis=1)))
    extended, chosen = np.column_stack([sample, rest]), [0]
    for i in range(1, len(extended)):
        if len(chosen) < PIVOTS and (extended[chosen] @ extended[i]).max() < 0.9 * longest**2:
            chosen.append(i)
    return extended[chosen]


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """The ``k`` rows with the largest inner products for each row of ``vectors`` that ``queries`` marks.

    ``vectors`` needs vec_id and embedding. Returns query_id, rank (from 1), vec_id and score, ties
    to the smaller id, without the query itself. Vectors that are NULL, zero or not finite take no part. Those of
    different lengths have no inner product, so each length is searched on its own. Repeated rows count once.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding"), queries.alias("_asked"))
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    shapes = (rows.groupBy(F.size("embedding").alias("width")).agg(F.count("*").alias("n"), F.max(squares).alias("top"))
              .orderBy("width").collect())  # one row for each length
    found = [_search(rows.where(F.size("embedding") == x["width"]), x["n"], float(np.sqrt(x["top"])), k) for x in shapes]
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return reduce(DataFrame.unionByName, found, empty)


def _search(rows: DataFrame, count: int, longest: float, k: int) -> DataFrame:
    """``nearest_neighbours`` for ``count`` vectors of one length; those with ``_asked`` are the queries."""
    spark = rows.sparkSession
    # Spark cuts each task's rows to k + 1 an embedding before the shuffle, however many are equal.
    first = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    distinct = (rows.select("vec_id", "embedding").withColumn("_n", first).where(F.col("_n") <= k + 1)
                .groupBy("embedding").agg(F.collect_set("vec_id").alias("ids")).checkpoint())
    sample = distinct.select("embedding").orderBy(F.xxhash64("embedding"), "embedding").limit(4 * PIVOTS).collect()
    pivots = spark.sparkContext.broadcast(choose_pivots(np.array([r[0] for r in sample]), longest))

    shards = -(-count // SHARD_VECTORS)
    asked = rows.where("_asked").select("vec_id", "embedding").distinct()
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))

    def spread(key: str, parts: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")

    def all_of(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    index = distinct.select("ids", "embedding", spread("embedding", shards).alias("shard"), all_of(blocks).alias("block"))
    questions = asked.select("vec_id", "embedding", spread("vec_id", blocks).alias("block"), all_of(shards).alias("shard"))

    def search(stored: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if stored.empty or wanted.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids = stored["ids"].to_list()
        built = PermutationIndex(np.stack(stored["embedding"].to_list()), pivots.value, longest)
        out = []
        for query, (near, scores) in zip(wanted["vec_id"], built.nearest(np.stack(wanted["embedding"].to_list()))):
            floor = np.partition(scores, -k - 1)[-k - 1] if len(scores) > k + 1 else -np.inf
            kept = [(-score, i) for row, score in zip(near[scores >= floor], scores[scores >= floor])
                    for i in ids[row] if i != query]
            out += [(query, i, -score) for score, i in sorted(kept)[:k]]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    found = (index.groupBy("shard", "block").cogroup(questions.groupBy("shard", "block"))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector, by id, among all others."""
    return nearest_neighbours(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0)
