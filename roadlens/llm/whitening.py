"""Whitening of embeddings: their leading principal components, scaled to unit variance.

Entries are first made whole numbers, so that the mean is exact and doesn't depend on how the rows
are partitioned. One pass over the vectors sums them, a second adds up their centred
products; each task sends on one matrix, and those are added up row by row in parallel. The
covariance matrix, whose size is the vectors' length, goes to :mod:`roadlens.llm.eigen` for its
leading eigenpairs. A third pass measures the covariance of the whitened rows, which must be the
identity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.eigen import largest_eigenpairs
from roadlens.llm.tables import read_table

COMPONENTS = 8
#: An entry c becomes floor(SCALE * c) + OFFSET; |SCALE * c| is held to LIMIT.
SCALE, OFFSET, LIMIT = 1024, 100_000, 2.0**40


def usable(vector: Column) -> Column:
    """Whether a vector is not NULL and has only finite components."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))),
                      F.lit(False))


def whole_numbers(vectors: pa.Array) -> np.ndarray:
    """A matrix with a row of whole numbers for each vector."""
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    return np.floor(np.clip(SCALE * entries, -LIMIT, LIMIT)).astype(np.int64) + OFFSET


def _added_up(rows: DataFrame, of_batch: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all batches of ``rows`` of the matrix that ``of_batch`` makes of each."""
    def one_matrix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                matrix = of_batch(whole_numbers(batch["embedding"]))
                total = matrix if total is None else total + matrix
        if total is not None:
            yield pa.record_batch({"line": pa.array(range(len(total)), pa.int32()), "entries": pa.array(list(total))})

    def add_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, entries in zip(batch["line"].to_pylist(), batch["entries"]):
                lines[line] = lines.get(line, 0) + entries.values.to_numpy()
        if lines:
            yield pa.record_batch({"line": pa.array(lines.keys(), pa.int32()), "entries": pa.array(list(lines.values()))})

    schema = f"line int, entries array<{kind}>"
    lines = rows.mapInArrow(one_matrix, schema).repartition("line").mapInArrow(add_lines, schema)
    return np.array([row.entries for row in sorted(lines.collect())])  # as many numbers as a covariance matrix has


def deviations(x: np.ndarray, count: int, sums: np.ndarray) -> np.ma.MaskedArray:
    """Per row the sum of (count * x - sums)**2, masked where that doesn't fit 64 bits."""
    whole, rest = np.divmod(sums, count)
    size = ((count * (x - whole).astype(np.float64) - rest)**2).sum(axis=1)
    exact = ((count * (x - whole) - rest)**2).sum(axis=1)  # right where the sum fits, whatever overflows on the way
    return np.ma.masked_array(exact, size >= 2.0**63 * (1 - 1e-12))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """A row for each vector and component: its whitened coordinate.

    ``vectors`` needs vec_id and embedding. Returns vec_id, component (from 1, by falling variance),
    n (vectors in the covariance), deviation (squared distance from the mean in units of 1/n, NULL if
    over 64 bits), whitened, explained (the component's share of all variance) and identity_error (how far
    the whitened coordinates' covariance is from the identity at most).

    Vectors that are NULL, hold NULL or a number that isn't finite, or haven't the commonest length (ties: the
    longer) take no part; neither do directions without variance, so equal vectors alone give no rows.
    """
    rows = vectors.select("vec_id", "embedding").where(usable(F.col("embedding")))
    shape = rows.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    if shape is None or not shape["width"]:
        return vectors.sparkSession.createDataFrame([], schema)
    width, count = shape
    rows = rows.where(F.size("embedding") == width)
    points = rows.select("embedding")

    sums = _added_up(points, lambda x: x.sum(axis=0, keepdims=True), "long")[0]
    whole, rest = np.divmod(sums, count)

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - whole) - rest / count

    def products(x: np.ndarray) -> np.ndarray:
        return centred(x).T @ centred(x)

    covariance = _added_up(points, products, "double") / count
    values, axes = largest_eigenpairs(covariance, components)
    if not len(values):
        return vectors.sparkSession.createDataFrame([], schema)
    scaled = axes / np.sqrt(values)

    def whitened_products(x: np.ndarray) -> np.ndarray:
        white = np.column_stack([np.ones(len(x)), centred(x) @ scaled])
        return white.T @ white

    moments = _added_up(points, whitened_products, "double") / count
    spread = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    identity_error = float(np.abs(spread - np.eye(len(values))).max())

    def coordinates(embedding: pa.Array) -> pa.Array:
        x = whole_numbers(embedding)
        white = centred(x) @ scaled
        ends = pa.array(np.arange(len(x) + 1) * white.shape[1], pa.int32())
        far = deviations(x, count, sums)
        return pa.StructArray.from_arrays([pa.array(far.data, mask=np.ma.getmaskarray(far)),
                                           pa.ListArray.from_arrays(ends, pa.array(white.ravel()))], ["deviation", "white"])

    found = F.arrow_udf(coordinates, "struct<deviation:long,white:array<double>>").asNondeterministic()
    explained = F.array(*[F.lit(float(value / np.trace(covariance))) for value in values])
    return (rows.select("vec_id", found("embedding").alias("found"))
            .select("vec_id", "found.deviation", F.posexplode("found.white").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(count).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("at")).alias("explained"),
                    F.lit(identity_error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The embeddings' coordinates on their leading components."""
    return whiten(read_table(spark, source_dir, "embeddings"))
