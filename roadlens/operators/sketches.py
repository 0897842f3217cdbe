"""Approximate aggregates for very large extracts: distinct counts, heavy hitters, quantiles.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``) and quantiles its
Greenwald-Khanna summaries (``percentile_approx``); both are mergeable aggregates that
run map-side. Heavy hitters come from Spark's frequent-items summary (``approx_top_k``).
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, group: str, column: str, rsd: float = 0.01,
                       group_alias: str | None = None) -> DataFrame:
    """Per group: exact row count and estimated distinct non-NULL values of ``column``.

    ``rsd`` is the relative standard deviation of the HyperLogLog++ estimate.
    """
    return df.groupBy(F.col(group).alias(group_alias or group)).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(column, rsd).cast("double").alias("distinct_est"))


def heavy_hitters(df: DataFrame, column: str, support: float = 0.02, floor: float = 0.01,
                  counters: int = 10_000) -> DataFrame:
    """Values whose share of the non-NULL rows is at least ``support``, in one pass.

    Every value with share >= ``support`` is returned and none with share < ``floor``, as long
    as ``counters``, the values that the summary tracks, are many times 1 / (support - floor):
    estimates are off by about 3 / counters of all rows at most. Columns: value, est_rows, est_share.
    """
    most = int(2 / (support + floor)) + 1  # more values can't reach the threshold
    summary = df.where(F.col(column).isNotNull()).agg(
        F.count(F.lit(1)).alias("total"),
        F.expr(f"approx_top_k(CAST(`{column}` AS STRING), {most}, {counters})").alias("top"))
    found = summary.select("total", F.inline("top")).select(
        F.col("item").alias("value"), F.col("count").cast("double").alias("est_rows"),
        (F.col("count") / F.col("total")).alias("est_share"))
    return found.where(F.col("est_share") >= (support + floor) / 2)


def approx_quantiles_by(df: DataFrame, group: str, column: str, probabilities: Sequence[float],
                        names: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Per group: exact row count and approximate quantiles of ``column``.

    The rank error of each quantile is at most (group size) / ``accuracy``.
    """
    q = F.percentile_approx(column, list(probabilities), accuracy)
    out = df.groupBy(group).agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return out.select(group, "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
