"""Top-k, per-group top rows, dense-rank bands and top-k membership filters.

Ties are always broken by the label in ascending (code-point) order, so results are
deterministic.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(measure: str, labels: Sequence[str]) -> list[Column]:
    return [F.col(measure).desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in labels]]


def top_k(df: DataFrame, k: int, measure: str, labels: Sequence[str], rank_col: str = "rank") -> DataFrame:
    """The k rows with the largest measure, ties to the smaller label, numbered 1..k.

    The limit runs first as a distributed top-k (each partition keeps k rows), so only k
    rows ever reach the single task that numbers them.
    """
    order = _order(measure, labels)
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("long"))


def top_per_group(df: DataFrame, groups: Sequence[str], measure: str, labels: Sequence[str],
                  n: int = 1, rank_col: str | None = None) -> DataFrame:
    """The n top rows of every group by measure, ties to the smaller label."""
    w = Window.partitionBy(*groups).orderBy(*_order(measure, labels))
    ranked = df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
    if rank_col:
        return ranked.withColumn(rank_col, F.col("_rn").cast("long")).drop("_rn")
    return ranked.drop("_rn")


def dense_rank_band(df: DataFrame, measure: str, lo: int, hi: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose dense rank by measure (descending, NULL last) lies in [lo, hi], ties included.

    Only the hi largest distinct measure values are ranked, in one small task; they are
    then joined back to the rows. The ranked side holds at most ``hi`` rows, which bounds
    the broadcast.
    """
    values = df.select(measure).distinct().orderBy(F.col(measure).desc_nulls_last()).limit(hi)
    ranks = values.withColumn(
        rank_col, F.row_number().over(Window.orderBy(F.col(measure).desc_nulls_last())).cast("long"))
    ranks = ranks.filter(F.col(rank_col) >= lo).withColumnRenamed(measure, "_m")
    joined = df.join(F.broadcast(ranks), df[measure].eqNullSafe(ranks["_m"]), "inner")
    return joined.drop("_m")


def dense_rank_all(df: DataFrame, measure: str, rank_col: str = "rank") -> DataFrame:
    """Dense rank of every row by measure (descending, NULL last).

    Ranks are computed over the distinct measure values only, so the single ordered task
    sees one row per distinct value; the ranks are then joined back by value.
    """
    values = df.select(measure).distinct()
    ranks = values.withColumn(
        rank_col, F.row_number().over(Window.orderBy(F.col(measure).desc_nulls_last())).cast("long"))
    ranks = ranks.withColumnRenamed(measure, "_m")
    return df.join(ranks, df[measure].eqNullSafe(ranks["_m"]), "inner").drop("_m")


def keep_top_k_values(df: DataFrame, column: str, top: DataFrame, value_col: str = "value") -> DataFrame:
    """Rows whose ``column`` is among the values of a top-k list (at most k rows, broadcast)."""
    keys = top.select(F.col(value_col).alias(column))
    return df.join(F.broadcast(keys), column, "left_semi").select(*df.columns)
