"""Counting person-vehicle pairs of the same crash without materialising the pairs.

The pair-counting reports pair every qualifying row of one table with every qualifying
row of another in the same crash. A pile-up crash can hold a large share of all rows, so
a row-level join would emit (rows x rows) pairs into one task. Instead each side is
first counted per (crash, label) — a map-side combined aggregate — and the counts are
multiplied: the join then sees at most one row per crash and label on each side.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_counts(left: DataFrame, right: DataFrame, key: str,
                left_labels: Sequence[str], right_labels: Sequence[str],
                measure: str = "pair_count") -> DataFrame:
    """Number of (left row, right row) pairs sharing ``key``, per left and right labels.

    Equal to ``left.join(right, key).groupBy(*labels).count()``; NULL keys never pair.
    """
    left_labels, right_labels = list(left_labels), list(right_labels)
    lc = (left.filter(F.col(key).isNotNull()).groupBy(key, *left_labels)
          .agg(F.count(F.lit(1)).alias("_nl")))
    rc = (right.filter(F.col(key).isNotNull()).groupBy(key, *right_labels)
          .agg(F.count(F.lit(1)).alias("_nr")))
    joined = lc.join(rc, key, "inner")
    return (joined.groupBy(*left_labels, *right_labels)
            .agg(F.sum(F.col("_nl") * F.col("_nr")).cast("long").alias(measure)))


def pairs_per_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Rows per key on each side and their product, for keys present on both sides."""
    lc = left.groupBy(key).agg(F.count(F.lit(1)).alias("left_rows"))
    rc = right.groupBy(key).agg(F.count(F.lit(1)).alias("right_rows"))
    return (lc.join(rc, key, "inner")
            .withColumn("pairs", F.col("left_rows") * F.col("right_rows")))
