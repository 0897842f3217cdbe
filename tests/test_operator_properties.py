"""Operators against their naive Spark formulations on random small inputs (with NULLs,
ties and repeated rows)."""

from __future__ import annotations

import hashlib
from unittest.mock import patch

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from roadlens.operators import dedup
from roadlens.operators.dedup import columns_by_key, dedup_by_key, units_by_key
from roadlens.operators.graph import merged_nodes
from roadlens.operators.pairs import pair_counts
from roadlens.operators.ranking import dense_rank_band, top_k

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.one_of(st.none(), st.integers(0, 4))
labels = st.one_of(st.none(), st.sampled_from(["a", "b", "c", " a", "A"]))


@SETTINGS
@given(st.lists(st.tuples(keys, labels), max_size=25), st.lists(st.tuples(keys, labels), max_size=25))
def test_pair_counts_equal_the_row_join(spark, left_rows, right_rows):
    left = spark.createDataFrame(left_rows, "k int, x string")
    right = spark.createDataFrame(right_rows, "k int, y string")
    got = sorted(map(tuple, pair_counts(left, right, "k", ["x"], ["y"]).collect()), key=str)
    naive = left.join(right, "k").groupBy("x", "y").agg(F.count(F.lit(1)).alias("pair_count"))
    assert got == sorted(map(tuple, naive.collect()), key=str)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from("pqrstuvw"), st.one_of(st.none(), st.integers(0, 5))),
                max_size=8, unique_by=lambda r: r[0]))
def test_dense_rank_band_equals_a_global_dense_rank(spark, rows):
    df = spark.createDataFrame(rows, "make string, m long")
    got = sorted(map(tuple, dense_rank_band(df, "m", 2, 4).select("make", "m", "rank").collect()))
    ranked = df.withColumn("rank", F.dense_rank().over(Window.orderBy(F.col("m").desc_nulls_last())))
    expected = sorted(map(tuple, ranked.filter(F.col("rank").between(2, 4)).collect()))
    assert got == expected


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 2), labels, st.one_of(st.none(), st.integers(0, 3))),
                max_size=30))
def test_keyed_survivor_is_the_smallest_row_nulls_first(spark, rows):
    df = spark.createDataFrame(rows, "CRASH_ID long, UNIT_NBR int, a string, b int")
    got = sorted(map(str, dedup_by_key(df.repartition(3), ["CRASH_ID", "UNIT_NBR"]).collect()))
    w = Window.partitionBy("CRASH_ID", "UNIT_NBR").orderBy(F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first())
    naive = df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
    assert got == sorted(map(str, naive.collect()))


@SETTINGS
@given(st.lists(st.tuples(keys, st.integers(0, 2), labels, st.one_of(st.none(), st.integers(0, 3)), labels), max_size=30),
       st.sampled_from([1, 8, 2**27]))
def test_columns_of_keyed_survivors_are_those_of_the_whole_rows(spark, rows, marks):
    df = spark.createDataFrame(rows, "k int, l int, a string, b int, c string").repartition(3)
    with patch.object(dedup, "MARKS", marks):  # with few marks, keys share them
        got = columns_by_key(df, ["k", "l"], ["b", "c"]).collect()
    assert sorted(map(str, got)) == sorted(map(str, dedup_by_key(df, ["k", "l"]).select("k", "l", "b", "c").collect()))


def _shuffled_bytes(plan) -> int:
    """Bytes of all rows that the stages of an executed plan shuffled."""
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        return _shuffled_bytes(plan.executedPlan())
    if name.endswith("QueryStage"):
        return _shuffled_bytes(plan.plan())
    own = plan.metrics().apply("dataSize").value() if name == "Exchange" else 0
    return own + sum(_shuffled_bytes(plan.children().apply(i)) for i in range(plan.children().size()))


def test_whole_vehicles_are_shuffled_only_where_their_versions_disagree(spark):
    """Of 1,000 vehicles with a long text, one came in two versions."""
    vehicles = spark.range(1001).selectExpr(
        "id % 1000 AS CRASH_ID", "1 AS UNIT_NBR", "repeat(sha2(string(id), 512), 50) AS note", "id AS n")
    kept = units_by_key(vehicles, "n")
    first = min((0, 1000), key=lambda i: hashlib.sha512(str(i).encode()).hexdigest())
    assert sorted(r.n for r in kept.collect()) == sorted([first, *range(1, 1000)])
    assert 0 < _shuffled_bytes(kept._jdf.queryExecution().executedPlan()) < 200_000  # the texts take 6.4 MB


@SETTINGS
@given(st.lists(st.tuples(labels, st.integers(0, 4)), max_size=20, unique_by=lambda r: r[0]))
def test_top_k_breaks_ties_by_the_smaller_label(spark, rows):
    df = spark.createDataFrame(rows, "label string, n long")
    got = [tuple(r) for r in top_k(df, 3, "n", ["label"]).orderBy("rank").select("rank", "label", "n").collect()]
    ordered = sorted(rows, key=lambda r: (-r[1], (r[0] is not None, r[0] or "")))[:3]
    assert got == [(i + 1, lbl, n) for i, (lbl, n) in enumerate(ordered)]


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.integers(0, 6), min_size=300, max_size=600), st.lists(st.integers(40, 400), max_size=5),
       st.integers(1, 3))
def test_heavy_hitters_keep_their_guarantee(spark, tail, heavy, partitions):
    from collections import Counter

    from roadlens.operators.sketches import heavy_hitters

    weights = heavy + tail
    values = [f"z{i}" for i, w in enumerate(weights) for _ in range(w)]
    if not values:
        return
    df = spark.createDataFrame([(v,) for v in values], "z string").repartition(partitions)
    # 250 counters (fewer than the distinct values) bound each undercount by n / 251, so
    # values with a 2% share still clear the 1.5% cut and the summaries are pruned.
    got = {r.value: r.est_rows for r in heavy_hitters(df, "z", support=0.02, floor=0.01, counters=250).collect()}
    n = len(values)
    for v, c in Counter(values).items():
        if c / n >= 0.02:
            assert v in got
        if c / n < 0.01:
            assert v not in got
        if v in got:
            assert c - n / 251 <= got[v] <= c


def test_estimates_do_not_grow_with_the_rounds_of_a_long_chain(spark):
    """Each link of a chain in order takes a round. The estimated size must stay one that can be reckoned with."""
    links = spark.createDataFrame([(i + k, i) for i in range(6) for k in (0, 1)], "l long, r long")
    merged = merged_nodes(links, "l", "r")
    assert {tuple(r) for r in merged.collect()} == {(i, 0) for i in range(7)}
    assert merged._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**63
