"""Tables are read by column name against the declared schemas."""

from __future__ import annotations

import os

from roadlens import schema as S
from roadlens.operators.dedup import dedup_rows
from roadlens.sources.tables import CrashTables


def test_reordered_extra_and_missing_columns(spark, scratch_dir):
    # A made-up delivery: columns in another order, an extra FEED_BATCH column, and no
    # CITATION_NBR column at all.
    df = spark.createDataFrame(
        [("X", "SPEEDING", 2, 1, 10), ("X", "SPEEDING", 2, 1, 10), ("Y", "SPEEDING", 2, 1, 10)],
        "FEED_BATCH string, CHARGE string, PRSN_NBR int, UNIT_NBR int, CRASH_ID long")
    df.write.parquet(os.path.join(scratch_dir, "charges.parquet"))
    charges = CrashTables(spark, scratch_dir).charges
    assert charges.columns == S.CHARGES.fieldNames() + ["FEED_BATCH"]
    assert [f.dataType for f in charges.schema.fields][:5] == [f.dataType for f in S.CHARGES.fields]
    assert sorted(tuple(r) for r in charges.collect())[0] == (10, 1, 2, "SPEEDING", None, "X")
    # The extra column takes part in full-row de-duplication.
    assert dedup_rows(charges).count() == 2


def test_whole_rows_are_not_gathered_before_the_shuffle(spark):
    rows = spark.createDataFrame([(1, None), (1, None), (2, "x")] * 20_000 + [(3, "x")], "a int, b string")
    distinct = dedup_rows(rows)
    assert sorted(map(tuple, distinct.collect()), key=str) == [(1, None), (2, "x"), (3, "x")]
    plan = distinct._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" not in plan.split("== Initial Plan ==")[-1].split("Exchange")[1]
