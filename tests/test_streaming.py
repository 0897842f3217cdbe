"""Streaming jobs: final results over shuffled, batched input equal the batch SQL, and a
restart from the checkpoint after part of the input neither loses nor repeats rows."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from roadlens import schema as S
from roadlens.plans import current_tables as CT
from roadlens.sources.keyed_table import KeyedTable
from roadlens.sources.tables import read_table
from roadlens.streaming import jobs as J
from comparison import assert_same_rows, data_dir, duck

SRC = "sf0.01"


def split_table(spark, source_dir, name, folder, parts=4, seed=7):
    """The table written as several Parquet files in a shuffled row order."""
    df = read_table(spark, source_dir, name).select(*S.TABLES[name].fieldNames())
    df.orderBy(F.rand(seed)).repartition(parts).write.mode("overwrite").parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


CRASH_JOBS = {
    "stream_crash_upsert": (J.run_crash_upsert, J.STREAM_CRASH_UPSERT_SQL),
    "stream_county_counts": (J.run_county_counts, J.STREAM_COUNTY_COUNTS_SQL),
    "stream_daily_counts_with_late": (J.run_daily_counts_with_late, J.STREAM_DAILY_COUNTS_WITH_LATE_SQL),
    "stream_fatal_alerts": (J.run_fatal_alerts, J.STREAM_FATAL_ALERTS_SQL),
}


@pytest.mark.parametrize("scale", [SRC, "odd"])
@pytest.mark.parametrize("name", sorted(CRASH_JOBS))
def test_crash_streams_match_sql_after_restart(spark, scratch_dir, name, scale):
    run, sql = CRASH_JOBS[name]
    src = data_dir(scale)
    full = os.path.join(scratch_dir, "full")
    files = split_table(spark, src, "crashes", full)
    live = os.path.join(scratch_dir, "live")
    os.makedirs(live)
    work = os.path.join(scratch_dir, "work")
    for f in files[:2]:
        os.link(os.path.join(full, f), os.path.join(live, f))
    run(spark, live, work, max_files_per_trigger=1).count()
    for f in files[2:]:
        os.link(os.path.join(full, f), os.path.join(live, f))
    result = run(spark, live, work, max_files_per_trigger=1)
    assert_same_rows(result.select(*duck(src).execute(sql).df().columns).toPandas(),
                     duck(src).execute(sql).df())


UNIT_JOBS = {
    "stream_units_dedup": (lambda spark, src, loc, work, **kw: J.run_units_dedup(spark, loc, work, **kw),
                           J.STREAM_UNITS_DEDUP_SQL),
    "stream_alcohol_crash_feed": (lambda spark, src, loc, work, **kw: J.run_alcohol_crash_feed(spark, loc, work, **kw),
                                  J.STREAM_ALCOHOL_CRASH_FEED_SQL),
    "stream_hourly_hit_and_run": (
        lambda spark, src, loc, work, **kw: J.run_hourly_hit_and_run(
            spark, loc, read_table(spark, src, "crashes"), work, **kw),
        J.STREAM_HOURLY_HIT_AND_RUN_SQL),
}


@pytest.mark.parametrize("scale", [SRC, "odd"])
@pytest.mark.parametrize("name", sorted(UNIT_JOBS))
def test_unit_streams_match_sql(spark, scratch_dir, name, scale):
    run, sql = UNIT_JOBS[name]
    src = data_dir(scale)
    folder = os.path.join(scratch_dir, "units")
    split_table(spark, src, "units", folder, parts=3)
    result = run(spark, src, folder, os.path.join(scratch_dir, "work"), max_files_per_trigger=1)
    expected = duck(src).execute(sql).df()
    assert_same_rows(result.select(*expected.columns).toPandas(), expected)


def test_stream_jobs_over_parquet_table_file(spark):
    src = data_dir("sf0.001")
    got = J.stream_county_counts_job(spark, src)
    assert_same_rows(got.toPandas(), duck(src).execute(J.STREAM_COUNTY_COUNTS_SQL).df())


def test_keyed_merge_replay_is_idempotent(spark, scratch_dir):
    rows = [(1, 10, "a"), (1, 12, "b"), (2, 5, "c")]
    schema = "CRASH_ID long, RECEIVED_TS long, CNTY_ID string"
    df = spark.createDataFrame(rows, schema)
    table = KeyedTable(spark, os.path.join(scratch_dir, "t"), df.schema, ["CRASH_ID"], "latest", "RECEIVED_TS")
    first = sorted(map(tuple, table.merge(df, 0).select("CRASH_ID", "new.CNTY_ID").collect()))
    later = spark.createDataFrame([(1, 11, "z"), (2, 6, "d"), (3, 1, "e")], schema)
    a = sorted(map(str, table.merge(later, 1).collect()))
    b = sorted(map(str, table.merge(later, 1).collect()))
    assert first == [(1, "b"), (2, "c")]
    assert a == b
    assert table.merge(later.limit(0), 2).count() == 0
    assert sorted(map(tuple, table.read().collect())) == [(1, 12, "b"), (2, 6, "d"), (3, 1, "e")]


def test_batch_upsert_is_order_free_and_rerunnable(spark, scratch_dir):
    src = data_dir(SRC)
    crashes = read_table(spark, src, "crashes")
    path = os.path.join(scratch_dir, "current")
    halves = crashes.randomSplit([0.5, 0.5], seed=3)
    CT.crash_report_upsert(spark, halves[1], path)
    CT.crash_report_upsert(spark, halves[0], path)
    again = CT.crash_report_upsert(spark, halves[1], path)
    assert_same_rows(again.toPandas(), duck(src).execute(CT.CRASH_REPORT_UPSERT_SQL).df())


def test_continuous_stream_follows_arriving_files(spark, scratch_dir):
    src = data_dir(SRC)
    full = os.path.join(scratch_dir, "full")
    files = split_table(spark, src, "crashes", full, parts=3)
    live = os.path.join(scratch_dir, "live")
    os.makedirs(live)
    work = os.path.join(scratch_dir, "work")
    os.link(os.path.join(full, files[0]), os.path.join(live, files[0]))
    query = J.start_county_counts(spark, live, work, trigger="1 second")
    try:
        query.processAllAvailable()
        for f in files[1:]:
            os.link(os.path.join(full, f), os.path.join(live, f))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(J.county_counts_result(spark, work).toPandas(),
                     duck(src).execute(J.STREAM_COUNTY_COUNTS_SQL).df())


@pytest.mark.parametrize("name", ["stream_alcohol_crash_feed", "stream_units_dedup"])
def test_unit_streams_survive_a_restart(spark, scratch_dir, name):
    run, sql = UNIT_JOBS[name]
    src = data_dir(SRC)
    full = os.path.join(scratch_dir, "full")
    files = split_table(spark, src, "units", full, parts=4)
    live = os.path.join(scratch_dir, "live")
    os.makedirs(live)
    work = os.path.join(scratch_dir, "work")
    for f in files[:2]:
        os.link(os.path.join(full, f), os.path.join(live, f))
    run(spark, src, live, work, max_files_per_trigger=1).count()
    for f in files[2:]:
        os.link(os.path.join(full, f), os.path.join(live, f))
    result = run(spark, src, live, work, max_files_per_trigger=1)
    expected = duck(src).execute(sql).df()
    assert_same_rows(result.select(*expected.columns).toPandas(), expected)


def test_a_replaced_delivery_gives_the_new_answer(spark, scratch_dir):
    source = os.path.join(scratch_dir, "feed")
    os.makedirs(source)
    for scale in ("sf0.001", "sf0.01"):
        shutil.copyfile(os.path.join(data_dir(scale), "crashes.parquet"), os.path.join(source, "crashes.parquet"))
        for _ in range(2):  # the second run resumes
            actual = J.stream_county_counts_job(spark, source).toPandas()
            assert actual["crash_count"].sum() == spark.read.parquet(source).select("CRASH_ID").distinct().count()
