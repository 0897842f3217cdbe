"""Streams that watch the feed: results over shuffled files equal the batch SQL, also after a restart, and notices
and alerts are told once."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest

from comparison import assert_same_rows, data_dir, duck
from roadlens import schema as S
from roadlens.sources.keyed_table import BATCH
from roadlens.streaming import monitoring as M
from test_streaming import split_table


def feed(parts, live, files):
    os.makedirs(live, exist_ok=True)
    for f in files:
        os.link(os.path.join(parts, f), os.path.join(live, f))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_silent_counties_match_sql_after_restart(spark, scratch_dir, scale):
    source, parts, live, work = data_dir(scale), *(os.path.join(scratch_dir, d) for d in ("parts", "live", "work"))
    files = split_table(spark, source, "crashes", parts)
    feed(parts, live, files[:2])
    M.run_silent_counties(spark, live, work, max_files_per_trigger=1)
    feed(parts, live, files[2:])
    result = M.run_silent_counties(spark, live, work, max_files_per_trigger=1)
    expected = duck(source).execute(M.STREAM_SILENT_COUNTIES_SQL).df()
    assert len(expected) > 20
    assert_same_rows(result.toPandas(), expected)
    alerts = spark.read.parquet(f"{work}/alerts")
    assert alerts.count() == alerts.select("CNTY_ID", "silent_from").distinct().count()
    assert result.join(alerts, ["CNTY_ID", "silent_from"], "left_anti").isEmpty()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_equal_sql_after_restart(spark, scratch_dir, scale):
    source, work = data_dir(scale), os.path.join(scratch_dir, "work")
    parts, live = ([os.path.join(scratch_dir, f"{kind}_{t}") for t in ("crashes", "units")] for kind in ("parts", "live"))
    files = [split_table(spark, source, t, p, parts=3) for t, p in zip(("crashes", "units"), parts)]
    for stop, start in ((1, 0), (3, 1)):
        for p, l, f in zip(parts, live, files):
            feed(p, l, f[start:stop])
        result = M.run_report_vehicle_match(spark, *live, work, timedelta(0), max_files_per_trigger=1)
    assert_same_rows(result.toPandas(), duck(source).execute(M.STREAM_REPORT_VEHICLE_MATCH_SQL).df())
    told = spark.read.parquet(f"{work}/notices").toPandas().sort_values(["CRASH_ID", BATCH])
    last = told.groupby("CRASH_ID")["status"].last().to_dict()
    assert {i: s for i, s in last.items() if s != "matched"} == {
        r.CRASH_ID: r.status for r in result.collect() if r.status != "matched"}
    assert told.groupby("CRASH_ID").size().max() == 2 and (told["status"] == "matched").sum() > 100


def test_notices_wait_for_the_delay(spark, scratch_dir):
    day = datetime(2024, 1, 1)
    crash = tuple({"CRASH_ID": 1, "CRASH_TS": day, "RECEIVED_TS": day}.get(f) for f in S.CRASHES.fieldNames())
    unit = tuple({"CRASH_ID": 2, "UNIT_NBR": 1}.get(f) for f in S.UNITS.fieldNames())
    spark.createDataFrame([crash], S.CRASHES).write.parquet(f"{scratch_dir}/crashes")
    spark.createDataFrame([unit], S.UNITS).write.parquet(f"{scratch_dir}/units")
    for name, delay, told in (("soon", timedelta(0), 2), ("late", timedelta(hours=1), 0)):
        work = f"{scratch_dir}/{name}"
        found = M.run_report_vehicle_match(spark, f"{scratch_dir}/crashes", f"{scratch_dir}/units", work, delay)
        assert sorted((r.CRASH_ID, r.vehicles, r.status) for r in found.collect()) == [(1, 0, "no_vehicle"), (2, 1, "no_report")]
        assert spark.read.schema(M.OPEN).parquet(f"{work}/notices").count() == told
