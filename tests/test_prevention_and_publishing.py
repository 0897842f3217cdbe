"""Planning analyses and published tables, against their SQL statements and worked examples."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest

from comparison import assert_same_rows, data_dir, duck
from pyspark.sql import functions as F

from roadlens import schema as S
from roadlens.operators.dedup import current_crashes
from roadlens.plans import prevention as Pv
from roadlens.plans import publishing as Pb
from roadlens.sources.csv import write_single_csv
from roadlens.sources.tables import CrashTables

CASES = {
    "contributing_factor_pairs": (Pv.contributing_factor_pairs_job, Pv.CONTRIBUTING_FACTOR_PAIRS_SQL),
    "nearby_prior_crashes": (Pv.nearby_prior_crashes_job, Pv.NEARBY_PRIOR_CRASHES_SQL),
    "vehicle_crash_history_by_make": (Pv.vehicle_crash_history_by_make_job, Pv.VEHICLE_CRASH_HISTORY_BY_MAKE_SQL),
    "monthly_crash_nowcast": (Pv.monthly_crash_nowcast_job, Pv.MONTHLY_CRASH_NOWCAST_SQL),
    "crash_report_timeline": (Pb.crash_report_timeline_job, Pb.CRASH_REPORT_TIMELINE_SQL),
    "public_use_persons": (Pb.public_use_persons_job, Pb.PUBLIC_USE_PERSONS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_results_match_sql(spark, name, scale):
    job, sql = CASES[name]
    source = data_dir(scale)
    assert_same_rows(job(spark, source).toPandas(), duck(source).execute(sql).df())


START = datetime(2024, 1, 1)


def _crashes(spark, rows):
    """Crash reports from (id, days until the crash, days until the report came, latitude, longitude)."""
    made = [{"CRASH_ID": i, "CRASH_TS": START + timedelta(days=at), "RECEIVED_TS": START + timedelta(days=got),
             "LATITUDE": lat, "LONGITUDE": lon} for i, at, got, lat, lon in rows]
    return spark.createDataFrame([tuple(r.get(f) for f in S.CRASHES.fieldNames()) for r in made], S.CRASHES)


def test_prior_crashes_close_by(spark):
    crashes = _crashes(spark, [
        (1, 0, 1, 30.0, 179.9999), (2, 365, 366, 30.0, -179.9999),  # 19 m apart across the date line, one year
        (3, 366, 367, 30.0, 179.9999), (4, 366, 367, 30.0045, 179.9999),  # 500.4 m north of the others
        (5, 367, 368, 0.0, 0.0), (6, 368, 369, None, 1.0)])
    got = {r[0]: tuple(r)[1:] for r in Pv.nearby_prior_crashes(crashes).collect()}
    assert got == {1: (0, None, None), 2: (1, 1, 365 * 1440), 3: (1, 2, 1440), 4: (0, None, None)}


def test_versions_may_arrive_late_and_again(spark, scratch_dir):
    versions = [_crashes(spark, [(1, 0, day, None, None)]) for day in (1, 9, 5)]
    for batch in (*versions, versions[1]):
        Pb.merge_report_versions(batch, f"{scratch_dir}/versions")
    stored = spark.read.parquet(f"{scratch_dir}/versions")
    day = {START + timedelta(days=n): n for n in (1, 5, 9)} | {None: None}
    got = sorted((day[r.RECEIVED_TS], day[r.valid_to]) for r in Pb.report_timeline(stored).collect() if r.valid_to)
    assert stored.count() == 3 and got == [(1, 5), (5, 9)]


def test_reports_over_csv_survive_a_missing_table(spark, scratch_dir):
    """Persons only, one of them with an age that is no number."""
    def person(**values):
        return tuple(values.get(name) for name in S.PERSONS.fieldNames())

    text = ", ".join(f"{name} string" for name in S.PERSONS.fieldNames())
    rows = [person(CRASH_ID="1", PRSN_GNDR_ID="MALE", DEATH_CNT="3", DRVR_LIC_STATE_ID='Te"x,as\n'),
            person(CRASH_ID="2", PRSN_GNDR_ID="MALE", DEATH_CNT="3", PRSN_AGE="old")]
    write_single_csv(spark.createDataFrame(rows, text), f"{scratch_dir}/in/persons")
    own = {"person_rows": (lambda persons: persons.groupBy().count(), ("persons",))}
    done = Pb.csv_delivery_reports(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", own)
    assert {tuple(r) for r in done.rows.collect()} == {
        ("male_fatality_crashes", None, "crash_count", None, 1), ("person_rows", None, "count", None, 1),
        ("top_state_without_females", None, 'Te"x,as\n', None, 1)}
    assert done.rejected["persons"] == 1 and len(done.reasons) == 8, json.dumps(done.reasons)


def test_private_counts_add_up_and_are_unbiased(spark):
    crashes = CrashTables(spark, data_dir("sf0.01")).crashes
    true = {(r.CNTY_ID, r.CITY_ID): r.n for r in current_crashes(crashes, "CNTY_ID", "CITY_ID").groupBy("CNTY_ID", "CITY_ID").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    for epsilon in (0.2, 5.0):
        rows = Pb.private_city_counts(crashes, epsilon).collect()
        assert {(r.CNTY_ID, r.CITY_ID) for r in rows} == true.keys()
        sums = {}
        for r in rows:
            sums[r.CNTY_ID] = sums.get(r.CNTY_ID, 0) + r.crash_count
        assert all(abs(sums[r.CNTY_ID] - r.county_count) < 1e-6 for r in rows)
        errors = [r.crash_count - true[r.CNTY_ID, r.CITY_ID] for r in rows]
        deviation = 2 * 2**0.5 / epsilon  # of the noise on one city
        assert abs(sum(errors)) < 8 * deviation * len(errors)**0.5 * 2
        assert 0 < sum(e * e for e in errors) / len(errors) < 2 * deviation**2


def test_crashes_repeated_for_their_surroundings_are_not_broadcast(spark):
    plan = Pv.nearby_prior_crashes_job(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "x#" in plan and "BroadcastHashJoin [x#" not in plan
