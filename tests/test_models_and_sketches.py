"""Approximate sketches, crash-link components and models, checked against brute force,
exact counts or held-out accuracy."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from roadlens import schema as S
from roadlens.operators.sketches import heavy_hitters
from roadlens.plans import approximate as AP
from roadlens.plans import ml as ML
from roadlens.plans import people_vehicles as V
from roadlens.sources.tables import conform
from comparison import data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_vins_within_five_percent(spark, scale):
    src = data_dir(scale)
    got = {r.make: (r.units, r.distinct_vins_est) for r in AP.approx_distinct_vins_by_make_job(spark, src).collect()}
    exact = duck(src).execute(
        "SELECT VEH_MAKE_ID, count(*), count(DISTINCT VIN) FROM units "
        "WHERE VEH_MAKE_ID IS NOT NULL GROUP BY 1").fetchall()
    assert set(got) == {m for m, _, _ in exact}
    for make, rows, distinct in exact:
        assert got[make][0] == rows
        assert abs(got[make][1] - distinct) <= 0.05 * distinct


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_zip_codes_membership_and_error(spark, scale):
    src = data_dir(scale)
    got = {r.zip_code: (r.est_rows, r.est_share) for r in AP.approx_top_zip_codes_job(spark, src).collect()}
    exact = duck(src).execute(
        "SELECT DRVR_ZIP, count(*), count(*) / sum(count(*)) OVER () FROM persons "
        "WHERE DRVR_ZIP IS NOT NULL GROUP BY 1").fetchall()
    for z, n, share in exact:
        if share >= 0.02:
            assert z in got
        if share < 0.01:
            assert z not in got
        if z in got:
            assert abs(got[z][0] - n) <= 0.05 * n


def test_heavy_hitters_with_few_counters_over_many_partitions(spark):
    rng = random.Random(5)
    values = ["HOT"] * 6000 + [f"W{i}" for i in range(5) for _ in range(500)] \
        + [f"c{rng.randrange(4000)}" for _ in range(9500)]
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "z string").repartition(7)
    got = {r.value: r.est_rows for r in heavy_hitters(df, "z", support=0.02, floor=0.01, counters=400).collect()}
    exact = pd.Series(values).value_counts()
    n = len(values)
    for v, c in exact.items():
        if c / n >= 0.02:
            assert v in got and abs(got[v] - c) <= 0.05 * c
        if c / n < 0.01:
            assert v not in got


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_age_quartiles_within_one_percent_rank(spark, scale):
    src = data_dir(scale)
    got = {r.PRSN_TYPE_ID: r for r in AP.approx_age_quantiles_job(spark, src).collect()}
    pdf = duck(src).execute(
        "SELECT PRSN_TYPE_ID, PRSN_AGE FROM persons WHERE PRSN_AGE IS NOT NULL AND PRSN_AGE <= 120").df()
    groups = pdf.groupby(pdf["PRSN_TYPE_ID"].fillna("\0null"))
    assert len(got) == groups.ngroups
    for key, g in groups:
        row = got[None if key == "\0null" else key]
        ages = np.sort(g["PRSN_AGE"].to_numpy())
        n = len(ages)
        assert row.persons == n
        for p, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            lo, hi = np.searchsorted(ages, v, "left"), np.searchsorted(ages, v, "right")
            assert lo <= p * n + 0.01 * n + 1 and hi >= p * n - 0.01 * n - 1


def _components_by_hand(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_vin = {}
    for vin, crash in pairs:
        by_vin.setdefault(vin, set()).add(crash)
    for crashes in by_vin.values():
        crashes = sorted(crashes)
        for c in crashes[1:]:
            parent[find(c)] = find(crashes[0])
    groups = {}
    for c in {c for cs in by_vin.values() if len(cs) >= 2 for c in cs}:
        groups.setdefault(find(c), []).append(c)
    return {c: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for c in g}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_linked_crash_groups_equal_union_find(spark, scale):
    src = data_dir(scale)
    got = {r.CRASH_ID: (r.group_id, r.group_size) for r in V.linked_crash_groups_job(spark, src).collect()}
    pairs = duck(src).execute(
        "SELECT DISTINCT VIN, CRASH_ID FROM units WHERE VIN IS NOT NULL AND CRASH_ID IS NOT NULL "
        "AND VIN NOT IN ('NA', '0', 'UN', 'UNK', '1E+17', 'UNKOWN', 'UNKNOWN') AND NOT contains(VIN, 'E+')"
    ).fetchall()
    assert got == _components_by_hand(pairs)


def test_linked_crash_groups_chain_and_placeholders(spark):
    # Made-up vehicles: a chain 1-2-3-4 through three VINs, a pair 7-8, and placeholders
    # ('NA', 'UNKNOWN', '2E+16') that must not link crashes 5 and 6.
    rows = [(1, "A"), (2, "A"), (2, "B"), (3, "B"), (3, "C"), (4, "C"), (5, "NA"), (6, "NA"),
            (5, "UNKNOWN"), (6, "UNKNOWN"), (5, "2E+16"), (6, "2E+16"), (7, "Z"), (8, "Z"), (8, "Z"), (9, "Q")]
    units = conform(spark.createDataFrame(rows, "CRASH_ID long, VIN string"), S.UNITS)
    got = {r.CRASH_ID: (r.group_id, r.group_size) for r in V.linked_crash_groups(units).collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 7: (7, 2), 8: (7, 2)}


def _crashes(spark, rows):
    pdf = pd.DataFrame(rows)
    return conform(spark.createDataFrame(pdf), S.CRASHES)


def test_kmeans_finds_separated_hotspots(spark):
    rng = np.random.default_rng(3)
    centres = [(30.0, -97.0), (32.8, -96.8), (29.4, -98.5)]
    ts = datetime(2022, 5, 1, tzinfo=timezone.utc)
    rows, cid = [], 0
    for i, (la, lo) in enumerate(centres):
        for j in range(200):
            cid += 1
            rows.append({"CRASH_ID": cid, "CRASH_TS": ts, "RECEIVED_TS": ts,
                         "CRASH_SEV_ID": "K - FATAL INJURY" if j < 10 * (i + 1) else "N - NOT INJURED",
                         "CNTY_ID": "X", "LIGHT_COND_ID": "DAYLIGHT",
                         "LATITUDE": float(la + rng.normal(0, 0.05)), "LONGITUDE": float(lo + rng.normal(0, 0.05))})
    rows.append({"CRASH_ID": 9999, "CRASH_TS": ts, "RECEIVED_TS": ts, "CRASH_SEV_ID": "N - NOT INJURED",
                 "CNTY_ID": "X", "LIGHT_COND_ID": "DAYLIGHT", "LATITUDE": 0.0, "LONGITUDE": 0.0})
    out = ML.crash_hotspot_kmeans(_crashes(spark, rows), k=3).collect()
    assert sorted(r.crash_count for r in out) == [200, 200, 200]
    for r in out:
        i = min(range(3), key=lambda k: (centres[k][0] - r.center_lat) ** 2 + (centres[k][1] - r.center_lon) ** 2)
        assert abs(centres[i][0] - r.center_lat) < 0.05 and abs(centres[i][1] - r.center_lon) < 0.05
        assert r.fatal_crashes == 10 * (i + 1)


def test_classifier_learns_a_signal_and_scores_only_later_crashes(spark):
    rng = random.Random(11)
    start = datetime(2021, 1, 1, tzinfo=timezone.utc)
    crashes, units = [], []
    for cid in range(1, 3001):
        ts = start + timedelta(hours=cid * 7)
        alcohol = rng.random() < 0.3
        fatal = rng.random() < (0.5 if alcohol else 0.04)
        crashes.append({"CRASH_ID": cid, "CRASH_TS": ts, "RECEIVED_TS": ts, "CNTY_ID": "X",
                        "LIGHT_COND_ID": "DAYLIGHT", "RPT_SPEED_LIMIT": 40,
                        "CRASH_SEV_ID": "K - FATAL INJURY" if fatal else "N - NOT INJURED"})
        units.append({"CRASH_ID": cid, "UNIT_NBR": 1, "UNIT_DESC_ID": "MOTOR VEHICLE",
                      "CONTRIB_FACTR_1_ID": "HAD BEEN DRINKING" if alcohol else "NONE"})
    cutoff = start + timedelta(hours=2000 * 7)
    c = _crashes(spark, crashes)
    u = conform(spark.createDataFrame(pd.DataFrame(units)), S.UNITS)
    p = conform(spark.createDataFrame([(1, 1, 1)], "CRASH_ID long, UNIT_NBR int, PRSN_NBR int"), S.PERSONS)
    scored = ML.fatal_crash_classifier(c, u, p, cutoff=cutoff).toPandas()
    assert len(scored) == 1001  # crashes 2000..3000, the cutoff itself included
    assert (scored["CRASH_TS"] >= pd.Timestamp(cutoff).tz_localize(None)).all()
    pos = scored.loc[scored.is_fatal, "fatal_probability"].to_numpy()
    neg = scored.loc[~scored.is_fatal, "fatal_probability"].to_numpy()
    auc = (pos[:, None] > neg[None, :]).mean() + 0.5 * (pos[:, None] == neg[None, :]).mean()
    assert auc > 0.75
    assert abs(scored["fatal_probability"].mean() - scored["is_fatal"].mean()) < 0.05


def test_classifier_runs_on_the_feed(spark):
    out = ML.fatal_crash_classifier_job(spark, data_dir("sf0.01"))
    rows = out.agg(F.count(F.lit(1)).alias("n"), F.min("fatal_probability").alias("lo"),
                   F.max("fatal_probability").alias("hi")).collect()[0]
    assert rows.n > 0 and 0.0 <= rows.lo <= rows.hi <= 1.0


def test_forecast_extends_a_linear_trend_and_fills_empty_months(spark):
    rows, cid = [], 0
    for m in range(12):
        month = datetime(2023, 1 + m, 15, tzinfo=timezone.utc)
        for _ in range(10 + 2 * m):
            cid += 1
            rows.append({"CRASH_ID": cid, "CRASH_TS": month, "RECEIVED_TS": month, "CNTY_ID": "LINE",
                         "CRASH_SEV_ID": "N - NOT INJURED", "LIGHT_COND_ID": "DAYLIGHT"})
    for m in (0, 11):
        cid += 1
        ts = datetime(2023, 1 + m, 2, tzinfo=timezone.utc)
        rows.append({"CRASH_ID": cid, "CRASH_TS": ts, "RECEIVED_TS": ts, "CNTY_ID": "SPARSE",
                     "CRASH_SEV_ID": "N - NOT INJURED", "LIGHT_COND_ID": "DAYLIGHT"})
    out = {r.CNTY_ID: r for r in ML.monthly_crash_forecast(_crashes(spark, rows)).collect()}
    line = out["LINE"]
    assert str(line.forecast_month) == "2024-01-01"
    assert abs(line.forecast_count - 34.0) < 1e-6 and line.last_month_count == 32
    sparse = out["SPARSE"]
    assert sparse.history_months == 12
    counts = ML.monthly_county_counts(_crashes(spark, rows)).filter("CNTY_ID = 'SPARSE'").count()
    assert counts == 12
