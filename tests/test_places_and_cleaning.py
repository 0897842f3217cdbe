"""Crash places, protection, claims, vehicle ids, cleaning and the stored summary, against SQL and plain versions."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from comparison import assert_same_rows, data_dir, duck, duck_frames
from roadlens import schema as S
from roadlens.plans import cleaning, ml, places, protection
from roadlens.plans.crash_analytics import crash_facts_job
from roadlens.plans.crash_summary import CrashSummary
from roadlens.plans.vehicle_ids import mistyped_vehicle_ids
from roadlens.sources.keyed_table import KeyedTable
from roadlens.sources.tables import CrashTables

CASES = {
    "crash_density_clusters": (places.crash_density_clusters_job, places.CRASH_DENSITY_CLUSTERS_SQL),
    "protection_effect": (protection.protection_effect_job, protection.PROTECTION_EFFECT_SQL),
    "property_damage_claims": (protection.property_damage_claims_job, protection.PROPERTY_DAMAGE_CLAIMS_SQL),
    "clean_crash_extract": (cleaning.clean_crash_extract_job, cleaning.CLEAN_CRASH_EXTRACT_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_results_match_sql(spark, name, scale):
    job, sql = CASES[name]
    source = data_dir(scale)
    assert_same_rows(job(spark, source).toPandas(), duck(source).execute(sql).df())


def rows_of(spark, table, rows):
    """A feed table from dictionaries; columns they lack are NULL."""
    return spark.createDataFrame([tuple(r.get(f) for f in S.TABLES[table].fieldNames()) for r in rows], S.TABLES[table])


def reports_at(spark, positions):
    start = datetime(2024, 1, 1)
    return rows_of(spark, "crashes", [{"CRASH_ID": i, "RECEIVED_TS": start, "LATITUDE": lat, "LONGITUDE": lon}
                                      for i, (lat, lon) in enumerate(positions, 1)])


def test_density_clusters_in_crowds(spark):
    """Crowded junctions, copies of one position, a line of single crashes, and a crowd on the date line."""
    rng = random.Random(6)
    spots = [(30.0, -97.0)] * 40 + [(31 + i * 0.004, -97.0) for i in range(12)] + [(0.0, 0.0), (None, 1.0), (math.nan, 2.0)]
    for lat, lon, spread in ((30.0, -97.0, 0.02), (30.5, -97.0, 0.03), (10.0, 180.0, 0.01), (89.999, 50.0, 0.02)):
        spots += [(lat + rng.uniform(-spread, spread), lon + rng.uniform(-spread, spread)) for _ in range(150)]
    spots = [(lat, lon - 360 if lon is not None and lon > 180 else lon) for lat, lon in spots]
    rng.shuffle(spots)
    crashes = reports_at(spark, spots)
    sql = places.CRASH_DENSITY_CLUSTERS_SQL
    expected = duck_frames({"crashes": crashes.toPandas()}).execute(sql).df()
    assert expected["cluster_size"].max() > 50 and not expected["core"].all()
    assert_same_rows(places.crash_density_clusters(crashes).toPandas(), expected)


def plain_hotspots(positions):
    counts = Counter((math.floor(lat * 10), math.floor(lon * 10)) for lat, lon in positions)

    def around(cell):
        return [(cell[0] + i, cell[1] + j) for i in (-1, 0, 1) for j in (-1, 0, 1)]

    area = {c for cell in counts for c in around(cell)}
    n, mean = len(area), sum(counts.values()) / len(area)
    deviation = math.sqrt(sum((counts[c] - mean)**2 for c in area) / n)
    z = {}
    for cell in area:
        w, t = sum(c in area for c in around(cell)), sum(counts[c] for c in around(cell))
        if spread := deviation * math.sqrt((n * w - w * w) / (n - 1)):
            z[cell] = (t - mean * w) / spread
    ranked = sorted(z, key=lambda c: -z[c])
    k = max((i for i, c in enumerate(ranked, 1) if math.erfc(z[c] / math.sqrt(2)) / 2 <= 0.05 * i / n), default=0)
    return sorted((*c, counts[c], round(z[c], 9)) for c in ranked[:k])


@pytest.mark.parametrize("positions", [
    [(30.05, -97.05)] * 50 + [(30.0 + i / 7, -98 + i / 5) for i in range(60)], [(30.05, -97.05)] * 3, []], ids=["one", "flat", "none"])
def test_hotspots_equal_a_plain_version(spark, positions):
    found = places.significant_crash_hotspots(reports_at(spark, positions)).collect()
    assert sorted((*r[:3], round(r.z, 9)) for r in found) == (plain_hotspots(positions) if positions else [])


def test_hotspots_of_the_feed(spark):
    rows = duck(data_dir("odd")).execute(f"SELECT LATITUDE, LONGITUDE FROM ({places.CUR_SQL}) WHERE NOT isnan(LATITUDE) "
                                         "AND NOT isnan(LONGITUDE) AND NOT (LATITUDE = 0 AND LONGITUDE = 0)").fetchall()
    found = places.significant_crash_hotspots_job(spark, data_dir("odd")).collect()
    assert sorted((*r[:3], round(r.z, 9)) for r in found) == plain_hotspots(rows) and len(found) > 100


def test_claims_read_the_officers_text(spark):
    texts = ["Pole, est. repair $120, Struck By Unit 2", "FENCE EST. REPAIR $x EST. REPAIR $50 STRUCK BY UNIT 2",
             "EST. REPAIR $1234567890 STRUCK BY UNIT 2", "EST. REPAIR $7 STRUCK BY UNIT 12345678901", None, "EST. REPAIR 5"]
    damages = rows_of(spark, "damages", [{"CRASH_ID": 1, "DAMAGED_PROPERTY": t} for t in texts + texts[:1]])
    units = rows_of(spark, "units", [{"CRASH_ID": 1, "UNIT_NBR": 2, "FIN_RESP_TYPE_ID": t} for t in ("NA", None, "POLICY")])
    found = protection.property_damage_claims(damages, units).collect()
    assert sorted(map(tuple, found), key=str) == [(1, 2, 2, 170, True), (1, None, 1, 7, None)]


def test_protection_without_persons_is_undefined(spark):
    found = protection.protection_effect(rows_of(spark, "persons", []), rows_of(spark, "units", [])).collect()
    assert sorted(map(tuple, found)) == [("belt", 0, 0, None, None), ("helmet", 0, 0, None, None)]


def test_mistyped_ids_equal_brute_force(spark):
    """Made-up ids over two letters, so that most have near ones, with runs of equal letters."""
    rng = random.Random(8)
    vins = ["A" * n for n in range(15, 20)]
    for _ in range(150):
        vin = list("A" * rng.choice([16, 17, 17, 18]))
        for _ in range(rng.randint(1, 2)):
            at = rng.choice([0, 1, 8, 15])
            vin[at:at + rng.randint(0, 1)] = rng.choice(["", "A", "B", "É"])
        vins.append("".join(vin))
    rows = [{"CRASH_ID": rng.randint(1, 9), "VIN": rng.choice([*vins, None, "UNKNOWN", "NA"]),
             "VEH_MAKE_ID": rng.choice(["FORD", "FORD", "KIA", "NA", None]), "VEH_MOD_YEAR": rng.choice([2001, 2002, None])}
            for _ in range(2000)]
    units = rows_of(spark, "units", rows)
    expected = duck_frames({"units": units.toPandas()[["CRASH_ID", "VIN", "VEH_MAKE_ID", "VEH_MOD_YEAR"]]}).execute("""
        WITH k AS (SELECT DISTINCT VIN, VEH_MAKE_ID AS make, VEH_MOD_YEAR AS year FROM units
                   WHERE VIN NOT IN ('NA', 'UNKNOWN') AND make <> 'NA' AND year > 0),
        n AS (SELECT VIN, count(DISTINCT CRASH_ID) AS n FROM units GROUP BY 1),
        p AS (SELECT DISTINCT a.VIN AS vin_a, b.VIN AS vin_b FROM k a JOIN k b USING (make, year) WHERE a.VIN < b.VIN
              AND 17 IN (length(a.VIN), length(b.VIN)) AND levenshtein(replace(a.VIN, 'É', 'E'), replace(b.VIN, 'É', 'E')) = 1)
        SELECT vin_a, vin_b, a.n AS crashes_a, b.n AS crashes_b FROM p JOIN n a ON a.VIN = vin_a JOIN n b ON b.VIN = vin_b""").df()
    assert len(expected) > 50
    assert_same_rows(mistyped_vehicle_ids(units).toPandas(), expected)


def test_cleaning_a_clean_extract_changes_nothing(spark, scratch_dir):
    raw = CrashTables(spark, data_dir("odd"))
    first = cleaning.clean_extract(raw, f"{scratch_dir}/first")
    for r in cleaning.clean_extract(first, f"{scratch_dir}/second").summary().collect():
        assert r.rows_in == r.rows_out > 0
    for name in S.TABLES:  # nothing is lost: clean rows and those set aside are the raw ones
        kept = first.table(name).withColumn("_times", F.lit(1).cast("long")).unionByName(first.set_aside(name).drop("_reason"))
        again = kept.select(*S.TABLES[name].fieldNames(), F.explode(F.sequence(F.lit(1).cast("long"), "_times"))).drop("col")
        assert again.exceptAll(raw.table(name)).isEmpty() and raw.table(name).exceptAll(again).isEmpty()


class Tables:
    """Five tables of which only some have rows."""

    def __init__(self, spark, **rows):
        self.spark, self.rows = spark, rows

    def table(self, name):
        return rows_of(self.spark, name, self.rows.get(name, []))


def test_cleaning_empty_tables(spark, scratch_dir):
    summary = cleaning.clean_extract(Tables(spark, charges=[{"CRASH_ID": 1}] * 3), scratch_dir).summary().collect()
    assert {r.table_name: tuple(r)[1:] for r in summary} == {
        "charges": (3, 2, 0, 1, 0, 0)} | {name: (0,) * 6 for name in S.TABLES if name != "charges"}


def test_summary_takes_deliveries_in_parts_and_again(spark, scratch_dir):
    """Three thirds of all tables in two orders, one of them twice, end in the summary of the whole."""
    source = data_dir("odd")
    tables, whole = CrashTables(spark, source), crash_facts_job(spark, source).toPandas()

    def third(i):
        return {name: tables.table(name).where(F.pmod(F.xxhash64(*tables.table(name).columns), F.lit(3)) == i)
                for name in S.TABLES}

    for order in ((0, 1, 2), (2, 0, 2, 1)):
        summary = CrashSummary(spark, f"{scratch_dir}/{len(order)}")
        for i in order:
            changes = summary.apply(f"part{i}", third(i))
        assert_same_rows(summary.read().toPandas(), whole)
        assert changes.count() > 0 and summary.apply("part1", third(1)).isEmpty()
    late = {"charges": rows_of(spark, "charges", [{"CRASH_ID": int(whole["CRASH_ID"][0]), "CHARGE": "made up"}, {"CRASH_ID": -1}])}
    assert [(r.CRASH_ID, r.change, r.charge_count) for r in summary.apply("late", late).collect()] == [
        (whole["CRASH_ID"][0], "changed", whole["charge_count"][0] + 1)]


def test_classifier_splits_by_the_tables_own_dates(spark):
    """Reports from one spring, of crashes that are never fatal; and none at all."""
    crashes = [{"CRASH_ID": i, "CRASH_TS": datetime(2023, 3, 1 + i % 20), "RECEIVED_TS": datetime(2023, 4, 1),
                "CRASH_SEV_ID": "K - FATAL INJURY" if i % 7 == 0 else "N - NOT INJURED"} for i in range(90)]
    none = rows_of(spark, "units", []), rows_of(spark, "persons", [])
    scored = ml.fatal_crash_classifier(rows_of(spark, "crashes", crashes), *none).collect()
    assert 20 <= len(scored) <= 45 and min(r.CRASH_TS for r in scored) > datetime(2023, 3, 10)
    assert ml.fatal_crash_classifier(rows_of(spark, "crashes", crashes[:1]), *none).collect() == []
    assert ml.fatal_crash_classifier(rows_of(spark, "crashes", []), *none).collect() == []


def test_hotspots_leave_out_positions_that_are_no_numbers(spark):
    found = ml.crash_hotspot_kmeans(reports_at(spark, [(30.0, -97.0), (31.0, -98.0), (math.nan, 1.0), (None, 2.0)]), k=2)
    assert sorted((round(r.center_lat), r.crash_count) for r in found.collect()) == [(30, 1), (31, 1)]
    assert ml.crash_hotspot_kmeans(reports_at(spark, [(math.nan, 1.0)])).collect() == []


def test_vehicle_ids_meet_by_hashes_only(spark, scratch_dir):
    spark.createDataFrame([], S.UNITS).write.parquet(f"{scratch_dir}/units")
    plan = mistyped_vehicle_ids(spark.read.schema(S.UNITS).parquet(f"{scratch_dir}/units"))._jdf.queryExecution().executedPlan()
    grouped = [line for line in plan.toString().splitlines() if "hashpartitioning(left" in line]
    assert grouped and not any("VEH_MAKE_ID#" in line for line in grouped)


def test_summary_joins_stored_facts(spark, scratch_dir, monkeypatch):
    plans, merge = [], KeyedTable.merge

    def noting(table, batch, batch_id):
        plans.append(batch._jdf.queryExecution().optimizedPlan().toString())
        return merge(table, batch, batch_id)

    monkeypatch.setattr(KeyedTable, "merge", noting)
    tables = CrashTables(spark, data_dir("sf0.01"))
    CrashSummary(spark, scratch_dir).apply("all", {name: tables.table(name) for name in S.TABLES})
    assert plans[0].count("Aggregate") <= 1  # that of the summary so far, and none over the tables' rows


def test_cleaning_shuffles_whole_rows_once(spark, scratch_dir, monkeypatch):
    plans = []
    writer = type(spark.range(1)).write.fget

    def noting(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return writer(df)

    monkeypatch.setattr(type(spark.range(1)), "write", property(noting))
    cleaning.clean_extract(CrashTables(spark, data_dir("sf0.01")), scratch_dir)
    whole = [plan for plan in plans if "VEH_TRVL_DIR_ID" in plan and "Window" in plan]
    assert [plan.count("Exchange hashpartitioning") for plan in whole] == [1]


def test_cleaning_counts_a_row_sent_very_often(spark, scratch_dir):
    often = [{"CRASH_ID": 1, "CHARGE": None}] * 30_000 + [{"CRASH_ID": i, "CHARGE": "SPEEDING"} for i in range(9)]
    tables = Tables(spark, charges=often, crashes=[{"CRASH_ID": i} for i in (1, 2)])
    result = cleaning.clean_extract(tables, scratch_dir)
    counts = {r.table_name: r for r in result.summary().collect()}["charges"]
    assert (counts.rows_in, counts.copies, counts.no_report, counts.rows_out) == (30_009, 29_999, 7, 3)
