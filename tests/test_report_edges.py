"""The ten reports on small hand-made rows that pin down their rules.

All rows are made up for the tests; columns not listed are NULL.
"""

from __future__ import annotations

import pytest

from roadlens import schema as S
from roadlens.plans import reports as R
from roadlens.sources.tables import conform


@pytest.fixture(params=["true", "false"], ids=["ansi", "no_ansi"], autouse=True)
def ansi_mode(request, spark):
    """Every edge case runs with ANSI SQL mode on and off; the answers must not change."""
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def frame(spark, name, columns, rows):
    types = {f.name: f.dataType.simpleString() for f in S.TABLES[name].fields}
    ddl = ", ".join(f"{c} {types[c]}" for c in columns)
    return conform(spark.createDataFrame(rows, ddl), S.TABLES[name])


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_deaths_are_summed_and_threshold_is_strict(spark):
    p = frame(spark, "persons", ["CRASH_ID", "PRSN_GNDR_ID", "DEATH_CNT"],
              [(1, "MALE", 3), (2, "MALE", 1), (2, "MALE", 1), (2, "FEMALE", 1), (3, "Male", 5), (4, "MALE", None)])
    assert rows(R.male_fatality_crashes(p)) == [(1,)]


def test_placeholder_vin_counts_once_and_null_not_at_all(spark):
    u = frame(spark, "units", ["CRASH_ID", "VEH_BODY_STYL_ID", "VIN"],
              [(1, "MOTORCYCLE", "UNKNOWN"), (2, "MOTORCYCLE", "UNKNOWN"), (3, "POLICE MOTORCYCLE", "V1"),
               (4, "MOTORCYCLE", None), (5, "Motorcycle", "V2")])
    assert rows(R.two_wheeler_count(u)) == [(2,)]


def test_duplicate_units_collapse_and_duplicate_persons_do_not(spark):
    p = frame(spark, "persons", ["CRASH_ID", "PRSN_AIRBAG_ID", "DEATH_CNT"],
              [(1, "NOT DEPLOYED", 1), (1, "NOT DEPLOYED", 1)])
    u = frame(spark, "units", ["CRASH_ID", "UNIT_NBR", "VEH_MAKE_ID"],
              [(1, 1, "A"), (1, 1, "A"), (1, 2, "A"), (1, 3, "B"), (1, 4, "NA")])
    assert rows(R.top_makes_airbag_deaths(p, u)) == [(1, "A", 4), (2, "B", 2)]


def test_unknown_licence_passes_and_person_type_must_match(spark):
    p = frame(spark, "persons", ["CRASH_ID", "PRSN_TYPE_ID", "DRVR_LIC_TYPE_ID"],
              [(1, "DRIVER", "UNKNOWN"), (2, "DRIVER OF MOTORCYCLE", "OK")])
    u = frame(spark, "units", ["CRASH_ID", "VEH_HNR_FL", "VIN"],
              [(1, "Y", "V1"), (1, "Y", "2E+5"), (1, "Y", "UNKOWN"), (2, "Y", "V2"), (1, "N", "V3")])
    assert rows(R.licensed_hit_and_run_vehicles(p, u)) == [(1,)]


def test_person_rows_count_and_a_female_removes_her_crash(spark):
    p = frame(spark, "persons", ["CRASH_ID", "PRSN_GNDR_ID", "DRVR_LIC_STATE_ID"],
              [(1, "FEMALE", "NA"), (1, "MALE", "A"), (1, "MALE", "A"), (2, "UNKNOWN", "B"), (2, None, "B"),
               (3, "MALE", "A")])
    assert rows(R.top_state_without_females(p)) == [("B", 2)]
    only_female = frame(spark, "persons", ["CRASH_ID", "PRSN_GNDR_ID", "DRVR_LIC_STATE_ID"], [(1, "FEMALE", "A")])
    assert rows(R.top_state_without_females(only_female)) == []


def test_rank_band_keeps_ties_and_ranks_null_last(spark):
    u = frame(spark, "units", ["CRASH_ID", "UNIT_NBR", "VEH_MAKE_ID", "UNKN_INJRY_CNT", "TOT_INJRY_CNT", "DEATH_CNT"],
              [(1, 1, "A", 0, 9, 0), (2, 1, "B", 0, 8, 0), (3, 1, "C", 0, 7, 0), (4, 1, "D", 1, 5, 1),
               (5, 1, "E", 0, 6, 0), (6, 1, "F", None, 99, 0)])
    got = sorted(rows(R.makes_by_injury_rank(u)), key=lambda r: (r[0], r[1]))
    assert got == [(3, "C", 7), (3, "D", 7), (4, "E", 6), (5, "F", None)]


def test_ethnicity_tie_goes_to_smaller_label_and_two_space_sentinel(spark):
    p = frame(spark, "persons", ["CRASH_ID", "PRSN_ETHNICITY_ID"], [(1, "G2"), (1, "G1"), (1, "OTHER"), (1, "OTHER")])
    u = frame(spark, "units", ["CRASH_ID", "VEH_BODY_STYL_ID"],
              [(1, "VAN"), (1, "OTHER  (EXPLAIN IN NARRATIVE)"), (1, "OTHER (EXPLAIN IN NARRATIVE)")])
    got = sorted(rows(R.top_ethnicity_per_body_style(p, u)))
    assert got == [("OTHER (EXPLAIN IN NARRATIVE)", "G1", 1), ("VAN", "G1", 1)]


def test_pairs_counted_and_malformed_zip_codes_drop_quietly(spark):
    p = frame(spark, "persons", ["CRASH_ID", "DRVR_ZIP"],
              [(1, "01234"), (1, "00000"), (1, "UNKNOWN"), (1, "78521-1234"), (1, "1.2E+4"), (1, " 75001 ")])
    u = frame(spark, "units", ["CRASH_ID", "CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_P1_ID"],
              [(1, "HAD BEEN DRINKING", "HAD BEEN DRINKING"), (1, None, "HAD BEEN DRINKING"),
               (1, None, "HAD BEEN DRINKING")])
    assert rows(R.top_alcohol_zip_codes(p, u)) == [(1, " 75001 ", 2), (2, "01234", 2)]


def test_level_four_qualifies_and_mixed_or_missing_damage_rows_do_not(spark):
    u = frame(spark, "units", ["CRASH_ID", "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID", "FIN_RESP_TYPE_ID"],
              [(1, "NA", "DAMAGED 4", "X"), (2, "DAMAGED 5", None, "X"), (3, "DAMAGED 5", None, "X"),
               (4, "DAMAGED 7 HIGHEST", None, "NA")])
    d = frame(spark, "damages", ["CRASH_ID", "DAMAGED_PROPERTY"],
              [(1, None), (1, "None"), (2, "NO DMG"), (2, "NA"), (4, "no damage")])
    assert rows(R.insured_severe_no_property_damage(u, d)) == [(1,)]


def test_repeated_charges_do_not_multiply_vehicles_and_state_98_is_out(spark):
    p = frame(spark, "persons", ["CRASH_ID", "PRSN_TYPE_ID", "DRVR_LIC_TYPE_ID"], [(1, "DRIVER", "OK")])
    c = frame(spark, "charges", ["CRASH_ID", "CHARGE"], [(1, "SPEEDING"), (1, "Unsafe speed")])
    u = frame(spark, "units", ["CRASH_ID", "UNIT_NBR", "VEH_MAKE_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID"],
              [(1, 1, "A", "RED", "TX"), (1, 1, "Z", "RED", "TX"), (1, 2, "B", "RED", "98"), (2, 1, "C", "RED", "TX")])
    assert rows(R.top_speeding_makes(p, u, c)) == [(1, "A", 1)]


def test_empty_inputs_give_zero_counts_and_no_ranked_rows(spark):
    p = frame(spark, "persons", ["CRASH_ID"], [])
    u = frame(spark, "units", ["CRASH_ID"], [])
    d = frame(spark, "damages", ["CRASH_ID"], [])
    c = frame(spark, "charges", ["CRASH_ID"], [])
    assert rows(R.male_fatality_crashes(p)) == [(0,)]
    assert rows(R.two_wheeler_count(u)) == [(0,)]
    assert rows(R.insured_severe_no_property_damage(u, d)) == [(0,)]
    assert rows(R.top_speeding_makes(p, u, c)) == []
    assert rows(R.makes_by_injury_rank(u)) == []


def test_copies_are_left_out_without_shuffling_whole_vehicle_rows(spark, scratch_dir):
    """The plans run over stored tables, as Spark simplifies those over empty ones."""
    for name in ("units", "persons"):
        spark.createDataFrame([], S.TABLES[name]).write.parquet(f"{scratch_dir}/{name}")
    units, persons = (spark.read.schema(S.TABLES[name]).parquet(f"{scratch_dir}/{name}") for name in ("units", "persons"))
    for report in (R.top_ethnicity_per_body_style, R.top_makes_airbag_deaths):
        plan = report(persons, units)._jdf.queryExecution().executedPlan().toString()
        shuffles = [line for line in plan.splitlines() if "hashpartitioning(" in line]
        assert shuffles and not any("VIN#" in line for line in shuffles)
