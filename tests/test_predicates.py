"""Text parsers and predicates on hand-made values, including malformed ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from roadlens.functions import predicates as P


def values(spark, column, exprs, rows):
    df = spark.createDataFrame([(v,) for v in rows], f"{column} string")
    return [tuple(r) for r in df.select(column, *exprs).collect()]


def test_zip_forms(spark):
    got = values(spark, "DRVR_ZIP", [P.zip5().alias("z5"), P.valid_zip().alias("ok")],
                 ["75001", " 75001 ", "75001-1234", "00000", "0", "7500", "750011", "UNKNOWN", "12.5", "+5",
                  "-0", "1.2E+4", "99999999999", None])
    assert got == [
        ("75001", "75001", True), (" 75001 ", "75001", True), ("75001-1234", "75001", False),
        ("00000", None, False), ("0", None, False), ("7500", None, True), ("750011", None, True),
        ("UNKNOWN", None, False), ("12.5", None, True), ("+5", None, True), ("-0", None, False),
        ("1.2E+4", None, False), ("99999999999", None, False), (None, None, False)]


def test_blood_alcohol_bands(spark):
    got = values(spark, "PRSN_BAC_TEST_RSLT", [P.bac_band().alias("band")],
                 ["0.08", ".08", " 0.079 ", "0.15", "0.149", "1", "NOT TESTED", "0.0.8", "", None, ".2"])
    assert [b for _, b in got] == ["0.08-0.149", "0.08-0.149", "0.00-0.079", "0.15+", "0.08-0.149",
                                   "not tested", "not tested", "not tested", "not tested", "not tested", "0.15+"]


def test_damage_levels_and_vins(spark):
    got = values(spark, "s", [P.damage_level("s").alias("lvl")],
                 ["DAMAGED 4", "DAMAGED 7 HIGHEST", "NO DAMAGE", "INVALID VALUE", "NA", None,
                  "DAMAGED 99999999999"])
    assert [lvl for _, lvl in got] == [4, 7, None, None, None, None, None]
    vins = values(spark, "VIN", [P.usable_vin().alias("ok")],
                  ["1HGCM82633A004352", "NA", "UNKNOWN", "UNKOWN", "UNK", "UN", "0", "1E+17", "2.34E+16", None])
    assert [ok for _, ok in vins] == [True, True, False, False, False, False, False, False, False, False]


def test_no_damage_text(spark):
    # Made-up officer notes.
    got = values(spark, "DAMAGED_PROPERTY", [P.no_property_damage().alias("none")],
                 ["NONE", "none", " none", "NONE1", "Fence - No Damage", "NO DMG TO POLE", "GUARDRAIL", None, "NA"])
    assert [n for _, n in got] == [True, True, False, False, True, True, False, True, False]


def test_alcohol_and_speeding_flags_are_never_null(spark):
    df = spark.createDataFrame([(None, None, None, None), ("HAD BEEN DRINKING", None, None, "Unsafe Speed")],
                               "CONTRIB_FACTR_1_ID string, CONTRIB_FACTR_2_ID string, "
                               "CONTRIB_FACTR_P1_ID string, CHARGE string")
    got = [tuple(r) for r in df.select(P.alcohol_unit(), P.speeding_charge()).collect()]
    assert got == [(False, False), (True, True)]
    assert df.filter(F.isnull(P.alcohol_unit())).count() == 0
