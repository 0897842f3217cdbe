"""The ten road-safety reports.

Each report is a lazy DataFrame plan over the raw tables; nothing runs until the caller
acts on the result. Each ``*_SQL`` constant states the same report in plain SQL over
tables registered under their own names; the tests run it in DuckDB and compare.

Measures follow the report definitions literally. Several reports count person-vehicle
*pairs* of the same crash (every person of a crash paired with every vehicle of it);
those are computed from per-crash counts (see :mod:`roadlens.operators.pairs`) so a
pile-up crash never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens import schema as S
from roadlens.functions import predicates as P
from roadlens.operators.dedup import columns_of_distinct_rows, key_set, units_by_key
from roadlens.operators.pairs import pair_counts
from roadlens.operators.ranking import dense_rank_band, keep_top_k_values, top_k, top_per_group
from roadlens.plans.sqltext import (ALCOHOL_UNIT_SQL, LICENSED_DRIVER_SQL, NO_DAMAGE_SQL,
                                    USABLE_VIN_SQL, damage_level_sql, quoted, units_by_key_sql)
from roadlens.session import ensure_checkpoint_dir, shared_path, source_tag
from roadlens.sources.csv import read_report_csv, write_single_csv
from roadlens.sources.tables import CrashTables


def _scalar(df: DataFrame, name: str, measure) -> DataFrame:
    """A one-row result holding a single aggregate (0 on empty input for counts)."""
    return df.agg(measure.cast("long").alias(name))


# ---------------------------------------------------------------------------------------
# Crashes in which male persons account for more than two deaths.

def male_fatality_crashes(persons: DataFrame, min_deaths_exclusive: int = 2) -> DataFrame:
    """Count crashes whose male persons' DEATH_CNT sums to more than two.

    Person rows are not de-duplicated: a repeated row adds its deaths again.
    """
    per_crash = (persons.filter((F.col("PRSN_GNDR_ID") == "MALE") & (F.col("DEATH_CNT") > 0))
                 .groupBy("CRASH_ID").agg(F.sum("DEATH_CNT").alias("deaths")))
    return _scalar(per_crash.filter(F.col("deaths") > min_deaths_exclusive), "crash_count",
                   F.count(F.lit(1)))


MALE_FATALITY_CRASHES_SQL = """
SELECT CAST(count(*) AS BIGINT) AS crash_count FROM (
  SELECT CRASH_ID FROM persons WHERE PRSN_GNDR_ID = 'MALE' AND DEATH_CNT > 0
  GROUP BY CRASH_ID HAVING sum(DEATH_CNT) > 2) t
"""


# ---------------------------------------------------------------------------------------
# Distinct vehicle ids among motorcycles.

def two_wheeler_count(units: DataFrame) -> DataFrame:
    """Distinct non-NULL VINs of motorcycles and police motorcycles (placeholders count once)."""
    bikes = units.filter(F.col("VEH_BODY_STYL_ID").isin(*S.TWO_WHEELER_STYLES))
    return _scalar(bikes, "vehicle_count", F.count_distinct("VIN"))


TWO_WHEELER_COUNT_SQL = f"""
SELECT CAST(count(DISTINCT VIN) AS BIGINT) AS vehicle_count FROM units
WHERE VEH_BODY_STYL_ID IN ({quoted(S.TWO_WHEELER_STYLES)})
"""


# ---------------------------------------------------------------------------------------
# Top makes in crashes where a person died with an undeployed airbag.

def top_makes_airbag_deaths(persons: DataFrame, units: DataFrame, k: int = 5) -> DataFrame:
    """Top makes by (dead person with undeployed airbag) x (vehicle) pairs of the same crash.

    Units are de-duplicated on all columns first; persons keep their repeats.
    """
    dead = persons.filter((F.col("PRSN_AIRBAG_ID") == "NOT DEPLOYED") & (F.col("DEATH_CNT") > 0))
    makes = columns_of_distinct_rows(units.filter(P.usable_label("VEH_MAKE_ID", S.MAKE_PLACEHOLDERS)), "CRASH_ID", "VEH_MAKE_ID")
    vehicles = makes.select("CRASH_ID", F.col("VEH_MAKE_ID").alias("make"))
    counts = pair_counts(vehicles, dead.select("CRASH_ID"), "CRASH_ID", ["make"], [])
    return top_k(counts, k, "pair_count", ["make"]).select("rank", "make", "pair_count")


TOP_MAKES_AIRBAG_DEATHS_SQL = """
WITH p AS (SELECT CRASH_ID FROM persons WHERE PRSN_AIRBAG_ID = 'NOT DEPLOYED' AND DEATH_CNT > 0),
u AS (SELECT DISTINCT * FROM units),
m AS (SELECT u.VEH_MAKE_ID AS make, count(*) AS pair_count FROM p JOIN u ON p.CRASH_ID = u.CRASH_ID
      WHERE u.VEH_MAKE_ID IS NOT NULL AND u.VEH_MAKE_ID <> 'NA' GROUP BY u.VEH_MAKE_ID)
SELECT CAST(row_number() OVER (ORDER BY pair_count DESC, make) AS BIGINT) AS rank, make,
       CAST(pair_count AS BIGINT) AS pair_count
FROM m ORDER BY pair_count DESC, make LIMIT 5
"""


# ---------------------------------------------------------------------------------------
# Hit-and-run vehicles in crashes with a licensed driver.

def licensed_driver_crash_ids(persons: DataFrame) -> DataFrame:
    """Crash id of every licensed-driver person row (see :func:`predicates.licensed_driver`).

    One row per person row; callers that test existence take the distinct ids, so that a
    crash with very many such persons reaches a join as a single key.
    """
    return persons.filter(P.licensed_driver()).select("CRASH_ID")


def licensed_hit_and_run_vehicles(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Distinct usable VINs of hit-and-run units in crashes that have a licensed driver.

    The licensed driver may sit in another vehicle of the same crash.
    """
    hnr = units.filter((F.col("VEH_HNR_FL") == "Y") & P.usable_vin()).select("CRASH_ID", "VIN")
    hnr = hnr.join(key_set(licensed_driver_crash_ids(persons), "CRASH_ID"), "CRASH_ID", "left_semi")
    return _scalar(hnr, "vehicle_count", F.count_distinct("VIN"))


LICENSED_HIT_AND_RUN_VEHICLES_SQL = f"""
SELECT CAST(count(DISTINCT VIN) AS BIGINT) AS vehicle_count FROM units u
WHERE VEH_HNR_FL = 'Y' AND {USABLE_VIN_SQL}
  AND EXISTS (SELECT 1 FROM persons p WHERE p.CRASH_ID = u.CRASH_ID AND {LICENSED_DRIVER_SQL})
"""


# ---------------------------------------------------------------------------------------
# Licence state with the most person rows among crashes without a female.

def top_state_without_females(persons: DataFrame) -> DataFrame:
    """The licence state with most person rows in crashes where nobody is recorded 'FEMALE'.

    Persons of unknown or NULL gender count; no row when nothing qualifies. Persons are counted
    per crash and state first, so a crash reaches the join with one row for each state.
    """
    female_crashes = persons.filter(F.col("PRSN_GNDR_ID") == "FEMALE").select("CRASH_ID")
    per_crash = (persons.filter(P.usable_label("DRVR_LIC_STATE_ID", S.LICENCE_STATE_PLACEHOLDERS))
                 .groupBy("CRASH_ID", F.col("DRVR_LIC_STATE_ID").alias("state")).agg(F.count(F.lit(1)).alias("n")))
    counts = (per_crash.join(female_crashes.distinct(), "CRASH_ID", "left_anti")
              .groupBy("state").agg(F.sum("n").alias("person_count")))
    return top_k(counts, 1, "person_count", ["state"]).select("state", "person_count")


TOP_STATE_WITHOUT_FEMALES_SQL = f"""
WITH f AS (SELECT DISTINCT CRASH_ID FROM persons WHERE PRSN_GNDR_ID = 'FEMALE'),
c AS (SELECT DRVR_LIC_STATE_ID AS state, count(*) AS person_count FROM persons p
      WHERE DRVR_LIC_STATE_ID NOT IN ({quoted(S.LICENCE_STATE_PLACEHOLDERS)})
        AND NOT EXISTS (SELECT 1 FROM f WHERE f.CRASH_ID = p.CRASH_ID)
      GROUP BY 1)
SELECT state, CAST(person_count AS BIGINT) AS person_count FROM c
ORDER BY person_count DESC, state LIMIT 1
"""


# ---------------------------------------------------------------------------------------
# Makes ranked by casualties.

def make_casualties(units: DataFrame) -> DataFrame:
    """Casualties (unknown + total injuries + deaths) per make over one row per vehicle key.

    A row with any NULL count adds nothing; a make with only such rows has a NULL total.
    """
    vehicles = units_by_key(units, "VEH_MAKE_ID", "UNKN_INJRY_CNT", "TOT_INJRY_CNT", "DEATH_CNT")
    kept = vehicles.filter(P.usable_label("VEH_MAKE_ID", S.MAKE_PLACEHOLDERS))
    return kept.groupBy(F.col("VEH_MAKE_ID").alias("make")).agg(
        F.sum(P.casualties()).cast("long").alias("casualty_count"))


def makes_by_injury_rank(units: DataFrame, lo: int = 3, hi: int = 5) -> DataFrame:
    """Makes whose dense rank by casualties is 3 to 5 (ties included, NULL ranks last)."""
    ensure_checkpoint_dir(units.sparkSession)
    makes = make_casualties(units).checkpoint()  # read twice below; a row for each make
    band = dense_rank_band(makes, "casualty_count", lo, hi)
    return band.select("rank", "make", "casualty_count")


MAKE_CASUALTIES_SQL = f"""
WITH k AS ({units_by_key_sql()}),
m AS (SELECT VEH_MAKE_ID AS make,
             CAST(sum(CAST(UNKN_INJRY_CNT AS BIGINT) + TOT_INJRY_CNT + DEATH_CNT) AS BIGINT) AS casualty_count
      FROM k WHERE VEH_MAKE_ID IS NOT NULL AND VEH_MAKE_ID <> 'NA' GROUP BY 1)
SELECT make, casualty_count,
       CAST(dense_rank() OVER (ORDER BY casualty_count DESC NULLS LAST) AS BIGINT) AS rank FROM m
"""

MAKES_BY_INJURY_RANK_SQL = f"""
SELECT rank, make, casualty_count FROM ({MAKE_CASUALTIES_SQL}) r WHERE rank BETWEEN 3 AND 5
"""


# ---------------------------------------------------------------------------------------
# Top ethnic group per body style.

def top_ethnicity_per_body_style(persons: DataFrame, units: DataFrame) -> DataFrame:
    """For each body style, the ethnic group with most (vehicle, person) pairs of the same crash.

    Units are de-duplicated on all columns; persons keep their repeats. Ties go to the
    smaller ethnicity label.
    """
    usable = units.filter(P.usable_label("VEH_BODY_STYL_ID", S.BODY_STYLE_PLACEHOLDERS))
    styles = columns_of_distinct_rows(usable, "CRASH_ID", "VEH_BODY_STYL_ID").select(
        "CRASH_ID", F.col("VEH_BODY_STYL_ID").alias("body_style"))
    groups = (persons.filter(P.usable_label("PRSN_ETHNICITY_ID", S.ETHNICITY_PLACEHOLDERS))
              .select("CRASH_ID", F.col("PRSN_ETHNICITY_ID").alias("ethnicity")))
    counts = pair_counts(styles, groups, "CRASH_ID", ["body_style"], ["ethnicity"])
    return top_per_group(counts, ["body_style"], "pair_count", ["ethnicity"]).select(
        "body_style", "ethnicity", "pair_count")


TOP_ETHNICITY_PER_BODY_STYLE_SQL = f"""
WITH u AS (SELECT DISTINCT * FROM units),
us AS (SELECT CRASH_ID, VEH_BODY_STYL_ID FROM u
       WHERE VEH_BODY_STYL_ID NOT IN ({quoted(S.BODY_STYLE_PLACEHOLDERS)})),
pe AS (SELECT CRASH_ID, PRSN_ETHNICITY_ID FROM persons
       WHERE PRSN_ETHNICITY_ID NOT IN ({quoted(S.ETHNICITY_PLACEHOLDERS)})),
c AS (SELECT us.VEH_BODY_STYL_ID AS body_style, pe.PRSN_ETHNICITY_ID AS ethnicity, count(*) AS pair_count
      FROM us JOIN pe ON us.CRASH_ID = pe.CRASH_ID GROUP BY 1, 2)
SELECT body_style, ethnicity, CAST(pair_count AS BIGINT) AS pair_count FROM c
QUALIFY row_number() OVER (PARTITION BY body_style ORDER BY pair_count DESC, ethnicity) = 1
"""


# ---------------------------------------------------------------------------------------
# Top driver ZIP codes in alcohol-related crashes.

def top_alcohol_zip_codes(persons: DataFrame, units: DataFrame, k: int = 5) -> DataFrame:
    """Top ZIPs (as written) by (alcohol-involved vehicle) x (person with a valid ZIP) pairs."""
    alcohol = columns_of_distinct_rows(units.filter(P.alcohol_unit()), "CRASH_ID")
    zips = persons.filter(P.valid_zip()).select("CRASH_ID", F.col("DRVR_ZIP").alias("zip_code"))
    counts = pair_counts(alcohol, zips, "CRASH_ID", [], ["zip_code"])
    return top_k(counts, k, "pair_count", ["zip_code"]).select("rank", "zip_code", "pair_count")


TOP_ALCOHOL_ZIP_CODES_SQL = f"""
WITH u AS (SELECT DISTINCT * FROM units),
ua AS (SELECT CRASH_ID FROM u WHERE {ALCOHOL_UNIT_SQL}),
pz AS (SELECT CRASH_ID, DRVR_ZIP FROM persons
       WHERE TRY_CAST(regexp_extract(trim(DRVR_ZIP), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) <> 0),
c AS (SELECT DRVR_ZIP AS zip_code, count(*) AS pair_count FROM ua JOIN pz ON ua.CRASH_ID = pz.CRASH_ID
      GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY pair_count DESC, zip_code) AS BIGINT) AS rank, zip_code,
       CAST(pair_count AS BIGINT) AS pair_count
FROM c ORDER BY pair_count DESC, zip_code LIMIT 5
"""


# ---------------------------------------------------------------------------------------
# Insured, badly damaged vehicles in crashes without property damage.

def no_damage_crash_flags(damages: DataFrame) -> DataFrame:
    """Per crash with damage rows: number of rows and whether all of them report no damage."""
    return damages.groupBy("CRASH_ID").agg(
        F.count(F.lit(1)).alias("damage_rows"),
        F.bool_and(P.no_property_damage()).alias("all_no_damage"))


def insured_severe_no_property_damage(units: DataFrame, damages: DataFrame, min_level: int = 4) -> DataFrame:
    """Crashes whose damage rows all say no damage and that have an insured unit at level >= 4.

    Crashes without any damage row do not qualify.
    """
    clean = no_damage_crash_flags(damages).filter("all_no_damage").select("CRASH_ID")
    severe = units.filter((P.worst_damage_level() >= min_level) & P.insured_unit()).select("CRASH_ID")
    both = clean.join(severe.distinct(), "CRASH_ID", "left_semi")
    return _scalar(both, "crash_count", F.count_distinct("CRASH_ID"))


INSURED_SEVERE_NO_PROPERTY_DAMAGE_SQL = f"""
WITH d AS (SELECT CRASH_ID FROM damages GROUP BY CRASH_ID HAVING bool_and({NO_DAMAGE_SQL})),
u AS (SELECT CRASH_ID FROM units
      WHERE ({damage_level_sql('VEH_DMAG_SCL_1_ID')} >= 4 OR {damage_level_sql('VEH_DMAG_SCL_2_ID')} >= 4)
        AND FIN_RESP_TYPE_ID <> 'NA')
SELECT CAST(count(DISTINCT d.CRASH_ID) AS BIGINT) AS crash_count FROM d
WHERE d.CRASH_ID IN (SELECT CRASH_ID FROM u)
"""


# ---------------------------------------------------------------------------------------
# Top makes in speeding crashes with a licensed driver, among common colours and states.

def speeding_crash_ids(charges: DataFrame) -> DataFrame:
    return charges.filter(P.speeding_charge()).select("CRASH_ID")


def _vehicles(counted: Column | None) -> Column:
    return F.count(F.lit(1)) if counted is None else counted


def top_colors(units_k: DataFrame, k: int = 10, vehicles: Column | None = None) -> DataFrame:
    """The k most frequent usable colours over one row per vehicle key, or over counts of them."""
    counts = (units_k.filter(P.usable_label("VEH_COLOR_ID", S.COLOR_PLACEHOLDERS))
              .groupBy(F.col("VEH_COLOR_ID").alias("value")).agg(_vehicles(vehicles).alias("unit_count")))
    return top_k(counts, k, "unit_count", ["value"])


def top_plate_states(units_k: DataFrame, k: int = 25, vehicles: Column | None = None) -> DataFrame:
    """The k most frequent usable plate states over one row per vehicle key, or over counts of them."""
    counts = (units_k.filter(P.usable_label("VEH_LIC_STATE_ID", S.PLATE_STATE_PLACEHOLDERS))
              .groupBy(F.col("VEH_LIC_STATE_ID").alias("value")).agg(_vehicles(vehicles).alias("unit_count")))
    return top_k(counts, k, "unit_count", ["value"])


def top_speeding_makes(persons: DataFrame, units: DataFrame, charges: DataFrame, k: int = 5,
                       n_colors: int = 10, n_states: int = 25) -> DataFrame:
    """Top makes among vehicles of crashes with a licensed driver and a speeding charge,
    limited to the 10 most common colours and 25 most common plate states.

    The colour and state lists are taken over all vehicles (one row per key) before the
    crash and make filters. The keyed vehicles are counted once per make, colour, state and
    whether the crash qualifies; the lists and the report are then taken from those counts,
    which are written once because all three read them.
    """
    speeding = speeding_crash_ids(charges).distinct()
    eligible = key_set(licensed_driver_crash_ids(persons).join(speeding, "CRASH_ID", "left_semi"), "CRASH_ID")
    vehicles = units_by_key(units, "VEH_MAKE_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID")
    counts = (vehicles.join(eligible.withColumn("_eligible", F.lit(True)), "CRASH_ID", "left")
              .groupBy("VEH_MAKE_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID", "_eligible")
              .agg(F.count(F.lit(1)).alias("n")).checkpoint())
    kept = counts.filter(F.col("_eligible") & P.usable_label("VEH_MAKE_ID", S.MAKE_PLACEHOLDERS))
    kept = keep_top_k_values(kept, "VEH_COLOR_ID", top_colors(counts, n_colors, F.sum("n")))
    kept = keep_top_k_values(kept, "VEH_LIC_STATE_ID", top_plate_states(counts, n_states, F.sum("n")))
    per_make = kept.groupBy(F.col("VEH_MAKE_ID").alias("make")).agg(F.sum("n").cast("long").alias("vehicle_count"))
    return top_k(per_make, k, "vehicle_count", ["make"]).select("rank", "make", "vehicle_count")


TOP_SPEEDING_MAKES_SQL = f"""
WITH lic AS (SELECT DISTINCT CRASH_ID FROM persons WHERE {LICENSED_DRIVER_SQL}),
sp AS (SELECT DISTINCT CRASH_ID FROM charges WHERE contains(lower(CHARGE), 'speed')),
k AS ({units_by_key_sql()}),
col AS (SELECT VEH_COLOR_ID FROM k WHERE VEH_COLOR_ID <> 'NA' GROUP BY 1
        ORDER BY count(*) DESC, VEH_COLOR_ID LIMIT 10),
st AS (SELECT VEH_LIC_STATE_ID FROM k WHERE VEH_LIC_STATE_ID NOT IN ('NA', '98') GROUP BY 1
       ORDER BY count(*) DESC, VEH_LIC_STATE_ID LIMIT 25),
c AS (SELECT VEH_MAKE_ID AS make, count(*) AS vehicle_count FROM k
      WHERE VEH_MAKE_ID <> 'NA' AND CRASH_ID IN (SELECT CRASH_ID FROM lic)
        AND CRASH_ID IN (SELECT CRASH_ID FROM sp)
        AND VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM col)
        AND VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM st)
      GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY vehicle_count DESC, make) AS BIGINT) AS rank, make,
       CAST(vehicle_count AS BIGINT) AS vehicle_count
FROM c ORDER BY vehicle_count DESC, make LIMIT 5
"""


# ---------------------------------------------------------------------------------------
# The ten reports by name, with the tables each takes and the columns it reads of them.

#: For reports that compare whole rows, to leave out copies.
EVERY_COLUMN = None
_LICENSED = ("CRASH_ID", "PRSN_TYPE_ID", "DRVR_LIC_TYPE_ID")
_UNITS = tuple(S.UNITS.fieldNames())

REPORTS = {
    "male_fatality_crashes": (male_fatality_crashes, {"persons": ("CRASH_ID", "PRSN_GNDR_ID", "DEATH_CNT")}),
    "two_wheeler_count": (two_wheeler_count, {"units": ("VIN", "VEH_BODY_STYL_ID")}),
    "top_makes_airbag_deaths": (top_makes_airbag_deaths, {"persons": ("CRASH_ID", "PRSN_AIRBAG_ID", "DEATH_CNT"),
                                                          "units": EVERY_COLUMN}),
    "licensed_hit_and_run_vehicles": (licensed_hit_and_run_vehicles, {"persons": _LICENSED,
                                                                      "units": ("CRASH_ID", "VEH_HNR_FL", "VIN")}),
    "top_state_without_females": (top_state_without_females, {"persons": ("CRASH_ID", "PRSN_GNDR_ID", "DRVR_LIC_STATE_ID")}),
    "makes_by_injury_rank": (makes_by_injury_rank, {"units": EVERY_COLUMN}),
    "top_ethnicity_per_body_style": (top_ethnicity_per_body_style, {"persons": ("CRASH_ID", "PRSN_ETHNICITY_ID"),
                                                                    "units": EVERY_COLUMN}),
    "top_alcohol_zip_codes": (top_alcohol_zip_codes, {"persons": ("CRASH_ID", "DRVR_ZIP"), "units": EVERY_COLUMN}),
    "insured_severe_no_property_damage": (insured_severe_no_property_damage, {
        "units": ("CRASH_ID", "FIN_RESP_TYPE_ID", *S.DAMAGE_SCALE_COLUMNS), "damages": ("CRASH_ID", "DAMAGED_PROPERTY")}),
    # The vehicle row that is kept of each key depends on all columns up to the last one needed.
    "top_speeding_makes": (top_speeding_makes, {"persons": _LICENSED, "units": _UNITS[:_UNITS.index("VEH_MAKE_ID") + 1],
                                                "charges": ("CRASH_ID", "CHARGE")}),
}


def run_report(name: str, tables: CrashTables) -> DataFrame:
    """Build one of the ten reports over a set of tables."""
    fn, inputs = REPORTS[name]
    return fn(*[tables.table(t) for t in inputs])


# Jobs over a folder of Parquet tables: (spark, source_dir) -> DataFrame.

def report_job(name: str, spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Run one report over the delivery in ``source_dir`` and save it as one CSV file with a
    header in ``<output_root>/<name>`` (default: a folder for this source under the shared
    folder), replacing what was there; return the saved file read back with the report's
    column types."""
    result = run_report(name, CrashTables(spark, source_dir))
    root = output_root or shared_path(spark, "reports", source_tag(source_dir))
    path = f"{root.rstrip('/')}/{name}"
    write_single_csv(result, path)
    return read_report_csv(spark, path, result.schema)


def male_fatality_crashes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return report_job("male_fatality_crashes", spark, source_dir)


def two_wheeler_count_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return report_job("two_wheeler_count", spark, source_dir)


def top_makes_airbag_deaths_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return report_job("top_makes_airbag_deaths", spark, source_dir)


def licensed_hit_and_run_vehicles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return report_job("licensed_hit_and_run_vehicles", spark, source_dir)


def top_state_without_females_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return report_job("top_state_without_females", spark, source_dir)


def makes_by_injury_rank_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return report_job("makes_by_injury_rank", spark, source_dir)


def top_ethnicity_per_body_style_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return report_job("top_ethnicity_per_body_style", spark, source_dir)


def top_alcohol_zip_codes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return report_job("top_alcohol_zip_codes", spark, source_dir)


def insured_severe_no_property_damage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return report_job("insured_severe_no_property_damage", spark, source_dir)


def top_speeding_makes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return report_job("top_speeding_makes", spark, source_dir)
