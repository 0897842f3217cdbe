"""The building-block steps of the reports, each runnable on its own over a delivery.

Every step is the one used inside a report (see :mod:`roadlens.plans.reports`), applied
to whole tables so that it can be inspected, tested and timed alone. Each has a job
``(spark, source_dir)`` and a ``*_SQL`` statement of the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens import schema as S
from roadlens.functions import predicates as P
from roadlens.operators.dedup import dedup_rows, key_set, units_by_key
from roadlens.operators.pairs import pair_counts
from roadlens.operators.ranking import keep_top_k_values, top_k
from roadlens.plans.reports import licensed_driver_crash_ids, speeding_crash_ids, top_colors
from roadlens.plans.sqltext import (ALCOHOL_UNIT_SQL, LICENSED_DRIVER_SQL, NO_DAMAGE_SQL, USABLE_VIN_SQL,
                                    damage_level_sql, quoted, units_by_key_sql)
from roadlens.sources.tables import CrashTables

_WORST_SQL = (f"CASE WHEN {damage_level_sql('VEH_DMAG_SCL_1_ID')} IS NULL THEN {damage_level_sql('VEH_DMAG_SCL_2_ID')} "
              f"WHEN {damage_level_sql('VEH_DMAG_SCL_2_ID')} IS NULL THEN {damage_level_sql('VEH_DMAG_SCL_1_ID')} "
              f"ELSE greatest({damage_level_sql('VEH_DMAG_SCL_1_ID')}, {damage_level_sql('VEH_DMAG_SCL_2_ID')}) END")


def _t(spark: SparkSession, source_dir: str) -> CrashTables:
    return CrashTables(spark, source_dir)


# -- projections and derived columns -----------------------------------------------------

def project_rename_drop(units: DataFrame) -> DataFrame:
    """Vehicles reduced to crash, unit and make, the make renamed."""
    return units.select("CRASH_ID", "UNIT_NBR", F.col("VEH_MAKE_ID").alias("make"))


PROJECT_RENAME_DROP_SQL = "SELECT CRASH_ID, UNIT_NBR, VEH_MAKE_ID AS make FROM units"


def derived_column(units: DataFrame) -> DataFrame:
    """Vehicles with the worse of their two damage levels appended."""
    return units.withColumn("damage_level", P.worst_damage_level())


DERIVED_COLUMN_SQL = f"SELECT *, {_WORST_SQL} AS damage_level FROM units"


# -- filters and predicates --------------------------------------------------------------

def filter_boolean(units: DataFrame) -> DataFrame:
    """Hit-and-run vehicles that were not parked (equality tests with AND and NOT)."""
    return units.filter((F.col("VEH_HNR_FL") == "Y") & ~(F.col("VEH_PARKED_FL") == "Y"))


FILTER_BOOLEAN_SQL = "SELECT * FROM units WHERE VEH_HNR_FL = 'Y' AND NOT (VEH_PARKED_FL = 'Y')"


def filter_range(persons: DataFrame) -> DataFrame:
    """Persons with at least one recorded death (a numeric threshold)."""
    return persons.filter(F.col("DEATH_CNT") > 0)


FILTER_RANGE_SQL = "SELECT * FROM persons WHERE DEATH_CNT > 0"


def exclude_sentinels(persons: DataFrame) -> DataFrame:
    """Persons whose licence state is a real label (not NULL, 'NA', 'Other' or 'Unknown')."""
    return persons.filter(P.usable_label("DRVR_LIC_STATE_ID", S.LICENCE_STATE_PLACEHOLDERS))


EXCLUDE_SENTINELS_SQL = f"SELECT * FROM persons WHERE DRVR_LIC_STATE_ID NOT IN ({quoted(S.LICENCE_STATE_PLACEHOLDERS)})"


def filter_null(units: DataFrame) -> DataFrame:
    """Vehicles with a VIN present."""
    return units.filter(F.col("VIN").isNotNull())


FILTER_NULL_SQL = "SELECT * FROM units WHERE VIN IS NOT NULL"


def filter_in_list(units: DataFrame) -> DataFrame:
    """Motorcycles and police motorcycles."""
    return units.filter(F.col("VEH_BODY_STYL_ID").isin(*S.TWO_WHEELER_STYLES))


FILTER_IN_LIST_SQL = f"SELECT * FROM units WHERE VEH_BODY_STYL_ID IN ({quoted(S.TWO_WHEELER_STYLES)})"


def any_column_in(units: DataFrame) -> DataFrame:
    """Vehicles with an alcohol factor in any contributing-factor column."""
    return units.filter(P.alcohol_unit())


ANY_COLUMN_IN_SQL = f"SELECT * FROM units WHERE {ALCOHOL_UNIT_SQL}"


def valid_vin(units: DataFrame) -> DataFrame:
    """Vehicles with a usable VIN (no placeholder, no scientific notation)."""
    return units.filter(P.usable_vin())


VALID_VIN_SQL = f"SELECT * FROM units WHERE {USABLE_VIN_SQL}"


def licensed_driver(persons: DataFrame) -> DataFrame:
    """Persons who are licensed drivers."""
    return persons.filter(P.licensed_driver())


LICENSED_DRIVER_SQL_STEP = f"SELECT * FROM persons WHERE {LICENSED_DRIVER_SQL}"


def valid_zip(persons: DataFrame) -> DataFrame:
    """Persons whose ZIP reads as a non-zero integer."""
    return persons.filter(P.valid_zip())


VALID_ZIP_SQL = ("SELECT * FROM persons WHERE "
                 "TRY_CAST(regexp_extract(trim(DRVR_ZIP), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) <> 0")


def no_property_damage(damages: DataFrame) -> DataFrame:
    """Damage rows with a flag telling whether the text reports no damage."""
    return damages.withColumn("no_damage", P.no_property_damage())


NO_PROPERTY_DAMAGE_SQL = f"SELECT *, {NO_DAMAGE_SQL} AS no_damage FROM damages"


def damage_level_at_least(units: DataFrame, level: int = 4) -> DataFrame:
    """Vehicles whose worse damage level is at least 4."""
    return units.filter(P.worst_damage_level() >= level)


DAMAGE_LEVEL_AT_LEAST_SQL = (f"SELECT * FROM units WHERE {damage_level_sql('VEH_DMAG_SCL_1_ID')} >= 4 "
                             f"OR {damage_level_sql('VEH_DMAG_SCL_2_ID')} >= 4")


def insured_unit(units: DataFrame) -> DataFrame:
    """Vehicles with any financial-responsibility type except NULL and 'NA'."""
    return units.filter(P.insured_unit())


INSURED_UNIT_SQL = "SELECT * FROM units WHERE FIN_RESP_TYPE_ID <> 'NA'"


# -- joins -------------------------------------------------------------------------------

def join_inner(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Pairs of (dead person with undeployed airbag, distinct vehicle) per crash and make.

    The pair count of the inner join, computed from per-crash counts on both sides.
    """
    dead = persons.filter((F.col("PRSN_AIRBAG_ID") == "NOT DEPLOYED") & (F.col("DEATH_CNT") > 0))
    candidates = units.join(key_set(dead, "CRASH_ID"), "CRASH_ID", "left_semi")
    vehicles = dedup_rows(candidates).filter(P.usable_label("VEH_MAKE_ID", S.MAKE_PLACEHOLDERS))
    return pair_counts(vehicles.select("CRASH_ID", F.col("VEH_MAKE_ID").alias("make")),
                       dead.select("CRASH_ID", F.col("CRASH_ID").alias("_crash")), "CRASH_ID",
                       ["make"], ["_crash"]).select(F.col("_crash").alias("CRASH_ID"), "make", "pair_count")


JOIN_INNER_SQL = """
WITH p AS (SELECT CRASH_ID FROM persons WHERE PRSN_AIRBAG_ID = 'NOT DEPLOYED' AND DEATH_CNT > 0),
u AS (SELECT DISTINCT * FROM units)
SELECT p.CRASH_ID, u.VEH_MAKE_ID AS make, CAST(count(*) AS BIGINT) AS pair_count
FROM p JOIN u ON p.CRASH_ID = u.CRASH_ID WHERE u.VEH_MAKE_ID <> 'NA' GROUP BY 1, 2
"""


def join_semi(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Hit-and-run vehicles of crashes that have a licensed driver (an existence test)."""
    licensed = key_set(licensed_driver_crash_ids(persons), "CRASH_ID")
    return units.filter(F.col("VEH_HNR_FL") == "Y").join(licensed, "CRASH_ID", "left_semi")


JOIN_SEMI_SQL = f"""
SELECT * FROM units u WHERE VEH_HNR_FL = 'Y'
  AND EXISTS (SELECT 1 FROM persons p WHERE p.CRASH_ID = u.CRASH_ID AND {LICENSED_DRIVER_SQL})
"""


def keep_top_k_colors(units: DataFrame, k: int = 10) -> DataFrame:
    """Vehicles (one row per key) whose colour is among the k most frequent colours."""
    units_k = units_by_key(units)
    return keep_top_k_values(units_k, "VEH_COLOR_ID", top_colors(units_k, k))


KEEP_TOP_K_VALUES_SQL = f"""
WITH k AS ({units_by_key_sql()}),
c AS (SELECT VEH_COLOR_ID FROM k WHERE VEH_COLOR_ID <> 'NA' GROUP BY 1 ORDER BY count(*) DESC, VEH_COLOR_ID LIMIT 10)
SELECT * FROM k WHERE VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM c)
"""


# -- aggregates --------------------------------------------------------------------------

def count_rows(tables: CrashTables) -> DataFrame:
    """Rows of each crash table."""
    frames = [tables.table(t).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(t).alias("table_name"), "row_count") for t in S.TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


COUNT_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}" for t in S.TABLES)


def group_count(persons: DataFrame) -> DataFrame:
    """Person rows per licence-state label as written."""
    return persons.groupBy("DRVR_LIC_STATE_ID").agg(F.count(F.lit(1)).alias("person_count"))


GROUP_COUNT_SQL = "SELECT DRVR_LIC_STATE_ID, CAST(count(*) AS BIGINT) AS person_count FROM persons GROUP BY 1"


def _male_deaths(persons: DataFrame) -> DataFrame:
    return (persons.filter((F.col("PRSN_GNDR_ID") == "MALE") & (F.col("DEATH_CNT") > 0))
            .groupBy("CRASH_ID").agg(F.sum("DEATH_CNT").cast("long").alias("deaths")))


def group_sum(persons: DataFrame) -> DataFrame:
    """Deaths of male persons per crash."""
    return _male_deaths(persons)


GROUP_SUM_SQL = ("SELECT CRASH_ID, CAST(sum(DEATH_CNT) AS BIGINT) AS deaths FROM persons "
                 "WHERE PRSN_GNDR_ID = 'MALE' AND DEATH_CNT > 0 GROUP BY 1")


def group_having(persons: DataFrame) -> DataFrame:
    """Crashes whose male deaths sum to more than two."""
    return _male_deaths(persons).filter(F.col("deaths") > 2)


GROUP_HAVING_SQL = GROUP_SUM_SQL + " HAVING sum(DEATH_CNT) > 2"


def count_distinct(units: DataFrame) -> DataFrame:
    """Distinct non-NULL VINs of all vehicles, as a one-row table."""
    return units.agg(F.count_distinct("VIN").alias("distinct_vins"))


COUNT_DISTINCT_SQL = "SELECT CAST(count(DISTINCT VIN) AS BIGINT) AS distinct_vins FROM units"


def distinct_keys(charges: DataFrame) -> DataFrame:
    """Crashes with a speeding-related charge, each once."""
    return speeding_crash_ids(charges).distinct()


DISTINCT_KEYS_SQL = "SELECT DISTINCT CRASH_ID FROM charges WHERE contains(lower(CHARGE), 'speed')"


def dedup_rows_step(units: DataFrame) -> DataFrame:
    """Vehicle rows with exact repeats removed."""
    return dedup_rows(units)


DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM units"


def scalar_result(persons: DataFrame) -> DataFrame:
    """The number of person rows as a named one-row table."""
    return persons.agg(F.count(F.lit(1)).alias("person_rows"))


SCALAR_RESULT_SQL = "SELECT CAST(count(*) AS BIGINT) AS person_rows FROM persons"


# -- sorting and top-k -------------------------------------------------------------------

def top_k_by_count(units: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent vehicle makes as written, ties to the smaller make."""
    counts = units.filter(F.col("VEH_MAKE_ID").isNotNull()).groupBy(F.col("VEH_MAKE_ID").alias("make")).agg(
        F.count(F.lit(1)).alias("unit_rows"))
    return top_k(counts, k, "unit_rows", ["make"]).select("rank", "make", "unit_rows")


TOP_K_BY_COUNT_SQL = """
WITH c AS (SELECT VEH_MAKE_ID AS make, count(*) AS unit_rows FROM units WHERE VEH_MAKE_ID IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY unit_rows DESC, make) AS BIGINT) AS rank, make,
       CAST(unit_rows AS BIGINT) AS unit_rows FROM c ORDER BY unit_rows DESC, make LIMIT 5
"""


def most_frequent(units: DataFrame) -> DataFrame:
    """The single most frequent usable body style and its vehicle rows."""
    counts = units.filter(P.usable_label("VEH_BODY_STYL_ID", S.BODY_STYLE_PLACEHOLDERS)).groupBy(
        F.col("VEH_BODY_STYL_ID").alias("body_style")).agg(F.count(F.lit(1)).alias("unit_rows"))
    return top_k(counts, 1, "unit_rows", ["body_style"]).select("body_style", "unit_rows")


MOST_FREQUENT_SQL = f"""
SELECT VEH_BODY_STYL_ID AS body_style, CAST(count(*) AS BIGINT) AS unit_rows FROM units
WHERE VEH_BODY_STYL_ID NOT IN ({quoted(S.BODY_STYLE_PLACEHOLDERS)})
GROUP BY 1 ORDER BY count(*) DESC, body_style LIMIT 1
"""


# -- scalar functions --------------------------------------------------------------------

def string_like(persons: DataFrame) -> DataFrame:
    """Persons whose airbag label is LIKE 'NOT DEPLOYED' (no wildcards: an exact match)."""
    return persons.filter(F.col("PRSN_AIRBAG_ID").like("NOT DEPLOYED"))


STRING_LIKE_SQL = "SELECT * FROM persons WHERE PRSN_AIRBAG_ID LIKE 'NOT DEPLOYED'"


def string_lower(charges: DataFrame) -> DataFrame:
    """Charges with their text lower-cased."""
    return charges.select("CRASH_ID", F.lower("CHARGE").alias("charge_lower"))


STRING_LOWER_SQL = "SELECT CRASH_ID, lower(CHARGE) AS charge_lower FROM charges"


def string_contains(charges: DataFrame) -> DataFrame:
    """Charges whose lower-case text contains 'speed'."""
    return charges.filter(P.speeding_charge())


STRING_CONTAINS_SQL = "SELECT * FROM charges WHERE contains(lower(CHARGE), 'speed')"


def regexp_extract_digits(units: DataFrame) -> DataFrame:
    """The first digit run of each damage-scale label ('' when there is none)."""
    return units.select("CRASH_ID", "UNIT_NBR",
                        *[F.regexp_extract(c, r"[0-9]+", 0).alias(f"{c}_digits") for c in S.DAMAGE_SCALE_COLUMNS])


REGEXP_EXTRACT_DIGITS_SQL = ("SELECT CRASH_ID, UNIT_NBR, " + ", ".join(
    f"regexp_extract({c}, '[0-9]+', 0) AS {c}_digits" for c in S.DAMAGE_SCALE_COLUMNS) + " FROM units")


def lenient_cast(units: DataFrame) -> DataFrame:
    """Damage levels as integers, NULL where the label has no number."""
    return units.select("CRASH_ID", "UNIT_NBR",
                        *[P.damage_level(c).alias(f"{c}_level") for c in S.DAMAGE_SCALE_COLUMNS])


LENIENT_CAST_SQL = ("SELECT CRASH_ID, UNIT_NBR, " + ", ".join(
    f"{damage_level_sql(c)} AS {c}_level" for c in S.DAMAGE_SCALE_COLUMNS) + " FROM units")


def case_when(damages: DataFrame) -> DataFrame:
    """Damage rows with 1 when the text reports damage and 0 otherwise."""
    return damages.withColumn("damaged", F.when(P.no_property_damage(), 0).otherwise(1))


CASE_WHEN_SQL = f"SELECT *, CASE WHEN {NO_DAMAGE_SQL} THEN 0 ELSE 1 END AS damaged FROM damages"


def add_columns(units: DataFrame) -> DataFrame:
    """Vehicles with unknown + total injuries + deaths, NULL when any part is NULL."""
    return units.select("CRASH_ID", "UNIT_NBR", P.casualties().alias("casualties"))


ADD_COLUMNS_SQL = ("SELECT CRASH_ID, UNIT_NBR, CAST(UNKN_INJRY_CNT AS BIGINT) + TOT_INJRY_CNT + DEATH_CNT "
                   "AS casualties FROM units")


# ---------------------------------------------------------------------------------------
# Jobs over a folder of Parquet tables: (spark, source_dir) -> DataFrame.

def project_rename_drop_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return project_rename_drop(_t(spark, source_dir).units)


def derived_column_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return derived_column(_t(spark, source_dir).units)


def filter_boolean_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return filter_boolean(_t(spark, source_dir).units)


def filter_range_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return filter_range(_t(spark, source_dir).persons)


def exclude_sentinels_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return exclude_sentinels(_t(spark, source_dir).persons)


def filter_null_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return filter_null(_t(spark, source_dir).units)


def filter_in_list_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return filter_in_list(_t(spark, source_dir).units)


def any_column_in_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return any_column_in(_t(spark, source_dir).units)


def valid_vin_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return valid_vin(_t(spark, source_dir).units)


def licensed_driver_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return licensed_driver(_t(spark, source_dir).persons)


def valid_zip_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return valid_zip(_t(spark, source_dir).persons)


def no_property_damage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return no_property_damage(_t(spark, source_dir).damages)


def damage_level_at_least_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return damage_level_at_least(_t(spark, source_dir).units)


def insured_unit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return insured_unit(_t(spark, source_dir).units)


def join_inner_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return join_inner(t.persons, t.units)


def join_semi_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return join_semi(t.persons, t.units)


def keep_top_k_values_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return keep_top_k_colors(_t(spark, source_dir).units)


def count_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return count_rows(_t(spark, source_dir))


def group_count_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return group_count(_t(spark, source_dir).persons)


def group_sum_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return group_sum(_t(spark, source_dir).persons)


def group_having_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return group_having(_t(spark, source_dir).persons)


def count_distinct_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return count_distinct(_t(spark, source_dir).units)


def distinct_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_keys(_t(spark, source_dir).charges)


def dedup_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dedup_rows_step(_t(spark, source_dir).units)


def scalar_result_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return scalar_result(_t(spark, source_dir).persons)


def top_k_by_count_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_k_by_count(_t(spark, source_dir).units)


def most_frequent_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return most_frequent(_t(spark, source_dir).units)


def string_like_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return string_like(_t(spark, source_dir).persons)


def string_lower_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return string_lower(_t(spark, source_dir).charges)


def string_contains_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return string_contains(_t(spark, source_dir).charges)


def regexp_extract_digits_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return regexp_extract_digits(_t(spark, source_dir).units)


def lenient_cast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return lenient_cast(_t(spark, source_dir).units)


def case_when_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return case_when(_t(spark, source_dir).damages)


def add_columns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return add_columns(_t(spark, source_dir).units)
