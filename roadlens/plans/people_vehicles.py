"""Person- and vehicle-level analyses: drivers, riders, restraints, makes, VIN histories,
charges and damage levels.

Person reports that measure people (not rows) drop identical person rows first; vehicle
reports that measure vehicles reduce units to one deterministic row per vehicle key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens import schema as S
from roadlens.functions import calendar as C
from roadlens.functions import predicates as P
from roadlens.operators.dedup import current_crashes, dedup_rows, distinct_persons, key_set, units_by_key
from roadlens.operators.graph import bipartite_components
from roadlens.operators.pairs import pairs_per_key
from roadlens.operators.ranking import dense_rank_all, top_k
from roadlens.plans.crash_analytics import write_table
from roadlens.plans.reports import (MAKE_CASUALTIES_SQL, licensed_driver_crash_ids, make_casualties,
                                    no_damage_crash_flags, speeding_crash_ids, top_colors, top_plate_states)
from roadlens.plans.sqltext import (AGE_BAND_SQL, ALCOHOL_UNIT_SQL, CUR_SQL, LICENSED_DRIVER_SQL,
                                    NO_DAMAGE_SQL, USABLE_VIN_SQL, damage_level_sql, quoted,
                                    units_by_key_sql)
from roadlens.session import shared_path, source_tag
from roadlens.sources.tables import CrashTables


def _count() -> Column:
    return F.count(F.lit(1))


def _fixed_labels(df: DataFrame, name: str, labels: tuple[str, ...]) -> DataFrame:
    """A one-column frame of fixed labels, so that empty categories still get a row."""
    return df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(v) for v in labels])).alias(name))


def _drivers(persons: DataFrame, *columns: str) -> DataFrame:
    """Distinct driver rows (car and motorcycle drivers) with the given columns."""
    return distinct_persons(persons.filter(P.is_driver()), "PRSN_TYPE_ID", *columns)


_DRIVERS_SQL = f"SELECT * FROM (SELECT DISTINCT * FROM persons) WHERE PRSN_TYPE_ID IN ({quoted(S.DRIVER_TYPES)})"


# ---------------------------------------------------------------------------------------

def alcohol_by_driver_age_band(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Share of drivers involved with alcohol (positive test, or their own vehicle's factors)."""
    alcohol_units = (units.filter(P.alcohol_unit()).select("CRASH_ID", "UNIT_NBR").distinct()
                     .withColumn("_unit_alcohol", F.lit(True)))
    drivers = _drivers(persons, "PRSN_AGE", "PRSN_ALC_RSLT_ID").join(alcohol_units, ["CRASH_ID", "UNIT_NBR"], "left")
    involved = (F.coalesce(F.col("PRSN_ALC_RSLT_ID") == "Positive", F.lit(False))
                | F.col("_unit_alcohol").isNotNull())
    out = drivers.groupBy(P.age_band().alias("age_band")).agg(
        _count().alias("drivers"), F.count_if(involved).alias("alcohol_drivers"))
    return out.withColumn("share", F.col("alcohol_drivers") / F.col("drivers"))


ALCOHOL_BY_DRIVER_AGE_BAND_SQL = f"""
WITH d AS ({_DRIVERS_SQL}),
a AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM units WHERE {ALCOHOL_UNIT_SQL})
SELECT {AGE_BAND_SQL} AS age_band, CAST(count(*) AS BIGINT) AS drivers,
       CAST(count(*) FILTER (WHERE coalesce(d.PRSN_ALC_RSLT_ID = 'Positive', false) OR a.CRASH_ID IS NOT NULL)
            AS BIGINT) AS alcohol_drivers,
       count(*) FILTER (WHERE coalesce(d.PRSN_ALC_RSLT_ID = 'Positive', false) OR a.CRASH_ID IS NOT NULL)
         / count(*) AS share
FROM d LEFT JOIN a ON d.CRASH_ID = a.CRASH_ID AND d.UNIT_NBR = a.UNIT_NBR GROUP BY 1
"""


def motorcycle_helmet_outcomes(persons: DataFrame) -> DataFrame:
    """Motorcycle riders and deaths per helmet label (distinct person rows)."""
    riders = distinct_persons(persons.filter(F.col("PRSN_TYPE_ID") == S.MOTORCYCLE_DRIVER),
                              "PRSN_HELMET_ID", "PRSN_INJRY_SEV_ID")
    out = riders.groupBy("PRSN_HELMET_ID").agg(
        _count().alias("riders"), F.count_if(F.col("PRSN_INJRY_SEV_ID") == S.KILLED).alias("killed"))
    return out.withColumn("killed_share", F.col("killed") / F.col("riders"))


MOTORCYCLE_HELMET_OUTCOMES_SQL = """
SELECT PRSN_HELMET_ID, CAST(count(*) AS BIGINT) AS riders,
       CAST(count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS BIGINT) AS killed,
       count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') / count(*) AS killed_share
FROM (SELECT DISTINCT * FROM persons) WHERE PRSN_TYPE_ID = 'DRIVER OF MOTORCYCLE TYPE VEHICLE' GROUP BY 1
"""

# Injury severity labels and the pivot column each one feeds.
INJURY_PIVOT = (
    ("KILLED", "killed"),
    ("INCAPACITATING INJURY", "incapacitating"),
    ("NON-INCAPACITATING INJURY", "non_incapacitating"),
    ("POSSIBLE INJURY", "possible"),
    ("NOT INJURED", "not_injured"),
)


def restraint_injury_pivot(persons: DataFrame) -> DataFrame:
    """Cross table of restraint use (rows) by injury severity (columns), distinct person rows."""
    category = F.coalesce(
        F.element_at(F.create_map(*[F.lit(x) for pair in INJURY_PIVOT for x in pair]),
                     F.col("PRSN_INJRY_SEV_ID")),
        F.lit("other"))
    columns = [c for _, c in INJURY_PIVOT] + ["other"]
    pivoted = (distinct_persons(persons, "PRSN_REST_ID", "PRSN_INJRY_SEV_ID").withColumn("_sev", category)
               .groupBy("PRSN_REST_ID").pivot("_sev", columns).agg(_count()))
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in columns]
    total = sum((F.coalesce(F.col(c), F.lit(0)) for c in columns), F.lit(0)).cast("long").alias("total")
    return pivoted.select("PRSN_REST_ID", *counts, total)


RESTRAINT_INJURY_PIVOT_SQL = "SELECT PRSN_REST_ID, " + ", ".join(
    f"CAST(count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = '{label}') AS BIGINT) AS {name}"
    for label, name in INJURY_PIVOT) + """,
       CAST(count(*) FILTER (WHERE PRSN_INJRY_SEV_ID IS NULL OR PRSN_INJRY_SEV_ID NOT IN (""" + quoted(
    [label for label, _ in INJURY_PIVOT]) + """)) AS BIGINT) AS other,
       CAST(count(*) AS BIGINT) AS total
FROM (SELECT DISTINCT * FROM persons) GROUP BY 1
"""


def insurance_rate_by_make(units: DataFrame) -> DataFrame:
    """Share of vehicles (one row per key) with proof of financial responsibility, per make."""
    kept = units_by_key(units, "VEH_MAKE_ID", "FIN_RESP_TYPE_ID").filter(P.usable_label("VEH_MAKE_ID", S.MAKE_PLACEHOLDERS))
    out = kept.groupBy(F.col("VEH_MAKE_ID").alias("make")).agg(
        _count().alias("units"), F.count_if(P.insured_unit()).alias("insured"))
    return out.withColumn("share", F.col("insured") / F.col("units"))


INSURANCE_RATE_BY_MAKE_SQL = f"""
SELECT VEH_MAKE_ID AS make, CAST(count(*) AS BIGINT) AS units,
       CAST(count(*) FILTER (WHERE FIN_RESP_TYPE_ID <> 'NA') AS BIGINT) AS insured,
       count(*) FILTER (WHERE FIN_RESP_TYPE_ID <> 'NA') / count(*) AS share
FROM ({units_by_key_sql()}) WHERE VEH_MAKE_ID <> 'NA' GROUP BY 1
"""


def driver_age_fatality_rate(persons: DataFrame) -> DataFrame:
    """Drivers killed per thousand, per age band and gender (distinct person rows)."""
    drivers = _drivers(persons, "PRSN_AGE", "PRSN_GNDR_ID", "PRSN_INJRY_SEV_ID")
    out = drivers.groupBy(P.age_band().alias("age_band"), F.col("PRSN_GNDR_ID").alias("gender")).agg(
        _count().alias("drivers"), F.count_if(F.col("PRSN_INJRY_SEV_ID") == S.KILLED).alias("killed"))
    return out.withColumn("killed_per_1000", F.lit(1000.0) * F.col("killed") / F.col("drivers"))


DRIVER_AGE_FATALITY_RATE_SQL = f"""
SELECT {AGE_BAND_SQL} AS age_band, PRSN_GNDR_ID AS gender, CAST(count(*) AS BIGINT) AS drivers,
       CAST(count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS BIGINT) AS killed,
       1000.0 * count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') / count(*) AS killed_per_1000
FROM ({_DRIVERS_SQL}) GROUP BY 1, 2
"""

# Charge categories: the first rule whose words appear in the lower-case charge text wins.
CHARGE_RULES = (
    ("speed", ("speed", "racing")),
    ("alcohol", ("dwi", "intoxicat")),
    ("licence", ("license",)),
    ("insurance", ("insurance", "financial responsibility")),
)
CHARGE_CATEGORIES = ("speed", "alcohol", "licence", "insurance", "missing", "other")


def charge_category(c: str = "CHARGE") -> Column:
    low = F.lower(F.col(c))
    expr = F.when(F.col(c).isNull(), "missing")
    for category, words in CHARGE_RULES:
        hit = None
        for w in words:
            hit = low.contains(w) if hit is None else (hit | low.contains(w))
        expr = expr.when(hit, category)
    return expr.otherwise("other")


def charge_categories(charges: DataFrame) -> DataFrame:
    """Distinct charge rows and crashes per charge category; all six categories appear."""
    counts = dedup_rows(charges).groupBy(charge_category().alias("category")).agg(
        _count().alias("charge_rows"), F.count_distinct("CRASH_ID").alias("crashes"))
    return _fixed_labels(charges, "category", CHARGE_CATEGORIES).join(counts, "category", "left").select(
        "category", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("charge_rows", "crashes")])


def _charge_category_sql() -> str:
    parts = ["CASE WHEN CHARGE IS NULL THEN 'missing'"]
    for category, words in CHARGE_RULES:
        cond = " OR ".join(f"contains(lower(CHARGE), '{w}')" for w in words)
        parts.append(f"WHEN {cond} THEN '{category}'")
    return " ".join(parts) + " ELSE 'other' END"


CHARGE_CATEGORIES_SQL = f"""
WITH c AS (SELECT {_charge_category_sql()} AS category, count(*) AS charge_rows,
                  count(DISTINCT CRASH_ID) AS crashes FROM (SELECT DISTINCT * FROM charges) GROUP BY 1),
k AS (SELECT unnest([{quoted(CHARGE_CATEGORIES)}]) AS category)
SELECT k.category, CAST(coalesce(charge_rows, 0) AS BIGINT) AS charge_rows,
       CAST(coalesce(crashes, 0) AS BIGINT) AS crashes
FROM k LEFT JOIN c USING (category)
"""


def casualty_rollup_make_body(units: DataFrame) -> DataFrame:
    """Deaths and injuries per (make, body style), per make and in total (a rollup)."""
    kept = units_by_key(units, "VEH_MAKE_ID", "VEH_BODY_STYL_ID", "TOT_INJRY_CNT", "DEATH_CNT")
    out = kept.rollup(F.col("VEH_MAKE_ID").alias("make"), F.col("VEH_BODY_STYL_ID").alias("body_style")).agg(
        F.grouping_id().alias("_gid"), _count().alias("units"),
        F.coalesce(F.sum("DEATH_CNT"), F.lit(0)).cast("long").alias("deaths"),
        F.coalesce(F.sum("TOT_INJRY_CNT"), F.lit(0)).cast("long").alias("injuries"))
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return out.select(level.cast("int").alias("level"), "make", "body_style", "units", "deaths", "injuries")


CASUALTY_ROLLUP_MAKE_BODY_SQL = f"""
SELECT CAST(CASE grouping(VEH_MAKE_ID, VEH_BODY_STYL_ID) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       VEH_MAKE_ID AS make, VEH_BODY_STYL_ID AS body_style, CAST(count(*) AS BIGINT) AS units,
       CAST(coalesce(sum(DEATH_CNT), 0) AS BIGINT) AS deaths,
       CAST(coalesce(sum(TOT_INJRY_CNT), 0) AS BIGINT) AS injuries
FROM ({units_by_key_sql()}) GROUP BY ROLLUP (VEH_MAKE_ID, VEH_BODY_STYL_ID)
"""


def largest_crashes(units: DataFrame, persons: DataFrame, k: int = 20) -> DataFrame:
    """The k crashes with most distinct vehicles, with their distinct persons.

    Persons are only counted for the k winning crashes, found first; their ids (k rows)
    are broadcast to filter the persons scan.
    """
    per_crash = units.groupBy("CRASH_ID").agg(F.count_distinct("UNIT_NBR").alias("unit_count"))
    top = top_k(per_crash, k, "unit_count", ["CRASH_ID"])
    people = (persons.join(F.broadcast(top.select("CRASH_ID")), "CRASH_ID", "left_semi")
              .groupBy("CRASH_ID").agg(F.count_distinct("UNIT_NBR", "PRSN_NBR").alias("person_count")))
    return top.join(people, "CRASH_ID", "left").select(
        "rank", "CRASH_ID", "unit_count", F.coalesce(F.col("person_count"), F.lit(0)).alias("person_count"))


LARGEST_CRASHES_SQL = """
WITH u AS (SELECT CRASH_ID, count(DISTINCT UNIT_NBR) AS unit_count FROM units GROUP BY 1
           ORDER BY unit_count DESC, CRASH_ID LIMIT 20),
p AS (SELECT CRASH_ID, count(DISTINCT (UNIT_NBR, PRSN_NBR)) AS person_count FROM persons GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY unit_count DESC, CRASH_ID) AS BIGINT) AS rank, u.CRASH_ID,
       CAST(unit_count AS BIGINT) AS unit_count, CAST(coalesce(person_count, 0) AS BIGINT) AS person_count
FROM u LEFT JOIN p USING (CRASH_ID)
"""


def _vin_crashes(units: DataFrame) -> DataFrame:
    """Distinct (usable VIN, crash) pairs for VINs seen in at least two crashes."""
    pairs = units.filter(P.usable_vin()).filter(F.col("CRASH_ID").isNotNull()).select("VIN", "CRASH_ID").distinct()
    repeat = pairs.groupBy("VIN").agg(_count().alias("_crashes")).filter(F.col("_crashes") >= 2)
    return pairs.join(key_set(repeat, "VIN"), "VIN", "left_semi")


def repeat_vehicles(units: DataFrame) -> DataFrame:
    """Usable VINs found in two or more crashes, with their crash range and row count."""
    usable = units.filter(P.usable_vin())
    out = usable.groupBy("VIN").agg(
        F.count_distinct("CRASH_ID").alias("crash_count"), _count().alias("unit_rows"),
        F.min("CRASH_ID").alias("first_crash_id"), F.max("CRASH_ID").alias("last_crash_id"))
    return out.filter(F.col("crash_count") >= 2)


REPEAT_VEHICLES_SQL = f"""
SELECT VIN, CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS crash_count, CAST(count(*) AS BIGINT) AS unit_rows,
       min(CRASH_ID) AS first_crash_id, max(CRASH_ID) AS last_crash_id
FROM units WHERE {USABLE_VIN_SQL} GROUP BY 1 HAVING count(DISTINCT CRASH_ID) >= 2
"""


def vehicle_crash_history(units: DataFrame, crashes: DataFrame) -> DataFrame:
    """Each crash of a repeat vehicle with the vehicle's previous crash and the days between.

    A vehicle's crashes are ordered by crash time (NULL last), then crash id. So that a
    vehicle seen in a very large share of crashes does not land in one task, the order is
    computed per (VIN, crash day); the first crash of a day then takes the last crash of
    the vehicle's previous crash day, found over at most one row per VIN and day.
    """
    ts = current_crashes(crashes, "CRASH_TS").select("CRASH_ID", "CRASH_TS")
    rows = _vin_crashes(units).join(ts, "CRASH_ID", "left")
    rows = rows.withColumn("_day", F.coalesce(F.unix_date(C.utc_date("CRASH_TS")), F.lit(2**31 - 1)))
    w_day = Window.partitionBy("VIN", "_day").orderBy(F.col("CRASH_TS").asc_nulls_last(), "CRASH_ID")
    rows = (rows.withColumn("_prev_same_day", F.lag(F.struct("CRASH_ID", "CRASH_TS")).over(w_day))
            .withColumn("_pos", F.row_number().over(w_day)))
    last_of_day = rows.groupBy("VIN", "_day").agg(F.max(F.struct("CRASH_TS", "CRASH_ID")).alias("_last"))
    w_days = Window.partitionBy("VIN").orderBy("_day")
    last_of_day = last_of_day.withColumn("_prev_day_last", F.lag("_last").over(w_days)).drop("_last")
    out = rows.join(last_of_day, ["VIN", "_day"], "inner")
    prev = F.when(F.col("_pos") == 1, F.struct(F.col("_prev_day_last.CRASH_ID").alias("CRASH_ID"),
                                               F.col("_prev_day_last.CRASH_TS").alias("CRASH_TS"))
                  ).otherwise(F.col("_prev_same_day"))
    out = out.withColumn("_prev", prev)
    return out.select(
        "VIN", "CRASH_ID", "CRASH_TS", F.col("_prev.CRASH_ID").alias("prev_crash_id"),
        C.whole_days_between("CRASH_TS", F.col("_prev.CRASH_TS")).cast("long").alias("days_since_prev"))


VEHICLE_CRASH_HISTORY_SQL = f"""
WITH v AS (SELECT DISTINCT VIN, CRASH_ID FROM units WHERE {USABLE_VIN_SQL} AND CRASH_ID IS NOT NULL),
r AS (SELECT VIN FROM v GROUP BY 1 HAVING count(*) >= 2),
cur AS ({CUR_SQL}),
j AS (SELECT v.VIN, v.CRASH_ID, cur.CRASH_TS FROM v JOIN r USING (VIN) LEFT JOIN cur USING (CRASH_ID)),
o AS (SELECT *, lag(CRASH_ID) OVER w AS prev_crash_id, lag(CRASH_TS) OVER w AS prev_ts FROM j
      WINDOW w AS (PARTITION BY VIN ORDER BY CRASH_TS ASC NULLS LAST, CRASH_ID))
SELECT VIN, CRASH_ID, CRASH_TS, prev_crash_id,
       CAST(floor((epoch_us(CRASH_TS) - epoch_us(prev_ts)) / 86400000000) AS BIGINT) AS days_since_prev
FROM o
"""


def unlicensed_driver_share_by_state(persons: DataFrame) -> DataFrame:
    """Share of drivers (distinct rows) with an UNLICENSED licence type, per licence state label."""
    out = _drivers(persons, "DRVR_LIC_STATE_ID", "DRVR_LIC_TYPE_ID").groupBy("DRVR_LIC_STATE_ID").agg(
        _count().alias("drivers"), F.count_if(F.col("DRVR_LIC_TYPE_ID") == "UNLICENSED").alias("unlicensed"))
    return out.withColumn("share", F.col("unlicensed") / F.col("drivers"))


UNLICENSED_DRIVER_SHARE_BY_STATE_SQL = f"""
SELECT DRVR_LIC_STATE_ID, CAST(count(*) AS BIGINT) AS drivers,
       CAST(count(*) FILTER (WHERE DRVR_LIC_TYPE_ID = 'UNLICENSED') AS BIGINT) AS unlicensed,
       count(*) FILTER (WHERE DRVR_LIC_TYPE_ID = 'UNLICENSED') / count(*) AS share
FROM ({_DRIVERS_SQL}) GROUP BY 1
"""

BAC_BANDS = ("0.00-0.079", "0.08-0.149", "0.15+", "not tested")


def bac_level_distribution(persons: DataFrame) -> DataFrame:
    """Persons and deaths per blood-alcohol band parsed from the free-text result; all bands appear."""
    counts = distinct_persons(persons, "PRSN_BAC_TEST_RSLT", "PRSN_INJRY_SEV_ID").groupBy(
        P.bac_band().alias("band")).agg(
        _count().alias("persons"), F.count_if(F.col("PRSN_INJRY_SEV_ID") == S.KILLED).alias("killed"))
    return _fixed_labels(persons, "band", BAC_BANDS).join(counts, "band", "left").select(
        "band", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("persons", "killed")])


BAC_LEVEL_DISTRIBUTION_SQL = f"""
WITH p AS (SELECT *, TRY_CAST(trim(PRSN_BAC_TEST_RSLT) AS DECIMAL(38, 18)) AS lvl,
                  regexp_full_match(trim(PRSN_BAC_TEST_RSLT), '[0-9]*\\.[0-9]+') AS is_lvl
           FROM (SELECT DISTINCT * FROM persons)),
b AS (SELECT CASE WHEN NOT coalesce(is_lvl, false) OR lvl IS NULL THEN 'not tested'
                  WHEN lvl < 0.08 THEN '0.00-0.079' WHEN lvl < 0.15 THEN '0.08-0.149' ELSE '0.15+' END AS band,
             count(*) AS persons, count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS killed
      FROM p GROUP BY 1),
k AS (SELECT unnest([{quoted(BAC_BANDS)}]) AS band)
SELECT k.band, CAST(coalesce(persons, 0) AS BIGINT) AS persons, CAST(coalesce(killed, 0) AS BIGINT) AS killed
FROM k LEFT JOIN b USING (band)
"""


def zip_normalized_counts(persons: DataFrame) -> DataFrame:
    """Person rows per normalised five-digit ZIP and the number of written forms behind each."""
    return persons.groupBy(P.zip5().alias("zip5")).agg(
        _count().alias("person_rows"), F.count_distinct("DRVR_ZIP").alias("raw_forms"))


ZIP_NORMALIZED_COUNTS_SQL = """
WITH z AS (SELECT *, nullif(nullif(regexp_extract(trim(DRVR_ZIP), '^([0-9]{5})(-[0-9]{4})?$', 1), ''), '00000')
                  AS zip5 FROM persons)
SELECT zip5, CAST(count(*) AS BIGINT) AS person_rows, CAST(count(DISTINCT DRVR_ZIP) AS BIGINT) AS raw_forms
FROM z GROUP BY 1
"""


def damage_level_distribution(units: DataFrame) -> DataFrame:
    """Distinct unit rows per worse damage level (NULL when neither scale has a number)."""
    return dedup_rows(units).groupBy(P.worst_damage_level().alias("level")).agg(_count().alias("unit_count"))


DAMAGE_LEVEL_DISTRIBUTION_SQL = f"""
WITH u AS (SELECT {damage_level_sql('VEH_DMAG_SCL_1_ID')} AS l1, {damage_level_sql('VEH_DMAG_SCL_2_ID')} AS l2
           FROM (SELECT DISTINCT * FROM units))
SELECT CASE WHEN l1 IS NULL THEN l2 WHEN l2 IS NULL THEN l1 ELSE greatest(l1, l2) END AS level,
       CAST(count(*) AS BIGINT) AS unit_count
FROM u GROUP BY 1
"""


def make_casualty_ranking(units: DataFrame) -> DataFrame:
    """Every make with its casualties and dense rank (descending, NULL last)."""
    return dense_rank_all(make_casualties(units), "casualty_count").select("make", "casualty_count", "rank")


MAKE_CASUALTY_RANKING_SQL = MAKE_CASUALTIES_SQL


def crashes_without_females(persons: DataFrame) -> DataFrame:
    """Every person row of crashes in which no person is recorded exactly 'FEMALE'."""
    female = persons.filter(F.col("PRSN_GNDR_ID") == "FEMALE").select("CRASH_ID")
    return persons.join(key_set(female, "CRASH_ID"), "CRASH_ID", "left_anti")


CRASHES_WITHOUT_FEMALES_SQL = """
SELECT * FROM persons p WHERE NOT EXISTS
  (SELECT 1 FROM persons f WHERE f.PRSN_GNDR_ID = 'FEMALE' AND f.CRASH_ID = p.CRASH_ID)
"""


def licensed_driver_crashes(persons: DataFrame) -> DataFrame:
    """Crashes with a licensed driver and the number of such person rows."""
    return licensed_driver_crash_ids(persons).groupBy("CRASH_ID").agg(_count().alias("driver_rows"))


LICENSED_DRIVER_CRASHES_SQL = f"""
SELECT CRASH_ID, CAST(count(*) AS BIGINT) AS driver_rows FROM persons WHERE {LICENSED_DRIVER_SQL} GROUP BY 1
"""


def speeding_licensed_crashes(persons: DataFrame, charges: DataFrame) -> DataFrame:
    """Crashes having both a licensed driver and a speeding-related charge, each once."""
    return (licensed_driver_crash_ids(persons).distinct()
            .join(speeding_crash_ids(charges).distinct(), "CRASH_ID", "left_semi"))


SPEEDING_LICENSED_CRASHES_SQL = f"""
SELECT DISTINCT CRASH_ID FROM persons WHERE {LICENSED_DRIVER_SQL}
  AND CRASH_ID IN (SELECT CRASH_ID FROM charges WHERE contains(lower(CHARGE), 'speed'))
"""


def no_damage_crashes(damages: DataFrame) -> DataFrame:
    """Crashes all of whose property-damage rows report no damage, with their row count."""
    return no_damage_crash_flags(damages).filter("all_no_damage").select("CRASH_ID", "damage_rows")


NO_DAMAGE_CRASHES_SQL = f"""
SELECT CRASH_ID, CAST(count(*) AS BIGINT) AS damage_rows FROM damages GROUP BY 1 HAVING bool_and({NO_DAMAGE_SQL})
"""


def top_colors_and_states(units: DataFrame, n_colors: int = 10, n_states: int = 25) -> DataFrame:
    """The colour and plate-state lists that restrict the speeding report."""
    units_k = units_by_key(units, "VEH_COLOR_ID", "VEH_LIC_STATE_ID")
    colors = top_colors(units_k, n_colors).withColumn("kind", F.lit("color"))
    states = top_plate_states(units_k, n_states).withColumn("kind", F.lit("plate_state"))
    return colors.unionByName(states).select("kind", "rank", "value", "unit_count")


TOP_COLORS_AND_STATES_SQL = f"""
WITH k AS ({units_by_key_sql()}),
c AS (SELECT 'color' AS kind, VEH_COLOR_ID AS value, count(*) AS unit_count FROM k WHERE VEH_COLOR_ID <> 'NA'
      GROUP BY 2 ORDER BY unit_count DESC, value LIMIT 10),
s AS (SELECT 'plate_state' AS kind, VEH_LIC_STATE_ID AS value, count(*) AS unit_count FROM k
      WHERE VEH_LIC_STATE_ID NOT IN ('NA', '98') GROUP BY 2 ORDER BY unit_count DESC, value LIMIT 25),
a AS (SELECT * FROM c UNION ALL SELECT * FROM s)
SELECT kind, CAST(row_number() OVER (PARTITION BY kind ORDER BY unit_count DESC, value) AS BIGINT) AS rank,
       value, CAST(unit_count AS BIGINT) AS unit_count FROM a
"""


def crash_pair_fanout(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Per crash, distinct unit rows x person rows: the pairs a row-level pair join would emit."""
    out = pairs_per_key(dedup_rows(units), persons, "CRASH_ID")
    return out.select("CRASH_ID", F.col("left_rows").alias("unit_rows"),
                      F.col("right_rows").alias("person_rows"), "pairs")


CRASH_PAIR_FANOUT_SQL = """
WITH u AS (SELECT CRASH_ID, count(*) AS unit_rows FROM (SELECT DISTINCT * FROM units) GROUP BY 1),
p AS (SELECT CRASH_ID, count(*) AS person_rows FROM persons GROUP BY 1)
SELECT CRASH_ID, CAST(unit_rows AS BIGINT) AS unit_rows, CAST(person_rows AS BIGINT) AS person_rows,
       CAST(unit_rows * person_rows AS BIGINT) AS pairs
FROM u JOIN p USING (CRASH_ID)
"""


UNITS_DEDUP_BY_KEY_SQL = units_by_key_sql()


# ---------------------------------------------------------------------------------------
# Jobs over a folder of Parquet tables: (spark, source_dir) -> DataFrame.

def alcohol_by_driver_age_band_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = CrashTables(spark, source_dir)
    return alcohol_by_driver_age_band(t.persons, t.units)


def motorcycle_helmet_outcomes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return motorcycle_helmet_outcomes(CrashTables(spark, source_dir).persons)


def restraint_injury_pivot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return restraint_injury_pivot(CrashTables(spark, source_dir).persons)


def insurance_rate_by_make_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return insurance_rate_by_make(CrashTables(spark, source_dir).units)


def driver_age_fatality_rate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return driver_age_fatality_rate(CrashTables(spark, source_dir).persons)


def charge_categories_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return charge_categories(CrashTables(spark, source_dir).charges)


def casualty_rollup_make_body_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return casualty_rollup_make_body(CrashTables(spark, source_dir).units)


def largest_crashes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = CrashTables(spark, source_dir)
    return largest_crashes(t.units, t.persons)


def repeat_vehicles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeat_vehicles(CrashTables(spark, source_dir).units)


def vehicle_crash_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = CrashTables(spark, source_dir)
    return vehicle_crash_history(t.units, t.crashes)


def unlicensed_driver_share_by_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return unlicensed_driver_share_by_state(CrashTables(spark, source_dir).persons)


def bac_level_distribution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return bac_level_distribution(CrashTables(spark, source_dir).persons)


def zip_normalized_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return zip_normalized_counts(CrashTables(spark, source_dir).persons)


def damage_level_distribution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return damage_level_distribution(CrashTables(spark, source_dir).units)


def make_casualty_ranking_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return make_casualty_ranking(CrashTables(spark, source_dir).units)


def crashes_without_females_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return crashes_without_females(CrashTables(spark, source_dir).persons)


def licensed_driver_crashes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return licensed_driver_crashes(CrashTables(spark, source_dir).persons)


def speeding_licensed_crashes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = CrashTables(spark, source_dir)
    return speeding_licensed_crashes(t.persons, t.charges)


def no_damage_crashes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return no_damage_crashes(CrashTables(spark, source_dir).damages)


def top_colors_and_states_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_colors_and_states(CrashTables(spark, source_dir).units)


def crash_pair_fanout_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = CrashTables(spark, source_dir)
    return crash_pair_fanout(t.units, t.persons)


def units_dedup_by_key_job(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Reduce units to one row per vehicle key, write the table and read it back."""
    reduced = units_by_key(CrashTables(spark, source_dir).units)
    return write_table(reduced, output or shared_path(spark, "units_by_key", source_tag(source_dir)))


# ---------------------------------------------------------------------------------------
# Crashes linked through shared vehicles.

def linked_crash_groups(units: DataFrame) -> DataFrame:
    """Crashes connected (transitively) through a shared usable VIN, with group id and size.

    'NA' does not link crashes here. Only VINs seen in two or more crashes form edges, and
    the components are found on the crash-VIN graph without pairing crashes.
    """
    linking = units.filter(P.usable_vin() & (F.col("VIN") != "NA"))
    edges = _vin_crashes(linking)
    comps = bipartite_components(edges, "CRASH_ID", "VIN")
    # Checkpointed, so that both sides of the join are shuffled and a giant group is split.
    sizes = comps.groupBy("component").agg(_count().alias("group_size")).checkpoint()
    return comps.join(sizes, "component").select(
        "CRASH_ID", F.col("component").alias("group_id"), "group_size").filter(F.col("group_size") >= 2)


def linked_crash_groups_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return linked_crash_groups(CrashTables(spark, source_dir).units)
