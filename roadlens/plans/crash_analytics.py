"""Crash-level analytics over the current crash reports: time, place, severity and flags.

The crash feed re-sends and amends reports, so every analysis here first reduces the
crash table to its *current* reports (latest RECEIVED_TS per crash). Child tables are
aggregated to one row per crash before any join, which keeps every join one-to-one and
lets the joins reuse the CRASH_ID hash partitioning of the aggregates.
Calendar parts are taken in UTC (:mod:`roadlens.functions.calendar`).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens import schema as S
from roadlens.functions import calendar as C
from roadlens.functions import predicates as P
from roadlens.operators.dedup import current_crashes, dedup_rows, distinct_persons
from roadlens.operators.ranking import top_k, top_per_group
from roadlens.plans.sqltext import ALCOHOL_UNIT_SQL, current_crashes_sql
from roadlens.session import shared_path, source_tag
from roadlens.sources.tables import CrashTables

_MICROS_PER_DAY = 86_400_000_000
CUR = current_crashes_sql()


def _count() -> F.Column:
    return F.count(F.lit(1))


def _flag_ids(ids: DataFrame, name: str) -> DataFrame:
    """Distinct crash ids with a true flag column, for a one-to-one left join."""
    return ids.select("CRASH_ID").distinct().withColumn(name, F.lit(True))


def person_deaths(persons: DataFrame) -> DataFrame:
    """Deaths per crash: DEATH_CNT summed over distinct person rows (NULL skipped)."""
    return distinct_persons(persons, "DEATH_CNT").groupBy("CRASH_ID").agg(
        F.sum("DEATH_CNT").cast("long").alias("deaths"))


def hit_and_run_crash_ids(units: DataFrame) -> DataFrame:
    return units.filter(F.col("VEH_HNR_FL") == "Y").select("CRASH_ID")


def alcohol_crash_ids(units: DataFrame) -> DataFrame:
    return units.filter(P.alcohol_unit()).select("CRASH_ID")


def speeding_crash_ids(charges: DataFrame) -> DataFrame:
    return charges.filter(P.speeding_charge()).select("CRASH_ID")


# ---------------------------------------------------------------------------------------

def crash_facts(crashes: DataFrame, units: DataFrame, persons: DataFrame, damages: DataFrame,
                charges: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda part: part) -> DataFrame:
    """One summary row per crash: current report plus vehicle, person, damage and charge facts.

    ``keep`` is applied to each table's facts before they are joined. Given :func:`~roadlens.session.stored`, no task
    has to hold the rows of all five tables at once.
    """
    cur = current_crashes(crashes, "CRASH_TS", "CNTY_ID", "CRASH_SEV_ID").select(
        "CRASH_ID", "CRASH_TS", "CNTY_ID", "CRASH_SEV_ID")
    u = units.groupBy("CRASH_ID").agg(
        F.count_distinct("UNIT_NBR").alias("unit_count"),
        F.bool_or(F.coalesce(F.col("VEH_HNR_FL") == "Y", F.lit(False))).alias("hit_and_run"),
        F.bool_or(P.alcohol_unit()).alias("alcohol"))
    p = distinct_persons(persons, "DEATH_CNT").groupBy("CRASH_ID").agg(
        F.count_distinct("UNIT_NBR", "PRSN_NBR").alias("person_count"),
        F.sum(F.coalesce(F.col("DEATH_CNT"), F.lit(0))).cast("long").alias("death_count"))
    d = dedup_rows(damages).groupBy("CRASH_ID").agg(_count().alias("damage_rows"))
    c = dedup_rows(charges).groupBy("CRASH_ID").agg(_count().alias("charge_count"))
    out = reduce(lambda a, b: a.join(b, "CRASH_ID", "left"), map(keep, (cur, u, p, d, c)))
    return out.select(
        "CRASH_ID", "CRASH_TS", "CNTY_ID", "CRASH_SEV_ID",
        *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n)
          for n in ("unit_count", "person_count", "death_count", "damage_rows", "charge_count")],
        *[F.coalesce(F.col(n), F.lit(False)).alias(n) for n in ("hit_and_run", "alcohol")])


CRASH_FACTS_SQL = f"""
WITH cur AS ({CUR}),
u AS (SELECT CRASH_ID, count(DISTINCT UNIT_NBR) AS unit_count,
             bool_or(coalesce(VEH_HNR_FL = 'Y', false)) AS hit_and_run, bool_or({ALCOHOL_UNIT_SQL}) AS alcohol
      FROM units GROUP BY 1),
pd AS (SELECT DISTINCT * FROM persons),
p AS (SELECT CRASH_ID, count(DISTINCT (UNIT_NBR, PRSN_NBR)) AS person_count,
             sum(coalesce(DEATH_CNT, 0)) AS death_count FROM pd GROUP BY 1),
d AS (SELECT CRASH_ID, count(*) AS damage_rows FROM (SELECT DISTINCT * FROM damages) GROUP BY 1),
c AS (SELECT CRASH_ID, count(*) AS charge_count FROM (SELECT DISTINCT * FROM charges) GROUP BY 1)
SELECT cur.CRASH_ID, cur.CRASH_TS, cur.CNTY_ID, cur.CRASH_SEV_ID,
       CAST(coalesce(unit_count, 0) AS BIGINT) AS unit_count,
       CAST(coalesce(person_count, 0) AS BIGINT) AS person_count,
       CAST(coalesce(death_count, 0) AS BIGINT) AS death_count,
       CAST(coalesce(damage_rows, 0) AS BIGINT) AS damage_rows,
       CAST(coalesce(charge_count, 0) AS BIGINT) AS charge_count,
       coalesce(hit_and_run, false) AS hit_and_run, coalesce(alcohol, false) AS alcohol
FROM cur LEFT JOIN u USING (CRASH_ID) LEFT JOIN p USING (CRASH_ID)
LEFT JOIN d USING (CRASH_ID) LEFT JOIN c USING (CRASH_ID)
"""


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a result table as Parquet (replacing earlier output) and return it read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# ---------------------------------------------------------------------------------------

def fatalities_by_county_month(crashes: DataFrame, persons: DataFrame) -> DataFrame:
    """Crashes, fatal crashes and deaths (distinct person rows) per county and crash month."""
    cur = current_crashes(crashes, "CRASH_TS", "CNTY_ID", "CRASH_SEV_ID")
    joined = cur.join(person_deaths(persons), "CRASH_ID", "left")
    return joined.groupBy("CNTY_ID", C.utc_month_start("CRASH_TS").alias("month")).agg(
        _count().alias("crash_count"),
        F.count_if(F.col("CRASH_SEV_ID") == S.FATAL_SEVERITY).alias("fatal_crashes"),
        F.coalesce(F.sum("deaths"), F.lit(0)).cast("long").alias("deaths"))


FATALITIES_BY_COUNTY_MONTH_SQL = f"""
WITH cur AS ({CUR}),
d AS (SELECT CRASH_ID, sum(DEATH_CNT) AS deaths FROM (SELECT DISTINCT * FROM persons) GROUP BY 1)
SELECT CNTY_ID, CAST(date_trunc('month', CAST(CRASH_TS AS DATE)) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS crash_count,
       CAST(count(*) FILTER (WHERE CRASH_SEV_ID = 'K - FATAL INJURY') AS BIGINT) AS fatal_crashes,
       CAST(coalesce(sum(deaths), 0) AS BIGINT) AS deaths
FROM cur LEFT JOIN d USING (CRASH_ID) GROUP BY 1, 2
"""


def crashes_by_severity_year(crashes: DataFrame) -> DataFrame:
    """Current crash reports per crash year and severity label."""
    cur = current_crashes(crashes, "CRASH_TS", "CRASH_SEV_ID")
    return cur.groupBy(C.utc_year("CRASH_TS").alias("year"), "CRASH_SEV_ID").agg(
        _count().alias("crash_count"))


CRASHES_BY_SEVERITY_YEAR_SQL = f"""
SELECT CAST(year(CRASH_TS) AS INTEGER) AS year, CRASH_SEV_ID, CAST(count(*) AS BIGINT) AS crash_count
FROM ({CUR}) GROUP BY 1, 2
"""


def _share_by_county(cur: DataFrame, flagged_ids: DataFrame, count_name: str, share_name: str = "share") -> DataFrame:
    joined = cur.join(_flag_ids(flagged_ids, "_f"), "CRASH_ID", "left")
    out = joined.groupBy("CNTY_ID").agg(_count().alias("crash_count"),
                                         F.count_if(F.col("_f").isNotNull()).alias(count_name))
    return out.withColumn(share_name, F.col(count_name) / F.col("crash_count"))


def hit_and_run_by_county(crashes: DataFrame, units: DataFrame) -> DataFrame:
    """Share of current crashes per county with a hit-and-run vehicle."""
    return _share_by_county(current_crashes(crashes, "CNTY_ID"), hit_and_run_crash_ids(units), "hit_and_run_crashes")


HIT_AND_RUN_BY_COUNTY_SQL = f"""
WITH cur AS ({CUR}), h AS (SELECT DISTINCT CRASH_ID FROM units WHERE VEH_HNR_FL = 'Y')
SELECT CNTY_ID, CAST(count(*) AS BIGINT) AS crash_count,
       CAST(count(h.CRASH_ID) AS BIGINT) AS hit_and_run_crashes,
       count(h.CRASH_ID) / count(*) AS share
FROM cur LEFT JOIN h USING (CRASH_ID) GROUP BY 1
"""


def speeding_share_by_county(crashes: DataFrame, charges: DataFrame) -> DataFrame:
    """Share of current crashes per county with a speeding-related charge."""
    return _share_by_county(current_crashes(crashes, "CNTY_ID"), speeding_crash_ids(charges), "speeding_crashes")


SPEEDING_SHARE_BY_COUNTY_SQL = f"""
WITH cur AS ({CUR}), s AS (SELECT DISTINCT CRASH_ID FROM charges WHERE contains(lower(CHARGE), 'speed'))
SELECT CNTY_ID, CAST(count(*) AS BIGINT) AS crash_count,
       CAST(count(s.CRASH_ID) AS BIGINT) AS speeding_crashes,
       count(s.CRASH_ID) / count(*) AS share
FROM cur LEFT JOIN s USING (CRASH_ID) GROUP BY 1
"""


def alcohol_crashes_by_county(crashes: DataFrame, units: DataFrame) -> DataFrame:
    """Current crashes and alcohol-involved crashes per county and crash year."""
    cur = current_crashes(crashes, "CRASH_TS", "CNTY_ID").join(
        _flag_ids(alcohol_crash_ids(units), "_f"), "CRASH_ID", "left")
    return cur.groupBy("CNTY_ID", C.utc_year("CRASH_TS").alias("year")).agg(
        _count().alias("crash_count"), F.count_if(F.col("_f").isNotNull()).alias("alcohol_crashes"))


ALCOHOL_CRASHES_BY_COUNTY_SQL = f"""
WITH cur AS ({CUR}), a AS (SELECT DISTINCT CRASH_ID FROM units WHERE {ALCOHOL_UNIT_SQL})
SELECT CNTY_ID, CAST(year(CRASH_TS) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS crash_count,
       CAST(count(a.CRASH_ID) AS BIGINT) AS alcohol_crashes
FROM cur LEFT JOIN a USING (CRASH_ID) GROUP BY 1, 2
"""


def crash_hour_weekday(crashes: DataFrame) -> DataFrame:
    """Current crashes per ISO weekday (1 = Monday) and UTC hour."""
    cur = current_crashes(crashes, "CRASH_TS")
    return cur.groupBy(C.iso_weekday("CRASH_TS").alias("weekday"), C.utc_hour("CRASH_TS").alias("hour")).agg(
        _count().alias("crash_count"))


CRASH_HOUR_WEEKDAY_SQL = f"""
SELECT CAST(isodow(CRASH_TS) AS INTEGER) AS weekday, CAST(hour(CRASH_TS) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS crash_count
FROM ({CUR}) GROUP BY 1, 2
"""


def monthly_trend_yoy(crashes: DataFrame) -> DataFrame:
    """Crashes per month with the same month a year earlier and the percentage change."""
    monthly = current_crashes(crashes, "CRASH_TS").groupBy(C.utc_month_start("CRASH_TS").alias("month")).agg(
        _count().alias("crash_count"))
    prev = monthly.select(F.add_months("month", 12).alias("month"),
                          F.col("crash_count").alias("prev_year_count"))
    out = monthly.join(prev, "month", "left")
    return out.withColumn(
        "change_pct",
        F.lit(100.0) * (F.col("crash_count") - F.col("prev_year_count")) / F.col("prev_year_count"))


MONTHLY_TREND_YOY_SQL = f"""
WITH m AS (SELECT CAST(date_trunc('month', CAST(CRASH_TS AS DATE)) AS DATE) AS month, count(*) AS crash_count
           FROM ({CUR}) GROUP BY 1)
SELECT a.month, CAST(a.crash_count AS BIGINT) AS crash_count, CAST(b.crash_count AS BIGINT) AS prev_year_count,
       100.0 * (a.crash_count - b.crash_count) / b.crash_count AS change_pct
FROM m a LEFT JOIN m b ON b.month = CAST(a.month - INTERVAL 12 MONTH AS DATE)
"""


def rolling_7day_county(crashes: DataFrame) -> DataFrame:
    """Daily crashes per county and the trailing seven-calendar-day total."""
    daily = current_crashes(crashes, "CRASH_TS", "CNTY_ID").groupBy("CNTY_ID", C.utc_date("CRASH_TS").alias("day")).agg(
        _count().alias("crash_count"))
    w = Window.partitionBy("CNTY_ID").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.withColumn("rolling_7d", F.sum("crash_count").over(w).cast("long"))


ROLLING_7DAY_COUNTY_SQL = f"""
WITH d AS (SELECT CNTY_ID, CAST(CRASH_TS AS DATE) AS day, count(*) AS crash_count FROM ({CUR}) GROUP BY 1, 2)
SELECT CNTY_ID, day, CAST(crash_count AS BIGINT) AS crash_count,
       CAST(sum(crash_count) OVER (PARTITION BY CNTY_ID ORDER BY day
            RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_7d
FROM d
"""


def top_counties_per_year(crashes: DataFrame, n: int = 3) -> DataFrame:
    """The n counties with most current crashes in each year, ties to the smaller name."""
    cur = current_crashes(crashes, "CRASH_TS", "CNTY_ID")
    counts = cur.groupBy(C.utc_year("CRASH_TS").alias("year"), "CNTY_ID").agg(
        _count().alias("crash_count"))
    ranked = top_per_group(counts, ["year"], "crash_count", ["CNTY_ID"], n=n, rank_col="rank")
    return ranked.select("year", "rank", "CNTY_ID", "crash_count")


TOP_COUNTIES_PER_YEAR_SQL = f"""
WITH c AS (SELECT CAST(year(CRASH_TS) AS INTEGER) AS year, CNTY_ID, count(*) AS crash_count
           FROM ({CUR}) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY crash_count DESC, CNTY_ID) AS rank FROM c)
SELECT year, CAST(rank AS BIGINT) AS rank, CNTY_ID, CAST(crash_count AS BIGINT) AS crash_count
FROM r WHERE rank <= 3
"""


def weather_light_severity(crashes: DataFrame) -> DataFrame:
    """Share of serious or fatal current crashes per weather and light condition."""
    cur = current_crashes(crashes, "WTHR_COND_ID", "LIGHT_COND_ID", "CRASH_SEV_ID")
    out = cur.groupBy("WTHR_COND_ID", "LIGHT_COND_ID").agg(
        _count().alias("crash_count"),
        F.count_if(F.col("CRASH_SEV_ID").isin(S.FATAL_SEVERITY, S.SERIOUS_SEVERITY)).alias("severe_crashes"))
    return out.withColumn("severe_share", F.col("severe_crashes") / F.col("crash_count"))


WEATHER_LIGHT_SEVERITY_SQL = f"""
SELECT WTHR_COND_ID, LIGHT_COND_ID, CAST(count(*) AS BIGINT) AS crash_count,
       CAST(count(*) FILTER (WHERE CRASH_SEV_ID IN ('K - FATAL INJURY', 'A - SUSPECTED SERIOUS INJURY')) AS BIGINT)
         AS severe_crashes,
       count(*) FILTER (WHERE CRASH_SEV_ID IN ('K - FATAL INJURY', 'A - SUSPECTED SERIOUS INJURY')) / count(*)
         AS severe_share
FROM ({CUR}) GROUP BY 1, 2
"""


def late_report_summary(crashes: DataFrame, late_days: int = 30) -> DataFrame:
    """Per crash month, over every report row: reports, those over 30 days late, largest delay."""
    delay = F.unix_micros("RECEIVED_TS") - F.unix_micros("CRASH_TS")
    out = crashes.groupBy(C.utc_month_start("CRASH_TS").alias("month")).agg(
        _count().alias("reports"),
        F.count_if(delay > late_days * _MICROS_PER_DAY).alias("late_reports"),
        F.floor(F.max(delay) / _MICROS_PER_DAY).cast("long").alias("max_delay_days"))
    return out.select("month", "reports", "late_reports",
                      (F.col("late_reports") / F.col("reports")).alias("late_share"), "max_delay_days")


LATE_REPORT_SUMMARY_SQL = """
SELECT CAST(date_trunc('month', CAST(CRASH_TS AS DATE)) AS DATE) AS month, CAST(count(*) AS BIGINT) AS reports,
       CAST(count(*) FILTER (WHERE epoch_us(RECEIVED_TS) - epoch_us(CRASH_TS) > 30 * 86400000000) AS BIGINT)
         AS late_reports,
       count(*) FILTER (WHERE epoch_us(RECEIVED_TS) - epoch_us(CRASH_TS) > 30 * 86400000000) / count(*)
         AS late_share,
       CAST(floor(max(epoch_us(RECEIVED_TS) - epoch_us(CRASH_TS)) / 86400000000) AS BIGINT) AS max_delay_days
FROM crashes GROUP BY 1
"""


def hotspot_grid_cells(crashes: DataFrame, k: int = 20) -> DataFrame:
    """The k tenth-of-a-degree cells with most current crashes (positions present and not 0/0)."""
    cur = current_crashes(crashes, "LATITUDE", "LONGITUDE", "CRASH_SEV_ID").filter(
        F.col("LATITUDE").isNotNull() & F.col("LONGITUDE").isNotNull()
        & ~((F.col("LATITUDE") == 0) & (F.col("LONGITUDE") == 0)))
    cells = cur.groupBy(F.floor(F.col("LATITUDE") * 10).cast("int").alias("cell_lat"),
                        F.floor(F.col("LONGITUDE") * 10).cast("int").alias("cell_lon")).agg(
        _count().alias("crash_count"),
        F.count_if(F.col("CRASH_SEV_ID") == S.FATAL_SEVERITY).alias("fatal_crashes"))
    return top_k(cells, k, "crash_count", ["cell_lat", "cell_lon"]).select(
        "rank", "cell_lat", "cell_lon", "crash_count", "fatal_crashes")


HOTSPOT_GRID_CELLS_SQL = f"""
WITH c AS (SELECT CAST(floor(LATITUDE * 10) AS INTEGER) AS cell_lat, CAST(floor(LONGITUDE * 10) AS INTEGER) AS cell_lon,
                  count(*) AS crash_count, count(*) FILTER (WHERE CRASH_SEV_ID = 'K - FATAL INJURY') AS fatal_crashes
           FROM ({CUR}) WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL
             AND NOT (LATITUDE = 0 AND LONGITUDE = 0) GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY crash_count DESC, cell_lat, cell_lon) AS BIGINT) AS rank,
       cell_lat, cell_lon, CAST(crash_count AS BIGINT) AS crash_count, CAST(fatal_crashes AS BIGINT) AS fatal_crashes
FROM c ORDER BY crash_count DESC, cell_lat, cell_lon LIMIT 20
"""


def multi_fatality_crashes(persons: DataFrame, crashes: DataFrame, min_deaths: int = 3) -> DataFrame:
    """Crashes with at least three deaths, with county and time of the current report if any."""
    deaths = person_deaths(persons).filter(F.col("deaths") >= min_deaths)
    cur = current_crashes(crashes, "CNTY_ID", "CRASH_TS").select("CRASH_ID", "CNTY_ID", "CRASH_TS")
    return deaths.join(cur, "CRASH_ID", "left").select("CRASH_ID", "deaths", "CNTY_ID", "CRASH_TS")


MULTI_FATALITY_CRASHES_SQL = f"""
WITH d AS (SELECT CRASH_ID, sum(DEATH_CNT) AS deaths FROM (SELECT DISTINCT * FROM persons) GROUP BY 1)
SELECT d.CRASH_ID, CAST(d.deaths AS BIGINT) AS deaths, cur.CNTY_ID, cur.CRASH_TS
FROM d LEFT JOIN ({CUR}) cur USING (CRASH_ID) WHERE d.deaths >= 3
"""


def crash_severity_vs_deaths(crashes: DataFrame, persons: DataFrame) -> DataFrame:
    """Current reports whose severity disagrees with the deaths recorded for their persons."""
    cur = current_crashes(crashes, "CRASH_SEV_ID").select("CRASH_ID", "CRASH_SEV_ID")
    joined = cur.join(person_deaths(persons), "CRASH_ID", "left").withColumn(
        "deaths", F.coalesce(F.col("deaths"), F.lit(0)).cast("long"))
    fatal = F.col("CRASH_SEV_ID") == S.FATAL_SEVERITY
    kind = (F.when(fatal & (F.col("deaths") == 0), "fatal_without_deaths")
            .when(~fatal & (F.col("deaths") > 0), "deaths_without_fatal"))
    return joined.withColumn("kind", kind).filter(F.col("kind").isNotNull()).select(
        "CRASH_ID", "kind", "CRASH_SEV_ID", "deaths")


CRASH_SEVERITY_VS_DEATHS_SQL = f"""
WITH d AS (SELECT CRASH_ID, sum(DEATH_CNT) AS deaths FROM (SELECT DISTINCT * FROM persons) GROUP BY 1),
j AS (SELECT cur.CRASH_ID, cur.CRASH_SEV_ID, CAST(coalesce(d.deaths, 0) AS BIGINT) AS deaths
      FROM ({CUR}) cur LEFT JOIN d USING (CRASH_ID))
SELECT CRASH_ID, CASE WHEN CRASH_SEV_ID = 'K - FATAL INJURY' THEN 'fatal_without_deaths'
                      ELSE 'deaths_without_fatal' END AS kind, CRASH_SEV_ID, deaths
FROM j WHERE (CRASH_SEV_ID = 'K - FATAL INJURY' AND deaths = 0)
          OR (CRASH_SEV_ID <> 'K - FATAL INJURY' AND deaths > 0)
"""


def county_severity_trend(crashes: DataFrame) -> DataFrame:
    """Per county and crash year: crashes, fatal or serious crashes, their share, and the
    change of that share against the county's previous year in percentage points (NULL
    when the county had no crash that year)."""
    cur = current_crashes(crashes, "CRASH_TS", "CNTY_ID", "CRASH_SEV_ID")
    yearly = cur.groupBy("CNTY_ID", C.utc_year("CRASH_TS").alias("year")).agg(
        _count().alias("crash_count"),
        F.count_if(F.col("CRASH_SEV_ID").isin(S.FATAL_SEVERITY, S.SERIOUS_SEVERITY)).alias("severe_crashes"))
    yearly = yearly.withColumn("severe_share", F.col("severe_crashes") / F.col("crash_count"))
    prev = yearly.select("CNTY_ID", (F.col("year") + 1).alias("year"), F.col("severe_share").alias("_prev"))
    out = yearly.join(prev, ["CNTY_ID", "year"], "left")
    return out.select("CNTY_ID", "year", "crash_count", "severe_crashes", "severe_share",
                      (F.lit(100.0) * (F.col("severe_share") - F.col("_prev"))).alias("share_change_pp"))


COUNTY_SEVERITY_TREND_SQL = f"""
WITH y AS (SELECT CNTY_ID, CAST(year(CRASH_TS) AS INTEGER) AS year, count(*) AS crash_count,
                  count(*) FILTER (WHERE CRASH_SEV_ID IN ('K - FATAL INJURY', 'A - SUSPECTED SERIOUS INJURY'))
                    AS severe_crashes
           FROM ({CUR}) GROUP BY 1, 2),
s AS (SELECT *, severe_crashes / crash_count AS severe_share FROM y)
SELECT a.CNTY_ID, a.year, CAST(a.crash_count AS BIGINT) AS crash_count,
       CAST(a.severe_crashes AS BIGINT) AS severe_crashes, a.severe_share,
       100.0 * (a.severe_share - b.severe_share) AS share_change_pp
FROM s a LEFT JOIN s b ON b.CNTY_ID = a.CNTY_ID AND b.year = a.year - 1
"""


# ---------------------------------------------------------------------------------------
# Jobs over a folder of Parquet tables: (spark, source_dir) -> DataFrame.

def crash_facts_job(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Build the crash summary table, write it (default: under the shared folder) and read it back."""
    t = CrashTables(spark, source_dir)
    facts = crash_facts(t.crashes, t.units, t.persons, t.damages, t.charges)
    return write_table(facts, output or shared_path(spark, "crash_facts", source_tag(source_dir)))


def fatalities_by_county_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = CrashTables(spark, source_dir)
    return fatalities_by_county_month(t.crashes, t.persons)


def crashes_by_severity_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return crashes_by_severity_year(CrashTables(spark, source_dir).crashes)


def hit_and_run_by_county_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = CrashTables(spark, source_dir)
    return hit_and_run_by_county(t.crashes, t.units)


def speeding_share_by_county_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = CrashTables(spark, source_dir)
    return speeding_share_by_county(t.crashes, t.charges)


def alcohol_crashes_by_county_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = CrashTables(spark, source_dir)
    return alcohol_crashes_by_county(t.crashes, t.units)


def crash_hour_weekday_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return crash_hour_weekday(CrashTables(spark, source_dir).crashes)


def monthly_trend_yoy_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_trend_yoy(CrashTables(spark, source_dir).crashes)


def rolling_7day_county_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return rolling_7day_county(CrashTables(spark, source_dir).crashes)


def top_counties_per_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_counties_per_year(CrashTables(spark, source_dir).crashes)


def weather_light_severity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return weather_light_severity(CrashTables(spark, source_dir).crashes)


def late_report_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_report_summary(CrashTables(spark, source_dir).crashes)


def hotspot_grid_cells_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return hotspot_grid_cells(CrashTables(spark, source_dir).crashes)


def multi_fatality_crashes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = CrashTables(spark, source_dir)
    return multi_fatality_crashes(t.persons, t.crashes)


def crash_severity_vs_deaths_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = CrashTables(spark, source_dir)
    return crash_severity_vs_deaths(t.crashes, t.persons)


def county_severity_trend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return county_severity_trend(CrashTables(spark, source_dir).crashes)
