"""Tables for others to use: every version of each crash report with its period, person records
that identify nobody, and the answers of all reports in one table."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens import schema as S
from roadlens.functions import calendar as C
from roadlens.operators.dedup import current_crashes, distinct_persons
from roadlens.plans.export import Report, ReportExportError, export_reports
from roadlens.plans.reports import REPORTS
from roadlens.plans.sqltext import CUR_SQL
from roadlens.session import ensure_checkpoint_dir, shared_path
from roadlens.sources.csv import read_text_columns
from roadlens.sources.tables import CrashTables, CsvCrashTables

# ---------------------------------------------------------------------------------------
# Report versions with the time in which each was in force.

VERSION_KEY = ["CRASH_ID", "RECEIVED_TS"]


def merge_report_versions(batch: DataFrame, table: str) -> None:
    """Add the report versions of ``batch`` that the version table (a Parquet folder) lacks.

    Batches may come in any order, and again: a version is its crash and arrival time.
    """
    spark = batch.sparkSession
    new = batch.dropDuplicates(VERSION_KEY)
    try:
        new = new.join(spark.read.parquet(table).select(VERSION_KEY), VERSION_KEY, "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    new.write.mode("append").parquet(table)


def report_timeline(versions: DataFrame) -> DataFrame:
    """Each version with ``valid_to``, the arrival of the crash's next one; NULL for the current report.

    Periods follow from the arrival times when the table is read, so a late version needs no
    rewriting of its neighbours. A version written twice by a repeated task counts once.
    """
    following = F.lead("RECEIVED_TS").over(Window.partitionBy("CRASH_ID").orderBy("RECEIVED_TS"))
    return versions.dropDuplicates(VERSION_KEY).withColumn("valid_to", following)


CRASH_REPORT_TIMELINE_SQL = """
SELECT *, lead(RECEIVED_TS) OVER (PARTITION BY CRASH_ID ORDER BY RECEIVED_TS) AS valid_to
FROM (SELECT DISTINCT ON (CRASH_ID, RECEIVED_TS) * FROM crashes)
"""


def crash_report_timeline_job(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Load the delivery's reports into a version table (default: a new one) and return its timeline."""
    path = table or shared_path(spark, "report_versions", uuid.uuid4().hex)
    merge_report_versions(CrashTables(spark, source_dir).crashes, path)
    return report_timeline(spark.read.parquet(path))


# ---------------------------------------------------------------------------------------
# Person records for the public.

SMALLEST_GROUP = 5
_TRAITS = ["CNTY_ID", "year", "age_from", "PRSN_GNDR_ID"]
_PUBLISHED = [*_TRAITS, "PRSN_TYPE_ID", "PRSN_REST_ID", "PRSN_INJRY_SEV_ID"]


@dataclass(frozen=True)
class PublicPersons:
    """``rows`` to publish, and the ``groups`` of equal traits with their numbers of persons."""

    rows: DataFrame
    groups: DataFrame

    def withheld(self) -> int:
        """Persons whose traits too few others share, even without the county."""
        return self.groups.where(~F.col("_shown")).agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0]


def public_use_persons(persons: DataFrame, crashes: DataFrame, smallest: int = SMALLEST_GROUP) -> PublicPersons:
    """Persons without ids, so that at least ``smallest`` share each county, year, age and gender.

    In smaller groups the county is left out; persons that are still too few are withheld.
    """
    reports = current_crashes(crashes, "CRASH_TS", "CNTY_ID").select(
        "CRASH_ID", "CNTY_ID", C.utc_year("CRASH_TS").cast("int").alias("year"))
    age = F.when(F.col("PRSN_AGE").between(0, 120), F.floor(F.col("PRSN_AGE") / 10) * 10).cast("int")
    people = (distinct_persons(persons, "PRSN_AGE", "PRSN_GNDR_ID", "PRSN_TYPE_ID", "PRSN_REST_ID", "PRSN_INJRY_SEV_ID")
              .join(reports, "CRASH_ID").withColumn("age_from", age).select(_PUBLISHED))
    small = F.sum(F.when(F.col("_n") < smallest, F.col("_n"))).over(Window.partitionBy(_TRAITS[1:]))
    groups = people.groupBy(_TRAITS).agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_shown", (F.col("_n") >= smallest) | (small >= smallest))
    shown = groups.where("_shown").select("_n", *[F.col(c).alias(f"_{c}") for c in _TRAITS])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in _TRAITS])
    rows = people.join(shown, same).withColumn("CNTY_ID", F.when(F.col("_n") >= smallest, F.col("CNTY_ID")))
    return PublicPersons(rows.select(_PUBLISHED), groups)


PUBLIC_USE_PERSONS_SQL = f"""
WITH p AS (SELECT CNTY_ID, CAST(year(CRASH_TS) AS INTEGER) AS year,
                  CASE WHEN PRSN_AGE BETWEEN 0 AND 120 THEN CAST(PRSN_AGE // 10 * 10 AS INTEGER) END AS age_from,
                  PRSN_GNDR_ID, PRSN_TYPE_ID, PRSN_REST_ID, PRSN_INJRY_SEV_ID
           FROM (SELECT DISTINCT * FROM persons) JOIN ({CUR_SQL}) c USING (CRASH_ID)),
n AS (SELECT *, count(*) OVER (PARTITION BY CNTY_ID, year, age_from, PRSN_GNDR_ID) AS n FROM p),
m AS (SELECT * REPLACE (NULL AS CNTY_ID), count(*) OVER (PARTITION BY year, age_from, PRSN_GNDR_ID) AS m
      FROM n WHERE n < {SMALLEST_GROUP})
SELECT * EXCLUDE (n) FROM n WHERE n >= {SMALLEST_GROUP}
UNION ALL SELECT * EXCLUDE (n, m) FROM m WHERE m >= {SMALLEST_GROUP}
"""


def public_use_persons_job(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Write the public table (``persons``) and the number of withheld persons (``withheld``)
    below ``output`` (default: a new shared folder), and return the public table."""
    tables, root = CrashTables(spark, source_dir), output or shared_path(spark, "public_use", uuid.uuid4().hex)
    public = public_use_persons(tables.persons, tables.crashes)
    public.rows.write.mode("overwrite").parquet(f"{root}/persons")
    spark.range(1).select(F.lit(public.withheld()).alias("persons_withheld")).write.mode("overwrite").json(
        f"{root}/withheld")
    return spark.read.parquet(f"{root}/persons")


# ---------------------------------------------------------------------------------------
# City and county counts with noise.

def private_city_counts(crashes: DataFrame, epsilon: float = 1.0) -> DataFrame:
    """Crashes per city and county, noisy enough to hide whether any single crash is in the table.

    Counts of cities (CITY_ID is NULL outside of them) and of counties each get noise for half of the privacy budget
    ``epsilon``. Then both are reconciled with the weights of least squares, so that a county's cities add up to
    the county. Returns CNTY_ID, CITY_ID, crash_count and county_count, unbiased and not rounded. Which places
    exist is taken as known. The noise is drawn once and written: drawing again would wear the privacy off.
    """
    ensure_checkpoint_dir(crashes.sparkSession)

    def noise() -> Column:  # the difference of two geometric numbers
        first, second = (F.floor(F.ln(1 - F.rand()) / (-epsilon / 2)) for _ in range(2))
        return first - second

    cities = current_crashes(crashes, "CNTY_ID", "CITY_ID").groupBy("CNTY_ID", "CITY_ID").agg(F.count(F.lit(1)).alias("n"))
    cities = cities.checkpoint()
    counties = cities.groupBy("CNTY_ID").agg(F.sum("n").alias("n")).select("CNTY_ID", (F.col("n") + noise()).alias("county"))
    noisy = cities.select("CNTY_ID", "CITY_ID", (F.col("n") + noise()).alias("city")).join(counties, "CNTY_ID").checkpoint()
    same_county = Window.partitionBy("CNTY_ID")
    total, places = F.sum("city").over(same_county), F.count(F.lit(1)).over(same_county)
    agreed = (F.col("county") * places + total) / (places + 1)
    return noisy.select("CNTY_ID", "CITY_ID", (F.col("city") + (agreed - total) / places).alias("crash_count"),
                        agreed.alias("county_count"))


def private_city_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return private_city_counts(CrashTables(spark, source_dir).crashes)


# ---------------------------------------------------------------------------------------
# All reports over a CSV delivery, in one table.

@dataclass(frozen=True)
class DeliveryReports:
    """``rows`` of all reports, ``reasons`` of those that failed, and rejected input rows by table."""

    rows: DataFrame
    reasons: dict[str, str]
    rejected: dict[str, int]


def _in_one_form(report: str, saved: DataFrame) -> DataFrame:
    """A report's saved rows as report, rank, label, detail and measure (its last column)."""
    *labels, measure = [c for c in saved.columns if c != "rank"]
    text = [F.col(c) for c in labels] or [F.lit(measure)]
    rank = F.col("rank") if "rank" in saved.columns else F.lit(None)
    return saved.select(
        F.lit(report).alias("report"), rank.cast("long").alias("rank"), text[0].alias("label"),
        (text[1] if len(text) > 1 else F.lit(None).cast("string")).alias("detail"),
        F.col(measure).cast("long").alias("measure"))


def csv_delivery_reports(
        spark: SparkSession, delivery: str, output_root: str,
        own_reports: Mapping[str, Report] | None = None) -> DeliveryReports:
    """Run the ten reports, and ``own_reports`` beside them, over CSV tables (a folder for each).

    Each report is saved as one CSV file below ``output_root``, and input rows whose typed fields
    do not parse in ``output_root/_rejected``. A report that fails, for example because its table
    is missing, leaves the others alone; its reason is kept.
    """
    catalogue = {**REPORTS, **(own_reports or {})}
    tables, reasons = CsvCrashTables(spark, delivery), {}
    try:
        export_reports(tables, output_root, catalogue=catalogue)
    except ReportExportError as error:
        reasons = error.reasons
    rejected = tables.set_aside(f"{output_root.rstrip('/')}/_rejected")
    saved = [_in_one_form(name, read_text_columns(spark, f"{output_root.rstrip('/')}/{name}"))
             for name in catalogue if name not in reasons]
    empty = spark.createDataFrame([], "report string, rank long, label string, detail string, measure long")
    return DeliveryReports(reduce(DataFrame.unionByName, saved, empty), reasons, rejected)


#: Tables that the ten reports read.
REPORTED_TABLES = tuple(t for t in S.TABLES if any(t in inputs for _, inputs in REPORTS.values()))
