"""Properties of the reports: repeated vehicle rows, row order and partitioning change no
answer; a pile-up crash holding a third of the rows is counted exactly; and no plan uses a
Cartesian product or a row-at-a-time Python function."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from roadlens.plans import crash_analytics as A
from roadlens.plans import people_vehicles as V
from roadlens.plans import reports as R
from roadlens.sources.tables import read_table
from comparison import assert_same_rows, data_dir, duck


class Tables:
    def __init__(self, frames):
        self.frames = frames

    def table(self, name):
        return self.frames[name]


def _load(spark, src):
    return {t: read_table(spark, src, t) for t in ("persons", "units", "damages", "charges")}


@pytest.mark.parametrize("name", sorted(R.REPORTS))
def test_repeating_unit_rows_and_reordering_change_no_report(spark, name):
    frames = _load(spark, data_dir("sf0.01"))
    base = R.run_report(name, Tables(frames)).toPandas()
    shaken = dict(frames)
    shaken["units"] = frames["units"].unionByName(frames["units"]).orderBy(F.rand(3)).repartition(5)
    shaken["persons"] = frames["persons"].orderBy(F.rand(4)).repartition(3)
    assert_same_rows(R.run_report(name, Tables(shaken)).toPandas(), base)


def _copies(spark, df, n):
    """n copies of the first row of df, numbered by a column _i."""
    first = df.first().asDict()
    return spark.range(n).select(F.col("id").alias("_i"), *[
        F.lit(first[f.name]).cast(f.dataType).alias(f.name) for f in df.schema.fields])


@pytest.fixture(scope="module")
def pileup_dir(spark, tmp_path_factory):
    """sf0.001 plus a made-up pile-up crash holding about a third of the unit and person rows."""
    out = str(tmp_path_factory.mktemp("pileup"))
    src = data_dir("sf0.001")
    for t in ("crashes", "damages", "charges"):
        read_table(spark, src, t).write.parquet(os.path.join(out, f"{t}.parquet"))
    pile = 999_999_999
    units = read_table(spark, src, "units")
    persons = read_table(spark, src, "persons")
    n_units, n_persons = units.count(), persons.count()
    extra_units = (_copies(spark, units, n_units // 2)
                   .withColumn("CRASH_ID", F.lit(pile).cast("long"))
                   .withColumn("UNIT_NBR", (F.col("_i") % 700).cast("int"))
                   .withColumn("VEH_MAKE_ID", F.concat(F.lit("MK"), (F.col("_i") % 9).cast("string")))
                   .withColumn("CONTRIB_FACTR_1_ID", F.when(F.col("_i") % 4 == 0, "HAD BEEN DRINKING"))
                   .withColumn("VEH_BODY_STYL_ID", F.when(F.col("_i") % 3 == 0, "PICKUP").otherwise("VAN"))
                   .drop("_i"))
    extra_persons = (_copies(spark, persons, n_persons // 2)
                     .withColumn("CRASH_ID", F.lit(pile).cast("long"))
                     .withColumn("PRSN_NBR", (F.col("_i") % 5).cast("int"))
                     .withColumn("PRSN_AIRBAG_ID", F.lit("NOT DEPLOYED"))
                     .withColumn("DEATH_CNT", F.lit(1))
                     .withColumn("DRVR_ZIP", F.concat(F.lit("7"), (5000 + F.col("_i") % 11).cast("string")))
                     .withColumn("PRSN_ETHNICITY_ID", F.when(F.col("_i") % 2 == 0, "WHITE").otherwise("HISPANIC"))
                     .drop("_i"))
    units.unionByName(extra_units).write.parquet(os.path.join(out, "units.parquet"))
    persons.unionByName(extra_persons).write.parquet(os.path.join(out, "persons.parquet"))
    return out


PAIR_REPORTS = {
    "top_makes_airbag_deaths": (R.top_makes_airbag_deaths_job, R.TOP_MAKES_AIRBAG_DEATHS_SQL),
    "top_ethnicity_per_body_style": (R.top_ethnicity_per_body_style_job, R.TOP_ETHNICITY_PER_BODY_STYLE_SQL),
    "top_alcohol_zip_codes": (R.top_alcohol_zip_codes_job, R.TOP_ALCOHOL_ZIP_CODES_SQL),
    "crash_pair_fanout": (V.crash_pair_fanout_job, V.CRASH_PAIR_FANOUT_SQL),
    "crash_facts": (A.crash_facts_job, A.CRASH_FACTS_SQL),
}


@pytest.mark.parametrize("name", sorted(PAIR_REPORTS))
def test_pileup_crash_is_counted_exactly(spark, pileup_dir, name):
    job, sql = PAIR_REPORTS[name]
    assert_same_rows(job(spark, pileup_dir).toPandas(), duck(pileup_dir).execute(sql).df())


FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.mark.parametrize("name", sorted(R.REPORTS))
def test_report_plans_have_no_cartesian_product_or_python_rows(spark, name):
    df = R.run_report(name, Tables(_load(spark, data_dir("sf0.001"))))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(word in plan for word in FORBIDDEN), plan


CALENDAR_JOBS = {
    "crash_hour_weekday": A.crash_hour_weekday_job,
    "crashes_by_severity_year": A.crashes_by_severity_year_job,
    "rolling_7day_county": A.rolling_7day_county_job,
    "monthly_trend_yoy": A.monthly_trend_yoy_job,
    "late_report_summary": A.late_report_summary_job,
}


@pytest.mark.parametrize("name", sorted(CALENDAR_JOBS))
def test_calendar_parts_do_not_follow_the_session_time_zone(spark, name):
    src = data_dir("sf0.01")
    utc = CALENDAR_JOBS[name](spark, src).toPandas()
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        elsewhere = CALENDAR_JOBS[name](spark, src).toPandas()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(elsewhere, utc)
