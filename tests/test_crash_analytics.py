"""Crash-level analytics against their SQL statements."""

from __future__ import annotations

import pytest

from roadlens.plans import crash_analytics as A
from comparison import assert_same_rows, data_dir, duck

CASES = {
    "crash_facts": (A.crash_facts_job, A.CRASH_FACTS_SQL),
    "fatalities_by_county_month": (A.fatalities_by_county_month_job, A.FATALITIES_BY_COUNTY_MONTH_SQL),
    "crashes_by_severity_year": (A.crashes_by_severity_year_job, A.CRASHES_BY_SEVERITY_YEAR_SQL),
    "hit_and_run_by_county": (A.hit_and_run_by_county_job, A.HIT_AND_RUN_BY_COUNTY_SQL),
    "speeding_share_by_county": (A.speeding_share_by_county_job, A.SPEEDING_SHARE_BY_COUNTY_SQL),
    "alcohol_crashes_by_county": (A.alcohol_crashes_by_county_job, A.ALCOHOL_CRASHES_BY_COUNTY_SQL),
    "crash_hour_weekday": (A.crash_hour_weekday_job, A.CRASH_HOUR_WEEKDAY_SQL),
    "monthly_trend_yoy": (A.monthly_trend_yoy_job, A.MONTHLY_TREND_YOY_SQL),
    "rolling_7day_county": (A.rolling_7day_county_job, A.ROLLING_7DAY_COUNTY_SQL),
    "top_counties_per_year": (A.top_counties_per_year_job, A.TOP_COUNTIES_PER_YEAR_SQL),
    "weather_light_severity": (A.weather_light_severity_job, A.WEATHER_LIGHT_SEVERITY_SQL),
    "late_report_summary": (A.late_report_summary_job, A.LATE_REPORT_SUMMARY_SQL),
    "hotspot_grid_cells": (A.hotspot_grid_cells_job, A.HOTSPOT_GRID_CELLS_SQL),
    "multi_fatality_crashes": (A.multi_fatality_crashes_job, A.MULTI_FATALITY_CRASHES_SQL),
    "crash_severity_vs_deaths": (A.crash_severity_vs_deaths_job, A.CRASH_SEVERITY_VS_DEATHS_SQL),
    "county_severity_trend": (A.county_severity_trend_job, A.COUNTY_SEVERITY_TREND_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_analytics_match_sql(spark, name, scale):
    job, sql = CASES[name]
    src = data_dir(scale)
    actual = job(spark, src).toPandas()
    expected = duck(src).execute(sql).df()
    assert_same_rows(actual, expected)
