"""The ten reports against their SQL statements, on generated tables and on the odd tables."""

from __future__ import annotations

import pytest

from roadlens.plans import reports as R
from comparison import assert_same_rows, data_dir, duck

CASES = {
    "male_fatality_crashes": (R.male_fatality_crashes_job, R.MALE_FATALITY_CRASHES_SQL),
    "two_wheeler_count": (R.two_wheeler_count_job, R.TWO_WHEELER_COUNT_SQL),
    "top_makes_airbag_deaths": (R.top_makes_airbag_deaths_job, R.TOP_MAKES_AIRBAG_DEATHS_SQL),
    "licensed_hit_and_run_vehicles": (R.licensed_hit_and_run_vehicles_job, R.LICENSED_HIT_AND_RUN_VEHICLES_SQL),
    "top_state_without_females": (R.top_state_without_females_job, R.TOP_STATE_WITHOUT_FEMALES_SQL),
    "makes_by_injury_rank": (R.makes_by_injury_rank_job, R.MAKES_BY_INJURY_RANK_SQL),
    "top_ethnicity_per_body_style": (R.top_ethnicity_per_body_style_job, R.TOP_ETHNICITY_PER_BODY_STYLE_SQL),
    "top_alcohol_zip_codes": (R.top_alcohol_zip_codes_job, R.TOP_ALCOHOL_ZIP_CODES_SQL),
    "insured_severe_no_property_damage": (R.insured_severe_no_property_damage_job,
                                          R.INSURED_SEVERE_NO_PROPERTY_DAMAGE_SQL),
    "top_speeding_makes": (R.top_speeding_makes_job, R.TOP_SPEEDING_MAKES_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, name, scale):
    job, sql = CASES[name]
    src = data_dir(scale)
    actual = job(spark, src).toPandas()
    expected = duck(src).execute(sql).df()
    assert_same_rows(actual, expected)
