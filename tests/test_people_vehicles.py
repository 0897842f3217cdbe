"""Person and vehicle analyses against their SQL statements."""

from __future__ import annotations

import pytest

from roadlens.plans import people_vehicles as V
from comparison import assert_same_rows, data_dir, duck

CASES = {
    "alcohol_by_driver_age_band": (V.alcohol_by_driver_age_band_job, V.ALCOHOL_BY_DRIVER_AGE_BAND_SQL),
    "motorcycle_helmet_outcomes": (V.motorcycle_helmet_outcomes_job, V.MOTORCYCLE_HELMET_OUTCOMES_SQL),
    "restraint_injury_pivot": (V.restraint_injury_pivot_job, V.RESTRAINT_INJURY_PIVOT_SQL),
    "insurance_rate_by_make": (V.insurance_rate_by_make_job, V.INSURANCE_RATE_BY_MAKE_SQL),
    "driver_age_fatality_rate": (V.driver_age_fatality_rate_job, V.DRIVER_AGE_FATALITY_RATE_SQL),
    "charge_categories": (V.charge_categories_job, V.CHARGE_CATEGORIES_SQL),
    "casualty_rollup_make_body": (V.casualty_rollup_make_body_job, V.CASUALTY_ROLLUP_MAKE_BODY_SQL),
    "largest_crashes": (V.largest_crashes_job, V.LARGEST_CRASHES_SQL),
    "repeat_vehicles": (V.repeat_vehicles_job, V.REPEAT_VEHICLES_SQL),
    "vehicle_crash_history": (V.vehicle_crash_history_job, V.VEHICLE_CRASH_HISTORY_SQL),
    "unlicensed_driver_share_by_state": (V.unlicensed_driver_share_by_state_job,
                                         V.UNLICENSED_DRIVER_SHARE_BY_STATE_SQL),
    "bac_level_distribution": (V.bac_level_distribution_job, V.BAC_LEVEL_DISTRIBUTION_SQL),
    "zip_normalized_counts": (V.zip_normalized_counts_job, V.ZIP_NORMALIZED_COUNTS_SQL),
    "damage_level_distribution": (V.damage_level_distribution_job, V.DAMAGE_LEVEL_DISTRIBUTION_SQL),
    "make_casualty_ranking": (V.make_casualty_ranking_job, V.MAKE_CASUALTY_RANKING_SQL),
    "crashes_without_females": (V.crashes_without_females_job, V.CRASHES_WITHOUT_FEMALES_SQL),
    "licensed_driver_crashes": (V.licensed_driver_crashes_job, V.LICENSED_DRIVER_CRASHES_SQL),
    "speeding_licensed_crashes": (V.speeding_licensed_crashes_job, V.SPEEDING_LICENSED_CRASHES_SQL),
    "no_damage_crashes": (V.no_damage_crashes_job, V.NO_DAMAGE_CRASHES_SQL),
    "top_colors_and_states": (V.top_colors_and_states_job, V.TOP_COLORS_AND_STATES_SQL),
    "crash_pair_fanout": (V.crash_pair_fanout_job, V.CRASH_PAIR_FANOUT_SQL),
    "units_dedup_by_key": (V.units_dedup_by_key_job, V.UNITS_DEDUP_BY_KEY_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_people_vehicles_match_sql(spark, name, scale):
    job, sql = CASES[name]
    src = data_dir(scale)
    actual = job(spark, src).toPandas()
    expected = duck(src).execute(sql).df()
    assert_same_rows(actual, expected)
