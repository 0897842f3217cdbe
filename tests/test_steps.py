"""The report building blocks, each run alone over whole tables, against their SQL."""

from __future__ import annotations

import pytest

from roadlens.plans import steps as St
from comparison import assert_same_rows, data_dir, duck

CASES = {name[:-4]: (getattr(St, name), getattr(St, sql)) for name, sql in [
    ("project_rename_drop_job", "PROJECT_RENAME_DROP_SQL"), ("derived_column_job", "DERIVED_COLUMN_SQL"),
    ("filter_boolean_job", "FILTER_BOOLEAN_SQL"), ("filter_range_job", "FILTER_RANGE_SQL"),
    ("exclude_sentinels_job", "EXCLUDE_SENTINELS_SQL"), ("filter_null_job", "FILTER_NULL_SQL"),
    ("filter_in_list_job", "FILTER_IN_LIST_SQL"), ("any_column_in_job", "ANY_COLUMN_IN_SQL"),
    ("valid_vin_job", "VALID_VIN_SQL"), ("licensed_driver_job", "LICENSED_DRIVER_SQL_STEP"),
    ("valid_zip_job", "VALID_ZIP_SQL"), ("no_property_damage_job", "NO_PROPERTY_DAMAGE_SQL"),
    ("damage_level_at_least_job", "DAMAGE_LEVEL_AT_LEAST_SQL"), ("insured_unit_job", "INSURED_UNIT_SQL"),
    ("join_inner_job", "JOIN_INNER_SQL"), ("join_semi_job", "JOIN_SEMI_SQL"),
    ("keep_top_k_values_job", "KEEP_TOP_K_VALUES_SQL"), ("count_rows_job", "COUNT_ROWS_SQL"),
    ("group_count_job", "GROUP_COUNT_SQL"), ("group_sum_job", "GROUP_SUM_SQL"),
    ("group_having_job", "GROUP_HAVING_SQL"), ("count_distinct_job", "COUNT_DISTINCT_SQL"),
    ("distinct_keys_job", "DISTINCT_KEYS_SQL"), ("dedup_rows_job", "DEDUP_ROWS_SQL"),
    ("scalar_result_job", "SCALAR_RESULT_SQL"), ("top_k_by_count_job", "TOP_K_BY_COUNT_SQL"),
    ("most_frequent_job", "MOST_FREQUENT_SQL"), ("string_like_job", "STRING_LIKE_SQL"),
    ("string_lower_job", "STRING_LOWER_SQL"), ("string_contains_job", "STRING_CONTAINS_SQL"),
    ("regexp_extract_digits_job", "REGEXP_EXTRACT_DIGITS_SQL"), ("lenient_cast_job", "LENIENT_CAST_SQL"),
    ("case_when_job", "CASE_WHEN_SQL"), ("add_columns_job", "ADD_COLUMNS_SQL"),
]}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_step_matches_sql(spark, name, scale):
    job, sql = CASES[name]
    src = data_dir(scale)
    actual = job(spark, src).toPandas()
    expected = duck(src).execute(sql).df()
    assert_same_rows(actual, expected)
