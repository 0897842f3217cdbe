"""Level changes against a search of all cuts, and times to the next crash against SQL."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np
import pytest

from comparison import assert_same_rows, data_dir, duck
from roadlens.plans import trends
from test_places_and_cleaning import rows_of


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_next_crashes_match_sql(spark, scale):
    source = data_dir(scale)
    assert_same_rows(trends.next_crash_by_make_job(spark, source).toPandas(), duck(source).execute(trends.NEXT_CRASH_BY_MAKE_SQL).df())


def plain_cuts(counts, min_days, strictness):
    """The best cuts, every possible start of the last segment tried for each end."""
    n, best = len(counts), {0: (0.0, [])}
    for stop in range(min_days, n + 1):
        choices = []
        for start in [s for s in best if s <= stop - min_days]:
            number = sum(counts[start:stop])
            fit = -2 * number * np.log(number / (stop - start)) if number else 0.0
            choices.append((best[start][0] + fit + (strictness * np.log(n) if start else 0), best[start][1] + [start]))
        best[stop] = min(choices)
    return best[n][1][1:]


def test_level_changes_equal_a_search_of_all_cuts(spark):
    """Made-up counties: one with two lasting changes, one steady, one with a single crash."""
    rng, start = np.random.default_rng(3), date(2024, 1, 1)
    counties = {"A": np.concatenate([rng.poisson(m, 40) for m in (1, 6, 2)]), "B": rng.poisson(3, 120)}
    rows, number = [], 0
    for county, counts in counties.items():
        counts[[0, -1]] = 1
        for day, count in enumerate(counts):
            for _ in range(count):
                number += 1
                rows.append({"CRASH_ID": number, "CNTY_ID": county, "RECEIVED_TS": datetime(2025, 1, 1),
                             "CRASH_TS": datetime(2024, 1, 1, 12) + timedelta(days=day)})
    rows.append({"CRASH_ID": 0, "CNTY_ID": "C", "RECEIVED_TS": datetime(2025, 1, 1), "CRASH_TS": datetime(2024, 1, 9)})
    found = trends.county_level_changes(rows_of(spark, "crashes", rows), min_days=20).collect()
    for county, counts in counties.items():
        cuts = [(r.changed_on - start).days for r in found if r.CNTY_ID == county]
        assert sorted(cuts) == plain_cuts(counts.tolist(), 20, 3.0)
    changes = [r for r in found if r.CNTY_ID == "A"]
    assert len(changes) == 2 and len(found) == 2 and abs((changes[0].changed_on - start).days - 40) < 4
    assert trends.county_level_changes(rows_of(spark, "crashes", [])).collect() == []
