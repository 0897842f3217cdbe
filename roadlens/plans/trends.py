"""How crashes develop: when a county's level changed for good, and how soon a make's vehicles crash again."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens import schema as S
from roadlens.functions import calendar as C
from roadlens.functions import predicates as P
from roadlens.operators.dedup import current_crashes
from roadlens.plans.people_vehicles import vehicle_crash_history
from roadlens.plans.sqltext import CUR_SQL, USABLE_VIN_SQL
from roadlens.sources.tables import CrashTables

# ---------------------------------------------------------------------------------------
# Lasting changes of a county's level.

#: Days that a level must last to count as one.
MIN_DAYS = 56


def county_level_changes(crashes: DataFrame, min_days: int = MIN_DAYS, strictness: float = 3.0) -> DataFrame:
    """The dates from which a county has lastingly more or fewer crashes a day.

    Each county's days, from its first crash to the last of the feed and those without a crash included, are cut into
    the segments under which the daily counts are likeliest (Poisson), where every further cut must improve
    twice the log-likelihood by ``strictness`` * log(days). The best cuts are found by dynamic programming;
    starts that can't be best any more are dropped (PELT). A county is one row of counts per day whatever
    its number of crashes. Returns CNTY_ID, changed_on, and the mean daily crashes before and after.
    """
    daily = current_crashes(crashes, "CRASH_TS", "CNTY_ID").where("CRASH_TS IS NOT NULL").groupBy(
        "CNTY_ID", F.unix_date(C.utc_date("CRASH_TS")).alias("day")).agg(F.count(F.lit(1)).alias("n"))
    daily = daily.withColumn("end", F.lit(daily.agg(F.max("day")).first()[0]).cast("int"))

    def changes(rows: pd.DataFrame) -> pd.DataFrame:
        first, days = rows["day"].min(), rows["end"].iloc[0] - rows["day"].min() + 1
        counts = np.bincount(rows["day"] - first, rows["n"], days)
        total = np.append(0.0, np.cumsum(counts))

        def cost(start: np.ndarray, stop: int) -> np.ndarray:
            number, length = total[stop] - total[start], stop - start
            return -2 * number * np.log(np.where(number > 0, number, 1) / length)

        penalty, best, cut = strictness * np.log(days), np.full(days + 1, np.inf), np.zeros(days + 1, int)
        best[0], starts = -penalty, np.array([0])
        for stop in range(min_days, days + 1):
            value = best[starts] + cost(starts, stop) + penalty
            chosen = value.argmin()
            best[stop], cut[stop] = value[chosen], starts[chosen]
            starts = np.append(starts[value - penalty <= best[stop]], stop - min_days + 1)
        edges = [days]
        while edges[-1]:
            edges.append(cut[edges[-1]])
        edges = edges[::-1]
        means = [(total[b] - total[a]) / (b - a) for a, b in zip(edges, edges[1:])]
        dates = pd.to_datetime([int(first + e) for e in edges[1:-1]], unit="D").date
        return pd.DataFrame({"CNTY_ID": rows["CNTY_ID"].iloc[0], "changed_on": dates, "daily_before": means[:-1],
                             "daily_after": means[1:]})

    return daily.groupBy("CNTY_ID").applyInPandas(
        changes, "CNTY_ID string, changed_on date, daily_before double, daily_after double")


# ---------------------------------------------------------------------------------------
# Time to a vehicle's next crash.

HORIZONS = (365, 730)


def next_crash_by_make(units: DataFrame, crashes: DataFrame) -> DataFrame:
    """Per make, the chance that a vehicle which crashed crashes again within one and two years.

    Vehicles that have not crashed again yet count too, for as long as they were watched: from their last crash to
    the feed's last one (Kaplan-Meier). A vehicle belongs to its smallest usable make. ``spells`` are all
    crashes with a report, ``crashed_again`` those that another one followed.
    """
    usable = units.where((F.col("VIN") != "NA") & P.usable_vin()).select("VIN", "CRASH_ID", "VEH_MAKE_ID")
    makes = usable.where(P.usable_label("VEH_MAKE_ID", S.MAKE_PLACEHOLDERS)).groupBy("VIN").agg(F.min("VEH_MAKE_ID").alias("make"))
    times = current_crashes(crashes, "CRASH_TS").where("CRASH_TS IS NOT NULL").select("CRASH_ID", "CRASH_TS")
    reported = usable.join(times, "CRASH_ID")
    again = vehicle_crash_history(reported.select("VIN", "CRASH_ID"), crashes).where("prev_crash_id IS NOT NULL").select(
        "VIN", F.col("days_since_prev").alias("days"), F.lit(1).alias("event"))
    end = times.agg(F.max("CRASH_TS")).scalar()
    watched = reported.groupBy("VIN").agg(F.max("CRASH_TS").alias("last")).select(
        "VIN", C.whole_days_between(end, F.col("last")).cast("long").alias("days"), F.lit(0).alias("event"))
    by_day = (again.unionByName(watched).join(makes, "VIN").groupBy("make", "days")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("event").alias("events")))
    from_here_on = Window.partitionBy("make").orderBy(F.desc("days"))
    steps = by_day.withColumn("left", F.col("events") / F.sum("n").over(from_here_on))

    def within(days: int) -> F.Column:
        passed = F.when((F.col("days") <= days) & (F.col("left") < 1), F.ln(1 - F.col("left")))
        everyone = F.bool_or((F.col("days") <= days) & (F.col("left") == 1))
        return F.when(everyone, 1.0).otherwise(1 - F.exp(F.coalesce(F.sum(passed), F.lit(0.0))))

    return steps.groupBy("make").agg(
        F.sum("n").alias("spells"), F.sum("events").alias("crashed_again"),
        *[within(days).alias(f"within_{days // 365}y") for days in HORIZONS])


NEXT_CRASH_BY_MAKE_SQL = f"""
WITH u AS (SELECT * FROM units WHERE VIN <> 'NA' AND {USABLE_VIN_SQL}),
m AS (SELECT VIN, min(VEH_MAKE_ID) AS make FROM u WHERE VEH_MAKE_ID <> 'NA' GROUP BY 1),
c AS (SELECT DISTINCT VIN, CRASH_ID, CRASH_TS FROM u JOIN ({CUR_SQL}) USING (CRASH_ID)),
n AS (SELECT VIN, CRASH_TS, lead(CRASH_TS) OVER (PARTITION BY VIN ORDER BY CRASH_TS, CRASH_ID) AS next FROM c),
s AS (SELECT make, CAST(next IS NOT NULL AS INTEGER) AS event,
             (epoch_us(coalesce(next, (SELECT max(CRASH_TS) FROM crashes))) - epoch_us(CRASH_TS)) // 86400000000 AS days
      FROM n JOIN m USING (VIN)),
d AS (SELECT make, days, count(*) AS n, sum(event) AS events FROM s GROUP BY 1, 2),
h AS (SELECT *, 1 - events / sum(n) OVER (PARTITION BY make ORDER BY days DESC) AS stays FROM d)
SELECT make, CAST(sum(n) AS BIGINT) AS spells, CAST(sum(events) AS BIGINT) AS crashed_again,
       1 - coalesce(product(stays) FILTER (WHERE days <= 365), 1) AS within_1y,
       1 - coalesce(product(stays) FILTER (WHERE days <= 730), 1) AS within_2y
FROM h GROUP BY 1
"""


def county_level_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return county_level_changes(CrashTables(spark, source_dir).crashes)


def next_crash_by_make_job(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = CrashTables(spark, source_dir)
    return next_crash_by_make(tables.units, tables.crashes)
