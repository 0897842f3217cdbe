"""Analyses for planning safety measures: factors that meet, failing sites, fleets that crash
again, and how many crashes a recent month will finally have."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens import schema as S
from roadlens.functions import calendar as C
from roadlens.functions import predicates as P
from roadlens.operators.dedup import current_crashes, earliest_by_key, key_set
from roadlens.plans.people_vehicles import vehicle_crash_history
from roadlens.plans.sqltext import CUR_SQL, USABLE_VIN_SQL, quoted
from roadlens.session import ensure_checkpoint_dir
from roadlens.sources.tables import CrashTables

EARTH_RADIUS_KM = 6371.0088
NO_FACTOR = ("NA", "NONE")


# ---------------------------------------------------------------------------------------
# Contributing factors that meet in the same crash.

def contributing_factor_pairs(units: DataFrame) -> DataFrame:
    """Pairs of factors named in the same crash, and how much more often than by chance.

    ``lift`` is 1 when the factors are independent. A factor counts once per crash. Each crash
    is reduced to its set of labels first; a pair of a label with itself counts the label, and
    a pair of NULLs the crash, so all counts come from one pass.
    """
    ensure_checkpoint_dir(units.sparkSession)
    named = units.select("CRASH_ID", F.explode(F.array(*S.CONTRIBUTING_FACTOR_COLUMNS)).alias("factor"))
    factor = F.when(P.usable_label("factor", NO_FACTOR), F.col("factor"))
    per_crash = named.groupBy("CRASH_ID").agg(F.array_sort(F.collect_set(factor)).alias("factors"))

    def pairs_of(a: Column) -> Column:
        return F.transform(F.filter("factors", lambda b: b >= a), lambda b: F.struct(a.alias("a"), b.alias("b")))

    crash = F.array(F.struct(F.lit(None).cast("string").alias("a"), F.lit(None).cast("string").alias("b")))
    counts = (per_crash.select(F.inline(F.concat(crash, F.flatten(F.transform("factors", pairs_of)))))
              .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    total = counts.where("a IS NULL").select("n").first()
    one = counts.where("a = b")
    first, second = (one.select(F.col("a").alias(c), F.col("n").alias(f"_{c}")) for c in ("a", "b"))
    lift = F.col("n") * F.lit(float(total["n"] if total else 0)) / (F.col("_a").cast("double") * F.col("_b"))
    return counts.where("a < b").join(first, "a").join(second, "b").select(
        F.col("a").alias("factor_a"), F.col("b").alias("factor_b"), F.col("n").alias("crashes"), lift.alias("lift"))


CONTRIBUTING_FACTOR_PAIRS_SQL = f"""
WITH f AS (SELECT DISTINCT CRASH_ID, factor
           FROM (SELECT CRASH_ID, unnest([{', '.join(S.CONTRIBUTING_FACTOR_COLUMNS)}]) AS factor FROM units)
           WHERE factor NOT IN ({quoted(NO_FACTOR)})),
n AS (SELECT factor, count(*) AS n FROM f GROUP BY 1),
p AS (SELECT x.factor AS factor_a, y.factor AS factor_b, count(*) AS crashes
      FROM f x JOIN f y ON x.CRASH_ID = y.CRASH_ID AND x.factor < y.factor GROUP BY 1, 2)
SELECT factor_a, factor_b, crashes,
       crashes * (SELECT count(DISTINCT CRASH_ID) FROM units)::DOUBLE / (a.n::DOUBLE * b.n) AS lift
FROM p JOIN n a ON a.factor = factor_a JOIN n b ON b.factor = factor_b
"""


# ---------------------------------------------------------------------------------------
# Earlier crashes at the same spot.

def nearby_prior_crashes(crashes: DataFrame, within_km: float = 0.5, within_days: int = 365) -> DataFrame:
    """For every located crash, the number of earlier crashes close by, and the last of them.

    Positions are points in space, cut into cubes twice as wide as the distance, and times are
    cut into periods. A crash asks only the cubes and periods that its surroundings touch (at
    most eight and two), so the work follows the crashes that are near each other. Spark plans as if
    the asking rows were not repeated and would send them whole to every task, so their join is told
    to sort both sides instead.
    """
    known = current_crashes(crashes, "CRASH_TS", "LATITUDE", "LONGITUDE").where(
        "LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL AND NOT isnan(LATITUDE) AND NOT isnan(LONGITUDE) "
        "AND NOT (LATITUDE = 0 AND LONGITUDE = 0)")
    lat, lon = F.radians("LATITUDE"), F.radians("LONGITUDE")
    placed = known.select(
        "CRASH_ID", "CRASH_TS", F.unix_micros("CRASH_TS").alias("at"), lat.alias("lat"), lon.alias("lon"),
        F.array(F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)).alias("point"))
    reach, period = within_km / EARTH_RADIUS_KM * 1.001, within_days * 86_400_000_000

    def cube(position: Column) -> Column:
        return F.floor(position / (2 * reach))

    def touched(axis: int) -> Column:
        return F.sequence(cube(F.col("point")[axis] - reach), cube(F.col("point")[axis] + reach))

    earlier = placed.select(
        *[cube(F.col("point")[i]).alias(c) for i, c in enumerate("xyz")], F.floor(F.col("at") / period).alias("period"),
        F.col("CRASH_ID").alias("prior_id"), F.col("at").alias("prior_at"), F.col("lat").alias("prior_lat"),
        F.col("lon").alias("prior_lon"))
    asking = placed.select("CRASH_ID", "at", "lat", "lon", "point", F.explode(touched(0)).alias("x"))
    asking = asking.select("*", F.explode(touched(1)).alias("y")).select("*", F.explode(touched(2)).alias("z"))
    asking = asking.drop("point").withColumn("period", F.explode(F.sequence(
        F.floor((F.col("at") - period) / period), F.floor(F.col("at") / period))))
    half_chord = (F.pow(F.sin((F.col("lat") - F.col("prior_lat")) / 2), 2)
                  + F.cos("lat") * F.cos("prior_lat") * F.pow(F.sin((F.col("lon") - F.col("prior_lon")) / 2), 2))
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), half_chord)))
    found = (asking.hint("merge").join(earlier, ["x", "y", "z", "period"])
             .where((F.col("prior_at") < F.col("at")) & (F.col("prior_at") >= F.col("at") - period)
                    & (distance <= within_km))
             .groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("n"),
                                      F.max(F.struct("prior_at", (-F.col("prior_id")).alias("id"))).alias("last")))
    return placed.join(found, "CRASH_ID", "left").select(
        "CRASH_ID", F.coalesce("n", F.lit(0)).cast("long").alias("prior_crashes"),
        (-F.col("last.id")).alias("last_prior_id"),
        F.floor((F.col("at") - F.col("last.prior_at")) / 60_000_000).cast("long").alias("minutes_since"))


NEARBY_PRIOR_CRASHES_SQL = f"""
WITH c AS (SELECT CRASH_ID, epoch_us(CRASH_TS) AS t, radians(LATITUDE) AS lat, radians(LONGITUDE) AS lon
           FROM ({CUR_SQL}) WHERE NOT isnan(LATITUDE) AND NOT isnan(LONGITUDE) AND NOT (LATITUDE = 0 AND LONGITUDE = 0)),
p AS (SELECT a.CRASH_ID, count(*) AS n, arg_max(b.CRASH_ID, (b.t, -b.CRASH_ID)) AS last_id, max(b.t) AS last_t
      FROM c a JOIN c b ON b.t < a.t AND b.t >= a.t - 365 * 86400000000
        AND abs(a.lat - b.lat) < 0.0001
        AND 2 * {EARTH_RADIUS_KM} * asin(sqrt(pow(sin((a.lat - b.lat) / 2), 2)
            + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2))) <= 0.5
      GROUP BY 1)
SELECT CRASH_ID, coalesce(n, 0) AS prior_crashes, last_id AS last_prior_id, (t - last_t) // 60000000 AS minutes_since
FROM c LEFT JOIN p USING (CRASH_ID)
"""


# ---------------------------------------------------------------------------------------
# How soon the vehicles of a make crash again.

def vehicle_crash_history_by_make(units: DataFrame, crashes: DataFrame) -> DataFrame:
    """Per make, the days between one crash of a vehicle and its next.

    Only crashes with a report count. An interval belongs to the smallest usable make that the
    vehicle has in the later crash.
    """
    named = units.where(F.col("VIN") != "NA").select("VIN", "CRASH_ID", "VEH_MAKE_ID")
    reported = named.join(key_set(crashes, "CRASH_ID"), "CRASH_ID", "left_semi")
    intervals = vehicle_crash_history(reported, crashes).where("prev_crash_id IS NOT NULL")
    makes = (named.where(P.usable_vin() & P.usable_label("VEH_MAKE_ID", S.MAKE_PLACEHOLDERS))
             .groupBy("VIN", "CRASH_ID").agg(F.min("VEH_MAKE_ID").alias("make")))
    days = F.col("days_since_prev")
    return intervals.join(makes, ["VIN", "CRASH_ID"]).groupBy("make").agg(
        F.count_distinct("VIN").alias("vehicles"), F.count(F.lit(1)).alias("intervals"), F.min(days).alias("min_days"),
        F.avg(days).alias("mean_days"), F.median(days).alias("median_days"))


VEHICLE_CRASH_HISTORY_BY_MAKE_SQL = f"""
WITH v AS (SELECT VIN, CRASH_ID, min(VEH_MAKE_ID) FILTER (WHERE VEH_MAKE_ID <> 'NA') AS make
           FROM units WHERE {USABLE_VIN_SQL} AND VIN <> 'NA' GROUP BY 1, 2),
o AS (SELECT VIN, make, epoch_us(CRASH_TS) - lag(epoch_us(CRASH_TS)) OVER (PARTITION BY VIN ORDER BY CRASH_TS, CRASH_ID)
             AS gap FROM v JOIN ({CUR_SQL}) c USING (CRASH_ID)),
d AS (SELECT VIN, make, gap // 86400000000 AS days FROM o WHERE gap IS NOT NULL AND make IS NOT NULL)
SELECT make, count(DISTINCT VIN) AS vehicles, count(*) AS intervals, min(days) AS min_days, avg(days) AS mean_days,
       median(days) AS median_days FROM d GROUP BY 1
"""


# ---------------------------------------------------------------------------------------
# The final number of crashes of months whose reports are still coming in.

def _month_number(ts: str) -> Column:
    date = C.utc_date(ts)
    return F.year(date) * 12 + F.month(date)


def monthly_crash_nowcast(crashes: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Crashes known per month before ``as_of`` (the start of a month, in UTC), and how many there
    will be once all reports are in.

    Months that are older show by how much the number known after d months usually grows in the
    next one; a month is scaled up by the growth still ahead of it. Without ``as_of`` the month
    after the latest crash is taken. The data is reduced to one row per month and delay first.
    """
    ensure_checkpoint_dir(crashes.sparkSession)
    first = earliest_by_key(crashes.select("CRASH_ID", "RECEIVED_TS", "CRASH_TS"), ["CRASH_ID"], "RECEIVED_TS")
    per_delay = first.groupBy(
        C.utc_month_start("CRASH_TS").alias("month"), _month_number("CRASH_TS").alias("number"),
        _month_number("RECEIVED_TS").alias("received")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    if as_of is None:
        end = crashes.agg(F.max(_month_number("CRASH_TS"))).first()[0]
        end = 0 if end is None else end + 1
    else:
        end = as_of.year * 12 + as_of.month
    known = per_delay.where((F.col("number") < end) & (F.col("received") < end)).select(
        "month", "n", (F.lit(end - 1) - F.col("number")).alias("age"),
        F.greatest(F.lit(0), F.col("received") - F.col("number")).alias("delay"))
    steps = known.where("age > 0").select("n", "delay", F.explode(F.sequence(F.lit(0), F.col("age") - 1)).alias("d"))
    growth = steps.groupBy("d").agg(F.sum(F.when(F.col("delay") <= F.col("d") + 1, F.col("n"))).alias("later"),
                                    F.sum(F.when(F.col("delay") <= F.col("d"), F.col("n"))).alias("before"))
    step = F.when(F.col("before") > 0, F.col("later") / F.col("before")).otherwise(1.0)
    ahead = growth.select(F.col("d").alias("age"), F.sum(F.log(step)).over(  # one row for each month of history
        Window.orderBy(F.desc("d")).rowsBetween(Window.unboundedPreceding, 0)).alias("ahead"))
    months = known.groupBy("month", "age").agg(F.sum("n").alias("known_count"))
    return months.join(ahead, "age", "left").select(
        "month", "known_count", (F.col("known_count") * F.exp(F.coalesce("ahead", F.lit(0.0)))).alias("expected_count"))


MONTHLY_CRASH_NOWCAST_SQL = """
WITH e AS (SELECT year(max(CRASH_TS)) * 12 + month(max(CRASH_TS)) + 1 AS stop FROM crashes),
k AS (SELECT date_trunc('month', CRASH_TS)::DATE AS month, stop - 1 - (year(CRASH_TS) * 12 + month(CRASH_TS)) AS age,
             greatest(0, date_diff('month', CRASH_TS, RECEIVED_TS)) AS delay
      FROM (SELECT * FROM crashes QUALIFY row_number() OVER (PARTITION BY CRASH_ID ORDER BY RECEIVED_TS) = 1), e
      WHERE year(RECEIVED_TS) * 12 + month(RECEIVED_TS) < stop),
f AS (SELECT d, CASE WHEN count(*) FILTER (WHERE delay <= d) = 0 THEN 1
                ELSE count(*) FILTER (WHERE delay <= d + 1) / count(*) FILTER (WHERE delay <= d) END AS f
      FROM range(0, 2000) r(d) JOIN k ON age >= d + 1 GROUP BY 1),
m AS (SELECT month, age, count(*) AS known_count FROM k GROUP BY 1, 2)
SELECT month, known_count, known_count * coalesce((SELECT product(f) FROM f WHERE d >= age), 1.0) AS expected_count FROM m
"""


# Jobs over a folder of Parquet tables.

def contributing_factor_pairs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return contributing_factor_pairs(CrashTables(spark, source_dir).units)


def nearby_prior_crashes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return nearby_prior_crashes(CrashTables(spark, source_dir).crashes)


def vehicle_crash_history_by_make_job(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = CrashTables(spark, source_dir)
    return vehicle_crash_history_by_make(tables.units, tables.crashes)


def monthly_crash_nowcast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_crash_nowcast(CrashTables(spark, source_dir).crashes)
