"""Streams that watch the feed itself: halves of a crash that don't arrive, and counties that fall silent.

Both keep what they know in written tables that any order and batching of the input leaves the same, and
rewrite a batch's own partition when it is replayed, so a restart neither loses nor repeats anything.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadlens import schema as S
from roadlens.session import ensure_checkpoint_dir
from roadlens.sources.keyed_table import BATCH, read_parquet_or_empty, write_batch_partition
from roadlens.streaming.jobs import table_location, table_stream, work_dir

# ---------------------------------------------------------------------------------------
# Crash reports and vehicle records that belong together.

MATCHES = "CRASH_ID long, CRASH_TS timestamp, CNTY_ID string, vehicles long, status string, first_seen timestamp"
OPEN = f"{MATCHES}, told boolean, {BATCH} long"


def _current(spark: SparkSession, work: str) -> DataFrame:
    """Every crash as the latest batch that touched it left it."""
    names = [part.split()[0] for part in MATCHES.split(", ")]
    rows = read_parquet_or_empty(spark, f"{work}/crashes", f"{MATCHES}, {BATCH} long")
    latest = rows.groupBy("CRASH_ID").agg(F.max_by(F.struct(*names), BATCH).alias("row"))
    return latest.select("row.*")


def start_report_vehicle_match(spark: SparkSession, reports: str, vehicles: str, work: str,
                               delay: timedelta = timedelta(hours=24), trigger: str | None = None,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Match crash reports with vehicle records while both stream in.

    Spark's stream state holds, per crash, its latest report and its vehicle numbers, however far apart they arrive.
    Each batch writes the crashes that it touched. Crashes that still lack a half ``delay`` after their
    first row are told once in ``<work>/notices``, and again when the half arrives after all. Time is when
    Spark planned the batch, which a replay repeats.
    """
    ensure_checkpoint_dir(spark)
    now = F.current_timestamp()
    left = table_stream(spark, reports, S.CRASHES, max_files_per_trigger).select(
        "CRASH_ID", F.struct("RECEIVED_TS", "CRASH_TS", "CNTY_ID").alias("report"), F.lit(None).cast("int").alias("unit"),
        F.lit(False).alias("vehicle"), now.alias("at"))
    right = table_stream(spark, vehicles, S.UNITS, max_files_per_trigger).select(
        "CRASH_ID", F.lit(None).cast(left.schema["report"].dataType).alias("report"), F.col("UNIT_NBR").alias("unit"),
        F.lit(True).alias("vehicle"), now.alias("at"))
    crashes = left.unionByName(right).groupBy("CRASH_ID").agg(
        F.max("report").alias("report"), F.collect_set("unit").alias("units"), F.bool_or("vehicle").alias("vehicle"),
        F.min("at").alias("first_seen"), F.max("at").alias("last_seen"))
    status = F.when(F.col("report").isNull(), "no_report").when(~F.col("vehicle"), "no_vehicle").otherwise("matched")
    crashes = crashes.select("CRASH_ID", "report.CRASH_TS", "report.CNTY_ID", F.size("units").cast("long").alias("vehicles"),
                             status.alias("status"), "first_seen", "last_seen")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        touched = batch.checkpoint()
        planned = touched.agg(F.max("last_seen")).first()[0]
        touched = touched.drop("last_seen")
        write_batch_partition(touched, f"{work}/crashes", batch_id)
        if planned is None:
            return
        versions = read_parquet_or_empty(spark, f"{work}/open", OPEN).where(F.col(BATCH) < batch_id)
        before = versions.where(F.col(BATCH) == versions.agg(F.max(BATCH)).scalar()).drop(BATCH)
        known = before.select("CRASH_ID", "told")
        changed = touched.join(known, "CRASH_ID", "left").withColumn("told", F.coalesce("told", F.lit(False)))
        waiting = before.join(touched, "CRASH_ID", "left_anti").unionByName(changed.where("status <> 'matched'"))
        due = ~F.col("told") & (F.col("first_seen") <= F.lit(planned - delay))
        waiting = waiting.withColumn("due", due).checkpoint()
        settled = changed.where("told AND status = 'matched'")
        notices = waiting.where("due").drop("due").unionByName(settled).drop("told", "first_seen")
        write_batch_partition(notices.withColumn("told_at", F.lit(planned)), f"{work}/notices", batch_id)
        write_batch_partition(waiting.withColumn("told", F.col("told") | F.col("due")).drop("due"), f"{work}/open", batch_id)

    writer = crashes.writeStream.outputMode("update").foreachBatch(per_batch).option("checkpointLocation", f"{work}/checkpoint")
    return (writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)).start()


def report_vehicle_match_result(spark: SparkSession, work: str) -> DataFrame:
    """Every crash seen so far, with its vehicles and which half it lacks, if any."""
    return _current(spark, work).drop("first_seen")


def run_report_vehicle_match(spark: SparkSession, reports: str, vehicles: str, work: str,
                             delay: timedelta = timedelta(hours=24), max_files_per_trigger: int | None = None) -> DataFrame:
    start_report_vehicle_match(spark, reports, vehicles, work, delay, None, max_files_per_trigger).awaitTermination()
    return report_vehicle_match_result(spark, work)


STREAM_REPORT_VEHICLE_MATCH_SQL = """
WITH c AS (SELECT * FROM crashes QUALIFY row_number() OVER (PARTITION BY CRASH_ID ORDER BY RECEIVED_TS DESC) = 1),
u AS (SELECT CRASH_ID, count(DISTINCT UNIT_NBR) AS vehicles FROM units GROUP BY 1)
SELECT CRASH_ID, CRASH_TS, CNTY_ID, coalesce(vehicles, 0) AS vehicles,
       CASE WHEN c.CRASH_ID IS NULL THEN 'no_report' WHEN u.CRASH_ID IS NULL THEN 'no_vehicle' ELSE 'matched' END AS status
FROM c FULL JOIN u USING (CRASH_ID)
"""


# ---------------------------------------------------------------------------------------
# Counties that stopped reporting.

SILENT_AFTER = timedelta(days=30)
_PERIODS = f"CNTY_ID string, period long, first timestamp, last timestamp, {BATCH} long"
_ALERTS = f"CNTY_ID string, silent_from timestamp, alert_ts timestamp, resumed_ts timestamp, {BATCH} long"


def _micros(span: timedelta) -> int:
    return span // timedelta(microseconds=1)


def _silences(periods: DataFrame, after: timedelta) -> DataFrame:
    """Silences between a county's reports, and after its last one.

    Reports of one period are never further apart than a silence takes, so the first and last of each period
    tell all. Reports that come late only widen or add periods, which shortens, splits or removes silences.
    """
    known = periods.groupBy("CNTY_ID", "period").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    latest = known.agg(F.max("last")).scalar()
    resumed = F.lead("first").over(Window.partitionBy("CNTY_ID").orderBy("period"))

    def later(moment: Column) -> Column:
        return F.timestamp_micros(F.unix_micros(moment) + _micros(after))

    return (known.withColumn("resumed_ts", resumed).where(F.coalesce("resumed_ts", latest) > later(F.col("last")))
            .select("CNTY_ID", F.col("last").alias("silent_from"), later(F.col("last")).alias("alert_ts"), "resumed_ts"))


def start_silent_counties(spark: SparkSession, location: str, work: str, after: timedelta = SILENT_AFTER,
                          trigger: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Watch for counties that send no report for longer than ``after``, in the feed's own time.

    A batch writes, per county and period, the first and last report it has: one small row, whatever a county's share
    of the feed. New silences are appended to ``<work>/alerts`` as soon as any county's report shows that the time
    has passed.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        period = F.floor(F.unix_micros("RECEIVED_TS") / _micros(after))
        write_batch_partition(batch.where("RECEIVED_TS IS NOT NULL").groupBy("CNTY_ID", period.alias("period")).agg(
            F.min("RECEIVED_TS").alias("first"), F.max("RECEIVED_TS").alias("last")), f"{work}/periods", batch_id)
        silences = _silences(read_parquet_or_empty(spark, f"{work}/periods", _PERIODS).where(F.col(BATCH) <= batch_id), after)
        told = read_parquet_or_empty(spark, f"{work}/alerts", _ALERTS).where(F.col(BATCH) < batch_id)
        same = silences["CNTY_ID"].eqNullSafe(told["CNTY_ID"]) & (silences["silent_from"] == told["silent_from"])
        write_batch_partition(silences.join(told, same, "left_anti"), f"{work}/alerts", batch_id)

    stream = table_stream(spark, location, S.CRASHES, max_files_per_trigger).select("CNTY_ID", "RECEIVED_TS")
    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", f"{work}/checkpoint")
    return (writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)).start()


def silent_counties_result(spark: SparkSession, work: str, after: timedelta = SILENT_AFTER) -> DataFrame:
    """All silences as they stand by the reports so far."""
    return _silences(read_parquet_or_empty(spark, f"{work}/periods", _PERIODS), after)


def run_silent_counties(spark: SparkSession, location: str, work: str, after: timedelta = SILENT_AFTER,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    start_silent_counties(spark, location, work, after, None, max_files_per_trigger).awaitTermination()
    return silent_counties_result(spark, work, after)


STREAM_SILENT_COUNTIES_SQL = """
WITH r AS (SELECT DISTINCT CNTY_ID, RECEIVED_TS FROM crashes),
n AS (SELECT *, lead(RECEIVED_TS) OVER (PARTITION BY CNTY_ID ORDER BY RECEIVED_TS) AS resumed_ts FROM r)
SELECT CNTY_ID, RECEIVED_TS AS silent_from, RECEIVED_TS + INTERVAL 720 HOUR AS alert_ts, resumed_ts FROM n
WHERE coalesce(resumed_ts, (SELECT max(RECEIVED_TS) FROM r)) > RECEIVED_TS + INTERVAL 720 HOUR
"""


# ---------------------------------------------------------------------------------------
# Jobs over a folder of Parquet tables.

def stream_report_vehicle_match_job(spark: SparkSession, source_dir: str) -> DataFrame:
    work = work_dir(spark, "report_vehicle_match", source_dir, "crashes", lookup="units")
    return run_report_vehicle_match(spark, table_location(source_dir, "crashes"), table_location(source_dir, "units"), work)


def stream_silent_counties_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_silent_counties(spark, table_location(source_dir, "crashes"),
                               work_dir(spark, "silent_counties", source_dir, "crashes"))
