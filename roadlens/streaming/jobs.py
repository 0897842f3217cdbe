"""Structured Streaming jobs over the crash feed.

Every job reads its table as a file stream (any order, any batching), processes each
micro-batch with ``foreachBatch`` and keeps its state in written tables under a work
folder, next to the stream's checkpoint. The result is exact once every row has arrived,
whatever the order and batching, and a restart from the checkpoint neither loses nor
repeats rows:

* per-key state lives in a :class:`~roadlens.sources.keyed_table.KeyedTable`, whose
  merge is idempotent per batch id;
* counts are kept as a log of signed changes per batch (a crash moving from one county
  or day to another adds -1 there and +1 here), each batch's partition being replaced
  on replay; the current counts are the sums of the log (the county job also writes
  each batch's full totals as a version of its result table).

Each job has three entry points. ``start_*`` takes a stream location (a folder, or a glob
naming the files) and a work folder and starts the stream: until the available files are
processed, or continuously with a processing-time ``trigger`` such as '1 minute'.
``*_result`` reads the job's current result from the work folder. ``run_*`` starts the
stream for the available files, waits, and returns the result; ``*_job`` functions do
that over a folder of Parquet tables.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadlens import schema as S
from roadlens.functions import calendar as C
from roadlens.functions import predicates as P
from roadlens.operators.dedup import current_crashes
from roadlens.session import ensure_checkpoint_dir, shared_path, source_tag
from roadlens.sources.keyed_table import LAYOUT, KeyedTable, read_parquet_or_empty, write_batch_partition
from roadlens.sources.tables import conform, read_table

_MICROS_PER_DAY = 86_400_000_000


def table_stream(spark: SparkSession, location: str, declared: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet rows conformed to the declared schema."""
    reader = spark.readStream.schema(declared)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return conform(reader.parquet(location), declared, keep_extra=False)


def _start(stream: DataFrame, per_batch, checkpoint: str, trigger: str | None) -> StreamingQuery:
    """Start a foreachBatch stream: until the available input is processed when ``trigger``
    is None, else continuously with that processing-time interval (for example '1 minute')."""
    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def _schema_of(names: list[str], declared: T.StructType) -> T.StructType:
    return T.StructType([declared[n] for n in names])


# ---------------------------------------------------------------------------------------
# Current-crash table.

def _current_table(spark: SparkSession, work: str) -> KeyedTable:
    return KeyedTable(spark, f"{work}/current", S.CRASHES, ["CRASH_ID"], "latest", "RECEIVED_TS")


def start_crash_upsert(spark: SparkSession, location: str, work: str, trigger: str | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Upsert crash reports into a current-crash table: latest RECEIVED_TS per crash wins."""
    table = _current_table(spark, work)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id)

    return _start(table_stream(spark, location, S.CRASHES, max_files_per_trigger), per_batch,
                  f"{work}/checkpoint", trigger)


def crash_upsert_result(spark: SparkSession, work: str) -> DataFrame:
    """The current-crash table."""
    return _current_table(spark, work).read()


# ---------------------------------------------------------------------------------------
# Running crash count per county.

_COUNTY_STATE = _schema_of(["CRASH_ID", "RECEIVED_TS", "CNTY_ID"], S.CRASHES)


def _signed_changes(changes: DataFrame, key_of) -> DataFrame:
    """-1 for the old group of every changed key, +1 for the new one."""
    minus = changes.filter(F.col("old").isNotNull()).select(*key_of("old"), F.lit(-1).alias("delta"))
    plus = changes.select(*key_of("new"), F.lit(1).alias("delta"))
    return minus.unionByName(plus)


_COUNTY_RESULT = T.StructType([T.StructField("CNTY_ID", T.StringType()),
                               T.StructField("crash_count", T.LongType()), T.StructField("_batch", T.LongType())])


def _latest_partition(versions: DataFrame) -> DataFrame:
    """The rows of the latest batch partition of a versioned result table."""
    return versions.filter(F.col("_batch") == versions.agg(F.max("_batch")).scalar()).drop("_batch")


def start_county_counts(spark: SparkSession, location: str, work: str, trigger: str | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Crashes per county, a crash belonging to the county of its latest-received report.

    Each batch logs its signed changes per county and writes the updated county totals
    (one row per county) as its own version of the result table, built from the
    previous version; a replayed batch rebuilds the same version.
    """
    state = KeyedTable(spark, f"{work}/crash_county", _COUNTY_STATE, ["CRASH_ID"], "latest", "RECEIVED_TS")
    result = f"{work}/county_counts"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        changes = state.merge(batch.select(*_COUNTY_STATE.fieldNames()), batch_id)
        deltas = _signed_changes(changes, lambda s: [F.col(f"{s}.CNTY_ID").alias("CNTY_ID")])
        deltas = deltas.groupBy("CNTY_ID").agg(F.sum("delta").cast("long").alias("delta"))
        write_batch_partition(deltas, f"{work}/county_changes", batch_id)
        before = _latest_partition(read_parquet_or_empty(spark, result, _COUNTY_RESULT)
                                   .filter(F.col("_batch") < batch_id))
        totals = (before.select("CNTY_ID", F.col("crash_count").alias("delta")).unionByName(deltas)
                  .groupBy("CNTY_ID").agg(F.sum("delta").cast("long").alias("crash_count"))
                  .filter(F.col("crash_count") > 0))
        write_batch_partition(totals, result, batch_id)

    return _start(table_stream(spark, location, S.CRASHES, max_files_per_trigger), per_batch,
                  f"{work}/checkpoint", trigger)


def county_counts_result(spark: SparkSession, work: str) -> DataFrame:
    """The current county totals: the latest version of the result table."""
    return _latest_partition(read_parquet_or_empty(spark, f"{work}/county_counts", _COUNTY_RESULT))


# ---------------------------------------------------------------------------------------
# Daily counts split into on-time and late reports.

_FIRST_STATE = _schema_of(["CRASH_ID", "RECEIVED_TS", "CRASH_TS"], S.CRASHES)
_DAILY_LOG = T.StructType([T.StructField("day", T.DateType()), T.StructField("late", T.BooleanType()),
                           T.StructField("delta", T.LongType()), T.StructField("_batch", T.LongType())])


def start_daily_counts_with_late(spark: SparkSession, location: str, work: str, late_days: int = 7,
                                 trigger: str | None = None,
                                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Crashes per UTC day of their earliest-received report, split by whether it came late.

    Each batch logs the days it changed (the updated days are emitted as late reports arrive).
    """
    state = KeyedTable(spark, f"{work}/first_report", _FIRST_STATE, ["CRASH_ID"], "earliest", "RECEIVED_TS")

    def group(s: str):
        late = (F.unix_micros(F.col(f"{s}.RECEIVED_TS")) - F.unix_micros(F.col(f"{s}.CRASH_TS"))
                > late_days * _MICROS_PER_DAY)
        return [C.utc_date(F.col(f"{s}.CRASH_TS")).alias("day"), F.coalesce(late, F.lit(False)).alias("late")]

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        changes = state.merge(batch.select(*_FIRST_STATE.fieldNames()), batch_id)
        deltas = _signed_changes(changes, group)
        write_batch_partition(deltas.groupBy("day", "late").agg(F.sum("delta").cast("long").alias("delta")),
                              f"{work}/day_changes", batch_id)

    return _start(table_stream(spark, location, S.CRASHES, max_files_per_trigger), per_batch,
                  f"{work}/checkpoint", trigger)


def daily_counts_with_late_result(spark: SparkSession, work: str) -> DataFrame:
    """Current crashes per day with their on-time and late split."""
    days = read_parquet_or_empty(spark, f"{work}/day_changes", _DAILY_LOG).groupBy("day").agg(
        F.sum("delta").cast("long").alias("crashes"),
        F.coalesce(F.sum(F.when(~F.col("late"), F.col("delta"))), F.lit(0)).cast("long").alias("on_time"),
        F.coalesce(F.sum(F.when(F.col("late"), F.col("delta"))), F.lit(0)).cast("long").alias("late"))
    return days.filter(F.col("crashes") > 0)


# ---------------------------------------------------------------------------------------
# Fatal-crash alerts.

_ALERT_STATE = _schema_of(["CRASH_ID", "RECEIVED_TS", "CNTY_ID"], S.CRASHES)


def _fatal_table(spark: SparkSession, work: str) -> KeyedTable:
    return KeyedTable(spark, f"{work}/fatal", _ALERT_STATE, ["CRASH_ID"], "earliest", "RECEIVED_TS")


def start_fatal_alerts(spark: SparkSession, location: str, work: str, trigger: str | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """One alert per crash the first time a report of it says fatal.

    Each alert is appended once to ``<work>/alerts`` (the alert sink).
    """
    state = _fatal_table(spark, work)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        fatal = batch.filter(F.col("CRASH_SEV_ID") == S.FATAL_SEVERITY).select(*_ALERT_STATE.fieldNames())
        changes = state.merge(fatal, batch_id)
        alerts = changes.filter(F.col("old").isNull()).select(
            "CRASH_ID", F.col("new.RECEIVED_TS").alias("alert_ts"), F.col("new.CNTY_ID").alias("CNTY_ID"))
        write_batch_partition(alerts, f"{work}/alerts", batch_id)

    return _start(table_stream(spark, location, S.CRASHES, max_files_per_trigger), per_batch,
                  f"{work}/checkpoint", trigger)


def fatal_alerts_result(spark: SparkSession, work: str) -> DataFrame:
    """Per alerted crash, the earliest RECEIVED_TS among its fatal reports and that report's
    county; a fatal report arriving out of order still corrects it."""
    return _fatal_table(spark, work).read().select("CRASH_ID", F.col("RECEIVED_TS").alias("alert_ts"), "CNTY_ID")


# ---------------------------------------------------------------------------------------
# Re-sent unit rows.

def start_units_dedup(spark: SparkSession, location: str, work: str, trigger: str | None = None,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each distinct unit row once to a Parquet table (Spark's streaming de-duplication).

    The de-duplication state holds one entry per distinct row; the file sink commits each
    batch exactly once, so a restart neither loses nor repeats rows.
    """
    stream = table_stream(spark, location, S.UNITS, max_files_per_trigger).dropDuplicates()
    writer = (stream.writeStream.format("parquet").option("path", f"{work}/distinct_units")
              .option("checkpointLocation", f"{work}/checkpoint").outputMode("append"))
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def units_dedup_result(spark: SparkSession, work: str) -> DataFrame:
    """The distinct unit rows written so far."""
    return read_parquet_or_empty(spark, f"{work}/distinct_units", S.UNITS)


# ---------------------------------------------------------------------------------------
# Hit-and-run vehicles per crash hour.

_HNR_UNIT = T.StructType([T.StructField("CRASH_ID", T.LongType()), T.StructField("UNIT_NBR", T.IntegerType()),
                          T.StructField("window_start", T.TimestampType())])
_HNR_CRASH = T.StructType([T.StructField("CRASH_ID", T.LongType()),
                           T.StructField("window_start", T.TimestampType())])
_HNR_LOG = T.StructType([T.StructField("window_start", T.TimestampType()),
                         T.StructField("hnr_units", T.LongType()), T.StructField("crashes", T.LongType()),
                         T.StructField("_batch", T.LongType())])


def start_hourly_hit_and_run(spark: SparkSession, location: str, crashes: DataFrame, work: str,
                             trigger: str | None = None,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Hit-and-run vehicles and crashes per UTC hour of crash time.

    Unit rows stream in; ``crashes`` is the lookup (each crash's latest report). Vehicles
    and crashes are counted once each however often their rows arrive.
    """
    # The lookup is reduced and written once per start, not recomputed in every micro-batch.
    ensure_checkpoint_dir(spark)
    lookup = current_crashes(crashes, "CRASH_TS").select(
        "CRASH_ID", C.utc_hour_start("CRASH_TS").alias("window_start")).checkpoint(eager=True)
    unit_set = KeyedTable(spark, f"{work}/hnr_units", _HNR_UNIT, ["CRASH_ID", "UNIT_NBR"], "first")
    crash_set = KeyedTable(spark, f"{work}/hnr_crashes", _HNR_CRASH, ["CRASH_ID"], "first")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        hnr = (batch.filter(F.col("VEH_HNR_FL") == "Y").select("CRASH_ID", "UNIT_NBR").distinct()
               .join(lookup, "CRASH_ID", "inner"))
        new_units = unit_set.merge(hnr, batch_id).filter(F.col("old").isNull())
        new_crashes = crash_set.merge(hnr.select("CRASH_ID", "window_start"), batch_id).filter(
            F.col("old").isNull())
        u = new_units.groupBy(F.col("new.window_start").alias("window_start")).agg(
            F.count(F.lit(1)).alias("hnr_units"), F.lit(0).cast("long").alias("crashes"))
        c = new_crashes.groupBy(F.col("new.window_start").alias("window_start")).agg(
            F.lit(0).cast("long").alias("hnr_units"), F.count(F.lit(1)).alias("crashes"))
        write_batch_partition(u.unionByName(c), f"{work}/window_changes", batch_id)

    return _start(table_stream(spark, location, S.UNITS, max_files_per_trigger), per_batch,
                  f"{work}/checkpoint", trigger)


def hourly_hit_and_run_result(spark: SparkSession, work: str) -> DataFrame:
    """Hit-and-run vehicles and crashes per hour window, from the logged changes."""
    return read_parquet_or_empty(spark, f"{work}/window_changes", _HNR_LOG).groupBy("window_start").agg(
        F.sum("hnr_units").cast("long").alias("hnr_units"), F.sum("crashes").cast("long").alias("crashes"))


# ---------------------------------------------------------------------------------------
# Alcohol crash feed.

_ALC_UNIT = _schema_of(["CRASH_ID", "UNIT_NBR"], S.UNITS)
_ALC_CRASH = _schema_of(["CRASH_ID"], S.UNITS)


def _alcohol_units(spark: SparkSession, work: str) -> KeyedTable:
    return KeyedTable(spark, f"{work}/alcohol_units", _ALC_UNIT, ["CRASH_ID", "UNIT_NBR"], "first")


def start_alcohol_crash_feed(spark: SparkSession, location: str, work: str, trigger: str | None = None,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Crashes enter the feed (``<work>/feed``) once, with their first alcohol-involved unit row."""
    unit_set = _alcohol_units(spark, work)
    crash_set = KeyedTable(spark, f"{work}/alcohol_crashes", _ALC_CRASH, ["CRASH_ID"], "first")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(P.alcohol_unit()).select("CRASH_ID", "UNIT_NBR")
        unit_set.merge(rows, batch_id)
        entered = crash_set.merge(rows.select("CRASH_ID"), batch_id).filter(F.col("old").isNull())
        write_batch_partition(entered.select("CRASH_ID"), f"{work}/feed", batch_id)

    return _start(table_stream(spark, location, S.UNITS, max_files_per_trigger), per_batch,
                  f"{work}/checkpoint", trigger)


def alcohol_crash_feed_result(spark: SparkSession, work: str) -> DataFrame:
    """Per fed crash, the distinct units with alcohol factors seen so far."""
    return _alcohol_units(spark, work).read().groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("alcohol_units"))


# ---------------------------------------------------------------------------------------
# Process what is available, then return the result.

def run_crash_upsert(spark: SparkSession, location: str, work: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    start_crash_upsert(spark, location, work, None, max_files_per_trigger).awaitTermination()
    return crash_upsert_result(spark, work)


def run_county_counts(spark: SparkSession, location: str, work: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    start_county_counts(spark, location, work, None, max_files_per_trigger).awaitTermination()
    return county_counts_result(spark, work)


def run_daily_counts_with_late(spark: SparkSession, location: str, work: str, late_days: int = 7,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    start_daily_counts_with_late(spark, location, work, late_days, None, max_files_per_trigger).awaitTermination()
    return daily_counts_with_late_result(spark, work)


def run_fatal_alerts(spark: SparkSession, location: str, work: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    start_fatal_alerts(spark, location, work, None, max_files_per_trigger).awaitTermination()
    return fatal_alerts_result(spark, work)


def run_units_dedup(spark: SparkSession, location: str, work: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    start_units_dedup(spark, location, work, None, max_files_per_trigger).awaitTermination()
    return units_dedup_result(spark, work)


def run_hourly_hit_and_run(spark: SparkSession, location: str, crashes: DataFrame, work: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    start_hourly_hit_and_run(spark, location, crashes, work, None, max_files_per_trigger).awaitTermination()
    return hourly_hit_and_run_result(spark, work)


def run_alcohol_crash_feed(spark: SparkSession, location: str, work: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    start_alcohol_crash_feed(spark, location, work, None, max_files_per_trigger).awaitTermination()
    return alcohol_crash_feed_result(spark, work)


# ---------------------------------------------------------------------------------------
# Jobs over a folder of Parquet tables.

def table_location(source_dir: str, name: str) -> str:
    """A stream location for one table stored as ``<name>.parquet`` (a file or a folder).

    The one-letter character class makes it a glob, which the file stream source accepts
    for single files too; it matches exactly that name.
    """
    return f"{source_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def work_dir(spark: SparkSession, job: str, source_dir: str, table: str, lookup: str | None = None) -> str:
    """The job's state and result folder under the shared folder, one per source.

    A stream reads each file once, so its state holds only while the files it has read stay as they
    are. Their lengths and times are written down: a run resumes when files of ``table`` were only
    added, and starts afresh in a new folder when one was replaced or removed, or when anything in
    ``lookup``, a table that is joined as it is at the start, has changed.
    """
    base = shared_path(spark, "streams", LAYOUT, job, source_tag(source_dir))

    def files(name: str) -> DataFrame:
        found = spark.read.format("binaryFile").load(table_location(source_dir, name))
        return found.select("path", "length", "modificationTime")

    ensure_checkpoint_dir(spark)
    now = files(table).withColumn("lookup", F.lit(False))
    if lookup:
        now = now.unionByName(files(lookup).withColumn("lookup", F.lit(True)))
    now = now.checkpoint()
    try:
        seen = spark.read.parquet(f"{base}/read_files")
        number = seen.agg(F.max("run")).first()[0]
    except AnalysisException:  # the first run over this source
        number = 0
    else:
        seen = seen.where(F.col("run") == number).drop("run").distinct()
        unchanged = seen.exceptAll(now).isEmpty() and now.where("lookup").exceptAll(seen.where("lookup")).isEmpty()
        if not unchanged:
            number += 1
        else:
            now = now.exceptAll(seen)
    now.withColumn("run", F.lit(number)).write.mode("append").parquet(f"{base}/read_files")
    return f"{base}/{number}"


def stream_crash_upsert_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_crash_upsert(spark, table_location(source_dir, "crashes"),
                            work_dir(spark, "crash_upsert", source_dir, "crashes"))


def stream_county_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_county_counts(spark, table_location(source_dir, "crashes"),
                             work_dir(spark, "county_counts", source_dir, "crashes"))


def stream_daily_counts_with_late_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_daily_counts_with_late(spark, table_location(source_dir, "crashes"),
                                      work_dir(spark, "daily_counts", source_dir, "crashes"))


def stream_fatal_alerts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_fatal_alerts(spark, table_location(source_dir, "crashes"),
                            work_dir(spark, "fatal_alerts", source_dir, "crashes"))


def stream_units_dedup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_units_dedup(spark, table_location(source_dir, "units"),
                           work_dir(spark, "units_dedup", source_dir, "units"))


def stream_hourly_hit_and_run_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_hourly_hit_and_run(spark, table_location(source_dir, "units"),
                                  read_table(spark, source_dir, "crashes"),
                                  work_dir(spark, "hourly_hit_and_run", source_dir, "units", lookup="crashes"))


def stream_alcohol_crash_feed_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_alcohol_crash_feed(spark, table_location(source_dir, "units"),
                                  work_dir(spark, "alcohol_feed", source_dir, "units"))


# ---------------------------------------------------------------------------------------
# The final results stated in SQL over the whole tables.

STREAM_CRASH_UPSERT_SQL = ("SELECT * FROM crashes "
                           "QUALIFY row_number() OVER (PARTITION BY CRASH_ID ORDER BY RECEIVED_TS DESC) = 1")

STREAM_COUNTY_COUNTS_SQL = f"""
SELECT CNTY_ID, CAST(count(*) AS BIGINT) AS crash_count FROM ({STREAM_CRASH_UPSERT_SQL}) GROUP BY 1
"""

STREAM_DAILY_COUNTS_WITH_LATE_SQL = """
WITH f AS (SELECT * FROM crashes QUALIFY row_number() OVER (PARTITION BY CRASH_ID ORDER BY RECEIVED_TS) = 1),
g AS (SELECT CAST(CRASH_TS AS DATE) AS day,
             epoch_us(RECEIVED_TS) - epoch_us(CRASH_TS) > 7 * 86400000000 AS late FROM f)
SELECT day, CAST(count(*) AS BIGINT) AS crashes, CAST(count(*) FILTER (WHERE NOT late) AS BIGINT) AS on_time,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late
FROM g GROUP BY 1
"""

STREAM_FATAL_ALERTS_SQL = """
SELECT CRASH_ID, RECEIVED_TS AS alert_ts, CNTY_ID FROM crashes WHERE CRASH_SEV_ID = 'K - FATAL INJURY'
QUALIFY row_number() OVER (PARTITION BY CRASH_ID ORDER BY RECEIVED_TS) = 1
"""

STREAM_UNITS_DEDUP_SQL = "SELECT DISTINCT * FROM units"

STREAM_HOURLY_HIT_AND_RUN_SQL = f"""
WITH cur AS ({STREAM_CRASH_UPSERT_SQL}),
h AS (SELECT u.CRASH_ID, u.UNIT_NBR, date_trunc('hour', cur.CRASH_TS) AS window_start
      FROM units u JOIN cur USING (CRASH_ID) WHERE u.VEH_HNR_FL = 'Y')
SELECT window_start, CAST(count(DISTINCT (CRASH_ID, UNIT_NBR)) AS BIGINT) AS hnr_units,
       CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS crashes
FROM h GROUP BY 1
"""


def _alcohol_sql() -> str:
    from roadlens.plans.sqltext import ALCOHOL_UNIT_SQL
    return f"""
SELECT CRASH_ID, CAST(count(DISTINCT UNIT_NBR) AS BIGINT) AS alcohol_units FROM units
WHERE {ALCOHOL_UNIT_SQL} GROUP BY 1
"""


STREAM_ALCOHOL_CRASH_FEED_SQL = _alcohol_sql()
