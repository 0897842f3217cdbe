"""From a raw extract to five clean tables that fit together, with every rejected row and its reason."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens import schema as S
from roadlens.operators.dedup import merge_near_copies
from roadlens.plans.sqltext import current_crashes_sql, units_by_key_sql
from roadlens.session import shared_path, stored
from roadlens.sources.tables import CrashTables

#: Why a row is set aside, in the order in which the reasons apply.
REASONS = ("copies", "versions", "no_report", "no_vehicle")
CLEAN = "clean"


class CleanExtract:
    """The result of :func:`clean_extract` in its folder.

    ``table(name)`` is a clean table, so that the reports and any other plan can take a clean extract in place of a
    raw one. ``set_aside(name)`` has the rejected rows with their reason (``_reason``); equal rows are
    stored once, with how many they are (``_times``), so that a row sent a billion times is one row.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _labelled(self, name: str) -> DataFrame:
        try:
            return self.spark.read.parquet(f"{self.folder}/{name}")
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":  # no file: the table was empty
                raise
            return self.spark.createDataFrame([], S.TABLES[name]).withColumns(
                {"_times": F.lit(0).cast("long"), "_reason": F.lit(CLEAN)})

    def table(self, name: str) -> DataFrame:
        return self._labelled(name).where(F.col("_reason") == CLEAN).drop("_reason", "_times")

    def set_aside(self, name: str) -> DataFrame:
        return self._labelled(name).where(F.col("_reason") != CLEAN)

    def summary(self) -> DataFrame:
        """Per table the rows it had, those set aside for each reason, and those left."""
        counts = reduce(DataFrame.unionByName, [
            self._labelled(name).groupBy("_reason").agg(F.sum("_times").alias("n")).withColumn("table_name", F.lit(name))
            for name in S.TABLES])

        def rows(condition: Column, name: str) -> Column:
            return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).alias(name)

        tables = self.spark.createDataFrame([(name,) for name in S.TABLES], "table_name string")
        return tables.join(counts, "table_name", "left").groupBy("table_name").agg(
            rows(F.lit(True), "rows_in"), *[rows(F.col("_reason") == r, r) for r in REASONS],
            rows(F.col("_reason") == CLEAN, "rows_out"))


def _without_copies(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Each different row once, with ``_times``, how often it stands there.

    Rows are shuffled by ``keys`` only, so that versions of a key can be compared without another shuffle.
    """
    return (merge_near_copies(rows).repartition(*[F.col(f"`{c}`") for c in keys])
            .groupBy(*[F.col(f"`{c}`") for c in rows.columns]).agg(F.sum("_times").alias("_times")))


def _mark_versions(rows: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_reason", F.when(place > 1, "versions"))


def _mark_missing(marked: DataFrame, rows: DataFrame, keys: list[str], known: DataFrame, reason: str,
                  exempt: Column) -> DataFrame:
    """Give marked ``rows`` whose keys aren't in ``known`` the reason, unless they have one.

    The missing keys are found and stored first. They are few, as a rule, and then whole rows needn't be shuffled.
    The known keys are many but pack well, so Spark would take them for a small table and broadcast them.
    """
    missing = stored(rows.select(*keys).distinct().join(known.select(*keys).hint("merge"), keys, "left_anti"))
    found = marked.join(missing.withColumn("_missing", F.lit(True)), keys, "left")
    absent = reduce(Column.__or__, [F.col(k).isNull() for k in keys], F.col("_missing").isNotNull())
    return found.withColumn("_reason", F.when(F.col("_reason").isNull() & absent & ~exempt, reason)
                            .otherwise(F.col("_reason"))).drop("_missing")


def clean_extract(tables: CrashTables, folder: str) -> CleanExtract:
    """Write the clean tables and the rows set aside below ``folder``, replacing an earlier result there.

    Identical rows count once. Of each crash the latest report stays, and of each vehicle the row that
    :func:`~roadlens.operators.dedup.units_by_key` picks. Then rows go whose crash has no report, and persons and
    charges that name a vehicle which isn't there. Values don't change, and each table is written in one pass, so a
    rerun after a stop gives the same folders.
    """
    result = CleanExtract(tables.spark, folder)
    never = F.lit(False)
    for name in S.TABLES:
        rows = tables.table(name)
        columns = rows.columns
        keys = {"crashes": ["CRASH_ID"], "units": ["CRASH_ID", "UNIT_NBR"]}.get(name, columns)
        marked = _without_copies(rows, keys)
        if name == "crashes":
            rest = [F.col(c) for c in columns if c not in ("CRASH_ID", "RECEIVED_TS")]
            marked = _mark_versions(marked, keys, [F.desc("RECEIVED_TS"), *rest])
        elif name == "units":
            marked = _mark_versions(marked, keys, [F.asc_nulls_first(c) for c in columns if c not in keys])
        else:
            marked = marked.withColumn("_reason", F.lit(None).cast("string"))
        if name != "crashes":
            marked = _mark_missing(marked, rows, ["CRASH_ID"], result.table("crashes"), "no_report", never)
        if name in ("persons", "charges"):
            marked = _mark_missing(marked, rows, ["CRASH_ID", "UNIT_NBR"], result.table("units"), "no_vehicle",
                                   F.col("UNIT_NBR").isNull())
        first = F.struct(F.coalesce("_reason", F.lit(CLEAN)).alias("_reason"), F.lit(1).cast("long").alias("_times"))
        others = F.struct(F.lit("copies").alias("_reason"), (F.col("_times") - 1).alias("_times"))
        (marked.select(*columns, F.inline(F.when(F.col("_times") > 1, F.array(first, others)).otherwise(F.array(first))))
         .write.mode("overwrite").partitionBy("_reason").parquet(f"{result.folder}/{name}"))
    return result


_COUNTS = """SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_in,
       (SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS copies,
       {versions} AS versions, {no_report} AS no_report, {no_vehicle} AS no_vehicle, {rows_out} AS rows_out"""
_KEPT = {"crashes": "cur", "units": "uk"} | {name: f"(SELECT DISTINCT * FROM {name})" for name in ("persons", "damages", "charges")}
_NO_REPORT = "CRASH_ID NOT IN (SELECT CRASH_ID FROM cur)"
_NO_VEHICLE = "UNIT_NBR IS NOT NULL AND (CRASH_ID, UNIT_NBR) NOT IN (SELECT (CRASH_ID, UNIT_NBR) FROM uk)"


def _counts_sql(name: str) -> str:
    def number(condition: str) -> str:
        return f"(SELECT count(*) FROM {_KEPT[name]} WHERE {condition})"

    named = name in ("persons", "charges")
    versions = f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) - (SELECT count(*) FROM {_KEPT[name]})"
    return _COUNTS.format(
        name=name, versions=versions if name in ("crashes", "units") else 0,
        no_report=0 if name == "crashes" else number(_NO_REPORT),
        no_vehicle=number(f"NOT ({_NO_REPORT}) AND {_NO_VEHICLE}") if named else 0,
        rows_out=number(("true" if name == "crashes" else f"NOT ({_NO_REPORT})") + (f" AND NOT ({_NO_VEHICLE})" if named else "")))


CLEAN_CRASH_EXTRACT_SQL = (f"WITH cur AS MATERIALIZED ({current_crashes_sql()}), uk AS MATERIALIZED ({units_by_key_sql()}) "
                           + " UNION ALL ".join(map(_counts_sql, S.TABLES)))


def clean_crash_extract_job(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Clean the extract in ``source_dir`` (default output: a new folder under the shared folder); rows by outcome."""
    path = folder or shared_path(spark, "clean_extract", uuid.uuid4().hex)
    return clean_extract(CrashTables(spark, source_dir), path).summary()
