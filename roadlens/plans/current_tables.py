"""Batch maintenance of the current-crash table.

Each load of crash reports is merged into a written table that keeps, per crash, the
report with the latest RECEIVED_TS: new crashes are inserted, a crash is replaced only by
a later report, and reloading a batch already merged changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens import schema as S
from roadlens.plans.sqltext import CUR_SQL
from roadlens.session import shared_path, source_tag
from roadlens.sources.keyed_table import LAYOUT, KeyedTable
from roadlens.sources.tables import CrashTables


def current_crash_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, S.CRASHES, ["CRASH_ID"], "latest", "RECEIVED_TS")


def crash_report_upsert(spark: SparkSession, reports: DataFrame, table_path: str) -> DataFrame:
    """Merge a load of crash reports into the current-crash table and return the table."""
    table = current_crash_table(spark, table_path)
    table.merge(reports.select(*S.CRASHES.fieldNames()), table.next_batch_id())
    return table.read()


CRASH_REPORT_UPSERT_SQL = CUR_SQL


def crash_report_upsert_job(spark: SparkSession, source_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the crash table of ``source_dir`` into the current-crash table (default: shared folder)."""
    path = table_path or shared_path(spark, "current_crashes", LAYOUT, source_tag(source_dir))
    return crash_report_upsert(spark, CrashTables(spark, source_dir).crashes, path)
