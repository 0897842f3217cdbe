"""A stored crash summary that deliveries bring up to date, reworking only the crashes they touch.

The store keeps the rows of every delivery in a folder of its own and, in a keyed table, the summary of each
crash. A summary depends only on which rows there are, not on how often or in what order they came, so
deliveries can come in parts, in any order and again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens import schema as S
from roadlens.plans.crash_analytics import crash_facts
from roadlens.session import ensure_checkpoint_dir, stored
from roadlens.sources.keyed_table import KeyedTable, read_parquet_or_empty


class CrashSummary:
    """The summary and the deliveries behind it, below one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        empty = [spark.createDataFrame([], S.TABLES[name]) for name in S.TABLES]
        self.columns = crash_facts(*empty).columns
        schema = T.StructType([*crash_facts(*empty).schema.fields, T.StructField("revision", T.LongType())])
        self._summary = KeyedTable(spark, f"{self.folder}/summary", schema, ["CRASH_ID"], "latest", "revision")

    def read(self) -> DataFrame:
        """The stored summary: what ``crash_facts`` gives over all deliveries."""
        return self._summary.read().drop("revision")

    def _rows(self, name: str) -> DataFrame:
        return read_parquet_or_empty(self.spark, f"{self.folder}/rows/{name}", S.TABLES[name])

    def apply(self, delivery: str, tables: dict[str, DataFrame]) -> DataFrame:
        """Store a delivery's rows under its name and rework the crashes that any of them belongs to.

        Returns the new summary of each crash for which it is new or differs, after ``change`` ('new' or
        'changed'). Applying a delivery again, for example after a stop, replaces its rows by the same ones
        and finishes what is left to do.
        """
        ensure_checkpoint_dir(self.spark)
        for name, rows in tables.items():
            (rows.select(*S.TABLES[name].fieldNames()).write.mode("overwrite")
             .parquet(f"{self.folder}/rows/{name}/_delivery={delivery}"))
        delivered = [rows.select("CRASH_ID") for rows in tables.values()]
        touched = reduce(DataFrame.unionByName, delivered).distinct().checkpoint()
        low, high = touched.agg(F.min("CRASH_ID"), F.max("CRASH_ID")).first()
        in_range = F.col("CRASH_ID").between(F.lit(low), F.lit(high))  # skips files by their statistics

        def of_touched(rows: DataFrame) -> DataFrame:
            return rows.where(in_range).join(touched, "CRASH_ID", "left_semi")

        facts = F.struct(*self.columns)
        now = crash_facts(*[of_touched(self._rows(name)) for name in S.TABLES], keep=stored)
        now = now.select("CRASH_ID", facts.alias("now"))
        before = of_touched(self.read()).select("CRASH_ID", facts.alias("before"))
        different = now.join(before, "CRASH_ID", "left").where(~F.col("now").eqNullSafe(F.col("before")))
        revision = self._summary.next_batch_id()
        changes = self._summary.merge(different.select("now.*", F.lit(revision).cast("long").alias("revision")), revision)
        change = F.when(F.col("old").isNull(), "new").otherwise("changed").alias("change")
        return changes.select("new.CRASH_ID", change, *[f"new.{c}" for c in self.columns if c != "CRASH_ID"])
