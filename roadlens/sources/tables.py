"""Reading the crash-feed tables by column name against their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens import schema as S
from roadlens.sources.csv import CsvScan, scan_csv


def conform(df: DataFrame, declared: T.StructType, keep_extra: bool = True) -> DataFrame:
    """Bind the declared columns by name and type them; a missing column becomes NULL.

    Columns the schema does not declare follow the declared ones unchanged when
    ``keep_extra`` is set, so full-row de-duplication still sees them.
    """
    present = {c: c for c in df.columns}
    cols = []
    for field in declared.fields:
        if field.name in present:
            src = F.col(f"`{field.name}`")
            cols.append(src if df.schema[field.name].dataType == field.dataType
                        else src.cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    if keep_extra:
        declared_names = set(declared.fieldNames())
        cols += [F.col(f"`{c}`") for c in df.columns if c not in declared_names]
    return df.select(*cols)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One crash-feed table stored as Parquet under ``source_dir``, conformed to its schema."""
    return conform(spark.read.parquet(table_path(source_dir, name)), S.TABLES[name])


class CrashTables:
    """The five crash-feed tables of one delivery, each read once and lazily."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    @cached_property
    def crashes(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "crashes")

    @cached_property
    def units(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "units")

    @cached_property
    def persons(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "persons")

    @cached_property
    def damages(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "damages")

    @cached_property
    def charges(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "charges")


class CsvCrashTables:
    """The tables of a delivery that has a folder of CSV files for each."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._scans: dict[str, CsvScan] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._scans:
            self._scans[name] = scan_csv(self.spark, f"{self.source_dir.rstrip('/')}/{name}", S.TABLES[name])
        return self._scans[name].rows

    def set_aside(self, path: str) -> dict[str, int]:
        """Save the rows of the tables read so far that did not parse, below ``path``; their numbers."""
        return {name: scan.set_aside(f"{path}/{name}") for name, scan in sorted(self._scans.items())}
