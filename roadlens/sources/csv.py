"""CSV import and export for crash-feed deliveries and report results."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Reader and writer options for RFC 4180 files: quotes are doubled inside quoted values,
# values may span lines, and spaces around a value belong to it.
_CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


@dataclass(frozen=True)
class CsvScan:
    """Rows that conformed to the declared schema, and the rows set aside as unparseable."""

    rows: DataFrame
    rejected: DataFrame

    def set_aside(self, path: str) -> int:
        """Write the rejected rows, as the text they came in, to ``path``; return their number."""
        self.rejected.write.mode("overwrite").parquet(path)
        return self.rejected.sparkSession.read.parquet(path).count()


def read_text_columns(spark: SparkSession, path: str) -> DataFrame:
    """All columns as text, found by each file's own header: files may order them differently."""
    reader = spark.read.options(**_CSV_OPTIONS).option("inferSchema", "false")
    files = [unquote(f) for f in spark.read.text(path).inputFiles()]
    with ThreadPoolExecutor(max_workers=8) as pool:  # reads one line of each file
        headers = list(pool.map(lambda f: tuple(reader.csv(f).columns), files))
    alike: dict[tuple[str, ...], list[str]] = {}
    for header, file in zip(headers, files):
        alike.setdefault(header, []).append(file)
    parts = [reader.csv(group) for header, group in sorted(alike.items()) if header]
    if not parts:
        return reader.csv(path)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def scan_csv(spark: SparkSession, path: str, declared: T.StructType | None = None) -> CsvScan:
    """Read CSV files with a header, binding columns by header name and typing them by ``declared``.

    Every field is first read as text, so placeholders such as 'NA' or '1E+17' stay text.
    A declared column absent from the header is NULL. A row whose non-empty field fails to
    convert to its declared type is set aside in ``rejected`` with its raw text.
    Files read together may differ in the order and number of their columns.

    Without ``declared`` the columns keep their header names and Spark infers their types
    (an extra pass over the files); nothing is set aside then.
    """
    if declared is None:
        rows = spark.read.options(**_CSV_OPTIONS).option("inferSchema", "true").csv(path)
        return CsvScan(rows, rows.limit(0))
    raw = read_text_columns(spark, path)
    present = set(raw.columns)
    typed, failures = [], []
    for field in declared.fields:
        if field.name not in present:
            typed.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        src = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            typed.append(src.alias(field.name))
        else:
            conv = src.try_cast(field.dataType)
            typed.append(conv.alias(field.name))
            failures.append(src.isNotNull() & conv.isNull())
    bad = reduce(lambda a, b: a | b, failures) if failures else F.lit(False)
    flagged = raw.withColumn("_bad_row", bad)
    rows = flagged.filter(~F.col("_bad_row")).select(*typed)
    rejected = flagged.filter(F.col("_bad_row")).drop("_bad_row")
    return CsvScan(rows, rejected)


def write_single_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write a result as CSV with a header, replacing the folder.

    With ``single_file`` (for report-sized results) exactly one part file is written: only
    the result rows pass through one task, after a shuffle, so the plan upstream stays
    parallel. Without it every partition writes its own part file, for large results.
    Values with commas, quotes or surrounding spaces are quoted so they read back unchanged;
    an empty result still writes its header line.
    """
    # Sorted by all columns within the one partition, so a rerun writes the same bytes.
    out = df.repartition(1).sortWithinPartitions(*[F.col(f"`{c}`") for c in df.columns]) if single_file else df
    (out.write.mode("overwrite")
        .options(**{k: v for k, v in _CSV_OPTIONS.items() if k not in ("multiLine", "mode")})
        .option("quoteAll", "false")
        .csv(path))


def read_report_csv(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """Read back a report written by :func:`write_single_csv` with its declared types."""
    return scan_csv(spark, path, declared).rows
