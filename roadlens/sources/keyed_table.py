"""A Parquet table that holds one current row per key and is merged batch by batch.

The table is append-only: a merge writes only the rows its batch *changed* (new keys and
better versions), into the folder of its own batch id, sorted by key. The current row of a
key is the one written by the latest batch, since a row is only ever written when it beats
every earlier one. So a merge never rewrites stored data. To find the values it replaces, it
reads earlier rows between its smallest and largest key only: files and row groups outside
that range are skipped by their Parquet statistics, so a batch of recent keys doesn't read
the whole table. Spark chooses the number of files by the size of the changes.

A merge of batch ``b`` reads only batches before ``b`` and replaces only the folder
of batch ``b``. Replaying a batch after a stop therefore
computes and writes exactly the same changes, so a restarted stream neither loses nor
repeats a change. Batch ids must grow with each new batch, as Structured Streaming's
``foreachBatch`` ids do; one table belongs to one stream checkpoint.

Merge rules:

* ``latest`` / ``earliest``: keep the row with the largest / smallest ``order_col``; the
  remaining columns break ties, so the pick is deterministic.
* ``first``: keep the first row seen for a key (for sets of keys).
"""

from __future__ import annotations

from typing import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.operators.dedup import dedup_by_key, earliest_by_key, latest_by_key
from roadlens.session import ensure_checkpoint_dir

BATCH = "_batch"

# Name of the storage layout; state folders carry it so that a layout change never reads
# folders written by another.
LAYOUT = "sorted-v1"


def read_parquet_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet folder at ``path``, or an empty frame of ``schema`` if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace the rows of one batch in a log folder partitioned by batch id (idempotent)."""
    (df.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path))


class KeyedTable:
    """One current row per key in an append-only Parquet folder."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str],
                 keep: str = "latest", order_col: str | None = None):
        if keep not in ("latest", "earliest", "first"):
            raise ValueError(f"unknown merge rule {keep}")
        if keep != "first" and order_col is None:
            raise ValueError("latest/earliest need an order column")
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.keep = keep
        self.order_col = order_col
        self.columns = schema.fieldNames()

    # -- layout ---------------------------------------------------------------------------

    @property
    def storage_schema(self) -> T.StructType:
        return T.StructType([*self.schema.fields, T.StructField(BATCH, T.LongType(), True)])

    def _stored(self) -> DataFrame:
        return read_parquet_or_empty(self.spark, self.path, self.storage_schema)

    @staticmethod
    def _latest_written(stored: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
        """Per key, the row written by the latest batch (the current row)."""
        picked = stored.groupBy(*keys).agg(F.max(F.struct(BATCH, *columns)).alias("_row"))
        return picked.select(*[F.col(f"_row.{c}").alias(c) for c in columns])

    def read(self) -> DataFrame:
        """The current rows."""
        return self._latest_written(self._stored(), self.keys, self.columns)

    # -- merging --------------------------------------------------------------------------

    def _pick(self, batch: DataFrame) -> DataFrame:
        if self.keep == "latest":
            return latest_by_key(batch, self.keys, self.order_col)
        if self.keep == "earliest":
            return earliest_by_key(batch, self.keys, self.order_col)
        return dedup_by_key(batch, self.keys)

    def _rank(self, row: str) -> Column:
        """A struct that orders candidate rows by the merge rule."""
        rest = [c for c in self.columns if c not in self.keys and c != self.order_col]
        first = [self.order_col] if self.order_col else []
        return F.struct(*[F.col(f"{row}.{c}") for c in first + rest])

    def _better(self, new: str, old: str) -> Column:
        """True when the batch row should replace the current one."""
        if self.keep == "first":
            return F.lit(False)
        if self.keep == "latest":
            return self._rank(new) > self._rank(old)
        return self._rank(new) < self._rank(old)

    def merge(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Merge one batch; return the changes ``(keys..., old, new)`` it made.

        ``old`` is NULL for keys the batch inserted. Merging the same batch id again
        returns the same changes and leaves the same table.
        """
        ensure_checkpoint_dir(self.spark)
        data = [F.col(c) for c in self.columns]
        best = self._pick(batch.select(*data)).checkpoint()  # used three times below
        low, high = best.agg(F.min(self.keys[0]), F.max(self.keys[0])).first()
        earlier = (self._stored().filter(F.col(BATCH) < batch_id)
                   .filter(F.col(self.keys[0]).between(F.lit(low), F.lit(high)))
                   .join(best.select(*self.keys), self.keys, "left_semi"))
        current = self._latest_written(earlier, self.keys, self.columns)
        old = current.select(*self.keys, F.struct(*data).alias("old"))
        new = best.select(*self.keys, F.struct(*data).alias("new"))
        changed = F.col("old").isNull() | self._better("new", "old")
        changes = new.join(old, self.keys, "left").filter(changed).select(*self.keys, "old", "new").checkpoint()
        (changes.select("new.*").repartitionByRange(*self.keys).sortWithinPartitions(*self.keys)
         .write.mode("overwrite").parquet(f"{self.path}/{BATCH}={batch_id}"))
        return changes

    def next_batch_id(self) -> int:
        """One more than the largest batch id stored (0 for a new table)."""
        row = self._stored().agg(F.max(BATCH).alias("m")).collect()[0]
        return 0 if row["m"] is None else int(row["m"]) + 1
