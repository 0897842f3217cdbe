"""De-duplication and version selection.

All rules here are deterministic: the same rows in any order or partitioning give the
same survivors.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.session import ensure_checkpoint_dir


def merge_near_copies(df: DataFrame) -> DataFrame:
    """``df`` with ``_times``: where most rows repeat others near them, identical ones become one row with their number.

    Only one Arrow batch is looked at a time. So a task needs little memory however many different rows it reads,
    and yet a row sent very often is shuffled only a few times. Other copies stay, each with 1.
    """
    schema = T.StructType([*df.schema.fields, T.StructField("_times", T.LongType())])
    if not all(isinstance(field.dataType, T.AtomicType) for field in df.schema.fields):  # Arrow can't group by these
        return df.withColumn("_times", F.lit(1).cast("long"))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *names, row_hash = batch.schema.names
            rows = pa.Table.from_batches([batch]).drop_columns([row_hash])
            if 2 * pc.count_distinct(batch.column(row_hash)).as_py() > len(rows):
                rows = rows.append_column("_times", pa.array(np.ones(len(rows), np.int64)))
            else:
                rows = rows.group_by(names, use_threads=False).aggregate([([], "count_all")])
                rows = rows.select([*names, "count_all"]).rename_columns([*names, "_times"])
            yield from rows.to_batches()

    return df.select("*", F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).alias("_hash")).mapInArrow(merged, schema)


def dedup_rows(df: DataFrame) -> DataFrame:
    """Remove rows identical in every column (NULL equal to NULL).

    The shuffle hashes all columns, so even a crash holding a large share of the rows is
    spread over many tasks, and copies near each other are merged before the shuffle.
    """
    return merge_near_copies(df).drop("_times").repartition(*[F.col(f"`{c}`") for c in df.columns]).dropDuplicates()


def row_identity(df: DataFrame) -> list[Column]:
    """Short columns that are equal for two rows of ``df`` exactly if the rows are identical (NULL equal to NULL).

    These are a SHA-256 digest, ``_row``, and those columns that have no exact text. So copies can be found
    without shuffling and keeping whole rows.
    """
    texts, others = [F.lit("")], []
    for field in df.schema.fields:
        column = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.TimestampType):
            column = F.unix_micros(column)
        elif isinstance(field.dataType, T.DoubleType):
            column = F.when(column == 0, F.lit(0.0)).otherwise(column)  # -0.0 equals 0.0
        elif field.dataType != T.StringType() and not isinstance(field.dataType, (T.IntegralType, T.BooleanType, T.DateType)):
            others.append(column.alias(f"_row_{field.name}"))
            continue
        text = column.cast("string")
        texts.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return [F.unhex(F.sha2(F.concat(*texts), 256)).alias("_row"), *others]


def columns_of_distinct_rows(df: DataFrame, *columns: str) -> DataFrame:
    """The named columns of :func:`dedup_rows`, one row for each different row of ``df``."""
    return df.select(*columns, *row_identity(df)).distinct().select(*columns)


def dedup_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key: the smallest by the remaining columns in table order.

    NULL sorts before any value and strings compare in code-point order. The minimum is an
    associative aggregate, so duplicates are reduced before the shuffle.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.dropDuplicates(keys)
    picked = df.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("_keep"))
    return picked.select(*keys, *[F.col("_keep").getField(c).alias(c) for c in rest]).select(*df.columns)


#: Bits that mark keys in :func:`columns_by_key`: at most 16 MB, however many keys there are.
MARKS = 2**27


def columns_by_key(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The keys and named columns of :func:`dedup_by_key`, without shuffling every row whole.

    Where all rows of a key agree in the named columns, it doesn't matter which row is kept. The other keys
    are marked in a bitmap by their hash, and whole rows are compared for marked keys only. A key that
    shares its mark with another is compared too, which gives the same result.
    """
    keys, mark = list(keys), F.pmod(F.xxhash64(*keys), F.lit(MARKS)) + 1
    versions = df.select(*keys, *columns).distinct()
    disputed = versions.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(mark.alias("_mark"))
    ensure_checkpoint_dir(df.sparkSession)
    marks = (disputed.select("_mark", F.bitmap_bucket_number("_mark").alias("_bucket")).repartition("_bucket")
             .groupBy("_bucket").agg(F.bitmap_construct_agg(F.bitmap_bit_position("_mark")).alias("_bits"))
             .checkpoint())  # read twice below

    def where_marked(rows: DataFrame, marked: bool) -> DataFrame:
        at = F.bitmap_bit_position(mark)
        byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
        found = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
        joined = rows.withColumn("_bucket", F.bitmap_bucket_number(mark)).join(F.broadcast(marks), "_bucket", "left")
        return joined.where(found == marked).select(*rows.columns)

    compared = dedup_by_key(where_marked(df, True), keys).select(*versions.columns)
    return where_marked(versions, False).unionByName(compared)


def _pick_by_order(df: DataFrame, keys: Sequence[str], order_col: str, latest: bool) -> DataFrame:
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != order_col]
    agg = F.max if latest else F.min
    picked = df.groupBy(*keys).agg(agg(F.struct(order_col, *rest)).alias("_keep"))
    return picked.select(*keys, *[F.col("_keep").getField(c).alias(c)
                                  for c in [order_col, *rest]]).select(*df.columns)


def latest_by_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep the row with the largest ``order_col`` per key (remaining columns break ties)."""
    return _pick_by_order(df, keys, order_col, latest=True)


def earliest_by_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep the row with the smallest ``order_col`` per key (remaining columns break ties)."""
    return _pick_by_order(df, keys, order_col, latest=False)


def current_crashes(crashes: DataFrame, *columns: str) -> DataFrame:
    """The current report of every crash: its latest-received row, all columns unchanged.

    Rows that share a crash id and arrival time are copies, so the pick is exact. Naming
    the ``columns`` a query needs keeps the scan pruned to them (plus the key and arrival
    time); with none named every column is kept.
    """
    if columns:
        keep = ["CRASH_ID", "RECEIVED_TS"] + [c for c in columns if c not in ("CRASH_ID", "RECEIVED_TS")]
        crashes = crashes.select(*keep)
    return latest_by_key(crashes, ["CRASH_ID"], "RECEIVED_TS")


def units_by_key(units: DataFrame, *columns: str) -> DataFrame:
    """One deterministic vehicle row per (CRASH_ID, UNIT_NBR), or the key and named ``columns`` of it.

    Columns behind the last named one are left out first: the survivor is the smallest row in
    table order, so they can't change its values.
    """
    keys = ["CRASH_ID", "UNIT_NBR"]
    if not columns:
        return dedup_by_key(units, keys)
    last = max(map(units.columns.index, columns))
    units = units.select([c for i, c in enumerate(units.columns) if i <= last or c in keys])
    return columns_by_key(units, keys, [c for c in columns if c not in keys])


def key_set(df: DataFrame, key: str) -> DataFrame:
    """The distinct values of ``key``, written once, for a join with a table in which one key may
    have very many rows. Spark splits such a key among tasks only when both sides of the join are
    shuffled for it, which an aggregate on the same key would save."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.select(key).distinct().checkpoint()


PERSON_KEY = ("CRASH_ID", "UNIT_NBR", "PRSN_NBR")


def distinct_persons(persons: DataFrame, *columns: str) -> DataFrame:
    """Person rows with identical rows removed, projected to the key and ``columns``.

    In the crash feed, person rows equal in (CRASH_ID, UNIT_NBR, PRSN_NBR) are copies, so
    removing identical rows leaves one row per person key. Taking the distinct key plus
    the needed columns gives exactly those rows while shuffling only those columns,
    instead of every column of the table.
    """
    keep = list(PERSON_KEY) + [c for c in columns if c not in PERSON_KEY]
    return persons.select(*keep).distinct()
