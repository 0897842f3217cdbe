"""Removing lines that repeat across documents, in a form that can be undone.

A line's key is the line without ASCII white space at both ends and with A-Z lower-cased.
Keys of at least ``min_chars`` characters that two or more documents hold lose all their
lines except in the document with the smallest id.

``LineIndex`` keeps this up to date while documents come and go. Its exact reference table
has one row per key and document; the number of a key's rows is its reference count. Before
it stands a cuckoo filter for each shard of the keys. The keys of a delivery go through the filters,
which remember them and tell which may have been there before, in this delivery or an earlier one. Only
those are counted in the table; most lines are met once and end at the filter. Deleting a document removes its references, and from the filters the keys that
nothing refers to any more; lines it had displaced elsewhere are then kept again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.cuckoo import CuckooFilter
from roadlens.llm.tables import read_table, unused
from roadlens.session import ensure_checkpoint_dir

MIN_CHARS = 10
#: Keys a filter is sized for. The number of shards follows from it, so a filter stays at a megabyte.
KEYS_PER_SHARD = 200_000
#: Keys that go through a filter at a time.
KEYS_AT_ONCE = 1 << 16
_BLANK = b" \t\n\x0b\x0c\r"


def _key(line: bytes, min_chars: int) -> bytes | None:
    """The 128-bit hash of a line's key; None for keys that are too short to be compared."""
    key = line.strip(_BLANK).lower()  # bytes: A-Z only
    if len(key) < min_chars or (len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars):
        return None
    return xxhash.xxh3_128_digest(key)


def line_references(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Rows (key, doc_id), once for each key that a document holds. Rows without an id have none."""
    @F.arrow_udf("array<binary>")
    def keys(texts: pa.Array) -> pa.Array:
        return pa.array([list({k for line in (x.as_py() or "").encode().split(b"\n")
                               if (k := _key(line, min_chars))}) for x in texts], pa.list_(pa.binary()))

    found = docs.where(F.col("doc_id").isNotNull()).select("doc_id", keys("text").alias("keys"))
    return found.select(F.explode("keys").alias("key"), "doc_id")


def _short(keys: pd.Series) -> np.ndarray:
    """The filters' 64-bit form of 128-bit keys."""
    return np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)[:, 0] if len(keys) else np.empty(0, np.uint64)


def _sharded(keys: DataFrame, shards: int) -> DataFrame:
    return keys.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int"))


def _filters(keys: DataFrame, shards: int) -> DataFrame:
    """One row (shard, filter) for each shard of distinct keys."""
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        made = CuckooFilter.of(np.unique(_short(rows["key"])), KEYS_PER_SHARD)
        return pd.DataFrame({"shard": rows["shard"].iloc[:1], "filter": [made.to_bytes()]})

    return _sharded(keys.select("key"), shards).groupBy("shard").applyInPandas(build, "shard int, filter binary")


def _count_in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch's different keys, and whether it has them more than once: a line that every document has stays small."""
    for batch in batches:
        counts = batch["key"].value_counts()
        yield pa.record_batch({"key": counts.field("values"), "often": pa.array(counts.field("counts").to_numpy() > 1)})


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch's references by key, before they are shuffled: the smallest id, their number, and if any is old."""
    for batch in batches:
        keys = pa.Table.from_batches([batch]).group_by("key").aggregate([("doc_id", "min"), ("doc_id", "count"), ("old", "any")])
        keys = keys.select(["key", "doc_id_min", "doc_id_count", "old_any"]).rename_columns(["key", "owner", "documents", "old"])
        yield from keys.to_batches()


def pass_filters(references: DataFrame, filters: DataFrame, shards: int) -> DataFrame:
    """Let a delivery's keys through the filters.

    Returns a row for each shard with its new ``filter`` and how many keys it learned (``learned``), and one for each
    ``key`` that may have been met before; ``fresh`` tells whether the filter learned it just now.
    """
    def meet(stored: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        shard = int((stored if len(stored) else rows)["shard"].iloc[0])
        known = CuckooFilter.from_bytes(stored["filter"].iloc[0]) if len(stored) else CuckooFilter.sized(KEYS_PER_SHARD)
        short = _short(rows["key"])
        met, fresh = [short[rows["often"].to_numpy(bool)]], [short[:0]]
        for at in range(0, len(short), KEYS_AT_ONCE):
            different, times = np.unique(short[at:at + KEYS_AT_ONCE], return_counts=True)
            held = known.holds(different)
            met.append(different[held | (times > 1)])
            fresh.append(different[~held])
            if not known.add(fresh[-1]):
                raise ValueError("a cuckoo filter is too full: build the index anew with fewer KEYS_PER_SHARD")
        learned = np.concatenate(fresh)
        again = rows.loc[np.isin(short, np.concatenate(met)), "key"].drop_duplicates()
        made = pd.DataFrame({"shard": [shard], "filter": [known.to_bytes()], "learned": [len(learned)], "key": [None], "fresh": [None]})
        return pd.concat([made, pd.DataFrame({"shard": shard, "filter": None, "learned": None, "key": again,
                                              "fresh": np.isin(_short(again), learned)})], ignore_index=True)

    keys = references.select("key").mapInArrow(_count_in_batches, "key binary, often boolean")
    return (filters.groupBy("shard").cogroup(_sharded(keys, shards).groupBy("shard"))
            .applyInPandas(meet, "shard int, filter binary, learned long, key binary, fresh boolean"))


def _changed(filters: DataFrame, keys: DataFrame, shards: int, add: bool) -> DataFrame:
    """The filters after distinct keys have been added, or taken out."""
    def change(stored: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if rows.empty:
            return stored
        changed = CuckooFilter.from_bytes(stored["filter"].iloc[0]) if len(stored) else CuckooFilter.sized(KEYS_PER_SHARD)
        short = np.unique(_short(rows["key"]))
        if not add:
            changed.remove(short)
        elif not changed.add(short):
            raise ValueError("a cuckoo filter is too full: build the index anew with fewer KEYS_PER_SHARD")
        shard = stored["shard"].iloc[:1] if len(stored) else rows["shard"].iloc[:1]
        return pd.DataFrame({"shard": shard.to_list(), "filter": [changed.to_bytes()]})

    return (filters.groupBy("shard").cogroup(_sharded(keys, shards).groupBy("shard"))
            .applyInPandas(change, "shard int, filter binary").checkpoint())


def _counted(references: DataFrame) -> DataFrame:
    """Each key's reference count and the smallest id among its documents, written once."""
    return (references.groupBy("key").agg(F.min("doc_id").alias("owner"), F.count("*").alias("documents"))
            .checkpoint())


@dataclass(frozen=True)
class LineIndex:
    """References and filters of a set of documents, and the keys that several of them hold."""

    references: DataFrame  # key, doc_id
    filters: DataFrame  # shard, filter
    repeated: DataFrame  # key, owner: the smallest doc_id among two or more
    shards: int
    keys: int = 0

    @classmethod
    def empty(cls, spark: SparkSession, id_type: str = "long") -> LineIndex:
        ensure_checkpoint_dir(spark)
        return cls(spark.createDataFrame([], f"key binary, doc_id {id_type}"),
                   spark.createDataFrame([], "shard int, filter binary"),
                   spark.createDataFrame([], f"key binary, owner {id_type}"), 0)

    def insert(self, docs: DataFrame, min_chars: int = MIN_CHARS) -> LineIndex:
        """The index with further documents, whose ids must be new."""
        added = line_references(docs, min_chars).checkpoint()
        shards, filters, room = self.shards, self.filters, self.keys + added.count()
        if not shards or room > shards * KEYS_PER_SHARD:
            shards = 1 + 2 * room // KEYS_PER_SHARD
            filters = _filters(self.references.select("key").distinct(), shards)
        passed = pass_filters(added, filters, shards).checkpoint()
        filters = passed.where("filter IS NOT NULL").select("shard", "filter")
        met = passed.where("key IS NOT NULL").select("key", "fresh")
        references = self.references.unionByName(added)
        both = self.references.withColumn("old", F.lit(True)).unionByName(added.withColumn("old", F.lit(False)))
        id_type = added.schema["doc_id"].dataType.simpleString()
        partly = both.mapInArrow(_add_up, f"key binary, owner {id_type}, documents long, old boolean")
        counted = partly.join(met, "key").groupBy("key").agg(
            F.min("owner").alias("owner"), F.sum("documents").alias("documents"), F.bool_or(F.col("old") | F.col("fresh")).alias("held")
        ).checkpoint()
        mistaken = counted.where("NOT held").select("key")  # the filter took them for others and didn't learn them
        if wrong := mistaken.count():
            filters = _changed(filters, mistaken, shards, add=True)
        repeated = (self.repeated.join(counted, "key", "left_anti")
                    .unionByName(counted.where("documents > 1").select("key", "owner")).checkpoint())
        learned = passed.agg(F.coalesce(F.sum("learned"), F.lit(0))).first()[0]
        return LineIndex(references, filters, repeated, shards, self.keys + learned + wrong)

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """The index without the documents whose ids the column doc_id lists."""
        ids = doc_ids.select("doc_id").distinct()
        removed = self.references.join(ids, "doc_id", "left_semi").select("key").distinct().checkpoint()
        references = self.references.join(ids, "doc_id", "left_anti").select("key", "doc_id").checkpoint()
        touched = _counted(references.join(removed, "key", "left_semi"))
        gone = removed.join(touched, "key", "left_anti").checkpoint()
        repeated = (self.repeated.join(removed, "key", "left_anti")
                    .unionByName(touched.where("documents > 1").select("key", "owner")).checkpoint())
        filters = _changed(self.filters, gone, self.shards, add=False)
        return LineIndex(references, filters, repeated, self.shards, self.keys - gone.count())

    def clean(self, docs: DataFrame, min_chars: int = MIN_CHARS, column: str = "_lines") -> DataFrame:
        """``docs`` with ``column``: kept (text), total and dropped (numbers of lines).

        A column of that name is replaced. Dropped are the lines of repeated keys, except in the key's owner. A NULL text counts as
        one empty line and is kept as an empty text; rows without a doc_id keep all lines.
        """
        @F.arrow_udf("struct<kept:string,total:long,dropped:long>")
        def cut(texts: pa.Array, drops: pa.Array) -> pa.Array:
            kind = pa.struct({"kept": pa.string(), "total": pa.int64(), "dropped": pa.int64()})
            parts = [pa.array([_cut(text.as_py() or "", drop.as_py(), min_chars)
                               for text, drop in zip(texts[at:at + 256], drops[at:at + 256])], kind)
                     for at in range(0, max(1, len(texts)), 256)]  # so that few texts are Python strings at a time
            return pa.concat_arrays(parts)

        dropped = unused(docs, "dropped")
        drops = (self.references.join(self.repeated, "key").where("doc_id > owner")
                 .groupBy("doc_id").agg(F.collect_set("key").alias(dropped)))
        return (docs.join(drops, "doc_id", "left")
                .withColumn(column, cut.asNondeterministic()("text", dropped)).drop(dropped))


def _cut(text: str, drop: list[bytes] | None, min_chars: int) -> dict:
    if not drop:
        return {"kept": text, "total": text.count("\n") + 1, "dropped": 0}
    lines, unwanted = text.encode().split(b"\n"), set(drop)
    kept = [line for line in lines if _key(line, min_chars) not in unwanted]
    return {"kept": b"\n".join(kept).decode(), "total": len(lines), "dropped": len(lines) - len(kept)}


def without_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, column: str = "_lines") -> DataFrame:
    """``docs`` with the ``column`` of ``LineIndex.clean``, for a first and only delivery."""
    index = LineIndex.empty(docs.sparkSession, docs.schema["doc_id"].dataType.simpleString())
    return index.insert(docs, min_chars).clean(docs, min_chars, column)


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document once the lines it shares with earlier ones are gone."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    cleaned = without_repeated_lines(docs)
    return cleaned.select(
        "doc_id", F.col("_lines.total").alias("n_lines"), F.col("_lines.dropped").alias("n_dropped"),
        F.sha2("_lines.kept", 256).alias("kept_sha256"))
