"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint has 64 bits; two documents are linked when their fingerprints differ in at
most ``max_bits`` of them, and linked documents form components.

* Equal fingerprints are one node, so a group of copies is one row from the start.
* Fingerprints meet in buckets. The 64 bits are cut into blocks; of ``max_bits`` changed
  bits, at least ``blocks - max_bits`` blocks stay whole, so a pair shares the bucket of one
  such choice of blocks and no link is lost. More fingerprints mean more blocks and so
  narrower buckets, which keeps the work per fingerprint level.
* Many slightly edited copies of one text share a bucket. Large buckets are cut into strips by the members'
  distances to reference fingerprints: linked ones differ by ``max_bits`` at most in each distance, so they share
  a strip or lie in neighbouring ones. Each further reference cuts finer, so no task gets a whole crowd.
* In a bucket, a table holds each fingerprint's distances to many reference fingerprints.
  By the triangle inequality a pair whose distances to any reference differ by over
  ``max_bits`` can't be linked; survivors are verified bit by bit. The search spreads from
  fingerprint to fingerprint over those not reached yet, so it returns the bucket's
  components and never all pairs of a dense group.
"""

from __future__ import annotations

from itertools import combinations
from math import comb, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.tables import read_table
from roadlens.operators.graph import merged_nodes
from roadlens.session import ensure_checkpoint_dir

#: Reference fingerprints of the distance tables, drawn with a fixed seed.
REFERENCES = np.random.default_rng(64).integers(0, 2**64, 24, np.uint64)
#: Fingerprints of a bucket that are searched together; larger ones are cut by their distances to references.
CROWD = 4096
#: Hashes whose bits are counted at a time; bounds memory for very long texts.
COUNTED_AT_ONCE = 1 << 16


def fingerprint_of(text: str, shingle_words: int) -> int:
    """The SimHash of one text as a signed 64-bit integer; zero without words."""
    words = text.encode().lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(x, 42) for x in map(b" ".join, runs)], np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), COUNTED_AT_ONCE):
        part = hashes[start:start + COUNTED_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """SimHash (long) over all shingles of ``shingle_words`` words, repeats included.

    A text with fewer words is one shingle; NULL and texts without words have zero.
    """
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(x.as_py() or "", shingle_words) for x in texts], pa.int64())

    return simhash.asNondeterministic()(text)


def _blocks(fingerprints: int, max_bits: int) -> int:
    """The fewest blocks whose buckets hold, by chance, about one of so many fingerprints."""
    return next((n for n in range(max_bits + 1, 3 * max_bits + 8)
                 if 64 * (n - max_bits) / n >= log2(max(2, fingerprints)) + 1), 3 * max_bits + 8)


def _masks(blocks: int, max_bits: int) -> list[int]:
    """One mask of bits for every choice of blocks that must agree, as signed integers."""
    edges = np.linspace(0, 64, blocks + 1).astype(int)
    parts = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - max_bits)]
    assert len(masks) == comb(blocks, max_bits)
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def components_in_bucket(prints: np.ndarray, max_bits: int) -> list[np.ndarray]:
    """Groups of two or more fingerprints that are linked directly or through others."""
    table = np.bitwise_count(prints[:, None] ^ REFERENCES).astype(np.int8)
    waiting, groups = np.arange(len(prints)), []
    while len(waiting) > 1:
        group, reached = [waiting[0]], 0
        waiting = waiting[1:]
        while reached < len(group) and len(waiting):
            at = group[reached]
            reached += 1
            near = waiting[(np.abs(table[waiting] - table[at]) <= max_bits).all(axis=1)]
            linked = near[np.bitwise_count(prints[near] ^ prints[at]) <= max_bits]
            if len(linked):
                group.extend(linked)
                waiting = np.setdiff1d(waiting, linked, assume_unique=True)
        if len(group) > 1:
            groups.append(prints[np.array(group)])
    return groups


def linked_groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """For distinct values of ``fingerprint``: rows (fingerprint, link), where equal links join them.

    Fingerprints without a neighbour are absent.
    """
    masks = _masks(_blocks(prints.count(), max_bits), max_bits)

    @F.arrow_udf("array<array<long>>")
    def groups(buckets: pa.Array) -> pa.Array:
        return pa.array([[g.view(np.int64).tolist() for g in components_in_bucket(
            x.values.to_numpy(zero_copy_only=False).view(np.uint64), max_bits)] for x in buckets],
            pa.list_(pa.list_(pa.int64())))

    kept_bits = F.explode(F.array(*map(F.lit, masks))).alias("mask")
    placed = prints.select("fingerprint", kept_bits).withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask")))
    # Checkpointed, so that both sides of the join are shuffled and a crowded bucket is split.
    crowds = placed.groupBy("mask", "bits").agg(
        F.count(F.lit(1)).alias("n"), F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high")).where("n > 1").checkpoint()
    members = placed.join(crowds, ["mask", "bits"])
    references = [F.col("low"), F.col("high"), *[F.lit(int(x)) for x in REFERENCES[:2].view(np.int64)]]
    strips = [f"strip{i}" for i in range(len(references))]
    for i, (name, reference) in enumerate(zip(strips, references)):
        strip = F.floor(F.bit_count(F.col("fingerprint").bitwiseXOR(reference)) / (max_bits + 1))
        members = members.withColumn(name, F.explode(F.when(
            F.col("n") > CROWD * 4**i, F.array(strip, strip - 1)).otherwise(F.array(F.lit(0).cast("long")))))
    buckets = members.groupBy("mask", "bits", *strips).agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
    found = buckets.select("mask", *strips, F.explode(groups("members")).alias("group"))
    return found.select(F.xxhash64("mask", *strips, F.array_min("group")).alias("link"),
                        F.explode("group").alias("fingerprint"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Rows (doc_id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest doc_id that can be reached over links, the document's own
    included. Rows with a NULL doc_id take part with their text; a group that has no other
    id has a NULL component. Only doc_id and text are read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")).checkpoint()
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    components = merged_nodes(linked_groups(first.select("fingerprint"), max_bits), "fingerprint", "link")
    labelled = first.join(components, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    smallest = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    # Checkpointed, so that both sides of the join are shuffled and a large group of copies is split.
    named = labelled.join(smallest, "component").select("fingerprint", "component_id").checkpoint()
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first_of_each(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row, that of the smallest doc_id, for each group of near duplicates.

    Rows without a doc_id are kept.
    """
    groups = near_duplicates(docs.where(F.col("doc_id").isNotNull()), shingle_words, max_bits)
    later = groups.where("doc_id > component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near duplicates that it belongs to."""
    groups = near_duplicates(read_table(spark, source_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
