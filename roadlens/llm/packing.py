"""Packing token ids into fixed-length rows for training.

Documents are cut into pieces of at most one row, without loss, and the pieces are packed best
fit decreasing: the longest piece first, each into the row with the least room that still
takes it. That row is found in a segment tree over the amounts of free room. Rows are filled
within pools of bounded size, so packing needs one pass and no shuffle.

A packed row is a line of the id matrix (little-endian 16- or 32-bit integers) with the cumulative
lengths of its segments, as attention kernels take them, and the places where position ids
start again from zero. ``segments`` says which part of which document each segment is.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.bpe import SPLIT_PATTERN, codec, read_vocabulary
from roadlens.llm.tables import read_table

ROW_TOKENS = 2048
#: Tokens that are packed together; bounds a task's memory.
POOL_TOKENS = 4_000_000
#: Texts from this length on are encoded by halves, which has no limit on runs of one character.
LONG_TEXT = 1_000_000


class RoomTree:
    """A segment tree over free room from 0 to ``most``, with the open rows of each amount at its leaves."""

    def __init__(self, most: int):
        self.size = 1 << most.bit_length()
        self.filled = bytearray(2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def put(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        at = room + self.size
        while at and not self.filled[at]:
            self.filled[at] = 1
            at //= 2

    def take(self, needed: int) -> tuple[int, int] | None:
        """An open row with the least room of at least ``needed``, and that room."""
        at = needed + self.size
        while not self.filled[at]:
            while at & 1:  # a right child: what lies right of it hangs on a higher node
                at //= 2
            if not at:
                return None
            at += 1
            if at & (at - 1) == 0:
                return None  # the level's last node has been passed
        while at < self.size:
            at = 2 * at if self.filled[2 * at] else 2 * at + 1
        room = at - self.size
        row = self.rows[room].pop()
        if not self.rows[room]:
            self.filled[at] = 0
            while at > 1 and not (self.filled[at] or self.filled[at ^ 1]):
                at //= 2
                self.filled[at] = 0
        return row, room


def best_fit_decreasing(sizes: list[int], row_size: int) -> list[list[int]]:
    """The numbers of the pieces that go into each row. No size may exceed ``row_size``."""
    rows: list[list[int]] = []
    tree = RoomTree(row_size)
    for piece in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        row, room = tree.take(sizes[piece]) or (len(rows), row_size)
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        if room > sizes[piece]:
            tree.put(row, room - sizes[piece])
    return rows


def pack(docs: DataFrame, end_token: int, row_tokens: int = ROW_TOKENS) -> DataFrame:
    """Packed rows of the columns doc_id and token_ids (array<int>).

    ``end_token`` follows each document and fills the rest of a row. Documents whose ids are NULL
    or empty have no place in any row. Each row of the result has:
    input_ids (binary, ``row_tokens`` ids), segment_ends (cumulative lengths from 0 on, without the
    filling), position_resets, and segments (doc_id, start in the document, length).
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    width = np.dtype("<u2") if end_token < 1 << 16 else np.dtype("<u4")

    def packed(pool: list[tuple[object, int, np.ndarray]]) -> pa.RecordBatch:
        made: dict[str, list] = {"input_ids": [], "segment_ends": [], "position_resets": [], "segments": []}
        for row in best_fit_decreasing([len(ids) for _, _, ids in pool], row_tokens):
            pieces = [pool[i] for i in row]
            ends = np.cumsum([0] + [len(ids) for _, _, ids in pieces]).tolist()
            line = np.full(row_tokens, end_token, width)
            line[:ends[-1]] = np.concatenate([ids for _, _, ids in pieces])
            made["input_ids"].append(line.tobytes())
            made["segment_ends"].append(ends)
            made["position_resets"].append([x for x in ends if x < row_tokens])
            made["segments"].append([{"doc_id": d, "start": s, "length": len(ids)} for d, s, ids in pieces])
        part = pa.struct({"doc_id": doc_type[0], "start": pa.int64(), "length": pa.int32()})
        types = [pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(part)]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(made.values(), types)], names=list(made))

    doc_type: list[pa.DataType] = []

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pool, size = [], 0
        for batch in batches:
            doc_type[:] = [batch.schema.field("doc_id").type]
            for doc_id, value in zip(batch.column("doc_id").to_pylist(), batch.column("token_ids")):
                if not value.is_valid or not len(value):
                    continue
                ids = np.append(value.values.to_numpy(zero_copy_only=False), end_token).astype(width)
                for start in range(0, len(ids), row_tokens):
                    pool.append((doc_id, start, ids[start:start + row_tokens]))
                    size += len(pool[-1][2])
                    if size >= POOL_TOKENS:
                        yield packed(pool)
                        pool, size = [], 0
        if pool:
            yield packed(pool)

    return docs.select("doc_id", "token_ids").mapInArrow(
        rows, "input_ids binary, segment_ends array<int>, position_resets array<int>, "
              f"segments array<struct<doc_id:{kind},start:long,length:int>>")


@lru_cache(maxsize=2)
def _tokenizer(rank_file: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in rank_file.splitlines() if line)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_ids(spark: SparkSession, text: Column, rank_file: bytes) -> Column:
    """Token ids (array<int>) of whole texts, by the tiktoken library; empty for NULL."""
    shared = spark.sparkContext.broadcast(rank_file)

    @F.arrow_udf("array<int>")
    def tokenize(texts: pa.Array) -> pa.Array:
        known = _tokenizer(shared.value)
        ids = [codec(shared.value).encode(t) if len(t) >= LONG_TEXT else np.array(known.encode_ordinary(t), np.int32)
               for t in (x.as_py() or "" for x in texts)]
        offsets = np.cumsum([0] + [len(x) for x in ids]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate([*ids, np.empty(0, np.int32)]))

    return tokenize.asNondeterministic()(text)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as packed rows of token ids, ready to be read by a training job."""
    rank_file = read_vocabulary()
    docs = read_table(spark, source_dir, "documents")
    ids = docs.select("doc_id", token_ids(spark, F.col("text"), rank_file).alias("token_ids"))
    return pack(ids, end_token=len(rank_file.splitlines()))  # the first free id
