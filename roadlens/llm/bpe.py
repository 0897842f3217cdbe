"""Byte-level byte-pair encoding and decoding, as a reduction over halves.

Encoding is a monoid: the tokens of a long piece are the joined tokens of its halves. Only
tokens near the boundary can differ from those of the whole, so ``join`` re-encodes a
window around it and widens the window until both of its edges are stable: a token
sequence is the encoding of its bytes exactly when every two neighbours encode to
themselves, so once the pairs at both edges do, nothing outside can change. Decoding
concatenates the bytes of the halves.

Texts are first split by the vocabulary's pattern; matches are encoded separately. A word
after a single space encodes alike everywhere, so tasks remember the words they have met,
and the leaves of all words that are new in a batch are merged together.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.tables import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces up to this many bytes are leaves: those of many words are merged together. Longer ones are encoded by halves.
LEAF_BYTES = 16
#: Boundary windows over this many bytes are merged with a heap.
LONG_WINDOW = 64
#: Leaves and windows a task remembers; they recur far more than whole words do.
REMEMBERED_PARTS = 30_000
#: Words a task remembers before it starts afresh; bounds its memory.
REMEMBERED_WORDS = 120_000
#: Longest word that is remembered.
REMEMBERED_CHARS = 64
#: Characters of texts that are encoded at a time.
BLOCK_CHARS = 1 << 18
#: Ids that are decoded at a time.
LEAF_IDS = 1 << 16
#: More than any rank.
NEVER = np.iinfo(np.int32).max


class PairRanks:
    """For two neighbouring tokens the rank of the token that they make together, looked up for many pairs at once.

    Pairs are hashed into a table; those whose place is taken go into a smaller one, and so on.
    """

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [(left << 32 | right, rank) for token, rank in ranks.items() for i in range(1, len(token))
                 if (left := ranks.get(token[:i])) is not None and (right := ranks.get(token[i:])) is not None]
        keys, made = np.array(pairs, np.int64).reshape(-1, 2).T
        self.levels = []
        while len(keys):
            bits = max(4, int(len(keys) * 3).bit_length())
            table, values = np.full(1 << bits, -1), np.full(1 << bits, NEVER, np.int32)
            place = self._places(keys, bits)
            table[place], values[place] = keys, made
            left = table[place] != keys
            self.levels.append((bits, table, values))
            keys, made = keys[left], made[left]

    @staticmethod
    def _places(keys: np.ndarray, bits: int) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15 + 2 * bits) >> np.uint64(64 - bits)).view(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        found = np.full(keys.shape, NEVER, np.int32)
        for bits, table, values in self.levels:
            place = self._places(keys, bits)
            np.copyto(found, values[place], where=table[place] == keys)
        return found


class BytePairCodec:
    """Encoder and decoder of one vocabulary, given as the content of a rank file."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(token): int(rank)
                      for token, rank in (line.split() for line in rank_file.splitlines() if line)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.token_array = pa.array([self.tokens.get(i) for i in range(max(self.tokens) + 1)], pa.binary())
        self.pair_ranks = PairRanks(self.ranks)
        self._byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self._split = regex.compile(SPLIT_PATTERN)
        self._word_ids: dict[str, bytes] = {}
        self._merged: dict[bytes, list[int]] = {}

    def merge_leaves(self, leaves: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of many leaves, one after the other, and how many each has.

        In each round every leaf's neighbours of lowest rank are merged, the leftmost first, as in ``merge``.
        """
        width = max(map(len, leaves), default=0) + 1  # an empty place ends each row
        data = np.frombuffer(b"".join([leaf.ljust(width, b"\0") for leaf in leaves]), np.uint8).reshape(-1, width)
        place = np.arange(width)
        size = np.array([len(leaf) for leaf in leaves])[:, None]
        ids = np.where(place < size, self._byte_ids[data], -1).ravel()
        # Rows lie in one array. ``after`` and ``before`` lead to the neighbouring tokens that are still there.
        after, before = np.arange(1, len(ids) + 1), np.arange(-1, len(ids) - 1)
        pairs = np.full(len(ids), NEVER, np.int32)
        inner = np.flatnonzero(place < size - 1)
        pairs[inner] = self.pair_ranks(ids[inner], ids[inner + 1])
        rows = pairs.reshape(-1, width)
        active = np.arange(len(rows))
        while len(active):
            first = active * width + rows[active].argmin(axis=1)
            rank = pairs[first]
            going = rank != NEVER
            active, first, rank = active[going], first[going], rank[going]
            second = after[first]
            third = after[second]
            ids[first], ids[second], pairs[second] = rank, -1, NEVER
            after[first], before[third] = third, first
            pairs[first] = self.pair_ranks(rank, ids[third])  # -1, past the end, is in no pair
            follows = np.flatnonzero(first % width)
            previous = before[first[follows]]
            pairs[previous] = self.pair_ranks(ids[previous], rank[follows])
        kept = ids.reshape(-1, width) >= 0
        return ids[kept.ravel()], kept.sum(axis=1)

    def merge(self, piece: bytes) -> list[int]:
        """Merge neighbouring parts, lowest rank and then leftmost first, until no pair is a token."""
        if len(piece) > LONG_WINDOW:
            return self._merge_long(piece)
        if (known := self._merged.get(piece)) is not None:
            return known
        rank, never = self.ranks.get, len(self.ranks)
        parts = [piece[i:i + 1] for i in range(len(piece))]
        pairs = [rank(piece[i:i + 2], never) for i in range(len(piece) - 1)]
        while pairs and (best := min(pairs)) != never:
            i = pairs.index(best)
            parts[i] += parts.pop(i + 1)
            del pairs[i]
            if i < len(pairs):
                pairs[i] = rank(parts[i] + parts[i + 1], never)
            if i:
                pairs[i - 1] = rank(parts[i - 1] + parts[i], never)
        if len(self._merged) >= REMEMBERED_PARTS:
            self._merged.clear()
        self._merged[piece] = ids = [self.ranks[x] for x in parts]
        return ids

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same with a heap of pairs, for windows that have grown long."""
        ranks, n = self.ranks, len(piece)
        end = list(range(1, n + 1))  # end[i]: where the part that starts at i ends; 0 once it is merged away
        before = list(range(-1, n - 1))
        heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(piece[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if not middle or middle >= n or end[middle] != stop:
                continue  # one of the two parts has changed since
            end[i], end[middle] = stop, 0
            if stop < n:
                before[stop] = i
                if (rank := ranks.get(piece[i:end[stop]])) is not None:
                    heapq.heappush(heap, (rank, i, end[stop]))
            if (left := before[i]) >= 0 and (rank := ranks.get(piece[left:stop])) is not None:
                heapq.heappush(heap, (rank, left, stop))
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i:end[i]]])
            i = end[i]
        return ids

    def stable(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens encode to themselves."""
        return self.merge(self.tokens[left] + self.tokens[right]) == [left, right]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of the bytes of ``left`` followed by those of ``right``."""
        tokens, back, ahead = self.tokens, 1, 1
        while True:
            window = self.merge(b"".join([tokens[i] for i in left[-back:] + right[:ahead]]))
            left_holds = back >= len(left) or self.stable(left[-back - 1], window[0])
            right_holds = ahead >= len(right) or self.stable(window[-1], right[ahead])
            if left_holds and right_holds:
                return left[:-back] + window + right[ahead:]
            back, ahead = back * (1 if left_holds else 2), ahead * (1 if right_holds else 2)

    def _encode_part(self, part: bytes) -> list[int]:
        if len(part) <= LEAF_BYTES:
            return self.merge(part)
        half = len(part) // 2
        return self.join(self._encode_part(part[:half]), self._encode_part(part[half:]))

    def _leaves(self, part: bytes) -> list[bytes]:
        """The parts that ``_encode_part`` gives to ``merge``."""
        if len(part) <= LEAF_BYTES:
            return [part]
        half = len(part) // 2
        return self._leaves(part[:half]) + self._leaves(part[half:])

    def encode_pieces(self, pieces: set[bytes]) -> dict[bytes, bytes]:
        """The ids of matches of the split pattern, as packed 32-bit integers."""
        tokens = self.ranks.keys() & pieces
        found = {piece: array("i", [self.ranks[piece]]).tobytes() for piece in tokens}
        short, long = [], []
        for piece in pieces - tokens:
            (short if len(piece) <= LEAF_BYTES else long).append(piece)
        parts = list({leaf for piece in long if len(piece) <= LONG_WINDOW for leaf in self._leaves(piece)})
        ids, counts = self.merge_leaves(short + parts)
        packed, ends = ids.tobytes(), np.cumsum(4 * counts).tolist()
        found.update(zip(short, [packed[a:b] for a, b in zip([0, *ends], ends)]))
        if len(self._merged) + len(parts) > REMEMBERED_PARTS:
            self._merged.clear()
        last = len(short) and counts[:len(short)].sum()
        ends = np.cumsum(counts[len(short):]).tolist()
        self._merged.update(zip(parts, [ids[last + a:last + b].tolist() for a, b in zip([0, *ends], ends)]))
        found.update((piece, array("i", self._encode_part(piece)).tobytes()) for piece in long)
        return found

    def _learn(self, words: set[str], heads: set[str]) -> dict[str, bytes]:
        """Remember the ids of each word after a space; return those of texts' first words."""
        new = words - self._word_ids.keys()
        if len(self._word_ids) + len(new) > REMEMBERED_WORDS:
            self._word_ids.clear()
            new = words
        plain = [word for word in new if word.isascii() and word.isalpha()]  # one match of the pattern
        whole = [b" " + word.encode() for word in plain]
        pieces = {word: [x.encode() for x in self._split.findall(" " + word)] for word in new.difference(plain)}
        first = {head: [x.encode() for x in self._split.findall(head)] for head in heads}
        ids = self.encode_pieces({*whole, *chain.from_iterable(pieces.values()), *chain.from_iterable(first.values())})
        self._word_ids.update(zip(plain, map(ids.__getitem__, whole)))
        self._word_ids.update((word, b"".join([ids[piece] for piece in parts])) for word, parts in pieces.items())
        return {head: b"".join([ids[piece] for piece in parts]) for head, parts in first.items()}

    def _encode_blocks(self, blocks: list[str]) -> Iterator[bytes]:
        cut = [_words(block) for block in blocks]
        words = set(chain.from_iterable(words for _, words in cut))
        heads = self._learn(words, {head for head, _ in cut})
        known = self._word_ids
        for head, words_of_block in cut:
            yield heads[head] + b"".join([known[word] for word in words_of_block])
        for word in words:
            if len(word) > REMEMBERED_CHARS:
                del known[word]

    def encode_all(self, texts: Iterable[str]) -> Iterator[tuple[int, bytes]]:
        """The ids of all texts in order, as packed 32-bit integers after the text's number. Long texts come in parts."""
        numbers, blocks, size = [], [], 0
        for number, text in enumerate(texts):
            start = 0
            while start < len(text):
                stop = _safe_cut(text, start + BLOCK_CHARS)
                numbers.append(number)
                blocks.append(text[start:stop] if start or stop < len(text) else text)
                size += stop - start
                start = stop
                if size >= BLOCK_CHARS:
                    yield from zip(numbers, self._encode_blocks(blocks))
                    numbers, blocks, size = [], [], 0
        yield from zip(numbers, self._encode_blocks(blocks))

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text, in order."""
        return np.frombuffer(b"".join([ids for _, ids in self.encode_all([text])]), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of a sequence of ids; KeyError for an id outside the vocabulary."""
        if len(ids) > LEAF_IDS:
            half = len(ids) // 2
            return self.decode(ids[:half]) + self.decode(ids[half:])
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self.token_array):
            raise KeyError("an id outside the vocabulary")
        found = self.token_array.take(pa.array(ids))
        if found.null_count:
            raise KeyError("an id outside the vocabulary")
        return found.buffers()[2].to_pybytes() if len(ids) else b""


def _has_space_run(block: str) -> bool:
    """Whether some space follows white space, or the text begins with a space or ends with white space."""
    if block.startswith(" ") or block[-1:].isspace() or "  " in block or "\n " in block:
        return True
    if block.isascii():  # plain searches are much faster than the pattern
        return any(f"{space} " in block for space in "\t\v\f\r\x1c\x1d\x1e\x1f")
    return _SPACE_RUN.search(block) is not None


def _words(block: str) -> tuple[str, list[str]]:
    """A text's first word and the others, each of which follows a space. A run of white space belongs together, so
    it is cut only before its last space, and only if a word follows."""
    if _has_space_run(block):
        head, *words = _WORD_START.split(block)
        return head, [word[1:] for word in words]
    head, *words = block.split(" ")
    return head, words


_SPACE_RUN = re.compile(r"\s ")
_WORD_START = re.compile(r"(?<=\S)(?= )")
_CUT = re.compile(r"(?<=[^\W\d_])(?= [^\W\d_])")


def _safe_cut(text: str, at: int) -> int:
    """The first position from ``at`` on where a match of the split pattern must end: between a
    letter and a space that a letter follows. The text's end, if there is none."""
    if at >= len(text):
        return len(text)
    found = _CUT.search(text, at)
    return found.start() if found else len(text)


@lru_cache(maxsize=4)
def codec(rank_file: bytes) -> BytePairCodec:
    """The codec of a vocabulary, built once in each worker process."""
    return BytePairCodec(rank_file)


def read_vocabulary(path: str | None = None) -> bytes:
    """The content of a rank file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def _encoded(known: BytePairCodec, texts: pa.Array) -> pa.ListArray:
    ids, counts = bytearray(), np.zeros(len(texts) + 1, np.int64)
    for number, packed in known.encode_all(text.as_py() or "" for text in texts):
        ids += packed  # one buffer that grows: a batch's ids are in memory once
        counts[number + 1] += len(packed) // 4
    values = pa.Array.from_buffers(pa.int32(), len(ids) // 4, [None, pa.py_buffer(ids)])
    return pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), values)


def encode(spark: SparkSession, text: Column, rank_file: bytes) -> Column:
    """Token ids (array<int>) of a string column. NULL and empty texts have an empty array."""
    shared = spark.sparkContext.broadcast(rank_file)  # a vocabulary: about a megabyte, whatever the data

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        return _encoded(codec(shared.value), texts)

    return token_ids.asNondeterministic()(text)  # so that no plan encodes a text twice


def encode_and_verify(spark: SparkSession, text: Column, rank_file: bytes) -> Column:
    """A struct of token_ids, as ``encode`` gives, and decodes_back: whether they decode to exactly the text's bytes."""
    shared = spark.sparkContext.broadcast(rank_file)

    @F.arrow_udf("struct<token_ids:array<int>,decodes_back:boolean>")
    def verified(texts: pa.Array) -> pa.Array:
        known = codec(shared.value)
        ids = _encoded(known, texts)
        same = [known.decode(own.values.to_numpy()) == (text.as_py() or "").encode() for own, text in zip(ids, texts)]
        return pa.StructArray.from_arrays([ids, pa.array(same, pa.bool_())], ["token_ids", "decodes_back"])

    return verified.asNondeterministic()(text)


def decode(spark: SparkSession, ids: Column, rank_file: bytes) -> Column:
    """The bytes (binary) that an array of token ids stands for; empty for NULL."""
    shared = spark.sparkContext.broadcast(rank_file)

    @F.arrow_udf("binary")
    def decoded(arrays: pa.Array) -> pa.Array:
        known, data, ends = codec(shared.value), bytearray(), [0]
        for x in arrays:
            if x.is_valid:
                data += known.decode(x.values.to_numpy(zero_copy_only=False))
            ends.append(len(data))
        return pa.Array.from_buffers(pa.binary(), len(arrays), [None, pa.array(ends, pa.int32()).buffers()[1],
                                                                pa.py_buffer(data)])

    return decoded(ids)


def with_token_ids(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """``docs`` with a column ``token_ids`` for its column ``text`` (one of that name is replaced)."""
    return docs.withColumn("token_ids", encode(docs.sparkSession, F.col("text"), rank_file))


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document and decode it again: its token count and digests of ids and bytes.

    Two deliveries, or two tokenizers, agree on a document exactly when these columns do.
    """
    rank_file = read_vocabulary()
    encoded = with_token_ids(read_table(spark, source_dir, "documents").select("doc_id", "text"), rank_file)
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode(spark, F.col("token_ids"), rank_file), 256).alias("decoded_sha256"),
    )
