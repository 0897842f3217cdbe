"""Licence scans: text blocks that hold a licence notice, by an exact set-similarity join.

Texts are cut into overlapping blocks of words, and a notice stands in a block when the block has at
least THRESHOLD of the notice's different words. The join finds every such pair but compares few:

* Words are ordered by how many documents have them, the rarest first, counted over all of them.
* Prefix filter: a block that lacks all of a notice's first words in this order, one more than it may
  lack in all, can't reach the threshold. These words are rare, so most blocks end here.
* Length filter: a block needs as many words of notices as the threshold asks for.
* Position filter: where a block and a notice share a word, what follows it on the shorter side bounds
  how much more they can share.

Phrases that name a licence outright are looked up on the way, at every place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import lru_cache
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from roadlens.llm.licence_texts import NOTICES, PHRASES
from roadlens.llm.tables import read_table
from roadlens.session import ensure_checkpoint_dir

#: Share of a notice's different words that a block must have.
THRESHOLD = 0.8
#: Words that are read at a time, which bounds memory for very long texts.
WORDS_AT_ONCE = 1 << 16
#: Lower-cases A-Z and makes a space of every ASCII character that is neither letter nor digit.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | bytes) -> list[bytes]:
    return (text.encode() if isinstance(text, str) else text).translate(_TO_WORDS).split()


class Text:
    """A text's words: where they start, and any stretch of them."""

    def __init__(self, text: str | None):
        self.data = (text or "").encode("utf-8", "replace").translate(_TO_WORDS)
        filled = np.frombuffer(self.data, np.uint8) != 32
        self.starts = np.flatnonzero(filled & ~np.append(False, filled[:-1]))

    def words(self, first: int, stop: int) -> list[bytes]:
        end = self.starts[stop] if stop < len(self.starts) else len(self.data)
        return self.data[self.starts[first]:end].split()

    def places(self, phrase: str) -> list[int]:
        """The numbers of the words at which the phrase begins, overlapping places included."""
        words, pattern = _phrase(phrase)
        if not all(word in self.data for word in words):  # most texts end here, at the speed of a plain search
            return []
        return np.searchsorted(self.starts, [m.start() for m in pattern.finditer(self.data)]).tolist()


@lru_cache(maxsize=256)
def _phrase(phrase: str) -> tuple[list[bytes], re.Pattern[bytes]]:
    words = words_of(phrase)
    return words, re.compile(rb"(?<![^ ])(?=" + rb" +".join(map(re.escape, words)) + rb"(?![^ ]))")


def _documents_with(texts: pa.Array, vocabulary: frozenset[bytes]) -> pa.Array:
    """For each text the vocabulary's words that it has, once each."""
    found = []
    for text in texts:
        words, known = Text(text.as_py()), set()
        for first in range(0, len(words.starts), WORDS_AT_ONCE):
            known |= vocabulary.intersection(words.words(first, first + WORDS_AT_ONCE))
        found.append([word.decode() for word in known])
    return pa.array(found, pa.list_(pa.string()))


def _blocks(text: Text, size: int, order: Mapping[bytes, int], rare: frozenset[int], least: int) -> Iterator[dict]:
    """The blocks that pass the prefix and length filters, as ordered numbers of their words.

    Blocks have twice ``size`` words and start every ``size``, so any ``size`` words in a row lie in one.
    """
    step = size * max(1, WORDS_AT_ONCE // size)
    for first in range(0, len(text.starts), step):
        numbers = [order.get(word, -1) for word in text.words(first, first + step + size)]
        for start in range(0, min(step, len(numbers)), size):
            held = set(numbers[start:start + 2 * size])
            if not held.isdisjoint(rare) and len(held) - (-1 in held) >= least:
                yield {"start": first + start, "words": sorted(held - {-1})}


SCANNED = pa.struct({
    "n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
    "base": pa.list_(pa.string()), "blocks": pa.list_(pa.struct({"start": pa.int64(), "words": pa.list_(pa.int32())}))})


def scan_licences(docs: DataFrame, notices: Mapping[str, str] = NOTICES, phrases: Mapping[str, str] = PHRASES,
                  threshold: float = THRESHOLD) -> DataFrame:
    """The licences that each document names or quotes.

    ``docs`` needs doc_id and text; ``notices`` maps labels to notices and ``phrases`` phrases to labels.
    Returns a row for each row of ``docs``: doc_id; n_words; n_base, the places where a phrase stands;
    first_word and last_word, the first and last of these (words count from 0; NULL without any); base, the
    phrases' labels; quoted (label, start, containment), the best block for each notice found; and score, 1
    where a phrase stands, else the largest containment found, else 0. NULL and empty texts have no words.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    sets = {label: frozenset(words_of(text)) for label, text in notices.items() if words_of(text)}
    vocabulary = frozenset().union(*sets.values())
    texts = docs.select("doc_id", "text")

    held = F.arrow_udf(lambda text: _documents_with(text, vocabulary), "array<string>")
    frequency = {row.word.encode(): row["count"] for row in
                 texts.select(F.explode(held("text")).alias("word")).groupBy("word").count().collect()}
    order = {word: i for i, word in enumerate(sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w)))}
    ordered = {label: sorted(map(order.get, words)) for label, words in sets.items()}
    needed = {label: ceil(threshold * len(words) - 1e-9) for label, words in sets.items()}
    prefixes = {label: words[:len(words) - needed[label] + 1] for label, words in ordered.items()}
    rare, least = frozenset().union(*prefixes.values()), min(needed.values(), default=1)
    size = max((len(words_of(text)) for text in notices.values()), default=1)

    def scan(column: pa.Array) -> pa.Array:
        rows = []
        for value in column:
            text = Text(value.as_py())
            places = {phrase: text.places(phrase) for phrase in phrases}
            every = sorted(place for found in places.values() for place in found)
            rows.append({"n_words": len(text.starts), "n_base": len(every), "first_word": every[0] if every else None,
                         "last_word": every[-1] if every else None,
                         "base": sorted({phrases[phrase] for phrase, found in places.items() if found}),
                         "blocks": list(_blocks(text, size, order, rare, least))})
        return pa.array(rows, SCANNED)

    scanned = texts.select("doc_id", F.arrow_udf(scan, from_arrow_type(SCANNED)).asNondeterministic()("text").alias("s"))
    scanned = scanned.select(F.monotonically_increasing_id().alias("row"), "doc_id", "s.*").checkpoint()

    index = spark.createDataFrame(
        [(word, place, label, ordered[label], needed[label]) for label in sets for place, word in enumerate(prefixes[label])],
        "word int, place int, label string, notice array<int>, needed int")
    left = F.least(F.size("words") - F.col("at"), F.size("notice") - F.col("place"))
    shared = F.size(F.array_intersect("words", "notice"))
    quoted = (scanned.select("row", F.inline("blocks")).select("*", F.posexplode("words").alias("at", "word"))
              .join(F.broadcast(index), "word").where(F.least("at", "place") + left >= F.col("needed"))
              .where(shared >= F.col("needed")).groupBy("row", "label")
              .agg(F.max(F.struct((shared / F.size("notice")).alias("containment"), (-F.col("start")).alias("minus"))).alias("best"))
              .groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
                  "label", (-F.col("best.minus")).alias("start"), F.col("best.containment").alias("containment")))).alias("quoted")))
    largest = F.array_max(F.col("quoted.containment"))
    return scanned.join(quoted, "row", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base",
        F.coalesce("quoted", F.array().cast(quoted.schema["quoted"].dataType)).alias("quoted"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce(largest, F.lit(0.0))).alias("score"))


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which licences every document names (base_labels), or names or quotes (labels)."""
    found = scan_licences(read_table(spark, source_dir, "documents"))
    labels = F.array_sort(F.array_distinct(F.concat("base", "quoted.label")))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word",
                        F.array_join("base", ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"), "score")
