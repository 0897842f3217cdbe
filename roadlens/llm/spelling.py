"""Spelling variants: words that differ by a single edit, and the common form that each belongs to.

Two words are near when one inserted, deleted or replaced code point turns one into the other. That
holds exactly when their common prefix and common suffix together reach the longer one's length
less one. So words are laid out as padded matrices of code points, once aligned left and once
right, and blocks of rows are compared with each other, tile by tile.

Only words that can be near meet in a tile. A pair's edit lies in some window of WINDOW places, and
around it both words are equal, so each word is filed under what remains without each window. The
words of one file differ in up to WINDOW letters, which bounds its size whatever the corpus: words
of two alphabets' letters give less than a million. A pair counts only in the file of the window where
its common prefix ends. Tiles return a count and the best form for each word, never the pairs.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.session import ensure_checkpoint_dir

#: A run of letters: the basic Latin ones and those of the Latin-1 supplement.
LETTERS = "[A-Za-zÀ-ÿ]+"
#: Places that a file leaves open. Very long words have windows of a sixteenth of their length.
WINDOW = 3
#: Rows of a block, and cells that one tile may have; long words have fewer rows.
BLOCK_ROWS = 48
TILE_CELLS = 1 << 20
#: A word belongs to a near one that occurs at least this many times as often.
FORM_RATIO = 10


def words_of(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, word): every run of letters of column ``text``, repeats included, A-Z in lower case.

    NULL and empty texts have no words.
    """
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("word"))


def count_words(words: DataFrame, min_length: int = 7, min_times: int = 2) -> DataFrame:
    """Rows (word, n): the words of at least so many code points and how often they occur, if often enough."""
    long_enough = words.where(F.length("word") >= min_length)
    return long_enough.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_times)


def _window(longer: Column) -> Column:
    return F.greatest(F.lit(WINDOW), F.ceil(longer / 16).cast("int"))


def _files(counts: DataFrame) -> DataFrame:
    """Words that agree outside a window, together. ``longer`` is the length of the longer word of a pair
    and ``start`` the place where the window begins."""
    longer = F.explode(F.array(F.length("word"), F.length("word") + 1))
    start = F.explode(F.sequence(F.lit(0), F.col("longer") - 1, _window(F.col("longer"))))
    after = F.greatest(F.lit(0), F.col("longer") - F.col("start") - _window(F.col("longer")))
    rest = F.xxhash64(F.left("word", F.col("start")), F.right("word", after))  # words that only share the hash aren't near
    filed = counts.select("word", "n", longer.alias("longer")).select("*", start.alias("start"))
    return (filed.groupBy("longer", "start", rest.alias("rest")).agg(F.collect_list(F.struct("word", "n")).alias("words"))
            .where(F.size("words") > 1))


def code_points(words: list[str]) -> np.ndarray:
    """A row for each word, padded with zeros on the right."""
    matrix = np.array(words, dtype=np.str_)
    return matrix.view(np.uint32).reshape(len(words), -1)


def near_in_tile(left_a: np.ndarray, right_a: np.ndarray, left_b: np.ndarray, right_b: np.ndarray,
                 longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs of two blocks are one edit apart, and the lengths of their common prefixes.

    A block is given twice: its words padded on the right, and its reversed words padded likewise.
    """
    differs = left_a[:, None, :] != left_b[None, :, :]
    prefix = differs.argmax(axis=2)
    suffix = (right_a[:, None, :] != right_b[None, :, :]).argmax(axis=2)
    same = (prefix == 0) & ~differs[:, :, 0]
    return (prefix + suffix >= longer - 1) & ~same, prefix


def _blocks(ends: np.ndarray, rows: int) -> Iterator[tuple[int, int, int]]:
    """Tiles (first row of a, first row of b, end of b's group run): short neighbouring groups share a block."""
    start, group = 0, 0
    while start < ends[-1]:
        stop = ends[group]
        while group + 1 < len(ends) and ends[group + 1] - start <= rows:
            group += 1
            stop = ends[group]
        for a in range(start, stop, rows):
            for b in range(a, stop, rows):
                yield a, b, stop
        start, group = stop, group + 1


def near_words(words: list[str], times: np.ndarray, ends: np.ndarray, longer: np.ndarray,
               start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word its near words in its own file, and the row of the commonest of them (or -1).

    File i has the rows up to ``ends[i]``. Ties go to the smaller word.
    """
    group = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    left, right = code_points(words), code_points([w[::-1] for w in words])
    sizes = np.array([len(w) for w in words])
    window = np.maximum(WINDOW, -(-longer // 16))
    order = np.empty(len(words), np.int64)  # 0 for the commonest word
    order[np.lexsort((words, -times))] = np.arange(len(words))
    count, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    rows = max(1, min(BLOCK_ROWS, int((TILE_CELLS / left.shape[1]) ** 0.5)))
    for a, b, stop in _blocks(ends, rows):
        one, two = slice(a, min(a + rows, stop)), slice(b, min(b + rows, stop))
        length = np.maximum(sizes[one, None], sizes[None, two])
        near, prefix = near_in_tile(left[one], right[one], left[two], right[two], length)
        here = group[one]
        near &= (here[:, None] == group[None, two]) & (length == longer[here][:, None])
        near &= prefix // window[here][:, None] * window[here][:, None] == start[here][:, None]
        count[one] += near.sum(axis=1)
        best[one] = np.minimum(best[one], np.where(near, order[None, two], len(words)).min(axis=1))
        if a != b:
            count[two] += near.sum(axis=0)
            best[two] = np.minimum(best[two], np.where(near, order[one, None], len(words)).min(axis=0))
    row_of = np.append(np.argsort(order), -1)
    return count, row_of[best]


def _compare(words: pa.Array, longer: pa.Array, start: pa.Array) -> pa.Array:
    """One list for each file: its words that have a near one there."""
    flat, ends = words.flatten(), np.cumsum(words.value_lengths().to_numpy())
    spelt, times = flat.field("word"), flat.field("n").to_numpy()
    count, best = near_words(spelt.to_pylist(), times, ends, longer.to_numpy(), start.to_numpy())
    rows = np.flatnonzero(count)
    form = pa.array(best[rows])
    found = pa.StructArray.from_arrays(
        [spelt.take(pa.array(rows)), pa.array(times[rows]), pa.array(count[rows]), spelt.take(form),
         pa.array(times[best[rows]])], ["word", "n", "near", "form", "form_n"])
    offsets = np.searchsorted(rows, np.concatenate([[0], ends]))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), found)


def _last_forms(forms: DataFrame) -> DataFrame:
    """Rows (word, root) for words with a form: the end of the chain. Each form is commoner than the word before
    it by FORM_RATIO, so chains are short, and each round follows twice as many links."""
    found = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = found.join(onward, "root").select("word", "next").checkpoint()
        if further.isEmpty():
            return found
        found = found.join(further, "word", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()


def spelling_variants(counts: DataFrame) -> DataFrame:
    """For each word of ``counts`` (word, n; each word once) the common form it is a variant of.

    Returns word, form, root, n, n_near and form_n. ``n_near`` counts the near words. ``form`` is the
    commonest of them (ties: the smaller word) if it occurs at least FORM_RATIO times as often, else
    NULL. ``root`` is where the forms lead, the word itself without one. Other columns of ``counts`` aren't read.
    """
    ensure_checkpoint_dir(counts.sparkSession)
    counts = counts.select("word", "n").checkpoint()
    compare = F.arrow_udf(_compare, "array<struct<word:string,n:long,near:long,form:string,form_n:long>>")
    compared = _files(counts).select(F.inline(compare.asNondeterministic()("words", "longer", "start")))
    alone = counts.select("word", "n", F.lit(0).cast("long").alias("near"), F.lit(None).cast("string").alias("form"),
                          F.lit(None).cast("long").alias("form_n"))
    best = F.min(F.when(F.col("form").isNotNull(), F.struct(-F.col("form_n"), "form")))
    joined = compared.unionByName(alone).groupBy("word", "n").agg(F.sum("near").alias("n_near"), best.alias("best"))
    common = -F.col("best.col1") >= FORM_RATIO * F.col("n")
    variants = joined.select("word", "n", "n_near", F.when(common, F.col("best.form")).alias("form"),
                             F.when(common, -F.col("best.col1")).alias("form_n")).checkpoint()
    roots = _last_forms(variants.where(F.col("form").isNotNull()))
    return variants.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                                                       "n_near", "form_n")
