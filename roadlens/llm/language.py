"""Language identification by cross-parsing entropy.

For each language a suffix automaton of labelled text accepts every string that occurs in
it. A text is read greedily: a phrase goes on while the automaton has it, and where it
breaks off the next begins. The better a language's text predicts the given one, the
longer the matches and the fewer the phrases. Counts are normalised by the text's length
and by what the language's own texts usually need; the language with the fewest wins.

Texts are read in windows of fixed length, all windows of a batch in step, so one lookup
in NumPy moves thousands of them by a character. A phrase goes on from one window to the next: once the
windows are read, each is read again from the state in which the one before it ended, but only until both
readings agree, which takes a few characters.

Every letter of the learning texts is told apart. An automaton knows those of its own
language; any other ends a phrase. What stands between words, such as signs and digits, says
nothing about the language and is read as one space. Only transitions that exist are stored, so neither the
number of scripts nor that of languages limits what is learned of each.
"""

from __future__ import annotations

import random
import unicodedata
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.llm.tables import held_out, read_table

#: Labelled documents per language that are read for learning, at most. Longer texts come last, by length.
TRAIN_DOCUMENTS = 60
TRAIN_DOCUMENT_CHARS = 4_000
#: An automaton gets no further document once it has so many characters.
TRAIN_CHARS = 40_000
WINDOW = 256
#: Windows that are read in step; bounds memory for very long texts.
WINDOWS_AT_ONCE = 1 << 14
UNDETERMINED = "und"
#: Symbols of a letter that no learning text has and of what stands between words; then come the known letters.
UNSEEN, BETWEEN = 0, 1
_LETTER = regex.compile(r"\p{L}")


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """The transitions of the smallest automaton that accepts every substring; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    longest, suffix, last = [0], [-1], 0
    for symbol in symbols:
        new = len(moves)
        moves.append({})
        longest.append(longest[last] + 1)
        suffix.append(0)
        at = last
        while at != -1 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = suffix[at]
        if at != -1:
            target = moves[at][symbol]
            if longest[target] != longest[at] + 1:
                split = len(moves)  # the shorter strings of target get a state of their own
                moves.append(dict(moves[target]))
                longest.append(longest[at] + 1)
                suffix.append(suffix[target])
                suffix[target] = split
                while at != -1 and moves[at].get(symbol) == target:
                    moves[at][symbol] = split
                    at = suffix[at]
                target = split
            suffix[new] = target
        last = new
    return moves


def _is_letter(character: str) -> bool:
    return unicodedata.category(character)[0] in "LM"  # marks too: many scripts write vowels with them


class Transitions:
    """An automaton's transitions in one array, where the rows of all states lie interleaved.

    A state is the place where its row begins. The cell at state + symbol holds the state it belongs to and the
    next state; if it belongs to another one, there is no such transition. ``start`` holds for each symbol the state
    of a phrase that begins with it, and the phrases to count: one breaks off, and a letter that the language
    doesn't have is another. The last symbol stands behind a text's end and counts nothing.
    """

    def __init__(self, moves: list[dict[int, int]], symbols: int):
        rng, size = random.Random(0), 2 * sum(map(len, moves)) + 2
        places, taken, used = [0] * len(moves), set(moves[0]), {0}
        for state in sorted(range(1, len(moves)), key=lambda i: -len(moves[i])):
            row = moves[state]
            place = size if not row else rng.randrange(1, size)  # states without transitions share an empty row
            while row and (place in used or any(place + symbol in taken for symbol in row)):
                place = rng.randrange(1, size)
            places[state] = place
            used.add(place)
            taken.update([place + symbol for symbol in row])
        self.cells = np.full(size + symbols, -1, np.int64)
        self.start = np.full(symbols, 2 << 32, np.int64)
        self.start[BETWEEN], self.start[-1] = 1 << 32, 0
        for place, row in zip(places, moves):
            for symbol, target in row.items():
                self.cells[place + symbol] = place << 32 | places[target]
        for symbol, target in moves[0].items():
            self.start[symbol] = 1 << 32 | places[target]

    def step(self, state: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The states after one more symbol each, and how many phrases broke off."""
        cell = self.cells[state + symbols]
        found = np.where(cell >> 32 == state, cell & 0xFFFFFFFF, self.start[symbols])
        return found & 0xFFFFFFFF, found >> 32

    def read(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many phrases break off in each window, read from the start, and the states in which they end."""
        state, broken = np.zeros(len(windows), np.int64), np.zeros(len(windows), np.int64)
        for symbols in np.ascontiguousarray(windows.T):
            state, more = self.step(state, symbols)
            broken += more
        return broken, state

    def join(self, windows: np.ndarray, goes_on: np.ndarray, broken: np.ndarray, end: np.ndarray) -> None:
        """Correct ``read``'s results for windows that go on where the one before ended."""
        begun = np.zeros(len(windows), np.int64)
        while len(rows := np.flatnonzero(goes_on & (np.append(0, end[:-1]) != begun))):
            old, new = begun[rows], end[rows - 1]
            begun[rows] = new
            for place in range(windows.shape[1]):
                symbols = windows[rows, place]
                (old, fewer), (new, more) = self.step(old, symbols), self.step(new, symbols)
                broken[rows] += more - fewer
                apart = old != new
                rows, old, new = rows[apart], old[apart], new[apart]
                if not len(rows):
                    break
            end[rows] = new


class CrossParser:
    """Automata of several languages, built from (language, learning text, calibration texts)."""

    def __init__(self, samples: tuple[tuple[str, str, tuple[str, ...]], ...]):
        self.languages = [name for name, _, _ in samples]
        known = sorted({ord(c) for _, text, _ in samples for c in text.lower() if _is_letter(c)})
        self.symbols = len(known) + 3
        self.codes = np.array([UNSEEN if _is_letter(chr(i)) else BETWEEN for i in range(0x110000)],
                              np.min_scalar_type(self.symbols))
        self.codes[known] = np.arange(2, len(known) + 2)
        self.tables = [Transitions(suffix_automaton(self._encoded(text.lower()).tolist()), self.symbols)
                       for _, text, _ in samples]
        self.usual = np.ones(len(samples))
        for i, (_, text, others) in enumerate(samples):
            phrases, chars = self.phrases([x.lower() for x in others] or [text.lower()[::-1]], self.tables[i:i + 1])
            self.usual[i] = (phrases.sum() + 1) / (chars.sum() + 1)

    def _encoded(self, text: str) -> np.ndarray:
        symbols = self.codes[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
        again = (symbols[1:] == BETWEEN) & (symbols[:-1] == BETWEEN)
        return np.concatenate([symbols[:1], symbols[1:][~again]])

    def phrases(self, texts: list[str], tables: list[Transitions] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Phrases of each lower-cased text by language (rows), and how many symbols the texts have."""
        tables = self.tables if tables is None else tables
        encoded = [self._encoded(x) for x in texts]
        sizes = np.array([len(x) for x in encoded])
        windows = -(-sizes // WINDOW)
        owner = np.repeat(np.arange(len(texts)), windows)
        symbols = np.full((len(owner), WINDOW), self.symbols - 1, self.codes.dtype)
        flat, at = symbols.reshape(-1), 0
        for text, n in zip(encoded, windows):
            flat[at:at + len(text)] = text
            at += n * WINDOW
        goes_on = np.append(False, owner[1:] == owner[:-1])[:len(owner)]
        found = np.zeros((len(tables), len(texts)))
        for i, table in enumerate(tables):
            parts = [table.read(symbols[at:at + WINDOWS_AT_ONCE]) for at in range(0, len(owner), WINDOWS_AT_ONCE)]
            broken, end = (np.concatenate([*x, np.empty(0, np.int64)]) for x in (zip(*parts) if parts else ((), ())))
            table.join(symbols, goes_on, broken, end)
            found[i] = np.bincount(owner, broken, len(texts))
        return found, sizes

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language of each text, and how clearly it won (1 / languages to 1)."""
        known = np.array([bool(_LETTER.search(x)) for x in texts], bool)
        if not self.languages or not len(texts):
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        phrases, chars = self.phrases([x.lower() for x in texts])
        normalised = (phrases + 0.5) / (chars + 1) / self.usual[:, None]
        best, weight = normalised.argmin(axis=0), normalised**-4.0
        names = [self.languages[i] if k else UNDETERMINED for i, k in zip(best, known)]
        return names, np.where(known, weight.max(axis=0) / weight.sum(axis=0), 0.0)


@lru_cache(maxsize=2)
def _parser(samples: tuple[tuple[str, str, tuple[str, ...]], ...]) -> CrossParser:
    """Built once in each worker process."""
    return CrossParser(samples)


def learn(docs: DataFrame) -> tuple[tuple[str, str, tuple[str, ...]], ...]:
    """Samples for a ``CrossParser`` from labelled documents (text, lang) that are not held out.

    Per language at most TRAIN_DOCUMENTS whole texts, texts up to TRAIN_DOCUMENT_CHARS first.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & ~held_out(F.col("doc_id")))
    length = F.length("text")
    order = Window.partitionBy("lang").orderBy(F.when(length > TRAIN_DOCUMENT_CHARS, length).otherwise(0),
                                               F.xxhash64("doc_id"), "doc_id")
    rows = (usable.select("doc_id", "lang", "text").withColumn("_n", F.row_number().over(order))
            .where(F.col("_n") <= TRAIN_DOCUMENTS).orderBy("lang", "_n").select("lang", "text").collect())
    texts: dict[str, list[str]] = {}
    for lang, text in rows:
        texts.setdefault(lang, []).append(text)
    # Every fourth text is kept aside to learn how many phrases the language usually needs.
    return tuple((lang, _joined([x for i, x in enumerate(own) if i % 4 or len(own) < 4]),
                  tuple(own[::4]) if len(own) >= 4 else ()) for lang, own in texts.items())


def _joined(texts: list[str]) -> str:
    """Whole texts up to the first with which they have TRAIN_CHARS characters."""
    before = accumulate(map(len, texts), initial=0)
    return "\n".join(text for text, size in zip(texts, before) if size < TRAIN_CHARS)


def identify(spark: SparkSession, text: Column, samples: tuple) -> Column:
    """A struct of lang and score for whole texts; ``und`` and 0 for NULL and texts without letters."""
    shared = spark.sparkContext.broadcast(samples)  # bounded by the learning limits above

    @F.arrow_udf("struct<lang:string,score:double>")
    def language(texts: pa.Array) -> pa.Array:
        names, scores, parser = [], [], _parser(shared.value)
        for at in range(0, len(texts), 1024):
            found = parser.predict([x.as_py() or "" for x in texts[at:at + 1024]])
            names += found[0]
            scores += found[1].tolist()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                          ["lang", "score"])

    return language.asNondeterministic()(text)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, judged by its text alone."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    found = docs.select("doc_id", identify(spark, F.col("text"), learn(docs)).alias("found"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("found.lang").alias("lang_pred"),
                        F.col("found.score").alias("score"))
