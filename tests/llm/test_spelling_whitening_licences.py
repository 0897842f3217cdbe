"""Spelling variants, whitening and licence scans against plain versions, odd rows included."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from roadlens.llm import eigen, licences, spelling, whitening
from roadlens.llm.licence_texts import NOTICES, PHRASES


def one_edit(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def made_up_words(seed: int, letters: str, sizes: tuple[int, int], count: int) -> dict[str, int]:
    rng = random.Random(seed)
    return {"".join(rng.choices(letters, k=rng.randint(*sizes))): rng.choice([1, 2, 2, 19, 20, 400, 5000])
            for _ in range(count)}


@pytest.mark.parametrize("counts", [
    made_up_words(1, "ab", (1, 9), 300),  # crowded: most words have near ones
    made_up_words(2, "aé", (60, 64), 60) | {"a" * n: 3 * 10**(n - 40) for n in range(40, 50)},  # long words, a long chain
    {"alone": 3}, {}], ids=["short", "long", "single", "empty"])
def test_spelling_variants_equal_brute_force(spark, counts):
    rows = spelling.spelling_variants(spark.createDataFrame(
        [(w, n, "clash") for w, n in counts.items()], "word string, n long, form string")).collect()
    near = {w: [x for x in counts if x != w and one_edit(w, x)] for w in counts}
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda x: (-counts[x], x), default=None)
        form[word] = best if best is not None and counts[best] >= 10 * n else None

    def root(word):
        return word if form[word] is None else root(form[word])

    assert sorted(map(tuple, rows)) == sorted(
        (w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items())


def test_words_of_odd_texts(spark):
    texts = [None, "", "1 2", "Étude Étude ÉTUDE naïve×x", "áb"]  # made up: accents, a combining mark
    words = spelling.words_of(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert sorted((r.doc_id, r.word) for r in words.collect()) == [
        (3, "naïve×x"), (3, "Étude"), (3, "Étude"), (3, "Étude"), (4, "a"), (4, "b")]
    assert spelling.count_words(words, 5, 2).collect() == [("Étude", 3)]


@pytest.mark.parametrize("values", [
    np.linspace(1, 2, 40), np.ones(30), np.array([1e5, 300.0, *[1.0] * 30, *[0.01] * 9]), 4.0**-np.arange(12),
    np.array([5.0, 3.0, 0, 0]), np.zeros(3), np.array([2.0])], ids=str)
def test_eigenpairs_of_known_spectra(values):
    turn = np.linalg.qr(np.random.default_rng(0).standard_normal((len(values), len(values))))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = eigen.largest_eigenpairs(matrix, 8)
    expected = np.sort(values[values > 0])[::-1][:8]
    assert np.allclose(found, expected, rtol=1e-7)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-7)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-9 * max(1, values.max()))
    inertia = eigen.Inertia(matrix)
    assert all(inertia.above(x) == (values > x).sum() for x in (0.005, 0.5, 1.5, 2.5, 1e6))


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(4)
    good = rng.standard_normal((300, 12)) * np.linspace(0.1, 3, 12) + 5
    good[7] = good[8]
    odd = [None, [], [1.0] * 11, [1.0] * 11 + [None], [1.0] * 11 + [float("nan")], [1.0] * 11 + [float("inf")]]
    rows = [(i, v, 1) for i, v in enumerate([*good.astype(np.float32).tolist(), *odd])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, component int").repartition(7)
    got = whitening.whiten(vectors).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(1024 * good.astype(np.float32).astype(float)).astype(int) + 100_000
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 300)
    expected = (centred @ axes / np.sqrt(values))[:, ::-1][:, :8]
    white = got["whitened"].to_numpy().reshape(300, 8)
    assert np.allclose(white * np.sign((white * expected).sum(axis=0)), expected, atol=1e-6)
    assert got["vec_id"].tolist() == np.repeat(np.arange(300), 8).tolist() and set(got["n"]) == {300}
    assert got["deviation"].tolist() == np.repeat(((300 * x - x.sum(axis=0))**2).sum(axis=1), 8).tolist()
    assert np.allclose(got["explained"][:8], values[::-1][:8] / values.sum()) and got["identity_error"].max() < 1e-6


def test_whitening_without_variance_and_with_huge_numbers(spark):
    kind = "vec_id long, embedding array<double>"
    for rows in ([], [(1, None)], [(1, [])], [(1, [2.0, 3.0]), (2, [2.0, 3.0])]):
        assert whitening.whiten(spark.createDataFrame(rows, kind)).collect() == []
    huge = whitening.whiten(spark.createDataFrame([(1, [1e300, 0.0]), (2, [0.0, 0.0]), (3, [0.0, 0.0])], kind)).collect()
    assert [(r.vec_id, r.deviation, r.component) for r in sorted(huge)] == [(1, None, 1), (2, None, 1), (3, None, 1)]


def plain_words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_licences_equal_brute_force(spark):
    """Made-up texts around notices, some of which are cut, wrapped as comments or have words changed."""
    rng = random.Random(9)
    notices = {label: plain_words(text) for label, text in NOTICES.items()}
    noise = ["lorem", "ipsum", "the", "of", "and", "software", "é", "x2"]
    texts = [None, "", "!?", "MIT License", "mit  LICENSE mit license permit license", "The General\nPublic-License!", "mit licenses"]
    for _ in range(60):
        words = list(notices[rng.choice(sorted(notices))])
        for _ in range(rng.choice([0, 3, 10, 30])):
            words[rng.randrange(len(words))] = rng.choice(noise)
        around = rng.choices(noise, k=rng.choice([0, 5, 500]))
        at = rng.randint(0, len(around))
        texts.append(rng.choice([" ", "\n * ", ", "]).join(around[:at] + words + around[at:]).title())
    docs = spark.createDataFrame([(i // 2, t, "clash", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, base string, row int")
    found = licences.scan_licences(docs).collect()
    assert len(found) == len(texts)
    step = max(map(len, notices.values()))

    def plain(i: int, text: str | None) -> tuple:
        words = plain_words(text)
        places = {p: [k for k in range(len(words)) if words[k:k + len(p.split())] == p.split()] for p in PHRASES}
        every = sorted(k for found in places.values() for k in found)
        quoted = {}
        for start in range(0, len(words), step):
            block = set(words[start:start + 2 * step])
            for label, notice in notices.items():
                share = len(block & set(notice)) / len(set(notice))
                if share >= licences.THRESHOLD and share > quoted.get(label, (0, 0))[1]:
                    quoted[label] = (start, share)
        return (i // 2, len(words), len(every), every[0] if every else None, every[-1] if every else None,
                tuple(sorted({PHRASES[p] for p in places if places[p]})),
                tuple((label, *quoted[label]) for label in sorted(quoted)),
                1.0 if every else max((share for _, share in quoted.values()), default=0.0))

    got = [(r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, tuple(r.base), tuple(map(tuple, r.quoted)), r.score)
           for r in found]
    assert sorted(got, key=str) == sorted((plain(i, t) for i, t in enumerate(texts)), key=str)
    assert sum(bool(r.quoted) for r in found) >= 20


def test_long_texts_are_read_in_parts(monkeypatch):
    """Blocks and words are the same however few words are read at a time."""
    text = licences.Text(" ".join(["word"] * 500 + NOTICES["mit"].split() + ["word"] * 500))
    order = {word: i for i, word in enumerate(sorted(set(licences.words_of(NOTICES["mit"]))))}
    whole = list(licences._blocks(text, 90, order, frozenset(range(20)), 30))
    monkeypatch.setattr(licences, "WORDS_AT_ONCE", 200)
    assert whole == list(licences._blocks(text, 90, order, frozenset(range(20)), 30)) and whole
