"""The corpus pipeline on made-up documents, operators beside columns of any name, and language phrases by hand."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from roadlens.llm import language, quality
from test_text_operators import frame

WORDS = "river stone morning window garden letter winter bridge candle market shadow ribbon harbor meadow kettle".split()
#: Names that the operators use, or used, for columns of their own.
CLASHES = ("_drop _lines dropped lines _y label x quality_score token_ids component_id fingerprint key owner edits item_id _n "
           "row page host").split()


def prose(rng, count=80):
    return " ".join(rng.choices(WORDS, k=count)).capitalize() + "."


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Good prose and junk with labels; then copies, a shared line and a benchmark passage among good documents."""
    rng, folder = random.Random(1), str(tmp_path_factory.mktemp("corpus"))
    texts = {i: prose(rng) if i % 2 else " ".join(rng.choices(["$$", "x1!", "@@", "|", "99"], k=60)) for i in range(200)}
    item = " ".join(rng.choices(["zebra", "quartz", "violin", "planet", "copper", "orchid"], k=40))
    texts[1] = prose(rng, 900)
    texts |= {301: texts[1].replace(".", "!"), 303: f"{prose(rng)}\nSubscribe to our garden letter", 305: f"{prose(rng)}\nSubscribe to our garden letter",
              307: f"{prose(rng)} {item} {prose(rng)}", 308: None, 310: ""}
    rows = [(i, t, None if t is None else len(t), *range(len(CLASHES))) for i, t in texts.items()]
    schema = "doc_id long, text string, n_chars long, " + ", ".join(f"{c} int" for c in CLASHES)
    frame(spark, rows, schema).write.parquet(f"{folder}/documents.parquet")
    frame(spark, [(i, i % 2) for i in range(200)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    frame(spark, [(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts


def test_stages_take_effect_and_keep_all_columns(spark, corpus):
    folder, texts = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns and docs.first()[CLASHES[3]] == 3
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    good, lines, unique, clean = left.values()
    odd = {i for i in texts if i % 2}
    assert odd <= good.keys() and not good.keys() & set(range(0, 200, 2))
    assert lines[303].endswith("letter") and "Subscribe" not in lines[305] and lines[1] == texts[1]
    assert 1 in unique and 301 not in unique and len(lines) - len(unique) < 4
    assert unique.keys() - clean.keys() == {307}
    ids = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in ids} == clean.keys() and all(r.decodes_back for r in ids)


def plain_phrases(text, learned):
    """Breaks of a text into the longest phrases that stand in the learned text, one character after another."""
    phrase, count = "", 0
    for letter in text:
        if phrase + letter in learned:
            phrase += letter
        else:
            known = letter in learned
            count, phrase = count + (1 if known or letter == " " else 2), letter if known else ""
    return count


def test_phrases_equal_naive_longest_matches():
    rng = random.Random(5)
    learned = ["".join(rng.choices(letters, k=900)) for letters in ("abcde ", "abxyz ")]
    learned = [" ".join(x.split()) for x in learned]
    parser = language.CrossParser(tuple((str(i), text, ()) for i, text in enumerate(learned)))
    texts = ["".join(rng.choices("abcdeé ", k=n)) for n in (0, 1, 5, 255, 256, 257, 5000)]
    texts += [learned[0][100:800], "a" * 1000, (learned[1][:300] + "q") * 4]  # phrases longer than a window
    texts = [" ".join(x.split()) for x in texts]
    found, _ = parser.phrases(texts)
    assert found.tolist() == [[plain_phrases(text, own) for text in texts] for own in learned]


def test_numbers_are_no_letters(spark):
    parser = language.CrossParser((("en", "some words", ()),))
    assert parser.predict(["½", "②", "²", "Ⅷ", "12", "", "word"])[0] == ["und"] * 6 + ["en"]
