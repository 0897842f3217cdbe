"""The cuckoo filter against a set, and line removal against a plain loop."""

from __future__ import annotations

import hashlib

import numpy as np

from roadlens.llm import line_dedup
from roadlens.llm.cuckoo import CuckooFilter
from roadlens.llm.line_dedup import LineIndex, without_repeated_lines

BLANK = " \t\n\x0b\x0c\r"
UPPER = {c: c + 32 for c in range(65, 91)}

# Made up for these tests: copies, case and blank variants, short and odd lines.
DOCS = [
    (3, "Share this page with friends\nUnique line number three\n\nok"),
    (1, "  share THIS page with friends \t\nshare this page with friends\nfirst text of its own"),
    (2, None), (4, ""), (None, "share this page with friends"),
    (7, "ÄÖÜ äöü\nÄöü äöü ß é ñ\nshort\nshort"), (9, "Äöü äöü ß É ñ\nÄöü äöü ß é ñ\nshort"),
    (5, "\n".join(["again and again"] * 3000)), (6, "again and again\nshare this page with friends"),
]


def expected(docs):
    def key(line):
        k = line.strip(BLANK).translate(UPPER)
        return k if len(k) >= 10 else None

    held = {}
    for doc_id, text in docs:
        for line in (text or "").split("\n") if doc_id is not None else []:
            held.setdefault(key(line), set()).add(doc_id)
    out = {}
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or key(x) is None or min(held[key(x)]) == doc_id]
        out[doc_id] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def result(df):
    return {r["doc_id"]: (r["_lines"]["kept"], r["_lines"]["total"], r["_lines"]["dropped"]) for r in df.collect()}


def frame(spark, docs):
    return spark.createDataFrame(docs, "doc_id long, text string")


def test_filter_holds_what_was_added_and_forgets_what_was_removed():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**64, 60_000, np.uint64))
    made = CuckooFilter.of(keys[:40_000])
    assert made.holds(keys[:40_000]).all()
    assert made.holds(keys[40_000:]).mean() < 0.002
    made.remove(keys[:20_000])
    assert made.holds(keys[20_000:40_000]).all()
    assert made.holds(keys[:20_000]).mean() < 0.002
    assert CuckooFilter.from_bytes(made.to_bytes()).holds(keys[20_000:40_000]).all()


def test_lines_equal_a_plain_loop(spark):
    assert result(without_repeated_lines(frame(spark, DOCS))) == expected(DOCS)


def test_empty_table(spark):
    assert without_repeated_lines(frame(spark, [])).count() == 0


def test_insert_and_delete_are_reversible(spark):
    first, later = DOCS[:5], DOCS[5:]
    index = LineIndex.empty(spark).insert(frame(spark, first)).insert(frame(spark, later))
    assert result(index.clean(frame(spark, DOCS))) == expected(DOCS)
    gone = frame(spark, [(1, None), (5, None)])
    left = [d for d in DOCS if d[0] not in (1, 5)]
    index = index.delete(gone)
    assert result(index.clean(frame(spark, left))) == expected(left)
    back = index.insert(frame(spark, [d for d in DOCS if d[0] in (1, 5)]))
    assert result(back.clean(frame(spark, DOCS))) == expected(DOCS)


def test_text_digest_is_of_the_kept_text(spark):
    kept = result(without_repeated_lines(frame(spark, [(1, "é\nx")])))[1][0]
    assert hashlib.sha256(kept.encode()).hexdigest() == hashlib.sha256("é\nx".encode()).hexdigest()


def test_only_keys_met_before_pass_the_filters(spark):
    """Two hundred made-up lines of their own, and one that five documents share."""
    docs = [(i, "\n".join(f"line {i} number {j} of its own" for j in range(20)) + ("\nshared by several" if i % 2 else ""))
            for i in range(10)]
    delivery = frame(spark, docs).repartition(3)
    references = line_dedup.line_references(delivery)
    empty = LineIndex.empty(spark)
    passed = line_dedup.pass_filters(references, empty.filters, 2).collect()
    shared = line_dedup._key(b"shared by several", 10)
    assert shared in [bytes(r.key) for r in passed if r.key] and sum(r.key is not None for r in passed) < 5
    assert sum(r.learned or 0 for r in passed) >= 197
    index = empty.insert(delivery)
    again = line_dedup.pass_filters(references, index.filters, index.shards)
    assert again.where("key IS NOT NULL").count() == 201 == index.keys
