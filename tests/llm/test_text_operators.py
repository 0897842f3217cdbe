"""The text operators against other libraries, brute force and exact round trips, odd rows included."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from roadlens.llm import bpe, html_text, language, neighbours, packing, quality, simhash, url_filter

# Made-up texts: NULL, empty, blank runs, one long run, mixed scripts.
ODD_TEXTS = [None, "", " ", "\n\n", "a" * 5000, "  two  spaces ", "it's 'll <|endoftext|>", "漢字 é\u0301 👍🏽\x85\x1c x", "١٢ ½ Ⅷ"]


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def documents(spark, texts=ODD_TEXTS):
    return frame(spark, [(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")


def test_encoding_equals_tiktoken(spark):
    rank_file = bpe.read_vocabulary()
    codec = bpe.BytePairCodec(rank_file)
    known = tiktoken.Encoding("t", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    rows = bpe.with_token_ids(documents(spark), rank_file).withColumn(
        "back", bpe.decode(spark, F.col("token_ids"), rank_file)).collect()
    assert [r.token_ids for r in rows] == [known.encode_ordinary(t or "") for t in ODD_TEXTS]
    assert [bytes(r.back) for r in rows] == [(t or "").encode() for t in ODD_TEXTS]
    rng = random.Random(3)
    parts = ["a", "b", " ", "\n", "the", "ing", "'s", "1", "=", "é", "漢", "\u0301"]
    for _ in range(3000):
        text = "".join(rng.choices(rng.sample(parts, rng.randint(1, 6)), k=rng.randint(0, 200)))
        assert codec.encode(text).tolist() == known.encode_ordinary(text)


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, k=120)) for _ in range(60)]
    for i in range(40):  # chains of edited copies
        copy = texts[i % 7 if i < 30 else -1].split()
        copy[rng.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    texts += [texts[0].upper(), None, "", " \t", "two words"]
    rows = simhash.near_duplicates(frame(spark, list(enumerate(texts)), "doc_id long, text string")).collect()
    prints = {r.doc_id: r.fingerprint & (2**64 - 1) for r in rows}

    def plain(text):
        found = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        runs = [b" ".join(found[i:i + 4]) for i in range(max(1, len(found) - 3))] if found else []
        hashes = [xxhash.xxh64_intdigest(x, 42) for x in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    assert prints == {i: plain(t) for i, t in enumerate(texts)}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    assert {r.doc_id: r.component_id for r in rows} == group


def test_url_verdicts_equal_all_rules_in_turn(spark):
    sites = {"org/": False, "example.org/es/": True, "example.org/en/1": True, "com/fr/": False}
    urls = [None, "", "no scheme", "http://", "HTTP://A.Example.ORG/es/x?y", "http://example.org/en/19#1", "http://xorg/",
            "http://example.org", "http://a.com/fr/", "http://a.com/FR/", "http://free-bets.example.net/a/b",
            "http://alphabets.net/", "x://h/p://q?r", "http://casino.org/en/", "http://a\nb.com/fr/\nc"]
    rules = [url_filter.site_rule(s, b) for s, b in sites.items()] + [url_filter.word_rule("bets")]
    got = url_filter.judge(frame(spark, [(u,) for u in urls], "url string"), rules).collect()
    for row in got:
        host, path = "", ""
        if row.url and "://" in row.url:
            rest = row.url.split("://", 1)[1]
            host = re.match(r"[^/?#]*", rest)[0]
            path, host = re.match(r"[^?#]*", rest[len(host):])[0], host.lower()
        fitting = [s for s in sites if ("." + host).endswith("." + s.split("/")[0]) and path.startswith(s[s.index("/"):])]
        best = max(fitting, key=len, default=None)
        word = "bets" if "bets" in re.split("[.-]", host) else None
        assert (row.host, row.path, row.matched) == (host, path, best or word)
        assert row.blocked == (sites[best] if best else bool(word))


PAGE = ('<html><head><title>T</title></head><body><nav><li>Home<li>About</nav><div class="cookie-notice">Accept</div>'
        "<article><h1>{0}</h1><p>One &amp; <b>bo</b>ld\n {0}<p>Two {0}</article><aside>More</aside><footer>F</footer>")


def test_article_text(spark):
    pages = [(i, f"http://a.com/{i}", PAGE.format(f"word{i}")) for i in range(6)]
    pages += [(6, None, None), (7, "http://b.com", "plain text"), (8, "http://b.com/", ""),
              (9, "http://c.com/", "<body><div><p>Only a</p> div<script>x<p>y</script></div><form>Name</form>")]
    got = {r.page_id: r.main_text for r in html_text.with_main_text(
        frame(spark, pages, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(6)] == [f"word{i} One & bold word{i} Two word{i}" for i in range(6)]
    assert [got[i] for i in (6, 7, 8, 9)] == ["", "plain text", "", "Only a div"]


def article_texts(spark, pages):
    """The main text of pages that share a host."""
    rows = [(i, f"http://a.com/{i}", page) for i, page in enumerate(pages)]
    got = html_text.with_main_text(frame(spark, rows, "page_id long, url string, html string"))
    return [r.main_text for r in got.orderBy("page_id").collect()]


def test_text_that_a_host_repeats_stays_in_the_article(spark):
    page = ("<body><article><header><h1>Title {0}</h1></header><h2>Summary</h2><p>Text {0}</p><table>"
            + "<tr><td>{0}</td><td class='unit'>kg</td></tr>" * 6 + "</table></article></body>")
    assert article_texts(spark, [page.format(i) for i in range(7)]) == [
        f"Title {i} Summary Text {i}" + f" {i} kg" * 6 for i in range(7)]


def test_class_names_do_not_hide_the_article(spark):
    head = "<html class='no-banner'><head><title>Site</title>"
    assert article_texts(spark, [f"{head}</head><body class='has-sidebar'><p>One</p></body>"]) == ["One"]
    assert article_texts(spark, [f"{head}<body class='sidebar'><div class='no-sidebar'><p>Two</p></div></body>"]) == ["Two"]
    assert article_texts(spark, [f"{head}</head><body><article class='post comments-open'>Three</article>"]) == ["Three"]


def test_text_beside_the_main_block_is_kept(spark):
    page = ("<body><div class='top'>My site</div><h1>Title {0}</h1><ul><li>Point {0}</ul><div class='text'>{1}</div>"
            "<div class='legal'>All rights</div></body>")
    assert article_texts(spark, [page.format(i, f"word{i} " * 99) for i in range(6)]) == [
        f"Title {i} Point {i} " + " ".join([f"word{i}"] * 99) for i in range(6)]
    several = "<article class='lead'>One</article><div><article class='post'>Two, longer</article></div><article>Three"
    assert article_texts(spark, [several]) == ["One Two, longer Three"]


def test_wrappers_do_not_grow_with_the_titles_of_a_host(spark):
    page = "<body id='p-{0}' class='on-{0}'><h2 id='history-of-{0}'>{0}</h2><div id='sidebar'>Menu</div><p>Text {0}</p></body>"
    names = ["rome", "athens", "sparta", "troy"]
    pages = frame(spark, [("a.com", page.format(x)) for x in names], "host string, html string")
    one, every = (html_text.infer_wrappers(x).first().wrapper for x in (pages.limit(1), pages))
    assert len(every) <= len(one)
    assert article_texts(spark, [page.format(x) for x in names]) == [f"{x} Text {x}" for x in names]


def test_text_after_icons_and_in_formulas_is_kept(spark):
    page = ("<article><p><svg class='icon'/>Before <svg viewBox='0 0 1 1'><path d='M0'/><text>x</text></svg>and after "
            "<math><mi>a</mi><mo>=</mo><mn>2</mn></math><math/>.</p><p>End</p></article>")
    assert article_texts(spark, [page]) == ["Before and after a=2. End"]


def test_packed_rows_hold_every_token(spark):
    ids = {i: list(range(n)) for i, n in enumerate([0, 1, 9, 10, 35, 3, 3, 3])} | {8: None}
    rows = packing.pack(frame(spark, list(ids.items()), "doc_id long, token_ids array<int>"), 99, 10).collect()
    back = {}
    for row in rows:
        line = np.frombuffer(row.input_ids, "<u2")
        assert len(line) == 10 and row.position_resets == [x for x in row.segment_ends if x < 10]
        for part, begin in zip(row.segments, row.segment_ends):
            back.setdefault(part.doc_id, {})[part.start] = line[begin:begin + part.length].tolist()
    assert {d: sum((parts[s] for s in sorted(parts)), []) for d, parts in back.items()} == {
        d: x + [99] for d, x in ids.items() if x}


def test_neighbours_find_nine_in_ten(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, (1500, 1))
    vectors[700:] = vectors[3]  # half of the rows are copies
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [1.0, None] * 8), (2080, [1.0])]
    rows = frame(spark, [(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(rows, F.col("vec_id") % 100 == 0, 10).toPandas()
    found = 0
    for query, mine in got.groupby("query_id"):
        products = vectors @ vectors[query]
        order = [i for i in np.lexsort((np.arange(1500), -np.round(products, 9))) if i != query][:10]
        found += len(set(order) & set(mine["vec_id"]))
        assert np.allclose(mine["score"], products[mine["vec_id"]]) and len(mine) == 10
    assert got["query_id"].nunique() == 15 and found >= 0.9 * 150


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_held_out_accuracy(spark, scale):
    source = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    labels = spark.read.parquet(f"{source}/labels.parquet")
    scored = quality.document_quality(spark, source).where("held_out").join(labels, "doc_id")
    assert scored.select(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95
    langs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, source).where("held_out").join(langs, "doc_id")
    assert found.select(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.95


def test_languages_of_many_scripts_are_told_apart():
    # Made-up words; only their letters tell the languages apart.
    rng = random.Random(4)
    scripts = {"latin": 0x61, "greek": 0x3B1, "hebrew": 0x5D0, "georgian": 0x10D0, "armenian": 0x561, "thai": 0xE01}
    letters = {name: [chr(first + i) for i in range(24)] for name, first in scripts.items()}
    letters |= {f"han{i}": [chr(0x4E00 + 500 * i + j) for j in range(500)] for i in range(4)}

    def text(name, words):
        return " ".join("".join(rng.choices(letters[name], k=rng.randint(2, 7))) for _ in range(words))

    parser = language.CrossParser(tuple((x, text(x, 600), (text(x, 60),)) for x in letters))
    assert parser.predict([text(x, 12) for x in letters])[0] == list(letters)


def test_models_without_anything_to_learn_from(spark):
    docs = frame(spark, [(1, None, None, 0), (2, "text", None, None)], "doc_id long, text string, lang string, n_chars long")
    labels = frame(spark, [], "doc_id long, quality int")
    assert quality.with_quality(docs, labels).count() == 2
    rows = docs.select(language.identify(spark, F.col("text"), language.learn(docs)).alias("x")).collect()
    assert {r.x.lang for r in rows} == {"und"}


def test_repeated_queries_and_vectors_of_several_lengths(spark):
    rows = [(i, [float(i), 1.0]) for i in range(1, 6)] + [(2, [2.0, 1.0])] * 3 + [(10, [1.0]), (11, [3.0]), (12, [2.0])]
    got = neighbours.nearest_neighbours(frame(spark, rows, "vec_id long, embedding array<double>"), F.col("vec_id").isin(2, 10), 3)
    assert sorted(map(tuple, got.collect())) == [
        (2, 1, 5, 11.0), (2, 2, 4, 9.0), (2, 3, 3, 7.0), (10, 1, 11, 3.0), (10, 2, 12, 2.0)]
