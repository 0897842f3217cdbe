"""Pattern rules of filter lists, one by one and many at a time. All URLs and rules are made up."""

from __future__ import annotations

import random
import re

import pytest

from roadlens.llm import url_filter as U
from test_text_operators import frame


def judged(spark, urls, rules):
    rows = frame(spark, [(i, url) for i, url in enumerate(urls)], "page_id long, url string")
    return {r.url: (r.matched, r.blocked) for r in U.judge(rows, rules).collect()}


@pytest.mark.parametrize("rule, hits, misses", [
    ("||shop.com^", ["http://shop.com", "http://a.shop.com/x"], ["http://myshop.com/", "http://shop.com.au/", "http://x.org/shop.com/"]),
    ("/ads/", ["http://a.com/x/ads/1"], ["http://a.com/loads/", "http://ads.com/"]),
    ("*promo*", ["http://a.com/xpromo1"], ["http://a.com/pro-mo"]),
    ("|news.", ["http://news.org/"], ["http://a.news.org/"]),
    ("/end|", ["http://a.com/end"], ["http://a.com/end/", "http://a.com/ends"]),
    ("||a.com/*/buy^", ["http://a.com/x/y/buy?z", "http://b.a.com/1/buy/"], ["http://a.com/buy", "http://a.com/x/buyer"]),
])
def test_syntax(spark, rule, hits, misses):
    got = judged(spark, hits + misses, [U.pattern_rule(rule)])
    assert [got[url][1] for url in hits + misses] == [True] * len(hits) + [False] * len(misses)


def test_exceptions_and_reading(spark):
    lines = frame(spark, [("! a comment",), ("||a.com^",), ("",), (None,), ("@@/free/",), ("||a.com^",)], "value string")
    rules = U.read_pattern_rules(lines)
    assert [r.name for r in rules] == ["@@/free/", "||a.com^"]
    assert judged(spark, ["http://a.com/x", "http://a.com/free/x", "http://b.com/"], rules) == {
        "http://a.com/x": ("||a.com^", True), "http://a.com/free/x": ("@@/free/", False), "http://b.com/": (None, False)}


def test_many_rules_judge_as_running_them_all(spark):
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdef", k=rng.randint(1, 4))) for _ in range(150)]

    def rule():
        a, b, c = rng.choices(words, k=3)
        return rng.choice(["", "", "", "@@"]) + rng.choice(
            [f"||{a}.{b}^", f"||{a}.com/{b}", f"/{a}/{b}/", f"/{a}-{b}^", f"|{a}.{b}/*{c}", f"/{a}*{b}|", f".{a}/{b}^"])

    rules = [U.pattern_rule(text) for text in sorted({rule() for _ in range(20_000)})]
    urls = ["http://{}.{}/{}/{}/{}-{}".format(*rng.choices(words, k=6)) for _ in range(120)] + [
        "http://{}.com/{}".format(*rng.choices(words, k=2)) for _ in range(120)] + [None, "", "no url"]
    compiled = [(r, re.compile(r.pattern.replace(r"\z", r"\Z"))) for r in rules]

    def plain(url):
        place = (url or "").partition("://")[2]
        hits = [(r.priority, r.name, r.block) for r, pattern in compiled if pattern.search(place)] if place else []
        best = max((h[0] for h in hits), default=None)
        return any(h[2] for h in hits if h[0] == best), {h[1] for h in hits if h[0] == best} or {None}

    got = judged(spark, urls, rules)
    assert sum(matched is not None for matched, _ in got.values()) > 50 and any(blocked for _, blocked in got.values())
    for url, (matched, blocked) in got.items():
        expected, names = plain(url)
        assert blocked == expected and matched in names, url
