"""URL filtering with pattern rules that are found by their rarest literal token.

Every rule is a regular expression plus the literal tokens (runs of letters and digits)
that any URL it matches must contain as whole tokens. A rule is filed under the one of
them that occurs in the fewest rules, in a hash table of buckets that is a constant of the
plan. A URL looks up its own tokens there, and only the rules it fetches are run. The work
per URL so depends on the rules that share a token with it, not on the length of the
list, and the table is read once, without a shuffle.

Three kinds of rules compile to this form: site rules (a host with its subdomains and a path
prefix, to allow or block), word rules (a host with such a word is blocked), and pattern rules in the
syntax of common filter lists, which can be read from a file or table.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.tables import read_table

#: Host words that mark advertising, gambling, adult and spam sites.
BLOCKED_WORDS = (
    "ads", "adserver", "adult", "bet", "bets", "betting", "casino", "escort", "gambling", "jackpot", "pharma",
    "pills", "poker", "porn", "porno", "sex", "slots", "spam", "tracker", "viagra", "warez", "xxx",
)


@dataclass(frozen=True)
class Rule:
    """``name`` is reported, ``pattern`` is run against host + path, and the highest
    ``priority`` among the matching rules decides; equal ones go to the smaller name."""

    name: str
    pattern: str
    tokens: tuple[str, ...]
    block: bool
    priority: int


def site_rule(site: str, block: bool) -> Rule:
    """A rule such as ``example.org/es/``: that host and its subdomains, paths that start so.

    The longest matching site rule wins, over any word rule.
    """
    closed = re.findall(r"[A-Za-z0-9]+(?=[^A-Za-z0-9])", site)  # a prefix may end inside a URL's token
    return Rule(site, rf"^(?:[^/]*\.)?{_quoted(site)}", tuple(closed), block, 1 + len(site))


def word_rule(word: str) -> Rule:
    """Blocks hosts that have ``word`` between dots or hyphens."""
    return Rule(word, rf"^(?:[^/]*[.-])?{_quoted(word)}(?:[.-][^/]*)?(?:/|\z)", (word,), True, 0)


#: In a pattern rule: the end of the URL, or any sign that is neither letter nor digit nor one of ``_ - . %``.
_SEPARATOR = r"(?:[^A-Za-z0-9_.%-]|\z)"
#: Parts of URLs that serve advertising wherever they stand.
BLOCKED_PATTERNS = ("/adserver/", "/adclick^", "/banner-ads/", "/popunder^", "||ads.*/click^")


def pattern_rule(text: str) -> Rule:
    """A rule of a filter list, run against host and path.

    ``||`` in front stands for the start of the host or of a subdomain, ``|`` for the URL's start or end, ``*`` for
    anything and ``^`` for a separator. ``@@`` makes an exception: it allows what other pattern and word rules block.
    """
    body = text.removeprefix("@@")
    anchor = "||" if body.startswith("||") else "|" if body.startswith("|") else ""
    inner = body[len(anchor):]
    end, inner = inner.endswith("|"), inner.removesuffix("|")
    pattern = "".join(".*" if c == "*" else _SEPARATOR if c == "^" else _quoted(c) for c in inner)
    pattern = {"||": r"^(?:[^/]*\.)?", "|": "^", "": ""}[anchor] + pattern + (r"\z" if end else "")
    # A token counts if nothing can lengthen it: it ends at a sign of the rule or at an anchor.
    whole = ("/" if anchor else "*") + inner + ("/" if end else "*")
    tokens = re.findall(r"(?<=[^A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])", whole)
    return Rule(text, "(?s)" + pattern, tuple(tokens), text == body, 0 if text == body else 1)


def read_pattern_rules(lines: DataFrame) -> list[Rule]:
    """The pattern rules in a table of text lines (its first column), such as ``spark.read.text(path)``.

    Blank lines and comments (``!`` in front) are left out, repeated rules count once. The list becomes a part of the
    plan, so it must fit the driver.
    """
    text = F.trim(F.col(lines.columns[0]))
    rows = lines.select(text.alias("rule")).where("rule <> '' AND NOT startswith(rule, '!')").distinct().orderBy("rule")
    return [pattern_rule(row.rule) for row in rows.collect()]


def _quoted(text: str) -> str:
    return re.sub(r"([^A-Za-z0-9/])", r"\\\1", text)


def _index(rules: Sequence[Rule]) -> tuple[Column, int]:
    """The hash table: an array of buckets, each an array of rules, and the number of buckets."""
    common = Counter(token for rule in rules for token in set(rule.tokens))
    size = max(1, 2 * len(rules))
    buckets: list[list[dict]] = [[] for _ in range(size)]
    for rule in rules:
        token = min(rule.tokens, key=lambda t: (common[t], -len(t), t), default="")  # without any, it runs for all
        buckets[zlib.crc32(token.encode()) % size].append({
            "token": token, "priority": rule.priority, "name": rule.name, "block": rule.block,
            "pattern": rule.pattern})
    kind = "array<array<struct<token:string,priority:int,name:string,block:boolean,pattern:string>>>"
    return F.from_json(F.lit(json.dumps(buckets)), kind), size


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``pages`` with columns host, path, matched (the deciding rule's name, or NULL) and blocked.

    Only the column ``url`` is read. NULL and malformed URLs have an empty host and path, match
    no rule and are not blocked. Columns of these four names are replaced.
    """
    index, size = _index(rules)
    parts = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    place = F.concat("host", "path")
    tokens = F.array_distinct(F.concat(F.array(F.lit("")), F.split(place, "[^A-Za-z0-9]+")))
    fetched = F.flatten(F.transform(tokens, lambda token: F.filter(
        F.get(index, (F.crc32(token) % size).cast("int")), lambda rule: rule["token"] == token)))
    matching = F.filter(fetched, lambda rule: F.regexp(place, rule["pattern"]))
    best = F.array_max(F.transform(matching, lambda rule: F.struct(
        rule["priority"].alias("priority"), rule["block"].alias("block"), rule["name"].alias("name"))))
    return (parts.withColumn("_best", best)
            .withColumns({"matched": F.col("_best.name"), "site_rule": F.col("_best.priority") > 1,
                          "blocked": F.coalesce("_best.block", F.lit(False))})
            .drop("_best"))


#: Which parts of the crawl to keep whatever their hosts' words say, and which to leave out.
SITE_RULES = (
    site_rule("org/", block=False), site_rule("example.org/es/", block=True),
    site_rule("example.org/en/1", block=True), site_rule("com/fr/", block=False), site_rule("com/de/", block=True),
)


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge every page by its URL: the site rule that applies, if any, else the host's words and the patterns."""
    rules = [*SITE_RULES, *map(word_rule, BLOCKED_WORDS), *map(pattern_rule, BLOCKED_PATTERNS)]
    judged = judge(read_table(spark, source_dir, "pages").select("page_id", "url"), rules)
    return judged.select(
        "page_id", "host", "path",
        F.when(F.col("site_rule"), F.col("matched")).alias("rule"),
        F.when(F.col("blocked"), "block").otherwise("allow").alias("verdict"),
        "matched",
    )
