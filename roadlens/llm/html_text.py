"""Main text of web pages, by wrappers inferred from the pages of each host.

A wrapper is a union-free regular expression over a site's tags and texts. It is inferred by
aligning pages one after another:

* siblings that come again, alone or in a run, become a repeated group;
* an element that only some pages have becomes optional;
* a text that differs between pages becomes a slot, one that never does belongs to the
  template.

Aligning is done within each batch of pages first and then over the batches' wrappers, so all
pages take part and none of a large host's pages gather in one task. The wrapper tells two things:

* where the article is on pages without ``article`` or ``main`` elements: it leaves only parts whose text
  is the same on most of the host's pages;
* which links inside articles are the site's and not the article's: parts that consist of links and
  read the same on most pages are menus or adverts.

Other menus, adverts and the like are left out by tag and class name; all other text of
the article is kept, also what its host repeats on every page.
"""

from __future__ import annotations

import html
import json
import re
import uuid
from collections.abc import Iterator
from itertools import takewhile

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.tables import read_table
from roadlens.llm.url_filter import host_of
from roadlens.session import shared_path

#: Elements whose content is never text.
UNREAD = "script|style|noscript|template|svg|iframe|object|canvas|textarea"
#: Elements within a line of text; all others begin a block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike "
                   "strong sub sup time tt u var wbr img label "
                   "math mrow mi mn mo ms mtext msup msub msubsup mfrac msqrt mroot mover munder munderover mstyle "
                   "mspace mpadded semantics annotation".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end where the next of their kind begins.
SELF_ENDING = frozenset("p li dt dd tr td th option".split())
#: Elements that hold the article, whatever their class names say.
HOLDERS = frozenset("html body main article".split())
BOILERPLATE_TAGS = frozenset("head title nav header footer aside form menu dialog select button".split())
#: Words in class, id or role that mark what is not the article.
BOILERPLATE_WORDS = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
                              "cookies disqus footer header menu modal nav navbar navigation newsletter notice pager "
                              "pagination paging popup promo related share sharing sidebar social sponsor sponsored "
                              "subscribe".split())
#: Words that say how a part looks, not what is in it: share-buttons are for sharing, but a share-price is a price.
SHAPE_WORDS = frozenset("area bar block body bottom box button buttons container content form group icon icons inner item "
                        "items left link links list main media outer panel post posts right row section signup slot small "
                        "thread top unit widget widgets wrap wrapper".split())
#: Pages that must agree on a part's text, besides being most of the host's, before it belongs to the template.
TEMPLATE_PAGES = 2
MAIN_TAGS = ("article", "main")
#: Inside an article these are its title and notes, not the site's.
OWN_PARTS = frozenset(("header", "footer"))
#: Partial wrappers of a host are merged in so many groups before the last merge.
MERGE_GROUPS = 32

_TOKEN = re.compile(rf"(?is)<!--.*?(?:-->|\Z)|<svg\b(?:\"[^\"]*\"|'[^']*'|[^>\"'])*/>"
                    rf"|<({UNREAD})\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
                    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>")
_NAMES = re.compile(r"""(?i)(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
_HEADING = re.compile(r"h[1-6](?![^.])")
#: Names that tell what stands beside or in an element, not what it is.
_LAYOUT = re.compile(r"(?<!\S)(?:no|has|with|without)-\S+")


def _marks(attributes: str, inside: bool) -> tuple[list[str], set[str]]:
    """An element's class names, and the words that mark it as not the article.

    Outside of articles any word of a name counts. Inside, the one that names the thing must be such a word.
    """
    named = [(m[0].lower(), next(filter(None, m[1:]), "").lower()) for m in _NAMES.findall(attributes or "")]
    found = set()
    for name in _LAYOUT.sub("", " ".join(value for _, value in named)).split():
        words = [word for word in re.split(r"[^a-z]+", name) if len(word) > 1]
        while inside and len(words) > 1 and words[-1] in SHAPE_WORDS:
            words.pop()
        found |= BOILERPLATE_WORDS.intersection(words[-1:] if inside else words)
    return [x for kind, value in named if kind == "class" for x in value.split()], found


class Element:
    """A block of a page: its tag with class names, and texts and blocks in page order."""

    __slots__ = ("key", "tag", "noise", "items", "inside", "plain")

    def __init__(self, tag: str, attributes: str = "", inside: bool = False):
        self.tag, self.inside = tag, inside or tag in MAIN_TAGS
        classes, words = _marks(attributes, inside)
        # Without ids, which are often made from a page's own titles; nor do the holders' classes tell places apart.
        self.key = tag + "".join("." + re.sub(r"\d+", "#", x) for x in classes if tag not in HOLDERS)
        marks = {tag} & BOILERPLATE_TAGS | words
        self.noise = tag not in HOLDERS and bool(marks - OWN_PARTS if inside else marks)
        self.items: list[str | Element] = []
        self.plain = False  # whether it has text of its own that is no link

    def only_links(self) -> bool:
        kids = [x for x in self.items if isinstance(x, Element)]
        return not self.plain and all(x.only_links() for x in kids)


def parse(page: str) -> Element:
    """The blocks of a page. Missing and surplus end tags are tolerated."""
    root, at, linked = Element("page"), 0, False
    stack = [root]

    def text(piece: str) -> None:
        items = stack[-1].items
        stack[-1].plain |= not linked and not piece.isspace()
        if items and isinstance(items[-1], str):
            items[-1] += piece
        else:
            items.append(piece)

    def close(tag: str, lowest: int) -> None:
        if depth := next((i for i in range(len(stack) - 1, lowest, -1) if stack[i].tag == tag), 0):
            del stack[depth:]

    for found in _TOKEN.finditer(page):
        if found.start() > at:
            text(page[at:found.start()])
        at = found.end()
        closing, tag = found[2], (found[3] or "").lower()
        if not tag:
            continue
        if tag == "a":
            linked = not closing
        if tag in INLINE:  # part of the text around it, unless a name marks it; then it stands nowhere
            if closing:
                close(tag, max(i for i, e in enumerate(stack) if e.tag not in INLINE))
            elif tag not in VOID and found[4] and _marks(found[4], True)[1] - OWN_PARTS:
                stack.append(Element(tag))
        elif tag in VOID:
            text(" ")
        elif closing:
            close(tag, 0)
        else:
            if tag in SELF_ENDING and stack[-1].tag == tag or stack[-1].tag == "head" and tag != "title":
                stack.pop()
            stack[-1].items.append(made := Element(tag, found[4], stack[-1].inside))
            stack.append(made)
    if at < len(page):
        text(page[at:])
    return root


def _clean(piece: str) -> str:
    return " ".join(html.unescape(piece).split())


def _together(hashes: list[int]) -> int | None:
    """One hash for all; 0 if any part is a slot."""
    return (xxhash.xxh32_intdigest(repr(hashes)) or 1 if all(hashes) else 0) if hashes else None


def _text_of(items: list[Element | str]) -> str:
    blocks: list[str] = []
    _collect(items, blocks)
    return " ".join(blocks)


def _link_parts(element: Element) -> list[Element]:
    """The outermost blocks in an article that consist of links, without headings."""
    kids = [x for x in element.items if isinstance(x, Element) and not x.noise and not _HEADING.match(x.key)]
    return [x for kid in kids for x in ([kid] if kid.only_links() and _text_of([kid]) else _link_parts(kid))]


def wrapper_of(element: Element) -> dict:
    """The wrapper of one page, without boilerplate; an article's inside is one slot beside its parts of links.

    ``text`` is a template text's hash, 0 for a slot, or None; ``whole`` is the same for all text below.
    """
    if element.tag in MAIN_TAGS:
        links: dict[str, dict] = {}
        for part in _link_parts(element):
            words = xxhash.xxh32_intdigest(_text_of([part])) or 1
            new = {"pages": 1, "text": words, "whole": words, "kids": {}}
            links[part.key] = align(links[part.key], new, same_page=True) if part.key in links else new
        return {"pages": 1, "text": 0, "whole": 0, "kids": links}
    texts = [x for x in element.items if isinstance(x, str) and _clean(x)]
    text = xxhash.xxh32_intdigest("\n".join(texts)) or 1 if texts else None
    kids: dict[str, dict] = {}
    hashes = [text]
    for child in element.items:
        if isinstance(child, Element) and not child.noise:
            new = wrapper_of(child)
            hashes.append(new["whole"])
            if child.key in kids:  # from there on the siblings are a group that repeats
                kids[child.key] = align(kids[child.key], new, same_page=True)
                for key in list(kids)[list(kids).index(child.key):]:
                    kids[key]["repeated"] = True
            else:
                kids[child.key] = new
    return {"pages": 1, "text": text, "whole": _together([x for x in hashes if x is not None]), "kids": kids}


def align(one: dict, other: dict, same_page: bool = False) -> dict:
    """The wrapper that both given ones are cases of. Siblings on the ``same_page`` count it once."""
    def common(part: str) -> int | None:
        known = {one[part], other[part]} - {None}
        return None if not known else known.pop() if len(known) == 1 else 0

    whole = _together([x["whole"] for x in (one, other) if x["whole"] is not None]) if same_page else common("whole")
    kids = {key: align(kid, other["kids"][key], same_page) if key in other["kids"] else kid
            for key, kid in one["kids"].items()}
    kids |= {key: kid for key, kid in other["kids"].items() if key not in kids}
    made = {"pages": 1 if same_page else one["pages"] + other["pages"], "text": common("text"), "whole": whole,
            "kids": kids}
    if one.get("repeated") or other.get("repeated"):
        made["repeated"] = True
    return made


def expression(key: str, wrapper: dict, parent_pages: int | None = None) -> str:
    """The wrapper as a regular expression: ``(<li>#text)+``; ``#text`` is a slot, ``text`` the template's."""
    inner = "" if wrapper["text"] is None else "text" if wrapper["text"] else "#text"
    inner += "".join(expression(k, kid, wrapper["pages"]) for k, kid in wrapper["kids"].items())
    optional = parent_pages is not None and wrapper["pages"] < parent_pages
    mark = "*" if wrapper.get("repeated") and optional else "+" if wrapper.get("repeated") else "?" if optional else ""
    return f"(<{key}>{inner}){mark}" if mark else f"<{key}>{inner}"


def _has_heading(key: str, wrapper: dict) -> bool:
    return bool(_HEADING.match(key)) or any(_has_heading(k, kid) for k, kid in wrapper["kids"].items())


def _is_template(wrapper: dict, pages: int) -> bool:
    """Whether a part reads the same wherever it stands, and stands on most of the pages."""
    return bool(wrapper["whole"]) and wrapper["pages"] >= TEMPLATE_PAGES and 2 * wrapper["pages"] > pages


def _site_links(key: str, wrapper: dict) -> set[str]:
    """The keys of parts in articles that are the site's own links."""
    if re.split(r"[.]", key)[0] in MAIN_TAGS:
        return {k for k, kid in wrapper["kids"].items() if _is_template(kid, wrapper["pages"])}
    return {x for k, kid in wrapper["kids"].items() for x in _site_links(k, kid)}


def article_place(wrapper: dict) -> dict:
    """What a host's wrapper tells about the article.

    ``path`` has the keys that lead to it if no element is marked as one, ``around`` those of template parts before
    and after it, and ``links`` those of the site's links inside. Only empty and template parts are left
    behind; a part with a heading is never one.
    """
    path: list[str] = []
    links = sorted(_site_links("", wrapper))
    while True:
        kids = {key: kid for key, kid in wrapper["kids"].items() if kid["whole"] is not None}
        around = [key for key, kid in kids.items() if _is_template(kid, wrapper["pages"]) and not _has_heading(key, kid)]
        varied = [key for key in kids if key not in around]
        if wrapper["text"] is not None or len(varied) != 1:
            return {"path": path, "around": around, "links": links}
        path.append(varied[0])
        wrapper = kids[varied[0]]


def _articles(element: Element) -> list[Element]:
    """The outermost articles in page order; of a main element with articles only these and the headings before them."""
    found = []
    for item in element.items:
        if isinstance(item, str) or item.noise:
            continue
        inner = [] if item.tag == "article" else _articles(item)
        if item.tag == "main" and inner:
            before = takewhile(lambda x: isinstance(x, str) or x.tag != "article" and not _articles(x), item.items)
            found += [x for x in before if isinstance(x, Element) and _HEADING.match(x.key)]
        found += [item] if item.tag in MAIN_TAGS and not inner else inner
    return found


def _placed(root: Element, place: dict) -> list[Element | str]:
    """What stands at a host's usual place of the article."""
    found = [root]
    for key in place["path"]:
        found = [x for e in found for x in e.items if isinstance(x, Element) and x.key == key]
    items = [x for e in found for x in e.items if not isinstance(x, str) or _clean(x)]
    own = [i for i, x in enumerate(items) if isinstance(x, str) or not x.noise and x.key not in place["around"]]
    return items[own[0]:own[-1] + 1] if own else []


def extract(page: str, place: dict | None) -> str:
    """The article's text: blocks in page order, joined by a space."""
    root = parse(page)
    # A page without articles that its host's wrapper doesn't fit is read whole.
    for find in (lambda: _articles(root), lambda: _placed(root, place) if place else [], lambda: [root]):
        blocks: list[str] = []
        _collect(find(), blocks, frozenset(place["links"] if place else ()))
        if blocks:
            return " ".join(blocks)
    return ""


def _collect(items: list[Element | str], blocks: list[str], site_links: frozenset[str] = frozenset()) -> None:
    for item in items:
        if isinstance(item, str):
            if piece := _clean(item):
                blocks.append(piece)
        elif not item.noise and not (item.inside and item.key in site_links and item.only_links()):
            _collect(item.items, blocks, site_links)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Rows (host, wrapper as JSON), from the columns host and html."""
    def merged(wrappers: Iterator[dict]) -> str:
        whole = next(wrappers)
        for wrapper in wrappers:
            whole = align(whole, wrapper)
        return json.dumps(whole)

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for number, batch in enumerate(batches):
            rows = [(host, number % MERGE_GROUPS, merged(wrapper_of(parse(page or "")) for page in own))
                    for host, own in batch.groupby("host")["html"]]
            yield pd.DataFrame(rows, columns=["host", "part", "wrapper"])

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.iloc[:1].assign(wrapper=merged(map(json.loads, rows["wrapper"])))

    kind = "host string, part int, wrapper string"
    partial = pages.select("host", "html").mapInPandas(of_batches, kind).withColumn(
        "part", F.pmod(F.xxhash64("wrapper", "part"), F.lit(MERGE_GROUPS)).cast("int"))
    fewer = partial.groupBy("host", "part").applyInPandas(merge, kind)
    return fewer.groupBy("host").applyInPandas(merge, kind).select("host", "wrapper")


def with_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (url, html) with a column ``main_text``; empty for NULL and for pages without an article.

    Pages without a host share a wrapper. A column of that name is replaced, all others are kept.
    """
    spark = pages.sparkSession
    hosted = pages.select(F.struct(*pages.columns).alias("page"), host_of(F.col("url")).alias("host"))

    @F.arrow_udf("string")
    def place_of(wrappers: pa.Array) -> pa.Array:
        return pa.array([json.dumps(article_place(json.loads(x.as_py()))) for x in wrappers], pa.string())

    # Pages get only the place, not the wrapper. It is written, so that Spark knows the size: places that fit are
    # sent to the pages; else both sides are shuffled and a large host is split.
    folder = shared_path(spark, "article_places", uuid.uuid4().hex)
    infer_wrappers(hosted.select("host", "page.html")).select("host", place_of("wrapper").alias("place")).write.parquet(folder)
    places = spark.read.schema("host string, place string").parquet(folder)

    @F.arrow_udf("string")
    def main_text(texts: pa.Array, known: pa.Array) -> pa.Array:
        read: dict[str, dict] = {}
        found = []
        for text, place in zip(texts, known.to_pylist()):
            if place is not None and place not in read:
                read[place] = json.loads(place)
            found.append(extract(text.as_py() or "", read.get(place)))
        return pa.array(found, pa.string())

    joined = hosted.join(places, "host", "left")
    return joined.select(*[F.col("page")[c].alias(c) for c in pages.columns if c != "main_text"],
                         main_text.asNondeterministic()("page.html", "place").alias("main_text"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article text of every crawled page."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", F.col("main_text").alias("text"),
                                        F.length("main_text").cast("long").alias("n_chars"))
