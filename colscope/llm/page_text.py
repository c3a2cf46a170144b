"""Main text of web pages, with what a site's pages have in common deduced from the pages.

Pages of one site are made from a template.  A token, which is an element in its
place in the page or a text in its element, belongs to the template if it
follows the template's element: both have the same occurrence vector, the
number of times that each page of the site has them.  Vectors are compared by
a hash that tasks add up, so a site of any size costs one row per token.  The
valid classes nest by their places in the page and form the site's template; its
constant texts go, and the element that holds the remaining slots of text is the article.

Parts that say what they are (``nav``, ``footer``, ``class="cookie-notice"``) are
left out first, on sites with few pages too.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colscope.llm.tables import written
from colscope.session import ship_package

#: Pages that a site needs at least before anything is deduced from them.
LEAST_PAGES = 10
#: Share of a site's text that the article element must hold, and that constant texts may not reach.
ARTICLE_SHARE, CONSTANT_SHARE = 0.8, 0.5
#: Size of all templates up to which every task gets them; beyond it, pages meet them in a shuffle.
BROADCAST_BYTES = 32 << 20
#: Parts that the pages of one site are spread over in that shuffle.
SALTS = 64

#: Elements whose content isn't text of the page.
UNSEEN = ("script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "object", "select", "button")
#: Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that begin and end a block of text.
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div",
          "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head",
          "header", "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary",
          "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
#: Elements that an opening tag of the key ends, up to the list or table that they are in.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
            "tr": {"tr", "td", "th"}}
#: Elements that are never part of the article.
APART = {"nav", "footer", "aside", "form", "dialog", "menu", "head"}
#: Words in the class, id or role of elements that aren't part of the article.
APART_WORDS = {"ad", "ads", "advert", "advertisement", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs",
               "complementary", "consent", "contentinfo", "cookie", "cookies", "dialog", "footer", "form", "gdpr",
               "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pager", "pagination",
               "popup", "promo", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored",
               "subscribe", "toolbar", "widget"}
#: The same for what readers write and for other articles.
READER_WORDS = {"comment", "comments", "disqus", "discussion", "recommended", "related", "replies", "reply", "respond"}
#: Words that make a class speak about the layout, as in ``has-sidebar`` and ``comments-open``.
LAYOUT_WORDS = {"has", "no", "with", "without", "open", "closed", "enabled", "disabled"}

_MARKUP = re.compile(
    r"(?is)<!--.*?(?:-->|\Z)|<(" + "|".join(UNSEEN) + r")(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)|<[!?][^>]*>?"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^'">]++|"[^"]*"|'[^']*')*+)>""")
_NAMES = re.compile(r"""(?is)(?:^|\s)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
KEPT, APART_HERE, READERS = 0, 1, 2


@dataclass(slots=True)
class _Element:
    name: str
    path: str  # the blocks around it, with their classes
    part: int  # KEPT, or why its text is left out
    article: bool
    link: bool


@dataclass(slots=True)
class Block:
    path: str
    article: bool
    text: str
    linked: bool  # nothing but links


@lru_cache(1 << 14)
def _names(name: str, attributes: str) -> tuple[int, bool, str]:
    """What an opening tag's names tell of its part, whether it is the article, and its step in a path."""
    names = [n for _, value in _NAMES.findall(attributes) for n in value.strip("\"'").split()] if attributes else []
    step = ">" + ".".join([name, *(re.sub(r"\d{3,}", "#", n) for n in names)]) if name in BLOCKS else ""
    return _part_by_names(names), name in ("article", "main") or "main" in names, step


def _part_by_names(names: list[str]) -> int:
    part = KEPT
    for name in names:
        words = {w.lower() for w in _WORD.findall(name)}
        if words & LAYOUT_WORDS:
            continue
        if words & READER_WORDS:
            return READERS
        if words & APART_WORDS:
            part = APART_HERE
    return part


def _opened(name: str, attributes: str, parent: _Element) -> _Element:
    """The element that an opening tag starts inside ``parent``."""
    part, article, step = _names(name, attributes)
    if article or name in ("body", "html"):
        # an article may stand in a misnamed or unclosed part, but not among comments
        part = READERS if READERS in (part, parent.part) and name not in ("body", "html") else KEPT
    else:
        if name in APART or name == "header" and not parent.article:
            part = max(part, APART_HERE)
        part = max(part, parent.part)
    return _Element(name, parent.path + step, part, article and part == KEPT or parent.article, name == "a" or parent.link)


def _close(stack: list[_Element], names: set[str], within: set[str]) -> None:
    """Ends the innermost element of ``names`` and all inside it, unless one of ``within`` is nearer."""
    for i in range(len(stack) - 1, 0, -1):
        if stack[i].name in names:
            del stack[i:]
            return
        if stack[i].name in within:
            return


def read_blocks(html: str | None) -> tuple[list[Block], dict[str, int]]:
    """Blocks of text outside the parts that are left out, and how often each element occurs there."""
    html = html or ""
    stack, blocks, elements, at = [_Element("", "", KEPT, False, False)], [], defaultdict(int), 0
    pieces: list[tuple[str, bool]] = []

    def flush() -> None:
        if not pieces:
            return
        text = " ".join(unescape("".join(p for p, _ in pieces)).split())
        if text:
            top = stack[-1]
            blocks.append(Block(top.path, top.article, text, all(link or not p.strip() for p, link in pieces)))
        pieces.clear()

    def say(text: str) -> None:
        if text and stack[-1].part == KEPT:
            pieces.append((text, stack[-1].link))

    for tag in _MARKUP.finditer(html):
        say(html[at:tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if name == "br":
            say(" ")
        elif not name or name in VOID - {"hr"}:
            continue
        else:
            if name in BLOCKS:
                flush()
            if tag[2]:
                _close(stack, {name}, set() if name in BLOCKS else BLOCKS)
                continue
            if name in BLOCKS:
                _close(stack, {"p"}, BLOCKS - {"p"})
                if name in ENDED_BY:
                    _close(stack, ENDED_BY[name], {"ul", "ol", "menu", "dl", "table"})
            if name != "hr":
                stack.append(_opened(name, tag[4], stack[-1]))
                if name in BLOCKS and stack[-1].part == KEPT:
                    elements[stack[-1].path] += 1
    say(html[at:])
    flush()
    return blocks, elements


def _text_hash(path: str, text: str) -> int:
    return int.from_bytes(hashlib.blake2b(f"{path}\n{text}".encode("utf-8", "replace"), digest_size=8).digest(),
                          "big", signed=True)


def page_tokens(html: str | None) -> list[tuple]:
    """``(path, text, n, chars, article)`` for every element (text null) and the texts that may be constant.

    A text that doesn't occur as often as its element on this page can't have
    the element's occurrence vector, so it isn't listed.
    """
    blocks, elements = read_blocks(html)
    chars, texts, article = defaultdict(int), defaultdict(int), any(b.article for b in blocks)
    for b in blocks:
        texts[b.path, b.text] += 1
        chars[b.path] += 0 if b.linked else len(b.text)
    return ([(path, None, n, chars[path], article) for path, n in elements.items()]
            + [(path, _text_hash(path, text), n, n * len(text), article)
               for (path, text), n in texts.items() if n == elements.get(path)])


def site_templates(pages: DataFrame) -> DataFrame:
    """``site``, its constant texts (hashed) and the path of its article element, null if unclear.

    ``pages`` has ``site``, ``page_id`` and ``html``.  Only sites with something to tell have a row.
    """
    @F.pandas_udf("array<struct<path:string,text:long,n:int,chars:long,article:boolean>>")
    def tokens(html: pd.Series) -> pd.Series:
        return pd.Series([page_tokens(h) for h in html])

    found = (pages.filter("site IS NOT NULL").select("site", "page_id", F.explode(tokens("html")).alias("t"))
             .groupBy("site", "t.path", "t.text")
             .agg(F.bit_xor(F.xxhash64("page_id", "t.n")).alias("vector"), F.count("*").alias("pages"),
                  F.sum("t.n").alias("n"), F.sum("t.chars").alias("chars"),
                  F.count(F.when(~F.col("t.article"), 1)).alias("bare")))
    found = written(found.filter(F.col("text").isNull() | (F.col("pages") >= LEAST_PAGES)), "page-tokens")
    elements = found.filter("text IS NULL").drop("text")
    sizes = elements.groupBy("site").agg(F.sum("chars").alias("all_chars"), F.max("bare").alias("all_bare"))
    # a text follows its element on every page: both are in one class
    constant = (found.filter("text IS NOT NULL").join(elements.select("site", "path", "vector", "pages"),
                                                      ["site", "path", "vector", "pages"])
                .groupBy("site", "path").agg(F.collect_set("text").alias("texts"), F.sum("chars").alias("fixed")))
    names = F.split("path", ">")
    is_title = F.element_at(names, -1).rlike(r"^h1(\.|$)")
    # pages with one title are copies, which tell nothing about the template
    constants = (constant.groupBy("site").agg(F.flatten(F.collect_list("texts")).alias("constants"),
                                              F.sum("fixed").alias("fixed"), F.max(is_title).alias("copies"))
                 .join(sizes, "site").filter(~F.col("copies") & (F.col("fixed") < CONSTANT_SHARE * F.col("all_chars")))
                 .select("site", "constants"))
    # the slots of an element are those of the elements nested in it
    slots = (elements.join(constant.select("site", "path", "fixed"), ["site", "path"], "left")
             .filter("bare > 0").withColumn("slot", F.col("chars") - F.coalesce("fixed", F.lit(0)))
             .select("site", "slot", F.when(is_title, F.col("slot")).alias("title"),
                     F.explode(F.transform(F.sequence(F.lit(2), F.size(names)),
                                           lambda i: F.array_join(F.slice(names, 1, i), ">"))).alias("path"))
             .groupBy("site", "path").agg(F.sum("slot").alias("slot"), F.sum("title").alias("title")))
    whole = Window.partitionBy("site")
    holds = [F.col(c) >= ARTICLE_SHARE * F.max(c).over(whole) for c in ("slot", "title")]
    last = F.element_at(names, -1)
    article = (slots.withColumn("holds", holds[0] & F.coalesce(holds[1], F.max("title").over(whole).isNull()))
               .join(elements.select("site", "path", "pages", "n", "bare"), ["site", "path"]).join(sizes, "site")
               .filter(F.col("holds") & (F.col("pages") == F.col("n")) & (F.col("bare") >= LEAST_PAGES)
                       & (2 * F.col("bare") >= F.col("all_bare")) & last.rlike(r"^(body|div|section|td|center)(\.|$)"))
               .groupBy("site").agg(F.max_by("path", F.size(names)).alias("article")))
    return constants.join(article, "site", "full")


def page_text(html: str | None, constants: set[int], article: str | None) -> str:
    """The article's blocks, one a line."""
    blocks, elements = read_blocks(html)
    if any(b.article for b in blocks):
        blocks = [b for b in blocks if b.article]
    else:
        blocks = [b for b in blocks if not b.linked]
        if article in elements:
            blocks = [b for b in blocks if f"{b.path}>".startswith(f"{article}>")]
    return "\n".join(b.text for b in blocks if not constants or _text_hash(b.path, b.text) not in constants)


def main_texts(pages: DataFrame) -> DataFrame:
    """``pages`` with the ``text`` of the article of every page, empty if there is none.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns stay, but for one
    named ``text``.  A null or empty page has an empty text; a page without a
    readable host is read without a template.  Pages of any length are read whole.
    """
    ship_package(pages.sparkSession)
    site = F.lower(F.try_parse_url("url", F.lit("HOST")))
    templates = written(site_templates(pages.select(site.alias("site"), "page_id", "html")), "templates")
    size = templates.agg(F.sum(64 + 8 * F.size(F.coalesce("constants", F.array().cast("array<bigint>")))
                               + F.length(F.coalesce("article", F.lit(""))))).first()[0] or 0
    own = pages.drop("text").select(F.struct("*").alias("page"), site.alias("site"))
    if size <= BROADCAST_BYTES:
        met = own.join(F.broadcast(templates), "site", "left")
    else:
        salt = F.pmod(F.xxhash64("page.page_id"), F.lit(SALTS)).cast("int")
        copies = templates.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        met = own.withColumn("salt", salt).join(copies, ["site", "salt"], "left")

    @F.pandas_udf("string")
    def extract(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for html, constants, article in batches:
            yield pd.Series([page_text(h, set() if c is None else set(c.tolist()), a)
                             for h, c, a in zip(html, constants, article)], dtype=object)

    return met.select("page.*", extract("page.html", "constants", "article").alias("text"))
