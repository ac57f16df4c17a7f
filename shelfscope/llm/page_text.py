"""The main text of web pages.

A site's pages share their templates: menus, notices and footers are the same
element subtrees on page after page. Every subtree outside the article and every
container inside it is hashed, Spark counts on how many pages of its host it
recurs, and subtrees found on many of them are deleted. Pages with the same
article count as one, so an article with many addresses stays. What recurs too rarely to be counted as
template, such as a menu that differs from page to page, goes if its element's
name or class says that it isn't part of the article.

Each page is parsed once. From then on only its text is read and moved, which on
most sites is a small part of the html.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from hashlib import blake2b
from html import unescape
from itertools import accumulate, compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.plans.workspace import save

#: A subtree is template if so many different pages of its host have it, however many pages the host has.
TEMPLATE_PAGES = 10

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|iframe|textarea|select|svg|title)(?=[\s/>])[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>[^"'>]*(?:"[^"]*"[^"'>]*|'[^']*'[^"'>]*)*)>"""
    r"|</?[a-z!?][^>]*(?:>|\Z)", re.IGNORECASE | re.DOTALL)

_ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: Elements that don't part the text around them.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements that an element of the same group ends if it is still open.
SIBLINGS = {name: group for group in (("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("option",)) for name in group}

#: Elements that hold the article.
MAIN = frozenset(("article", "main"))

#: Elements whose subtrees may be template even inside an article; headings and plain paragraphs may not.
CONTAINERS = frozenset("div section ul ol dl table figure details".split())

#: Elements that are never part of the article.
ASIDE = frozenset("head nav footer aside form button dialog menu".split())

#: Names that tell the same as a class, id or role, alone or joined to each other and to PLACE_WORDS.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo related respond share "
    "sidebar social sponsor sponsored subscribe widget".split())

#: What such names are joined to without a change of meaning: "site-footer", "comment-list", "ad-slot-top".
PLACE_WORDS = frozenset("area bar block bottom box buttons container inner items left links list main mobile outer page "
                        "panel primary right secondary section site slot top unit wrap wrapper".split())


@dataclass
class Page:
    """Blocks of text in page order, and subtrees as (hash, first, last block).

    `in_main` tells of each block whether an article holds it, `aside` whether
    an element does that its name or class sets apart from the article.
    """

    blocks: list[str] = field(default_factory=list)
    in_main: list[bool] = field(default_factory=list)
    aside: list[bool] = field(default_factory=list)
    subtrees: list[tuple[int, int, int]] = field(default_factory=list)


def _set_aside(name: str, attributes: str, in_main: bool) -> bool:
    """Whether an element's name, class, id or role sets it apart. An article or its page is never set apart by a class."""
    if name in ASIDE or (name == "header" and not in_main):
        return True
    if "=" not in attributes or name in MAIN or name in ("html", "body"):
        return False
    given = " ".join("".join(m) for m in _ATTRIBUTE.findall(attributes)).lower().split()
    words = [set(re.split(r"[-_\d]+", token)) - {""} for token in given]
    return any(own & ASIDE_WORDS and own <= ASIDE_WORDS | PLACE_WORDS for own in words)


def read_page(html: str) -> Page:
    """Blocks and subtrees of a page; an article and what holds one give no subtree, containers in it do."""
    page, text = Page(), []
    # Of each open element: name, first block, whether it is set aside, whether it is in an article.
    open_: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]

    def flush() -> None:
        block = " ".join(unescape("".join(text)).split())
        text.clear()
        if block:
            page.blocks.append(block)
            page.aside.append(open_[-1][2])
            page.in_main.append(open_[-1][3])

    def close(count: int) -> None:
        for name, first, _, main in reversed(open_[count:]):
            apart = name in CONTAINERS if main else name not in INLINE and not any(page.in_main[first:])
            if apart and first < len(page.blocks):
                inner = "\0".join([name, *page.blocks[first:]]).encode()
                page.subtrees.append((int.from_bytes(blake2b(inner, digest_size=8).digest(), "little", signed=True),
                                      first, len(page.blocks)))
        del open_[count:]

    at = 0
    for token in _TOKEN.finditer(html):
        text.append(html[at:token.start()])
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            flush()
        if token["end"]:
            depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i][0] == name), 0)
            if depth:
                close(depth)
            continue
        if name in VOID:
            continue
        _, _, aside, main = open_[-1]
        if name not in INLINE and open_[-1][0] == "p":
            close(len(open_) - 1)
        elif open_[-1][0] in SIBLINGS.get(name, ()):
            close(len(open_) - 1)
        aside = open_[-1][2] or _set_aside(name, token["rest"], main)
        open_.append((name, len(page.blocks), aside, open_[-1][3] or name in MAIN))
    text.append(html[at:])
    flush()
    close(1)
    return page


def without_asides(page: Page) -> Page:
    """The page without the blocks that are set aside, and without subtrees that hold no other block."""
    kept = [not aside for aside in page.aside]
    place = list(accumulate(kept, initial=0))
    return Page(list(compress(page.blocks, kept)), list(compress(page.in_main, kept)), [False] * place[-1],
                [(subtree, place[first], place[last]) for subtree, first, last in page.subtrees if place[first] < place[last]])


def main_text(page: Page, template: set[int]) -> str:
    """The article's blocks, or all blocks of a page that marks no article, without template subtrees."""
    kept = [True] * len(page.blocks)
    for subtree, first, last in page.subtrees:
        if subtree in template:
            kept[first:last] = [False] * (last - first)
    kept = [keep and not aside for keep, aside in zip(kept, page.aside)]
    marked = any(keep and main for keep, main in zip(kept, page.in_main))
    return " ".join(b for b, keep, main in zip(page.blocks, kept, page.in_main) if keep and (main or not marked))


def subtree_hashes(html: Column) -> Column:
    """(page, subtrees, content): a hash of a page's article, or of all its html if it marks none, its distinct
    subtrees, and the blocks and subtrees that its text depends on."""
    span = pa.struct([("subtree", pa.int64()), ("first", pa.int32()), ("last", pa.int32())])
    content = pa.struct([("blocks", pa.list_(pa.string())), ("in_main", pa.list_(pa.bool_())), ("subtrees", pa.list_(span))])
    kind = pa.struct([("page", pa.binary()), ("subtrees", pa.list_(pa.int64())), ("content", content)])

    @F.arrow_udf("struct<page binary, subtrees array<long>, content struct<blocks array<string>, in_main array<boolean>, "
                 "subtrees array<struct<subtree long, first int, last int>>>>")
    def found(pages: pa.Array) -> pa.Array:
        rows = []
        for html_ in (value.as_py() for value in pages.fill_null("")):
            page = read_page(html_)
            article = "\0".join(b for b, main in zip(page.blocks, page.in_main) if main) or html_
            left = without_asides(page)
            rows.append((blake2b(article.encode(), digest_size=8).digest(), sorted({subtree for subtree, _, _ in page.subtrees}),
                         (left.blocks, left.in_main, left.subtrees)))
        return pa.array(rows, kind)

    return found(html)


def extracted(content: Column, templates: Column) -> Column:
    """The main text of each page, given the content that `subtree_hashes` found and its template subtrees."""

    @F.arrow_udf("string")
    def text(contents: pa.Array, lists: pa.Array) -> pa.Array:
        texts = []
        for left, own in zip(contents.to_pylist(), lists.to_pylist()):
            subtrees = [(s["subtree"], s["first"], s["last"]) for s in left["subtrees"]]
            page = Page(left["blocks"], left["in_main"], [False] * len(left["blocks"]), subtrees)
            texts.append(main_text(page, set(own or ())))
        return pa.array(texts, pa.string())

    return text(content, templates)


def host(url: Column) -> Column:
    """The host of an address, lower case; null if there is none."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def read_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, host, html, page, subtrees, content) of every page; `html` is a hash."""
    return save(pages.sparkSession, pages.select("page_id", "url", host(F.col("url")).alias("host"), F.xxhash64("html").alias("html"),
                                                 subtree_hashes(F.col("html")).alias("read"))
                .select("page_id", "url", "host", "html", "read.*"), "read-pages")


def page_templates(read: DataFrame) -> DataFrame:
    """(host, html, templates): the subtrees in each page's content that recur across its host.

    Pages with equal articles count once. A subtree counts on pages that set it
    aside too. Pages without a template in their content have no row.
    """
    spark, read = read.sparkSession, read.where("host IS NOT NULL")
    # Read back from a table, the joins can split what a very large host piles up.
    recurring = save(spark, read.select("host", "page", F.explode("subtrees").alias("subtree")).distinct()
                     .groupBy("host", "subtree").agg(F.count("*").alias("n")).where(F.col("n") >= TEMPLATE_PAGES)
                     .select("host", "subtree"), "site-templates")
    return save(spark, read.select("host", "html", F.explode("content.subtrees.subtree").alias("subtree"))
                .join(recurring, ["host", "subtree"])
                .groupBy("host", "html").agg(F.collect_set("subtree").alias("templates")), "page-templates")


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page.

    A null html has an empty text. Pages without a host share no template.
    Repeated rows get a row each; other columns are ignored.
    """
    read = read_pages(pages)
    return (read.join(page_templates(read), ["host", "html"], "left")
            .select("page_id", "url", extracted(F.col("content"), F.col("templates")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every row of the pages table."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
