"""Main text of web pages: suffix arrays find what each host repeats, and markup tells articles apart.

A page is cut into blocks. Its markup tells most of them apart: what an ``article`` or ``main``
element holds is text; menus, footers, adverts, forms and the like are not. The words that readers see
outside the articles of each page form a stream; the suffixes of all streams of a host are compared; a
run of ``RUN`` or more words that stands on at least ``LEAST`` pages and on a ``SHARE`` of the host's
pages is boilerplate. It is cut out of the blocks that nothing marks. Pages with equal text count once,
so neither copies of an article nor a common phrase are cut.

Sites also put notices and adverts between an article's own blocks without marking them. A block of an
article goes if it is nothing but boilerplate and stands in ``LEAST`` different articles of the host. So
an article keeps a title that every page lists among the most read, and passages that articles share.

The streams of a host are dealt into blocks of about ``BLOCK`` words, each small enough for one task,
however many pages the host has. Each block gets a suffix array, sorted as far as ``RUN`` words, which
decide whether a shared run is long enough; equal neighbours are one run. A run on a share of all pages
stands on that share of at least one block's pages. So the runs found there are the only ones to be
counted in all blocks, and the counts are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.iterative import Rounds
from .html_tags import scan
from .url_rules import url_host

RUN = 6
LEAST, SHARE = 3, 0.2
BLOCK, FEWEST = 500_000, 50  # words and least pages of a block, about

ARTICLE = {"article", "main"}
#: Elements that never hold main text.
APART = {
    "head", "title", "nav", "footer", "aside", "form", "script", "style", "noscript", "template", "dialog",
    "button", "select", "textarea", "iframe", "object", "svg", "canvas", "audio", "video",
}
#: Elements whose words no reader sees. A title there repeats with each copy of its article and is no boilerplate.
UNSEEN = {"head", "title", "script", "style", "template"}
#: Whole names in class, id or role that mark a block as something other than main text.
MARKS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "promo", "sponsor", "sponsored", "menu", "nav",
    "navbar", "navigation", "breadcrumb", "breadcrumbs", "sidebar", "complementary", "footer", "contentinfo",
    "cookie", "cookies", "consent", "notice", "popup", "modal", "newsletter", "subscribe", "search", "comment",
    "comments", "disqus", "related", "share", "social", "widget",
    "ad-container", "adsbygoogle", "breadcrumb-nav", "comment-list", "comments-area", "cookie-banner", "cookie-consent",
    "cookie-notice", "main-menu", "main-nav", "nav-menu", "newsletter-signup", "post-navigation", "related-posts",
    "search-form", "share-buttons", "side-bar", "site-footer", "site-nav", "site-navigation", "social-links", "social-share",
    "sponsored-content", "widget-area",
}
#: A name with one of these parts, such as user-comments, marks reader comments, unless it only says whether a page has them.
COMMENTS = {"comment", "comments", "commentlist"}
ABOUT = {"no", "has", "with", "without", "open", "closed"}
#: Elements that stand in a line of text; all others begin and end a block.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: A new one of these ends an open one.
SELF_CLOSING = {"p", "li", "option", "dt", "dd", "tr", "td", "th"}

TEXT, OPEN, BOILERPLATE, HIDDEN = "text", "open", "boilerplate", "hidden"
WRAPPED = "wrapped"  # in an article that a marked element holds; counts unless the page has an article elsewhere


class Blocks:
    """Collects a page's blocks as ``(place, text)`` in page order."""

    def __init__(self, html: str):
        self.found: list[tuple[str, str]] = []
        self.parts: list[str] = []
        self.apart, self.depth, self.marked = "", 0, False
        self.articles: list[str] = []
        self.wrappers: list[tuple[str, int, int]] = []  # marked elements around the open articles, and how many those began in
        self.own_article = False
        for event, what, attributes in scan(html):
            if event == "text":
                self.parts.append(what)
            elif event == "start":
                self.start(what, attributes)
            else:
                self.end(what)
        self.end_block()
        places = {place for place, _ in self.found}
        wrapped = BOILERPLATE if self.own_article else OPEN if OPEN in places and TEXT not in places else TEXT
        self.found = [(wrapped if place == WRAPPED else place, text) for place, text in self.found]

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            place = HIDDEN if self.apart in UNSEEN else BOILERPLATE if self.apart else WRAPPED if self.wrappers else TEXT if self.articles else OPEN
            self.own_article |= place == TEXT and "article" in self.articles
            self.found.append((place, text))
        self.parts = []

    def is_apart(self, tag: str, attributes: dict[str, str]) -> bool:
        if tag in APART or tag == "header" and not self.articles:
            return True
        said = " ".join(attributes.get(k, "") for k in ("class", "id", "role")).lower().replace("_", "-").split()
        comments = any(not COMMENTS.isdisjoint(parts := name.split("-")) and ABOUT.isdisjoint(parts) for name in said)
        return tag not in ("html", "body", *ARTICLE) and (comments or not MARKS.isdisjoint(said))

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID and tag != "hr":
            return
        if self.apart in SELF_CLOSING and (tag == self.apart or self.apart == "p" and tag not in INLINE):
            self.end_block()
            self.apart = ""
        if self.apart and self.marked and tag in ARTICLE and "article" not in self.articles:
            self.end_block()
            self.wrappers.append((self.apart, self.depth, len(self.articles)))
            self.apart = ""
        if self.apart:
            self.depth += tag == self.apart
        elif self.is_apart(tag, attributes):
            self.end_block()
            self.apart, self.depth, self.marked = tag, 1, tag not in APART and tag != "header"
            return
        if tag not in INLINE:
            self.end_block()
        if tag in ARTICLE and not self.apart:
            self.articles.append(tag)

    def end(self, tag: str) -> None:
        if tag not in INLINE or self.apart == tag:
            self.end_block()
        if self.apart:
            self.depth -= tag == self.apart
            self.apart = self.apart if self.depth else ""
        elif tag in ARTICLE and self.articles:
            self.articles.pop()
            if self.wrappers and self.wrappers[-1][2] == len(self.articles):
                self.apart, self.depth, _ = self.wrappers.pop()
                self.marked = True


def split_page(html: str | None) -> tuple[list[str], list[str], list[str]]:
    """A page's text blocks and unmarked blocks in order, what each is, and the words seen outside its articles."""
    found = Blocks(html or "").found
    article = any(place == TEXT for place, _ in found)
    shown = [(place, text) for place, text in found if place == TEXT or place == OPEN and not article]
    return [t for _, t in shown], [p for p, _ in shown], [w for place, text in found if place not in (TEXT, HIDDEN) for w in text.split()]


def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        cut = [split_page(h) for h in batch["html"]]
        batch["blocks"], batch["places"], batch["outside"] = ([x[i] for x in cut] for i in range(3))
        yield batch.drop(columns="html")


def repeated(words: list[str], shared: set[str]) -> set[int]:
    """The places of ``words`` that belong to a run in ``shared``."""
    return {i + j for i in range(len(words) - RUN + 1) if " ".join(words[i : i + RUN]) in shared for j in range(RUN)}


def unique_runs(blocks: list[str], places: list[str], shared: set[str]) -> str:
    """The page's text, with runs that other pages share cut out of its unmarked blocks."""
    kept = []
    for block, place in zip(blocks, places, strict=True):
        words = block.split(" ")
        if place == OPEN and shared:
            covered = repeated(words, shared)
            words = [w for i, w in enumerate(words) if i not in covered]
        kept.append(" ".join(words))
    return "\n".join(k for k in kept if k)


def runs_by_pages(streams: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words in one row, where each different run of ``RUN`` words first stands in it, and on how many pages it stands."""
    words = np.concatenate([np.asarray(s, dtype=object) for s in streams])
    page = np.repeat(np.arange(len(streams)), [len(s) for s in streams])
    ranks, length = pd.factorize(words)[0].astype(np.int64), 1
    while 2 * length <= RUN:  # ranks of the next `length` words become ranks of twice as many
        ranks = np.unique(ranks[:-length] * len(words) + ranks[length:], return_inverse=True)[1]
        length *= 2
    starts = np.flatnonzero(page[: len(page) - RUN + 1] == page[RUN - 1 :])
    head, tail = ranks[starts], ranks[starts + RUN - length]
    order = np.lexsort((page[starts], tail, head))
    suffixes, head, tail = starts[order], head[order], tail[order]
    new_run = np.concatenate([[True], (head[1:] != head[:-1]) | (tail[1:] != tail[:-1])])
    new_page = new_run | np.concatenate([[True], page[suffixes[1:]] != page[suffixes[:-1]]])
    first = np.flatnonzero(new_run)
    return words, suffixes[first], np.add.reduceat(new_page, first, dtype=np.int64)


def run_texts(words: np.ndarray, starts: np.ndarray) -> pd.Series:
    return pd.Series([" ".join(words[i : i + RUN]) for i in starts], dtype=object)  # also text if there is none


def frequent_in_block(pages: pd.DataFrame) -> pd.DataFrame:
    """The runs on at least ``SHARE`` of a block's pages."""
    words, starts, counts = runs_by_pages(list(pages["outside"]))
    return pd.DataFrame({"site": pages["site"].iloc[0], "run": run_texts(words, starts[counts > SHARE * len(pages) - 1e-6])})


def counted_in_block(pages: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
    """On how many of a block's pages each of the runs in ``asked`` stands."""
    if pages.empty or asked.empty:
        return pd.DataFrame({"site": [], "run": [], "pages": []}).astype({"site": "int64", "run": object, "pages": "int64"})
    words, starts, counts = runs_by_pages(list(pages["outside"]))
    found = pd.DataFrame({"site": pages["site"].iloc[0], "run": run_texts(words, starts), "pages": counts})
    return found[found["run"].isin(set(asked["run"]))]


def boilerplate(cut: DataFrame, kept: Rounds, block: int = BLOCK, fewest: int = FEWEST) -> DataFrame:
    """``(site, shared)``: the runs that stand on enough pages of a host.

    A host has at most ``1 / SHARE`` times as many such runs as a page of it has words on average, so one row holds them.
    """
    once = kept.keep(cut.select("site", "content", "outside").dropDuplicates(["site", "content"]))
    sizes = once.groupBy("site").agg(F.count("*").alias("all"), F.sum(F.size("outside")).alias("words"))
    blocks = F.greatest(F.lit(1), F.least(F.floor(F.col("words") / block), F.floor(F.col("all") / fewest)))
    sizes = kept.keep(sizes.where(F.col("all") >= LEAST).select("site", "all", blocks.alias("blocks")))
    dealt = once.join(sizes, "site").withColumn("block", F.pmod(F.xxhash64("content"), "blocks")).where(F.size("outside") >= RUN)
    # A page without a run still counts among its host's pages, but not within a block, which only lets more runs be counted.
    streams = dealt.select("site", "block", "outside")
    found = kept.keep(streams.groupBy("site", "block").applyInPandas(frequent_in_block, "site long, run string").distinct())
    asked = found.join(sizes, "site").select("site", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), "run")
    counts = streams.groupBy("site", "block").cogroup(asked.groupBy("site", "block")).applyInPandas(counted_in_block, "site long, run string, pages long")
    total = counts.groupBy("site", "run").agg(F.sum("pages").alias("pages")).join(sizes, "site")
    return total.where((F.col("pages") >= LEAST) & (F.col("pages") >= SHARE * F.col("all"))).groupBy("site").agg(F.collect_list("run").alias("shared"))


def notices(articles: DataFrame, shared: DataFrame) -> DataFrame:
    """``(site, notices)``: blocks in ``LEAST`` or more different articles of a host that are nothing but runs in ``shared``."""
    @F.pandas_udf("boolean")
    def only_repeated(blocks: pd.Series, shared: pd.Series) -> pd.Series:
        return pd.Series([len(repeated(words := b.split(" "), set(s))) == len(words) for b, s in zip(blocks, shared, strict=True)], dtype=bool)

    begun = F.filter("blocks", lambda b: F.array_contains("shared", F.substring_index(b, " ", RUN)))
    held = articles.join(shared, "site").select("site", F.xxhash64("blocks").alias("article"), F.explode(begun).alias("block"))
    often = held.groupBy("site", "block").agg(F.countDistinct("article").alias("articles")).where(F.col("articles") >= LEAST)
    return often.join(shared, "site").where(only_repeated("block", "shared")).groupBy("site").agg(F.collect_list("block").alias("notices"))


def main_text(pages: DataFrame, block: int = BLOCK, fewest: int = FEWEST) -> DataFrame:
    """``(page_id, url, text)``: the main text of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Character references are decoded, white space becomes one blank, and blocks stand on lines of
    their own. A page with a marked article gives that article without the host's notices; other
    pages give their unmarked blocks without the runs that the host repeats. Null, empty and textless pages give ''. Pages of a host with equal text count as one.
    ``block`` and ``fewest`` set the size of the parts that a host's pages are compared in; the text is the same for all.
    """
    kept = Rounds(pages.sparkSession, "page-text")
    marked = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"))
    schema = "page_id {id}, url string, host string, blocks array<string>, places array<string>, outside array<string>"
    split = marked.mapInPandas(parsed, schema.format(id=pages.schema["page_id"].dataType.simpleString()))
    cut = kept.keep(split.withColumn("site", F.xxhash64("host")).withColumn("content", F.xxhash64("blocks", "outside")))
    asks = F.array_contains("places", OPEN)
    @F.pandas_udf("string")
    def assembled(blocks: pd.Series, places: pd.Series, shared: pd.Series) -> pd.Series:
        return pd.Series([unique_runs(list(b), list(p), set() if s is None else set(s)) for b, p, s in zip(blocks, places, shared, strict=True)], dtype=object)

    shared = kept.keep(boilerplate(cut, kept, block, fewest))
    articles, unmarked = cut.where(~asks), cut.where(asks)
    dropped = F.coalesce("notices", F.array().cast("array<string>"))
    own = F.filter("blocks", lambda b: ~F.array_contains(dropped, b))
    return (
        articles.join(kept.keep(notices(articles, shared)), "site", "left")
        .select("page_id", "url", F.array_join(own, "\n").alias("text"))
        .union(unmarked.join(shared, "site", "left").select("page_id", "url", assembled("blocks", "places", "shared").alias("text")))
    )
