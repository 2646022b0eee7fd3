"""Main text of web pages, told from each site's boilerplate by its style tree."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlens.llm.staging import written

#: Elements that end a block of text where they begin and end.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul""".split())
#: Elements whose end tag is often left out: an element of the same group ends them.
SELF_ENDING = {tag: group for group in ({"p"}, {"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}) for tag in group}
#: Elements that are the article or hold it. Their names, and those of elements around them, tell nothing about it.
ARTICLE_HOLDERS = frozenset("html body main article".split())
#: Elements that hold something other than the article, and words that say so in class names and ids. A name counts if
#: all its words are of these or tell only about the layout: "comment-list" does, "no-comments" and "share-price" don't.
NOISE_TAGS = frozenset("aside button dialog footer form iframe menu nav object select svg".split())
NOISE_NAMES = frozenset("""ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies
    consent disqus footer menu modal nav navbar navigation newsletter notice popup promo promotion related share
    sharing sidebar social sponsor sponsored subscribe""".split())
LAYOUT_NAMES = frozenset("""area bar block body bottom box button buttons container content group header inner item items
    left links list main outer page panel posts primary right secondary section site thread top wrap wrapper""".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

#: What a branch less important than this holds is removed where at least so many different pages of the site, and
#: this share of those with the branch, hold the same.
LEAST_IMPORTANCE = 0.25
LEAST_PAGES = 10
LEAST_ALIKE = 0.01
#: Pages are the same if the longest blocks, which make up this share of their text, are.
ARTICLE_SHARE = 2 / 3

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|title|textarea|noscript|template)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)
    |<[!?][^>]*+>?
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:"[^"]*+"|'[^']*+'|[^"'>])*+)>
    |(?P<text>[^<]++|<)""", re.S | re.I | re.X)
_NAMES = re.compile(r"""\b(?:class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


@lru_cache(maxsize=1 << 14)
def _branch(parent: int, tag: str, attributes: str) -> tuple[int, bool]:
    """Identity of a branch of the style tree, and whether its name says that it is noise."""
    names = [set(re.findall("[a-z]+", name)) for found in _NAMES.findall(attributes) for name in "".join(found).lower().split()]
    key = blake2b(f"{parent}/{tag}.{'.'.join(sorted(set().union(*names)))}".encode(), digest_size=8).digest()
    return int.from_bytes(key, "big", signed=True), any(
        name & NOISE_NAMES and name <= NOISE_NAMES | LAYOUT_NAMES for name in names)


class _Node:
    __slots__ = ("tag", "branch", "noise", "article", "parent", "named", "holds_article", "removed", "style", "content")

    def __init__(self, tag: str, branch: int, noise: bool, article: bool, parent: _Node | None, named: bool):
        self.tag, self.branch, self.noise, self.article = tag, branch, noise, article
        self.parent, self.named, self.holds_article, self.removed = parent, named, False, False
        self.style = self.content = 0


def read_page(page: str, removed: frozenset[int] = frozenset()) -> tuple[list[str], dict[int, tuple[int, int]]]:
    """Text blocks of a page's article in order, and its part of the site's style tree.

    Blocks in noise are left out, as are those in a branch that holds ``removed`` content: a branch's number
    combined with its checksum of text by exclusive or. The tree part maps each branch to checksums of its
    children's styles and of its text.
    """
    stack, blocks, tree, words = [_Node("", 0, False, False, None, False)], [], {}, []
    nodes, open_tags = [], Counter()

    def end_block() -> None:
        text = " ".join(html.unescape("".join(words)).split()) if words else ""
        words.clear()
        if text:
            stack[-1].content = crc32(text.encode("utf-8", "replace"), stack[-1].content)
            if not stack[-1].noise:
                blocks.append((text, stack[-1]))

    def end_element() -> None:
        end_block()
        node = stack.pop()
        open_tags[node.tag] -= 1
        style, content = tree.get(node.branch, (0, 0))
        tree[node.branch] = (style ^ node.style, crc32(node.content.to_bytes(4), content))
        stack[-1].content = crc32(node.content.to_bytes(4), stack[-1].content)

    for token in _TOKEN.finditer(page):
        tag = token["tag"]
        if token["text"]:
            words.append(token["text"])
        elif tag is None:
            continue
        elif (tag := tag.lower()) not in BLOCKS and tag not in NOISE_TAGS:
            if tag in ("br", "img"):
                words.append(" ")
        elif token["end"]:
            left = open_tags[tag] - 1
            while left >= 0 and open_tags[tag] > left:
                end_element()
        else:
            end_block()
            if tag != "p" and stack[-1].tag == "p" or stack[-1].tag in SELF_ENDING.get(tag, ()):
                end_element()
            if tag in VOID:
                continue
            top = stack[-1]
            branch, named = _branch(top.branch, tag, token["attributes"])
            noise = top.noise or tag in NOISE_TAGS or tag == "header" and not top.article
            top.style = crc32(branch.to_bytes(8, signed=True), top.style)
            stack.append(_Node(tag, branch, noise, top.article or tag in ("article", "main"), top, named))
            nodes.append(stack[-1])
            open_tags[tag] += 1
            if tag in ARTICLE_HOLDERS:
                for node in reversed(stack):
                    if node.holds_article:
                        break
                    node.holds_article = True
    while len(stack) > 1:
        end_element()
    end_block()
    for node in nodes:
        node.removed = node.parent.removed or node.branch ^ tree[node.branch][1] in removed
        node.named = node.parent.named or node.named and not node.holds_article
    marked = any(node.article for _, node in blocks)
    return [text for text, node in blocks if not node.removed and not node.named and (node.article or not marked)], tree


def main_text(page: str | None, removed: frozenset[int] = frozenset()) -> str:
    """Blocks of the article, or of the whole page if it marks none, joined by line breaks."""
    return "\n".join(read_page(page or "", removed)[0])


def _article_key(blocks: list[str]) -> int:
    """Checksum of the longest blocks, so that a changed advert or counter makes no new article."""
    key, left = 0, ARTICLE_SHARE * sum(map(len, blocks))
    for text in sorted(blocks, key=len, reverse=True):
        if left <= 0:
            break
        key, left = crc32(text.encode("utf-8", "replace"), key), left - len(text)
    return key


def _entropy(rows: DataFrame, value: str) -> DataFrame:
    """How evenly the pages with a branch spread over different values, from 0 (all alike) to 1 (all different)."""
    counts = rows.groupBy("host", "branch", value).agg(F.count("*").alias("n"))
    sums = counts.groupBy("host", "branch").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("alike"))
    spread = 1 - F.col("alike") / (F.col("pages") * F.log("pages"))
    return sums.select("host", "branch", "pages", F.when(F.col("pages") > 1, spread).otherwise(1.0).alias(value))


def boilerplate(pages: DataFrame) -> DataFrame:
    """What branches of each ``host``'s merged style tree hold alike on many pages, as ``host``, ``removed``.

    The importance of a branch is the mean entropy of its presentation (which elements it holds) and of its
    content over the site's pages. Pages with the same article count once, so an article that a site has
    under many addresses is not taken for boilerplate.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, page in zip(batch["host"], batch["html"]):
                blocks, tree = read_page(page)
                key = _article_key(blocks)
                rows += [(host, key, branch, style, content) for branch, (style, content) in tree.items()]
            yield pd.DataFrame(rows, columns=["host", "page", "branch", "style", "content"])

    rows = written(pages.where("html is not null").select("host", "html").mapInPandas(
        run, "host string, page long, branch long, style long, content long").groupBy("host", "page", "branch").agg(
        F.min(F.struct("style", "content")).alias("held")).select("host", "page", "branch", "held.*"), "style-tree")
    importance = (F.col("style") + F.col("content")) / 2
    unimportant = _entropy(rows, "style").join(_entropy(rows, "content").drop("pages"), ["host", "branch"]).where(
        (F.col("pages") >= LEAST_PAGES) & (importance < LEAST_IMPORTANCE)).select("host", "branch", "pages")
    alike = rows.groupBy("host", "branch", "content").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_PAGES)
    return alike.join(unimportant, ["host", "branch"]).where(F.col("n") >= LEAST_ALIKE * F.col("pages")).groupBy(
        "host").agg(F.collect_list(F.col("branch").bitwiseXOR(F.col("content"))).alias("removed"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page of ``pages`` (``page_id``, ``url``, ``html``; other columns are ignored).

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``. Null html gives an empty text. Pages without a url
    share one site. Menus, forms and the like are known by their elements, other parts by their names;
    other boilerplate by its low importance in the site's style tree.
    """
    pages = pages.select("page_id", "url", "html", F.coalesce(
        F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1)), F.lit("")).alias("host"))
    removed = written(boilerplate(pages), "boilerplate")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page, frozenset(() if gone is None else gone))
                     for page, gone in zip(batch["html"], batch["removed"])]
            yield batch[["page_id", "url"]].assign(text=texts, n_chars=[len(t) for t in texts])

    return pages.join(removed, "host", "left").select("page_id", "url", "html", "removed").mapInPandas(
        run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(spark.read.parquet(f"{root}/pages.parquet"))
