"""Main text of web pages: chrome by its markup, site templates by their recurrence.

A page is parsed once into blocks of text.  What its markup names as menu, header,
footer, sidebar, notice, advert, form, script or comments is left out at once; a class or
id does so as a whole name, and never for an element that holds the article.  The rest may
still be a site's template: element subtrees are hashed, Spark counts on how many pages of
the host each hash occurs, and blocks inside a subtree that recurs are deleted.

A template lies on ``min_pages`` pages at least and on a share of the host's pages, so
text that a large host repeats now and then stays: ``share`` outside ``article`` and
``main`` elements, ``main_share`` inside them.  In an article only boxes (``div``,
``section``, lists, tables) count: its own paragraphs may recur, since licence lines and
syndicated paragraphs do that too.

Defined cases: a null or empty page has the empty text; pages without a host in their
URL form one group; unclosed and misnested tags are read as far as they go; equal pages
of a host count as one page; an empty table gives an empty result; columns named like
the added ``text`` and ``n_chars`` are replaced.
"""

from __future__ import annotations

from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.columns import without
from sluice.session import stored

MIN_PAGES = 5
SHARE = 0.05
MAIN_SHARE = 0.5

MAIN = {"article", "main"}
VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong "
             "sub sup time tt u var wbr".split())
BOXES = set("div section ul ol dl table figure fieldset details center".split())
# Elements, ARIA roles and classes or ids that mark what is not the article.
CHROME_TAGS = set("head title nav header footer aside form script style noscript template button select textarea "
                  "dialog menu iframe svg object".split())
CHROME_ROLES = set("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
CHROME_NAMES = set("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie "
                   "cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice popup promo "
                   "related replies share sidebar signup social sponsor sponsored subscribe toolbar widget".split())


def _is_chrome(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    return tag in CHROME_TAGS or any(
        name == "hidden" or name == "role" and (value or "").lower() in CHROME_ROLES for name, value in attrs)


def _is_marked(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    """Whether a class or id names the element as chrome."""
    if tag in ("html", "body", "main"):
        return False
    names = {n for name, value in attrs if name in ("class", "id") for n in (value or "").lower().split()}
    return not names.isdisjoint(CHROME_NAMES if tag != "article" else {"comment", "comments"})


class _Element:
    __slots__ = ("tag", "parent", "chrome", "marks", "content", "hash")

    def __init__(self, tag: str, parent: _Element | None = None, chrome: bool = False, marked: bool = False):
        self.tag, self.parent, self.chrome, self.content, self.hash = tag, parent, chrome, [], 0
        self.marks = (parent.marks if parent else ()) + ((self,) if marked else ())  # marked ones from the root to here

    def inside(self, tag: str) -> bool:
        e = self.parent
        while e and e.tag != tag:
            e = e.parent
        return e is not None


class PageReader(HTMLParser):
    """Blocks of a page in order, each with the hashes of the subtrees that may be template."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [_Element("")]
        self.elements: list[_Element] = []
        self.blocks: list[list[tuple[str, _Element]]] = [[]]

    def _break(self) -> None:
        if self.blocks[-1]:
            self.blocks.append([])

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            if tag == "br":
                self.handle_data(" ")
            else:
                self._break()
        if tag in VOID:
            return
        if tag in ("p", "li") and self.open[-1].tag in (tag, *INLINE):
            for i in range(len(self.open) - 1, 0, -1):  # a new paragraph ends an open one
                if self.open[i].tag == tag:
                    del self.open[i:]
                    break
                if self.open[i].tag not in INLINE:
                    break
        top = self.open[-1]
        own = tag == "header" and (top.tag in MAIN or any(map(top.inside, MAIN)))  # holds the article's title
        e = _Element(tag, top, top.chrome or not own and _is_chrome(tag, attrs), _is_marked(tag, attrs))
        self.open.append(e)
        if not e.chrome:
            self.elements.append(e)
            top.content.append(e)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                break
        if tag not in INLINE:
            self._break()

    def handle_data(self, data):
        top = self.open[-1]
        if not top.chrome:
            self.blocks[-1].append((data, top))
            top.content.append(data)

    def _holders(self) -> set[_Element]:
        """Marked elements that hold the article or main element, which their mark does not remove.

        Of several articles, such as teasers in a marked box, those with the fewest marks
        around them count, and only those inside the main element if there is one.
        """
        found = [e for e in self.elements if e.tag in MAIN and e not in e.marks]
        mains = [e for e in found if e.tag == "main"]
        articles = [e for e in found if e.tag == "article" and (not mains or e.inside("main"))]
        holders: set[_Element] = set()
        for group in (mains, articles):
            fewest = min((len(e.marks) for e in group), default=0)
            holders.update(m for e in group if len(e.marks) == fewest for m in e.marks)
        return holders

    @staticmethod
    def _subtrees(e: _Element) -> list[int]:
        """Hashes of the subtrees around a text that may be template, odd inside article and main."""
        around = []
        while e.parent and e.tag not in MAIN:
            if e.tag not in ("html", "body"):
                around.append(e)
            e = e.parent
        return [x.hash & ~1 | (e.tag in MAIN) for x in around if e.tag != "article" or x.tag in BOXES]

    def read(self, html: str) -> list[dict]:
        self.feed(html)
        self.close()
        holders = self._holders()
        left = {e for e in self.elements if holders.issuperset(e.marks)} | {self.open[0]}
        for e in reversed(self.elements):  # children before their parents
            parts = [" ".join(c.split()) if isinstance(c, str) else str(c.hash or "") for c in e.content
                     if isinstance(c, str) or c in left and c.tag not in MAIN]
            if e in left and any(parts):
                e.hash = int.from_bytes(blake2b("\0".join([e.tag, *filter(None, parts)]).encode(errors="replace"),
                                                digest_size=8).digest(), "little", signed=True)
        blocks = []
        for block in self.blocks:
            block = [(data, e) for data, e in block if e in left]
            if text := " ".join("".join(data for data, _ in block).split()):
                first, *others = map(self._subtrees, dict.fromkeys(e for data, e in block if not data.isspace()))
                blocks.append({"text": text, "subtrees": [h for h in first if all(h in o for o in others)]})
        return blocks


_BLOCKS = pa.list_(pa.struct([("text", pa.string()), ("subtrees", pa.list_(pa.int64()))]))


def page_blocks(html: Column) -> Column:
    @F.arrow_udf("array<struct<text: string, subtrees: array<bigint>>>")
    def read(pages: pa.Array) -> pa.Array:
        return pa.array([PageReader().read(p.as_py() or "") for p in pages], _BLOCKS)

    return read(html)


def extract_text(pages: DataFrame, html: str = "html", url: str = "url", min_pages: int = MIN_PAGES,
                 share: float = SHARE, main_share: float = MAIN_SHARE) -> DataFrame:
    """``pages`` without ``html`` and with ``text`` and its length ``n_chars``."""
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    read = pages.select(F.struct(*without(pages, [html, "text", "n_chars"]).columns).alias("page"), host.alias("host"),
                        page_blocks(F.col(html)).alias("blocks"))
    read = stored(read, "page-blocks")
    seen = read.select("host", F.xxhash64("host", "blocks").alias("page_key"),
                       F.array_distinct(F.flatten("blocks.subtrees")).alias("subtrees"))
    seen = stored(seen.dropDuplicates(["page_key"]), "page-subtrees")
    hosts = seen.groupBy("host").agg(F.count("*").alias("host_pages"))
    counted = seen.select("host", F.explode("subtrees").alias("subtree")).groupBy("host", "subtree").agg(
        F.count("*").alias("pages")).where(F.col("pages") >= min_pages)
    least = F.when(F.expr("subtree & 1 = 1"), main_share).otherwise(share) * F.col("host_pages")
    template = stored(counted.join(hosts, "host").where(F.col("pages") >= least).groupBy("host")
                      .agg(F.collect_list("subtree").alias("gone")), "page-templates")
    text = read.join(template, "host", "left").withColumn("blocks", F.expr(
        "if(gone is null, blocks, filter(blocks, b -> not arrays_overlap(b.subtrees, gone)))"))
    text = text.select("page.*", F.array_join("blocks.text", " ").alias("text"))
    return text.withColumn("n_chars", F.length("text").cast("long"))
