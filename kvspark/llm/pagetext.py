"""The main text of web pages, found block by block.

A page is cut into blocks, such as paragraphs, headings and list items.  A
first pass judges each block by its share of stop words, its length, its share
of linked text and the part of the page it stands in.  Short blocks often fit
both ways.  A second pass gives each of them the label of the nearest decided
block; one in the same part of the page is nearer than one outside.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kvspark.llm import textarrays as ta
from kvspark.workspace import read_table

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """
    a an and are as at be by for from has have he in is it not of on or that the this to was were which with
    als auch auf aus bei das dem den der des die ein eine für im ist mit nicht sich sie und von war werden wie zu
    au aux avec ce dans de des du elle en est et il la le les ne pas plus pour que qui se sur un une
    al como con del el es la las lo los más no para pero por que se su sus un una y
    """.split()
)
#: Words in classes, ids and roles of elements that do not belong to the article.
ASIDE_WORDS = frozenset(
    """
    ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments commentlist consent cookie cookies
    disqus footer gdpr login menu nav navbar navigation newsletter notice pager pagination popup promo promotion related
    replies share sharing sidebar signup social sponsor sponsored subscribe toolbar widget
    """.split()
)
#: Elements that hold other parts of a page than its article.
ASIDE_TAGS = frozenset("aside dialog footer form header menu nav".split())
#: Elements whose text is never shown as text.
SILENT_TAGS = frozenset("button canvas datalist head iframe noscript object script select style svg template textarea title".split())
MAIN_TAGS = frozenset("article main".split())
#: Elements within a line of text; all others end a block.
INLINE_TAGS = frozenset(
    """
    a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike
    strong sub sup time tt u var wbr
    """.split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Blocks with more linked text than this are lists of links.
MOST_LINKED = 0.5
#: Blocks of so many characters are decided by themselves, in the article and elsewhere.
LONG_IN_ARTICLE, LONG = 40, 70
#: Least share of stop words in running text.
LEAST_STOP_WORDS = 0.15

_NAMES = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LETTERS = re.compile(r"[^\W\d_]+")


class Block:
    """A piece of text with the elements around it and what the first pass makes of it."""

    __slots__ = ("text", "linked", "inside", "part", "good")

    def __init__(self, text: str, linked: int, inside: tuple[int, ...], part: str) -> None:
        self.text, self.linked, self.inside, self.part = text, linked, inside, part
        self.good: bool | None = None


class BlockParser(HTMLParser):
    """Cuts a page into blocks."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        #: Numbers of the elements that hold articles.
        self.articles: set[int] = set()
        self._pieces: list[str] = []
        self._linked = self._links = self._breaks = self._number = 0
        #: Open elements: name, number and part of the page: "article", "aside", "silent" or "".
        self._open: list[tuple[str, int, str]] = [("", 0, "")]

    def _end_block(self) -> None:
        text = " ".join("".join(self._pieces).split())
        if text:
            self.blocks.append(Block(text, self._linked, tuple(o[1] for o in self._open), self._open[-1][2]))
        self._pieces, self._linked, self._breaks = [], 0, 0

    def _part(self, tag: str, attrs: list[tuple[str, str | None]]) -> str:
        around = self._open[-1][2]
        if tag in SILENT_TAGS or around == "silent":
            return "silent"
        given = dict(attrs)
        names = {n.lower() for a in ("class", "id", "role") for n in _NAMES.findall(given.get(a) or "")}
        if "hidden" in given or "display:none" in (given.get("style") or "").replace(" ", "").lower():
            return "silent"
        if tag in ("html", "body"):
            return ""
        if names & ASIDE_WORDS and not (tag in MAIN_TAGS and not names & {"comment", "comments", "related", "promo", "sponsored"}):
            return "aside"
        if tag in MAIN_TAGS:
            return "article" if around != "aside" or tag == "main" else around
        # The header of an article holds its title.
        if tag in ASIDE_TAGS and not (tag == "header" and around == "article"):
            return "aside"
        return around

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._breaks += 1
            if self._breaks > 1:
                self._end_block()
            self._pieces.append(" ")
        elif tag == "a":
            self._links = 1
        elif tag not in INLINE_TAGS:
            self._end_block()
            self._links = 0
            if tag == "body":
                del self._open[1:]
            if tag not in VOID_TAGS and tag != "p":
                self._number += 1
                self._open.append((tag, self._number, self._part(tag, attrs)))
                if tag in MAIN_TAGS:
                    self.articles.add(self._number)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._links = 0
        elif tag not in INLINE_TAGS and tag != "br":
            self._end_block()
            for i in range(len(self._open) - 1, 0, -1):
                if self._open[i][0] == tag:
                    del self._open[i:]
                    break

    def handle_data(self, data: str) -> None:
        if self._open[-1][2] != "silent":
            self._pieces.append(data)
            size = len(data.strip())
            if size:
                self._breaks = 0
                self._linked += size * self._links

    def close(self) -> None:
        super().close()
        self._end_block()


def _judge(block: Block, has_article: bool) -> bool | None:
    """Whether a block belongs to the main text; None if it is too short to tell."""
    if block.part == "aside" or (has_article and block.part != "article"):
        return False
    size = len(block.text)
    if block.linked > MOST_LINKED * size:
        return False
    if block.part == "article" and size >= LONG_IN_ARTICLE:
        return True
    words = _LETTERS.findall(block.text.lower())
    running = sum(w in STOP_WORDS for w in words) >= LEAST_STOP_WORDS * max(1, len(words))
    if size >= LONG:
        return running
    return None


def _common(a: tuple[int, ...], b: tuple[int, ...]) -> int:
    """How many elements hold both blocks."""
    return sum(x == y for x, y in zip(a, b, strict=False))


def main_text(html: str | None) -> str:
    """The blocks of the page's article in page order, one per line; empty if there are none."""
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    blocks = parser.blocks
    has_article = any(b.part == "article" for b in blocks)
    for block in blocks:
        block.good = _judge(block, has_article)
    decided = [i for i, b in enumerate(blocks) if b.good is not None]
    if not any(b.good for b in blocks):
        return "\n".join(b.text for b in blocks if b.good is None)
    labels = [b.good for b in blocks]
    after = 0
    for i, block in enumerate(blocks):
        if block.good is not None:
            after += 1
            continue
        near = [j for j in decided[max(0, after - 1) : after + 1] if block.part != "article" or parser.articles & set(block.inside) & set(blocks[j].inside)]
        # Short blocks of an article look only at others of the same one.
        labels[i] = max((_common(block.inside, blocks[j].inside), -abs(i - j), blocks[j].good) for j in near)[2] if near else True
    return "\n".join(b.text for b, good in zip(blocks, labels, strict=True) if good)


def extract_text(pages: DataFrame, columns: list[str] | None = None, html: str = "html") -> DataFrame:
    """The pages with ``text``, their main text, and ``n_chars``, its length.

    The main text leaves out menus, headers, footers, sidebars, notices,
    adverts, forms, comments, scripts and styles.  Character references are
    decoded and white space within a block becomes one space.  A page whose
    blocks are all short gives all those that are not links.  Null and empty
    pages give an empty text.  Columns named ``text`` or ``n_chars`` are replaced.
    """

    def extract(batch: pa.RecordBatch, at: str) -> dict:
        texts = [main_text(page) for page in batch.column(at).to_pylist()]
        return {"text": pa.array(texts, pa.string()), "n_chars": pa.array([len(t) for t in texts], pa.int64())}

    return ta.with_text_results(pages, columns, "text string, n_chars long", lambda: extract, html)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, data_dir, "pages"), ["page_id", "url"])
