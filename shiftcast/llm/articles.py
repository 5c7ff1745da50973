"""The main text of web pages."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.llm.session import prepare
from shiftcast.session import table_path

#: Elements that never hold an article's text. A header inside an article does.
ASIDE = {
    "head", "nav", "footer", "aside", "form", "script", "style", "noscript", "template", "iframe", "object", "svg",
    "button", "select", "textarea", "dialog", "menu",
}
ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu"}
#: Whole class names and ids of parts around an article.
ASIDE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments comments-area comment-list "
    "consent cookie cookies cookie-banner cookie-consent cookie-notice disqus disqus_thread footer site-footer masthead menu nav "
    "navbar newsletter newsletter-signup popup promo promotion related related-articles related-posts related-stories share "
    "share-buttons sharing sidebar social social-links social-share sponsor sponsored sponsors subscribe widget".split()
)
ARTICLE = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BLOCKS = ARTICLE | ASIDE | HEADINGS | {
    "address", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption",
    "figure", "header", "hr", "html", "li", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th",
    "thead", "tr", "ul",
}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: The most frequent words of English, German, French, Spanish, Italian, Portuguese, Dutch, Polish, Russian and Turkish
#: prose, and characters of Chinese and Japanese.
STOP_WORDS = set(
    "the of and to in a is that for it was on with as be by at from this are or not have "
    "der die das und ist von zu den mit sich des auf ein eine im dem nicht "
    "le la les de et un une que est pour dans qui sur pas par au "
    "el los las y en por con para del se su lo como "
    "il di che è per non sono della gli si da anche o os e do da em um uma não mais "
    "het van een niet dat zijn op voor met w z na się nie do jest to że i "
    "и в не на что с по как это он из за от но а к у его было "
    "ve bir bu için ile da de çok olarak "
    "的 一 是 不 了 在 人 有 我 他 这 中 和 の に は を た が で て と し".split()
)
#: Characters of scripts without spaces between words. One says about as much as three letters.
UNSPACED = re.compile("[\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff]")
#: A page with a smaller share of stop words is in a language that has none here.
KNOWN_LANGUAGE = 0.03
#: Limits of the first pass: characters of a short and a long block, shares of linked characters and of stop words.
SHORT, LONG, LINKED, FEW_STOP_WORDS, MANY_STOP_WORDS = 70, 200, 0.5, 0.1, 0.25


@dataclass
class Named:
    """An open block element named like a part around an article, and what it turns out to contain."""

    article: bool = False
    main: bool = False


@dataclass
class Block:
    inside: bool
    heading: bool
    named: tuple[Named, ...] = ()
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join("".join(self.parts).split())


class BlockReader(HTMLParser):
    """Cuts a page into blocks of text, without the parts around its article."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks = [Block(False, False)]
        #: Open elements: name, whether around an article, whether in one, and the named elements that they are in.
        self.open: list[tuple[str, bool, bool, tuple[Named, ...]]] = [("", False, False, ())]
        self.links = 0

    def begin(self, tag: str = "") -> None:
        self.blocks.append(Block(self.open[-1][2], tag in HEADINGS, self.open[-1][3]))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" or tag == "img":
            self.blocks[-1].parts.append(" ")
        if tag in BLOCKS:
            while self.open[-1][0] not in BLOCKS and self.open[-1][0]:
                self.close_top()
            if self.open[-1][0] == "p":
                self.close_top()
        if tag in EMPTY:
            if tag == "hr":
                self.begin()
            return
        _, aside, inside, named = self.open[-1]
        given = {k: v or "" for k, v in attrs}
        names = f"{given.get('class', '')} {given.get('id', '')}".lower().split()
        role = given.get("role", "").lower()
        article = tag in ARTICLE or role in ("main", "article")
        aside |= tag in ASIDE or role in ASIDE_ROLES or "hidden" in given or (tag == "header" and not inside)
        if article and not aside and not inside:
            for element in named:
                element.article = True
                element.main |= tag == "main" or role == "main"
        if not article and tag not in HEADINGS | {"html", "body"} and not ASIDE_NAMES.isdisjoint(names):
            if tag in BLOCKS:
                named += (Named(),)
            else:
                aside = True
        self.open.append((tag, aside, inside or article and not aside, named))
        self.links += tag == "a"
        if tag in BLOCKS:
            self.begin(tag)

    def close_top(self) -> None:
        self.links -= self.open.pop()[0] == "a"

    def handle_endtag(self, tag: str) -> None:
        depth = next((k for k in range(len(self.open) - 1, 0, -1) if self.open[k][0] == tag), 0)
        if depth and (tag in BLOCKS or all(name not in BLOCKS for name, *_ in self.open[depth:])):
            while len(self.open) > depth:
                self.close_top()
        if tag in BLOCKS:
            self.begin()

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            self.blocks[-1].parts.append(data)
            self.blocks[-1].linked += len(data) * (self.links > 0)


def stop_words(text: str) -> tuple[int, int]:
    """How many stop words a text has, and how many words."""
    words = UNSPACED.sub(r" \g<0> ", text.lower()).split()
    return sum(w.strip(".,;:!?\"'()«»„“”…") in STOP_WORDS for w in words), len(words)


def first_label(block: Block, text: str, known_language: bool = True) -> bool | None:
    """Whether a block belongs to the article, or None where its neighbours must tell.

    Inside an article element only blocks of links are left out. In a language without stop words
    here, length decides.
    """
    if block.linked > LINKED * len(text) and not (block.inside and block.heading):
        return False
    if block.inside:
        return True
    length = len(text) + 2 * len(UNSPACED.findall(text))
    if length < SHORT or block.heading:
        return None
    if not known_language:
        return True if length >= LONG else None
    found, words = stop_words(text)
    density = found / words
    if density >= MANY_STOP_WORDS or density >= FEW_STOP_WORDS and length >= LONG:
        return True
    return None if density >= FEW_STOP_WORDS else False


def nearest_labels(labels: list[bool | None]) -> list[bool]:
    """Undecided blocks take the label of the nearest decided one; the article wins at equal distance."""
    near: list[tuple[int, bool]] = [(0, bool(x)) if x is not None else (len(labels), False) for x in labels]
    for order in (range(1, len(near)), range(len(near) - 2, -1, -1)):
        step = order.step
        for k in order:
            distance, label = near[k - step]
            if labels[k] is None and (distance + 1, not label) < (near[k][0], not near[k][1]):
                near[k] = (distance + 1, label)
    return [label for _, label in near]


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by empty lines; empty if there is none.

    If the page has an article or main element, text outside it is left out. So are elements named
    like parts around an article, unless they contain the main element or the page's only articles.
    In the last case the text outside these is judged too.
    """
    reader = BlockReader()
    reader.feed(html or "")
    reader.close()
    blocks = [(b, t) for b in reader.blocks if (t := b.text())]
    certain = [(b, t) for b, t in blocks if b.inside and all(n.main for n in b.named)]
    blocks = certain or [(b, t) for b, t in blocks if all(n.article for n in b.named)]
    known_language = True
    if not certain:
        found, words = map(sum, zip((0, 0), *(stop_words(t) for _, t in blocks), strict=True))
        known_language = found >= KNOWN_LANGUAGE * words
    labels = nearest_labels([first_label(b, t, known_language) for b, t in blocks])
    return "\n\n".join(t for (_, t), keep in zip(blocks, labels, strict=True) if keep)


def article_of(html: Column) -> Column:
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extract(html)


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page. A null page has an empty one."""
    prepare(spark)
    pages = spark.read.parquet(table_path(folder, "pages"))
    texts = pages.select("page_id", "url", article_of(F.coalesce("html", F.lit(""))).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
