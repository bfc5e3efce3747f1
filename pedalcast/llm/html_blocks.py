"""Main text of web pages by two passes over their text blocks.

Tags cut a page into blocks. The first pass decides each block by itself: text inside menus, forms, notices and the
like, and text that is mostly links, is boilerplate; long text with enough stop words is content; the rest stays
open. The second pass gives each open block the label of its nearest decided neighbours.

Stop words come from several languages at once, as the language of a page is not known beforehand. Where they miss most
of a page's long text, it is in another language, and length and links alone decide.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Frequent function words of English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset("""
a about all also an and are as at be been but by can could do for from had has have he her his if in into is it its
more no not of on one or other our out she so some than that the their them then there these they this to up was we
were what when which who will with would you your
aber als am auch auf aus bei bin bis das dass dem den der des die doch ein eine einem einen einer er es für hat ich im
ist mit nach nicht noch nur oder sich sie sind so über um und uns von vor war was wenn wie wir wird zu zum zur
au aux avec ce ces cette comme dans de du elle en est et être eux il ils je la le les leur lui mais ne nous on ou où par
pas pour plus qu que qui sa se ses son sont sur un une vous
al como con cuando del desde donde el ella ellos entre era esta este esto hay las lo los me mi muy no nos para pero por
porque que se ser si sin sobre son su sus también tiene un una y ya
che chi ci di gli ha i il io ma nel non per più quando questo sono tra um uma os ao das dos em foi mais na não pelo
seu sua het een van voor niet zijn maar ook door bij werd
""".split())

#: Elements whose text is never content, and those that end a block.
HIDDEN = frozenset("script style noscript template svg iframe object select option textarea button head title math canvas".split())
OUTSIDE = frozenset("nav footer aside form menu dialog".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark picture q rp rt ruby s samp small "
                   "source span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words of class, id and role names that mark text around an article.
AROUND = frozenset("""
ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus
footer gdpr header masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted
promotion related reply replies search share sharing sidebar social sponsor sponsored subscribe subscription teaser toolbar widget
""".split())
#: Those that also name the layout of a whole page, as in "has-sidebar".
LAYOUT = frozenset("banner footer header masthead menu modal nav navbar navigation search sidebar social toolbar widget".split())

#: Where markup begins: a comment, a tag up to its name, a declaration, or the edge of a CDATA section.
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[|\]\]>|<(/?)([a-zA-Z][^\s/>]*)|<[!?]", re.S)
ATTRIBUTES = re.compile(r"(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+")
RAW_END = {t: re.compile(rf"</{t}\s*>", re.I) for t in ("script", "style", "textarea", "title", "noscript", "iframe", "template")}
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
HIDES = re.compile(r"\s(?:hidden(?=[\s=>]|$)|aria-hidden\s*=\s*[\"']?true)|display\s*:\s*none", re.I)
PARTS = re.compile(r"[^a-z]+")
#: Links of a pager, which lead away from an article even inside it.
PAGER = frozenset("back continue continued first forward home last more newer next older page previous prev read reading top".split())

LONG, SHORT = 70, 25
LINK_DENSITY, STOP_DENSITY = 0.35, 0.2


@dataclass
class Block:
    text: str
    links: int  # characters inside links
    around: bool  # inside an element that surrounds articles
    article: int  # number of the article it lies in, 0 for none
    named: int  # innermost element around it that only names mark as surroundings, 0 for none
    core: bool  # inside a main element, or an article that is not named like a comment or a teaser


class Open(NamedTuple):
    """An open element, with what holds for all text inside it."""

    tag: str
    hidden: bool
    around: bool
    named: int
    core: bool
    link: bool
    outer: int  # place of the innermost open element that is not inline, itself included; 0 for none


@dataclass
class Named:
    """An element whose names mark it as surroundings."""

    parent: int  # number of the next such element around it
    layout: bool  # all these names are in LAYOUT
    widget: bool  # it is named a widget and nothing else
    in_widget: bool  # so is it or one around it


def marks_surroundings(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in OUTSIDE or tag == "header" and not in_article:
        return True
    return bool(attributes) and tag not in ("html", "body", "article", "main") and bool(HIDES.search(attributes))


def names_around(attributes: str) -> set[str]:
    """The words in an element's names that are in AROUND."""
    return {part for groups in NAMES.findall(attributes) for part in PARTS.split("".join(groups).lower()) if part in AROUND}


def weigh_names(blocks: list[Block], named: list[Named]) -> None:
    """Mark the blocks inside elements named like surroundings, except where the name is that of a wrapper of the page.

    A layout name does not count for an element that holds most of the text that is looked for: that of main and article
    elements or, without any, of the whole page. If names would mark all of that text, none of them counts. Some site
    builders put each paragraph in a widget, so widgets count as one element.
    """
    free = [b for b in blocks if not b.around and b.links <= LINK_DENSITY * len(b.text)]
    sought = [b for b in free if b.core] or free
    total, held = sum(len(b.text) for b in sought), [0] * len(named)
    for b in sought:
        held[b.named] += len(b.text)
    for i in range(len(named) - 1, 0, -1):  # numbered in page order: inner elements come first here
        held[named[i].parent] += held[i]
    widgets = sum(len(b.text) for b in sought if named[b.named].in_widget)
    held = [widgets if element.widget else n for element, n in zip(named, held)]

    def with_inner(marks: list[bool]) -> list[bool]:
        for i in range(1, len(named)):
            marks[i] |= marks[named[i].parent]
        return marks

    marked = with_inner([i > 0 and not (element.layout and 2 * n > total) for i, (element, n) in enumerate(zip(named, held))])
    if all(marked[b.named] for b in sought):
        marked = with_inner([i > 0 and not n for i, n in enumerate(held)])
    for b in blocks:
        b.around = b.around or marked[b.named]


def blocks_of(page: str) -> tuple[list[Block], list[Named]]:
    """The non-empty text blocks of a page, in order, before names are weighed, and the elements they refer to.

    Malformed markup is read leniently, in time that grows with the page's length alone: each element takes over what
    holds inside those around it, and no character is scanned again for a tag that did not end.
    """
    stack = [Open("", False, False, 0, False, False, 0)]
    counts: Counter[str] = Counter()  # open elements of each name
    named = [Named(0, True, False, False)]
    blocks: list[Block] = []
    texts: list[str] = []
    links = at = article = seen = 0
    quoted = True  # whether quotes in tags are closed, as far as the page was read

    def end_block() -> None:
        nonlocal links
        text = " ".join(html.unescape("".join(texts)).split())
        if text:
            blocks.append(Block(text, links, stack[-1].around, article, stack[-1].named, stack[-1].core))
        texts.clear()
        links = 0

    def take(piece: str) -> None:
        nonlocal links
        if piece and not stack[-1].hidden:
            texts.append(piece)
            if stack[-1].link:
                links += len(html.unescape(piece).strip())

    def close(size: int) -> None:
        counts.subtract(t.tag for t in stack[size:])
        del stack[size:]

    while m := MARKUP.search(page, at):
        take(page[at:m.start()])
        at = m.end()
        if not m[2] and m[0] not in ("<!", "<?"):
            continue
        end = ATTRIBUTES.match(page, at).end() if m[2] and quoted else -1
        if page[end:end + 1] != ">" or end < 0:  # a quote that is never closed: from here on, quotes do not count
            quoted, end = quoted and not m[2], page.find(">", at)
        if end < 0:  # a tag that the page's end cuts off is no text
            at = len(page)
            break
        attributes, at = page[at:end], end + 1
        if not m[2]:
            continue
        tag = m[2].lower()
        if tag not in INLINE:
            end_block()
        if m[1]:
            if counts[tag] > 0:
                size = len(stack) - 1
                while stack[size].tag != tag:
                    size -= 1
                close(size)
            if tag in ("article", "main") and not counts["article"] + counts["main"]:
                article = 0
            continue
        if tag in RAW_END:
            raw_end = RAW_END[tag].search(page, at)
            at = raw_end.end() if raw_end else len(page)
            continue
        if tag in EMPTY or attributes.endswith("/"):
            continue
        if tag not in INLINE and stack[stack[-1].outer].tag == "p":
            close(stack[-1].outer)  # a block ends a paragraph that was left open
        if tag in ("article", "main") and not article:
            seen += 1
            article = seen
        names = names_around(attributes) if attributes and tag not in ("html", "body", "main") else set()
        if article:
            names.discard("search")  # a search form is a form; in an article the word tells what a part is about
        outside = stack[-1]
        element = outside.named
        if names and tag != "article":
            widget = names == {"widget"}
            named.append(Named(element, names <= LAYOUT, widget, widget or named[element].in_widget))
            element = len(named) - 1
        stack.append(Open(
            tag, outside.hidden or tag in HIDDEN, outside.around or marks_surroundings(tag, attributes, article > 0), element,
            outside.core or tag == "main" or tag == "article" and not names, outside.link or tag == "a",
            outside.outer if tag in INLINE else len(stack)))
        counts[tag] += 1
    take(page[at:])
    end_block()
    return blocks, named


def leads_away(block: Block) -> bool:
    """Whether a block of links is a menu: inside an article, links may name its sources or its author, but for a pager."""
    return not block.article or all(w in PAGER or not w.isalpha() for w in block.text.lower().split())


def first_pass(block: Block) -> bool | None:
    """True for content, False for boilerplate, None if the block alone does not tell."""
    length = len(block.text)
    linked = block.links > LINK_DENSITY * length
    if block.around or linked and leads_away(block):
        return False
    if length < SHORT or linked:
        return None
    words = block.text.lower().split()
    stops = sum(w.strip(".,;:!?()\"'«»") in STOP_WORDS for w in words)
    if length >= LONG and stops >= STOP_DENSITY * len(words):
        return True
    return None


def first_labels(blocks: list[Block]) -> list[bool | None]:
    """The first pass over a page; long open blocks are content if stop words do not fit the page's language."""
    labels = [first_pass(b) for b in blocks]
    missed = [i for i, (b, label) in enumerate(zip(blocks, labels)) if label is None and len(b.text) >= LONG]
    if sum(len(blocks[i].text) for i in missed) > sum(len(b.text) for b, label in zip(blocks, labels) if label):
        for i in missed:
            labels[i] = True
    return labels


def main_text(page: str | None) -> str:
    """The content blocks of a page in order, one to a line; empty for a page without any.

    Inside an article element an open block follows decided neighbours of the same article, and is content if there are
    none. Elsewhere it is content if the nearest decided blocks on both sides are. On a page without a block that is
    content by itself, all open blocks of its articles are or, without any, all open blocks with a letter or digit.
    """
    blocks, named = blocks_of(page or "")
    weigh_names(blocks, named)
    labels = first_labels(blocks)
    if not any(labels):
        inside = any(b.article and label is None for b, label in zip(blocks, labels))
        labels = [label is None and (b.article > 0 if inside else any(map(str.isalnum, b.text))) for b, label in zip(blocks, labels)]
    before: list[bool | None] = []
    last: dict[int, bool] = {}
    for b, label in zip(blocks, labels):
        before.append(last.get(b.article))
        if label or label is False and not b.article:
            last[b.article] = label
    last = {}
    kept = []
    for b, label, earlier in zip(reversed(blocks), reversed(labels), reversed(before)):
        if label is None:
            near = [x for x in (earlier, last.get(b.article)) if x is not None]
            keep = any(near) or not near if b.article else bool(near) and all(near)
        else:
            keep = label
            if label or not b.article:
                last[b.article] = label
        if keep:
            kept.append(b.text)
    return "\n".join(reversed(kept))


def extract(pages: DataFrame, markup: str = "html", text: str = "text") -> DataFrame:
    """`pages` with the main text of column `markup` in column `text`, in place of `markup`.

    Null or empty pages have an empty text. Repeated rows stay; a column already named `text` is replaced.
    """
    kept = [c for c in pages.columns if c.lower() not in (markup.lower(), text.lower())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(batch.schema.get_field_index(c)) for c in kept]
            texts = pa.array([main_text(p) for p in batch.column(batch.schema.get_field_index(markup)).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*columns, texts], names=[*kept, text])

    return pages.mapInArrow(run, T.StructType([*(pages.schema[c] for c in kept), T.StructField(text, T.StringType())]))
