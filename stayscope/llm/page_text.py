"""Main text of web pages by tag-path ratios.

Blocks of text that stand under the same chain of tags belong together: all
paragraphs of an article share a path, and so do all entries of a menu. Text
length and punctuation are added up per path, smoothed over the container of the
path, and fused into one score. What tags and names say, such as ``nav`` or
``class="comments"``, is evidence that lowers a score. All blocks of a path are
kept if its score reaches a share of the best one on the page.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import cached_property
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf

from stayscope.llm.inputs import read_text_table

# Elements that run inside a line of text, and those without content.
INLINE = set("a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is not shown, or is part of a control.
INVISIBLE = set("script style noscript template head title button select textarea iframe object svg canvas".split())
# Elements that never hold an article, those that mostly stand beside one, and words in a class, id or role that say the same.
NEVER_ARTICLE = set("nav footer aside".split())
ASIDE_TAGS = set("form dialog header".split())
ASIDE_NAMES = set("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus
feedback footer gdpr header menu modal nav navbar navigation newsletter notice opinions popup promo related reply replies responses share sharing
sidebar signup social sponsor sponsored subscribe talkback toolbar widget contentinfo complementary""".split())
# Names like "has-sidebar" tell what stands in or beside an element, not what it is.
ABOUT_OTHERS = re.compile(r"(?<!\S)(has|with|without|no)[-_]\S*")
# An element of a group ends an open one of the same group, as closing tags may be missing.
CLOSED_BY_NEXT = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
MARKS = re.compile(r"[.,;:!?…。，、；：！？]")
# Elements that lay out a page, and can thus hold a whole article; headings stay with their article even as links.
LAYOUT = set("html body div section center".split())
HEADING = re.compile("h[1-6]")
OWN_WEIGHT = 0.2
LEAST_SHARE = 0.1
# Factors for text in an element named like an aside, in links, and outside the article that a page marks.
ASIDE, LINKED, UNMARKED = 0.02, 0.02, 0.05


@dataclass
class Element:
    parent: int
    tag: str
    path: int  # number of its chain of tags
    aside: bool = False
    invisible: bool = False
    article: bool = False  # is or stands in an article element


@dataclass
class Block:
    element: int
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    @cached_property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())

    @cached_property
    def free(self) -> int:
        """Characters outside links."""
        return max(0, len(self.text) - self.linked)

    @cached_property
    def marks(self) -> int:
        return len(MARKS.findall(self.text))


class PageReader(HTMLParser):
    """Collects elements and blocks of visible text; tolerates missing end tags.

    Elements and paths are numbered and know their parents only, so deeply nested pages take little room.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [Element(0, "", 0)]
        self.paths: dict[tuple[int, str], int] = {(0, ""): 0}
        self.open, self.open_tags = [0], Counter()
        self.blocks: list[Block] = []
        self.links = 0
        self.fresh = True

    def close_last(self) -> str:
        tag = self.elements[self.open.pop()].tag
        self.open_tags[tag] -= 1
        return tag

    def handle_starttag(self, tag, attrs):
        if tag in INLINE:
            self.links += tag == "a"
            return
        if tag in ("br", "hr", "img"):
            self.handle_data(" ")
        if tag in VOID:
            return
        if self.elements[self.open[-1]].tag == "p":
            self.close_last()
        while self.elements[self.open[-1]].tag in CLOSED_BY_NEXT.get(tag, "").split():
            self.close_last()
        named = [value or "" for key, value in attrs if key in ("class", "id", "role")]
        words = set(re.split(r"[^a-z]+", ABOUT_OTHERS.sub(" ", " ".join(named).lower())))
        parent = self.open[-1]
        around = self.elements[parent]
        path = self.paths.setdefault((around.path, f"{tag}.{named[0]}" if named else tag), len(self.paths))
        by_tag = tag in NEVER_ARTICLE or tag in ASIDE_TAGS and not (tag == "header" and around.article)
        by_name = tag not in ("html", "body", "main") and bool(words & ASIDE_NAMES)
        self.open.append(len(self.elements))
        self.open_tags[tag] += 1
        self.elements.append(Element(parent, tag, path, by_tag or by_name, around.invisible or tag in INVISIBLE, around.article or tag in ("article", "main")))
        self.fresh, self.links = True, 0

    def handle_endtag(self, tag):
        if tag in INLINE:
            self.links -= tag == "a" and self.links > 0
        elif self.open_tags[tag]:
            while self.close_last() != tag:
                pass
            self.fresh, self.links = True, 0

    def handle_data(self, data):
        if self.elements[self.open[-1]].invisible:
            return
        if self.fresh:
            self.blocks.append(Block(self.open[-1]))
            self.fresh = False
        self.blocks[-1].parts.append(data)
        self.blocks[-1].linked += len(data.strip()) if self.links else 0


def text_within(elements: list[Element], blocks: list[Block]) -> list[int]:
    """Characters outside links in each element, inner elements included."""
    sizes = [0] * len(elements)
    for block in blocks:
        sizes[block.element] += block.free
    for number in range(len(elements) - 1, 0, -1):  # inner elements have higher numbers
        sizes[elements[number].parent] += sizes[number]
    return sizes


def inside(elements: list[Element], chosen: set[int]) -> list[bool]:
    """Whether each element is or stands in one of the chosen ones."""
    found = [0 in chosen]
    for number, element in enumerate(elements[1:], 1):
        found.append(found[element.parent] or number in chosen)
    return found


def find_asides(elements: list[Element], blocks: list[Block]) -> list[bool]:
    """Whether each element is or stands in something beside the article, by its tag or name.

    Names, and tags that may hold an article, do not count if the element holds
    most of the page's text. Where no article would be left, neither do those of
    an element around one, if that element holds more than the rest of the page.
    """
    sizes = text_within(elements, blocks)
    named = {number for number, element in enumerate(elements) if element.aside and (element.tag in NEVER_ARTICLE or 2 * sizes[number] <= sizes[0])}
    found = inside(elements, named)
    if any(elements[block.element].article and not found[block.element] for block in blocks):
        return found
    around: set[int] = set()
    for number, element in enumerate(elements):
        # Comments and teasers can be article elements, too.
        if element.tag == "main" or element.tag == "article" and not element.aside:
            while number not in around:
                around.add(number)
                number = elements[number].parent
    rest = sum(block.free for block in blocks if not found[block.element])
    return inside(elements, {number for number in named if elements[number].tag in NEVER_ARTICLE or number not in around or sizes[number] <= rest})


def find_container(elements: list[Element], blocks: list[Block], asides: list[bool]) -> tuple[list[bool], bool]:
    """Whether each element belongs to the page's main container, and whether the page marks it.

    That is all articles, or else the innermost layout element around at least half of the text.
    """
    kept = [block for block in blocks if not asides[block.element]]
    if any(elements[block.element].article for block in kept):
        return [element.article and not aside for element, aside in zip(elements, asides)], True
    sizes = text_within(elements, kept)
    holders = [number for number, element in enumerate(elements) if element.tag in LAYOUT and 2 * sizes[number] > sizes[0]]
    return inside(elements, {max(holders, default=0)}), False


def ratios(group: list[Block]) -> tuple[float, float]:
    """Length and punctuation of the block that holds an average character outside links."""
    total = sum(block.free for block in group) or 1
    return sum(block.free ** 2 for block in group) / total, sum(block.free * block.marks for block in group) / total


def path_scores(elements: list[Element], blocks: list[Block]) -> list[float]:
    """Score of each block's path: smoothed length and punctuation, size of the container, and evidence."""
    asides = find_asides(elements, blocks)
    never = inside(elements, {number for number, element in enumerate(elements) if element.tag in NEVER_ARTICLE})
    main, is_marked = find_container(elements, blocks, asides)
    paths: dict[tuple, list[Block]] = {}
    containers: dict[tuple, list[Block]] = {}
    keys = []
    for block in blocks:
        element = elements[block.element]
        aside, in_main = asides[block.element], main[block.element]
        container = ("main",) if in_main and not aside else ("path", elements[element.parent].path, aside)
        keys.append((element.path, container, aside, in_main, bool(HEADING.fullmatch(element.tag))))
        paths.setdefault(keys[-1], []).append(block)
        containers.setdefault(container, []).append(block)
    around = {name: ratios(group) for name, group in containers.items()}
    sizes = {name: sum(block.free for block in group) for name, group in containers.items()}
    largest = max(sizes.values(), default=0)
    scores = {}
    for key, group in paths.items():
        _, container, aside, in_main, is_heading = key
        length, marks = (OWN_WEIGHT * own + (1 - OWN_WEIGHT) * near for own, near in zip(ratios(group), around[container]))
        score = ((1 + length) * (0.1 + marks) * (1 + sizes[container]) / (1 + largest)) ** 0.5
        is_linked = 2 * sum(block.free for block in group) < sum(len(block.text) for block in group)
        for applies, factor in ((aside, ASIDE), (is_linked and not is_heading, LINKED), (is_marked and not in_main, UNMARKED)):
            score *= factor if applies else 1
        scores[key] = score
    return [0.0 if never[block.element] else scores[key] for block, key in zip(blocks, keys)]


def main_text(html: str | None) -> str:
    """Article text of a page: blocks in page order, joined by single spaces; empty if there is none."""
    reader = PageReader()
    reader.feed(html or "")
    reader.close()
    blocks = [block for block in reader.blocks if block.text]
    scores = path_scores(reader.elements, blocks)
    least = LEAST_SHARE * max(scores, default=0)
    return " ".join(block.text for block, score in zip(blocks, scores) if score >= least and score > 0)


def text_of_page(html: Column | str) -> Column:
    """Main text of an HTML column; empty for a null page."""
    @pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extract(html)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    Null and empty pages have an empty text. Repeated rows give repeated
    results; other columns are ignored.
    """
    return pages.select("page_id", "url", text_of_page("html").alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every page."""
    return extract_pages(read_text_table(spark, base, "pages"))
