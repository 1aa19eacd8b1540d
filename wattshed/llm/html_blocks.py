"""Parse an HTML page into leaf blocks, with features derived from each block's ancestors, text and position."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate, takewhile
from typing import NamedTuple

# Element categories from the HTML standard.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT_BLOCKS = _HEADINGS | frozenset(
    "p li ul ol dl dt dd blockquote pre table caption thead tbody tfoot tr th figure figcaption hgroup".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside form dialog address".split()
)
_CONTAINER_TAGS = frozenset(
    "html body main article section div td center fieldset details summary hr".split()
)
_BLOCK_TAGS = _TEXT_BLOCKS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_EMBEDDED_TAGS = frozenset(
    "iframe object svg canvas audio video noscript noframes noembed".split()
)
_IGNORED_TAGS = _EMBEDDED_TAGS | frozenset(
    "title script style template select datalist textarea button".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}}

# Keywords that identify page regions in class, id and role attributes.
REGION_KEYWORDS = {
    "menu": "nav navbar navigation menu topnav breadcrumb breadcrumbs crumbs pagination pager toolbar toc skip",
    "header": "header masthead topbar branding logo hdr",
    "footer": "footer foot colophon copyright contentinfo legal ftr",
    "sidebar": "sidebar side aside widget rail complementary related recommended popular trending teaser tags",
    "notice": "cookie cookies consent gdpr notice alert popup modal overlay dialog disclaimer",
    "advert": "ad ads adv advert adverts advertisement adsbygoogle sponsor sponsored promo banner",
    "form": "newsletter subscribe signup login search share sharing social cta",
    "comments": "comment comments reply replies respond responses discussion disqus feedback",
    "byline": "byline meta author",
    "content": "article content main post entry story text prose body",
}
_KEYWORD_TO_REGION = {
    word: region for region, words in REGION_KEYWORDS.items() for word in words.split()
}
_ARTICLE_FEATURES = {"in=article", "name=content"}
_HEADER_FEATURES = {"in=header", "name=header"}
_BANNER_FEATURES = _HEADER_FEATURES | {"name=advert"}
_NEUTRAL_FEATURES = {
    "in=article",
    "in=main",
    "in=blockquote",
    "in=figure",
    "name=content",
    "inner_header",
}
_SENTENCE_CHARACTERS = 60
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Keywords after one of these modifiers, as in "with-sidebar", do not describe the element itself.
_MODIFIER_WORDS = frozenset("has with without no".split())
_SCREEN_READER_CLASS = re.compile("sr-only|visually-?hidden|screen-reader")
# Python raises an error on numeric character references with thousands of digits.
_OVERLONG_CHAR_REF = re.compile("&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display:\s*none|visibility:\s*hidden")
_BOILERPLATE_PHRASE = re.compile(
    "©|copyright|rights reserved|cookie|subscribe|sign up|log in|advertis|sponsored|comments"
)


@dataclass(eq=False)
class _Element:
    """An HTML element spanning the page's blocks from ``first`` (inclusive) to ``end`` (exclusive).

    Elements have the same ``path`` if they and all their ancestors have the same tags and classes.
    """

    tag: str
    parent: "_Element | None"
    marks: frozenset[str]
    first: int
    is_unseen: bool = False
    in_link: bool = False
    end: int = 0
    path: int = 0
    block: "_Element | None" = None
    container: "_Element | None" = None


class _Block(NamedTuple):
    text: str
    linked: int
    element: _Element


class _BlockParser(HTMLParser):
    """Collects the text between block boundaries, implicitly closing unclosed tags as browsers do."""

    def __init__(self):
        super().__init__()
        root = _Element("html", None, frozenset(), 0)
        root.block = root.container = root
        self.elements = [root]
        self.blocks = []
        self.title = ""
        self._current = root
        self._open = Counter()
        self._pieces = []
        self._paths = {}

    def handle_starttag(self, tag, attrs):
        if tag == "br" and (not self._pieces or self._pieces[-1][0] is not None):
            self._pieces.append((None, self._current))
        elif tag == "br" or tag in _BLOCK_TAGS:
            while tag != "br" and self._current.block.tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close(self._current.block.tag)
            if not self._current.is_unseen:
                self._end_block()
        if tag not in _VOID_TAGS:
            parent, attributes = self._current, dict(attrs)
            element = self._current = _Element(
                tag,
                parent,
                _extract_element_features(tag, attributes),
                len(self.blocks),
            )
            element.is_unseen = (
                parent.is_unseen or tag in _IGNORED_TAGS or _is_hidden(tag, attributes)
            )
            element.in_link = parent.in_link or tag == "a" and "href" in attributes
            element.block = element if tag in _BLOCK_TAGS else parent.block
            element.path = self._paths.setdefault(
                (parent.block.path, tag, attributes.get("class")), len(self._paths) + 1
            )
            self.elements.append(element)
            self._open[tag] += 1

    def handle_endtag(self, tag):
        if self._open[tag]:
            self._close(tag)
        elif tag == "p":
            self._end_block()

    def handle_data(self, data):
        if self._current.tag == "title":
            self.title += data
        elif not self._current.is_unseen and (
            not data.isspace() or self._pieces and self._pieces[-1][0]
        ):
            self._pieces.append((data, self._current))

    def parse_marked_section(self, start, report=1):
        return self.parse_bogus_comment(start, report)

    def close(self):
        super().close()
        self._end_block()
        while self._current:
            self._current.end, self._current = len(self.blocks), self._current.parent

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            element = self._current
            if element.block is element and not element.is_unseen:
                if tag not in _BLOCK_TAGS and tag != "a":
                    return
                self._end_block()
            closed_tag, element.end, self._current = (
                element.tag,
                len(self.blocks),
                element.parent,
            )
            self._open[closed_tag] -= 1

    def _end_block(self) -> None:
        if not self._pieces:
            return
        nonblank = [
            (data, element)
            for data, element in self._pieces
            if data and not data.isspace()
        ]
        if nonblank:
            text = " ".join("".join([data or " " for data, _ in self._pieces]).split())
            link_chars = sum(
                len(data.strip()) for data, element in nonblank if element.in_link
            )
            self.blocks.append(
                _Block(
                    text,
                    min(link_chars, len(text)),
                    nonblank[0][1].block if nonblank[1:] else nonblank[0][1],
                )
            )
        self._pieces = []


def extract_blocks(html: str) -> list[tuple[str, list[str]]]:
    """Return each block's text and features in document order, with entities decoded and whitespace collapsed.

    A single ``<br>`` becomes a space, and two in a row end a block. Scripts, styles and hidden elements are skipped.
    """
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHAR_REF.sub("\ufffd", html.removeprefix("\ufeff")))
    parser.close()
    blocks = parser.blocks
    if not blocks:
        return []
    cumulative_chars = [
        0,
        *accumulate(len(block.text) - block.linked for block in blocks),
    ]
    headline_index = _find_headline(blocks, " ".join(parser.title.split()))
    _propagate_features(parser.elements, blocks, headline_index)
    section = (
        parser.elements[0]
        if headline_index is None
        else _find_headline_section(blocks, headline_index, cumulative_chars)
    )
    body, body_path = _find_body(blocks, section)
    while section.parent and not section.first <= body.first < section.end:
        section = section.parent
    sibling_counts = Counter(
        (element.parent, element.path)
        for element in parser.elements
        if element.container is element
    )
    has_article = any(
        "in=article" in block.element.marks and "marked" not in block.element.marks
        for block in blocks
    )

    featurized_blocks = []
    for index, (text, link_chars, element) in enumerate(blocks):
        word_bucket = min((text.count(" ") + 1).bit_length(), 6)
        link_bucket = min(4 * link_chars // len(text), 3)
        is_text_tag = element.block.tag in _TEXT_BLOCKS
        body_position = (
            "own"
            if element.container is body
            else _relative_position(index, body.first, body.end)
        )
        features = [
            *sorted(element.marks),
            f"tag={'h2' if element.block.tag in _HEADINGS - {'h1'} else element.block.tag}",
            f"words={word_bucket}",
            f"links={link_bucket}",
            f"full_stop={text[-1] in '.!?'}",
            f"densest={body_position}",
            f"densest={body_position},section={_relative_position(index, section.first, section.end)},linked={link_bucket > 1}",
            f"densest={body_position},like_body={element.block.path == body_path},text_tag={is_text_tag}",
            f"densest={body_position},repeated={sibling_counts[element.container.parent, element.container.path] > 1}",
            f"like_container={element.container.path == body.path}",
            f"headline={headline_index is not None and _relative_position(index, headline_index, headline_index + 1)}",
        ]
        if element.marks & _ARTICLE_FEATURES and "marked" not in element.marks:
            features.append(f"plain_in_article,text_tag={is_text_tag}")
        if has_article and "in=article" not in element.marks:
            features.append("outside_article")
        if word_bucket < 6 and _BOILERPLATE_PHRASE.search(text.lower()):
            features.append("stock_phrase")
        if body_position == "own" and body.tag in ("html", "body"):
            at_edge = (
                index == len(blocks) - 1
                or headline_index is not None
                and index < headline_index
            )
            features.append(
                f"flat,at_edge={at_edge},linked={link_bucket > 1},stock_phrase={'stock_phrase' in features}"
            )
        featurized_blocks.append((text, features))
    return featurized_blocks


def _is_hidden(tag: str, attributes: dict[str, str | None]) -> bool:
    if not attributes or tag in ("html", "body"):
        return False
    style, classes = (attributes.get(name) or "" for name in ("style", "class"))
    return bool(
        "hidden" in attributes
        or _HIDDEN_STYLE.search(style)
        or _SCREEN_READER_CLASS.search(classes)
    )


def _extract_element_features(
    tag: str, attributes: dict[str, str | None]
) -> frozenset[str]:
    features = (
        {f"in={tag}"}
        if tag in _BOILERPLATE_TAGS
        or tag in ("article", "main", "blockquote", "figure")
        else set()
    )
    if attributes and tag not in ("html", "body"):
        names = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
        )
        for name in names.split():
            words = takewhile(
                lambda word: word not in _MODIFIER_WORDS,
                map(str.lower, _NAME_WORD.findall(name)),
            )
            features.update(
                f"name={_KEYWORD_TO_REGION[word]}"
                for word in words
                if word in _KEYWORD_TO_REGION
            )
    return frozenset(features)


def _find_headline(blocks: list[_Block], title: str) -> int | None:
    """Return the headline's block index, ranking headings by title match, ``h1`` tag, lack of links, then length."""
    heading_scores = {
        index: (
            text in title and len(text) * 3 > len(title),
            element.block.tag == "h1",
            not link_chars,
            len(text),
        )
        for index, (text, link_chars, element) in enumerate(blocks)
        if element.block.tag == "h1" or element.block.tag in _HEADINGS and text in title
    }
    return max(heading_scores, key=heading_scores.get, default=None)


def _find_headline_section(
    blocks: list[_Block], headline_index: int, cumulative_chars: list[int]
) -> _Element:
    """Return the smallest element containing the headline and at least a sentence of text after it."""
    section = blocks[headline_index].element.container
    while (
        section.parent
        and cumulative_chars[section.end] - cumulative_chars[headline_index + 1]
        < _SENTENCE_CHARACTERS
    ):
        section = section.parent
    return section


def _find_body(blocks: list[_Block], section: _Element) -> tuple[_Element, int]:
    """Return the container with the most non-link text and its dominant block path, upweighting ``section``."""
    container_scores = Counter()
    path_scores = Counter()
    for index, (text, link_chars, element) in enumerate(blocks):
        weight = (
            0
            if "marked" in element.marks
            else 8 if section.first <= index < section.end else 1
        )
        container_scores[element.container] += weight * (len(text) - link_chars)
        path_scores[element.container, element.block.path] += weight * (
            len(text) - link_chars
        )
    body = max(container_scores, key=container_scores.get)
    return max((key for key in path_scores if key[0] is body), key=path_scores.get)


def _propagate_features(
    elements: list[_Element], blocks: list[_Block], headline_index: int | None
) -> None:
    """Propagate features to descendants and set each element's container: its nearest ancestor that groups blocks.

    An element with the headline and most of the non-boilerplate text is never boilerplate, whatever its tag or class.
    """
    headline_ancestors, boilerplate = set(), set()
    for element in elements[1:]:
        if headline_index is not None and element.first <= headline_index < element.end:
            headline_ancestors.add(element)
        elif element.parent in boilerplate or element.marks - _NEUTRAL_FEATURES:
            boilerplate.add(element)
    cumulative_chars = [
        0,
        *accumulate(
            0 if element in boilerplate else len(text) - link_chars
            for text, link_chars, element in blocks
        ),
    ]
    for element in elements[1:]:
        features, parent = element.marks, element.parent
        if features:
            if (
                element in headline_ancestors
                and 2
                * (cumulative_chars[element.end] - cumulative_chars[element.first])
                > cumulative_chars[-1]
            ):
                features &= _NEUTRAL_FEATURES
            elif element in headline_ancestors and features & _BANNER_FEATURES:
                features = features - _BANNER_FEATURES | {"inner_header"}
            elif "in=article" in parent.marks and features & _HEADER_FEATURES:
                features = features - _HEADER_FEATURES | {"inner_header"}
            if features - _NEUTRAL_FEATURES:
                features |= {"marked"}
        element.marks = features | parent.marks
        is_container = (
            element.block is element
            and element.tag not in _TEXT_BLOCKS
            and element.end - element.first > 1
        )
        element.container = element if is_container else parent.container


def _relative_position(index: int, start: int, end: int) -> str:
    return "before" if index < start else "within" if index < end else "after"
