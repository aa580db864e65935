"""Parsing a web page into containers and text runs, with boilerplate detection.

Like a browser, the parser is lenient: it auto-closes unclosed elements and ignores stray end tags.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate, groupby
from operator import itemgetter

# HTML element categories.
_CONTAINERS = {"article", "div", "main", "section", "td"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_ENDED_BY_SIBLING = {"dd", "dt", "li", "td", "th", "tr"}
_VOID = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCKS = {*_CONTAINERS, *_HEADINGS, *_ENDED_BY_SIBLING} | set(
    "address aside blockquote br caption center details dialog dl fieldset figcaption figure "
    "footer form header hgroup hr menu nav ol p pre summary table ul".split()
)

# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select svg".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright footer gdpr header "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Classes with these prefixes describe a page's features or topic rather than an element's role.
_MODIFIER_CLASS_PREFIXES = ("category-", "has-", "is-", "no-", "tag-", "with-")

_MARKUP = re.compile(
    r"""
      <!--.*?(?:-->|\Z)
    | <(?P<opaque>iframe|noscript|script|style|template|textarea|title)(?=[\s>])
      .*?(?:</(?P=opaque)\s*>|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*"[^"]*+"|=\s*'[^']*+'|=)*+)>?
    | <[!?][^>]*+>?
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RELEVANT_ATTRIBUTE = re.compile(r"\b(?:class|id|role|hidden|style)\b", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")

# Minimum link count and link density for a list or div to be classified as a menu.
_MENU_TAGS = {"div", "ol", "ul"}
_MENU_LINKS = 3
_MENU_LINK_SHARE = 0.8

# Paths are truncated to this many innermost containers.
_MAX_PATH_DEPTH = 12
# Fraction of a container's score propagated to its parent container; some tags also weight the
# score. Nested sections and containers used as paragraphs propagate their full score.
_INHERITED_SHARE = 0.5
_TAG_WEIGHTS = {"article": 4.0, "main": 1.5}
# Minimum fraction of the best score for a sibling with the same path to count as main text.
_SIBLING_SHARE = 0.3


@dataclass(eq=False)
class _Element:
    """An HTML element with its text runs and nearest block and container (possibly itself).

    List items do not count as inner blocks of their list, but blocks nested inside them do.
    """

    tag: str
    parent: _Element | None = None
    block: _Element | None = None
    container: _Element | None = None
    steps: tuple[str, ...] = ("body",)
    in_link: bool = False
    in_code: bool = False
    has_inner_blocks: bool = False
    is_boilerplate: bool = False
    first_run: int = 0
    end_run: int = 0
    score: float = 0.0


class Page:
    """A parsed page whose containers are indexed by path and scored by plain text length.

    A path lists the tags and classes from the body down to a container. It omits digits and
    positions, so it is stable across pages generated from the same template.
    """

    def __init__(self, source: str) -> None:
        self._top = body = _Element("body")
        body.block = body.container = body
        self._elements = [body]
        self._open_tags: Counter[str] = Counter()
        # Each run is a (block number, element, text) tuple.
        self._runs: list[tuple[int, _Element, str]] = []
        self._read(source)
        self._mark_boilerplate()
        self._containers = self._score_containers()

    def best_path(self) -> str | None:
        """Return the path of the first highest-scoring container, or None if there is no text."""
        scores = {
            path: max(node.score for node in nodes)
            for path, nodes in self._containers.items()
        }
        best = max(scores, key=scores.get)
        return best if scores[best] else None

    def has_path(self, path: str) -> bool:
        """Return whether a non-boilerplate container exists at ``path``."""
        return path in self._containers

    def text_at(self, path: str) -> str:
        """Return the text of the best container at ``path`` and its qualifying siblings.

        Each block becomes one line.
        """
        best = max(self._containers[path], key=lambda container: container.score)
        parts = [
            container
            for container in self._containers[path]
            if container.parent is best.parent
            and container.score >= _SIBLING_SHARE * best.score
        ]
        runs = (
            (block_number, text)
            for part in [*self._headline_before(parts[0]), *parts]
            for block_number, element, text in self._runs[part.first_run : part.end_run]
            if not element.is_boilerplate
        )
        blocks = (
            "".join(text for _, text in block)
            for _, block in groupby(runs, itemgetter(0))
        )
        return "\n".join(filter(None, (" ".join(block.split()) for block in blocks)))

    def _read(self, source: str) -> None:
        block_number = position = 0
        for markup in _MARKUP.finditer(source):
            if markup.start() > position:
                self._add_run(block_number, source[position : markup.start()])
            position = markup.end()
            _, closing, tag, attributes = markup.groups()
            tag = tag and tag.lower()
            block_number += tag in _BLOCKS
            if closing:
                self._close(tag)
            elif tag and tag not in _VOID and tag not in ("html", "head", "body"):
                self._open(tag, attributes)
        self._add_run(block_number, source[position:])
        while self._top:
            self._end_innermost()

    def _add_run(self, block_number: int, text: str) -> None:
        if "&" in text:
            text = html.unescape(
                _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        self._runs.append((block_number, self._top, text))

    def _open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCKS and self._top.block.tag == "p":
            self._close("p")
        if tag in _ENDED_BY_SIBLING and self._top.block.tag == tag:
            self._close(tag)
        parent = self._top
        names, has_boilerplate_attrs = _classify_element(tag, attributes)
        element = _Element(
            tag, parent, parent.block, parent.container, first_run=len(self._runs)
        )
        element.in_link = parent.in_link or tag == "a"
        element.in_code = parent.in_code or tag in ("pre", "code")
        in_article = parent.container.tag == "article"
        # Treat a nested article as a comment on the enclosing article.
        has_boilerplate_tag = tag in _BOILERPLATE_TAGS or (
            in_article and tag == "article"
        )
        element.is_boilerplate = has_boilerplate_tag or (
            has_boilerplate_attrs and not parent.in_code
        )
        if tag in _BLOCKS:
            element.block = element
            enclosing_block = (
                parent.block.parent.block if parent.block.tag == "li" else parent.block
            )
            enclosing_block.has_inner_blocks |= tag != "li"
        if tag in _CONTAINERS and not in_article:
            element.container = element
            element.steps = (*parent.container.steps, ".".join([tag, *names]))[
                -_MAX_PATH_DEPTH:
            ]
        self._elements.append(element)
        self._open_tags[tag] += 1
        self._top = element
        if tag == "svg" and attributes.endswith("/"):
            self._close(tag)

    def _close(self, tag: str) -> None:
        """Close the innermost open element with ``tag``. An inline tag never closes a block."""
        while self._open_tags[tag] and (tag in _BLOCKS or self._top.tag not in _BLOCKS):
            if self._end_innermost() == tag:
                return

    def _end_innermost(self) -> str:
        element, self._top = self._top, self._top.parent
        element.end_run = len(self._runs)
        self._open_tags[element.tag] -= 1
        return element.tag

    def _mark_boilerplate(self) -> None:
        """Flag menus, unflag main content wrappers, and propagate remaining flags to descendants.

        An element is a wrapper if it contains ``main``, an article's headline, or any headline
        together with most of the page's text.
        """
        run_lengths = [
            (len(text.strip()), element.in_link) for _, element, text in self._runs
        ]
        prefix_sums = [
            0,
            *accumulate(length * (not in_link) for length, in_link in run_lengths),
        ]
        for element in self._elements:
            if element.tag in _MENU_TAGS and not element.has_inner_blocks:
                element_runs = run_lengths[element.first_run : element.end_run]
                link_lengths = [
                    length for length, in_link in element_runs if in_link and length
                ]
                is_link_dense = sum(link_lengths) >= _MENU_LINK_SHARE * sum(
                    length for length, _ in element_runs
                )
                element.is_boilerplate |= (
                    is_link_dense and len(link_lengths) >= _MENU_LINKS
                )
        main_ancestors, headline_ancestors = set(), set()
        for element in reversed(self._elements):
            is_headline = element.tag == "h1"
            if is_headline or element in headline_ancestors:
                headline_ancestors.add(element.parent)
                contains_most_text = (
                    2 * (prefix_sums[element.end_run] - prefix_sums[element.first_run])
                    > prefix_sums[-1]
                )
                if element.tag in ("div", "form", "section") and contains_most_text:
                    element.is_boilerplate = False
            is_article_headline = is_headline and element.container.tag == "article"
            is_wrapper = (
                is_article_headline
                or element.tag == "main"
                or element in main_ancestors
            )
            if is_wrapper and element.tag not in ("aside", "footer", "nav"):
                main_ancestors.add(element.parent)
                element.is_boilerplate = False
        for element in self._elements[1:]:
            element.is_boilerplate |= element.parent.is_boilerplate

    def _score_containers(self) -> dict[str, list[_Element]]:
        for _, element, text in self._runs:
            if not (element.is_boilerplate or element.in_link):
                element.container.score += len(text.strip())
        containers = (node for node in self._elements if node.container is node)
        candidates = [
            container for container in containers if not container.is_boilerplate
        ]
        paragraph_counts = Counter(
            (node.parent, node.steps) for node in candidates if self._is_paragraph(node)
        )
        for container in reversed(candidates[1:]):
            parent_container = container.parent.container
            is_nested_section = (
                container.steps[-1] == "section" and parent_container.parent
            )
            has_sibling_paragraphs = (
                paragraph_counts[container.parent, container.steps] > 1
            )
            propagates_full_score = is_nested_section or (
                has_sibling_paragraphs and self._is_paragraph(container)
            )
            parent_container.score += container.score * (
                1 if propagates_full_score else _INHERITED_SHARE
            )
            container.score *= _TAG_WEIGHTS.get(container.tag, 1.0)
        by_path = {}
        for container in candidates:
            by_path.setdefault("/".join(container.steps), []).append(container)
        return by_path

    def _is_paragraph(self, container: _Element) -> bool:
        """Return whether the container is a ``div`` wrapping a single block of text."""
        if container.tag != "div" or container.has_inner_blocks:
            return False
        return (
            len({run[0] for run in self._runs[container.first_run : container.end_run]})
            == 1
        )

    def _headline_before(self, container: _Element) -> list[_Element]:
        """Return the nearest preceding headline in the parent, unless the container has its own."""
        if container.parent is None or container.tag == "article":
            return []
        headlines = [
            node
            for node in self._elements
            if node.tag == "h1" and not node.is_boilerplate
            if container.parent.first_run <= node.first_run < container.end_run
        ]
        return [node for node in headlines[-1:] if node.end_run <= container.first_run]


def _classify_element(tag: str, attributes: str) -> tuple[list[str], bool]:
    """Return an element's normalized path names and whether its attributes indicate boilerplate."""
    if not _RELEVANT_ATTRIBUTE.search(attributes):
        return [], False
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    classes = [
        name
        for name in values.get("class", "").split()
        if not name.startswith(_MODIFIER_CLASS_PREFIXES)
    ]
    names = classes or values.get("id", "").split()
    words = _NAME_WORD.findall(
        " ".join([*classes, values.get("id", ""), values.get("role", "")])
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    # Skip headings, whose class and id describe their topic rather than their role.
    has_boilerplate_keyword = (
        tag not in _HEADINGS
        and not _BOILERPLATE_WORDS.isdisjoint(map(str.lower, words))
    )
    return (
        sorted({re.sub(r"\d+", "#", name.lower()) for name in names}),
        is_hidden or has_boilerplate_keyword,
    )
