"""Parse a web page into leaf blocks: runs of visible text, each with its position in the DOM.

Parsing is as lenient as a browser's and runs in linear time. Unclosed tags are closed by the next
sibling or the end of the parent, and the input may be truncated at any point.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass

# Tags grouped by behaviour, based on the HTML standard.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_IMPLIED_END_TAGS = {
    "a": ("a",),
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Page parts, and the tags and class, id and role keywords that identify them.
CONTENT = "content"
PART_TAGS = {
    "article": CONTENT,
    "main": CONTENT,
    "nav": "menu",
    "menu": "menu",
    "header": "header",
    "footer": "footer",
    "aside": "sidebar",
    "dialog": "notice",
    "form": "form",
    "search": "form",
}
PART_WORDS = {
    CONTENT: "article content entry main post prose story".split(),
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination skip toc".split(),
    "header": "banner brand header logo masthead topbar".split(),
    "footer": "colophon contentinfo copyright foot footer legal".split(),
    "sidebar": (
        "aside complementary popular rail recommended related side sidebar trending widget"
    ).split(),
    "notice": (
        "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup"
    ).split(),
    "advert": "ad ads adsbygoogle advert advertisement advertising promo sponsor sponsored".split(),
    "form": "cta feedback form login newsletter search signup subscribe".split(),
    "comments": "comment comments discussion disqus replies reply respond responses".split(),
    "tools": "bio byline meta share sharing social tags toolbar".split(),
}
# Affixes attached to those keywords without a separator, as in "topnav" and "commentlist".
_NAME_PREFIXES = (
    "article bottom global left main page post reader right site sub top user".split()
)
_NAME_SUFFIXES = (
    "area banner bar block body box container item items links list panel section slot text unit "
    "wrap wrapper".split()
)

_PART_OF_WORD = {word: part for part, words in PART_WORDS.items() for word in words}
_PART_NAME = re.compile(
    "(?:{})?({})(?:{})?".format(
        *map("|".join, (_NAME_PREFIXES, _PART_OF_WORD, _NAME_SUFFIXES))
    )
)
_MARKUP = re.compile(
    rf"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(?P<raw>{"|".join(_RAW_TEXT_TAGS)})(?=[\s/>])(?![^<>]*/>).*?(?:</(?P=raw)\b[^<>]*>|\Z)
    | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
    | <[!?/][^>]*(?:>|\Z)""",
    re.ASCII | re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Common CSS classes that hide an element. "hidden md:block" is excluded because it is visible.
_INVISIBLE_CLASS = re.compile(
    r"^\W*hidden\W*$|screen-reader-text|(?<!-)sr-only|visually-?hidden"
)
# Modifiers such as "has-sidebar" and "comments-open" do not describe the element's own role.
_MODIFIER = re.compile(
    r"(?<![a-z])(?:(?:has|no|with|without|tag|category)[-_]\S*"
    r"|[a-z]+[-_](?:enabled|disabled)|comments[-_](?:open|closed))"
)
# A longer aria-label is a title or a sentence, not the name of a page part.
_MAX_LABEL_WORDS = 2
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Python's int conversion fails on thousands of digits, and no valid code point needs that many.
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """A DOM element. ``parts`` holds the page parts inferred from its own tag and attributes."""

    tag: str
    parent: "Element | None"
    depth: int = 0
    parts: frozenset[str] = frozenset()
    is_hidden: bool = False
    is_link: bool = False
    is_inline_advert: bool = False
    # The nearest block-level element: either this element or an ancestor.
    box: "Element | None" = None


@dataclass(slots=True)
class Block:
    """A text block. ``prose`` counts non-link characters, unless they only separate links."""

    text: str
    prose: int
    element: Element


class Page:
    """A parsed page with ``elements`` and ``blocks`` in document order (parents before children).

    ``title`` is the text of the first title element, or empty if there is none.
    """

    def __init__(self, markup: str):
        root = Element("html", None)
        root.box = root
        self.elements: list[Element] = [root]
        self.blocks: list[Block] = []
        self.title = ""
        self._current, self._open_tags = root, Counter()
        self._runs: list[tuple[str, Element]] = []
        offset = 1 if markup.startswith("\N{BYTE ORDER MARK}") else 0
        for token in _MARKUP.finditer(markup):
            self._add_text(markup[offset : token.start()])
            offset = token.end()
            if token["slash"]:
                self._close(token["tag"].lower())
            elif token["tag"]:
                self._open(token["tag"].lower(), token["rest"])
            elif not self.title and (token["raw"] or "").lower() == "title":
                content = token[0].partition(">")[2].partition("</")[0]
                self.title = " ".join(_decode_entities(content).split())
        self._add_text(markup[offset:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if text and not self._current.is_hidden:
            self._runs.append((_decode_entities(text), self._current))

    def _end_block(self) -> None:
        """Flush buffered text as a block, followed by a separate block for any inline adverts."""
        runs, self._runs = self._runs, []
        if adverts := [run for run in runs if run[1].is_inline_advert]:
            self._add_block([run for run in runs if not run[1].is_inline_advert])
        self._add_block(adverts or runs)

    def _add_block(self, runs: list[tuple[str, Element]]) -> None:
        if text := " ".join("".join(run for run, _ in runs).split()):
            parents = [element for run, element in runs if run.strip()]
            link_chars = sum(
                len(" ".join(run.split())) + 1 for run, parent in runs if parent.is_link
            )
            non_link_text = "".join(run for run, parent in runs if not parent.is_link)
            if link_chars and not any(map(str.isalnum, non_link_text)):
                link_chars = len(text)
            outermost = min(parents, key=lambda element: element.depth)
            self.blocks.append(Block(text, max(len(text) - link_chars, 0), outermost))

    def _open(self, tag: str, attrs: str) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS:
            self._end_block()
            # A block inside a skipped element, such as a button, does not close the outer paragraph.
            box = self._current.box
            if box.tag == "p" and self._current.is_hidden == box.is_hidden:
                self._close("p")
        for sibling in _IMPLIED_END_TAGS.get(tag, ()):
            if sibling in (self._current.tag, self._current.box.tag):
                self._close(sibling)
        if tag == "br":
            self._add_text(" ")
        if tag in _VOID_TAGS or attrs == "/" or attrs.endswith((" /", '"/', "'/")):
            return
        parent = self._current
        parts, is_hidden = _parse_attributes(tag, attrs)
        is_hidden = is_hidden or parent.is_hidden
        is_link = tag == "a" or parent.is_link
        element = Element(tag, parent, parent.depth + 1, parts, is_hidden, is_link)
        element.box = element if tag in _BLOCK_TAGS else parent.box
        if tag not in _BLOCK_TAGS:
            element.is_inline_advert = "advert" in parts or parent.is_inline_advert
        self.elements.append(element)
        self._open_tags[tag] += 1
        self._current = element

    def _close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        is_open = self._open_tags[tag] > 0
        while is_open:
            closed, self._current = self._current, self._current.parent
            self._open_tags[closed.tag] -= 1
            is_open = closed.tag != tag


def _decode_entities(text: str) -> str:
    return html.unescape(_OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", text))


def _parse_attributes(tag: str, attrs: str) -> tuple[frozenset[str], bool]:
    """Return the page parts inferred from a start tag and whether its content is hidden."""
    parts = {PART_TAGS[tag]} if tag in PART_TAGS else set()
    is_hidden = tag in _SKIPPED_TAGS
    for name, value in _ATTRIBUTE.findall(attrs):
        match name.lower():
            case "class" | "id" | "role" | "itemprop":
                parts.update(_match_part_names(value))
                is_hidden = is_hidden or bool(_INVISIBLE_CLASS.search(value))
            case "aria-label" if tag in ("div", "section"):
                if len(value.split()) <= _MAX_LABEL_WORDS:
                    parts.update(_match_part_names(value))
            case "hidden":
                is_hidden = True
            case "style" if _INVISIBLE_STYLE.search(value):
                is_hidden = True
    return frozenset(parts), is_hidden


def _match_part_names(names: str) -> list[str]:
    words = map(str.lower, _NAME_WORD.findall(_MODIFIER.sub("", names)))
    return [
        _PART_OF_WORD[match[1]] for match in map(_PART_NAME.fullmatch, words) if match
    ]
