"""Extract ancestry, text and layout features for each block of an HTML page."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise, takewhile, zip_longest

from assaylake.llm.crf import START
from assaylake.llm.html_blocks import CONTENT, PART_TAGS, Block, Element, Page

_SIBLING, _SAME_PARTS, _OTHER_PARTS = EDGE_KINDS = range(START + 1, START + 4)

_STRUCTURAL_TAGS = frozenset(
    [*PART_TAGS, *"blockquote div dl figure ol section table ul".split()]
)
# Tags that structure body text, as opposed to page layout tags.
_TEXT_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
_NON_WRAPPER_TAGS = frozenset(["aside", "footer", "header", "nav"])
_BOILERPLATE_PHRASE = re.compile(
    r"(?P<legal>©|^copyright\b|\ball rights reserved|\bprivacy policy)"
    r"|\b(?P<prompt>advertisement|comments?|cookies|leave a reply|log in|newsletter"
    r"|read more|related|reply|says:|share this|sign up|sponsored|subscribe)(?!\w)",
    re.IGNORECASE,
)
_MAX_BOILERPLATE_LENGTH = 300
# Captions that identify a page part, matched against a block's full text.
_CAPTION = re.compile(
    r"[\W\d]*(?:(?P<comments>(?:reader |user )?(?:comments?|replies)|leave a (?:comment|reply))"
    r"|(?P<sidebar>related(?: articles| links| posts| stories)?|most read|you may also like)"
    r"|(?P<advert>advertisements?|sponsored(?: content| links)?)"
    r"|(?P<tools>share this(?: article| post| story)?))[\W\d]*",
    re.IGNORECASE,
)
_MAX_CAPTION_LENGTH = 40
_SUBHEADINGS = frozenset(["h2", "h3", "h4", "h5", "h6"])
_HEADINGS = _SUBHEADINGS | {"h1"}
_CAPTION_TAGS = _SUBHEADINGS | {"div", "p", "section"}
# A shorter heading that also appears in the page title is usually the site name.
_MIN_TITLE_WORDS = 4
_SENTENCE_ENDS = ".!?。"
_MAX_LABEL_LENGTH = 80


@dataclass(frozen=True, slots=True)
class _Ancestry:
    """Context from an element and its ancestors. ``furniture`` holds the boilerplate parts."""

    tags: frozenset[str] = frozenset()
    furniture: frozenset[str] = frozenset()
    is_named_content: bool = False
    # The nearest container: an element that is neither inline nor a body text tag.
    holder: Element | None = None


class Layout:
    """A page's blocks and the regions most likely to contain its main content."""

    def __init__(self, markup: str):
        page = Page(markup)
        self.blocks = page.blocks
        self._elements = page.elements
        self._prose = self._count_prose()
        self._name_captioned_parts()
        self._name_captioned_siblings()
        self._trace()
        if side_articles := self._side_articles():
            for article in side_articles:
                article.parts |= {"sidebar"}
            self._trace()
        if detached := self._detached_headline(page.title):
            self._trace(detached.element.box)
        tags = frozenset().union(*(self._of(block).tags for block in self._plain))
        self._declared = next((tag for tag in ("article", "main") if tag in tags), None)

    def declared_labels(self) -> list[bool] | None:
        """Flag the blocks marked up as content, or return None if there is no article or main."""
        if self._declared is None:
            return None
        ancestries = map(self._of, self.blocks)
        return [
            self._declared in ancestry.tags and not ancestry.furniture
            for ancestry in ancestries
        ]

    def edges(self) -> list[int]:
        """Return the CRF edge kind linking each block to the previous one."""

        def classify_edge(previous: _Ancestry, current: _Ancestry) -> int:
            if previous.furniture != current.furniture:
                return _OTHER_PARTS
            return _SIBLING if previous.holder is current.holder else _SAME_PARTS

        pairs = pairwise(map(self._of, self.blocks))
        return [START, *(classify_edge(*pair) for pair in pairs)][: len(self.blocks)]

    def features(self) -> list[list[str]]:
        densest = self._within(self._densest_holder())
        titled = self._within(self._titled_holder())
        has_named_content = any(
            self._of(block).is_named_content for block in self._plain
        )
        headline, block_features = self._headline(), []
        seen_headline = False if headline else None
        non_prose_containers = {
            self._of(b).holder for b in self._plain if not _is_prose(b.text)
        }
        for block, next_block, position in zip_longest(
            self.blocks, self.blocks[1:], self._places()
        ):
            ancestry, element = self._of(block), block.element
            seen_headline = block is headline or seen_headline
            if ancestry.furniture:
                context = "furniture"
            elif self._declared:
                context = (
                    self._declared if self._declared in ancestry.tags else "outside"
                )
            else:
                context = "undeclared"
            # Crossed with the context so that weights differ with and without semantic markup.
            base_features = [
                f"densest={element in densest}",
                f"titled={element in titled if titled else None}",
                f"named={ancestry.is_named_content if has_named_content else None}",
                f"begun={seen_headline}",
                f"beside_headline={headline and ancestry.holder is self._of(headline).holder}",
                f"last={next_block is None}" if len(self.blocks) > 1 else "alone",
                f"tag={element.box.tag}",
                f"only_sentences={ancestry.holder not in non_prose_containers and element in titled}",
                *_extract_text_features(block, position),
            ]
            if element.box.tag in _SUBHEADINGS and not (
                next_block and self._is_text(next_block)
            ):
                base_features.append("heads_no_text")
            block_features.append(
                [
                    context,
                    *(f"{context}:{feature}" for feature in base_features),
                    *(f"in={name}" for name in sorted(ancestry.tags)),
                    *(f"part={name}" for name in sorted(ancestry.furniture)),
                ]
            )
        return block_features

    def _of(self, block: Block) -> _Ancestry:
        return self._ancestry[block.element]

    def _is_text(self, block: Block) -> bool:
        return not self._of(block).furniture and not _is_link_dense(block)

    def _places(self) -> list[str]:
        """Return each block's position relative to the body text: "before", "amid" or "after"."""
        body_indices = [
            index
            for index, block in enumerate(self.blocks)
            if self._is_text(block) and _is_prose(block.text)
        ]
        start, end = (
            (body_indices[0], body_indices[-1] + 1)
            if body_indices
            else (0, len(self.blocks))
        )
        return (
            ["before"] * start
            + ["amid"] * (end - start)
            + ["after"] * (len(self.blocks) - end)
        )

    def _count_prose(self) -> dict[Element, int]:
        """Return the prose length of each element, including its descendants."""
        lengths = dict.fromkeys(self._elements, 0)
        for block in self.blocks:
            lengths[block.element] += block.prose
        for element in reversed(self._elements[1:]):
            lengths[element.parent] += lengths[element]
        return lengths

    def _name_captioned_parts(self) -> None:
        """Label containers with no h1 or main by their leading caption, such as "3 comments"."""
        visited = _collect_with_ancestors(
            element for element in self._elements if element.tag in ("h1", "main")
        )
        for block in self.blocks:
            box = block.element.box
            container = box.parent if box.tag in _TEXT_TAGS else box
            starts_container = (
                container.tag in ("div", "section") and container not in visited
            )
            if (
                starts_container
                and box.tag in _CAPTION_TAGS
                and (part := _classify_caption(block))
            ):
                # An article body can also start with an ad label or share links.
                is_small = 4 * self._prose[container] <= self._prose[self._elements[0]]
                is_heading = box.tag in _SUBHEADINGS
                if CONTENT not in container.parts and (is_small or is_heading):
                    container.parts |= {part}
            _collect_with_ancestors([box], visited)

    def _name_captioned_siblings(self) -> None:
        """Label unwrapped comments, from their heading to the next of equal or higher level."""
        headings = (
            block for block in self.blocks if block.element.box.tag in _SUBHEADINGS
        )
        captions = {
            b.element.box for b in headings if _classify_caption(b) == "comments"
        }
        level_by_parent: dict[Element | None, str] = {}
        for element in self._elements if captions else ():
            level = level_by_parent.pop(element.parent, None)
            if element in captions:
                level = element.tag
            elif not level or element.tag in _HEADINGS and element.tag <= level:
                continue
            level_by_parent[element.parent] = level
            element.parts |= {"comments"}

    def _detached_headline(self, title: str) -> Block | None:
        """Find a headline in the header directly before untitled text, ignoring site names."""
        leading_blocks = list(
            takewhile(lambda block: not self._is_text(block), self.blocks)
        )
        first_text = self.blocks[len(leading_blocks) : len(leading_blocks) + 1]
        if not first_text or first_text[0].element.box.tag == "h2" or self._headline():
            return None
        for block in takewhile(
            lambda b: "header" in self._of(b).furniture, reversed(leading_blocks)
        ):
            ancestry = self._of(block)
            is_heading = block.element.box.tag in (
                "h1",
                "h2",
            ) and ancestry.furniture == {"header"}
            matches_title = 2 * len(block.text) > len(title) and block.text in title
            is_title = matches_title and len(block.text.split()) >= _MIN_TITLE_WORDS
            containers = ancestry.holder, ancestry.holder.parent
            is_content = all(
                container and CONTENT in container.parts for container in containers
            )
            if is_heading and (is_title or is_content or "article" in ancestry.tags):
                return block
        return None

    def _side_articles(self) -> list[Element]:
        """Find secondary article elements (comments, teasers) beside or inside the main content."""
        articles = [element for element in self._elements if element.tag == "article"]
        primary = _collect_with_ancestors(
            element for element in self._elements if element.tag in ("h1", "main")
        )
        candidates = [article for article in articles if article not in primary]
        if not candidates or not (headline := self._headline()):
            return []
        ancestors = _collect_with_ancestors([headline.element])
        main_root = next(
            (el for el in reversed(articles) if el in ancestors),
            self._of(headline).holder,
        )
        main_elements = self._within(main_root) - self._within(*candidates)
        main_prose = sum(
            block.prose for block in self._plain if block.element in main_elements
        )
        if main_prose <= 2 * headline.prose:
            return []
        if main_root.tag == "article":
            return candidates
        return candidates if max(map(self._prose.get, candidates)) < main_prose else []

    def _trace(self, headline: Element | None = None) -> None:
        self._ancestry = self._trace_ancestry(headline)
        self._plain = [block for block in self.blocks if not self._of(block).furniture]

    def _trace_ancestry(self, headline: Element | None) -> dict[Element, _Ancestry]:
        root = self._elements[0]
        wrappers = self._wrappers()
        ancestries = {root: _Ancestry(holder=root)}
        for element in self._elements[1:]:
            inherited = ancestries[element.parent]
            tag = element.tag
            tags = inherited.tags | {tag} if tag in _STRUCTURAL_TAGS else inherited.tags
            is_named_content = inherited.is_named_content or CONTENT in element.parts
            boilerplate = inherited.furniture
            if element.parts and element not in wrappers:
                boilerplate = boilerplate | element.parts - {CONTENT}
            if element is headline or tag == "h1" and is_named_content:
                # The headline belongs to the article, though the rest of its header does not.
                boilerplate = boilerplate - {"header"}
            container = (
                element
                if element.box is element and tag not in _TEXT_TAGS
                else inherited.holder
            )
            ancestries[element] = _Ancestry(
                tags, boilerplate, is_named_content, container
            )
        return ancestries

    def _wrappers(self) -> set[Element]:
        """Find elements that wrap the article despite their labels, such as a page-wide form."""
        wrappers = set()
        half_prose = self._prose[self._elements[0]] / 2
        tags = {element.tag for element in self._elements} & {"article", "main", "h1"}
        for tag in tags - {"article"} if tags else ["h2"]:
            candidates = [element for element in self._elements if element.tag == tag]
            element = max(
                candidates, key=lambda el: self._prose[el.parent], default=None
            )
            # Comment sections have their own subheadings and can be longer than the article.
            excluded_parts = {"header"} if tags else {"header", "comments"}
            while element:
                is_dominant = tag == "main" or self._prose[element] > half_prose
                can_wrap = (
                    element.tag not in _NON_WRAPPER_TAGS
                    and not excluded_parts & element.parts
                )
                if is_dominant and can_wrap:
                    wrappers.add(element)
                element = element.parent
        return wrappers

    def _densest_holder(self) -> Element | None:
        """Return the container with the most prose, counting child containers at half weight."""
        scores = Counter()
        for block in self._plain:
            container = self._of(block).holder
            scores[container] += block.prose
            if container.parent:
                scores[self._ancestry[container.parent].holder] += block.prose / 2
        return max(scores, key=scores.get, default=None)

    def _headline(self) -> Block | None:
        """Return the longest h1, skipping link-only headings, which are usually the site name."""
        headlines = (b for b in self._plain if b.element.box.tag == "h1" and b.prose)
        return max(headlines, key=lambda block: block.prose, default=None)

    def _titled_holder(self) -> Element | None:
        """Return the smallest element with the headline and over twice as much other prose."""
        if not (headline := self._headline()):
            return None
        element = headline.element.box
        while element.parent and self._prose[element] <= 3 * headline.prose:
            element = element.parent
        return element

    def _within(self, *roots: Element | None) -> set[Element]:
        subtree = set(roots) - {None}
        for element in self._elements:
            if element.parent in subtree:
                subtree.add(element)
        return subtree


def _collect_with_ancestors(
    elements: Iterable[Element], visited: set[Element] | None = None
) -> set[Element]:
    """Add ``elements`` and their ancestors to ``visited`` and return it, visiting each once."""
    visited = set() if visited is None else visited
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def _classify_caption(block: Block) -> str | None:
    caption = (
        _CAPTION.fullmatch(block.text)
        if len(block.text) <= _MAX_CAPTION_LENGTH
        else None
    )
    return caption and caption.lastgroup


def _is_link_dense(block: Block) -> bool:
    return 2 * block.prose < len(block.text)


def _is_prose(text: str) -> bool:
    return (len(text) > _MAX_LABEL_LENGTH or text[-1] in _SENTENCE_ENDS) and text[
        0
    ] != "©"


def _extract_text_features(block: Block, position: str) -> list[str]:
    text = block.text
    boilerplate = (
        _BOILERPLATE_PHRASE.search(text)
        if len(text) <= _MAX_BOILERPLATE_LENGTH
        else None
    )
    return [
        f"length={min(len(text).bit_length() // 2, 5)}",
        f"prose={round(3 * block.prose / len(text))}",
        f"sentence={text[-1] in _SENTENCE_ENDS}",
        f"stock={boilerplate and boilerplate.lastgroup}",
        f"{position}={'links' if _is_link_dense(block) else boilerplate and boilerplate.lastgroup}",
    ]
