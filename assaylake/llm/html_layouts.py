"""Generate labelled pages in common layouts so the extractor generalises beyond a single crawl.

Page parts are marked by semantic tag, by CSS class or not at all. The text is random filler, which
is sufficient because the extractor relies on length, links and punctuation rather than vocabulary.
"""

import random
from collections.abc import Iterator

from assaylake.llm.html_blocks import CONTENT, PART_TAGS, PART_WORDS

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo".split()
_TAG_OF_PART = {part: tag for tag, part in reversed(PART_TAGS.items())}


def generate_synthetic_pages(n_pages: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield ``(html, main_text)`` pairs for pages with random layouts."""
    for page_index in range(n_pages):
        generator = _PageGenerator(random.Random(f"{seed}/{page_index}"))
        markup = generator.page()
        yield markup, "\n\n".join(generator.main_blocks)


class _PageGenerator:
    def __init__(self, rng: random.Random):
        self._dice = rng
        self._naming = rng.choice(["tags", "classes", "none"])
        self.main_blocks: list[str] = []

    def page(self) -> str:
        if self._maybe(0.06):
            return self._bare_text()
        if self._maybe(0.15):
            return self._flat_page()
        before = self._some(self._notice, self._header, self._menu, self._advert)
        columns = [self._main_column(), self._some(self._sidebar)]
        self._dice.shuffle(columns)
        after = self._some(self._advert, self._form, self._footer, self._notice)
        if self._naming != "tags" and self._maybe(0.15):
            rows = "<tr><td>".join(
                [self._words(1, 4) + before, "<td>".join(columns), after]
            )
            return f"<table><tr><td>{rows}<tr><td>{self._small_print()}</table>"
        middle = "".join(columns)
        return f"<body>{before}{f'<div>{middle}</div>' if self._maybe() else middle}{after}</body>"

    def _bare_text(self) -> str:
        text = self._dice.choice(
            [self._words(1, 6), self._words(1, 6) + ".", self._sentences()]
        )
        return self._main(self._dice.choice(["p", "div", "body"]), text)

    def _flat_page(self) -> str:
        """Build a page whose menus, article and legal notice are siblings with no containers."""
        headline = self._main(self._dice.choice(["h1", "h2"]), self._words(2, 12))
        tag = self._dice.choice(["p", "p", "p", "p", "div", "address"])
        prefix = "" if tag == "address" else self._dice.choice(["&copy;", "Copyright"])
        notice = f"<{tag}>{prefix} {self._words(2, 12)}{self._dice.choice(['.', ''])}</{tag}>"
        return (
            f"<body>{self._amid_links(headline + self._section(), 0.7)}{notice}</body>"
        )

    def _amid_links(self, content: str, probability: float = 0.3) -> str:
        """Randomly surround content with unmarked menus, identifiable only by links and position."""
        before, after = (f"<div>{self._links(1, 3)}</div>" for _ in range(2))
        if self._maybe():
            before = self._links(1, 3)
            after = self._links(1, 7)
        if self._maybe(0.3):
            after = f"<h3>{self._words(1, 3)}</h3>{after}"
        return (
            before * self._maybe(probability)
            + content
            + after * self._maybe(probability)
        )

    def _main_column(self) -> str:
        column = self._amid_links(self._article())
        column += self._some(self._share_links, self._teasers, self._discussion)
        if self._naming == "tags" and self._maybe():
            return f"<main>{column}</main>"
        return f"<div>{column}</div>" if self._maybe() else column

    def _article(self) -> str:
        level = "h1" if self._maybe(0.8) else "h2"
        headline = self._main(level, self._words(2, 12)) if self._maybe(0.9) else ""
        if self._naming == "tags" and level == "h1" and self._maybe(0.3):
            headline = f"<header>{headline}<p>{self._words(2, 5)}</p></header>"
        sections = [self._section() for _ in range(self._dice.choice([1, 1, 2, 4]))]
        tag = self._dice.choice(["", "", "div", "section"])
        body = "".join(
            f"<{tag}>{section}</{tag}>" if tag else section for section in sections
        )
        if self._naming != "none" and self._maybe(0.3):
            body += self._some(self._share_links, self._footer, self._comments)
        if self._naming == "tags" and self._maybe(0.3):
            return f"<main>{self._amid_links(headline + body, 0.5)}</main>"
        if self._naming == "classes" and self._maybe(0.2):
            return self._part(CONTENT, self._amid_links(headline + body, 0.5))
        if self._naming == "none" and self._maybe(0.3):
            return headline + body
        if self._maybe(0.15):
            return f'<div class="content">{headline}{self._part(CONTENT, body)}</div>'
        return self._part(CONTENT, headline + body)

    def _section(self) -> str:
        fragments = [self._main("h2", self._words(1, 7))] if self._maybe(0.3) else []
        tag = "div" if self._maybe(0.1) else "p"
        for _ in range(self._dice.randint(1, 6)):
            fragments.append(
                self._main(tag, self._sentences(), has_link=self._maybe(0.2))
            )
            if self._maybe(0.25):
                fragments.append(self._inset())
            if self._naming != "none" and self._maybe(0.1):
                builder = self._dice.choice(
                    [self._advert, self._form, self._teasers, self._notice]
                )
                fragments.append(builder())
        return "".join(fragments)

    def _inset(self) -> str:
        outer_tag, inner_tag, max_items = self._dice.choice(
            [
                ("ul", "li", 6),
                ("ol", "li", 6),
                ("table", "td", 8),
                ("dl", "dd", 4),
                ("blockquote", "p", 2),
                ("figure", "figcaption", 1),
                ("div", "pre", 1),
                ("div", "h3", 1),
            ]
        )
        count = self._dice.randint(1, max_items)
        has_link = self._maybe(0.2)
        items = "".join(
            self._main(inner_tag, self._words(1, 14), has_link) for _ in range(count)
        )
        return f"<{outer_tag}>{items}</{outer_tag}>"

    def _main(self, tag: str, text: str, has_link: bool = False) -> str:
        self.main_blocks.append(text)
        first, space, rest = text.partition(" ")
        return f"<{tag}>{f'<a href=/>{first}</a>{space}{rest}' if has_link else text}</{tag}>"

    def _header(self) -> str:
        tag = self._dice.choice(["h1", "div"])
        site_name = f"<{tag}><a href=/>{self._words(1, 3)}</a></{tag}>"
        return self._part(
            "header", site_name + self._some(lambda: f"<p>{self._words(3, 9)}</p>")
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(1, 2))

    def _sidebar(self) -> str:
        about = f"<div><h3>{self._words(1, 3)}</h3><p>{self._sentences()}</p></div>"
        return self._part(
            "sidebar", self._some(lambda: about, self._teasers, self._advert)
        )

    def _teasers(self) -> str:
        tag = "article" if self._naming == "tags" else "div"
        teaser = f"<h3><a href=/>{self._words(3, 9)}</a></h3><p>{self._words(5, 20)}."
        content = f"<{tag}>{teaser}</{tag}>" if self._maybe() else self._links(3, 9)
        title = self._dice.choice(["Related", self._words(1, 3)])
        return self._part("sidebar", f"<h3>{title}</h3>{content}")

    def _share_links(self) -> str:
        return self._part(
            "tools", self._dice.choice(["Share this", ""]) + self._links(1, 1)
        )

    def _advert(self) -> str:
        text = self._dice.choice(
            ["Advertisement", self._words(3, 15) + ".", self._sentences()]
        )
        return self._part(
            "advert", self._dice.choice([text, f"<p>{text}</p>", f"<a>{text}</a>"])
        )

    def _notice(self) -> str:
        text = f"{self._words(2, 9)} {self._dice.choice(['cookies', ''])} {self._words(2, 20)}."
        return self._part("notice", self._dice.choice([text, f"<p>{text}</p>"]))

    def _form(self) -> str:
        prompt = (
            f"{self._dice.choice(['Subscribe', 'Log in', ''])} {self._words(1, 14)}"
        )
        return self._part(
            "form", f"<p>{prompt}</p><label>{self._words(1, 2)}</label><input>"
        )

    def _discussion(self) -> str:
        if self._maybe():
            return f"<section><h2>{self._words(1, 3)}</h2>{self._comments()}</section>"
        return self._comments()

    def _comments(self) -> str:
        tag = self._dice.choice(
            ["div", "li", "article" if self._naming == "tags" else "div"]
        )
        reply = self._dice.choice(["<a href=/>Reply</a>", ""])
        posts = "".join(
            f"<{tag}><b>{self._words(1, 3)}</b><p>{self._sentences()}</p>{reply}</{tag}>"
            for _ in range(self._dice.randint(1, 5))
        )
        return self._part(
            "comments", self._dice.choice(["<h2>Comments</h2>", ""]) + posts
        )

    def _footer(self) -> str:
        text = self._small_print()
        notice = self._dice.choice([text, f"<p>{text}</p>"])
        return self._part("footer", self._some(lambda: self._links(1, 3)) + notice)

    def _small_print(self) -> str:
        return f"{self._dice.choice(['&copy;', ''])} {self._words(2, 25)}."

    def _part(self, part: str, content: str) -> str:
        if self._naming == "tags" and part in _TAG_OF_PART:
            return f"<{_TAG_OF_PART[part]}>{content}</{_TAG_OF_PART[part]}>"
        css_class = (
            "box" if self._naming == "none" else self._dice.choice(PART_WORDS[part])
        )
        return f'<div class="{css_class}">{content}</div>'

    def _links(self, min_words: int, max_words: int) -> str:
        count = self._dice.randint(2, 6)
        links = [
            f"<a href=/>{self._words(min_words, max_words)}</a>" for _ in range(count)
        ]
        return (
            " | ".join(links)
            if self._maybe(0.3)
            else f"<ul><li>{'<li>'.join(links)}</ul>"
        )

    def _sentences(self) -> str:
        count = self._dice.choice([1, 1, 2, 3, 5, 8])
        return " ".join(self._words(1, 22) + "." for _ in range(count))

    def _words(self, min_words: int, max_words: int) -> str:
        syllables = self._dice.choices(
            _SYLLABLES, k=self._dice.randint(min_words, max_words)
        )
        return " ".join(
            syllable * self._dice.randint(1, 4) for syllable in syllables
        ).capitalize()

    def _some(self, *builders) -> str:
        return "".join(builder() for builder in builders if self._maybe(0.6))

    def _maybe(self, probability: float = 0.5) -> bool:
        return self._dice.random() < probability
