"""Synthetic pages with known main text, generated in common web layouts.

Crawled pages can only be labelled automatically if they use ``<article>``. Synthetic pages cover the other cases:
layouts with or without descriptive class names, and comments, adverts and notices inside or next to the article.
Words are placeholders, since no feature depends on the letters used. Main text words consist of
``MAIN_TEXT_LETTER``.
"""

from __future__ import annotations

import random

MAIN_TEXT_LETTER = "a"
_BOILERPLATE_LETTER = "z"


class SyntheticLayout:
    """A synthetic page, generated deterministically from ``seed``."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._has_tags, self._has_names = self._chance(0.5), self._chance(0.65)
        self._paragraph_tag = "p" if self._chance(0.85) else "div"

    def html(self) -> str:
        top_blocks = [
            self._header(),
            self._maybe(0.6, self._menu()),
            self._maybe(0.4, self._notice()),
            self._advert(0.4),
        ]
        self._random.shuffle(top_blocks)
        main_column = [
            self._maybe(0.2, self._menu()),
            self._article(),
            self._advert(0.3),
            self._maybe(0.3, self._related()),
        ]
        main_column += [
            self._maybe(0.5, self._comments()),
            self._maybe(0.25, self._form()),
        ]
        columns = [
            self._wrap(0.5, "main", "main", "".join(main_column)),
            self._maybe(0.6, self._sidebar()),
        ]
        self._random.shuffle(columns)
        if self._chance(0.08):
            return (
                self._article()
                if self._chance(0.5)
                else self._pick(self._paragraph(), self._prose(MAIN_TEXT_LETTER))
            )
        if self._chance(0.06):
            rows = (
                top_blocks,
                columns,
                [
                    self._prose(_BOILERPLATE_LETTER, 2)
                    + self._maybe(0.5, ' <a href="#">zzzzzz</a>')
                ],
            )
            return (
                "<table>"
                + "".join("<tr><td>" + "<td>".join(cells) for cells in rows)
                + "</table>"
            )
        body = "".join(top_blocks) + self._wrap(
            0.5, "div", self._pick("row", "row", "content-sidebar"), "".join(columns)
        )
        body += (
            self._advert(0.2)
            + self._maybe(0.9, self._footer())
            + self._maybe(0.25, self._notice())
        )
        return (
            f"<form>{body}</form>"
            if self._chance(0.03)
            else self._wrap(0.4, "div", "page", body)
        )

    def _article(self) -> str:
        part_count = (
            int(self._random.lognormvariate(4 if self._chance(0.04) else 1.4, 0.9)) + 1
        )
        parts = [
            self._paragraph(),
            *(self._article_part() for _ in range(part_count - 1)),
        ]
        if self._chance(0.15):
            parts = [
                self._section(parts[start : start + 3])
                for start in range(0, len(parts), 3)
            ]
        title = self._maybe(
            0.9, self._line("h1" if self._chance(0.9) else "h2", MAIN_TEXT_LETTER)
        )
        if self._chance(0.15):
            title = self._box("header", "entry-header", title)
        boilerplate = self._maybe(
            0.25, self._box("div", "share", self._links(1))
        ) + self._maybe(0.15, self._related())
        boilerplate += self._maybe(0.1, self._footer()) + self._maybe(
            0.12, self._comments()
        )
        return self._box(
            "article",
            "post",
            title
            + self._wrap(0.3, "div", "entry-content", "".join(parts))
            + boilerplate,
        )

    def _section(self, parts: list[str]) -> str:
        return self._box(
            "section",
            "part",
            self._maybe(0.8, self._line("h2", MAIN_TEXT_LETTER)) + "".join(parts),
        )

    def _article_part(self) -> str:
        def render_items(tag: str, longest: int) -> str:
            return "".join(
                self._line(tag, MAIN_TEXT_LETTER, longest) for _ in self._some(2, 5)
            )

        builder_weights = {
            self._paragraph: 30,
            lambda: self._line("h2", MAIN_TEXT_LETTER) + self._paragraph(): 4,
            lambda: f"<ul>{render_items('li', 16)}</ul>": 2,
            lambda: f"<blockquote>{self._paragraph()}</blockquote>": 1,
            lambda: "<table>"
            + "".join(f"<tr>{render_items('td', 3)}</tr>" for _ in self._some(1, 3))
            + "</table>": 0.5,
            lambda: self._prose(MAIN_TEXT_LETTER) + "<br><br>": 1,
            lambda: self._advert(1): 3,
            lambda: self._pick(
                self._related,
                self._form,
                self._notice if self._has_names else self._form,
            )(): 1.5,
        }
        return self._random.choices(
            list(builder_weights), list(builder_weights.values())
        )[0]()

    def _paragraph(self) -> str:
        link = self._maybe(
            0.2,
            f' <a href="#">{self._words(MAIN_TEXT_LETTER, 4)}</a> {self._prose(MAIN_TEXT_LETTER, 2.5)}',
        )
        return f"<{self._paragraph_tag}>{self._prose(MAIN_TEXT_LETTER)}{link}</{self._paragraph_tag}>"

    def _header(self) -> str:
        title_template = self._pick(
            '<a href="#">{}</a>',
            "<div>{}</div>",
            '<h1><a href="#">{}</a></h1>',
            "<h1>{}</h1>",
        )
        inner_html = title_template.format(
            self._words(_BOILERPLATE_LETTER, 3)
        ) + self._maybe(0.4, self._line("p"))
        return self._maybe(
            0.8,
            self._box(
                "header", "site-header", inner_html + self._maybe(0.6, self._menu())
            ),
        )

    def _menu(self) -> str:
        return self._box("nav", "menu", self._links(2))

    def _footer(self) -> str:
        return self._box(
            "footer", "footer", self._remark() + self._maybe(0.5, self._links(2))
        )

    def _notice(self) -> str:
        action_html = self._pick("", "<button>z</button>", '<a href="#">zz</a>')
        return self._box("div", "notice", self._remark() + action_html)

    def _advert(self, probability: float) -> str:
        is_link = self._chance(0.4 if self._has_names else 0.8)
        inner_html = (
            f'<a href="#">{self._words(_BOILERPLATE_LETTER, 14)}</a>'
            if is_link
            else self._remark()
        )
        return self._maybe(
            probability,
            self._box(self._pick("div", "div", "aside"), "advert", inner_html),
        )

    def _form(self) -> str:
        return (
            f"<form>{self._maybe(0.4, self._line('h3'))}{self._remark()}<input></form>"
        )

    def _related(self) -> str:
        teasers = "".join(
            self._box(
                "article",
                "card",
                f'<h3><a href="#">{self._words(_BOILERPLATE_LETTER, 8)}</a></h3>{self._remark()}',
            )
            for _ in self._some(2, 4)
        )
        inner_html = self._maybe(0.7, self._line("h3", longest=3)) + self._pick(
            self._links(9), self._links(9), teasers
        )
        return self._box(self._pick("aside", "section"), "related", inner_html)

    def _sidebar(self) -> str:
        widgets = (
            self._maybe(0.7, self._line("h3", longest=3))
            + self._pick(self._links(6), self._remark(3.3))
            for _ in self._some(1, 3)
        )
        return self._box(
            "aside",
            "sidebar",
            "".join(self._wrap(0.5, "div", "box", widget) for widget in widgets),
        )

    def _comments(self) -> str:
        tag = self._pick("div", "div", "li", "article")
        class_name = self._pick("comment", "item")
        author_template = self._pick(
            "<div>{}</div>",
            '<a href="#">{}</a>',
            "<b>{}</b>",
            "<p>{}</p>",
            "<h4>{}</h4>",
            "",
        )
        body_template = self._pick("{}", self._box("div", "text", "{}")) + self._maybe(
            0.4, '<a href="#">zzzzz</a>'
        )
        comments = "".join(
            self._box(
                tag,
                class_name,
                author_template.format(self._words(_BOILERPLATE_LETTER, 4))
                + body_template.format(self._remark(3.3)),
            )
            for _ in self._some(1, 7)
        )
        heading = self._maybe(0.7, self._line(self._pick("h2", "h3"), longest=3))
        return self._box("section", "comments", heading + comments)

    def _links(self, longest: int) -> str:
        links = [
            f'<a href="#">{self._words(_BOILERPLATE_LETTER, longest)}</a>'
            for _ in self._some(2, 7)
        ]
        return (
            "<ul>" + "".join(f"<li>{link}" for link in links) + "</ul>"
            if self._chance(0.7)
            else " | ".join(links)
        )

    def _remark(self, log_length: float = 2.6) -> str:
        return self._pick("{}", "<p>{}</p>", "<p>{}</p>").format(
            self._prose(_BOILERPLATE_LETTER, log_length)
        )

    def _box(self, tag: str, class_name: str, inner_html: str) -> str:
        tag = tag if self._has_tags or tag == "li" else "div"
        return f'<{tag} class="{class_name if self._has_names else f"x{sum(class_name.encode())}"}">{inner_html}</{tag}>'

    def _wrap(
        self, probability: float, tag: str, class_name: str, inner_html: str
    ) -> str:
        return (
            self._box(tag, class_name, inner_html)
            if self._chance(probability)
            else inner_html
        )

    def _line(
        self, tag: str, letter: str = _BOILERPLATE_LETTER, longest: int = 11
    ) -> str:
        return f"<{tag}>{self._words(letter, longest)}{self._maybe(0.3, '.')}</{tag}>"

    def _prose(self, letter: str, log_length: float = 3.5) -> str:
        """Generate clauses totalling about ``e ** log_length`` words, occasionally without punctuation."""
        clause_count = int(self._random.lognormvariate(log_length, 1.0) / 6) + 1
        punctuation = self._maybe(0.9, ".")
        return " ".join(
            self._words(letter, 12) + punctuation for _ in range(clause_count)
        )

    def _words(self, letter: str, max_words: int) -> str:
        return " ".join(
            [letter * self._random.randint(3, 7)] * self._random.randint(1, max_words)
        )

    def _some(self, min_count: int, max_count: int) -> range:
        return range(self._random.randint(min_count, max_count))

    def _pick(self, *options):
        return self._random.choice(options)

    def _maybe(self, probability: float, markup: str) -> str:
        return markup if self._chance(probability) else ""

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
