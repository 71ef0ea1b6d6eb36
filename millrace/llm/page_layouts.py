"""Generate synthetic training pages for the block classifier by placing crawled text in random, labelled layouts.

Crawled pages are unlabelled, and labels can only be inferred from markup for the easy cases. The layouts range from
semantic tags and class names to plain `div`s and tables, so the classifier also learns to use context.
"""

from __future__ import annotations

import html
import random
from collections.abc import Callable

import pyarrow as pa

from millrace.llm.html_blocks import ARTICLE_WORDS, BOILERPLATE_HINTS, AMBIGUOUS_WORDS

# Unicode private-use character that marks the start of each article block.
ARTICLE_MARK = chr(0xE000)

# Common boilerplate phrases, keyed by role.
_PHRASES = {
    "menu": "Home|About|Contact|News|Log in|Next|Previous|Skip to content",
    "footer": "© 2020 All rights reserved.|Privacy policy|Terms of use|Copyright ©|Powered by",
    "sidebar": "Related articles|Popular posts|Read more|About the author|You may also like",
    "notice": "We use cookies to improve your experience.|Accept cookies|Please enable JavaScript.",
    "advert": "Advertisement|Sponsored|Buy now",
    "form": "Search|Subscribe to our newsletter|Sign up|Submit|Email",
    "comments": "Comments|Leave a reply|Reply|says:|wrote:|3 days ago",
    "details": "Posted by|Share this|Tags:|Published on",
}


class PageComposer:
    def __init__(self, words: pa.Array, seed: int):
        self._words = (
            words
            if len(words)
            else pa.array("|".join(_PHRASES.values()).replace("|", " ").split())
        )
        self._random = random.Random(seed)
        self._semantic = 1.0
        self._hinted = 1.0
        self._tabular = False

    def page(self) -> str:
        self._tabular, self._hinted = self._chance(0.1), self._random.choice(
            [0, 0.6, 0.9, 1]
        )
        self._semantic = 0 if self._tabular else self._random.choice([0, 0.6, 1])
        if self._chance(0.2):
            return self._article(notes=0.7) if self._chance(0.6) else self._note()
        article = self._article(notes=0.15) if self._chance(0.96) else ""
        column = (
            self._some(0.1, "menu advert notice")
            + article
            + self._some(0.3, "details sidebar advert form")
        )
        column = self._wrap(column + self._some(0.5, "comments"))
        body = self._wrap(
            self._some(0.2, "sidebar menu") + column + self._some(0.4, "sidebar")
        )
        header = self._some(0.65, "header menu") + self._some(0.3, "notice advert form")
        rows = [
            header,
            body,
            self._some(0.85, "footer") + self._some(0.2, "notice hidden"),
        ]
        return self._wrap(
            f"<table><tr>{'<tr>'.join(rows)}</table>"
            if self._tabular
            else "".join(rows)
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _several(self, make_fragment: Callable[[], str], max_count: int) -> str:
        return "".join(
            make_fragment() for _ in range(self._random.randint(1, max_count))
        )

    def _tag(self, tag_choices: str, content: str, name: str = "") -> str:
        tag = self._random.choice(tag_choices.split())
        return (
            f'<{tag} class="{name}">{content}</{tag}>'
            if name
            else f"<{tag}>{content}</{tag}>"
        )

    def _prose(self, max_words: int, role: str = "") -> str:
        word_count = self._random.randint(
            1, self._random.choice([max_words, max_words, max_words // 4 + 1])
        )
        start = self._random.randrange(len(self._words))
        words = " ".join(
            self._words[start : start + word_count].to_numpy(zero_copy_only=False)
        )
        text = html.escape(words.replace(ARTICLE_MARK, "")) + "." * (
            max_words > 12 and self._chance(0.8)
        )
        if role in _PHRASES and self._chance(0.3):
            return self._random.choice(
                _PHRASES[role].split("|")
            ) + f" {text}" * self._chance(0.5)
        return text

    def _link(self, max_words: int, role: str = "") -> str:
        return f'<a href="/">{self._prose(max_words, role)}</a> '

    def _links(self, max_words: int, role: str) -> str:
        if self._chance(0.7 if self._tabular else 0.35):
            separator = self._random.choice(["| ", "<br>"])
            links = self._several(lambda: self._link(max_words, role) + separator, 6)
            return self._tag("div p", links) if self._chance(0.5) else links
        return self._tag(
            "ul ul ol",
            self._several(lambda: self._tag("li", self._link(max_words, role)), 6),
        )

    def _content_name(self, probability: float) -> str:
        return self._random.choice(ARTICLE_WORDS.split()) * self._chance(
            probability * self._hinted
        )

    def _wrap(self, content: str) -> str:
        """Randomly wrap content in a container, sometimes with a misleading hint such as `with-sidebar`."""
        if self._tabular:
            return content
        if self._chance(0.04):
            return self._box(
                self._random.choice(["sidebar", "form", "advert", "menu", "comments"]),
                content,
            )
        if self._chance(0.05):
            return f"<table><tr><td>{content}</td></tr></table>"
        tags = "main div section" if self._chance(self._semantic) else "div"
        return (
            self._tag(tags, content, self._content_name(0.4))
            if self._chance(0.45)
            else content
        )

    def _box(self, role: str, content: str) -> str:
        tags, class_names = BOILERPLATE_HINTS[role]
        if tags and self._chance(self._semantic * 0.8):
            return self._tag(tags.split()[0], content)
        class_name = self._random.choice(class_names.split()) * (
            role == "hidden" or self._chance(self._hinted)
        )
        tags = (
            "td"
            if self._tabular
            else "div div div section" + " span" * bool(class_name)
        )
        return self._tag(
            tags, content, class_name and f"{self._content_name(0.15)} {class_name}"
        )

    def _vague_name(self, probability: float) -> str:
        """Randomly return an ambiguous class name that makes article content look like boilerplate."""
        return f" {self._random.choice(AMBIGUOUS_WORDS)}" * self._chance(probability)

    def _interruption(self) -> str:
        """Generate an inline boilerplate span to insert into a paragraph."""
        role = self._random.choice(["advert", "advert", "hidden", "hidden", "notice"])
        class_names = [
            name
            for name in BOILERPLATE_HINTS[role][1].split()
            if name not in AMBIGUOUS_WORDS
        ]
        return self._tag(
            "span", self._prose(14, role), self._random.choice(class_names)
        )

    def _some(self, probability: float, roles: str) -> str:
        sampled_roles = [role for role in roles.split() if self._chance(probability)]
        self._random.shuffle(sampled_roles)
        return "".join(self._box(role, self._furniture(role)) for role in sampled_roles)

    def _furniture(self, role: str) -> str:
        heading = self._tag("h2 h3 h4 div", self._prose(3, role)) * self._chance(0.6)
        text = self._prose(self._random.choice([15, 40, 70]), role) + self._link(
            3, role
        ) * self._chance(0.4)
        text = (
            self._tag("p p div", text, self._content_name(0.1))
            if self._chance(0.55)
            else text
        )
        if role == "menu":
            return self._links(2, role)
        if role == "header":
            title = self._tag(
                "h1 div h2", self._link(3) if self._chance(0.6) else self._prose(3)
            )
            return (
                title
                + self._tag("p div", self._prose(14)) * self._chance(0.5)
                + self._some(0.4, "menu form")
            )
        if role == "sidebar":
            teasers = self._several(
                lambda: self._entry(self._tag("h3 h2 div", self._link(9))), 3
            )
            return (
                heading
                + text * self._chance(0.5)
                + self._random.choice([self._links(9, role)] * 2 + [teasers])
            )
        if role == "comments":
            return heading + self._several(self._comment, 5) + self._some(0.3, "form")
        if role == "form":
            return (
                heading
                + text * self._chance(0.6)
                + self._tag("button", self._prose(2, role))
            )
        if role == "footer" and self._chance(0.4):
            return f"© {self._prose(8)}"
        if role == "details":
            return self._prose(4, role) + self._link(2) * self._chance(0.7)
        return text + self._links(2, role) * self._chance(
            0.4 if role == "footer" else 0.1
        )

    def _entry(self, header: str) -> str:
        body = self._several(lambda: self._tag("p p p div", self._prose(80)), 2)
        body = (
            self._tag("div", body, self._content_name(0.6))
            if self._chance(0.3)
            else body
        )
        return self._tag(
            (
                "div div div li article"
                if self._semantic and self._hinted
                else "div div li"
            ),
            header + body,
        )

    def _comment(self) -> str:
        author = self._link(2) * self._chance(0.5) + self._prose(3, "comments")
        entry = self._entry(self._tag("div p h4", author) * self._chance(0.7))
        return self._box("comments", entry) if self._chance(0.4) else entry

    def _article(self, notes: float) -> str:
        tags = (
            "td"
            if self._tabular
            else "article article main" if self._chance(self._semantic) else "div"
        )
        was_tabular, self._tabular = self._tabular, False
        content = self._note() if self._chance(notes) else self._story()
        self._tabular = was_tabular
        return self._tag(tags, content, self._content_name(0.7))

    def _note(self) -> str:
        """Generate a single-block article, from one word to a full text separated only by line breaks."""
        text = ARTICLE_MARK + self._prose(self._random.choice([3, 30, 400]))
        title = self._tag("h1", ARTICLE_MARK + self._prose(10)) * self._chance(0.5)
        return title + (self._tag("p", text) if self._chance(0.5) else text)

    def _story(self) -> str:
        def make_block(tags: str, max_words: int) -> str:
            link = f" {self._link(4)}{self._prose(max_words)}" * self._chance(0.15)
            text = ARTICLE_MARK + self._prose(max_words) + link
            if self._chance(0.04):
                text += self._interruption() + (
                    ARTICLE_MARK + self._prose(max_words)
                ) * self._chance(0.7)
            return self._tag(
                tags,
                text,
                self._content_name(0.05)
                + self._vague_name(0.1 * tags.startswith("h2")),
            )

        def make_passage() -> str:
            make_extra = self._random.choice(
                [
                    lambda: make_block("h2 h3", 8),
                    lambda: make_block("h2 h3 pre blockquote", 12),
                    lambda: self._tag(
                        "ul ol", self._several(lambda: make_block("li", 20), 4)
                    ),
                    lambda: self._tag("blockquote", make_block("p", 50)),
                    lambda: self._tag("figure", make_block("figcaption", 12)),
                    lambda: self._tag(
                        "table",
                        self._several(
                            lambda: self._tag("tr", make_block("td", 4) * 2), 2
                        ),
                    ),
                    lambda: self._some(0.3, "advert advert sidebar form notice hidden"),
                ]
            )
            parts = [
                make_extra() if self._chance(0.3) else "",
                make_block(paragraph_tag, word_limit),
            ]
            return "".join(parts[:: -1 if self._chance(0.3) else 1])

        paragraph_tag = self._random.choice(["p"] * 6 + ["div"])
        word_limit = self._random.choice([15, 60, 120, 200])
        sections = [
            self._several(make_passage, 6)
            for _ in range(self._random.choice([1, 1, 2, 3]))
        ]
        for index in (
            range(self._random.randint(0, 1), len(sections))
            if self._chance(0.4)
            else ()
        ):
            section_html = make_block("h2", 8) * self._chance(0.7) + sections[index]
            sections[index] = self._tag(
                "section section div", section_html, self._vague_name(0.5)
            )
        body = "".join(sections)
        body = (
            self._tag("div", body, self._content_name(0.8) + self._vague_name(0.3))
            if self._chance(0.3)
            else body
        )
        title = make_block("h1 h1 h1 h1 h2", 12) * self._chance(0.9) + self._some(
            0.25, "details"
        )
        title = self._box("header", title) if self._chance(0.2) else title
        return title + body + self._some(0.08, "details footer sidebar comments")
