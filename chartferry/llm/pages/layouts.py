"""Generate synthetic pages with known main text, so the labeller needs no manual labels.

Labels can only be inferred for crawled pages that use semantic tags or class names. Synthetic pages
fill random layouts with words from the crawl. Many omit these hints, so the labeller also learns
to classify a block from its shape features and neighbouring blocks.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from random import Random

from chartferry.llm.pages.blocks import ROLE_HINTS, Block, page_blocks

# Private-use character that prefixes each main text block. Stripped when labels are extracted.
_MAIN_TEXT_MARKER = chr(0xE000)
_SEMANTIC_TAGS = {
    "content": "article",
    "header": "header",
    "menu": "nav",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
# Made-up phrases typical of page boilerplate.
_BOILERPLATE_PHRASES = {
    "notice": [
        "We use cookies to improve this site.",
        "By continuing you accept our cookies.",
    ],
    "advert": ["Advertisement", "Sponsored", "Buy now"],
    "footer": [
        "© All rights reserved.",
        "Privacy policy · Terms of use",
        "Copyright ©",
    ],
    "form": ["Subscribe to our newsletter", "Sign in", "Your email"],
    "comments": ["Comments", "Leave a reply", "Reader comments"],
}


def generate_synthetic_page(
    words: Sequence[str], seed: int
) -> tuple[list[Block], list[bool]]:
    """Generate a random page from the given words and return its blocks and main text labels."""
    blocks = page_blocks(_Layout(words, Random(seed)).page())
    unmarked = [
        block._replace(text=block.text.removeprefix(_MAIN_TEXT_MARKER))
        for block in blocks
    ]
    return unmarked, [block.text.startswith(_MAIN_TEXT_MARKER) for block in blocks]


class _Layout:
    """Generates HTML for a simulated site with its own rates of semantic tags and class names."""

    def __init__(self, words: Sequence[str], rng: Random) -> None:
        self._words, self._random = words, rng
        self._tag_habit = rng.choice([0, 0, 0.6, 1, 1])
        self._name_habit = rng.choice([0, 0, 0.6, 1, 1])
        self._paragraph_tag = rng.choice(["p"] * 6 + ["div"])
        self._paragraph_words = rng.choice([12, 40, 80, 140])

    def page(self) -> str:
        top = self._some(
            self._header, self._menu, self._menu, self._notice, self._advert
        )
        extras = self._some(
            self._comments, self._comments, self._sidebar, self._form, self._advert
        )
        main_column = self._wrapped(
            self._some(self._menu, chance=0.2) + self._article() + extras
        )
        columns = (
            self._some(self._sidebar, chance=0.2)
            + main_column
            + self._some(self._sidebar)
        )
        bottom = self._some(self._footer, chance=0.85) + self._some(
            self._notice, chance=0.2
        )
        body = (
            self._article()
            if self._chance(0.06)
            else top + self._wrapped(columns) + bottom
        )
        return f"<html><body>{body}</body></html>" if self._chance(0.9) else body

    def _article(self) -> str:
        tag = self._random.choice(["h1"] * 6 + ["h2"])
        title = (
            f"<{tag}>{_MAIN_TEXT_MARKER}{self._text(1, 12)}</{tag}>"
            if self._chance(0.9)
            else ""
        )
        if self._chance(0.15):
            title = self._part("header", title)
        builders = [self._paragraph, self._structure, self._insert]
        count = self._random.choice([0, 1, 2, 4, 6, 10, 16])
        sampled_builders = self._random.choices(builders, [10, 3, 1], k=count)
        body = self._paragraph() + "".join(builder() for builder in sampled_builders)
        if self._chance(0.25):
            tag = self._random.choice(["div", "section"])
            body = f"<{tag}{self._class('content')}>{body}</{tag}>"
        if self._tag_habit == self._name_habit == 1:
            body += self._some(
                self._footer, self._comments, self._form, self._notice, chance=0.25
            )
        elif self._chance(0.15):
            body += self._comments(signed=True)
        if self._chance(0.12):
            return self._mislabelled(title + body)
        return (
            self._part("content", title + body) if self._chance(0.93) else title + body
        )

    def _mislabelled(self, article: str) -> str:
        """Wrap an article in classes that suggest boilerplate, as state or topic classes can."""
        tag, base = self._random.choice(
            [("article", ""), ("article", "post"), ("div", "story")]
        )
        roles = self._random.sample(sorted(ROLE_HINTS), self._random.randint(1, 2))
        extra_classes = (
            self._random.choice(ROLE_HINTS[role].split()) for role in roles
        )
        return f'<{tag} class="{base} {" ".join(extra_classes)}">{article}</{tag}>'

    def _paragraph(self) -> str:
        text = self._sentences(1, self._paragraph_words)
        if self._chance(0.25):
            text = f"{self._text(3, 20)} {self._link(1, 4)} {text}"
        if self._chance(0.03):
            ad_class = self._random.choice(ROLE_HINTS["advert"].split())
            text += f' <span class="{ad_class}">{self._sentences(1, 14)}</span> '
            text += self._some(
                lambda: _MAIN_TEXT_MARKER + self._sentences(1, 20), chance=0.8
            )
        return (
            f"<{self._paragraph_tag}>{_MAIN_TEXT_MARKER}{text}</{self._paragraph_tag}>"
        )

    def _structure(self) -> str:
        """Generate a heading, list, table, quotation, caption or code block for the article."""
        outer_tags, item_tag, max_items, max_words = self._random.choice(
            [
                *(("", f"h{level}", 1, 8) for level in (2, 2, 2, 3, 3, 4, 5)),
                *((tag, "li", 5, 16) for tag in ("ul", "ul", "ol")),
                ("table tr", "td", 6, 3),
                ("table tbody tr", "th", 3, 2),
                ("dl", "dt", 2, 3),
                ("dl", "dd", 2, 16),
                ("blockquote", "p", 2, 40),
                ("section", "p", 3, 80),
                ("figure", "figcaption", 1, 14),
                ("", "blockquote", 1, 40),
                ("", "pre", 1, 30),
            ]
        )
        item_template = f"<{item_tag}>{_MAIN_TEXT_MARKER}{{}}</{item_tag}>"
        html = self._repeat(
            max_items, lambda: item_template.format(self._text(1, max_words))
        )
        for tag in reversed(outer_tags.split()):
            html = f"<{tag}>{html}</{tag}>"
        return html

    def _insert(self) -> str:
        """Generate in-article boilerplate that is identifiable only by its markup or links."""
        if self._name_habit == 1:
            return self._random.choice(
                [self._advert, self._sidebar, self._notice, self._form]
            )()
        if self._tag_habit == 1 and self._chance(0.6):
            return self._random.choice([self._sidebar, self._form, self._menu])()
        return self._part("advert", self._link(2, 10))

    def _header(self) -> str:
        tag = self._random.choice(["div", "div", "p", "h1"])
        site_name = self._link(1, 3) if self._chance(0.6) else self._text(1, 3)
        extras = self._some(lambda: f"<p>{self._text(2, 12)}</p>", self._menu)
        return self._part("header", f"<{tag}>{site_name}</{tag}>{extras}")

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _sidebar(self) -> str:
        heading = self._some(self._heading, chance=0.7)
        teaser = self._some(
            lambda: self._repeat(2, lambda: f"<p>{self._sentences(5, 50)}</p>")
        )
        links = self._links(8) if not teaser or self._chance(0.6) else ""
        return self._part("sidebar", heading + teaser + links)

    def _notice(self) -> str:
        return self._part("notice", self._blurb("notice", 40))

    def _advert(self) -> str:
        ad_html = self._link(2, 10) if self._chance(0.3) else self._blurb("advert", 25)
        return self._part("advert", ad_html)

    def _footer(self) -> str:
        return self._part(
            "footer", self._some(lambda: self._links(2)) + self._blurb("footer", 30)
        )

    def _form(self) -> str:
        fields = self._repeat(2, lambda: f"<label>{self._text(1, 3)}</label><input>")
        return self._part("form", f"<form>{self._blurb('form', 20)}{fields}</form>")

    def _comments(self, signed: bool = False) -> str:
        tags = ["div", "div", "li", "article" if self._name_habit == 1 else "div"]
        tag = self._random.choice(tags)
        start_tag, signed = f"<{tag}{self._class('comments')}>", signed or self._chance(
            0.7
        )
        byline_tag = self._random.choice(["div", "div", "span", "h4"])

        def build_comment() -> str:
            author = self._link(1, 2) if self._chance(0.5) else self._text(1, 3)
            byline = f"<{byline_tag}>{author}</{byline_tag}>" if signed else ""
            return f"{start_tag}{byline}<p>{self._sentences(2, 70)}</p></{tag}>"

        heading = self._some(lambda: self._heading("comments"), chance=0.7)
        thread = self._repeat(5, build_comment)
        return self._part(
            "comments", heading + (f"<ol>{thread}</ol>" if tag == "li" else thread)
        )

    def _heading(self, role: str | None = None) -> str:
        tag = self._random.choice(["h2", "h3", "h4"])
        use_preset = role and self._chance(0.6)
        text = (
            self._random.choice(_BOILERPLATE_PHRASES[role])
            if use_preset
            else self._text(1, 3)
        )
        return f"<{tag}>{text}</{tag}>"

    def _blurb(self, role: str, max_words: int) -> str:
        preset = self._random.choice(_BOILERPLATE_PHRASES[role])
        filler = self._sentences(2, max_words)
        text = self._random.choice(
            [
                preset,
                filler,
                filler,
                f"{preset} {filler}",
                f"{filler} {self._link(1, 3)}",
            ]
        )
        return f"<p>{text}</p>" if self._chance(0.5) else text

    def _links(self, max_words: int) -> str:
        if self._chance(0.35):
            return f"<div>{self._repeat(6, lambda: self._link(1, max_words) + ' | ')}</div>"
        return f"<ul>{self._repeat(7, lambda: f'<li>{self._link(1, max_words)}</li>')}</ul>"

    def _part(self, role: str, inner_html: str) -> str:
        """Wrap a page section, marking its role by tag or class name at the site's rates."""
        if role in _SEMANTIC_TAGS and self._chance(self._tag_habit):
            tag = (
                "main"
                if role == "content" and self._chance(0.2)
                else _SEMANTIC_TAGS[role]
            )
            return f"<{tag}{self._class(role) if self._chance(0.3) else ''}>{inner_html}</{tag}>"
        tag = self._random.choice(["div"] * 5 + ["section"])
        if "<" not in inner_html and self._name_habit == 1 and self._chance(0.2):
            tag = "p"
        return f"<{tag}{self._class(role)}>{inner_html}</{tag}>"

    def _wrapped(self, inner_html: str) -> str:
        """Randomly wrap several sections in a container whose hints apply to only some of them."""
        wrappers = [
            *["{}"] * 8,
            *[f"<div{self._class(None)}>{{}}</div>"] * 3,
            f"<div{self._class('content')}>{{}}</div>",
            "<table><tr><td>{}</td></tr></table>",
            *["<main>{}</main>"] * (3 if self._tag_habit else 0),
        ]
        if self._chance(0.04):
            wrappers = ["<form>{}</form>", '<div class="sidebar-right">{}</div>']
        return self._random.choice(wrappers).format(inner_html)

    def _class(self, role: str | None) -> str:
        names = [
            "".join(self._random.choices(string.ascii_lowercase, k=5))
        ] * self._chance(0.6)
        if role and self._chance(self._name_habit):
            names.append(self._random.choice(ROLE_HINTS[role].split()))
        return f' class="{"-".join(names)}"' if names else ""

    def _link(self, min_words: int, max_words: int) -> str:
        return f"<a>{self._text(min_words, max_words)}</a>"

    def _sentences(self, min_words: int, max_words: int) -> str:
        return self._text(min_words, max_words) + ("." if self._chance(0.85) else "")

    def _text(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._random.choices(
                self._words, k=self._random.randint(min_words, max_words)
            )
        )

    def _some(self, *builders: Callable[[], str], chance: float = 0.4) -> str:
        shuffled = self._random.sample(builders, len(builders))
        return "".join(builder() for builder in shuffled if self._chance(chance))

    def _repeat(self, max_count: int, builder: Callable[[], str]) -> str:
        return "".join(builder() for _ in range(self._random.randint(1, max_count)))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
