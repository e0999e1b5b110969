"""Generate synthetic web pages in common layouts, with main content labelled, for training without annotated data.

The text is random filler, since extraction only uses structure, names, lengths and punctuation.
"""

from __future__ import annotations

import random
import string
from collections.abc import Callable

from flowatlas.llm.dom import LABEL_ATTRIBUTE

# Maps each page component to its semantic tag and its commonly used classes, ids and roles.
_PAGE_COMPONENTS = {
    "frame": (
        "div",
        "container wrapper wrap page row col-md-8 inner layout site grid clearfix",
    ),
    "main": (
        "main",
        "main content main-content primary page-content site-content mainColumn center",
    ),
    "article": (
        "article",
        "article post entry story blog-post hentry news-item single-post",
    ),
    "title": ("header", "entry-header article-header post-header headline title"),
    "body": (
        "section",
        "article-body entry-content post-content story-body text articleBody prose body-text section",
    ),
    "block": (
        "p",
        "lead intro paragraph byline date caption quote list table note subtitle heading highlight",
    ),
    "menu": (
        "nav",
        "nav navbar menu main-menu navigation site-nav breadcrumb breadcrumbs pagination pager skip tabs",
    ),
    "header": (
        "header",
        "header site-header masthead topbar top-bar banner branding logo head top",
    ),
    "footer": (
        "footer",
        "footer site-footer page-footer foot copyright legal colophon contentinfo bottom imprint",
    ),
    "sidebar": (
        "aside",
        "sidebar side side-bar widget widgets rail secondary complementary aside popular trending",
    ),
    "related": (
        "aside",
        "related related-posts related-articles recommended recommendations teaser teasers",
    ),
    "share": ("footer", "share social sharing share-buttons tags toolbar"),
    "notice": (
        "dialog",
        "cookie cookies consent gdpr notice notification alert dialog modal popup overlay paywall",
    ),
    "advert": (
        "aside",
        "ad ads advert advertisement advertising adsbygoogle sponsor sponsored promo promotion",
    ),
    "form": (
        "form",
        "newsletter subscribe signup search login form contact-form respond",
    ),
    "comments": (
        "section",
        "comments comment-list discussion disqus_thread responses replies feedback reactions",
    ),
    "comment": (
        "article",
        "comment comment-body reply user-comment comment-text comment-content",
    ),
}
# Generic suffixes that can appear on any component's class name.
_AFFIXES = "area bar block box column container content inner item left list main page panel right section site wrap"
_MAIN = f' {LABEL_ATTRIBUTE}="yes"'
_CLUTTER = f' {LABEL_ATTRIBUTE}="no"'


def generate_labelled_pages(count: int = 2000, seed: int = 0) -> list[str]:
    """Generate ``count`` labelled HTML pages. The output is deterministic for a given ``seed``."""
    rng = random.Random(seed)
    return [_SyntheticSite(rng).page() for _ in range(count)]


class _SyntheticSite:
    """Page generator with per-site probabilities of using semantic tags and descriptive class names."""

    def __init__(self, rng: random.Random):
        self._chance = rng
        self._semantic, self._named = rng.choice(
            [*[(1, 0), (0, 1), (0, 0)] * 2, (0.9, 0.5), (0.5, 0.9)]
        )
        self._paragraph = rng.choice(["p"] * 7 + ["div"])

    def page(self) -> str:
        if self._one_in(25):
            body = f"<span{_MAIN}>{self._prose(40) if self._one_in(2) else self._many(1, 4, self._block)}</span>"
        elif self._one_in(15):
            body = self._article()
        else:
            top = self._some(0.3, self._notice) + self._some(
                0.7, self._header, self._menu
            )
            bottom = self._some(
                0.15, self._form, self._advert, self._notice
            ) + self._some(0.9, self._footer)
            body = (
                top
                + self._some(0.4, self._advert)
                + self._maybe_in("frame", self._columns())
                + bottom
            )
        if self._one_in(25):
            body = self._any_of("form", body, ' id="pageForm"' * self._one_in(2))
        return (
            body
            if self._one_in(10)
            else f"<html><body>{self._maybe_in('frame', body)}</body></html>"
        )

    def _columns(self) -> str:
        before = self._some(0.2, self._menu, self._advert)
        after = self._some(0.25, self._share, self._related, self._advert) + self._some(
            0.4, self._comments
        )
        columns = [
            self._maybe_in("main", before + self._article() + after),
            self._some(0.5, self._sidebar),
        ]
        self._chance.shuffle(columns)
        return (
            f"<table><tr><td>{'</td><td>'.join(columns)}</td></tr></table>"
            if self._one_in(12)
            else "".join(columns)
        )

    def _article(self) -> str:
        title = self._any_of("h1 h1 h1 h1 h1 h2", self._words(1, 12))
        title = (
            ""
            if self._one_in(8)
            else self._part("title", title) if self._one_in(4) else title
        )
        body = (
            self._many(1, 3, lambda: self._part("body", self._blocks()))
            if self._one_in(3)
            else self._blocks()
        )
        footer = self._some(0.12, self._share, self._comments)
        return self._part(
            "article", title + self._some(0.1, self._share) + body + footer, _MAIN
        )

    def _blocks(self) -> str:
        boilerplate = (
            self._advert,
            self._related,
            self._form,
            self._notice,
            self._hidden,
        )
        return self._many(
            1,
            self._chance.choice([1, 3, 8]),
            lambda: self._block() + self._some(0.025, *boilerplate),
        )

    def _block(self) -> str:
        attrs = self._name("block") if self._named and self._one_in(4) else ""
        paragraph = self._any_of(
            self._paragraph,
            self._prose(self._chance.choice([2, 12, 40, 60, 120, 400])),
            attrs,
        )
        variants = (
            lambda: self._any_of("h2 h2 h3 h3 h4 h5 h6", self._words(1, 8), attrs)
            + paragraph,
            lambda: paragraph
            + self._any_of("ul ul ol", self._many(2, 5, self._list_item), attrs),
            lambda: f"{paragraph}<dl><dt>{self._words(1, 3)}<dd>{self._prose(15)}</dl>",
            lambda: f"{paragraph}<p>{self._words(0, 3)} {self._link(9)}</p>",
            lambda: f"<div{attrs}>{paragraph}</div>",
            lambda: f"<blockquote>{paragraph if self._one_in(2) else self._prose(30)}</blockquote>",
            lambda: f"{paragraph}<pre><code>{self._words(3, 30)}</code></pre>",
            lambda: f"{paragraph}<table><tr><th>{self._words(1, 2)}</th></tr>{self._many(1, 3, self._row)}</table>",
            lambda: f"<figure><img><figcaption>{self._prose(12)}</figcaption></figure>{paragraph}",
            lambda: f"{self._prose(60)}<br><br>{self._prose(60)}",
        )
        return (
            self._chance.choices(variants, [6, 3, 1, 1, 1, 2, 1, 2, 1, 1])[0]()
            if self._one_in(3)
            else paragraph
        )

    def _list_item(self) -> str:
        nested = (
            f"<ul>{self._many(1, 3, self._list_item)}</ul>" if self._one_in(12) else ""
        )
        return f"<li>{self._prose(self._chance.choice([3, 15]))}{nested}</li>"

    def _row(self) -> str:
        return f"<tr>{self._many(2, 3, lambda: self._any_of('td', self._words(1, 4)))}</tr>"

    def _menu(self) -> str:
        return self._clutter("menu", self._links(2))

    def _header(self) -> str:
        site_name = self._any_of(
            "h1 h2 div p", self._link(3) if self._one_in(2) else self._words(1, 3)
        )
        return self._clutter(
            "header", site_name + self._some(0.3, self._remark, self._menu, self._form)
        )

    def _footer(self) -> str:
        return self._clutter(
            "footer", self._some(0.4, lambda: self._links(3)) + self._remark()
        )

    def _sidebar(self) -> str:
        top = self._some(0.5, self._heading, self._remark) + self._some(
            0.2, self._advert, self._form
        )
        bottom = (
            self._remark() if self._is_marked() and self._one_in(3) else self._links(7)
        )
        return self._clutter("sidebar", top + bottom)

    def _related(self) -> str:
        stories = self._many(1, 3, self._teaser) if self._one_in(3) else self._links(9)
        return self._clutter("related", self._some(0.6, self._heading) + stories)

    def _teaser(self) -> str:
        return self._part(
            "article", f"<h3>{self._link(8)}</h3><p>{self._prose(20)}</p>"
        )

    def _share(self) -> str:
        return self._clutter(
            "share", self._some(0.4, lambda: self._words(1, 4) + " ") + self._links(2)
        )

    def _notice(self) -> str:
        return self._clutter(
            "notice", self._remark() + self._some(0.5, self._button), by_name=True
        )

    def _advert(self) -> str:
        return self._clutter(
            "advert",
            self._remark() if self._is_marked() else self._link(10),
            by_name=True,
        )

    def _form(self) -> str:
        label = f"<label>{self._words(1, 5)}</label><input>" if self._one_in(2) else ""
        fields = self._some(0.5, self._heading, self._remark) + label + self._button()
        return self._clutter(
            "form", fields if self._semantic else f"<form>{fields}</form>"
        )

    def _hidden(self) -> str:
        return self._any_of("div p span", self._prose(40), f" hidden{_CLUTTER}")

    def _comments(self) -> str:
        has_author = not self._is_marked() or self._one_in(2)
        is_named = self._one_in(2)
        max_words = self._chance.choice([15, 50, 150])

        def build_comment() -> str:
            text = (
                f"<div>{self._link(2)} {self._words(1, 3)}</div>" * has_author
                + f"<p>{self._prose(max_words)}</p>"
            )
            return (
                self._clutter("comment", text, by_name=True)
                if is_named
                else f"<div>{text}</div>"
            )

        thread = self._many(1, 5, build_comment)
        if is_named and self._one_in(4):
            return thread
        section = self._some(0.6, self._heading) + thread + self._some(0.2, self._form)
        return self._clutter("comments", section, by_name=True)

    def _clutter(self, component: str, content: str, by_name: bool = False) -> str:
        """Render a component labelled as boilerplate.

        Set ``by_name`` for components with no dedicated HTML tag. They always get a descriptive class name on
        sites that use either semantic tags or descriptive class names.
        """
        if by_name and self._is_marked():
            return self._any_of(
                f"div div div {_PAGE_COMPONENTS[component][0]}",
                content,
                self._name(component) + _CLUTTER,
            )
        return self._part(component, content, _CLUTTER)

    def _part(self, component: str, content: str, label: str = "") -> str:
        tag = (
            _PAGE_COMPONENTS[component][0]
            if self._chance.random() < self._semantic
            else "div"
        )
        is_named = self._chance.random() < self._named
        attrs = (
            self._name(component)
            if is_named
            else self._some(0.3, lambda: f' class="{self._words(1, 1)}"')
        )
        return f"<{tag}{attrs}{label}>{content}</{tag}>"

    def _any_of(self, tags: str, content: str, attrs: str = "") -> str:
        tag = self._chance.choice(tags.split())
        return f"<{tag}{attrs}>{content}</{tag}>"

    def _maybe_in(self, component: str, content: str) -> str:
        return self._part(component, content) if self._one_in(2) else content

    def _name(self, component: str) -> str:
        suffix = "-" + self._chance.choice(_AFFIXES.split()) if self._one_in(4) else ""
        return f' class="{self._chance.choice(_PAGE_COMPONENTS[component][1].split())}{suffix}"'

    def _links(self, max_words: int) -> str:
        if self._one_in(3):
            return self._many(
                2, 6, lambda: self._link(max_words) + self._chance.choice([" ", " | "])
            )
        return (
            f"<ul>{self._many(1, 6, lambda: f'<li>{self._link(max_words)}</li>')}</ul>"
        )

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a>'

    def _heading(self) -> str:
        return self._any_of("h2 h3 h4", self._words(1, 3))

    def _button(self) -> str:
        return f"<button>{self._words(1, 2)}</button>"

    def _remark(self) -> str:
        text = self._prose(
            self._chance.choice([8, 20, 80]) if self._is_marked() else 12
        )
        return f"<p>{text}</p>" if self._one_in(2) else text

    def _prose(self, max_words: int) -> str:
        remaining = self._chance.randint(max_words // 3 + 1, max_words)
        clauses = []
        while remaining > 0:
            length = min(remaining, self._chance.randint(3, 16))
            clause = self._words(length, length) + self._chance.choice(
                [". ", ". ", ", ", " "]
            )
            if clauses and self._one_in(15):
                phrase = self._link(4) if self._one_in(2) else self._words(1, 4)
                phrase = (
                    self._any_of("a span em", phrase, ' class="term"')
                    if self._one_in(2)
                    else phrase
                )
                clause = f"{phrase} {clause}"
            clauses.append(clause)
            remaining -= length
        return "".join(clauses)

    def _words(self, min_words: int, max_words: int) -> str:
        starts = self._chance.choices(
            range(20), k=self._chance.randint(min_words, max_words)
        )
        return " ".join(
            string.ascii_lowercase[start : start + 2 + start % 7] for start in starts
        )

    def _many(self, min_count: int, max_count: int, builder: Callable[[], str]) -> str:
        return "".join(
            builder() for _ in range(self._chance.randint(min_count, max_count))
        )

    def _some(self, share: float, *builders: Callable[[], str]) -> str:
        return "".join(
            builder() for builder in builders if self._chance.random() < share
        )

    def _one_in(self, n: int) -> bool:
        return self._chance.randrange(n) == 0

    def _is_marked(self) -> bool:
        return bool(self._semantic or self._named)
