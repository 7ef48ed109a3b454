"""Web pages made up to learn what separates an article from the rest of a page.

The pages have the layouts and the names in markup that sites commonly use.
Their words are random; which blocks belong to the article is known.
"""

from __future__ import annotations

import random

ARTICLE_NAMES = "article main content post entry body story text page-content post-body entry-content".split()
# Tag names and attribute values of what surrounds an article.
MENUS = ["nav", "header", "div menu", "div navbar", "ul navigation", "div breadcrumb", "div header", "div toolbar", "div pagination", "div top-bar"]
SIDES = ["aside", "div sidebar", "div widget", "div related", "div recommended", "section more-stories", "div trending", "div tags"]
NOTICES = ["div cookie-notice", "div consent", "div banner", "div alert", "div notice", "div popup", "div disclaimer", "div message"]
ADVERTS = ["div ad", "div ads", "div advert", "div sponsored", "div promo", "aside advertisement", "div ad-slot"]
COMMENTS = ["div comments", "section comments", "div comment", "ol comment-list", "div discussion", "div replies", "div reader-comments"]
FORMS = ["form", "form search", "div newsletter", "div login", "form subscribe", "div respond"]
FOOTERS = ["footer", "div footer", "div copyright", "div legal", "div social", "div share", "div site-info"]

# Parts of names that wrap whole pages: they tell what a page has, not what the element is.
WRAPPER_WORDS = "single post page has no with open left right wrap layout sidebar banner comments header footer menu ads widget content".split()


class PageMaker:
    """Makes pages; text of the article is marked by a leading ``\\x01``."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        """A few sentences of made-up words."""
        draw, words = self.random, []
        for _ in range(draw.randint(low, high)):
            word = "".join(draw.choice("aeioutrnslmd") for _ in range(draw.randint(2, 9)))
            words.append(word + draw.choice([""] * 9 + [".", ","]))
        return " ".join(words).capitalize()

    def wrap(self, kind: str, inner: str) -> str:
        """``inner`` in an element given as ``tag name``."""
        tag, _, name = kind.partition(" ")
        attribute = self.random.choice(["class", "class", "id"])
        return f"<{tag} {attribute}='{name}'>{inner}</{tag}>" if name else f"<{tag}>{inner}</{tag}>"

    def wrapper(self, tags: list[str]) -> str:
        """An element around a whole page or all of its columns."""
        draw = self.random
        names = ["-".join(draw.choices(WRAPPER_WORDS, k=draw.randint(1, 3))) for _ in range(draw.randint(0, 3))]
        return f"{draw.choice(tags)} {' '.join(names)}".strip()

    def links(self) -> str:
        """A list or row of short links."""
        item = self.random.choice(["<li><a href='/'>{}</a></li>", "<a href='/'>{}</a> ", "<p><a href='/'>{}</a></p>"])
        return "".join(item.format(self.words(1, 4)) for _ in range(self.random.randint(2, 9)))

    def prose(self, mark: str = "") -> str:
        """Paragraphs of any length; ``mark`` goes before the text of each."""
        draw, parts = self.random, []
        for _ in range(draw.choice([1, 1, 2, 4, 8])):
            text = mark + self.words(*draw.choice([(1, 5), (5, 40), (30, 120)]))
            if draw.random() < 0.2:
                text += f" <a href='/'>{self.words(1, 4)}</a> " + self.words(3, 20)
            parts.append(self.wrap(draw.choice(["p"] * 9 + ["blockquote", "h2", "h3", "pre", "div"]), text))
        if draw.random() < 0.4:
            parts.insert(draw.randint(0, len(parts)), self.structure(mark))
        return "".join(parts)

    def structure(self, mark: str) -> str:
        """A list, table, figure or quotation within prose."""
        draw, count = self.random, self.random.randint(1, 6)
        cells = [mark + self.words(1, draw.choice([3, 25])) for _ in range(count)]
        kind = draw.choice(["ul", "ul", "ol", "table", "figure", "blockquote", "dl"])
        if kind == "table":
            return "<table>" + "".join(f"<tr><th>{c}</th><td>{c}</td></tr>" for c in cells) + "</table>"
        item = {"figure": "figcaption", "blockquote": "p", "dl": "dd"}.get(kind, "li")
        return self.wrap(kind, "".join(self.wrap(item, c) for c in cells))

    def extra(self, kinds: list[str]) -> str:
        """A block that is not part of the article."""
        draw = self.random
        if kinds is MENUS:
            inner = self.links()
        elif kinds is FORMS:
            inner = f"<label>{self.words(1, 5)}</label><input><button>{self.words(1, 2)}</button>"
        else:
            inner = draw.choice([self.links, self.prose, self.prose, lambda: self.words(2, 25)])()
        return self.wrap(draw.choice(kinds), inner)

    def page(self) -> str:
        """One page with an article and any of the usual surroundings."""
        draw, mark = self.random, "\x01"
        some = lambda kinds, share: self.extra(kinds) if draw.random() < share else ""
        title = f"<h1>{mark}{self.words(2, 14)}</h1>" if draw.random() < 0.8 else ""
        if draw.random() < 0.3:
            title += draw.choice(["", f"<p>{mark}{self.words(2, 12)}</p>"])
            title = self.wrap(draw.choice(["header", "header", "header entry-header", "div post-header"]), title)
        inner = title + self.prose(mark) + some(ADVERTS, 0.15) + some(SIDES, 0.1) + self.prose(mark) + some(FOOTERS, 0.1)
        name = draw.choice(ARTICLE_NAMES)
        kind = draw.choice(["article", "article", "main", f"div {name}", f"section {name}", f"article {name}", "div", ""])
        article = self.wrap(kind, inner) if kind else inner
        if draw.random() < 0.08:  # a bare text
            bare = draw.choice([mark + self.words(1, 80), article])
            return self.wrap(self.wrapper(["body", "form"]), bare) if draw.random() < 0.5 else bare
        before = some(NOTICES, 0.3) + some(MENUS, 0.8) + some(ADVERTS, 0.5)
        after = some(SIDES, 0.5) + some(COMMENTS, 0.5) + some(FORMS, 0.3) + some(NOTICES, 0.1) + some(FOOTERS, 0.8)
        if draw.random() < 0.3:
            article = self.wrap(draw.choice(["div", "div wrapper", "div container", "main"]), article + some(SIDES, 0.4) + some(COMMENTS, 0.4))
        if draw.random() < 0.3:
            article = self.wrap(self.wrapper(["div", "div", "section"]), article + some(SIDES, 0.3))
        page = before + article + after
        if draw.random() < 0.2:
            page = self.wrap(self.wrapper(["div", "form"]), page)
        return f"<html>{self.wrap(self.wrapper(['body']), page)}</html>"
