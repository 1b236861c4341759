"""Made-up page layouts with known main text, to train the text extractor on.

Real pages carry no labels.  The layouts combine what sites have in common:
menus, banners, notices, adverts, side columns, forms, reader comments and
footers around an article, under telling names or none at all.  Some pages hold
nothing but their text.  Their words
are random syllables, as the extractor looks at structure only.
"""

from __future__ import annotations

import random

BARE_SHARE = 0.15  # of the pages have no furniture around their text
_SYLLABLES = "ba de ki lo mu na pe ri so tu va ze".split()

# Ways to mark each kind of furniture: opening tag and closing tag.
_FURNITURE = {
    "menu": ["nav", 'ul class="menu"', 'div id="navigation"', 'div class="breadcrumbs"', "div"],
    "top": ["header", 'div class="masthead"', 'div id="site-header"'],
    "notice": ['div class="cookie-notice"', 'div role="alert"', 'section class="consent"', 'p class="notice"', "dialog"],
    "advert": ['div class="ad"', 'aside class="promo"', 'div class="sponsored-box"', 'div id="banner"', 'section class="advertisement"'],
    "side": ["aside", 'div class="sidebar"', 'div id="related"', 'section class="recommended"', 'div class="widget"'],
    "form": ["form", 'form class="newsletter"', 'div class="subscribe"', 'div class="login-form"'],
    "comments": ['div class="comments"', 'section id="comments"', 'ol class="replies"', 'div id="disqus"'],
    "foot": ["footer", 'div id="footer"', 'div class="copyright"'],
}
_MAIN = ["article", "main", 'div class="content"', 'div id="main"', 'div class="post-body"', 'section class="story"', "div", "section", 'div class="entry-content"']


class _Writer:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        r = self.random
        count = r.randint(low, high)
        text = [("".join(r.choices(_SYLLABLES, k=r.randint(1, 4))) + r.choice(["", "", "", "", ",", "."])) for _ in range(count)]
        return " ".join(text).capitalize() + r.choice([".", ".", "", "!"])

    def inside(self, opening: str, text: str, main: int | None = None) -> str:
        label = "" if main is None else f' data-main="{main}"'
        return f"<{opening}{label}>{text}</{opening.split()[0]}>"

    def furniture(self, kind: str) -> str:
        r, opening = self.random, self.random.choice(_FURNITURE[kind])
        links = "".join(f'<li><a href="/x">{self.words(1, 3)}</a></li>' for _ in range(r.randint(2, 8)))
        if kind == "menu" or (kind in ("side", "foot", "top") and r.random() < 0.4):
            text = links if opening.startswith("ul") else f"<ul>{links}</ul>"
        elif kind == "comments":
            text = "".join(self.inside(r.choice(["li", "div", "p", 'div class="comment"']), self.words(3, 60)) for _ in range(r.randint(1, 6)))
        elif kind == "form":
            text = f'<label>{self.words(1, 4)}</label><input name="x"><button>{self.words(1, 2)}</button><p>{self.words(2, 12)}</p>'
        else:
            text = self.words(2, 30)
            text = text if r.random() < 0.5 else f"<p>{text}</p>"
        return self.inside(opening, text, 0)

    def article(self) -> str:
        r = self.random
        parts = [self.inside("h1", self.words(1, 14))] if r.random() < 0.9 else []
        for _ in range(r.choice([1, 1, 2, 3, 5, 8, 12])):
            paragraph = self.words(1, r.choice([4, 30, 80, 200]))
            kind = r.random()
            if kind < 0.1:
                parts.append(f"<p><b>{paragraph}<br>")
            elif kind < 0.15:
                parts.append("<ul>" + "".join(f"<li>{self.words(2, 20)}</li>" for _ in range(r.randint(2, 6))) + "</ul>")
            elif kind < 0.2:
                parts.append(f"<h2>{self.words(1, 8)}</h2>")
            elif kind < 0.24:
                parts.append(f"<blockquote><p>{paragraph}</p></blockquote>")
            elif kind < 0.28:
                parts.append("<table>" + "".join(f"<tr><td>{self.words(1, 5)}</td><td>{self.words(1, 5)}</td></tr>" for _ in range(3)) + "</table>")
            elif kind < 0.32:
                parts.append(f"<div>{paragraph}</div>")
            else:
                parts.append(f"<p>{paragraph}</p>")
            if r.random() < 0.06:
                parts.append(self.furniture(r.choice(["advert", "form", "side", "notice"])))
        if r.random() < 0.15:
            parts.append(self.furniture("comments"))
        return self.inside(r.choice(_MAIN), "".join(parts), 1)

    def bare_page(self) -> str:
        """Main text and nothing else: an article, a few paragraphs or plain text."""
        r, kind = self.random, self.random.random()
        if kind < 0.4:
            return f'<body data-main="1">{self.article()}</body>'
        if kind < 0.8:
            parts = [self.inside("p", self.words(1, r.choice([4, 12, 60]))) for _ in range(r.choice([1, 1, 2, 4]))]
            text = "".join(parts)
            return f'<body data-main="1">{self.inside(r.choice(_MAIN), text) if r.random() < 0.5 else text}</body>'
        return f'<body data-main="1">{self.words(1, r.choice([4, 12, 60]))}</body>'

    def page(self) -> str:
        r = self.random
        if r.random() < BARE_SHARE:
            return self.bare_page()
        some = lambda kinds, share: "".join(self.furniture(kind) for kind in kinds if r.random() < share)
        middle = some(["side"], 0.3) + self.article() + some(["comments", "side", "form"], 0.3)
        for _ in range(r.randint(0, 2)):
            middle = self.inside(r.choice(["div", 'div class="page"', 'div id="wrapper"', "section"]), middle)
        return ('<body data-main="0">' + some(["top", "menu", "notice", "advert"], 0.6) + middle
                + some(["advert", "notice", "foot", "foot"], 0.5) + "</body>")


def labelled_pages(count: int, seed: int = 0) -> list[str]:
    """Pages whose ``data-main`` attributes tell the main text (1) from the rest (0)."""
    return [_Writer(seed * 1_000_003 + k).page() for k in range(count)]
