"""Labelled example pages for the page-text model, put together from common page parts.

Everything here is made up: parts that sites commonly have (menus, notices, comments and so
on) with their usual element names and classes, around an article in one of its usual forms.
"""

from __future__ import annotations

import random

#: Openings of elements outside the main text.
AROUND = """
nav | ul class=menu | div class=navbar | div class=breadcrumbs | div id=navigation | div class=pagination
header | div class=header | div id=masthead | div class=site-header top
footer | div class=footer | div id=colophon | div class=copyright legal
aside | div class=sidebar | div class=widget | div class=related posts | div class=recommended more
div class=cookie consent | div class=notice | div class=banner gdpr | div class=alert message | div class=newsletter subscribe | div class=popup modal | dialog
div class=ad | div class=ads | div class=advert | div class=advertisement | div class=sponsor sponsored | div class=promo | ins class=adsbygoogle
form | form class=search | div class=login signup | button | select | label | textarea
section id=comments | div class=comments | div class=comment | ol class=commentlist | div class=discussion replies | div class=respond reply
div class=share social | div class=tags meta | menu
"""
#: Openings of elements that hold the main text, and of elements inside it.
MAIN = """
article | main | div class=content | div id=content | div class=post | div class=entry content | div class=article body
section class=story | div class=text | div | section | div role=main
"""
INSIDE = "p | p | p | h1 | h2 | h3 | ul | li | ol | blockquote | pre | table | figure | figcaption | div | section | dl | td"


def _openings(text: str) -> list[str]:
    return [part.strip() for part in text.replace("\n", "|").split("|") if part.strip()]


def labelled_pages(n: int = 240, seed: int = 7) -> list[list[tuple[int, str, int, float, bool]]]:
    """Pages as lists of (parent, opening, words, link share, is main text), parents first."""
    rng = random.Random(seed)
    around, main, inside = _openings(AROUND), _openings(MAIN), _openings(INSIDE)
    pages = []
    for _ in range(n):
        page: list[tuple[int, str, int, float, bool]] = [(-1, "body", 0, 0.0, True)]

        def add_around(parent: int, page: list = page) -> None:
            links = rng.choice([0.0, 0.0, 0.3, 1.0])
            page.append((parent, rng.choice(around), rng.choice([0, 3, 12]), links, False))
            here = len(page) - 1
            for _ in range(rng.randrange(4)):
                page.append((here, rng.choice(["li", "p", "div", "ul", "h1", "h2", "h3", "p"]), rng.choice([1, 4, 15, 40]), links, False))

        parent = 0
        if rng.random() < 0.5:
            page.append((0, rng.choice(["div class=site", "section", "div", "div class=wrapper", "div id=page", "div class=container"]), 0, 0.1, True))
            parent = 1
        for _ in range(rng.choice([0, 1, 2, 4, 8])):
            add_around(rng.choice([0, parent, parent]))
        page.append((parent, rng.choice(main), rng.choice([0, 0, 60]), 0.0, True))
        body = len(page) - 1
        if rng.random() < 0.3:
            page.append((body, "header in article", 0, 0.0, True))
            page.append((len(page) - 1, "h1", 6, 0.0, True))
        for _ in range(rng.randrange(1, 9)):
            page.append((body, rng.choice(inside), rng.choice([1, 3, 12, 40, 120]), rng.choice([0.0, 0.0, 0.0, 0.2]), True))
            if rng.random() < 0.15:
                add_around(body)
        for _ in range(rng.choice([0, 1, 2, 4, 8])):
            add_around(rng.choice([0, parent, parent]))
        pages.append(page)
    return pages
