"""Example pages with known main text, for training the page model.

All text is made up from random letters. What the pages teach is which elements and
class names surround articles, and which surround everything else.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

ARTICLE = ["<article>", "<main>", '<div class="content">', '<div class="post body">', '<div id="article text">', '<section class="story entry">']
ASIDE_TAGS = ["nav", "header", "footer", "aside", "form"]
ASIDE_NAMES = (
    "menu nav navbar navigation breadcrumb header masthead banner footer sidebar widget related recommended ad ads "
    "advert advertisement sponsor sponsored promo notice cookie consent alert popup modal newsletter subscribe search "
    "login comment comments reply replies respond share social copyright legal tags"
).split()


def _words(draw: random.Random, most: int) -> str:
    count = draw.randint(1, most)
    text = " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(2, 9))) for _ in range(count))
    return text.capitalize() + draw.choice([".", ".", ".", "", "!", "?"])


def _aside(draw: random.Random) -> str:
    """A part of the page that is not the article: links, a sentence, or several paragraphs."""
    tag = draw.choice([*ASIDE_TAGS, "div", "div", "div", "section", "ul"])
    name = f' class="{draw.choice(ASIDE_NAMES)}"' if tag not in ASIDE_TAGS or draw.random() < 0.3 else ""
    kind = draw.random()
    if kind < 0.4:
        inner = "".join(f'<li><a href="#">{_words(draw, 3)}</a></li>' for _ in range(draw.randint(2, 6)))
    elif kind < 0.7:
        inner = _words(draw, 25)
    else:
        inner = "".join(f"<p>{_words(draw, 40)}</p>" for _ in range(draw.randint(1, 4)))
    return f"<{tag}{name}>{inner}</{tag}>"


def labelled_pages(count: int, seed: int = 3) -> Iterator[tuple[str, set[str]]]:
    """Pages and the texts of their main blocks."""
    draw = random.Random(seed)
    for _ in range(count):
        main = [_words(draw, draw.choice([2, 12, 80])) for _ in range(draw.randint(1, 12))]
        tags = [draw.choice(["h1", "h2"]), *(draw.choice(["p", "p", "p", "p", "li", "blockquote", "h2", "pre"]) for _ in main[1:])]
        parts = [f"<{tag}>{text}</{tag}>" for tag, text in zip(tags, main, strict=True)]
        for _ in range(draw.choice([0, 0, 1, 2])):
            parts.insert(draw.randint(1, len(parts)), _aside(draw))
        start = draw.choice(ARTICLE)
        article = f"{start}{''.join(parts)}</{start[1:].split()[0].rstrip('>')}>"
        around = [[_aside(draw) for _ in range(draw.randint(0, 3))] for _ in range(2)]
        yield f"<html><body>{''.join(around[0])}{article}{''.join(around[1])}</body></html>", set(main)
