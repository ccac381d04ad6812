"""Labelled web page layouts that the main-text model learns from.

Each region has a label (1: main text), markup with places for text, and the typical number
of words per place.  Pages are put together from these regions with made-up words, which is
enough because the model looks at structure and never at what the words say.
"""

from __future__ import annotations

import random
import re

# label, markup ({} is a place for text), fewest and most words per place
REGIONS = (
    (0, '<nav class="{c}"><ul><li><a href="/">{}</a></li><li><a href="/">{}</a></li><li><a href="/">{}</a></li></ul></nav>', 1, 3),
    (0, '<div class="{c}"><a href="/">{}</a> <a href="/">{}</a> <a href="/">{}</a></div>', 1, 3),
    (0, '<header class="{c}"><h2>{}</h2><p>{}</p></header>', 1, 9),
    (0, '<aside class="{c}"><h3>{}</h3><p>{}</p><ul><li><a href="/">{}</a></li></ul></aside>', 2, 25),
    (0, '<div class="{c}"><p>{}</p></div>', 3, 30),
    (0, '<div class="{c}">{}</div>', 3, 20),
    (0, '<form class="{c}"><label>{}</label><input><button>{}</button></form>', 1, 6),
    (0, '<section class="{c}"><h3>{}</h3><div><p>{}</p></div><div><p>{}</p></div></section>', 2, 40),
    (0, '<div class="{c}"><article><p>{}</p></article><article><p>{}</p></article></div>', 3, 40),
    (0, '<footer class="{c}">{}</footer>', 3, 25),
    (0, '<footer><p>{}</p><ul><li><a href="/">{}</a></li></ul></footer>', 2, 20),
)
MAIN = (
    '<article class="{c}"><h1>{}</h1><p>{}</p><p>{}</p></article>',
    '<article><h1>{}</h1><p><b>{}</b></p><p>{} <a href="/">{}</a> {}</p><h2>{}</h2><p>{}</p></article>',
    '<main><h1>{}</h1><div class="{c}"><p>{}</p><ul><li>{}</li><li>{}</li></ul><p>{}</p></div></main>',
    '<div class="{c}"><h1>{}</h1><div><p>{}</p><blockquote>{}</blockquote><p>{}</p></div></div>',
    '<div class="{c}"><h1>{}</h1><p>{}</p><table><tr><td>{}</td><td>{}</td></tr></table><p>{}</p></div>',
    '<section class="{c}"><h1>{}</h1><p>{}</p><pre>{}</pre></section>',
    '<div><h1>{}</h1><p>{}</p><p>{}</p><p>{}</p></div>',
)
# Words of class and id names, by what they say about the region.
MAIN_NAMES = "article content post entry main story body text page detail".split()
OTHER_NAMES = ("nav menu header footer sidebar aside ad ads advert advertisement banner promo sponsor cookie consent notice alert "
               "comment comments reply replies discussion form login signup subscribe newsletter search related recommended share "
               "social widget breadcrumb breadcrumbs pagination copyright popup modal toolbar meta tags masthead").split()


def labelled_pages(count: int, seed: int = 3) -> list[str]:
    """Made-up pages whose regions carry their label in the attribute data-main."""
    rng = random.Random(seed)

    def text(low: int, high: int) -> str:
        words = ["".join(rng.choices("aeiounrstl", k=rng.randint(2, 8))) for _ in range(rng.randint(low, high))]
        return " ".join(words).capitalize() + rng.choice([".", ".", ""] if high > 8 else [""])

    def region(label: int, markup: str, low: int, high: int) -> str:
        names = MAIN_NAMES if label else OTHER_NAMES
        name = "-".join(rng.sample(names, rng.choice([1, 1, 2]))) if rng.random() < 0.9 or "<div" in markup and not label else "box"
        while "{}" in markup:
            markup = markup.replace("{}", text(low, high), 1)
        return re.sub(r"^<\w+", lambda tag: f'{tag[0]} data-main="{label}"', markup.replace("{c}", name))

    pages = []
    for _ in range(count):
        before = [region(*r) for r in rng.sample(REGIONS, rng.randint(1, 4))]
        after = [region(*r) for r in rng.sample(REGIONS, rng.randint(1, 4))]
        main = region(1, rng.choice(MAIN), *rng.choice([(1, 12), (5, 60), (10, 120)]))
        pages.append("<html><body>" + "".join([*before, main, *after]) + "</body></html>")
    return pages
