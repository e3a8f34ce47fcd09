"""A small synthetic training set for the block classifier, for users without labelled data.

Each page embeds a randomly structured article in one of six common layouts, ranging from fully
semantic markup to none. The classifier only uses the structure of the text, so the words are
numbered placeholders.
"""

import itertools
import random
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from claimlens.session import create_local_df

LAYOUTS = (
    """<header>{heading}{menu}</header><nav>{menu}</nav><div class="advert">{note}</div>{line}
    <article>{article}<aside>{heading}{note}</aside>{links}</article>{note}
    <section id="comments">{heading}{comments}</section><aside>{teasers}</aside>
    <footer>{heading}{note}</footer>""",
    """<div class="cookie-notice">{note}</div><div id="menu">{menu}</div>{line}
    <div class="post">{article}<div class="share">{line}</div>{links}
    <div class="comments">{comments}</div><form>{line}</form></div>
    <div class="sidebar">{teasers}</div><div>{comments}</div><div class="footer">{note}</div>""",
    """<div>{line}{menu}</div>{line}<div>{article}{links}</div><div>{teasers}</div>
    <div>{menu}{note}</div>""",
    "{line}{menu}{line}{menu}{article}{menu}{line}{teasers}{menu}{line}",
    "<header>{heading}{note}</header>{heading}{note}<nav>{menu}</nav><main>{article}</main>",
    "{article}",
)


def generate_labelled_pages(
    spark: SparkSession, n_pages: int = 180, seed: int = 0
) -> DataFrame:
    """Generate synthetic ``html`` pages, each with its expected ``main_text``."""
    rng = random.Random(seed)
    pages = [_PageBuilder(rng).fill(LAYOUTS[i % len(LAYOUTS)]) for i in range(n_pages)]
    return create_local_df(spark, pages, "html string, main_text string")


class _PageBuilder:
    """Renders each layout placeholder with the method of that name, recording article blocks."""

    def __init__(self, draw: random.Random):
        self._draw = draw
        self._numbers = itertools.count()
        self._main_blocks = []

    def fill(self, layout: str) -> tuple[str, str]:
        body = re.sub(r"\{(\w+)\}", lambda match: getattr(self, match[1])(), layout)
        return f"<html><body>{body}</body></html>", "\n".join(self._main_blocks)

    def article(self) -> str:
        renderers = (
            lambda: self._main("p", 20, 160),
            lambda: self._main("p", 15, 80, linked=self._draw.randint(1, 6)),
            lambda: self._main("p", 1, 20),
            lambda: self._main("h2", 1, 8) + self._main("p", 10, 120),
            lambda: f"<ul>{self._several(lambda: self._main('li', 1, 14), 2, 4)}</ul>",
        )
        sampled = self._draw.choices(
            renderers, (5, 2, 2, 1, 1), k=self._draw.randint(1, 10)
        )
        return self._main("h1", 1, 14) + "".join(render() for render in sampled)

    def menu(self) -> str:
        return f"<ul>{self._several(lambda: f'<li>{self._link(1, 2)}</li>', 2, 6)}</ul>"

    def links(self) -> str:
        return self._several(
            lambda: f"<p>{self._words(0, 1)} {self._link(2, 10)}</p>", 0, 2
        )

    def teasers(self) -> str:
        return self._several(lambda: f"<h3>{self._link(3, 9)}</h3>{self.line()}", 0, 3)

    def comments(self) -> str:
        return self._several(
            lambda: f"<p>{self._words(1, 4)}</p><p>{self._words(2, 60)}</p>", 0, 3
        )

    def heading(self) -> str:
        return self._several(lambda: f"<h2>{self._words(1, 5)}</h2>", 0, 1)

    def line(self) -> str:
        return self._several(lambda: f"<div>{self._words(1, 12)}</div>", 0, 1)

    def note(self) -> str:
        return self._several(lambda: f"<div>{self._words(3, 40)}</div>", 0, 2)

    def _several(
        self, render: Callable[[], str], min_count: int, max_count: int
    ) -> str:
        return "".join(
            render() for _ in range(self._draw.randint(min_count, max_count))
        )

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            f"w{next(self._numbers)}"
            for _ in range(self._draw.randint(min_words, max_words))
        )

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self._words(min_words, max_words)}</a>'

    def _main(self, tag: str, min_words: int, max_words: int, linked: int = 0) -> str:
        plain_text = self._words(min_words, max_words)
        link_text = self._words(linked, linked)
        self._main_blocks.append(f"{plain_text} {link_text}".strip())
        return f'<{tag}>{plain_text} <a href="/">{link_text}</a></{tag}>'
