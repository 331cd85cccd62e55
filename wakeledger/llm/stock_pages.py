"""Generate synthetic labelled pages with common web layouts and random placeholder words.

They give an extractor training examples that a corpus's own labelled pages may lack: sidebars,
notices, forms and comments inside or around the article, and non-semantic markup.
"""

from random import Random

from pyspark.sql import DataFrame, SparkSession

from wakeledger.schemas import TEXT, build_schema
from wakeledger.sources.tables import create_literal_df

# Markup styles for the sections of a page.
_BY_TAG, _BY_CLASS, _AS_BARE_DIVS, _AS_TABLES = _STYLES = range(4)


def generate_synthetic_pages(spark: SparkSession, count: int = 400) -> DataFrame:
    """Return ``count`` deterministic pages with ``html`` and ``main_text`` columns."""
    pages = (_PageGenerator(seed).page() for seed in range(count))
    return create_literal_df(spark, pages, build_schema(html=TEXT, main_text=TEXT))


class _PageGenerator(Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self._style = seed % len(_STYLES)
        self._main: list[str] = []

    def page(self) -> tuple[str, str]:
        top_html = self._some(self._notice, self._header, self._menu, self._advert)
        bottom_html = self._some(
            self._comments, self._form, self._sidebar, self._advert, self._footer
        )
        return (
            f"<html><body>{top_html}{self._article()}{bottom_html}</body></html>",
            "\n\n".join(self._main),
        )

    def _article(self) -> str:
        blocks = [self._own("h1", self._words(2, 12))]
        for _ in range(self.randint(1, 10)):
            blocks.append(self._own("p", self._sentence(4, self.choice([20, 60, 200]))))
            block_type = self.randrange(12)
            if block_type == 0:
                blocks.append(self._own(self.choice(["h2", "h3"]), self._words(1, 8)))
            elif block_type == 1:
                items = (
                    self._own("li", self._words(2, 15))
                    for _ in range(self.randint(2, 5))
                )
                blocks.append(f"<ul>{''.join(items)}</ul>")
            elif block_type == 2:
                blocks.append(
                    self._own(
                        self.choice(["blockquote", "pre", "div"]), self._sentence()
                    )
                )
            elif block_type == 3:
                cells = (
                    self._own("td", self._words(1, 4))
                    for _ in range(self.randint(2, 4))
                )
                blocks.append(f"<table><tr>{''.join(cells)}</tr></table>")
            elif block_type < 6 and self._style in (_BY_TAG, _BY_CLASS):
                boilerplate_builders = (
                    self._advert,
                    self._comments,
                    self._footer,
                    self._form,
                    self._sidebar,
                )
                blocks.append(self.choice(boilerplate_builders)())
        return self._part(self.choice(["article", "main"]), "content", "".join(blocks))

    def _header(self) -> str:
        tag = self.choice(["h1", "div", "p"])
        return self._part("header", "header", f"<{tag}>{self._link()}</{tag}>")

    def _menu(self, max_words: int = 2) -> str:
        items = (f"<li>{self._link(max_words)}</li>" for _ in range(self.randint(2, 7)))
        return self._part("nav", "menu", f"<ul>{''.join(items)}</ul>")

    def _notice(self) -> str:
        return self._part(
            "div", "cookie-notice", f"<p>{self._sentence()} {self._link()}</p>"
        )

    def _advert(self) -> str:
        return self._part(
            "div", "advert", self.choice([self._sentence(), self._link(10)])
        )

    def _sidebar(self) -> str:
        intro = (
            f"<h3>{self._words(1, 3)}</h3>"
            + f"<p>{self._sentence()}</p>" * self.randint(0, 1)
        )
        return self._part("aside", "sidebar", intro + self._menu(8))

    def _comments(self) -> str:
        posts = (
            f"<div><div>{self._link()}</div><p>{self._sentence(3, 60)}</p></div>"
            for _ in range(self.randint(1, 4))
        )
        return self._part(
            "section", "comments", f"<h2>{self._words(1, 2)}</h2>{''.join(posts)}"
        )

    def _form(self) -> str:
        return f"<form><p>{self._sentence()}</p><input><button>{self._words(1, 2)}</button></form>"

    def _footer(self) -> str:
        prefix = self.choice(["", "&copy; "])
        return self._part(
            "footer", "footer", f"<p>{prefix}{self._sentence()}</p>{self._link()}"
        )

    def _part(self, tag: str, css_class: str, inner_html: str) -> str:
        if self._style == _BY_TAG and tag not in ("div", "section"):
            return f"<{tag}>{inner_html}</{tag}>"
        if self._style == _AS_TABLES:
            return f"<table><tr><td>{inner_html}</td></tr></table>"
        class_attr = "" if self._style == _AS_BARE_DIVS else f' class="{css_class}"'
        return f"<div{class_attr}>{inner_html}</div>"

    def _some(self, *builders) -> str:
        return "".join(builder() for builder in builders if self.random() < 0.6)

    def _own(self, tag: str, text: str) -> str:
        self._main.append(text)
        return f"<{tag}>{text}</{tag}>"

    def _link(self, max_words: int = 2) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a>'

    def _sentence(self, min_words: int = 4, max_words: int = 25) -> str:
        return f"{self._words(min_words, max_words)}."

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            f"w{self.getrandbits(14)}"
            for _ in range(self.randint(min_words, max_words))
        )
