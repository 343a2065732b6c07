"""Synthetic labelled pages in common layouts, for training the extractor when no hand-labelled data is available.

The text is synthetic, so the training signal comes from the page structure. Each page identifies its sections with
HTML5 tags or class names, or leaves them unmarked.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Maps each section type to its HTML5 tag and candidate class names.
_MARKUP_BY_SECTION = {
    "article": ("article", "post entry story article-body post-content"),
    "main": ("main", "content main page-content"),
    "menu": ("nav", "menu navbar breadcrumb site-nav pagination"),
    "header": ("header", "header masthead site-header topbar"),
    "footer": ("footer", "footer site-footer legal bottom"),
    "sidebar": ("aside", "sidebar widget related-posts rail"),
    "notice": ("div", "cookie-banner notice consent alert"),
    "advert": ("div", "ad advert sponsored promo ad-slot"),
    "form": ("form", "newsletter search signup"),
    "comments": ("section", "comments discussion responses"),
    "comment": ("article", "comment reply comment-body"),
    "meta": ("div", "byline post-meta share tags author-bio"),
}
_NOTICES = ("We use cookies.", "Subscribe to read more.", "See our privacy policy.", "")
_LEGAL_NOTICES = ("© 2020", "All rights reserved.", "Copyright 2019.", "")
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo an er in or".split()


class _PageGenerator:
    """Generates one random page and records its article text blocks in ``main_text``."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.style = self.random.choice(
            ["semantic", "semantic", "named", "named", "opaque", "opaque"]
        )
        self.main_text: list[str] = []

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def pick(self, *choices: str) -> str:
        return self.random.choice(choices)

    def some(self, generate, min_count: int, max_count: int) -> str:
        return "".join(
            generate() for _ in range(self.random.randint(min_count, max_count))
        )

    def words(self, min_words: int, max_words: int) -> str:
        syllable_counts = self.random.choices(
            (1, 2, 2, 3, 4), k=self.random.randint(min_words, max_words)
        )
        return " ".join(
            "".join(self.random.choices(_SYLLABLES, k=count))
            for count in syllable_counts
        ).capitalize()

    def prose(self) -> str:
        min_words, max_words = self.random.choice([(1, 8), (8, 30), (20, 90), (20, 90)])
        return (
            self.words(min_words, max_words)
            + f" {self.random.randrange(99)}" * self.chance(0.1)
            + "." * self.chance(0.85)
        )

    def any_class(self) -> str:
        return f' class="{"".join(self.random.choices(_SYLLABLES, k=5))}"'

    def box(self, content: str) -> str:
        return f"<div{self.any_class()}>{content}</div>"

    def heading(self, *common_titles: str) -> str:
        tag = self.pick("h2", "h3", "h4")
        return (
            f"<{tag}>{self.pick(*common_titles, self.words(1, 3))}</{tag}>"
            * self.chance(0.7)
        )

    def part(self, section_type: str, content: str, always_marked: bool = False) -> str:
        tag, classes = _MARKUP_BY_SECTION[section_type]
        if self.style == "opaque" and not always_marked:
            return self.box(content)
        tag = tag if self.style == "semantic" else "div"
        needs_attr = (
            tag in ("div", "section") or section_type == "comment" or self.chance(0.3)
        )
        attr = (
            f' {self.pick("class", "id")}="{self.pick(*classes.split())}"'
            if needs_attr
            else ""
        )
        return f"<{tag}{attr}>{content}</{tag}>"

    def link(self, max_words: int = 2) -> str:
        return f'<a href="/">{self.words(1, max_words)}</a>'

    def links(self, max_words: int = 2) -> str:
        if self.chance(0.3):
            return self.some(lambda: self.link(max_words) + self.pick(" ", " | "), 2, 6)
        return f"<ul>{self.some(lambda: f'<li>{self.link(max_words)}</li>', 2, 6)}</ul>"

    def loose(self, text: str) -> str:
        return self.pick("{}", "<p>{}</p>", "<p>{}</p>", "<span>{}</span>").format(text)

    def menu(self) -> str:
        return self.part("menu", self.links())

    def header(self) -> str:
        brand = self.pick("<h1>{}</h1>", "<div>{}</div>", "{}").format(
            self.pick(self.link(), self.words(1, 2))
        )
        return self.part(
            "header",
            brand
            + f"<p>{self.words(3, 12)}</p>" * self.chance(0.4)
            + self.some(self.menu, 0, 1),
        )

    def footer(self) -> str:
        text = f"{self.pick(*_LEGAL_NOTICES)} {self.prose()}"
        return self.part("footer", self.some(self.links, 0, 1) + self.loose(text))

    def sidebar(self, always_marked: bool = False) -> str:
        heading = self.heading("Related")
        content = self.some(
            lambda: self.links(8) if self.chance(0.5) else f"<p>{self.prose()}</p>",
            1,
            3,
        )
        return self.part("sidebar", heading + content, always_marked)

    def notice(self, always_marked: bool = False) -> str:
        button = f"<button>{self.words(1, 2)}</button>" * self.chance(0.5)
        return self.part(
            "notice",
            self.loose(f"{self.pick(*_NOTICES)} {self.prose()}") + button,
            always_marked,
        )

    def advert(self, always_marked: bool = False) -> str:
        text = self.pick(self.prose(), self.prose(), self.link(8), "Advertisement")
        if always_marked and self.chance(0.2):
            return f'<p class="{self.pick("ad", "sponsored", "notice")}">{text}</p>'
        return self.part("advert", self.loose(text), always_marked)

    def form(self) -> str:
        fields = f"<label>{self.words(1, 4)}</label><input><button>{self.pick('Subscribe', self.words(1, 2))}</button>"
        return self.part(
            "form",
            f"<p>{self.prose()}</p>" * self.chance(0.5) + fields,
            always_marked=True,
        )

    def meta(self) -> str:
        text = self.pick(
            f"By {self.words(2, 2)}, 3 May 2021",
            f"Posted by {self.link()}",
            f"Share: {self.links()}",
        )
        return self.part("meta", text)

    def comment(self) -> str:
        author = self.pick(
            "<b>{}</b> says:",
            "<div>{}, 2 days ago</div>",
            '<a href="/">{}</a>',
            "<span>{}</span>",
            "",
        )
        reply = '<a href="#">Reply</a>' * self.chance(0.4)
        return self.part(
            "comment", f"{author.format(self.words(1, 2))}<p>{self.prose()}</p>{reply}"
        )

    def comments(self, always_marked: bool = False) -> str:
        heading = self.heading("Comments", "4 responses")
        generate = self.random.choice(
            [
                self.comment,
                lambda: f"<li>{self.comment()}",
                lambda: f"<p>{self.prose()}</p>",
            ]
        )
        return self.part(
            "comments",
            heading + self.some(generate, 1, 6) + self.some(self.form, 0, 1),
            always_marked,
        )

    def kept(self, tag: str, text: str) -> str:
        """Record ``text`` in ``main_text`` and render it as an article block, sometimes with inline markup."""
        self.main_text.append(text)
        words = text.split(" ")
        if tag in ("p", "li", "div") and len(words) > 2 and self.chance(0.4):
            i = self.random.choice([0, self.random.randrange(len(words))])
            words[i] = self.pick(
                '<a href="/">{}</a>', "<b>{}</b>", "<em>{}</em>", "<span>{}</span>"
            ).format(words[i])
        class_attr = self.any_class() if tag == "p" and self.chance(0.1) else ""
        return (
            f"<{tag}{class_attr}>{' '.join(words)}</{tag}>"
            if tag
            else f"{' '.join(words)}<br><br>"
        )

    def cell(self) -> str:
        return self.kept(self.pick("td", "th"), self.words(1, 5))

    def passage(self, para_tag: str) -> str:
        """Generate a follow-up article block: usually a paragraph, sometimes other content or boilerplate."""
        weighted_generators = [
            (24, lambda: self.kept(para_tag, self.prose())),
            (
                1,
                lambda: self.kept(
                    para_tag,
                    f"{self.pick(*_LEGAL_NOTICES, *_NOTICES)} {self.words(1, 6)}.".strip(),
                ),
            ),
            (
                3,
                lambda: self.kept(self.pick("h2", "h3", "h4"), self.words(1, 7))
                + self.kept(para_tag, self.prose()),
            ),
            (
                2,
                lambda: f"<ul>{self.some(lambda: self.kept('li', self.prose()), 2, 4)}</ul>",
            ),
            (1, lambda: f"<blockquote>{self.kept('p', self.prose())}</blockquote>"),
            (2, lambda: self.kept(self.pick("blockquote", "pre"), self.prose())),
            (
                1,
                lambda: f"<section>{self.kept('h2', self.words(1, 7))}{self.kept('p', self.prose())}</section>",
            ),
            (
                1,
                lambda: f"<figure><img>{self.kept('figcaption', self.words(3, 12))}</figure>",
            ),
            (1, lambda: f"<table><tr>{self.some(self.cell, 2, 4)}</table>"),
            (
                3,
                lambda: self.random.choice(
                    [self.advert, self.advert, self.sidebar, self.notice]
                )(always_marked=True),
            ),
            (1, lambda: self.pick(self.form(), self.box(self.links(6)))),
            (
                1,
                lambda: self.pick(
                    "<div hidden>{}</div>", '<p style="display:none">{}</p>'
                ).format(self.prose()),
            ),
        ]
        weights, generators = zip(*weighted_generators)
        return self.random.choices(generators, weights)[0]()

    def paragraphs(self, para_tag: str, max_extra_blocks: int) -> str:
        return self.kept(para_tag, self.prose()) + self.some(
            lambda: self.passage(para_tag), 0, max_extra_blocks
        )

    def article(self, headline: str) -> str:
        header = (
            self.kept(self.pick("h1", "h1", "h1", "h2"), headline)
            if self.chance(0.85)
            else ""
        )
        header += self.meta() * self.chance(0.3)
        header = self.part("header", header) if self.chance(0.25) else header
        para_tag = self.pick(*["p"] * 8, "div", "")
        wrapper = self.pick(*["{}"] * 5, "<section>{}</section>", self.box("{}"))
        max_groups, max_extra_blocks = (
            (1, 9) if wrapper == "{}" else (5, self.random.choice([0, 3]))
        )
        body = self.some(
            lambda: wrapper.format(self.paragraphs(para_tag, max_extra_blocks)),
            1,
            max_groups,
        )
        body = self.box(body) if self.chance(0.3) else body
        footer = self.meta() * self.chance(0.2) + self.part(
            "footer", self.prose(), True
        ) * self.chance(0.1)
        footer += self.comments(always_marked=True) * self.chance(0.15)
        if self.style != "opaque" and self.chance(0.15):
            return header + body + footer
        prefix, inner_html = (
            (header, body + footer)
            if self.chance(0.1)
            else ("", header + body + footer)
        )
        return prefix + self.part("article", inner_html)

    def several(self, *generators) -> str:
        return "".join(
            generate()
            for generate in self.random.sample(generators, len(generators))
            if self.chance(0.5)
        )

    def page(self) -> str:
        headline = self.words(1, 10) + "." * self.chance(0.2)
        title = self.pick(
            headline, f"{headline} | {self.words(1, 2)}", self.words(1, 4)
        )
        content = self.article(headline) + self.several(self.comments, self.advert)
        content = self.part("main", content) if self.chance(0.5) else content
        columns = self.random.sample([content, self.some(self.sidebar, 0, 1)], 2)
        nav_links = self.links()
        footer_text = f"{self.pick(*_LEGAL_NOTICES)} {self.words(1, 9)}"
        table_layout = f"<table><tr><td>{nav_links}<tr><td>{{}}<td>{{}}<tr><td>{footer_text}</table>"
        content = self.pick(*["{}{}"] * 5, self.box("{}{}"), table_layout).format(
            *columns
        )
        body = self.several(self.header, self.menu, self.notice, self.advert) + content
        body += self.several(self.form, self.notice) * self.chance(
            0.4
        ) + self.footer() * self.chance(0.85)
        wrapper = self.pick(
            *["{}"] * 6,
            self.box("{}"),
            '<div class="has-sidebar">{}</div>',
            "<form>{}</form>",
        )
        return f"<html><head><title>{title}</title></head><body>{wrapper.format(body)}</body></html>"


def generate_example_pages(
    spark: SparkSession, count: int = 1_500, first_seed: int = 0
) -> DataFrame:
    """Generate a deterministic DataFrame of ``count`` pages with ``html`` and ``main_text`` columns."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            generators = [_PageGenerator(seed) for seed in batch["id"].to_pylist()]
            pages = [gen.page() for gen in generators]
            yield pa.record_batch(
                {
                    "html": pages,
                    "main_text": ["\n".join(gen.main_text) for gen in generators],
                }
            )

    return spark.range(first_seed, first_seed + count).mapInArrow(
        generate_batches, "html string, main_text string"
    )
