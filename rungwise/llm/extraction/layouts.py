"""Synthetic HTML training pages with ground-truth main text.

The node model uses only DOM structure and a few boilerplate phrases, so the text is placeholder content. Pages vary in
markup style (landmark elements, semantic class names or neither) and in the boilerplate around and inside the article.
"""

from collections.abc import Callable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rungwise.llm.batches import map_batches
from rungwise.llm.extraction.dom import HINTS

_LANDMARK_TAGS = dict(
    content="article",
    menu="nav",
    header="header",
    footer="footer",
    sidebar="aside",
    form="form",
)

_WRAPPED_PARAGRAPHS = ("<div><p>{}</p></div>", "<div><div><p>{}</p></div></div>")

# Markup styles as (probability of a landmark element, probability of a semantic class name).
_STYLES = (
    (1, 0.1),
    (1, 0.4),
    (1, 1),
    (0.9, 0.9),
    (0, 1),
    (0, 0.8),
    (0.5, 0.5),
    (0, 0),
    (0, 0),
)


class _MarkupGenerator:
    """Generates random text and HTML elements in a single site's markup style."""

    def __init__(self, seed: int):
        self.random, self._serial = Random(seed), 0
        self.landmarks, self.names = self.pick(*_STYLES)

    def pick(self, *choices):
        return self.random.choice(choices)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def maybe(self, probability: float, generate: Callable[[], str]) -> str:
        return generate() if self.chance(probability) else ""

    def several(
        self,
        min_count: int,
        max_count: int,
        generate: Callable[[], str],
        separator: str = "",
    ) -> str:
        return separator.join(
            generate() for _ in range(self.random.randint(min_count, max_count))
        )

    def text(self, median_len: float, sigma: float = 0.6) -> str:
        """Return placeholder text of about ``median_len`` characters that is unique within the page."""
        self._serial += 1
        return str(self._serial).ljust(
            round(median_len * self.random.lognormvariate(0, sigma)), "x"
        )

    def link(self, median_len: float = 9) -> str:
        return f'<a href="/">{self.text(median_len)}</a>'

    def misleading_name(self) -> str:
        return " has-" + self.pick(
            "sidebar", "ads", "nav", "comments", "header", "author", "tags"
        )

    def part(self, role: str, inner_html: str, tag: str = "div") -> str:
        """Wrap ``inner_html`` in an element for the given page ``role``, such as a menu or a footer."""
        is_landmark = role in _LANDMARK_TAGS and self.chance(
            max(self.landmarks, 0.9 * (role == "form"))
        )
        has_hint = self.chance(
            self.names
            if role in _LANDMARK_TAGS
            else max(self.names, 0.95 * self.landmarks)
        )
        css_class = (
            self.pick(*HINTS[role].split()) + self.maybe(0.15, lambda: "-content")
            if has_hint
            else "x1"
        )
        if role == "content" and has_hint and "<h1>" in inner_html:
            css_class += self.maybe(0.1, self.misleading_name)
        while self.chance(0.15):
            inner_html = f"<div>{inner_html}</div>"
        if has_hint and "<" not in inner_html and self.chance(0.4):
            tag = "p"
        tag = _LANDMARK_TAGS[role] if is_landmark else tag
        return f'<{tag} class="{css_class}">{inner_html}</{tag}>'


class _BoilerplateGenerator(_MarkupGenerator):
    """Generates a site's boilerplate: everything other than the main text."""

    def links(self, median_len: float = 9) -> str:
        if self.chance(0.3):
            return self.several(
                2, 7, lambda: self.link(median_len), self.pick(" ", " | ")
            )
        return (
            "<ul>"
            + self.several(1, 6, lambda: f"<li>{self.link(median_len)}</li>")
            + "</ul>"
        )

    def site_text(self, median_len: float) -> str:
        return self.pick("", "Sponsored ") + self.text(median_len)

    def remark(self, median_len: float = 70) -> str:
        text = self.site_text(median_len * self.pick(0.3, 1, 1, 3)) + self.maybe(
            0.3, lambda: " " + self.link()
        )
        return self.pick("{}", "<p>{}</p>").format(text)

    def caption(self) -> str:
        return self.maybe(
            0.6,
            lambda: "<{0}>{1}</{0}>".format(
                self.pick("h2", "h3", "h4", "div"), self.site_text(9)
            ),
        )

    def menu(self) -> str:
        return self.part("menu", self.links())

    def advert(self) -> str:
        return self.part(
            "advert", self.link(40) if self.chance(0.3) else self.remark(60)
        )

    def notice(self) -> str:
        return self.part("notice", self.remark(120) + self.maybe(0.3, self.link))

    def related(self) -> str:
        return self.part("related", self.caption() + self.links(self.pick(8, 40)))

    def form(self) -> str:
        return self.part(
            "form",
            f"{self.caption()}{self.remark(35)}<input><button>{self.text(6)}</button>",
        )

    def teaser(self) -> str:
        tag = "article" if self.chance(0.4 * self.landmarks) else "div"
        return f"<{tag}><h3>{self.link(35)}</h3>{self.remark(130)}</{tag}>"

    def teasers(self) -> str:
        return self.part("related", self.caption() + self.several(2, 4, self.teaser))

    def sidebar(self) -> str:
        widgets = (
            self.links,
            self.related,
            self.advert,
            self.teaser,
            lambda: f"<p>{self.text(160)}</p>",
        )
        return self.part(
            "sidebar",
            self.several(1, 3, lambda: self.caption() + self.pick(*widgets)()),
        )

    def comments(self) -> str:
        author_fmt = self.pick(
            "<div>{}</div>",
            '<p><a href="/">{}</a></p>',
            "<p>{} wrote:</p>",
            "<b>{}</b> ",
            "",
            "",
        )
        body_fmt = self.pick(
            "{}",
            "<p>{}</p>",
            '<div class="text"><p>{}</p></div>' if self.names else "<div>{}</div>",
        )
        reply_link_prob = self.pick(0, 0, 1)
        median_len = self.pick(60, 150, 400)
        tag = self.pick(
            "li", "div", "div", "article" if self.landmarks else "div", None
        )
        use_role_markup = self.chance(0.7)

        def generate_comment() -> str:
            body = self.several(
                1,
                self.pick(1, 2),
                lambda: body_fmt.format(self.text(median_len, 0.9)),
                " ",
            )
            inner_html = (
                author_fmt.format(self.text(12))
                + body
                + self.maybe(reply_link_prob, self.link)
            )
            if tag is None:
                return f"<p>{inner_html}</p>"
            return (
                self.part("comment", inner_html, tag)
                if use_role_markup
                else f"<{tag}>{inner_html}</{tag}>"
            )

        thread = ("<ol>{}</ol>" if tag == "li" else "{}").format(
            self.several(1, self.pick(3, 6, 6, 30), generate_comment)
        )
        return self.part(
            "comment", self.caption() + thread + self.maybe(0.3, self.form)
        )

    def top(self) -> str:
        menu = self.maybe(0.9, self.menu)
        brand = self.pick(
            self.link(12), self.remark(30), self.remark(30), f"<h1>{self.link(12)}</h1>"
        )
        if self.landmarks + self.names >= 1 and self.chance(0.1):
            brand = f"<h1>{self.text(15)}</h1>"
        header = self.pick(
            menu, self.part("header", brand + menu), self.part("header", brand) + menu
        )
        return (
            self.maybe(0.25, self.notice)
            + header
            + self.maybe(0.15, self.form)
            + self.maybe(0.4, self.advert)
        )

    def bottom(self) -> str:
        footer = self.maybe(
            0.9,
            lambda: self.part("footer", self.maybe(0.5, self.links) + self.remark()),
        )
        return self.maybe(0.15, self.advert) + footer + self.maybe(0.2, self.notice)


class _ArticleGenerator:
    """Generates article markup for a ``site`` and records the ground-truth main text in ``blocks``."""

    def __init__(self, site: _BoilerplateGenerator):
        self._site, self.blocks = site, []
        self._paragraph_form = site.pick(
            *["<p>{}</p>"] * 8,
            *["<div>{}</div>", "{}<br><br>"] * 2,
            *_WRAPPED_PARAGRAPHS,
        )
        self._typical = site.pick(40, 150, 250, 400)
        self._spread = site.pick(0.5, 1.0, 1.6)
        self._linking, self._variety, self._clutter = (
            site.pick(0, prob) for prob in (0.4, 0.3, 0.15)
        )

    def _main(self, median_len: float, sigma: float = 0.6, link_prob: float = 0) -> str:
        # Main text can contain boilerplate phrases too.
        segments = [
            (
                self._site.site_text(20)
                if self._site.chance(0.1)
                else self._site.text(median_len, sigma)
            )
        ]
        if self._site.chance(link_prob):
            segments += [self._site.text(20), self._site.text(median_len / 4, sigma)]
        self.blocks.append(" ".join(segments))
        return " ".join(
            f'<a href="/">{segment}</a>' if i == 1 else segment
            for i, segment in enumerate(segments)
        )

    def _paragraph(self) -> str:
        return self._paragraph_form.format(
            self._main(self._typical, self._spread, self._linking)
        )

    def _title(self) -> str:
        templates = ["<h1>{}</h1>"] * 5 + [
            "<h2>{}</h2>",
            "<div><h1>{}</h1></div>",
            '<h1><a href="/">{}</a></h1>',
        ]
        return self._site.pick(*templates).format(self._main(40, 0.8))

    def _section(self) -> str:
        inner_html = (
            f"<h2>{self._main(30)}</h2>{self._site.several(1, 3, self._paragraph)}"
        )
        return self._site.pick("{}", "<section>{}</section>").format(inner_html)

    def _list(self) -> str:
        max_items = self._site.pick(4, 4, 4, 20)
        median_len = self._typical / self._site.pick(1, 3)
        items = self._site.several(
            1, max_items, lambda: "<li>" + self._main(median_len, 1, self._linking / 2)
        )
        return f"<ul>{items}</ul>"

    def _quotation(self) -> str:
        template = self._site.pick(
            "<blockquote><p>{}</p></blockquote>", "<pre>{}</pre>"
        )
        return template.format(self._main(self._typical, self._spread))

    def _table(self) -> str:
        rows = self._site.several(
            1, 3, lambda: f"<tr><td>{self._main(12)}<td>{self._main(20, 1)}"
        )
        return f"<table>{rows}</table>"

    def _block(self) -> str:
        site = self._site
        generate_rich_block = site.pick(
            self._section, self._section, self._list, self._quotation, self._table
        )
        boilerplate_generators = [
            site.related,
            site.form,
            lambda: "<div>Advertisement</div>",
        ]
        # Boilerplate without links, known phrases or markup hints would be indistinguishable from article content.
        if max(site.names, site.landmarks) > 0.8:
            boilerplate_generators += [
                site.advert,
                site.advert,
                site.notice,
                site.sidebar,
            ]
        content = (
            generate_rich_block() if site.chance(self._variety) else self._paragraph()
        )
        return content + site.maybe(self._clutter, site.pick(*boilerplate_generators))

    def _body(self) -> str:
        if self._site.chance(0.04):
            return self._list()
        return self._site.several(
            1, self._site.pick(2, 2, 2, 6, 6, 6, 12, 12, 12, 30, 30, 120), self._block
        )

    def fragment(self) -> str:
        """Return a few article blocks without the surrounding page layout."""
        return self._site.several(
            1, self._site.pick(1, 4), self._site.pick(self._paragraph, self._block)
        )

    def whole(self) -> str:
        site = self._site
        header = site.maybe(0.85, self._title)
        header += site.maybe(
            0.3 * site.names, lambda: site.part("byline", site.remark(25))
        )
        if header and site.chance(0.2):
            header = site.part("header", header)
        body = self._body()
        if site.chance(0.3):
            body = f'<div class="{"entry-content" if site.chance(site.names) else "x2"}">{body}</div>'
            body += site.maybe(
                0.2, lambda: f"{site.related()}<div>{self._body()}</div>"
            )
        body += site.maybe(0.25, site.related) + site.maybe(
            0.2 * site.names, site.comments
        )
        body += site.maybe(
            0.15 * site.landmarks, lambda: f"<footer>{site.remark()}</footer>"
        )
        if site.chance(0.08):
            return header + body
        if site.names > 0.5 and site.chance(0.12):
            return f"<div>{header}{body}</div>{site.advert()}<div>{self._body()}</div>"
        if site.chance(0.12):
            return site.pick("{}", "<div>{}</div>").format(
                header + site.part("content", body)
            )
        return site.part("content", header + body)


def generate_page(seed: int) -> dict[str, str]:
    site = _BoilerplateGenerator(seed)
    article = _ArticleGenerator(site)
    if site.landmarks + site.names >= 1 and site.chance(0.05):
        parts = (
            site.maybe(0.6, generate)
            for generate in (site.top, site.sidebar, site.bottom)
        )
        return {"html": "".join(parts), "main_text": ""}
    if site.chance(0.1):
        return {"html": article.fragment(), "main_text": "\n".join(article.blocks)}
    main_html = (
        site.maybe(0.2, site.menu)
        + article.whole()
        + site.maybe(0.25, site.pick(site.related, site.teasers))
    )
    main_html += site.maybe(0.4, site.comments) + site.maybe(0.1, site.form)
    if site.chance(0.6):
        tag = "main" if site.chance(site.landmarks) else "div"
        main_html = f'<{tag} id="{"main" if site.chance(site.names) else "x3"}">{main_html}</{tag}>'
    columns = list(
        filter(
            None,
            [site.maybe(0.2, site.sidebar), main_html, site.maybe(0.4, site.sidebar)],
        )
    )
    layout, separator = site.pick(
        *[("{}", "")] * 4,
        *[("<div>{}</div>", "")] * 3,
        ("<table><tr><td>{}</table>", "<td>"),
    )
    body = layout.format(separator.join(columns))
    if site.chance(0.08 * site.names):
        body = f'<div class="x4{site.misleading_name()}">{body}</div>'
    wrapper = site.pick(*["{}"] * 12, *["<div>{}</div>"] * 6, "<form>{}</form>")
    return {
        "html": wrapper.format(site.top() + body + site.bottom()),
        "main_text": "\n".join(article.blocks),
    }


def generate_pages(
    spark: SparkSession, n_pages: int = 3000, first_seed: int = 0
) -> DataFrame:
    """Generate pages with ``html`` and ``main_text`` columns. The output is deterministic for a given seed range."""

    def generate_batch(seeds: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [generate_page(seed) for seed in seeds["id"].to_pylist()]
        )

    return map_batches(
        spark.range(first_seed, first_seed + n_pages),
        generate_batch,
        "html STRING, main_text STRING",
    )
