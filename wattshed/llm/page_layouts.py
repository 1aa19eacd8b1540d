"""Synthetic labelled pages for training the main-text model when no hand-labelled data is available.

Each page embeds an article of filler text in a random layout, so its content blocks are known. Layouts identify
their regions with semantic HTML5 tags, descriptive class names, opaque class names or not at all, and vary in
which regions they include and where they place them.
"""

import random

from pyspark.sql import DataFrame, SparkSession

from wattshed.llm.columns import batched_udf
from wattshed.llm.html_blocks import REGION_KEYWORDS

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "content": "article",
}
_BODY_PART_WEIGHTS = {
    "text": 12,
    "short": 3,
    "h2": 2,
    "list": 1,
    "other": 1,
    "extra": 1,
}
_BOILERPLATE_TEXTS = {
    "notice": "We use cookies.",
    "advert": "Sponsored",
    "form": "Subscribe",
    "footer": "© All rights reserved.",
    "comments": "Comments",
}


def generate_synthetic_pages(spark: SparkSession, num_pages: int) -> DataFrame:
    """Generate ``num_pages`` deterministic pages with ``html`` and ``main_text`` columns."""
    generate_page = batched_udf(
        lambda seed: _PageGenerator(seed).page(), "struct<html:string,main_text:string>"
    )
    return (
        spark.range(num_pages)
        .select(generate_page("id").alias("page"))
        .select("page.*")
    )


class _PageGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self._naming = self.choice(["elements", "names", "mixed", "none", "none"])
        self._has_codes = self.random() < 0.5
        self._wrapped_share = self.choice(
            [0, 0, 0, 1, 0.3 * (self._naming in ("elements", "names"))]
        )
        self._main: list[str] = []

    def page(self) -> tuple[str, str]:
        title = self._words(2, 12) + self.choice(["", "", "."])
        level = self.choice(["h1"] * 6 + ["h2", None])
        heading = self._content(level, title) if level else ""
        if self._naming != "none" and self.random() < 0.3:
            heading += self._part("byline", self._words(2, 6))
        heading = self.choice(
            ["{}"] * 5 + ["<header>{}</header>", "<div>{}</div>"]
        ).format(heading)
        body = self.choice(["{}", "{}", "<div>{}</div>"]).format(self._body())
        comments = self._sometimes(0.5, self._comments())
        inner_comments, outer_comments = (
            (comments, "")
            if self._naming != "none" and self.random() < 0.3
            else ("", comments)
        )
        outer_heading, heading = (
            (heading, "")
            if heading.startswith("<h1") and self.random() < 0.1
            else ("", heading)
        )
        article = self._part(
            "content",
            heading
            + body
            + self._extras(0.15, "form", "sidebar", "footer")
            + inner_comments,
        )
        main_html = (
            self._extras(0.1, "menu", "advert")
            + outer_heading
            + article
            + self._extras(0.2, "sidebar", "advert")
            + outer_comments
        )
        wrappers = [
            "{}",
            "{}",
            "<div>{}</div>",
            "<main>{}</main>",
            '<div id="content">{}</div>',
        ]
        parts = (
            self._extras(0.5, "header", "menu", "notice", "advert")
            + self._extras(0.2, "sidebar"),
            self.choice(wrappers[: 3 if self._naming == "none" else 5]).format(
                main_html
            ),
            self._extras(0.3, "sidebar", "form", "advert", "notice")
            + self._extras(0.8, "footer"),
        )
        page_body = self.choice(wrappers[:3]).format("".join(parts))
        if self._naming == "none" and self.random() < 0.25:
            page_body = "<table><tr><td>{}<tr><td>{}<td>{}<tr><td>{}</table>".format(
                *parts[:2], self._links(3), parts[2]
            )
        elif self._naming == "none" and level and self.random() < 0.2:
            page_body = self._flat(outer_heading + heading + body)
        page_title = self.choice(
            [
                title,
                f"{title} | {self._words(1, 2)}",
                self._words(1, 3) if level != "h2" else title,
            ]
        )
        return (
            f"<html><head><title>{page_title}</title></head><body>{page_body}</body></html>",
            "\n".join(self._main),
        )

    def _flat(self, article: str) -> str:
        """Render a layout without containers, where the menu and footer are plain paragraphs like the article's."""
        menu = " | ".join(
            f'<a href="/">{self._words(1, 2)}</a>' for _ in range(self.randint(1, 6))
        )
        footer = self.choice(
            [menu, f"{_BOILERPLATE_TEXTS['footer']} {self._sentences(6)}"]
        )
        return (
            self._sometimes(0.8, f"<p>{menu}</p>")
            + article
            + self._sometimes(0.8, f"<p>{footer}</p>")
        )

    def _body(self) -> str:
        paragraph_tag = self.choice(["p"] * 5 + ["div"])
        boilerplate_probability = (
            0.4 if self._naming != "none" else 0.2 * self._has_codes
        )
        sections = []
        for _ in range(self.choice([1, 1, 1, 1, 2, 3])):
            blocks = [
                self._content(paragraph_tag, self._words(3, 120) + self.choice("...!|"))
            ]
            for kind in self.choices(
                list(_BODY_PART_WEIGHTS),
                _BODY_PART_WEIGHTS.values(),
                k=self.choice([0, 1, 2, 3, 5, 8, 12]),
            ):
                if kind == "extra":
                    blocks.append(
                        self._extras(
                            boilerplate_probability,
                            "advert",
                            "sidebar",
                            "form",
                            "notice",
                        )
                    )
                elif kind == "list":
                    wrapper, tag = self.choice(
                        [("<ul>{}</ul>", "li")] * 2
                        + [("<table><tr>{}</tr></table>", "td")]
                    )
                    blocks.append(
                        wrapper.format(
                            "".join(
                                self._content(tag, self._words(1, 14)) for _ in range(3)
                            )
                        )
                    )
                elif kind == "other":
                    wrapper = self.choice(
                        ["{}", "<blockquote>{}</blockquote>", "<figure>{}</figure>"]
                    )
                    tag = self.choice(["p", "pre", "figcaption"])
                    blocks.append(wrapper.format(self._content(tag, self._sentences())))
                elif kind == "h2":
                    blocks.append(self._content("h2", self._words(1, 8)))
                else:
                    blocks.append(
                        self._content(
                            paragraph_tag, self._sentences(120 if kind == "text" else 4)
                        )
                    )
            sections.append("".join(blocks))
        return (
            "".join(f"<section>{section}</section>" for section in sections)
            if sections[1:]
            else sections[0]
        )

    def _content(self, tag: str, text: str) -> str:
        text += self._sometimes(0.02, " cookie")
        self._main.append(text)
        words = text.split()
        if tag[0] != "h" and self.random() < 0.15:
            num_link_words = self.randint(1, min(len(words), 6))
            words[:num_link_words] = [
                f'<a href="/">{" ".join(words[:num_link_words])}</a>'
            ]
        class_attr = self._sometimes(0.1 * (tag != "div"), ' class="large"')
        block = f"<{tag}{class_attr}>{' '.join(words)}</{tag}>"
        return (
            f"<div>{block}</div>"
            if tag == "p" and self.random() < self._wrapped_share
            else block
        )

    def _extras(self, probability: float, *regions: str) -> str:
        selected = [
            region
            for region in self.sample(regions, len(regions))
            if self.random() < probability
        ]
        return "".join(
            self._part(region, self._furniture(region)) for region in selected
        )

    def _furniture(self, region: str) -> str:
        max_words = 60 if self._naming != "none" else 25
        text = f"{self._sometimes(0.4, _BOILERPLATE_TEXTS.get(region, ''))} {self._sentences(max_words)}"
        text = self.choice(["{}", "<p>{}</p>", "<div>{}</div>"]).format(text)
        if region == "menu":
            return self._links(2)
        if region == "header":
            site_name = "<{0}>{1}</{0}>".format(
                self.choice(["div", "p", "h1"]), self._words(1, 1)
            )
            return site_name + self._sometimes(0.3, text) + self._extras(0.6, "menu")
        if region == "sidebar":
            heading = self._sometimes(0.6, f"<h3>{self._words(1, 3)}</h3>")
            return heading + self.choice([self._links(9), text, text + self._links(9)])
        return text + self._sometimes(0.3, self._links(3))

    def _comments(self) -> str:
        def render_comment() -> str:
            author = self._sometimes(0.7, f"<div>{self._words(1, 4)}</div>")
            text = f"{author}<p>{self._sentences(90 if self._naming != 'none' else 30)}</p>"
            return self.choice([self._part("comments", text), f"<div>{text}</div>"])

        heading = self._sometimes(
            0.7,
            f"<h3>{self.choice([_BOILERPLATE_TEXTS['comments'], self._words(1, 3)])}</h3>",
        )
        return self._part(
            "comments",
            heading + "".join(render_comment() for _ in range(self.randint(1, 5))),
        )

    def _part(self, region: str, inner_html: str) -> str:
        naming = (
            self.choice(["elements", "elements", "names", "none"])
            if self._naming == "mixed"
            else self._naming
        )
        if region == "form" and self.random() < 0.5:
            return f"<form>{inner_html}</form>"
        if naming == "none" or region == "content" and self.random() < 0.1:
            return f'<div class="x{list(REGION_KEYWORDS).index(region) * self._has_codes}">{inner_html}</div>'
        if naming == "elements" and region in _SEMANTIC_TAGS:
            return "<{0}>{1}</{0}>".format(_SEMANTIC_TAGS[region], inner_html)
        css_class = self._sometimes(0.1, "post-") + self.choice(
            REGION_KEYWORDS[region].split()
        )
        return '<{0} class="{1}">{2}</{0}>'.format(
            "div" if "<" in inner_html else self.choice(["div", "p"]),
            css_class,
            inner_html,
        )

    def _links(self, max_words: int) -> str:
        links = [
            f'<a href="/">{self._words(1, max_words)}</a>'
            for _ in range(self.randint(1, 6))
        ]
        return self.choice(
            [
                " | ".join(links),
                f"<ul><li>{'<li>'.join(links)}</ul>",
                f"<p>{'<p>'.join(links)}</p>",
            ]
        )

    def _sentences(self, max_words: int = 40) -> str:
        return self._words(1, max_words) + self._sometimes(0.8, ".")

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            format(self.getrandbits(20), "x")
            for _ in range(self.randint(min_words, max_words))
        )

    def _sometimes(self, probability: float, markup: str) -> str:
        return markup if self.random() < probability else ""
