"""Synthetic labelled pages: articles of placeholder text surrounded by randomly arranged site boilerplate.

These provide the extractor with training data for layouts that cannot be labelled from the corpus alone: semantic
tags, descriptive class names, and generic nested containers with opaque class names.
"""

from random import Random

# Maps each page section to its semantic HTML tag and commonly used class names.
_PARTS = {
    "article": ("article", ["content", "post", "entry-content", "story", "main"]),
    "main": ("main", ["container", "wrapper", "page", "main", "content"]),
    "header": ("header", ["header", "masthead", "top"]),
    "menu": ("nav", ["nav", "menu", "breadcrumbs"]),
    "sidebar": ("aside", ["sidebar", "widget", "related"]),
    "footer": ("footer", ["footer", "bottom", "legal"]),
    "notice": (
        "div",
        ["ad", "banner", "cookie-notice", "promo", "newsletter", "share"],
    ),
    "comments": ("section", ["comments", "discussion"]),
    "comment": ("div", ["comment", "reply"]),
}


class _SiteTemplate:
    """HTML generator for one site with randomly chosen markup conventions."""

    def __init__(self, rng: Random):
        self.random = rng
        self.semantic_share, self.named_share = rng.choice(
            [(1, 0.5), (0.6, 0.8), (0, 0.9), (0, 0), (0, 0)]
        )
        self.main_lines = []

    def maybe(self, probability: float, html: str) -> str:
        return html if self.random.random() < probability else ""

    def words(self, min_words: int, max_words: int) -> str:
        count = round(min_words * (max_words / min_words) ** self.random.random())
        return f"w{self.random.getrandbits(24):x}" + " words" * (count - 1)

    def part(self, name: str, inner_html: str) -> str:
        tag, classes = _PARTS[name]
        tag = tag if self.random.random() < self.semantic_share else "div"
        is_descriptive = self.random.random() < (
            self.named_share if tag not in ("div", "section") else self.named_share**0.2
        )
        css_class = (
            self.random.choice(classes)
            if is_descriptive
            else f"x{list(_PARTS).index(name)}"
        )
        return f'<{tag} class="{css_class}">{inner_html}</{tag}>'

    def marked(self, name: str, inner_html: str) -> str:
        """Render a section with a semantic tag or class, the only way to distinguish it from adjacent paragraphs."""
        tag, classes = _PARTS[name]
        use_semantic_tag = tag not in ("div", "section") and self.random.random() < 0.6
        container = self.random.choice(["div", "div", "section"])
        return (
            f"<{tag}>{inner_html}</{tag}>"
            if use_semantic_tag
            else f'<{container} class="{classes[0]}">{inner_html}</{container}>'
        )

    def links(self, max_words: int) -> str:
        links = [
            f"<a>{self.words(1, max_words)}</a>"
            for _ in range(self.random.randint(2, 6))
        ]
        wrapper, item_template = self.random.choice(
            [("<ul>{}</ul>", "<li>{}</li>"), ("{}", "{} | "), ("{}", "<p>{}</p>")]
        )
        return wrapper.format("".join(map(item_template.format, links)))

    def blurb(self, max_words: int) -> str:
        text = self.words(3, max_words) + self.maybe(0.4, f" <a>{self.words(1, 3)}</a>")
        return self.random.choice(["{}", "<p>{}</p>"]).format(text)

    def form(self) -> str:
        fields = self.maybe(0.5, self.blurb(15)) + self.maybe(
            0.5, f"<label>{self.words(1, 6)}</label>"
        )
        return f"<form>{fields}<input><button>{self.words(1, 2)}</button></form>"

    def notice(self) -> str:
        return self.part(
            "notice",
            self.blurb(40) + self.maybe(0.3, f"<button>{self.words(1, 2)}</button>"),
        )

    def comments(self) -> str:
        byline = self.random.choice(
            ["<div>{}</div>", "<b>{}</b>", "<a>{}</a>", "<h4>{}</h4>", ""]
        )
        entries = [
            self.part(
                "comment",
                f"{byline.format(self.words(1, 5))}<p>{self.words(5, 120)}</p>",
            )
            for _ in range(self.random.randint(1, 5))
        ]
        heading = self.maybe(0.6, f"<h3>{self.words(1, 3)}</h3>")
        if self.random.random() < 0.25:
            return self.marked(
                "comments",
                heading + "".join(f"<p>{self.words(10, 150)}</p>" for _ in entries),
            )
        return self.part(
            "comments", heading + "".join(entries) + self.maybe(0.3, self.form())
        )

    def line(self, tag: str, min_words: int, max_words: int) -> str:
        text = self.words(min_words, max_words)
        link = self.maybe(0.15, self.words(1, 5))
        self.main_lines.append(f"{text} {link}".strip())
        return f"<{tag}>{text} <a>{link}</a></{tag}>"

    def passage(self, paragraph_tag: str) -> str:
        draw = self.random.random()
        count = self.random.randint(2, 4)
        if draw < 0.06:
            return self.line(self.random.choice(["h2", "h3"]), 1, 10)
        if draw < 0.10:
            return (
                "<ul>" + "".join(self.line("li", 1, 60) for _ in range(count)) + "</ul>"
            )
        if draw < 0.12:
            return (
                "<table>"
                + "".join(f"<tr>{self.line('td', 1, 40)}</tr>" for _ in range(count))
                + "</table>"
            )
        if draw < 0.15:
            return f"<blockquote>{self.line('p', 5, 60)}</blockquote>"
        return (
            self.line(paragraph_tag, 1, 20)
            if draw < 0.35
            else self.line(paragraph_tag, 15, 150)
        )

    def insert(self) -> str:
        inner_html = self.random.choice([self.links(8), self.blurb(80), self.blurb(80)])
        sections = [
            self.marked(name, inner_html) for name in ("sidebar", "notice", "footer")
        ]
        return self.random.choice([self.form(), *sections])

    def article(self) -> str:
        title = self.line("h1", 2, 12) if self.random.random() < 0.85 else ""
        title = self.part("header", title) if self.random.random() < 0.15 else title
        paragraph_tag = self.random.choice(["p"] * 6 + ["div", "br"])
        body = ""
        wrapper = self.random.choice(
            ["{}"] * 5 + ["<section>{}</section>", "<div>{}</div>"]
        )
        for _ in range(self.random.randint(1, 3)):
            body += wrapper.format(
                "".join(
                    self.passage(paragraph_tag)
                    for _ in range(self.random.randint(1, 5))
                )
            )
            body += self.maybe(0.25, self.insert())
        body = self.random.choice(["{}", "{}", "<div>{}</div>"]).format(
            body
        ) + self.maybe(0.1, self.comments())
        return (
            title + self.part("article", body)
            if self.random.random() < 0.1
            else self.part("article", title + body)
        )

    def unwrapped_article(self) -> str:
        return self.line("h1", 2, 12) + "".join(
            self.passage("p") for _ in range(self.random.randint(1, 8))
        )

    def flat_page(self) -> str:
        header = self.maybe(0.6, self.marked("header", self.blurb(15))) + self.marked(
            "menu", self.links(2)
        )
        footer = self.maybe(0.5, self.insert()) + self.marked("footer", self.blurb(40))
        return f"<html><body>{header}{self.unwrapped_article()}{footer}</body></html>"

    def table_page(self) -> str:
        cells = [
            self.links(3),
            self.unwrapped_article(),
            self.maybe(0.5, self.blurb(40)),
        ]
        self.random.shuffle(cells)
        rows = [
            self.maybe(0.7, self.blurb(20)),
            "<td>".join(cells),
            self.maybe(0.3, self.comments()),
            self.blurb(30),
        ]
        return f"<html><body><table>{''.join(f'<tr><td>{row}' for row in rows if row)}</table></body></html>"

    def boxed_page(self) -> str:
        title_template = self.random.choice(
            [
                "<h1><a>{}</a></h1>",
                "<h1>{}</h1>",
                "<div>{}</div>",
                "<a>{}</a>",
                "<p>{}</p>",
                "",
            ]
        )
        header = self.part(
            "header",
            title_template.format(self.words(1, 8))
            + self.maybe(0.5, self.part("menu", self.links(2))),
        )
        header += self.maybe(0.5, self.part("menu", self.links(2))) + self.maybe(
            0.5, self.notice()
        )
        widgets = self.maybe(0.5, f"<h3>{self.words(1, 3)}</h3>") + self.maybe(
            0.5, self.blurb(70)
        )
        sidebar = self.maybe(
            0.7, self.part("sidebar", widgets + self.maybe(0.8, self.links(10)))
        )
        columns = [
            self.article()
            + self.maybe(0.3, self.notice())
            + self.maybe(0.5, self.comments()),
            sidebar,
        ]
        self.random.shuffle(columns)
        content = self.random.choice(
            ["{}{}", "{}{}", "<div>{}</div><div>{}</div>"]
        ).format(*columns)
        content = self.part("main", content) if self.random.random() < 0.5 else content
        footer = self.maybe(0.2, self.form()) + self.part(
            "footer", self.blurb(40) + self.maybe(0.5, self.links(2))
        )
        wrapper = self.random.choice(
            ["{}"] * 12 + ["<div>{}</div>"] * 3 + ["<form><input>{}</form>"]
        )
        return f"<html><body>{self.maybe(0.3, self.notice())}{wrapper.format(header + content + footer)}</body></html>"

    def page(self) -> str:
        layouts = [
            self.boxed_page,
            self.table_page,
            self.flat_page,
            self.article,
            lambda: self.passage("p"),
        ]
        return self.random.choices(layouts, weights=[75, 9, 8, 4, 4])[0]()


def generate_synthetic_pages(num_pages: int, seed: int = 0) -> list[tuple[str, str]]:
    """Generate `num_pages` (HTML, main text) pairs. Some are standalone articles with no surrounding site layout."""
    rng, pages = Random(seed), []
    for _ in range(num_pages):
        site = _SiteTemplate(rng)
        pages.append((site.page(), "\n".join(site.main_lines)))
    return pages
